"""Record layouts and schema validation for the CSV and JSON Lines exports.

A layout's schema also defines its validation rules: a string field is an id and must not be empty,
a double must be a finite decimal number, and a long must be an integer. ``check`` assigns each
line a ``status``: ``accepted``, ``header``, or a rejection reason. It supports both batch and
streaming DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from starweave.functions.numbers import parse_decimal, parse_integer

ACCEPTED = "accepted"
HEADER = "header"
MALFORMED = "malformed_json"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class CsvLayout:
    """Layout of positional CSV fields, split on every comma with no unquoting or trimming.

    Extra fields are ignored. Header lines are optional and may appear anywhere, as happens when
    exports are concatenated.
    """

    schema: StructType
    headers: tuple[str, ...]

    def is_header(self) -> Column:
        """Return a predicate that is true when ``line`` is one of the layout's headers."""
        return F.col("line").isin(*self.headers)

    def reasons(self) -> list[str]:
        """Return all possible rejection reasons."""
        return sorted(set(map(_error_status, self.schema)))

    def check(self, lines: DataFrame) -> DataFrame:
        """Add ``status`` and the typed fields, which are null unless the line is accepted."""
        split_df = _with_columns_evaluated_once(
            lines, _parts=F.split("line", ",", len(self.schema) + 1)
        )
        raw_values = [F.get("_parts", index) for index in range(len(self.schema))]
        return _parse_and_validate(
            split_df, self.schema, raw_values, F.when(self.is_header(), HEADER)
        ).drop("_parts")


@dataclass(frozen=True)
class JsonLayout:
    """Layout of one JSON object per line, with case-sensitive top-level keys.

    Numbers may be quoted.
    """

    schema: StructType

    def reasons(self) -> list[str]:
        """Return all possible rejection reasons."""
        return sorted({MALFORMED, *map(_error_status, self.schema)})

    def check(self, lines: DataFrame) -> DataFrame:
        """Add ``status`` and the typed fields, which are null unless the line is accepted."""
        # from_json stops after the first value and would accept trailing text. To detect that, wrap
        # the line in an array and require its second element to be a sentinel (the line's hash).
        sentinel = F.xxhash64("line")
        wrapped_json = F.concat(
            F.lit("["),
            "line",
            F.lit(',{"_seal":'),
            sentinel.cast("string"),
            F.lit("}]"),
        )
        fields_ddl = ", ".join(
            f"{name}: variant" for name in (*self.schema.names, "_seal")
        )
        parsed_df = _with_columns_evaluated_once(
            lines,
            _values=F.from_json(
                wrapped_json, f"array<struct<{fields_ddl}>>", STRICT_JSON_OPTIONS
            ),
        )
        record = F.get("_values", 0)
        trailer = F.get("_values", 1)
        is_well_formed = record.isNotNull() & trailer["_seal"].try_cast(
            "bigint"
        ).eqNullSafe(sentinel)
        raw_values = [
            _extract_json_text(record[field.name], field) for field in self.schema
        ]
        malformed_status = F.when(~is_well_formed, MALFORMED)
        return _parse_and_validate(
            parsed_df, self.schema, raw_values, malformed_status
        ).drop("_values")


Layout = CsvLayout | JsonLayout


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns via a generator, so downstream filters do not repeat the parsing."""
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select(
        *rows.drop(*columns).columns, F.inline(F.array(F.struct(*fields)))
    )


def _is_id_field(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _error_status(field: StructField) -> str:
    return "missing_id" if _is_id_field(field) else f"bad_{field.name}"


def _extract_json_text(value: Column, field: StructField) -> Column:
    text = value.try_cast("string")
    return (
        F.when(F.schema_of_variant(value) == "STRING", text)
        if _is_id_field(field)
        else text
    )


def _parse_numeric_field(raw_value: Column, field: StructField) -> Column:
    if _is_id_field(field):
        return F.when(raw_value != "", raw_value)
    return (
        parse_integer(raw_value)
        if isinstance(field.dataType, LongType)
        else parse_decimal(raw_value)
    )


def _parse_and_validate(
    lines: DataFrame, schema: StructType, raw_values: list[Column], status: Column
) -> DataFrame:
    """Parse ``raw_values`` into the schema's fields and add an error case per field to ``status``."""
    lines = lines.withColumns(dict(zip(schema.names, raw_values)))
    parsed_values = {
        field.name: _parse_numeric_field(F.col(field.name), field) for field in schema
    }
    for field in schema:
        status = status.when(F.col(field.name).isNull(), _error_status(field))
    validated_df = _with_columns_evaluated_once(lines, **parsed_values).withColumn(
        "status", status.otherwise(ACCEPTED)
    )
    is_accepted = F.col("status") == ACCEPTED
    return validated_df.withColumns(
        {name: F.when(is_accepted, F.col(name)) for name in schema.names}
    )


def _build_schema(**fields) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in fields.items()]
    )


RATINGS = CsvLayout(
    _build_schema(user_id=StringType, business_id=StringType, stars=DoubleType),
    headers=("user_id,business_id,stars",),
)
PAIRS = CsvLayout(
    _build_schema(user_id=StringType, business_id=StringType),
    headers=("user_id,business_id,stars", "user_id,business_id"),
)
BUSINESSES = JsonLayout(
    _build_schema(business_id=StringType, stars=DoubleType, review_count=LongType)
)
USERS = JsonLayout(_build_schema(user_id=StringType, average_stars=DoubleType))
REVIEWS = JsonLayout(_build_schema(user_id=StringType))

# Reads only the id columns of a ratings file, so invalid stars do not cause a line to be rejected.
RATERS = CsvLayout(PAIRS.schema, RATINGS.headers)
