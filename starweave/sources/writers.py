"""Result writers. Each writes a directory of part files that replaces prior output once complete.

See :mod:`starweave.sources.publishing` for how prior output is archived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starweave.sources.files import paths_overlap
from starweave.sources.publishing import staged

# Header lines of the two result files. The first has spaces after its commas.
SIMILAR_PAIRS_HEADER = "business_id_1, business_id_2, similarity"
PREDICTIONS_HEADER = "user_id,business_id,prediction"

# Fields are unquoted and untrimmed, like the inputs, so ids cannot contain commas or line breaks.
VERBATIM_CSV_OPTIONS = {
    "header": "true",
    "quote": "",
    "emptyValue": "",
    "escapeQuotes": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def validate_no_path_overlap(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise ``ValueError`` if the output path equals, contains or is nested under an input path."""
    for path in input_paths:
        if paths_overlap(spark, output_path, path):
            raise ValueError(f"the output {output_path} overlaps the input {path}")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and return the written table."""
    with staged(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def sort_similar_pairs(pairs: DataFrame) -> DataFrame:
    """Sort pairs by the first id, then the second, in code point order."""
    return pairs.orderBy("business_id_1", "business_id_2")


def write_similar_pairs(pairs: DataFrame, path: str) -> None:
    """Write pairs as CSV, globally sorted across part files. Each file starts with the header."""
    _write_csv(sort_similar_pairs(pairs), path, SIMILAR_PAIRS_HEADER)


def write_predictions(
    predictions: DataFrame, path: str, order_by: Sequence[str] = ("request_id",)
) -> None:
    """Write full-precision predictions as CSV, sorted by ``order_by`` unless it is empty."""
    output_df = predictions.orderBy(*order_by) if order_by else predictions
    _write_csv(output_df, path, PREDICTIONS_HEADER)


def read_result_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV result, applying ``schema`` to its columns by position."""
    return (
        spark.read.options(**VERBATIM_CSV_OPTIONS)
        .csv(path, schema, mode="FAILFAST")
        .fillna("")
    )


def _write_csv(rows: DataFrame, path: str, header: str) -> None:
    """Write ``rows`` as CSV, validating ids during the write. Invalid output is never published."""
    header_names = header.split(",")
    id_columns = [name.strip() for name in header_names[:2]]
    invalid_ids = F.when(
        F.concat_ws("", *id_columns).rlike(r"[,\r\n]"), F.to_json(F.array(*id_columns))
    )
    observation = Observation()
    output_df = rows.observe(observation, F.min(invalid_ids).alias("example")).select(
        *[F.col(name.strip()).alias(name) for name in header_names]
    )
    with staged(rows.sparkSession, path) as staging_path:
        # Spark quotes a first field that starts with the comment character. Use "," because no
        # valid id starts with it.
        output_df.write.options(**VERBATIM_CSV_OPTIONS, comment=",").csv(staging_path)
        if example := observation.get["example"]:
            raise ValueError(
                f"cannot write {example} as CSV: an id holds a comma or a line break"
            )
