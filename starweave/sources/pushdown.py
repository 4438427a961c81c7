"""Predicate pushdown for large IN filters that preserves Parquet page skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of IN lists per filter.
MAX_LISTS = 256

_IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"


def build_pushdown_filter(name: str, values_df: DataFrame) -> Column:
    """Build a filter matching rows whose column ``name`` is one of the integers in ``values_df``.

    For an IN list longer than the session's threshold, Parquet skips pages using only the min and
    max values. The values are therefore split into lists within that threshold, and range
    predicates select the right list by binary search. If there are too many values, they are not
    all collected and the filter matches every row.
    """
    max_list_size = max(
        int(values_df.sparkSession.conf.get(_IN_FILTER_THRESHOLD_KEY)), 1
    )
    values = (
        values_df.dropna()
        .distinct()
        .limit(max_list_size * MAX_LISTS + 1)
        .toArrow()[0]
        .to_pylist()
    )
    if not 0 < len(values) <= max_list_size * MAX_LISTS:
        return F.lit(bool(values))

    def build_predicate(chunk: Sequence[int]) -> str:
        if len(chunk) <= max_list_size:
            return f"{name} IN ({', '.join(f'{value:d}L' for value in chunk)})"
        lower = chunk[: len(chunk) // 2]
        upper = chunk[len(chunk) // 2 :]
        in_lower = f"{name} <= {lower[-1]:d}L"
        in_upper = f"{name} >= {upper[0]:d}L"
        return f"({in_lower} AND {build_predicate(lower)} OR {in_upper} AND {build_predicate(upper)})"

    return F.expr(build_predicate(sorted(values)))
