"""Point-in-time running aggregates per key, without sorting a whole hot key in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.sources.scratch import materialize


def compute_running_aggregates(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    **aggregates: Callable[[str], Column],
) -> DataFrame:
    """Return one row per key and distinct timestamp, with current and running aggregates.

    For each column in ``aggregates``, ``<name>`` covers the events at that timestamp and
    ``<name>_before`` covers all strictly earlier events, or is null if there are none. Each
    aggregate must be able to merge its own partial results, like ``F.sum`` or ``F.max``.
    ``time_col`` must not contain nulls.

    Rows are range-partitioned evenly, so a hot key spans many partitions however its events are
    distributed over time. Each partition is scanned independently, starting from an offset that
    aggregates the preceding partitions.
    """
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]

    def aggregate_preceding(order_col: str, *partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: agg_fn(name).over(frame) for name, agg_fn in aggregates.items()}

    per_timestamp = (
        events.groupBy(*keys, time_col)
        .agg(*agg_exprs)
        .repartitionByRange(*keys, time_col)
    )
    # Materialize to fix the range boundaries, which Spark resamples for every job.
    per_timestamp = materialize(
        per_timestamp.withColumn("_range", F.spark_partition_id()), "instants"
    )
    offsets = (
        per_timestamp.groupBy(*keys, "_range")
        .agg(*agg_exprs)
        .withColumns(aggregate_preceding("_range", *keys))
    )
    offsets = offsets.dropna(how="all", subset=list(aggregates))
    # Offset rows have a null timestamp, so they sort first within their range.
    cumulative = per_timestamp.unionByName(
        offsets, allowMissingColumns=True
    ).withColumns(
        {
            f"{name}_before": expr
            for name, expr in aggregate_preceding(time_col, "_range", *keys).items()
        }
    )
    return cumulative.filter(F.col(time_col).isNotNull()).drop("_range")
