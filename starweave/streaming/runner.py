"""Helpers for starting streaming queries with exactly-once sinks."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starweave.sources.scratch import materialize, scratch_scope
from starweave.sources.versioned import KeyedTable

# PySpark sets up its callbacks on the first use of foreachBatch, which is not thread-safe.
_callback_setup_lock = threading.Lock()


@dataclass(frozen=True)
class RunningJob:
    """Handle to a job's streaming queries and its current result."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]
    finish: Callable[[], None] | None = None
    """Optional callback that runs after the queries have processed all available input."""

    def wait(self) -> DataFrame:
        """Block until all queries terminate and return the result. If one fails, all are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        if self.finish:
            self.finish()
        return self.result()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()

    def alongside(self, other: RunningJob) -> RunningJob:
        """Return a copy of this job that also awaits and stops the queries of ``other``."""
        return RunningJob([*self.queries, *other.queries], self.result, self.finish)


def _start_query(
    writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{path}-checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_parquet_sink(
    stream: DataFrame, path: str, interval: str | None
) -> RunningJob:
    """Append a stream to a Parquet directory using Spark's built-in exactly-once file sink."""
    query = _start_query(
        stream.writeStream.format("parquet").option("path", path), path, interval
    )
    return RunningJob(
        [query], lambda: stream.sparkSession.read.schema(stream.schema).parquet(path)
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    path: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id to maintain the table at ``path``.

    After a restart, the last batch may be replayed with the same id. In "update" ``mode``, a batch
    contains the aggregation groups that changed.

    Each batch is first materialized as a scratch table. This gives Spark size statistics for join
    planning and advances the aggregation state even if ``process_batch`` skips a replayed batch.
    Scratch tables are deleted when their batch ends.
    """
    spark = stream.sparkSession

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(materialize(batch, "batch", spark), batch_id)

    with _callback_setup_lock:
        writer = stream.writeStream.outputMode(mode).foreachBatch(run_batch)
    return _start_query(writer, path, interval)


def sync_aggregation_to_table(
    aggregation: DataFrame, table: KeyedTable, interval: str | None
) -> RunningJob:
    """Continuously upsert a streaming aggregation into ``table``, keyed by its grouping columns."""

    def upsert_batch(updated_groups: DataFrame, batch_id: int) -> None:
        table.merge(updated_groups, version=batch_id)

    query = start_foreach_batch(
        aggregation, upsert_batch, table.path, interval, mode="update"
    )
    return RunningJob([query], table.read)
