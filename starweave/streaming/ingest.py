"""Streaming ingestion of ratings and rating changes into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.changes import faulty_changes, latest_changes
from starweave.schemas import PAIR_KEY
from starweave.sources.layouts import ACCEPTED, RATINGS
from starweave.sources.versioned import KeyedTable
from starweave.streaming.runner import (
    RunningJob,
    start_parquet_sink,
    sync_aggregation_to_table,
)


def ingest_ratings(
    lines: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Validate a stream of CSV text in ``line`` and write valid ratings to ``<folder>/ratings``.

    Headers and rejected lines go to ``<folder>/quarantine`` with their raw text and ``reason``. The
    job's result has one row per input line, with its passthrough columns, its ``status`` and, if
    accepted, its parsed fields.
    """
    validated_df = RATINGS.check(lines)
    passthrough_columns = lines.drop("line").columns
    fields = RATINGS.schema.names
    is_accepted = F.col("status") == ACCEPTED
    valid_df = validated_df.filter(is_accepted).select(*passthrough_columns, *fields)
    ratings_job = start_parquet_sink(valid_df, f"{folder}/ratings", interval)
    rejected_df = validated_df.filter(~is_accepted).select(
        *passthrough_columns, "line", F.col("status").alias("reason")
    )
    quarantine_job = start_parquet_sink(rejected_df, f"{folder}/quarantine", interval)

    def read_all_lines() -> DataFrame:
        accepted_df = ratings_job.result().select(
            *passthrough_columns, F.lit(ACCEPTED).alias("status"), *fields
        )
        quarantined_df = quarantine_job.result().select(
            *passthrough_columns, F.col("reason").alias("status")
        )
        return accepted_df.unionByName(quarantined_df, allowMissingColumns=True)

    return RunningJob([*ratings_job.queries, *quarantine_job.queries], read_all_lines)


def track_latest_ratings(
    changes: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Maintain the latest change for each user-business pair in ``<folder>/latest-ratings``.

    Deleted pairs are kept as tombstones, so a late-arriving older upsert cannot restore them.
    Invalid changes go to ``<folder>/quarantine``.
    """
    latest_df = latest_changes(changes).drop("changed_at")
    table = KeyedTable(
        changes.sparkSession, f"{folder}/latest-ratings", latest_df.schema, PAIR_KEY
    )
    quarantine_job = start_parquet_sink(
        faulty_changes(changes), f"{folder}/quarantine", interval
    )
    return sync_aggregation_to_table(latest_df, table, interval).alongside(
        quarantine_job
    )
