"""Streaming left join of requests with the ratings that followed them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.changes import (
    MICROS_PER_DAY,
    OUTCOME_DAYS,
    day_number,
    rating_events,
    request_events,
    with_outcomes,
)
from starweave.operators.skew import semi_join
from starweave.schemas import PAIR_KEY
from starweave.sources.scratch import materialize
from starweave.sources.versioned import AppendOnlyTable, KeyedTable
from starweave.streaming.runner import RunningJob, start_foreach_batch

RATING_EVENTS_SCHEMA = (
    "user_id string, business_id string, change_id bigint, stars double, time bigint"
)
OUTCOMES_SCHEMA = (
    "request_id bigint, user_id string, business_id string, time bigint, "
    "change_id bigint, stars double, wait_seconds bigint"
)
REQUEST_COLUMNS = ("request_id", *PAIR_KEY, "time")


def track_request_outcomes(
    requests: DataFrame,
    changes: DataFrame,
    folder: str,
    interval: str | None = None,
    days: int = OUTCOME_DAYS,
) -> RunningJob:
    """Maintain each request's first subsequent rating, if any, in ``<folder>/outcomes``.

    Spark's stream-stream outer join requires a watermark, which drops late rows and holds back the
    most recent requests, so both sides are persisted instead. Each micro-batch computes outcomes
    for its own requests and recomputes only the earlier requests that its ratings could match.
    Both tables are sorted by day, so a micro-batch reads only the days around its own events.
    """
    spark, day = requests.sparkSession, day_number()
    ratings = AppendOnlyTable(
        spark, f"{folder}/ratings", RATING_EVENTS_SCHEMA, [day, F.col("change_id")]
    )
    outcomes = KeyedTable(
        spark,
        f"{folder}/outcomes",
        OUTCOMES_SCHEMA,
        ["request_id"],
        [day, F.col("request_id")],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_request = F.col("request_id").isNotNull()
        ratings.append(batch.filter(~is_request), batch_id)
        affected = _read_events_in_window(
            outcomes, batch_id - 1, batch.filter(~is_request), -days, 0
        )
        pending = (
            batch.filter(is_request)
            .select(*REQUEST_COLUMNS)
            .unionByName(affected.select(*REQUEST_COLUMNS))
        )
        pending = materialize(pending, "pending-requests")
        candidates = materialize(
            _read_events_in_window(ratings, batch_id, pending, 0, days),
            "candidate-ratings",
        )
        outcomes.merge(with_outcomes(pending, candidates, days), version=batch_id)

    events = (
        request_events(requests)
        .select(*REQUEST_COLUMNS)
        .unionByName(rating_events(changes), allowMissingColumns=True)
    )
    query = start_foreach_batch(events, process_batch, outcomes.path, interval)
    return RunningJob([query], lambda: outcomes.read().drop(*PAIR_KEY, "time"))


def _read_events_in_window(
    table: AppendOnlyTable | KeyedTable,
    version: int,
    anchors: DataFrame,
    start_offset: int,
    end_offset: int,
) -> DataFrame:
    """Read events that share an anchor row's pair key and fall within the given day offsets of it."""
    days = F.explode(F.sequence(day_number() + start_offset, day_number() + end_offset))
    join_keys = anchors.select(*PAIR_KEY, days.alias("day"))
    day_starts = join_keys.withColumn("time", F.col("day") * MICROS_PER_DAY)
    events = table.read(version, day_starts).withColumn("day", day_number())
    return semi_join(events, join_keys, join_keys.columns).drop("day")
