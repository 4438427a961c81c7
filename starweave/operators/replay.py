"""Point-in-time collaborative filtering over the version history of every rating.

Each request sees only the changes received before it. No state is rebuilt per request:
counts and means are running totals over the history, and only requests that need neighbours are
joined to the rating versions that were valid at request time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.correlation import (
    RATING_SCALE_FACTOR,
    to_fixed_point,
    pearson_weight,
    scaled_deviation,
)
from starweave.functions.validity import change_rejection_reason
from starweave.operators.item_cf import apply_fallbacks
from starweave.operators.numbering import EncodedRows
from starweave.operators.sets import suffix_columns
from starweave.operators.skew import find_hot_keys, salted_join, semi_join, tiled_join
from starweave.operators.stats import POPULARITY_THRESHOLD, get_latest_ratings
from starweave.operators.timeline import compute_running_aggregates
from starweave.schemas import PAIR_KEY
from starweave.session import run_concurrently
from starweave.sources.scratch import materialize

_REQUEST_KEY = ("request_id", "requested_at")


def build_rating_history(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each pair's SCD Type 2 history: ``stars``, ``change_id``, ``valid_from`` and ``valid_until``.

    A version is valid over ``(valid_from, valid_until]``. The bounds are the times at which changes
    were received, and null means unbounded. Versions from valid stored ``ratings`` have no change
    id, and a pair has no version while it is deleted. The latest change received so far wins, so a
    late-arriving change that is already superseded creates no version.
    """
    stars = F.when(F.col("change_type") == "upsert", F.col("stars")).alias("stars")
    change = F.struct(
        "changed_at", "change_id", stars, F.col("received_at").alias("valid_from")
    )
    valid_changes = changes.filter(change_rejection_reason().isNull()).withColumn(
        "change", change
    )

    def select_versions(
        df: DataFrame, struct_col: str, valid_until: Column
    ) -> DataFrame:
        flattened = df.select(
            *PAIR_KEY, f"{struct_col}.*", valid_until.alias("valid_until")
        ).drop("changed_at")
        return flattened.filter(F.col("stars").isNotNull())

    running_latest = compute_running_aggregates(
        valid_changes, PAIR_KEY, "received_at", change=F.max
    )
    effective_changes = running_latest.filter("change > change_before")
    superseded = select_versions(
        effective_changes, "change_before", F.col("received_at")
    )
    changed_pairs = valid_changes.groupBy(*PAIR_KEY).agg(
        F.min("received_at").alias("valid_until"), F.max("change").alias("change")
    )
    initial_versions = get_latest_ratings(ratings).join(
        changed_pairs.drop("change"), list(PAIR_KEY), "left"
    )
    history = superseded.unionByName(
        select_versions(changed_pairs, "change", F.lit(None))
    )
    columns = (*PAIR_KEY, "stars", "change_id", "valid_from", "valid_until")
    return history.unionByName(initial_versions, allowMissingColumns=True).select(
        *columns
    )


def replay_requests(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Score each request as of its timestamp, using a materialized :func:`build_rating_history`.

    ``requests`` has a unique ``request_id``, both ids and ``requested_at``. The result has
    ``n_user_ratings`` and ``n_business_ratings`` as of that time, the ``rule`` and the ``prediction``.
    """
    history, encoded_requests = _encode_ids(
        history, requests.select(*_REQUEST_KEY, *PAIR_KEY)
    )
    stat_cols_by_key = {
        ("user_id",): ("activity", "user_mean"),
        ("business_id",): ("popularity", "item_mean"),
        PAIR_KEY: ("is_rated", "known_stars"),
    }
    jobs = [
        partial(_compute_totals_as_of, history, encoded_requests, keys)
        for keys in stat_cols_by_key
    ]
    enriched = encoded_requests
    for (keys, stat_cols), totals in zip(
        stat_cols_by_key.items(), run_concurrently(encoded_requests.sparkSession, *jobs)
    ):
        mean = F.try_divide(F.col("total") / RATING_SCALE_FACTOR, "n")
        stats = totals.select(*keys, "requested_at", "n", mean).toDF(
            *keys, "requested_at", *stat_cols
        )
        enriched = salted_join(enriched, stats, [*keys, "requested_at"])
    enriched = materialize(enriched, "requests")

    needs_neighbours = F.expr(
        f"activity > 0 AND is_rated = 0 AND popularity BETWEEN 1 AND {POPULARITY_THRESHOLD}"
    )
    scores = _compute_weighted_ratings(history, enriched.filter(needs_neighbours))
    return apply_fallbacks(enriched.join(scores, "request_id", "left")).select(
        "request_id",
        F.col("activity").alias("n_user_ratings"),
        F.col("popularity").alias("n_business_ratings"),
        "rule",
        "prediction",
    )


def _encode_ids(history: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Encode the ids of both tables with shared codes. The output never needs them decoded."""
    history = history.drop("change_id")
    is_request = F.col("is_request").isNotNull()
    combined = asked.withColumn("is_request", F.lit(True)).unionByName(history, True)
    encoded = EncodedRows.of(combined, "business_id", "user_id").rows
    return (
        encoded.filter(~is_request)[history.columns],
        encoded.filter(is_request)[asked.columns],
    )


def _compute_totals_as_of(
    history: DataFrame, asked: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the rating count ``n`` and fixed-point ``total`` as of each key and time in ``asked``."""
    matched_history = semi_join(history, asked, keys, find_hot_keys(history, *keys))
    deltas = matched_history.withColumn("ticks", to_fixed_point("stars")).selectExpr(
        *keys,
        "stack(2, valid_from, 1, ticks, valid_until, -1, -ticks) AS (requested_at, n, total)",
    )
    events = deltas.filter("n = 1 OR requested_at IS NOT NULL").unionByName(
        asked.select(*keys, "requested_at", F.lit(True).alias("is_asked")),
        allowMissingColumns=True,
    )
    # Wrap the timestamp in a struct so that a null (unbounded start) compares normally and sorts first.
    timed_events = events.withColumn("time", F.struct("requested_at"))
    totals = compute_running_aggregates(
        timed_events, keys, "time", n=F.sum, total=F.sum, is_asked=F.max
    )
    return totals.filter("is_asked").selectExpr(
        *keys, "time.requested_at", "zeroifnull(n_before) AS n", "total_before AS total"
    )


def _compute_weighted_ratings(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute ``n_neighbours`` and ``score`` for requests that need neighbours, using point-in-time weights."""
    co_ratings = materialize(
        _join_co_rater_histories(history, requests), "shared-histories"
    )
    centred = salted_join(
        co_ratings,
        _compute_totals_as_of(history, co_ratings, ["business_id"]),
        ["business_id", "requested_at"],
    ).withColumn("y", scaled_deviation("ticks", "n", "total"))
    return (
        centred.groupBy("request_id", "business_id", "stars")
        .agg(pearson_weight("x", "y").alias("weight"))
        .filter("weight > 0")
        .groupBy("request_id")
        .agg(F.count("*"), F.expr("sum(stars * weight) / sum(weight)"))
        .toDF("request_id", "n_neighbours", "score")
    )


def _join_co_rater_histories(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per request, rater of its business, and other ``business_id`` both users rated.

    ``x`` is the rater's deviation for the requested business. For the other business, ``ticks`` is
    the rater's fixed-point rating and ``stars`` is the requester's rating. Only the shorter of the
    two histories is expanded.
    """

    def is_valid_at_request(suffix: str = "") -> Column:
        has_started = f"valid_from{suffix} IS NULL OR valid_from{suffix} < requested_at"
        not_expired = (
            f"valid_until{suffix} IS NULL OR valid_until{suffix} >= requested_at"
        )
        return F.expr(has_started) & F.expr(not_expired)

    versions = history.withColumn("ticks", to_fixed_point("stars"))
    history_lengths = materialize(history.groupBy("user_id").count(), "history-lengths")
    requesters = requests.select(*_REQUEST_KEY, *PAIR_KEY).withColumnRenamed(
        "user_id", "asker"
    )
    raters = tiled_join(requesters, versions, "business_id").filter(
        is_valid_at_request()
    )
    # collect_list is safe: only requests for businesses with few raters need neighbours.
    rater_lists = raters.groupBy(*_REQUEST_KEY, "asker").agg(
        F.count("*").alias("n"),
        F.sum("ticks").alias("total"),
        F.collect_list(F.struct("user_id", "ticks")).alias("raters"),
    )
    user_pairs = salted_join(
        rater_lists, history_lengths.toDF("asker", "own_count"), "asker"
    )
    user_pairs = salted_join(
        user_pairs.select("*", F.inline("raters")).drop("raters"),
        history_lengths,
        "user_id",
    ).select(
        *_REQUEST_KEY,
        scaled_deviation("ticks", "n", "total").alias("x"),
        F.expr("own_count <= count AS walks_own"),
        F.expr("if(own_count <= count, asker, user_id) AS user_id_1"),
        F.expr("if(own_count <= count, user_id, asker) AS user_id_2"),
    )
    shorter, longer = (suffix_columns(versions, side, "business_id") for side in (1, 2))
    expanded = tiled_join(
        materialize(user_pairs, "raters"), shorter, "user_id_1"
    ).filter(is_valid_at_request("_1"))
    expanded = materialize(
        expanded.drop("user_id_1", "valid_from_1", "valid_until_1"), "walks"
    )
    co_ratings = tiled_join(expanded, longer, ["user_id_2", "business_id"]).filter(
        is_valid_at_request("_2")
    )
    return co_ratings.selectExpr(
        *_REQUEST_KEY,
        "business_id",
        "x",
        "if(walks_own, stars_1, stars_2) AS stars",
        "if(walks_own, ticks_2, ticks_1) AS ticks",
    )
