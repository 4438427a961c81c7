"""Compute out-of-fold collaborative filtering statistics for every rating.

The folds' training sets mostly overlap, so they share one table of matrix cells, with per-fold
arrays for the values that differ. Each user's rating history is then joined only once.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.correlation import (
    RATING_SCALE_FACTOR,
    to_fixed_point,
    pearson_weight,
    scaled_deviation,
)
from starweave.operators.histories import join_user_histories
from starweave.operators.item_cf import compute_weighted_ratings
from starweave.operators.matrix import CELL_KEY
from starweave.operators.numbering import EncodedRows
from starweave.operators.skew import (
    HotKeys,
    find_hot_keys,
    repartition_and_group,
    salted_join,
    repartition_by_row_count,
)
from starweave.operators.stats import POPULARITY_THRESHOLD
from starweave.session import run_concurrently
from starweave.sources.scratch import materialize

# A row of the history join, with its arrays, uses as much memory as this many narrow rows.
ROW_WIDTH = 2


def gather_fold_evidence(ratings: DataFrame, n_folds: int) -> DataFrame:
    """Return each rating's ``fold`` and ``stars`` with the out-of-fold statistics for its pair.

    These match what :func:`~starweave.operators.item_cf.with_neighbour_scores` computes from the
    rating matrix of the other folds.
    """
    encoded = EncodedRows.of(ratings, "business_id", "user_id")
    hot_keys = encoded.hot
    fold_col = F.pmod("rating_id", F.lit(n_folds)).cast("int").alias("fold")
    rows = encoded.rows.withColumnsRenamed(
        dict(zip(("user_id", "business_id"), CELL_KEY))
    )
    rows = rows.select(*CELL_KEY, "rating_id", "stars", fold_col)
    user_totals, item_totals = run_concurrently(
        rows.sparkSession,
        *[partial(_out_of_fold_totals, rows, key, n_folds) for key in CELL_KEY],
    )
    cells = materialize(
        _build_rating_cells(rows, user_totals, item_totals, n_folds, hot_keys), "cells"
    )

    count = F.nullif(F.get("counts", "fold"), F.lit(0))
    mean = F.get("totals", "fold") / RATING_SCALE_FACTOR / count
    enriched = salted_join(rows, user_totals, "user_code", hot=hot_keys)
    enriched = enriched.select(*CELL_KEY, "fold", "stars", mean.alias("user_mean"))
    enriched = salted_join(enriched, item_totals, "business_code", hot=hot_keys).select(
        *enriched.columns, mean.alias("item_mean"), count.alias("popularity")
    )
    known_ratings = cells.filter("spare_stars IS NOT NULL").select(
        *CELL_KEY, "stars", "last_fold", "spare_stars", _explode_folds(n_folds)
    )
    known_ratings = known_ratings.select(
        *CELL_KEY, "fold", _training_stars(F.col("fold")).alias("known_stars")
    )
    pair_stats = _scores(cells, n_folds, hot_keys).unionByName(
        known_ratings, allowMissingColumns=True
    )
    return salted_join(enriched, pair_stats, [*CELL_KEY, "fold"], "left")


def _explode_folds(n_folds: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))).alias("fold")


def _training_stars(fold: Column) -> Column:
    """Return a cell's stars in the training set of ``fold``, or null if it is absent."""
    return F.when(F.col("last_fold") != fold, F.col("stars")).otherwise(
        F.col("spare_stars")
    )


def _out_of_fold_totals(rows: DataFrame, key: str, n_folds: int) -> DataFrame:
    """Return the ``counts`` and fixed-point ``totals`` of each id's ratings outside each fold."""
    out_of_fold_stars = [
        F.when(F.col("fold") != fold, to_fixed_point("stars"))
        for fold in range(n_folds)
    ]
    totals = repartition_and_group(rows.select(key, "fold", "stars"), key).agg(
        F.array(*map(F.count, out_of_fold_stars)).alias("counts"),
        F.array(*map(F.sum, out_of_fold_stars)).alias("totals"),
        F.count("*").alias("n_ratings"),
    )
    return materialize(totals, "margins")


def _build_rating_cells(
    rows: DataFrame,
    user_totals: DataFrame,
    item_totals: DataFrame,
    n_folds: int,
    hot_keys: HotKeys,
) -> DataFrame:
    """Return one row per pair, with the ``stars`` and fold (``last_fold``) of its latest rating.

    ``spare_stars`` is its latest rating outside that fold. Per-fold arrays hold its training rating
    count (``repeats``, null if the pair was rated once), its ``deviations``, and whether its
    business has between 1 and ``POPULARITY_THRESHOLD`` training ratings (``is_open``).
    """
    out_of_fold_ids = [
        F.when(F.col("fold") != fold, F.col("rating_id")) for fold in range(n_folds)
    ]
    last_fold = F.max_by("fold", "rating_id")
    with_pair_key = rows.withColumn("pair", F.struct(*CELL_KEY))
    if hot_keys and find_hot_keys(with_pair_key, "pair"):
        grouped = repartition_and_group(with_pair_key, "pair")
        key_cols = ["pair.*"]
    else:
        grouped = repartition_by_row_count(rows, rows.count(), *CELL_KEY).groupBy(
            *CELL_KEY
        )
        key_cols = CELL_KEY
    cells = grouped.agg(
        F.max_by("stars", "rating_id").alias("stars"),
        last_fold.alias("last_fold"),
        F.get(
            F.array(*[F.max_by("stars", n) for n in out_of_fold_ids]), last_fold
        ).alias("spare_stars"),
        F.when(F.count("*") > 1, F.array(*map(F.count, out_of_fold_ids))).alias(
            "repeats"
        ),
    ).select(*key_cols, "stars", "last_fold", "spare_stars", "repeats")
    activity = user_totals.select("user_code", F.col("n_ratings").alias("activity"))
    cells = salted_join(cells, activity, "user_code", hot=hot_keys)

    folds = range(n_folds)
    joined = salted_join(cells, item_totals, "business_code", hot=hot_keys)
    joined = joined.withColumns(
        {f"stars_{n}": _training_stars(F.lit(n)) for n in folds}
    )
    joined = joined.withColumns(
        {f"ticks_{n}": to_fixed_point(f"stars_{n}") for n in folds}
    )
    # In stars, deviations are mostly small integers, which compress better than fixed-point values.
    deviations = [
        F.when(
            F.col(f"stars_{n}").isNotNull(),
            scaled_deviation(f"ticks_{n}", f"counts[{n}]", f"totals[{n}]")
            / RATING_SCALE_FACTOR,
        )
        for n in folds
    ]
    is_niche = [F.col("counts")[n].between(1, POPULARITY_THRESHOLD) for n in folds]
    return joined.select(
        *cells.columns,
        F.array(*deviations).alias("deviations"),
        F.array(*is_niche).alias("is_open"),
    )


def _scores(cells: DataFrame, n_folds: int, hot_keys: HotKeys) -> DataFrame:
    """Return each pair's ``n_neighbours`` and ``score`` in the ``fold`` where it needs scoring.

    A pair needs a neighbour score only in a fold that contains all of its ratings, and only if
    ``is_open`` is set for that fold.
    """

    def mask_deviations(condition_template: str) -> Column:
        masked_exprs = [
            f"if({condition_template.format(n)}, deviations[{n}], NULL)"
            for n in range(n_folds)
        ]
        return F.array(*map(F.expr, masked_exprs))

    needs_score = F.col("spare_stars").isNull() & F.get("is_open", "last_fold")
    target_cells = cells.filter(F.array_contains("is_open", True)).select(
        *CELL_KEY,
        "activity",
        F.when(needs_score, F.col("last_fold")).alias("asks_in"),
        mask_deviations("is_open[{}]").alias("xs"),
        needs_score.alias("asks"),
        F.lit(True).alias("rates"),
    )
    item_pairs, n_item_pairs = join_user_histories(
        target_cells, cells.drop("is_open"), hot_keys, ROW_WIDTH
    )
    stars = _training_stars(F.col("asks_in"))
    item_pairs = item_pairs.select(
        *CELL_KEY,
        "xs",
        "other_code",
        F.when(stars.isNotNull(), F.col("asks_in")).alias("asks_in"),
        stars.alias("stars"),
        F.coalesce(F.get("repeats", "asks_in"), F.lit(1)).alias("n_ratings"),
        mask_deviations("xs[{}] IS NOT NULL").alias("ys"),
    )
    # Partitioning by business compresses well, but hot businesses must be split to avoid skew.
    partition_cols = ["business_code", "piece"] if hot_keys else ["business_code"]
    if hot_keys:
        item_pairs = item_pairs.withColumn(
            "piece", F.when(hot_keys.match("business_code"), F.col("other_code"))
        )
    requested_folds = F.collect_set("asks_in").over(
        Window.partitionBy(*partition_cols, "other_code")
    )
    pairs_by_fold = (
        repartition_by_row_count(item_pairs, n_item_pairs, *partition_cols)
        .withColumn("folds", requested_folds)
        .withColumn("fold", F.explode("folds"))
        .withColumn("y", F.get("ys", "fold"))
        .withColumn("x", F.when(F.col("y").isNotNull(), F.get("xs", "fold")))
        .filter("y IS NOT NULL OR fold = asks_in")
    )
    weight = pearson_weight(
        "x", "y", Window.partitionBy(*partition_cols, "other_code", "fold")
    )
    neighbours = pairs_by_fold.withColumn("weight", weight).filter(
        "fold = asks_in AND weight > 0"
    )
    return compute_weighted_ratings(neighbours, "fold")
