"""Find the neighbours of a requested pair: the user's businesses that correlate with the requested one.

All functions operate on the matrix's encoded ids. ``pairs`` has distinct ``user_code`` and
``business_code``, and the user's ``activity``. There are two exact strategies for the weights:

per request
    Intersect the user's history with that of each rater of the business. The cost per request and
    rater is the length of the shorter history, so it suits businesses with few raters, and users
    with very long histories on either side.
per business
    Compute all weights of the business once, and look up the user's businesses. The cost is the
    total length of its raters' histories, so it suits a business with many ratings and requests.
    It needs fewer shuffles, and probes long histories instead of expanding them, so it also suits
    every unrated pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.correlation import pearson_weight
from starweave.operators.histories import join_user_histories
from starweave.operators.matrix import CELL_KEY, RatingMatrix
from starweave.operators.pearson import CODE_PAIR_KEY
from starweave.operators.sets import suffix_columns
from starweave.operators.skew import (
    find_hot_keys,
    salted_join,
    semi_join,
    repartition_by_row_count,
)
from starweave.sources.scratch import materialize

# Histories count as short if joining one to every rating and request yields at most this many rows per cell.
MAX_JOIN_ROWS_PER_CELL = 32


def get_co_ratings(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Return both ratings of every co-rater, for the business pairs that unrated ``pairs`` need."""
    co_ratings = _join_co_rater_histories(matrix, pairs).selectExpr(
        *CODE_PAIR_KEY,
        "rater AS user_code",
        "rater_stars AS stars",
        "rater_other_stars AS other_stars",
    )
    return co_ratings.distinct()


def find_positive_neighbours(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """For each unrated pair, return every ``other_code`` the user rated that has a positive ``weight``.

    ``stars`` and ``n_ratings`` are the user's for that other business. Uses the per-request strategy.
    """
    return (
        _join_co_rater_histories(matrix, pairs)
        .groupBy(*CELL_KEY, "other_code", "stars", "n_ratings")
        .agg(pearson_weight("x", "y").alias("weight"))
        .filter("weight > 0")
    )


def find_positive_neighbours_per_business(
    matrix: RatingMatrix, pairs: DataFrame
) -> DataFrame:
    """Return the same rows as :func:`find_positive_neighbours`, computed per business. Pairs may be rated."""
    raters = semi_join(matrix.cells, pairs, "business_code", matrix.hot)
    business_users = raters.selectExpr(
        *CELL_KEY, "activity", "deviation AS x"
    ).unionByName(pairs.select(*CELL_KEY, "activity"), allowMissingColumns=True)
    business_users = materialize(business_users, "raters-and-askers")
    hot_keys = find_hot_keys(business_users, "business_code")
    is_rater = F.col("x").isNotNull()
    role_flags = {"asks": ~is_rater, "rates": is_rater}
    joined, n_joined = join_user_histories(
        business_users.withColumns(role_flags), matrix.cells, matrix.hot
    )
    joined = joined.select(
        "business_code",
        "x",
        F.when(~is_rater, F.struct("user_code", "stars", "n_ratings")).alias("asker"),
        F.when(is_rater, F.col("deviation")).alias("y"),
        "other_code",
    )
    weight = pearson_weight("x", "y").alias("weight")

    def aggregate_neighbours(df: DataFrame, *partition_cols: str) -> DataFrame:
        """Compute each pair's weight and collect its requesters, who are few unless both businesses are hot."""
        grouped = repartition_by_row_count(df, n_joined, *partition_cols).groupBy(
            *partition_cols, "other_code"
        )
        weights = grouped.agg(weight, F.collect_list("asker").alias("askers")).filter(
            "weight > 0"
        )
        return weights.select(
            *CODE_PAIR_KEY, F.explode("askers").alias("asker"), "weight"
        )

    if not hot_keys:
        neighbours = aggregate_neighbours(joined, "business_code")
    else:
        is_hot = hot_keys.match("business_code")
        both_hot = (
            is_hot & matrix.hot.match("other_code") if matrix.hot else F.lit(False)
        )
        bucketed = joined.filter(~both_hot).withColumn(
            "piece", F.when(is_hot, F.col("other_code"))
        )
        weights = joined.filter(both_hot & is_rater).groupBy(*CODE_PAIR_KEY).agg(weight)
        requesters = joined.filter(both_hot & ~is_rater).select(*CODE_PAIR_KEY, "asker")
        neighbours = aggregate_neighbours(
            bucketed, "business_code", "piece"
        ).unionByName(
            salted_join(
                requesters, weights.filter("weight > 0"), CODE_PAIR_KEY, hot=matrix.hot
            )
        )
    return neighbours.select(
        "asker.user_code", *CODE_PAIR_KEY, "asker.stars", "asker.n_ratings", "weight"
    )


def has_short_histories(matrix: RatingMatrix, pairs: DataFrame) -> bool:
    """Return whether the per-business join for all pairs stays within the row budget per matrix cell."""
    cells = matrix.cells.select(
        "activity", F.lit(MAX_JOIN_ROWS_PER_CELL).alias("budget")
    )
    join_costs = cells.union(pairs.select("activity", F.lit(0)))
    return join_costs.agg(F.expr("zeroifnull(sum(budget - activity)) >= 0")).first()[0]


def split_by_cost(
    matrix: RatingMatrix, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``pairs`` into those that are cheaper per request and those that are cheaper per business.

    ``pairs`` also has ``known_stars``, which is null for an unrated pair.
    """
    if has_short_histories(matrix, pairs):
        return pairs.limit(0), pairs
    rater_stats = matrix.cells.groupBy("business_code").agg(
        F.sum("activity").alias("summed_activity"),
        F.avg("activity").alias("mean_activity"),
    )
    with_costs = materialize(
        salted_join(pairs, rater_stats, "business_code", hot=matrix.hot), "costs"
    )
    # A history longer than those of all other raters combined is never worth expanding.
    is_expandable = F.expr(
        "activity <= summed_activity - if(known_stars IS NULL, 0, activity)"
    )
    demand = (
        with_costs.filter(is_expandable)
        .groupBy("business_code")
        .agg(F.sum("activity").alias("demand"))
    )
    routed = salted_join(
        with_costs, demand, "business_code", "left", matrix.hot
    ).select(
        *pairs.columns,
        (is_expandable & F.expr("mean_activity <= demand")).alias("per_business"),
    )
    routed = materialize(routed, "routes")
    per_request = routed.filter("NOT per_business")
    per_business = routed.filter("per_business")
    return per_request.select(*pairs.columns), per_business.select(*pairs.columns)


def count_neighbours_of_rated(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Compute each rated pair's ``n_neighbours`` per request, without enumerating the neighbours.

    The user is a co-rater of the business and every other business they rated. If they are the only
    one, the weight is positive exactly when their two deviations have the same sign. Their businesses
    are therefore counted by sign, and the count is corrected for those with additional co-raters.
    """
    if pairs.isEmpty():
        return pairs.select(*CELL_KEY, F.lit(0).cast("bigint").alias("n_neighbours"))
    signed_cells = matrix.cells.selectExpr(
        *CELL_KEY, "deviation AS own_x", "signum(deviation) AS sign"
    )
    sign_counts = signed_cells.groupBy("user_code", "sign").agg(
        F.expr("if(sign = 0, 0, count(*) - 1) AS n")
    )
    rated_pairs = materialize(
        pairs.join(signed_cells, list(CELL_KEY)), "rated-requests"
    )
    base_counts = salted_join(rated_pairs, sign_counts, ["user_code", "sign"]).select(
        *CELL_KEY, "n"
    )

    stack_user_as_rater = (
        "stack(2, rater, x, y, user_code, own_x, own_y) AS (rater, x, y)"
    )
    already_counted = F.count_if(F.expr("rater = user_code AND x * y > 0"))
    corrections = (
        _join_co_rater_histories(matrix, rated_pairs, "own_x")
        .selectExpr(*CELL_KEY, "other_code", stack_user_as_rater)
        .distinct()
        .groupBy(*CELL_KEY, "other_code")
        .agg(
            ((pearson_weight("x", "y") > 0).cast("bigint") - already_counted).alias("n")
        )
    )
    counts = base_counts.unionByName(corrections.drop("other_code"))
    return counts.groupBy(*CELL_KEY).agg(F.sum("n").alias("n_neighbours"))


def _join_co_rater_histories(
    matrix: RatingMatrix, pairs: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per pair, other ``rater`` of its business, and ``other_code`` both users rated.

    ``x`` and ``y`` are the rater's deviations for the requested and the other business. ``stars``,
    ``n_ratings`` and the deviation ``own_y`` are the user's for the other business.
    """
    raters = matrix.cells.selectExpr(
        "business_code",
        "user_code AS rater",
        "activity AS rater_activity",
        "stars AS rater_stars",
        "deviation AS x",
    )
    passthrough_cols = ("business_code", "rater_stars", "x", *extra_cols)
    user_pairs = (
        salted_join(
            raters,
            pairs.select(*CELL_KEY, "activity", *extra_cols),
            "business_code",
            hot=matrix.hot,
        )
        .filter("user_code != rater")
        .withColumn("walks_own", F.col("activity") <= F.col("rater_activity"))
        .selectExpr(
            "if(walks_own, user_code, rater) AS user_code_1",
            "if(walks_own, rater, user_code) AS user_code_2",
            "walks_own",
            *passthrough_cols,
        )
    )
    # Side 1 is the shorter history. Each of its businesses is looked up in the longer one.
    histories = matrix.cells.withColumnRenamed("business_code", "other_code")
    shorter, longer = (suffix_columns(histories, side, "other_code") for side in (1, 2))
    expanded = salted_join(shorter, user_pairs, "user_code_1", hot=matrix.hot)
    candidates = expanded.filter("other_code != business_code")
    return salted_join(
        candidates, longer, ["user_code_2", "other_code"], hot=matrix.hot
    ).selectExpr(
        "if(walks_own, user_code_1, user_code_2) AS user_code",
        "other_code",
        "if(walks_own, stars_1, stars_2) AS stars",
        "if(walks_own, n_ratings_1, n_ratings_2) AS n_ratings",
        "if(walks_own, deviation_1, deviation_2) AS own_y",
        "if(walks_own, user_code_2, user_code_1) AS rater",
        "if(walks_own, stars_2, stars_1) AS rater_other_stars",
        "if(walks_own, deviation_2, deviation_1) AS y",
        *passthrough_cols,
    )
