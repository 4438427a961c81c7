"""Skew-aware join of a business's users to the other businesses they rated.

A *visit* is a (user, business) row used to compute that business's weights. The user is a
requester (``asks``), a rater (``rates``), or both. Another business is relevant only if it is in
both a requester's and a rater's history. A history that is longer than all its counterparts'
combined is therefore probed for their businesses by key instead of being scanned in full, so a
highly active user costs no more than the users they are compared with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.operators.matrix import CELL_KEY
from starweave.operators.skew import HotKeys, salted_join, tiled_join
from starweave.sources.scratch import materialize

# Histories with up to this many ratings are always scanned in full.
SHORT_HISTORY = 256


def join_user_histories(
    visits: DataFrame, cells: DataFrame, hot: HotKeys, width: int = 1
) -> tuple[DataFrame, int]:
    """Join each visit to the potentially relevant ``other_code`` values in its user's history.

    Returns the joined rows and their estimated count. Both inputs must be materialized and have
    both code columns and the user's ``activity``. Their other columns are preserved; to account
    for them, each row is counted as ``width`` narrow rows.
    """
    is_long = F.col("activity") > SHORT_HISTORY
    histories = cells.withColumnRenamed("business_code", "other_code")

    def join_full_histories(df: DataFrame, n_rows: int) -> DataFrame:
        sides = df.drop("activity"), histories.drop("activity")
        return tiled_join(*sides, "user_code", width * n_rows).filter(
            "other_code != business_code"
        )

    n_short, n_long = _sum_costs_by_group(visits, "activity", is_long)
    if not n_long:
        return join_full_histories(visits, n_short), width * n_short

    long_visits = materialize(
        _with_required_activity(visits, visits.filter(is_long), hot), "long-visits"
    )
    use_lookup = F.col("activity") > F.col("demand")
    n_scanned, n_lookups = _sum_costs_by_group(
        long_visits, "least(activity, demand)", use_lookup
    )
    scan_visits = visits.filter(~is_long).unionByName(
        long_visits.filter(~use_lookup).drop("demand")
    )
    joined = join_full_histories(scan_visits, n_short + n_scanned)
    if n_lookups:
        lookup_visits = long_visits.filter(use_lookup).drop("activity", "demand")
        lookup_keys = _expand_lookup_keys(lookup_visits, scan_visits, histories, hot)
        matches = salted_join(
            lookup_keys, histories.filter(is_long), ["user_code", "other_code"]
        )
        matches = matches.drop("activity").dropDuplicates([*CELL_KEY, "other_code"])
        joined = joined.unionByName(salted_join(matches, lookup_visits, CELL_KEY))
    return joined, width * (n_short + n_scanned + n_lookups)


def _sum_costs_by_group(
    visits: DataFrame, cost_sql: str, condition: Column
) -> tuple[int, int]:
    """Sum ``cost_sql`` over the visits where ``condition`` is false, then where it is true."""
    sums = [
        F.zeroifnull(F.sum(F.when(predicate, F.expr(cost_sql))))
        for predicate in (~condition, condition)
    ]
    return tuple(visits.agg(*sums).first())


def _with_required_activity(
    visits: DataFrame, selected_visits: DataFrame, hot: HotKeys
) -> DataFrame:
    """Add ``demand`` to each selected visit: the total activity of the visits it is compared with.

    Of any two visits that are compared, at most one can therefore have ``activity > demand``.
    """
    totals = visits.groupBy("business_code").agg(
        F.expr("sum(if(asks, activity, 0)) AS of_askers"),
        F.expr("sum(if(rates, activity, 0)) AS of_raters"),
        F.expr("sum(activity) AS of_all"),
    )
    demand_sql = (
        "if(asks, if(rates, of_all - activity, of_raters), of_askers) AS demand"
    )
    return salted_join(selected_visits, totals, "business_code", hot=hot).selectExpr(
        *selected_visits.columns, demand_sql
    )


def _expand_lookup_keys(
    lookup_visits: DataFrame, scan_visits: DataFrame, histories: DataFrame, hot: HotKeys
) -> DataFrame:
    """Pair each lookup visit's codes with every ``other_code`` in its counterparts' histories."""
    lookup_users = lookup_visits.selectExpr(
        "business_code",
        "user_code AS seeker",
        "asks AS needs_raters",
        "rates AS needs_askers",
    )
    counterparts = salted_join(
        scan_visits.select(*CELL_KEY, "asks", "rates"),
        lookup_users,
        "business_code",
        hot=hot,
    )
    counterparts = counterparts.filter(
        "needs_raters AND rates OR needs_askers AND asks"
    )
    counterparts = materialize(counterparts.select(*CELL_KEY, "seeker"), "guides")
    joined = tiled_join(
        counterparts, histories.select("user_code", "other_code"), "user_code"
    )
    return joined.filter("other_code != business_code").selectExpr(
        "seeker AS user_code", "business_code", "other_code"
    )
