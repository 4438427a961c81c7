"""Dictionary-encoded rating matrix for collaborative filtering.

Intermediate weights, neighbours and votes far outnumber the ratings, so they are keyed by 64-bit
codes, which take a quarter of an id's space in a shuffle. Only final results are decoded to ids.
Business codes preserve the sort order of their ids, so they can break ties in rankings.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.correlation import (
    RATING_SCALE_FACTOR,
    to_fixed_point,
    scaled_deviation,
)
from starweave.operators.numbering import code_book, short_key
from starweave.operators.skew import (
    HotKeys,
    hot_keys_from_counts,
    salted_join,
    semi_join,
)
from starweave.operators.stats import POPULARITY_THRESHOLD
from starweave.session import run_concurrently
from starweave.sources.scratch import materialize

CELL_KEY = ("user_code", "business_code")


@dataclass(frozen=True)
class RatingMatrix:
    """The sparse user-by-business matrix and its user and item statistics, as scratch tables.

    Build it once with :meth:`of` and reuse it for any number of requests. Repeated ratings of a
    pair all contribute to means and counts, while the cell holds only the latest rating's stars.
    """

    cells: DataFrame
    """Both codes, ``n_ratings``, ``stars``, their scaled ``deviation``, and ``activity``."""
    users: DataFrame
    """``user_id``, ``user_code``, ``user_mean`` and ``activity``, the user's number of ratings."""
    items: DataFrame
    """``business_id``, ``business_code``, ``item_mean`` and ``popularity``, its rating count."""
    hot: HotKeys
    """Hot keys: the ids and codes of users and businesses with very high rating counts."""

    @classmethod
    def of(cls, ratings: DataFrame) -> RatingMatrix:
        """Build the matrix from valid ratings. The input is scanned three times."""
        scaled_ratings = ratings.withColumn("ticks", to_fixed_point("stars"))
        n_ratings = F.count("*")
        scaled_sum = F.sum("ticks")
        mean = scaled_sum / RATING_SCALE_FACTOR / n_ratings
        users = scaled_ratings.groupBy("user_id").agg(
            mean.alias("user_mean"), n_ratings.alias("activity")
        )
        items = scaled_ratings.groupBy("business_id").agg(
            mean.alias("item_mean"),
            n_ratings.alias("popularity"),
            scaled_sum.alias("total_ticks"),
        )
        users, items = run_concurrently(
            ratings.sparkSession,
            partial(code_book, users, "user_code"),
            partial(code_book, items, "business_code", ordered_by="business_id"),
        )
        user_key, item_key = run_concurrently(
            ratings.sparkSession,
            partial(short_key, users, "user_id"),
            partial(short_key, items, "business_id"),
        )
        hot_keys = hot_keys_from_counts(
            *[users[key, "activity"] for key in ("user_id", "user_code", user_key)],
            *[
                items[key, "popularity"]
                for key in ("business_id", "business_code", item_key)
            ],
        )

        keyed_ratings = scaled_ratings.withColumns(
            {"user_id": user_key, "business_id": item_key}
        )
        deviation = scaled_deviation("ticks", "popularity", "total_ticks").alias(
            "deviation"
        )
        encoded = salted_join(
            keyed_ratings,
            items.withColumn("business_id", item_key),
            "business_id",
            hot=hot_keys,
        )
        encoded = encoded.select(
            "user_id", "rating_id", "business_code", "stars", deviation
        )
        keyed_users = users.withColumn("user_id", user_key)
        if hot_keys and not users.filter(hot_keys.match("user_id")).isEmpty():
            encoded = salted_join(encoded, keyed_users, "user_id", hot=hot_keys)
            group_keys = CELL_KEY
        else:
            # This join partitions the ratings by user, so the aggregation needs no extra shuffle.
            encoded = encoded.join(keyed_users, "user_id")
            group_keys = ("user_id", *CELL_KEY)
        latest_values = [
            F.max_by(name, "rating_id").alias(name) for name in ("stars", "deviation")
        ]
        cells = (
            encoded.groupBy(*group_keys, "activity")
            .agg(*latest_values, n_ratings.alias("n_ratings"))
            .select(*CELL_KEY, "n_ratings", "stars", "deviation", "activity")
        )
        return cls(
            materialize(cells, "cells"), users, items.drop("total_ticks"), hot_keys
        )

    def around(
        self, requests: DataFrame, popular_above: int = POPULARITY_THRESHOLD
    ) -> RatingMatrix:
        """Return a submatrix that gives identical predictions for a materialized request batch.

        It contains the cells of the requesting users and of every user who rated a requested
        business that is not popular. For a small batch, the matrix is scanned but not shuffled.
        """
        users, items = run_concurrently(
            requests.sparkSession,
            partial(materialize, semi_join(self.users, requests, "user_id"), "askers"),
            partial(
                materialize, semi_join(self.items, requests, "business_id"), "requested"
            ),
        )
        long_tail_items = items.filter(F.col("popularity") <= popular_above)
        raters = semi_join(self.cells, long_tail_items, "business_code", self.hot)
        relevant_users = materialize(
            raters.select("user_code").union(users.select("user_code")), "people"
        )
        cells = materialize(
            semi_join(self.cells, relevant_users, "user_code", self.hot), "cells"
        )
        return RatingMatrix(cells, users, items, self.hot)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the id columns of ``df`` with codes, dropping rows with an unseen id."""
        return self._translate(df, self._books())

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace the code columns of ``df`` with ids."""
        return self._translate(
            df, [mapping.select(*mapping.columns[::-1]) for mapping in self._books()]
        )

    def _books(self) -> list[DataFrame]:
        """Return the id-to-code mapping tables. ``other_*`` is the second business of a pair."""
        items = self.items.select("business_id", "business_code")
        other_items = items.toDF("other_id", "other_code")
        return [self.users.select("user_id", "user_code"), items, other_items]

    def _translate(self, df: DataFrame, mappings: list[DataFrame]) -> DataFrame:
        for mapping in mappings:
            source_col, target_col = mapping.columns
            if source_col in df.columns:
                columns = [
                    target_col if name == source_col else name for name in df.columns
                ]
                df = salted_join(df, mapping, source_col, hot=self.hot).select(*columns)
        return df

    @property
    def deviations(self) -> DataFrame:
        """Each business (``id``) as a vector of its raters' (``member``) scaled deviations."""
        return self.cells.select("business_code", "user_code", "deviation").toDF(
            "id", "member", "value"
        )
