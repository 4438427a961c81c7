"""Build, join and validate the four features of the rating model."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.numbers import is_finite
from starweave.operators.skew import find_hot_keys, salted_join, semi_join
from starweave.operators.stats import (
    unpivot_ids,
    compute_global_mean,
    compute_user_mean_ratings,
    count_rows_per_user,
)
from starweave.schemas import PAIR_KEY
from starweave.session import run_concurrently
from starweave.sources.scratch import materialize
from starweave.sources.writers import write_table

# The model's inputs, in order.
FEATURES = ("user_average", "n_user_review", "business_average", "n_business_review")
AVERAGES = ("user_average", "business_average")

# How to handle a user or business with missing features: impute defaults, or fail the query.
OnMissing = Literal["fill", "error"]

MISSING_FEATURES_SCHEMA = (
    "source string, n_lines bigint, n_no_user bigint, n_no_business bigint, "
    "first_user_id string, first_business_id string"
)


class MissingFeaturesError(ValueError):
    """Raised when ratings or requests reference a user or business without features."""


def user_features_from_reviews(ratings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the mean rating and review count of each user with both ratings and reviews."""
    return compute_user_mean_ratings(ratings).join(
        count_rows_per_user(reviews), "user_id"
    )


def user_features_by_fold(
    ratings: DataFrame, reviews: DataFrame, n_folds: int
) -> DataFrame:
    """Like :func:`user_features_from_reviews`, plus each user's out-of-fold mean ratings.

    Folds are given by :func:`assign_pair_fold`. The ``fold_averages`` are computed in the same
    aggregation, and are null where the user has no rating outside the fold.
    """
    if n_folds < 2:
        raise ValueError(f"at least two folds are needed, not {n_folds}")
    out_of_fold_means = [
        F.avg(F.when(assign_pair_fold(n_folds) != n, F.col("stars")))
        for n in range(n_folds)
    ]
    means = ratings.groupBy("user_id").agg(
        F.avg("stars").alias("user_average"),
        F.array(*out_of_fold_means).alias("fold_averages"),
    )
    return means.join(count_rows_per_user(reviews), "user_id")


def assign_pair_fold(n_folds: int) -> Column:
    """Return a rating's fold. Repeated ratings of a pair share a fold to prevent target leakage."""
    return F.pmod(F.hash(*PAIR_KEY), F.lit(n_folds))


def user_features_from_profiles(ratings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the profile average and rating count of each user with both an account and ratings."""
    return _account_averages(accounts).join(count_rows_per_user(ratings), "user_id")


def business_features(businesses: DataFrame) -> DataFrame:
    """Return the listed average rating and review count of each business that has both."""
    return businesses.filter(
        is_finite("stars") & F.col("review_count").isNotNull()
    ).select(
        "business_id",
        F.col("stars").alias("business_average"),
        F.col("review_count").alias("n_business_review"),
    )


def _account_averages(accounts: DataFrame) -> DataFrame:
    valid_accounts = accounts.filter(is_finite("average_stars"))
    return valid_accounts.select(
        "user_id", F.col("average_stars").alias("user_average")
    )


@dataclass(frozen=True)
class FeatureTables:
    """User and business feature tables, and the global mean used to impute missing averages.

    Training and scoring use the same joins and imputation, which prevents training/serving skew.
    """

    users: DataFrame
    businesses: DataFrame
    fill_mean: float | None
    on_missing: OnMissing = "fill"
    n_folds: int | None = None
    """If set, ``users`` comes from :func:`user_features_by_fold` with this many folds."""
    for_short_lists: bool = False
    """Whether no user has many rows. If so, the joins keep each user's rows co-located."""

    def __post_init__(self) -> None:
        if self.on_missing not in get_args(OnMissing):
            raise ValueError(
                f"on_missing must be 'fill' or 'error', not {self.on_missing!r}"
            )

    @classmethod
    def from_profiles(
        cls, ratings: DataFrame, accounts: DataFrame, businesses: DataFrame
    ) -> FeatureTables:
        """Build the tables with :func:`user_features_from_profiles`, as used by the hybrid model."""
        return cls._build(
            ratings, user_features_from_profiles(ratings, accounts), businesses
        )

    @classmethod
    def from_reviews(
        cls,
        ratings: DataFrame,
        reviews: DataFrame,
        businesses: DataFrame,
        n_folds: int | None = None,
    ) -> FeatureTables:
        """Build the tables with :func:`user_features_from_reviews`, which needs no user accounts.

        A training row's label then leaks into its user's average, so the trees overfit to that
        feature. With ``n_folds``, they are trained on the out-of-fold average instead.
        """
        if n_folds is None:
            return cls._build(
                ratings, user_features_from_reviews(ratings, reviews), businesses
            )
        users = user_features_by_fold(ratings, reviews, n_folds)
        return replace(cls._build(ratings, users, businesses), n_folds=n_folds)

    @classmethod
    def _build(
        cls, ratings: DataFrame, users: DataFrame, businesses: DataFrame
    ) -> FeatureTables:
        field_values = run_concurrently(
            ratings.sparkSession,
            lambda: materialize(users, "user-features"),
            lambda: materialize(business_features(businesses), "business-features"),
            lambda: compute_global_mean(ratings),
        )
        return cls(*field_values)

    def around(self, requests: DataFrame) -> FeatureTables:
        """Filter the feature tables to the ids in a materialized batch of requests."""
        users = semi_join(self.users, requests, "user_id")
        businesses = semi_join(self.businesses, requests, "business_id")
        return replace(self, users=users, businesses=businesses)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the four features to ratings or requests. ``df`` is read twice.

        Depending on ``on_missing``, an id without features gets the global mean and a count of 0,
        or fails the query.
        """
        return self._joined(df).select(*df.columns, *self._filled())

    def attach_for_training(self, ratings: DataFrame) -> DataFrame:
        """Like :meth:`attach`, but use the out-of-fold ``user_average`` if ``n_folds`` is set.

        A user with no out-of-fold ratings gets the global mean and is not treated as missing.
        """
        if self.n_folds is None:
            return self.attach(ratings)
        out_of_fold_mean = F.get("fold_averages", assign_pair_fold(self.n_folds))
        has_features = F.col("user_average").isNotNull()
        average = F.when(
            has_features, F.coalesce(out_of_fold_mean, F.lit(self.fill_mean))
        )
        joined = self._joined(ratings).withColumn("user_average", average)
        return joined.select(*ratings.columns, *self._filled())

    def gaps(self, ratings: DataFrame, requests: DataFrame) -> DataFrame:
        """Summarize missing features per source as :data:`MISSING_FEATURES_SCHEMA` rows.

        An extra column, ``first_lacks``, names the feature missing from the first affected row.
        That is the row with the lowest ``rating_id`` or ``request_id``, or with the lowest user and
        business ids if the source has no such column.
        """

        def summarize_missing(source: str, df: DataFrame, order_col: str) -> DataFrame:
            order_cols = [order_col] if order_col in df.columns else []
            user_missing, business_missing = (F.col(name).isNull() for name in AVERAGES)
            missing_feature = (
                F.when(user_missing, AVERAGES[0])
                .when(business_missing, AVERAGES[1])
                .alias("lacks")
            )
            first_missing = F.min(
                F.when(
                    missing_feature.isNotNull(),
                    F.struct(*order_cols, *PAIR_KEY, missing_feature),
                )
            )
            return self._joined(df.select(*order_cols, *PAIR_KEY)).agg(
                F.lit(source).alias("source"),
                F.count("*").alias("n_lines"),
                F.count_if(user_missing).alias("n_no_user"),
                F.count_if(business_missing).alias("n_no_business"),
                *[
                    first_missing[name].alias(f"first_{name}")
                    for name in (*PAIR_KEY, "lacks")
                ],
            )

        requests_summary = summarize_missing("requests", requests, "request_id")
        return summarize_missing("ratings", ratings, "rating_id").union(
            requests_summary
        )

    def checked(
        self,
        ratings: DataFrame,
        requests: DataFrame,
        on_missing: OnMissing,
        report_path: str | None = None,
    ) -> FeatureTables:
        """Return a copy of these tables with the given ``on_missing`` policy.

        With "error", both sources are validated eagerly, before any training. The :meth:`gaps`
        summary is written to ``report_path`` if given, and any missing feature raises
        :class:`MissingFeaturesError`.
        """
        tables = replace(self, on_missing=on_missing)
        if on_missing == "error":
            summary = self.gaps(ratings, requests)
            errors = [
                f"no {row.first_lacks} for ({row.first_user_id}, {row.first_business_id}): of "
                f"{row.n_lines} {row.source}, {row.n_no_user} lack the features of their user and "
                f"{row.n_no_business} those of their business"
                for row in sorted(
                    (
                        write_table(summary, report_path) if report_path else summary
                    ).collect()
                )
                if row.first_lacks
            ]
            if errors:
                raise MissingFeaturesError("; ".join(errors))
        return tables

    def _filled(self) -> list[Column]:
        def get_fallback(name: str) -> Column:
            if self.on_missing == "error":
                return F.raise_error(
                    F.format_string(f"no {name} for (%s, %s)", *PAIR_KEY)
                )
            return F.lit(self.fill_mean if name in AVERAGES else 0)

        return [F.coalesce(name, get_fallback(name)).alias(name) for name in FEATURES]

    def _joined(self, df: DataFrame) -> DataFrame:
        hot_keys = find_hot_keys(df, *PAIR_KEY)
        if self.for_short_lists:
            joined = salted_join(df, self.businesses, "business_id", "left", hot_keys)
            return joined.join(self.users, "user_id", "left")
        joined = salted_join(df, self.users, "user_id", "left", hot_keys)
        return salted_join(joined, self.businesses, "business_id", "left", hot_keys)


def assemble_features(df: DataFrame) -> DataFrame:
    """Add ``features``: the four values in model order, unscaled, without ids or label."""
    return df.withColumn(
        "features", F.array(*[F.col(name).cast("double") for name in FEATURES])
    )


def audit_missing_features(
    ratings: DataFrame,
    requests: DataFrame,
    reviews: DataFrame,
    accounts: DataFrame,
    businesses: DataFrame,
) -> DataFrame:
    """Return each ``id`` whose features would be imputed, with ``n_rows`` per source and problem.

    All five tables are counted per id in a single aggregation, which avoids joins.
    """

    def select_ids(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"))

    tables = {
        "ratings": unpivot_ids(ratings),
        "requests": unpivot_ids(requests),
        "reviews": select_ids(reviews, "user"),
        "account": select_ids(_account_averages(accounts), "user"),
        "listing": select_ids(business_features(businesses), "business"),
    }
    required_tables = {
        "ratings": "user",
        "reviews": "user",
        "account": "user",
        "listing": "business",
    }

    tagged = [df.withColumn("table", F.lit(name)) for name, df in tables.items()]
    all_ids = reduce(lambda acc, df: acc.unionByName(df), tagged)
    counts = all_ids.groupBy("kind", "id").agg(
        *[F.count_if(F.col("table") == name).alias(name) for name in tables]
    )
    problems = [
        F.when((F.col("kind") == kind) & (F.col(name) == 0), f"no_{name}")
        for name, kind in required_tables.items()
    ]
    return (
        counts.withColumn("problem", F.explode(F.array(*problems)))
        .unpivot(["problem", "id"], ["ratings", "requests"], "source", "n_rows")
        .filter(F.col("problem").isNotNull() & (F.col("n_rows") > 0))
        .select("source", "problem", "id", "n_rows")
    )
