"""Feature importances and Shapley value explanations for the rating model."""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.literals import create_literal_df
from starweave.operators.boosting import RatingModel, TrainingSet
from starweave.operators.features import FEATURES
from starweave.operators.skew import salted_join


def feature_importance(model: RatingModel, training: TrainingSet) -> DataFrame:
    """Return the ``importance`` of each ``feature``; see :meth:`RatingModel.importances`."""
    importances = model.importances(training)
    return create_literal_df(
        training.cells.sparkSession,
        [
            (name, index, training.n_rows, importances[name])
            for index, name in enumerate(FEATURES)
        ],
        "feature string, feature_index int, n_train bigint, importance double",
    )


def median_features(df: DataFrame) -> dict[str, float]:
    """Return the approximate median of each feature, or 0 if ``df`` is empty."""
    medians = [
        F.zeroifnull(F.percentile_approx(name, 0.5)).alias(name) for name in FEATURES
    ]
    return df.agg(*medians).first().asDict()


def explain_predictions(
    model: RatingModel, df: DataFrame, baseline: dict[str, float]
) -> DataFrame:
    """Add ``base_value``, one ``<feature>_contribution`` per feature, and their sum ``prediction``.

    The base value is the model's output for the ``baseline`` features. A contribution is the
    feature's exact Shapley value: the change in output when it is switched from its baseline to
    its actual value, averaged over all permutations of the four features. The 16 coalitions are
    scored once per distinct feature vector. ``df`` is read twice.
    """
    coalitions = [
        _shapley_coalitions(coalition, baseline)
        for size in range(len(FEATURES) + 1)
        for coalition in combinations(FEATURES, size)
    ]
    distinct_features = df.select(*FEATURES).distinct()
    coalition_rows = distinct_features.select(
        F.struct(*FEATURES).alias("actual"), F.inline(F.array(*coalitions))
    )

    output = F.col("output")
    n_actual = F.col("n_actual")
    agg_exprs = {"base_value": F.max(F.when(n_actual == 0, output))}
    for index, name in enumerate(FEATURES):
        agg_exprs[f"{name}_contribution"] = F.sum(output * F.get("shares", index))
    agg_exprs["prediction"] = F.max(F.when(n_actual == len(FEATURES), output))
    explanations = (
        model.score(coalition_rows, "output")
        .groupBy(*[F.col(f"actual.{name}").alias(name) for name in FEATURES])
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    return salted_join(df, explanations, FEATURES).select(*df.columns, *agg_exprs)


def _shapley_coalitions(
    coalition: tuple[str, ...], baseline: dict[str, float]
) -> Column:
    """Build a struct of one coalition's feature values and its signed Shapley weight per feature.

    Features in ``coalition`` keep their actual values; the others take their ``baseline`` values.
    """
    n = len(FEATURES)
    values, weights = [], []
    for name in FEATURES:
        value = F.col(name) if name in coalition else F.lit(baseline[name])
        values.append(value.cast("double").alias(name))
        n_other_members = len(set(coalition) - {name})
        weights.append(
            (1 if name in coalition else -1) / (n * comb(n - 1, n_other_members))
        )
    return F.struct(
        *values, F.lit(weights).alias("shares"), F.lit(len(coalition)).alias("n_actual")
    )
