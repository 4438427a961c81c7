"""Test collaborative filtering and the hybrid blend against hand-computed cases and brute force."""

import math
import random

import pytest

import starweave
from starweave.operators import item_cf, pearson
from starweave.operators.item_cf import PredictionRule
from starweave.operators.matrix import RatingMatrix
from tests import brute_force
from tests.support import assert_same_rows, make_df, make_ratings_df, collect_tuples

PAIRS_SCHEMA = "user_id string, business_id string"

WORKED_EXAMPLE_RATINGS = {
    "T": {"u1": 5, "u2": 1, "u3": 3},
    "A": {"u1": 4, "u2": 2, "q": 3},
    "B": {"u1": 5, "u2": 2, "q": 5},
    "C": {"u1": 1, "u2": 4, "q": 1},
    "D": {"u3": 4},
    "E": {"v1": 5, "v2": 1},
    "F": {"v1": 4, "v3": 3},
    "N": {"p1": 1} | {f"p{n}": 4 for n in range(2, 21)},
    "P": {"p1": 1} | {f"p{n}": 4 for n in range(2, 22)},
}
WEIGHT_T_B = 6 / math.sqrt(8 * 5)


def make_rating_matrix(spark, stars_by_business):
    triples = [
        (u, b, float(s))
        for b, stars_by_user in stars_by_business.items()
        for u, s in stars_by_user.items()
    ]
    return RatingMatrix.of(make_ratings_df(spark, triples))


@pytest.fixture(scope="module")
def worked(spark):
    return make_rating_matrix(spark, WORKED_EXAMPLE_RATINGS)


def random_triples(seed):
    rng = random.Random(seed)
    fractional_stars = [0.1, 0.2, 0.3, 1.1, 3.7]
    pairs = [(f"u{rng.randrange(12)}", f"b{rng.randrange(70)}") for _ in range(260)]
    pairs += [(user, f"b{n}") for user in ("x", "y") for n in range(50)]
    return [(*pair, rng.choice(fractional_stars)) for pair in pairs]


def test_pearson_weights_for_requested_pairs(spark, worked):
    expected = [
        ("T", "A", 2, 1.0),
        ("T", "B", 2, WEIGHT_T_B),
        ("B", "T", 2, WEIGHT_T_B),
        ("T", "C", 2, 0.0),
        ("T", "D", 1, 0.0),
        ("A", "D", 0, 0.0),
        ("A", "unknown", 0, 0.0),
        ("E", "F", 1, 1.0),
    ]
    pairs_df = make_df(
        spark, [row[:2] for row in expected * 2], "business_id string, other_id string"
    )
    assert_same_rows(pearson.pearson_weights(worked, pairs_df), expected)


def test_prediction_rules_and_boundary_cases(spark, worked):
    expected = [
        ("new", "Z", None, PredictionRule.BOTH_UNSEEN, 2.5),
        ("q", "Z", None, PredictionRule.BUSINESS_UNSEEN, 3.0),
        ("new", "B", None, PredictionRule.USER_UNSEEN, 4.0),
        ("p1", "P", 1.0, PredictionRule.POPULAR_BUSINESS, 81 / 21),
        ("p1", "N", 1.0, PredictionRule.ALREADY_RATED, 1.0),
        ("u3", "C", None, PredictionRule.TOO_FEW_NEIGHBOURS, 3.5),
        ("u3", "A", None, PredictionRule.TOO_FEW_NEIGHBOURS, 3.5),
        ("u3", "A", None, PredictionRule.TOO_FEW_NEIGHBOURS, 3.5),
        (
            "q",
            "T",
            None,
            PredictionRule.WEIGHTED,
            (3 + 5 * WEIGHT_T_B) / (1 + WEIGHT_T_B),
        ),
    ]
    predictions_df = item_cf.predict_item_cf(
        worked, make_df(spark, [row[:2] for row in expected], PAIRS_SCHEMA)
    )
    assert_same_rows(
        predictions_df, [(*row[:3], row[3].value, row[4]) for row in expected]
    )


def test_thresholds_and_default_are_configurable(spark, worked):
    requests_df = make_df(spark, [("new", "Z"), ("p1", "P"), ("u3", "A")], PAIRS_SCHEMA)
    options = {"popular_above": 500, "min_neighbours": 1, "default": 3}
    predictions_df = item_cf.predict_item_cf(worked, requests_df, **options).select(
        "user_id", "prediction"
    )
    assert dict(collect_tuples(predictions_df)) == {"new": 3.0, "p1": 1.0, "u3": 3.0}


def test_accepts_unvalidated_dataframes_without_ordering_column(spark):
    rows = [("u", "b", 5), ("u", "b", 2), ("u", "c", None), (None, "b", 1)]
    ratings_df = make_df(spark, rows, f"{PAIRS_SCHEMA}, stars int")
    requests_df = make_df(spark, [("u", "b"), ("u", "c"), ("u", None)], PAIRS_SCHEMA)
    predictions_df = starweave.predict_item_cf(ratings_df, requests_df)
    assert_same_rows(
        predictions_df.select("business_id", "prediction"), [("b", 5.0), ("c", 3.5)]
    )


def test_weight_sign_is_exact_for_stars_not_representable_as_doubles(spark):
    triples = random_triples(seed=1)
    weights = collect_tuples(
        pearson.pearson_weights(RatingMatrix.of(make_ratings_df(spark, triples)))
    )
    expected = [row for row in brute_force.pearson_weights(triples) if row[0] < row[1]]
    assert_same_rows(weights, expected)
    assert {row[:2] for row in weights if row[3] > 0} == {
        row[:2] for row in expected if row[3] > 0
    }


def test_constant_ratings_have_zero_variance_with_repeating_decimals(spark):
    constant_ratings = {
        business: {f"u{n}": 10 / 3 for n in range(37)} for business in "AB"
    }
    assert collect_tuples(
        pearson.pearson_weights(make_rating_matrix(spark, constant_ratings))
    ) == [("A", "B", 37, 0.0)]


def test_long_user_history_is_not_expanded_per_request(spark):
    """One user has 40,000 ratings and 40,000 prediction requests: 1.6 billion combinations."""
    ratings_df = spark.range(40_000).selectExpr(
        "id AS rating_id",
        """stack(4, 'huge', 'rated' || id, 1D, 'v' || id, 'rated' || id, 5D,
                    'v' || id, 'asked' || id, 5D, 'w' || id, 'asked' || id, 1D)
           AS (user_id, business_id, stars)""",
    )
    requests_df = spark.range(40_000).selectExpr(
        "'huge' AS user_id", "'asked' || id AS business_id"
    )
    predictions_df = item_cf.predict_item_cf(
        RatingMatrix.of(ratings_df), requests_df, min_neighbours=1
    )
    assert collect_tuples(predictions_df.groupBy("rule", "prediction").count()) == [
        (PredictionRule.WEIGHTED, 1.0, 40_000)
    ]
