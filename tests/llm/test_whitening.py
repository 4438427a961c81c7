"""Whitening matches a reference built on integer matrix arithmetic. All vectors are synthetic."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starweave.llm.bit_planes import LIMB_BITS, cross_products
from starweave.llm.whitening import (
    QuantizationGrid,
    exact_scatter,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.support import collect_dicts, add_conflicting_columns
from tests.support import make_df

GRID = QuantizationGrid(scale=64, offset=1_000_000)


def make_embeddings_df(spark, vectors):
    df = make_df(
        spark, list(enumerate(vectors)), "vec_id bigint, embedding array<double>"
    )
    return df.repartition(3)


def make_correlated_vectors(n_vectors, n_dimensions):
    rng = np.random.default_rng(n_vectors)
    return rng.normal(size=(n_vectors, n_dimensions)) @ rng.normal(
        size=[n_dimensions] * 2
    )


def scaled_deviations(vectors, grid):
    """Return ``n * point - column_sums`` per quantized point, as arbitrary-precision integers."""
    points = [
        [math.floor(grid.scale * c) + grid.offset for c in vector] for vector in vectors
    ]
    points = np.array(points, object)
    return len(points) * points - points.sum(axis=0)


def expected_whitening(vectors, grid, n_components):
    """Return deviations, whitened values (up to sign) and explained variance ratios, using SVD."""
    scaled = scaled_deviations(vectors, grid)
    left_vectors, singular_values, _ = np.linalg.svd(
        scaled.astype(float), full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    whitened = left_vectors[:, :n_components] * len(vectors) ** 0.5
    return (
        (scaled * scaled).sum(axis=1).tolist(),
        whitened,
        variance_ratios[:n_components],
    )


def assert_equal_up_to_sign(actual, expected):
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-8
    )


@settings(deadline=None, max_examples=40)
@given(st.integers(1, 200), st.integers(1, 5), st.integers(1, 62))
def test_popcounts_give_exact_cross_products(n_rows, n_columns, n_bits):
    rows = np.random.default_rng(n_rows).integers(2**n_bits, size=(n_rows, n_columns))
    limbs = cross_products(rows, n_bits).astype(object)
    total = sum(matrix << LIMB_BITS * limb for limb, matrix in enumerate(limbs))
    assert (total == rows.astype(object).T @ rows.astype(object)).all()


def test_scatter_matrix_is_exact_beyond_double_precision(spark):
    vectors = (make_correlated_vectors(150, 4) * [1, 1e9, 1e13, 0] + 1e12).tolist()
    grid = QuantizationGrid(64, -(2**60))
    n, _, scatter = exact_scatter(make_embeddings_df(spark, vectors), grid)
    scaled = scaled_deviations(vectors, grid)
    assert n == 150 and (n * scatter == scaled.T @ scaled).all()


def test_whitening_matches_brute_force_and_drops_only_invalid_rows(spark):
    valid_vectors = make_correlated_vectors(200, 6).tolist()
    valid_vectors += [valid_vectors[0]] * 100
    invalid_vectors = [
        [bad_value, *valid_vectors[1][1:]]
        for bad_value in (None, math.nan, math.inf, -math.inf, 1e30)
    ]
    invalid_vectors += [None, [], [1.0], [0.5] * 100_000]
    df = add_conflicting_columns(
        make_embeddings_df(spark, valid_vectors + invalid_vectors),
        "whitened",
        "pos",
        "length",
    )
    model = fit_whitening(df, GRID, n_components=4)
    whitened_df = whiten(df, model)
    actual = sorted(collect_dicts(whitened_df), key=lambda row: row["vec_id"])

    deviations, values, variance_ratios = expected_whitening(valid_vectors, GRID, 4)
    assert [row["deviation"] for row in actual] == deviations
    assert_equal_up_to_sign(np.array([row["whitened"] for row in actual]), values)
    assert model.n == 300 and model.explained == pytest.approx(variance_ratios)
    assert {row["pos"] for row in actual} == {"mine"} and identity_error(
        whitened_df
    ) < 1e-10


def test_fit_is_independent_of_partitioning_and_drift_is_detected(spark):
    vectors = make_correlated_vectors(300, 3)
    model = fit_whitening(make_embeddings_df(spark, vectors.tolist()))
    refitted_model = fit_whitening(
        make_embeddings_df(spark, vectors[::-1].tolist()).repartition(7)
    )
    assert (
        np.array_equal(model.axes, refitted_model.axes)
        and model.sums == refitted_model.sums
    )
    drifted_df = whiten(make_embeddings_df(spark, (2 * vectors + 5).tolist()), model)
    assert identity_error(drifted_df) == pytest.approx(3, rel=0.01)


def test_deviation_is_null_on_64_bit_overflow(spark):
    df = make_embeddings_df(spark, [[-1e9], [1.0], [1e9]])
    deviations = {
        row["vec_id"]: row["deviation"]
        for row in collect_dicts(whiten(df, fit_whitening(df)))
    }
    assert deviations == {0: None, 1: (2 * 4096) ** 2, 2: None}


@pytest.mark.parametrize(
    "vectors, whitened",
    [
        ([], []),
        ([[1.0, 2.0]] * 2, [[], []]),
        ([[0.0, 0.0, 7.0], [3.0, 4.0, 7.0]], [[-1.0], [1.0]]),
    ],
)
def test_zero_variance_components_are_dropped(spark, vectors, whitened):
    df = make_embeddings_df(spark, vectors)
    result_df = whiten(df, fit_whitening(df))
    values = sorted(row["whitened"] for row in collect_dicts(result_df))
    assert (
        values == [pytest.approx(vector) for vector in whitened]
        and identity_error(result_df) < 1e-12
    )
