"""Similarity searches stay exact and shuffle few rows when a few users rate most businesses."""

import random
from itertools import combinations

import numpy as np
import pytest

from starweave.operators import collisions, minhash
from starweave.operators.pearson import top_item_neighbours
from starweave.operators.skew import HotKeys
from starweave.operators.threshold_join import find_similar_vectors
from tests.support import (
    assert_same_rows,
    make_members_df,
    measure_io_rows,
    collect_tuples,
)


def make_skewed_ratings(n_businesses, n_heavy_users, rated_fraction):
    """Build ratings where heavy users rate a fraction of all businesses and the rest rate three."""
    rng = random.Random(1)
    businesses = [f"b{n:04d}" for n in range(n_businesses)]
    history_sizes = [round(rated_fraction * n_businesses)] * n_heavy_users + [3] * (
        n_businesses // 2
    )
    return [
        (f"u{user}", business, float(rng.randint(1, 5)))
        for user, size in enumerate(history_sizes)
        for business in rng.sample(businesses, size)
    ]


def build_rater_sets(triples):
    rater_sets = {}
    for user, business, _ in triples:
        rater_sets.setdefault(business, set()).add(user)
    return rater_sets


def brute_force_top_neighbours(triples, n_businesses=None):
    """Compute top-20 neighbours with dense matrices. Integer stars keep scaled deviations exact."""
    users, businesses, stars = zip(*triples)
    (business_ids, row_indices), user_encoding = (
        np.unique(ids, return_inverse=True) for ids in (businesses, users)
    )
    ratings = np.zeros((len(business_ids), len(user_encoding[0])))
    ratings[row_indices, user_encoding[1]] = stars
    rated = 1.0 * (ratings > 0)
    deviations = rated * (
        ratings * rated.sum(axis=1, keepdims=True) - ratings.sum(axis=1, keepdims=True)
    )
    n_common = rated[:n_businesses] @ rated.T
    dot_products = deviations[:n_businesses] @ deviations.T
    squared_norm_products = (deviations[:n_businesses] ** 2 @ rated.T) * (
        rated[:n_businesses] @ (deviations * deviations).T
    )
    eligible = (
        (dot_products > 0) & (n_common >= 2) & ~np.eye(*dot_products.shape, dtype=bool)
    )
    weights = np.where(
        eligible, dot_products / np.sqrt(np.maximum(squared_norm_products, 1)), 0
    )
    top_indices = np.lexsort([-n_common, -weights.round(9)])[:, :20]
    return [
        (
            str(business_ids[a]),
            rank,
            str(business_ids[b]),
            int(n_common[a, b]),
            float(weights[a, b]),
        )
        for a, candidates in enumerate(top_indices)
        for rank, b in enumerate(candidates[eligible[a, candidates]], 1)
    ]


def test_common_rater_just_below_cosine_threshold_generates_no_pairs(spark):
    """The common rater is 44% of each squared norm; joining on it would yield 1.8 billion pairs."""
    entries_sql = "map('everywhere', 4D, concat('a', id), 4D, concat('b', id), 2D)"
    vectors_df = spark.range(60_000).selectExpr(
        "string(id) AS id", f"explode({entries_sql})"
    )
    assert find_similar_vectors(vectors_df.toDF("id", "member", "value")).isEmpty()


def test_band_width_comparison_does_not_shuffle_colliding_pairs(spark):
    """The shared member is the minimum for almost every hash, so nearly all pairs collide."""
    members_df = make_members_df(
        spark, {f"b{n}": {"a", f"x{n}", f"y{n}"} for n in range(2500)}
    )
    report, n_io_rows = measure_io_rows(
        spark, lambda: minhash.compare_band_widths(members_df).collect()
    )
    assert report[0].n_candidates == 2500 * 2499 // 2 > 2 * n_io_rows


def test_bitmaps_and_small_buckets_count_every_candidate_once(spark, monkeypatch):
    monkeypatch.setattr(minhash, "MAX_BUCKET_SIZE", 12)
    monkeypatch.setattr(collisions, "TILE_SETS", 70)
    sets = build_rater_sets(make_skewed_ratings(220, 4, 0.5))
    sets |= {f"copy{n}": sets[set_id] for n, set_id in enumerate(sorted(sets)[:5] * 6)}
    members_df = make_members_df(spark, sets)
    signatures = [
        row[-1]
        for row in collect_tuples(minhash.compute_minhash_signatures(members_df))
    ]

    def count_candidates(width):
        starts = range(0, 46 - width + 1, width)
        bands = [
            {(start, *signature[start : start + width]) for start in starts}
            for signature in signatures
        ]
        return sum(not left.isdisjoint(right) for left, right in combinations(bands, 2))

    result_df = minhash.compare_band_widths(members_df)["rows_per_band", "n_candidates"]
    assert_same_rows(
        result_df, [(width, count_candidates(width)) for width in (1, 2, 3, 4, 6)]
    )


@pytest.mark.parametrize("max_bucket_size", [50, 5000])
def test_candidates_below_threshold_are_not_shuffled(
    spark, monkeypatch, max_bucket_size
):
    monkeypatch.setattr(minhash, "MAX_BUCKET_SIZE", max_bucket_size)
    sets = {f"b{n}": {"a", *(f"{prefix}{n}" for prefix in "wxyz")} for n in range(900)}
    members_df = make_members_df(
        spark, sets | {f"near{n}": sets[f"b{n}"] | {"v"} for n in range(9)}
    )
    actual, n_io_rows = measure_io_rows(
        spark, lambda: collect_tuples(minhash.find_similar_candidates(members_df))
    )
    candidates = minhash.score_candidates(members_df).toArrow()
    assert_same_rows(
        actual, [row for row in collect_tuples(candidates) if row[-1] >= 0.5]
    )
    assert len(actual) == 9 and n_io_rows < len(candidates) / 3
