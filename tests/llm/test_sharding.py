"""Tests that shards have exact sizes and that the shuffle is uniform and deterministic."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest

from starweave.llm import sharding
from starweave.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, session_settings, collect_tuples


@pytest.mark.parametrize("urn_limit", [sharding.NUMPY_URN_LIMIT, 0])
def test_matrix_distribution_matches_uniform_permutations(monkeypatch, urn_limit):
    monkeypatch.setattr(sharding, "NUMPY_URN_LIMIT", urn_limit)
    source_sizes = np.array([3, 0, 2, 1])
    target_sizes = np.array([2, 2, 2])
    n_samples, rng = 3000, np.random.default_rng(0)
    matrices = (
        communication_matrix(source_sizes, target_sizes, rng) for _ in range(n_samples)
    )
    observed = Counter(tuple(matrix.flat) for matrix in matrices)

    def factorial_product(counts):
        return math.prod(map(math.factorial, counts))

    probabilities = {
        cells: factorial_product([*source_sizes, *target_sizes])
        / factorial_product([6, *cells])
        for cells in observed
    }
    assert sum(probabilities.values()) == pytest.approx(1)
    chi_square = sum(
        (observed[c] - n_samples * p) ** 2 / (n_samples * p)
        for c, p in probabilities.items()
    )
    assert chi_square < 3 * len(observed)


def test_matrix_has_exact_marginals_for_billions_of_rows():
    source_sizes = np.full(20, 3 * 10**9)
    target_sizes = np.full(30, 2 * 10**9)
    matrix = communication_matrix(source_sizes, target_sizes, np.random.default_rng(0))
    assert (matrix.sum(axis=1) == source_sizes).all() and (
        matrix.sum(axis=0) == target_sizes
    ).all()
    assert matrix.std() == pytest.approx(math.sqrt(10**8 * 19 / 20 * 29 / 30), rel=0.1)


@pytest.mark.parametrize(
    "n_rows, n_shards", [(0, 4), (3, 40), (5003, 7), (900, 1), (4000, 1500)]
)
def test_assigns_unique_slots_in_balanced_shards(spark, n_rows, n_shards):
    assignments = collect_tuples(shuffle_into_shards(spark.range(n_rows), n_shards))
    assert sorted(row_id for row_id, _, _ in assignments) == list(range(n_rows))
    assert sorted((slot, shard) for _, shard, slot in assignments) == [
        divmod(position, n_shards) for position in range(n_rows)
    ]


def test_permutations_are_uniformly_distributed(spark):
    def sample_permutation(seed):
        return tuple(
            sorted(
                collect_tuples(
                    shuffle_into_shards(spark.range(3, numPartitions=1), 2, seed)
                )
            )
        )

    with ThreadPoolExecutor(6) as pool:
        observed = Counter(pool.map(sample_permutation, range(60)))
    # 20.5 is the chi-square critical value for p = 0.001 with five degrees of freedom.
    assert (
        len(observed) == 6
        and sum((count - 10) ** 2 / 10 for count in observed.values()) < 20.5
    )


def test_assignments_depend_on_seed_but_not_on_order_or_partitioning(spark):
    df = spark.range(4000)
    assignments = sorted(collect_tuples(shuffle_into_shards(df, 8)))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            sorted(
                collect_tuples(shuffle_into_shards(df.sort(-df.id).repartition(5), 8))
            )
            == assignments
        )
    reseeded = np.array(sorted(collect_tuples(shuffle_into_shards(df, 8, seed=1))))
    correlations = np.corrcoef(np.hstack([np.array(assignments), reseeded[:, 1:]]).T)
    assert np.abs(correlations - np.eye(5)).max() < 0.06


def test_duplicate_rows_are_distributed_evenly(spark):
    df = spark.range(6000).selectExpr("if(id % 3 = 0, -1, id) AS id")
    shard_counts = Counter(
        shard
        for row_id, shard, _ in collect_tuples(shuffle_into_shards(df, 10))
        if row_id == -1
    )
    assert all(150 < shard_counts[shard] < 250 for shard in range(10))


def test_heavily_duplicated_row_does_not_skew_source_partitions(spark, monkeypatch):
    df = add_conflicting_columns(
        spark.range(6001).selectExpr("if(id % 3 = 0, NULL, id) AS n")
    )
    monkeypatch.setattr(sharding, "REPEATS_PER_PIECE", 10)
    with patch.object(
        sharding, "communication_matrix", wraps=communication_matrix
    ) as matrix_spy:
        sharded = shuffle_into_shards(df, 10)
    source_sizes = matrix_spy.call_args.args[0]
    assert source_sizes.max() < 2 * source_sizes.mean()
    assert_same_rows(sharded.drop("shard", "slot"), df)
    assert sorted(collect_tuples(sharded["slot", "shard"])) == [
        divmod(n, 10) for n in range(6001)
    ]


def test_preserves_columns_of_edge_case_rows(spark):
    conflicting_names = ("shard", "slot", "source", "number", "receiver", "cuts")
    docs = add_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents()), *conflicting_names
    )
    sharded = shuffle_into_shards(docs, 5)
    assert sharded.columns == docs.columns
    assert_same_rows(sharded.drop("shard", "slot"), docs.drop("shard", "slot"))
    assert sorted(collect_tuples(sharded["slot", "shard"])) == [
        divmod(n, 5) for n in range(docs.count())
    ]


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(300), 3), str(tmp_path / "shards"))
    for shard in range(3):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        slots = [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(100))
