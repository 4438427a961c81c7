"""Tests for similarity search and graph algorithms, checked against brute-force results."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starweave.operators import clusters, graphs, minhash
from starweave.operators.intersection import compute_jaccard_scores
from starweave.operators.threshold_join import find_similar_sets
from starweave.plans import similarity
from starweave.sources.scratch import IterationCheckpoint
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    make_members_df,
    make_ratings_df,
    collect_tuples,
    write_tables,
)


def make_varied_sets(seed=3):
    """Build near-duplicate sets of varying sizes plus identical sets, most sharing one hot key."""
    rng = random.Random(seed)
    users = [f"u{n}" for n in range(80)]
    sets = {f"same{n}": {"u1", "everywhere"} for n in range(15)}
    for n in range(30):
        base = set(rng.sample(users, rng.choice([1, 2, 3, 6, 12, 40]))) | {"everywhere"}
        sets[f"b{n}"] = base
        subset = {user for user in sorted(base) if rng.random() < 0.7}
        sets[f"near{n}"] = subset | {rng.choice(users)}
    return sets


SETS = make_varied_sets()


def test_minhash_signatures_and_pairs_match_known_values(spark):
    sets = {
        "W": {"u1", "u2", "u3"},
        "X": {"u1", "u2", "u3"},
        "Y": {"u2", "u3", "u4"},
        "Z": {"u0"},
    }
    members = make_members_df(spark, sets)
    signatures = dict(
        collect_tuples(
            minhash.compute_minhash_signatures(members).select("id", "signature")
        )
    )
    assert signatures["W"] == signatures["X"] and signatures["Z"] == [1] * 46
    assert signatures["W"][:4] == signatures["Y"][:4] == [0, 0, 1, 0]
    expected = [("W", "X", 3, 1.0), ("W", "Y", 2, 0.5), ("X", "Y", 2, 0.5)]
    assert_same_rows(minhash.find_similar_sets_lsh(members), expected)


def test_lsh_drops_incomplete_last_band(spark):
    signatures = make_df(
        spark, [("b", [1, 2, 3, 4, 5, 6, 7])], "id string, signature array<bigint>"
    )
    assert collect_tuples(minhash.explode_lsh_bands(signatures, 3)) == [
        ("b", 0, [1, 2, 3]),
        ("b", 1, [4, 5, 6]),
    ]


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.sets(st.sampled_from("abcdefghij"), min_size=1), min_size=25, max_size=40
    )
)
def test_exact_similarity_join_matches_brute_force(spark, generated_sets):
    sets = {f"s{n}": members for n, members in enumerate(generated_sets)}
    assert_same_rows(
        find_similar_sets(make_members_df(spark, sets)),
        brute_force.similar_pairs(sets, 0.5),
    )


def test_zero_threshold_is_rejected(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_sets(make_members_df(spark, SETS), 0)


def test_lsh_pairs_are_independent_of_max_bucket_size(spark, monkeypatch):
    members = make_members_df(spark, SETS)
    results = []
    for max_bucket_size in (1000, 0):
        monkeypatch.setattr(minhash, "MAX_BUCKET_SIZE", max_bucket_size)
        results.append(
            set(collect_tuples(minhash.find_similar_sets_lsh(members, rows_per_band=6)))
        )
    assert results[0] == results[1] < set(brute_force.similar_pairs(SETS, 0.5))


def test_threshold_filter_keeps_all_pairs_of_identical_sets(spark, tmp_path):
    ratings = [(n, f"u{n % 4}", f"b{n // 4}", 3.0) for n in range(120)]
    pairs = similarity.filter_similar(
        spark, write_tables(tmp_path, {"ratings": ratings})
    )
    assert pairs.columns == ["business_id_1", "business_id_2", "similarity"]
    assert pairs.distinct().count() == 30 * 29 // 2


def test_search_can_be_limited_to_pairs_involving_changed_sets(spark):
    changed_ids = {"same3", "b4", "near7", "b20", "vanished"}
    changed_df = make_df(spark, [(set_id,) for set_id in changed_ids], "id string")
    expected = [
        pair
        for pair in brute_force.similar_pairs(SETS, 0.5)
        if changed_ids & set(pair[:2])
    ]
    assert_same_rows(
        find_similar_sets(make_members_df(spark, SETS), touching=changed_df), expected
    )


def test_clusters_large_duplicate_and_near_duplicate_groups_without_enumerating_pairs(
    spark,
):
    """Enumerating the similar pairs in two groups of 30,000 sets would produce 900 million rows."""
    members = spark.range(60_000).selectExpr(
        "string(id) AS id",
        "explode(if(id % 2 = 0, array('a', 'b'), array('c', 'd', 'e', string(id)))) AS member",
    )
    cluster_counts = (
        clusters.similar_set_clusters(members)
        .groupBy("cluster_id", "cluster_size")
        .count()
    )
    assert_same_rows(cluster_counts, [("0", 30_000, 30_000), ("1", 30_000, 30_000)])


def test_finds_pairs_in_large_duplicate_group_without_pairwise_comparison(spark):
    """Self-joining 1,000 identical sets on their 2,000 members would produce a billion rows."""
    members = spark.range(2_001_000).selectExpr(
        "string(id div 2000)", "string(id % 2000)"
    )
    pair_counts = (
        find_similar_sets(members.toDF("id", "member"))
        .groupBy("n_common", "similarity")
        .count()
    )
    assert_same_rows(pair_counts, [(2000, 1.0, 1000 * 999 // 2), (1000, 0.5, 1000)])


def test_connected_components_span_long_chains(spark):
    edges = [
        (f"{chain}{n:03d}", f"{chain}{n + 1:03d}") for chain in "ab" for n in range(200)
    ]
    labels = collect_tuples(
        clusters.connected_components(make_df(spark, edges, "id_1 string, id_2 string"))
    )
    assert len(labels) == 402 and len({label for _, label in labels}) == 2
    assert all(node_id[0] == label[0] for node_id, label in labels)


def test_k_core_node_removal_cascades_along_chain(spark):
    core_edges = [
        (user, business, 3.0) for user in ("u0", "v") for business in ("a", "b")
    ]
    chain_edges = [
        (f"u{n + offset}", f"t{n}", 3.0) for n in range(4) for offset in (0, 1)
    ]
    expected = [
        ("user", "u0", 2),
        ("user", "v", 2),
        ("business", "a", 2),
        ("business", "b", 2),
    ]
    ratings = make_ratings_df(spark, core_edges + core_edges + chain_edges)
    assert_same_rows(graphs.compute_k_core(ratings, min_degree=2), expected)


def test_k_core_prunes_edges_of_removed_nodes(spark, monkeypatch):
    edge_counts = []
    original_write = IterationCheckpoint.write

    def write_and_count(checkpoint, df):
        written_df = original_write(checkpoint, df)
        edge_counts.extend([written_df.count()] if "user_id" in df.columns else [])
        return written_df

    monkeypatch.setattr(IterationCheckpoint, "write", write_and_count)
    core_edges = [
        (user, business, 3.0) for user in ("u0", "v") for business in ("a", "b")
    ]
    chain_edges = [
        (f"u{n + offset}", f"t{n}", 3.0) for n in range(2) for offset in (0, 1)
    ]
    leaf_edges = [(f"once{n}", "a", 3.0) for n in range(100)]
    k_core = graphs.compute_k_core(
        make_ratings_df(spark, core_edges + chain_edges + leaf_edges), min_degree=2
    )
    assert {node_id for _, node_id, _ in collect_tuples(k_core)} == {
        "u0",
        "v",
        "a",
        "b",
    }
    assert edge_counts == [108, 7]
