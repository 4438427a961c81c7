"""Tests that the grouped prefix join matches brute force without comparing all pairs."""

import random
import re
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starweave.llm import components, linking
from starweave.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    id_order,
    find_connected_components,
    make_edge_case_documents,
    prose,
    collect_dicts,
    random_words,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size")


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {b" ".join(words[start : start + width]) for start in starts}


def expected_edges(rows, config):
    shingle_sets = [shingles(text, config.shingle_words) for _, text in rows]
    edges = {}
    for i, j in combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        union_size = len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= round(100 * config.threshold) * union_size
        ):
            edges[i, j] = intersection_size / union_size
    return edges


def expected_components(rows, config):
    labels = find_connected_components(len(rows), expected_edges(rows, config))
    expected = []
    for (doc_id, text), label in zip(rows, labels):
        member_ids = [
            row[0] for row, other_label in zip(rows, labels) if other_label == label
        ]
        n_shingles = len(shingles(text, config.shingle_words))
        expected.append(
            (doc_id, n_shingles, min(member_ids, key=id_order), len(member_ids))
        )
    return expected


def make_near_duplicate_clusters():
    """Build near-duplicates around the threshold, edit chains, shared passages and short texts."""
    rng = random.Random(1)
    passage, texts = random_words(rng, 60), []
    for length in (8, 30, 90, 200):
        words = original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(12)
        ]
        texts += [words := apply_random_edits(rng, words, 1) for _ in range(7)]
        texts += [original[: length * tenths // 10] for tenths in (7, 8, 9)]
    texts += [passage + random_words(rng, rng.randint(1, 25)) for _ in range(25)]
    texts += [rng.choices("ab", k=rng.randint(1, 40)) for _ in range(40)]
    texts = [*map(" ".join, texts), "Two WORDS", "two\twords\n", "É", "é"]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents(), (None, texts[0])]


@given(
    st.lists(st.text("aAbé \n\x00", max_size=40), min_size=1, max_size=4),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_intersection_sizes(texts, width):
    hashed = [set(hashes) for hashes in SimilarityConfig(width).sets(pa.array(texts))]
    unhashed = [shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)
    )
    assert actual == expected


def test_components_match_brute_force(spark):
    rows = make_near_duplicate_clusters()
    config = SimilarityConfig(4, 0.85)
    result = find_similar_components(make_documents_df(spark, rows), config)
    assert_same_rows(result.select(*RESULT_COLUMNS), expected_components(rows, config))


@pytest.mark.parametrize("rule", [SimilarityConfig(), SimilarityConfig(2, 0.5)])
def test_finds_all_similar_pairs_of_distinct_texts(spark, rule):
    rows = list(
        enumerate(dict.fromkeys(text for _, text in make_near_duplicate_clusters()))
    )
    expected = [(*pair, score) for pair, score in expected_edges(rows, rule).items()]
    assert_same_rows(find_similar_pairs(make_documents_df(spark, rows), rule), expected)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    assert collect_tuples(
        find_similar_pairs(make_documents_df(spark, rows), SimilarityConfig(1, 0.85))
    ) == [(1, 2, 0.85)]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, verified_pairs
):
    rng = random.Random(2)
    original = random_words(rng, 150)
    texts = [" ".join(apply_random_edits(rng, original, i % 3)) for i in range(1500)]
    result = find_similar_components(make_documents_df(spark, list(enumerate(texts))))
    assert set(collect_tuples(result.select("component_id", "component_size"))) == {
        (0, 1500)
    }
    assert sum(verified_pairs) < 6 * len(texts)


def test_cluster_with_half_just_below_threshold_needs_few_comparisons(
    spark, verified_pairs
):
    rng = random.Random(4)
    config = SimilarityConfig(4, 0.85)
    original = random_words(rng, 150)
    texts = [" ".join(apply_random_edits(rng, original, i % 7)) for i in range(1200)]
    rows = list(enumerate(texts))
    result = find_similar_components(make_documents_df(spark, rows), config)
    assert_same_rows(result.select(*RESULT_COLUMNS), expected_components(rows, config))
    assert verified_pairs[-1] < len(rows) / 2


def test_templated_pages_just_below_threshold_produce_no_candidate_pairs(spark):
    rows = [
        (doc_id, f"{prose('template', 90)} {prose(doc_id, 12)}")
        for doc_id in range(1500)
    ]
    with patch.object(linking, "tiled_join", wraps=linking.tiled_join) as join_spy:
        result = find_similar_components(
            make_documents_df(spark, rows), SimilarityConfig(4, 0.85)
        )
    assert set(collect_tuples(result.select("component_size"))) == {(1,)}
    n_groups, n_entries = (call.args[1].count() for call in join_spy.call_args_list)
    assert n_groups < len(rows) / 3 and n_entries == 0


def test_deduplication_keeps_one_document_per_component_and_preserves_columns(spark):
    text = prose("kept", 100)
    rows = [
        (7, text + " more"),
        (3, text),
        (3, text),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, rows), "component_id", "is_first", "copy"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted(
        (row["doc_id"], row["row"]) for row in collect_dicts(deduplicated)
    ) == [
        (3, "mine"),
        (8, "mine"),
        (9, "mine"),
    ]


def test_empty_input_has_no_components(spark):
    assert find_similar_components(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("settings", [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(*settings)


def test_labels_path_and_star_components_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_PART", 100)
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(200)] + [
        (300, leaf) for leaf in range(301, 450)
    ]
    edges += [tuple(rng.sample(range(500, 700), 2)) for _ in range(110)]
    labels = dict(
        collect_tuples(
            components.component_labels(make_df(spark, edges, "id_1 long, id_2 long"))
        )
    )
    expected = find_connected_components(700, edges)
    assert set(labels) == {node for edge in edges for node in edge}
    assert all(expected[label] == expected[node] for node, label in labels.items())
    assert all(labels[src] == labels[dst] for src, dst in edges)
