"""Tests that each pipeline stage drops its targeted documents and retains clean ones."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starweave.llm.frames import store
from starweave.llm.tables import load_corpus_table
from tests.llm.support import (
    make_near_duplicates_with_common_suffix,
    make_documents_df,
    make_edge_case_documents,
    prose,
    collect_dicts,
    add_conflicting_columns,
)
from tests.support import make_arrow_table, assert_same_rows, collect_tuples

CLEAN_DOC_IDS = range(60)
CORRUPTED_DOC_IDS = range(100, 140)
COPY, REWRAPPED, LEAK, REWRITTEN, SECOND_LEAK = range(200, 205)
FOOTER = prose("footer", 9)


def write_corpus(directory, texts, labels, benchmark_items):
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts]
    tables = {
        "documents": (
            rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": (labels, "doc_id long, quality int"),
        "benchmark": (benchmark_items, "item_id long, text string"),
    }
    for name, rows_and_schema in tables.items():
        pq.write_table(
            make_arrow_table(*rows_and_schema), directory / f"{name}.parquet"
        )
    return str(directory)


@pytest.fixture
def corpus_dir(tmp_path):
    benchmark_text = prose("item", 40)
    texts = [(n, f"{prose(f'clean {n}', 150)}\n{FOOTER}") for n in CLEAN_DOC_IDS]
    # Deliberately corrupted text.
    texts += [
        (n, prose(n, random.Random(n).randint(9, 90)).replace(" ", "### "))
        for n in CORRUPTED_DOC_IDS
    ]
    rewrapped = prose("clean 2", 150).replace(" ", "\n", 70)
    texts += [
        (COPY, texts[1][1]),
        (REWRAPPED, rewrapped),
        (LEAK, f"{prose('leak', 90)} {benchmark_text}"),
    ]
    lines = [prose(f"line {n}", 20) for n in range(15)]
    texts[3] = (3, "\n".join(lines))
    texts.append((REWRITTEN, "\n".join([*lines[:-1], prose("rewritten", 20)])))
    # The passage's first 26 words are also a line in a clean document, so only the other 14
    # survive line deduplication and reach the contamination search.
    passage = prose("passage", 40).split()
    texts[4] = (4, f"{prose('long', 600)}\n{' '.join(passage[:26])}")
    leaked_lines = [
        " ".join(passage[:26]),
        " ".join([*passage[26:], prose("second leak", 400)]),
    ]
    texts.append((SECOND_LEAK, "\n".join(leaked_lines)))
    labels = [
        (n, int(n in CLEAN_DOC_IDS)) for n in (*CLEAN_DOC_IDS, *CORRUPTED_DOC_IDS)
    ]
    return write_corpus(
        tmp_path, texts, labels, [(0, benchmark_text), (1, " ".join(passage))]
    )


def test_each_stage_drops_expected_documents_and_handles_edge_cases(
    spark, corpus_dir, tmp_path_factory
):
    edge_case_dir = write_corpus(
        tmp_path_factory.mktemp("odd"), make_edge_case_documents(), [], []
    )
    docs, edge_case_docs = (
        add_conflicting_columns(
            load_corpus_table(spark, directory, "documents"), "score", "ids"
        )
        for directory in (corpus_dir, edge_case_dir)
    )
    remaining_ids = {
        *CLEAN_DOC_IDS,
        *CORRUPTED_DOC_IDS,
        COPY,
        REWRAPPED,
        LEAK,
        REWRITTEN,
        SECOND_LEAK,
    }
    dropped_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs.union(edge_case_docs), corpus_dir), name)
        assert docs.dtypes == edge_case_docs.dtypes
        dropped_by_stage.append(
            remaining_ids
            - {doc_id for (doc_id,) in collect_tuples(docs.select("doc_id"))}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [
        set(CORRUPTED_DOC_IDS),
        {COPY},
        {REWRAPPED, REWRITTEN},
        {LEAK, SECOND_LEAK},
    ]

    clean_rows = [row for row in collect_dicts(docs) if row["doc_id"] in CLEAN_DOC_IDS]
    assert [row["doc_id"] for row in clean_rows if FOOTER in row["text"]] == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in clean_rows)
    encoded = collect_dicts(corpus_pipeline.tokenise(spark, docs, corpus_dir))
    assert len(encoded) == docs.count()
    assert all(
        row["is_lossless"] and row["ids"]
        for row in encoded
        if row["doc_id"] in CLEAN_DOC_IDS
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_retains_edge_case_rows(spark, tmp_path, name, stage):
    directory = write_corpus(tmp_path, make_edge_case_documents(), [], [])
    rows = make_edge_case_documents()
    result = stage(spark, load_corpus_table(spark, directory, "documents"), directory)
    if name == "sentencepiece":
        actual = result.selectExpr("doc_id", "n_tokens > 0")
        assert_same_rows(actual, [(doc_id, bool(text)) for doc_id, text in rows])
    else:
        is_dedup_stage = name in ("line_dedup", "jaccard_join")
        assert_same_rows(
            result["doc_id", "text"], list(set(rows)) if is_dedup_stage else rows
        )


def test_empty_input_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], []))
    assert (
        result.columns == ["doc_id", "ids", "n_tokens", "is_lossless"]
        and result.isEmpty()
    )


def test_line_dedup_drops_near_duplicates_sharing_only_a_frequent_ngram(spark):
    rows = list(enumerate(make_near_duplicates_with_common_suffix(100, 8)))
    deduplicated = corpus_pipeline.remove_repeated_lines(
        spark, make_documents_df(spark, rows), ""
    )
    assert_same_rows(deduplicated, rows[:100])


def test_line_dedup_drops_all_near_duplicates_at_max_edit_distance(spark):
    """The edited words are the longest, so the unedited n-grams are the least distinctive."""
    originals, near_duplicates = [], []
    for length in (*range(12, 140), 255, 256, 300, 513, 1025, 1500):
        words = prose(f"limit {length}", length).split()
        for replacement in (["counterrevolutionary"], []):
            words = words[::-1]
            flagged_words = [(word, i % 5 == 4) for i, word in enumerate(words)]
            originals.append(
                [word * 4 if is_edited else word for word, is_edited in flagged_words]
            )
            parts = [
                replacement if is_edited else [word]
                for word, is_edited in flagged_words
            ]
            near_duplicates.append([word for part in parts for word in part])
    rows = list(enumerate(map(" ".join, originals + near_duplicates)))
    deduplicated = corpus_pipeline.remove_repeated_lines(
        spark, make_documents_df(spark, rows), ""
    )
    assert_same_rows(
        deduplicated.select("doc_id"), [(doc_id,) for doc_id in range(len(originals))]
    )
