"""Substring deduplication matches a brute-force lookup of each window in all earlier documents."""

import random
from itertools import groupby
from types import SimpleNamespace

import pyarrow as pa
import pytest
import zstandard

from starweave.llm import sampled_suffixes, suffix_index
from starweave.llm.substrings import remove_duplicate_spans, dedup_substrings
from starweave.llm.suffix_index import SuffixIndex
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    prose,
    collect_dicts,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_final_plan, collect_tuples


def expected_span_removals(rows, window):
    """Yield each row's id, byte count, removed spans and remaining bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_id = {}
    for doc_id, data in sorted(text for text in texts if text[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_id.setdefault(data[start : start + window], doc_id)
    for doc_id, data in texts:
        is_removed = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - window + 1):
            if first_doc_id[data[start : start + window]] < doc_id:
                is_removed[start : start + window] = b"\1" * window
        runs = groupby(range(len(data)), is_removed.__getitem__)
        removed_runs = [list(run) for removed, run in runs if removed]
        remaining_bytes = bytes(
            byte for byte, removed in zip(data, is_removed) if not removed
        )
        yield doc_id, len(data), [
            {"start": run[0], "end": run[-1] + 1} for run in removed_runs
        ], remaining_bytes


def assert_equals_brute_force(result_df, rows, window):
    actual_df = result_df["doc_id", "n_bytes", "removed_spans", "kept"]
    assert_same_rows(actual_df, list(expected_span_removals(rows, window)))


def make_overlapping_documents(seed, n_documents):
    """Build documents from fragments of shared passages, periodic runs and two-letter noise."""
    rng = random.Random(seed)
    passages = [prose(number, 40) for number in range(4)] + [
        "a" * 150,
        "ab" * 70,
        "é\0漢" * 30,
    ]

    def sample_fragment():
        if rng.random() < 0.3:
            return "".join(rng.choices("ab", k=rng.randint(1, 30)))
        passage = rng.choice(passages)
        return passage[rng.randrange(len(passage)) :][: rng.randint(40, 130)]

    doc_ids = rng.sample(range(-500, 500), n_documents)
    return [
        (n, "".join(sample_fragment() for _ in range(rng.randint(0, 5))))
        for n in doc_ids
    ]


@pytest.fixture
def small_runs(monkeypatch):
    monkeypatch.setattr(sampled_suffixes, "RUN_ENTRIES", 60)
    monkeypatch.setattr(sampled_suffixes, "_WINDOWS_AT_ONCE", 100)
    monkeypatch.setattr(suffix_index, "RUN_BYTES", 1500)
    monkeypatch.setattr(suffix_index, "MAX_TEXTS_PER_SEED", 1)


@pytest.mark.parametrize("window, n_batches", [(10, 1), (13, 3), (50, 5)])
def test_dedup_matches_brute_force(spark, small_runs, window, n_batches):
    rows = make_overlapping_documents(window, 150)
    result_df = dedup_substrings(make_documents_df(spark, rows), window, n_batches)
    assert_equals_brute_force(result_df, rows, window)


def test_duplicate_requires_full_window_in_one_earlier_document(spark):
    source = prose("source", 60)
    rows = [
        (1, source[:100]),
        (2, source[100:200]),
        (3, source[70:130]),
        (4, f"+{source[:49]}+"),
    ]
    rows += [
        (5, f"#{source[:50]}#"),
        (6, source[200:260] * 2),
        (7, f"è{source[300:350]}"),
    ]
    rows += [(8, f"Ĩ{source[300:350]}!")]
    texts = dict(
        collect_tuples(
            dedup_substrings(make_documents_df(spark, rows), n_batches=1)[
                "doc_id", "text"
            ]
        )
    )
    assert texts == dict(rows) | {5: "##", 8: "�!"}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = make_edge_case_documents()
    rows += [(-(2**63), prose("twice", 30)), (2**63 - 1, rows[-1][1][999:])]
    rows += [(7, prose("no id", 60))]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows), "spans", "kept", "shard"
    )
    result_df = dedup_substrings(docs_df, n_batches=2)
    assert result_df.columns == [*docs_df.columns, "n_bytes", "removed_spans"]
    assert_equals_brute_force(result_df, rows, 50)
    assert {row["spans"] for row in collect_dicts(result_df)} == {"mine"}
    assert result_df.filter("text IS NULL").count() == 3


def test_empty_input_returns_empty_result(spark):
    assert dedup_substrings(make_documents_df(spark, [])).isEmpty()


def test_persisted_index_merges_equal_sized_levels_and_grows(
    spark, tmp_path, small_runs, monkeypatch
):
    rows = [
        (n, ascii(text).ljust(400, "-")[:400])
        for n, text in sorted(make_overlapping_documents(1, 140))
    ]
    capacity = 6 * 20 * 400
    monkeypatch.setattr(suffix_index, "SHARD_BYTES", capacity // 32)
    level_sizes, actual = [], []
    for start in range(0, len(rows), 20):
        batch_df = make_documents_df(spark, rows[start : start + 20])
        index = SuffixIndex(spark, str(tmp_path), expected_bytes=capacity)
        with index.adding(batch_df) as duplicates_df:
            actual += collect_tuples(
                remove_duplicate_spans(batch_df, duplicates_df)[
                    "doc_id", "n_bytes", "removed_spans", "kept"
                ]
            )
        level_sizes.append([level.n_batches for level in index.levels])
    assert_same_rows(actual, list(expected_span_removals(rows, 50)))
    assert level_sizes[:6] == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1], [4, 1, 1]]
    merged_df = spark.read.parquet(f"{tmp_path}/*/levels/4-4-*").filter(
        "sparse IS NOT NULL"
    )
    assert merged_df.count() == merged_df.select("shard").distinct().count()
    assert all(
        level.n_shards * suffix_index.SHARD_BYTES > capacity for level in index.levels
    )


def test_batch_is_not_indexed_when_output_write_fails(spark, tmp_path):
    batch_df = make_documents_df(spark, [(1, prose(1, 30))])
    with pytest.raises(OSError), SuffixIndex(spark, str(tmp_path)).adding(batch_df):
        raise OSError("no space left")
    with SuffixIndex(spark, str(tmp_path)).adding(batch_df) as duplicates_df:
        assert duplicates_df.isEmpty()


def test_levels_are_scanned_without_a_shuffle(spark, monkeypatch):
    plans, original_store = [], suffix_index.store

    def record_plan_and_store(df, label):
        plans.append(get_final_plan(df))
        return original_store(df, label)

    monkeypatch.setattr(suffix_index, "store", record_plan_and_store)
    dedup_substrings(
        make_documents_df(spark, make_overlapping_documents(2, 20)), n_batches=2
    )
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)


def test_passage_shared_by_all_documents_does_not_skew_shards(spark, tmp_path):
    passage = prose("passage", 9)[:55]
    rows = [(n, f"{prose(n, 3)} {passage} {prose(-n, 3)}") for n in range(1, 6000)]
    index = SuffixIndex(spark, str(tmp_path), expected_bytes=2**28)
    docs_df = make_documents_df(spark, rows)
    with index.adding(docs_df) as duplicates_df:
        assert_equals_brute_force(
            remove_duplicate_spans(docs_df, duplicates_df), rows, 50
        )
    levels_df = spark.read.parquet(f"{tmp_path}/*/levels/*")
    sizes_df = levels_df.selectExpr("shard", "length(coalesce(sparse, dense)) AS size")
    shard_sizes = sorted(
        size for _, size in collect_tuples(sizes_df.groupBy("shard").sum("size"))
    )
    assert len(shard_sizes) >= 32 and shard_sizes[-1] < 1.2 * shard_sizes[0]


@pytest.mark.parametrize("n_shards", [8, 300, 100_000])
def test_compression_calls_scale_with_entries_not_shards(monkeypatch, n_shards):
    input_sizes = []
    compressor = zstandard.ZstdCompressor()

    def compress(data):
        input_sizes.append(len(data))
        return compressor.compress(data)

    monkeypatch.setattr(
        zstandard, "ZstdCompressor", lambda **_: SimpleNamespace(compress=compress)
    )
    field_types = [pa.int32(), *[pa.binary()] * 4, pa.null()]
    field_names = [
        "shard",
        "sparse",
        "sparse_places",
        "dense",
        "dense_places",
        "repeats",
    ]
    processor = suffix_index._ShardProcessor(
        50, n_shards, pa.schema(zip(field_names, field_types))
    )
    text = prose("long", 20_000)
    batch = pa.record_batch({"row": [{"doc_id": 1, "text_hash": 2}], "text": [text]})
    (array,) = processor._arrays(
        pa.Table.from_batches(processor.sort([batch])), "sparse"
    )
    assert len(input_sizes) <= len(array) / 16
    window_starts = []
    for entry, start, end in zip(array.entries, array.places["start"], array.ends):
        assert entry[entry[-2] :][: end - start].tobytes().decode() == text[start:end]
        window_starts += range(start, end - 49)
    assert sorted(window_starts) == list(range(len(text) - 49))
