"""Tests that the backtracking tokeniser encodes and decodes exactly like SentencePiece."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from starweave.llm import pieces
from starweave.llm.ragged import Ragged, lengths_to_offsets
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    collect_dicts,
    add_conflicting_columns,
)
from tests.support import make_df

FRAGMENTS = st.sampled_from(
    [
        " ",
        "   ",
        "▁",
        "\n",
        "the",
        "ing",
        "a",
        "e",
        "=",
        "-",
        ".",
        "*",
        "<s>",
        "<0x41>",
        "é",
        "1",
    ]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=3), max_size=40).map("".join)
IDS = (
    st.sampled_from([0, 1, 2, 259, 28705, 198, 172])
    | st.integers(3, 258)
    | st.integers(0, 31999)
)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def model(model_path):
    return pieces.PieceModel(model_path)


def encode_texts(model, texts):
    return model.encode(pa.array(texts)).to_lists().to_pylist()


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=3))
def test_encode_matches_sentencepiece(model, library, texts):
    assert encode_texts(model, texts) == library.encode(texts, num_threads=1)


@settings(max_examples=500, deadline=None)
@given(lists=st.lists(st.lists(IDS, max_size=8), min_size=1, max_size=3))
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, lists):
    ids = Ragged(
        np.array(sum(lists, []), np.int32),
        lengths_to_offsets(np.array(list(map(len, lists)))),
    )
    assert model.decode(ids) == [library.decode(token_ids) for token_ids in lists]


def test_encode_matches_sentencepiece_for_tied_merges_and_full_vocabulary(
    model, library
):
    texts = [
        unit * count + "x"
        for unit in (" ", "=", "-", "a", "ab")
        for count in range(1, 70)
    ]
    texts += [" " * 5000, "thetionreing" * 2000]
    texts += [
        library.id_to_piece(piece_id) * 2
        for piece_id in range(library.get_piece_size())
    ]
    assert encode_texts(model, texts) == library.encode(texts, num_threads=1)


def test_backtracks_when_longest_match_is_unreachable_by_merges():
    encoder = pieces.BacktrackingEncoder({"cd": 3.0, "ab": 2.0, "abc": 1.0})
    assert encoder.split("abc") == ["abc"]
    assert encoder.split("abcd") == ["ab", "cd"]


def test_cache_eviction_does_not_change_encoding(model_path, library, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_REMEMBERED", 3)
    texts = ["one two three four five one two three"]
    assert encode_texts(pieces.PieceModel(model_path), texts) == library.encode(texts)


def test_rejects_model_that_trims_whitespace(model_path, tmp_path):
    # Build a synthetic model by appending a setting that enables whitespace trimming.
    with open(model_path, "rb") as original:
        (tmp_path / "trimming.model").write_bytes(original.read() + b"\x1a\x02\x20\x01")
    with pytest.raises(ValueError, match="normalisation"):
        pieces.PieceModel(str(tmp_path / "trimming.model"))


def test_edge_case_documents_round_trip(spark, library):
    docs = add_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents()), "ids", "decoded"
    )
    for result in (pieces.round_trip(docs), pieces.decode(pieces.encode(docs))):
        rows = collect_dicts(result)
        assert len(rows) == len(make_edge_case_documents())
        for row in rows:
            assert row["ids"] == library.encode(row["text"] or "")
            assert row["decoded"] == (row["text"] or "").replace("▁", " ")


def test_decode_handles_null_and_unknown_ids(spark, library):
    ids_df = make_df(spark, [(None,), ([None, 272],), ([-1, 32000],)], "ids array<int>")
    decoded = [row["decoded"] for row in collect_dicts(pieces.decode(ids_df))]
    assert decoded == ["", library.decode([272]), library.decode([0, 0])]


def test_empty_input_returns_empty_result(spark):
    assert collect_dicts(pieces.round_trip(make_documents_df(spark, []))) == []
