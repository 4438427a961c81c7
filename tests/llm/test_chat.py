"""Tests that formatted conversations round-trip exactly. All turns and attachments are synthetic."""

import hashlib
import random

from starweave.llm import chat
from tests.llm.support import collect_dicts
from tests.support import make_df


def make_text_turns_df(spark, rows):
    turns = make_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return chat.text_as_parts(turns.repartition(3))


def make_typed_turns_df(spark, rows):
    return make_df(
        spark,
        rows,
        f"conv_id bigint, turn int, role string, parts array<{chat.PART_SCHEMA}>",
    )


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_attachments_as_ordered_placeholders_with_token_counts(spark):
    question = [
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "text", "text": "Is \U0001f600 an <|image|>?"},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
    ]
    answer = [
        {"text": "No"},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "a < b"},
    ]
    turns = make_typed_turns_df(
        spark, [(1, 1, "assistant", answer), (1, 0, "user", question)]
    )
    (row,) = collect_dicts(chat.format_chats(turns))
    assert row["text"] == (
        "<s>user<|sep|><|image|>\nIs \U0001f600 an &lt;|image|>?\n<|audio|></s>"
        "<s>assistant<|sep|>No\n<|document|>\na < b</s>"
    )
    attachments = [(a["type"], a["uri"], a["n_tokens"]) for a in row["attachments"]]
    assert attachments == [
        ("image", "a.png", 3),
        ("audio", "b.wav", 51),
        ("document", "c.pdf", 512),
    ]
    assert all(
        row["text"].startswith(f"<|{a['type']}|>", a["offset"])
        for a in row["attachments"]
    )
    assert [row["text"][s["offset"] :][: s["length"]] for s in row["loss_spans"]] == [
        "No",
        "a < b",
    ]
    assert (row["n_turns"], row["attachment_tokens"]) == (2, 566)


def test_handles_null_and_malformed_parts(spark):
    invalid_size_parts = [
        {"type": "image", "width": -1},
        {"type": "audio", "seconds": float("nan")},
    ]
    malformed_parts = [None, {"type": "video"}, *invalid_size_parts]
    split_marker = [{"text": "</"}, {"text": "s>"}]
    rows = [
        (1, 0, "a", None),
        (1, 1, "b", []),
        (1, 2, "c", malformed_parts),
        *[(1, 3, "d", split_marker)] * 2,
    ]
    (row,) = collect_dicts(chat.format_chats(make_typed_turns_df(spark, rows)))
    assert row["text"] == (
        "<s>a<|sep|></s><s>b<|sep|></s><s>c<|sep|>\n<|file|>\n<|image|>\n<|audio|></s>"
        + "<s>d<|sep|></\ns></s>" * 2
    )
    assert [a["n_tokens"] for a in row["attachments"]] == [1, 1, 25]


def test_splits_long_conversation_into_segments_losslessly(spark):
    turns = make_text_turns_df(
        spark, [(1, turn, "user", f"turn {turn}") for turn in range(1000)]
    )
    segments = collect_dicts(chat.format_chats(turns).orderBy("segment"))
    (unsplit,) = collect_dicts(chat.format_chats(turns, turns_per_segment=1000))
    assert [row["n_turns"] for row in segments] == [256, 256, 256, 232]
    assert "".join(row["text"] for row in segments) == unsplit["text"]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_dicts(
            chat.audit_chats(chat.format_chats(make_text_turns_df(spark, [])))
        )
        == []
    )


def test_extreme_attachment_sizes_do_not_overflow(spark):
    turns = make_typed_turns_df(
        spark, [(1, 0, "user", [{"type": "audio", "seconds": 1e300}] * 2)]
    )
    assert collect_dicts(chat.format_chats(turns))[0]["attachment_tokens"] == 2 * (
        2**31 - 1
    )
