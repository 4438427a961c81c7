"""Tests that suffix-array repetition detection matches a brute-force substring search."""

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from starweave.llm.repetition import RepetitionRules, evaluate_repetition
from starweave.llm.suffix_array import SuffixArray
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    prose,
    collect_dicts,
    add_conflicting_columns,
)

SEQUENCES = st.lists(st.integers(1, 3), max_size=40).map(lambda symbols: [*symbols, 0])


def common_prefix_length(left, right):
    return next(i for i, (a, b) in enumerate(zip(left, right)) if a != b)


def repeated_ngram_positions(words, width):
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    counts = Counter(ngrams)
    return {
        i + k
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(width)
    }


def expected_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
    covered = repeated_ngram_positions(words, 5)
    longest = 0
    while repeated_ngram_positions(words, max(longest + 1, 5)):
        longest = max(longest + 1, 5)
    n_chars = len("".join(words))
    n_repeat_words = len(repeated_ngram_positions(words, 3))
    starts = sorted(i for i in covered if i - 1 not in covered)
    ends = sorted(i + 1 for i in covered if i + 1 not in covered)
    return {
        "n_words": len(words),
        "word_chars": n_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "covered_fraction": sum(len(words[i]) for i in covered) / max(n_chars, 1),
        "longest_repeat": longest,
        "repeat_spans": [
            {"start": start, "end": end} for start, end in zip(starts, ends)
        ],
        "base_failed": len(words) < 50 or 2 * n_repeat_words > len(words),
    }


@given(SEQUENCES)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    suffix_array = SuffixArray(np.array(symbols))
    order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array.suffixes.tolist() == order
    lcp = [
        common_prefix_length(symbols[a:], symbols[b:]) for a, b in zip(order, order[1:])
    ]
    assert suffix_array.common.tolist() == [0, *lcp, 0]


@given(SEQUENCES)
def test_reports_longest_repeat_per_position_if_maximal(symbols):
    expected = set()
    for start in range(len(symbols) - 1):
        other_starts = (other for other in range(len(symbols)) if other != start)
        lcp = {
            other: common_prefix_length(symbols[start:], symbols[other:])
            for other in other_starts
        }
        longest = max(lcp.values())
        preceding_symbols = {
            symbols[other - 1] for other in lcp if lcp[other] == longest
        }
        if longest >= 2 and preceding_symbols != {symbols[start - 1]}:
            expected.add((start, longest))
    assert set(zip(*SuffixArray(np.array(symbols)).maximal_repeats(2))) == expected


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "é# ", "<b>\n", "\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(150)]
    rows = [
        *enumerate([*texts, "go " * 90, "go " * 90, "x y z"]),
        *make_edge_case_documents(),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows), "n_words", "KEPT")
    results = collect_dicts(evaluate_repetition(docs))
    assert Counter((row["doc_id"], row["text"]) for row in results) == Counter(rows)
    for row in results:
        expected = expected_metrics(row["text"] or "")
        assert {name: row[name] for name in expected} == expected
        within_limits = row["covered_fraction"] <= 0.3 and row["longest_repeat"] <= 50
        assert row["kept"] == (not row["base_failed"] and within_limits)
        assert row["a.b"] == "mine"


def test_each_threshold_rejects_independently(spark):
    def make_text_with_repeat(n_repeated, n_filler):
        return " ".join(
            [prose(0, n_repeated), prose(1, n_filler), prose(0, n_repeated)]
        )

    texts = [
        make_text_with_repeat(50, 2000),
        make_text_with_repeat(51, 2000),
        make_text_with_repeat(23, 54),
        prose(2, 49),
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))

    def get_filter_flags(rules):
        result = evaluate_repetition(docs, rules).orderBy("doc_id")
        return [(row["base_failed"], row["kept"]) for row in collect_dicts(result)]

    assert get_filter_flags(RepetitionRules()) == [
        (False, True),
        *[(False, False)] * 2,
        (True, False),
    ]
    lenient_rules = RepetitionRules(
        min_words=49, max_covered_fraction=0.6, max_longest_repeat=51
    )
    assert get_filter_flags(lenient_rules) == [(False, True)] * 4


def test_rejects_repeated_passages_but_allows_short_duplicate_line(spark):
    paragraph = prose(0, 150)
    sentence = prose(1, 35)
    line = prose(2, 9)
    texts = [
        f"{paragraph} {prose(3, 500)} {paragraph}",
        f"{sentence} {prose(4, 130)} {sentence}",
        f"{line}\n{prose(5, 55)}\n{line}",
    ]
    results = collect_dicts(
        evaluate_repetition(make_documents_df(spark, list(enumerate(texts)))).orderBy(
            "doc_id"
        )
    )
    assert not any(row["base_failed"] for row in results)
    assert [row["kept"] for row in results] == [False, False, True]


def test_empty_input_returns_empty_result(spark):
    assert collect_dicts(evaluate_repetition(make_documents_df(spark, []))) == []
