"""Tests that conversation repair matches a brute-force edit search. All turns are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starweave.llm import repair, viterbi
from starweave.llm.repair import apply_repairs, plan_repairs, summarise_repairs
from tests.llm.support import add_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force_min_cost_repair(rows):
    """Search all edits for the cheapest valid role sequence, breaking ties in ASCII order."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, edit_script, position, role_initials, messages = heapq.heappop(queue)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edit_script, messages
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (position, role_initials[-1:]) in visited
        ):
            continue
        visited.add((position, role_initials[-1:]))
        candidates = [(5, "I", 0, role, "") for role in ("user", "assistant")]
        if position < len(rows):
            role, text, defect = rows[position]
            heapq.heappush(
                queue,
                (cost + 2, edit_script + "D", position + 1, role_initials, messages),
            )
            if defect not in ("blank", "duplicate"):
                penalty = 5 * (defect == "truncated")
                candidates += [
                    (penalty + 1, "R", 1, new_role, text)
                    for new_role in ("user", "assistant")
                ]
                candidates += [(penalty, "K", 1, role, text)]
        for edit_cost, edit, n_consumed, role, text in candidates:
            next_state = (
                position + n_consumed,
                role_initials + (role or "?")[0],
                (*messages, (role, text)),
            )
            heapq.heappush(queue, (cost + edit_cost, edit_script + edit, *next_state))


def expected_repair(rows):
    """Return the summary and repaired (role, text) pairs for one conversation.

    Input rows are (turn, role, text) tuples.
    """
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    annotated, seen = [], set()
    for _, role, text in rows:
        content = text.strip(" \t\n\v\f\r")
        defect_flags = (
            not content,
            (role, text) in seen,
            not content.endswith((".", "!", "?")),
        )
        annotated.append(
            (
                role,
                text,
                next(
                    (
                        name
                        for name, flag in zip(repair.DEFECT_TYPES, defect_flags)
                        if flag
                    ),
                    None,
                ),
            )
        )
        seen.add((role, text))
    turn_numbers = {turn for turn, *_ in rows} - {None}
    n_missing = (
        min(max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers), 2**63 - 1)
        if turn_numbers
        else 0
    )
    defect_counts = [
        sum(defect == name for *_, defect in annotated) for name in repair.DEFECT_TYPES
    ]
    n_invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, edit_script, messages = brute_force_min_cost_repair(annotated)
    digest = hashlib.sha256("\n".join(map(":".join, messages)).encode()).hexdigest()
    return (
        n_missing,
        *defect_counts,
        n_invalid_transitions,
        cost,
        edit_script,
        digest,
    ), messages


def assert_equals_brute_force(turns, rows):
    plan = plan_repairs(turns)
    expected_summaries = []
    expected_turns = []
    for conv_id in {row[0] for row in rows}:
        summary, messages = expected_repair(
            [row[1:] for row in rows if row[0] == conv_id]
        )
        expected_summaries.append((conv_id, *summary))
        expected_turns += [
            (conv_id, turn, *message) for turn, message in enumerate(messages)
        ]
    assert_same_rows(summarise_repairs(plan, turns), expected_summaries)
    assert_same_rows(apply_repairs(plan), expected_turns)


def make_malformed_conversation(rng, conv_id, length):
    for turn in range(length):
        role = ("user", "assistant")[turn % 2]
        if rng.random() < 0.35:
            role = rng.choice(["system", "user", "assistant", "usr", "tool", "", None])
        text = f"Turn {turn}{rng.choice(['.', '!', '? ', '.', '.', ''])}"
        if rng.random() < 0.2:
            text = rng.choice(["Again.", "", " \t\v", None, " "])
        turn_number = rng.choice([turn] * 9 + [turn + 1, 3 * turn, None])
        yield from [(conv_id, turn_number, role, text)] * rng.choice(
            [0, 1, 1, 1, 1, 1, 1, 1, 3]
        )


@pytest.fixture
def multiplied(monkeypatch):
    """Record the direction of each chunk composition; direction 1 composes the cost matrices."""
    directions = []
    original_composed = repair._composed

    def composed_spy(chunks, own, combined, direction, longest):
        directions.append(direction)
        return original_composed(chunks, own, combined, direction, longest)

    monkeypatch.setattr(repair, "_composed", composed_spy)
    return directions


@pytest.mark.parametrize("chunk_rows", [3, 256])
def test_repair_matches_brute_force(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr(repair, "CHUNK_ROWS", chunk_rows)
    rng = random.Random(chunk_rows)
    rows = [
        row
        for n in range(300)
        for row in make_malformed_conversation(rng, n or None, 1 + n % 17)
    ]
    rows += [
        (-1, -(2**63), "user", "Far."),
        (-1, 2**63 - 1, "assistant", "long " * 200_000 + "!"),
    ]
    turns = make_df(spark, rows, TURNS_SCHEMA).repartition(3)
    assert_equals_brute_force(
        add_conflicting_columns(turns, "position", "edit", "cost"), rows
    )


def test_long_conversation_converges_in_fix_up_passes(spark, monkeypatch, multiplied):
    monkeypatch.setattr(repair, "CHUNK_ROWS", 64)
    rows = list(make_malformed_conversation(random.Random(0), 1, 450))
    assert_equals_brute_force(make_df(spark, rows, TURNS_SCHEMA), rows)
    assert multiplied == [-1]


def test_non_converging_conversations_fall_back_to_matrix_composition(
    spark, monkeypatch, multiplied
):
    monkeypatch.setattr(repair, "CHUNK_ROWS", 16)
    rows = [(1, turn, "user", f"Line {turn}.") for turn in range(201)]
    rows += [(2, turn, "user", "Hello?") for turn in range(200)] + [
        (2, 200, "assistant", "Yes.")
    ]
    assert_equals_brute_force(make_df(spark, rows, TURNS_SCHEMA), rows)
    assert multiplied == [1, -1]


@given(st.text("suaxSUAX-", min_size=1, max_size=30))
def test_early_stopping_rerun_matches_full_backward_pass(symbols):
    speculative_costs = viterbi.backward_costs(symbols, viterbi.SPECULATIVE_COSTS)
    expected = viterbi.backward_costs(symbols, viterbi.END_COSTS)
    assert (
        viterbi.backward_costs(symbols, viterbi.END_COSTS, speculative_costs)
        == expected
    )


def test_plan_lists_every_edit(spark):
    rows = [
        (7, 0, "system", "Be brief."),
        *[(7, 1, "user", "Hi!")] * 3,
        (7, 4, "user", "Hello."),
    ]
    plan = plan_repairs(
        make_df(spark, [*rows, (7, 5, "user", "And")], TURNS_SCHEMA)
    ).orderBy("step")
    assert collect_tuples(
        plan.drop("conv_id", "step", "text", "chunk", "is_whole")
    ) == [
        ("K", 0, "system", 0, "system", None, False, 0, 1, 0),
        ("K", 1, "user", 1, "user", None, False, 0, 1, 0),
        ("D", 1, "user", None, None, "duplicate", True, 0, 2, 4),
        ("R", 4, "user", 2, "assistant", None, True, 2, 1, 1),
        ("D", 5, "user", None, None, "truncated", True, 0, 1, 2),
    ]


def test_conversation_without_turns_has_empty_summary(spark):
    plan = plan_repairs(make_df(spark, [], TURNS_SCHEMA))
    expected = [(3, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]
    assert (
        collect_tuples(
            summarise_repairs(plan, make_df(spark, [(3,), (3,)], "conv_id long"))
        )
        == expected
    )
    assert apply_repairs(plan).isEmpty()
