"""Viterbi search for the minimum-cost edits that make roles alternate in a conversation chunk.

A conversation is well formed if it is empty, or consists of an optional system turn followed by
user-assistant pairs. Rows are encoded as *symbols*: ``s``, ``u``, ``a``, or ``x`` for any other
role, in upper case if the text is truncated, and ``-`` for a row that must be deleted.

A *cost vector* holds the cost of completing the conversation from each state. Only relative costs
affect the result, so vectors are normalized by subtracting their minimum.
"""

from __future__ import annotations

from collections.abc import Sequence

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Costs of keep, relabel, delete and insert, and the penalty to keep or relabel a truncated row.
EDIT_COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATION_COST = 5
UNREACHABLE = 2**60

# Indexed by state: the expected role, the next state, and the edits needed to end a conversation.
_EXPECTED_ROLE = "uuau"
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_CLOSING_EDITS = ("", "II", "I", "")

END_COSTS = [EDIT_COSTS["I"] * len(edits) for edits in _CLOSING_EDITS]
SPECULATIVE_COSTS = [0] * len(STATES)

# Order of the edits within a row. Deletes sort first, so inserts are deferred until a kept row.
INSERT_BEFORE, OWN_EDIT, DELETE_COPIES, INSERT_AFTER = range(4)


def _get_transitions(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Return ``(edits, cost, next_state)`` for each way to consume a row, in ASCII edit order."""
    transitions = [("D", state)]
    if symbol != "-":
        for insert, from_state in (("", state), ("I", _NEXT_STATE[state])):
            transitions.append(
                (
                    insert
                    + ("K" if symbol.lower() == _EXPECTED_ROLE[from_state] else "R"),
                    _NEXT_STATE[from_state],
                )
            )
    if symbol.lower() == "s" and state == START:
        transitions.append(("K", AFTER_SYSTEM))
    penalty = TRUNCATION_COST * symbol.isupper()
    return [
        (edits, sum(map(EDIT_COSTS.get, edits)) + penalty * (edits != "D"), next_state)
        for edits, next_state in sorted(transitions)
    ]


_TRANSITIONS = {
    symbol: [_get_transitions(symbol, state) for state in STATES]
    for symbol in "suaxSUAX-"
}


def backward_costs(
    symbols: str, end: list[int], known: Sequence[list[int]] = ()
) -> list[list[int]]:
    """Return the cost vector before each row, followed by the terminal vector ``end``.

    ``known`` is a previous result for a different ``end``. Once a vector matches its known
    counterpart up to a constant, all earlier vectors do too, so the pass stops early.
    """
    vectors = [end]
    for row in reversed(range(len(symbols))):
        vector = _backward_step(symbols[row], vectors[-1])
        min_cost = min(vector)
        vectors.append([cost - min_cost for cost in vector])
        if known and vectors[-1] == known[row]:
            return [*known[:row], *reversed(vectors)]
    return vectors[::-1]


def transfer_matrix(symbols: str, is_last: bool) -> list[list[int]]:
    """Return the minimum cost of traversing the chunk, indexed by exit state, then entry state.

    The last chunk ends the conversation, so its costs are the same for every exit state.
    """
    matrix = []
    for exit_state in STATES:
        vector = (
            END_COSTS
            if is_last
            else [UNREACHABLE * (state != exit_state) for state in STATES]
        )
        for symbol in reversed(symbols):
            vector = _backward_step(symbol, vector)
        matrix.append(vector)
    return matrix


def exits(symbols: str, costs: Sequence[list[int]]) -> list[tuple[int, int]]:
    """Return the exit state and output turn count of the chunk's trace from each entry state."""
    return [trace(symbols, costs, state, 0, False)[-1][-2:] for state in STATES]


def trace(
    symbols: str, costs: Sequence[list[int]], state: int, n_turns: int, is_last: bool
) -> list[tuple[int, int, str, int, int]]:
    """Return the minimum-cost edit sequence, breaking ties lexicographically.

    Each step is ``(row, order, edit, state, n_turns)``, with the last two taken after the edit.
    """
    steps = []
    for row, symbol in enumerate(symbols):
        next_costs = costs[row + 1]
        edits, _, next_state = min(
            _TRANSITIONS[symbol][state], key=lambda t: t[1] + next_costs[t[2]]
        )
        if len(edits) > 1:
            n_turns += 1
            steps.append((row, INSERT_BEFORE, "I", _NEXT_STATE[state], n_turns))
        state = next_state
        n_turns = n_turns + (edits != "D")
        steps.append((row, OWN_EDIT, edits[-1], state, n_turns))
    for order, edit in enumerate(
        _CLOSING_EDITS[state] if is_last else "", INSERT_AFTER
    ):
        state, n_turns = _NEXT_STATE[state], n_turns + 1
        steps.append((len(symbols) - 1, order, edit, state, n_turns))
    return steps


def _backward_step(symbol: str, next_costs: Sequence[int]) -> list[int]:
    return [
        min([cost + next_costs[next_state] for _, cost, next_state in transitions])
        for transitions in _TRANSITIONS[symbol]
    ]
