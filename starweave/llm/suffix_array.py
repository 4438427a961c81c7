"""Suffix array construction and maximal repeat detection for a batch of symbol sequences."""

from __future__ import annotations

import numpy as np

from starweave.llm.ragged import lengths_to_offsets

# Approximate number of symbols compared per step when extending common prefixes.
_COMPARISON_BATCH_SIZE = 2**20


class SuffixArray:
    """Suffix array of ``symbols`` and its longest common prefix (LCP) array.

    Symbols are non-negative integers. Each sequence must end with a unique sentinel symbol, so
    that no repeat crosses a sequence boundary.
    """

    def __init__(self, symbols: np.ndarray):
        self.suffixes = _sort_suffixes(symbols)
        preceding_symbols = symbols[self.suffixes - 1]
        self._differs_left = np.append(
            True, preceding_symbols[1:] != preceding_symbols[:-1]
        )
        self.common = np.append(self._common_prefixes(symbols), 0)

    def maximal_repeats(self, min_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of occurrences of repeats that cannot be extended.

        Each LCP interval is a right-maximal repeat. It is also left-maximal if its suffixes are not
        all preceded by the same symbol. Each suffix is reported only for its innermost interval,
        whose occurrence contains those of the enclosing intervals.
        """
        boundaries = np.flatnonzero(self.common >= min_length)
        depths = self.common[boundaries]
        starts = _interval_ends(boundaries.tolist(), depths.tolist(), -1)
        ends = _interval_ends(boundaries[::-1].tolist(), depths[::-1].tolist(), 1)[::-1]
        change_counts = lengths_to_offsets(self._differs_left)
        is_maximal = np.zeros(len(self.common), bool)
        is_maximal[boundaries] = change_counts[ends] > change_counts[starts + 1]

        innermost = np.arange(len(self.suffixes)) + (self.common[1:] > self.common[:-1])
        ranks = np.flatnonzero(is_maximal[innermost])
        return self.suffixes[ranks], self.common[innermost[ranks]]

    def _common_prefixes(self, symbols: np.ndarray) -> np.ndarray:
        """Compute the LCP of each suffix with its predecessor in sorted order.

        Only adjacent suffixes preceded by different symbols (irreducible LCP values) are compared
        directly. Every other common prefix ends at the same position as that of the suffix starting
        one symbol earlier (Kaerkkaeinen, Manzini and Puglisi, 2009).
        """
        ranks = np.flatnonzero(self._differs_left[1:]) + 1
        starts = self.suffixes[ranks]
        ends = np.arange(len(symbols))
        ends[starts] += _common_prefix_lengths(
            symbols, starts, self.suffixes[ranks - 1]
        )
        return np.maximum.accumulate(ends)[self.suffixes] - self.suffixes


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, skipping those whose rank is already final."""
    suffixes = np.arange(len(symbols))
    unresolved = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    keys, prefix_length = symbols, 1
    while len(unresolved):
        order = np.argsort(keys)
        keys = keys[order]
        starts = suffixes[unresolved[order]]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffixes[unresolved] = starts
        ranks[starts] = np.maximum.accumulate(unresolved * is_group_start[:-1])
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        unresolved = unresolved[tied]
        starts = starts[tied]
        keys = ranks[starts] * len(symbols) + ranks[starts + prefix_length]
        prefix_length *= 2
    return suffixes


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, comparing in blocks of increasing size."""
    lengths = (symbols[left] == symbols[right]).astype(np.int64)
    active, stride = np.flatnonzero(lengths), 1
    while len(active):
        stride = max(min(2 * stride, _COMPARISON_BATCH_SIZE // len(active)), 1)
        offsets = lengths[active, None] + np.arange(stride)
        left_block, right_block = (
            symbols.take(s[active, None] + offsets, mode="clip") for s in (left, right)
        )
        mismatches = left_block != right_block
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch]
    return lengths


def _interval_ends(boundaries: list[int], depths: list[int], step: int) -> np.ndarray:
    """For each suffix boundary, find the nearest one with a smaller LCP in direction ``step``.

    ``boundaries`` must be ordered opposite to ``step``. Unlisted boundaries are treated as having
    a smaller LCP than all listed ones.
    """
    ends: list[int] = []
    stack: list[tuple[int, int]] = []
    for boundary, depth in zip(boundaries, depths):
        if not stack or stack[-1][0] != boundary + step:
            stack = [(boundary + step, 0)]
        while stack[-1][1] >= depth:
            stack.pop()
        ends.append(stack[-1][0])
        stack.append((boundary, depth))
    return np.array(ends, np.int64)
