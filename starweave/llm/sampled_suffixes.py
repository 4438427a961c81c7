"""Suffix arrays that store their text inline, for finding duplicate fixed-length windows.

A *sparse* array stores one suffix per run of consecutive windows. Each window selects its suffix
based only on its own bytes (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024), so identical
windows select suffixes that start with the same *seed* and no duplicate is missed. Each entry
stores the bytes of its windows, so entries can be compared exactly without rereading the
documents. A *dense* array has one entry per window and uses the whole window as the seed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from starweave.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    ragged_arange,
    slice_by_size,
)
from starweave.llm.words import GOLDEN_RATIO_64, mix64

MIN_WINDOW_BYTES = 10
# Approximate maximum number of entries in an array built from texts or by expanding another array.
RUN_ENTRIES = 150_000

LOCATION_DTYPE = np.dtype([("doc_id", "<i8"), ("text_hash", "<i8"), ("start", "<i4")])
# Sentinel start for entries from earlier batches, which precede all others and need no location.
_EARLIER = -(2**30)

_GRAM_BYTES = 5
_MAX_MARGIN = 63
# Above this many sorted runs, a full re-sort is faster than a merge.
_FEW_RUNS = 4
_MANY_ENTRIES = 4096
# Parts with fewer entries stay uncompressed. The two formats are distinguishable because UTF-8
# text never starts with the zstd frame header.
_FEW_ENTRIES = 32
# Limited by the n-gram sort key, which packs a 16-bit hash above a 16-bit position.
_WINDOWS_AT_ONCE = 2**15


def sparse_margin(window: int) -> int:
    """Return the maximum offset within a window at which its sampled suffix can start."""
    return min((window - _GRAM_BYTES + 1) // 2 - 1, _MAX_MARGIN)


@dataclass(frozen=True)
class SampledSuffixes:
    """Sampled suffixes sorted by seed.

    Each row of ``entries`` holds the ``margin`` bytes preceding the suffix, the first ``window``
    bytes of the suffix, the offset of the entry's first window within those bytes, and its window
    count. An entry with zero windows is a *marker*, indicating that more windows with the same seed
    are stored in a dense array.
    """

    window: int
    entries: np.ndarray
    places: np.ndarray

    @classmethod
    def of_texts(
        cls, texts: Ragged, text_locations: np.ndarray, window: int
    ) -> Iterator[SampledSuffixes]:
        """Yield sparse arrays covering every window of ``texts``, given one location per text."""
        margin = sparse_margin(window)
        padded = np.pad(texts.values, (margin, window + 8))
        sample_offsets = _select_sample_offsets(
            padded[margin:], len(texts.values), margin + 1
        )
        ends = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
        is_boundary = np.ones(len(sample_offsets) + 1, bool)
        is_boundary[1:-1] = sample_offsets[1:] + 1 != sample_offsets[:-1]
        is_boundary[texts.offsets] = is_boundary[ends] = True
        boundaries = np.flatnonzero(is_boundary)
        first_runs = np.searchsorted(boundaries, texts.offsets[:-1])
        runs = ragged_arange(first_runs, np.searchsorted(boundaries, ends) - first_runs)
        text_indices = runs.owners()

        contexts = sliding_window_view(padded, margin + window + 2)
        columns = np.arange(margin + window + 2) - np.arange(margin + 1)[:, None]
        for chunk_start in range(0, len(runs.values), RUN_ENTRIES):
            chunk = slice(chunk_start, chunk_start + RUN_ENTRIES)
            starts = boundaries[runs.values[chunk]]
            counts = boundaries[runs.values[chunk] + 1] - starts
            first_offsets = margin - sample_offsets[starts]
            entries = contexts[starts + sample_offsets[starts]]
            entries *= (columns >= 0).view(np.uint8).take(first_offsets, axis=0)
            entries *= (
                (columns < window)
                .view(np.uint8)
                .take(first_offsets + counts - 1, axis=0)
            )
            entries[:, -2], entries[:, -1] = first_offsets, counts
            locations = text_locations.take(text_indices[chunk])
            locations["start"] = starts - texts.offsets[text_indices[chunk]]
            yield cls(window, entries, locations)._sorted()

    @classmethod
    def merged(cls, arrays: Sequence[SampledSuffixes]) -> SampledSuffixes:
        """Merge sorted arrays into one. NumPy's stable sort detects and merges the sorted runs."""
        if len(arrays) == 1:
            return arrays[0]
        entries = np.concatenate([array.entries for array in arrays])
        combined = cls(
            arrays[0].window,
            entries,
            np.concatenate([array.places for array in arrays]),
        )
        if len(arrays) > _FEW_RUNS:
            return combined._sorted()
        return combined[np.argsort(combined._seeds, kind="stable")]

    @classmethod
    def unpacked(
        cls, window: int, margin: int, entries: pa.Array, locations: pa.Array | None
    ) -> SampledSuffixes:
        """Deserialize parts produced by :meth:`packed` into a single array.

        If ``locations`` is None, the entries are treated as coming from earlier batches.
        """
        is_uncompressed = pc.invert(pc.starts_with(entries, zstandard.FRAME_HEADER))
        rows = _joined(entries, is_uncompressed).reshape(-1, margin + window + 2)
        if locations is None:
            combined = cls(
                window,
                rows,
                np.array([(0, 0, _EARLIER)], LOCATION_DTYPE).repeat(len(rows)),
            )
        else:
            combined = cls(
                window, rows, _joined(locations, is_uncompressed).view(LOCATION_DTYPE)
            )
        return combined._sorted() if len(entries) > 1 else combined

    def packed(self, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Serialize the entries and locations of each part.

        Locations are null for parts that only contain entries from earlier batches.
        """
        # Entries tend to share single words rather than long passages. Searching for such short
        # matches only pays off in large parts.
        has_large_part = np.diff(offsets).max(initial=0) > _MANY_ENTRIES
        match_options = (
            {"hash_log": 16, "min_match": 5} if has_large_part else {"min_match": 7}
        )
        params = zstandard.ZstdCompressionParameters.from_level(1, **match_options)
        compress = zstandard.ZstdCompressor(compression_params=params).compress
        entries = _serialize_parts(self.entries, offsets, compress)
        locations = pa.nulls(len(offsets) - 1)
        if self._is_new.any():
            has_new = np.diff(lengths_to_offsets(self._is_new)[offsets]) > 0
            locations = pc.if_else(
                has_new, _serialize_parts(self.places, offsets, compress), None
            )
        return entries, locations

    def __len__(self) -> int:
        return len(self.entries)

    def __getitem__(self, rows: np.ndarray) -> SampledSuffixes:
        rows = np.flatnonzero(rows) if rows.dtype == bool else rows
        return SampledSuffixes(
            self.window, self.entries.take(rows, axis=0), self.places.take(rows)
        )

    def by_shard(self, n_shards: int) -> tuple[SampledSuffixes, np.ndarray, np.ndarray]:
        """Return the entries grouped by shard, the non-empty shard IDs, and their offsets.

        Entries are hash-partitioned by seed. Doubling ``n_shards`` splits each shard in two.
        """
        hashes = np.zeros(len(self), np.uint64)
        for start in (*range(self._margin, self.window - 8, 8), self.window - 8):
            hashes = (
                hashes * GOLDEN_RATIO_64
                + self.entries[:, start : start + 8].view("<u8")[:, 0]
            )
        shards = (mix64(hashes) % np.uint64(n_shards)).view(np.int64)
        keys = np.sort(shards << 32 | np.arange(len(self)))
        starts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
        return self[keys & 0xFFFFFFFF], keys[starts] >> 32, np.append(starts, len(self))

    def scanned_against(self, levels: Iterable[SampledSuffixes]) -> SampledSuffixes:
        """Return entries that share a seed within this array or with an entry in ``levels``.

        The matching entries from ``levels`` are included in the result.
        """
        group_sizes = self._intervals().lengths
        level_matches = []
        is_matched = np.repeat(group_sizes > 1, group_sizes)
        for level in levels:
            seeds = np.concatenate([self._seeds, level._seeds])
            order = np.argsort(seeds, kind="stable")
            is_new = order < len(self)
            # The merge is stable, so the level's entries come last within each seed group.
            transitions = np.flatnonzero(is_new[:-1] & ~is_new[1:])
            transitions = transitions[
                seeds.take(order[transitions]) == seeds.take(order[transitions + 1])
            ]
            shared_seeds = seeds.take(order[transitions])
            ends = np.searchsorted(seeds[len(self) :], shared_seeds, "right")
            starts = order[transitions + 1] - len(self)
            is_matched[order[transitions]] = True
            level_matches.append(level[ragged_arange(starts, ends - starts).values])
        return SampledSuffixes.merged([self[is_matched], *level_matches])

    def split_copies(self) -> tuple[SampledSuffixes, SampledSuffixes]:
        """Deduplicate entries across documents, keeping those from the earliest document.

        Returns the retained entries and the duplicates from the current batch, excluding markers.
        """
        group_sizes = self._intervals().lengths
        rows = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        candidates = self[rows]
        binary_type = pa.binary(self.entries.shape[1])
        entry_bytes = pa.Array.from_buffers(
            binary_type, len(rows), [None, pa.py_buffer(candidates.entries)]
        )
        codes = entry_bytes.dictionary_encode().indices.to_numpy()
        ranks = candidates._ranks()
        min_ranks = np.full(len(rows), len(rows))
        np.minimum.at(min_ranks, codes, ranks)
        is_duplicate = np.zeros(len(self), bool)
        is_duplicate[rows] = ranks > min_ranks[codes]
        return (
            self[~is_duplicate],
            self[is_duplicate & self._is_new & (self._counts > 0)],
        )

    def split_crowds(self, max_texts: int) -> tuple[SampledSuffixes, SampledSuffixes]:
        """Split off hot seeds, which are those that occur in more than ``max_texts`` texts.

        Returns the array with each hot seed replaced by a marker, and the hot seeds' entries.
        """
        groups = self._intervals()
        n_texts = groups.sums(
            Ragged(self.places["text_hash"], groups.offsets).run_starts()
        )
        is_hot = np.repeat(n_texts > max_texts, groups.lengths)
        keep_mask = ~is_hot
        keep_mask[groups.offsets[:-1]] = True
        with_markers = self[keep_mask]
        with_markers.entries[is_hot[keep_mask], : self._margin] = 0
        with_markers.entries[is_hot[keep_mask], self.window :] = 0
        return with_markers, self[is_hot]

    def split_contested(self) -> tuple[SampledSuffixes, SampledSuffixes]:
        """Return unmarked seed groups that may contain duplicate windows, and marked groups."""
        groups, ranks = self._intervals(), self._ranks()
        min_rank, max_rank = (
            ufunc.reduceat(ranks, groups.offsets[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        has_marker = groups.sums(self._counts == 0) > 0
        is_candidate = (min_rank < max_rank) & (max_rank >= 0) & ~has_marker
        return (
            self[is_candidate.repeat(groups.lengths)],
            self[has_marker.repeat(groups.lengths)],
        )

    def expanded(self) -> Iterator[SampledSuffixes]:
        """Yield dense arrays covering every window. A seed group is never split across arrays."""
        groups = self._intervals()
        contexts = sliding_window_view(self.entries, self.window + 2, axis=1)
        for chunk in slice_by_size(groups.sums(self._counts), RUN_ENTRIES):
            start, end = groups.offsets[[chunk.start, chunk.stop]]
            window_offsets = ragged_arange(0, self._counts[start:end])
            rows = start + window_offsets.owners()
            entries = contexts[rows, self.entries[rows, -2] + window_offsets.values]
            entries[:, -2:] = 0, 1
            locations = self.places.take(rows)
            locations["start"] += window_offsets.values
            yield SampledSuffixes(self.window, entries, locations)._sorted()

    @property
    def ends(self) -> np.ndarray:
        """End offset of each entry's last window within its text."""
        return self.places["start"].astype(np.int64) + self._counts + (self.window - 1)

    @property
    def _margin(self) -> int:
        return self.entries.shape[1] - self.window - 2

    @property
    def _seeds(self) -> np.ndarray:
        seeds = self.entries[:, self._margin : self.window]
        return seeds.view(f"S{seeds.shape[1]}")[:, 0]

    @property
    def _counts(self) -> np.ndarray:
        return self.entries[:, -1]

    @property
    def _is_new(self) -> np.ndarray:
        return self.places["start"] >= 0

    def _sorted(self) -> SampledSuffixes:
        """Sort by seed, presorting on an 8-byte integer prefix to reduce full comparisons."""
        prefixes = self.entries[:, self._margin : self._margin + 8].view(">u8")[:, 0]
        prefix_order = np.argsort(prefixes.astype(np.uint64))
        return self[
            prefix_order[np.argsort(self._seeds.take(prefix_order), kind="stable")]
        ]

    def _intervals(self) -> Ragged:
        """Group adjacent entries by seed. The last 8 bytes are enough to find most boundaries."""
        tails = self.entries[:, self.window - 8 : self.window].view("<u8")[:, 0]
        tail_matches = np.flatnonzero(tails[1:] == tails[:-1])
        is_boundary = np.ones(len(self) + 1, bool)
        is_boundary[tail_matches + 1] = (
            self._seeds[tail_matches] != self._seeds[tail_matches + 1]
        )
        return Ragged(self.entries, np.flatnonzero(is_boundary))

    def _ranks(self) -> np.ndarray:
        """Rank entries by document ID. Entries from earlier batches get negative ranks."""
        doc_ranks = np.unique(self.places["doc_id"], return_inverse=True)[1]
        return np.where(self._is_new, doc_ranks, np.arange(-len(self), 0))


def _serialize_parts(
    rows: np.ndarray, offsets: np.ndarray, compress: Callable[..., bytes]
) -> pa.Array:
    """Serialize each part of ``rows`` to bytes, compressing the large ones.

    Parts get smaller as the shard count grows. Only those worth compressing are processed
    individually, so the cost scales with the number of entries rather than the number of parts.
    """
    data = Ragged(rows.ravel().view(np.uint8), offsets * rows[:1].nbytes)
    is_large = np.diff(offsets) >= _FEW_ENTRIES
    bounds = zip(
        data.offsets[:-1][is_large].tolist(), data.offsets[1:][is_large].tolist()
    )
    compressed = pa.array(
        [compress(data.values[start:end]) for start, end in bounds], pa.large_binary()
    )
    return pc.replace_with_mask(data.to_binary(), pa.array(is_large), compressed)


def _joined(parts: pa.Array, is_uncompressed: pa.Array) -> np.ndarray:
    """Decompress and concatenate parts from :func:`_serialize_parts`, uncompressed parts first."""
    decompress = zstandard.ZstdDecompressor().decompress
    raw_bytes = Ragged.of_bytes(parts.filter(is_uncompressed)).values
    decompressed = map(
        decompress, Ragged.of_bytes(parts.filter(pc.invert(is_uncompressed)))
    )
    return np.frombuffer(
        b"".join([raw_bytes, *decompressed] if len(raw_bytes) else decompressed),
        np.uint8,
    )


def _select_sample_offsets(
    padded: np.ndarray, n_windows: int, n_choices: int
) -> np.ndarray:
    """Return the offset of each window's minimum-hash n-gram, modulo ``n_choices``."""
    sample_offsets = np.empty(n_windows, np.uint8)
    n_grams = 2 * n_choices
    positions = np.arange(_WINDOWS_AT_ONCE + n_grams, dtype=np.uint32)
    hash_multiplier = GOLDEN_RATIO_64 << np.uint64(64 - 8 * _GRAM_BYTES)
    for start in range(0, n_windows, _WINDOWS_AT_ONCE):
        count = min(n_windows - start, _WINDOWS_AT_ONCE)
        grams = np.ndarray(count + n_grams - 1, "<u8", padded, start, (1,))
        min_keys = (grams * hash_multiplier >> 48).astype(np.uint32) << 16 | positions[
            : len(grams)
        ]
        width = 1
        while width < n_grams:
            step = min(width, n_grams - width)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        offsets = (min_keys - positions[:count]).astype(np.uint8)
        sample_offsets[start : start + count] = np.minimum(
            offsets, offsets - np.uint8(n_choices)
        )
    return sample_offsets
