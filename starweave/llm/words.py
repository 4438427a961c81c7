"""Vectorized tokenization of UTF-8 texts, and hashing of words and shingles."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from starweave.llm.ragged import Ragged, lengths_to_offsets, ragged_arange

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
ASCII_LOWER_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class TokenizedTexts:
    """A batch of texts split into words on ``separators`` and mapped through ``translation_table``.

    ``spellings`` holds the bytes of every word. The words of text ``i`` range from ``offsets[i]``
    to ``offsets[i + 1]``.
    """

    def __init__(
        self, texts: Ragged, separators: bytes, translation_table: bytes | None = None
    ):
        raw_bytes = texts.values.tobytes()
        word_byte_table = bytes(code not in separators for code in range(256))
        is_word_byte = np.frombuffer(raw_bytes.translate(word_byte_table), bool)
        boundaries = np.append(
            np.flatnonzero(Ragged(is_word_byte, texts.offsets).run_starts()),
            len(raw_bytes),
        )
        word_runs = np.flatnonzero(is_word_byte[boundaries[:-1]])
        starts = boundaries[word_runs]
        word_bytes = np.frombuffer(
            raw_bytes.translate(translation_table, separators), np.uint8
        )
        self.spellings = Ragged(
            word_bytes, lengths_to_offsets(boundaries[word_runs + 1] - starts)
        )
        self.offsets = np.searchsorted(starts, texts.offsets)

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word, grouped by text. Words are read in 8-byte blocks."""
        word_bytes = self.spellings.values
        lengths = self.spellings.lengths
        padded = np.append(word_bytes, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(word_bytes), "<u8", padded, strides=(1,))
        n_blocks = (lengths + 7) >> 3
        block_starts = ragged_arange(self.spellings.offsets[:-1], n_blocks, 8)
        bytes_left = (
            np.repeat(self.spellings.offsets[1:], n_blocks) - block_starts.values
        )
        unused_bits = (8 * np.maximum(8 - bytes_left, 0)).view(np.uint64)
        block_hashes = mix64(
            (uint64_view[block_starts.values] << unused_bits)
            + bytes_left.view(np.uint64) * GOLDEN_RATIO_64
        )
        prefix_sums = lengths_to_offsets(block_hashes.view(np.int64))[
            block_starts.offsets
        ]
        return Ragged(np.diff(prefix_sums).view(np.uint64), self.offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def shingle_sets(word_hashes: Ragged, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's shingles of ``width`` words.

    A text with fewer words forms a single shingle, and a text with no words has none.
    """
    padded = np.insert(word_hashes.values, np.repeat(word_hashes.offsets[1:], width), 0)
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(word_hashes.lengths - width + 1, word_hashes.lengths > 0)
    starts = ragged_arange(
        word_hashes.offsets[:-1] + width * np.arange(len(word_hashes)), counts
    )
    shingles = Ragged(
        mix64(rolling_hashes[starts.values]).view(np.int64), starts.offsets
    ).sorted()
    return shingles.keep(shingles.run_starts())


def parity_bitmaps(hashes: Ragged, length: int) -> pa.Array:
    """Return a parity bitmap of ``length`` 64-bit integers for each sequence of hashes.

    The Hamming distance between two bitmaps is a lower bound on the number of hashes in which
    their sequences differ.
    """
    bitmaps = np.zeros(len(hashes) * length, np.int64)
    indices = hashes.owners() * length + (hashes.values >> 6) % length
    np.bitwise_xor.at(bitmaps, indices, 1 << (hashes.values & 63))
    return pa.FixedSizeListArray.from_arrays(bitmaps, length)
