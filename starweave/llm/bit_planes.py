"""Exact integer cross-products (Gram matrices) using bit-plane decomposition and popcount."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np

# Sums are stored as multi-precision limbs, where limb i has weight 2**(i * LIMB_BITS).
LIMB_BITS = 16
# Approximate number of 64-bit word pairs compared per batch.
PAIR_BATCH_SIZE = 2**17


def cross_products(rows: np.ndarray, n_bits: int) -> np.ndarray:
    """Compute ``rows.T @ rows`` as one matrix per limb, for entries in ``[0, 2**n_bits)``.

    Bit plane ``a`` of one column and bit plane ``b`` of another contribute ``2**(a + b)`` for each
    row where both bits are set. Limbs can be summed over roughly 10**11 rows without overflow.
    """
    planes = [_packed(rows >> bit & 1) for bit in range(n_bits)]
    limbs = np.zeros(
        (2 * n_bits // LIMB_BITS + 1, rows.shape[1], rows.shape[1]), np.int64
    )
    for a, b in combinations_with_replacement(range(n_bits), 2):
        counts = _common_bits(planes[a], planes[b])
        limb, shift = divmod(a + b, LIMB_BITS)
        limbs[limb] += (counts if a == b else counts + counts.T) << shift
    return limbs


def _packed(bits: np.ndarray) -> np.ndarray:
    """Pack each column into ``uint64`` words, 64 rows per word."""
    packed_bytes = np.packbits(
        np.pad(bits.astype(bool).T, ((0, 0), (0, -len(bits) % 64))), axis=1
    )
    return np.ascontiguousarray(np.ascontiguousarray(packed_bytes).view(np.uint64).T)


def _common_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the rows with both bits set, for each pair of ``left`` and ``right`` columns."""
    counts = np.zeros((left.shape[1], right.shape[1]), np.int64)
    step = max(PAIR_BATCH_SIZE // counts.size, 1)
    for start in range(0, len(left), step):
        intersection = (
            left[start : start + step, :, None] & right[start : start + step, None, :]
        )
        counts += np.bitwise_count(intersection).sum(axis=0, dtype=np.int32)
    return counts
