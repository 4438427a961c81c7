"""Hash-based set aggregates: MinHash signatures, fingerprints and bitmaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multipliers of the linear hash family: the 46 primes from 2 to 199.
MULTIPLIERS = tuple(
    n for n in range(2, 200) if all(n % divisor for divisor in range(2, n))
)
N_HASHES = len(MULTIPLIERS)


def linear_minhash_signature(
    index_col: str, modulus: int, multipliers: Sequence[int] = MULTIPLIERS
) -> Column:
    """Compute a MinHash signature over dense indices: the minimum ``(a*x + 1) mod m`` per ``a``."""
    hashes = (
        f"min(({a:d}L * `{index_col}` + 1) % {max(modulus, 1):d}L)" for a in multipliers
    )
    return F.expr(f"array({', '.join(hashes)})")


def seeded_minhash_signature(member_col: str, n_hashes: int = N_HASHES) -> Column:
    """Compute a MinHash signature from independently seeded hashes of each member's value.

    No dense index is needed, which avoids a global sort and keeps signatures valid when new members
    are added. The signature of a union is the element-wise minimum of the input signatures.
    """
    hashes = (
        f"min(xxhash64(xxhash64(`{member_col}`), {seed}))" for seed in range(n_hashes)
    )
    return F.expr(f"array({', '.join(hashes)})")


def fingerprint(*columns: str) -> Column:
    """Compute an order-independent 128-bit digest of a group's rows, which must be distinct."""
    digests = [F.hex(F.bit_xor(F.xxhash64(F.lit(seed), *columns))) for seed in (1, 2)]
    return F.concat_ws("-", *digests)


def parity_bitmap(member_col: str) -> Column:
    """Build a 64-bit bitmap in which each distinct member toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    return F.expr(f"bit_xor(shiftleft(1L, cast(xxhash64(`{member_col}`) & 63 as int)))")
