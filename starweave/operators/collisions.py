"""Count LSH candidate pairs in large buckets using one bit per pair instead of one row.

Sets are partitioned into tiles, and a bucket's sets within a tile form a bitmap. A set's candidates
in one band are the AND of the bitmaps of its hashes in that band. Its candidates for a band width
are the OR over all bands, and a popcount counts each once, however often the pair collides.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.numbering import number_rows
from starweave.operators.sets import suffix_columns
from starweave.operators.skew import tiled_join
from starweave.sources.scratch import materialize

TILE_SETS = 4096
SET_BATCH_SIZE = 64

BUCKET_KEYS = ("position", "hash")


def count_candidate_pairs(
    entries: DataFrame, n_hashes: int, band_widths: Sequence[int]
) -> DataFrame:
    """Return partial counts ``n`` per ``rows_per_band`` that sum to the pairs sharing a band.

    ``entries`` holds a subset of each signature's hashes: the set's ``id``, its number of
    ``copies``, the ``position``, the ``hash`` and the bucket ``size``. Pairs of duplicates are
    counted too. A band counts only if all of its hashes are present.
    """
    # Sort sets by their largest bucket so that few tiles share a bucket.
    largest_buckets = entries.groupBy("id").agg(
        F.max(F.struct("size", *BUCKET_KEYS)).alias("largest")
    )
    indexed_sets, _ = number_rows(largest_buckets, ["largest", "id"], "place")
    entry = F.struct((F.col("place") % TILE_SETS).cast("int").alias("slot"), "copies")
    tiles = (
        entries.join(indexed_sets.drop("largest"), "id")
        .groupBy(F.expr(f"place div {TILE_SETS} AS tile"), *BUCKET_KEYS)
        .agg(F.collect_list(entry).alias("sets"))
        .select("tile", *BUCKET_KEYS, "sets.slot", "sets.copies")
    )
    tiles = materialize(tiles, "bucket-tiles")
    joined = tiled_join(
        suffix_columns(tiles, 1, *BUCKET_KEYS),
        suffix_columns(tiles, 2, *BUCKET_KEYS),
        BUCKET_KEYS,
    )
    # These rows are small but expensive to process, so their partitions must not be coalesced.
    n_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_pairs = joined.filter("tile_1 <= tile_2").repartition(
        n_partitions, "tile_1", "tile_2"
    )
    counter = _make_tile_pair_counter(n_hashes, tuple(band_widths), TILE_SETS)
    return tile_pairs.groupBy("tile_1", "tile_2").applyInArrow(
        counter, "rows_per_band int, n bigint"
    )


def _make_tile_pair_counter(
    n_hashes: int, band_widths: tuple[int, ...], size: int
) -> Callable[[pa.Table], pa.Table]:
    """Build the Arrow UDF for one pair of tiles, which receives one row per shared bucket.

    The UDF references no module of this package, which may not be installed on the executors.
    """

    def unpack_tile(
        buckets: pa.Table, side: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bucket index and slot of each entry in a tile, and the copies per slot."""
        slot_lists, copies = (
            buckets[f"{name}_{side}"].combine_chunks() for name in ("slot", "copies")
        )
        slots = slot_lists.flatten().to_numpy()
        weights = np.zeros(size, np.int64)
        weights[slots] = copies.flatten()
        return slot_lists.value_parent_indices().to_numpy(), slots, weights

    def build_bitmaps(rows: np.ndarray, slots: np.ndarray, n_rows: int) -> np.ndarray:
        words = np.zeros((n_rows, -(-size // 64)), np.uint64)
        np.bitwise_or.at(
            words, (rows, slots >> 6), np.uint64(1) << (slots & 63).astype(np.uint64)
        )
        return words

    def count_pairs(buckets: pa.Table) -> pa.Table:
        rows_1, slots_1, copies_1 = unpack_tile(buckets, 1)
        rows_2, slots_2, copies_2 = unpack_tile(buckets, 2)
        bucket_bitmaps = build_bitmaps(rows_2, slots_2, len(buckets) + 1)
        bucket_index = np.full((n_hashes, size), len(buckets))
        bucket_index[buckets["position"].to_numpy()[rows_1], slots_1] = rows_1
        bit_positions = np.arange(int(copies_2.max()).bit_length())
        bit_planes = build_bitmaps(
            *np.nonzero(copies_2 >> bit_positions[:, None] & 1), len(bit_positions)
        )

        occupied_slots = np.flatnonzero(copies_1)
        n_candidates = np.zeros((len(band_widths), size), np.int64)
        for slots in np.split(
            occupied_slots, range(SET_BATCH_SIZE, len(occupied_slots), SET_BATCH_SIZE)
        ):
            hash_matches = bucket_bitmaps[bucket_index[:, slots]]
            for row, width in enumerate(band_widths):
                bands = hash_matches[: n_hashes // width * width].reshape(
                    -1, width, *hash_matches.shape[1:]
                )
                candidates = np.bitwise_or.reduce(np.bitwise_and.reduce(bands, axis=1))
                plane_counts = np.bitwise_count(candidates[:, None] & bit_planes).sum(
                    axis=2, dtype=np.int64
                )
                n_candidates[row, slots] = (plane_counts << bit_positions).sum(axis=1)

        n_pairs = n_candidates @ copies_1
        if buckets["tile_1"][0] == buckets["tile_2"][0]:
            n_pairs = (n_pairs - (n_candidates > 0) @ copies_1) // 2
        return pa.table(
            {"rows_per_band": pa.array(band_widths, pa.int32()), "n": n_pairs}
        )

    return count_pairs
