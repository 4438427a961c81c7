"""MinHash signatures and locality-sensitive hashing (LSH) over ``members`` tables.

Two sets share a MinHash value with probability equal to their Jaccard similarity ``s``. With 23
bands of 2 rows, their signatures match in some band with probability ``1 - (1 - s**2)**23``,
which is 0.9987 at 0.5 (Leskovec, Rajaraman and Ullman, "Mining of Massive Datasets", ch. 3).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.hashing import (
    MULTIPLIERS,
    N_HASHES,
    linear_minhash_signature,
    parity_bitmap,
    seeded_minhash_signature,
)
from starweave.operators import skew
from starweave.operators.collisions import BUCKET_KEYS, count_candidate_pairs
from starweave.operators.copies import collapse_copies, search_around_copies
from starweave.operators.intersection import compute_jaccard_scores
from starweave.operators.numbering import code_book, number_rows
from starweave.operators.sets import (
    SIMILARITY_THRESHOLD,
    flag_affected_rows,
    suffix_columns,
)
from starweave.operators.skew import (
    find_hot_keys,
    repartition_and_group,
    salted_join,
    semi_join,
    with_running_sum,
    repartition_by_row_count,
    tiled_join,
)
from starweave.operators.stats import get_distinct_ids
from starweave.operators.threshold_join import find_similar_sets, verify
from starweave.session import run_concurrently
from starweave.sources.scratch import materialize

ROWS_PER_BAND = 2
CHUNK_SIZE = 1000

# Buckets with more sets than this are oversized and are excluded from the self-join.
MAX_BUCKET_SIZE = 256


def index_members(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct members with an ascending zero-based ``index``, and their count."""
    return number_rows(get_distinct_ids(members, "member"), ["member"], "index")


def build_characteristic_matrix(
    members: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return each set's sorted ``members`` and their ``indexes``, one row per bounded ``chunk``."""
    indexed, _, hot_keys = _with_member_index(members)
    index_range = F.floor(F.col("index") / skew.HOT_KEY_ROWS)
    ranked = with_running_sum(
        indexed, "place", F.lit(1), "id", index_range, "index", hot_keys
    )
    chunk = F.floor((F.col("place") - 1) / chunk_size).cast("int")
    return ranked.groupBy("id", chunk.alias("chunk")).agg(
        F.sort_array(F.collect_list("member")).alias("members"),
        F.sort_array(F.collect_list("index")).alias("indexes"),
    )


def compute_minhash_signatures(
    members: DataFrame, multipliers: Sequence[int] = MULTIPLIERS
) -> DataFrame:
    """Compute each set's ``size`` and ``signature`` using linear hashes of the member indexes."""
    return _build_linear_sketches(members, multipliers).drop("bitmap")


def _build_linear_sketches(
    members: DataFrame, multipliers: Sequence[int] = MULTIPLIERS
) -> DataFrame:
    indexed, n_members, _ = _with_member_index(members)
    return repartition_and_group(indexed, "id").agg(
        F.count("*").alias("size"),
        parity_bitmap("index").alias("bitmap"),
        linear_minhash_signature("index", n_members, multipliers).alias("signature"),
    )


def _with_member_index(members: DataFrame) -> tuple[DataFrame, int, skew.HotKeys]:
    (member_index, n_members), hot_keys = run_concurrently(
        members.sparkSession,
        lambda: index_members(members),
        lambda: find_hot_keys(members, "id", "member"),
    )
    return (
        salted_join(members, member_index, "member", hot=hot_keys),
        n_members,
        hot_keys,
    )


def explode_lsh_bands(
    signatures: DataFrame, rows_per_band: int = ROWS_PER_BAND
) -> DataFrame:
    """Explode ``signature`` into one row per ``band`` with its ``hashes``, dropping any remainder."""
    n_bands = F.floor(F.size("signature") / rows_per_band).cast("int")
    banded = signatures.filter(n_bands > 0).withColumn(
        "band", F.explode(F.sequence(F.lit(0), n_bands - 1))
    )
    hashes = F.slice("signature", F.col("band") * rows_per_band + 1, rows_per_band)
    return banded.withColumn("hashes", hashes).drop("signature")


def build_lsh_buckets(bands: DataFrame) -> DataFrame:
    """Return the sorted ``items`` and ``n_items`` of each (``band``, ``hashes``) bucket.

    For reporting only: row size grows with bucket size, so the similarity searches never use it.
    """
    return bands.groupBy("band", "hashes").agg(
        F.count("*").alias("n_items"), F.sort_array(F.collect_list("id")).alias("items")
    )


def _find_band_collisions(signatures: DataFrame, rows_per_band: int) -> DataFrame:
    """Return one row per pair ``id_1 < id_2`` and ``band`` in which their signatures match."""
    hash_cols = {f"hash_{row}": F.get("hashes", row) for row in range(rows_per_band)}
    bands = (
        explode_lsh_bands(signatures, rows_per_band)
        .withColumns(hash_cols)
        .drop("hashes")
    )
    join_keys = ["band", *hash_cols]
    return tiled_join(
        suffix_columns(bands, 1, *join_keys),
        suffix_columns(bands, 2, *join_keys),
        join_keys,
    ).filter("id_1 < id_2")


def _with_signature_struct(signatures: DataFrame) -> DataFrame:
    """Add the signature as a struct column named ``whole``.

    Spark compares two arrays in one generated method, which is too long for the JVM to compile.
    For two wide structs, it splits the generated code.
    """
    fields = ", ".join(f"signature[{i}] AS h{i}" for i in range(N_HASHES))
    return signatures.withColumn("whole", F.expr(f"struct({fields})"))


def _agreement_bitmask() -> Column:
    """Build a bitmask of the MinHash positions where ``whole_1`` and ``whole_2`` are equal."""
    bits = (f"if(whole_1.h{i} = whole_2.h{i}, {1 << i}L, 0L)" for i in range(N_HASHES))
    return F.expr(" | ".join(bits)).alias("agreement")


def _has_matching_band(rows_per_band: int, agreement_col: str = "agreement") -> Column:
    """Check whether the bitmask in ``agreement_col`` has all bits set for at least one band."""
    offsets = range(0, N_HASHES - rows_per_band + 1, rows_per_band)
    masks = [(2**rows_per_band - 1) << offset for offset in offsets]
    return F.expr(
        " OR ".join(f"({agreement_col} & {mask}L) = {mask}L" for mask in masks)
    )


def _with_signature_agreement(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Add both sets' columns, replacing their signatures with the ``agreement`` bitmask."""
    signature_structs = _with_signature_struct(signatures).drop("signature")
    joined = salted_join(
        salted_join(pairs, suffix_columns(signature_structs, 1), "id_1"),
        suffix_columns(signature_structs, 2),
        "id_2",
    )
    return joined.select("*", _agreement_bitmask()).drop("whole_1", "whole_2")


def score_candidates(
    members: DataFrame, rows_per_band: int = ROWS_PER_BAND
) -> DataFrame:
    """Return every pair that shares a bucket, with only its exact ``similarity``."""

    def search(df: DataFrame) -> DataFrame:
        signatures = materialize(compute_minhash_signatures(df), "signatures")
        pairs = _find_band_collisions(signatures, rows_per_band).select(
            "id_1", "size_1", "id_2", "size_2"
        )
        return compute_jaccard_scores(pairs.distinct(), df).select(
            "id_1", "id_2", "similarity"
        )

    return search_around_copies(members, search)


def find_similar_candidates(
    members: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    rows_per_band: int = ROWS_PER_BAND,
) -> DataFrame:
    """Return the :func:`score_candidates` pairs that meet the threshold, pruning the rest early.

    Size and bitmap filters are applied inside the band join, so the pairs they reject are never
    shuffled, and oversized buckets are not self-joined at all.
    """

    def search(df: DataFrame) -> DataFrame:
        sketches = materialize(_build_linear_sketches(df), "sketches")
        return find_similar_sets_lsh(df, threshold, rows_per_band, sketches).drop(
            "n_common"
        )

    return search_around_copies(members, search)


def find_candidate_pairs(
    members: DataFrame, rows_per_band: int = ROWS_PER_BAND
) -> DataFrame:
    """Return pairs that share a bucket, with ``n_bands``, ``estimate`` and exact ``similarity``."""
    return search_around_copies(
        members, lambda df: _find_candidate_pairs(df, rows_per_band)
    )


def _find_candidate_pairs(members: DataFrame, rows_per_band: int) -> DataFrame:
    signatures = materialize(compute_minhash_signatures(members), "signatures")
    pairs = (
        _find_band_collisions(signatures.select("id", "signature"), rows_per_band)
        .groupBy("id_1", "id_2")
        .agg(F.count("*").cast("int").alias("n_bands"))
    )
    estimate = F.bit_count("agreement") / N_HASHES
    return compute_jaccard_scores(
        _with_signature_agreement(pairs, signatures), members
    ).select("id_1", "id_2", "n_bands", estimate.alias("estimate"), "similarity")


def compare_band_widths(
    members: DataFrame,
    widths: Sequence[int] = (1, 2, 3, 4, 6),
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Measure the candidate count and recall of each band width against the exact join.

    A pair's per-hash agreement bitmask determines whether it is a candidate at every width. Pairs
    that match on a band made up only of oversized buckets are counted using bitmaps. All other
    pairs come from self-joining the small buckets, each of which contributes one bit to the mask.
    Those buckets are bounded in size, so the number of generated pairs is linear in the number of
    sets. Pairs of identical signatures or identical sets are counted in closed form.
    """
    signatures = materialize(
        compute_minhash_signatures(members).drop("size"), "signatures"
    )
    candidate_counts, true_pair_counts = run_concurrently(
        members.sparkSession,
        lambda: _count_candidates(signatures, widths),
        lambda: _count_true_pairs(members, signatures, widths, threshold),
    )
    by_width = candidate_counts.unionByName(
        true_pair_counts, allowMissingColumns=True
    ).groupBy("rows_per_band")
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("n_candidates", "n_true", "n_found")
    ]
    return (
        by_width.agg(F.expr(f"int({N_HASHES} div rows_per_band) AS n_bands"), *sums)
        .withColumn("recall", F.try_divide("n_found", "n_true"))
        .withColumn("hit_rate", F.try_divide("n_found", "n_candidates"))
    )


def _count_candidates(signatures: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return partial ``n_candidates`` counts, to be summed per ``rows_per_band``."""
    distinct_signatures = code_book(
        signatures.groupBy("signature").agg(F.count("*").alias("copies")), "id"
    )
    entries = distinct_signatures.select(
        "id", "copies", F.posexplode("signature").alias(*BUCKET_KEYS)
    )
    bucket_sizes = (
        entries.groupBy(*BUCKET_KEYS).agg(F.count("*").alias("size")).filter("size > 1")
    )
    shared_entries = materialize(
        salted_join(entries, bucket_sizes, BUCKET_KEYS), "shared-buckets"
    )

    is_oversized = F.col("size") > MAX_BUCKET_SIZE
    position_bit = F.expr("shiftleft(1L, position)")
    masks = shared_entries.groupBy("id").agg(
        F.bit_or(F.when(is_oversized, position_bit)).alias("crowded"),
        F.bit_or(F.when(~is_oversized, position_bit)).alias("small"),
    )
    with_masks = materialize(
        distinct_signatures.join(masks, "id", "left").fillna(0), "marked-signatures"
    )
    # The self-join yields small-bucket agreement, so only sets in oversized buckets need the struct.
    signature_struct = F.when(F.col("crowded") != 0, F.col("whole"))
    small_entries = _with_signature_struct(with_masks).withColumn(
        "whole", signature_struct
    )
    small_entries = small_entries.select(
        "*", F.posexplode("signature").alias(*BUCKET_KEYS)
    )
    small_entries = small_entries.filter(
        F.col("small").bitwiseAND(position_bit) != 0
    ).drop("signature")
    joined = suffix_columns(small_entries, 1, *BUCKET_KEYS).join(
        suffix_columns(small_entries, 2, *BUCKET_KEYS), list(BUCKET_KEYS)
    )
    oversized_agreement = _agreement_bitmask().bitwiseAND(
        F.expr("crowded_1 & crowded_2")
    )
    collisions = joined.filter("id_1 < id_2").withColumns(
        {"n": _cross_group_pair_count(), "crowded_agreement": oversized_agreement}
    )

    n_collisions = (
        shared_entries.filter(~is_oversized)
        .agg(F.expr("zeroifnull(sum(size - 1) / 2)"))
        .first()[0]
    )
    pairs = (
        repartition_by_row_count(collisions, n_collisions, "id_1")
        .groupBy("id_1", "id_2", "n", "crowded_agreement")
        .agg(F.bit_or(position_bit).alias("small_agreement"))
        .selectExpr("small_agreement | crowded_agreement", "n", "crowded_agreement")
    )
    pairs = _count_within_group_pairs(with_masks, "crowded AS crowded_agreement").union(
        pairs
    )

    def build_metrics(width: int) -> dict[str, Column]:
        is_counted = _has_matching_band(width) & ~_has_matching_band(
            width, "crowded_agreement"
        )
        return {"n_candidates": F.when(is_counted, F.col("n"))}

    counts = _sum_by_band_width(pairs, widths, build_metrics)
    if shared_entries.filter(is_oversized).isEmpty():
        return counts
    return counts.union(
        count_candidate_pairs(shared_entries.filter(is_oversized), N_HASHES, widths)
    )


def _count_true_pairs(
    members: DataFrame, signatures: DataFrame, widths: Sequence[int], threshold: float
) -> DataFrame:
    """Count similar pairs (``n_true``) and those sharing a band (``n_found``) per band width."""
    similar_pairs, copy_counts = _find_similar_distinct_sets(members, threshold)
    cross_group_pairs = _with_signature_agreement(
        similar_pairs, signatures.join(copy_counts, "id")
    )
    pairs = _count_within_group_pairs(copy_counts).union(
        cross_group_pairs.select("agreement", _cross_group_pair_count())
    )

    def build_metrics(width: int) -> dict[str, Column]:
        return {
            "n_true": F.col("n"),
            "n_found": F.when(_has_matching_band(width), F.col("n")),
        }

    return _sum_by_band_width(pairs, widths, build_metrics)


def _cross_group_pair_count() -> Column:
    return F.col("copies_1") * F.col("copies_2")


def _count_within_group_pairs(groups: DataFrame, *kept: str) -> DataFrame:
    """Count the pairs (``n``) among each group's ``copies``, with all ``agreement`` bits set."""
    full_agreement = f"{2**N_HASHES - 1}L AS agreement"
    n_pairs = "copies * (copies - 1) div 2 AS n"
    return groups.selectExpr(full_agreement, n_pairs, *kept)


def _sum_by_band_width(
    pairs: DataFrame,
    widths: Sequence[int],
    build_metrics: Callable[[int], dict[str, Column]],
) -> DataFrame:
    def sum_metrics(width: int) -> Column:
        totals = [
            F.sum(metric).alias(name) for name, metric in build_metrics(width).items()
        ]
        return F.struct(F.lit(width).alias("rows_per_band"), *totals)

    return pairs.agg(F.array(*map(sum_metrics, widths)).alias("widths")).select(
        F.inline("widths")
    )


def _find_similar_distinct_sets(
    members: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs among deduplicated sets, and each set's number of ``copies``."""
    deduplicated, groups = collapse_copies(members, find_hot_keys(members, "id"))
    copy_counts = groups.groupBy(F.col("representative").alias("id")).agg(
        F.count("*").alias("copies")
    )
    return find_similar_sets(deduplicated, threshold), copy_counts


def build_set_sketches(members: DataFrame) -> DataFrame:
    """Compute each set's ``size``, parity ``bitmap`` and seeded MinHash ``signature``."""
    return repartition_and_group(members, "id").agg(
        F.count("*").alias("size"),
        parity_bitmap("member").alias("bitmap"),
        seeded_minhash_signature("member").alias("signature"),
    )


def merge_sketches(delta_sketches: DataFrame, sketches: DataFrame) -> DataFrame:
    """Merge sketches of only the new members into ``sketches``, returning just the updated sets."""
    joined = delta_sketches.join(suffix_columns(sketches, 0, "id"), "id", "left")
    merged_signature = F.zip_with(
        "signature", "signature_0", lambda new, old: F.least(new, old)
    )
    return joined.select(
        "id",
        (F.col("size") + F.zeroifnull("size_0")).alias("size"),
        F.col("bitmap").bitwiseXOR(F.zeroifnull("bitmap_0")).alias("bitmap"),
        F.coalesce(merged_signature, "signature").alias("signature"),
    )


def explode_bucket_entries(
    sketches: DataFrame, rows_per_band: int = ROWS_PER_BAND
) -> DataFrame:
    """Explode ``signature`` into one row per band with its ``bucket``, a hash of the band."""
    bands = explode_lsh_bands(sketches, rows_per_band)
    return bands.withColumn("bucket", F.xxhash64("band", "hashes")).drop(
        "band", "hashes"
    )


def find_similar_sets_lsh(
    members: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    rows_per_band: int = ROWS_PER_BAND,
    sketches: DataFrame | None = None,
    touching: DataFrame | None = None,
) -> DataFrame:
    """Find pairs ``id_1 < id_2`` that share a bucket and have exact ``similarity >= threshold``.

    There are no false positives, and identical sets are always found. A very frequent member can
    put all its sets in one oversized bucket. Such a bucket is not self-joined; its sets go through
    the exact join, filtered to the pairs that share a band, so the result is the same.

    Pass ``sketches`` to avoid recomputing :func:`build_set_sketches`. Pass ``touching``, a table of
    distinct ids, to restrict the search to pairs that involve at least one of them.
    """
    if sketches is None:
        sketches = materialize(build_set_sketches(members), "sketches")
    entries = explode_bucket_entries(
        flag_affected_rows(sketches, touching), rows_per_band
    )
    if touching is not None:
        affected_buckets = materialize(
            entries.filter("touched").select("bucket"), "touched-buckets"
        )
        entries = materialize(semi_join(entries, affected_buckets, "bucket"), "buckets")

    def find_verified_pairs(df: DataFrame) -> DataFrame:
        candidates = suffix_columns(df, 1, "bucket").join(
            suffix_columns(df, 2, "bucket"), "bucket"
        )
        return verify(candidates.filter("id_1 < id_2"), members, threshold)

    oversized_buckets = (
        entries.groupBy("bucket").count().filter(F.col("count") > MAX_BUCKET_SIZE)
    )
    if oversized_buckets.isEmpty():
        return find_verified_pairs(entries)
    oversized_buckets = materialize(
        oversized_buckets.select("bucket"), "crowded-buckets"
    )
    oversized_entries = semi_join(entries, oversized_buckets, "bucket")
    fallback_members = semi_join(
        members, oversized_entries, "id", find_hot_keys(members, "id")
    )
    exact_pairs = find_similar_sets(
        materialize(fallback_members, "members"), threshold, touching=touching
    )
    with_agreement = _with_signature_agreement(
        exact_pairs, sketches.select("id", "signature")
    )
    band_matches = with_agreement.filter(_has_matching_band(rows_per_band)).drop(
        "agreement"
    )
    return (
        find_verified_pairs(
            salted_join(entries, oversized_buckets, "bucket", "left_anti")
        )
        .unionByName(band_matches)
        .distinct()
    )
