"""Exact similarity self-joins using prefix filtering.

Members are ordered globally by ascending frequency. Two similar sets must then share a member in
their prefixes, where enough of both sets remains to reach the threshold. Only prefix members are
joined, so a very frequent member generates no candidates unless the sets contain little else.
See Bayardo, Ma and Srikant, "Scaling up all pairs similarity search" (2007), and Xiao, Wang, Lin
and Yu, "Efficient similarity joins for near duplicate detection" (2008).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.hashing import parity_bitmap
from starweave.functions.numbers import round_for_comparison
from starweave.operators.copies import search_around_copies
from starweave.operators.intersection import compute_jaccard_scores, find_common_members
from starweave.operators.numbering import code_book
from starweave.operators.sets import (
    SIMILARITY_THRESHOLD,
    filter_similar,
    join_on_members,
    flag_affected_rows,
)
from starweave.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_join,
    semi_join,
    with_running_sum,
)
from starweave.session import run_concurrently
from starweave.sources.scratch import materialize

# To prune false positives early, the cosine search extends prefixes until the suffix bound falls to
# this fraction of the threshold. Only rare members are added, which keeps the extra join cheap.
SUFFIX_BOUND_RATIO = 0.8
RARE_MEMBER_DEGREE = 256


def _relax_threshold(threshold: float) -> float:
    """Lower the threshold slightly so that rounding errors never prune a borderline pair."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return threshold * (1 - 1e-9)


def _passes_size_and_bitmap_filters(threshold: float) -> Column:
    """Build a predicate that prunes pairs by set size and bitmap, with no false negatives."""
    bound = _relax_threshold(threshold)
    size_1, size_2 = F.col("size_1"), F.col("size_2")
    hamming_distance = F.bit_count(F.col("bitmap_1").bitwiseXOR(F.col("bitmap_2")))
    return (F.least(size_1, size_2) >= bound * F.greatest(size_1, size_2)) & (
        hamming_distance * (1 + bound) <= (size_1 + size_2) * (1 - bound)
    )


def verify(candidates: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """Keep the candidates whose exact Jaccard similarity reaches the threshold.

    The input may contain duplicate pairs, but not the same pair in both orders.
    """
    filtered = candidates.filter(
        (F.col("touched_1") | F.col("touched_2"))
        & _passes_size_and_bitmap_filters(threshold)
    )
    distinct_pairs = filtered.select("id_1", "size_1", "id_2", "size_2").distinct()
    return filter_similar(
        compute_jaccard_scores(distinct_pairs, members), threshold
    ).select(
        F.least("id_1", "id_2").alias("id_1"),
        F.greatest("id_1", "id_2").alias("id_2"),
        "n_common",
        "similarity",
    )


def find_similar_sets(
    members: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    min_size: int = 1,
    touching: DataFrame | None = None,
) -> DataFrame:
    """Find all pairs ``id_1 < id_2`` whose Jaccard ``similarity`` reaches the threshold.

    Sets with fewer than ``min_size`` members are excluded. If ``touching``, a table of distinct
    ids, is given, only pairs involving one of those ids are returned, and the search is limited
    to sets with enough overlap to qualify.
    """
    hot_keys = find_hot_keys(members, "id", "member")

    def find_pairs(df: DataFrame) -> DataFrame:
        prefixes = build_set_prefixes(df, threshold, hot_keys, min_size, touching)
        return verify(
            find_prefix_candidates(prefixes, prefixes, threshold), df, threshold
        )

    if touching is None:
        return search_around_copies(members, find_pairs)
    return find_pairs(
        _filter_to_candidate_sets(
            members, touching, _relax_threshold(threshold), hot_keys
        )
    )


def build_set_prefixes(
    members: DataFrame,
    threshold: float,
    hot_keys: HotKeys,
    min_size: int = 1,
    touching: DataFrame | None = None,
) -> DataFrame:
    """Materialize each set's encoded prefix: its rarest members, which any similar set overlaps."""
    set_stats = members.groupBy("id").agg(
        F.count("*").alias("size"), parity_bitmap("member").alias("bitmap")
    )
    set_stats = flag_affected_rows(
        set_stats.filter(F.col("size") >= min_size), touching
    )
    ranked = _with_suffix_weight(members, set_stats, F.lit(1), hot_keys)
    in_prefix = F.col("remaining") >= _relax_threshold(threshold) * F.col("size")
    return materialize(ranked.filter(in_prefix).drop("degree"), "prefixes")


def find_prefix_candidates(
    smaller: DataFrame, larger: DataFrame, threshold: float, *extra_join_keys: str
) -> DataFrame:
    """Join :func:`build_set_prefixes` outputs with a positional filter, smaller set first."""
    bound = _relax_threshold(threshold)
    overlap_ratio = bound / (1 + bound)
    min_overlap = overlap_ratio * (F.col("size_1") + F.col("size_2"))
    # The overlap must cover a larger fraction of the smaller set, so a shorter prefix suffices.
    short_prefixes = smaller.filter(
        F.col("remaining") >= 2 * overlap_ratio * F.col("size")
    )
    return join_on_members(short_prefixes, larger, *extra_join_keys).filter(
        (F.least("remaining_1", "remaining_2") >= min_overlap)
        & _is_canonical_order("size")
    )


def find_similar_vectors(
    vectors: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find all pairs ``id_1 < id_2`` whose ``cosine`` reaches the threshold; skip zero vectors."""
    nonzero = vectors.filter(F.col("value") != 0)
    return search_around_copies(
        nonzero, lambda df: _find_similar_vectors(df, threshold)
    )


def _find_similar_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    unit_vectors = _normalise_vectors(vectors)
    candidates = materialize(
        _find_cosine_candidates(unit_vectors, _relax_threshold(threshold)), "candidates"
    )
    unverified = candidates.filter("slack > 0").drop("cosine", "slack")
    verified = (
        find_common_members(unverified, unit_vectors)
        .groupBy("id_1", "id_2")
        .agg(_dot_product())
    )
    cosines = candidates.filter("slack = 0").select(*verified.columns).union(verified)
    return cosines.withColumn("cosine", round_for_comparison("cosine")).filter(
        F.col("cosine") >= threshold
    )


def _normalise_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalise vectors, adding their ``size`` and the squared suffix norm as ``remaining``."""
    hot_keys = find_hot_keys(vectors, "id", "member")
    norms = vectors.groupBy("id").agg(
        F.count("*").alias("size"), F.expr("sqrt(sum(value * value)) AS norm")
    )
    scaled = F.try_divide("value", "norm")
    unit_vectors = _with_suffix_weight(
        vectors, norms, scaled * scaled, hot_keys
    ).withColumn("value", scaled)
    return materialize(unit_vectors.drop("norm"), "unit-vectors")


def _find_cosine_candidates(unit_vectors: DataFrame, bound: float) -> DataFrame:
    """Find candidates with a partial ``cosine`` over their prefixes and a ``slack`` for the rest.

    By the Cauchy-Schwarz inequality, the members from any position onwards contribute at most the
    product of the two suffix norms. A frequent member is joined only while that product reaches
    the bound. The remaining frequent members, a vector's ``tail``, count towards ``slack``, an
    upper bound on what the unjoined members can add.
    """
    rare_bound = SUFFIX_BOUND_RATIO * bound
    is_frequent = F.col("degree") > RARE_MEMBER_DEGREE
    tails = unit_vectors.filter(
        is_frequent & (F.col("remaining") > rare_bound * rare_bound)
    ).groupBy("id")
    tails = tails.agg(F.max("remaining").alias("tail"))
    with_floor = unit_vectors.withColumn(
        "floor", F.when(is_frequent, bound).otherwise(rare_bound)
    ).drop("degree")
    prefixes = salted_join(
        with_floor.filter("remaining >= floor * floor"), tails, "id", "left"
    )
    prefixes = materialize(prefixes, "early-members")
    matches = join_on_members(prefixes, prefixes.filter("remaining >= floor")).filter(
        F.expr("remaining_1 * remaining_2 >= floor_1 * floor_1")
        & _is_canonical_order("remaining")
    )
    unjoined_bound = F.greatest(F.lit(rare_bound), F.expr("sqrt(max(tail_1 * tail_2))"))
    suffix_bound_sq = F.expr(
        "(remaining_1 - value_1 * value_1) * (remaining_2 - value_2 * value_2)"
    )
    return (
        matches.groupBy(
            F.least("id_1", "id_2").alias("id_1"),
            F.greatest("id_1", "id_2").alias("id_2"),
            F.expr("if(id_1 < id_2, size_1, size_2) AS size_1"),
            F.expr("if(id_1 < id_2, size_2, size_1) AS size_2"),
        )
        .agg(
            _dot_product(),
            F.least(F.sqrt(F.min(F.abs(suffix_bound_sq))), unjoined_bound).alias(
                "slack"
            ),
        )
        .filter(F.col("cosine") + F.col("slack") >= bound)
    )


def _dot_product() -> Column:
    return F.sum(F.col("value_1") * F.col("value_2")).alias("cosine")


def _is_canonical_order(column: str) -> Column:
    """Build a predicate that keeps one ordering of each pair: by ``column``, then by id."""
    left = F.col(f"{column}_1")
    right = F.col(f"{column}_2")
    return (left < right) | ((left == right) & (F.col("id_1") < F.col("id_2")))


def _with_suffix_weight(
    members: DataFrame, set_stats: DataFrame, weight: Column, hot_keys: HotKeys
) -> DataFrame:
    """Add ``remaining``: the sum of ``weight`` over this member and the set's more frequent ones.

    Also joins in the columns of ``set_stats``, adds the member's ``degree`` and replaces the member
    with its dictionary code. Members that occur in only one set are dropped: they cannot match,
    and they contribute to no shared member's suffix.
    """
    degrees = (
        members.groupBy("member").agg(F.count("*").alias("degree")).filter("degree > 1")
    )
    set_stats, degrees = run_concurrently(
        members.sparkSession,
        partial(materialize, set_stats, "sets"),
        partial(code_book, degrees, "_code"),
    )
    encoded = salted_join(members, degrees, "member", hot=hot_keys).withColumn(
        "member", F.col("_code")
    )
    enriched = salted_join(encoded.drop("_code"), set_stats, "id", hot=hot_keys)
    frequency_desc = -(
        F.col("degree") * hot_keys.salts + F.pmod(F.xxhash64("member"), hot_keys.salts)
    )
    return with_running_sum(
        enriched, "remaining", weight, "id", frequency_desc, "member", hot_keys
    )


def _filter_to_candidate_sets(
    members: DataFrame, touching: DataFrame, bound: float, hot_keys: HotKeys
) -> DataFrame:
    """Keep the sets in ``touching`` and those with enough overlap to be similar to one of them."""
    affected_members = semi_join(members, touching, "id", hot_keys)
    sizes = affected_members.groupBy("id").agg(F.count("*").alias("size"))
    min_set_size = F.min("size").alias("met")
    member_min_sizes = (
        salted_join(affected_members, sizes, "id", hot=hot_keys)
        .groupBy("member")
        .agg(min_set_size)
    )
    candidate_ids = (
        salted_join(members, member_min_sizes, "member", "left", hot_keys)
        .groupBy("id")
        .agg(
            (F.count("met") >= bound * F.greatest(F.count("*"), F.min("met"))).alias(
                "is_close"
            )
        )
        .filter("is_close")
    )
    return materialize(
        semi_join(members, candidate_ids, "id", hot_keys), "within-reach"
    )
