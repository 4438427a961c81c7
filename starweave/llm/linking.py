"""Grouped bucket join for finding near-duplicate documents and lines.

Items are grouped by signature, and groups are joined on the buckets derived from that signature.
Candidate group pairs pass through cheap filters before being expanded to item pairs and verified.

Connected components need only a spanning set of links, so each group is first compared with one
hub per bucket. This connects a cluster of near-duplicates with one link per item. All candidate
pairs that still span different components are then checked, so no connection is missed. If they
outnumber the items, each group's closest candidates are verified first, and pairs that become
connected as a result are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.components import component_labels, relabel
from starweave.llm.frames import store
from starweave.operators.sets import suffix_columns
from starweave.operators.skew import salted_join, semi_join, tiled_join, top_k_per_group

# A bucket with more than HOT_BUCKET_SIZE groups outside its largest component is retried with new
# hubs, as long as each round leaves less than WORTHWHILE_SHARE of those groups.
HOT_BUCKET_SIZE = 1000
WORTHWHILE_SHARE = 0.75
# Number of closest candidates to verify first when a group has many.
CLOSEST_PARTNERS = 2


@dataclass(frozen=True)
class BucketJoin:
    """A similarity self-join over items with a unique ``id`` and a ``signature``."""

    buckets: Callable[[Column], Column]
    """Maps a signature to entries of ``bucket``, ``rank`` (the lowest is the hub) and ``facts``."""
    may_link: Callable[[Column, Column], Column]
    """Prefilter on the ``facts`` of two entries in the same bucket: true if they could link."""
    verify: Callable[[DataFrame], DataFrame]
    """Filters candidate pairs (``id_1``, ``id_2``) to those whose items actually link."""
    bitmap_length: int = 0
    """Number of 64-bit integers in the optional ``bitmap`` array column."""
    max_flips: Callable[[Column, Column], Column] = lambda facts_1, facts_2: F.lit(0)
    """Maximum Hamming distance between the bitmaps of two linked items, given their ``facts``."""
    parts: Callable[[DataFrame], DataFrame] | None = None
    """Explodes (``bucket``, ``id``) rows to one row per ``part``; linked items share a part.

    ``earlier`` lists some of the item's parts that precede this one in a global ordering.
    When ``parts`` is set, all entries of an item must have the same ``facts``.
    """

    def links(self, items: DataFrame) -> DataFrame:
        """Return each link once, with ``id_1 < id_2``. Output is quadratic in cluster size."""
        members = _group_by_signature(items)
        entries = store(self._entries(members), "entries")
        pairs = self._meetings(entries, entries).select("group_1", "group_2").distinct()
        return self.verify(
            _expand_group_pairs(pairs, members).filter(F.col("id_1") < F.col("id_2"))
        )

    def components(self, items: DataFrame) -> DataFrame:
        """Return each ``id`` with a ``label``, the representative id of its connected component."""
        members = _group_by_signature(items)
        entries = self._entries(members)
        n_hot_entries = math.inf
        while True:
            merged = self._merged(members, self._spokes(entries, members))
            if merged is members and n_hot_entries < math.inf:
                break
            members = store(
                merged.withColumn("group", F.xxhash64("signature", "label")), "groups"
            )
            unresolved = _filter_multi_component_buckets(self._entries(members))
            unresolved = store(
                salted_join(unresolved, self._common_bits(members), "group"), "entries"
            )
            entries = unresolved.filter(
                ~F.col("is_main") & (F.col("n_apart") > HOT_BUCKET_SIZE)
            )
            prev_count = n_hot_entries
            n_hot_entries = entries.count()
            if not 0 < n_hot_entries < WORTHWHILE_SHARE * prev_count:
                break
            entries = entries.withColumn(
                "rank", F.xxhash64("group", F.lit(n_hot_entries))
            )

        if n_hot_entries:
            refined = (
                self._subdivided(unresolved, members)
                if self.parts
                else self._promising(unresolved)
            )
            unresolved = store(refined, "entries")
        pairs = store(self._open_group_pairs(unresolved), "pairs")
        return self._settled(members, pairs).select("id", "label")

    def _settled(self, members: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify the materialised group ``pairs`` and merge the components that they connect.

        A near-duplicate that matched none of its hubs is paired with much of its cluster but needs
        only one link, so the closest candidates are verified first.
        """
        is_close = self._n_bits("bitmap_1[i] ^ bitmap_2[i]") <= F.col("max_flips")
        prev_count, n_pairs = math.inf, pairs.count()
        while n_pairs and members.count() < n_pairs < WORTHWHILE_SHARE * prev_count:
            closest = top_k_per_group(
                pairs, "group_1", [F.desc("spare_flips"), "group_2"], CLOSEST_PARTNERS
            )
            closest = store(closest.drop("rank"), "pairs")
            merged = self._merged(
                members, _expand_group_pairs(closest, members).filter(is_close)
            )
            members = store(merged, "groups")
            remaining = pairs.join(closest, pairs.columns, "anti")
            pairs = store(_filter_unconnected_pairs(remaining, members), "pairs")
            prev_count, n_pairs = n_pairs, pairs.count()
        if not n_pairs:
            return members
        return self._merged(
            members, _expand_group_pairs(pairs, members).filter(is_close)
        )

    def _entries(self, members: DataFrame) -> DataFrame:
        """Return one row per group and bucket. ``leader`` is the group's representative member."""
        groups = members.groupBy("group", "signature").agg(
            F.min("id").alias("leader"), F.min_by("label", "id").alias("label")
        )
        return groups.select(
            "group", "leader", "label", F.inline(self.buckets(F.col("signature")))
        )

    def _spokes(self, entries: DataFrame, members: DataFrame) -> DataFrame:
        """Pair each member with its group's leader and its buckets' hubs, subject to ``may_link``."""
        entry_struct = F.struct("rank", "leader", "label", "facts")
        hubs = entries.groupBy("bucket").agg(F.min(entry_struct).alias("hub"))
        candidates = (
            salted_join(entries, hubs, "bucket")
            .withColumn("partner", F.explode(F.array(entry_struct, "hub")))
            .filter(self.may_link(F.col("facts"), F.col("partner.facts")))
            .select("group", "partner.*")
        )
        partners = candidates.selectExpr(
            "group", "leader AS id_2", "label AS label_2"
        ).distinct()
        return salted_join(
            suffix_columns(members.select("group", "id", "label"), 1, "group"),
            partners,
            "group",
        )

    def _subdivided(self, entries: DataFrame, members: DataFrame) -> DataFrame:
        """Split large buckets into one sub-bucket per ``part``, leaving other entries unchanged.

        Large buckets with the same main component are merged first, as they mostly hold the same
        items.
        """
        is_large = F.col("n_apart") > math.isqrt(HOT_BUCKET_SIZE)
        entry_keys = ("bucket", "group")
        main_labels = entries.filter(is_large & F.col("is_main")).selectExpr(
            "bucket", "label AS main"
        )
        large_buckets = salted_join(
            entries, main_labels.distinct(), "bucket"
        ).withColumn("bucket", F.col("main"))
        large_buckets = store(
            large_buckets.drop("main").dropDuplicates(list(entry_keys)), "crowds"
        )
        bucket_members = salted_join(
            members.select("group", "id"), large_buckets.select(*entry_keys), "group"
        )
        parts = self.parts(bucket_members).select(*entry_keys, "part", "earlier")
        parts = parts.dropDuplicates([*entry_keys, "part"])
        sub_buckets = salted_join(parts, large_buckets, entry_keys).withColumn(
            "bucket", F.xxhash64("bucket", "part")
        )
        return entries.filter(~is_large).unionByName(
            sub_buckets.drop("part"), allowMissingColumns=True
        )

    def _promising(self, entries: DataFrame) -> DataFrame:
        """Keep entries that may link with another, checking each bucket's distinct ``facts`` once.

        This avoids pairing up large sets of near misses, such as pages built from one template.
        """
        key_cols = ("bucket", "facts", "is_main")
        distinct_keys = store(entries.select(*key_cols).distinct(), "kinds")
        candidates = self._meetings(
            distinct_keys.filter(~F.col("is_main")), distinct_keys
        )
        matched_keys = candidates.selectExpr(
            "bucket", "stack(2, facts_1, is_main_1, facts_2, is_main_2)"
        )
        return semi_join(entries, matched_keys.toDF(*key_cols), key_cols)

    def _open_group_pairs(self, entries: DataFrame) -> DataFrame:
        """Return cross-component group pairs passing both prefilters, with their ``max_flips``."""
        is_canonical = F.col("is_main_2") | (F.col("label_1") < F.col("label_2"))
        if "earlier" in entries.columns:
            is_canonical &= ~F.arrays_overlap("earlier_1", "earlier_2").eqNullSafe(True)
        min_distance = self._n_bits("(all_1[i] & ~any_2[i]) | (all_2[i] & ~any_1[i])")
        threshold = self.max_flips(F.col("facts_1"), F.col("facts_2"))
        candidates = self._meetings(
            entries.filter(~F.col("is_main")),
            entries,
            is_canonical & (min_distance <= threshold),
        )
        flip_cols = threshold.alias("max_flips"), (threshold - min_distance).alias(
            "spare_flips"
        )
        return candidates.select("group_1", "group_2", *flip_cols).distinct()

    def _common_bits(self, members: DataFrame) -> DataFrame:
        """Aggregate each group's bitmaps with bitwise AND (``all``) and bitwise OR (``any``)."""

        def aggregate_bitmaps(agg_func: Callable[[Column], Column]) -> Column:
            words = [
                agg_func(F.get("bitmap", index)) for index in range(self.bitmap_length)
            ]
            return F.array(*words).cast("array<bigint>")

        agg_cols = aggregate_bitmaps(F.bit_and).alias("all"), aggregate_bitmaps(
            F.bit_or
        ).alias("any")
        return members.groupBy("group").agg(*agg_cols)

    def _n_bits(self, bits_sql: str) -> Column:
        """Count the set bits of a SQL expression, summed over all bitmap indexes ``i``."""
        if not self.bitmap_length:
            return F.lit(0)
        indexes = f"sequence(0, {self.bitmap_length - 1})"
        return F.expr(
            f"aggregate({indexes}, 0, (total, i) -> total + bit_count({bits_sql}))"
        )

    def _meetings(
        self, left: DataFrame, right: DataFrame, extra_condition: Column | bool = True
    ) -> DataFrame:
        """Join entries on ``bucket`` and keep the pairs that may link. Large buckets are tiled.

        Pass expensive predicates as ``extra_condition``; Spark would evaluate a separate filter
        before ``may_link``.
        """
        joined = tiled_join(
            suffix_columns(left, 1, "bucket"),
            suffix_columns(right, 2, "bucket"),
            "bucket",
        )
        return joined.filter(
            self.may_link(F.col("facts_1"), F.col("facts_2")) & extra_condition
        )

    def _merged(self, members: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify ``pairs`` and relabel ``members`` so that linked components share a label.

        Returns the same ``members`` object if no new link is found.
        """
        unconnected = pairs.select("id_1", "id_2", "label_1", "label_2").filter(
            "label_1 != label_2"
        )
        links = store(
            self.verify(unconnected).selectExpr("label_1 AS id_1", "label_2 AS id_2"),
            "links",
        )
        return members if links.isEmpty() else relabel(members, component_labels(links))


def _group_by_signature(items: DataFrame) -> DataFrame:
    """Assign each item a ``group`` by signature hash, and its own id as the initial ``label``."""
    grouped = items.selectExpr("*", "id AS label", "xxhash64(signature) AS group")
    return store(grouped, "groups")


def _expand_group_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each (``group_1``, ``group_2``) pair to the cross product of the groups' members."""
    projected = members.drop("signature")
    return tiled_join(
        salted_join(pairs, suffix_columns(projected, 1), "group_1"),
        suffix_columns(projected, 2),
        "group_2",
    )


def _filter_unconnected_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the group pairs whose members are in different components."""
    labels = members.select("group", "label").distinct()
    labelled = salted_join(
        salted_join(pairs, suffix_columns(labels, 1), "group_1"),
        suffix_columns(labels, 2),
        "group_2",
    )
    return labelled.filter("label_1 != label_2").select(*pairs.columns)


def _filter_multi_component_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries in buckets with multiple components, flagging the largest with ``is_main``."""
    counts = entries.groupBy("bucket", "label").count()
    bucket_stats = counts.groupBy("bucket").agg(
        F.max(F.struct("count", "label"))["label"].alias("main"),
        (F.sum("count") - F.max("count")).alias("n_apart"),
    )
    unresolved = salted_join(
        entries, bucket_stats.filter(F.col("n_apart") > 0), "bucket"
    )
    return unresolved.withColumn("is_main", F.col("label") == F.col("main")).drop(
        "main"
    )
