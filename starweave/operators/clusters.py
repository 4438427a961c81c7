"""Cluster sets by the connected components of their similarity graph.

A cluster needs only enough edges to stay connected, so large groups of duplicates are never
compared pairwise: identical sets are deduplicated first, and near-duplicates are linked to a few
hub sets before the exact similarity join finds the remaining edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.copies import collapse_copies
from starweave.operators.sets import SIMILARITY_THRESHOLD, suffix_columns
from starweave.operators.skew import (
    HotKeys,
    find_hot_keys,
    hot_keys_from_counts,
    salted_join,
    semi_join,
    top_k_per_group,
)
from starweave.operators.threshold_join import (
    find_prefix_candidates,
    build_set_prefixes,
    verify,
)
from starweave.sources.scratch import IterationCheckpoint, materialize

# A member in the prefixes of more than HOT_KEY_THRESHOLD sets is a hot key. Those sets are first
# compared with N_HUBS hubs sampled from among them.
HOT_KEY_THRESHOLD = 256
N_HUBS = 4


def similar_set_clusters(
    members: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return each set's ``id``, ``cluster_size`` and ``cluster_id`` (the cluster's smallest id)."""
    hot_keys = find_hot_keys(members, "id", "member")
    distinct_sets, duplicate_groups = collapse_copies(members, hot_keys)
    components = connected_components(
        _spanning_links(distinct_sets, threshold, hot_keys)
    )
    labelled = salted_join(
        duplicate_groups,
        components.toDF("representative", "label"),
        "representative",
        "left",
    )
    labels = materialize(
        labelled.selectExpr("id", "nvl(label, representative) AS label"), "labels"
    )
    clusters = labels.groupBy("label").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return salted_join(
        labels, clusters, "label", hot=find_hot_keys(labels, "label")
    ).drop("label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``id`` in the edges (``id_1``, ``id_2``) with a ``label``, an id in its component.

    Each iteration contracts every node into its minimum-hash neighbour, using a new hash seed. That
    removes a constant fraction of the nodes for any graph shape, so even long chains converge in
    logarithmically many iterations (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    checkpoint = IterationCheckpoint("links")
    edges = checkpoint.write(edges.select("id_1", "id_2"))
    contractions = []
    while not contractions or not edges.isEmpty():
        mapping = materialize(
            _min_hash_neighbours(edges, seed=len(contractions)), "merges"
        )
        contractions.append(mapping)
        labelled_edges = salted_join(
            salted_join(edges, suffix_columns(mapping, 1), "id_1"),
            suffix_columns(mapping, 2),
            "id_2",
        )
        remaining_edges = labelled_edges.filter("label_1 != label_2").selectExpr(
            "least(label_1, label_2) AS id_1", "greatest(label_1, label_2) AS id_2"
        )
        edges = checkpoint.write(remaining_edges.distinct())

    labels = contractions.pop()
    for mapping in reversed(contractions):
        resolved = salted_join(mapping, labels.toDF("label", "final"), "label", "left")
        labels = resolved.selectExpr("id", "nvl(final, label) AS label")
    return labels


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hash_1, hash_2 = (F.xxhash64(id_col, F.lit(seed)) for id_col in ("id_1", "id_2"))
    candidates = edges.select(
        F.explode(F.array("id_1", "id_2")).alias("id"),
        F.when(hash_1 <= hash_2, F.col("id_1")).otherwise(F.col("id_2")).alias("label"),
        F.least(hash_1, hash_2).alias("hash"),
    )
    return candidates.groupBy("id").agg(F.min_by("label", "hash").alias("label"))


def _spanning_links(
    members: DataFrame, threshold: float, hot_keys: HotKeys
) -> DataFrame:
    """Return enough similar pairs to preserve the similarity graph's connected components."""
    prefixes = build_set_prefixes(members, threshold, hot_keys)
    hot_member_counts = (
        prefixes.groupBy("member").count().filter(F.col("count") > HOT_KEY_THRESHOLD)
    )
    if hot_member_counts.isEmpty():
        return verify(
            find_prefix_candidates(prefixes, prefixes, threshold), members, threshold
        )

    hot_members = hot_keys_from_counts(hot_member_counts)
    hot_prefixes = materialize(
        semi_join(prefixes, hot_member_counts, "member", hot_members), "crowds"
    )
    hubs = top_k_per_group(
        hot_prefixes, "member", [F.xxhash64("id", "member")], N_HUBS
    ).drop("rank")
    hub_edges = salted_join(
        suffix_columns(hot_prefixes, 1, "member"),
        suffix_columns(hubs, 2, "member"),
        "member",
        hot=hot_members,
    )
    hub_edges = materialize(
        verify(hub_edges.filter("id_1 != id_2"), members, threshold), "spokes"
    )

    # Sets in a member's dominant component are already connected, so give them a different ``lane``
    # join key on each side to skip comparing them with each other.
    flagged = _flag_dominant_components(
        prefixes, connected_components(hub_edges), hot_keys
    )
    smaller_sets = flagged.selectExpr(
        "*", "explode(if(is_main, array(0), array(0, 1))) AS lane"
    )
    larger_sets = flagged.selectExpr("*", "if(is_main, 1, 0) AS lane")
    missing_edges = verify(
        find_prefix_candidates(smaller_sets, larger_sets, threshold, "lane"),
        members,
        threshold,
    )
    return hub_edges.unionByName(missing_edges)


def _flag_dominant_components(
    prefixes: DataFrame, components: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add ``is_main``: whether the set is in the component where this member is most frequent."""
    labelled = materialize(
        salted_join(prefixes, components, "id", "left", hot_keys), "prefixes"
    )
    counts = labelled.filter("label IS NOT NULL").groupBy("member", "label").count()
    dominant_components = top_k_per_group(
        counts, "member", [F.desc("count"), "label"], 1
    )
    flags = dominant_components.selectExpr("member", "label", "true AS is_main")
    return materialize(
        salted_join(labelled, flags, ["member", "label"], "left"), "prefixes"
    )
