"""Connected components over 64-bit ids, by iterative graph contraction in bounded partitions."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.frames import store
from starweave.llm.words import mix64
from starweave.operators.skew import salted_join

LINKS_PER_PART = 250_000


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each vertex ``id`` with a ``label``, the id of one vertex in its component.

    ``edges`` is a materialized table of ``id_1``, ``id_2``. Edges are hash-partitioned into groups
    of bounded size, so high-degree vertices do not cause skew. Each partition contracts its local
    components to random roots. When an id is assigned several roots, edges between those roots
    feed the next iteration, which has fewer edges and therefore fewer partitions.
    """
    label_mappings = []
    while n_partitions := math.ceil(edges.count() / LINKS_PER_PART):
        partitioned_edges = edges.withColumn(
            "part", F.pmod(F.xxhash64("id_1", "id_2"), F.lit(n_partitions))
        )
        contracted = partitioned_edges.groupBy("part").applyInArrow(
            _make_contraction_fn(seed=len(label_mappings)),
            "id bigint, root bigint, draw bigint",
        )
        roots = store(contracted, "roots")
        if n_partitions == 1:
            label_mappings.append(roots.select("id", F.col("root").alias("label")))
            break
        mapping = store(
            roots.groupBy("id").agg(F.min_by("root", "draw").alias("label")), "merges"
        )
        label_mappings.append(mapping)
        unmerged_roots = roots.join(mapping, "id").filter(
            F.col("root") != F.col("label")
        )
        edges = store(
            unmerged_roots.selectExpr("root AS id_1", "label AS id_2").distinct(),
            "links",
        )

    labels = label_mappings.pop() if label_mappings else edges.toDF("id", "label")
    for mapping in reversed(label_mappings):
        labels = relabel(mapping, labels)
    return labels


def relabel(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Look up each row's ``label`` as an ``id`` in ``labels`` and replace it if there is a match."""
    joined = salted_join(
        rows, labels.selectExpr("id AS label", "label AS merged"), "label", "left"
    )
    return joined.withColumn("label", F.coalesce("merged", "label")).select(
        *rows.columns
    )


def _make_contraction_fn(seed: int) -> Callable[[pa.Table], pa.Table]:
    def contract(edges: pa.Table) -> pa.Table:
        endpoints = np.concatenate([edges["id_1"].to_numpy(), edges["id_2"].to_numpy()])
        hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(
            np.int64
        )
        unique_hashes, first_indices, nodes = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = _min_connected_nodes(len(unique_hashes), *np.split(nodes, 2))
        return pa.table(
            {
                "id": endpoints[first_indices],
                "root": endpoints[first_indices[roots]],
                "draw": unique_hashes[roots],
            }
        )

    return contract


def _min_connected_nodes(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, using hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
