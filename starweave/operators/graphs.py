"""Iterative algorithms on the bipartite user-business graph.

Iterations are checkpointed to scratch tables, which keeps query plans short and limits
recomputation to a few steps when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.numbering import EncodedRows
from starweave.operators.skew import find_hot_keys, salted_join
from starweave.operators.stats import unpivot_ids
from starweave.schemas import PAIR_KEY
from starweave.session import run_concurrently
from starweave.sources.scratch import IterationCheckpoint, materialize

# Steps within one query reuse the graph's shuffle output; a checkpoint truncates the lineage.
STEPS_PER_CHECKPOINT = 5


def compute_k_core(ratings: DataFrame, min_degree: int = 5) -> DataFrame:
    """Compute the k-core: the largest subgraph where every node has degree >= ``min_degree``.

    Returns each node's ``kind``, ``id`` and ``degree`` within the core. Each iteration removes the
    nodes below the minimum and decrements only their neighbours' degrees. Whenever half of the
    edges have lost an endpoint, those edges are pruned so that later iterations scan less data.
    """
    edge_checkpoint = IterationCheckpoint("pairs")
    node_checkpoint = IterationCheckpoint("degrees")
    removed_checkpoint = IterationCheckpoint("leaving")
    edges = edge_checkpoint.write(ratings.select(*PAIR_KEY).distinct())
    degrees = unpivot_ids(edges).groupBy("kind", "id").agg(F.count("*").alias("degree"))
    nodes, hot_keys, n_edges = run_concurrently(
        ratings.sparkSession,
        lambda: node_checkpoint.write(degrees),
        lambda: find_hot_keys(edges, *PAIR_KEY),
        edges.count,
    )
    is_below_min = F.col("degree") < min_degree
    while True:
        n_below_min, n_active_edges = nodes.agg(
            F.count_if(is_below_min), F.sum("degree") / 2
        ).first()
        if not n_below_min:
            return nodes
        if n_active_edges <= n_edges / 2:
            for kind in ("user", "business"):
                active_ids = nodes.filter(F.col("kind") == kind).select(
                    F.col("id").alias(f"{kind}_id")
                )
                edges = salted_join(
                    edges, active_ids, f"{kind}_id", "left_semi", hot_keys
                )
            edges, n_edges = edge_checkpoint.write(edges), n_active_edges
        # Materialize the removed nodes so their size is known: if few, the edges need no shuffle.
        removed_nodes = removed_checkpoint.write(
            nodes.filter(is_below_min).selectExpr("id", "kind AS leaving_kind")
        )
        removed_edges = salted_join(
            unpivot_ids(edges, *PAIR_KEY), removed_nodes, "id", hot=hot_keys
        )
        decrements = removed_edges.filter("kind = leaving_kind").selectExpr(
            "if(kind = 'user', 'business', 'user') AS kind",
            "if(kind = 'user', business_id, user_id) AS id",
            "-1 AS degree",
        )
        updates = nodes.filter(~is_below_min).unionByName(decrements)
        degrees = updates.groupBy("kind", "id").agg(F.sum("degree").alias("degree"))
        # Previously removed nodes only receive decrements, so their degree is never positive.
        nodes = node_checkpoint.write(degrees.filter("degree > 0"))


def compute_pagerank(
    members: DataFrame, n_steps: int = 10, reset_probability: float = 0.15
) -> DataFrame:
    """Return each set's ``size`` and PageRank ``score`` from a set-member-set random walk.

    The walk starts from a uniform distribution over the sets and restarts with probability
    ``reset_probability`` at every step. Scores sum to 1. They are propagated through the members,
    so the set-to-set projection of the graph is never built.
    """
    graph = EncodedRows.of(members, "id", "member")
    uniform_score = 1 / max(graph.books["id"].count(), 1)
    size = F.count("*").alias("size")
    scores = graph.rows.groupBy("id").agg(size, F.lit(uniform_score).alias("score"))
    for step in range(n_steps):
        if step and step % STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "walk-scores")
        set_contributions = scores.selectExpr("id", "score / size AS share")
        by_member = salted_join(
            graph.rows, set_contributions, "id", hot=graph.hot
        ).groupBy("member")
        member_contributions = by_member.agg(F.avg("share").alias("share"))
        by_set = salted_join(
            graph.rows, member_contributions, "member", hot=graph.hot
        ).groupBy("id")
        score = reset_probability * uniform_score + (1 - reset_probability) * F.sum(
            "share"
        )
        scores = by_set.agg(size, score.alias("score"))
    return graph.decode(scores, "id")
