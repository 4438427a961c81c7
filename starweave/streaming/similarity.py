"""Streaming job that incrementally maintains pairs of businesses with similar rater sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.minhash import (
    explode_bucket_entries,
    merge_sketches,
    find_similar_sets_lsh,
    build_set_sketches,
)
from starweave.operators.sets import SIMILARITY_THRESHOLD, select_rater_rows
from starweave.operators.skew import semi_join
from starweave.schemas import BUSINESS_PAIR_KEY
from starweave.session import run_concurrently
from starweave.sources.scratch import materialize
from starweave.sources.versioned import AppendOnlyTable, KeyedTable
from starweave.streaming.runner import RunningJob, start_foreach_batch

MEMBERS_SCHEMA = "id string, member string"
SKETCHES_SCHEMA = "id string, size bigint, bitmap bigint, signature array<bigint>"
BUCKETS_SCHEMA = "bucket bigint, id string"
PAIRS_SCHEMA = "id string, other_id string, similarity double"


def track_similar_items(
    ratings: DataFrame,
    folder: str,
    interval: str | None = None,
    threshold: float = SIMILARITY_THRESHOLD,
) -> RunningJob:
    """Keep the similar pairs in ``<folder>/similar-items``, removing those that stop qualifying.

    Each business's min-hash signature is stored and extended by its new raters alone. Only the
    businesses that gained a rater are searched and verified again, against those that a stored
    index lists in their buckets. All four tables are sorted by what they are searched for, so a
    small batch reads only the pages that hold these. For that, each pair is stored in both orders.
    """
    spark = ratings.sparkSession
    id_hash = F.xxhash64("id")
    raters = AppendOnlyTable(
        spark, f"{folder}/raters", MEMBERS_SCHEMA, [id_hash, F.col("member")]
    )
    sketches = KeyedTable(
        spark, f"{folder}/sketches", SKETCHES_SCHEMA, ["id"], [id_hash]
    )
    # Stale bucket entries are never deleted; the current sketches filter them out during search.
    buckets = AppendOnlyTable(
        spark, f"{folder}/buckets", BUCKETS_SCHEMA, [F.col("bucket"), F.col("id")]
    )
    pairs = KeyedTable(
        spark,
        f"{folder}/similar-items",
        PAIRS_SCHEMA,
        ["id", "other_id"],
        [id_hash, F.col("other_id")],
    )

    def update_index(batch: DataFrame, batch_id: int) -> DataFrame:
        """Update the rater, sketch and bucket tables. Return sketches of businesses with new raters."""
        existing_raters = semi_join(
            raters.read(batch_id - 1, batch), batch, batch.columns
        )
        new_raters = materialize(
            batch.distinct().join(existing_raters, batch.columns, "left_anti"),
            "new-raters",
        )
        previous = materialize(
            semi_join(sketches.read(batch_id - 1, new_raters), new_raters, "id"),
            "sketches",
        )
        updated = materialize(
            merge_sketches(build_set_sketches(new_raters), previous), "sketches"
        )
        new_entries = explode_bucket_entries(updated).join(
            explode_bucket_entries(previous), ["bucket", "id"], "left_anti"
        )
        run_concurrently(
            spark,
            lambda: raters.append(new_raters, batch_id),
            lambda: sketches.merge(updated, version=batch_id),
            lambda: buckets.append(new_entries, batch_id),
        )
        return updated

    def find_pairs_involving(updated: DataFrame) -> DataFrame:
        probe_buckets = explode_bucket_entries(updated)
        candidates = semi_join(
            buckets.read(near=probe_buckets), probe_buckets, "bucket"
        )
        candidates = materialize(candidates.select("id").distinct(), "bucket-mates")
        members, candidate_sketches = run_concurrently(
            spark,
            lambda: materialize(
                semi_join(raters.read(near=candidates), candidates, "id"), "members"
            ),
            lambda: materialize(
                semi_join(sketches.read(near=candidates), candidates, "id"), "sketches"
            ),
        )
        return find_similar_sets_lsh(
            members,
            threshold,
            sketches=candidate_sketches,
            touching=updated.select("id"),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updated = update_index(batch, batch_id)
        if batch_id:
            new_pairs = find_pairs_involving(updated)
        else:
            new_pairs = find_similar_sets_lsh(
                raters.read(), threshold, sketches=updated
            )
        stale_pairs = semi_join(pairs.read(near=updated), updated, "id")
        pairs.revise(
            _symmetrize_pairs(stale_pairs),
            _symmetrize_pairs(new_pairs.drop("n_common")),
            batch_id,
        )

    def read_result() -> DataFrame:
        return (
            pairs.read().filter("id < other_id").toDF(*BUSINESS_PAIR_KEY, "similarity")
        )

    return RunningJob(
        [
            start_foreach_batch(
                select_rater_rows(ratings), process_batch, pairs.path, interval
            )
        ],
        read_result,
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    both_orders = F.stack(F.lit(2), "id_1", "id_2", "id_2", "id_1").alias(
        "id", "other_id"
    )
    return (
        pairs.toDF("id_1", "id_2", "similarity")
        .select(both_orders, "similarity")
        .distinct()
    )
