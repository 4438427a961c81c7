"""Similarity and graph queries over the stored business rater sets and user rating histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators import clusters, graphs, minhash, sets
from starweave.operators.nearest import top_similar_sets
from starweave.operators.sets import build_history_sets, rename_pair_columns
from starweave.operators.stats import get_latest_ratings
from starweave.operators.threshold_join import find_similar_sets, find_similar_vectors
from starweave.plans.inputs import load_encoded_rater_sets, load_rater_sets
from starweave.schemas import SIMILAR_ITEMS_SCHEMA
from starweave.sources import writers
from starweave.sources.scratch import materialize, new_scratch_path
from starweave.sources.tables import load_ratings, load_table

N_SIMILAR = 10
# Rating histories shorter than this tend to match by chance.
MIN_HISTORY_SIZE = 5


def index_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user a zero-based index, ordered by user ID."""
    user_index, _ = minhash.index_members(
        sets.select_rater_rows(load_table(spark, data_dir, "ratings"))
    )
    return user_index.toDF("user_id", "user_idx")


def characteristic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's raters as user IDs and user indices, in chunks of 1,000."""
    chunks = minhash.build_characteristic_matrix(load_rater_sets(spark, data_dir))
    return chunks.toDF("business_id", "chunk", "raters", "user_idxs")


def item_rater_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's distinct raters, one row per rater."""
    return load_rater_sets(spark, data_dir).toDF("business_id", "user_id")


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 46-value MinHash signature of each business's rater set."""
    rater_rows = sets.select_rater_rows(load_table(spark, data_dir, "ratings"))
    return minhash.compute_minhash_signatures(rater_rows).select(
        F.col("id").alias("business_id"), "signature"
    )


def lsh_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each business's signature into 23 LSH bands of two hashes."""
    bands = minhash.explode_lsh_bands(minhash_signatures(spark, data_dir))
    return bands.withColumnRenamed("hashes", "band_key")


def lsh_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group businesses into LSH buckets by band and hash values."""
    signatures = minhash_signatures(spark, data_dir).toDF("id", "signature")
    hash_columns = [
        F.get("hashes", i).alias(f"hash_{i + 1}") for i in range(minhash.ROWS_PER_BAND)
    ]
    buckets = minhash.build_lsh_buckets(minhash.explode_lsh_bands(signatures))
    return buckets.select("band", *hash_columns, "n_items", "items")


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all business pairs that share an LSH bucket, with estimated and exact similarity."""
    return rename_pair_columns(
        minhash.find_candidate_pairs(load_rater_sets(spark, data_dir)), "business_id"
    )


def jaccard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Jaccard similarity of each candidate pair's rater sets."""
    return rename_pair_columns(
        minhash.score_candidates(load_rater_sets(spark, data_dir)), "business_id"
    )


def tune_lsh_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate counts and recall across five LSH band widths."""
    return minhash.compare_band_widths(
        load_encoded_rater_sets(spark, data_dir, "user_id").rows
    )


def exact_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all business pairs whose rater sets have a Jaccard similarity of at least 0.5."""
    return rename_pair_columns(
        find_similar_sets(load_rater_sets(spark, data_dir)), "business_id"
    )


def sort_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similar pairs, sorted as in the output file."""
    return writers.sort_similar_pairs(
        exact_similar_items(spark, data_dir).drop("n_common")
    )


def write_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the similar pairs as CSV and read them back."""
    path = new_scratch_path(spark, "similar-pairs")
    writers.write_similar_pairs(
        materialize(exact_similar_items(spark, data_dir), "pairs"), path
    )
    return writers.read_result_csv(spark, path, SIMILAR_ITEMS_SCHEMA)


def top_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's ten nearest neighbours by Jaccard similarity of rater sets."""
    neighbours = top_similar_sets(load_rater_sets(spark, data_dir), N_SIMILAR)
    return neighbours.select("id_1", "rank", "id_2", "n_common", "score").toDF(
        "business_id", "rank", "other_id", "n_common", "similarity"
    )


def filter_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LSH candidate pairs with a Jaccard similarity of at least 0.5."""
    return rename_pair_columns(
        minhash.find_similar_candidates(load_rater_sets(spark, data_dir)), "business_id"
    )


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with Jaccard similarity >= 0.5, among users who rated 5+ businesses."""
    histories = build_history_sets(load_table(spark, data_dir, "ratings"))
    return rename_pair_columns(
        find_similar_sets(histories, min_size=MIN_HISTORY_SIZE), "user_id"
    ).drop("n_common")


def approx_cosine_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business pairs whose rating vectors have a cosine similarity of at least 0.5."""
    latest_ratings = get_latest_ratings(load_ratings(spark, data_dir)).select(
        "business_id", "user_id", "stars"
    )
    vectors = materialize(latest_ratings.toDF("id", "member", "value"), "vectors")
    return rename_pair_columns(find_similar_vectors(vectors), "business_id")


def similar_item_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of similar businesses, such as duplicate listings."""
    encoded = load_encoded_rater_sets(spark, data_dir, "business_id")
    clustered = clusters.similar_set_clusters(encoded.rows).withColumnRenamed(
        "id", "business_id"
    )
    return encoded.decode(clustered, "business_id", "cluster_id", "business_id")


def item_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's PageRank in the graph of shared raters."""
    ranked = graphs.compute_pagerank(load_rater_sets(spark, data_dir))
    return ranked.toDF("business_id", "n_raters", "score")


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and businesses in the k-core (k = 5) of the rating graph."""
    return graphs.compute_k_core(load_ratings(spark, data_dir))
