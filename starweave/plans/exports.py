"""Queries over the raw text exports, which the data directory stores as line tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.jobs import files
from starweave.operators.features import MISSING_FEATURES_SCHEMA, MissingFeaturesError
from starweave.operators.nearest import match_new_sets
from starweave.operators.sets import build_rater_sets
from starweave.operators.stats import count_rows_per_user
from starweave.plans.inputs import load_rater_sets, write_line_files
from starweave.schemas import PAIR_KEY
from starweave.session import run_concurrently
from starweave.sources import readers
from starweave.sources.tables import load_table


def _read(
    reader: Callable[..., DataFrame], spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    folder, (path,) = write_line_files(spark, data_dir, table)
    return reader(spark, path, quarantine=f"{folder}/rejected")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the ratings export."""
    return _read(readers.read_ratings, spark, data_dir, "rating_lines").drop(
        "rating_id"
    )


def read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid user-business pairs from the requests export."""
    return _read(readers.read_pairs, spark, data_dir, "request_lines").drop(
        "request_id"
    )


def read_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest valid record for each business from the business export."""
    return _read(readers.read_businesses, spark, data_dir, "business_lines")


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest valid average rating for each user from the user export."""
    return _read(readers.read_users, spark, data_dir, "user_lines")


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user ID of each valid record in the review export."""
    return _read(readers.read_reviews, spark, data_dir, "review_lines")


def user_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid records per user in the review export."""
    return count_rows_per_user(read_reviews(spark, data_dir))


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the ratings export with header rows removed."""
    return readers.drop_header_rows(load_table(spark, data_dir, "rating_lines"))


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the item similarity job on the ratings export."""
    folder, (ratings_path,) = write_line_files(spark, data_dir, "rating_lines")
    return files.find_similar_items(spark, ratings_path, f"{folder}/output")


def predict_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collaborative-filtering job on the exported ratings and requests."""
    folder, (ratings_path, requests_path) = write_line_files(
        spark, data_dir, "rating_lines", "request_lines"
    )
    predictions = files.predict_item_cf(
        spark, ratings_path, requests_path, f"{folder}/output"
    )
    return predictions.select(*PAIR_KEY, "prediction")


def predict_model_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the boosted-tree job on the exports; the result includes each request's features."""
    tables = ("request_lines", "rating_lines", "review_lines", "business_lines")
    folder, (requests_path, *_) = write_line_files(spark, data_dir, *tables)
    return files.predict_model_based(spark, folder, requests_path, f"{folder}/output")


def predict_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hybrid job on the exports; the result includes features and both component scores."""
    tables = ("request_lines", "rating_lines", "user_lines", "business_lines")
    folder, (requests_path, *_) = write_line_files(spark, data_dir, *tables)
    return files.predict_hybrid(spark, folder, requests_path, f"{folder}/output")


def stop_on_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both model jobs without imputation and return their missing-feature reports."""
    tables = (
        "request_lines",
        "rating_lines",
        "review_lines",
        "user_lines",
        "business_lines",
    )
    folder, (requests_path, *_) = write_line_files(spark, data_dir, *tables)

    def run_and_report(job_name: str, job: Callable[..., DataFrame]) -> DataFrame:
        output_path = f"{folder}/{job_name}"
        failed = False
        try:
            job(spark, folder, requests_path, output_path, on_missing="error")
        except MissingFeaturesError:
            failed = True
        report = spark.read.schema(MISSING_FEATURES_SCHEMA).parquet(
            files.missing_features_report_path(output_path)
        )
        return report.select(
            F.lit(job_name).alias("job"), "*", F.lit(failed).alias("stopped")
        )

    model_based_report, hybrid_report = run_concurrently(
        spark,
        lambda: run_and_report("model_based", files.predict_model_based),
        lambda: run_and_report("hybrid", files.predict_hybrid),
    )
    return model_based_report.union(hybrid_report)


def match_new_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new business in the export to the stored one with the most similar rater set."""
    incoming_sets, stored_sets = run_concurrently(
        spark,
        lambda: build_rater_sets(read_ratings(spark, data_dir)),
        lambda: load_rater_sets(spark, data_dir),
    )
    matches = match_new_sets(incoming_sets, stored_sets)
    return matches.toDF("business_id", "n_raters", "match_id", "similarity")
