"""Shared helpers for loading and preparing query inputs from a data directory."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starweave.jobs.files import FileNames
from starweave.operators.evaluation import TrainTestSplit, hold_out_last
from starweave.operators.features import FeatureTables
from starweave.operators.matrix import RatingMatrix
from starweave.operators.numbering import EncodedRows
from starweave.operators.sets import build_rater_sets
from starweave.schemas import PAIR_KEY
from starweave.session import run_concurrently
from starweave.sources.scratch import new_scratch_path
from starweave.sources.tables import load_ratings, load_table, restore_text_file

FILE_NAME_BY_TABLE = {
    "rating_lines": FileNames.ratings,
    "business_lines": FileNames.businesses,
    "user_lines": FileNames.users,
    "review_lines": FileNames.reviews,
    "request_lines": "requests.csv",
}


def write_line_files(
    spark: SparkSession, data_dir: str, *tables: str
) -> tuple[str, list[str]]:
    """Write line tables as text files in a new scratch folder; return the folder and file paths."""
    folder = new_scratch_path(spark, "export")
    write_tasks = [
        partial(
            restore_text_file,
            spark,
            data_dir,
            table,
            f"{folder}/{FILE_NAME_BY_TABLE[table]}",
        )
        for table in tables
    ]
    return folder, run_concurrently(spark, *write_tasks)


def resolve_state_folder(spark: SparkSession, state: str | None) -> str:
    """Return the folder for tables and checkpoints: ``state`` if set, else a new scratch path."""
    return state or new_scratch_path(spark, "state")


def load_rater_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the set of raters for each stored business, regardless of the rating value."""
    return build_rater_sets(load_table(spark, data_dir, "ratings"))


def load_encoded_rater_sets(
    spark: SparkSession, data_dir: str, ordered_column: str
) -> EncodedRows:
    """Load the rater sets with encoded IDs, preserving the sort order of ``ordered_column``."""
    pairs = load_table(spark, data_dir, "ratings").select(*PAIR_KEY)
    encoded = EncodedRows.of(pairs, *PAIR_KEY, ordered=[ordered_column])
    return replace(encoded, rows=build_rater_sets(encoded.rows))


def load_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    """Build the rating matrix from all stored ratings."""
    return RatingMatrix.of(load_ratings(spark, data_dir))


def load_split(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    """Split the stored ratings into train and test sets, holding out each user's last rating."""
    return hold_out_last(load_ratings(spark, data_dir))


def load_profiles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the user account and business tables."""
    return load_table(spark, data_dir, "user_accounts"), load_table(
        spark, data_dir, "businesses"
    )


def load_features(spark: SparkSession, data_dir: str) -> FeatureTables:
    """Build the feature tables from the stored profiles and all stored ratings."""
    ratings = load_ratings(spark, data_dir)
    return FeatureTables.from_profiles(ratings, *load_profiles(spark, data_dir))
