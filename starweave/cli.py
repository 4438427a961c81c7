"""Command-line interface for file-based jobs, data directory jobs and built-in queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial
from typing import get_args

from pyspark.sql import SparkSession

from starweave.jobs import files, hindsight
from starweave.jobs.models import score_with_saved_model, train_and_save
from starweave.operators.boosting import TreeSettings
from starweave.operators.features import OnMissing
from starweave.operators.sets import SIMILARITY_THRESHOLD
from starweave.plans import (
    collaborative,
    exports,
    maintenance,
    models,
    profiles,
    similarity,
    streams,
)
from starweave.plans.inputs import load_features
from starweave.session import build_session
from starweave.sources.publishing import require_replaceable, roll_back
from starweave.sources.scratch import scratch_scope
from starweave.sources.tables import load_ratings, load_requests, load_table
from starweave.sources.writers import validate_no_path_overlap, write_table

QUERIES = {
    name: query
    for module in (
        exports,
        profiles,
        similarity,
        collaborative,
        models,
        maintenance,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

PATH_HELP = {
    "ratings_path": "CSV of user_id,business_id,stars",
    "folder": "folder that holds the ratings and the JSON-lines files",
    "requests_path": "CSV of user_id,business_id",
    "data_dir": "folder that holds the stored Parquet tables",
    "model_path": "folder of the saved model",
    "output": "folder for the result; an earlier result there is replaced",
    "path": "folder of a result or a saved model",
}

# Dataclass job parameters, exposed as one CLI option per field.
OPTION_GROUPS = {"names": files.FileNames, "settings": TreeSettings}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then clean up its scratch tables."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    for name, config_cls in _get_option_groups(job).items():
        options[name] = config_cls(
            **{field: options.pop(field) for field in asdict(config_cls())}
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starweave").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        job(spark, **options)


def train(
    spark: SparkSession, data_dir: str, model_path: str, settings: TreeSettings
) -> None:
    """Train the rating model on a data directory and save it, overwriting any existing model."""
    validate_no_path_overlap(spark, model_path, data_dir)
    ratings = load_ratings(spark, data_dir)
    features = load_features(spark, data_dir)
    if ratings.isEmpty():
        raise ValueError(f"there are no ratings to train on in {data_dir}")
    train_and_save(ratings, features, model_path, settings)


def score(spark: SparkSession, data_dir: str, model_path: str, output: str) -> None:
    """Score a data directory's requests with a saved model and write them as Parquet."""
    validate_no_path_overlap(spark, output, data_dir, model_path)
    features = load_features(spark, data_dir)
    requests = load_requests(spark, data_dir)
    score_with_saved_model(model_path, features, requests, output)


def backtest(
    spark: SparkSession, data_dir: str, output: str, settings: TreeSettings
) -> None:
    """Backtest on each year of reviews, training on prior years, and write the error metrics."""
    validate_no_path_overlap(spark, output, data_dir)
    hindsight.backtest_rating_model(
        load_table(spark, data_dir, "reviews"), output, settings
    )


def replay(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write a data directory's rating history and the point-in-time result for each request."""
    validate_no_path_overlap(spark, output, data_dir)
    tables = (load_table(spark, data_dir, name) for name in hindsight.REPLAY_INPUTS)
    hindsight.replay_requests(*tables, output)


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str, state: str | None = None
) -> None:
    """Run a built-in query on a data directory and write the result as Parquet."""
    query = QUERIES[name]
    validate_no_path_overlap(spark, output, data_dir)
    require_replaceable(spark, output)
    if state:
        if "state" not in inspect.signature(query).parameters:
            raise ValueError(f"{name} keeps no state")
        validate_no_path_overlap(spark, state, data_dir, output)
        query = partial(query, state=state)
    write_table(query(spark, data_dir), output)


def _get_option_groups(job: Callable) -> dict[str, type]:
    parameters = inspect.signature(job).parameters
    return {
        name: config_cls
        for name, config_cls in OPTION_GROUPS.items()
        if name in parameters
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=PATH_HELP[path_arg])
        for title, config_cls in _get_option_groups(job).items():
            arg_group = subparser.add_argument_group(title, config_cls.__doc__)
            for field, default in asdict(config_cls()).items():
                flag = "--" + field.replace("_", "-")
                arg_group.add_argument(
                    flag, type=type(default), default=default, help="(%(default)s)"
                )
        return subparser

    def add_file_job(
        name: str, job: Callable, *input_args: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, job, *input_args, "output")
        subparser.add_argument(
            "--quarantine", help="folder for rejected lines (OUTPUT-rejected)"
        )
        subparser.add_argument(
            "--strict", action="store_true", help="fail on a rejected line"
        )
        return subparser

    def add_model_job(name: str, job: Callable) -> argparse.ArgumentParser:
        subparser = add_file_job(name, job, "folder", "requests_path")
        subparser.add_argument(
            "--on-missing",
            choices=get_args(OnMissing),
            default="fill",
            help="what to do about a user or business without features (%(default)s)",
        )
        return subparser

    similar_parser = add_file_job(
        "similar-items", files.find_similar_items, "ratings_path"
    )
    similar_parser.add_argument(
        "--threshold", type=float, default=SIMILARITY_THRESHOLD, help="(%(default)s)"
    )
    add_file_job("item-cf", files.predict_item_cf, "ratings_path", "requests_path")
    add_model_job("model-based", files.predict_model_based).add_argument(
        "--n-folds",
        type=int,
        help="train on user averages that leave out each rating's own fold, of so many",
    )
    add_model_job("hybrid", files.predict_hybrid)
    add_command("train", train, "data_dir", "model_path")
    add_command("score", score, "data_dir", "model_path", "output")
    add_command("backtest", backtest, "data_dir", "output")
    add_command("replay", replay, "data_dir", "output")
    add_command("roll-back", roll_back, "path")

    query_parser = subparsers.add_parser(
        "query",
        help=run_query.__doc__,
        epilog="\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.set_defaults(job=run_query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those below"
    )
    for path_arg in ("data_dir", "output"):
        query_parser.add_argument(path_arg, help=PATH_HELP[path_arg])
    query_parser.add_argument(
        "--state", help="folder from which a stream or maintenance query goes on"
    )
    return parser
