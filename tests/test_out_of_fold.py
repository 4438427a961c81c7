"""Tests that out-of-fold features prevent a training row's label from leaking into its features."""

import math
import random

import pytest

from starweave.cli import main

RATINGS_SCHEMA = "user_id string, business_id string, stars double"
BUSINESSES_SCHEMA = "business_id string, stars double, review_count bigint"


def test_out_of_fold_features_reduce_rmse_for_users_with_few_ratings(spark, tmp_path):
    rng = random.Random(1)
    business_means = {f"b{n}": 2 + n / 20 for n in range(40)}
    users = [f"u{n}" for n in range(1500)]
    rows = [
        (user, business, business_means[business] + rng.gauss(0, 1))
        for user in users
        for business in rng.sample(list(business_means), 3)
    ]
    held_out = rows[::3]
    business_template = '{{"business_id": "{}", "stars": {}, "review_count": 9}}'
    files = {
        "ratings.csv": ["{},{},{}".format(*row) for row in rows[1::3] + rows[2::3]],
        "requests.csv": [f"{user},{business}" for user, business, _ in held_out],
        "reviews.json": [f'{{"user_id": "{user}"}}' for user in users],
        "businesses.json": [
            business_template.format(*item) for item in business_means.items()
        ],
    }
    input_dir = tmp_path / "exports"
    input_dir.mkdir()
    for name, lines in files.items():
        (input_dir / name).write_text("\n".join(lines))

    def evaluate_rmse(output_name, *options):
        paths = [
            str(path)
            for path in (input_dir, input_dir / "requests.csv", tmp_path / output_name)
        ]
        main(
            ["model-based", *paths, "--n-trees", "3", "--on-missing", "error", *options]
        )
        part_files = sorted((tmp_path / output_name).glob("part-*"))
        lines = [
            line
            for part_file in part_files
            for line in part_file.read_text().splitlines()[1:]
        ]
        predictions = [float(line.split(",")[2]) for line in lines]
        return math.dist(predictions, [stars for *_, stars in held_out]) / math.sqrt(
            len(held_out)
        )

    assert evaluate_rmse("folded", "--n-folds", "5") < 0.95 * evaluate_rmse("plain")
