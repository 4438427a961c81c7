"""Tests for the boosted-tree model on small inputs with known expected results."""

import shutil
from dataclasses import replace
from itertools import product

import pytest

from starweave.cli import main
from starweave.operators import explain
from tests.support import (
    make_df,
)

FEATURES_SCHEMA = "user_average double, n_user_review bigint, business_average double, n_business_review bigint"


@pytest.fixture(scope="module")
def rows(spark):
    """Return training rows where stars = user_average + business_average / 2, with +/-0.5 noise."""
    cases = product([2.0, 4.0], [1, 50], [2.0, 4.0], [7], [-0.5, 0.5])
    labelled_rows = [
        (*features, features[0] + features[2] / 2 + noise) for *features, noise in cases
    ]
    return make_df(spark, labelled_rows * 3, f"{FEATURES_SCHEMA}, stars double")


def test_train_command_requires_ratings(spark, empty_dir, tmp_path):
    with pytest.raises(ValueError, match="no ratings"):
        main(["train", empty_dir, str(tmp_path)])
