"""Test the file-to-file jobs through the CLI, and the jobs that maintain tables."""

import json

import pyarrow.parquet as pq
import pytest

from starweave.cli import main
from starweave.plans import profiles_sql
from starweave.schemas import TABLE_SCHEMAS
from starweave.sources.readers import RejectedLineError
from starweave.sources.tables import load_requests
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    read_result_lines,
    run_sql,
    collect_tuples,
    write_lines,
    write_tables,
)

# Synthetic exports; "broken" represents a corrupt line.
HEADER = "user_id,business_id,stars"
RATING_LINES = [
    HEADER,
    "u1,a,5",
    "u1,b,1",
    "u1,b,4",
    "u2,a,1",
    "u2,b,2",
    "u2,c,?",
    "broken",
]
REQUEST_LINES = ["u2,z", "u1,b", "new,a", "new,z", "u1,b"]


@pytest.fixture
def exports(tmp_path):
    def write_json(name, *records):
        write_lines(tmp_path / "in" / name, [*map(json.dumps, records), "broken"])

    write_lines(tmp_path / "in" / "ratings.csv", RATING_LINES)
    write_lines(tmp_path / "in" / "requests.csv", REQUEST_LINES)
    write_json(
        "businesses.json", {"business_id": "a", "stars": 4.5, "review_count": 70}
    )
    accounts = [
        {"user_id": "u1", "average_stars": 4.2},
        {"user_id": "new", "average_stars": 1},
    ]
    write_json("users.json", *accounts)
    write_json("reviews.json", *[{"user_id": "u2"}] * 5, {"user_id": "new"})
    return tmp_path / "in"


def test_similar_items_ignores_stars_and_quarantines_other_invalid_lines(
    spark, exports, tmp_path
):
    main(["similar-items", f"{exports}/ratings.csv", f"{tmp_path}/out"])
    assert read_result_lines(tmp_path / "out")[1] == ["a,b,1.0", "a,c,0.5", "b,c,0.5"]
    rejected_df = spark.read.parquet(f"{tmp_path}/out-rejected/ratings")
    assert collect_tuples(rejected_df.select("line", "reason")) == [
        ("broken", "missing_id")
    ]


def test_predictions_preserve_request_order_and_overwrite_partial_output(
    spark, exports, tmp_path
):
    write_lines(tmp_path / "out" / "part-99999.csv", ["left over"])
    write_lines(tmp_path / "out" / "_temporary" / "0" / "part-00000.csv", ["left over"])
    main(
        [
            "item-cf",
            f"{exports}/ratings.csv",
            f"{exports}/requests.csv",
            f"{tmp_path}/out",
        ]
    )
    assert read_result_lines(tmp_path / "out") == (
        "user_id,business_id,prediction",
        ["u2,z,1.5", "u1,b,4.0", "new,a,3.0", "new,z,2.5", "u1,b,4.0"],
    )


def test_strict_mode_fails_before_writing_output(spark, exports, tmp_path):
    with pytest.raises(RejectedLineError):
        main(
            [
                "hybrid",
                str(exports),
                f"{exports}/requests.csv",
                f"{tmp_path}/out",
                "--strict",
            ]
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("command", ["model-based", "hybrid"])
def test_missing_feature_in_error_mode_fails_before_writing_output(
    spark, exports, tmp_path, command
):
    paths = [str(exports), f"{exports}/requests.csv", f"{tmp_path}/out"]
    with pytest.raises(Exception, match=r"no \w+_average for \(u"):
        main([command, *paths, "--on-missing", "error"])
    assert not (tmp_path / "out").exists()


def test_input_file_names_are_configurable(spark, exports, tmp_path):
    write_lines(exports / "train.csv", ["u1,a,2"])
    paths = [str(exports), f"{exports}/requests.csv", f"{tmp_path}/out"]
    main(["model-based", *paths, "--ratings", "train.csv", "--n-trees", "1"])
    assert read_result_lines(tmp_path / "out")[1] == [
        f"{request},2.0" for request in REQUEST_LINES
    ]


def test_builtin_query_writes_output_unless_path_overlaps_input(
    spark, awkward_dir, tmp_path
):
    main(["query", "item_stats", awkward_dir, str(tmp_path)])
    expected = run_sql(profiles_sql.ITEM_STATS, awkward_dir)
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)
    with pytest.raises(ValueError, match="overlaps"):
        main(["query", "item_stats", awkward_dir, f"{awkward_dir}/ratings.parquet"])


def test_streaming_query_resumes_from_saved_state(spark, tmp_path):
    source_dir = tmp_path / "data" / "ratings.parquet"
    source_dir.mkdir(parents=True)
    args = [f"{tmp_path}/data", f"{tmp_path}/out", "--state", f"{tmp_path}/state"]
    for rating_id, stars in enumerate([5.0, 2.0]):
        batch_file = source_dir / f"{rating_id}.parquet"
        pq.write_table(
            make_arrow_table([(rating_id, "u", "b", stars)], TABLE_SCHEMAS["ratings"]),
            batch_file,
        )
        main(["query", "stream_item_stats", *args])
        batch_file.unlink()
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out").select("n_ratings", "mean")
    ) == [(2, 3.5)]
    with pytest.raises(ValueError, match="keeps no state"):
        main(["query", "item_stats", *args])


def test_score_command_uses_model_saved_by_train_command(spark, awkward_dir, tmp_path):
    (tmp_path / "data").mkdir()
    training_dir = write_tables(tmp_path / "data", {"ratings": [(1, "u", "b", 2.0)]})
    main(["train", training_dir, f"{tmp_path}/model", "--n-trees", "1"])
    main(["score", awkward_dir, f"{tmp_path}/model", f"{tmp_path}/out"])
    expected = [
        (*request, 2.0) for request in collect_tuples(load_requests(spark, awkward_dir))
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)
