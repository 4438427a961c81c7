"""Tests for output writers, versioned tables and scratch storage."""

import time
from contextlib import ExitStack
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starweave.cli import main
from starweave.schemas import SIMILAR_ITEMS_SCHEMA
from starweave.session import run_concurrently
from starweave.sources import publishing, pushdown, scratch, versioned, writers
from starweave.sources.scratch import (
    IterationCheckpoint,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from starweave.sources.versioned import AppendOnlyTable, KeyedTable
from tests.support import (
    make_df,
    read_result_lines,
    session_settings,
    collect_stage_metrics,
    collect_tuples,
    write_lines,
)

SCHEMA = "key string, value double"


def rows(spark, **values):
    return make_df(spark, list(values.items()), SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable.seeded(
        str(tmp_path / "table"), rows(spark, a=1.0, b=2.0, c=None), ["key"]
    )


def test_similar_pairs_are_written_sorted_and_verbatim(spark, tmp_path):
    pairs = [
        ("b2", "b3", 1.0),
        ("b10", "b2", 2 / 3),
        ("#a", ' "b" ', 0.5),
        ("b10", "b11", 0.5),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        writers.write_similar_pairs(
            make_df(spark, pairs, SIMILAR_ITEMS_SCHEMA), str(tmp_path)
        )
    assert read_result_lines(tmp_path) == (
        "business_id_1, business_id_2, similarity",
        ['#a, "b" ,0.5', "b10,b11,0.5", "b10,b2,0.6666666666666666", "b2,b3,1.0"],
    )


@pytest.mark.parametrize("odd_id", ["a,b", "a\nb", "a\r"])
def test_id_with_csv_delimiter_fails_before_overwriting_output(spark, tmp_path, odd_id):
    writers.write_similar_pairs(
        make_df(spark, [("a", "b", 1.0)], SIMILAR_ITEMS_SCHEMA), str(tmp_path)
    )
    pairs = make_df(spark, [("a", odd_id, 0.5)], SIMILAR_ITEMS_SCHEMA)
    with pytest.raises(ValueError, match="comma or a line break"):
        writers.write_similar_pairs(pairs, str(tmp_path))
    predictions = pairs.toDF("business_id", "user_id", "prediction")
    with pytest.raises(ValueError, match="comma or a line break"):
        writers.write_predictions(predictions, str(tmp_path), order_by=())
    assert read_result_lines(tmp_path)[1] == ["a,b,1.0"]


@pytest.mark.parametrize(
    "write", [writers.write_table, partial(writers.write_predictions, order_by=())]
)
def test_partial_write_failure_preserves_previous_output(spark, tmp_path, write):
    def make_predictions(last_value):
        stars = F.when(F.col("id") == 39, last_value).otherwise(1.0)
        df = spark.range(40, numPartitions=20).select(F.lit("u"), F.lit("b"), stars)
        return df.toDF("user_id", "business_id", "prediction")

    def read_output_files():
        return {file: file.read_bytes() for file in (tmp_path / "out").iterdir()}

    write(make_predictions(2.0), f"{tmp_path}/out")
    files_before = read_output_files()
    with pytest.raises(Exception, match="disk on fire"):
        write(make_predictions(F.raise_error("disk on fire")), f"{tmp_path}/out")
    assert read_output_files() == files_before


def test_replaced_output_is_archived_and_failed_publish_is_reverted(
    spark, tmp_path, monkeypatch
):
    for value in (1.0, 2.0):
        writers.write_table(rows(spark, a=value), f"{tmp_path}/out/")
    original_rename = publishing.rename

    def fail_rename_from_staging(session, source, target):
        if "staged" in source:
            raise OSError("name node away")
        original_rename(session, source, target)

    monkeypatch.setattr(publishing, "rename", fail_rename_from_staging)
    with pytest.raises(OSError, match="name node away"):
        writers.write_table(rows(spark, a=3.0), f"{tmp_path}/out")
    (archived_path,) = (tmp_path / "_out.versions").iterdir()
    assert collect_tuples(spark.read.parquet(str(archived_path))) == [("a", 1.0)]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out")) == [("a", 2.0)]


def test_rollback_restores_previous_versions_in_order_without_data_loss(
    spark, tmp_path
):
    output_path = f"{tmp_path}/out"
    for value in (1.0, 2.0, 3.0):
        writers.write_table(rows(spark, a=value), output_path)
    for value in (2.0, 1.0):
        main(["roll-back", output_path])
        assert collect_tuples(spark.read.parquet(output_path)) == [("a", value)]
    with pytest.raises(FileNotFoundError, match="no earlier result"):
        publishing.roll_back(spark, output_path)
    archived_paths = map(str, (tmp_path / "_out.versions").iterdir())
    assert sorted(
        value
        for _, value in collect_tuples(spark.read.parquet(output_path, *archived_paths))
    ) == [1, 2, 3]


def test_rollback_restores_output_missing_after_failed_publish(
    spark, tmp_path, monkeypatch
):
    output_path = f"{tmp_path}/out"
    original_rename = publishing.rename
    writers.write_table(rows(spark, a=1.0), output_path)

    def fail_rename_to_output(session, source, target):
        if target == output_path:
            raise OSError("name node away")
        original_rename(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="name node away"):
        patch.setattr(publishing, "rename", fail_rename_to_output)
        writers.write_table(rows(spark, a=2.0), output_path)
    assert not (tmp_path / "out").exists()
    publishing.roll_back(spark, output_path)
    assert collect_tuples(spark.read.parquet(output_path)) == [("a", 1.0)]


def test_writer_does_not_overwrite_unrelated_files(spark, tmp_path):
    write_lines(tmp_path / "notes.txt", ["keep me"])
    with pytest.raises(FileExistsError):
        writers.write_table(rows(spark, a=1.0), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_merge_applies_upserts_and_deletes_and_keeps_previous_versions(spark, table):
    snapshot = table.read()
    table.merge(rows(spark, a=5.0, d=6.0), deletes=rows(spark, b=None, unknown=None))
    assert dict(collect_tuples(table.read())) == {"a": 5.0, "c": None, "d": 6.0}
    assert (
        dict(collect_tuples(snapshot))
        == dict(collect_tuples(table.read(0)))
        == {"a": 1.0, "b": 2.0, "c": None}
    )


def test_revise_writes_only_changed_rows(spark, table):
    table.revise(stale=table.read(), fresh=rows(spark, a=1.0, c=None, d=4.0))
    assert dict(collect_tuples(table.read())) == {"a": 1.0, "c": None, "d": 4.0}
    written_df = spark.read.parquet(f"{table.path}/data/*merge*")
    assert sorted(collect_tuples(written_df.select("key"))) == [("b",), ("d",)]


def test_writes_are_idempotent_per_version(spark, table, tmp_path):
    append_table = AppendOnlyTable(spark, str(tmp_path / "log"), SCHEMA)
    for value in (5.0, 6.0):
        table.merge(rows(spark, a=value), version=1)
        append_table.append(rows(spark, a=value), version=0)
    assert dict(collect_tuples(table.read()))["a"] == 5.0
    assert collect_tuples(append_table.read()) == [("a", 5.0)]


def test_failed_merge_leaves_table_unchanged(spark, table):
    failing_df = spark.range(4).select(
        F.col("id").cast("string").alias("key"),
        F.when(F.col("id") == 3, F.raise_error("disk on fire"))
        .otherwise(0.0)
        .alias("value"),
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.merge(failing_df)
    assert dict(collect_tuples(table.read())) == {"a": 1.0, "b": 2.0, "c": None}
    table.merge(rows(spark, a=9.0))
    assert dict(collect_tuples(table.read())) == {"a": 9.0, "b": 2.0, "c": None}


def test_pending_merges_are_compacted_periodically(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PENDING_MERGES", 2)
    for n in range(4):
        inserts = {f"k{n}": 0.0}
        deletes = {f"k{n - 1}": None}
        table.merge(rows(spark, a=float(n), **inserts), deletes=rows(spark, **deletes))
    assert dict(collect_tuples(table.read())) == {
        "a": 3.0,
        "b": 2.0,
        "c": None,
        "k3": 0.0,
    }
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_appends_are_compacted_and_all_versions_remain_readable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PENDING_APPENDS", 4)
    append_table = AppendOnlyTable(
        spark, str(tmp_path), SCHEMA, [F.col("value").cast("int") % 2]
    )
    for n in range(13):
        append_table.append(rows(spark, a=float(n)))

    def collect_values(df):
        return sorted(value for _, value in collect_tuples(df))

    assert len({Path(file).parent for file in append_table.read().inputFiles()}) == 3
    assert collect_values(append_table.read()) == list(range(13)) and collect_values(
        append_table.read(7)
    ) == list(range(8))
    assert collect_values(append_table.read(9, near=rows(spark, b=5.0))) == [
        1,
        3,
        5,
        7,
        9,
    ]
    assert collect_values(append_table.read(near=rows(spark))) == []


def test_predicate_pushdown_reads_only_pages_with_requested_keys(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], [F.xxhash64("id")])
    table.replace(spark.range(1_000_000))
    table.merge(spark.range(0), deletes=spark.range(500, 2000))
    matched_rows, stages = collect_stage_metrics(
        spark, lambda: collect_tuples(table.read(near=spark.range(1000)))
    )
    assert sorted(matched_rows) == [(n,) for n in range(500)]
    assert sum(stage.inputRecords() for stage in stages) < 1100 * versioned.PAGE_ROWS
    monkeypatch.setattr(pushdown, "MAX_LISTS", 1)
    assert table.read(near=spark.range(1000)).count() == 1_000_000 - 1500


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file:"))

    unscoped_file = get_first_input_file(materialize(rows(spark, a=1.0), "kept"))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_input_file(materialize(rows(spark, a=1.0), "gone"))
        )
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.resolve().is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_iteration_checkpoint_keeps_only_latest_state(spark):
    checkpoint = IterationCheckpoint("state")
    first_df = checkpoint.write(rows(spark, a=1.0))
    first_file = Path(first_df.inputFiles()[0].removeprefix("file:"))
    assert collect_tuples(
        checkpoint.write(first_df.withColumn("value", F.col("value") * 2))
    ) == [("a", 2.0)]
    assert not first_file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_shuffle_files_are_cleaned_up_after_write(spark, table):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).rglob("shuffle_*")
        }

    files_before = list_shuffle_files()
    shuffled_df = rows(spark, a=1.0, b=2.0).repartition("key")
    run_concurrently(
        spark,
        lambda: materialize(shuffled_df, "step"),
        lambda: table.replace(shuffled_df),
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_before


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    def get_cleanup_setting():
        return spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")

    with ExitStack() as first, ExitStack() as second:
        first.enter_context(scratch.freeing_shuffles(spark))
        second.enter_context(scratch.freeing_shuffles(spark))
        first.close()
        with scratch.suspend_shuffle_cleanup(spark):
            assert get_cleanup_setting() == "false"
        assert get_cleanup_setting() == "true"
    assert get_cleanup_setting() == "false"
