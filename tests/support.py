"""Helpers for building small inputs and comparing results."""

import io
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from starweave.schemas import TABLE_SCHEMAS


@contextmanager
def session_settings(spark, settings):
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


@contextmanager
def computed_ahead(spark, data_dir, queries):
    """Run queries concurrently to save time, and yield a function that returns a query's result."""

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        futures = {query: pool.submit(run_query, query) for query in queries}
        yield lambda query: futures[query].result()
        pool.shutdown(cancel_futures=True)


def measure_io_rows(spark, action):
    """Return the result of ``action`` and the number of rows its Spark jobs shuffled or wrote."""
    result, stages = collect_stage_metrics(spark, action)
    return result, sum(
        stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages
    )


def measure_io_bytes(spark, action):
    """Return the result of ``action`` and the number of bytes its Spark jobs shuffled or wrote."""
    result, stages = collect_stage_metrics(spark, action)
    return result, sum(
        stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages
    )


def make_ratings_with_long_ids(spark):
    """Return 12,000 ratings over 600 users and 600 businesses, and the total bytes of their ids."""

    def build_long_id_sql(seed_sql):
        return " || ".join(
            f"sha2(concat({seed_sql}, '-{part}'), 512)" for part in range(8)
        )

    ratings_df = spark.range(12_000, numPartitions=1).selectExpr(
        "id AS rating_id",
        f"{build_long_id_sql('id % 600')} AS user_id",
        f"{build_long_id_sql('600 + pmod(hash(id), 600)')} AS business_id",
        "double(1 + pmod(hash(id, 1), 5)) AS stars",
    )
    return ratings_df, 12_000 * 2 * 1024


def make_clustered_ratings(spark, n_clusters, size):
    """Build clusters of ``size`` users and businesses; each user rates all but one of those."""
    return (
        spark.range(n_clusters * size * size, numPartitions=2)
        .selectExpr(
            "id AS rating_id",
            f"concat('u', id div {size}) AS user_id",
            f"concat('b', id div {size * size} * {size} + id % {size}) AS business_id",
            "double(1 + pmod(hash(id), 5)) AS stars",
        )
        .where("substr(user_id, 2) != substr(business_id, 2)")
    )


def collect_stage_metrics(spark, action):
    """Return the result of ``action`` and the metrics for each stage of its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return result, list(map(status_store.lastStageAttempt, stage_ids))


def get_final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_tables(data_dir, tables):
    """Write each table as Parquet, empty unless given in ``tables``, and return the directory."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8", newline=""
    )
    return str(path)


def read_result_lines(output_dir):
    """Return the header and data lines of a CSV output, in part-file order."""
    parts = [
        part.read_text("utf-8").splitlines()
        for part in sorted(output_dir.glob("part-*"))
    ]
    (header,) = {lines[0] for lines in parts}
    return header, [line for lines in parts for line in lines[1:]]


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_ratings_df(spark, triples):
    """Build a ratings DataFrame from (user, business, stars) triples, with sequential rating ids."""
    return make_df(
        spark,
        [(n, *triple) for n, triple in enumerate(triples)],
        TABLE_SCHEMAS["ratings"],
    )


def make_members_df(spark, sets):
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    return make_df(spark, rows, "id string, member string")


def collect_tuples(data):
    """Return the rows of a DataFrame or an Arrow table as tuples."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | None)
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(actual, expected):
    if isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(expected, float) and actual is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(table, statement, data_dir):
    expected = run_sql(statement, data_dir)
    assert table.column_names == expected.column_names
    assert_same_rows(table, expected)
