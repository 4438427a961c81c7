"""Approximate results stay within their error bounds, even when inputs exceed sketch capacity."""

import pytest

from starweave.operators import sketches
from starweave.plans import exports, exports_sql, profiles, profiles_sql, streams
from starweave.plans.common_sql import RATERS, jaccard_pairs_sql
from tests.support import assert_same_rows, run_sql, collect_tuples

EXPORTED_RATERS_SQL = f"""(
    SELECT DISTINCT user_id, business_id FROM {exports_sql.VALIDATED_RATING_LINES}
    WHERE status IN ('accepted', 'bad_stars'))"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_small_audiences_are_counted_exactly(spark, data_dir):
    exact_sql = """
        SELECT business_id, period, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest([strftime(written_at, '%Y-%m'), 'all']) AS period FROM reviews)
        WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND written_at IS NOT NULL
        GROUP BY ALL"""
    assert_same_rows(
        profiles.approx_monthly_audience(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_large_audience_counts_returning_users_once(spark):
    reviews_df = spark.range(400_000).selectExpr(
        "string(id div 2) AS user_id",
        "'b' AS business_id",
        "make_timestamp_ntz(2024, int(1 + id % 2), 1, 0, 0, 0) AS written_at",
    )
    estimates = dict(
        collect_tuples(
            sketches.estimate_monthly_audience(reviews_df).select("period", "n_users")
        )
    )
    expected = dict.fromkeys(["2024-01", "2024-02", "all"], 200_000)
    assert estimates == pytest.approx(expected, rel=0.03)


def test_quantile_rank_error_is_within_half_a_percentage_point(spark, data_dir):
    sources = {
        "training": run_sql(profiles_sql.TRAINING_FEATURES, data_dir).to_pandas(),
        "scoring": run_sql(profiles_sql.SCORING_FEATURES, data_dir).to_pandas(),
    }
    rows = collect_tuples(profiles.approx_feature_quantiles(spark, data_dir))
    assert len(rows) == 4 * 9 * sum(not table.empty for table in sources.values())
    for source, feature, pct, n_rows, value in rows:
        values = sources[source][feature]
        assert n_rows == len(values) and (values == value).any()
        assert 100 * (values < value).mean() <= pct + 0.5
        assert 100 * (values <= value).mean() >= pct - 0.5


def test_heavy_hitters_in_stored_tables_are_within_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT source, kind, id, sum(count(*)) OVER (PARTITION BY source, kind)::BIGINT, count(*)
        FROM (SELECT source, unnest(['user', 'business']) AS kind,
                     unnest([user_id, business_id]) AS id
              FROM (SELECT 'ratings' AS source, user_id, business_id FROM ratings
                    UNION ALL SELECT 'requests', user_id, business_id FROM requests))
        WHERE id IS NOT NULL GROUP BY source, kind, id"""
    exact_counts = {
        row[:4]: row[4] for row in collect_tuples(run_sql(exact_sql, data_dir))
    }
    estimates = {
        row[:4]: row[4]
        for row in collect_tuples(profiles.approx_heavy_keys(spark, data_dir))
    }
    assert {key for key, n in exact_counts.items() if n >= 0.002 * key[3]} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.001 * key[3] >= abs(estimate - exact_counts[key])


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(500_000, numPartitions=8).selectExpr(
        "if(id % 500 = 0, 'heavy', if(id % 1100 = 1, 'light', string(id))) AS user_id",
        "string(NULL) AS business_id",
    )
    expected = [("user", "heavy", 500_000, pytest.approx(1000, abs=500))]
    assert collect_tuples(sketches.find_heavy_hitters(df)) == expected


@pytest.mark.parametrize(
    ("query", "raters"),
    [
        (exports.similar_items, EXPORTED_RATERS_SQL),
        (streams.stream_similar_items, RATERS),
    ],
    ids=["job", "stream"],
)
def test_lsh_has_high_recall_and_no_false_positives(spark, data_dir, query, raters):
    exact_sql = f"""SELECT id_1, id_2, similarity FROM {jaccard_pairs_sql(raters)}
                WHERE id_1 < id_2 AND similarity >= 0.5"""
    expected = set(collect_tuples(run_sql(exact_sql, data_dir)))
    actual = collect_tuples(query(spark, data_dir))
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    false_negatives = expected - set(actual)
    assert len(false_negatives) <= 2 and all(
        similarity < 1 for *_, similarity in false_negatives
    )
