"""DuckDB reference SQL for the exactly reproducible parts of :mod:`starweave.plans.models`."""

from starweave.plans.common_sql import HAS_IDS, VALID_RATINGS

_GLOBAL_MEAN = f"(SELECT avg(stars) FROM {VALID_RATINGS})"

_ITERATION_CTES = ", ".join(
    f"""businesses_{iteration} AS MATERIALIZED (
            SELECT business_id, count(*) AS n, sum(residual - u.bias) / (count(*) + 5) AS bias
            FROM centred JOIN users_{iteration - 1} u USING (user_id) GROUP BY business_id),
        users_{iteration} AS MATERIALIZED (
            SELECT user_id, count(*) AS n, sum(residual - b.bias) / (count(*) + 5) AS bias
            FROM centred JOIN businesses_{iteration} b USING (business_id) GROUP BY user_id)"""
    for iteration in range(1, 11)
)

BASELINE_BIASES = f"""
    WITH centred AS MATERIALIZED (SELECT *, stars - {_GLOBAL_MEAN} AS residual FROM {VALID_RATINGS}),
    users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM centred),
    {_ITERATION_CTES}
    SELECT 'user' AS kind, user_id AS id, n AS n_ratings, {_GLOBAL_MEAN} + bias AS baseline FROM users_10
    UNION ALL
    SELECT 'business', business_id, n, {_GLOBAL_MEAN} + bias FROM businesses_10"""

_PRECEDING_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP"

# All backtest columns except the model's prediction.
POINT_IN_TIME_FEATURES = f"""
    WITH usable AS (
        SELECT DISTINCT review_id, user_id, business_id, stars, written_at, year(written_at) AS year
        FROM reviews WHERE {HAS_IDS} AND written_at IS NOT NULL AND isfinite(stars))
    SELECT review_id, year::INT AS year,
           coalesce(avg(stars) OVER of_user, avg(stars) OVER of_all, 2.5) AS user_average,
           count(*) OVER of_user AS n_user_review,
           coalesce(avg(stars) OVER of_business, avg(stars) OVER of_all, 2.5) AS business_average,
           count(*) OVER of_business AS n_business_review,
           stars, avg(stars) OVER (ORDER BY year {_PRECEDING_FRAME}) AS train_mean
    FROM usable
    WINDOW of_user AS (PARTITION BY user_id ORDER BY written_at {_PRECEDING_FRAME}),
           of_business AS (PARTITION BY business_id ORDER BY written_at {_PRECEDING_FRAME}),
           of_all AS (ORDER BY written_at {_PRECEDING_FRAME})"""
