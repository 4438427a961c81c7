"""DuckDB reference SQL for the exact queries in :mod:`starweave.plans.profiles`."""

from starweave.plans.common_sql import HAS_IDS, RATERS, VALID_RATINGS, VALID_REQUESTS

RATING_MATRIX_SUMMARY = f"""
    SELECT (SELECT count(*) FROM ratings) AS n_rows,
           count(DISTINCT user_id) AS n_users,
           count(DISTINCT business_id) AS n_businesses,
           count(*) AS n_pairs,
           count(*) FILTER (n > 1) AS n_repeated_pairs,
           n_pairs / nullif(n_users * n_businesses, 0) AS density,
           (SELECT count(*) FROM {VALID_RATINGS}) AS n_valid,
           (SELECT avg(stars) FROM {VALID_RATINGS}) AS mean_stars
    FROM (SELECT user_id, business_id, count(*) AS n FROM ratings WHERE {HAS_IDS} GROUP BY ALL)"""

PAIR_WORKLOAD = f"""
    SELECT kind, pow(2, floor(log2(n)))::BIGINT AS min_size, count(*) AS n_ids,
           sum(n)::BIGINT AS n_cells, sum(n * (n - 1) / 2) AS n_pairs
    FROM (SELECT 'user' AS kind, count(*) AS n FROM {RATERS} GROUP BY user_id
          UNION ALL SELECT 'business', count(*) FROM {RATERS} GROUP BY business_id)
    GROUP BY ALL"""

DISTINCT_IDS = f"""
    SELECT 'user' AS kind, user_id AS id FROM {RATERS}
    UNION SELECT 'business', business_id FROM {RATERS}"""

ITEM_STATS = f"""
    SELECT business_id, count(*) AS n_ratings, avg(stars) AS mean,
           sqrt(sum(stars * stars)) AS l2_norm, count(*) > 20 AS is_popular
    FROM {VALID_RATINGS} GROUP BY ALL"""

USER_PROFILES = f"""
    SELECT user_id, list(business_id ORDER BY business_id) AS items,
           count(*) AS n_ratings, avg(stars) AS mean
    FROM {VALID_RATINGS} GROUP BY ALL"""

USER_MEAN_RATINGS = (
    f"SELECT user_id, avg(stars) AS user_average FROM {VALID_RATINGS} GROUP BY ALL"
)

USER_RATING_COUNTS = (
    f"SELECT user_id, count(*) AS n_user_review FROM {VALID_RATINGS} GROUP BY ALL"
)

ITEM_RATING_VECTORS = f"""
    SELECT business_id, user_id, arg_max(r.stars, rating_id) AS stars, count(*) AS n_ratings,
           count(DISTINCT r.stars) > 1 AS conflicting
    FROM {VALID_RATINGS} r GROUP BY ALL"""

USER_FEATURES_FROM_REVIEWS = f"""
    SELECT user_id, user_average, count(*) AS n_user_review
    FROM ({USER_MEAN_RATINGS}) JOIN reviews USING (user_id) GROUP BY ALL"""

USER_FEATURES_FROM_PROFILES = f"""
    SELECT user_id, average_stars AS user_average, n_user_review
    FROM ({USER_RATING_COUNTS}) JOIN user_accounts USING (user_id) WHERE isfinite(average_stars)"""

_VALID_BUSINESSES = (
    "(SELECT * FROM businesses WHERE isfinite(stars) AND review_count IS NOT NULL)"
)
_FEATURE_ARRAY = (
    "[user_average, n_user_review, business_average, n_business_review]::DOUBLE[]"
)


def _join_features_sql(relation: str) -> str:
    global_mean = f"(SELECT avg(stars) FROM {VALID_RATINGS})"
    return f"""
        SELECT r.*, coalesce(u.user_average, {global_mean}) AS user_average,
               coalesce(u.n_user_review, 0) AS n_user_review,
               coalesce(b.stars, {global_mean}) AS business_average,
               coalesce(b.review_count, 0) AS n_business_review
        FROM {relation} r
        LEFT JOIN ({USER_FEATURES_FROM_PROFILES}) u USING (user_id)
        LEFT JOIN {_VALID_BUSINESSES} b USING (business_id)"""


TRAINING_FEATURES = f"""
    SELECT * EXCLUDE (stars), {_FEATURE_ARRAY} AS features, stars
    FROM ({_join_features_sql(VALID_RATINGS)})"""

SCORING_FEATURES = _join_features_sql(VALID_REQUESTS)

FEATURE_ARRAYS = (
    f"SELECT request_id, {_FEATURE_ARRAY} AS features FROM ({SCORING_FEATURES})"
)

MISSING_FEATURES = f"""
    WITH used AS (
        SELECT 'ratings' AS source, user_id, business_id FROM {VALID_RATINGS}
        UNION ALL SELECT 'requests', user_id, business_id FROM {VALID_REQUESTS})
    SELECT source, problem, id, count(*) AS n_rows FROM (
        SELECT source, 'no_ratings' AS problem, user_id AS id
        FROM used ANTI JOIN {VALID_RATINGS} USING (user_id)
        UNION ALL
        SELECT source, 'no_reviews', user_id FROM used ANTI JOIN reviews USING (user_id)
        UNION ALL
        SELECT source, 'no_account', user_id
        FROM used ANTI JOIN (FROM user_accounts WHERE isfinite(average_stars)) USING (user_id)
        UNION ALL
        SELECT source, 'no_listing', business_id
        FROM used ANTI JOIN {_VALID_BUSINESSES} USING (business_id))
    GROUP BY ALL"""
