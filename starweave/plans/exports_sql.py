"""DuckDB reference SQL for the exact queries in :mod:`starweave.plans.exports`."""

from starweave.plans.common_sql import (
    RATERS,
    parse_finite_number_sql,
    jaccard_pairs_sql,
    predictions_sql,
)


def _json_fields_sql(table: str, id_key: str, *numeric_keys: str) -> str:
    numeric_columns = "".join(
        f", {parse_finite_number_sql(f'(body ->> {key!r})')} AS {key}"
        for key in numeric_keys
    )
    not_null_filters = "".join(f" AND {key} IS NOT NULL" for key in numeric_keys)
    return f"""(
        SELECT line_no, (body ->> '{id_key}') AS {id_key}{numeric_columns}
        FROM (SELECT line_no, CASE WHEN json_valid(line) THEN line END AS body FROM {table})
        WHERE json_type(body, '$.{id_key}') = 'VARCHAR' AND {id_key} <> ''{not_null_filters})"""


VALIDATED_RATING_LINES = f"""(
    SELECT line_no, fields[1] AS user_id, fields[2] AS business_id,
           {parse_finite_number_sql("fields[3]")} AS stars,
           CASE WHEN line = 'user_id,business_id,stars' THEN 'header'
                WHEN coalesce(user_id, '') = '' OR coalesce(business_id, '') = '' THEN 'missing_id'
                WHEN stars IS NULL THEN 'bad_stars'
                ELSE 'accepted' END AS status
    FROM (SELECT *, string_split(line, ',') AS fields FROM rating_lines))"""

EXPORTED_RATINGS = f"""(
    SELECT line_no AS rating_id, user_id, business_id, stars
    FROM {VALIDATED_RATING_LINES} WHERE status = 'accepted')"""

ACCEPTED_RATINGS = f"SELECT user_id, business_id, stars FROM {EXPORTED_RATINGS}"

EXPORTED_REQUESTS = """(
    SELECT line_no, split_part(line, ',', 1) AS user_id, split_part(line, ',', 2) AS business_id
    FROM request_lines
    WHERE line NOT IN ('user_id,business_id,stars', 'user_id,business_id')
      AND user_id <> '' AND business_id <> '')"""

ACCEPTED_PAIRS = f"SELECT user_id, business_id FROM {EXPORTED_REQUESTS}"

LATEST_BUSINESSES = f"""
    SELECT business_id, arg_max(stars, line_no) AS stars,
           arg_max(review_count, line_no)::BIGINT AS review_count
    FROM {_json_fields_sql("business_lines", "business_id", "stars", "review_count")}
    WHERE try_cast(review_count AS BIGINT) = review_count GROUP BY ALL"""

LATEST_USER_AVERAGES = f"""
    SELECT user_id, arg_max(average_stars, line_no) AS average_stars
    FROM {_json_fields_sql("user_lines", "user_id", "average_stars")} GROUP BY ALL"""

REVIEW_AUTHORS = f"SELECT user_id FROM {_json_fields_sql('review_lines', 'user_id')}"

USER_REVIEW_COUNTS = f"""
    SELECT user_id, count(*) AS n_user_review FROM ({REVIEW_AUTHORS}) GROUP BY ALL"""

LINES_WITHOUT_HEADERS = (
    "SELECT * FROM rating_lines WHERE line <> 'user_id,business_id,stars'"
)

ITEM_CF_PREDICTIONS = f"""
    WITH exported AS MATERIALIZED {EXPORTED_RATINGS}, asked AS MATERIALIZED ({ACCEPTED_PAIRS})
    SELECT user_id, business_id, prediction FROM {predictions_sql("exported", "asked")}"""

MISSING_FEATURE_FAILURES = f"""
    WITH exported AS MATERIALIZED {EXPORTED_RATINGS},
    lines AS (
        SELECT 'requests' AS source, * FROM {EXPORTED_REQUESTS}
        UNION ALL SELECT 'ratings', rating_id, user_id, business_id FROM exported),
    described AS (
        SELECT 'model_based' AS job, user_id FROM ({REVIEW_AUTHORS})
        UNION SELECT 'hybrid', user_id FROM ({LATEST_USER_AVERAGES})),
    marked AS (
        SELECT job, source, line_no, l.user_id, business_id,
               (d.user_id IS NULL OR l.user_id NOT IN (SELECT user_id FROM exported))
               AND line_no IS NOT NULL AS no_user,
               line_no IS NOT NULL AND b.stars IS NULL AS no_business
        FROM (VALUES ('model_based', 'ratings'), ('model_based', 'requests'),
                     ('hybrid', 'ratings'), ('hybrid', 'requests')) reports(job, source)
        LEFT JOIN lines l USING (source)
        LEFT JOIN described d USING (job, user_id)
        LEFT JOIN ({LATEST_BUSINESSES}) b USING (business_id))
    SELECT job, source, count(line_no) AS n_lines,
           count(*) FILTER (no_user) AS n_no_user, count(*) FILTER (no_business) AS n_no_business,
           arg_min(user_id, line_no) FILTER (no_user OR no_business) AS first_user_id,
           arg_min(business_id, line_no) FILTER (no_user OR no_business) AS first_business_id,
           bool_or(bool_or(no_user OR no_business)) OVER (PARTITION BY job) AS stopped
    FROM marked GROUP BY job, source"""

NEW_BUSINESS_MATCHES = f"""
    WITH arriving AS (
        SELECT DISTINCT business_id, user_id
        FROM {EXPORTED_RATINGS} ANTI JOIN {RATERS} USING (business_id)),
    best AS (
        SELECT id_1 AS business_id, id_2 AS match_id, similarity
        FROM {jaccard_pairs_sql(f"(FROM arriving UNION ALL FROM {RATERS})")}
        WHERE id_2 NOT IN (SELECT business_id FROM arriving)
        QUALIFY row_number() OVER (PARTITION BY id_1 ORDER BY similarity DESC, id_2) = 1)
    SELECT business_id, n_raters, match_id, coalesce(similarity, 0) AS similarity
    FROM (SELECT business_id, count(*) AS n_raters FROM arriving GROUP BY ALL)
    LEFT JOIN best USING (business_id)"""
