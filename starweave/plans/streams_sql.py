"""DuckDB reference SQL for the final output of the exact :mod:`starweave.plans.streams` queries."""

from starweave.plans.collaborative_sql import REQUEST_PREDICTIONS
from starweave.plans.common_sql import (
    LATEST_CHANGES,
    REQUESTS_WITH_OUTCOMES,
    VALID_RATINGS,
)
from starweave.plans.exports_sql import VALIDATED_RATING_LINES

INGESTED_LINES = f"""
    SELECT line_no, status,
           CASE WHEN status = 'accepted' THEN user_id END AS user_id,
           CASE WHEN status = 'accepted' THEN business_id END AS business_id,
           CASE WHEN status = 'accepted' THEN stars END AS stars
    FROM {VALIDATED_RATING_LINES}"""

LATEST_RATINGS = f"SELECT * FROM {LATEST_CHANGES}"

RUNNING_ITEM_STATS = f"""
    SELECT business_id, count(*) AS n_ratings, avg(stars) AS mean,
           sqrt(sum(stars * stars)) AS l2_norm,
           list(rating_id ORDER BY rating_id)[21] AS popular_since
    FROM {VALID_RATINGS} GROUP BY ALL"""

DISTINCT_REVIEW_COUNTS = """
    SELECT user_id, count(DISTINCT review_id) AS n_user_review,
           max(written_at)::DATE AS last_review_date
    FROM reviews WHERE user_id IS NOT NULL GROUP BY ALL"""

WEEKLY_ITEM_RATINGS = """
    SELECT business_id, date_trunc('week', written_at)::DATE AS week_start,
           count(*) FILTER (NOT is_late) AS n_reviews, avg(stars) FILTER (NOT is_late) AS mean,
           count(*) FILTER (is_late) AS n_late
    FROM (SELECT DISTINCT review_id, business_id, written_at, stars,
                 received_at > written_at + INTERVAL 168 HOUR AS is_late
          FROM reviews)
    WHERE business_id IS NOT NULL AND written_at IS NOT NULL AND isfinite(stars) GROUP BY ALL"""

SERVED_PREDICTIONS = f"SELECT * EXCLUDE (known_stars) FROM ({REQUEST_PREDICTIONS})"

REQUEST_OUTCOMES = f"""
    SELECT request_id, change_id, stars,
           (epoch_us(changed_at) - epoch_us(requested_at)) // 1000000 AS wait_seconds
    FROM {REQUESTS_WITH_OUTCOMES}"""
