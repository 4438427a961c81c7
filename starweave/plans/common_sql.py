"""Shared building blocks for the DuckDB reference queries, each a parenthesised subquery.

They implement the definitions directly, with plain self-joins and integer arithmetic, and use none
of the Spark operators' pruning. This makes them an independent check, suitable for small data only.
"""

from __future__ import annotations

_DECIMAL_PATTERN = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"

HAS_IDS = "user_id IS NOT NULL AND business_id IS NOT NULL"
VALID_RATINGS = f"(SELECT * FROM ratings WHERE {HAS_IDS} AND isfinite(stars))"
VALID_REQUESTS = (
    f"(SELECT request_id, user_id, business_id FROM requests WHERE {HAS_IDS})"
)
RATERS = f"(SELECT DISTINCT business_id, user_id FROM ratings WHERE {HAS_IDS})"


def cells(ratings: str) -> str:
    """Select the latest stars and the rating count for each user-business pair."""
    return f"""(
        SELECT user_id, business_id, arg_max(stars, rating_id) AS stars, count(*) AS n_ratings
        FROM {ratings} GROUP BY ALL)"""


def jaccard_pairs_sql(
    relation: str, id_col: str = "business_id", member_col: str = "user_id"
) -> str:
    """Select the Jaccard similarity of every pair of overlapping sets, in both orders."""
    return f"""(
        WITH sized AS MATERIALIZED (
            SELECT {id_col} AS id, {member_col} AS member, count(*) OVER (PARTITION BY {id_col}) AS size
            FROM {relation})
        SELECT a.id AS id_1, b.id AS id_2, count(*) AS n_common,
               count(*) / (a.size + b.size - count(*)) AS similarity
        FROM sized a JOIN sized b ON a.member = b.member AND a.id <> b.id
        GROUP BY a.id, b.id, a.size, b.size)"""


def pearson_weights_sql(ratings: str) -> str:
    """Select the Pearson-style weight of every pair of co-rated businesses, in both orders."""
    return f"""(
        WITH totals AS (
            SELECT business_id, count(*) AS n, sum((stars * 1e6)::HUGEINT) AS total
            FROM {ratings} GROUP BY ALL),
        centred AS MATERIALIZED (
            SELECT user_id, business_id, n * (stars * 1e6)::HUGEINT - total AS d
            FROM {cells(ratings)} JOIN totals USING (business_id))
        SELECT a.business_id, b.business_id AS other_id, count(*) AS n_common,
               CASE WHEN sum(a.d * b.d) > 0
                    THEN sum(a.d * b.d) / sqrt(sum(a.d * a.d)::DOUBLE * sum(b.d * b.d)::DOUBLE)
                    ELSE 0 END AS weight
        FROM centred a JOIN centred b ON a.user_id = b.user_id AND a.business_id <> b.business_id
        GROUP BY ALL)"""


def unresolved_pairs_sql(ratings: str, requests: str, popular_above: int = 20) -> str:
    """Select the distinct unrated pairs whose business has ratings but is not popular."""
    return f"""(
        SELECT DISTINCT user_id, business_id
        FROM {requests} ANTI JOIN {ratings} USING (user_id, business_id)
        WHERE business_id IN (
            SELECT business_id FROM {ratings} GROUP BY ALL HAVING count(*) <= {popular_above}))"""


def neighbours_sql(ratings: str, pairs: str) -> str:
    """For each pair, select the user's rated businesses with a positive weight to its business."""
    return f"""(
        SELECT p.user_id, p.business_id, w.other_id, c.stars, c.n_ratings, w.weight
        FROM {pairs} p
        JOIN {cells(ratings)} c ON c.user_id = p.user_id
        JOIN {pearson_weights_sql(ratings)} w ON w.business_id = p.business_id AND w.other_id = c.business_id
        WHERE w.weight > 0)"""


def scores_sql(ratings: str, requests: str, popular_above: int = 20) -> str:
    """Select the neighbour count and weighted mean rating for each unresolved pair."""
    return f"""(
        SELECT user_id, business_id, sum(n_ratings)::BIGINT AS n_neighbours,
               sum(n_ratings * stars * weight) / sum(n_ratings * weight) AS score
        FROM {neighbours_sql(ratings, unresolved_pairs_sql(ratings, requests, popular_above))} GROUP BY ALL)"""


def predictions_sql(
    ratings: str, requests: str, popular_above: int = 20, min_neighbours: str = "2"
) -> str:
    """Select each request with its known stars, prediction rule and prediction."""
    return f"""(
        WITH ruled AS (
            SELECT q.*, c.stars AS known_stars, user_mean, item_mean, score,
                   CASE WHEN user_mean IS NULL AND item_mean IS NULL THEN 1
                        WHEN item_mean IS NULL THEN 2
                        WHEN user_mean IS NULL THEN 3
                        WHEN i.n > {popular_above} THEN 4
                        WHEN c.stars IS NOT NULL THEN 5
                        WHEN coalesce(n_neighbours, 0) < {min_neighbours} THEN 6
                        ELSE 7 END AS rule
            FROM {requests} q
            LEFT JOIN (SELECT user_id, avg(stars) AS user_mean FROM {ratings} GROUP BY ALL) u
                USING (user_id)
            LEFT JOIN (SELECT business_id, avg(stars) AS item_mean, count(*) AS n
                       FROM {ratings} GROUP BY ALL) i USING (business_id)
            LEFT JOIN {cells(ratings)} c USING (user_id, business_id)
            LEFT JOIN {scores_sql(ratings, requests, popular_above)} s USING (user_id, business_id))
        SELECT * EXCLUDE (user_mean, item_mean, score),
               [2.5, user_mean, item_mean, item_mean, known_stars, user_mean, score][rule]
                   AS prediction
        FROM ruled)"""


def parse_finite_number_sql(text_expr: str) -> str:
    """Parse a text expression as a finite decimal number, yielding null if it is invalid."""
    return f"""
        CASE WHEN regexp_full_match({text_expr}, '{_DECIMAL_PATTERN}')
                  AND isfinite(try_cast({text_expr} AS DOUBLE))
             THEN try_cast({text_expr} AS DOUBLE) END"""


LATEST_CHANGES = f"""(
    SELECT user_id, business_id, change_id, change_type = 'delete' AS is_deleted,
           CASE WHEN change_type = 'upsert' THEN stars END AS stars
    FROM rating_changes
    WHERE {HAS_IDS} AND changed_at IS NOT NULL
      AND (change_type = 'delete' OR change_type = 'upsert' AND isfinite(rating_changes.stars))
    QUALIFY row_number() OVER (
        PARTITION BY user_id, business_id ORDER BY changed_at DESC, change_id DESC) = 1)"""

REQUESTS_WITH_OUTCOMES = """(
    SELECT q.*, c.change_id, c.stars, c.changed_at
    FROM requests q LEFT JOIN rating_changes c
      ON c.user_id = q.user_id AND c.business_id = q.business_id
     AND c.change_type = 'upsert' AND isfinite(c.stars)
     AND c.changed_at BETWEEN q.requested_at AND q.requested_at + INTERVAL 168 HOUR
    WHERE q.user_id IS NOT NULL AND q.business_id IS NOT NULL AND q.requested_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY c.changed_at, c.change_id) = 1)"""
