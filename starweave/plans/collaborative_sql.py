"""DuckDB SQL reference implementations of the queries in :mod:`starweave.plans.collaborative`."""

from starweave.plans.common_sql import (
    HAS_IDS,
    REQUESTS_WITH_OUTCOMES,
    VALID_RATINGS,
    VALID_REQUESTS,
    cells,
    neighbours_sql,
    unresolved_pairs_sql,
    predictions_sql,
    scores_sql,
    pearson_weights_sql,
)
from starweave.plans.profiles_sql import ITEM_STATS, SCORING_FEATURES, USER_MEAN_RATINGS

_CELLS = cells(VALID_RATINGS)
_UNRESOLVED_PAIRS = unresolved_pairs_sql(VALID_RATINGS, VALID_REQUESTS)
_RMSE = "sqrt(avg(pow(prediction - stars, 2))) AS rmse"
_MAE = "avg(abs(prediction - stars)) AS mae"

KNOWN_RATINGS = f"""
    SELECT q.*, stars AS known_stars
    FROM {VALID_REQUESTS} q LEFT JOIN {_CELLS} USING (user_id, business_id)"""

CO_RATINGS = f"""
    SELECT n.business_id, n.other_id, a.user_id, a.stars, b.stars AS other_stars
    FROM (SELECT DISTINCT p.business_id, c.business_id AS other_id
          FROM {_UNRESOLVED_PAIRS} p JOIN {_CELLS} c USING (user_id)) n
    JOIN {_CELLS} a ON a.business_id = n.business_id
    JOIN {_CELLS} b ON b.business_id = n.other_id AND b.user_id = a.user_id"""

PEARSON_WEIGHTS = (
    f"SELECT * FROM {pearson_weights_sql(VALID_RATINGS)} WHERE business_id < other_id"
)

POSITIVE_NEIGHBOURS = (
    f"SELECT * FROM {neighbours_sql(VALID_RATINGS, _UNRESOLVED_PAIRS)}"
)

WEIGHTED_RATINGS = f"SELECT * FROM {scores_sql(VALID_RATINGS, VALID_REQUESTS)}"

REQUEST_PREDICTIONS = f"SELECT * FROM {predictions_sql(VALID_RATINGS, VALID_REQUESTS)}"

PREDICTION_FILE = (
    f"SELECT user_id, business_id, prediction FROM ({REQUEST_PREDICTIONS})"
)

BLENDED_PREDICTIONS = f"""
    SELECT *, cf_score <> 0 AND abs(model_score - cf_score) < 0.6::DOUBLE AS blended,
           CASE WHEN blended THEN 0.15 * cf_score + 0.85 * model_score ELSE model_score END
               AS prediction
    FROM (SELECT request_id, round(prediction, 9) AS cf_score,
                 round((user_average + business_average) / 2, 9) AS model_score
          FROM ({REQUEST_PREDICTIONS}) JOIN ({SCORING_FEATURES}) USING (request_id))"""

TOP_K_PREDICTIONS = f"""
    WITH asked AS (SELECT DISTINCT user_id, business_id FROM {VALID_REQUESTS}),
    strongest AS (
        FROM {neighbours_sql(VALID_RATINGS, "asked")}
        QUALIFY row_number() OVER (
            PARTITION BY user_id, business_id ORDER BY round(weight, 9) DESC, other_id) <= 20),
    scored AS (
        SELECT user_id, business_id, count(*) AS n, sum(stars * weight) / sum(weight) AS score
        FROM strongest GROUP BY ALL)
    SELECT request_id, coalesce(n, 0)::INTEGER AS n_neighbours,
           coalesce(known_stars, CASE WHEN n >= 2 THEN score END, user_average, mean, 2.5)
               AS prediction
    FROM ({KNOWN_RATINGS})
    LEFT JOIN scored USING (user_id, business_id)
    LEFT JOIN ({USER_MEAN_RATINGS}) USING (user_id)
    LEFT JOIN ({ITEM_STATS}) USING (business_id)"""


def _top_neighbours_sql(ratings: str) -> str:
    return f"""
        SELECT business_id,
               (row_number() OVER (
                   PARTITION BY business_id ORDER BY round(weight, 9) DESC, n_common DESC, other_id
               ))::INTEGER AS rank,
               other_id, n_common, weight
        FROM {pearson_weights_sql(ratings)} WHERE weight > 0 AND n_common >= 2 QUALIFY rank <= 20"""


def _recommendations_sql(ratings: str) -> str:
    return f"""
        SELECT user_id,
               (row_number() OVER (
                   PARTITION BY user_id ORDER BY round(score, 9) DESC, n_support DESC, business_id
               ))::INTEGER AS rank,
               business_id, n_support, score
        FROM (SELECT user_id, other_id AS business_id, count(*) AS n_support,
                     sum(stars * weight) / sum(weight) AS score
              FROM {cells(ratings)} JOIN ({_top_neighbours_sql(ratings)}) USING (business_id)
              GROUP BY user_id, other_id HAVING n_support >= 2)
        ANTI JOIN {ratings} USING (user_id, business_id)
        QUALIFY rank <= 10"""


TOP_ITEM_NEIGHBOURS = _top_neighbours_sql(VALID_RATINGS)

TOP_RECOMMENDATIONS = _recommendations_sql(VALID_RATINGS)

CATEGORY_RECOMMENDATIONS = f"""
    SELECT category,
           (row_number() OVER (
               PARTITION BY category ORDER BY round(mean, 9) DESC, n_ratings DESC, business_id
           ))::INTEGER AS rank,
           business_id, n_ratings, mean
    FROM (SELECT DISTINCT business_id, unnest(categories) AS category FROM businesses)
    JOIN ({ITEM_STATS}) USING (business_id)
    WHERE is_popular AND category IS NOT NULL QUALIFY rank <= 10"""

_SPLIT_CTE = f"""
    WITH held_out AS MATERIALIZED (
        FROM {VALID_RATINGS}
        QUALIFY count(*) OVER (PARTITION BY user_id) > 1
            AND rating_id = max(rating_id) OVER (PARTITION BY user_id)),
    training AS MATERIALIZED (FROM {VALID_RATINGS} ANTI JOIN held_out USING (rating_id))"""

ERROR_BY_RULE = f"""
    {_SPLIT_CTE}
    SELECT rule, count(*) AS n_ratings, {_RMSE}, {_MAE},
           count(*) FILTER (round(abs(prediction - stars), 9) <= 1) AS n_within_one,
           sqrt(avg(pow((SELECT avg(stars) FROM training) - stars, 2))) AS rmse_mean
    FROM (SELECT unnest([0, rule]) AS rule, stars, prediction
          FROM {predictions_sql("training", "held_out")})
    GROUP BY rule"""

ERROR_BY_FOLD = " UNION ALL ".join(
    f"""(WITH training AS (FROM {VALID_RATINGS} WHERE (rating_id % 5 + 5) % 5 <> {fold}),
              held_out AS (FROM {VALID_RATINGS} WHERE (rating_id % 5 + 5) % 5 = {fold})
         SELECT {fold} AS fold, count(*) AS n_ratings, count(*) FILTER (rule = 7) AS n_weighted,
                {_RMSE}, {_MAE}
         FROM {predictions_sql("training", "held_out")} HAVING count(*) > 0)"""
    for fold in range(5)
)

_TRIALS = "(SELECT *, unnest([1, 2, 5]) AS min_neighbours FROM held_out)"

ERROR_BY_SETTING = _SPLIT_CTE + " UNION ALL ".join(f"""
    SELECT {threshold} AS popular_above, min_neighbours, count(stars) AS n_ratings,
           count(*) FILTER (rule = 7) AS n_weighted, {_RMSE}
    FROM (SELECT unnest([1, 2, 5]) AS min_neighbours)
    LEFT JOIN {predictions_sql("training", _TRIALS, threshold, "min_neighbours")} USING (min_neighbours)
    GROUP BY min_neighbours""" for threshold in (5, 20, 100, 1000))

RECOMMENDATION_HITS = f"""
    {_SPLIT_CTE},
    listed AS (
        SELECT l.rank, l.business_id, l.business_id = h.business_id AS is_hit
        FROM ({_recommendations_sql("training")}) l JOIN held_out h USING (user_id)),
    counted AS (
        SELECT k, (SELECT count(*) FROM held_out) AS n_users, count(*) FILTER (is_hit) AS n_hits,
               coalesce(sum(1 / log2(rank + 1)) FILTER (is_hit), 0) AS gain,
               count(DISTINCT business_id) AS n_businesses
        FROM (SELECT unnest([1, 5, 10]) AS k) LEFT JOIN listed ON rank <= k GROUP BY k)
    SELECT k, n_users, n_hits, n_hits / nullif(n_users, 0) AS hit_rate,
           gain / nullif(n_users, 0) AS ndcg, n_businesses
    FROM counted"""

DAILY_PREDICTION_ERROR = f"""
    WITH followed AS MATERIALIZED {REQUESTS_WITH_OUTCOMES}
    SELECT requested_at::DATE AS request_date, count(*) AS n_requests,
           count(*) FILTER (rule <= 3) AS n_cold, count(stars) AS n_rated, {_RMSE}
    FROM {predictions_sql(VALID_RATINGS, "followed")} GROUP BY request_date"""

_STATE_AT_REQUEST = """
    SELECT * FROM (
        SELECT request_id, e.user_id, e.business_id, stars FROM {wanted} w
        JOIN events e ON e.{key} = w.{key} AND received_at < requested_at
        QUALIFY row_number() OVER (PARTITION BY request_id, e.user_id, e.business_id
                                   ORDER BY changed_at DESC, change_id DESC) = 1)
    WHERE stars IS NOT NULL"""

# For each request, rebuild the point-in-time ratings of its user, the requested business and
# every business that the user had rated.
REPLAYED_REQUESTS = f"""
    WITH events AS MATERIALIZED (
        SELECT user_id, business_id, stars, 0 AS change_id,
               '-infinity'::TIMESTAMP AS changed_at, '-infinity'::TIMESTAMP AS received_at
        FROM {cells(VALID_RATINGS)}
        UNION ALL
        SELECT user_id, business_id, if(change_type = 'upsert', stars, NULL), change_id,
               changed_at, received_at
        FROM rating_changes
        WHERE {HAS_IDS} AND changed_at IS NOT NULL
          AND (change_type = 'delete' OR change_type = 'upsert' AND isfinite(stars))),
    asked AS (FROM requests WHERE {HAS_IDS} AND requested_at IS NOT NULL),
    own AS MATERIALIZED ({_STATE_AT_REQUEST.format(wanted="asked", key="user_id")}),
    concerned AS (
        SELECT request_id, requested_at, business_id FROM asked
        UNION
        SELECT request_id, requested_at, own.business_id FROM own JOIN asked USING (request_id)),
    audiences AS MATERIALIZED (
        SELECT *, count(*) OVER place * (stars * 1e6)::HUGEINT
                  - sum((stars * 1e6)::HUGEINT) OVER place AS d
        FROM ({_STATE_AT_REQUEST.format(wanted="concerned", key="business_id")})
        WINDOW place AS (PARTITION BY request_id, business_id)),
    raters AS (FROM audiences SEMI JOIN asked USING (request_id, business_id)),
    weighted AS (
        SELECT own.request_id, own.stars,
               sum(a.d * b.d) / sqrt(sum(a.d * a.d)::DOUBLE * sum(b.d * b.d)::DOUBLE) AS weight
        FROM own JOIN audiences b USING (request_id, business_id)
        JOIN raters a ON a.request_id = own.request_id AND a.user_id = b.user_id
        GROUP BY own.request_id, own.business_id, own.stars HAVING sum(a.d * b.d) > 0)
    SELECT request_id, coalesce(u.n, 0) AS n_user_ratings, coalesce(i.n, 0) AS n_business_ratings,
           CASE WHEN u.n IS NULL AND i.n IS NULL THEN 1 WHEN i.n IS NULL THEN 2
                WHEN u.n IS NULL THEN 3 WHEN i.n > 20 THEN 4 WHEN own.stars IS NOT NULL THEN 5
                WHEN coalesce(s.n, 0) < 2 THEN 6 ELSE 7 END AS rule,
           [2.5, u.mean, i.mean, i.mean, own.stars, u.mean, score][rule] AS prediction
    FROM asked LEFT JOIN own USING (request_id, user_id, business_id)
    LEFT JOIN (SELECT request_id, count(*) AS n, avg(stars) AS mean FROM own GROUP BY ALL) u
        USING (request_id)
    LEFT JOIN (SELECT request_id, count(*) AS n, avg(stars) AS mean FROM raters GROUP BY ALL) i
        USING (request_id)
    LEFT JOIN (SELECT request_id, count(*) AS n, sum(stars * weight) / sum(weight) AS score
               FROM weighted GROUP BY ALL) s USING (request_id)"""
