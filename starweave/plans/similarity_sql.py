"""DuckDB reference SQL for the exact queries in :mod:`starweave.plans.similarity`."""

from starweave.plans.common_sql import RATERS, VALID_RATINGS, cells, jaccard_pairs_sql

USER_INDEX = f"""
    SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx
    FROM (SELECT DISTINCT user_id FROM {RATERS})"""

RATER_SETS = f"SELECT * FROM {RATERS}"

CHARACTERISTIC_MATRIX = f"""
    SELECT business_id, (place // 1000)::INTEGER AS chunk, list(user_id ORDER BY place) AS raters,
           list(user_idx ORDER BY place) AS user_idxs
    FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY user_id) - 1 AS place
          FROM {RATERS} JOIN ({USER_INDEX}) USING (user_id))
    GROUP BY ALL"""

_PRIMES = "[n FOR n IN range(2, 200) IF [d FOR d IN range(2, n) IF n % d = 0] = []]"

MINHASH_SIGNATURES = f"""
    SELECT business_id, list(lowest ORDER BY a) AS signature FROM (
        SELECT business_id, a,
               min((a * user_idx + 1) % (SELECT count(*) FROM ({USER_INDEX}))) AS lowest
        FROM (SELECT business_id, user_idx, unnest({_PRIMES}) AS a
              FROM {RATERS} JOIN ({USER_INDEX}) USING (user_id))
        GROUP BY ALL)
    GROUP BY ALL"""


def _bands_sql(width: int) -> str:
    return f"""(
        SELECT business_id, band::INTEGER AS band,
               signature[band * {width} + 1 : (band + 1) * {width}] AS band_key
        FROM (SELECT *, unnest(range(46 // {width})) AS band FROM signatures))"""


def _candidates_sql(width: int) -> str:
    return f"""(
        SELECT a.business_id AS id_1, b.business_id AS id_2, count(*)::INTEGER AS n_bands
        FROM {_bands_sql(width)} a JOIN {_bands_sql(width)} b USING (band, band_key)
        WHERE a.business_id < b.business_id GROUP BY ALL)"""


_SIGNATURES_CTE = f"WITH signatures AS MATERIALIZED ({MINHASH_SIGNATURES})"
_SIMILAR_PAIRS = f"(SELECT * FROM {jaccard_pairs_sql(RATERS)} WHERE id_1 < id_2 AND similarity >= 0.5)"

LSH_BANDS = f"{_SIGNATURES_CTE} SELECT * FROM {_bands_sql(2)}"

LSH_BUCKETS = f"""
    SELECT band, band_key[1] AS hash_1, band_key[2] AS hash_2, count(*) AS n_items,
           list(business_id ORDER BY business_id) AS items
    FROM ({LSH_BANDS}) GROUP BY ALL"""

CANDIDATE_PAIRS = f"""
    {_SIGNATURES_CTE}
    SELECT id_1 AS business_id_1, id_2 AS business_id_2, n_bands,
           len([i FOR i IN range(1, 47) IF a.signature[i] = b.signature[i]]) / 46 AS estimate,
           coalesce(similarity, 0) AS similarity
    FROM {_candidates_sql(2)}
    LEFT JOIN {jaccard_pairs_sql(RATERS)} USING (id_1, id_2)
    JOIN signatures a ON a.business_id = id_1
    JOIN signatures b ON b.business_id = id_2"""

CANDIDATE_SIMILARITIES = (
    f"SELECT * EXCLUDE (n_bands, estimate) FROM ({CANDIDATE_PAIRS})"
)

_WIDTH_COUNTS = " UNION ALL ".join(
    f"""SELECT {width} AS rows_per_band, 46 // {width} AS n_bands, count(*) AS n_candidates,
               (SELECT count(*) FROM exact) AS n_true, count(similarity) AS n_found
        FROM {_candidates_sql(width)} LEFT JOIN exact USING (id_1, id_2)"""
    for width in (1, 2, 3, 4, 6)
)

BAND_WIDTH_RECALL = f"""
    {_SIGNATURES_CTE}, exact AS MATERIALIZED {_SIMILAR_PAIRS}
    SELECT *, n_found / nullif(n_true, 0) AS recall, n_found / nullif(n_candidates, 0) AS hit_rate
    FROM ({_WIDTH_COUNTS})"""

EXACT_SIMILAR_ITEMS = f"""
    SELECT id_1 AS business_id_1, id_2 AS business_id_2, n_common, similarity FROM {_SIMILAR_PAIRS}"""

SORTED_SIMILAR_PAIRS = (
    f"SELECT * EXCLUDE (n_common) FROM ({EXACT_SIMILAR_ITEMS}) ORDER BY 1, 2"
)

TOP_SIMILAR_ITEMS = f"""
    SELECT id_1 AS business_id,
           (row_number() OVER (PARTITION BY id_1 ORDER BY similarity DESC, id_2))::INTEGER AS rank,
           id_2 AS other_id, n_common, similarity
    FROM {jaccard_pairs_sql(RATERS)} QUALIFY rank <= 10"""

VERIFIED_SIMILAR_ITEMS = (
    f"SELECT * FROM ({CANDIDATE_SIMILARITIES}) WHERE similarity >= 0.5"
)

_LONG_HISTORIES = f"(FROM {RATERS} QUALIFY count(*) OVER (PARTITION BY user_id) >= 5)"

SIMILAR_USERS = f"""
    SELECT id_1 AS user_id_1, id_2 AS user_id_2, similarity
    FROM {jaccard_pairs_sql(_LONG_HISTORIES, "user_id", "business_id")}
    WHERE id_1 < id_2 AND similarity >= 0.5"""

COSINE_PAIRS = f"""
    WITH entries AS (
        SELECT *, sum(stars * stars) OVER (PARTITION BY business_id) AS squares
        FROM {cells(VALID_RATINGS)} WHERE stars <> 0)
    SELECT a.business_id AS business_id_1, b.business_id AS business_id_2,
           round(sum(a.stars * b.stars) / sqrt(a.squares * b.squares), 9) AS cosine
    FROM entries a JOIN entries b ON a.user_id = b.user_id AND a.business_id < b.business_id
    GROUP BY 1, 2, a.squares, b.squares HAVING cosine >= 0.5"""

SIMILAR_ITEM_CLUSTERS = f"""
    WITH RECURSIVE links AS MATERIALIZED (FROM {jaccard_pairs_sql(RATERS)} WHERE similarity >= 0.5),
    reach(business_id, reached) AS (
        SELECT business_id, business_id FROM {RATERS}
        UNION SELECT business_id, id_2 FROM reach JOIN links ON id_1 = reached)
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
    FROM (SELECT business_id, min(reached) AS cluster_id FROM reach GROUP BY ALL)"""

_PAGERANK_CTES = ", ".join(f"""step_{step} AS MATERIALIZED (
        SELECT business_id, count(*) AS n_raters,
               0.15 / (SELECT count(*) FROM step_0) + 0.85 * sum(received / n_businesses) AS score
        FROM raters JOIN (
            SELECT user_id, sum(score / n_raters) AS received, count(*) AS n_businesses
            FROM raters JOIN step_{step - 1} USING (business_id) GROUP BY user_id) USING (user_id)
        GROUP BY business_id)""" for step in range(1, 11))

ITEM_WALK_RANK = f"""
    WITH raters AS MATERIALIZED {RATERS},
    step_0 AS MATERIALIZED (
        SELECT business_id, count(*) AS n_raters, 1 / count(*) OVER () AS score
        FROM raters GROUP BY business_id),
    {_PAGERANK_CTES}
    SELECT * FROM step_10"""

DENSE_RATING_CORE = f"""
    WITH RECURSIVE peeled(user_id, business_id, is_final) AS (
        SELECT DISTINCT user_id, business_id, false FROM {VALID_RATINGS}
        UNION ALL
        SELECT user_id, business_id, bool_and(stays) OVER () FROM (
            SELECT *, count(*) OVER (PARTITION BY user_id) >= 5
                      AND count(*) OVER (PARTITION BY business_id) >= 5 AS stays
            FROM peeled WHERE NOT is_final)
        QUALIFY stays)
    SELECT 'user' AS kind, user_id AS id, count(*) AS degree FROM peeled WHERE is_final GROUP BY ALL
    UNION ALL
    SELECT 'business', business_id, count(*) FROM peeled WHERE is_final GROUP BY ALL"""
