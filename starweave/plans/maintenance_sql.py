"""DuckDB reference SQL for :mod:`starweave.plans.maintenance`, fully recomputing both snapshots."""

from starweave.plans.common_sql import (
    LATEST_CHANGES,
    VALID_RATINGS,
    VALID_REQUESTS,
    cells,
    jaccard_pairs_sql,
    predictions_sql,
    pearson_weights_sql,
)
from starweave.plans.exports_sql import (
    EXPORTED_RATINGS,
    LATEST_BUSINESSES,
    LATEST_USER_AVERAGES,
)


def _upsert_sql(
    target: str,
    source: str,
    keys: list[str],
    update_columns: list[str],
    *passthrough_columns: str,
) -> str:
    columns = [
        *keys,
        *[f"coalesce(e.{name}, s.{name}) AS {name}" for name in update_columns],
        *passthrough_columns,
    ]
    has_changed = " OR ".join(
        f"e.{name} IS DISTINCT FROM s.{name}" for name in update_columns
    )
    return f"""
        SELECT {", ".join(columns)},
               CASE WHEN s.{keys[0]} IS NULL THEN 'inserted'
                    WHEN e.{keys[0]} IS NOT NULL AND ({has_changed}) THEN 'updated'
                    ELSE 'unchanged' END AS status
        FROM {target} s FULL JOIN {source} e USING ({", ".join(keys)})"""


MERGED_RATINGS = _upsert_sql(
    cells(VALID_RATINGS), cells(EXPORTED_RATINGS), ["user_id", "business_id"], ["stars"]
)

MERGED_BUSINESSES = _upsert_sql(
    "businesses",
    f"({LATEST_BUSINESSES})",
    ["business_id"],
    ["stars", "review_count"],
    "business_name",
)

MERGED_USER_ACCOUNTS = _upsert_sql(
    "user_accounts",
    f"({LATEST_USER_AVERAGES})",
    ["user_id"],
    ["average_stars"],
    "display_name",
)

CHANGED_RATINGS = f"""
    SELECT user_id, business_id, coalesce(c.stars, r.stars) AS stars, change_id
    FROM {cells(VALID_RATINGS)} r FULL JOIN {LATEST_CHANGES} c USING (user_id, business_id)
    WHERE is_deleted IS NOT TRUE"""

_SNAPSHOT_CTES = f"""
    WITH earlier AS MATERIALIZED (
        SELECT 0 AS rating_id, user_id, business_id, stars FROM {cells(VALID_RATINGS)}),
    later AS MATERIALIZED (
        SELECT 0 AS rating_id, user_id, business_id, stars FROM ({CHANGED_RATINGS}))"""

REFRESHED_ITEM_STATS = f"""
    {_SNAPSHOT_CTES}
    SELECT business_id, count(b.stars) AS n_before, count(a.stars) AS n_after,
           avg(b.stars) AS mean_before, avg(a.stars) AS mean_after,
           sqrt(coalesce(sum(a.stars * a.stars), 0)) AS l2_norm, count(a.stars) > 20 AS is_popular
    FROM earlier b FULL JOIN later a USING (user_id, business_id) GROUP BY ALL"""

REFRESHED_SIMILAR_ITEMS = f"""
    {_SNAPSHOT_CTES}
    SELECT id_1 AS business_id_1, id_2 AS business_id_2,
           coalesce(b.similarity, 0) AS similarity_before,
           coalesce(a.similarity, 0) AS similarity_after,
           CASE WHEN similarity_before < 0.5 THEN 'added'
                WHEN similarity_after < 0.5 THEN 'removed' ELSE 'kept' END AS status
    FROM {jaccard_pairs_sql("earlier")} b FULL JOIN {jaccard_pairs_sql("later")} a USING (id_1, id_2)
    WHERE id_1 < id_2 AND greatest(similarity_before, similarity_after) >= 0.5"""

REFRESHED_WEIGHTS = f"""
    {_SNAPSHOT_CTES}
    SELECT business_id, other_id,
           coalesce(b.weight, 0) AS weight_before, coalesce(a.weight, 0) AS weight_after,
           CASE WHEN weight_before = 0 THEN 'added'
                WHEN weight_after = 0 THEN 'removed' ELSE 'kept' END AS status
    FROM {pearson_weights_sql("earlier")} b FULL JOIN {pearson_weights_sql("later")} a USING (business_id, other_id)
    WHERE business_id < other_id AND greatest(weight_before, weight_after) > 0"""

REFRESHED_PREDICTIONS = f"""
    {_SNAPSHOT_CTES}
    SELECT request_id, b.rule AS rule_before, b.prediction AS prediction_before,
           a.rule AS rule_after, a.prediction AS prediction_after,
           abs(a.prediction - b.prediction) > 1e-6 AS is_stale
    FROM {predictions_sql("earlier", VALID_REQUESTS)} b
    JOIN {predictions_sql("later", VALID_REQUESTS)} a USING (request_id)"""
