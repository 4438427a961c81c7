"""Reference implementations of the exact corpus reports in plain DuckDB SQL."""

_A_TO_Z = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), located AS (
    SELECT row_number() OVER () AS n, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_A_TO_Z}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(rule_host || rule_path) DESC) = 1
"""

BENCHMARK_CONTAMINATION = rf"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS n, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), {_A_TO_Z}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT n, is_item, id, width, unnest(starts) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN starts]) AS phrase
    FROM (SELECT *, range(1, len(words) - width + 2) AS starts FROM worded, widths)
    WHERE NOT is_item OR width = least(len(words), 13)
), hit_words AS (
    SELECT document.n, item.id::VARCHAR AS item_id,
           unnest(range(document.start, document.start + document.width)) AS position
    FROM windows document JOIN windows item USING (phrase)
    WHERE item.is_item AND NOT document.is_item
), hits AS (
    SELECT n, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY n
), stretches AS (
    SELECT n, unnest(starts) AS start, unnest([words[i:i + 14] FOR i IN starts]) AS stretch
    FROM (SELECT *, range(1, len(words) + 1) AS starts FROM worded WHERE NOT is_item)
), loose_matches AS (
    SELECT n, start, regexp_extract(
        array_to_string(stretch[:width + 2], ' ') || ' ',
        '^' || replace(phrase, ' ', ' (?:[^ ]+ )*?') || ' '
    ) AS matched
    FROM stretches JOIN (SELECT width, phrase, string_split(phrase, ' ') AS wanted
                         FROM windows WHERE is_item)
    ON stretch[1] = wanted[1] AND list_has_all(stretch, wanted)
), covered AS (
    SELECT n, count(DISTINCT position) AS n_covered
    FROM (SELECT n, unnest(range(start, start + len(string_split(matched, ' ')) - 1)) AS position
          FROM loose_matches)
    GROUP BY n
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated,
       coalesce(n_covered, 0) - coalesce(hits.n_hit, 0) AS n_near
FROM worded LEFT JOIN hits USING (n) LEFT JOIN covered USING (n) WHERE NOT is_item
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), {_A_TO_Z}), '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT n, unnest(
        [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT n, count(*) AS size FROM shingles GROUP BY n
), shared AS (
    SELECT ours.n, theirs.n AS other, count(*) AS n_shared
    FROM shingles ours JOIN shingles theirs USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.n, other
    FROM shared JOIN sizes ours ON ours.n = shared.n JOIN sizes theirs ON theirs.n = other
    WHERE 100 * n_shared >= 85 * (ours.size + theirs.size - n_shared)
), reached(n, other) AS (
    SELECT n, n FROM worded
    UNION SELECT reached.n, links.other FROM reached JOIN links ON links.n = reached.other
)
SELECT any_value(worded.doc_id) AS doc_id, coalesce(any_value(size), 0) AS n_shingles,
       min(others.doc_id) AS component_id, count(*) AS component_size
FROM worded JOIN reached USING (n) JOIN worded others ON others.n = other
LEFT JOIN sizes ON sizes.n = worded.n
GROUP BY worded.n
"""
