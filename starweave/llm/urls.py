"""URL allowlists and blocklists, implemented as a sort-merge range join in built-in SQL functions.

Reversing the labels turns ``www.example.net`` into ``net.example.www.``, so a host and all its
subdomains form an interval of keys with a common prefix. The same holds for a path prefix. These
intervals are either nested or disjoint, so a sweep over the sorted keys and interval endpoints only
needs a stack. The first sweep finds the rule hosts that match each URL's host, and the second finds
the rules of those hosts that match its path. The rules table can be any size; it is never collected
to the driver.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.frames import bisect, store, temp_column_name
from starweave.operators.skew import find_hot_keys, hot_keys_from_counts, salted_join

# The sweep is partitioned into at most MAX_RANGES key ranges, with each boundary estimated from
# KEYS_PER_BOUND sampled keys. Boundaries affect only the partitioning, not the result.
MAX_RANGES = 4096
KEYS_PER_BOUND = 20
BOUND_BYTES = 200

# Sentinel bytes that never occur in UTF-8, and therefore sort after any continuation of a key.
_KEY_END, _INTERVAL_END = b"\xfe", b"\xff"


def apply_url_rules(
    pages: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the winning ``rule`` and its ``verdict``.

    ``rules_df`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule wins, with ties broken by
    the longer host and then by ``block`` over ``allow``. If no rule matches, ``rule`` is null and
    the verdict is ``default``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, includes any port or
    user name, and has A-Z lowercased. A URL that is null or has no ``://`` gets an empty host and
    path. Rules without a host or a verdict are ignored, and a null rule path matches every path.
    Every input row is preserved, regardless of URL length. Empty ``pages`` gives an empty result,
    and an empty ``rules_df`` gives every page the default verdict.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed_df = pages.withColumns({"host": _ascii_lower(host), "path": path})
    key_counts_df = store(parsed_df.groupBy("host", "path").count(), "places")
    verdicts_df = _select_winning_rules(
        key_counts_df.drop("count"), _normalise_rules(rules_df)
    )
    join_key = F.struct("host", "path")
    temp_col = temp_column_name(parsed_df)
    hot_keys = hot_keys_from_counts(key_counts_df.select(join_key, "count"))
    if not hot_keys:
        return _join_verdicts(parsed_df, verdicts_df, default)

    def filter_by_hot_keys(df: DataFrame, is_hot: bool) -> DataFrame:
        return (
            df.withColumn(temp_col, join_key)
            .filter(hot_keys.match(temp_col) == is_hot)
            .drop(temp_col)
        )

    # Avoid shuffling pages with a hot key, such as all those without a URL. Materializing the few
    # verdicts for those keys gives Spark their size, so it chooses a broadcast join.
    hot_verdicts_df = store(filter_by_hot_keys(verdicts_df, True), "hot-decisions")
    non_hot_df = _join_verdicts(
        filter_by_hot_keys(parsed_df, False), verdicts_df, default
    )
    return non_hot_df.union(
        _join_verdicts(filter_by_hot_keys(parsed_df, True), hot_verdicts_df, default)
    )


def add_matching_prefixes(keys_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Add a ``stack`` column listing every ``prefix`` that ``key`` starts with, shortest first.

    The sweep pushes a prefix at the start of its interval and pops it at the end. Nested prefixes
    differ in length, so the stack is stored as a bitmask with one bit per length, and a push or
    pop toggles that bit. Each interval is replicated to every key range that it overlaps.
    """
    prefixes_df = prefixes_df.select("prefix").distinct()
    lengths = sorted(
        row[0] for row in prefixes_df.select(F.length("prefix")).distinct().collect()
    )
    lengths_array = F.expr(f"array({', '.join(map(str, lengths))})").cast("array<int>")
    # Salt with a row hash to spread the rows of a hot key across several ranges.
    salt = F.xxhash64(*keys_df.columns).cast("string").cast("binary")
    probes_df = keys_df.withColumn(
        "at", F.concat(F.col("key").cast("binary"), F.lit(_KEY_END), salt)
    )
    bounds = _range_bounds(probes_df)

    interval_start = F.col("prefix").cast("binary")
    interval_end = F.concat(interval_start, F.lit(_INTERVAL_END))
    range_ids = F.sequence(
        *[
            bisect(bounds, MAX_RANGES, endpoint)
            for endpoint in (interval_start, interval_end)
        ]
    )
    endpoints_df = prefixes_df.withColumn("range", F.explode(range_ids)).select(
        "range",
        (F.array_position(lengths_array, F.length("prefix")) - 1)
        .cast("int")
        .alias("level"),
        F.explode(F.array(interval_start, interval_end)).alias("at"),
    )
    probes_df = probes_df.withColumn("range", bisect(bounds, MAX_RANGES, F.col("at")))
    events_df = probes_df.unionByName(endpoints_df, allowMissingColumns=True)

    running_window = (
        Window.partitionBy("range")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bitmask_words = [
        F.expr(
            f"bit_xor(if(level div 64 = {word_index}, shiftleft(1L, level % 64), 0L))"
        ).over(running_window)
        for word_index in range(len(lengths) // 64 + 1)
    ]
    bitmasks_df = events_df.withColumn("bits", F.array(*bitmask_words)).filter(
        F.col("level").isNull()
    )
    matching_lengths = F.filter(
        lengths_array,
        lambda _, level: F.bit_get(F.get("bits", F.shiftright(level, 6)), level % 64)
        == 1,
    )
    stack = F.transform(matching_lengths, lambda length: F.left("key", length))
    return bitmasks_df.select(*keys_df.columns, stack.alias("stack"))


def _join_verdicts(
    parsed_df: DataFrame, verdicts_df: DataFrame, default: str
) -> DataFrame:
    """Left join each page to its ``rule`` and ``verdict`` on host and path."""
    temp_col = temp_column_name(parsed_df)
    matched = F.col(temp_col)
    join_condition = (F.col("host") == matched["host"]) & (
        F.col("path") == matched["path"]
    )
    output_columns = {
        "rule": matched["rule"],
        "verdict": F.coalesce(matched["verdict"], F.lit(default)),
    }
    joined_df = parsed_df.join(
        verdicts_df.select(F.struct("*").alias(temp_col)), join_condition, "left"
    )
    return joined_df.withColumns(output_columns).drop(temp_col)


def _select_winning_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the winning ``rule`` and ``verdict`` for each ``host`` and ``path`` with a match."""
    host_keys_df = urls_df.withColumn("key", _host_key(F.col("host")))
    host_prefixes_df = add_matching_prefixes(
        host_keys_df, rules_df.select(F.col("host_key").alias("prefix"))
    )
    host_matches_df = store(
        host_prefixes_df.select("host", "path", F.explode("stack").alias("host_key")),
        "listed",
    )
    path_keys_df = host_matches_df.select("host", "path", _path_key().alias("key"))
    longest_prefix_df = add_matching_prefixes(path_keys_df, rules_df).select(
        "host", "path", F.try_element_at("stack", F.lit(-1)).alias("prefix")
    )
    longest_prefix_df = store(
        longest_prefix_df.filter(F.col("prefix").isNotNull()), "innermost"
    )
    candidates_df = salted_join(
        longest_prefix_df,
        rules_df,
        "prefix",
        hot=find_hot_keys(longest_prefix_df, "prefix"),
    )
    precedence = F.struct(F.length("rule"), F.length("host_key"), "verdict", "rule")
    winners_df = candidates_df.groupBy("host", "path").agg(
        F.max(precedence).alias("winner")
    )
    return winners_df.select("host", "path", "winner.rule", "winner.verdict")


def _normalise_rules(rules_df: DataFrame) -> DataFrame:
    valid_df = rules_df.filter(
        (F.col("host") != "") & F.col("verdict").isNotNull()
    ).select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    keyed_df = valid_df.withColumn("host_key", _host_key(F.col("host"))).select(
        "host_key",
        _path_key().alias("prefix"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    return store(keyed_df.distinct(), "rules")


def _range_bounds(probes_df: DataFrame) -> Column:
    """Return sorted boundaries of roughly equal-sized key ranges, one per shuffle partition."""
    n_ranges = min(
        int(probes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_RANGES
    )
    fraction = min(n_ranges * KEYS_PER_BOUND / max(probes_df.count(), 1), 1.0)
    sample_df = probes_df.sample(fraction, seed=0).select(
        F.hex(F.substring("at", 1, BOUND_BYTES))
    )
    bounds = sorted(row[0] for row in sample_df.collect())[
        KEYS_PER_BOUND::KEYS_PER_BOUND
    ]
    literals = ", ".join(f"X'{bound}'" for bound in bounds)
    return F.expr(f"array({literals})").cast("array<binary>")


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key() -> Column:
    """Concatenate ``host_key`` and ``path`` with a delimiter that neither can contain in a URL."""
    return F.concat("host_key", F.lit("#"), "path")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
