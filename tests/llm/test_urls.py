"""The prefix sweep selects the same rule as brute-force matching. All URLs are synthetic."""

import random
import re

from starweave.llm.urls import add_matching_prefixes, apply_url_rules
from tests.llm.support import add_conflicting_columns
from tests.support import make_df, collect_tuples

RESULT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def judged(spark, urls, rules, **options):
    pages_df = add_conflicting_columns(
        make_df(spark, [(url,) for url in urls], "url string"), *RESULT_COLUMNS[1:]
    )
    rules_df = add_conflicting_columns(
        make_df(spark, rules, "host string, path string, verdict string")
    )
    return apply_url_rules(pages_df.repartition(3), rules_df, **options).select(
        *RESULT_COLUMNS
    )


def expected_row(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return url, host, path, rule, verdict


def test_rules_match_whole_host_labels_and_handle_null_or_empty_fields(spark):
    rules = [("Example.NET", None, "allow"), (None, "/", "allow"), ("", "/", "allow")]
    rules += [("org", "/", None)]
    urls = ["http://www.example.net", "http://badexample.net/", "http://example.org/"]
    results_by_url = {
        row[0]: row[3:]
        for row in collect_tuples(judged(spark, urls, rules, default="block"))
    }
    assert [results_by_url[url] for url in urls] == [
        ("example.net", "allow"),
        *[(None, "block")] * 2,
    ]


def test_prefix_stack_depth_can_exceed_64(spark):
    prefixes = ["a" * length for length in range(1, 150)] + ["ab", "b"]
    keys = ["", "a" * 64, "a" * 65 + "b", "a" * 200, "abc", "c"]
    result_df = add_matching_prefixes(
        make_df(spark, [(key,) for key in keys], "key string"),
        make_df(spark, [(prefix,) for prefix in prefixes], "prefix string"),
    )
    assert dict(collect_tuples(result_df)) == {
        key: list(filter(key.startswith, prefixes)) for key in keys
    }


def test_empty_tables(spark):
    assert collect_tuples(judged(spark, [], [("net", "/", "block")])) == []
    assert collect_tuples(judged(spark, ["x://net/"], [])) == [
        ("x://net/", "net", "/", None, "allow")
    ]
