"""Test URL filtering against a brute-force match of every rule on every URL."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from medroster.llm import url_filter
from medroster.llm.queries import URL_RULES, page_verdicts
from medroster.session import create_small_df
from medroster.specs import spec_sql
from tests.comparison import (
    connect,
    diff_results,
    collect_duckdb_result,
    collect_spark_result,
)
from tests.llm import corpus

RULE_SCHEMA = "host string, path string, verdict string"
RESULT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def run_url_filter(spark, urls, rules, **options):
    pages = create_small_df(spark, [(url,) for url in urls], "url string").withColumn(
        "rule", lit(1)
    )
    pages = corpus.with_colliding_columns(pages)
    return url_filter.apply_url_rules(
        pages, create_small_df(spark, rules, RULE_SCHEMA), **options
    ).collect()


def test_handles_edge_case_urls(cluster):
    long_host = "a." * 3_000 + "com"
    long_path = "/de/" + "x/" * 20_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?q=/es/", "example.org", "", None, "allow"),
        (
            "http://WWW.Example.ORG/es/A#b",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (
            "http://example.org/en/17?x",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("x://É.com/de/\n://a.org/", "É.com", "/de/\n://a.org/", "com/de/", "block"),
        ("http://com/fr/", "com", "/fr/", "com/fr/", "allow"),
        ("http://com/fr/", "com", "/fr/", "com/fr/", "allow"),
        (f"http://{long_host}{long_path}", long_host, long_path, "com/de/", "block"),
    ]
    actual = run_url_filter(cluster, [row[0] for row in expected], URL_RULES)
    assert corpus.to_multiset(actual, *RESULT_COLUMNS) == Counter(expected)
    assert corpus.preserves_colliding_columns(actual)


def test_many_rules_with_ties_and_colliding_prefixes(cluster, monkeypatch):
    monkeypatch.setattr(url_filter, "PREFIX_BYTES", 1)
    rng = random.Random(5)

    def generate_host_and_path(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "b", "cc", "dd"], k=rng.randint(2, max_labels))
        )
        return host, "/" + "".join(
            rng.choices("xy/", k=rng.randint(0, max_path_length))
        )

    rules = [
        (*generate_host_and_path(4, 4), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    host_path_pairs = [generate_host_and_path(5, 6) for _ in range(500)]
    expected = Counter()
    for host, path in host_path_pairs:
        matching_rules = [
            (-len(h + p), verdict != "block", h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected[(host, path, *min(matching_rules, default=(None, "review"))[-2:])] += 1
    urls = [f"https://{host}{path}" for host, path in host_path_pairs]
    assert (
        corpus.to_multiset(
            run_url_filter(cluster, urls, rules, default="review"), *RESULT_COLUMNS[1:]
        )
        == expected
    )


def test_handles_edge_case_rules(spark):
    rules = [("A.org", None, "block"), (None, "/", "block"), ("b.org", "/", None)]
    actual = run_url_filter(spark, ["x://a.org", "x://b.org/", "x:///"], rules)
    assert {row.url: row.rule for row in actual if row.verdict == "block"} == {
        "x://a.org": "a.org"
    }
    with pytest.raises(ValueError, match="longer"):
        run_url_filter(spark, [], [("org", "/" * 5_000, "block")])


def test_empty_tables(spark):
    assert run_url_filter(spark, [], URL_RULES) == []
    assert [row.verdict for row in run_url_filter(spark, ["x://a.org/"], [])] == [
        "allow"
    ]


def test_full_table_matches_duckdb(spark, generated_dir):
    expected = collect_duckdb_result(connect(generated_dir), spec_sql("page_verdicts"))
    assert (
        diff_results(
            collect_spark_result(page_verdicts(spark, generated_dir)), expected
        )
        == ""
    )
