"""Tests for the Bloom filter cascade and URL classification. All URLs and user names are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from civicmill.llm import queries
from civicmill.llm.bloom_cascade import CascadeTooLargeError, build_cascade
from civicmill.llm.url_filter import build_host_blocklist, classify_urls
from tests.comparing import assert_same_rows, physical_plan, run_sql
from tests.llm import corpora
from tests.llm.corpora import collect_by_key, collect_rows

CASES = [
    (
        "https://Blog.Example.ORG/en/15?x=/es/#top",
        "blog.example.org",
        "/en/15",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/es/", "example.org", "/es/", "example.org/es/", "block"),
    ("http://example.org/es", "example.org", "/es", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://a.com/de/?u=http://b.com/fr/", "a.com", "/de/", "com/de/", "block"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    ("http://bad.com/fr/1", "bad.com", "/fr/1", "com/fr/", "allow"),
    ("http://www.bad.com/en/", "www.bad.com", "/en/", None, "block"),
    ("http://someone@BAD.com.:8080", "someone@bad.com.:8080", "", None, "block"),
    ("http://notbad.com/en/", "notbad.com", "/en/", None, "allow"),
    ("ftp://É.org/a\nb", "É.org", "/a\nb", "org/", "allow"),
    (
        f"http://{'a.' * 50_000}com/de/{'x' * 100_000}",
        f"{'a.' * 50_000}com",
        f"/de/{'x' * 100_000}",
        "com/de/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def rules(spark, entries):
    return spark.createDataFrame(entries, "verdict string, host string, path string")


def make_blocklist(spark, hosts):
    return spark.createDataFrame([(host,) for host in hosts], "host string")


def test_cascade_is_exact_on_its_universe_unlike_a_single_filter(spark):
    universe = spark.range(200_000).select(
        "id", F.concat(F.lit("key"), "id").alias("key")
    )
    is_member = F.col("id") % 10 == 0
    cascade = build_cascade(universe.filter(is_member), universe, max_bytes=40_000)
    assert len(cascade.levels) >= 3
    assert (
        universe.filter(cascade.levels[0].contains(F.col("key")) != is_member).count()
        > 100
    )
    assert universe.filter(cascade.contains(F.col("key")) != is_member).count() == 0
    with pytest.raises(CascadeTooLargeError):
        build_cascade(universe.filter(is_member), universe, max_bytes=20_000)


def test_urls_are_parsed_and_longest_matching_rule_overrides_blocklist(spark):
    pages = corpora.with_conflicting_columns(
        make_pages(spark, [url for url, *_ in CASES])
    ).withColumn("host", F.lit("replaced"))
    actual = collect_by_key(
        classify_urls(
            pages,
            spark.sql(queries.URL_RULES),
            make_blocklist(spark, ["Bad.com", None, ""]),
        ),
        "page_id",
    )
    for page_id, case in enumerate(CASES):
        assert (
            tuple(
                actual[page_id][name]
                for name in ("url", "host", "path", "rule", "verdict")
            )
            == case
        )
    corpora.assert_conflicting_columns_preserved(list(actual.values()))


def test_rule_ties_prefer_longer_host_then_block_verdict(spark):
    entries = [
        ("allow", "a.net", "/"),
        ("block", "net", "/xy"),
        ("allow", "io", None),
        ("block", "io", ""),
        ("block", "io", ""),
    ]
    entries += [
        ("block", None, "/"),
        ("maybe", "b.a.net", "/xy"),
        (None, "b.a.net", "/xy"),
    ]
    classified = classify_urls(
        make_pages(spark, ["http://b.a.net/xy", "http://a.io", "file:///"]),
        rules(spark, entries),
        make_blocklist(spark, []),
    )
    assert sorted(classified.select("page_id", "rule", "verdict").collect()) == [
        (0, "a.net/", "allow"),
        (1, "io", "block"),
        (2, None, "allow"),
    ]


def test_oversized_blocklist_is_split_across_cascades(spark):
    pages = make_pages(
        spark, [f"http://www.site{number}.net/" for number in range(900)]
    )
    blocklist = make_blocklist(
        spark, [f"site{number}.net" for number in range(0, 900, 3)]
    )
    actual = collect_rows(
        classify_urls(pages, rules(spark, []), blocklist, max_bytes=300)
    )
    assert len(actual) == 900 and all(
        (row["verdict"] == "block") == (row["page_id"] % 3 == 0) for row in actual
    )


def test_host_blocklist_matches_whole_words_only(spark):
    urls = [
        "http://roads.net/casino",
        "http://www.Casino-24.net:81/",
        "http://ads2.b.net",
        "http://ads2.b.net/x",
        None,
    ]
    assert sorted(build_host_blocklist(make_pages(spark, urls)).collect()) == [
        ("ads2.b.net",),
        ("www.casino-24.net",),
    ]


def test_empty_tables(spark):
    assert (
        classify_urls(
            make_pages(spark, []),
            spark.sql(queries.URL_RULES),
            make_blocklist(spark, ["a.net"]),
        ).collect()
        == []
    )
    assert (
        classify_urls(
            make_pages(spark, ["http://a.net"]),
            rules(spark, []),
            make_blocklist(spark, []),
        )
        .first()
        .verdict
        == "allow"
    )


def test_query_matches_reference_sql_without_a_join(spark, corpus_dir):
    result = queries.url_verdicts(spark, corpus_dir)
    assert not re.search("Join|Exchange|Python|Arrow|html", physical_plan(result))
    assert_same_rows(result, run_sql(queries.url_verdicts_sql(), corpus_dir))
