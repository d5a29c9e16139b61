"""Tests for URL parsing, the Bloom filter and allow/block verdicts. All URLs are synthetic."""

import random

import pytest

from keyweave.llm import bloom
from keyweave.llm.bloom import BlockedBloomFilter
from keyweave.llm.url_filter import apply_url_rules, create_rule_table
from keyweave.llm.urls import (
    canonicalize_url,
    extract_host,
    extract_path,
    reversed_host_key,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import create_df, get_executed_plan, with_conflicting_columns
from tests.measure import shuffled_rows, written_frames

PAGES_SCHEMA = "page_id bigint, url string"
RULES = [
    ("allow", "com", "/"),
    ("block", "Example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
]


def create_urls_df(spark, urls):
    return create_df(spark, enumerate(urls), PAGES_SCHEMA)


def test_extracts_url_components_and_keys(spark):
    expected = [
        (
            "HTTPS://WWW.A.org:443/X/?b=2&utm_source=f&a=1#top",
            "www.a.org:443",
            "/X/",
            "a.org/X?a=1&b=2",
        ),
        ("http://me@É.org.", "me@É.org.", "", "É.org/"),
        ("x://a?to=http://b/c", "a", "", "a/?to=http://b/c"),
        ("x://a#/b?c", "a", "", "a/"),
        ("x://a/line\nbreak", "a", "/line\nbreak", "a/line\nbreak"),
        ("a.org/b", "", "", "/"),
        (None, "", "", "/"),
    ]
    urls_df = create_urls_df(spark, [row[0] for row in expected])
    assert_rows_equal(
        urls_df.select(
            "url", extract_host("url"), extract_path("url"), canonicalize_url("url")
        ),
        expected,
    )
    assert (
        urls_df.filter("page_id = 0").select(reversed_host_key("url")).first()[0]
        == "org,a)/X?a=1&b=2"
    )


def test_bloom_filter_uses_broadcast_with_no_false_negatives_and_few_false_positives(
    spark,
):
    keys_df = spark.range(100_000).selectExpr("id", "string(id) AS key")
    candidates_df = BlockedBloomFilter(
        keys_df.filter("id < 10000"), "key"
    ).possible_hits(keys_df)
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000
    assert 0 < false_positives < 90_000 / 500
    assert "BroadcastHashJoin" in get_executed_plan(
        candidates_df
    ) and "Python" not in get_executed_plan(candidates_df)


def test_flag_matches_possible_hits_including_empty_blocks(spark):
    keys_df = spark.range(5000).selectExpr("id", "string(id) AS key")
    for bits_per_key in (2, 5000):
        bloom_filter = BlockedBloomFilter(
            keys_df.filter("id < 500"), "key", bits_per_key
        )
        flagged_df = bloom_filter.flag(keys_df.toDF("id", "other"), "other", "hit")
        assert_rows_equal(
            flagged_df.filter("hit").drop("hit"), bloom_filter.possible_hits(keys_df)
        )
        assert flagged_df.filter("hit IS NOT NULL").count() == 5000


def test_pages_without_candidate_matches_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    pages_df = spark.range(5000).selectExpr(
        "id AS page_id", "'http://a.b.site' || id || '.org/x' AS url"
    )
    rules_df = create_rule_table(
        spark,
        [
            ("block", "site1.org", "/"),
            ("block", "b.site2.org", ""),
            ("block", "c.site3.org", ""),
        ],
    )
    with written_frames() as intermediate_dfs:
        result = apply_url_rules(pages_df, pages_df.filter("page_id = 4"), rules_df)
    assert sum(map(shuffled_rows, [*intermediate_dfs, result])) < 100
    assert_rows_equal(
        result.selectExpr("page_id", "verdict = 'block'"),
        [(n, n in (1, 2, 4)) for n in range(5000)],
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(
    spark, every_key_hot
):
    long_url = "http://spam.org/" + "x" * 300_000
    expected = [
        (1, "http://a.com/x", "com/", "allow", True),
        (2, "http://m.EXAMPLE.com/en/1", "example.com/en/", "block", False),
        (3, "http://a.www.example.com/en/", "www.example.com/en/", "allow", False),
        (4, "http://notexample.com/en/", "com/", "allow", False),
        (5, "http://example.com/EN/", "com/", "allow", False),
        (6, "http://example.com", None, "allow", False),
        (7, "https://www.spam.org/a/?utm_medium=x#y", None, "block", True),
        (8, "http://spam.org/b", None, "allow", False),
        (9, long_url, None, "block", True),
        (10, None, None, "allow", False),
        (11, "", None, "allow", False),
        (12, "http://both.org", "both.org", "block", False),
        (13, "http://x.net/abc", "x.net/", "allow", False),
        *[(None, "http://spam.org/a", None, "block", True)] * 5,
    ]
    rules = [
        *RULES,
        ("allow", "both.org", ""),
        ("block", "both.org", None),
        ("block", None, "/"),
        ("?", "org", "/"),
    ]
    rules += [
        ("allow", "x.net", "/"),
        ("block", "net", "/ab"),
        ("block", "spam.o", "rg/"),
    ]
    blocklist_df = create_urls_df(
        spark,
        [
            "http://spam.org/a",
            "http://spam.org/a",
            "http://a.com/x",
            long_url,
            None,
            "",
        ],
    )
    pages_df = with_conflicting_columns(
        create_df(spark, [row[:2] for row in expected], PAGES_SCHEMA)
    )
    result = apply_url_rules(
        pages_df,
        blocklist_df,
        create_df(spark, rules, "verdict string, host string, path string"),
    )
    assert_rows_equal(
        result.select("page_id", "url", "rule", "verdict", "listed"), expected
    )


def test_saturated_bloom_filter_does_not_change_verdicts(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    urls = [f"http://site{i % 40}.org/{i}" for i in range(2000)]
    blocklist = set(random.Random(0).sample(urls, 700))
    result = apply_url_rules(
        create_urls_df(spark, urls),
        create_urls_df(spark, blocklist),
        create_rule_table(spark, RULES),
    )
    assert_rows_equal(
        result.select("url", "verdict"),
        [(url, "block" if url in blocklist else "allow") for url in urls],
    )


@pytest.mark.parametrize("pages", [[], ["http://a.org/"]])
def test_empty_tables(spark, pages):
    result = apply_url_rules(
        create_urls_df(spark, pages),
        create_urls_df(spark, []),
        create_rule_table(spark, []),
    )
    assert_rows_equal(
        result.select("url", "verdict"), [(url, "allow") for url in pages]
    )
