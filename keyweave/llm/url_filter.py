"""URL filtering with a blocklist and host/path rules, both of which can be arbitrarily large.

Blocklisted URLs and rules are combined into a lookup table with string keys. Each page probes a
blocked Bloom filter of that table with its few candidate keys. Only possible hits reach the exact
hash join, which removes false positives. Pages that the filter rules out are never shuffled.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.llm.bloom import BlockedBloomFilter
from keyweave.llm.text import ascii_lower, null_to_empty
from keyweave.llm.urls import canonicalize_url, extract_host, extract_path
from keyweave.plans.scratch import materialize, materialize_with_row_id
from keyweave.plans.skew import optimizer_barrier, salted_lookup

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of ``(verdict, host, path)`` rules."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rules = rule_array.cast(
        "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def apply_url_rules(
    pages: DataFrame, blocklist: DataFrame, rules: DataFrame, bits_per_key: float = 16
) -> DataFrame:
    """Allow or block each row of ``pages``, returning ``(page_id, host, path, rule, verdict, listed, url)``.

    A rule ``(verdict, host, path)`` matches its host and all subdomains when its path is a prefix of
    the URL's path. The longest matching rule takes precedence; ties go to the longer host, and then
    to ``block``. If no rule matches, ``rule`` is null and the page is blocked if it is ``listed``,
    meaning its canonical URL equals that of a ``url`` in ``blocklist``.

    A URL that is null or has no ``://`` has an empty host and path and is allowed. Null ids and
    duplicate rows get no special handling, and other columns are ignored. Entries without a host and
    rules with an unknown verdict never match; a rule without a path matches every path. URLs may be
    of any length, and any of the three tables may be empty.
    """
    entries = materialize(_build_lookup_entries(blocklist, rules), "url-entries")
    # Safe to collect: the size of each list is bounded by the length of the longest rule.
    label_counts, path_lengths = entries.select(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()

    # A matching host ends in the same labels as the rule's host, so one suffix probe shows whether any rule can match.
    min_labels = min(label_counts, default=1)
    rule_hosts = entries.filter("rule IS NOT NULL").select(
        F.substring_index("key", "/", 1).alias("host")
    )
    bloom_keys = entries.select("key").union(rule_hosts.select(_domain_key(min_labels)))
    bloom = BlockedBloomFilter(bloom_keys, "key", bits_per_key)

    urls = optimizer_barrier(
        pages.select(
            "page_id",
            "url",
            extract_host("url").alias("host"),
            extract_path("url").alias("path"),
        )
    )
    keyed_urls = optimizer_barrier(
        urls.withColumns(
            {"canonical": _blocklist_key("url"), "domain": _domain_key(min_labels)}
        )
    )
    flagged = bloom.flag(
        bloom.flag(keyed_urls, "canonical", "may_be_listed"), "domain", "may_have_rule"
    )
    is_candidate = F.expr("host != '' AND (may_be_listed OR may_have_rule)")
    candidates = materialize_with_row_id(
        flagged.filter(is_candidate).select(*urls.columns), "suspect-urls"
    )
    non_candidates = flagged.filter(~is_candidate).select(*urls.columns)

    lookup_keys = candidates.select(
        "serial", F.explode(_keys(label_counts, path_lengths)).alias("key")
    )
    joined = candidates.join(
        _resolve_matches(bloom.possible_hits(lookup_keys), entries), "serial", "left"
    )
    is_listed = F.coalesce("listed", F.lit(False))
    verdict = F.coalesce("best.verdict", F.when(is_listed, BLOCK).otherwise(ALLOW))
    return joined.unionByName(non_candidates, allowMissingColumns=True).select(
        "page_id",
        "host",
        "path",
        "best.rule",
        verdict.alias("verdict"),
        is_listed.alias("listed"),
        "url",
    )


def _resolve_matches(possible_hits: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``(serial, best, listed)`` for pages with a confirmed hit. ``best`` is the highest-precedence rule."""
    possible_hits = materialize(possible_hits, "possible-hits")
    # Verify each distinct key once, regardless of how many pages share it.
    lookup = entries.select("key", "rule", F.isnull("rule").alias("listed"))
    confirmed_keys = materialize(
        possible_hits.groupBy("key").count().hint("shuffle_hash").join(lookup, "key"),
        "url-hits",
    )
    hits = salted_lookup(possible_hits, confirmed_keys, "key", "count").filter(
        "listed IS NOT NULL"
    )
    matches = hits.groupBy("serial").agg(
        F.max("rule").alias("best"), F.max("listed").alias("listed")
    )
    return materialize(matches, "url-matches")


def _blocklist_key(url: str) -> Column:
    """Build a URL's blocklist key. The ``//`` prefix avoids collisions with rule keys, which start with a host."""
    return F.concat(F.lit("//"), canonicalize_url(url))


def _domain_key(labels: int) -> Column:
    """Build a key from the host suffix. These keys are stored only in the Bloom filter."""
    return F.concat(F.lit("/"), _host_suffix(F.lit(labels)))


def _host_suffix(labels: Column) -> Column:
    return F.call_function("substring_index", F.col("host"), F.lit("."), -labels)


def _build_lookup_entries(blocklist: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(key, rule, labels, path_length)`` per key. ``rule`` sorts by precedence and is null for blocklist URLs."""
    valid_rules = (
        rules.select(
            "verdict",
            ascii_lower(F.col("host")).alias("host"),
            null_to_empty("path").alias("path"),
        )
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
        .filter(
            "host != '' AND NOT contains(host, '/') AND (path = '' OR startswith(path, '/'))"
        )
    )
    key = F.concat("host", "path")
    rule_entries = (
        valid_rules.groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            key.alias("key"),
            F.struct(
                F.length(key), F.length("host"), key.alias("rule"), "verdict"
            ).alias("rule"),
            F.size(F.split("host", r"\.")).alias("labels"),
            F.length("path").alias("path_length"),
        )
    )
    blocklist_entries = (
        blocklist.filter(extract_host("url") != "")
        .select(_blocklist_key("url").alias("key"))
        .distinct()
    )
    return rule_entries.unionByName(blocklist_entries, allowMissingColumns=True)


def _keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build a page's lookup keys: its blocklist key and each host suffix/path prefix pair at the lengths rules use."""
    counts, lengths = (
        F.lit(sorted(values)).cast("array<int>")
        for values in (label_counts, path_lengths)
    )
    domains = F.transform(counts, _host_suffix)
    rule_keys = F.transform(
        domains,
        lambda domain: F.transform(
            lengths, lambda n: F.concat(domain, F.left("path", n))
        ),
    )
    return F.array_append(F.array_distinct(F.flatten(rule_keys)), _blocklist_key("url"))
