"""Test sketch- and sample-based estimates against exact results."""

import random
from itertools import combinations

import pytest

from keyweave.operators.graph.estimates import estimate_triangle_count
from keyweave.operators.text_sketches import frequent_bigrams
from keyweave.queries import network, prices, text
from keyweave.queries.inputs import QUOTES_CTE, WORD_PAIRS_CTE, read_friend_pairs
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows, run_sql


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_next_word_variety(spark, tables):
    sql = f"WITH {WORD_PAIRS_CTE} SELECT w1, count(*), count(DISTINCT w2) FROM pairs GROUP BY w1"
    exact = sorted(collect_rows(run_sql(tables, sql)))
    estimated = sorted(collect_rows(text.approx_next_word_variety(spark, tables)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (_, n, approx_distinct), (_, _, exact_distinct) in zip(estimated, exact):
        assert 1 <= approx_distinct <= n
        assert abs(approx_distinct - exact_distinct) <= max(1, 0.05 * exact_distinct)


def test_approx_frequent_bigrams(spark, tables):
    counts = {
        (w1, w2): n
        for w1, w2, n in collect_rows(run_sql(tables, text.BIGRAM_COUNTS_SQL))
    }
    total = sum(counts.values())
    estimates = {
        (w1, w2): estimate
        for w1, w2, estimate in collect_rows(
            text.approx_frequent_bigrams(spark, tables)
        )
    }
    assert estimates.keys() >= {
        pair for pair, n in counts.items() if n >= 0.001 * total
    }
    for pair, estimate in estimates.items():
        assert counts[pair] >= 0.0008 * total
        assert abs(estimate - counts[pair]) <= 0.0001 * total


def test_frequent_bigrams_are_found_when_sketch_exceeds_capacity(spark):
    line_expr = "CASE WHEN id % 10 = 0 THEN 'very common' WHEN id % 20 = 1 THEN 'just enough' ELSE concat('rare ', id) END"
    lines = spark.range(0, 100_000, numPartitions=7).selectExpr(f"{line_expr} AS line")
    estimates = {
        w1: estimate
        for w1, _, estimate in collect_rows(
            frequent_bigrams(lines, share=0.05, error=0.01)
        )
    }
    assert estimates == pytest.approx({"very": 10_000, "just": 5_000}, abs=1_000)


def test_approx_price_quantiles(spark, tables):
    sql = f"WITH {QUOTES_CTE} SELECT company, list(price ORDER BY price) FROM finite GROUP BY company"
    prices_by_company = dict(collect_rows(run_sql(tables, sql)))
    rows = collect_rows(prices.approx_price_quantiles(spark, tables))
    assert sorted(row[:2] for row in rows) == sorted(
        (company, len(values)) for company, values in prices_by_company.items()
    )
    for company, n, *quantiles in rows:
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles):
            ranks = [
                rank
                for rank, price in enumerate(prices_by_company[company], 1)
                if price == quantile
            ]
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.01 * n + 1


def test_approx_friend_reach(spark, tables):
    adjacency = brute_force.build_adjacency(
        collect_rows(read_friend_pairs(spark, tables))
    )
    rows = collect_rows(network.approx_friend_reach(spark, tables))
    assert sorted(row[:2] for row in rows) == sorted(
        (user, len(neighbors)) for user, neighbors in adjacency.items()
    )
    for user, degree, reach2, reach3 in rows:
        assert degree <= reach2 <= reach3
        reachable = adjacency[user]
        for estimate in (reach2, reach3):
            reachable = reachable.union(*[adjacency[other] for other in reachable])
            assert estimate == pytest.approx(len(reachable - {user}), rel=0.1, abs=2)


def exact_triangles(pairs):
    adjacency = brute_force.build_adjacency(pairs)
    wedges = sum(
        len(neighbors) * (len(neighbors) - 1) // 2 for neighbors in adjacency.values()
    )
    return wedges, sum(len(adjacency[a] & adjacency[b]) for a, b in pairs) // 3


def test_small_triangle_count_is_exact(spark, tables):
    wedges, triangles = exact_triangles(collect_rows(read_friend_pairs(spark, tables)))
    assert_rows_equal(
        network.approx_triangle_count(spark, tables),
        [(wedges, triangles, 3 * triangles / wedges)],
    )


def test_large_triangle_count_is_estimated_when_one_clique_dominates(spark):
    rng = random.Random(0)
    sparse_pairs = {tuple(sorted(rng.sample(range(100, 900), 2))) for _ in range(9000)}
    pairs = [*combinations(range(90), 2), *sparse_pairs]
    wedges, triangles = exact_triangles(pairs)
    result = estimate_triangle_count(
        spark.createDataFrame(pairs, "a int, b int"), error=0.05
    ).first()
    assert result.wedges == wedges
    assert result.triangles != triangles
    assert result.triangles == pytest.approx(triangles, rel=0.1)
