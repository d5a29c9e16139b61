"""Tests that friend suggestions handle more two-hop paths by adding partitions, keeping task size bounded."""

import re

import pytest

from keyweave.operators.graph.edges import build_friendships
from keyweave.operators.graph.ranked_suggestions import (
    top_suggestions,
    weighted_suggestions,
)
from keyweave.plans.settings import BLOCK_ROWS, HUB_DEGREE
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows
from tests.measure import plan_text, shuffled_rows


@pytest.mark.parametrize("rank", [top_suggestions, weighted_suggestions])
def test_partition_count_scales_with_path_count(spark, configure, rank):
    edges = brute_force.make_varied_pairs()
    path_count = sum(
        len(friends) ** 2
        for friends in brute_force.build_adjacency(edges).values()
        if len(friends) <= 15
    )
    pairs_df = spark.createDataFrame(edges, "a bigint, b bigint")
    expected = collect_rows(rank(pairs_df))
    configure({BLOCK_ROWS.key: 100, HUB_DEGREE.key: 15})
    result = rank(pairs_df)
    for key in ("a", "id"):
        partition_counts = re.findall(
            rf"hashpartitioning\({key}#.*, (\d+)\), [A-Z_]+,", plan_text(result)
        )
        assert max(map(int, partition_counts)) >= path_count / 100 > 8
    assert_rows_equal(result, expected)


def reference_top_suggestions(edges) -> list[tuple]:
    adjacency = brute_force.build_adjacency(edges)
    rows = []
    for user, friends in adjacency.items():
        mutual = {
            candidate: sorted(friends & adjacency[candidate])
            for candidate in adjacency.keys() - friends - {user}
        }
        ranked = sorted(
            (-len(shared), candidate) for candidate, shared in mutual.items() if shared
        )
        rows += [
            (user, pos, candidate, -neg_count, mutual[candidate])
            for pos, (neg_count, candidate) in enumerate(ranked[:5], 1)
        ]
    return rows


@pytest.mark.parametrize("hub_friends", [0, 100])
def test_each_path_is_shuffled_only_once_per_endpoint(spark, configure, hub_friends):
    configure({BLOCK_ROWS.key: 2000, HUB_DEGREE.key: 90})
    edges = [
        (center, 10 + 80 * center + leaf) for center in range(5) for leaf in range(80)
    ]
    edges += [(9, 10 + 4 * leaf) for leaf in range(hub_friends)]
    result = top_suggestions(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert shuffled_rows(result) < 2.6 * 5 * (80 * 79 // 2)
    assert_rows_equal(result, reference_top_suggestions(edges))


@pytest.mark.parametrize("hub_degree", [1000, 3])
def test_suggestions_exclude_dirty_edges_and_already_connected_hubs(
    spark, configure, hub_degree
):
    configure({BLOCK_ROWS.key: 50, HUB_DEGREE.key: hub_degree})
    edges = (
        [(0, user) for user in range(1, 10)]
        + [(1, user) for user in range(6, 13)]
        + [(2, 3), (-4, 3), (20, 21)]
    )
    dirty_edges = [(None, 1), (2, None), (None, None), (5, 5), (3, 2), (0, 1)]
    edges_df = spark.createDataFrame(
        edges + dirty_edges, "user_id bigint, friend_id bigint"
    )
    assert_rows_equal(
        top_suggestions(build_friendships(edges_df)), reference_top_suggestions(edges)
    )
    assert_rows_equal(
        top_suggestions(build_friendships(edges_df.filter("user_id IS NULL"))), []
    )
