"""Tests for friend circles, where only hubs (high-degree users) require iterative joins."""

from itertools import combinations

from keyweave.operators.graph.circles import find_friend_circles
from keyweave.plans.settings import BLOCK_ROWS, HUB_DEGREE
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.measure import shuffled_rows, shuffles_of_writes


def test_triangle_edges_are_shuffled_once(spark):
    edges = list(combinations(range(30), 2))
    with shuffles_of_writes() as shuffle_counts:
        result = find_friend_circles(
            spark.createDataFrame(edges, "a bigint, b bigint").coalesce(1)
        )
    assert sum(shuffle_counts) < 3 * len(edges)
    assert shuffled_rows(result) <= (28 + 2) * len(edges)


def test_hub_and_non_hub_circles_match_brute_force(spark, configure):
    configure({BLOCK_ROWS.key: 500, HUB_DEGREE.key: 50})
    names = ["aZ0é\uffee\U0001d11e"[i * i % 11 % 6] + str(i) for i in range(70)]
    edges = [(names[i], names[i + 1]) for i in range(69) if i % 25]
    edges += [("hub", name) for name in names] + [("user", name) for name in names[:45]]
    adjacency = brute_force.build_adjacency(edges)
    ego_networks = {
        user: {friend: adjacency[friend] & friends for friend in friends}
        for user, friends in adjacency.items()
    }
    result = find_friend_circles(
        spark.createDataFrame(map(sorted, edges), "a string, b string")
    )
    assert_rows_equal(
        result,
        [
            (user, *row)
            for user in adjacency
            for row in brute_force.components(ego_networks[user])
        ],
    )
