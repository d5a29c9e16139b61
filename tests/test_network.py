"""Test whole-graph algorithms against brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import combinations, islice, pairwise
from unittest.mock import patch

import pytest

from keyweave.operators.centrality import page_rank
from keyweave.operators.graph.cohesion import close_knit_friendships, core_numbers
from keyweave.operators.graph.communities import detect_communities
from keyweave.operators.graph.components import connected_components
from keyweave.operators.graph.distances import degrees_of_separation
from keyweave.plans.ledger import KeyedAppendLog
from keyweave.queries import files, friends, network, text
from keyweave.queries.inputs import read_friend_pairs
from keyweave.sources import stored_table
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows, run_sql
from tests.measure import shuffled_rows

VARIED_PAIRS = brute_force.make_varied_pairs()


def create_pairs_df(spark, pairs):
    return spark.createDataFrame(pairs, "a bigint, b bigint")


@pytest.fixture(scope="module")
def odd_pairs(spark, odd_tables):
    return collect_rows(read_friend_pairs(spark, odd_tables))


def test_components_handle_long_chains(spark):
    pairs = brute_force.make_varied_pairs(chain=1500)
    assert_rows_equal(
        connected_components(create_pairs_df(spark, pairs)),
        brute_force.components(brute_force.build_adjacency(pairs)),
    )


def test_components_on_edge_case_rows(spark, odd_tables, odd_pairs):
    assert_rows_equal(
        network.friend_components(spark, odd_tables),
        brute_force.components(brute_force.build_adjacency(odd_pairs)),
    )


def test_friend_circles_match_ego_network_components(spark, odd_tables):
    adjacency = brute_force.build_adjacency(
        row[:2] for row in collect_rows(run_sql(odd_tables, files.COMMON_FRIENDS_SQL))
    )
    ego_networks = {
        user: {friend: adjacency[friend] & neighbors for friend in neighbors}
        for user, neighbors in adjacency.items()
    }
    expected = [
        (user, *row)
        for user in adjacency
        for row in brute_force.components(ego_networks[user])
    ]
    assert_rows_equal(files.friend_circles(spark, odd_tables), expected)


def test_separation_traverses_full_chain_and_keeps_unreachable_users(spark):
    expected = brute_force.separation(brute_force.build_adjacency(VARIED_PAIRS))
    assert_rows_equal(
        degrees_of_separation(create_pairs_df(spark, VARIED_PAIRS)), expected
    )


def make_long_chain_pairs():
    """Build edges for chains of up to 3,000 users between a few junction nodes.

    The graph includes branches, alternative paths, an attached cycle, dead ends and a disconnected cycle.
    """
    chain_specs = [
        (0, 1, 30),
        (0, 2, 400),
        (1, 2, 90),
        (1, 2, 91),
        (2, 2, 200),
        (2, 3, 3000),
        (3, 4, 70),
        (3, 5, 500),
    ]
    chain_specs += [
        (0, 6, 19),
        (6, 7, 300),
        (6, 8, 300),
        (9, 9, 100),
        *[(0, leaf, 0) for leaf in range(10, 16)],
    ]
    unused_ids = iter(random.Random(0).sample(range(100, 6000), 5900))
    paths = [
        [start, *islice(unused_ids, num_interior), end]
        for start, end, num_interior in chain_specs
    ]
    return [tuple(sorted(pair)) for path in paths for pair in pairwise(path)]


@pytest.mark.parametrize(
    ("job", "plain"),
    [
        (degrees_of_separation, brute_force.separation),
        (core_numbers, brute_force.cores),
    ],
)
def test_long_chains_converge_in_few_iterations(spark, job, plain):
    pairs = make_long_chain_pairs()
    with patch.object(
        KeyedAppendLog, "add", autospec=True, side_effect=KeyedAppendLog.add
    ) as add_spy:
        assert_rows_equal(
            job(create_pairs_df(spark, pairs)),
            plain(brute_force.build_adjacency(pairs)),
        )
    assert add_spy.call_count < 25


@pytest.mark.parametrize(
    ("job", "plain"),
    [
        (
            core_numbers,
            lambda pairs: brute_force.cores(brute_force.build_adjacency(pairs)),
        ),
        (
            degrees_of_separation,
            lambda pairs: brute_force.separation(brute_force.build_adjacency(pairs)),
        ),
        (close_knit_friendships, lambda pairs: brute_force.k_truss(pairs, 2)),
    ],
    ids=["cores", "separation", "close_knit"],
)
def test_later_iterations_do_not_shuffle_converged_subgraph(spark, job, plain):
    converged_pairs = [
        pair
        for first in range(100, 500, 40)
        for pair in combinations(range(first, first + 40), 2)
    ]
    # Use a triangle strip for k-core and a triangulated cylinder for k-truss, so each iteration peels one layer.
    num_users, offsets = (
        (60, (1, 4, 5)) if job is close_knit_friendships else (14, (1, 2))
    )
    pairs = [
        *converged_pairs,
        (0, 100),
        *[
            (user, user + offset)
            for offset in offsets
            for user in range(num_users - offset)
        ],
    ]
    original_add = KeyedAppendLog.add
    shuffle_counts = []

    def measure_and_add(append_log, entries):
        if append_log.steps in (4, 5):
            shuffle_counts.append(shuffled_rows(entries))
        original_add(append_log, entries)

    with patch.object(KeyedAppendLog, "add", measure_and_add):
        assert_rows_equal(job(create_pairs_df(spark, pairs)), plain(pairs))
    assert 0 < max(shuffle_counts) < len(converged_pairs) / 20


def test_separation_on_edge_case_rows(spark, odd_tables, odd_pairs):
    expected = brute_force.separation(brute_force.build_adjacency(odd_pairs))
    assert_rows_equal(network.degrees_of_separation(spark, odd_tables), expected)


def test_separation_starts_from_max_degree_user_with_smallest_id(spark):
    result = degrees_of_separation(create_pairs_df(spark, [(5, 6), (1, 2)]))
    assert_rows_equal(
        result, [(1, 0, None), (2, 1, 1), (5, None, None), (6, None, None)]
    )


def test_core_numbers_match_reference(spark):
    assert_rows_equal(
        core_numbers(create_pairs_df(spark, VARIED_PAIRS)),
        brute_force.cores(brute_force.build_adjacency(VARIED_PAIRS)),
    )


def test_hub_core_estimate_above_neighbors_triggers_no_updates(spark):
    pairs = [*combinations(range(5), 2), *[(0, leaf) for leaf in range(10, 510)]]
    original_add = KeyedAppendLog.add
    entry_counts = []

    def count_and_add(append_log, entries):
        original_add(append_log, entries)
        entry_counts.append(append_log.news.count())

    with patch.object(KeyedAppendLog, "add", count_and_add):
        assert_rows_equal(
            core_numbers(create_pairs_df(spark, pairs)),
            brute_force.cores(brute_force.build_adjacency(pairs)),
        )
    assert entry_counts[1:] == [0]


def test_core_numbers_on_edge_case_rows(spark, odd_tables, odd_pairs):
    assert_rows_equal(
        network.friend_cores(spark, odd_tables),
        brute_force.cores(brute_force.build_adjacency(odd_pairs)),
    )


@pytest.mark.parametrize("min_common", [1, 2, 3])
def test_close_knit_friendships_match_reference_k_truss(spark, min_common):
    assert_rows_equal(
        close_knit_friendships(create_pairs_df(spark, VARIED_PAIRS), min_common),
        brute_force.k_truss(VARIED_PAIRS, min_common),
    )


def test_close_knit_friendships_with_triangle_table_compaction(spark, monkeypatch):
    monkeypatch.setattr(stored_table, "COMPACT_AFTER", 1)
    assert_rows_equal(
        close_knit_friendships(create_pairs_df(spark, VARIED_PAIRS)),
        brute_force.k_truss(VARIED_PAIRS, 2),
    )


def test_close_knit_friendships_on_edge_case_rows(spark, odd_tables, odd_pairs):
    assert_rows_equal(
        network.close_knit_friendships(spark, odd_tables),
        brute_force.k_truss(odd_pairs, 2),
    )


def test_friend_rank_converges_to_exact_page_rank(spark, odd_tables):
    edges = run_sql(
        odd_tables,
        "SELECT DISTINCT user_id, friend_id, 1 FROM friend_edges WHERE user_id <> friend_id",
    )
    assert_rows_equal(
        network.friend_rank(spark, odd_tables),
        brute_force.page_rank(collect_rows(edges)),
        rel=1e-8,
    )


def test_word_rank_converges_to_exact_page_rank(spark, odd_tables):
    counts = run_sql(odd_tables, text.BIGRAM_COUNTS_SQL)
    assert_rows_equal(
        text.word_rank(spark, odd_tables),
        brute_force.page_rank(collect_rows(counts)),
        rel=1e-8,
    )


def test_page_rank_converges_with_directed_cycles_dangling_nodes_and_self_loops(spark):
    edges = [(node, (node + 1) % 20, 1) for node in range(20)] + [
        (50, 0, 3),
        (50, 51, 1),
        (52, 52, 2),
        (52, 50, 1),
    ]
    result = page_rank(
        spark.createDataFrame(edges, "id int, target int, n int"), damping=0.6
    )
    assert_rows_equal(result, brute_force.page_rank(edges, damping=0.6), rel=1e-8)


def check_communities(result, pairs) -> float:
    """Assert that the communities are well formed and return the modularity gain over plain label propagation."""
    adjacency = brute_force.build_adjacency(pairs)
    labels = dict(collect_rows(result))
    assert result.count() == len(adjacency)
    intra_community = {
        user: {friend for friend in adjacency[user] if labels[friend] == labels[user]}
        for user in adjacency
    }
    assert labels == {
        user: min_id for user, min_id, _ in brute_force.components(intra_community)
    }
    baseline_labels = brute_force.plain_label_propagation(adjacency)
    return brute_force.modularity(adjacency, labels) - brute_force.modularity(
        adjacency, baseline_labels
    )


def test_communities_are_connected_and_no_worse_than_label_propagation(
    spark, sample_tables
):
    pairs = collect_rows(read_friend_pairs(spark, sample_tables))
    assert (
        check_communities(network.friend_communities(spark, sample_tables), pairs)
        > -1e-12
    )


def test_hub_does_not_merge_all_communities(spark):
    clique_pairs = [
        pair
        for first in range(1, 41, 4)
        for pair in combinations(range(first, first + 4), 2)
    ]
    pairs = clique_pairs + [(0, user) for user in range(1, 41)] + [(70, 71)]
    assert (
        check_communities(detect_communities(create_pairs_df(spark, pairs)), pairs)
        > 0.4
    )


def check_walk_suggestions(result, pairs):
    adjacency = brute_force.build_adjacency(pairs)
    exact_scores = brute_force.personalized_page_rank(adjacency)
    suggestions = defaultdict(list)
    for user, pos, candidate, score in sorted(collect_rows(result)):
        suggestions[user].append((-score, candidate))
        assert pos == len(suggestions[user]) <= 5
        assert candidate not in {user, *adjacency[user]}
        assert score > 0 and exact_scores[user][candidate] > 0
        assert score == pytest.approx(exact_scores[user][candidate], abs=0.005)
    for user in adjacency:
        assert suggestions[user] == sorted(suggestions[user])
        cutoff_score = -suggestions[user][4][0] if len(suggestions[user]) == 5 else 0
        omitted = adjacency.keys() - {
            user,
            *adjacency[user],
            *[candidate for _, candidate in suggestions[user]],
        }
        assert all(
            exact_scores[user][other] < cutoff_score + 0.005 for other in omitted
        )


def test_random_walk_suggestions_on_edge_case_rows(spark, odd_tables, odd_pairs):
    check_walk_suggestions(
        friends.random_walk_suggestions(spark, odd_tables), odd_pairs
    )
