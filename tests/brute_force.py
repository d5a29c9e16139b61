"""Brute-force reference implementations of algorithms that SQL cannot express, and small test graphs."""

import random
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np
import pandas as pd

Network = dict[int, set[int]]


def build_adjacency(edges: Iterable[tuple]) -> Network:
    friends = defaultdict(set)
    for a, b in edges:
        friends[a].add(b)
        friends[b].add(a)
    return dict(friends)


def make_varied_pairs(seed: int = 0, chain: int = 16) -> list[tuple[int, int]]:
    """Generate edges for dense communities, two hubs, an attached path, a cycle and an isolated edge, with random ids."""
    rng = random.Random(seed)
    communities = [range(start, start + 8) for start in range(0, 48, 8)]
    edges = [
        pair
        for community in communities
        for pair in combinations(community, 2)
        if rng.random() < 0.6
    ]
    edges += [(hub, user) for hub in (48, 49) for user in rng.sample(range(48), 22)]
    edges += [(50 + index, 50 + (index + 1) % 6) for index in range(6)] + [(56, 57)]
    edges += [(0, 58)] + [(user, user + 1) for user in range(58, 57 + chain)]
    ids = rng.sample(range(-1000, 5000), 58 + chain)
    return sorted({tuple(sorted((ids[a], ids[b]))) for a, b in edges})


def bfs_distances(friends: Network, source: int) -> dict[int, int]:
    distances, queue = {source: 0}, [source]
    for user in queue:
        for friend in friends[user] - distances.keys():
            distances[friend] = distances[user] + 1
            queue.append(friend)
    return distances


def components(friends: Network) -> list[tuple]:
    rows, unvisited = [], set(friends)
    while unvisited:
        members = bfs_distances(friends, min(unvisited))
        rows += [(user, min(members), len(members)) for user in members]
        unvisited -= members.keys()
    return rows


def separation(friends: Network) -> list[tuple]:
    distances = bfs_distances(
        friends, min(friends, key=lambda user: (-len(friends[user]), user))
    )
    parents = {
        user: min(
            (f for f in friends[user] if distances[f] < distances[user]), default=None
        )
        for user in distances
    }
    return [(user, distances.get(user), parents.get(user)) for user in friends]


def cores(friends: Network) -> list[tuple]:
    remaining = {user: set(neighbours) for user, neighbours in friends.items()}
    rows, core_number = [], 0
    while remaining:
        user = min(remaining, key=lambda candidate: len(remaining[candidate]))
        core_number = max(core_number, len(remaining[user]))
        rows.append((user, len(friends[user]), core_number))
        for friend in remaining.pop(user):
            remaining[friend].remove(user)
    return rows


def k_truss(edges: Sequence[tuple], min_support: int) -> list[tuple]:
    friends = build_adjacency(edges)
    edge_support = [(a, b, len(friends[a] & friends[b])) for a, b in edges]
    remaining_edges = [
        (a, b) for a, b, support in edge_support if support >= min_support
    ]
    return (
        edge_support
        if len(remaining_edges) == len(edges)
        else k_truss(remaining_edges, min_support)
    )


def page_rank(edges: Sequence[tuple], damping: float = 0.85) -> list[tuple]:
    nodes, transitions = _transition_matrix(edges)
    transitions[transitions.sum(axis=1) == 0] = 1 / len(nodes)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return list(zip(nodes, scores.tolist()))


def personalized_page_rank(
    friends: Network, reset_prob: float = 0.15
) -> dict[int, dict[int, float]]:
    nodes, transitions = _transition_matrix(
        [(user, friend, 1) for user in friends for friend in friends[user]]
    )
    scores = reset_prob * np.linalg.inv(
        np.eye(len(nodes)) - (1 - reset_prob) * transitions
    )
    return {user: dict(zip(nodes, row)) for user, row in zip(nodes, scores)}


def plain_label_propagation(friends: Network, iterations: int = 10) -> dict[int, int]:
    labels = {user: user for user in friends}
    for _ in range(iterations):
        votes = {
            user: Counter(labels[voter] for voter in {user, *friends[user]})
            for user in friends
        }
        labels = {
            user: max(sorted(counts), key=counts.get) for user, counts in votes.items()
        }
    return labels


def modularity(friends: Network, labels: dict[int, int]) -> float:
    edge_labels = [
        (labels[user], labels[friend]) for user in friends for friend in friends[user]
    ]
    expected_fraction = sum(
        (count / len(edge_labels)) ** 2
        for count in Counter(src for src, _ in edge_labels).values()
    )
    return (
        sum(src == dst for src, dst in edge_labels) / len(edge_labels)
        - expected_fraction
    )


def area_under_roc(scores: Sequence[float], labels: Sequence[bool]) -> float:
    positives = sum(labels)
    rank_sum = pd.Series(scores).rank()[list(labels)].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def _transition_matrix(edges: Sequence[tuple]) -> tuple[list, np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    return nodes, weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
