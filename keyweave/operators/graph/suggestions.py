"""Friend suggestions: all users two hops away who are not already friends.

The results are exhaustive, so a user of degree d contributes about d * d rows. That work is evenly
distributed but unavoidable. Use ``edges.degree_distribution`` to estimate it in advance, or
``ranked_suggestions`` to get the top n per user without the full enumeration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyweave.functions.sets import collect_sorted, set_size
from keyweave.operators.graph.edges import (
    ARC_COLUMNS,
    PAIR_COLUMNS,
    symmetrize_pairs,
    build_friendships,
    build_directed_arcs,
)
from keyweave.operators.keyed import count_by_key
from keyweave.plans.skew import lookup, tiled_pairs

SUGGESTION_KEYS = ["id", "candidate"]


def paths(arcs: DataFrame, num_blocks: int = 1) -> DataFrame:
    """Return ``(via, degree, a, b)`` with ``a < b`` for every pair among the ``degree`` users that ``via`` lists.

    The enumeration is distributed over at least ``num_blocks`` tasks.
    """
    return tiled_pairs(arcs, "id", "friend", num_blocks).toDF(
        "via", "degree", *PAIR_COLUMNS
    )


def exclude_existing_friends(candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Drop the rows whose ``a`` and ``b`` are already friends."""
    return lookup(candidates, pairs.select(*PAIR_COLUMNS), PAIR_COLUMNS, "left_anti")


def two_hop(pairs: DataFrame) -> DataFrame:
    """Return ``(id, candidate, via)`` for every two-hop path, whether or not its endpoints are friends."""
    return symmetrize_pairs(
        paths(symmetrize_pairs(pairs)).drop("degree"), *SUGGESTION_KEYS
    )


def suggestion_counts(pairs: DataFrame) -> DataFrame:
    """Return one row ``(a, b, n)`` per pair of non-friends with ``n`` mutual friends."""
    return exclude_existing_friends(
        count_by_key(paths(symmetrize_pairs(pairs)), PAIR_COLUMNS), pairs
    )


def suggest_friends(pairs: DataFrame) -> DataFrame:
    """Return ``(id, candidate, n, mutual)``: each user's non-friends two hops away, with their mutual friends."""
    return _aggregate_mutual_friends(
        exclude_existing_friends(paths(symmetrize_pairs(pairs)), pairs)
    )


def suggest_friends_directed(arcs: DataFrame) -> DataFrame:
    """Return ``(id, candidate, n, mutual)``: users who co-occur with ``id`` in a friend list and whom ``id`` does not list."""
    return _aggregate_mutual_friends(paths(arcs)).join(
        arcs.select(*ARC_COLUMNS).toDF(*SUGGESTION_KEYS), SUGGESTION_KEYS, "left_anti"
    )


def suggest_from_records(records: DataFrame, directed: bool = False) -> DataFrame:
    """Compute suggestions from raw friend records. With ``directed``, one-way records are not symmetrized."""
    return (
        suggest_friends_directed(build_directed_arcs(records))
        if directed
        else suggest_friends(build_friendships(records))
    )


def suggestions_by_user(records: DataFrame, directed: bool = False) -> DataFrame:
    """Return ``(id, suggestions)`` for every user in the records, listing each candidate with the mutual friends."""
    users = (
        records.selectExpr("explode(array(user_id, friend_id)) AS id")
        .dropna()
        .distinct()
    )
    entries = suggest_from_records(records, directed).select(
        "id", F.struct("candidate", "mutual").alias("entry")
    )
    padded_entries = entries.unionByName(users, allowMissingColumns=True)
    return padded_entries.groupBy("id").agg(
        collect_sorted("entry").alias("suggestions")
    )


def _aggregate_mutual_friends(two_hop_paths: DataFrame) -> DataFrame:
    """Group paths by their endpoints. Each pair is aggregated once and then symmetrized, halving the shuffle."""
    grouped = two_hop_paths.groupBy(*PAIR_COLUMNS).agg(
        collect_sorted("via").alias("mutual")
    )
    return symmetrize_pairs(
        grouped.select(*PAIR_COLUMNS, set_size("mutual").alias("n"), "mutual"),
        *SUGGESTION_KEYS
    )
