"""Shortcuts along chains, which are paths of degree-2 nodes.

Algorithms that propagate one hop per iteration need as many iterations as a chain has edges. With
precomputed endpoints, they can traverse a chain in a single iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyweave.plans.scratch import LoopState
from keyweave.plans.skew import lookup

# Most graphs have no long chains, so only search for them if an algorithm has not converged after this many iterations.
STEPS_BEFORE_SHORTCUTS = 12


def find_chain_ends(arcs: DataFrame) -> DataFrame:
    """Return ``(id, toward, far, length)``: the chain endpoint and its distance, in both directions from each degree-2 node.

    A chain ends at the first node whose degree is not 2, so an isolated cycle produces no rows.
    Uses pointer jumping: each iteration doubles the distance covered.
    """
    neighbors = arcs.groupBy("id").agg(
        F.count("*").alias("degree"),
        F.min("friend").alias("x"),
        F.max("friend").alias("y"),
    )
    chain_arcs = neighbors.filter("degree = 2").selectExpr(
        "id", "stack(2, x, y, y, x) AS (friend, opposite)"
    )
    # Each row is a walk from `id` through `friend`. `far` is its current node and `next` its next hop, or null once finished.
    first_hops = chain_arcs.selectExpr("id", "friend", "friend AS far", "1 AS length")
    state = LoopState("chains")
    walks = state.save(
        lookup(first_hops, chain_arcs.toDF("far", "id", "next"), ["far", "id"], "left")
    )
    prev_active_count = None
    active_count = walks.filter("next IS NOT NULL").count()
    while active_count and active_count != prev_active_count:
        continuations = walks.selectExpr(
            "id AS far",
            "friend AS next",
            "far AS farther",
            "next AS later",
            "length AS more",
        )
        extended_walks = lookup(
            walks, continuations, ["far", "next"], "left"
        ).selectExpr(
            "id",
            "friend",
            "nvl(farther, far) AS far",
            "later AS next",
            "length + nvl(more, 0) AS length",
        )
        walks = state.save(extended_walks)
        prev_active_count = active_count
        active_count = walks.filter("next IS NOT NULL").count()
    return walks.filter("next IS NULL").selectExpr(
        "id", "friend AS toward", "far", "length"
    )
