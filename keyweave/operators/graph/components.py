"""Connected components by iterative graph contraction.

In each pass, every vertex is labeled with the minimum-hash vertex within a few hops, and vertices
with the same label are merged. The graph shrinks by a constant factor per pass, so the number of
passes is logarithmic in its size, regardless of its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyweave.operators.graph.edges import (
    symmetrize_pairs,
    build_friendships,
    join_endpoint_attributes,
)
from keyweave.plans.scratch import LoopState, materialize
from keyweave.plans.skew import lookup

STEPS_PER_PASS = 5


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(id, component, n)``: the smallest id in each user's component and the component's size."""
    state = LoopState("contracted")
    pairs = state.save(pairs)
    levels = []
    while True:
        leaders = materialize(_find_local_leaders(pairs, seed=len(levels)), "leaders")
        levels.append(leaders)
        relabeled = join_endpoint_attributes(pairs, leaders).selectExpr(
            "leader_a AS user_id", "leader_b AS friend_id"
        )
        pairs = state.save(build_friendships(relabeled))
        if pairs.isEmpty():
            break

    roots = levels.pop()
    for level in reversed(levels):
        joined = lookup(level, roots.toDF("leader", "root"), "leader", "left")
        roots = joined.select("id", F.coalesce("root", "leader").alias("leader"))
    components = roots.groupBy("leader").agg(
        F.min("id").alias("component"), F.count("*").alias("n")
    )
    return lookup(roots, components, "leader", "left").select("id", "component", "n")


def _find_local_leaders(pairs: DataFrame, seed: int) -> DataFrame:
    """Return ``(id, leader)``, where ``leader`` is the minimum-hash vertex within ``STEPS_PER_PASS`` hops."""
    arcs = symmetrize_pairs(pairs)
    min_hash_leader = F.expr(f"min_by(leader, xxhash64(leader, '{seed}')) AS leader")

    def propagate_labels(labeled_arcs: DataFrame) -> DataFrame:
        return (
            labeled_arcs.selectExpr("explode(array(id, friend)) AS id", "leader")
            .groupBy("id")
            .agg(min_hash_leader)
        )

    leaders = propagate_labels(arcs.withColumn("leader", F.col("id")))
    for _ in range(STEPS_PER_PASS - 1):
        leaders = propagate_labels(lookup(arcs, leaders, "id"))
    return leaders
