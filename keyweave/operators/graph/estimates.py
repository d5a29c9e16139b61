"""Approximate metrics for graphs on which exact computation is too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyweave.operators.graph.edges import (
    symmetrize_pairs,
    compute_degrees,
    with_self_loops,
)
from keyweave.operators.graph.triangles import build_oriented_adjacency
from keyweave.plans.scratch import materialize
from keyweave.plans.skew import lookup

# Oversampling factor: an undersized sample is redrawn at this multiple of the estimated required rate.
_ERROR_SAFETY_FACTOR = 4


def estimate_friend_reach(pairs: DataFrame, precision: int = 11) -> DataFrame:
    """Return ``(id, degree, reach2, reach3)``: the approximate number of other users within two and three hops.

    Each user's neighborhood is stored as a bounded-size HyperLogLog sketch, and each iteration merges
    their friends' sketches. The standard error is ``1.04 / sqrt(2 ** precision)``, 2.3% by default.
    """
    arcs = materialize(with_self_loops(symmetrize_pairs(pairs)), "links")
    reach = arcs.groupBy("id").agg(
        F.hll_sketch_agg("friend", precision).alias("sketch"),
        F.expr("array(count(*) - 1) AS sizes"),
    )
    for _ in range(2):
        merged = (
            lookup(arcs, reach, "id", "left")
            .groupBy("friend")
            .agg(
                F.expr("hll_union_agg(sketch) AS sketch"),
                F.expr("max(if(id = friend, sizes, NULL)) AS sizes"),
            )
        )
        size_expr = "greatest(hll_sketch_estimate(sketch) - 1, array_max(sizes))"
        reach = merged.selectExpr(
            "friend AS id", "sketch", f"array_append(sizes, {size_expr}) AS sizes"
        )
    return reach.selectExpr(
        "id", "sizes[0] AS degree", "sizes[1] AS reach2", "sizes[2] AS reach3"
    )


def estimate_triangle_count(pairs: DataFrame, error: float = 0.01) -> DataFrame:
    """Estimate the triangle count with a relative standard error below ``error``.

    Returns one row ``(wedges, triangles, transitivity)``. ``wedges`` is the exact number of pairs of
    edges that share a user. Triangles are counted on an edge sample whose rate increases until enough
    are observed, so a graph with few triangles ends up being counted exactly.
    """
    if error <= 0:
        raise ValueError(f"the error must be above 0, not {error}")
    min_sampled_triangles = 1 / error**2
    adjacency = materialize(build_oriented_adjacency(pairs), "upward-lists")
    estimate = (
        adjacency.selectExpr(
            "sum(double(size(above)) * (size(above) - 1) / 2)"
        ).first()[0]
        or 0.0
    )
    sample_rate = 0.0
    while sample_rate < 1 and sample_rate * estimate < min_sampled_triangles:
        sample_rate = min(
            _ERROR_SAFETY_FACTOR * min_sampled_triangles / max(estimate, 1), 1.0
        )
        estimate = _estimate_triangles_by_sampling(adjacency, sample_rate)

    wedges = compute_degrees(symmetrize_pairs(pairs)).selectExpr(
        "coalesce(sum(degree * (degree - 1) div 2), 0) AS wedges"
    )
    counts = wedges.withColumn("triangles", F.lit(round(estimate)).cast("bigint"))
    return counts.selectExpr("*", "3 * triangles / greatest(wedges, 1) AS transitivity")


def _estimate_triangles_by_sampling(adjacency: DataFrame, sample_rate: float) -> float:
    """Return an unbiased estimate of the triangle count, with a variance of at most ``count / sample_rate``.

    Each edge is sampled with probability ``sample_rate`` times the maximum number of triangles it
    could close, capped at 1.
    """
    edges = adjacency.selectExpr(
        "id AS x",
        "above AS above_x",
        f"least({sample_rate}D * (size(above) - 1), 1D) AS chance",
        "explode(above) AS y",
    )
    sampled_edges = edges.filter(
        "shiftrightunsigned(xxhash64(x, y), 11) / pow(2, 53) < chance"
    )
    joined = lookup(sampled_edges, adjacency.toDF("y", "above_y"), "y", "left")
    return (
        joined.selectExpr(
            "sum(array_size(array_intersect(above_x, above_y)) / chance)"
        ).first()[0]
        or 0.0
    )
