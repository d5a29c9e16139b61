"""Triangles and common friends, computed without enumerating all pairs of a high-degree user's friends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyweave.functions.sets import collect_sorted, set_size
from keyweave.operators.graph.edges import (
    PAIR_COLUMNS,
    symmetrize_pairs,
    compute_degrees,
    join_endpoint_attributes,
)
from keyweave.plans.skew import optimizer_barrier, lookup, tiled_join


def build_oriented_adjacency(pairs: DataFrame) -> DataFrame:
    """Return ``(id, above)``: each user's friends with a higher degree, or an equal degree and a larger id.

    Every edge appears in exactly one adjacency list. With m edges, no list is longer than
    sqrt(2 * m), and a hub's list is nearly empty.
    """
    oriented = _orient_by_degree(pairs.select(*PAIR_COLUMNS), symmetrize_pairs(pairs))
    return oriented.groupBy("id").agg(F.collect_list("other").alias("above"))


def _orient_by_degree(pairs: DataFrame, arcs: DataFrame) -> DataFrame:
    """Orient each pair from ``id``, the endpoint with the lower degree in ``arcs``, to ``other``. Keep extra columns."""
    extra_cols = [name for name in pairs.columns if name not in PAIR_COLUMNS]
    return join_endpoint_attributes(pairs, compute_degrees(arcs)).selectExpr(
        "if(degree_a <= degree_b, a, b) AS id",
        "if(degree_a <= degree_b, b, a) AS other",
        *extra_cols,
    )


def triangles(pairs: DataFrame) -> DataFrame:
    """Return one row ``(x, y, z)`` per triangle."""
    adjacency = build_oriented_adjacency(pairs)
    edges = adjacency.selectExpr(
        "id AS x", "above AS above_x", "explode_outer(above) AS y"
    )
    joined = lookup(edges, adjacency.toDF("y", "above_y"), "y", "left")
    return joined.selectExpr(
        "x", "y", "explode(array_intersect(above_x, above_y)) AS z"
    )


def explode_triangle_edges(triangles_df: DataFrame) -> DataFrame:
    """Return ``(a, b, via)`` for the three edges of each triangle, where ``via`` is the opposite vertex."""
    edge_exprs = [
        f"(least({u}, {v}) AS a, greatest({u}, {v}) AS b, {via} AS via)"
        for u, v, via in ("xyz", "xzy", "yzx")
    ]
    return triangles_df.selectExpr(f"inline(array({', '.join(edge_exprs)}))")


def intersect_friend_lists(pairs: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return ``(a, b, via)`` for each user ``via`` listed by both ``a`` and ``b``, who need not be friends.

    Only the shorter of each pair's two adjacency lists is scanned. Use this for a subset of pairs, and
    ``triangles`` for all friendships.
    """
    candidates = lookup(
        _orient_by_degree(pairs.select(*PAIR_COLUMNS), arcs), arcs, "id"
    )
    matches = lookup(
        candidates,
        arcs.selectExpr("id AS other", "friend"),
        ["other", "friend"],
        "left_semi",
    )
    return matches.selectExpr(
        "least(id, other) AS a", "greatest(id, other) AS b", "friend AS via"
    )


def with_placeholder_rows(pairs: DataFrame, common_friend_rows: DataFrame) -> DataFrame:
    """Append a row with a null ``via`` for every pair, so that grouping retains pairs with no common friends."""
    return common_friend_rows.unionByName(pairs, allowMissingColumns=True)


def aggregate_common_friends(
    pairs: DataFrame, common_friend_rows: DataFrame
) -> DataFrame:
    """Aggregate ``common_friend_rows`` ``(a, b, via)`` into one row ``(a, b, n, common)`` for every pair."""
    grouped = (
        with_placeholder_rows(pairs, common_friend_rows)
        .groupBy(*PAIR_COLUMNS)
        .agg(collect_sorted("via").alias("common"))
    )
    return grouped.select(*PAIR_COLUMNS, set_size("common").alias("n"), "common")


def common_friends(pairs: DataFrame) -> DataFrame:
    """Return ``(a, b, n, common)`` for every pair of friends, including those with no common friends."""
    return aggregate_common_friends(pairs, explode_triangle_edges(triangles(pairs)))


def common_friends_for_pairs(query_pairs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``(a, b, n, common)`` for each of ``query_pairs``, whether or not they are friends in ``pairs``."""
    return aggregate_common_friends(
        query_pairs, intersect_friend_lists(query_pairs, symmetrize_pairs(pairs))
    )


def common_friends_directed(arcs: DataFrame) -> DataFrame:
    """Return ``(a, b, n, common)`` from directed friend lists.

    For a reciprocal pair, ``common`` is the intersection of both lists. For a one-way pair, there is
    no second list to intersect with, so ``common`` is the source user's list without the target user.
    """
    pairs = arcs.groupBy(
        F.least("id", "friend").alias("a"), F.greatest("id", "friend").alias("b")
    ).agg(F.count("*").alias("sides"), F.min("id").alias("id"))
    reciprocal_pairs = pairs.filter("sides = 2").select(*PAIR_COLUMNS)
    one_way_pairs = pairs.filter("sides = 1").select("id", *PAIR_COLUMNS)
    arcs_by_user = optimizer_barrier(
        lookup(arcs, one_way_pairs.select("id").distinct(), "id", "left_semi")
    ).groupBy("id")
    one_way_common = tiled_join(
        one_way_pairs, arcs_by_user.agg(collect_sorted("friend").alias("listed")), "id"
    ).selectExpr(
        *PAIR_COLUMNS,
        "size(listed) - 1L AS n",
        "array_remove(listed, if(id = a, b, a)) AS common",
    )
    return aggregate_common_friends(
        reciprocal_pairs, intersect_friend_lists(reciprocal_pairs, arcs)
    ).union(one_way_common)


def friendship_strength(pairs: DataFrame) -> DataFrame:
    """Return ``(a, b, n_both, n_either, strength)``: the neighborhood overlap of each pair of friends, from 0 to 1."""
    # Triangle enumeration performs the same join, so adding the degrees needs no extra shuffle.
    pairs_with_degrees = join_endpoint_attributes(
        pairs, compute_degrees(symmetrize_pairs(pairs))
    )
    grouped = with_placeholder_rows(
        pairs_with_degrees, explode_triangle_edges(triangles(pairs))
    ).groupBy(*PAIR_COLUMNS)
    counts = grouped.agg(
        F.count("via").alias("n_both"), F.expr("max(degree_a + degree_b) AS degrees")
    )
    overlap = counts.selectExpr(
        *PAIR_COLUMNS, "n_both", "degrees - 2 - n_both AS n_either"
    )
    return overlap.selectExpr("*", "n_both / greatest(n_either, 1) AS strength")


def clustering_coefficient(pairs: DataFrame) -> DataFrame:
    """Return ``(id, degree, triangles, coefficient)``: the fraction of each user's friend pairs that are connected."""
    endpoints = pairs.selectExpr("explode(array(a, b)) AS id", "false AS is_corner")
    triangle_vertices = triangles(pairs).selectExpr(
        "explode(array(x, y, z)) AS id", "true AS is_corner"
    )
    return (
        endpoints.union(triangle_vertices)
        .groupBy("id")
        .agg(
            F.expr("count_if(NOT is_corner) AS degree"),
            F.expr("count_if(is_corner) AS triangles"),
        )
        .selectExpr(
            "*",
            "2 * triangles / greatest(double(degree) * (degree - 1), 1) AS coefficient",
        )
    )


def mutual_friends_when_linked(dated_pairs: DataFrame) -> DataFrame:
    """Return ``(a, b, linked_at, n_before, n_now)``: each pair's mutual friend count before it was linked, and now."""
    # A triangle counts toward ``n_before`` only for the edge that was created last.
    dated_triangles = _find_triangles_with_timestamps(dated_pairs)
    edge_exprs = [
        f"(least({u}, {v}) AS a, greatest({u}, {v}) AS b, {u}{v} > greatest({other_edges}) AS came_last)"
        for (u, v), other_edges in {
            "xy": "xz, yz",
            "xz": "xy, yz",
            "yz": "xy, xz",
        }.items()
    ]
    grouped = with_placeholder_rows(
        dated_pairs,
        dated_triangles.selectExpr(f"inline(array({', '.join(edge_exprs)}))"),
    ).groupBy(*PAIR_COLUMNS)
    return grouped.agg(
        F.max("linked_at").alias("linked_at"),
        F.count_if("came_last").alias("n_before"),
        F.count("came_last").alias("n_now"),
    )


def _find_triangles_with_timestamps(dated_pairs: DataFrame) -> DataFrame:
    """Return the triangles with their edge timestamps as ``xy``, ``xz`` and ``yz``.

    Timestamps are stored in the adjacency lists to avoid joining the triangles, which far outnumber the pairs.
    """
    oriented = _orient_by_degree(dated_pairs, symmetrize_pairs(dated_pairs))
    adjacency = oriented.groupBy("id").agg(
        F.collect_list(F.struct("other", "linked_at")).alias("above")
    )
    edges = adjacency.selectExpr(
        "id AS x", "above AS above_x", "inline_outer(above) AS (y, xy)"
    )
    joined = lookup(edges, adjacency.toDF("y", "above_y"), "y", "left")
    triangles_df = joined.selectExpr(
        "*", "explode(array_intersect(above_x.other, above_y.other)) AS z"
    )
    z_timestamp_exprs = [
        f"above_{vertex}[array_position(above_{vertex}.other, z) - 1].linked_at AS {vertex}z"
        for vertex in ("x", "y")
    ]
    return triangles_df.selectExpr("x", "y", "z", "xy", *z_timestamp_exprs)
