"""Friend circles, such as family and colleagues: the connected components among each user's friends."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyweave.operators.graph.components import connected_components
from keyweave.operators.graph.edges import (
    ARC_COLUMNS,
    symmetrize_pairs,
    compute_degrees,
)
from keyweave.operators.graph.triangles import explode_triangle_edges, triangles
from keyweave.plans.blocks import block_count, block_of, by_block
from keyweave.plans.scratch import materialize
from keyweave.plans.settings import HUB_DEGREE
from keyweave.plans.skew import lookup


def find_friend_circles(pairs: DataFrame) -> DataFrame:
    """Return ``(id, friend, circle, n)``: the smallest member id and the size of each friend's circle for user ``id``.

    Two friends share a circle if they are connected in the user's ego network, excluding the user. Each
    triangle contributes one edge to the ego network of each of its vertices. A non-hub user's edges are shuffled
    once and processed in a single task. Hubs use a distributed algorithm, so their friends need not fit in one task.
    """
    spark = pairs.sparkSession
    arcs = symmetrize_pairs(pairs).select(*ARC_COLUMNS)
    triangles_df = materialize(triangles(pairs), "triangles")
    ego_edges = explode_triangle_edges(triangles_df).selectExpr("via AS id", "a", "b")
    hubs = materialize(
        compute_degrees(arcs)
        .filter(F.col("degree") > HUB_DEGREE.get(spark))
        .select("id"),
        "hubs",
    )
    # Add a self-loop per friend to retain those who have no mutual friends with the user.
    non_hub_edges = lookup(
        ego_edges.union(arcs.select("id", "friend", "friend")), hubs, "id", "left_anti"
    )
    circles = _find_circles_by_block(
        non_hub_edges, block_count(spark, 3 * triangles_df.count() + 2 * pairs.count())
    )
    if hubs.isEmpty():
        return circles
    return circles.union(
        _find_hub_circles(
            *[lookup(df, hubs, "id", "left_semi") for df in (arcs, ego_edges)]
        )
    )


def _find_hub_circles(arcs: DataFrame, ego_edges: DataFrame) -> DataFrame:
    """Find circles as the connected components of a single graph whose nodes are ``(id, friend)`` arcs."""
    components = connected_components(
        ego_edges.selectExpr(
            *[f"(id, {endpoint} AS friend) AS {endpoint}" for endpoint in "ab"]
        )
    )
    labeled_arcs = arcs.join(
        components.selectExpr("id.*", "component.friend AS circle", "n"),
        ARC_COLUMNS,
        "left",
    )
    return labeled_arcs.selectExpr(
        *ARC_COLUMNS, "nvl(circle, friend) AS circle", "nvl(n, 1) AS n"
    )


def _find_circles_by_block(ego_edges: DataFrame, num_blocks: int) -> DataFrame:
    """Find the circles of users whose ``ego_edges`` ``(id, a, b)`` fit in a single task."""

    def find_block_circles(block):
        endpoints = pa.concat_arrays(
            [block[endpoint].combine_chunks() for endpoint in "ab"]
        ).dictionary_encode()
        ranks = (
            pc.rank(endpoints.dictionary)
            .to_numpy()
            .astype(np.int64)[endpoints.indices.to_numpy()]
        )
        user_indices = np.tile(
            block["id"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64),
            2,
        )
        _, first_indices, nodes = np.unique(
            user_indices * (len(endpoints) + 1) + ranks,
            return_index=True,
            return_inverse=True,
        )
        parent = np.arange(len(first_indices))
        edges = nodes.reshape(2, -1)
        # Union-find: merge each component into its lowest-numbered neighbor until no cross-component edges remain.
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            edges = parent[edges]
        friends = endpoints.take(first_indices).dictionary_decode()
        columns = [
            block["id"].take(first_indices % len(block)),
            friends,
            friends.take(parent),
            np.bincount(parent)[parent],
        ]
        return pa.table(columns, ["id", "friend", "circle", "n"])

    id_type = ego_edges.schema["id"].dataType.simpleString()
    grouped_edges = by_block(
        ego_edges.withColumn("block", block_of("id", num_blocks)), num_blocks
    )
    return grouped_edges.applyInArrow(
        find_block_circles,
        f"id {id_type}, friend {id_type}, circle {id_type}, n bigint",
    )
