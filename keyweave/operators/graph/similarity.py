"""Jaccard similarity join over users' friend sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyweave.operators.graph.edges import (
    PAIR_COLUMNS,
    symmetrize_pairs,
    compute_degrees,
    join_endpoint_attributes,
)
from keyweave.operators.graph.triangles import intersect_friend_lists
from keyweave.operators.keyed import count_by_key
from keyweave.operators.ranking import with_row_number
from keyweave.plans.scratch import materialize
from keyweave.plans.skew import lookup, tiled_join

# Prevents floating-point error from making ``ceil`` round an integer-valued product up to the next integer.
_EPSILON = 1e-6


def find_similar_users(
    pairs: DataFrame, threshold: float = 0.5, min_shared: int = 2
) -> DataFrame:
    """Return ``(a, b, n, similarity)`` for users with at least ``min_shared`` mutual friends and Jaccard >= ``threshold``.

    Uses prefix filtering (Xiao et al., 2008). Each friend set is sorted by ascending degree. Two sets
    with enough overlap must share an element in their prefixes, so only the prefixes are joined.
    Hubs sort last and fall outside the prefixes, and no qualifying pair is missed.
    """
    if not 0 < threshold <= 1 or min_shared < 1:
        raise ValueError(
            f"need 0 < threshold <= 1 and min_shared >= 1, not {threshold} and {min_shared}"
        )
    arcs = symmetrize_pairs(pairs)
    degrees = compute_degrees(arcs)
    arcs_with_degrees = lookup(
        lookup(arcs, degrees, "id", "left"),
        degrees.toDF("friend", "popularity"),
        "friend",
        "left",
    )
    arcs_with_degrees = materialize(arcs_with_degrees, "arcs")
    members = with_row_number(
        arcs_with_degrees, ["id"], ["popularity", "friend"]
    ).selectExpr("friend", "id", "degree", "degree - pos + 1 AS remaining")

    def min_overlap(total_size: Column) -> Column:
        return F.greatest(
            F.ceil(total_size * (threshold / (1 + threshold)) - _EPSILON),
            F.lit(min_shared),
        )

    def select_prefixes(other_size: Column, suffix: str) -> DataFrame:
        """Return the prefix of each set needed to match sets with at least ``other_size`` elements."""
        prefixes = members.filter(
            F.col("remaining") >= min_overlap(F.col("degree") + other_size)
        )
        return prefixes.toDF(
            "friend", f"id_{suffix}", f"degree_{suffix}", f"remaining_{suffix}"
        )

    degree = F.col("degree")
    candidates = (
        tiled_join(
            select_prefixes(degree, "small"),
            select_prefixes(degree * threshold, "large"),
            "friend",
        )
        .filter(
            "degree_small < degree_large OR (degree_small = degree_large AND id_small < id_large)"
        )
        .filter(
            F.least("remaining_small", "remaining_large")
            >= min_overlap(F.expr("degree_small + degree_large"))
        )
        .selectExpr(
            "least(id_small, id_large) AS a", "greatest(id_small, id_large) AS b"
        )
        .distinct()
    )
    arcs = arcs_with_degrees.select("id", "friend")
    overlaps = join_endpoint_attributes(
        count_by_key(intersect_friend_lists(candidates, arcs), PAIR_COLUMNS),
        compute_degrees(arcs),
    )
    scored = overlaps.selectExpr(
        *PAIR_COLUMNS, "n", "n / (degree_a + degree_b - n) AS similarity"
    )
    return scored.filter(
        (F.col("n") >= min_shared) & (F.col("similarity") >= threshold)
    )
