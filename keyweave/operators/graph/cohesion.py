"""Dense subgraphs: k-cores of users and k-trusses of friendships.

Both algorithms iterate to a fixed point, and each iteration processes only the previous iteration's changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyweave.operators.graph.chains import STEPS_BEFORE_SHORTCUTS, find_chain_ends
from keyweave.operators.graph.edges import (
    ARC_COLUMNS,
    PAIR_COLUMNS,
    symmetrize_pairs,
    compute_degrees,
    join_endpoint_attributes,
)
from keyweave.operators.graph.triangles import explode_triangle_edges, triangles
from keyweave.plans.ledger import KeyedAppendLog
from keyweave.plans.scratch import materialize
from keyweave.plans.skew import lookup
from keyweave.sources.stored_table import sum_counts_by_key

# Sentinel level that does not represent a friend. It marks a user on a chain with an endpoint of core number 1.
LOOSE = 0
# The largest h such that at least h friends have a level of h or more, from a histogram sorted by descending level.
_H_INDEX_SQL = """
    aggregate(
        tally,
        (0L AS seen, 0L AS h),
        (so_far, entry) -> (so_far.seen + entry.{n} AS seen,
                            if(entry.level = {loose} AND entry.{n} > 0, 1L,
                               greatest(so_far.h, least(entry.level, so_far.seen + entry.{n}))) AS h)
    ).h
"""


def core_numbers(pairs: DataFrame) -> DataFrame:
    """Return ``(id, degree, core)``, where ``core`` is the largest k for which the user belongs to the k-core.

    Each user's estimate starts at their degree and is repeatedly lowered to the h-index of their friends' estimates
    (Montresor et al., 2013). An append log holds a histogram of those estimates per user. A decrease moves one
    count in each friend's histogram, and only those friends are re-evaluated. Estimates are capped at the
    receiving user's degree, so a hub that drops from one high value to another triggers few updates.
    """
    degrees = materialize(compute_degrees(symmetrize_pairs(pairs)), "degrees")
    sum_by_level = sum_counts_by_key(["id", "level"])
    # An estimate cannot exceed its user's degree, and contributes at most the receiving friend's degree.
    capped_pairs = join_endpoint_attributes(pairs, degrees).selectExpr(
        *PAIR_COLUMNS, "least(degree_a, degree_b) AS cap"
    )
    arcs = materialize(symmetrize_pairs(capped_pairs), "arcs")
    initial_counts = sum_by_level(
        arcs.selectExpr("friend AS id", "cap AS level", "1L AS n")
    )
    histogram_log = KeyedAppendLog("core-tallies", ["id"], initial_counts, sum_by_level)
    chain_ends = None
    while (
        lowest_update := histogram_log.news.select("level").orderBy("level").first()
    ) is not None:
        decreased_cores = _compute_core_numbers(histogram_log.open_entries()).filter(
            "core < announced"
        )
        delta_expr = "inline(array((core AS level, 1L AS n), (least(announced, cap) AS level, -1L AS n)))"
        deltas = (
            lookup(histogram_log.concerned(arcs), decreased_cores, "id")
            .filter("core < cap")
            .selectExpr("friend AS id", delta_expr)
        )
        # Estimates still dropping to 1 this late are propagating along a chain. If either endpoint is 1, so is the whole chain.
        if lowest_update.level == 1 and histogram_log.steps >= STEPS_BEFORE_SHORTCUTS:
            chain_ends = (
                find_chain_ends(arcs.select(*ARC_COLUMNS))
                if chain_ends is None
                else chain_ends
            )
            deltas = deltas.union(
                _filter_loose_chains(chain_ends, histogram_log).selectExpr(
                    "id", f"{LOOSE}L", "1L"
                )
            )
        histogram_log.add(sum_by_level(deltas).filter("n != 0"))
    cores = _compute_core_numbers(
        histogram_log.balance().withColumn("is_news", F.lit(False))
    )
    return degrees.join(cores.selectExpr("id", "int(core) AS core"), "id")


def _filter_loose_chains(
    chain_ends: DataFrame, histogram_log: KeyedAppendLog
) -> DataFrame:
    endpoint_counts = histogram_log.balance(
        lambda df: lookup(
            df, chain_ends.selectExpr("far AS id").distinct(), "id", "left_semi"
        )
    )
    core_one_endpoints = _compute_core_numbers(
        endpoint_counts.withColumn("is_news", F.lit(False))
    ).filter("core = 1")
    return lookup(
        chain_ends, core_one_endpoints.selectExpr("id AS far"), "far", "left_semi"
    )


def _compute_core_numbers(entries: DataFrame) -> DataFrame:
    """Return ``(id, core, announced)``: each user's updated estimate and the one last propagated to their friends."""
    # Each iteration's entries are pre-aggregated by level, so even a hub has few, and one shuffle serves both aggregations.
    by_level = entries.repartition("id").groupBy("id", "level")
    level_counts = by_level.agg(
        F.expr("sum(n) AS n"), F.expr("sum(if(is_news, 0, n)) AS earlier")
    )
    histograms = level_counts.groupBy("id").agg(
        F.expr("sort_array(collect_list((level, n, earlier)), false) AS tally"),
        F.expr("sum(n) AS counted"),
    )
    current_h_index, prev_h_index = (
        _H_INDEX_SQL.format(n=count_col, loose=LOOSE) for count_col in ("n", "earlier")
    )
    estimates = histograms.selectExpr(
        "id", "counted", f"{current_h_index} AS core", f"{prev_h_index} AS before"
    )
    return estimates.selectExpr(
        "id", "core", "if(before = 0, counted, before) AS announced"
    )


def close_knit_friendships(pairs: DataFrame, min_common: int = 2) -> DataFrame:
    """Return the k-truss ``(a, b, n)``: the largest subgraph in which every edge has at least ``min_common`` mutual friends.

    Triangles are enumerated once into an append log of each edge's support. An edge below the threshold is
    removed along with its remaining triangles, and only the edges that lose a triangle are re-evaluated.
    """
    if min_common < 1:
        raise ValueError(f"min_common must be at least 1, not {min_common}")
    sum_by_triangle_edge = sum_counts_by_key([*PAIR_COLUMNS, "via"])
    sum_by_pair = sum_counts_by_key(PAIR_COLUMNS)

    def get_active_edges(triangle_edges: DataFrame) -> DataFrame:
        return sum_by_triangle_edge(triangle_edges).filter("n > 0")

    support_log = KeyedAppendLog(
        "support",
        PAIR_COLUMNS,
        explode_triangle_edges(triangles(pairs)).selectExpr("*", "1L AS n"),
        get_active_edges,
    )
    while not support_log.news.isEmpty():
        triangle_edges = support_log.open_entries()
        low_support_pairs = sum_by_pair(triangle_edges).filter(
            F.col("n").between(1, min_common - 1)
        )
        removed_triangles = get_active_edges(
            lookup(triangle_edges, low_support_pairs, PAIR_COLUMNS, "left_semi")
        ).selectExpr("sort_array(array(a, b, via)) AS ids")
        triangle_vertices = removed_triangles.distinct().selectExpr(
            "ids[0] AS x", "ids[1] AS y", "ids[2] AS z"
        )
        support_log.add(
            explode_triangle_edges(triangle_vertices).selectExpr("*", "-1L AS n")
        )
    return sum_by_pair(support_log.balance())
