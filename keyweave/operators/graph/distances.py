"""Breadth-first search over the friendship graph. Each iteration processes only the current frontier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyweave.operators.graph.chains import STEPS_BEFORE_SHORTCUTS, find_chain_ends
from keyweave.operators.graph.edges import (
    ARC_COLUMNS,
    symmetrize_pairs,
    compute_degrees,
)
from keyweave.plans.ledger import KeyedAppendLog
from keyweave.plans.scratch import materialize
from keyweave.plans.skew import lookup


def degrees_of_separation(pairs: DataFrame) -> DataFrame:
    """Return ``(id, hops, via)``: each user's distance from the highest-degree user, with no depth limit.

    ``via`` is the smallest friend id that is one hop closer to the source. Both ``hops`` and ``via``
    are null for unreachable users.
    """
    arcs = materialize(symmetrize_pairs(pairs), "arcs")
    degrees = compute_degrees(arcs)
    source = (
        degrees.orderBy(F.desc("degree"), "id")
        .limit(1)
        .selectExpr("id", "0 AS hops", "nullif(id, id) AS via")
    )
    distance_log = KeyedAppendLog("offers", ["id"], source, _get_shortest_distances)
    # A link is a path of ``length`` hops from ``id`` to ``friend``; ``last`` is the predecessor of ``friend``.
    links = arcs.selectExpr(*ARC_COLUMNS, "1 AS length", "id AS last")
    while not distance_log.news.isEmpty():
        if distance_log.steps == STEPS_BEFORE_SHORTCUTS:
            links = _get_unsettled_links_with_shortcuts(links, distance_log)
        frontier_links = lookup(
            distance_log.concerned(links),
            _get_frontier(distance_log.open_entries()),
            "id",
        )
        distance_log.add(
            _get_shortest_distances(
                frontier_links.selectExpr(
                    "friend AS id", "hops + length AS hops", "last AS via"
                )
            )
        )
    return degrees.select("id").join(distance_log.balance(), "id", "left")


def _get_shortest_distances(offers: DataFrame) -> DataFrame:
    return (
        offers.groupBy("id")
        .agg(F.min(F.struct("hops", "via")).alias("best"))
        .select("id", "best.*")
    )


def _get_frontier(offers: DataFrame) -> DataFrame:
    """Return ``(id, hops)`` for users whose tentative distance improved in the latest iteration."""
    min_distances = offers.groupBy("id").agg(
        F.min("hops").alias("hops"), F.expr("min(if(is_news, NULL, hops)) AS before")
    )
    return min_distances.filter("NOT hops <=> before").drop("before")


def _get_unsettled_links_with_shortcuts(
    links: DataFrame, offers: KeyedAppendLog
) -> DataFrame:
    """Return the links between unsettled users, plus shortcuts from both ends of each chain to every user on it."""
    settled = offers.balance().filter(F.col("hops") < offers.steps - 1)
    for endpoint in ARC_COLUMNS:
        links = lookup(
            links, settled.selectExpr(f"id AS {endpoint}"), endpoint, "left_anti"
        )
    links = materialize(links, "open-links")
    # Add three self-loops to each frontier user so that they are always treated as chain ends.
    self_loops = offers.news.selectExpr("id", "explode(array(id, id, id)) AS friend")
    chain_ends = find_chain_ends(links.select(*ARC_COLUMNS).union(self_loops))
    return links.unionByName(
        chain_ends.selectExpr("far AS id", "id AS friend", "length", "toward AS last")
    )
