"""Find the top candidates among users who share hubs, without enumerating the paths through them.

Users with the same set of hubs form a group (the ``kind`` column) and rank all other users
identically: by total shared hub weight, then by id. Only the user and their friends are ineligible,
so a candidate who shares nothing but hubs with a user can reach their top n only from the first
n + 1 + degree positions of that ranking. Each group first searches the neighborhood of its
lowest-degree hub, which sets a score threshold (``floor``). A larger hub's neighborhood is searched
only if the combined weight of that hub and all later ones can still reach the threshold.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyweave.functions.ordering import descending
from keyweave.functions.sets import collect_sorted
from keyweave.operators.ranking import with_row_number
from keyweave.plans.scratch import materialize
from keyweave.plans.skew import lookup, tiled_join

# Scores are rounded to this many decimals so that floating-point summation order cannot change a ranking.
SCORE_DECIMALS = 6


def build_hub_lists(
    arcs: DataFrame, hubs: DataFrame, weight_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return ``(id, degree, hubs, weights)`` for each friend of ``hubs`` ``(id, degree)``, lowest-degree hub first."""
    hub_struct = F.struct("degree", "id", weight_fn(F.col("degree")).alias("weight"))
    hub_attributes = hubs.select(F.col("id").alias("friend"), hub_struct.alias("hub"))
    grouped = lookup(arcs, hub_attributes, "friend", "left").groupBy("id")
    hub_lists = grouped.agg(
        F.count("*").alias("degree"), collect_sorted("hub").alias("listed")
    ).filter("size(listed) > 0")
    return hub_lists.selectExpr(
        "id", "degree", "listed.id AS hubs", "listed.weight AS weights"
    )


def shared_hub_weight(hubs_col: str, weights_col: str, other_hubs_col: str) -> Column:
    """Sum the weights of the hubs that appear in both ``hubs_col`` and ``other_hubs_col``."""
    shared_weights = F.filter(
        weights_col, lambda _, i: F.array_contains(other_hubs_col, F.col(hubs_col)[i])
    )
    return _sum_weights(shared_weights)


def find_hub_candidates(hub_lists: DataFrame, n: int) -> DataFrame:
    """Return pairs ``(a, b)`` of each user in ``hub_lists`` and their potential top ``n`` by shared hubs alone."""
    size_aggs = [
        F.count("*").alias("members"),
        (F.max("degree") + n + 1).alias("wanted"),
    ]
    groups = materialize(
        hub_lists.groupBy("hubs", "weights").agg(F.min("id").alias("kind"), *size_aggs),
        "kinds",
    )
    members = materialize(
        lookup(hub_lists, groups.select("hubs", "kind"), "hubs").select(
            "kind", "id", "degree"
        ),
        "members",
    )
    ranked_members = materialize(
        with_row_number(members.selectExpr("kind AS other", "id"), ["other"], ["id"]),
        "queues",
    )
    score_upper_bound = F.round(
        _sum_weights(F.expr("slice(weights, place + 1, size(weights))")), SCORE_DECIMALS
    )
    group_hubs = groups.selectExpr("*", "posexplode(hubs) AS (place, hub)").withColumn(
        "reach", score_upper_bound
    )

    no_threshold_exprs = ["*", "0D AS floor", "kind AS last"]
    initial_ranking = _rank_candidates(
        _search_hub_circles(
            group_hubs.filter("place = 0").selectExpr(*no_threshold_exprs),
            group_hubs,
            ranked_members,
        )
    )
    thresholds = initial_ranking.filter("pos = wanted").selectExpr(
        "kind", "level AS floor", "id AS last"
    )
    unpruned_hubs = (
        group_hubs.filter("place > 0")
        .join(thresholds, "kind", "left")
        .fillna({"floor": 0})
        .filter("reach >= floor")
    )
    ranking = _rank_candidates(
        initial_ranking.drop("pos").unionByName(
            _search_hub_circles(unpruned_hubs, group_hubs, ranked_members)
        )
    )

    positions = members.selectExpr(
        "kind", "id AS user", f"explode(sequence(1L, degree + {n + 1})) AS pos"
    )
    candidates = lookup(positions, ranking, ["kind", "pos"]).filter("user != id")
    return candidates.selectExpr("least(user, id) AS a", "greatest(user, id) AS b")


def _search_hub_circles(
    queries: DataFrame, group_hubs: DataFrame, ranked_members: DataFrame
) -> DataFrame:
    """Return ``(kind, wanted, level, id)`` for hub neighbors who outrank a group's ``floor`` score and ``last`` id.

    To avoid duplicates, two groups are matched only on the lowest-degree hub they share.
    """
    other_groups = group_hubs.selectExpr(
        "hub", "kind AS other", "hubs AS other_hubs", "reach AS other_reach", "members"
    )
    matches = (
        tiled_join(queries.drop("members", "reach", "place"), other_groups, "hub")
        .filter("other_reach >= floor AND array_intersect(hubs, other_hubs)[0] = hub")
        .withColumn(
            "level",
            F.round(shared_hub_weight("hubs", "weights", "other_hubs"), SCORE_DECIMALS),
        )
        .filter(
            "(-level AS shortfall, other AS id) < (-floor AS shortfall, last AS id)"
        )
        .selectExpr(
            "kind",
            "wanted",
            "level",
            "other",
            "explode(sequence(1L, least(members, wanted))) AS pos",
        )
    )
    return lookup(matches, ranked_members, ["other", "pos"]).select(
        "kind", "wanted", "level", "id"
    )


def _rank_candidates(candidates: DataFrame) -> DataFrame:
    ranked = with_row_number(
        materialize(candidates, "hub-candidates"), ["kind"], [descending("level"), "id"]
    )
    return materialize(ranked.filter("pos <= wanted"), "hub-ranking")


def _sum_weights(weights: Column) -> Column:
    return F.aggregate(weights, F.lit(0.0), lambda total, weight: total + weight)
