"""Jobs on adjacency list files. Two users are friends if either lists the other on any line."""

from pyspark.sql import DataFrame, SparkSession

from keyweave.operators.graph import circles, suggestions, triangles
from keyweave.operators.graph.edges import (
    build_friendships,
    build_directed_arcs,
    explode_friend_lists,
)
from keyweave.plans.scratch import materialize
from keyweave.sources.formats import read_adjacency_int, read_adjacency_str
from keyweave.sources.quarantine import materialize_and_quarantine


def common_friends(
    spark: SparkSession,
    pattern: str,
    directed: bool = False,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Find the common friends of each pair of friends, from lines ``id,f1 f2 ...``.

    Returns ``(a, b, n, common)``. With ``directed``, edges are not symmetrized.
    """
    records = explode_friend_lists(
        materialize_and_quarantine(
            read_adjacency_str(spark, pattern), quarantine, strict
        )
    )
    # Materialize the distinct pairs so they are computed only once and Spark has size statistics for them.
    if directed:
        return triangles.common_friends_directed(
            materialize(build_directed_arcs(records), "arcs")
        )
    return triangles.common_friends(materialize(build_friendships(records), "pairs"))


def friend_circles(
    spark: SparkSession,
    pattern: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Group each user's friends into circles (connected components), from lines ``id,f1 f2 ...``.

    Returns ``(id, friend, circle, n)``. A friend with no mutual friends with the user forms a singleton circle.
    """
    records = explode_friend_lists(
        materialize_and_quarantine(
            read_adjacency_str(spark, pattern), quarantine, strict
        )
    )
    return circles.find_friend_circles(materialize(build_friendships(records), "pairs"))


def suggest_friends(
    spark: SparkSession,
    pattern: str,
    directed: bool = False,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Suggest every non-friend two hops away from each user, from lines ``id f1,f2,...``.

    Returns ``(id, candidate, n, mutual)``. With ``directed``, edges are not symmetrized.
    """
    records = explode_friend_lists(
        materialize_and_quarantine(
            read_adjacency_int(spark, pattern), quarantine, strict
        )
    )
    return suggestions.suggest_from_records(records, directed)


def suggestions_by_user(
    spark: SparkSession,
    pattern: str,
    directed: bool = False,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Collect friend suggestions into one row per user, from lines ``id f1,f2,...``.

    Returns ``(id, suggestions)``, including users with no suggestions.
    """
    records = explode_friend_lists(
        materialize_and_quarantine(
            read_adjacency_int(spark, pattern), quarantine, strict
        )
    )
    return suggestions.suggestions_by_user(records, directed)
