"""Operators on uploaded friend lists ``(handle, friends)``, treating each upload as a separate record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyweave.functions.sets import to_sorted_set
from keyweave.operators.graph.edges import PAIR_COLUMNS, symmetrize_pairs
from keyweave.operators.keyed import invert_multimap
from keyweave.plans.settings import SHUFFLE_PARTITIONS, TILE_ROWS


def clean_friend_lists(uploads: DataFrame) -> DataFrame:
    """Drop uploads without a handle and normalize each list to a sorted set of non-empty ids. Null lists stay null."""
    return uploads.filter("handle != ''").select(
        "handle", to_sorted_set(F.array_remove("friends", "")).alias("friends")
    )


def other_friends(friend_lists: DataFrame) -> DataFrame:
    """Explode each ``friends`` set into one row per ``friend``, with the other members in ``rest``.

    Output size is quadratic in list length, so the lists are repartitioned across all tasks
    first, and long lists are split into chunks that are processed by different tasks.
    """
    spark = friend_lists.sparkSession
    chunk_size = TILE_ROWS.get(spark)
    return (
        friend_lists.filter("size(friends) > 0")
        .selectExpr("*", f"explode(sequence(1, size(friends), {chunk_size})) AS _start")
        .repartition(SHUFFLE_PARTITIONS.get(spark))
        .selectExpr("*", f"explode(slice(friends, _start, {chunk_size})) AS friend")
        .withColumn("rest", F.expr("array_remove(friends, friend)"))
        .drop("friends", "_start")
    )


def build_co_listing_maps(friend_lists: DataFrame) -> DataFrame:
    """Return ``(friend, others)`` for each list member, where ``others`` maps the list's handle to its other members."""
    return other_friends(friend_lists.distinct()).select(
        "friend", F.create_map("handle", "rest").alias("others")
    )


def find_co_listed_pairs(friend_lists: DataFrame) -> DataFrame:
    """Return ``(friend, candidate, vias)``, where ``vias`` holds the handles that list both users.

    This inverts the maps of ``build_co_listing_maps``. By symmetry, only ``friend < candidate`` is computed, then mirrored.
    """
    later_members_expr = "map(handle, filter(rest, other -> other > friend)) AS later"
    co_listing_maps = other_friends(friend_lists.distinct()).selectExpr(
        "friend", later_members_expr
    )
    return symmetrize_pairs(
        invert_multimap(co_listing_maps, ["friend"], "later").toDF(
            *PAIR_COLUMNS, "vias"
        ),
        "friend",
        "candidate",
    )
