"""Normalize raw friend records into undirected pairs and directed arcs, and compute basic graph statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyweave.operators.keyed import count_by_key
from keyweave.plans.settings import HUB_DEGREE
from keyweave.plans.skew import lookup

PAIR_COLUMNS = ["a", "b"]
ARC_COLUMNS = ["id", "friend"]


def explode_friend_lists(friend_lists: DataFrame) -> DataFrame:
    """Explode adjacency lists ``(id, friends)`` into friend records ``(user_id, friend_id)``."""
    return friend_lists.selectExpr(
        "id AS user_id", "explode_outer(friends) AS friend_id"
    )


def with_canonical_pair(records: DataFrame) -> DataFrame:
    """Drop self-loops and null ids, then add the smaller id as ``a`` and the larger as ``b``."""
    valid_records = records.filter("user_id != friend_id")
    return valid_records.selectExpr(
        "least(user_id, friend_id) AS a", "greatest(user_id, friend_id) AS b", "*"
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep friendship changes with a valid pair ``a``, ``b``, a timestamp, and a kind of ``add`` or ``remove``."""
    return with_canonical_pair(changes).filter(
        "changed_at IS NOT NULL AND change_kind IN ('add', 'remove')"
    )


def build_friendships(records: DataFrame) -> DataFrame:
    """Return the distinct pairs in which either user lists the other."""
    return with_canonical_pair(records).select(*PAIR_COLUMNS).distinct()


def undirected_pairs(records: DataFrame) -> DataFrame:
    """Return the distinct pairs with a reciprocity flag ``both_ways`` and the earliest timestamp ``first_made_at``."""
    is_reciprocal = F.min("user_id") != F.max("user_id")
    return (
        with_canonical_pair(records)
        .groupBy(*PAIR_COLUMNS)
        .agg(is_reciprocal.alias("both_ways"), F.min("made_at").alias("first_made_at"))
    )


def build_dated_friendships(records: DataFrame) -> DataFrame:
    """Return the pairs that have a timestamp, with the earliest one as ``linked_at``."""
    return (
        with_canonical_pair(records.filter("made_at IS NOT NULL"))
        .groupBy(*PAIR_COLUMNS)
        .agg(F.min("made_at").alias("linked_at"))
    )


def build_directed_arcs(records: DataFrame) -> DataFrame:
    """Return the distinct arcs in their recorded direction, where ``id`` lists ``friend``."""
    return (
        records.filter("user_id != friend_id")
        .selectExpr("user_id AS id", "friend_id AS friend")
        .distinct()
    )


def symmetrize_pairs(
    pairs: DataFrame, src_col: str = "id", dst_col: str = "friend"
) -> DataFrame:
    """Expand each pair into one row per direction in a single pass, preserving other columns."""
    other_cols = [name for name in pairs.columns if name not in PAIR_COLUMNS]
    both_directions = F.expr(
        f"inline(array((a AS {src_col}, b AS {dst_col}), (b AS {src_col}, a AS {dst_col})))"
    )
    return pairs.select(both_directions, *other_cols)


def with_self_loops(arcs: DataFrame) -> DataFrame:
    """Add a self-loop for each user.

    A single join against the result both propagates a user's state to their friends and retains it
    for the user. Each iteration then references the previous state only once, so the query plan
    grows linearly with the number of iterations.
    """
    return arcs.union(arcs.selectExpr("id", "id AS friend").distinct())


def compute_degrees(arcs: DataFrame) -> DataFrame:
    """Return ``(id, degree)``: each user's number of friends."""
    return arcs.groupBy("id").agg(F.count("*").alias("degree"))


def compute_locality_keys(arcs: DataFrame) -> DataFrame:
    """Return ``(id, home)``: a partition key that tends to co-locate close friends. Hubs are omitted.

    Each user is labeled with the minimum hash among themselves and their friends, then adopts the most
    frequent label in that neighborhood. Hubs contribute neither hashes nor votes, so they cannot skew
    the partitions.
    """
    non_hubs = (
        compute_degrees(arcs)
        .filter(F.col("degree") <= HUB_DEGREE.get(arcs.sparkSession))
        .select("id")
    )
    non_hub_arcs = lookup(with_self_loops(arcs), non_hubs, "id", "left_semi")
    labels = non_hub_arcs.groupBy(F.col("friend").alias("id")).agg(
        F.min(F.xxhash64("id")).alias("home")
    )
    votes = (
        lookup(non_hub_arcs, labels, "id")
        .groupBy(F.col("friend").alias("id"), "home")
        .count()
    )
    return (
        votes.groupBy("id")
        .agg(F.expr("max((count, home)).home AS home"))
        .join(non_hubs, "id", "left_semi")
    )


def join_endpoint_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join ``attributes``, keyed by ``id``, to both endpoints, adding each column ``x`` as ``x_a`` and ``x_b``."""
    for endpoint in PAIR_COLUMNS:
        renamed = attributes.toDF(
            *[
                endpoint if name == "id" else f"{name}_{endpoint}"
                for name in attributes.columns
            ]
        )
        pairs = lookup(pairs, renamed, endpoint, "left")
    return pairs


def degree_distribution(pairs: DataFrame) -> DataFrame:
    """Return ``(degree, n, share, paths)``: the user count per degree and the number of two-hop paths through them."""
    counts = count_by_key(compute_degrees(symmetrize_pairs(pairs)), ["degree"])
    # A graph with m edges has fewer than 2 * sqrt(m) distinct degrees, so this unpartitioned window stays small.
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return counts.withColumns(
        {"share": share, "paths": F.expr("n * degree * (degree - 1)")}
    )


def age_mixing(pairs: DataFrame, people: DataFrame, band_years: int = 10) -> DataFrame:
    """Return ``(band, friend_band, n, freq)``: the distribution of friends' age bands for each age band."""
    bands = (
        people.filter("age >= 0")
        .selectExpr("person_id AS id", f"age - age % {band_years} AS band")
        .distinct()
    )
    band_pairs = (
        join_endpoint_attributes(pairs, bands)
        .selectExpr("band_a AS a", "band_b AS b")
        .dropna()
    )
    counts = count_by_key(
        symmetrize_pairs(band_pairs, "band", "friend_band"), ["band", "friend_band"]
    )
    return counts.withColumn(
        "freq", F.col("n") / F.sum("n").over(Window.partitionBy("band"))
    )
