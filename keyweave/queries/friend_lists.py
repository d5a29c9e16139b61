"""Queries on the ``friend_lists`` table, in which a user may have uploaded several lists."""

from pyspark.sql import DataFrame, SparkSession

from keyweave.operators import friend_lists, keyed
from keyweave.sources.tables import read_table

LISTS_CTE = """
lists AS (
    SELECT handle,
           list_sort(list_distinct(list_filter(friends, lambda x: x <> ''))) AS friends
    FROM friend_lists WHERE handle <> ''),
listed AS (SELECT *, unnest(friends) AS friend FROM lists),
others AS (SELECT handle, friend, list_filter(friends, lambda x: x <> friend) AS rest FROM listed)"""


def _read_clean_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    return friend_lists.clean_friend_lists(read_table(spark, sf_dir, "friend_lists"))


def other_friends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each list into one row per friend, with the other friends on that list."""
    return friend_lists.other_friends(_read_clean_lists(spark, sf_dir))


OTHER_FRIENDS_SQL = f"WITH {LISTS_CTE} SELECT * FROM others"


def intersect_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the intersection of each user's uploaded friend lists."""
    return keyed.intersect_by_key(
        _read_clean_lists(spark, sf_dir), ["handle"], "friends"
    )


INTERSECT_BY_KEY_SQL = f"""WITH {LISTS_CTE}
SELECT handle, list_sort(list_reduce(list(friends), lambda x, y: list_intersect(x, y))) AS members
FROM lists WHERE friends IS NOT NULL GROUP BY handle"""


def union_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated union of each user's uploaded friend lists."""
    return keyed.union_by_key(_read_clean_lists(spark, sf_dir), ["handle"], "friends")


UNION_BY_KEY_SQL = f"""WITH {LISTS_CTE}
SELECT handle, list_sort(list_distinct(flatten(list(coalesce(friends, []))))) AS members FROM lists GROUP BY handle"""


def merge_multimaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each listed friend, return the users who list them, each with the other friends on the same lists."""
    merged_df = keyed.merge_multimaps(
        friend_lists.build_co_listing_maps(_read_clean_lists(spark, sf_dir)),
        ["friend"],
        "others",
    )
    entries_sql = "CAST(map_entries(others) AS array<struct<via: string, members: array<string>>>)"
    return merged_df.selectExpr("friend", f"{entries_sql} AS merged")


MERGE_MULTIMAPS_SQL = f"""WITH {LISTS_CTE},
united AS (
    SELECT friend, handle AS via, list_sort(list_distinct(flatten(list(rest)))) AS members FROM others GROUP BY ALL)
SELECT friend, list(struct_pack(via, members) ORDER BY via) AS merged FROM united GROUP BY friend"""


def invert_multimap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each pair of users who appear on the same list, return the handles of all lists that contain both."""
    return friend_lists.find_co_listed_pairs(_read_clean_lists(spark, sf_dir))


INVERT_MULTIMAP_SQL = f"""WITH {LISTS_CTE}
SELECT friend, candidate, list(DISTINCT handle ORDER BY handle) AS vias
FROM (SELECT handle, friend, unnest(rest) AS candidate FROM others) GROUP BY ALL"""
