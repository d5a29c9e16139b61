"""Aggregate sums, sets and multimaps by key.

Sets are exploded and re-aggregated by element, so however many rows a key has, no task holds more
data for it than its single output row. Callers are responsible for dropping rows with null keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from keyweave.functions.sets import to_sorted_set, collect_distinct, collect_sorted
from keyweave.plans.skew import optimizer_barrier, lookup, with_group_total


def count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(*keys, n)``: the row count per key."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def sum_by_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``(*keys, n, total)``: the row count and the sum of ``column`` per key."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"), F.sum(column).alias("total"))


def with_share(
    counts: DataFrame,
    keys: Sequence[str],
    output_col: str = "freq",
    totals: DataFrame | None = None,
    blocks: int = 1,
) -> DataFrame:
    """Add ``output_col``: each row's ``n`` divided by the sum of ``n`` for its key.

    With ``totals`` and ``blocks``, partial counts are also merged, as in ``with_group_total``.
    """
    counts_with_totals = with_group_total(counts, keys, "n", "_sum", totals, blocks)
    return counts_with_totals.select(
        *counts.columns, (F.col("n") / F.col("_sum")).alias(output_col)
    )


def union_by_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``(*keys, members)``: the sorted set of all values, or array elements, per key."""
    if isinstance(df.schema[column].dataType, ArrayType):
        df = df.select(*keys, F.explode_outer(column).alias(column))
    return df.groupBy(*keys).agg(collect_distinct(column).alias("members"))


def intersect_by_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``(*keys, members)``: the sorted intersection of all arrays per key. Null arrays are skipped."""
    # Add a null sentinel to every set. Its count is the number of sets, and it retains keys with an empty intersection.
    members = df.select(
        *keys, F.explode(F.array_union(column, F.array(F.lit(None)))).alias("_member")
    )
    member_counts = members.groupBy(*keys, "_member").agg(F.count("*").alias("_sets"))
    set_counts = member_counts.groupBy(*keys).agg(F.max("_sets").alias("_sets"))
    common_members = lookup(member_counts, set_counts, [*keys, "_sets"], "left_semi")
    return common_members.groupBy(*keys).agg(collect_sorted("_member").alias("members"))


def merge_multimaps(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``(*keys, column)``: each key's multimaps merged into one, sorted by map key.

    Sets with the same map key are unioned, and entries with an empty set are preserved. A set is
    exploded only if its map key occurs more than once; otherwise it passes through intact.
    """
    entries = _explode_map_entries(df, keys, column)
    entry_keys = [*keys, "_key"]
    flagged_entries = lookup(
        entries,
        count_by_key(entries, entry_keys).filter("n > 1").toDF(*entry_keys, "_sets"),
        entry_keys,
        "left",
    )
    parts = F.expr(
        "explode_outer(if(_sets IS NULL, array(_set), transform(_set, member -> array(member)))) AS _part"
    )
    members = to_sorted_set(F.flatten(F.collect_set("_part"))).alias("members")
    merged = (
        optimizer_barrier(flagged_entries)
        .select(*entry_keys, parts)
        .groupBy(*entry_keys)
        .agg(members)
    )
    entry = F.when(F.col("_key").isNotNull(), F.struct("_key", "members"))
    return merged.groupBy(*keys).agg(
        F.map_from_entries(collect_sorted(entry)).alias(column)
    )


def invert_multimap(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``(*keys, value, members)``: for each value in a key's multimaps, the map keys whose sets contain it."""
    values = _explode_map_entries(df, keys, column).select(
        *keys, F.explode("_set").alias("value"), "_key"
    )
    return union_by_key(values, [*keys, "value"], "_key")


def _explode_map_entries(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return df.select(*keys, F.explode_outer(column).alias("_key", "_set"))
