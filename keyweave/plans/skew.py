"""Skew-resistant joins and group totals that stay parallel when a hot key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyweave.plans.blocks import spread
from keyweave.plans.settings import HOT_GROUP_ROWS, SHUFFLE_PARTITIONS, TILE_ROWS

# Maximum number of keys to salt, which also bounds the size of the broadcasts in this module. Any
# other key stays unsalted; it is smaller than all of these, so it is a tiny share of the work.
MAX_HOT_KEYS = 100_000

# Together with the key, these columns identify a tile: a pair of salt buckets of that key's rows.
TILE = ["_first", "_second"]


def _broadcast_hot_keys(
    groups: DataFrame, keys: Sequence[str], group_size: Column, threshold: int
) -> DataFrame:
    return F.broadcast(
        groups.filter(group_size > threshold)
        .orderBy(group_size.desc(), *keys)
        .limit(MAX_HOT_KEYS)
    )


def _pieces(rows: str, rows_per_bucket: int) -> Column:
    """Return the number of salt buckets for a key. The ``rows`` column is null for a key that is not hot."""
    return F.coalesce(F.ceil(F.col(rows) / rows_per_bucket), F.lit(1)).cast("int")


def _deterministic_salt(df: DataFrame, num_buckets: Column) -> Column:
    """Derive a salt from the row's values only, so that a retried task produces the same salt."""
    return F.pmod(F.xxhash64(*df.columns), num_buckets).cast("int")


def optimizer_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, passed through a one-row generator that is opaque to the optimizer.

    Spark discards the known partitioning and does not push predicates down past the barrier.
    Code generation continues in a new method.
    """
    return df.selectExpr("inline(array(struct(*)))")


def lookup(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a lookup table, using a plan that AQE's skew join optimization can split.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. A table
    that was just grouped by the join key would be joined without another shuffle, leaving the hot
    key in one task. The table is still broadcast if Spark finds it small enough. For the same
    reason, apply ``optimizer_barrier`` to the result before grouping it by the join key.
    """
    return df.join(
        optimizer_barrier(table), on if isinstance(on, str) else list(on), how
    )


def salted_lookup(df: DataFrame, table: DataFrame, key: str, rows: str) -> DataFrame:
    """Left-join to a lookup table with one narrow row per key, whose ``rows`` column is the key's row count in ``df``.

    The lookup rows for hot keys are broadcast, so rows with a hot or null key can be salted across
    all tasks. ``table`` is read twice.
    """
    value_struct = F.struct(*[name for name in table.columns if name != key])
    lookup_df = table.select(key, value_struct.alias("_hot"))
    hot_keys_df = _broadcast_hot_keys(
        lookup_df, [key], F.col("_hot")[rows], HOT_GROUP_ROWS.get(df.sparkSession)
    )
    salt = F.when(F.isnull("_hot") & F.isnotnull(key), F.xxhash64(key)).otherwise(
        F.xxhash64(*df.columns)
    )
    salted_df = df.join(hot_keys_df, key, "left").withColumn("_salt", salt)
    cold_lookup_df = table.select(
        key, F.xxhash64(key).alias("_salt"), value_struct.alias("_cold")
    )
    joined_df = salted_df.join(cold_lookup_df, [key, "_salt"], "left")
    return joined_df.withColumn("_found", F.coalesce("_hot", "_cold")).select(
        *df.columns, "_found.*"
    )


def hot_group_totals(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the counts ``(*keys, n)`` of the hot groups. All other groups are summed into one row with null keys."""
    is_hot = F.col("n") > HOT_GROUP_ROWS.get(counts_df.sparkSession)
    return counts_df.groupBy(
        *[F.when(is_hot, F.col(key)).alias(key) for key in keys]
    ).agg(F.sum("n").alias("n"))


def with_group_total(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    name: str,
    totals: DataFrame | None = None,
    blocks: int = 1,
) -> DataFrame:
    """Add the sum of ``value_col`` over each row's group. Keys must not be null.

    Regular groups are summed with a window function. The totals of hot groups are pre-aggregated
    and broadcast, so their rows can be salted across all tasks.

    If ``totals`` from ``hot_group_totals`` is given, ``value_col`` is treated as partial counts. Rows that
    match on all other columns are then aggregated in the window's own shuffle, by at least ``blocks`` tasks.
    """
    rows_per_bucket = HOT_GROUP_ROWS.get(df.sparkSession)
    if totals is None:
        group_stats_df = df.groupBy(*keys).agg(
            F.count("*").alias("_rows"), F.sum(value_col).alias("_total")
        )
        joined_df = df.join(
            _broadcast_hot_keys(group_stats_df, keys, F.col("_rows"), rows_per_bucket),
            list(keys),
            "left",
        )
        salted_window = Window.partitionBy(
            *keys, _deterministic_salt(df, _pieces("_rows", rows_per_bucket))
        )
    else:
        hot_keys_df = _broadcast_hot_keys(
            totals.withColumnRenamed("n", "_total"),
            keys,
            F.col("_total"),
            rows_per_bucket,
        )
        dimensions_df = df.drop(value_col)
        salt = _deterministic_salt(
            dimensions_df, _pieces("_total", rows_per_bucket)
        ).alias("_piece")
        partitioned_df = spread(
            df.join(hot_keys_df, list(keys), "left").select(*df.columns, salt),
            blocks,
            *keys,
            "_piece",
        )
        aggregated_df = partitioned_df.groupBy(*dimensions_df.columns, "_piece").agg(
            F.sum(value_col).alias(value_col)
        )
        joined_df = aggregated_df.join(hot_keys_df, list(keys), "left")
        salted_window = Window.partitionBy(*keys, "_piece")
    return joined_df.select(
        *df.columns,
        F.coalesce("_total", F.sum(value_col).over(salted_window)).alias(name),
    )


def partition_into_tiles(
    df: DataFrame, key: str, tile_rows: int, blocks: int = 1
) -> DataFrame:
    """Replicate and repartition rows so that every pair with the same key shares a ``TILE`` of bounded size.

    A key with more than ``tile_rows`` rows is split into salt buckets, and each pair of buckets forms
    a tile. ``_own`` is the row's bucket, and ``_rows`` is the key's row count if the key is split. The
    output has at least ``blocks`` partitions.
    """
    key_counts_df = df.groupBy(key).agg(F.expr("count(*) AS _rows"))
    hot_keys_df = _broadcast_hot_keys(key_counts_df, [key], F.col("_rows"), tile_rows)
    num_buckets = _pieces("_rows", tile_rows)
    return (
        df.join(hot_keys_df, key, "left")
        .withColumns(
            {"_own": _deterministic_salt(df, num_buckets), "_pieces": num_buckets}
        )
        .selectExpr("*", "explode(sequence(0, _pieces - 1)) AS _other")
        .selectExpr(
            *df.columns,
            "_rows",
            "_own",
            "least(_own, _other) AS _first",
            "greatest(_own, _other) AS _second",
        )
        .repartition(max(blocks, SHUFFLE_PARTITIONS.get(df.sparkSession)), key, *TILE)
    )


def tiled_pairs(df: DataFrame, key: str, member_col: str, blocks: int = 1) -> DataFrame:
    """Return ``(key, members, a, b)`` for every pair ``a < b`` of a key's members, tiled as in ``tiled_join``.

    ``members`` is the key's member count. Use this only when the result needs every pair. The rows
    of ``df`` must be distinct.
    """
    tiles_df = (
        partition_into_tiles(df, key, TILE_ROWS.get(df.sparkSession), blocks)
        .groupBy(key, "_rows", *TILE)
        .agg(
            *[
                F.expr(
                    f"collect_list(if(_own = {side}, {member_col}, NULL)) AS {side}s"
                )
                for side in TILE
            ]
        )
    )
    return (
        tiles_df.selectExpr(
            "*", "nvl(_rows, size(_firsts)) AS members", "explode(_firsts) AS _x"
        )
        .selectExpr("*", "explode(_seconds) AS _y")
        .filter("_first != _second OR _x < _y")
        .selectExpr(key, "members", "least(_x, _y) AS a", "greatest(_x, _y) AS b")
    )


def copartition_into_tiles(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate and co-partition both sides so that each matching pair of rows shares exactly one ``TILE``.

    The partition count is fixed, because coalescing partitions by input size would undo the tiling.
    """
    num_partitions = SHUFFLE_PARTITIONS.get(left.sparkSession)
    tagged_keys_df = left.select(key, F.lit(True).alias("_is_left")).union(
        right.select(key, F.lit(False))
    )
    key_counts_df = tagged_keys_df.groupBy(key).agg(
        F.expr("count_if(_is_left) AS _left"),
        F.expr("count_if(NOT _is_left) AS _right"),
    )
    hot_keys_df = _broadcast_hot_keys(
        key_counts_df.filter(f"greatest(_left, _right) > {tile_rows}"),
        [key],
        F.expr("double(_left) * _right"),
        0,
    )

    def replicate_to_tiles(
        df: DataFrame,
        count_col: str,
        other_count_col: str,
        salt_col: str,
        other_salt_col: str,
    ) -> DataFrame:
        """Salt each row and replicate it once per salt bucket of the other side."""
        return (
            df.join(hot_keys_df, key, "left")
            .select(
                *df.columns,
                _deterministic_salt(df, _pieces(count_col, tile_rows)).alias(salt_col),
                F.explode(
                    F.sequence(F.lit(0), _pieces(other_count_col, tile_rows) - 1)
                ).alias(other_salt_col),
            )
            .repartition(num_partitions, key, *TILE)
        )

    return replicate_to_tiles(left, "_left", "_right", *TILE), replicate_to_tiles(
        right, "_right", "_left", *reversed(TILE)
    )


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join in which a key may have many rows on both sides.

    A key with 30,000 rows per side is too small an input to trigger skew handling, yet it produces
    a billion rows. Its Cartesian product is split into tiles of bounded size that run in different tasks.
    """
    left, right = copartition_into_tiles(
        left, right, key, TILE_ROWS.get(left.sparkSession)
    )
    return left.hint("merge").join(right, [key, *TILE]).drop(*TILE)
