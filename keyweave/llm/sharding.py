"""Hilbert curve sharding over multiple metadata dimensions.

Each dimension is quantised into cells with roughly equal row counts. Rows are sorted by the
Hilbert index of their cells and split into contiguous ranges. The curve preserves locality in
every dimension, so each shard has a small bounding box and a filter on any dimension skips most files.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.llm.rows import row_as_struct
from keyweave.operators.ranking import with_running_totals
from keyweave.plans.scratch import materialize, materialize_with_row_id

# The Hilbert state transition table has d * 4**d entries for d dimensions.
MAX_DIMENSIONS = 5
MAX_BITS = 12
MAX_SHARDS = 1_000_000

_OUTPUT_COLUMNS = ("curve", "shard", "slot")


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tiebreak: Sequence[str] = (),
    size: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve`` (Hilbert index), ``shard`` (zero-based) and ``slot`` (zero-based row number within the shard).

    Shard row counts differ by at most one. If ``size`` is given, that column's totals are balanced
    instead, each to within the largest row's size; sizes that are null or below 1 count as 1. Each
    dimension has ``2**bits`` cells, with nulls in the last. Rows in the same cells are ordered by
    ``tiebreak``. Rows that still tie, such as duplicates, get distinct slots, and a hot cell can span
    several shards. With fewer rows than shards, some shards are empty. Existing columns with the three
    output names are overwritten, and all others are preserved. ``df`` is read twice.
    """
    if not (
        1 <= len(dimensions) <= MAX_DIMENSIONS
        and 1 <= bits <= MAX_BITS
        and 1 <= num_shards <= MAX_SHARDS
    ):
        raise ValueError(
            f"use 1 to {MAX_DIMENSIONS} dimensions, 1 to {MAX_BITS} bits and 1 to {MAX_SHARDS} shards"
        )
    tiebreak_cols = {f"tie{i}": F.col(name) for i, name in enumerate(tiebreak)}
    quantised = df.select(
        row_as_struct(df, without=_OUTPUT_COLUMNS),
        F.array(*quantise(df, dimensions, bits)).alias("cells"),
        (F.greatest(size, F.lit(1)) if size else F.lit(1)).cast("bigint").alias("size"),
        *[col.alias(name) for name, col in tiebreak_cols.items()],
    )
    curve_index = hilbert_index(
        [F.col("cells")[i] for i in range(len(dimensions))], bits
    )
    indexed = materialize_with_row_id(
        quantised.withColumn("curve", curve_index).drop("cells"), "curve"
    )

    total_size = indexed.select(F.sum("size")).first()[0] or 1
    ranked = with_running_totals(
        indexed,
        [],
        ["curve", *tiebreak_cols, "serial"],
        {"place": F.lit(1), "filled": F.col("size")},
    )
    ranked = ranked.withColumn(
        "shard",
        F.expr(
            f"int(cast(filled - size AS decimal(20)) * {num_shards} div {total_size})"
        ),
    )
    shard_offsets = F.broadcast(
        ranked.groupBy("shard").agg(F.min("place").alias("first_place"))
    )
    return ranked.join(shard_offsets, "shard").selectExpr(
        "row.*", "curve", "shard", "place - first_place AS slot"
    )


def quantise(df: DataFrame, dimensions: Sequence[str], bits: int) -> list[Column]:
    """Return a cell index column per dimension: the value's mid-rank quantile, scaled to ``bits`` bits."""
    aliases = [f"value{i}" for i in range(len(dimensions))]
    value_counts = (
        df.select(
            *[
                F.col(dimension).alias(alias)
                for dimension, alias in zip(dimensions, aliases)
            ]
        )
        .groupingSets([[alias] for alias in aliases], *aliases)
        .agg(F.grouping_id().alias("dimension"), F.count("*").alias("n"))
    )
    value_counts = materialize(value_counts, "dimension-values")
    num_rows = (value_counts.select(F.sum("n")).first()[0] or len(aliases)) // len(
        aliases
    )
    # Use one running total across all dimensions so that a high-cardinality dimension is spread over all tasks.
    ranked = with_running_totals(
        value_counts, [], ["dimension", *aliases], {"through": F.col("n")}
    )
    cell = F.expr(
        f"floor(((through - n) % {num_rows} + n / 2) / {num_rows} * {2**bits}) AS cell"
    )
    # Safe to collect: at most one row per cell per dimension.
    lower_bounds = (
        ranked.groupBy(cell)
        .agg(*[F.min(alias).alias(alias) for alias in aliases])
        .collect()
    )
    return [
        _find_cell_index(
            F.col(dimension),
            {row.cell: row[alias] for row in lower_bounds if row[alias] is not None},
            bits,
        )
        for dimension, alias in zip(dimensions, aliases)
    ]


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point in a grid with ``2**bits`` cells per dimension."""
    num_dims = len(cells)
    transitions = F.from_json(
        F.lit(str(_build_hilbert_state_table(num_dims))), "array<int>"
    )

    def apply_transition(acc: Column, level: Column) -> Column:
        corner = sum(
            F.getbit(cell, level).cast("int") * 2**axis
            for axis, cell in enumerate(cells)
        )
        transition = transitions[acc["frame"] + corner]
        subcube_rank = transition % 2**num_dims
        return F.struct(
            (transition - subcube_rank).alias("frame"),
            (acc["index"] * 2**num_dims + subcube_rank).alias("index"),
        )

    initial_state = F.struct(
        F.lit(0).alias("frame"), F.lit(0).cast("bigint").alias("index")
    )
    return F.aggregate(
        F.lit(list(reversed(range(bits)))), initial_state, apply_transition
    )["index"]


def write_shards(assigned: DataFrame, path: str, dimensions: Sequence[str]) -> None:
    """Write shards to a new directory: rows to ``rows/shard=N`` in slot order, and bounding boxes to ``manifest``.

    ``assign_shards`` leaves each partition with a contiguous range of the curve, so no further shuffle
    is needed, and a large shard is written by multiple tasks as consecutive files.
    """
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        f"{path}/rows"
    )
    assigned.limit(0).write.parquet(f"{path}/schema")
    written = assigned.sparkSession.read.schema(assigned.schema).parquet(f"{path}/rows")
    low, high = (
        F.struct(*[agg_fn(name).alias(name) for name in dimensions])
        for agg_fn in (F.min, F.max)
    )
    manifest = written.groupBy("shard").agg(
        F.count("*").alias("rows"), low.alias("low"), high.alias("high")
    )
    manifest.write.parquet(f"{path}/manifest")


def find_shards_in_box(
    spark: SparkSession, path: str, box: Mapping[str, tuple[Any, Any]]
) -> list[int]:
    """Return the ids of shards that overlap ``box``, which maps dimensions to inclusive ``(low, high)`` ranges."""
    manifest = spark.read.parquet(f"{path}/manifest")
    for name, (low, high) in box.items():
        manifest = manifest.filter(
            (F.col("high")[name] >= low) & (F.col("low")[name] <= high)
        )
    return sorted(row.shard for row in manifest.select("shard").collect())


def read_rows_in_box(
    spark: SparkSession, path: str, box: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read the rows within a bounding box, using partition pruning to skip shards that do not overlap it."""
    df = spark.read.schema(spark.read.parquet(f"{path}/schema").schema).parquet(
        f"{path}/rows"
    )
    for name, (low, high) in box.items():
        df = df.filter(F.col(name).between(low, high))
    return df.filter(F.col("shard").isin(find_shards_in_box(spark, path, box)))


def _find_cell_index(value: Column, lower_bounds: dict[int, Any], bits: int) -> Column:
    """Binary search for the last cell whose lower bound is at most ``value``. Nulls map to the highest cell index."""
    last_cell = F.lit(2**bits - 1)
    if not lower_bounds:
        return last_cell
    cells = sorted(lower_bounds)
    bounds = F.lit([lower_bounds[cell] for cell in cells])

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step) <= value, index + step).otherwise(
            index
        )

    index = F.aggregate(
        F.lit([2**level for level in reversed(range(bits))]), F.lit(0), advance
    )
    return F.when(value.isNull(), last_cell).otherwise(
        F.from_json(F.lit(str(cells)), "array<int>")[index]
    )


def _build_hilbert_state_table(num_dims: int) -> list[int]:
    """Build the curve's state transition table, following Hamilton's "Compact Hilbert Indices" (2006).

    A state (``frame``) encodes the corner where the curve enters a cube and the axis along which it exits.
    The value at ``frame + corner`` is the state of that corner's subcube plus its rank in traversal order.
    """
    num_corners = 2**num_dims
    gray_codes = [rank ^ (rank >> 1) for rank in range(num_corners)]

    def rotate_left(corner: int, shift: int) -> int:
        return (
            corner << shift % num_dims | corner >> num_dims - shift % num_dims
        ) % num_corners

    table = []
    for axis in range(num_dims):
        for entry in range(num_corners):
            for corner in range(num_corners):
                rank = gray_codes.index(rotate_left(corner ^ entry, -axis - 1))
                odd_rank = (rank - 1) | 1
                subcube_entry = gray_codes[odd_rank - 1] if rank else 0
                subcube_axis = (
                    (odd_rank ^ (odd_rank + 1)).bit_length() - 1 if rank else 0
                )
                next_state = (axis + subcube_axis + 1) % num_dims * num_corners + (
                    entry ^ rotate_left(subcube_entry, axis + 1)
                )
                table.append(next_state * num_corners + rank)
    return table
