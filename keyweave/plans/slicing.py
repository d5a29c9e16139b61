"""Skew-resistant window functions over ordered groups, which never send a large group to a single task.

A window normally processes each key in one task. Here an oversized group is first range-partitioned
into *slices*, contiguous ranges of its sort order, and the window runs per slice. The slice
boundaries come from a sample:

* For trailing frames, slices overlap. Each one also gets a copy of the preceding rows, back to a
  sampled row that is far enough before it. Sampled rows are real rows, so a range that contains n of
  them contains at least n rows.
* For row numbering, each slice is offset by the row counts of the preceding slices.

The sample only affects load balancing; the result is the same for any sample.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import (
    Column,
    DataFrame,
    Observation,
    Row,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from keyweave.functions.ordering import (
    SortOrder,
    sorts_after_sql,
    to_sort_columns,
    to_sort_keys,
)
from keyweave.plans.settings import HOT_GROUP_ROWS, SHUFFLE_PARTITIONS
from keyweave.plans.skew import optimizer_barrier

# Slice ID: increases with the sort order within a sliced group, and is -1 for all other groups.
SLICE = "_slice"
BORROWED = "_borrowed"

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 20
# Minimum ratio of a slice's size to the size of its overlap.
OVERLAP_RATIO = 4
# Size limits for the sample, the collected boundaries and every broadcast per-slice table.
MAX_SLICES = 32_000
MAX_CUT_BYTES = 4 * 2**20
MAX_SAMPLE_BYTES = 256 * 2**20
# The JVM never JIT-compiles a method over 8,000 bytes. This many generated comparisons use about half of that.
COMPARISONS_PER_METHOD = 20

_EXACT_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class Measured(NamedTuple):
    """A DataFrame with its row count (``total``) and the ``size`` in bytes of its key and sort columns."""

    rows: DataFrame
    total: int
    size: int

    def union(self, other: "Measured") -> "Measured":
        """Union both DataFrames and sum their statistics."""
        return Measured(
            self.rows.unionByName(other.rows),
            self.total + other.total,
            self.size + other.size,
        )


class RowStatsObserver:
    """Collects row count and size metrics during a write. Each row of ``df`` counts ``weight`` times.

    Write ``watched`` directly: Spark would drop the metrics if a downstream shuffle turned out empty.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: SortOrder, weight: str = "1"
    ):
        self._seen = Observation()
        total_rows = F.expr(f"nvl(sum({weight}), 0) AS total")
        total_bytes = F.expr(
            f"nvl(sum({weight} * ({_row_width_sql(df, keys, order)})), 0) AS size"
        )
        self.watched = df.observe(self._seen, total_rows, total_bytes)

    def measured(self, rows: DataFrame) -> Measured:
        """Return the metrics of the completed write, together with the ``rows`` they describe."""
        return Measured(rows, **self._seen.get)


class SlicedGroups:
    """Prepares ``df`` for window functions partitioned by ``keys`` and ordered by ``order``.

    Call ``rows()``, add columns over ``window`` that look back at most ``history`` rows, and pass
    the result to ``finish``. Without keys, all rows form one group. Rows that tie in ``order`` stay
    in one slice, so end it with a tiebreaker column. With ``distinct``, rows that still tie are
    treated as duplicates and only one is kept.

    The constructor runs a small job to compute group sizes, and a sampling job if any group is
    oversized. If none is, the plan is a plain window. ``df`` must be deterministic. If ``measured``
    already provides statistics for its rows, before or after deduplication, only the sampling job
    runs and ``df`` itself is computed just once.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: SortOrder,
        distinct: bool = False,
        history: int = 0,
        measured: Measured | None = None,
    ):
        self.keys = list(keys)
        self.order = order
        self._distinct = distinct
        boundaries = _sample_slice_boundaries(df, self.keys, order, history, measured)
        # Deduplication normally reuses the window's shuffle. If the duplicates of a single row would
        # fill a slice, deduplicate before that shuffle instead.
        if distinct and any(boundary.is_crowded for boundary in boundaries):
            df = df.distinct()
        marks = [
            mark
            for boundary in boundaries
            if boundary.has_room
            for mark in (boundary.overlap_after, boundary.last)
        ]
        self.is_cut = bool(marks)
        self.slices = len(marks) // 2 + 1
        self._rows = (
            _in_slices(df, self.keys, order, marks)
            if marks
            else df.withColumn(BORROWED, F.lit(False))
        )
        self.partition = [*self.keys, SLICE] if marks else self.keys
        self.window: WindowSpec = Window.partitionBy(*self.partition).orderBy(
            *to_sort_columns(order)
        )

    def rows(self) -> DataFrame:
        """Return all rows, plus each slice's leading overlap rows. Without keys, partitions follow the sort order."""
        return self._gather(self._rows)

    def cut_rows(self) -> DataFrame:
        """Return only the rows of sliced groups, without overlap rows, for per-slice aggregation."""
        return self._gather(self._rows.filter(f"{SLICE} >= 0 AND NOT {BORROWED}"))

    def with_slice_values(self, rows: DataFrame, per_slice_df: DataFrame) -> DataFrame:
        """Broadcast-join a table with one row per slice to ``rows``; unsliced groups get nulls."""
        # Join on a struct for null-safe equality, since a null key is a valid group.
        join_key = F.struct(*self.partition)
        slice_values_df = F.broadcast(
            per_slice_df.withColumn("_where", join_key).drop(*self.partition)
        )
        return (
            rows.withColumn("_where", join_key)
            .join(slice_values_df, "_where", "left")
            .drop("_where")
        )

    def finish(self, rows: DataFrame, pos: str | None = None) -> DataFrame:
        """Drop the overlap rows and helper columns. If ``pos`` is given, add a 1-based row number with that name."""
        rows = rows.filter(f"NOT {BORROWED}")
        if pos:
            rows = self.with_running_totals(rows, {pos: F.lit(1)})
        return rows.drop(SLICE, BORROWED)

    def with_running_totals(
        self, rows: DataFrame, amounts: Mapping[str, Column]
    ) -> DataFrame:
        """Add the cumulative sum of each amount within its group. ``rows`` must not contain overlap rows."""
        running_window = self.window.rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        if not self.is_cut:
            return rows
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_sums_df = (
            self.cut_rows()
            .groupBy(*self.partition)
            .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        )
        offsets = F.struct(
            *[F.sum(name).over(preceding_slices).alias(name) for name in amounts]
        ).alias("_before")
        totals = {
            name: F.col(name) + F.coalesce(F.col("_before")[name], F.lit(0))
            for name in amounts
        }
        return (
            self.with_slice_values(rows, slice_sums_df.select(*self.partition, offsets))
            .withColumns(totals)
            .drop("_before")
        )

    def _gather(self, rows: DataFrame) -> DataFrame:
        if not self.keys:
            rows = rows.repartitionById(self.slices, SLICE if self.is_cut else F.lit(0))
        if not self._distinct:
            return rows
        is_first_occurrence = F.rank().over(self.window) == F.row_number().over(
            self.window
        )
        return (
            rows.withColumn("_is_first_copy", is_first_occurrence)
            .filter("_is_first_copy")
            .drop("_is_first_copy")
        )


def _target_slice_rows(spark: SparkSession, total: int, has_keys: bool) -> float:
    """Return the number of rows per slice that balances the load."""
    num_partitions = SHUFFLE_PARTITIONS.get(spark)
    split_threshold = HOT_GROUP_ROWS.get(spark)
    if has_keys:
        # These slices are hash-partitioned along with other groups, and smaller slices distribute more evenly.
        num_partitions *= SLICES_PER_PARTITION
    else:
        # There is only one group, so it has to be split enough to use every core.
        split_threshold = min(
            split_threshold, total / spark.sparkContext.defaultParallelism
        )
    return max(total / min(num_partitions, MAX_SLICES), split_threshold)


def _row_width_sql(df: DataFrame, keys: Sequence[str], order: SortOrder) -> str:
    """Return a SQL expression that estimates the size in bytes of a row's key and sort columns."""
    columns = [key.name for key in to_sort_keys([*keys, *order])]
    variable_width_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    length_exprs = [
        f"nvl(octet_length(`{name}`), 0)"
        for name in columns
        if name in variable_width_cols
    ]
    return " + ".join([f"{8 * len(columns)}L", *length_exprs])


def _measure_groups(df: DataFrame, keys: list[str], order: SortOrder) -> Row:
    """Return the total row count, the largest group's row count, and the total bytes of the key and sort columns."""
    width_sql = _row_width_sql(df, keys, order)
    group_sizes_df = df.groupBy(*keys).agg(
        F.expr("count(*) AS _rows"), F.expr(f"sum({width_sql}) AS _bytes")
    )
    return group_sizes_df.selectExpr(
        "nvl(sum(_rows), 0)", "nvl(max(_rows), 0)", "nvl(sum(_bytes), 0)"
    ).first()


def _sample_slice_boundaries(
    df: DataFrame,
    keys: list[str],
    order: SortOrder,
    history: int,
    measured: Measured | None,
) -> list[Row]:
    """Return the slice boundaries in sort order: at most about ``MAX_SLICES``, and often none.

    Each boundary has two marks, which are sort keys serialized as JSON: ``last`` is the slice's last
    row, and ``overlap_after`` is the last row that is not copied into the next slice. ``has_room`` is
    false if the boundary is too close to the previous one to provide enough overlap rows.
    """
    columns = [key.name for key in to_sort_keys([*keys, *order])]
    if measured:
        # Group sizes are unknown, so assume one group may hold all rows. The sample identifies the large ones.
        df = measured.rows
        total_rows = measured.total
        max_group_rows = measured.total
        total_bytes = measured.size
    else:
        total_rows, max_group_rows, total_bytes = _measure_groups(df, keys, order)
    stride = SAMPLES_PER_SLICE + OVERLAP_RATIO * history
    # Each slice adds two marks to the boundaries and ``stride`` rows to the sample, so wide sort keys need larger slices.
    min_slice_rows = max(
        total_bytes * 2 / MAX_CUT_BYTES, total_bytes * stride / MAX_SAMPLE_BYTES
    )
    slice_rows = max(
        _target_slice_rows(df.sparkSession, total_rows, bool(keys)),
        stride,
        min_slice_rows,
    )
    if max_group_rows <= slice_rows:
        return []

    sample_df = df.select(*columns).sample(stride / slice_rows, seed=0)
    sort_key = F.struct(*columns)
    # Skip the rare values that do not survive a JSON round trip, such as invalid UTF-8: they would not match a real row.
    round_tripped = F.from_json(
        F.to_json(sort_key, _EXACT_JSON), sample_df.schema, _EXACT_JSON
    )
    # A single task sorts the sample, which is at most about MAX_SAMPLE_BYTES.
    sample_counts_df = (
        sample_df.filter(round_tripped == sort_key)
        .repartition(1)
        .groupBy(*columns)
        .agg(F.expr("count(*) AS _copies"))
    )
    group_window = Window.partitionBy(*keys).orderBy(*to_sort_columns(order))
    return (
        sample_counts_df.withColumns(
            {
                "_place": F.row_number().over(group_window),
                "_seen": F.sum("_copies").over(group_window),
                "_earlier": F.lag(sort_key, history).over(group_window),
            }
        )
        .filter(f"_seen % {stride} < _copies")
        .withColumn("_room", F.col("_place") - F.lag("_place", 1, 1).over(group_window))
        .sortWithinPartitions(*to_sort_columns([*keys, *order]))
        .select(
            F.to_json("_earlier", _EXACT_JSON).alias("overlap_after"),
            F.to_json(sort_key, _EXACT_JSON).alias("last"),
            F.expr(f"_room >= {history} AS has_room"),
            F.expr(f"_copies >= {stride} AS is_crowded"),
        )
        .collect()
    )


def _in_slices(
    df: DataFrame, keys: list[str], order: SortOrder, marks: list[str]
) -> DataFrame:
    """Assign each row to its slice, and copy it into the next slice if it falls in an overlap.

    A binary search counts the boundary marks that sort before the row. Marks alternate between the
    start of an overlap and the end of a slice, so half the count is the slice ID, and an odd count
    means the row is in an overlap.
    """
    sort_keys = to_sort_keys([*keys, *order])
    marks_type = ArrayType(
        df.select(*[key.name for key in sort_keys]).schema.toNullable()
    )
    levels_per_method = max(COMPARISONS_PER_METHOD // len(sort_keys), 1)

    # Unroll the binary search so that it is compiled. Each level gets only the marks it can compare against.
    search_df = df.withColumn("_passed", F.lit(0))
    for depth, level in enumerate(reversed(range(len(marks).bit_length()))):
        if depth and depth % levels_per_method == 0:
            search_df = optimizer_barrier(search_df.drop("_marks"))
        level_marks_json = F.lit(
            f"[{','.join(marks[2**level - 1 :: 2 ** (level + 1)])}]"
        )
        is_after_mark = sorts_after_sql(
            sort_keys, partial(_boundary_value_sql, "_passed")
        )
        search_df = search_df.withColumn(
            "_marks", F.from_json(level_marks_json, marks_type, _EXACT_JSON)
        )
        search_df = search_df.withColumn(
            "_passed", F.expr(f"2 * _passed + int({is_after_mark})")
        )

    def same_group_sql(boundary_index: str) -> str:
        key_conditions = [
            f"`{key}` <=> {_boundary_value_sql(boundary_index, key)}" for key in keys
        ]
        return " AND ".join(
            [f"{boundary_index} BETWEEN 0 AND {len(marks) // 2 - 1}", *key_conditions]
        )

    # The last level holds one mark per boundary. A row's group is sliced if it contains the previous or next boundary.
    slice_id = "shiftright(_passed, 1)"
    is_sliced = f"({same_group_sql(f'{slice_id} - 1')}) OR ({same_group_sql(slice_id)})"
    assignments = (
        f"array((if({is_sliced}, {slice_id}, -1), false), ({slice_id} + 1, true))"
    )
    return search_df.select(
        *df.columns,
        F.expr(
            f"inline(slice({assignments}, 1, 1 + _passed % 2)) AS ({SLICE}, {BORROWED})"
        ),
    )


def _boundary_value_sql(index: str, column: str) -> str:
    """Return SQL for one column of the mark at ``index``. Past the last mark all columns are null, and no row sorts after that."""
    return f"get(_marks.`{column}`, {index})"
