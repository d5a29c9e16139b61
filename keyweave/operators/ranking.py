"""Secondary sort, row numbering and top-N selection.

All sort orders put nulls last. End the sort order with a unique column if ties must be broken
deterministically.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyweave.functions.ordering import SortOrder, descending, to_sort_columns
from keyweave.plans.slicing import SlicedGroups

# Up to this rank, Spark limits each group before the shuffle (see windowGroupLimitThreshold).
MAX_TRIMMED_RANK = 1000
# Rows per sorted run when a large group is shuffled to its writer task.
RUN_ROWS = 1000


def validate_row_count(n: int) -> None:
    """Raise ``ValueError`` if the row count is negative."""
    if n < 0:
        raise ValueError(f"n must not be negative, not {n}")


def validate_num_partitions(num_partitions: int | None) -> None:
    """Raise ``ValueError`` if the partition count is less than 1. ``None`` lets Spark choose."""
    if num_partitions is not None and num_partitions < 1:
        raise ValueError(
            f"the number of files or partitions must be at least 1, not {num_partitions}"
        )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    pos: str = "pos",
    distinct: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group, or across all rows if ``keys`` is empty.

    Large groups are split across tasks. With ``distinct``, duplicate rows are counted once.
    """
    groups = SlicedGroups(df, keys, order, distinct)
    return groups.finish(groups.rows(), pos)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: SortOrder, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a named column for each of ``amounts`` with its cumulative sum in the group, including the current row.

    Large groups are split across tasks. Amounts must not be null.
    """
    groups = SlicedGroups(df, keys, order)
    return groups.finish(groups.with_running_totals(groups.rows(), amounts))


def secondary_sort(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    num_partitions: int | None = None,
    pos: str | None = None,
    distinct: bool = False,
    split_groups: bool = False,
) -> DataFrame:
    """Repartition the rows for writing and sort each partition by ``keys``, then ``order``.

    By default each group goes to one partition, and therefore one file. With ``split_groups``, rows
    are range-partitioned evenly instead, and a large group spans consecutive files; use this when
    a group is too large for one file. ``pos`` names an optional row number column.
    """
    validate_num_partitions(num_partitions)
    groups = SlicedGroups(df, keys, order, distinct)
    if groups.is_cut and not split_groups:
        numbered = groups.finish(groups.rows(), pos or "_pos")
        return secondary_sort_numbered(
            numbered, keys, pos or "_pos", num_partitions
        ).drop("_pos")
    return _repartition_and_sort(
        groups.finish(groups.rows(), pos), keys, order, num_partitions, split_groups
    )


def secondary_sort_numbered(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    num_partitions: int | None = None,
    split_groups: bool = False,
) -> DataFrame:
    """Apply ``secondary_sort`` to rows that are already numbered within their groups.

    Each file has a single writer, so a group that must stay in one file ends up in one task. That
    task avoids sorting the individual rows: they arrive packed in presorted runs, which it only has
    to order and explode.
    """
    validate_num_partitions(num_partitions)
    if split_groups:
        return _repartition_and_sort(df, keys, [pos], num_partitions, split_groups)
    sorted_run = F.sort_array(
        F.collect_list(F.struct(pos, F.struct(*df.columns).alias("row")))
    )
    runs = df.groupBy(*keys, F.expr(f"`{pos}` div {RUN_ROWS} AS _run")).agg(
        sorted_run.alias("_packed")
    )
    return _repartition_and_sort(
        runs, keys, ["_run"], num_partitions, split_groups
    ).select(F.inline("_packed.row"))


def _repartition_and_sort(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    num_partitions: int | None,
    split_groups: bool,
) -> DataFrame:
    count_args = [] if num_partitions is None else [num_partitions]
    sort_columns = to_sort_columns([*keys, *order])
    partitioned = (
        df.repartitionByRange(*count_args, *sort_columns)
        if split_groups
        else df.repartition(*count_args, *keys)
    )
    return partitioned.sortWithinPartitions(*sort_columns)


def series_sort(
    df: DataFrame,
    key: str,
    order: SortOrder,
    distinct: bool = False,
    split_groups: bool = False,
) -> DataFrame:
    """Number each key's rows as ``pos`` and repartition so that each series is contiguous and sorted."""
    return secondary_sort(
        df, [key], order, pos="pos", distinct=distinct, split_groups=split_groups
    )


def total_order_sort(
    df: DataFrame, order: SortOrder, distinct: bool = False
) -> DataFrame:
    """Number all rows as ``pos`` and sort them globally across partitions."""
    return with_row_number(df, [], order, distinct=distinct).sortWithinPartitions("pos")


def first_n(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, distinct: bool = False
) -> DataFrame:
    """Return the first ``n`` rows per group, or overall if ``keys`` is empty, numbered as ``pos``.

    Each input partition emits only its local first ``n`` rows per group, so hot keys are cheap.
    With ``distinct``, duplicate rows are counted once.
    """
    validate_row_count(n)
    if distinct:
        # Rank within each input partition first, so few rows need deduplicating and duplicates cannot skew a task.
        local_window = Window.partitionBy(*keys, "_part").orderBy(
            *to_sort_columns(order)
        )
        ranked = df.withColumn("_part", F.spark_partition_id()).withColumn(
            "_rank", F.dense_rank().over(local_window)
        )
        df = ranked.filter(F.col("_rank") <= n).drop("_part", "_rank").distinct()
    if n > MAX_TRIMMED_RANK:
        return (
            with_row_number(df, keys, order)
            .filter(F.col("pos") <= n)
            .withColumn("pos", F.col("pos").cast("int"))
        )
    if not keys:
        df = df.orderBy(*to_sort_columns(order)).limit(n)
    group_window = Window.partitionBy(*keys).orderBy(*to_sort_columns(order))
    return df.withColumn("pos", F.row_number().over(group_window)).filter(
        F.col("pos") <= n
    )


def distinct_by(df: DataFrame, keys: Sequence[str], tiebreak: SortOrder) -> DataFrame:
    """Keep the first row per key, ordered by ``tiebreak``."""
    return first_n(df, keys, tiebreak, 1).drop("pos")


def top_n(
    df: DataFrame, column: str, tiebreak: SortOrder, n: int = 10, distinct: bool = False
) -> DataFrame:
    """Return the ``n`` rows with the largest values, numbered as ``pos``. Tied rows each count toward ``n``."""
    return first_n(df, [], [descending(column), *tiebreak], n, distinct)


def bottom_n_distinct(
    df: DataFrame, column: str, tiebreak: SortOrder, n: int = 10
) -> DataFrame:
    """Return the first row by ``tiebreak`` for each of the ``n`` smallest distinct values, numbered as ``pos``."""
    return first_n(distinct_by(df, [column], tiebreak), [], [column], n)
