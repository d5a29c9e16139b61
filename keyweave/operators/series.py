"""Trailing window aggregates over each key's rows.

Frames are row-based, not date-based, and never span keys; without keys, all rows form one series.
Rows at the start of a series use a partial frame. A null counts toward the frame size but is not
aggregated, and a NaN affects only the frames that contain it. With ``distinct``, duplicate rows are
counted once. Long series are split across tasks (see ``plans.slicing``).
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyweave.functions.ordering import SortOrder
from keyweave.plans.slicing import SLICE, Measured, SlicedGroups

AGGREGATE_FUNCTIONS = {
    "n": F.count,
    "total": F.sum,
    "mean": F.avg,
    "low": F.min,
    "high": F.max,
}

# Spark rescans the whole frame for every row, so frames wider than this are built from partial aggregates.
_MAX_NATIVE_FRAME_ROWS = 16
# Number of row segments merged in each pass of the exponential moving average.
_SEGMENTS_PER_PASS = 10
# Window offsets are 32-bit integers, and no slice has more rows than this.
_MAX_OFFSET = 2**31 - 1


def validate_frame_size(size: int) -> None:
    """Raise ``ValueError`` if the frame size is less than 1."""
    if size < 1:
        raise ValueError(f"the window size must be at least 1, not {size}")


def moving_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    aggregates: Mapping[str, Column],
    size: int,
    pos: str | None = None,
    distinct: bool = False,
    measured: Measured | None = None,
) -> DataFrame:
    """Add named aggregates over the current row and the ``size - 1`` preceding rows.

    ``pos`` names an optional column for the row number within the series. Passing a precomputed
    ``measured`` saves one pass over the data (see ``SlicedGroups``).
    """
    validate_frame_size(size)
    groups = SlicedGroups(
        df, keys, order, distinct, history=size - 1, measured=measured
    )
    frame = groups.window.rowsBetween(1 - size, 0)
    rows = groups.rows().withColumns(
        {name: agg.over(frame) for name, agg in aggregates.items()}
    )
    return groups.finish(rows, pos)


def moving_statistics(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    column: str,
    names: Sequence[str],
    size: int,
    pos: str | None = None,
    distinct: bool = False,
    measured: Measured | None = None,
) -> DataFrame:
    """Add the named ``AGGREGATE_FUNCTIONS`` over the last ``size`` values, in about ``sqrt(size)`` work per row.

    Each row holds a partial aggregate of a short trailing segment, and wide frames merge these segments.
    Nothing is subtracted, so a value that has left the frame cannot affect later results.
    """
    if size <= _MAX_NATIVE_FRAME_ROWS:
        aggregates = {name: AGGREGATE_FUNCTIONS[name](column) for name in names}
        return moving_aggregates(
            df, keys, order, aggregates, size, pos, distinct, measured
        )
    groups = SlicedGroups(
        df, keys, order, distinct, history=size - 1, measured=measured
    )

    def aggregate_segment(length: int) -> Column:
        frame = groups.window.rowsBetween(1 - length, 0)
        return F.struct(
            *[
                AGGREGATE_FUNCTIONS[name](column).over(frame).alias(name)
                for name in ("n", "total", "low", "high")
            ]
        )

    segment_size = math.isqrt(size)
    latest_size = size % segment_size or segment_size
    lagged = {
        f"_part{offset}": F.lag("_stretch", offset).over(groups.window)
        for offset in range(latest_size, size, segment_size)
    }
    rows = (
        groups.rows()
        .withColumns(
            {
                "_part0": aggregate_segment(latest_size),
                "_stretch": aggregate_segment(segment_size),
            }
        )
        .withColumns(lagged)
    )

    partials = ["_part0", *lagged]
    count_sql, total_sql = (
        " + ".join(f"nvl({partial}.{name}, 0)" for partial in partials)
        for name in ("n", "total")
    )
    merge_exprs = {
        "n": count_sql,
        "total": f"if({count_sql} > 0, {total_sql}, NULL)",
        "mean": f"try_divide({total_sql}, {count_sql})",
        "low": f"least({', '.join(f'{partial}.low' for partial in partials)})",
        "high": f"greatest({', '.join(f'{partial}.high' for partial in partials)})",
    }
    rows = rows.withColumns({name: F.expr(merge_exprs[name]) for name in names})
    return groups.finish(rows.drop("_stretch", *partials), pos)


def moving_average(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    column: str,
    size: int = 2,
    pos: str | None = None,
    distinct: bool = False,
    measured: Measured | None = None,
) -> DataFrame:
    """Add ``mean``, the average of the last ``size`` values."""
    return moving_statistics(
        df, keys, order, column, ["mean"], size, pos, distinct, measured
    )


def moving_sum_count(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    column: str,
    size: int = 2,
    distinct: bool = False,
) -> DataFrame:
    """Add ``total`` and ``n``, the sum and count of non-null values in the last ``size`` rows."""
    return moving_statistics(
        df, keys, order, column, ["total", "n"], size, distinct=distinct
    )


def moving_range(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    column: str,
    size: int,
    distinct: bool = False,
) -> DataFrame:
    """Add ``n``, ``mean``, ``low`` and ``high`` of the last ``size`` values."""
    return moving_statistics(
        df, keys, order, column, ["n", "mean", "low", "high"], size, distinct=distinct
    )


def preceding_median(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    column: str,
    size: int,
    distinct: bool = False,
) -> DataFrame:
    """Add ``median_before``, the lower median of the ``size`` values preceding the current row.

    The result is null when fewer than ``size`` values are available.
    """
    validate_frame_size(size)
    groups = SlicedGroups(df, keys, order, distinct, history=size)
    rows = groups.rows().withColumn(
        "_earlier", F.collect_list(column).over(groups.window.rowsBetween(-size, -1))
    )
    median = F.when(
        F.size("_earlier") == size, F.get(F.sort_array("_earlier"), (size - 1) // 2)
    )
    return groups.finish(rows.withColumn("median_before", median).drop("_earlier"))


def exponential_moving_average(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    column: str,
    alpha: float,
    distinct: bool = False,
) -> DataFrame:
    """Add ``ema``, which starts at the first value and then follows ``alpha * value + (1 - alpha) * previous_ema``.

    Values must be finite. The recurrence is evaluated as a prefix scan: once each row holds the
    contribution of its last 10 rows, merging ten such segments gives that of its last 100, and so on
    until the weight of older rows underflows to zero. All passes share one shuffle and sort.
    """
    if not 0 < alpha <= 1:
        raise ValueError(f"alpha must be above 0 and at most 1, not {alpha}")
    decay = 1 - alpha
    value = F.col(column).cast("double")
    groups = SlicedGroups(df, keys, order, distinct)
    rows, first_ema = groups.rows(), value
    if groups.is_cut:
        rows = groups.with_slice_values(
            rows, _initial_ema_per_slice(groups, value, alpha)
        )
        first_ema = F.coalesce(alpha * value + decay * F.col("_ema_before"), value)
    rows = rows.withColumn(
        "ema",
        F.when(F.row_number().over(groups.window) == 1, first_ema).otherwise(
            alpha * value
        ),
    )

    segment_size = 1
    while segment_size <= _MAX_OFFSET and decay**segment_size > 0:
        offsets = range(
            segment_size,
            min(segment_size * _SEGMENTS_PER_PASS, _MAX_OFFSET),
            segment_size,
        )
        lagged_terms = [
            decay**offset * F.lag("ema", offset, 0.0).over(groups.window)
            for offset in offsets
        ]
        rows = rows.withColumn("ema", sum(lagged_terms, F.col("ema")))
        segment_size *= _SEGMENTS_PER_PASS
    return groups.finish(rows).drop("_ema_before")


def _initial_ema_per_slice(
    groups: SlicedGroups, value: Column, alpha: float
) -> DataFrame:
    """Return the EMA carried into each slice. Each slice applies the affine transform ``ema * _fade + _gain``."""
    slice_frame = groups.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows = groups.cut_rows().select(
        *groups.partition,
        value.alias("_value"),
        F.row_number().over(groups.window).alias("_place"),
        F.count("*").over(slice_frame).alias("_rows"),
    )
    decay = F.lit(1 - alpha)
    by_slice = Window.partitionBy(*groups.keys).orderBy(SLICE)
    transforms = rows.groupBy(*groups.partition).agg(
        F.min_by("_value", "_place").alias("_first"),
        F.pow(decay, F.max("_rows")).alias("_fade"),
        F.sum(
            alpha * F.col("_value") * F.pow(decay, F.col("_rows") - F.col("_place"))
        ).alias("_gain"),
    )
    # Prefix scan: each pass doubles the number of composed transforms, until a row covers all slices through its own.
    for offset in (2**level for level in range(groups.slices.bit_length())):
        prev_fade, prev_gain = (
            F.lag(name, offset, default).over(by_slice)
            for name, default in (("_fade", 1.0), ("_gain", 0.0))
        )
        transforms = transforms.withColumns(
            {
                "_fade": prev_fade * F.col("_fade"),
                "_gain": prev_gain * F.col("_fade") + F.col("_gain"),
            }
        )
    ending_emas = transforms.withColumn(
        "_ema", F.first("_first").over(by_slice) * F.col("_fade") + F.col("_gain")
    )
    return ending_emas.select(
        *groups.partition, F.lag("_ema").over(by_slice).alias("_ema_before")
    )
