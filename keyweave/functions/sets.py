"""Helpers for sets represented as sorted arrays with no duplicates or nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_sorted_set(col: Column | str) -> Column:
    """Deduplicate and sort an array, dropping null elements. A null array stays null."""
    return F.sort_array(F.array_except(col, F.array(F.lit(None))))


def collect_sorted(col: Column | str) -> Column:
    """Collect values that are already distinct into a sorted array."""
    return F.sort_array(F.collect_list(col))


def collect_distinct(col: Column | str) -> Column:
    """Collect distinct values into a sorted array, deduplicating before the shuffle."""
    return F.sort_array(F.collect_set(col))


def set_size(col: Column | str) -> Column:
    """Return the number of elements as a bigint, for consistency with other counts."""
    return F.size(col).cast("bigint")
