"""Helpers for splitting an archived table into batches for replay and finding the dates in a batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_NUM_BATCHES = 3


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split into roughly equal batches ordered by a numeric or timestamp column. Nulls go in the last batch."""
    arrival_value = F.col(arrival_col).cast("double")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    upper_bounds = (
        df.agg(F.percentile_approx(arrival_value, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    batches, remaining = [], df
    for bound in sorted(set(upper_bounds or [])):
        # Cast the bound to the column's type so the predicate is pushed down and can skip row groups.
        within_bound = F.col(arrival_col) <= F.lit(bound).try_cast(
            df.schema[arrival_col].dataType
        )
        batches.append(remaining.filter(within_bound))
        remaining = df.filter(~within_bound | F.isnull(arrival_col))
    return [*batches, remaining]


def split_by_file(
    lines: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split into batches of whole files. The first and last files by name go in the first and last batches."""
    first_file, last_file = lines.agg(F.min("file_name"), F.max("file_name")).first()
    file_name = F.col("file_name")
    batch_index = (
        F.when(file_name == first_file, 0)
        .when(file_name == last_file, num_batches - 1)
        .otherwise(F.pmod(F.xxhash64(file_name), F.lit(num_batches)))
    )
    return [lines.filter(batch_index == i) for i in range(num_batches)]


def collect_epoch_days(batch: DataFrame, date_col: str) -> list[int]:
    """Collect a date column's distinct epoch days to the driver. Dates have low cardinality, so the list is small."""
    return batch.agg(F.collect_set(F.unix_date(date_col))).first()[0]
