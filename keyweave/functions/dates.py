"""Date helpers and UTC date/timestamp conversions that are independent of the session time zone."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000
MICROS_PER_DAY = MILLIS_PER_DAY * 1000
MAX_LISTED_DAYS = 500


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    # Use integer division: with doubles, the last microseconds of a day far from the epoch round up to the next day.
    micros = F.unix_micros(timestamp)
    micros_per_day = F.lit(MICROS_PER_DAY)
    epoch_days = F.call_function(
        "div", micros - F.pmod(micros, micros_per_day), micros_per_day
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def date_to_epoch_millis(date: Column | str) -> Column:
    """Convert a date to epoch milliseconds at midnight UTC."""
    return F.unix_date(date).cast("bigint") * MILLIS_PER_DAY


def covers_days(date: str, days: Iterable[int]) -> Column:
    """Build a predicate on a date column that matches the given epoch days.

    Above ``MAX_LISTED_DAYS`` it matches their whole range instead. The predicate compares against
    constants, so it can be pushed down to the scan.
    """
    date_exprs = [f"date_from_unix_date({day})" for day in sorted(set(days))]
    if len(date_exprs) > MAX_LISTED_DAYS:
        return F.expr(f"{date} BETWEEN {date_exprs[0]} AND {date_exprs[-1]}")
    return F.expr(f"{date} IN ({', '.join(date_exprs)})" if date_exprs else "false")
