"""Parsers and readers for the four line-based text formats.

Each parser takes a batch or streaming DataFrame with a ``line`` column and adds ``status`` and
the typed fields. Invalid lines are kept and never raise: the fields are null unless the status is
``ok``. Headers and quoting are not supported, and nothing is trimmed unless stated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.functions.dates import date_to_epoch_millis
from keyweave.functions.parsing import parse_date, parse_double, parse_int, parse_long
from keyweave.functions.sets import to_sorted_set
from keyweave.plans.skew import optimizer_barrier
from keyweave.sources.lines import read_lines

OK = "ok"


def parse_people(lines: DataFrame) -> DataFrame:
    """``name,age,sex``. Trailing empty fields do not count; fields after the third are ignored.

    The status is ``ok``, ``short_line`` or ``bad_age``.
    """
    parsed = lines.withColumn(
        "_fields", F.split(F.rtrim("line", F.lit(",")), ",", 4)
    ).withColumns({"name": _field(0), "age": parse_int(_field(1)), "sex": _field(2)})
    return _with_status(
        lines, parsed, {"short_line": F.size("_fields") < 3, "bad_age": F.isnull("age")}
    )


def parse_series(lines: DataFrame) -> DataFrame:
    """Parse ``company,yyyy-MM-dd,price`` lines. Empty fields are kept; fields after the third are ignored.

    ``epoch_ms`` is midnight UTC on the trade date. The status is ``ok``, ``short_line``, ``bad_date``
    or ``bad_price``.
    """
    parsed = (
        lines.withColumn("_fields", F.split("line", ",", 4))
        .withColumns({"company": _field(0), "trade_date": parse_date(_field(1))})
        .withColumns(
            {
                "epoch_ms": date_to_epoch_millis("trade_date"),
                "price": parse_double(_field(2)),
            }
        )
    )
    error_conditions = {
        "short_line": F.size("_fields") < 3,
        "bad_date": F.isnull("trade_date"),
        "bad_price": F.isnull("price"),
    }
    return _with_status(lines, parsed, error_conditions)


def parse_adjacency_str(lines: DataFrame) -> DataFrame:
    """Parse ``id,f1 f2 ...`` adjacency lists with string ids. Fields after the second are ignored.

    ``friends`` is a sorted set. A line without a comma, or starting with one, is ``malformed``.
    """
    parsed = lines.withColumn("_fields", F.split("line", ",", 3)).withColumns(
        {
            "id": _field(0),
            "friends": to_sorted_set(F.array_remove(F.split(_field(1), " "), "")),
        }
    )
    return _with_status(lines, parsed, {"malformed": F.instr("line", ",") <= 1})


def parse_adjacency_int(lines: DataFrame) -> DataFrame:
    """Parse ``id f1,f2,...`` adjacency lists with 64-bit ids. The list is optional; extra fields are ignored.

    ``friends`` is a sorted set. Any invalid id makes the whole line ``malformed``.
    """
    raw_friend_ids = F.array_remove(F.split(F.coalesce(_field(1), F.lit("")), ","), "")
    parsed = (
        lines.withColumn("_fields", F.split("line", r"\s+", 3))
        .withColumns(
            {
                "id": parse_long(_field(0)),
                "_listed": F.transform(raw_friend_ids, parse_long),
            }
        )
        .withColumn("friends", to_sorted_set("_listed"))
    )
    return _with_status(
        lines, parsed, {"malformed": F.isnull("id") | F.exists("_listed", F.isnull)}
    )


def read_people(spark: SparkSession, pattern: str) -> DataFrame:
    """Read and parse people files."""
    return parse_people(read_lines(spark, pattern))


def read_series(spark: SparkSession, pattern: str) -> DataFrame:
    """Read and parse price files."""
    return parse_series(read_lines(spark, pattern))


def read_adjacency_str(spark: SparkSession, pattern: str) -> DataFrame:
    """Read and parse adjacency lists with string ids."""
    return parse_adjacency_str(read_lines(spark, pattern))


def read_adjacency_int(spark: SparkSession, pattern: str) -> DataFrame:
    """Read and parse adjacency lists with integer ids."""
    return parse_adjacency_int(read_lines(spark, pattern))


def _field(index: int) -> Column:
    return F.get("_fields", index)


def _with_status(
    lines: DataFrame, parsed: DataFrame, error_conditions: dict[str, Column]
) -> DataFrame:
    """Set ``status`` to each line's first matching error, or ``ok``, and null out the fields of invalid lines."""
    status = F.coalesce(
        *[
            F.when(condition, error_code)
            for error_code, condition in error_conditions.items()
        ],
        F.lit(OK)
    )
    fields = [
        name
        for name in parsed.columns
        if name not in lines.columns and not name.startswith("_")
    ]
    is_ok = F.col("status") == OK
    # Block predicate pushdown: a pushed-down filter on status would parse each line several times.
    validated = optimizer_barrier(
        parsed.select(*lines.columns, status.alias("status"), *fields)
    )
    return validated.withColumns({name: F.when(is_ok, F.col(name)) for name in fields})
