"""Read and write plain text files with one row per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# monotonically_increasing_id() starts each partition at a multiple of this.
_PARTITION_STRIDE = 2**33


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read a file, directory or glob as ``(file_name, line)``, including empty lines."""
    return spark.read.text(pattern).selectExpr(
        "_metadata.file_path AS file_name", "value AS line"
    )


def has_line_break(text: Column) -> Column:
    """Return whether ``text`` contains a line break and would be read back as multiple lines."""
    return text.contains("\n") | text.contains("\r")


def write_lines(df: DataFrame, path: str) -> None:
    """Write the ``line`` column to a new directory, one file per partition, preserving row order.

    Lines round-trip unchanged, except that a null becomes an empty line. A value containing a
    line break cannot be written as a single line and fails the job.
    """
    line = F.col("line")
    line_break_error = F.raise_error(
        F.concat(F.lit("no line can hold "), F.left(line, F.lit(200)))
    )
    lines = df.select(
        F.when(has_line_break(line), line_break_error).otherwise(line).alias("line")
    )
    # The reader strips one BOM from the start of a file, so double a leading BOM that is part of the data.
    is_first_row = F.monotonically_increasing_id() % _PARTITION_STRIDE == 0
    prefix = F.when(
        is_first_row & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    lines.select(F.concat(prefix, "line")).write.option("maxRecordsPerFile", 0).text(
        path
    )


def tuple_text(columns: Sequence[str]) -> Column:
    """Format the columns as ``(v1,v2,...)``, rendering missing values as ``null``."""
    values = [F.coalesce(F.col(name).cast("string"), F.lit("null")) for name in columns]
    return F.concat(F.lit("("), F.concat_ws(",", *values), F.lit(")"))


def write_text(
    df: DataFrame, path: str, columns: Sequence[str], quarantine: str | None = None
) -> None:
    """Write each row as a ``(v1,v2,...)`` line, one file per partition, preserving row order.

    Rows containing a line break are written unchanged to a new Parquet directory at ``quarantine``.
    If no quarantine path is given, they fail the job.
    """
    line = tuple_text(columns)
    if quarantine:
        df.filter(has_line_break(line)).write.parquet(quarantine)
        df = df.filter(~has_line_break(line))
    write_lines(df.select(line.alias("line")), path)
