"""Quarantine and report input lines that fail to parse."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyweave.plans.scratch import materialize_with_row_id
from keyweave.sources.formats import OK
from keyweave.sources.stored_table import StoredTable

_log = logging.getLogger(__name__)


class MalformedInputError(ValueError):
    """Raised in strict mode when an input line cannot be parsed."""


def quarantine_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of malformed lines, each with its source file and parse status."""
    return StoredTable(spark, path, "file_name string, line string, status string")


def valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that parsed successfully."""
    return parsed_df.filter(F.col("status") == OK)


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse."""
    return parsed_df.filter(F.col("status") != OK).select("file_name", "line", "status")


def parse_error_report(parsed_df: DataFrame) -> DataFrame:
    """Summarize parse errors as ``(file_name, status, n, share, example)``.

    ``share`` is the fraction of the file's lines that have that status.
    """
    example = F.min(F.when(F.col("status") != OK, F.col("line"))).alias("example")
    counts = parsed_df.groupBy("file_name", "status").agg(
        F.count("*").alias("n"), example
    )
    # Each window partition has one row per status, regardless of file size.
    share = F.col("n") / F.sum("n").over(Window.partitionBy("file_name"))
    return counts.select(
        "file_name", "status", "n", share.alias("share"), "example"
    ).filter(F.col("status") != OK)


def quarantine_malformed(
    parsed_df: DataFrame, quarantine_path: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine the malformed lines and return the valid ones.

    Malformed lines overwrite the table at ``quarantine_path``. If no path is given, a warning is logged
    with their count and an example. With ``strict``, any malformed line raises ``MalformedInputError``.
    ``parsed_df`` is scanned more than once, so materialize it first.
    """
    malformed_df = malformed_lines(parsed_df)
    if quarantine_path:
        quarantine_table(parsed_df.sparkSession, quarantine_path).replace(malformed_df)
    if strict or not quarantine_path:
        count, example = malformed_df.agg(
            F.count("*"), F.min(F.struct(*malformed_df.columns))
        ).first()
        if count:
            file_name, line, status = example
            message = f"{count} malformed lines, such as {status} in {file_name}: {line!r:.200}"
            if strict:
                raise MalformedInputError(message)
            _log.warning("skipping %s; name a quarantine to keep them", message)
    return valid_lines(parsed_df)


def materialize_and_quarantine(
    parsed_df: DataFrame, quarantine_path: str | None = None, strict: bool = False
) -> DataFrame:
    """Materialize parser output and apply ``quarantine_malformed`` to it.

    Returns the parsed fields of the valid lines plus a ``serial`` row id. The input is read and parsed
    only once, into a scratch table that retains the raw text only for malformed lines.
    """
    error_columns = {
        name: F.when(F.col("status") != OK, F.col(name))
        for name in ("file_name", "line")
    }
    materialized_df = materialize_with_row_id(
        parsed_df.withColumns(error_columns), "parsed-lines"
    )
    return quarantine_malformed(materialized_df, quarantine_path, strict).drop(
        "status", *error_columns
    )
