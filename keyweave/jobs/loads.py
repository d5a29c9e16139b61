"""Jobs that load text files into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from keyweave.plans.scratch import materialize
from keyweave.sources import formats
from keyweave.sources.quarantine import quarantine_malformed
from keyweave.sources.stored_table import StoredTable

READERS = {
    "people": formats.read_people,
    "series": formats.read_series,
    "adjacency_str": formats.read_adjacency_str,
    "adjacency_int": formats.read_adjacency_int,
}


def load(
    spark: SparkSession,
    line_format: str,
    pattern: str,
    table: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load valid lines into a typed table and malformed lines into a quarantine table.

    ``quarantine`` defaults to ``<table>/quarantine``. Each table is overwritten atomically, so reruns
    are idempotent. Returns a snapshot of every line with its ``status`` and parsed fields, which is
    unaffected by later changes to the source files.
    """
    quarantine = quarantine or f"{table}/quarantine"
    parsed = materialize(READERS[line_format](spark, pattern), "parsed-lines")
    StoredTable(spark, table).replace(
        quarantine_malformed(parsed, quarantine, strict).drop(
            "file_name", "line", "status"
        )
    )
    return parsed.drop("file_name")


def show(spark: SparkSession, table: str) -> DataFrame:
    """Return the rows of a loaded table or a quarantine table."""
    return StoredTable(spark, table).read()
