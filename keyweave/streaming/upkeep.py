"""Apply a stream to a stored result with exactly-once semantics.

Spark's checkpoint records which rows make up each micro-batch and replays an unfinished batch after
a restart. The stored result is idempotent per batch id. Together they ensure that no row is lost or
duplicated. State lives in the stored tables, so there is no watermark and late data is never dropped.
"""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Set by Spark while a micro-batch runs. The id is stable across restarts from the same checkpoint.
_QUERY_ID = "sql.streaming.queryId"


class StoredResult(Protocol):
    """The interface implemented by every class in ``keyweave.incremental``."""

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Apply a batch, unless ``batch_id`` has already been applied."""

    def read(self) -> DataFrame:
        """Return the current result."""


def start_incremental_query(
    stream: DataFrame,
    result: StoredResult,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start applying ``stream`` to ``result``, resuming from ``checkpoint`` if it exists.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until it is stopped. Without one,
    it terminates after processing all available data.
    """

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(_QUERY_ID)
        result.apply(batch, f"{query_id}-{epoch_id}")

    writer = stream.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def process_available(
    stream: DataFrame, result: StoredResult, checkpoint: str
) -> DataFrame:
    """Process all data currently available in ``stream`` and return the updated result."""
    start_incremental_query(stream, result, checkpoint).awaitTermination()
    return result.read()
