"""Incrementally maintained results over lines of text."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from keyweave.functions.dates import covers_days, to_utc_date
from keyweave.incremental.batches import collect_epoch_days
from keyweave.operators.keyed import with_share
from keyweave.operators.text import BIGRAM_COLUMNS, bigram_counts, trending_bigrams
from keyweave.sources.stored_table import StoredTable, sum_counts_by_key


class BigramCounts:
    """Cumulative bigram counts over all ingested text."""

    def __init__(self, spark: SparkSession, path: str):
        self._counts = StoredTable(
            spark,
            f"{path}/counts",
            "w1 string, w2 string, n bigint",
            sum_counts_by_key(BIGRAM_COLUMNS),
        )
        self._files = StoredTable(spark, f"{path}/files", "file_name string")

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Add the bigram counts from a batch of lines."""
        self._counts.merge(bigram_counts(batch), batch_id)

    def add_files(self, lines: DataFrame) -> None:
        """Ingest whole files ``(file_name, line)``. Each file is counted once, however often it is submitted.

        File names are recorded first, under a new batch id. If that batch is never committed to the
        counts, the next call rolls back those entries so the files of the failed attempt can be retried.
        """
        last_batch_id = self._files.last_batch_id()
        if last_batch_id and not self._counts.has_batch(last_batch_id):
            self._files.replace(self._files.read(before=last_batch_id))
        new_files = (
            lines.select("file_name")
            .distinct()
            .join(self._files.read(), "file_name", "left_anti")
        )
        if last_batch_id and new_files.isEmpty():
            return
        batch_id = uuid.uuid4().hex
        self._files.merge(new_files, batch_id)
        self.apply(
            lines.join(self._files.read_batch(batch_id), "file_name", "left_semi"),
            batch_id,
        )

    def counts(self) -> DataFrame:
        """Return ``(w1, w2, n)``."""
        return self._counts.read()

    def read(self) -> DataFrame:
        """Return ``(w1, w2, n, freq)``.

        ``freq`` is computed on read because one new bigram changes it for every bigram with the same ``w1``.
        """
        return with_share(self.counts(), ["w1"])


class TrendingBigrams:
    """Each day's top ``n`` bigrams by day-over-day count increase. Late data is always accepted."""

    def __init__(self, spark: SparkSession, path: str, n: int = 10):
        self._n = n
        counts_schema = "written_date date, w1 string, w2 string, n bigint"
        sum_counts = sum_counts_by_key(["written_date", *BIGRAM_COLUMNS])
        self._counts = StoredTable(
            spark, f"{path}/counts", counts_schema, sum_counts, sort_by=["written_date"]
        )
        leaderboard_schema = (
            "written_date date, pos int, w1 string, w2 string, n bigint, rise bigint"
        )
        self._boards = StoredTable(spark, f"{path}/boards", leaderboard_schema)

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Add lines ``(written_at, line)`` and recompute the rankings for each of their days and the following day."""
        if self._boards.has_batch(batch_id):
            return
        dated_lines = batch.filter("written_at IS NOT NULL").withColumn(
            "written_date", to_utc_date("written_at")
        )
        self._counts.merge(bigram_counts(dated_lines, by=["written_date"]), batch_id)

        batch_days = collect_epoch_days(
            self._counts.read_batch(batch_id), "written_date"
        )
        is_affected_day = covers_days(
            "written_date", (day + offset for day in batch_days for offset in (0, 1))
        )
        is_input_day = covers_days(
            "written_date",
            (day + offset for day in batch_days for offset in (-1, 0, 1)),
        )
        updated_rankings = trending_bigrams(
            self._counts.read_uncombined().filter(is_input_day), self._n
        ).filter(is_affected_day)
        self._boards.replace(
            self._boards.read().filter(~is_affected_day).unionByName(updated_rankings),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return ``(written_date, pos, w1, w2, n, rise)``."""
        return self._boards.read()
