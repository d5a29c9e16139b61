"""Incremental state for iterative jobs in which each iteration updates few keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyweave.plans.scratch import scratch_path
from keyweave.plans.skew import optimizer_barrier, lookup
from keyweave.sources.stored_table import StoredTable, Transform


class KeyedAppendLog:
    """An append-only log of keyed entries in a scratch table. ``combine`` aggregates entries during compaction.

    Each iteration processes only the keys in the latest batch. Once there are few enough, Spark
    broadcasts them, and entries for unchanged keys are neither shuffled nor rewritten.
    """

    def __init__(
        self,
        label: str,
        keys: Sequence[str],
        initial_entries: DataFrame,
        combine: Transform,
    ):
        spark = initial_entries.sparkSession
        self._keys = list(keys)
        self._table = StoredTable(
            spark, scratch_path(spark, label), initial_entries.schema, combine
        )
        self.steps = 0
        self.add(initial_entries)

    def add(self, entries: DataFrame) -> None:
        """Append one iteration's entries and expose them as the latest batch, ``news``."""
        self._earlier = self._table.read_uncombined()
        self.steps += 1
        self._table.merge(entries, str(self.steps))
        self.news = self._table.read_batch(str(self.steps))

    def concerned(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys appear in the latest batch."""
        return optimizer_barrier(
            lookup(
                df, self.news.select(*self._keys).distinct(), self._keys, "left_semi"
            )
        )

    def open_entries(self) -> DataFrame:
        """Return all entries for the keys in the latest batch, with ``is_news`` flagging that batch's entries."""
        previous_entries = self.concerned(self._earlier).withColumn(
            "is_news", F.lit(False)
        )
        return previous_entries.unionByName(
            self.news.withColumn("is_news", F.lit(True))
        )

    def balance(self, key_filter: Transform | None = None) -> DataFrame:
        """Return the combined entries for all keys, or only for those selected by ``key_filter``."""
        return self._table.read(key_filter)
