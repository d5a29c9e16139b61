"""Incrementally maintained results over person records."""

from pyspark.sql import DataFrame, SparkSession

from keyweave.operators.people import age_boards
from keyweave.sources.stored_table import StoredTable


class AgeLeaderboards:
    """Leaderboards of the ``n`` oldest people and the ``n`` smallest distinct ages.

    An evicted record can never re-enter a leaderboard, so the leaderboards are the only state needed.
    """

    def __init__(self, spark: SparkSession, path: str, n: int = 10):
        self._n = n
        schema = (
            "board string, pos int, person_id bigint, name string, age int, sex string"
        )
        self._table = StoredTable(spark, path, schema)

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Recompute the leaderboards from their current entries and a batch of person records."""
        current_entries = self._table.read().drop("board", "pos")
        self._table.replace(
            age_boards(
                current_entries.union(batch.select(*current_entries.columns)), self._n
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """``(board, pos, person_id, name, age, sex)``."""
        return self._table.read()
