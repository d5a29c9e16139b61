"""Incrementally maintained results over price lines and quotes, which may be late or duplicated."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyweave.functions.dates import covers_days
from keyweave.incremental.batches import collect_epoch_days
from keyweave.operators.keyed import count_by_key
from keyweave.operators.prices import (
    COMPANY_DAY_KEYS,
    QUOTE_COLUMNS,
    TIME_ORDER,
    filter_finite_quotes,
    filter_positive_quotes,
)
from keyweave.operators.series import (
    moving_aggregates,
    moving_average,
    validate_frame_size,
)
from keyweave.plans.scratch import LoopState
from keyweave.plans.slicing import RowStatsObserver, Measured
from keyweave.sources.formats import parse_series
from keyweave.sources.quarantine import malformed_lines, quarantine_table, valid_lines
from keyweave.sources.stored_table import StoredTable, upsert_by_key


class PriceLoader:
    """Loader that appends valid price lines ``(file_name, line)`` to a typed table and quarantines the rest."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "file_name string, company string, trade_date date, price double"
        self.prices = StoredTable(spark, f"{path}/prices", schema)
        self.quarantine = quarantine_table(spark, f"{path}/quarantine")
        totals_schema = "file_name string, accepted bigint, rejected bigint, first_date date, last_date date"
        self._totals = StoredTable(
            spark, f"{path}/totals", totals_schema, _aggregate_file_stats
        )
        self._parsed = LoopState("parsed-lines")

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Load a batch of lines and update the per-file totals from the rows that were written."""
        if self._totals.has_batch(batch_id):
            return
        parsed = self._parsed.save(parse_series(batch))
        self.prices.merge(valid_lines(parsed), batch_id)
        self.quarantine.merge(malformed_lines(parsed), batch_id)

        accepted, rejected = (
            table.read_batch(batch_id) for table in (self.prices, self.quarantine)
        )
        line_stats = accepted.unionByName(
            rejected, allowMissingColumns=True
        ).selectExpr(
            "file_name",
            "bigint(status IS NULL) AS accepted",
            "bigint(status IS NOT NULL) AS rejected",
            "trade_date AS first_date",
            "trade_date AS last_date",
        )
        self._totals.merge(_aggregate_file_stats(line_stats), batch_id)

    def read(self) -> DataFrame:
        """Return ``(file_name, accepted, rejected, first_date, last_date)`` for completed batches.

        Only the pre-aggregated totals are read, not the loaded lines.
        """
        return self._totals.read()


def _aggregate_file_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("file_name").agg(
        F.sum("accepted").alias("accepted"),
        F.sum("rejected").alias("rejected"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


class DailyCloses:
    """The closing price per company and date, taken from the quote with the highest id so far."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "company string, trade_date date, quote_id bigint, close_price double, received_at timestamp"
        self._table = StoredTable(spark, path, schema, _get_latest_daily_quotes)

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Upsert a batch of quotes. A late-arriving quote with a lower id does not overwrite the stored close."""
        quotes = filter_positive_quotes(batch, "received_at").withColumnRenamed(
            "price", "close_price"
        )
        self._table.merge(_get_latest_daily_quotes(quotes), batch_id)

    def read(self) -> DataFrame:
        """Return ``(company, trade_date, quote_id, close_price, received_at)``."""
        return self._table.read()


def _get_latest_daily_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy(*COMPANY_DAY_KEYS).agg(
        F.max("quote_id").alias("quote_id"),
        F.max_by("close_price", "quote_id").alias("close_price"),
        F.max_by("received_at", "quote_id").alias("received_at"),
    )


class MovingAverages:
    """Each quote's moving average over ``size`` quotes, recomputed when a late quote enters its window frame.

    A small index tracks the days on which each company has quotes. A batch uses it to find the days
    adjacent to its own, even across gaps of months, and reads stored quotes for those days only.
    """

    def __init__(self, spark: SparkSession, path: str, size: int = 2):
        validate_frame_size(size)
        self._size = size
        schema = "quote_id bigint, company string, trade_date date, price double, mean double"
        self._means = StoredTable(
            spark,
            f"{path}/means",
            schema,
            upsert_by_key(QUOTE_COLUMNS),
            sort_by=["trade_date"],
        )
        self._days = StoredTable(
            spark, f"{path}/days", "company string, trade_date date", _merge_day_index
        )
        self._near_days = LoopState("near-days")
        self._near_quotes = LoopState("near-quotes")

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Insert moving averages for a batch's new quotes and update those of the quotes that follow them."""
        if self._means.has_batch(batch_id):
            return
        incoming = self._index_days(filter_finite_quotes(batch), batch_id)
        if self._means.last_batch_id():
            means = self._affected_means(incoming, self._stored_near(batch_id))
        else:
            means = moving_average(
                incoming.rows,
                ["company"],
                TIME_ORDER,
                "price",
                self._size,
                distinct=True,
                measured=incoming,
            )
        self._means.merge(means, batch_id)

    def read(self) -> DataFrame:
        """Return ``(quote_id, company, trade_date, mean)``."""
        return self._means.read().drop("price")

    def revisions(self, batch_id: str) -> DataFrame:
        """Return ``(quote_id, company, old_mean, new_mean)`` for the rows that a batch inserted or updated."""
        upserted = self._means.read_batch(batch_id).withColumnRenamed(
            "mean", "new_mean"
        )
        date_filter = covers_days(
            "trade_date", collect_epoch_days(upserted, "trade_date")
        )
        previous = self._means.read(
            lambda rows: rows.filter(date_filter).join(
                upserted, "quote_id", "left_semi"
            ),
            batch_id,
        )
        joined = upserted.join(
            previous.selectExpr("quote_id", "mean AS old_mean"), "quote_id", "left"
        )
        return joined.select("quote_id", "company", "old_mean", "new_mean")

    def _index_days(self, quotes: DataFrame, batch_id: str) -> Measured:
        """Add a batch's days to the index and collect row statistics for its quotes in the same pass."""
        observer = RowStatsObserver(
            _merge_day_index(quotes), ["company"], TIME_ORDER, weight="n"
        )
        if self._days.has_batch(batch_id):
            # An interrupted attempt already updated the index, so run an action just to collect the statistics.
            observer.watched.count()
        else:
            self._days.merge(observer.watched, batch_id)
        return observer.measured(quotes)

    def _affected_means(self, incoming: Measured, existing: Measured) -> DataFrame:
        existing_quotes = existing.rows.withColumn("is_new", F.lit(False))
        incoming_quotes = incoming.rows.withColumn("is_new", F.lit(True))
        deduplicated = (
            existing_quotes.unionByName(incoming_quotes)
            .groupBy(*QUOTE_COLUMNS)
            .agg(F.every("is_new").alias("is_new"))
        )
        aggregates = {"mean": F.avg("price"), "is_affected": F.max("is_new")}
        combined_stats = existing.union(incoming)
        means = moving_aggregates(
            deduplicated,
            ["company"],
            TIME_ORDER,
            aggregates,
            self._size,
            measured=combined_stats,
        )
        return means.filter("is_affected")

    def _stored_near(self, batch_id: str) -> Measured:
        """Read the stored quotes for the batch's days, plus enough days on either side to fill a window frame."""
        batch_days = self._days.read_batch(batch_id)
        stored_days = self._days.read_uncombined(before=batch_id).join(
            batch_days, "company", "left_semi"
        )
        all_days = stored_days.withColumn("has_arrival", F.lit(False)).union(
            batch_days.withColumn("has_arrival", F.lit(True))
        )
        neighbor_window = (
            Window.partitionBy("company")
            .orderBy("trade_date")
            .rowsBetween(1 - self._size, self._size - 1)
        )
        nearby_days = self._near_days.save(
            all_days.groupBy(*COMPANY_DAY_KEYS)
            .agg(
                F.max("has_arrival").alias("has_arrival"),
                F.expr("any(NOT has_arrival) AS is_stored"),
            )
            .withColumn("is_near", F.max("has_arrival").over(neighbor_window))
            .filter("is_near AND is_stored")
            .select(*COMPANY_DAY_KEYS)
        )
        stored_quotes = self._means.read_uncombined().filter(
            covers_days("trade_date", collect_epoch_days(nearby_days, "trade_date"))
        )
        observer = RowStatsObserver(
            stored_quotes.join(nearby_days, COMPANY_DAY_KEYS, "left_semi").select(
                *QUOTE_COLUMNS
            ),
            ["company"],
            TIME_ORDER,
        )
        return observer.measured(self._near_quotes.save(observer.watched))


def _merge_day_index(rows: DataFrame) -> DataFrame:
    return count_by_key(rows, COMPANY_DAY_KEYS)
