"""Jobs that process price files with unordered ``company,yyyy-MM-dd,price`` lines."""

from pyspark.sql import DataFrame, SparkSession

from keyweave.operators import series
from keyweave.sources.formats import read_series
from keyweave.sources.quarantine import materialize_and_quarantine


def moving_average(
    spark: SparkSession,
    pattern: str,
    size: int = 2,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute each company's moving average over a trailing window of ``size`` prices.

    Returns ``(company, pos, trade_date, price, mean)``. Prices on the same date are sorted in ascending
    order, so the result does not depend on input order.
    """
    series.validate_frame_size(size)
    prices = materialize_and_quarantine(
        read_series(spark, pattern).drop("epoch_ms"), quarantine, strict
    )
    averages = series.moving_average(
        prices, ["company"], ["trade_date", "price", "serial"], "price", size, pos="pos"
    )
    return averages.select("company", "pos", "trade_date", "price", "mean")
