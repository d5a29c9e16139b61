"""Reports on quotes ``(quote_id, company, trade_date, price)``. Duplicate rows are counted once.

Daily reports first aggregate the quotes to one row per company and date, so window sizes are
bounded by the number of dates regardless of a company's quote volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keyweave.functions.ordering import descending
from keyweave.operators.ranking import first_n
from keyweave.operators.series import preceding_median
from keyweave.plans.scratch import materialize

QUOTE_COLUMNS = ["quote_id", "company", "trade_date", "price"]
TIME_ORDER = ["trade_date", "quote_id"]
COMPANY_DAY_KEYS = ["company", "trade_date"]

# Floating-point tolerance: rounding differences between two means of the same prices are not a crossover.
CROSSOVER_MARGIN = 1.000000001
# Minimum range of market returns needed to estimate a regression slope.
MIN_MARKET_SPAN = 0.000001
# A regression needs at least this many samples, and its largest input must exceed the smallest by this factor.
MIN_FORECAST_SAMPLES = 10
MIN_FORECAST_SPREAD = 1.001
_IS_VALID_FIT_SQL = (
    f"n >= {MIN_FORECAST_SAMPLES} AND high > low * {MIN_FORECAST_SPREAD}D"
)


def filter_dated_quotes(prices: DataFrame, *extra_columns: str) -> DataFrame:
    """Return quotes with a non-null company and date, selecting the quote columns and ``extra_columns``."""
    return prices.select(*QUOTE_COLUMNS, *extra_columns).filter(
        "company IS NOT NULL AND trade_date IS NOT NULL"
    )


def filter_finite_quotes(prices: DataFrame, *extra_columns: str) -> DataFrame:
    """Return dated quotes whose price is not null, NaN or infinite."""
    return filter_dated_quotes(prices, *extra_columns).filter(
        F.abs("price") < float("inf")
    )


def filter_positive_quotes(prices: DataFrame, *extra_columns: str) -> DataFrame:
    """Return dated quotes with a finite, positive price."""
    return filter_finite_quotes(prices, *extra_columns).filter("price > 0")


def daily_closes(quotes: DataFrame) -> DataFrame:
    """Return the price of each company's last quote per day as ``(company, trade_date, close_price)``."""
    return quotes.groupBy(*COMPANY_DAY_KEYS).agg(
        F.max_by("price", "quote_id").alias("close_price")
    )


def daily_bars(quotes: DataFrame) -> DataFrame:
    """Return daily OHLC bars per company, with the mean price and quote count."""
    grouped = quotes.distinct().groupBy(*COMPANY_DAY_KEYS)
    return grouped.agg(
        F.min_by("price", "quote_id").alias("open_price"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "quote_id").alias("close_price"),
        F.avg("price").alias("mean"),
        F.count("*").alias("n"),
    )


def mean_over_days(quotes: DataFrame, days: int = 30) -> DataFrame:
    """Return ``(company, trade_date, n, mean)`` over all quotes in a trailing window of ``days`` calendar days."""
    if days < 1:
        raise ValueError(f"the number of days must be at least 1, not {days}")
    frame = (
        Window.partitionBy("company")
        .orderBy(F.unix_date("trade_date"))
        .rangeBetween(1 - days, 0)
    )
    daily = (
        quotes.distinct()
        .groupBy(*COMPANY_DAY_KEYS)
        .agg(F.count("*").alias("quotes"), F.sum("price").alias("total"))
    )
    n = F.sum("quotes").over(frame)
    return daily.select(
        *COMPANY_DAY_KEYS, n.alias("n"), (F.sum("total").over(frame) / n).alias("mean")
    )


def lowest_prices(quotes: DataFrame, n: int = 10) -> DataFrame:
    """Return each company's ``n`` lowest distinct prices, with the earliest quote at each price."""
    earliest_quotes = quotes.groupBy("company", "price").agg(
        F.min(F.struct(*TIME_ORDER)).alias("first")
    )
    return first_n(earliest_quotes, ["company"], ["price"], n).select(
        "company", "pos", "price", "first.*"
    )


def detect_spikes(quotes: DataFrame, size: int = 9, factor: float = 2.0) -> DataFrame:
    """Return quotes more than ``factor`` times above or below the median of the preceding ``size`` quotes."""
    price = F.col("price")
    median = F.col("median_before")
    with_median = preceding_median(
        quotes, ["company"], TIME_ORDER, "price", size, distinct=True
    )
    return with_median.filter((price > median * factor) | (price < median / factor))


def approx_quantiles(quotes: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return ``(company, n, p05, p50, p95)`` from mergeable sketches, with rank error at most ``n / accuracy``."""
    quantiles = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy).alias("q")
    summary = (
        quotes.distinct().groupBy("company").agg(F.count("*").alias("n"), quantiles)
    )
    return summary.selectExpr(
        "company", "n", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
    )


def detect_crossovers(
    closes: DataFrame, short_size: int = 5, long_size: int = 20
) -> DataFrame:
    """Return the days on which the moving averages over ``short_size`` and ``long_size`` closes cross."""
    if not 1 <= short_size < long_size:
        raise ValueError(
            f"the windows must satisfy 1 <= short < long, not {short_size} and {long_size}"
        )
    window = _company_history_window()
    is_above = F.col("short_mean") > F.col("long_mean") * CROSSOVER_MARGIN
    return (
        closes.withColumn(
            "short_mean",
            F.avg("close_price").over(window.rowsBetween(1 - short_size, 0)),
        )
        .withColumn(
            "long_mean", F.avg("close_price").over(window.rowsBetween(1 - long_size, 0))
        )
        .withColumn("above", F.when(F.row_number().over(window) >= long_size, is_above))
        .withColumn("was_above", F.lag("above").over(window))
        .filter("above != was_above")
        .selectExpr(
            *COMPANY_DAY_KEYS,
            "if(above, 'up', 'down') AS direction",
            "short_mean",
            "long_mean",
        )
    )


def top_movers(closes: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` companies per date by ``ratio`` of close to previous close."""
    ratios = closes.withColumn(
        "ratio",
        F.col("close_price") / F.lag("close_price").over(_company_history_window()),
    )
    ranked = first_n(
        ratios.filter("ratio IS NOT NULL"),
        ["trade_date"],
        [descending("ratio"), "company"],
        n,
    )
    return ranked.select("trade_date", "pos", "company", "close_price", "ratio")


def forward_fill_market_days(closes: DataFrame) -> DataFrame:
    """Forward-fill each close up to the company's next one, over the days on which only other companies traded."""
    calendar = _build_market_calendar(closes)
    last_day = F.coalesce(F.lead("day").over(_company_history_window()) - 1, "day")
    return (
        closes.join(calendar, "trade_date")
        .withColumn("last_day", last_day)
        .selectExpr(
            "company",
            "trade_date AS close_date",
            "close_price",
            "explode(sequence(day, last_day)) AS day",
        )
        .join(calendar, "day")
        .select(*COMPANY_DAY_KEYS, "close_date", "close_price")
    )


def company_risk(closes: DataFrame) -> DataFrame:
    """Return ``(company, n, volatility, beta, drawdown)`` from ``n`` log returns between consecutive market days.

    ``beta`` is their regression slope on the mean return of all companies, and ``drawdown`` is the maximum drawdown.
    """
    window = _company_history_window()
    is_next_day = F.col("day") - F.lag("day").over(window) == 1
    returns = closes.join(_build_market_calendar(closes), "trade_date").select(
        *COMPANY_DAY_KEYS,
        F.when(
            is_next_day, F.ln(F.col("close_price") / F.lag("close_price").over(window))
        ).alias("own"),
        (1 - F.col("close_price") / F.max("close_price").over(window)).alias("fall"),
    )
    returns = materialize(returns, "returns")
    # Small enough to broadcast: one row per market day.
    market_returns = F.broadcast(
        returns.groupBy("trade_date").agg(F.avg("own").alias("market"))
    )
    joined = returns.join(market_returns, "trade_date").withColumn(
        "market", F.expr("nvl2(own, market, NULL)")
    )
    return joined.groupBy("company").agg(
        F.count("own").alias("n"),
        F.stddev_samp("own").alias("volatility"),
        F.when(
            F.max("market") - F.min("market") >= MIN_MARKET_SPAN,
            F.regr_slope("own", "market"),
        ).alias("beta"),
        F.max("fall").alias("drawdown"),
    )


def trading_gaps(closes: DataFrame, min_days: int = 5) -> DataFrame:
    """Return ``(company, last_date, next_date, missed_days, ratio)`` for gaps of at least ``min_days`` market days.

    ``ratio`` is the close after the gap divided by the close before it.
    """
    window = _company_history_window()
    gaps = closes.join(_build_market_calendar(closes), "trade_date").select(
        "company",
        F.col("trade_date").alias("last_date"),
        F.lead("trade_date").over(window).alias("next_date"),
        (F.lead("day").over(window) - F.col("day") - 1).alias("missed_days"),
        (F.lead("close_price").over(window) / F.col("close_price")).alias("ratio"),
    )
    return gaps.filter(F.col("missed_days") >= min_days)


def forecast_next_close(closes: DataFrame) -> DataFrame:
    """Regress each company's close on the mean of its two preceding closes, and predict the next close."""
    aggregates = [agg.alias(name) for name, agg in _regression_aggregates().items()]
    fits = (
        _with_forecast_features(closes)
        .groupBy("company")
        .agg(*aggregates, F.max_by("mean", "trade_date").alias("x"))
    )
    return fits.filter(_IS_VALID_FIT_SQL).selectExpr(
        "company", "n", "slope", "intercept", "intercept + slope * x AS forecast"
    )


def backtest_forecast(closes: DataFrame) -> DataFrame:
    """Backtest ``forecast_next_close`` on ``n`` past days, returning ``(company, n, forecast_error, naive_error)``.

    Each close is predicted by a regression fitted only to earlier closes. The errors are the mean
    absolute errors of that prediction and of a naive baseline that repeats the previous close.
    """
    training_frame = _company_history_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    aggregates = {
        name: agg.over(training_frame) for name, agg in _regression_aggregates().items()
    }
    fits = (
        _with_forecast_features(closes)
        .withColumns(aggregates)
        .filter(_IS_VALID_FIT_SQL)
    )
    return fits.groupBy("company").agg(
        F.count("*").alias("n"),
        F.expr("avg(abs(intercept + slope * x - close_price)) AS forecast_error"),
        F.expr("avg(abs(previous - close_price)) AS naive_error"),
    )


def _with_forecast_features(closes: DataFrame) -> DataFrame:
    """Add the ``previous`` close, the ``mean`` of the previous and current closes, and the lagged mean ``x``."""
    return (
        closes.withColumn(
            "previous", F.lag("close_price").over(_company_history_window())
        )
        .withColumn("mean", F.expr("(close_price + previous) / 2"))
        .withColumn("x", F.lag("mean").over(_company_history_window()))
    )


def _regression_aggregates() -> dict[str, Column]:
    return {
        "n": F.count("x"),
        "slope": F.regr_slope("close_price", "x"),
        "intercept": F.regr_intercept("close_price", "x"),
        "low": F.min("x"),
        "high": F.max("x"),
    }


def _build_market_calendar(closes: DataFrame) -> DataFrame:
    """Return the dates on which any company has a close, numbered in order, as ``(trade_date, day)``."""
    # Referencing the price lets this branch reuse the shuffle that produced the closes, avoiding a second scan.
    dates = (
        closes.groupBy("trade_date")
        .agg(F.count("close_price").alias("n"))
        .filter("n > 0")
        .drop("n")
    )
    # One row per date keeps both the unpartitioned window and the broadcast small.
    return F.broadcast(
        dates.withColumn("day", F.row_number().over(Window.orderBy("trade_date")))
    )


def _company_history_window() -> WindowSpec:
    return Window.partitionBy("company").orderBy("trade_date")
