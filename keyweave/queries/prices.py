"""Queries on the ``prices`` table. A company's quotes are ordered by date, then quote id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.functions.dates import to_utc_date
from keyweave.incremental.batches import split_by_arrival
from keyweave.incremental.prices import DailyCloses, MovingAverages
from keyweave.jobs import exports
from keyweave.operators import keyed, prices, series
from keyweave.operators.prices import COMPANY_DAY_KEYS, TIME_ORDER
from keyweave.plans.scratch import scratch_path
from keyweave.queries.inputs import QUOTES_CTE
from keyweave.sources.tables import read_table, table_path


def _read_finite_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return prices.filter_finite_quotes(read_table(spark, sf_dir, "prices"))


def _read_positive_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return prices.filter_positive_quotes(read_table(spark, sf_dir, "prices"))


def _read_daily_closes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return prices.daily_closes(_read_positive_quotes(spark, sf_dir))


def series_sort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the quotes so that each company's history is in a single file, sorted by time."""
    return exports.series_sort(
        spark, table_path(sf_dir, "prices"), scratch_path(spark, "price-histories")
    )


SERIES_SORT_SQL = """
SELECT quote_id, company, trade_date, price,
       row_number() OVER (PARTITION BY company ORDER BY trade_date NULLS LAST, quote_id) AS pos
FROM (SELECT DISTINCT * FROM prices WHERE company IS NOT NULL)"""


def moving_sum_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each company's two-quote moving sum and count of prices, keeping quotes with a null price."""
    quotes = prices.filter_dated_quotes(read_table(spark, sf_dir, "prices"))
    return series.moving_sum_count(
        quotes, ["company"], TIME_ORDER, "price", distinct=True
    ).drop("trade_date", "price")


MOVING_SUM_COUNT_SQL = f"""WITH {QUOTES_CTE}
SELECT quote_id, company, sum(price) OVER w AS total, count(price) OVER w AS n FROM dated
WINDOW w AS (PARTITION BY company ORDER BY trade_date, quote_id ROWS 1 PRECEDING)"""


def sum_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the two-quote moving averages by company and date."""
    averages = series.moving_average(
        _read_finite_quotes(spark, sf_dir),
        ["company"],
        TIME_ORDER,
        "price",
        distinct=True,
    )
    return keyed.sum_by_key(averages, COMPANY_DAY_KEYS, "mean")


SUM_BY_KEY_SQL = f"""WITH {QUOTES_CTE}
SELECT company, trade_date, count(*) AS n, sum(mean) AS total FROM means GROUP BY ALL"""


def moving_average_unkeyed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the two-quote moving average over all quotes as one series, with no reset between companies."""
    averages = series.moving_average(
        _read_finite_quotes(spark, sf_dir),
        [],
        ["company", *TIME_ORDER],
        "price",
        distinct=True,
    )
    return averages.drop("trade_date", "price")


MOVING_AVERAGE_UNKEYED_SQL = f"""WITH {QUOTES_CTE}
SELECT quote_id, company, avg(price) OVER (ORDER BY company, trade_date, quote_id ROWS 1 PRECEDING) AS mean
FROM finite"""


def moving_average_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each company's mean, minimum and maximum price over a 200-quote moving window."""
    window_stats = series.moving_range(
        _read_finite_quotes(spark, sf_dir),
        ["company"],
        TIME_ORDER,
        "price",
        size=200,
        distinct=True,
    )
    return window_stats.drop("trade_date", "price")


MOVING_AVERAGE_WIDE_SQL = f"""WITH {QUOTES_CTE}
SELECT quote_id, company, count(*) OVER w AS n, avg(price) OVER w AS mean,
       min(price) OVER w AS low, max(price) OVER w AS high
FROM finite WINDOW w AS (PARTITION BY company ORDER BY trade_date, quote_id ROWS 199 PRECEDING)"""


def moving_average_by_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each company's mean price over the trailing 30 calendar days."""
    return prices.mean_over_days(_read_finite_quotes(spark, sf_dir))


MOVING_AVERAGE_BY_DAYS_SQL = f"""WITH {QUOTES_CTE}
SELECT d.company, d.trade_date, count(*) AS n, avg(price) AS mean
FROM (SELECT DISTINCT company, trade_date FROM finite) d
JOIN finite q ON q.company = d.company AND q.trade_date BETWEEN d.trade_date - 29 AND d.trade_date
GROUP BY ALL"""


def exponential_moving_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exponential moving average (alpha = 0.1) over each company's full price history."""
    quotes = _read_positive_quotes(spark, sf_dir)
    smoothed = series.exponential_moving_average(
        quotes, ["company"], TIME_ORDER, "price", alpha=0.1, distinct=True
    )
    return smoothed.drop("trade_date", "price")


EXPONENTIAL_MOVING_AVERAGE_SQL = f"""WITH RECURSIVE {QUOTES_CTE},
placed AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY company ORDER BY trade_date, quote_id) AS pos FROM positive),
smoothed AS (
    SELECT quote_id, company, pos, price AS ema FROM placed WHERE pos = 1
    UNION ALL
    SELECT q.quote_id, q.company, q.pos, 0.1 * q.price + 0.9 * s.ema
    FROM smoothed s JOIN placed q ON q.company = s.company AND q.pos = s.pos + 1)
SELECT quote_id, company, ema FROM smoothed"""


def moving_average_crossovers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the dates on which a company's 5-close moving average crosses its 20-close moving average."""
    return prices.detect_crossovers(_read_daily_closes(spark, sf_dir))


MOVING_AVERAGE_CROSSOVERS_SQL = f"""WITH {QUOTES_CTE},
states AS (
    SELECT company, trade_date, avg(close_price) OVER (w ROWS 4 PRECEDING) AS short_mean,
           avg(close_price) OVER (w ROWS 19 PRECEDING) AS long_mean,
           if(short_mean > long_mean * 1.000000001, 'up', 'down') AS direction
    FROM closes WINDOW w AS (PARTITION BY company ORDER BY trade_date) QUALIFY row_number() OVER w >= 20)
SELECT company, trade_date, direction, short_mean, long_mean FROM states
QUALIFY direction <> lag(direction) OVER (PARTITION BY company ORDER BY trade_date)"""


def moving_average_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill stored moving averages with quotes received after their trade date; return the affected rows."""
    quotes = read_table(spark, sf_dir, "prices")
    is_late = to_utc_date("received_at") > F.col("trade_date")
    averages = MovingAverages(spark, scratch_path(spark, "moving-means"))
    averages.apply(quotes.filter(~is_late), "on-time")
    averages.apply(quotes.filter(is_late), "late")
    return averages.revisions("late")


MOVING_AVERAGE_BACKFILL_SQL = f"""WITH {QUOTES_CTE},
flagged AS (SELECT *, make_timestamp(epoch_us(received_at))::DATE > trade_date AS is_late FROM means),
on_time AS (
    SELECT quote_id, avg(price) OVER (PARTITION BY company ORDER BY trade_date, quote_id ROWS 1 PRECEDING) AS old_mean
    FROM flagged WHERE NOT is_late)
SELECT quote_id, company, old_mean, mean AS new_mean FROM flagged LEFT JOIN on_time USING (quote_id)
QUALIFY is_late OR lag(is_late) OVER (PARTITION BY company ORDER BY trade_date, quote_id)"""


def daily_price_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each company's daily OHLC bars and mean price."""
    return prices.daily_bars(_read_positive_quotes(spark, sf_dir))


DAILY_PRICE_BARS_SQL = f"""WITH {QUOTES_CTE}
SELECT company, trade_date, arg_min(price, quote_id) AS open_price, max(price) AS high, min(price) AS low,
       arg_max(price, quote_id) AS close_price, avg(price) AS mean, count(*) AS n
FROM positive GROUP BY ALL"""


def daily_close_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert batches of quotes, in arrival order, into a stored table of closing prices."""
    closes = DailyCloses(spark, scratch_path(spark, "daily-closes"))
    for batch_index, batch in enumerate(
        split_by_arrival(read_table(spark, sf_dir, "prices"), "received_at")
    ):
        closes.apply(batch, f"batch-{batch_index}")
    return closes.read()


DAILY_CLOSE_UPSERT_SQL = f"""WITH {QUOTES_CTE}
SELECT company, trade_date, quote_id, price AS close_price, make_timestamp(epoch_us(received_at)) AS received_at
FROM positive QUALIFY quote_id = max(quote_id) OVER (PARTITION BY company, trade_date)"""


def daily_close_filled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align all companies to one trading calendar, forward-filling the close on missing market days."""
    return prices.forward_fill_market_days(_read_daily_closes(spark, sf_dir))


DAILY_CLOSE_FILLED_SQL = f"""WITH {QUOTES_CTE},
grid AS (
    SELECT company, trade_date
    FROM (SELECT company, min(trade_date) AS first_date, max(trade_date) AS last_date FROM closes GROUP BY ALL)
    JOIN (SELECT DISTINCT trade_date FROM closes) ON trade_date BETWEEN first_date AND last_date)
SELECT g.company, g.trade_date, c.trade_date AS close_date, close_price
FROM grid g ASOF JOIN closes c ON c.company = g.company AND g.trade_date >= c.trade_date"""


def company_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each company's daily return volatility, market beta and maximum drawdown."""
    return prices.company_risk(_read_daily_closes(spark, sf_dir))


COMPANY_RISK_SQL = f"""WITH {QUOTES_CTE},
days AS (
    SELECT company, trade_date, 1 - close_price / max(close_price) OVER w AS fall,
           if(day - lag(day) OVER w = 1, ln(close_price / lag(close_price) OVER w), NULL) AS own
    FROM (SELECT *, dense_rank() OVER (ORDER BY trade_date) AS day FROM closes)
    WINDOW w AS (PARTITION BY company ORDER BY trade_date))
SELECT company, count(own) AS n, stddev_samp(own) AS volatility,
       if(max(market) - min(market) >= 0.000001, regr_slope(own, market), NULL) AS beta, max(fall) AS drawdown
FROM (SELECT *, if(own IS NULL, NULL, avg(own) OVER (PARTITION BY trade_date)) AS market FROM days) GROUP BY company"""


def trading_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps of five or more market days without a close, during which a company's moving averages go stale."""
    return prices.trading_gaps(_read_daily_closes(spark, sf_dir))


TRADING_GAPS_SQL = f"""WITH {QUOTES_CTE},
steps AS (
    SELECT company, trade_date AS last_date, lead(trade_date) OVER w AS next_date,
           lead(close_price) OVER w / close_price AS ratio
    FROM closes WINDOW w AS (PARTITION BY company ORDER BY trade_date))
SELECT company, last_date, next_date, count(*)::INT AS missed_days, ratio
FROM steps JOIN (SELECT DISTINCT trade_date FROM closes) ON trade_date > last_date AND trade_date < next_date
GROUP BY ALL HAVING count(*) >= 5"""


def top_daily_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten companies with the highest close-to-close return on each date."""
    return prices.top_movers(_read_daily_closes(spark, sf_dir))


TOP_DAILY_MOVERS_SQL = f"""WITH {QUOTES_CTE},
moves AS (
    SELECT *, close_price / lag(close_price) OVER (PARTITION BY company ORDER BY trade_date) AS ratio FROM closes)
SELECT trade_date, row_number() OVER (PARTITION BY trade_date ORDER BY ratio DESC, company)::INT AS pos,
       company, close_price, ratio
FROM moves WHERE ratio IS NOT NULL QUALIFY pos <= 10"""


def lowest_prices_per_company(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each company's ten lowest distinct prices, with the earliest quote at each price."""
    return prices.lowest_prices(_read_positive_quotes(spark, sf_dir))


LOWEST_PRICES_PER_COMPANY_SQL = f"""WITH {QUOTES_CTE}
SELECT company, dense_rank() OVER (PARTITION BY company ORDER BY price)::INT AS pos, price, trade_date, quote_id
FROM positive
QUALIFY pos <= 10 AND row_number() OVER (PARTITION BY company, price ORDER BY trade_date, quote_id) = 1"""


def price_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find quotes priced above twice, or below half, the median of the company's preceding nine quotes."""
    return prices.detect_spikes(_read_finite_quotes(spark, sf_dir))


PRICE_SPIKES_SQL = f"""WITH {QUOTES_CTE},
framed AS (
    SELECT *, list(price) OVER w AS earlier FROM finite
    WINDOW w AS (PARTITION BY company ORDER BY trade_date, quote_id ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING))
SELECT quote_id, company, trade_date, price, list_sort(earlier)[5] AS median_before FROM framed
WHERE len(earlier) = 9 AND (price > 2 * median_before OR price < median_before / 2)"""


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each company's median price and its 5th and 95th percentiles."""
    return prices.approx_quantiles(_read_finite_quotes(spark, sf_dir))


def price_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each company's next close by linear regression on the mean of the previous two closes."""
    return prices.forecast_next_close(_read_daily_closes(spark, sf_dir))


PRICE_FORECAST_SQL = f"""WITH {QUOTES_CTE},
samples AS (
    SELECT company, trade_date, close_price AS y, (lag(y) OVER w + lag(y, 2) OVER w) / 2 AS x,
           (y + lag(y) OVER w) / 2 AS next_x
    FROM closes WINDOW w AS (PARTITION BY company ORDER BY trade_date))
SELECT company, count(x) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       intercept + slope * arg_max(next_x, trade_date) AS forecast
FROM samples GROUP BY company HAVING n >= 10 AND max(x) > 1.001 * min(x)"""


def price_forecast_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a walk-forward backtest per company, comparing forecast error with a naive last-close baseline."""
    return prices.backtest_forecast(_read_daily_closes(spark, sf_dir))


PRICE_FORECAST_BACKTEST_SQL = f"""WITH {QUOTES_CTE},
samples AS (
    SELECT company, trade_date, close_price AS y, lag(y) OVER w AS previous, (previous + lag(y, 2) OVER w) / 2 AS x
    FROM closes WINDOW w AS (PARTITION BY company ORDER BY trade_date)),
predicted AS (
    SELECT s.company, s.trade_date, s.y, s.previous, regr_intercept(p.y, p.x) + regr_slope(p.y, p.x) * s.x AS forecast
    FROM samples s JOIN samples p ON p.company = s.company AND p.trade_date < s.trade_date
    GROUP BY s.company, s.trade_date, s.y, s.previous, s.x HAVING count(p.x) >= 10 AND max(p.x) > min(p.x) * 1.001)
SELECT company, count(*) AS n, avg(abs(forecast - y)) AS forecast_error, avg(abs(previous - y)) AS naive_error
FROM predicted GROUP BY company"""
