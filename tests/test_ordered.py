"""Test row numbering, sorting and trailing window frames on sliced groups against plain Python references."""

import math
import random
from collections import defaultdict
from pathlib import Path
from statistics import median_low
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyweave.functions.ordering import descending, to_sort_columns
from keyweave.operators import keyed, ranking, series
from keyweave.queries import people, prices
from tests.compare import assert_rows_equal

SCHEMA = "key string, t int, value double"


def make_random_series():
    rng = random.Random(0)
    keys = ["hot"] * 6 + [None] * 3 + ["warm"]
    return [
        (rng.choice([*keys, f"rare{t}"]), t, float(rng.randint(1, 99)))
        for t in range(400)
    ]


def with_history(rows):
    """Yield each row with the values for its key up to and including that row."""
    values_by_key = defaultdict(list)
    for key, t, value in rows:
        values_by_key[key].append(value)
        yield (key, t, value), list(values_by_key[key])


def read_files_in_name_order(df):
    return [
        pq.read_table(Path(urlparse(file).path)).to_pylist()
        for file in sorted(df.inputFiles())
    ]


@pytest.mark.parametrize("size", [1, 2, 7, 45, 200])
def test_window_frames_span_any_number_of_slices(spark, every_key_hot, size):
    rows = make_random_series()
    frames = [(row, history[-size:]) for row, history in with_history(rows)]
    df_with_duplicates = spark.createDataFrame(rows + rows[::3], SCHEMA)
    result = series.moving_range(
        df_with_duplicates, ["key"], ["t"], "value", size, distinct=True
    )
    assert_rows_equal(
        result,
        [
            (*row, len(frame), sum(frame) / len(frame), min(frame), max(frame))
            for row, frame in frames
        ],
    )


def test_huge_value_causes_no_precision_loss_after_leaving_frame(spark):
    df = spark.createDataFrame(
        [("k", t, 1e300 if t == 5 else 0.25) for t in range(260)], SCHEMA
    )
    means = series.moving_average(df, ["key"], ["t"], "value", size=200).filter(
        "t >= 205"
    )
    assert_rows_equal(means.select("mean"), [(0.25,)] * 55)


@pytest.mark.parametrize(
    ("values", "means"),
    [
        ([math.nan, 2.0, 4.0], [math.nan, math.nan, 3.0]),
        ([10.0, None, None, 30.0], [10.0, 10.0, None, 30.0]),
    ],
)
def test_nan_and_null_affect_only_frames_containing_them(spark, values, means):
    df = spark.createDataFrame(
        [("k", t, value) for t, value in enumerate(values)], SCHEMA
    )
    assert_rows_equal(
        series.moving_average(df, ["key"], ["t"], "value").select("t", "mean"),
        enumerate(means),
    )


def test_wide_frames_match_native_window_for_null_and_nan(spark, every_key_hot):
    value_expr = "CASE WHEN id BETWEEN 50 AND 99 OR id % 7 = 0 THEN NULL WHEN id = 150 THEN double('NaN') ELSE id END"
    df = spark.range(400).selectExpr("id", f"{value_expr} AS value")
    window = Window.orderBy("id").rowsBetween(-24, 0)
    expected = df.withColumns(
        {
            name: agg_func("value").over(window)
            for name, agg_func in series.AGGREGATE_FUNCTIONS.items()
        }
    )
    assert_rows_equal(
        series.moving_statistics(
            df, [], ["id"], "value", list(series.AGGREGATE_FUNCTIONS), 25
        ),
        expected,
    )


def test_window_frames_handle_invalid_utf8_sort_keys(spark, every_key_hot):
    # Synthetic test data: every other name ends in a byte that is not valid UTF-8.
    df = spark.range(500).selectExpr(
        "id", "concat(lpad(id, 3, '0'), if(id % 2 = 0, string(X'FF'), '')) AS name"
    )
    means = series.moving_average(df, [], ["name"], "id").drop("name")
    assert_rows_equal(
        means, [(row_id, max(row_id - 0.5, 0.0)) for row_id in range(500)]
    )


def test_sum_by_key_sums_moving_averages_per_day(spark):
    df = spark.createDataFrame([("k", 1, 10.0), ("k", 2, 20.0), ("k", 2, 40.0)], SCHEMA)
    means = series.moving_average(df, ["key"], ["t", "value"], "value")
    assert_rows_equal(
        keyed.sum_by_key(means, ["t"], "mean"), [(1, 1, 10.0), (2, 2, 45.0)]
    )


def test_preceding_median(spark, every_key_hot):
    rows = make_random_series()
    expected = [
        (*row, median_low(history[-5:-1]) if len(history) > 4 else None)
        for row, history in with_history(rows)
    ]
    assert_rows_equal(
        series.preceding_median(
            spark.createDataFrame(rows, SCHEMA), ["key"], ["t"], "value", 4
        ),
        expected,
    )


def reference_ema(rows, alpha):
    ema_by_key = {}
    for key, t, value in rows:
        ema_by_key[key] = alpha * value + (1 - alpha) * ema_by_key.get(key, value)
        yield key, t, value, ema_by_key[key]


@pytest.mark.parametrize("alpha", [0.001, 0.1, 1.0])
def test_ema_carries_state_across_slices(spark, every_key_hot, alpha):
    rows = make_random_series()
    result = series.exponential_moving_average(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["t"], "value", alpha
    )
    assert_rows_equal(result, reference_ema(rows, alpha))


def test_ema_does_not_truncate_history(spark):
    rows = [("k", t, 1e300 if t == 0 else 1.0) for t in range(12_000)]
    result = series.exponential_moving_average(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["t"], "value", 0.1
    )
    assert_rows_equal(result, reference_ema(rows, 0.1))


@pytest.mark.parametrize("keys", [[], ["key"], ["key", "flag"]])
def test_row_number_matches_native_window_for_edge_case_sort_keys(
    spark, every_key_hot, keys
):
    df = spark.range(600).selectExpr(
        "id",
        "nullif(id % 2, 0) AS key",
        "id % 17 = 0 AS flag",
        r"element_at(array('a', NULL, '', 'é\"\\', '😀'), int(id % 5) + 1) AS name",
        "element_at(array(0D, -1D, double('NaN'), NULL, double('inf'), double('-inf'), 1e-300), int(id % 7) + 1) AS x",
        "timestamp_micros(id % 3) AS moment",
    )
    order = [descending("name"), "x", descending("moment"), "id"]
    expected_pos = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*to_sort_columns(order))
    )
    assert_rows_equal(
        ranking.with_row_number(df, keys, order), df.withColumn("pos", expected_pos)
    )


def test_deduplicate_by_key_is_idempotent(spark):
    deduplicated_df = ranking.distinct_by(
        spark.createDataFrame(make_random_series(), SCHEMA), ["value"], ["key", "t"]
    )
    assert_rows_equal(
        ranking.distinct_by(deduplicated_df, ["value"], ["key", "t"]), deduplicated_df
    )


def test_total_order_sort_orders_rows_across_files(spark, sample_tables, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.files.maxRecordsPerFile": 100,
        }
    )
    files = read_files_in_name_order(people.total_order_sort(spark, sample_tables))
    positions = [row["pos"] for file in files for row in file]
    assert len(files) > 1
    assert positions == list(range(1, len(positions) + 1))


def test_series_sort_writes_each_company_to_one_sorted_file(
    spark, odd_tables, every_key_hot, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.files.maxRecordsPerFile": 10,
        }
    )
    files = read_files_in_name_order(prices.series_sort(spark, odd_tables))
    assert len(files) > 1
    assert all(
        file == sorted(file, key=lambda row: (row["company"], row["pos"]))
        for file in files
    )
    companies = [
        company for file in files for company in {row["company"] for row in file}
    ]
    assert len(companies) == len(set(companies))
