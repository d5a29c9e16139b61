"""Test that a quote batch is sized during the day index write and is not copied before averaging."""

from datetime import date
from unittest.mock import patch

import pytest

from keyweave.incremental.prices import MovingAverages
from keyweave.plans import slicing
from keyweave.plans.settings import HOT_GROUP_ROWS
from tests.compare import assert_rows_equal
from tests.measure import written_frames
from tests.stops import Stopped, stop_before_commit

SCHEMA = "quote_id bigint, company string, trade_date date, price double"


def make_linear_quotes(spark, start: int, end: int, per_day: int):
    date_expr = f"date_from_unix_date(int(id div {per_day})) AS trade_date"
    return spark.range(start, end).selectExpr(
        "id AS quote_id", "'A' AS company", date_expr, "double(id) AS price"
    )


def test_batch_skips_group_size_scan_and_is_written_once(spark, tmp_path):
    averages = MovingAverages(spark, str(tmp_path))
    with patch.object(
        slicing, "_measure_groups", wraps=slicing._measure_groups
    ) as measure_spy:
        averages.apply(make_linear_quotes(spark, 0, 1000, per_day=10), "history")
        with written_frames() as written_dfs:
            averages.apply(make_linear_quotes(spark, 1000, 2000, per_day=10), "news")
    assert not measure_spy.called
    # Expected writes: the new days, the preceding stored day, that day's quotes, and the new averages.
    assert [df.count() for df in written_dfs] == [100, 1, 10, 1000]


def test_single_late_quote_on_hot_stored_day_triggers_slicing(
    spark, configure, tmp_path
):
    configure(
        {
            HOT_GROUP_ROWS.key: 100,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    quotes = make_linear_quotes(spark, 0, 4000, per_day=4000)
    averages = MovingAverages(spark, str(tmp_path))
    averages.apply(quotes.filter("quote_id != 500"), "history")
    with patch.object(slicing, "_in_slices", wraps=slicing._in_slices) as slice_spy:
        averages.apply(quotes.filter("quote_id = 500"), "late")
    assert len(slice_spy.call_args.args[-1]) > 20
    assert_rows_equal(
        averages.revisions("late"), [(500, "A", None, 499.5), (501, "A", 500.0, 500.5)]
    )


def test_empty_invalid_duplicate_and_retried_batches_apply_only_new_quotes(
    spark, tmp_path
):
    day = date(2024, 1, 2)
    averages = MovingAverages(spark, str(tmp_path / "store"))
    first = (1, "A", day, 10.0)
    late = (2, "A", day, 20.0)
    last = (3, "A", day, 40.0)
    invalid_rows = [
        (4, None, day, 1.0),
        (5, "A", None, 1.0),
        (6, "A", day, None),
        (7, "A", day, float("nan")),
    ]
    for batch_id, rows in enumerate(
        [[], [first, last, last], [], invalid_rows, [first]]
    ):
        spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / str(batch_id)))
        averages.apply(spark.read.parquet(str(tmp_path / str(batch_id))), str(batch_id))
    averages.apply(spark.createDataFrame([late], SCHEMA).filter("false"), "nothing")
    assert_rows_equal(averages.revisions("4"), [])

    batch = spark.createDataFrame([late, late, first, (8, "", day, 5.0)], SCHEMA)
    with stop_before_commit(2), pytest.raises(Stopped):
        averages.apply(batch, "late")
    averages.apply(batch, "late")
    assert_rows_equal(
        averages.revisions("late"),
        [(2, "A", None, 15.0), (3, "A", 25.0, 30.0), (8, "", None, 5.0)],
    )
    assert_rows_equal(
        averages.read().select("quote_id", "mean"),
        [(1, 10.0), (2, 15.0), (3, 30.0), (8, 5.0)],
    )
