"""Tests for stored results with out-of-order rows, duplicate batches and mid-batch failures."""

import random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from keyweave.functions import dates
from keyweave.incremental.batches import split_by_arrival, split_by_file
from keyweave.incremental.prices import MovingAverages
from keyweave.incremental.text import BigramCounts
from keyweave.jobs import stores
from keyweave.operators.prices import TIME_ORDER, filter_finite_quotes
from keyweave.operators.series import moving_average
from keyweave.queries import friends, prices, streams, text
from keyweave.sources import stored_table
from keyweave.sources.tables import read_table
from keyweave.streaming.feeds import replay_batches
from keyweave.streaming.upkeep import process_available
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.measure import sum_plan_metric, written_frames
from tests.stops import Stopped, stop_before_commit

FRESH_SUGGESTIONS_SQL = (
    friends.SUGGESTIONS_REFRESH_SQL.rpartition("SELECT id,")[0] + "SELECT * FROM afresh"
)

# Maps each kind of stored result to its reference SQL and the number of commits per batch.
STORED_RESULT_CASES = {
    "price_load": (streams.STREAM_PRICE_LOAD_SQL, 3),
    "daily_closes": (prices.DAILY_CLOSE_UPSERT_SQL, 1),
    "moving_means": (streams.STREAM_MOVING_AVERAGE_SQL, 2),
    "age_boards": (streams.STREAM_TOP_N_SQL, 1),
    "bigram_counts": (streams.STREAM_RELATIVE_FREQUENCY_SQL, 1),
    "trending_bigrams": (streams.STREAM_TRENDING_BIGRAMS_SQL, 2),
    "common_friends": (streams.STREAM_COMMON_FRIENDS_SQL, 2),
    "friendships": (friends.FRIENDSHIP_MERGE_SQL, 1),
    "friend_sets": (streams.STREAM_FRIEND_SETS_SQL, 2),
    "suggestions": (FRESH_SUGGESTIONS_SQL, 2),
}


def split_into_random_batches(tables_dir: str, table_name: str, num_batches: int):
    table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
    return [table.take(shuffled_indices[i::num_batches]) for i in range(num_batches)]


@pytest.mark.parametrize("kind", stores.STORE_SPECS)
def test_stream_is_up_to_date_after_each_run_and_recovers_from_failure(
    spark, odd_tables, tmp_path, monkeypatch, kind
):
    (sql, commits_per_batch), feed = (
        STORED_RESULT_CASES[kind],
        stores.STORE_SPECS[kind].feed,
    )
    store_path = str(tmp_path / "store")
    input_dir = tmp_path / f"{feed}.parquet"
    input_dir.mkdir()
    if kind in stores.KINDS_WITH_INITIAL_STATE:
        (tmp_path / "friend_edges.parquet").symlink_to(
            f"{odd_tables}/friend_edges.parquet"
        )
        stores.start(spark, kind, store_path, f"{odd_tables}/friend_edges.parquet")
    first, second, third = split_into_random_batches(odd_tables, feed, 3)

    def write_batch_and_run(batch, name):
        pq.write_table(batch, input_dir / f"{name}.parquet")
        return stores.stream(spark, kind, store_path, str(input_dir), files_per_batch=1)

    assert_matches_sql(write_batch_and_run(first, "first"), str(tmp_path), sql)
    rows_before_failure = collect_rows(stores.read(spark, kind, store_path))
    with stop_before_commit(commits_per_batch), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        write_batch_and_run(second, "second")
    assert_rows_equal(stores.read(spark, kind, store_path), rows_before_failure)

    monkeypatch.setattr(stored_table, "COMPACT_AFTER", 1)
    assert_matches_sql(write_batch_and_run(third, "third"), odd_tables, sql)


@pytest.mark.parametrize(
    "kind", ["daily_closes", "moving_means", "friendships", "suggestions"]
)
def test_upsert_is_idempotent_regardless_of_batch_id(spark, odd_tables, tmp_path, kind):
    if kind in stores.KINDS_WITH_INITIAL_STATE:
        stores.start(spark, kind, str(tmp_path), f"{odd_tables}/friend_edges.parquet")
    batch_path = f"{odd_tables}/{stores.STORE_SPECS[kind].feed}.parquet"
    for batch_id in ("monday", "monday", "tuesday"):
        result = stores.apply(spark, kind, str(tmp_path), batch_path, batch_id)
    assert_matches_sql(result, odd_tables, STORED_RESULT_CASES[kind][0])


def test_add_files_counts_each_file_exactly_once(spark, odd_tables, tmp_path):
    lines_df = read_table(spark, odd_tables, "text_lines")
    store = BigramCounts(spark, str(tmp_path))
    store.add_files(lines_df.filter("file_name IN ('a', 'b')"))
    with stop_before_commit(2), pytest.raises(Stopped):
        store.add_files(lines_df.filter("file_name IN ('b', 'c')"))
    store.add_files(lines_df)
    store.add_files(lines_df.filter("file_name IN ('b', 'c')"))
    assert_matches_sql(store.counts(), odd_tables, text.BIGRAM_COUNTS_SQL)


def test_moving_averages_with_larger_window_match_full_recompute(
    spark, odd_tables, tmp_path
):
    quotes_df = read_table(spark, odd_tables, "prices")
    store = MovingAverages(spark, str(tmp_path), size=4)
    for i, batch in enumerate(split_by_arrival(quotes_df, "received_at", 5)):
        store.apply(batch, f"batch-{i}")
    recomputed_df = moving_average(
        filter_finite_quotes(quotes_df),
        ["company"],
        TIME_ORDER,
        "price",
        size=4,
        distinct=True,
    )
    assert_rows_equal(store.read(), recomputed_df.drop("price"))


def test_batch_reads_only_adjacent_stored_days(spark, tmp_path):
    def make_quotes(company: str, days: list[int]):
        df = spark.createDataFrame(
            [(company, float(day)) for day in days], "company string, price double"
        )
        return df.selectExpr(
            "*",
            "xxhash64(*) AS quote_id",
            "date_from_unix_date(int(price)) AS trade_date",
        )

    store = MovingAverages(spark, str(tmp_path))
    store.apply(
        make_quotes("steady", list(range(400))).union(
            make_quotes("halted", [9, 10, 300, 301])
        ),
        "history",
    )
    with patch(
        "keyweave.incremental.prices.covers_days", wraps=dates.covers_days
    ) as scan_filter:
        store.apply(
            make_quotes("steady", [400]).union(make_quotes("halted", [100])), "news"
        )
    assert sorted(scan_filter.call_args.args[1]) == [10, 300, 399]
    expected_revisions = [
        ("steady", None, 399.5),
        ("halted", None, 55.0),
        ("halted", 155.0, 200.0),
    ]
    assert_rows_equal(store.revisions("news").drop("quote_id"), expected_revisions)


@pytest.mark.parametrize("kind", ["friend_sets", "common_friends", "suggestions"])
def test_adding_one_friendship_scans_small_fraction_of_large_store(
    spark, tmp_path, kind
):
    num_users = 400_000
    store = stores.STORE_SPECS[kind].open(spark, str(tmp_path))
    edges_df = spark.range(num_users).selectExpr("id AS user_id", "id + 1 AS friend_id")
    if kind in stores.KINDS_WITH_INITIAL_STATE:
        store.start(edges_df)
    else:
        store.apply(edges_df, "history")
    change_exprs = [
        "5L AS user_id",
        "7L AS friend_id",
        "id AS change_id",
        "'add' AS change_kind",
        "now() AS changed_at",
    ]
    with written_frames() as written_dfs:
        store.apply(spark.range(1).selectExpr(*change_exprs), "news")
    assert (
        0 < sum(sum_plan_metric(df, "Scan") for df in written_dfs) < 0.1 * 2 * num_users
    )


def test_batch_exceeding_max_listed_days_recomputes_full_date_range(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(dates, "MAX_LISTED_DAYS", 1)
    result = streams.stream_trending_bigrams(spark, odd_tables)
    assert_matches_sql(result, odd_tables, streams.STREAM_TRENDING_BIGRAMS_SQL)


def test_split_by_arrival_emits_each_row_once_in_arrival_order(spark, odd_tables):
    edges_df = read_table(spark, odd_tables, "friend_edges")
    batches = [collect_rows(batch) for batch in split_by_arrival(edges_df, "made_at")]
    assert_rows_equal(edges_df, sum(batches, []))
    timestamps = [[made_at for _, _, made_at in batch if made_at] for batch in batches]
    assert (
        max(timestamps[0])
        < min(timestamps[1])
        <= max(timestamps[1])
        < min(timestamps[2])
    )


def test_split_by_file_puts_two_files_in_separate_batches(spark):
    lines_df = spark.createDataFrame([("a",), ("a",), ("b",)], ["file_name"])
    assert [batch.count() for batch in split_by_file(lines_df)] == [2, 0, 1]


def test_replay_produces_multiple_micro_batches(spark, odd_tables, tmp_path):
    class BatchSizes(dict):
        def apply(self, batch, batch_id):
            self[batch_id] = batch.count()

        def read(self):
            return self

    people_df = read_table(spark, odd_tables, "people")
    stream = replay_batches(
        split_by_arrival(people_df, "person_id"), str(tmp_path / "in")
    )
    batch_sizes = process_available(stream, BatchSizes(), str(tmp_path / "state"))
    assert len(batch_sizes) == 3
    assert sum(batch_sizes.values()) == people_df.count()
    assert not any(batch_id.startswith("None") for batch_id in batch_sizes)
