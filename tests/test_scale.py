"""Tests that skewed keys are spread across tasks and that query plans stay scalable for large inputs."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyweave.functions.ordering import descending
from keyweave.operators import keyed, series
from keyweave.operators.graph import ranked_suggestions
from keyweave.operators.graph.edges import build_friendships
from keyweave.operators.graph.similarity import find_similar_users
from keyweave.operators.graph.triangles import common_friends, build_oriented_adjacency
from keyweave.plans import skew, slicing
from keyweave.plans.settings import HOT_GROUP_ROWS, HUB_DEGREE, TILE_ROWS
from keyweave.plans.skew import lookup, salted_lookup, tiled_join, with_group_total
from keyweave.plans.slicing import SlicedGroups
from keyweave.queries import files, people, prices
from tests.compare import assert_rows_equal, collect_rows
from tests.measure import plan_text, sum_plan_metric, shuffled_rows, written_frames


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def half_on_one_key(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            HOT_GROUP_ROWS.key: 500,
        }
    )
    return spark.range(40_000).selectExpr("if(id % 2 = 0, -1, id % 1000) AS key", "id")


def test_skewed_series_is_spread_across_partitions(half_on_one_key):
    groups = SlicedGroups(half_on_one_key, ["key"], ["id"], history=1)
    assert max_partition_share(groups.finish(groups.rows(), "pos")) < 0.25


def test_slice_lookup_stays_under_jit_limit_with_thousands_of_slices(
    spark, configure, capsys
):
    configure({"spark.sql.shuffle.partitions": 20_000, HOT_GROUP_ROWS.key: 1})
    people_df = spark.range(40_000).selectExpr(
        "string(if(id % 2 = 0, -1, id % 1000)) AS sex",
        "id % 90 AS age",
        "string(id % 7) AS name",
        "id",
    )
    groups = SlicedGroups(people_df, ["sex"], [descending("age"), "name", "id"])
    configure({"spark.sql.shuffle.partitions": 8, "spark.sql.adaptive.enabled": False})
    groups.rows().explain("codegen")
    assert (
        0
        < max(
            map(int, re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out))
        )
        < 8000
    )

    expected = people_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY sex ORDER BY age DESC, name, id)"
    )
    assert_rows_equal(groups.finish(groups.rows(), "pos"), expected)


def test_rows_are_deduplicated_before_shuffle(half_on_one_key):
    duplicates_df = half_on_one_key.selectExpr("key", "if(key = -1, 0, id) AS id")
    plan = get_final_plan(
        SlicedGroups(duplicates_df, ["key"], ["id"], distinct=True).rows()
    )
    assert plan.rindex("HashAggregate") > plan.rindex("Exchange")


def test_group_total_spreads_hot_key_across_partitions(half_on_one_key):
    assert (
        max_partition_share(with_group_total(half_on_one_key, ["key"], "id", "total"))
        < 0.25
    )


def test_salted_lookup_spreads_hot_and_null_keys(half_on_one_key, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = half_on_one_key.selectExpr("if(id % 3 = 0, NULL, key) AS key", "id")
    counts_df = df.groupBy("key").count()
    assert max_partition_share(salted_lookup(df, counts_df, "key", "count")) < 0.2
    assert_rows_equal(
        salted_lookup(df, counts_df, "key", "count"), df.join(counts_df, "key", "left")
    )


def test_long_sort_keys_produce_fewer_slices(spark, configure, monkeypatch):
    configure({HOT_GROUP_ROWS.key: 1})
    monkeypatch.setattr(slicing, "MAX_CUT_BYTES", 20_000)
    df = spark.range(4000).selectExpr(
        "0 AS key", "id", "lpad(string(id), 2000, 'x') AS name"
    )
    assert SlicedGroups(df, ["key"], ["id"]).slices > 25
    assert 3 < SlicedGroups(df, ["key"], ["name"]).slices < 8


def test_ema_carries_state_across_slices_without_collect_list(half_on_one_key):
    ema_df = series.exponential_moving_average(
        half_on_one_key, ["key"], ["id"], "id", 0.1
    )
    assert "collect_list" not in plan_text(ema_df)


def test_merge_multimaps_does_not_explode_sets_with_unique_map_keys(spark):
    maps_df = spark.range(100).selectExpr(
        "id % 10 AS key", "map(if(id = 10, 0, id), sequence(id, id + 499)) AS entries"
    )
    assert (
        sum_plan_metric(keyed.merge_multimaps(maps_df, ["key"], "entries"), "Generate")
        < 2000
    )


def test_tiled_join_spreads_hot_key_across_partitions(spark, configure):
    configure({TILE_ROWS.key: 30})
    df = spark.range(300).selectExpr("id div 1000 AS key", "id")
    joined_df = tiled_join(df, df.toDF("key", "other"), "key")
    assert joined_df.distinct().count() == joined_df.count() == 300 * 300
    assert max_partition_share(joined_df) < 0.25


def test_results_are_correct_when_hot_keys_exceed_broadcast_limit(
    spark, every_key_hot, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    df = spark.range(60).selectExpr("id % 5 AS key", "id")
    assert_rows_equal(
        with_group_total(df, ["key"], "id", "total"),
        df.join(df.groupBy("key").sum("id"), "key"),
    )
    other_df = df.toDF("key", "other")
    assert_rows_equal(tiled_join(df, other_df, "key"), df.join(other_df, "key"))


def test_lookup_on_aggregated_table_uses_aqe_skew_join(half_on_one_key, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    counts_df = half_on_one_key.groupBy("key").count()
    assert "skew=true" not in get_final_plan(half_on_one_key.join(counts_df, "key"))
    assert "skew=true" in get_final_plan(lookup(half_on_one_key, counts_df, "key"))


@pytest.fixture
def wheel(spark):
    """Return a wheel graph: a ring of 60,000 users all connected to one hub, giving billions of two-hop paths."""
    users = spark.range(1, 60_001)
    ring_edges = users.selectExpr(
        "least(id, id % 60000 + 1) AS a", "greatest(id, id % 60000 + 1) AS b"
    )
    return ring_edges.union(users.selectExpr("0L", "id"))


def test_common_friends_avoids_enumerating_hub_paths(wheel):
    assert build_oriented_adjacency(wheel).agg(F.max(F.size("above"))).first()[0] == 3
    assert_rows_equal(
        common_friends(wheel).groupBy("n").count(), [(1, 60_000), (2, 60_000)]
    )


def test_top_suggestions_avoids_enumerating_hub_paths(wheel):
    rows = collect_rows(ranked_suggestions.top_suggestions(wheel))
    assert len(rows) == 5 * 60_000
    assert [row[2:] for row in sorted(rows) if row[0] == 500] == [
        (498, 2, [0, 499]),
        (502, 2, [0, 501]),
        (1, 1, [0]),
        (2, 1, [0]),
        (3, 1, [0]),
    ]


def test_find_similar_users_avoids_enumerating_hub_paths(wheel):
    assert_rows_equal(
        find_similar_users(wheel).groupBy("n", "similarity").count(), [(2, 0.5, 60_000)]
    )


@pytest.mark.parametrize(
    "rank",
    [ranked_suggestions.top_suggestions, ranked_suggestions.weighted_suggestions],
)
def test_pruning_overlapping_hubs_preserves_ranking(spark, configure, rank):
    rng = random.Random(3)
    edges = [
        (hub, user)
        for hub in (7, 90, 91, 150)
        for user in rng.sample(range(200), 40 + hub // 3)
    ]
    edges += [rng.sample(range(200), 2) for _ in range(120)]
    pairs_df = build_friendships(
        spark.createDataFrame(edges, "user_id bigint, friend_id bigint")
    )
    expected = collect_rows(rank(pairs_df))
    for hub_degree in (20, 1):
        configure({HUB_DEGREE.key: hub_degree})
        assert_rows_equal(rank(pairs_df), expected)


def make_overlapping_hubs(spark, hubs: int, users: int, chance: float):
    rng = random.Random(0)
    edges = [
        (hub, hubs + user)
        for hub in range(hubs)
        for user in range(users)
        if rng.random() < chance
    ]
    path_count = sum(
        degree * (degree - 1) // 2
        for degree in Counter(hub for hub, _ in edges).values()
    )
    return spark.createDataFrame(edges, "a bigint, b bigint"), path_count


def test_pruning_two_hundred_hubs_preserves_ranking(spark, configure):
    pairs_df, _ = make_overlapping_hubs(spark, hubs=200, users=1000, chance=0.025)
    expected = collect_rows(ranked_suggestions.weighted_suggestions(pairs_df))
    configure({HUB_DEGREE.key: 10})
    assert_rows_equal(ranked_suggestions.weighted_suggestions(pairs_df), expected)


def test_heavily_overlapping_hubs_shuffle_far_fewer_rows_than_paths(spark, configure):
    pairs_df, path_count = make_overlapping_hubs(spark, hubs=30, users=600, chance=0.4)
    expected = collect_rows(ranked_suggestions.top_suggestions(pairs_df))
    configure({HUB_DEGREE.key: 100})
    with written_frames() as written_dfs:
        result = ranked_suggestions.top_suggestions(pairs_df)
    assert_rows_equal(result, expected)
    assert sum(map(shuffled_rows, [*written_dfs, result])) < path_count / 2


def test_moving_window_shuffles_once_and_prunes_columns(spark, sample_tables):
    plan = get_final_plan(prices.moving_sum_count(spark, sample_tables))
    assert plan.count("Exchange") == 1
    assert "PushedFilters: [IsNotNull(company), IsNotNull(trade_date)]" in plan
    assert "received_at" not in plan


@pytest.mark.parametrize("query", [prices.daily_close_filled, prices.trading_gaps])
def test_market_calendar_queries_scan_input_once(spark, sample_tables, query):
    assert get_final_plan(query(spark, sample_tables)).count("FileScan") == 1


def test_top_n_avoids_shuffle(spark, sample_tables):
    plan = get_final_plan(files.top_n(spark, sample_tables))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize("query", [people.distinct_by, people.top_n_per_group])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_tables, query):
    plan = get_final_plan(query(spark, sample_tables))
    assert plan.rindex("WindowGroupLimit") > plan.rindex("Exchange")
