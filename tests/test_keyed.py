"""Test set and multimap aggregations by key."""

from keyweave.operators import keyed
from tests.compare import assert_rows_equal

SETS_SCHEMA = "key int, members array<int>"
MAPS_SCHEMA = "key int, entries map<int, array<int>>"


def test_intersect_by_key(spark):
    rows = [
        (1, [1, 2, 3]),
        (1, [3, 2, 3]),
        (1, [3, 4]),
        (1, None),
        (2, [5, None, 4]),
        (3, [1]),
        (3, []),
        (4, None),
    ]
    result = keyed.intersect_by_key(
        spark.createDataFrame(rows, SETS_SCHEMA), ["key"], "members"
    )
    assert_rows_equal(result, [(1, [3]), (2, [4, 5]), (3, [])])


def test_union_by_key_accepts_arrays_or_scalars(spark):
    sets_df = spark.createDataFrame(
        [(1, [3, 1]), (1, [1, None]), (2, None)], SETS_SCHEMA
    )
    assert_rows_equal(
        keyed.union_by_key(sets_df, ["key"], "members"), [(1, [1, 3]), (2, [])]
    )
    scalars_df = spark.createDataFrame(
        [(1, 3), (1, 1), (1, 3), (2, None)], "key int, member int"
    )
    assert_rows_equal(
        keyed.union_by_key(scalars_df, ["key"], "member"), [(1, [1, 3]), (2, [])]
    )


def test_merge_multimaps_unions_entries_with_same_key(spark):
    maps_df = spark.createDataFrame(
        [(0, {1: [2], 7: []}), (0, {1: [3, 2]}), (5, {})], MAPS_SCHEMA
    )
    assert_rows_equal(
        keyed.merge_multimaps(maps_df, ["key"], "entries"),
        [(0, [(1, [2, 3]), (7, [])]), (5, [])],
    )


def test_invert_multimap_drops_empty_sets(spark):
    maps_df = spark.createDataFrame(
        [(0, {1: [8, 9], 7: []}), (0, {2: [9], 1: [9]}), (5, {})], MAPS_SCHEMA
    )
    assert_rows_equal(
        keyed.invert_multimap(maps_df, ["key"], "entries"),
        [(0, 8, [1]), (0, 9, [1, 2])],
    )
