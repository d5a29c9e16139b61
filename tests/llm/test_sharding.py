"""Tests for Hilbert curve indexing, shard assignment and file pruning."""

from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyweave.llm.sharding import (
    assign_shards,
    hilbert_index,
    quantise,
    read_rows_in_box,
    find_shards_in_box,
    write_shards,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    with_conflicting_columns,
)

DIMENSIONS = ["source", "lang", "n_chars"]


@pytest.mark.parametrize(("width", "bits"), [(1, 4), (2, 5), (3, 3), (4, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, width, bits):
    coords = [
        F.expr(f"id div {2 ** (bits * axis)} % {2**bits}") for axis in range(width)
    ]
    points = sorted(
        collect_rows(
            spark.range(2 ** (bits * width)).select(
                hilbert_index(coords, bits), *coords
            )
        )
    )
    assert [point[0] for point in points] == list(range(len(points)))
    assert all(
        sum(abs(x - y) for x, y in zip(prev[1:], curr[1:])) == 1
        for prev, curr in pairwise(points)
    )


def test_quantise_buckets_values_by_quantile(spark, every_key_hot):
    df = create_df(
        spark,
        zip([1, 2, 3, 4, 5, 6, 7000, 10**9], [*"aaaaaab", None]),
        "n bigint, kind string",
    )
    expected = zip([0, 0, 1, 1, 2, 2, 3, 3], [1, 1, 1, 1, 1, 1, 3, 3])
    assert_rows_equal(df.select(*quantise(df, ["n", "kind"], bits=2)), expected)


@pytest.mark.parametrize("shards", [7, 100])
def test_edge_case_documents_get_balanced_contiguous_shards(
    spark, every_key_hot, shards
):
    docs_df = create_df(spark, make_edge_case_documents())
    assigned = assign_shards(
        with_conflicting_columns(docs_df),
        DIMENSIONS,
        shards,
        tiebreak=["doc_id", "text"],
    ).toArrow()
    assert_rows_equal(
        assigned.select([*docs_df.columns, "size"]),
        [(*row, "clash") for row in make_edge_case_documents()],
    )

    positions = sorted(collect_rows(assigned.select(["shard", "slot", "curve"])))
    sizes = Counter(shard for shard, _, _ in positions)
    assert [position[:2] for position in positions] == [
        (shard, slot) for shard in range(shards) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(shards)) <= 1
    assert all(prev[2] <= curr[2] for prev, curr in pairwise(positions))


def test_shard_assignment_is_independent_of_partitioning(spark):
    df = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 17) AS x", "id % 5 AS y"
    )
    assert_rows_equal(
        *[
            assign_shards(df.repartition(num_partitions), ["x", "y"], 6, ["id"])
            for num_partitions in (1, 5)
        ]
    )


def test_shard_sizes_are_balanced_within_largest_row_size(spark):
    df = spark.range(2000).selectExpr("id", "1 + id div 20 AS bytes")
    totals = defaultdict(int)
    for shard, size in collect_rows(
        assign_shards(df, ["bytes"], 8, size="bytes").select("shard", "bytes")
    ):
        totals[shard] += size
    assert totals == pytest.approx(dict.fromkeys(range(8), 101_000 / 8), abs=100)


def test_filter_on_any_dimension_prunes_most_shards(spark, tmp_path):
    df = spark.range(4096).selectExpr("id % 64 AS x", "pow(id div 64, 2) AS y")
    path = str(tmp_path / "shards")
    write_shards(assign_shards(df, ["x", "y"], 16), path, ["x", "y"])
    boxes = [
        {"x": (3, 9)},
        {"y": (0, 200)},
        {"x": (3, 9), "y": (0, 200)},
        {"x": (70, 80)},
    ]
    assert [len(find_shards_in_box(spark, path, box)) for box in boxes] == [4, 4, 1, 0]
    assert_rows_equal(
        read_rows_in_box(spark, path, boxes[2]).select("x", "y"),
        df.filter("x BETWEEN 3 AND 9 AND y <= 200"),
    )
    for shard_dir in tmp_path.glob("shards/rows/shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(256))


def test_empty_input(spark, tmp_path):
    write_shards(
        assign_shards(create_df(spark, []), DIMENSIONS, 4),
        str(tmp_path / "shards"),
        DIMENSIONS,
    )
    assert_rows_equal(read_rows_in_box(spark, str(tmp_path / "shards"), {}), [])
