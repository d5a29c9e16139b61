"""Tests for text file I/O, stored tables and scratch storage."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from keyweave.plans.scratch import (
    CHECKPOINT_DIR,
    LoopState,
    save_and_cleanup,
    materialize,
    get_scratch_root,
)
from keyweave.sources import stored_table
from keyweave.sources.filesystem import Folder
from keyweave.sources.lines import read_lines, write_lines, write_text
from keyweave.sources.stored_table import StoredTable, sum_counts_by_key, upsert_by_key
from tests.compare import assert_rows_equal
from tests.stops import Stopped, stop_before_commit

COUNTS_SCHEMA = "word string, n bigint"


def test_lines_round_trip(spark, tmp_path):
    values = [
        "\N{BYTE ORDER MARK}one",
        "\N{BYTE ORDER MARK}two",
        "",
        " x\t",
        '"a,b"',
        "\x85\N{LINE SEPARATOR}",
        "",
    ]
    df = spark.createDataFrame([(value,) for value in values], "line string").coalesce(
        1
    )
    write_lines(df, str(tmp_path / "out"))
    assert_rows_equal(read_lines(spark, str(tmp_path / "out")).select("line"), df)


def test_read_lines_handles_mixed_line_endings(spark, text_files):
    assert_rows_equal(
        read_lines(spark, text_files("a\r\nb\rc\n\nd")).select("line"),
        [("a",), ("b",), ("c",), ("",), ("d",)],
    )


def test_write_text_quarantines_or_rejects_values_with_line_breaks(spark, tmp_path):
    df = spark.createDataFrame([("a\nb", 1), ("c", None)], "name string, age int")
    write_text(
        df, str(tmp_path / "out"), ["age", "name"], quarantine=str(tmp_path / "aside")
    )
    assert_rows_equal(
        read_lines(spark, str(tmp_path / "out")).select("line"), [("(null,c)",)]
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "aside")), [("a\nb", 1)])
    with pytest.raises(Exception, match="no line can hold"):
        write_text(df, str(tmp_path / "refused"), ["age", "name"])


def test_merge_is_idempotent_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "COMPACT_AFTER", 2)
    batch_df = spark.createDataFrame([("a", 1)], COUNTS_SCHEMA)
    for batch_id in [
        "2024-01-01T10:00",
        "in/a.txt",
        "in/a.txt",
        "ü",
        "last",
        "2024-01-01T10:00",
    ]:
        table = StoredTable(
            spark, str(tmp_path), COUNTS_SCHEMA, sum_counts_by_key(["word"])
        )
        table.merge(batch_df, batch_id)
    assert_rows_equal(table.read(), [("a", 4)])
    assert_rows_equal(table.read_uncombined(), [("a", 3), ("a", 1)])
    assert table.batch_ids() == ["2024-01-01T10:00", "in/a.txt", "ü", "last"]
    assert len(table.unused_folders()) == 3


def test_small_batches_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "COMPACT_AFTER", 1)
    table = StoredTable(
        spark, str(tmp_path), COUNTS_SCHEMA, sum_counts_by_key(["word"])
    )
    words_df = spark.range(50_000).selectExpr("string(id) AS word", "id AS n")
    table.merge(words_df, "large")
    table.merge(words_df.filter("n = 7"), "small")
    assert not table.unused_folders()
    assert_rows_equal(table.read(lambda df: df.filter("word = '7'")), [("7", 14)])


def test_many_appends_are_compacted_and_avoid_directory_listing(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.merge(spark.range(100, 200_000), "large")
    for i in range(99):
        table.merge(spark.range(i, i + 1, numPartitions=1), str(i))

    table = StoredTable(spark, str(tmp_path), "id bigint")
    with patch.object(Folder, "names", None), patch.object(
        Folder, "has", autospec=True, side_effect=Folder.has
    ) as mock_has:
        table.merge(spark.range(99, 100), "99")
        table.merge(spark.range(5), "3")
    assert mock_has.call_count < 40
    assert (
        len({Path(file).parent for file in table.read().inputFiles()})
        <= stored_table.COMPACT_AFTER
    )
    assert_rows_equal(
        table.read().selectExpr("count(*)", "count(DISTINCT id)"), [(200_000, 200_000)]
    )
    assert_rows_equal(table.read_batch("3"), [(3,)])


def test_compacting_small_batches_preserves_order_and_deletes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "COMPACT_AFTER", 2)
    table = StoredTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        lambda df: upsert_by_key(["word"])(df).filter("n > 0"),
    )
    table.merge(
        spark.range(1, 50_000).selectExpr("string(id) AS word", "id AS n"), "large"
    )
    table.merge(spark.createDataFrame([("1", 0), ("2", 5)], COUNTS_SCHEMA), "first")
    table.merge(spark.createDataFrame([("2", 6)], COUNTS_SCHEMA), "second")
    assert len(table.unused_folders()) == 2
    assert_rows_equal(
        table.read().filter("word IN ('1', '2', '3')"), [("2", 6), ("3", 3)]
    )


def test_upsert_keeps_latest_row_and_supports_time_travel(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), COUNTS_SCHEMA, upsert_by_key(["word"]))
    table.merge(spark.createDataFrame([("a", 1), ("b", 2)], COUNTS_SCHEMA), "first")
    table.merge(spark.createDataFrame([("a", None), ("c", 3)], COUNTS_SCHEMA), "second")
    assert_rows_equal(table.read(), [("a", None), ("b", 2), ("c", 3)])
    assert_rows_equal(table.read(before="second"), [("a", 1), ("b", 2)])
    assert_rows_equal(table.read(before="first"), [])


def test_uncommitted_batch_is_not_visible(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), COUNTS_SCHEMA)
    table.merge(spark.createDataFrame([("a", 1)], COUNTS_SCHEMA), "first")
    with stop_before_commit(1), pytest.raises(Stopped):
        table.merge(spark.createDataFrame([("b", 1)], COUNTS_SCHEMA), "second")
    assert_rows_equal(table.read(), [("a", 1)])
    table.merge(spark.createDataFrame([("c", 1)], COUNTS_SCHEMA), "third")
    assert not table.has_batch("second")


def test_merge_fails_on_concurrent_write_conflict(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path), COUNTS_SCHEMA)
    df = spark.createDataFrame([("a", 1)], COUNTS_SCHEMA)

    def write_after_concurrent_commit(writer, path):
        monkeypatch.undo()
        StoredTable(spark, str(tmp_path), COUNTS_SCHEMA).merge(df, "monday")
        writer.parquet(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.merge(df, "monday")
    assert_rows_equal(table.read(), [("a", 1)])


def test_reading_missing_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(
        file.startswith(f"file://{spark.conf.get(CHECKPOINT_DIR)}/") for file in files
    )


def test_loop_state_keeps_only_latest_checkpoint(spark):
    state = LoopState("counter")
    counter_df = spark.range(1)
    for _ in range(3):
        counter_df = state.save(counter_df.selectExpr("id + 1 AS id"))
    assert_rows_equal(counter_df, [(3,)])
    assert len(list(Path(spark.conf.get(CHECKPOINT_DIR)).glob("*/counter-*"))) == 1


def test_save_and_cleanup_deletes_only_intermediate_tables(spark):
    existing_df = materialize(spark.range(3), "condensed-earlier")

    def build_inner():
        return materialize(existing_df.selectExpr("2 * id AS id"), "condensed-inner")

    def build_outer():
        return save_and_cleanup(
            build_inner, partial(materialize, label="condensed-outer")
        ).union(existing_df)

    result = save_and_cleanup(
        build_outer, partial(materialize, label="condensed-result")
    )
    assert_rows_equal(result, zip([0, 2, 4, 0, 1, 2]))
    remaining_folders = Path(spark.conf.get(CHECKPOINT_DIR)).glob("*/condensed-*")
    assert sorted(folder.name.split("-")[1] for folder in remaining_folders) == [
        "earlier",
        "result",
    ]


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://host:443"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        get_scratch_root(session)
