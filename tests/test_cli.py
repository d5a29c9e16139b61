"""Tests for the command-line interface."""

import inspect

import pyarrow.parquet as pq
import pytest

from keyweave.cli import build_parser, main
from keyweave.queries.text import BIGRAM_COUNTS_SQL
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows


@pytest.mark.parametrize(
    "command",
    [
        "secondary-sort in out --files 3 --split-groups --quarantine q --strict",
        "top-n in -n 3",
        "bottom-n-distinct in",
        "moving-average in --size 5",
        "relative-frequency in",
        "common-friends in --directed",
        "suggest-friends in --strict",
        "suggestions-by-user in",
        "load in table --format series",
        "show table",
        "friend-circles in --strict",
        "word-index in out",
        "total-order-sort in out",
        "series-sort in out --split-groups",
        "count-files store in",
        "start friend_sets store edges",
        "apply daily_closes store in --batch-id 1",
        "stream age_boards store in --every 1m --files-per-batch 2",
        "read age_boards store",
        "query two_hop tables",
    ],
)
def test_parsed_options_match_job_signature(command):
    options = vars(build_parser().parse_args(command.split()))
    job_kwargs = {
        name: value
        for name, value in options.items()
        if name not in ("job", "save", "rows")
    }
    inspect.signature(options["job"]).bind("spark", **job_kwargs)


def test_prints_result_to_stdout(spark, text_files, capsys):
    assert main(["top-n", text_files("young,1,F\nold,90,M"), "-n", "1"], spark) == 0
    stdout = capsys.readouterr().out
    assert "old" in stdout
    assert "young" not in stdout


def test_saves_result_as_parquet(spark, text_files, tmp_path):
    assert (
        main(
            ["relative-frequency", text_files("a b"), "--save", str(tmp_path / "out")],
            spark,
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), [("a", "b", 1.0)])


def test_strict_mode_reports_rejection_reason(spark, text_files, capsys):
    assert (
        main(["moving-average", text_files("A,2013-02-30,1"), "--strict"], spark) == 1
    )
    assert "bad_date" in capsys.readouterr().err


def run_export_job(spark, job: str, table_path: str, tmp_path) -> list:
    """Run a sort job on input files with skewed sizes and read its output files in filename order."""
    table, (input_dir, output_dir) = pq.read_table(table_path), (
        tmp_path / name for name in ("in", "out")
    )
    input_dir.mkdir()
    for i, part in enumerate([table[:7], table[7:400], table[400:]]):
        pq.write_table(part, input_dir / f"{i}.parquet")
    assert main([job, str(input_dir), str(output_dir), "--rows", "0"], spark) == 0
    files = [pq.read_table(file) for file in sorted(output_dir.glob("*.parquet"))]
    assert len(files) > 1
    return files


def test_total_order_sort_output_is_sorted_across_files(spark, sample_tables, tmp_path):
    files = run_export_job(
        spark, "total-order-sort", f"{sample_tables}/people.parquet", tmp_path
    )
    rows = [row for file in files for row in collect_rows(file.select(["pos", "age"]))]
    assert [pos for pos, _ in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0)))


def test_series_sort_output_is_partitioned_by_company_and_sorted_within_files(
    spark, sample_tables, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    files = run_export_job(
        spark, "series-sort", f"{sample_tables}/prices.parquet", tmp_path
    )
    rows_per_file = [collect_rows(file.select(["company", "pos"])) for file in files]
    assert all(rows == sorted(rows) for rows in rows_per_file)
    companies = [company for rows in rows_per_file for company in dict(rows)]
    assert len(companies) == len(set(companies))


def test_word_index_output_is_sorted_across_files(
    spark, sample_tables, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    files = run_export_job(
        spark, "word-index", f"{sample_tables}/text_lines.parquet", tmp_path
    )
    keys = [
        row for file in files for row in collect_rows(file.select(["word", "line_id"]))
    ]
    assert keys == sorted(set(keys))


def test_count_files_is_idempotent(spark, odd_tables, tmp_path):
    command = [
        "count-files",
        str(tmp_path / "store"),
        f"{odd_tables}/text_lines.parquet",
    ]
    assert (
        main([*command, "--rows", "0"], spark)
        == main([*command, "--save", str(tmp_path / "out")], spark)
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")).drop("freq"),
        odd_tables,
        BIGRAM_COUNTS_SQL,
    )
