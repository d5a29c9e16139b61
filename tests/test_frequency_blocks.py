"""Test that bigram counting scales by adding tasks rather than increasing task size."""

import re

import pytest

from keyweave.operators import keyed, text
from keyweave.plans import skew
from keyweave.plans.settings import BLOCK_ROWS, HOT_GROUP_ROWS
from tests.compare import assert_rows_equal, collect_rows
from tests.measure import plan_text, shuffled_rows


def max_partition_rows(df) -> int:
    return (
        df.selectExpr("spark_partition_id() AS task")
        .toPandas()["task"]
        .value_counts()
        .max()
    )


def test_large_input_split_is_counted_in_blocks_with_one_bigram_shuffle(
    spark, configure
):
    configure({BLOCK_ROWS.key: 1000})
    lines = spark.range(100, numPartitions=1).selectExpr(
        "array_join(transform(sequence(0, 99), other -> concat(id, ' ', other)), '\n') AS text"
    )
    result = text.relative_frequency(text.split_into_lines(lines, "text"))
    shuffles = re.findall(
        r"Exchange .*(_block|_piece)#\d+\)?, (\d+)\)", plan_text(result)
    )
    assert shuffles == [("_piece", "20"), ("_block", "20")]
    # The 10,000 lines and their 10,000 bigrams are each shuffled once.
    assert shuffled_rows(result) == 20_000
    assert_rows_equal(
        result, [(str(w1), str(w2), 1, 0.01) for w1 in range(100) for w2 in range(100)]
    )


@pytest.mark.parametrize("hot_rows, hot_keys", [(50_000, 100), (1, 100), (1, 2)])
def test_block_partitioning_preserves_frequencies_for_edge_case_lines(
    spark, configure, monkeypatch, hot_rows, hot_keys
):
    configure({BLOCK_ROWS.key: 20, HOT_GROUP_ROWS.key: hot_rows})
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", hot_keys)
    texts = [None, "", " \t", "a", "a b a c", "a b a c", "b a a a", "A b c"]
    rows = [(lang, line) for lang in ("en", "", None) for line in texts]
    lines = spark.createDataFrame(rows, "lang string, line string")
    expected = collect_rows(
        keyed.with_share(text.bigram_counts(lines, ["lang"]), ["lang", "w1"])
    )
    assert (None, "b", "a", 3, 1.0) in expected
    assert_rows_equal(text.relative_frequency(lines, ["lang"]), expected)
    assert_rows_equal(
        text.relative_frequency(lines.where("line IS NULL"), ["lang"]), []
    )
