"""Approximate bigram statistics from fixed-size sketches, which avoid shuffling every distinct bigram."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyweave.operators.text import bigrams

# Sketches are merged in two stages, via this many intermediate groups, so no single task receives them all.
MERGE_GROUPS = 1024
# A frequent-items sketch has a maximum error, as a fraction of all items, of this factor / number of tracked items.
_SKETCH_ERROR_FACTOR = 3.5


def approx_distinct_next_words(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Return ``(w1, n, variety)``: each first word's bigram count and HyperLogLog estimate of distinct next words.

    The standard error is ``1.04 / sqrt(2 ** precision)``, or 0.8% by default. For a word with few
    distinct next words, the sketch takes only a few bytes and is almost exact.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("w2", precision)).alias(
        "estimate"
    )
    aggregated = bigrams(lines).groupBy("w1").agg(F.count("*").alias("n"), estimate)
    return aggregated.selectExpr(
        "w1", "n", "least(greatest(estimate, 1), n) AS variety"
    )


def frequent_bigrams(
    lines: DataFrame, share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Return ``(w1, w2, estimate)`` for every bigram that accounts for at least ``share`` of all bigrams.

    Estimates are off by at most ``error`` times the total count, so the result may include false
    positives with a share as low as ``share - 2 * error``.
    """
    if not 0 < 2 * error < share <= 1:
        raise ValueError(
            f"share and error must satisfy 0 < 2 * error < share <= 1, not {share} and {error}"
        )
    max_items_tracked = math.ceil(_SKETCH_ERROR_FACTOR / error)
    max_results = math.ceil(1 / (share - 2 * error))
    # Words contain no whitespace, so a space is an unambiguous delimiter.
    pairs = bigrams(lines).selectExpr(
        "concat(w1, ' ', w2) AS pair", f"spark_partition_id() % {MERGE_GROUPS} AS part"
    )
    return (
        pairs.groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(pair, {max_items_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
        # Combining zero sketches raises an error, so group by a constant to get no rows for empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("n").alias("total"),
        )
        .selectExpr(
            "total",
            f"inline(approx_top_k_estimate(sketch, {max_results})) AS (pair, estimate)",
        )
        .filter(F.col("estimate") >= F.col("total") * (share - error))
        .selectExpr(
            "split_part(pair, ' ', 1) AS w1",
            "split_part(pair, ' ', 2) AS w2",
            "estimate",
        )
    )
