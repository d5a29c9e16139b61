"""Bigram counts and relative frequencies.

Words are compared without normalization, and n-grams never cross line boundaries. Bigrams are
aggregated before any further processing, so the downstream cost of a very common word depends only
on its distinct neighbours, which are themselves split up if there are many.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyweave.functions.ordering import descending
from keyweave.functions.sets import collect_sorted
from keyweave.functions.text import split_lines, split_words, word_ngrams
from keyweave.operators.keyed import count_by_key, with_share
from keyweave.operators.ranking import first_n
from keyweave.plans.blocks import block_count, deal_into_blocks
from keyweave.plans.scratch import materialize
from keyweave.plans.skew import hot_group_totals, lookup, with_group_total

BIGRAM_COLUMNS = ["w1", "w2"]


def split_into_lines(
    documents: DataFrame, text_column: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one ``(*keep, line)`` row per non-empty line of each document."""
    return documents.select(*keep, F.explode(split_lines(text_column)).alias("line"))


def ngrams(lines: DataFrame, size: int, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``(*keep, pos, w1, w2, ...)`` for each n-gram of ``size`` words in ``line``. ``pos`` is 1-based."""
    word_columns = [f"w{position}" for position in range(1, size + 1)]
    return (
        lines.select(*keep, split_words("line").alias("_words"))
        .select(
            *keep,
            F.posexplode(word_ngrams("_words", word_columns)).alias("_index", "_run"),
        )
        .select(*keep, (F.col("_index") + 1).alias("pos"), "_run.*")
    )


def word_postings(lines: DataFrame) -> DataFrame:
    """Build an inverted index ``(word, line_id, places, n_lines)`` of each word's positions and line count."""
    words = lines.select(
        "line_id", F.posexplode(split_words("line")).alias("index", "word")
    )
    positions = words.groupBy("word", "line_id").agg(
        collect_sorted(F.col("index") + 1).alias("places")
    )
    postings = materialize(positions, "postings").withColumn("lines", F.lit(1))
    return with_group_total(postings, ["word"], "lines", "n_lines").drop("lines")


def bigrams(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``(*keep, pos, w1, w2)`` for each pair of adjacent words in ``line``."""
    return ngrams(lines, 2, keep)


def bigram_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count of each bigram as ``(*by, w1, w2, n)``."""
    return count_by_key(bigrams(lines, by), [*by, *BIGRAM_COLUMNS])


def marginal_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count bigrams by first word as ``(*by, w1, n)``. The last word of a line does not start a bigram."""
    return count_by_key(bigrams(lines, by), [*by, "w1"])


def relative_frequency(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, w1, w2, n, freq)``, where ``freq`` is the probability that ``w2`` follows ``w1``.

    Most bigrams are rare, so their counts are many times larger than the text. Each task therefore
    aggregates one block of lines rather than a whole input split. A first pass determines the number of
    blocks and finds the hot words. ``lines`` is read twice and must be deterministic.
    """
    prefix_keys = [*by, "w1"]
    totals = materialize(
        hot_group_totals(marginal_counts(lines, by), prefix_keys), "first-words"
    )
    [num_bigrams] = totals.agg(F.sum("n")).first()
    # A task holds both the partial and the final aggregates of its block at the same time.
    num_blocks = block_count(lines.sparkSession, 2 * (num_bigrams or 0))
    partitioned = deal_into_blocks(lines.select(*by, "line"), num_blocks, "_block")
    counts = bigram_counts(partitioned, ["_block", *by]).drop("_block")
    return with_share(counts, prefix_keys, totals=totals, blocks=num_blocks)


def trigram_frequency(lines: DataFrame) -> DataFrame:
    """Return ``(w1, w2, w3, n, freq)``, where ``freq`` is the probability that ``w3`` follows ``w1 w2``."""
    return with_share(
        count_by_key(ngrams(lines, 3), [*BIGRAM_COLUMNS, "w3"]), BIGRAM_COLUMNS
    )


def neighbour_counts(lines: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return symmetric co-occurrence counts ``(word, neighbour, n)`` for words at most ``max_distance`` apart."""
    if max_distance < 1:
        raise ValueError(f"the reach must be at least 1, not {max_distance}")
    tokens = lines.select(split_words("line").alias("words")).selectExpr(
        "words", "posexplode_outer(words) AS (i, w1)"
    )
    forward_pairs = tokens.selectExpr(
        "w1", f"explode(slice(words, i + 2, {max_distance})) AS w2"
    )
    # Count each pair in one direction and mirror the result afterwards to halve the shuffle.
    counts = count_by_key(
        forward_pairs.selectExpr("least(w1, w2) AS a", "greatest(w1, w2) AS b"),
        ["a", "b"],
    )
    return counts.selectExpr(
        "inline(if(a = b, array((a AS word, a AS neighbour, 2 * n AS n)),"
        " array((a AS word, b AS neighbour, n), (b AS word, a AS neighbour, n))))"
    )


def neighbour_frequency(lines: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return ``(word, neighbour, n, freq)``, where ``freq`` is the neighbour's share of the word's co-occurrences."""
    return with_share(neighbour_counts(lines, max_distance), ["word"])


def top_bigrams(counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent bigrams as ``(pos, w1, w2, n)``."""
    return first_n(counts, [], [descending("n"), *BIGRAM_COLUMNS], n).select(
        "pos", *BIGRAM_COLUMNS, "n"
    )


def top_next_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """Return each word's ``n`` most likely next words as ``(w1, pos, w2, n, freq)``."""
    ranked = first_n(counts, ["w1"], [descending("n"), "w2"], n)
    totals = counts.groupBy("w1").agg(F.sum("n").alias("total"))
    return ranked.join(totals, "w1").selectExpr(
        "w1", "pos", "w2", "n", "n / total AS freq"
    )


def autocomplete_hit_rates(completions: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the hit rate and cumulative hit rate per completion rank as ``(pos, hits, hit_rate, hit_rate_up_to)``.

    ``completions`` comes from ``top_next_words``, and ``counts`` holds the bigram counts of a held-out text.
    """
    by_rank = (
        completions.select(*BIGRAM_COLUMNS, "pos")
        .join(counts, BIGRAM_COLUMNS, "left")
        .groupBy("pos")
    )
    hits = by_rank.agg(F.expr("nvl(sum(n), 0) AS hits"))
    total = counts.agg(F.sum("n")).scalar()
    # The unpartitioned window is safe because there is only one row per rank.
    cumulative_hits = F.sum("hits").over(Window.orderBy("pos"))
    return hits.withColumns(
        {"hit_rate": F.col("hits") / total, "hit_rate_up_to": cumulative_hits / total}
    )


def trending_bigrams(daily_counts: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` bigrams by day-over-day increase as ``(written_date, pos, w1, w2, n, rise)``.

    ``daily_counts`` has columns ``(written_date, w1, w2, n)`` and may have multiple rows per day and bigram.
    """
    # Add each count to its own day's rise and subtract it from the next day's to avoid a self-join.
    deltas = daily_counts.selectExpr(
        *BIGRAM_COLUMNS,
        "stack(2, written_date, n, n, date_add(written_date, 1), 0L, -n) AS (written_date, n, rise)",
    )
    changes = deltas.groupBy("written_date", *BIGRAM_COLUMNS).agg(
        F.sum("n").alias("n"), F.sum("rise").alias("rise")
    )
    ranked = first_n(
        changes.filter("rise > 0"),
        ["written_date"],
        [descending("rise"), *BIGRAM_COLUMNS],
        n,
    )
    return ranked.select("written_date", "pos", *BIGRAM_COLUMNS, "n", "rise")


def collocations(counts: DataFrame, min_count: int = 5) -> DataFrame:
    """Return ``(w1, w2, n, lift)``, where ``lift`` is the observed count over the count expected under independence."""
    w1_totals = counts.groupBy("w1").agg(F.sum("n").alias("as_first"))
    w2_totals = counts.groupBy("w2").agg(F.sum("n").alias("as_second"))
    frequent = lookup(
        lookup(counts.filter(F.col("n") >= min_count), w1_totals, "w1", "left"),
        w2_totals,
        "w2",
        "left",
    )
    expected = F.col("as_first") / counts.agg(F.sum("n")).scalar() * F.col("as_second")
    return frequent.select(*BIGRAM_COLUMNS, "n", (F.col("n") / expected).alias("lift"))
