"""Queries on the ``text_lines`` and ``documents`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.incremental.batches import split_by_file
from keyweave.incremental.text import BigramCounts
from keyweave.jobs import exports
from keyweave.models import embeddings
from keyweave.models.next_word import NextWordModel
from keyweave.operators import text, text_sketches
from keyweave.operators.centrality import page_rank
from keyweave.operators.similar_vectors import nearest_neighbours
from keyweave.plans.scratch import scratch_path
from keyweave.queries.inputs import WORD_PAIRS_CTE, LINE_WORDS_SQL
from keyweave.sources.tables import read_table, table_path

# Hold out every Nth line from training to evaluate next-word predictions.
HELD_OUT_EVERY = 10


def _read_text_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "text_lines", spread=True)


def _counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return text.bigram_counts(_read_text_lines(spark, sf_dir))


def _training_and_held_out_counts(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines = _read_text_lines(spark, sf_dir)
    is_held_out = F.col("line_id") % HELD_OUT_EVERY == 0
    return text.bigram_counts(lines.filter(~is_held_out)), text.bigram_counts(
        lines.filter(is_held_out)
    )


def bigrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract every bigram with its line id and position in the line."""
    return text.bigrams(_read_text_lines(spark, sf_dir), keep=["line_id"])


BIGRAMS_SQL = f"WITH {WORD_PAIRS_CTE} SELECT line_id, pos, w1, w2 FROM pairs"


def bigram_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally merge batches of text files into a stored table of bigram counts."""
    count_store = BigramCounts(spark, scratch_path(spark, "bigram-counts"))
    for batch in split_by_file(_read_text_lines(spark, sf_dir)):
        count_store.add_files(batch)
    return count_store.counts()


BIGRAM_COUNTS_SQL = f"WITH {WORD_PAIRS_CTE} SELECT * FROM counts"


def word_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a sorted inverted index from each word to the lines and positions where it occurs."""
    return exports.word_index(
        spark, table_path(sf_dir, "text_lines"), scratch_path(spark, "word-index")
    )


WORD_INDEX_SQL = f"""WITH {WORD_PAIRS_CTE}
SELECT word, line_id, list(place ORDER BY place) AS places, count(*) OVER (PARTITION BY word) AS n_lines
FROM (SELECT line_id, unnest(w) AS word, generate_subscripts(w, 1)::INT AS place FROM worded) GROUP BY word, line_id"""


def marginal_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bigrams that start with each word: the denominator of its relative frequencies."""
    return text.marginal_counts(_read_text_lines(spark, sf_dir))


MARGINAL_COUNTS_SQL = (
    f"WITH {WORD_PAIRS_CTE} SELECT w1, count(*) AS n FROM pairs GROUP BY w1"
)


def top_bigrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent bigrams."""
    return text.top_bigrams(_counts(spark, sf_dir))


TOP_BIGRAMS_SQL = f"""WITH {WORD_PAIRS_CTE}
SELECT row_number() OVER (ORDER BY n DESC, w1, w2)::INT AS pos, * FROM counts QUALIFY pos <= 10"""


def top_next_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an autocomplete table of the ten most likely next words for each word."""
    return text.top_next_words(_counts(spark, sf_dir))


TOP_NEXT_WORDS_SQL = f"""WITH {WORD_PAIRS_CTE}
SELECT w1, row_number() OVER (PARTITION BY w1 ORDER BY n DESC, w2)::INT AS pos, w2, n,
       n / sum(n) OVER (PARTITION BY w1) AS freq
FROM counts QUALIFY pos <= 10"""


def completion_hit_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an autocomplete table from 90% of lines and compute its hit rate by rank on the held-out 10%."""
    training_counts, held_out_counts = _training_and_held_out_counts(spark, sf_dir)
    return text.autocomplete_hit_rates(
        text.top_next_words(training_counts), held_out_counts
    )


COMPLETION_HIT_RATE_SQL = f"""WITH {WORD_PAIRS_CTE},
offered AS (
    SELECT w1, w2, row_number() OVER (PARTITION BY w1 ORDER BY count(*) DESC, w2)::INT AS pos
    FROM pairs WHERE line_id % 10 <> 0 GROUP BY w1, w2),
held_out AS (SELECT line_id, w1, w2 FROM pairs WHERE line_id % 10 = 0),
places AS (SELECT pos, count(line_id) AS hits FROM offered LEFT JOIN held_out USING (w1, w2) GROUP BY pos)
SELECT *, hits / (SELECT nullif(count(*), 0) FROM held_out) AS hit_rate,
       sum(hits) OVER (ORDER BY pos) / (SELECT nullif(count(*), 0) FROM held_out) AS hit_rate_up_to
FROM places WHERE pos <= 10"""


def neighbour_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the relative frequency of each word's neighbours within two positions on either side."""
    return text.neighbour_frequency(_read_text_lines(spark, sf_dir))


NEIGHBOUR_FREQUENCY_SQL = f"""WITH {WORD_PAIRS_CTE},
places AS (SELECT line_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM worded),
near AS (
    SELECT x.word, y.word AS neighbour, count(*) AS n
    FROM (SELECT *, place + unnest([-2, -1, 1, 2]) AS other FROM places) x
    JOIN places y ON y.line_id = x.line_id AND y.place = x.other GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY word) AS freq FROM near"""


def trigram_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the probability of each next word given the two preceding words."""
    return text.trigram_frequency(_read_text_lines(spark, sf_dir))


TRIGRAM_FREQUENCY_SQL = f"""WITH {WORD_PAIRS_CTE},
triples AS (
    SELECT x.w1, x.w2, y.w2 AS w3, count(*) AS n
    FROM pairs x JOIN pairs y ON y.line_id = x.line_id AND y.pos = x.pos + 1 GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY w1, w2) AS freq FROM triples"""


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score bigrams that occur at least five times by lift (observed over expected count)."""
    return text.collocations(_counts(spark, sf_dir))


COLLOCATIONS_SQL = f"""WITH {WORD_PAIRS_CTE}
SELECT *, n * sum(n) OVER () / (sum(n) OVER (PARTITION BY w1) * sum(n) OVER (PARTITION BY w2)) AS lift
FROM counts QUALIFY n >= 5"""


def relative_frequency_by_lang(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute next-word probabilities for each document language."""
    documents = read_table(spark, sf_dir, "documents", spread=True).filter(
        "lang IS NOT NULL"
    )
    return text.relative_frequency(
        text.split_into_lines(documents, "text", keep=["lang"]), by=["lang"]
    )


RELATIVE_FREQUENCY_BY_LANG_SQL = rf"""WITH
document_lines AS (SELECT lang, unnest(regexp_split_to_array(text, '[\n\r]')) AS line FROM documents),
worded AS (SELECT lang, {LINE_WORDS_SQL} AS w FROM document_lines WHERE lang IS NOT NULL),
pairs AS (SELECT lang, unnest(w[:-2]) AS w1, unnest(w[2:]) AS w2 FROM worded WHERE len(w) >= 2),
counts AS (SELECT *, count(*) AS n FROM pairs GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY lang, w1) AS freq FROM counts"""


def word_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score words by PageRank over the bigram graph, with edges weighted by count."""
    return page_rank(
        _counts(spark, sf_dir).toDF("id", "target", "n")
    ).withColumnRenamed("id", "word")


def approx_next_word_variety(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct words that follow each word."""
    return text_sketches.approx_distinct_next_words(_read_text_lines(spark, sf_dir))


def approx_frequent_bigrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the heavy hitters that account for at least 0.1% of all bigrams, with estimated counts."""
    return text_sketches.frequent_bigrams(_read_text_lines(spark, sf_dir))


def next_word_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a smoothed next-word model on 90% of lines and score the bigrams in the held-out 10%."""
    training_counts, held_out_counts = _training_and_held_out_counts(spark, sf_dir)
    return NextWordModel(training_counts).score(held_out_counts)


NEXT_WORD_MODEL_SQL = f"""WITH {WORD_PAIRS_CTE},
train AS (SELECT w1, w2, count(*) AS seen FROM pairs WHERE line_id % 10 <> 0 GROUP BY ALL),
held_out AS (SELECT w1, w2, count(*) AS n FROM pairs WHERE line_id % 10 = 0 GROUP BY ALL),
terms AS (
    SELECT *, (coalesce(leaders, 0) + 1) / (SELECT count(*) + count(DISTINCT w2) + 1 FROM train) AS base
    FROM held_out LEFT JOIN train USING (w1, w2)
    LEFT JOIN (SELECT w1, sum(seen) AS uses, count(*) AS followers FROM train GROUP BY w1) USING (w1)
    LEFT JOIN (SELECT w2, count(*) AS leaders FROM train GROUP BY w2) USING (w2))
SELECT w1, w2, n, coalesce((greatest(coalesce(seen, 0) - 0.75, 0) + 0.75 * followers * base) / uses, base) AS prob
FROM terms"""


def word_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train word embeddings from co-occurrence counts and return each word's five nearest neighbours."""
    vectors = embeddings.word_vectors(
        text.neighbour_counts(_read_text_lines(spark, sf_dir))
    )
    return nearest_neighbours(vectors, n=5).toDF(
        "word", "pos", "similar_word", "similarity"
    )
