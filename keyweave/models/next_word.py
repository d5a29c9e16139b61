"""A bigram language model with Kneser-Ney smoothing, so unseen bigrams and words get a nonzero probability."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyweave.operators.text import BIGRAM_COLUMNS
from keyweave.plans.skew import lookup


@dataclass(frozen=True)
class NextWordModel:
    """A next-word model built from bigram ``counts`` ``(w1, w2, n)``.

    ``discount`` is subtracted from every observed bigram count. Each context's discounted mass is
    redistributed over all next words in proportion to their continuation counts (distinct preceding words).
    """

    counts: DataFrame
    discount: float = 0.75

    def __post_init__(self):
        if not 0 < self.discount <= 1:
            raise ValueError(
                f"the discount must be above 0 and at most 1, not {self.discount}"
            )

    def score(self, bigrams: DataFrame) -> DataFrame:
        """Add ``prob``, the probability of ``w2`` given ``w1``, to each row of ``bigrams``."""
        # The filter makes every branch below depend on ``n``, so they all reuse the shuffle that produced the counts.
        observed = self.counts.filter("n > 0").select(
            *BIGRAM_COLUMNS, F.col("n").alias("_seen")
        )
        contexts = observed.groupBy("w1").agg(
            F.sum("_seen").alias("_uses"), F.count("_seen").alias("_followers")
        )
        continuations = observed.groupBy("w2").agg(F.count("_seen").alias("_leaders"))
        # Add-one smoothing: one count per known next word, plus one shared by all out-of-vocabulary words.
        continuation_total = continuations.selectExpr(
            "coalesce(sum(_leaders), 0) + count(*) + 1"
        ).scalar()

        joined = lookup(bigrams, observed, BIGRAM_COLUMNS, "left")
        joined = lookup(
            lookup(joined, contexts, "w1", "left"), continuations, "w2", "left"
        )
        continuation_prob = (F.coalesce("_leaders", F.lit(0)) + 1) / continuation_total
        discounted_count = F.coalesce(F.col("_seen") - self.discount, F.lit(0.0))
        smoothed_prob = (
            discounted_count + self.discount * F.col("_followers") * continuation_prob
        ) / F.col("_uses")
        return joined.select(
            *bigrams.columns, F.coalesce(smoothed_prob, continuation_prob).alias("prob")
        )
