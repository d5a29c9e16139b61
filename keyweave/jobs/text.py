"""Jobs that process plain text files."""

from pyspark.sql import DataFrame, SparkSession

from keyweave.operators import text
from keyweave.sources.lines import read_lines


def relative_frequency(spark: SparkSession, pattern: str) -> DataFrame:
    """Return ``(w1, w2, freq)``, where ``freq`` is P(w2 | w1) for adjacent words within a line."""
    return text.relative_frequency(read_lines(spark, pattern)).drop("n")
