"""Line splitting, word tokenization and n-grams."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_lines(text: Column | str) -> Column:
    """Split text on LF or CR, dropping empty lines."""
    return F.regexp_extract_all(text, F.lit(r"[^\n\r]+"), 0)


def split_words(line: Column | str) -> Column:
    """Tokenize a line on ASCII whitespace, without normalization. Non-breaking spaces are not delimiters."""
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def word_ngrams(words: Column | str, field_names: Sequence[str]) -> Column:
    """Return all n-grams of length ``len(field_names)`` as an array of structs with those fields."""
    num_ngrams = F.greatest(F.size(words) - (len(field_names) - 1), F.lit(0))
    return F.arrays_zip(
        *[
            F.slice(words, start, num_ngrams).alias(name)
            for start, name in enumerate(field_names, 1)
        ]
    )
