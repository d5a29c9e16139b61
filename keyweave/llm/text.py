"""Text helpers that use ASCII-only case and whitespace rules, so results do not depend on language or locale."""

import re
import string
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

SEGMENT_BYTES = 2**18

_WHITESPACE_PATTERN = re.compile(rb"\s")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return null_to_empty(text).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def iter_text_segments(
    text: bytes, segment_bytes: int = SEGMENT_BYTES
) -> Iterator[bytes]:
    """Yield the full text in segments split at ASCII whitespace, to limit memory use on long texts."""
    start = 0
    while start < len(text):
        match = _WHITESPACE_PATTERN.search(text, start + segment_bytes)
        end = match.end() if match else len(text)
        yield text[start:end]
        start = end
