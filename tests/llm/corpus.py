"""Synthetic test documents, including edge cases, and reference implementations of the text functions."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """row id digest doc_key kept keep_id key count host path rule verdict listed fingerprint component_id score
    serial size place curve shard slot lot rank slice offset sequence_id vector lists payload original n layout turns
    seen topic _salt _hot _rows _slice a.b""".split()


def create_df(spark, rows, schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(list(rows), row_type))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("clash").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def prose(rng: random.Random, words: int) -> str:
    syllables = [
        "an",
        "ber",
        "ción",
        "de",
        "er",
        "fü",
        "ing",
        "lo",
        "mi",
        "on",
        "qua",
        "re",
        "st",
        "the",
        "ur",
    ]
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
        ).capitalize()
        + "."
    )


def make_edge_case_documents() -> list[tuple]:
    """Generate documents with nulls, empty and very long texts, exact and near duplicates, and duplicate rows and ids."""
    rng = random.Random(0)
    duplicate_text = prose(rng, 40)
    article = prose(rng, 900)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "One",
        "Ünï É",
        "ünï É",
        "a\xa0b\x0bc\x1cd e",
        prose(rng, 60_000),
    ]
    texts += (
        [duplicate_text] * 20
        + [duplicate_text.replace("e", "E"), article]
        + [f"{article} {word}" for word in ("x", "y", "z")]
    )
    texts += [prose(rng, rng.randint(2, 200)) for _ in range(25)]
    rows = [
        (
            index - 5,
            text,
            rng.choice(["en", "en", "de", "es", None]),
            rng.choice(["hot", "hot", "b", "", None]),
            n_chars,
        )
        for index, text in enumerate(texts)
        for n_chars in [None if text is None else len(text)]
    ]
    id_edge_cases = [
        (None, "no id at all"),
        (None, duplicate_text),
        (7, "an id used twice"),
        (2**63 - 1, "one"),
        (-(2**63), "end"),
    ]
    return [
        *rows,
        rows[-1],
        rows[-1],
        *[(doc_id, text, "en", "b", len(text)) for doc_id, text in id_edge_cases],
    ]


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_simhash(text: str | None, shingle_size: int = 4) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = Counter(
        bit for value in hashes for bit in range(64) if value >> bit & 1
    )
    return sum(1 << bit for bit, count in bit_counts.items() if 2 * count > len(hashes))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
