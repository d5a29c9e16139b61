"""Tokenize documents into pieces of token ids, serialized as little-endian unsigned 32-bit integers."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from keyweave.llm.batches import ROWS_PER_BATCH, map_partition_rows
from keyweave.llm.text import to_utf8_bytes
from keyweave.llm.word_memory import WordEncodingCache

ID_BYTES = 4
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the ids into pieces of at most ``max_length`` tokens.

    Returns ``(doc_id, start, length, doc_tokens, ids)``. ``tokenizer_path`` is a JSON file for the
    ``tokenizers`` library and only needs to exist on the driver. Set ``by_word`` if the tokenizer drops
    whitespace and no token spans it. Each distinct word is then encoded only once, which produces the
    same ids several times faster.

    A null or empty text produces only ``end_id``, and invalid UTF-8 is decoded as U+FFFD. Null ids and
    duplicate rows get no special handling. Long texts produce more pieces and are never truncated.
    Other columns are ignored, and empty input produces an empty result.
    """
    if max_length < 1:
        raise ValueError(f"a piece must hold at least one id, not {max_length}")
    # Workers reuse broadcast values across tasks, so an encoder cached in this dict is reused too.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = _build_encoder(
                tokenizer_broadcast.value["definition"], by_word
            )
        while batch := list(islice(rows, ROWS_PER_BATCH)):
            doc_ids, texts = zip(*batch)
            for doc_id, token_ids in zip(
                doc_ids, tokenizer_broadcast.value["encoder"](texts)
            ):
                token_bytes = token_ids.tobytes() + end_id_bytes
                num_tokens = len(token_ids) + 1
                for start in range(0, num_tokens, max_length):
                    piece = token_bytes[
                        start * ID_BYTES : (start + max_length) * ID_BYTES
                    ]
                    yield doc_id, start, len(piece) // ID_BYTES, num_tokens, piece

    return map_partition_rows(
        docs.select("doc_id", to_utf8_bytes("text").alias("text")),
        tokenize_partition,
        PIECE_SCHEMA,
    )


def _build_encoder(
    tokenizer_json: str, by_word: bool
) -> Callable[[Sequence[bytes]], Iterable[np.ndarray]]:
    # Disable tokenizer parallelism by default because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> np.ndarray:
        [encoding] = tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")

    return WordEncodingCache(encode).encode_all if by_word else partial(map, encode)
