"""Score document quality with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Its weights (130 KB) are serialized
with the tasks, so scoring is a single pass over the full texts and requires no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from keyweave.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    TrainingConfig,
    split_into_chunks,
)
from keyweave.llm.text import to_utf8_bytes

# Pseudo-counts for the label prior: without training data, a document is assumed to be good.
PRIOR_GOOD, PRIOR_BAD = 4, 1
CHUNKS_PER_CALL = 4096


def fit_quality_model(
    docs_df: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 4000,
    max_chunks: int = 32,
    training: TrainingConfig = TrainingConfig(),
) -> ByteNetwork:
    """Train a binary classifier on the ``text`` column alone. ``labels`` is joined to ``docs_df`` on ``doc_id``.

    Training uses up to ``max_examples`` labelled rows sampled by hash, with up to ``max_chunks`` evenly
    spaced chunks per text: 16 MB at the defaults. Labels that are null, have no id or are neither 0
    nor 1 are ignored. Labels are deduplicated, and a document with both labels is an example of both
    classes. Unless both classes are present, every text gets the same score, which is 0.8 if there are no labels.
    """

    @F.arrow_udf(BinaryType())
    def sample_chunks(texts: pa.Array) -> pa.Array:
        def select_evenly_spaced(chunks: np.ndarray) -> bytes:
            return chunks[
                np.linspace(0, len(chunks) - 1, min(len(chunks), max_chunks), dtype=int)
            ].tobytes()

        return pa.array(
            [select_evenly_spaced(split_into_chunks(text.as_py())) for text in texts],
            pa.binary(),
        )

    valid_labels_df = labels.select("doc_id", F.col(label).alias("label")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    sampled_labels = (
        valid_labels_df.distinct()
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(max_examples)
        .toArrow()
    )
    # Inline the ids as literals so that predicate pushdown can skip row groups and pages that contain none of them.
    id_literals = ", ".join(
        f"{doc_id:d}" for doc_id in sampled_labels["doc_id"].to_pylist()
    )
    sampled_labels_df = F.broadcast(
        docs_df.sparkSession.createDataFrame(sampled_labels)
    )
    examples_df = (
        docs_df.select("doc_id", "text")
        .filter(f"doc_id IN ({id_literals or 'NULL'})")
        .join(sampled_labels_df, "doc_id")
    )
    examples_df = examples_df.select(
        "label", sample_chunks(to_utf8_bytes("text")).alias("chunks")
    )
    # Documents may have duplicate ids, so reapply the limit after the join.
    sample = (
        examples_df.orderBy(F.xxhash64("chunks"), "label").limit(max_examples).collect()
    )

    texts = [
        np.frombuffer(row.chunks, np.uint8).reshape(-1, CHUNK_BYTES) for row in sample
    ]
    targets = np.array([row.label for row in sample], float)
    prior = (targets.sum() + PRIOR_GOOD) / (len(targets) + PRIOR_GOOD + PRIOR_BAD)
    return ByteNetwork.fit(texts, targets, prior, training)


def quality_score(network: ByteNetwork, text: Column | str = "text") -> Column:
    """Return the predicted probability that a text has label 1. Texts are scored in full, regardless of length.

    Identical texts get the same score. Null is treated as empty, and an empty text is scored as one chunk of padding.
    """

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [[], *map(network.probabilities, _iter_chunk_batches(texts))]
            )
        )

    return score(to_utf8_bytes(text))


def _iter_chunk_batches(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """Yield the chunked texts in batches of about ``CHUNKS_PER_CALL`` chunks."""
    batch, num_chunks = [], 0
    for text in texts:
        batch.append(split_into_chunks(text.as_py()))
        num_chunks += len(batch[-1])
        if num_chunks >= CHUNKS_PER_CALL:
            yield batch
            batch, num_chunks = [], 0
    if batch:
        yield batch
