"""Build packed training sequences from raw documents: ``python corpus_pipeline.py TABLES OUTPUT``.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return ``(doc_id, text, lang, source, n_chars)`` with values unchanged, and drop any other
column. Text is never truncated. A null text, source or language is treated as an empty string, and
documents with a null id are still processed.
Both deduplication stages collapse rows with the same id and text. Empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keyweave.llm import recipe
from keyweave.llm.exact_dedup import find_exact_duplicates
from keyweave.llm.mixing import fit_mixture
from keyweave.llm.packing import pack_pieces
from keyweave.llm.quality import quality_score
from keyweave.llm.rows import doc_key, filter_kept_documents
from keyweave.llm.simhash import find_near_duplicates
from keyweave.plans.scratch import LoopState, save_and_cleanup
from keyweave.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``."""
    score = quality_score(recipe.train_quality_network(spark, sf_dir))
    return docs.select(*recipe.DOCUMENT_COLUMNS).filter(
        score >= recipe.QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return filter_kept_documents(
        docs.select(*recipe.DOCUMENT_COLUMNS), find_exact_duplicates(docs)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster of similar SimHash fingerprints."""
    decisions = find_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return filter_kept_documents(docs.select(*recipe.DOCUMENT_COLUMNS), decisions)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to meet the token targets for sources, languages and topics."""
    mixture = fit_mixture(
        recipe.build_mixing_profile(docs), recipe.MIX_TARGETS, recipe.MIX_BUDGET
    )
    sampled = mixture.sample(
        docs.select(*recipe.DOCUMENT_COLUMNS),
        doc_key(),
        {"topic": recipe.document_topic()},
    )
    return sampled.filter("kept").select(*recipe.DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    return pack_pieces(recipe.tokenize_documents(docs), recipe.SEQUENCE_LENGTH)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is checkpointed as Parquet in the shared directory and read back. The previous
    checkpoint and the stage's intermediate tables are then cleaned up.
    """
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    checkpoints = LoopState("corpus")
    for _, stage in STAGES:
        docs = save_and_cleanup(partial(stage, spark, docs, sf_dir), checkpoints.save)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    options = parser.parse_args()
    run_pipeline(
        build_session("keyweave corpus pipeline"), options.tables
    ).write.parquet(options.output)
