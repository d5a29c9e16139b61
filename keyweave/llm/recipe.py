"""Production settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.llm.byte_network import ByteNetwork
from keyweave.llm.mixing import MixtureTarget, classify_topic_by_keywords, count_words
from keyweave.llm.quality import fit_quality_model
from keyweave.llm.rows import doc_key
from keyweave.llm.tokens import tokenize_into_pieces, get_tokenizer_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

QUALITY_THRESHOLD = 0.7

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

# Downweight large sources, give languages fixed proportions, and slightly upweight rare topics.
MIX_TARGETS = {
    "source": MixtureTarget(exponent=0.5),
    "lang": MixtureTarget({"en": 0.5, "de": 0.17, "fr": 0.17}),
    "topic": MixtureTarget(exponent=0.9),
}
MIX_BUDGET = 0.6
# Case-sensitive keywords used for topic classification.
TOPIC_KEYWORDS = {
    "technical": ["password", "api_key", "://"],
    "legal": ["License", "Copyright", "rights reserved"],
    "contact": ["@"],
}

TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LENGTH = 2048


def read_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_quality_network(spark: SparkSession, sf_dir: str) -> ByteNetwork:
    """Train the quality network on the ``documents`` and ``labels`` in ``sf_dir``, excluding held-out labels."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return fit_quality_model(
        read_corpus_table(spark, sf_dir, "documents"), train_labels
    )


def document_topic() -> Column:
    """Classify a document's topic by the keywords in its ``text``."""
    return classify_topic_by_keywords("text", TOPIC_KEYWORDS)


def build_mixing_profile(docs: DataFrame) -> DataFrame:
    """Return the per-document columns needed for mixing: ``(doc_id, source, lang, topic, tokens, doc_key)``."""
    token_count = count_words("text").alias("tokens")
    return docs.select(
        "doc_id",
        "source",
        "lang",
        document_topic().alias("topic"),
        token_count,
        doc_key(),
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence: ``(doc_id, start, length, ids_crc32, doc_tokens, ids)``."""
    pieces = tokenize_into_pieces(
        docs,
        get_tokenizer_path(TOKENIZER_FILENAME),
        END_OF_DOCUMENT_ID,
        SEQUENCE_LENGTH,
        by_word=True,
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
