"""Predefined ``(spark, sf_dir)`` queries, each applying one operator to a full table in a dataset directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). Where a query can be expressed
in SQL, a constant holds the equivalent DuckDB query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.llm import recipe
from keyweave.llm.exact_dedup import find_exact_duplicates
from keyweave.llm.mixing import fit_mixture
from keyweave.llm.neighbours import PostingIndex
from keyweave.llm.packing import pack_pieces
from keyweave.llm.quality import quality_score
from keyweave.llm.recipe import read_corpus_table
from keyweave.llm.sharding import assign_shards
from keyweave.llm.simhash import find_near_duplicates
from keyweave.llm.text import to_utf8_bytes
from keyweave.llm.warc import WebArchive, payload_digest, resolve_revisits
from keyweave.plans.scratch import materialize, scratch_path

NUM_SHARDS = 24
SHARD_DIMENSIONS = ["source", "lang", "n_chars"]
# Per-document storage overhead in a shard, in addition to the text.
ID_BYTES = 8


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampling probability in the source/language/topic mixture and whether it is sampled."""
    profile = materialize(
        recipe.build_mixing_profile(read_corpus_table(spark, sf_dir, "documents")),
        "mixing-profile",
    )
    mixture = fit_mixture(profile, recipe.MIX_TARGETS, recipe.MIX_BUDGET)
    return mixture.sample(profile, F.col("doc_key")).drop("doc_key")


EXACT_DEDUP_SQL = """
WITH digests AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS d
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, d AS text_sha256
FROM digests WINDOW same AS (PARTITION BY d)"""


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the largest id among documents with the same text, ignoring ASCII case."""
    return find_exact_duplicates(read_corpus_table(spark, sf_dir, "documents")).drop(
        "doc_key"
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours of each one whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    return PostingIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the quality classifier on 75% of the labels and score every document."""
    score = quality_score(recipe.train_quality_network(spark, sf_dir))
    docs = read_corpus_table(spark, sf_dir, "documents")
    scored = docs.select(
        "doc_id", recipe.is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= recipe.QUALITY_THRESHOLD).cast("int")
    )


def hilbert_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by row count and clustered by source, language and length."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    size = F.length(to_utf8_bytes("text")).cast("bigint") + ID_BYTES
    checksum = F.crc32(to_utf8_bytes("text"))
    doc_metadata = docs.select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32"), *SHARD_DIMENSIONS
    )
    assigned = assign_shards(
        doc_metadata, SHARD_DIMENSIONS, NUM_SHARDS, tiebreak=["text_crc32", "doc_id"]
    )
    # Shards are balanced by row count. Adding a shard would move every boundary, so grown_shard is always null.
    placement_exprs = [
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve",
    ]
    return assigned.selectExpr(
        "doc_id", "size", "text_crc32", *placement_exprs, *SHARD_DIMENSIONS
    )


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return find_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    ).drop("doc_key")


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into 2,048-token sequences, replacing each piece's ids with a checksum."""
    pieces = recipe.tokenize_documents(read_corpus_table(spark, sf_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), recipe.SEQUENCE_LENGTH)


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1]
                        FOR i IN range(1, 160, 5)], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads"""


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, fetch each URL through the capture index, and return the record metadata."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    archive = WebArchive(spark, scratch_path(spark, "archive"))
    archive.write(pages)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": payload_digest("payload"),
    }
    records = (
        archive.fetch(pages)
        .withColumns(payload_cols)
        .drop("payload", "url", "declared_digest")
    )
    return resolve_revisits(records, list(payload_cols)).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )
