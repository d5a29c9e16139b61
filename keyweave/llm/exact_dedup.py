"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table that is bucketed and sorted by digest. New digests are shuffled into
its buckets, checked against it with a sort-merge anti-join, and appended. The index is never shuffled
or rewritten, and texts are read once and never shuffled.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.llm.rows import doc_key
from keyweave.llm.text import ascii_lower, null_to_empty
from keyweave.plans.scratch import materialize, scratch_path
from keyweave.plans.settings import SHUFFLE_PARTITIONS
from keyweave.plans.skew import salted_lookup
from keyweave.sources.filesystem import Folder, require_new_output

# The bucket count is stored in the name of an empty marker file, after this prefix. Readers skip the file.
_BUCKETS_MARKER_PREFIX = "_buckets-"


class DigestIndex:
    """A digest index stored in the directory ``path``, which need not exist yet. Concurrent writers are not supported.

    ``num_buckets`` applies only when the index is created, and defaults to the number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, num_buckets: int | None = None):
        self._spark = spark
        folder = Folder(spark, path)
        self._path = folder.uri()
        markers = [
            name.removeprefix(_BUCKETS_MARKER_PREFIX)
            for name in folder.names()
            if name.startswith(_BUCKETS_MARKER_PREFIX)
        ]
        self.buckets = (
            int(markers[0]) if markers else num_buckets or SHUFFLE_PARTITIONS.get(spark)
        )
        if not markers:
            folder.mark(f"{_BUCKETS_MARKER_PREFIX}{self.buckets}")

    def read(self) -> DataFrame:
        """Return ``(digest, keep_id, keep_key, batch_id)`` for every indexed text, identifying its canonical document."""
        with self._registered() as table_name:
            return self._spark.table(table_name)

    def unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, partitioned to match its buckets."""
        return digests_df.repartition(self.buckets, "digest").join(
            self.read().hint("merge"), "digest", "left_anti"
        )

    def add(self, docs_df: DataFrame, batch_id: str, num_steps: int = 1) -> DataFrame:
        """Index a batch, and return ``(doc_id, keep_id, group_size, kept, text_sha256, doc_key)`` for each row.

        Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty.
        A text indexed by an earlier batch keeps its canonical document. For a new text, the row with
        the largest ``doc_id`` is kept; null ids sort lowest, and ``doc_key`` breaks ties. ``group_size``
        is the number of rows in the batch with that text. Rows with the same id and text get the same
        decision, and ``filter_kept_documents`` keeps one of them. Texts are hashed in full, regardless
        of length. Other columns are ignored, and empty input produces empty output.

        The batch is appended in ``num_steps`` id ranges, in descending order, and completed ranges
        survive a job failure. The call is idempotent: rerunning a batch with the same ``batch_id``
        appends only the missing digests and returns the same decisions.
        """
        if num_steps < 1:
            raise ValueError(f"a batch needs at least one step, not {num_steps}")
        digest = F.unhex(F.sha2(ascii_lower(null_to_empty("text")), 256)).alias(
            "digest"
        )
        digests_df = materialize(
            docs_df.select(F.col("doc_id").cast("bigint"), doc_key(), digest), "digests"
        )
        canonical_doc = F.max(
            F.struct(
                F.col("doc_id").alias("keep_id"), F.col("doc_key").alias("keep_key")
            )
        )
        groups_df = digests_df.groupBy("digest").agg(
            canonical_doc.alias("largest"), F.count("*").alias("group_size")
        )
        groups_df = materialize(
            groups_df.select("digest", "largest.*", "group_size"), "digest-groups"
        )
        for range_df in _split_by_id_range(groups_df, num_steps):
            self._append(
                self.unseen(range_df).select(
                    "digest", "keep_id", "keep_key", F.lit(batch_id)
                )
            )

        group_sizes_df = groups_df.select("digest", "group_size").repartition(
            self.buckets, "digest"
        )
        canonical_df = materialize(
            group_sizes_df.join(self.read().hint("merge"), "digest"), "keepers"
        )
        return salted_lookup(digests_df, canonical_df, "digest", "group_size").select(
            "doc_id",
            "keep_id",
            "group_size",
            (
                F.expr("doc_id <=> keep_id AND doc_key = keep_key")
                & (F.col("batch_id") == batch_id)
            ).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "doc_key",
        )

    def compact_into(self, path: str, num_buckets: int | None = None) -> "DigestIndex":
        """Copy the index to the new directory ``path``, compacting each bucket's appended files into one sorted file.

        Pass ``num_buckets`` to rebucket an index that has outgrown its bucket count, which requires a
        shuffle. This index is not modified; switch to the copy only after the call has returned.
        """
        require_new_output(self._spark, path)
        compacted = DigestIndex(self._spark, path, num_buckets or self.buckets)
        # Digests are already unique, but deduplicating makes Spark read each bucket in a single task.
        index_df = self.read().dropDuplicates(["digest"])
        compacted._append(
            index_df
            if compacted.buckets == self.buckets
            else index_df.repartition(compacted.buckets, "digest")
        )
        return compacted

    def _append(self, df: DataFrame) -> None:
        with self._registered() as table_name:
            df.write.insertInto(table_name)

    @contextmanager
    def _registered(self) -> Iterator[str]:
        """Temporarily register the index as a catalog table and yield its name.

        Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps the files.
        """
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = self._path.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} (digest BINARY, keep_id BIGINT, keep_key BIGINT, batch_id STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def find_exact_duplicates(docs_df: DataFrame, num_steps: int = 2) -> DataFrame:
    """Return the ``DigestIndex.add`` decisions for a standalone corpus, using a temporary index in scratch space."""
    spark = docs_df.sparkSession
    return DigestIndex(spark, scratch_path(spark, "digest-index")).add(
        docs_df, "corpus", num_steps
    )


def _split_by_id_range(groups_df: DataFrame, num_steps: int) -> list[DataFrame]:
    """Split the groups into equal-width ``keep_id`` ranges, in descending order. Null ids go in the last range."""
    min_id, max_id = groups_df.selectExpr(
        "nvl(min(keep_id), 0)", "nvl(max(keep_id), 0)"
    ).first()
    width = (max_id - min_id) // num_steps + 1
    keep_id = F.coalesce("keep_id", F.lit(min_id))
    return [
        groups_df.filter(keep_id.between(max(upper - width + 1, min_id), upper))
        for upper in range(max_id, min_id - 1, -width)
    ]
