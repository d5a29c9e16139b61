"""Helpers for hashing rows, passing columns through operators, and filtering documents by keep/drop decisions."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyweave.llm.bloom import MAX_USEFUL_KEYS, BlockedBloomFilter
from keyweave.plans.scratch import materialize


def doc_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that distinguishes documents with null or duplicate ids."""
    return F.xxhash64("doc_id", "text").alias("doc_key")


def hash_to_unit_interval(*cols: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)


def row_as_struct(df: DataFrame, without: Collection[str] = ()) -> Column:
    """Pack the columns of ``df`` into a ``row`` struct to avoid name collisions with an operator's own columns."""
    col_names = [name for name in df.columns if name.lower() not in without]
    return F.struct(
        *[F.col("`" + name.replace("`", "``") + "`") for name in col_names]
    ).alias("row")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept``, with all columns. ``decisions`` must have one row per row of ``docs``.

    Rows are deduplicated on ``doc_id`` and ``text``, keeping the one whose other columns sort first
    as JSON. A Bloom filter of dropped or duplicated documents lets the rest skip the shuffle,
    unless there are too many keys for it to be effective. ``docs`` is read twice.
    """
    key_cols = [F.coalesce("doc_id", F.lit(0)).alias("id"), "doc_key"]
    decisions_by_key = decisions.groupBy(*key_cols).agg(
        F.expr("any(kept <=> true) AS kept"), F.count("*").alias("rows")
    )
    affected = materialize(
        decisions_by_key.filter("NOT kept OR rows > 1"), "affected-documents"
    )

    def deduplicate_and_filter(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy("id", "doc_key").orderBy("others")
        )
        deduplicated = df.withColumn("place", row_number).filter("place = 1")
        return deduplicated.join(
            affected.filter("NOT kept"), ["id", "doc_key"], "left_anti"
        ).select("row.*")

    tiebreaker = F.to_json(row_as_struct(docs, without=["text"])).alias("others")
    keyed_docs = docs.select(
        "doc_id", doc_key(), tiebreaker, row_as_struct(docs)
    ).select(*key_cols, "others", "row")
    if affected.count() > MAX_USEFUL_KEYS:
        return deduplicate_and_filter(keyed_docs)
    flagged = BlockedBloomFilter(affected, "doc_key").flag(
        keyed_docs, "doc_key", "may_be_affected"
    )
    return (
        flagged.filter("NOT may_be_affected")
        .select("row.*")
        .union(deduplicate_and_filter(flagged.filter("may_be_affected")))
    )
