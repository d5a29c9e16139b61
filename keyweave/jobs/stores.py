"""Jobs that incrementally update a stored result from Parquet input, in batch or streaming mode."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from keyweave.incremental.friends import (
    CommonFriends,
    FriendSets,
    Friendships,
    Suggestions,
)
from keyweave.incremental.people import AgeLeaderboards
from keyweave.incremental.prices import DailyCloses, MovingAverages, PriceLoader
from keyweave.incremental.text import BigramCounts, TrendingBigrams
from keyweave.sources.tables import SCHEMAS
from keyweave.streaming.feeds import read_parquet_stream
from keyweave.streaming.upkeep import StoredResult, start_incremental_query


class StoreSpec(NamedTuple):
    """The factory for a stored result, and the name of the table that defines its input schema."""

    open: Callable[[SparkSession, str], StoredResult]
    feed: str


STORE_SPECS = {
    "price_load": StoreSpec(PriceLoader, "price_lines"),
    "daily_closes": StoreSpec(DailyCloses, "prices"),
    "moving_means": StoreSpec(MovingAverages, "prices"),
    "age_boards": StoreSpec(AgeLeaderboards, "people"),
    "bigram_counts": StoreSpec(BigramCounts, "text_lines"),
    "trending_bigrams": StoreSpec(TrendingBigrams, "text_lines"),
    "common_friends": StoreSpec(CommonFriends, "friend_edges"),
    "friendships": StoreSpec(Friendships, "friend_changes"),
    "friend_sets": StoreSpec(FriendSets, "friend_changes"),
    "suggestions": StoreSpec(Suggestions, "friend_changes"),
}
KINDS_WITH_INITIAL_STATE = [
    name for name, spec in STORE_SPECS.items() if spec.feed == "friend_changes"
]


def start(spark: SparkSession, kind: str, store: str, edges: str) -> DataFrame:
    """Load the initial friendship edges into a stored result that consumes friendship changes."""
    result = STORE_SPECS[kind].open(spark, store)
    result.start(spark.read.schema(SCHEMAS["friend_edges"]).parquet(edges))
    return result.read()


def apply(
    spark: SparkSession, kind: str, store: str, batch: str, batch_id: str
) -> DataFrame:
    """Merge one batch into a stored result, skipping it if ``batch_id`` has already been applied."""
    result = STORE_SPECS[kind].open(spark, store)
    result.apply(
        spark.read.schema(SCHEMAS[STORE_SPECS[kind].feed]).parquet(batch), batch_id
    )
    return result.read()


def count_files(spark: SparkSession, store: str, batch: str) -> DataFrame:
    """Add complete text files to a ``bigram_counts`` store, skipping files that were already counted."""
    result = BigramCounts(spark, store)
    result.add_files(spark.read.schema(SCHEMAS["text_lines"]).parquet(batch))
    return result.read()


def stream(
    spark: SparkSession,
    kind: str,
    store: str,
    inbox: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in ``inbox`` into a stored result, resuming from the last checkpoint."""
    result = STORE_SPECS[kind].open(spark, store)
    stream_df = read_parquet_stream(
        spark, inbox, SCHEMAS[STORE_SPECS[kind].feed], files_per_batch
    )
    start_incremental_query(
        stream_df, result, f"{store}/checkpoint", every
    ).awaitTermination()
    return result.read()


def read(spark: SparkSession, kind: str, store: str) -> DataFrame:
    """Return the current contents of a stored result."""
    return STORE_SPECS[kind].open(spark, store).read()
