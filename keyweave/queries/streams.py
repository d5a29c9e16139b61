"""Queries that run the streaming jobs by replaying archived tables in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from keyweave.incremental.batches import split_by_arrival, split_by_file
from keyweave.incremental.friends import CommonFriends, FriendSets
from keyweave.incremental.people import AgeLeaderboards
from keyweave.incremental.prices import MovingAverages, PriceLoader
from keyweave.incremental.text import BigramCounts, TrendingBigrams
from keyweave.plans.scratch import scratch_path
from keyweave.queries.inputs import (
    CHANGED_NETWORK_CTE,
    FRIEND_EDGES_CTE,
    PRICE_LINES_CTE,
    QUOTES_CTE,
    WORD_PAIRS_CTE,
)
from keyweave.sources.tables import read_table
from keyweave.streaming.feeds import replay_batches
from keyweave.streaming.upkeep import StoredResult, process_available


def _replay_into(
    spark: SparkSession, result: StoredResult, batches: list[DataFrame]
) -> DataFrame:
    return process_available(
        replay_batches(batches, scratch_path(spark, "inbox")),
        result,
        scratch_path(spark, "stream-checkpoint"),
    )


def stream_price_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a stream of price lines into a typed table, quarantine invalid lines, and return per-file statistics."""
    batches = split_by_file(read_table(spark, sf_dir, "price_lines", spread=True))
    return _replay_into(
        spark, PriceLoader(spark, scratch_path(spark, "price-load")), batches
    )


STREAM_PRICE_LOAD_SQL = f"""WITH {PRICE_LINES_CTE}
SELECT file_name, count(*) FILTER (status = 'ok') AS accepted, count(*) FILTER (status <> 'ok') AS rejected,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM parsed GROUP BY file_name"""


def stream_moving_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each company's two-quote moving average, revising it when quotes arrive late."""
    batches = split_by_arrival(read_table(spark, sf_dir, "prices"), "received_at")
    return _replay_into(
        spark, MovingAverages(spark, scratch_path(spark, "moving-means")), batches
    )


STREAM_MOVING_AVERAGE_SQL = (
    f"WITH {QUOTES_CTE} SELECT quote_id, company, trade_date, mean FROM means"
)


def stream_top_n(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the ten oldest people and the ten lowest distinct ages over a stream of records."""
    batches = split_by_arrival(read_table(spark, sf_dir, "people"), "person_id")
    return _replay_into(
        spark, AgeLeaderboards(spark, scratch_path(spark, "age-boards")), batches
    )


STREAM_TOP_N_SQL = """WITH
aged AS (SELECT DISTINCT * FROM people WHERE age IS NOT NULL),
one_per_age AS (SELECT * FROM aged QUALIFY row_number() OVER (PARTITION BY age ORDER BY name NULLS LAST, person_id) = 1)
SELECT 'oldest' AS board, row_number() OVER (ORDER BY age DESC, name NULLS LAST, person_id)::INT AS pos, *
FROM aged QUALIFY pos <= 10
UNION ALL
SELECT 'youngest_distinct', row_number() OVER (ORDER BY age)::INT AS pos, * FROM one_per_age QUALIFY pos <= 10"""


def stream_relative_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain next-word probabilities over a stream of text lines."""
    batches = split_by_arrival(
        read_table(spark, sf_dir, "text_lines", spread=True), "line_id"
    )
    return _replay_into(
        spark, BigramCounts(spark, scratch_path(spark, "bigram-counts")), batches
    )


STREAM_RELATIVE_FREQUENCY_SQL = f"WITH {WORD_PAIRS_CTE} SELECT *, n / sum(n) OVER (PARTITION BY w1) AS freq FROM counts"


def stream_trending_bigrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each day's top ten bigrams by day-over-day count increase in a text stream."""
    batches = split_by_arrival(
        read_table(spark, sf_dir, "text_lines", spread=True), "line_id"
    )
    return _replay_into(
        spark, TrendingBigrams(spark, scratch_path(spark, "trending-bigrams")), batches
    )


STREAM_TRENDING_BIGRAMS_SQL = f"""WITH {WORD_PAIRS_CTE},
daily AS (
    SELECT make_timestamp(epoch_us(written_at))::DATE AS written_date, w1, w2, count(*) AS n
    FROM pairs WHERE written_at IS NOT NULL GROUP BY ALL),
rises AS (
    SELECT d.*, d.n - coalesce(p.n, 0) AS rise
    FROM daily d LEFT JOIN daily p ON p.written_date = d.written_date - 1 AND p.w1 = d.w1 AND p.w2 = d.w2)
SELECT written_date, row_number() OVER (PARTITION BY written_date ORDER BY rise DESC, w1, w2)::INT AS pos,
       w1, w2, n, rise
FROM rises WHERE rise > 0 QUALIFY pos <= 10"""


def stream_friend_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each user's friend set over a stream of added and removed friendships."""
    friend_sets = FriendSets(spark, scratch_path(spark, "friend-sets"))
    friend_sets.start(read_table(spark, sf_dir, "friend_edges"))
    return _replay_into(
        spark,
        friend_sets,
        split_by_arrival(read_table(spark, sf_dir, "friend_changes"), "change_id"),
    )


STREAM_FRIEND_SETS_SQL = f"""WITH {CHANGED_NETWORK_CTE}
SELECT id, count(*) AS degree, list(friend ORDER BY friend) AS friends FROM final_arcs GROUP BY id"""


def stream_common_friends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the common friends of each pair of friends over a stream of new friendships."""
    batches = split_by_arrival(read_table(spark, sf_dir, "friend_edges"), "made_at")
    return _replay_into(
        spark, CommonFriends(spark, scratch_path(spark, "common-friends")), batches
    )


STREAM_COMMON_FRIENDS_SQL = f"WITH {FRIEND_EDGES_CTE} SELECT * FROM in_common"
