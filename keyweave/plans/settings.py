"""Performance tuning settings, read from the Spark session config. None of them affects results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.key, None) or self.default)


SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)

# Skew threshold: groups with at most this many rows are not worth splitting across tasks.
HOT_GROUP_ROWS = IntSetting("spark.keyweave.hotGroupRows", 50_000)

# Approximate number of rows per side that one task pairs up in a many-to-many join on one key.
TILE_ROWS = IntSetting("spark.keyweave.tileRows", 500)

# Approximate number of rows per block when a task holds its block of a table in memory.
BLOCK_ROWS = IntSetting("spark.keyweave.blockRows", 1_000_000)

# Users with more friends than this are hubs. Ranked suggestions, for example, do not enumerate paths through hubs.
HUB_DEGREE = IntSetting("spark.keyweave.hubDegree", 1_000)
