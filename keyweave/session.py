"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative algorithms join the same edges repeatedly; a hash join avoids sorting them each time.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Many stages fan out their input rows, so even a small shuffle benefits from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Let identical stages reuse the codegen cache across iterations.
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    name: str = "keyweave", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Values from ``settings`` or spark-submit take precedence over the defaults."""
    builder = SparkSession.builder.appName(name).config("spark.ui.enabled", "false")
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
