"""Streaming sources backed by Parquet files."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyweave.sources.filesystem import Folder


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``input_dir``, oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def replay_batches(batches: Sequence[DataFrame], input_dir: str) -> DataFrame:
    """Write archived batches in order to a new ``input_dir`` and stream them in roughly as many micro-batches."""
    spark = batches[0].sparkSession
    schema = batches[0].schema
    for batch in batches:
        batch.write.mode("append").parquet(input_dir)
    num_files = sum(
        name.endswith(".parquet") for name in Folder(spark, input_dir).names()
    )
    return read_parquet_stream(
        spark, input_dir, schema, math.ceil(num_files / len(batches))
    )
