"""Read and write Parquet tables. Input tables share one directory, each as a ``<table>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from keyweave.sources.filesystem import Folder

SCHEMAS = {
    "people_lines": "file_name string, line string",
    "price_lines": "file_name string, line string",
    "graph_lines": "file_name string, line string",
    "friend_lines": "file_name string, line string",
    "text_lines": "line_id bigint, file_name string, written_at timestamp, line string",
    "people": "person_id bigint, name string, age int, sex string",
    "prices": "quote_id bigint, company string, trade_date date, price double, received_at timestamp",
    "friend_lists": "handle string, friends array<string>",
    "friend_edges": "user_id bigint, friend_id bigint, made_at timestamp",
    "friend_changes": "change_id bigint, user_id bigint, friend_id bigint, change_kind string, changed_at timestamp",
    "documents": "doc_id bigint, text string, lang string",
}

# Below this size per core, a Parquet table may have fewer row groups than the cluster has cores.
SMALL_TABLE_BYTES_PER_CORE = 32 * 2**20


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of a table in ``tables_dir``."""
    return f"{tables_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table from ``tables_dir``.

    Set ``spread`` before expensive per-row work, such as tokenization, to repartition a small table
    across all cores. A large table already has enough input splits and is not shuffled.
    """
    path = table_path(tables_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    num_cores = max(spark.sparkContext.defaultParallelism, 2)
    if spread and Folder(spark, path).size() < num_cores * SMALL_TABLE_BYTES_PER_CORE:
        return df.repartition(num_cores)
    return df


def write_in_order(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet directory with exactly one file per partition, then read it back.

    File names follow partition order, and row order is preserved within each file.
    """
    df.write.option("maxRecordsPerFile", 0).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
