"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates lineage, and the data survives executor loss. Unlike an RDD checkpoint,
the table is columnar, and the planner knows its actual size when choosing a join strategy.
"""

import os
import tempfile
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.sources.filesystem import ManagedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Maps each scratch root used so far to this run's subfolder in it.
_run_folders: dict[str, str] = {}
# Folders to be deleted by this thread's innermost ``save_and_cleanup`` call.
_interim_folders: ContextVar[list[ManagedFolder]] = ContextVar("interim_folders")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return f"file://{os.path.realpath(tempfile.gettempdir())}"


def _create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    root = get_scratch_root(spark)
    if root not in _run_folders:
        run_folder = ManagedFolder(spark, root, "keyweave")
        run_folder.remove_at_exit()
        _run_folders[root] = run_folder.path
    folder = ManagedFolder(spark, _run_folders[root], label)
    _interim_folders.get([]).append(folder)
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new scratch path, which is deleted when the application or an enclosing ``save_and_cleanup`` ends."""
    return _create_scratch_folder(spark, label).path


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and read it back, so it is computed only once."""
    return _write_and_read(df, scratch_path(df.sparkSession, label))


def materialize_with_row_id(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` with a unique row ID column, ``serial``, that is stable across reads."""
    return materialize(df.withColumn("serial", F.monotonically_increasing_id()), label)


def save_and_cleanup(
    compute: Callable[[], DataFrame], save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pass the result of ``compute`` to ``save``, then delete the scratch tables that ``compute`` created.

    ``save`` must write the rows and return them as read from storage, like ``materialize`` and ``LoopState.save``.
    """
    folders: list[ManagedFolder] = []
    token = _interim_folders.set(folders)
    try:
        result = compute()
    finally:
        _interim_folders.reset(token)
    saved = save(result)
    for folder in folders:
        folder.remove()
    return saved


class LoopState:
    """Checkpointed state of an iterative job. Only the latest version is retained."""

    def __init__(self, label: str):
        self._label = label
        self._folder: ManagedFolder | None = None

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize the next version and delete the previous one, which can no longer be read."""
        folder = _create_scratch_folder(df.sparkSession, self._label)
        saved = _write_and_read(df, folder.path)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return saved
