"""A Parquet table with atomic, idempotent batch writes.

Each batch is written to a new folder under ``data/`` and then committed by a small numbered file
under ``log/`` that lists all folders in the table. An interrupted batch has no commit file, so readers
keep seeing the previous snapshot. A pointer file under ``batches/`` maps each batch id to its commit.
Commits are found without directory listings, so a long history does not slow down writes.

Rows with the same key are merged on read, so the cost of a write depends on the size of the batch
rather than the table. Size-tiered compaction keeps the number of live folders small.

Only one writer at a time is supported. Nothing is ever deleted: ``unused_folders`` lists the folders
that a retention job can safely remove.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from keyweave.sources.filesystem import Folder

Transform = Callable[[DataFrame], DataFrame]

# Metadata columns: the commit version that wrote the row and, in a bucketed table, its bucket.
VERSION, BUCKET = "_version", "_bucket"
BUCKETS = 4096
# Scans can only skip whole Parquet pages, so bucketed tables use small pages.
BUCKETED_PAGE_ROWS = 2000
# With more than COMPACT_AFTER live folders, a folder is compacted with all newer ones if their total size
# reaches COMPACT_AT_SHARE of its own. Each untouched folder is thus over four times as large as the next.
COMPACT_AFTER = 16
COMPACT_AT_SHARE = 0.25


class _Commit(NamedTuple):
    version: int
    # Id of the latest batch in the table. If this commit added it, its rows are in the last folder.
    batch_id: str
    folders: list[str]


_NO_COMMIT = _Commit(-1, "", [])


def upsert_by_key(keys: Sequence[str]) -> Transform:
    """Return a merge function that keeps each key's row from the latest batch containing that key."""

    def combine(rows: DataFrame) -> DataFrame:
        value_columns = [name for name in rows.columns if name not in (*keys, VERSION)]
        return rows.groupBy(*keys).agg(
            *[F.max_by(name, VERSION).alias(name) for name in value_columns]
        )

    return combine


def sum_counts_by_key(keys: Sequence[str]) -> Transform:
    """Return a merge function that sums ``n`` per key across all batches."""
    return lambda rows: rows.groupBy(*keys).agg(F.sum("n").alias("n"))


class StoredTable:
    """A versioned Parquet table at ``path``, which does not need to exist yet.

    ``combine`` merges the rows of several batches into the current rows, and must give the same
    result if some of them were already merged. Without it, batches are simply appended.
    ``schema`` is only required to read a table with no batches. Each file is sorted by
    ``sort_by``, so that filters on those columns can skip row groups and pages. With ``bucket_by``,
    files are first sorted by a hash of that column, which enables bucket pruning through ``among``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        combine: Transform | None = None,
        sort_by: Sequence[str] = (),
        bucket_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._combine = combine
        self._sort_by = [BUCKET, *sort_by] if bucket_by else sort_by
        self._bucket_by = bucket_by
        self._log = Folder(spark, f"{path}/log")
        self._pointers = Folder(spark, f"{path}/batches")
        self._last_seen = _NO_COMMIT

    def batch_ids(self) -> list[str]:
        """Return the ids of all committed batches, oldest first. This reads the entire commit log."""
        ids = (
            self._commit_at(version).batch_id
            for version in range(self._latest().version + 1)
        )
        return list(dict.fromkeys(filter(None, ids)))

    def last_batch_id(self) -> str:
        """Return the id of the latest batch, or an empty string if there is none."""
        return self._latest().batch_id

    def has_batch(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        return self._commit_of(batch_id) is not _NO_COMMIT

    def read(
        self,
        key_filter: Transform | None = None,
        before: str | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows, or the snapshot preceding the batch id ``before``.

        ``key_filter`` is applied before merging, so that only the selected keys are merged. It must keep
        or drop all rows of a key. With ``among``, only the buckets of its ``bucket_by`` values are read.
        """
        rows = self._scan(self._folders(before), among)
        for transform in filter(None, (key_filter, self._combine)):
            rows = transform(rows)
        return rows.select(*self._schema.names) if self._schema else rows.drop(VERSION)

    def read_uncombined(
        self, before: str | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the unmerged rows. This avoids a shuffle, but a key may have multiple rows."""
        return self._scan(self._folders(before), among).drop(VERSION)

    def read_batch(self, batch_id: str) -> DataFrame:
        """Return the rows written by one batch."""
        return self._scan(self._commit_of(batch_id).folders[-1:]).drop(VERSION)

    def merge(self, rows: DataFrame, batch_id: str) -> None:
        """Merge a batch into the table, unless ``batch_id`` is already committed."""
        if not batch_id:
            raise ValueError("a batch needs an id")
        if not self.has_batch(batch_id):
            self._commit(rows, batch_id, kept=self._folders())
            self._compact_tiers()

    def replace(self, rows: DataFrame, batch_id: str = "") -> None:
        """Overwrite the table with ``rows``, unless ``batch_id`` is already committed."""
        if not self.has_batch(batch_id):
            self._commit(rows, batch_id, kept=[])

    def compact(self) -> None:
        """Rewrite the current rows into a single folder."""
        self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """Return superseded or uncommitted data folders. Call only when no write is in progress."""
        names = set(Folder(self._spark, f"{self._path}/data").names()) - set(
            self._folders()
        )
        return sorted(map(self._data_path, names))

    def _compact_tiers(self) -> None:
        folders = self._folders()
        if len(folders) <= COMPACT_AFTER:
            return
        sizes = [
            Folder(self._spark, self._data_path(folder)).size() for folder in folders
        ]
        candidates = [
            index
            for index, size in enumerate(sizes)
            if sum(sizes[index + 1 :]) >= COMPACT_AT_SHARE * size
        ]
        if candidates[:1] == [0]:
            self.compact()
        elif candidates:
            # Leave these rows unmerged, because some may be tombstones for rows in older folders.
            self._commit(
                self._scan(folders[candidates[0] :]), "", kept=folders[: candidates[0]]
            )

    def _latest(self) -> _Commit:
        """Find the latest commit by exponential search, which relies on versions having no gaps."""
        known_version, step = self._last_seen.version, 1
        while self._log.has(str(known_version + step)):
            step *= 2
        if step > 1:
            num_new_commits = bisect_left(
                range(1, step),
                True,
                key=lambda offset: not self._log.has(str(known_version + offset)),
            )
            self._last_seen = self._commit_at(known_version + num_new_commits)
        return self._last_seen

    def _commit_at(self, version: int) -> _Commit:
        if version == self._last_seen.version:
            return self._last_seen
        entry = self._log.read(str(version))
        return _Commit(**json.loads(entry)) if entry else _NO_COMMIT

    def _commit_of(self, batch_id: str) -> _Commit:
        """Look up a batch's commit. The pointer is written first, so it is valid only if the commit's batch id matches."""
        version = batch_id and self._pointers.read(_pointer_name(batch_id))
        commit = self._commit_at(int(version)) if version else _NO_COMMIT
        return commit if commit.batch_id == batch_id else _NO_COMMIT

    def _folders(self, before: str | None = None) -> list[str]:
        commit = self._commit_of(before or "")
        return (
            self._latest()
            if commit is _NO_COMMIT
            else self._commit_at(commit.version - 1)
        ).folders

    def _data_path(self, folder: str) -> str:
        return f"{self._path}/data/{folder}"

    def _commit(self, rows: DataFrame, batch_id: str, kept: list[str]) -> None:
        previous = self._latest()
        folder = uuid.uuid4().hex
        commit = _Commit(
            previous.version + 1, batch_id or previous.batch_id, [*kept, folder]
        )
        version = (
            F.col(VERSION)
            if VERSION in rows.columns
            else F.lit(commit.version).cast("bigint").alias(VERSION)
        )
        bucket = [self._bucket().alias(BUCKET)] if self._bucket_by else []
        versioned_df = rows.select(
            *(self._schema.names if self._schema else rows.drop(VERSION).columns),
            version,
            *bucket,
        )
        writer = (
            versioned_df.sortWithinPartitions(*self._sort_by)
            if self._sort_by
            else versioned_df
        ).write
        if self._bucket_by:
            writer = writer.option("parquet.page.row.count.limit", BUCKETED_PAGE_ROWS)
        writer.parquet(self._data_path(folder))

        if self._latest() != previous:
            raise FileExistsError(
                f"another job wrote to {self._path} meanwhile; offer the batch again"
            )
        if batch_id:
            self._pointers.write(_pointer_name(batch_id), str(commit.version))
        self._log.mark(str(commit.version), json.dumps(commit._asdict()))
        self._last_seen = commit

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._bucket_by), F.lit(BUCKETS)).cast("int")

    def _scan(
        self, folders: Sequence[str], among: DataFrame | None = None
    ) -> DataFrame:
        reader = self._spark.read
        if self._schema:
            fields = [*self._schema, StructField(VERSION, LongType())]
            if not folders:
                null_columns = [
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in fields
                ]
                return self._spark.range(0).select(*null_columns).limit(0)
            reader = reader.schema(
                StructType([*fields, StructField(BUCKET, IntegerType())])
            )
        elif not folders:
            raise FileNotFoundError(f"there is no stored table at {self._path}")
        rows = reader.parquet(*map(self._data_path, folders))
        if among is not None:
            buckets = among.agg(F.collect_set(self._bucket())).first()[0]
            # Filter on literals so that the predicate is pushed down to the scan.
            rows = rows.filter(
                f"{BUCKET} IN ({', '.join(map(str, sorted(buckets)))})"
                if buckets
                else "false"
            )
        return rows.drop(BUCKET)


def _pointer_name(batch_id: str) -> str:
    return f"id-{quote(batch_id, safe='')}"
