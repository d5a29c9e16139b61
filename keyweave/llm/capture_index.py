"""A two-level index that maps URL keys to capture locations in web archives.

Captures are sorted by reversed-host key and written to files of compressed blocks. Each file has a
sparse block index alongside it, and a manifest holds one row per file. A lookup binary searches the
manifest and block indexes, reads only the matching blocks by byte range, and then searches within
them. A hot URL with many captures spans many blocks and files, so its work is spread across tasks.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession

from keyweave.llm.batches import map_partition_rows
from keyweave.llm.members import MemberReader, write_members
from keyweave.plans.settings import SHUFFLE_PARTITIONS
from keyweave.sources.filesystem import Folder

LOCATION_COLUMNS = ["file", "offset", "length"]
LOCATION_SCHEMA = "file string, offset bigint, length bigint"
_BLOCK_RANGE_SCHEMA = f"first string, last string, {LOCATION_SCHEMA}"
_RANGE_LOOKUP_SCHEMA = f"low string, high string, {LOCATION_SCHEMA}"


class CaptureIndex:
    """A capture index stored in the directory ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._blocks = Folder(spark, f"{path}/blocks").uri()
        self._manifest = f"{path}/manifest"

    def write(self, captures: DataFrame, block_lines: int = 256) -> None:
        """Index ``(key, file, offset, length)`` rows. The input is scanned twice, and the manifest is committed last."""
        blocks_uri = self._blocks

        def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            key_ranges = []

            def encode_blocks(first_row: tuple) -> Iterator[bytes]:
                all_rows = chain([first_row], rows)
                while block := list(islice(all_rows, block_lines)):
                    key_ranges.append((block[0][0], block[-1][0]))
                    yield _encode(block)

            for first_row in rows:
                locations = write_members(
                    blocks_uri, ".cdx.gz", encode_blocks(first_row)
                )
                block_index = [
                    (*key_range, *location)
                    for key_range, location in zip(key_ranges, locations)
                ]
                yield key_ranges[0][0], key_ranges[-1][1], *next(
                    write_members(blocks_uri, ".idx.gz", [_encode(block_index)])
                )

        sort_cols = ["key", *LOCATION_COLUMNS]
        partitioned = captures.select(*sort_cols).repartitionByRange(
            SHUFFLE_PARTITIONS.get(self._spark), *sort_cols
        )
        map_partition_rows(
            partitioned.sortWithinPartitions(*sort_cols),
            write_partition,
            _BLOCK_RANGE_SCHEMA,
        ).write.parquet(self._manifest)

    def blocks_for(self, ranges: DataFrame) -> DataFrame:
        """Return ``(low, high, file, offset, length)`` for each block that may contain a key in ``[low, high)``."""
        # Safe to collect: one row per index file, so at most the number of shuffle partitions at write time.
        manifest_entries = sorted(
            map(tuple, self._spark.read.parquet(self._manifest).collect())
        )
        manifest = self._spark.sparkContext.broadcast(manifest_entries)

        def find_files(rows: Iterator[tuple]) -> Iterator[tuple]:
            return (
                (*bounds, *entry[2:])
                for bounds in rows
                for entry in _find_overlapping_entries(manifest.value, *bounds)
            )

        return self._descend(
            map_partition_rows(
                ranges.select("low", "high"), find_files, _RANGE_LOOKUP_SCHEMA
            )
        )

    def lookup(self, ranges: DataFrame) -> DataFrame:
        """Return ``(low, high, file, offset, length)`` for each capture in a key range, once per matching input row."""
        return self._descend(self.blocks_for(ranges))

    def _descend(self, requests: DataFrame) -> DataFrame:
        """Search the next index level. Requests are partitioned by gzip member so that each member is read once."""
        blocks_uri = self._blocks

        def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            with MemberReader(blocks_uri) as reader:
                read_entries = lru_cache(1)(
                    lambda *location: _parse_json_lines(reader.read(*location))
                )
                for low, high, *location in rows:
                    yield from (
                        (low, high, *entry[-3:])
                        for entry in _find_overlapping_entries(
                            read_entries(*location), low, high
                        )
                    )

        partitioned = requests.repartition(
            SHUFFLE_PARTITIONS.get(self._spark), *LOCATION_COLUMNS
        ).sortWithinPartitions(*LOCATION_COLUMNS)
        return map_partition_rows(partitioned, search_partition, _RANGE_LOOKUP_SCHEMA)


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Return the sorted entries overlapping ``[low, high)``. Each is a key, or first and last keys, then a location."""
    return entries[
        bisect_left(entries, low, key=itemgetter(-4)) : bisect_left(
            entries, high, key=itemgetter(0)
        )
    ]


def _encode(entries: Sequence[tuple]) -> bytes:
    return "\n".join(map(json.dumps, entries)).encode() + b"\n"


def _parse_json_lines(lines: bytes) -> list[list]:
    return json.loads(b"[" + b",".join(lines.splitlines()) + b"]")
