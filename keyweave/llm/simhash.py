"""Near-duplicate detection using SimHash and pivot distance tables.

Documents are first grouped by fingerprint. Fingerprints that differ in only a few bits match on
whole blocks of bits, so only those in the same bucket need to be compared; oversized buckets are split
into tiles. Within a tile, a table holds each fingerprint's Hamming distances to a set of pivots. By the
triangle inequality, pairs that differ by more than the threshold for any pivot can be pruned, and the
remaining candidates are verified. Each task emits a spanning forest rather than all matching pairs.
No step introduces false negatives.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from keyweave.llm.rows import doc_key
from keyweave.llm.text import iter_text_segments, to_utf8_bytes
from keyweave.operators.graph.components import connected_components
from keyweave.plans.scratch import materialize
from keyweave.plans.skew import TILE, partition_into_tiles, salted_lookup

SHINGLE_SEED = 42
PIVOTS = 32
# Target bucket size for unrelated fingerprints, and the maximum number of buckets per fingerprint.
# Both affect performance only, not results.
BUCKET_ROWS = 64
MAX_BUCKETS_PER_ROW = 128


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 2000,
) -> DataFrame:
    """Cluster near-duplicates, returning ``(doc_id, fingerprint, component_id, component_size, kept, doc_key)`` per row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the smallest ``doc_id`` in the row's connected component, and that document is ``kept``. Texts that
    are null or contain no words have a fingerprint of zero, which is linked like any other. Null ids
    sort last, and ``doc_key`` breaks ties. Rows with the same id and text get the same decision, and
    ``filter_kept_documents`` deduplicates them. Texts are never truncated. Other columns are
    ignored, and empty input produces an empty result.
    """
    doc_fingerprints = materialize(
        docs.select("doc_id", doc_key(), simhash("text", shingle_words).alias("id")),
        "fingerprints",
    )
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "doc_key")
    ).alias("first")
    groups = materialize(
        doc_fingerprints.groupBy("id").agg(first_doc, F.count("*").alias("rows")),
        "fingerprint-classes",
    )

    edges = find_near_duplicate_links(groups.select("id"), max_distance, tile_rows)
    linked_groups = materialize(
        connected_components(edges).join(groups, "id"), "linked-classes"
    )
    agg_exprs = [
        F.min("first").alias("keeper"),
        F.sum("rows").alias("component_size"),
        F.count("*").alias("classes"),
    ]
    components = linked_groups.groupBy("component").agg(*agg_exprs)
    group_components = salted_lookup(
        linked_groups.select("id", "component"), components, "component", "classes"
    )
    representatives = groups.join(group_components, "id", "left").selectExpr(
        "id",
        "rows",
        "nvl(keeper, first) AS keeper",
        "nvl(component_size, rows) AS component_size",
    )
    duplicate_groups = materialize(
        representatives.filter("component_size > 1"), "component-keepers"
    )

    return salted_lookup(doc_fingerprints, duplicate_groups, "id", "rows").selectExpr(
        "doc_id",
        "lower(lpad(hex(id), 16, '0')) AS fingerprint",
        "nvl(keeper.doc_id, doc_id) AS component_id",
        "nvl(component_size, 1) AS component_size",
        "keeper IS NULL OR (keeper.doc_id <=> doc_id AND keeper.doc_key = doc_key) AS kept",
        "doc_key",
    )


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64 of
    more than half the shingles, counting duplicates. A text shorter than one shingle forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    @F.arrow_udf(LongType())
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(to_utf8_bytes(text))


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 2000
) -> DataFrame:
    """Return edges ``(a, b)`` over distinct fingerprints ``id``, with the same connectivity as all near-duplicate pairs."""
    if not 0 <= max_distance < 64:
        raise ValueError(f"the distance must be 0 to 63 bits, not {max_distance}")
    masks = F.lit(build_bucket_masks(fingerprints.count(), max_distance)).cast(
        "array<bigint>"
    )
    buckets = fingerprints.select("id", F.explode(masks).alias("mask"))
    tiles = partition_into_tiles(
        buckets.selectExpr("id", "xxhash64(mask, id & mask) AS bucket"),
        "bucket",
        tile_rows,
    )
    # Hash collisions are harmless: the colliding tiles are simply merged.
    sorted_tiles = tiles.select(
        F.xxhash64("bucket", *TILE).alias("tile"), "id"
    ).sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(
        partial(_link_tiles, max_distance=max_distance), "a bigint, b bigint"
    ).distinct()


def build_bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed 64-bit masks such that any two fingerprints within ``max_distance`` match under at least one."""
    for num_blocks in range(max_distance + 1, 65):
        num_matching = num_blocks - max_distance
        is_selective_enough = num_fingerprints <= BUCKET_ROWS * 2 ** (
            64 * num_matching / num_blocks
        )
        if (
            is_selective_enough
            or math.comb(num_blocks + 1, max_distance) > MAX_BUCKETS_PER_ROW
        ):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(block_masks, num_matching)
    ]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    words, num_words = [], 0
    for segment_words in map(bytes.split, iter_text_segments(text)):
        words = words[max(len(words) - shingle_words + 1, 0) :] + segment_words
        num_words += len(segment_words)
        yield map(b" ".join, zip(*[words[start:] for start in range(shingle_words)]))
    if 0 < num_words < shingle_words:
        yield [b" ".join(words)]


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for ``(tile, id)`` rows sorted by tile, buffering each batch's last tile until it is complete."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _find_spanning_links(*complete, max_distance)
    yield _find_spanning_links(*pending, max_distance)


def _find_spanning_links(
    tiles: np.ndarray, ids: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    pivots = np.array(
        [xxh64_intdigest(b"pivot", seed) for seed in range(PIVOTS)], np.uint64
    )
    pivot_distances = np.bitwise_count(ids.astype(np.uint64)[:, None] ^ pivots).astype(
        np.int8
    )
    # Sort by tile and distance to the first pivot, so each row's candidates lie in a short window right after it.
    sort_keys = np.unique(tiles, return_inverse=True)[1] * 256 + pivot_distances[:, 0]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    pivot_distances = pivot_distances[order]
    ids = ids[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, side="right")

    roots = np.arange(len(ids))
    active_rows = np.arange(len(ids))
    for offset in count(1):
        active_rows = active_rows[active_rows + offset < window_ends[active_rows]]
        if not len(active_rows):
            break
        candidates = active_rows[roots[active_rows] != roots[active_rows + offset]]
        candidates = candidates[
            np.abs(
                pivot_distances[candidates] - pivot_distances[candidates + offset]
            ).max(axis=1)
            <= max_distance
        ]
        candidates = candidates[
            np.bitwise_count(
                (ids[candidates] ^ ids[candidates + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        roots = _union_components(roots, candidates, candidates + offset)

    edges = np.sort([ids, ids[roots]], axis=0)[:, ids != ids[roots]]
    return pa.record_batch({"a": edges[0].copy(), "b": edges[1].copy()})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each ``(left, right)`` pair using vectorized union-find and return each row's root."""
    while (is_unmerged := roots[left] != roots[right]).any():
        lower_roots, higher_roots = np.sort(
            [roots[left[is_unmerged]], roots[right[is_unmerged]]], axis=0
        )
        np.minimum.at(roots, higher_roots, lower_roots)
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
