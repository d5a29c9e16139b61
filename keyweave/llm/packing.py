"""Pack pieces into training sequences using shortest-pack-first histogram packing.

The plan is built from the length histogram alone, following Krell et al., "Efficient Sequence Packing
without Cross-contamination" (2021). It tracks how many sequences use each packing pattern, so its size
depends on the sequence length and not on the corpus size. Each piece is then mapped to a sequence and
offset by its rank among pieces of the same length.
"""

import heapq
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyweave.llm.rows import hash_to_unit_interval, row_as_struct
from keyweave.llm.tokens import ID_BYTES
from keyweave.plans.scratch import materialize
from keyweave.plans.settings import SHUFFLE_PARTITIONS

# Bounds the size of the histogram and the plan, which are collected and broadcast.
MAX_CAPACITY = 2**17
SLICES_PER_PARTITION = 4


class Placement(NamedTuple):
    """The assignment of a contiguous rank range of same-length pieces to sequences.

    Starting at ``first_sequence``, every sequence holds up to ``each`` pieces, beginning at ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    first_offset: int
    each: int


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign pieces, longest first, to the shortest packs with enough space, opening new packs as needed.

    A pack takes as many pieces of a length as fit, which at least halves its free space, and each length adds
    at most two patterns. There are therefore fewer than ``2 * capacity * (log2(capacity) + 2)`` placements.
    """
    # Min-heap of patterns, i.e. ranges of sequences with the same layout: (tokens used, first sequence, sequence count).
    patterns: list[tuple[int, int, int]] = []
    placements, num_sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            if patterns and patterns[0][0] + length <= capacity:
                used_tokens, first_sequence, num_packs = heapq.heappop(patterns)
            else:
                used_tokens = 0
                first_sequence = num_sequences
                num_packs = -(-remaining // (capacity // length))
                num_sequences += num_packs
            pieces_per_pack = (capacity - used_tokens) // length
            num_pieces = min(remaining, num_packs * pieces_per_pack)
            placements.append(
                Placement(
                    length,
                    rank,
                    num_pieces,
                    first_sequence,
                    used_tokens,
                    pieces_per_pack,
                )
            )
            rank += num_pieces

            num_full, remainder = divmod(num_pieces, pieces_per_pack)
            for num_added, count in (
                (pieces_per_pack, num_full),
                (remainder, min(remainder, 1)),
                (0, num_packs - num_full - min(remainder, 1)),
            ):
                if count:
                    heapq.heappush(
                        patterns,
                        (used_tokens + num_added * length, first_sequence, count),
                    )
                    first_sequence += count
    return placements


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` within that sequence, both contiguous from 0.

    ``length`` is a piece's token count, and must be between 1 and ``capacity``. Pieces of equal length
    are ranked by a hash of their columns, so the result does not depend on the partitioning, and
    duplicate rows are each packed. Existing ``sequence_id`` and ``offset`` columns are replaced; all
    others are preserved, including nulls. Empty input produces empty output.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(
            f"the capacity must be 1 to {MAX_CAPACITY} tokens, not {capacity}"
        )
    rows_df = pieces_df.select(
        F.col("length").cast("bigint"),
        row_as_struct(pieces_df, without=["sequence_id", "offset"]),
    )
    rows_df = materialize(
        rows_df.withColumn("lot", hash_to_unit_interval(F.to_json("row"))), "pieces"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(rows_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces do not have 1 to {capacity} tokens")

    plan_df = _create_broadcast_table(
        pieces_df.sparkSession, Placement._fields, plan_packs(histogram, capacity)
    )
    placed_df = (
        _rank_within_length(rows_df, histogram)
        .join(plan_df, "length")
        .filter("rank >= first_rank AND rank < first_rank + pieces")
    )
    return placed_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def build_sequences(packed_df: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return ``(sequence_id, tokens, offsets, ids)``, with the pieces' token ids concatenated and padded to ``capacity``.

    ``offsets`` holds the start position of each piece, for building an attention mask. A sequence whose
    ``tokens`` count is a power of two is not padded, since it can be batched with others of the same size.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_pieces
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_bytes = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(capacity)
        * ID_BYTES
    ).cast("int")
    padded_ids = F.rpad(ids, padded_bytes, F.lit(pad_id.to_bytes(ID_BYTES, "little")))
    return sequences_df.select(
        "sequence_id",
        "tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length, ordered by the row hash ``lot``.

    Frequent lengths are split into slices and ranked by multiple tasks to avoid skew.
    """
    spark = df.sparkSession
    total_slices = SLICES_PER_PARTITION * SHUFFLE_PARTITIONS.get(spark)
    total_pieces = sum(histogram.values())
    slice_counts = [
        (length, num_pieces * total_slices // total_pieces + 1)
        for length, num_pieces in histogram.items()
    ]
    sliced_df = df.join(
        _create_broadcast_table(spark, ("length", "slices"), slice_counts), "length"
    )
    sliced_df = sliced_df.withColumn("slice", F.floor(F.col("lot") * F.col("slices")))

    # The offsets are small enough to broadcast: at most one row per length, plus one per additional slice.
    slice_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    offsets_df = (
        sliced_df.groupBy("length", "slice")
        .count()
        .select("length", "slice", slice_offset.alias("before"))
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("lot")
    )
    return sliced_df.join(F.broadcast(offsets_df), ["length", "slice"]).withColumn(
        "rank", F.col("before") + rank_in_slice - 1
    )


def _create_broadcast_table(
    spark: SparkSession, column_names: tuple[str, ...], rows: list[tuple[int, ...]]
) -> DataFrame:
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(column_names)
    }
    return F.broadcast(spark.createDataFrame(pa.table(columns)))
