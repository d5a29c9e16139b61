"""A blocked Bloom filter that is built and probed using only DataFrame operations.

Each key sets one bit in each of the eight 64-bit words of a single block. Each block is stored as a row,
so a probe is a single lookup in a broadcast table.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyweave.plans.scratch import materialize

WORDS_PER_BLOCK = 8
# Caps the broadcast bit array at 64 MiB. Exceeding its capacity only raises the false positive rate.
MAX_BLOCKS = 2**20
# At this key count the largest filter has four bits per key and a false positive rate of about one third.
MAX_USEFUL_KEYS = MAX_BLOCKS * WORDS_PER_BLOCK * 64 // 4

_WORDS = [f"_word{i}" for i in range(WORDS_PER_BLOCK)]


class BlockedBloomFilter:
    """Bloom filter over column ``key`` of ``keys``. The false positive rate is about 1 in 800 at 16 bits per key."""

    def __init__(self, keys: DataFrame, key: str, bits_per_key: float = 16):
        required_blocks = math.ceil(
            keys.count() * bits_per_key / (64 * WORDS_PER_BLOCK)
        )
        self._key = key
        self._block_count = min(max(required_blocks, 1), MAX_BLOCKS)
        words = [
            F.bit_or(_bit_mask(key, i)).alias(word) for i, word in enumerate(_WORDS)
        ]
        blocks = keys.groupBy(self._block(key).alias("_block")).agg(*words)
        self._blocks = F.broadcast(materialize(blocks, "bloom-blocks"))

    def possible_hits(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, without a shuffle. There are no false negatives."""
        return df.join(
            self._blocks,
            (self._block(self._key) == F.col("_block")) & _all_bits_set(self._key),
            "left_semi",
        )

    def flag(self, df: DataFrame, key: str, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether each row's ``key`` may be in the filter."""
        probed = df.join(self._blocks, self._block(key) == F.col("_block"), "left")
        return probed.withColumn(name, _all_bits_set(key).eqNullSafe(True)).drop(
            "_block", *_WORDS
        )

    def _block(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self._block_count))


def _all_bits_set(key: str) -> Column:
    return reduce(
        operator.and_,
        [
            F.col(word).bitwiseAND(_bit_mask(key, i)) != 0
            for i, word in enumerate(_WORDS)
        ],
    )


def _bit_mask(key: str, word_index: int) -> Column:
    bit_index = F.shiftrightunsigned(
        F.xxhash64(F.lit("bits"), key), 6 * word_index
    ).bitwiseAND(63)
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int"))
