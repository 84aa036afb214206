"""A Bloom filter built from Spark SQL functions to prune unmatched rows before a shuffle.

It uses about two bytes per key, so it can be broadcast even when the key set is far too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownergraph.operators.joins import fits_broadcast

_KEYS_PER_WORD, _WORDS_PER_BLOCK = 6, 16
# Size of a block's words plus its overhead in a broadcast hash table.
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK + 72


class KeyBloomFilter:
    """A blocked Bloom filter over up to ``count`` 64-bit hashes, the only column of ``hashes``.

    It is stored as a table of blocks of 64-bit words, and each hash sets three bits in one word.
    """

    def __init__(self, hashes: DataFrame, count: int):
        self._size = _required_blocks(count)
        positions = hashes.select(*self._place(hashes[0])).toDF(
            "_block", "word", "bits"
        )
        words = [
            F.bit_or(F.when(F.col("word") == word_index, F.col("bits")).otherwise(0))
            for word_index in range(_WORDS_PER_BLOCK)
        ]
        self._blocks = positions.groupBy("_block").agg(F.array(*words).alias("_words"))

    @staticmethod
    def fits(count: int) -> bool:
        """Return whether a filter for ``count`` keys is within the broadcast limit."""
        return fits_broadcast(_required_blocks(count) * _BLOCK_BYTES)

    def split(self, df: DataFrame, hash_column: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches on ``hash_column``.

        The false positive rate is about 2%. Neither output is shuffled.
        """
        block_index, word_index, mask = self._place(F.col(hash_column))
        block_id = self._blocks["_block"]
        words = self._blocks["_words"]
        joined = df.join(F.broadcast(self._blocks), block_index == block_id, "left")
        may_match = words[word_index].bitwiseAND(mask).eqNullSafe(mask)
        return joined.filter(may_match).drop(block_id, words), joined.filter(
            ~may_match
        ).drop(block_id, words)

    def _place(self, key_hash: Column) -> tuple[Column, Column, Column]:
        """Return the block index, word index and bit mask for a hash."""
        word_index = (
            F.shiftright(key_hash, 42).cast("int").bitwiseAND(_WORDS_PER_BLOCK - 1)
        )
        bit1, bit2, bit3 = (
            F.call_function(
                "shiftleft",
                F.lit(1).cast("long"),
                F.shiftright(key_hash, n).cast("int"),
            )
            for n in (46, 52, 58)
        )
        return (
            F.pmod(key_hash, F.lit(self._size)),
            word_index,
            bit1.bitwiseOR(bit2).bitwiseOR(bit3),
        )


def split_by_keys(
    df: DataFrame, keys: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on all columns of ``keys``.

    If the filter for ``count`` keys is too large to broadcast, every row is a possible match.
    """
    if not KeyBloomFilter.fits(count):
        return df, df.limit(0)
    key_hash = F.xxhash64(
        *[F.col(name).cast(dict(df.dtypes)[name]) for name in keys.columns]
    )
    bloom_filter = KeyBloomFilter(keys.select(key_hash.alias("_key")), count)
    parts = bloom_filter.split(df.withColumn("_key", key_hash), "_key")
    return tuple(part.select(*df.columns) for part in parts)


def _required_blocks(count: int) -> int:
    return count // (_KEYS_PER_WORD * _WORDS_PER_BLOCK) + 1
