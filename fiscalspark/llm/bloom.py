"""A Bloom filter as a stored row, built and asked with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.storage import stored

BITS_PER_KEY = 10
HASHES = 5
#: Every task reads the filter. One for more than some 50 million keys keeps this size and matches more keys that it lacks.
MOST_BYTES = 64_000_000


def filter_bytes(keys: int) -> int:
    """The size that gives one false match in a hundred."""
    return 8 * max(1, -(-keys * BITS_PER_KEY // 64))


class BloomFilter:
    """Matches every value in ``keys`` (column ``key``) and few others; ``seed`` sets which."""

    def __init__(self, keys: DataFrame, seed: int = 0):
        words = min(filter_bytes(keys.count()), MOST_BYTES) // 8
        self.bits, self.seed = 64 * words, seed
        places = keys.select(F.explode(F.array(*self._places(F.col("key")))).alias("p"))
        filled = places.select(F.floor(F.col("p") / 64).alias("word"), F.expr("shiftleft(1L, cast(p % 64 AS int))").alias("bits"))
        empty = keys.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
        dense = filled.union(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        self.words = stored(dense.agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("words")), "filter")

    def _places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.seed), F.lit(k), key), F.lit(self.bits)) for k in range(HASHES)]

    def matches(self, key: Column) -> Column:
        """Whether the filter may hold the key."""
        words, found = self.words.scalar(), F.lit(True)
        for p in self._places(key):
            found = found & (F.getbit(F.get(words, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1)
        return found
