"""A bounded-size Bloom filter that prunes most rows of a large table before an exact join or aggregation shuffles it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from spokehouse.sources.scratch import materialize

# Once the filter reaches this size, more keys raise the false positive rate. Final results are unaffected.
MAX_WORDS = 2 * 1024 * 1024

_KEYS_PER_WORD = 4


class BloomFilter:
    """A Bloom filter stored as a broadcast table of 64-bit words. Each key sets two bits in one word. Null-safe."""

    def __init__(self, keys: DataFrame):
        num_words = min(keys.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
        hash_sql = f"xxhash64({', '.join(f'string({key})' for key in keys.columns)})"
        word_index_sql = f"pmod(shiftright({hash_sql}, 12), {num_words})"
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6)
        )
        self._words = materialize(
            keys.groupBy(expr(word_index_sql).alias("_word")).agg(
                expr(f"bit_or({bitmask_sql}) AS _bits")
            )
        )
        self._is_set = expr(
            f"_word = {word_index_sql} AND (_bits | {bitmask_sql}) = _bits"
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows of ``df`` that match a key, plus any false positives."""
        return df.join(broadcast(self._words), self._is_set, "left_semi")

    def cleared(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that definitely match no key, the complement of ``candidates``."""
        return df.join(broadcast(self._words), self._is_set, "left_anti")
