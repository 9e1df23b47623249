"""A size-bounded Bloom filter for pruning non-matching rows before a join's shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, expr, shiftrightunsigned, xxhash64

_MAX_WORDS = 1 << 22


@dataclass(frozen=True)
class BloomFilter:
    """Sets two bits in one word per 64-bit hash. Capped at 32 MB; further keys only raise the false positive rate."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_col: Column, words_per_key: int = 1) -> BloomFilter:
        size = min(_MAX_WORDS, words_per_key * df.count() + 1)
        keys = df.select(hash_col.alias("key"))
        bits = bit_or(
            expr(
                "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
            )
        )
        masks = (
            keys.groupBy((shiftrightunsigned("key", 12) % size).alias("word"))
            .agg(bits.alias("bits"))
            .toArrow()
        )
        words = np.zeros(size, np.int64)
        words[masks["word"].to_numpy()] = masks["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        words = self.words[((hashes >> 12) % len(self.words)).view(np.int64)]
        return (words >> (hashes & 63) & words >> (hashes >> 6 & 63) & 1).astype(bool)

    def passes(self, hash_col: Column) -> Column:
        """Apply :meth:`may_hold` to a column. Only the hashes are sent to Python workers, not the full rows."""

        @arrow_udf("boolean")
        def might_contain(hashes: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(hashes.to_numpy().view(np.uint64)))

        return might_contain(hash_col)


def bloom_anti_join(df: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``df`` to the single-column ``excluded_df`` on ``key``, shuffling only Bloom filter matches."""
    excluded_df = excluded_df.toDF("key")
    may_match = BloomFilter.of(excluded_df, xxhash64("key")).passes(xxhash64(key))
    false_positives = df.where(may_match).join(
        excluded_df.hint("shuffle_hash"), key == excluded_df["key"], "left_anti"
    )
    return df.where(~may_match).union(false_positives)
