"""A Bloom filter built from native Spark functions, used to prune non-matching rows before a shuffle."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    shiftright,
    xxhash64,
)

# Maximum filter size in 64-bit words (a 40 MB broadcast). With 8 million keys, the false positive rate is 4%.
BLOOM_FILTER_WORDS = 2**20
BITS_PER_KEY = 3


def _word_and_mask(key: Iterable[Column | str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*key)
    bit_positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions],
    )
    return (
        shiftright(key_hash, 6 * BITS_PER_KEY).bitwiseAND(BLOOM_FILTER_WORDS - 1),
        mask,
    )


class BloomFilter:
    """Approximate membership filter over ``keys``, with no false negatives and few false positives.

    The size is bounded regardless of key count; more keys only raise the false positive rate, so an
    exact join must follow. A row's key must have the same types as the columns of ``keys``.
    """

    def __init__(self, keys: DataFrame) -> None:
        word_index, mask = _word_and_mask(keys.columns)
        self._words = broadcast(
            keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_mask"))
        )

    def _join(self, df: DataFrame, key: Iterable[Column | str], how: str) -> DataFrame:
        word_index, mask = _word_and_mask(key)
        return df.join(
            self._words,
            (word_index == col("_word")) & (mask == col("_mask").bitwiseAND(mask)),
            how,
        )

    def suspects(self, df: DataFrame, *key: Column | str) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._join(df, key, "semi")

    def cleared(self, df: DataFrame, *key: Column | str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(df, key, "anti")

    def mark(self, df: DataFrame, flag_column: str, *key: Column | str) -> DataFrame:
        """Add ``flag_column``, which is true for possible matches and false for all other rows."""
        return (
            self._join(df, key, "left")
            .withColumn(flag_column, isnotnull("_word"))
            .drop("_word", "_mask")
        )
