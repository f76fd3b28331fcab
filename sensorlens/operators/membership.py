"""Bloom filter for pruning rows by key at scan time, for key sets of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.session import materialize

# Maximum number of 64-bit words in the filter, which caps the broadcast size.
BLOOM_FILTER_WORDS = 2**21


class KeyBloomFilter:
    """A single-hash Bloom filter over the ``keys`` columns of ``keys_df``.

    There are no false negatives, and the false positive rate is under 1% per million keys inserted. It
    reduces shuffle volume but does not replace the exact join. A range predicate on the first key is
    also pushed down to the scan, enabling data skipping in files sorted by that key.
    """

    def __init__(self, keys_df: DataFrame, keys: Sequence[str]):
        key_hash = F.xxhash64(*keys)
        self._word = F.pmod(F.shiftright(key_hash, 6), F.lit(BLOOM_FILTER_WORDS))
        self._bit = F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.pmod(key_hash, F.lit(64)).cast("int"),
        )
        first_key = F.col(keys[0])
        words = keys_df.groupBy(self._word.alias("_word")).agg(
            F.bit_or(self._bit).alias("_bits"),
            F.min(first_key).alias("_low"),
            F.max(first_key).alias("_high"),
        )
        words = materialize(words)
        self._words = words.select("_word", "_bits")
        self._in_range = first_key.isNull() | first_key.between(
            *words.agg(F.min("_low"), F.max("_high")).first()
        )

    def __call__(self, rows: DataFrame) -> DataFrame:
        is_bit_set = (self._word == F.col("_word")) & (
            F.col("_bits").bitwiseAND(self._bit) != 0
        )
        return rows.where(self._in_range).join(
            F.broadcast(self._words), is_bit_set, "left_semi"
        )
