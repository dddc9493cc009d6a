"""Filter rows by key at scan time, before any shuffle or join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of keys pushed down as a predicate for Parquet row group pruning.
PUSHED_KEYS = 256
# Maximum Bloom filter size in 64-bit words. False positives increase beyond four keys per word.
BLOOM_WORDS = 1 << 23
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is in ``keys``, plus possible false positives. Drop null keys.

    Small key sets are pushed down to the scan. Larger ones use a bounded-size Bloom filter, which
    can be broadcast even when the keys themselves are too large. ``keys`` should be cheap to read.
    """
    distinct_keys = keys.select(key).dropna().distinct()
    key_values = [value for (value,) in distinct_keys.take(PUSHED_KEYS + 1)]
    if len(key_values) <= PUSHED_KEYS:
        return rows.filter(F.col(key).isin(key_values))

    word, mask = _bloom_word_and_mask(
        key, min(distinct_keys.count() // _KEYS_PER_WORD + 1, BLOOM_WORDS)
    )
    bloom_filter = distinct_keys.groupBy(word.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask)
    return rows.dropna(subset=key).join(
        F.broadcast(bloom_filter), might_contain, "left_semi"
    )


def _bloom_word_and_mask(key: str, words: int) -> tuple[Column, Column]:
    """Return a key's word index and bitmask. Using one word makes a membership test one lookup."""
    one = F.lit(1).cast("bigint")
    mask = F.lit(0).cast("bigint")
    for seed in range(_BITS_PER_KEY):
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", one, F.hash(key, F.lit(seed)))
        )
    return F.pmod(F.xxhash64(key), F.lit(words)), mask
