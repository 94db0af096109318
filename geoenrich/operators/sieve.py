"""Bloom filter for finding a batch's candidate matches in a large table without shuffling it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to this many keys, the false positive rate is about 1%. Beyond it, the size of the broadcast
# filter stays capped and only the false positive rate grows.
CAPACITY = 1 << 24

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def flag_bloom_matches(
    table: DataFrame, batch: DataFrame, keys: list[str], size: int
) -> DataFrame:
    """Add a `suspect` column that is true for rows of `table` whose keys may occur in `batch`.

    Builds a blocked Bloom filter from the batch's `size` rows, with each key setting bits in one
    64-bit word. False positives are possible; false negatives are not. Null matches null, and NaN
    matches NaN.
    """
    num_words = min(size, CAPACITY) // _KEYS_PER_WORD + 1
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        F.bit_or(_bits(key_hash)).alias("_bits")
    )
    probe_df = table.withColumns({"_hash": key_hash, "_word": word_index})
    missing_bits = _bits(F.col("_hash")).bitwiseAND(F.bitwise_not("_bits"))
    return probe_df.join(F.broadcast(bloom_filter), "_word", "left").select(
        *table.columns, missing_bits.eqNullSafe(0).alias("suspect")
    )


def _bits(key_hash: Column) -> Column:
    mask, one = F.lit(0), F.lit(1).cast("long")
    for i in range(_BITS_PER_KEY):
        position = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, position))
    return mask
