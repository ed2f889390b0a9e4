"""Bloom filters for testing key membership without shuffling the filtered rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, col, lit, shiftright

# Maximum filter size in 64-bit words, regardless of input size.
FILTER_WORDS = 1 << 20


def build_bloom_filter(
    df: DataFrame, key_hash: Column, num_words: int = FILTER_WORDS
) -> DataFrame:
    """Build a Bloom filter in which each row's ``key_hash`` sets one bit."""
    word_index, bit_mask = _word_and_bit(key_hash, num_words)
    return df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))


def apply_bloom_filter(
    df: DataFrame,
    key_hash: Column,
    bloom_filter: DataFrame,
    how: str,
    num_words: int = FILTER_WORDS,
) -> DataFrame:
    """Return the rows that match ``bloom_filter`` if ``how`` is ``left_semi``, or the rest if it is ``left_anti``.

    Different keys may share a bit, so false positives are possible but false negatives are not.
    """
    word_index, bit_mask = _word_and_bit(key_hash, num_words)
    # Without null-safe equality, Spark adds a null check to only one join type and broadcasts the filter twice.
    is_bit_set = (word_index == col("_word")) & col("_bits").bitwiseAND(
        bit_mask
    ).eqNullSafe(bit_mask)
    return df.join(broadcast(bloom_filter), is_bit_set, how)


def _word_and_bit(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return shiftright(key_hash, 6).bitwiseAND(num_words - 1), bit_mask
