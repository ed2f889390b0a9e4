"""Deduplication operators that keep one row per key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, xxhash64

from rentmart.operators.filters import (
    FILTER_WORDS,
    build_bloom_filter,
    apply_bloom_filter,
)
from rentmart.operators.frames import Key, is_small, key_columns, is_broadcast_enabled
from rentmart.sources.scratch import materialize


def first_per_key(rows: DataFrame, key: Key, *order: Column | str) -> DataFrame:
    """Return the first row per key by ``order``, which must break all ties between non-identical rows.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles only
    one row per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns(key)).orderBy(*order)
    )
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def first_per_mostly_unique_key(
    rows: DataFrame, key: Key, *order: Column | str
) -> DataFrame:
    """Deduplicate like :func:`first_per_key`, optimized for file-backed input with mostly unique keys.

    For most rows, only the key hash is shuffled. Duplicate hashes go into a Bloom filter, and rows that do not
    match it skip the shuffle. The rest are deduplicated on the actual key, so false positives only cost time.
    The filter is materialized eagerly, so the hashes are shuffled once no matter how often the result is read.
    """
    if is_small(rows) or not is_broadcast_enabled(rows) or not rows.inputFiles():
        return first_per_key(rows, key, *order)
    key_hash = xxhash64(*key_columns(key))
    duplicate_hashes = rows.groupBy(key_hash.alias("_hash")).count().filter("count > 1")
    bloom_filter = materialize(
        build_bloom_filter(duplicate_hashes, col("_hash"), FILTER_WORDS)
    )
    unique_rows, possible_duplicates = (
        apply_bloom_filter(rows, key_hash, bloom_filter, how, FILTER_WORDS)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(first_per_key(possible_duplicates, key, *order))


def latest_per_key(rows: DataFrame, key: Key, time: str) -> DataFrame:
    """Return the latest row per key by ``time``, with nulls sorted last."""
    return first_per_key(rows, key, desc_nulls_last(time))
