"""Joins between a large DataFrame and a lookup table with one or a few rows per key.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A table that was
just deduplicated on the join key does not, so hot keys are salted here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64

from rentmart.operators.filters import build_bloom_filter, apply_bloom_filter
from rentmart.operators.frames import Key, is_small, key_columns, is_broadcast_enabled
from rentmart.operators.skew import SALT_COLUMN, find_hot_keys
from rentmart.sources.scratch import materialize


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Key,
    how: str = "left",
    spread_by: str | None = None,
    when: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` using the join keys ``on`` and the optional extra condition ``when``.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. A small lookup table is broadcast. Otherwise,
    hot keys are salted, and only the lookup rows for those keys are replicated.

    ``spread_by`` is the ID column of ``df`` used to derive the salt. If omitted, for example when rows may be
    exact duplicates, the salt comes from the partition ID, which is stable across task retries.
    """
    join_keys = key_columns(on)
    if is_small(lookup_df):
        return _join(df, broadcast(lookup_df), join_keys, how, when)
    hot_keys = find_hot_keys(df, join_keys, spread_by)
    if not hot_keys:
        return _join(df, lookup_df, join_keys, how, when)
    salted = hot_keys.spread(df, col(spread_by) if spread_by else spark_partition_id())
    return _join(
        salted, hot_keys.replicate(lookup_df), [*join_keys, SALT_COLUMN], how, when
    ).drop(SALT_COLUMN)


def materialize_unless_small(df: DataFrame, size_multiplier: int = 1) -> DataFrame:
    """Materialize ``df`` unless it is known to be small, so :func:`lookup_join` gets an accurate size estimate.

    Spark overestimates aggregates of large inputs and ignores the fan-out of ``explode``; pass that fan-out
    as ``size_multiplier``.
    """
    return df if is_small(df, size_multiplier) else materialize(df)


def semi_join(df: DataFrame, lookup_df: DataFrame, key: Key) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``lookup_df``."""
    return lookup_join(
        df, lookup_df.select(*key_columns(key)).distinct(), key, "left_semi"
    ).selectExpr(*df.columns)


def semi_join_batch(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Run :func:`semi_join` against a materialized ``batch`` with few of the keys. Most unmatched rows skip the shuffle."""
    can_broadcast = is_small(batch.select(key).distinct())
    return semi_join(
        df if can_broadcast else prefilter_by_batch_keys(df, batch, key), batch, key
    )


def prefilter_by_batch_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` with a Bloom filter of the keys in ``batch``. The result may include false positives.

    The key must have the same type on both sides. If broadcast joins are disabled, ``df`` is returned unchanged.
    """
    if not is_broadcast_enabled(df):
        return df
    return apply_bloom_filter(
        df, xxhash64(key), build_bloom_filter(batch, xxhash64(key)), "left_semi"
    )


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    when: Column | None,
) -> DataFrame:
    if when is None:
        return df.join(lookup_df, join_keys, how)
    key_aliases = {key: f"_table_{key}" for key in join_keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), [*key_conditions, when], how
    ).drop(*key_aliases.values())
