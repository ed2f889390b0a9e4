"""Upserts by key, using the delete+insert strategy."""

from pyspark.sql import DataFrame

from rentmart.operators.joins import lookup_join


def delete_insert(target_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the ``target_df`` rows whose key is not in ``batch_df``, plus all batch rows, including duplicates."""
    unmatched_df = lookup_join(
        target_df, batch_df.select(key).distinct(), key, "left_anti"
    )
    return unmatched_df.selectExpr(*target_df.columns).unionByName(batch_df)
