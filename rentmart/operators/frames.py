"""Helpers for creating and combining DataFrames and estimating their size."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

Key = str | Sequence[str]


def key_columns(key: Key) -> list[str]:
    """Return the column names of a simple or composite key."""
    return [key] if isinstance(key, str) else list(key)


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema, with all fields nullable."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so reading it does not start a Python worker."""
    parsed = from_json(
        lit(json.dumps(list(rows), default=str)), f"array<struct<{schema_ddl}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def is_small(df: DataFrame, size_multiplier: int = 1) -> bool:
    """Whether ``copies`` of ``rows`` fit the session's ``spark.sql.autoBroadcastJoinThreshold``.

    The size is the one that Spark derives from the files behind the rows, so asking runs no job.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size_bytes)) * size_multiplier
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_broadcast_enabled(df: DataFrame) -> bool:
    """Check whether broadcast joins are enabled in the DataFrame's Spark session."""
    return df.sparkSession._jconf.autoBroadcastJoinThreshold() >= 0
