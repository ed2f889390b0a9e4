"""Fail on Parquet files with missing columns, which Spark would otherwise silently fill with nulls.

Each required column gets a sentinel default that never occurs in real data. The reader uses it only when a file
lacks the column, and any task that encounters it raises an error. Every file is therefore validated by the task that
reads it, in both batch and streaming jobs, with no extra I/O.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    concat,
    count,
    expr,
    lit,
    raise_error,
    replace,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from rentmart.sources.schemas import SchemaError

MISSING_COLUMN_SENTINELS = {
    "string": "'(this file lacks the column)'",
    "int": "-2147483591",
    "bigint": "-9223372036854775591L",
    "double": "-1.2345678e307D",
    "date": "DATE '0001-02-03'",
    "timestamp": "TIMESTAMP '0001-02-03 04:05:06.789012Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-02-03 04:05:06.789012'",
}

# Lower precisions have no unused value for a sentinel, and the reader does not support defaults for higher ones.
SENTINEL_PRECISIONS = range(9, 19)


def _get_sentinel(data_type: DataType) -> str | None:
    if (
        isinstance(data_type, DecimalType)
        and data_type.precision in SENTINEL_PRECISIONS
    ):
        return f"CAST('-{'9' * (data_type.precision - 3)}591e-{data_type.scale}' AS {data_type.simpleString()})"
    return MISSING_COLUMN_SENTINELS.get(data_type.simpleString())


def read_with_required_columns(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    schema: StructType,
    required: Collection[str],
) -> DataFrame:
    """Read the Parquet files in ``folder``. Using a ``required`` column that is missing from a file fails the job.

    Types without a sentinel, such as boolean, must be checked with :func:`require_columns_without_sentinel`.
    """
    sentinels = {
        field.name: _get_sentinel(field.dataType)
        for field in schema
        if field.name in required
    }
    fields, columns = [], []
    for field in schema:
        column = col(f"`{field.name}`")
        sentinel = sentinels.get(field.name)
        fields.append(
            StructField(
                field.name,
                field.dataType,
                metadata={"EXISTS_DEFAULT": sentinel} if sentinel else {},
            )
        )
        if sentinel:
            error_message = concat(
                "_metadata.file_path", lit(f" lacks the column {field.name}")
            )
            column = when(
                column == expr(sentinel), raise_error(error_message)
            ).otherwise(column)
        columns.append(column.alias(field.name, metadata={}))
    return reader.schema(StructType(fields)).parquet(folder).select(columns)


def require_columns_without_sentinel(df: DataFrame, required: Collection[str]) -> None:
    """Raise ``SchemaError`` if a Parquet file behind ``df`` lacks a ``required`` column whose type has no sentinel.

    Scans those columns and reads a file's schema only if one of them is entirely null in that file.
    """
    columns = [
        field.name
        for field in df.schema
        if field.name in required and not _get_sentinel(field.dataType)
    ]
    if not columns:
        return
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    non_null_counts = df.groupBy(path).agg(
        array_min(array(*map(count, columns))).alias("fewest")
    )
    for file, _ in non_null_counts.filter("fewest = 0").toLocalIterator():
        if missing := set(columns) - set(df.sparkSession.read.parquet(file).columns):
            raise SchemaError(f"{file} lacks the column {min(missing)}")
