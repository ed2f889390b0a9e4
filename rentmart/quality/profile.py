"""Profile every raw column for the data dictionary. Counts include duplicate rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, unix_date

from rentmart.functions.numbers import ratio
from rentmart.functions.times import epoch_micros
from rentmart.models.access import open_models
from rentmart.operators.frames import literal_frame, union_all
from rentmart.sources.schemas import RAW_TABLES

COUNT_AGGREGATES = {
    "row_count": "sum(nr_rows)",
    "null_count": "sum(if(is_null, nr_rows, 0))",
    "distinct_count": "count_if(NOT is_null)",
    "distinct_normalised": "count(DISTINCT lower(trim(text)))",
}


def _encode_value(column_index: int, name: str, dtype: str) -> Column:
    """Encode a value as a ``number`` where that is lossless and avoids string formatting, otherwise as ``text``."""
    text, number = lit(None), lit(None)
    if dtype == "timestamp_ntz":
        number = epoch_micros(name)
    elif dtype == "date":
        number = unix_date(name)
    elif dtype in ("boolean", "int", "bigint"):
        number = col(name)
    else:
        text = col(name)
    return struct(lit(column_index), text, number).cast(
        "struct<column_no int, text string, number bigint>"
    )


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics for each column in ``tables``.

    Each table is scanned once and value counts are pre-aggregated before the shuffle, so low-cardinality
    columns add very little cost.
    """
    columns = list(
        enumerate(
            (table, *column) for table, df in tables.items() for column in df.dtypes
        )
    )

    def unpivot_table(source_table: str) -> DataFrame:
        encoded_columns = (
            _encode_value(index, name, dtype)
            for index, (table, name, dtype) in columns
            if table == source_table
        )
        return tables[source_table].select(inline(array(*encoded_columns)))

    profiles_df = (
        union_all(map(unpivot_table, tables))
        .groupBy("column_no", "text", "number")
        .agg(
            F.expr("count(*) AS nr_rows"),
            F.expr("text IS NULL AND number IS NULL AS is_null"),
        )
        .groupBy("column_no")
        .agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in COUNT_AGGREGATES.items()),
            F.expr("max(length(text)) AS longest"),
        )
    )
    metadata_df = literal_frame(
        spark,
        (
            {
                "column_no": index,
                "source_table": table,
                "column_name": name,
                "is_text": dtype == "string",
            }
            for index, (table, name, dtype) in columns
        ),
        "column_no int, source_table string, column_name string, is_text boolean",
    )
    return (
        metadata_df.join(profiles_df, "column_no", "left")
        .fillna(0, list(COUNT_AGGREGATES))
        .select(
            "source_table",
            "column_name",
            "row_count",
            "null_count",
            ratio("null_count", "row_count").alias("null_share"),
            "distinct_count",
            F.expr("if(is_text, distinct_normalised, null) AS distinct_normalised"),
            F.expr("if(is_text, longest, null) AS max_length"),
        )
    )


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw column's null count, exact distinct count and maximum string length for the data dictionary.

    ``distinct_normalised`` counts distinct strings after trimming and lowercasing.
    """
    models = open_models(spark, folder)
    return profile_columns(spark, {table: models[table] for table in RAW_TABLES})
