"""Running sums, exact ranks and medians without sorting a whole group in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from rentmart.operators.frames import Key, key_columns

BANDS_PER_LOG_UNIT = 1024


def running_sum(
    df: DataFrame,
    key: Key,
    order: str,
    bucket: Column,
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the running sum of ``value_column`` per non-null key as ``output_column``, and the key's sum as ``_total``.

    Rows are sorted by ``order``, and ``bucket`` must be non-decreasing in that order. The running sum is computed
    within each bucket, then offset by the total of all preceding buckets.
    """
    keys = key_columns(key)
    bucketed = df.withColumn("_band", bucket)
    key_window = Window.partitionBy(*keys)
    bucket_offsets = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum(value_column).alias("_sum"))
        .select(
            *keys,
            "_band",
            (F.sum("_sum").over(key_window.orderBy("_band")) - col("_sum")).alias(
                "_below"
            ),
            F.sum("_sum").over(key_window).alias("_total"),
        )
    )
    cumulative_sum = col("_below") + F.sum(value_column).over(
        Window.partitionBy(*keys, "_band").orderBy(order)
    )
    return bucketed.join(bucket_offsets, [*keys, "_band"]).select(
        *df.columns, cumulative_sum.alias(output_column), "_total"
    )


def rank_table(df: DataFrame, key: Key, value_column: str) -> DataFrame:
    """Compute ``nr_equal``, ``nr_below`` and the key's ``nr_total`` for each non-null key and distinct numeric value.

    Equal values are counted before the shuffle. Distinct values are then ranked within logarithmic buckets
    whose width is about 0.1% of the value's magnitude.
    """
    keys = key_columns(key)
    bucket = expr(
        f"floor(signum({value_column}) * log1p(abs(double({value_column}))) * {BANDS_PER_LOG_UNIT})"
    )
    value_counts = (
        df.filter(f"{value_column} IS NOT NULL")
        .groupBy(*keys, value_column)
        .agg(count("*").alias("nr_equal"))
    )
    return running_sum(
        value_counts, keys, value_column, bucket, "nr_equal", "nr_through"
    ).selectExpr(
        *keys,
        value_column,
        "nr_equal",
        "nr_through - nr_equal AS nr_below",
        "_total AS nr_total",
    )


def exact_median(
    df: DataFrame, key: Key, value_column: str, output_column: str
) -> DataFrame:
    """Compute the exact median of ``value_column`` per key as a double, averaging the middle two for even counts.

    Keys with only null values are omitted.
    """
    median_condition = (
        "2 * nr_below <= nr_total AND 2 * (nr_below + nr_equal) >= nr_total"
    )
    middle_values = rank_table(df, key, value_column).filter(median_condition)
    return middle_values.groupBy(*key_columns(key)).agg(
        avg(value_column).cast("double").alias(output_column)
    )
