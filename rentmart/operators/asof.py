"""Point-in-time lookups: as-of join and forward fill."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    last,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from rentmart.operators.frames import Key, key_columns
from rentmart.operators.joins import lookup_join, materialize_unless_small
from rentmart.sources.scratch import materialize

DAY_BUCKETS = 64


def asof_join(
    df: DataFrame, key: Column, asof_date: Column, history: DataFrame, spread_by: str
) -> DataFrame:
    """Add the latest ``history`` value for each row's ``key`` on or before ``asof_date``, or null if there is none.

    ``history`` has three columns: key, date and value. Ties on the same date resolve to the highest value.

    Each value is valid until the next one for its key. Dates are bucketed modulo ``DAY_BUCKETS``, and each
    validity interval is replicated to the buckets it covers. A row is therefore compared with only a few of
    its key's intervals, and an interval is replicated at most once per bucket, regardless of its length.
    """
    value_column = history.columns[2]
    intervals = (
        history.toDF("_key", "_day", value_column)
        .selectExpr("_key", "unix_date(_day) AS _since", value_column)
        .selectExpr(
            "*",
            f"lead(_since) OVER (PARTITION BY _key ORDER BY _since, {value_column}) AS _until",
        )
        .filter("_until IS NULL OR _until > _since")
        .selectExpr(
            "*",
            f"explode(sequence(_since, least(_until, _since + {DAY_BUCKETS}) - 1)) AS _bucket",
        )
        .withColumn("_bucket", expr(f"pmod(_bucket, {DAY_BUCKETS})"))
    )
    epoch_day = unix_date(asof_date)
    with_join_keys = df.withColumns(
        {"_key": key, "_day": epoch_day, "_bucket": pmod(epoch_day, lit(DAY_BUCKETS))}
    )
    in_interval = expr("_since <= _day AND (_until IS NULL OR _day < _until)")
    joined = lookup_join(
        with_join_keys,
        materialize_unless_small(intervals, DAY_BUCKETS),
        ["_key", "_bucket"],
        spread_by=spread_by,
        when=in_interval,
    )
    return joined.selectExpr(*df.columns, value_column)


def forward_fill(
    df: DataFrame,
    key: Key,
    order: Sequence[Column | str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``: the last non-null ``value_column`` among the key's preceding rows, sorted by ``order``.

    To avoid sorting a hot key in one task, rows are range-partitioned into roughly equal partitions, splitting
    keys if needed; ``order`` should be unique per row for this to work. Each row is filled from its own partition,
    falling back to a single value per partition carried over from earlier partitions.
    """
    keys = key_columns(key)
    position_columns = {
        "_range": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    # Materialize to pin the range boundaries, which would otherwise be resampled on every read.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(position_columns)
    )

    def with_preceding_frame(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    fill_candidate = when(
        isnotnull(value_column),
        struct("_position", struct(*keys).alias("_key"), value_column),
    )
    carryover = (
        F.max("_last")
        .over(with_preceding_frame(Window.orderBy("_range")))
        .alias("_handed_on")
    )
    carryover_by_partition = (
        partitioned.groupBy("_range")
        .agg(F.max(fill_candidate).alias("_last"))
        .select("_range", carryover)
    )
    partition_window = with_preceding_frame(
        Window.partitionBy(*keys, "_range").orderBy("_position")
    )
    locally_filled = partitioned.withColumn(
        "_local", last(value_column, ignorenulls=True).over(partition_window)
    )
    carryover_value = when(
        col("_handed_on._key") == struct(*keys), col(f"_handed_on.{value_column}")
    )
    return lookup_join(
        locally_filled,
        materialize_unless_small(carryover_by_partition),
        "_range",
        spread_by="_position",
    ).select(*df.columns, coalesce("_local", carryover_value).alias(output_column))
