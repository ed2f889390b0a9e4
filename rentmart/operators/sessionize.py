"""Sessionization of each key's events into visits separated by an inactivity gap.

Events are pre-aggregated into cells, time buckets as long as the gap. A cell never spans two visits, so visits can
be derived from cells alone, and the number of cells per key is bounded by the time range, even for hot keys.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lag, lit

from rentmart.functions.times import to_micros, micros_between, time_bucket


def aggregate_activity_cells(
    events_df: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    counts: Mapping[str, Column],
) -> DataFrame:
    """Aggregate ``first_at``, ``last_at`` and the additive ``counts`` per key and ``cell``. Supports streaming."""
    return events_df.groupBy(key, time_bucket(time_col, gap).alias("cell")).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        *(count.alias(name) for name, count in counts.items()),
    )


def merge_cells_into_visits(cells_df: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge cells at most ``gap`` apart into visits, numbered per key from 1 in ``visit_no``."""
    count_cols = [
        name
        for name in cells_df.columns
        if name not in (key, "cell", "first_at", "last_at")
    ]
    key_window = Window.partitionBy(key).orderBy("cell")
    is_new_visit = coalesce(
        micros_between("_idle_since", "first_at") > to_micros(gap), lit(True)
    )
    return (
        cells_df.withColumn("_idle_since", lag("last_at").over(key_window))
        .withColumn("visit_no", count_if(is_new_visit).over(key_window))
        .groupBy(key, "visit_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
    )
