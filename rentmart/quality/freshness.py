"""Source freshness checks: every morning, each event source must have data from the last 24 hours."""

from collections.abc import Mapping
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, greatest, lit

from rentmart.functions.numbers import floor_div
from rentmart.functions.times import to_micros, micros_between, minutes_between
from rentmart.models.access import open_models
from rentmart.operators.frames import union_all
from rentmart.sources.schemas import EVENT_TABLES, SCHEMAS

DEADLINE = time(8)
DAY_MICROS = to_micros(timedelta(days=1))


def _events_per_check(
    event_times: Mapping[str, DataFrame], first_check: datetime
) -> DataFrame:
    """Aggregate events by the first daily check at or after their timestamp. Check -1 covers all earlier history."""
    events_df = union_all(
        df.toDF("event_at").withColumn("source_table", lit(table))
        for table, df in event_times.items()
    )
    offset_micros = micros_between(f"timestamp_ntz'{first_check}'", "event_at")
    return (
        events_df.withColumn(
            "check_no", greatest(-floor_div(-offset_micros, DAY_MICROS), lit(-1))
        )
        .groupBy("source_table", "check_no")
        .agg(
            F.max("event_at").alias("newest"),
            count("*").alias("nr_rows"),
            count_if(offset_micros == col("check_no") * DAY_MICROS).alias(
                "nr_on_the_dot"
            ),
        )
    )


def freshness_checks(
    spark: SparkSession,
    event_times: Mapping[str, DataFrame],
    first_check: datetime,
    check_count: int,
) -> DataFrame:
    """Return one row per source and daily check. ``event_times`` maps each source to a single-column DataFrame.

    The latest event time is carried forward to later checks. The 24-hour window is inclusive at both ends, so an
    event exactly at a check time also counts toward the next check.
    """
    checks_df = spark.range(-1, check_count, numPartitions=1).select(
        explode(lit(list(event_times))).alias("source_table"),
        col("id").alias("check_no"),
    )
    over_clause = "OVER (PARTITION BY source_table ORDER BY check_no)"
    return (
        checks_df.join(
            _events_per_check(event_times, first_check),
            ["source_table", "check_no"],
            "left",
        )
        .selectExpr(
            "source_table",
            "check_no",
            f"timestamp_ntz'{first_check}' + make_dt_interval(int(check_no)) AS checked_at",
            f"max(newest) {over_clause} AS latest_event_at",
            f"coalesce(nr_rows, 0) + coalesce(lag(nr_on_the_dot) {over_clause}, 0) AS rows_last_24h",
        )
        .filter("check_no >= 0")
        .select(
            "source_table",
            "checked_at",
            "latest_event_at",
            minutes_between("latest_event_at", "checked_at").alias("lag_minutes"),
            "rows_last_24h",
            expr("rows_last_24h > 0 AS is_fresh"),
        )
    )


def source_freshness(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2024, 10, 2),
    last_day: date = date(2025, 4, 2),
) -> DataFrame:
    """Check whether each event source had data from the last 24 hours as of 08:00 each day, using all raw rows."""
    models = open_models(spark, folder)
    event_times = {
        table: models[table].select(SCHEMAS[table].time) for table in EVENT_TABLES
    }
    return freshness_checks(
        spark,
        event_times,
        datetime.combine(first_day, DEADLINE),
        (last_day - first_day).days + 1,
    )
