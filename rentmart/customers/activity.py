"""Exact and approximate active user counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from rentmart.customers.events import ACTIVE_DAYS, get_user_sessions
from rentmart.models.access import open_models
from rentmart.operators.timeline import explode_date_range, fill_gaps, trim_series
from rentmart.sources.scratch import materialize

ACTIVITY_WINDOW_DAYS = (1, 7, ACTIVE_DAYS)

# Sketches with 2^14 registers have a standard error below 1% and take at most 16 KB.
SKETCH_PRECISION = 14


def count_active_users(sessions_df: DataFrame) -> DataFrame:
    """Count new users and distinct users per rolling window, for each day from the first session to the last.

    Each active day covers its user only until their next active day, so no user is counted twice and sums can
    replace distinct counts. Rows are pre-aggregated by date and days covered (``reach``) before being exploded.
    """
    user_window = "OVER (PARTITION BY user_id ORDER BY dt_date)"
    coverage_df = (
        sessions_df.select("user_id", "dt_date")
        .distinct()
        .selectExpr(
            "dt_date",
            f"least(datediff(lead(dt_date) {user_window}, dt_date), {max(ACTIVITY_WINDOW_DAYS)}) AS reach",
            f"lag(dt_date) {user_window} IS NULL AS is_first",
        )
        .groupBy("dt_date", "reach")
        .agg(expr("count(*) AS nr_users"), expr("count_if(is_first) AS nr_new"))
    )
    daily_counts_df = (
        coverage_df.selectExpr("*", "explode(sequence(0, reach - 1)) AS age")
        .groupBy(expr("dt_date + age AS dt_date"))
        .agg(
            *(
                expr(f"sum(if(age < {days}, nr_users, 0)) AS active_users_{days}d")
                for days in ACTIVITY_WINDOW_DAYS
            ),
            expr("sum(if(age = 0, nr_new, 0)) AS new_users"),
        )
    )
    return trim_series(
        fill_gaps(daily_counts_df, "dt_date"), "dt_date", "active_users_1d > 0"
    )


def active_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily counts of 1-day, 7-day and 30-day active users and of new users."""
    return count_active_users(get_user_sessions(open_models(spark, folder)))


def estimate_active_users(sessions_df: DataFrame) -> DataFrame:
    """Estimate rolling distinct users per day and country. Days with no active users get only the overall row.

    Builds one HyperLogLog sketch per day and country and merges the sketches, which avoids shuffling user ids.
    """
    sketch = hll_sketch_agg(xxhash64("user_id"), SKETCH_PRECISION)
    sketches_df = materialize(
        sessions_df.groupBy("dt_date", "country_code").agg(sketch.alias("users"))
    )
    date_range_df = sketches_df.agg(
        F.min("dt_date").alias("first_day"), F.max("dt_date").alias("last_day")
    )
    return (
        sketches_df.withColumn(
            "dt_date", expr(f"explode(sequence(dt_date, dt_date + {ACTIVE_DAYS - 1}))")
        )
        .filter(col("dt_date") <= date_range_df.select("last_day").scalar())
        .withColumn("country_code", expr("explode(array(country_code, null))"))
        .unionByName(
            explode_date_range(date_range_df, "first_day", "last_day"),
            allowMissingColumns=True,
        )
        .groupBy("dt_date", "country_code")
        .agg(hll_sketch_estimate(hll_union_agg("users")).alias("active_users_estimate"))
    )


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate 30-day active users for each day, per country and overall (null country)."""
    return estimate_active_users(get_user_sessions(open_models(spark, folder)))
