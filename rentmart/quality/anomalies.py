"""Detect anomalies in each channel's daily funnel metrics using a rolling baseline instead of fixed thresholds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, stddev_pop

from rentmart.functions.numbers import outlier_flag, ratio
from rentmart.models.access import open_models
from rentmart.operators.timeline import fill_gaps
from rentmart.sources.scratch import materialize

MONITORED_METRICS = (
    "nr_sessions",
    "nr_total_searches",
    "nr_sessions_with_valid_booking",
)


def channel_series(funnel_df: DataFrame) -> DataFrame:
    """Return each channel's daily metrics from its first date to the mart's last date, filling gaps with 0."""
    daily_df = materialize(
        funnel_df.groupBy("channel_name", "dt_date").agg(
            *(F.sum(metric).alias(metric) for metric in MONITORED_METRICS)
        )
    )
    with_last_day_df = daily_df.withColumn(
        "last_day", daily_df.agg(F.max("dt_date")).scalar()
    )
    return fill_gaps(
        with_last_day_df, "dt_date", by=["channel_name"], through="last_day"
    )


def score_daily_anomalies(series_df: DataFrame, days: int) -> DataFrame:
    """Compute a z-score per channel, day and ``measure`` against the preceding ``days``, skipping partial windows."""
    baseline_window = (
        Window.partitionBy("channel_name", "measure")
        .orderBy("dt_date")
        .rowsBetween(-days, -1)
    )
    baseline_columns = {
        "nr_known": count("*").over(baseline_window),
        "baseline_mean": avg("value").over(baseline_window),
        "baseline_std": stddev_pop("value").over(baseline_window),
    }
    return (
        series_df.unpivot(
            ["channel_name", "dt_date"], list(MONITORED_METRICS), "measure", "value"
        )
        .withColumns(baseline_columns)
        .filter(col("nr_known") == days)
        .drop("nr_known")
        .withColumn(
            "z_score",
            ratio(expr("value - baseline_mean"), expr("greatest(baseline_std, 1)")),
        )
    )


def funnel_anomalies(
    spark: SparkSession, folder: str, days: int = 28, deviations: float = 3.0
) -> DataFrame:
    """Return the days on which a channel's sessions, searches or bookings are outliers against its rolling baseline.

    This catches issues that row-level tests cannot, such as a tracking outage in one channel. The baseline
    standard deviation is floored at 1, so one extra session in a low-traffic channel does not trigger an alert.
    """
    scores_df = score_daily_anomalies(
        channel_series(open_models(spark, folder)["mart_funnel"]), days
    )
    return scores_df.filter(outlier_flag("z_score", deviations) == 1)
