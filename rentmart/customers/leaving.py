"""Voluntary and involuntary cancellation churn: customers left without a booking after a cancellation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, count, count_if, expr

from rentmart.customers.events import get_user_sessions
from rentmart.functions.numbers import ratio, total
from rentmart.functions.times import epoch_micros, month_start
from rentmart.models.access import open_models
from rentmart.models.facts import get_latest_cancellations
from rentmart.operators.frames import union_all

CHURN_KIND_EXPR = (
    "CASE WHEN cancelled_by = 'customer' THEN 'voluntary' "
    "WHEN cancelled_by IN ('partner', 'system', 'admin') THEN 'involuntary' ELSE 'unknown' END"
)


def build_customer_months(
    bookings_df: DataFrame, cancellations_df: DataFrame, sessions_df: DataFrame
) -> DataFrame:
    """Return ``churn_kind`` (if any), cancelled amount and prior-month ``was_active`` per identified user and month.

    The inputs are unioned and aggregated to one row per user and month first, which limits skew from heavy users and
    avoids a many-to-many join between a user's bookings and cancellations.
    """
    user_bookings_df = bookings_df.filter("user_id IS NOT NULL")
    cancelled_df = (
        user_bookings_df.filter("is_cancelled_booking_flag = 1")
        .select("booking_id", "user_id", "total_amount_brl_amt")
        .join(get_latest_cancellations(cancellations_df), "booking_id")
        .withColumns(
            {
                "month_start": month_start("tsp_cancelled"),
                "age": -epoch_micros("tsp_cancelled"),
            }
        )
        .selectExpr(
            "user_id",
            "month_start",
            "total_amount_brl_amt AS lost",
            f"struct(age, cancellation_id, date(tsp_cancelled) AS day, {CHURN_KIND_EXPR} AS kind) AS cancellation",
        )
    )
    non_cancelled_df = user_bookings_df.filter("is_cancelled_booking_flag = 0").select(
        "user_id", month_start("tsp_booked").alias("month_start"), "dt_dropoff"
    )
    prior_activity_df = sessions_df.select(
        "user_id", add_months(month_start("dt_date"), 1).alias("month_start"), "dt_date"
    )
    max_dropoff_expr = (
        "max(last_dropoff) OVER (PARTITION BY user_id ORDER BY month_start)"
    )
    return (
        union_all(
            [cancelled_df, non_cancelled_df, prior_activity_df], fill_missing=True
        )
        .groupBy("user_id", "month_start")
        .agg(
            expr("min(cancellation) AS latest"),
            expr("sum(lost) AS lost"),
            expr("max(dt_dropoff) AS last_dropoff"),
            expr("count(dt_date) > 0 AS was_active"),
        )
        .selectExpr(
            "*",
            f"if({max_dropoff_expr} >= latest.day, null, latest.kind) AS churn_kind",
        )
    )


def compute_cancellation_churn(customer_months_df: DataFrame) -> DataFrame:
    """Aggregate :func:`build_customer_months` by month and churn kind, with rates based on prior-month active users."""
    return (
        customer_months_df.groupBy("month_start", "churn_kind")
        .agg(
            count("*").alias("users"),
            total("lost").alias("lost"),
            count_if("was_active").alias("previous"),
        )
        .selectExpr(
            "month_start",
            "churn_kind",
            "users AS churned_users",
            "lost AS lost_amount_brl",
            "sum(previous) OVER (PARTITION BY month_start) AS active_previous",
            "previous AS churned_previous",
        )
        .filter("churn_kind IS NOT NULL")
        .withColumn("churn_rate", ratio("churned_previous", "active_previous"))
    )


def cancellation_churn_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly cancellation churn, classified as voluntary, involuntary or unknown.

    A user's latest cancellation in the month determines the churn kind. The user does not count as churned if they have
    a non-cancelled booking, made by the end of that month, with a drop-off date on or after the cancellation date.
    """
    models = open_models(spark, folder)
    customer_months_df = build_customer_months(
        models.booking_ledger(), models["int_cancellations"], get_user_sessions(models)
    )
    return compute_cancellation_churn(customer_months_df)
