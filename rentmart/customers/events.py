"""Session and booking events of identified users, the shared input that the customer jobs aggregate."""

from datetime import date

from pyspark.sql import DataFrame

from rentmart.functions.numbers import total
from rentmart.functions.times import month_start
from rentmart.models.access import Models

# A customer is active if they have had a session within this many calendar days.
ACTIVE_DAYS = 30

# Default date range for the customer reports.
FIRST_MONTH_END = date(2024, 10, 31)
LAST_MONTH_END = date(2025, 3, 31)

MEASURES = ("sessions", "bookings", "revenue", "commission")


def get_user_sessions(models: Models) -> DataFrame:
    """Return the sessions of identified users, with the session start date as ``dt_date``."""
    return (
        models["int_valid_sessions"]
        .filter("user_id IS NOT NULL")
        .selectExpr("*", "date(tsp_started) AS dt_date")
    )


def build_user_events(models: Models) -> DataFrame:
    """Return one row per identified user's session or booking: ``user_id``, ``dt_date`` and measures (amounts in BRL).

    The union lets a job compute both sessions and revenue in a single aggregation, without a join.
    """
    sessions_df = get_user_sessions(models).selectExpr(
        "user_id", "dt_date", "1 AS sessions"
    )
    bookings_df = models.booking_ledger().selectExpr(
        "user_id",
        "date(tsp_booked) AS dt_date",
        "1 AS bookings",
        "gross_revenue_brl_amt AS revenue",
        "commission_revenue_brl_amt AS commission",
    )
    return sessions_df.unionByName(
        bookings_df.filter("user_id IS NOT NULL"), allowMissingColumns=True
    )


def build_user_events_from_daily(
    activity_df: DataFrame, revenue_df: DataFrame
) -> DataFrame:
    """Build events like :func:`build_user_events` from the two daily tables, pre-aggregated per user and day."""
    sessions_df = activity_df.selectExpr(
        "user_id", "dt_date", "nr_sessions AS sessions"
    )
    bookings_df = revenue_df.selectExpr(
        "user_id",
        "dt_date",
        "nr_bookings AS bookings",
        "gross_revenue AS revenue",
        "net_revenue AS commission",
    )
    return sessions_df.unionByName(bookings_df, allowMissingColumns=True)


def aggregate_daily_totals(events_df: DataFrame) -> DataFrame:
    """Sum the measures per user and ``dt_date``, defaulting to 0 when all values are null.

    The result has at most one row per user and day, so heavy users do not skew windows partitioned by user.
    """
    return events_df.groupBy("user_id", "dt_date").agg(
        *(total(name).alias(name) for name in MEASURES)
    )


def aggregate_monthly_totals(events_df: DataFrame) -> DataFrame:
    """Sum the measures per user and ``month_start``, defaulting to 0 when all values are null."""
    monthly_df = aggregate_daily_totals(
        events_df.withColumn("dt_date", month_start("dt_date"))
    )
    return monthly_df.withColumnRenamed("dt_date", "month_start")
