"""Daily customer success KPI mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from rentmart.customers.events import (
    ACTIVE_DAYS,
    aggregate_daily_totals,
    build_user_events,
)
from rentmart.functions.numbers import brl_difference, ratio
from rentmart.models.access import open_models
from rentmart.operators.timeline import sum_active_spans_by_day, trim_series
from rentmart.quality.checks import between, not_null, primary_key
from rentmart.quality.runner import validated_table
from rentmart.sources.tables import DatePartitions

# Periods relative to a reporting date: the last 30 days, the 30 days before those, and anything older.
CURRENT, PREVIOUS, PAST = range(3)


def build_customer_state_intervals(daily_totals_df: DataFrame) -> DataFrame:
    """Return each user's totals for the current and previous 30-day periods, valid from ``since`` to ``until``.

    A day's activity changes these totals three times: when it enters the current period, when it moves to the
    previous period, and when it expires. Emitting only these changes takes three rows instead of sixty daily rows.
    """
    user_window = "OVER (PARTITION BY user_id ORDER BY since)"

    def period_sum_expr(measure: str, period: int) -> str:
        return f"sum(CASE enters WHEN {period} THEN {measure} WHEN {period + 1} THEN -{measure} ELSE 0 END) {user_window}"

    return (
        daily_totals_df.selectExpr(
            "*", f"explode(array({CURRENT}, {PREVIOUS}, {PAST})) AS enters"
        )
        .selectExpr("*", f"dt_date + enters * {ACTIVE_DAYS} AS since")
        .selectExpr(
            "since",
            f"lead(since) {user_window} AS until",
            f"{period_sum_expr('sessions', CURRENT)} > 0 AS is_active",
            f"{period_sum_expr('sessions', PREVIOUS)} > 0 AS was_active",
            f"{period_sum_expr('revenue', CURRENT)} AS current_revenue",
            f"{period_sum_expr('revenue', PREVIOUS)} AS previous_revenue",
            f"sum(if(enters = {CURRENT}, sessions, 0)) {user_window} AS sessions_ever",
            f"sum(if(enters = {CURRENT}, commission, 0)) {user_window} AS commission_ever",
        )
    )


def compute_daily_kpis(daily_totals_df: DataFrame) -> DataFrame:
    """Compute KPIs from per-user daily totals, for each day from the first session to the last."""
    revenue_change = brl_difference("current_revenue", "previous_revenue")
    metric_exprs = {
        "active_users": expr("int(is_active)"),
        "previous_users": expr("int(was_active)"),
        "retained_users": expr("int(is_active AND was_active)"),
        "users_ever": expr("int(sessions_ever > 0)"),
        "sessions_ever": col("sessions_ever"),
        "commission_ever": col("commission_ever"),
        "current_revenue": col("current_revenue"),
        "expansion_revenue": when(
            col("previous_revenue") > 0, revenue_change
        ).otherwise(0),
    }
    daily_metrics_df = sum_active_spans_by_day(
        build_customer_state_intervals(daily_totals_df), "since", "until", metric_exprs
    ).selectExpr(
        "*",
        "sessions_ever > lag(sessions_ever, 1, 0) OVER (ORDER BY dt_date) AS has_sessions",
    )
    return trim_series(daily_metrics_df, "dt_date", "has_sessions").select(
        "dt_date",
        "active_users",
        ratio("retained_users", "previous_users").alias("retention_rate"),
        ratio(expr("previous_users - retained_users"), "previous_users").alias(
            "churn_rate"
        ),
        ratio("current_revenue", "active_users").alias("arpu"),
        ratio("commission_ever", "users_ever").alias("ltv_avg"),
        "expansion_revenue",
    )


def mart_cs_kpis(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily KPIs: active users, retention, churn, ARPU, lifetime value and expansion revenue.

    Each row compares the trailing 30 days, including that date, with the preceding 30 days.
    """
    table_name = "mart_cs_kpis"
    kpis_df = compute_daily_kpis(
        aggregate_daily_totals(build_user_events(open_models(spark, folder)))
    )
    tests = [
        *primary_key(table_name, "dt_date"),
        *not_null(table_name, "active_users"),
        between(table_name, "active_users", 0),
        between(table_name, "churn_rate", 0, 1),
    ]
    table = validated_table(
        spark, output, table_name, DatePartitions("dt_date", one_row_each=True), tests
    )
    return table.replace(kpis_df).read()
