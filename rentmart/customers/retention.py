"""Customer churn and retention metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    when,
)

from rentmart.customers.events import (
    LAST_MONTH_END,
    aggregate_monthly_totals,
    build_user_events,
    get_user_sessions,
)
from rentmart.functions.numbers import ratio, total
from rentmart.functions.times import month_start
from rentmart.models.access import open_models
from rentmart.operators.timeline import fill_gaps
from rentmart.sources.tables import store


def compute_monthly_churn(sessions: DataFrame) -> DataFrame:
    """Count active, retained, churned, new and reactivated users for every month that ``sessions`` spans."""
    previous_month = "lag(month_start) OVER (PARTITION BY user_id ORDER BY month_start)"
    monthly_counts = (
        sessions.select("user_id", month_start("dt_date").alias("month_start"))
        .distinct()
        .selectExpr("month_start", f"add_months({previous_month}, 1) AS expected_back")
        .groupBy("month_start")
        .agg(
            expr("count(*) AS active_users"),
            expr("count_if(expected_back = month_start) AS retained_users"),
            expr("count_if(expected_back IS NULL) AS new_users"),
            expr("count_if(expected_back < month_start) AS reactivated_users"),
        )
    )
    monthly_churn = (
        fill_gaps(monthly_counts, "month_start", "month")
        .selectExpr(
            "*",
            "lag(active_users, 1, 0) OVER (ORDER BY month_start) AS active_previous",
        )
        .selectExpr(
            "month_start",
            "active_users",
            "active_previous",
            "retained_users",
            "active_previous - retained_users AS churned_users",
            "new_users",
            "reactivated_users",
        )
    )
    return monthly_churn.withColumns(
        {
            "churn_rate": ratio("churned_users", "active_previous"),
            "retention_rate": ratio("retained_users", "active_previous"),
        }
    )


def churn_retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Report month-over-month churn and retention, with counts of new and reactivated users."""
    return compute_monthly_churn(get_user_sessions(open_models(spark, folder)))


def compute_churn_variants(
    events: DataFrame, last_day: date, windows: Sequence[int]
) -> DataFrame:
    """Compute churn per window length and ``activity`` type: users active in the prior window but not the latest."""
    user_activity = (
        events.withColumn("age", datediff(lit(last_day), "dt_date"))
        .withColumn("window_days", explode(lit(sorted(set(windows)))))
        .filter("age >= 0 AND age < 2 * window_days")
        .groupBy("user_id", "window_days")
        .agg(
            expr("min(if(sessions > 0, age, null)) AS session"),
            expr("min(if(bookings > 0, age, null)) AS booking"),
            total(expr("if(age >= window_days, revenue, 0)")).alias("previous_revenue"),
            expr("count_if(age >= window_days AND sessions > 0) > 0 AS had_session"),
            expr("count_if(age >= window_days AND bookings > 0) > 0 AS had_booking"),
        )
    )
    unpivot_expr = (
        "stack(2, 'session', had_session, session, 'booking', had_booking, booking)"
    )
    has_churned = expr("idle_days >= window_days")
    churned_revenue = total(when(has_churned, col("previous_revenue")))
    return (
        user_activity.selectExpr(
            "window_days",
            "previous_revenue",
            f"{unpivot_expr} AS (activity, was_active, idle_days)",
        )
        .filter("was_active")
        .groupBy("window_days", "activity")
        .agg(
            count("*").alias("active_previous"),
            count_if(has_churned).alias("churned_users"),
            avg(has_churned.cast("int")).alias("churn_rate"),
            ratio(churned_revenue, F.sum("previous_revenue")).alias(
                "revenue_churn_rate"
            ),
        )
    )


def churn_by_definition(
    spark: SparkSession,
    folder: str,
    last_day: date = LAST_MONTH_END,
    windows: Sequence[int] = (30, 60, 90),
) -> DataFrame:
    """Report churn per candidate definition: no session or no booking in the 30, 60 or 90 days up to ``last_day``.

    Lets teams see how sensitive the churn rate is to its definition before they agree on one.
    ``revenue_churn_rate`` weights each user by their gross revenue in the prior window.
    """
    return compute_churn_variants(
        build_user_events(open_models(spark, folder)), last_day, windows
    )


def compute_cohort_retention(user_months: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue per user for cohorts defined by month of first session."""
    cohort_months = (
        user_months.selectExpr(
            "*",
            "min(if(sessions > 0, month_start, null)) OVER (PARTITION BY user_id) AS cohort",
        )
        .filter("month_start >= cohort")
        .groupBy("cohort", "month_start")
        .agg(expr("count_if(sessions > 0) AS users"), expr("sum(revenue) AS revenue"))
    )
    # From here on, the grain is one row per cohort and month.
    with_cohort_size = cohort_months.selectExpr(
        "*",
        "max(if(users > 0, month_start, null)) OVER () AS last_month",
        "first(users) OVER (PARTITION BY cohort ORDER BY month_start) AS cohort_size",
    ).filter("month_start <= last_month")
    return fill_gaps(
        with_cohort_size,
        "month_start",
        "month",
        by=["cohort", "cohort_size"],
        through="last_month",
    ).selectExpr(
        "cohort AS cohort_month",
        "int(months_between(month_start, cohort)) AS period_index",
        "cohort_size",
        "users AS retained_users",
        "users / cohort_size AS retention_rate",
        "double(revenue) / cohort_size AS revenue_per_user",
    )


def mart_cs_cohorts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write retention and revenue per user by monthly acquisition cohort and months since acquisition."""
    user_months = aggregate_monthly_totals(
        build_user_events(open_models(spark, folder))
    )
    return store(compute_cohort_retention(user_months), output, "mart_cs_cohorts")
