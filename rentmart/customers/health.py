"""Customer health scores based on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rentmart.customers.events import (
    ACTIVE_DAYS,
    FIRST_MONTH_END,
    LAST_MONTH_END,
    build_user_events,
)
from rentmart.functions.numbers import BRL_AMOUNT_TYPE, total
from rentmart.models.access import open_models
from rentmart.operators.joins import lookup_join
from rentmart.operators.ranks import rank_table
from rentmart.quality.checks import between, not_null, unique_combination
from rentmart.quality.runner import validated_table
from rentmart.sources.scratch import materialize
from rentmart.sources.tables import DatePartitions

# Values at which each component of the absolute score is half of its maximum.
HALF_SCORE_DAYS = 14
HALF_SCORE_SESSIONS = 3
HALF_SCORE_REVENUE = 1_000

# Trailing metric name -> (measure to sum, window length in days).
TRAILING_METRICS = {
    "activity_7d": ("sessions", 7),
    "activity_30d": ("sessions", ACTIVE_DAYS),
    "bookings_30d": ("bookings", ACTIVE_DAYS),
    "revenue_30d": ("revenue", ACTIVE_DAYS),
}

# Percentile score component -> SQL expression to rank by (higher is better).
RFM_EXPRESSIONS = {
    "recency": "-days_since_last_activity",
    "frequency": "activity_30d",
    "value": "revenue_30d",
}


def weighted_score(recency: Column, frequency: Column, monetary: Column) -> Column:
    """Return the health score as a weighted average of the three RFM components, each from 0 to 100."""
    return 0.4 * recency + 0.3 * frequency + 0.3 * monetary


def _decay_score(measure: str, half_score_value: int) -> Column:
    """Return a hyperbolic decay score that is 100 at zero, 50 at ``half_score_value`` and tends to 0."""
    return F.expr(
        f"100 * {half_score_value} / (greatest(double({measure}), 0) + {half_score_value})"
    )


def _aggregate_trailing_metrics(
    events_df: DataFrame, first_end_expr: str, last_end_expr: str
) -> DataFrame:
    """Aggregate trailing metrics and ``last_session`` per user for each month end that their events contribute to.

    Each event is assigned to its own month end, and to the next if within 30 days; older history goes to the first.
    """
    end_expr = f"greatest(last_day(dt_date), {first_end_expr})"
    next_end_expr = f"last_day({end_expr} + 1)"
    month_ends_expr = f"if(datediff({next_end_expr}, dt_date) < {ACTIVE_DAYS}, array({end_expr}, {next_end_expr}), array({end_expr}))"
    trailing_aggs = (
        total(F.expr(f"if(datediff(month_end, dt_date) < {days}, {measure}, 0)")).alias(
            name
        )
        for name, (measure, days) in TRAILING_METRICS.items()
    )
    return (
        events_df.selectExpr("*", f"explode({month_ends_expr}) AS month_end")
        .filter(f"month_end <= {last_end_expr}")
        .groupBy("user_id", "month_end")
        .agg(
            F.expr("max(if(sessions > 0, dt_date, null)) AS last_session"),
            *trailing_aggs,
        )
    )


def build_month_end_snapshots(
    events_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Snapshot each customer's trailing metrics at month end, for the months of ``start_date`` through ``end_date``.

    Inactive months are gap-filled after aggregation to avoid replicating each event once per month.
    """
    first_end_expr = f"last_day(date'{start_date}')"
    last_end_expr = f"last_day(date'{end_date}')"
    user_window = "OVER (PARTITION BY user_id ORDER BY month_end)"
    nr_months_expr = f"int(months_between(coalesce(lead(month_end) {user_window}, last_day({last_end_expr} + 1)), month_end))"
    return (
        _aggregate_trailing_metrics(events_df, first_end_expr, last_end_expr)
        .withColumns(
            {
                "last_session": F.expr(f"max(last_session) {user_window}"),
                "nr_months": F.expr(nr_months_expr),
            }
        )
        .filter("last_session IS NOT NULL")
        .selectExpr("*", "explode(sequence(0, nr_months - 1)) AS quiet_months")
        .selectExpr(
            "*", "last_day(add_months(month_end, quiet_months)) AS dt_reference"
        )
        .selectExpr(
            "user_id",
            "dt_reference",
            *(
                f"if(quiet_months = 0, {name}, 0) AS {name}"
                for name in TRAILING_METRICS
            ),
            "datediff(dt_reference, last_session) AS days_since_last_activity",
        )
    )


def with_health_score(snapshots_df: DataFrame) -> DataFrame:
    """Add the active and churned flags and an absolute health score that is comparable across months.

    A customer is flagged as churned for the first 30 days after becoming inactive.
    """
    days_inactive = col("days_since_last_activity")
    return snapshots_df.withColumns(
        {
            "is_active_flag": days_inactive < ACTIVE_DAYS,
            "is_churned_flag": days_inactive.between(ACTIVE_DAYS, 2 * ACTIVE_DAYS - 1),
            "health_score": weighted_score(
                _decay_score("days_since_last_activity", HALF_SCORE_DAYS),
                100 - _decay_score("activity_30d", HALF_SCORE_SESSIONS),
                100 - _decay_score("revenue_30d", HALF_SCORE_REVENUE),
            ),
        }
    )


def fct_customer_health(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    first_month_end: date = FIRST_MONTH_END,
    last_month_end: date = LAST_MONTH_END,
) -> DataFrame:
    """Write each customer's recent activity, revenue, churn status and health score (0 to 100) at every month end."""
    table_name = "fct_customer_health"
    events_df = build_user_events(open_models(spark, folder))
    health_df = with_health_score(
        build_month_end_snapshots(events_df, first_month_end, last_month_end)
    )
    tests = [
        unique_combination(table_name, "user_id", "dt_reference"),
        *not_null(table_name, *health_df.columns),
        between(table_name, "health_score", 0, 100),
    ]
    return (
        validated_table(
            spark, output, table_name, DatePartitions("dt_reference"), tests
        )
        .replace(health_df)
        .read()
    )


def compute_percentile_scores(snapshot_df: DataFrame) -> DataFrame:
    """Score a snapshot by RFM percentile rank: the percentage of other customers who rank strictly lower."""
    rfm_exprs = (
        f"cast({expr} AS {BRL_AMOUNT_TYPE}) AS {component}"
        for component, expr in RFM_EXPRESSIONS.items()
    )
    users_df = materialize(snapshot_df.selectExpr("user_id", *rfm_exprs))
    ranks_df = rank_table(
        users_df.unpivot([], list(RFM_EXPRESSIONS), "part", "merit"), "part", "merit"
    )
    percentiles_df = materialize(
        ranks_df.selectExpr(
            "part", "merit", "100 * nr_below / greatest(nr_total - 1, 1) AS standing"
        )
    )
    for component in RFM_EXPRESSIONS:
        scores_df = percentiles_df.filter(col("part") == component).selectExpr(
            f"merit AS {component}", f"standing AS {component}_score"
        )
        users_df = lookup_join(users_df, scores_df, component, spread_by="user_id")
    score_cols = [col(f"{component}_score") for component in RFM_EXPRESSIONS]
    return users_df.select(
        "user_id", *score_cols, weighted_score(*score_cols).alias("health_score")
    )


def customer_health_percentiles(
    spark: SparkSession, folder: str, month_end: date = LAST_MONTH_END
) -> DataFrame:
    """Score all customers for outreach by their exact percentile rank in recency, frequency and monetary value."""
    return compute_percentile_scores(
        build_month_end_snapshots(
            build_user_events(open_models(spark, folder)), month_end, month_end
        )
    )
