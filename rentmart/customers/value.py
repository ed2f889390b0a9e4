"""Customer lifetime value (LTV), average revenue per user (ARPU) and expansion revenue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from rentmart.customers.events import aggregate_monthly_totals, build_user_events
from rentmart.functions.numbers import (
    MONEY_TOTAL_TYPE,
    brl_difference,
    ratio,
    rounded_ratio,
    total,
)
from rentmart.functions.times import month_start
from rentmart.models.access import open_models
from rentmart.models.facts import with_revenue_in_brl
from rentmart.operators.timeline import fill_gaps
from rentmart.sources.exports import export_csv

# Maps each LTV metric to the booking ledger expression it sums.
LTV_EXPRESSIONS = {
    "ltv_gross": f"cast(gross_revenue_amt AS {MONEY_TOTAL_TYPE})",
    "ltv_net": "commission_revenue_amt",
    "ltv_gross_brl": "gross_revenue_brl_amt",
    "ltv_net_brl": "commission_revenue_brl_amt",
}


def _ltv_aggregations() -> list[Column]:
    return [
        F.expr("count(*) AS nr_bookings"),
        *(total(F.expr(expr)).alias(name) for name, expr in LTV_EXPRESSIONS.items()),
    ]


def compute_cohort_ltv(users: DataFrame, bookings: DataFrame) -> DataFrame:
    """Aggregate user counts and gross booking revenue by month of first session."""
    user_revenue = bookings.groupBy("user_id").agg(
        F.expr("sum(gross_revenue_amt) AS value")
    )
    return (
        users.join(user_revenue, "user_id", "left")
        .groupBy(month_start("first_session_at").alias("cohort_month"))
        .agg(
            F.expr("count(*) AS users"),
            total("value").cast(MONEY_TOTAL_TYPE).alias("total_ltv"),
        )
        .withColumn("avg_ltv_per_user", rounded_ratio("total_ltv", "users", places=2))
    )


def cohort_ltv(
    spark: SparkSession, folder: str, output: str | None = None, in_brl: bool = False
) -> DataFrame:
    """Export a CSV of user counts and total and average gross revenue by month of first session.

    Amounts are summed without currency conversion unless ``in_brl`` is set.
    """
    models = open_models(spark, folder)
    bookings = models.booking_ledger()
    cohorts = compute_cohort_ltv(
        models["dim_users"], with_revenue_in_brl(bookings) if in_brl else bookings
    )
    return export_csv(cohorts, output, "cohort_ltv", "cohort_month")


def compute_customer_ltv(
    bookings: DataFrame, vip_from: int, top_tier_from: int
) -> DataFrame:
    """Aggregate the booking ledger per identified user and assign a segment by gross LTV in BRL."""
    gross_brl = col("ltv_gross_brl")
    segment = (
        when(gross_brl >= vip_from, "vip")
        .when(gross_brl >= top_tier_from, "top_tier")
        .otherwise("standard")
    )
    user_ltv = (
        bookings.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*_ltv_aggregations())
    )
    return user_ltv.withColumn("segment", segment)


def user_lifetime_value(
    spark: SparkSession, folder: str, vip_from: int = 10_000, top_tier_from: int = 5_000
) -> DataFrame:
    """Report each customer's segment and LTV: net (commission) for finance and gross for product."""
    return compute_customer_ltv(
        open_models(spark, folder).booking_ledger(), vip_from, top_tier_from
    )


def compute_ltv_by_first_partner(bookings: DataFrame) -> DataFrame:
    """Aggregate identified customers and their LTV by the partner of their first confirmed booking."""
    user_partner_ltv = (
        bookings.filter("user_id IS NOT NULL AND is_gross_booking_flag = 1")
        .groupBy("user_id", "partner_id", "partner_name")
        .agg(
            F.expr("min(struct(tsp_booked, booking_id)) AS first_booking"),
            *_ltv_aggregations(),
        )
    )
    user_ltv = user_partner_ltv.groupBy("user_id").agg(
        F.expr(
            "min_by(struct(partner_id, partner_name, ltv_net_brl), first_booking) AS winner"
        ),
        *(F.sum(name).alias(name) for name in ("nr_bookings", *LTV_EXPRESSIONS)),
    )
    return user_ltv.groupBy("winner.partner_id", "winner.partner_name").agg(
        F.expr("count(*) AS customers"),
        F.expr("count_if(nr_bookings > 1) AS repeat_customers"),
        *(F.sum(name).alias(name) for name in LTV_EXPRESSIONS),
        F.expr("sum(winner.ltv_net_brl) AS own_net_brl"),
        *(
            ratio(F.sum(name), count("*")).alias(f"avg_{name}")
            for name in ("ltv_gross_brl", "ltv_net_brl")
        ),
    )


def partner_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Report customer LTV by first-booking partner, including the portion booked with that same partner."""
    return compute_ltv_by_first_partner(open_models(spark, folder).booking_ledger())


def compute_monthly_expansion(user_months: DataFrame) -> DataFrame:
    """Compute monthly ARPU and expansion revenue from per-user monthly totals."""
    user_window = "OVER (PARTITION BY user_id ORDER BY month_start)"
    previous_revenue = f"if(add_months(lag(month_start) {user_window}, 1) = month_start, lag(revenue) {user_window}, 0)"
    monthly_totals = (
        user_months.selectExpr("*", f"{previous_revenue} AS paid_before")
        .groupBy("month_start")
        .agg(
            F.expr("count_if(sessions > 0) AS active_users"),
            F.expr("sum(revenue) AS revenue"),
            F.expr("count_if(revenue > 0) AS payers"),
            F.expr("sum(if(revenue > 0, revenue, 0)) AS from_payers"),
            F.expr("sum(if(paid_before > 0, revenue, 0)) AS from_existing"),
            F.expr(
                "count_if(paid_before > 0 AND revenue > paid_before) AS growing_customers"
            ),
        )
    )
    # Churned customers have no row in the current month, so take the baseline from the previous month's total.
    return (
        fill_gaps(monthly_totals, "month_start", "month")
        .selectExpr(
            "*",
            "lag(payers, 1, 0) OVER (ORDER BY month_start) AS existing_customers",
            "coalesce(lag(from_payers) OVER (ORDER BY month_start), 0) AS baseline",
        )
        .select(
            "month_start",
            "active_users",
            "revenue",
            ratio("revenue", "active_users").alias("arpu"),
            "existing_customers",
            "growing_customers",
            brl_difference("from_existing", "baseline").alias("expansion_revenue"),
        )
    )


def arpu_expansion_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly revenue per active user and the net change in spend of the previous month's paying customers."""
    return compute_monthly_expansion(
        aggregate_monthly_totals(build_user_events(open_models(spark, folder)))
    )
