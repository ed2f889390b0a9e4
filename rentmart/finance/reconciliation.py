"""Reconcile monthly revenue across funnel, product and finance reporting."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rentmart.functions.numbers import total
from rentmart.functions.times import month_start
from rentmart.models.access import open_models
from rentmart.operators.frames import union_all
from rentmart.operators.joins import lookup_join
from rentmart.sources.tables import store

log = logging.getLogger(__name__)

# Maps each check to two groups of columns whose sums must be equal.
BALANCE_CHECKS = {
    "funnel to booked": (
        ("funnel_brl", "moved_in_brl", "no_session_brl"),
        ("moved_out_brl", "booked_brl"),
    ),
    "booked to gross": (
        ("booked_brl",),
        ("cancelled_brl", "other_status_brl", "gross_brl"),
    ),
}


def build_revenue_bridge(
    funnel: DataFrame, sessions: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Build the monthly bridge from the funnel mart's revenue to the ledger's gross and net revenue, in BRL."""
    session_months = sessions.select(
        "session_id", month_start("dt_session").alias("session_month")
    )
    enriched_bookings = lookup_join(
        bookings, session_months, "session_id", spread_by="booking_id"
    ).withColumns(
        {
            "month_start": month_start("tsp_booked"),
            "amount": col("total_amount_brl_amt"),
        }
    )
    # Aggregate by (booking month, session month), then explode each row into one entry for each of the two months.
    month_pairs = enriched_bookings.groupBy("month_start", "session_month").agg(
        expr("sum(amount) FILTER (WHERE session_month != month_start) AS moved_in_brl"),
        expr("sum(amount) FILTER (WHERE session_month IS NULL) AS no_session_brl"),
        expr("sum(amount) AS booked_brl"),
        expr(
            "sum(amount) FILTER (WHERE is_cancelled_booking_flag = 1) AS cancelled_brl"
        ),
        expr(
            "sum(amount) FILTER (WHERE is_cancelled_booking_flag + is_gross_booking_flag = 0) AS other_status_brl"
        ),
        expr("sum(gross_revenue_brl_amt) AS gross_brl"),
        expr("sum(commission_revenue_brl_amt) AS net_brl"),
        expr("count_if(is_missing_fx_rate_flag) AS nr_missing_fx"),
    )
    entries = month_pairs.selectExpr(
        "*", "explode(array(true, false)) AS is_own"
    ).selectExpr(
        "if(is_own, month_start, coalesce(session_month, month_start)) AS month_start",
        "if(is_own, null, moved_in_brl) AS moved_out_brl",
        *(f"if(is_own, {name}, null) AS {name}" for name in month_pairs.columns[2:]),
    )
    funnel_revenue = funnel.select(
        month_start("dt_date").alias("month_start"),
        expr("total_revenue_amt AS funnel_brl"),
    )
    combined = union_all([funnel_revenue, entries], fill_missing=True)
    return combined.groupBy("month_start").agg(
        *(total(name).alias(name) for name in combined.columns[1:])
    )


def find_imbalances(bridge: DataFrame) -> DataFrame:
    """Return ``month_start``, ``balance`` and ``difference`` for each failed check in :data:`BALANCE_CHECKS`."""

    def build_sum_expr(columns: tuple[str, ...]) -> str:
        # Cast to a lower precision first; otherwise Spark reduces the result's scale to avoid overflow.
        return " + ".join(f"cast({name} AS decimal(34, 8))" for name in columns)

    differences = (
        f"({build_sum_expr(left)}) - ({build_sum_expr(right)}) AS `{name}`"
        for name, (left, right) in BALANCE_CHECKS.items()
    )
    check_results = bridge.selectExpr("month_start", *differences).unpivot(
        "month_start", None, "balance", "difference"
    )
    return check_results.filter("difference != 0")


def revenue_reconciliation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the monthly bridge from funnel revenue to gross and net revenue, and warn if a month does not reconcile.

    The funnel attributes bookings of any status to the session month. Product and finance attribute confirmed
    bookings to the booking month. After incremental runs, a month may not reconcile because one fact table
    has picked up a change outside the other's lookback window.
    """
    models = open_models(spark, folder)
    bridge = build_revenue_bridge(
        models["mart_funnel"], models["fct_sessions"], models.booking_ledger()
    )
    stored = store(bridge, output, "revenue_reconciliation")
    for month, balance, difference in find_imbalances(stored).collect():
        log.warning(
            "%s does not balance from %s: BRL %s is unexplained",
            f"{month:%Y-%m}",
            balance,
            difference,
        )
    return stored
