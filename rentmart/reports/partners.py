"""Performance reports for rental partners."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    expr,
    lit,
    percentile_approx,
    stddev_pop,
    struct,
    when,
)

from rentmart.functions.numbers import MONEY_TOTAL_TYPE, outlier_flag, ratio
from rentmart.functions.times import timestamp_literal, start_of_day
from rentmart.models.access import open_models
from rentmart.models.facts import with_revenue_in_brl
from rentmart.models.rules import IS_GROSS_BOOKING
from rentmart.operators.timeline import sum_active_spans_by_day
from rentmart.sources.exports import export_csv
from rentmart.sources.scratch import materialize

TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def partner_revenue(bookings: DataFrame, since: datetime) -> DataFrame:
    """Compute gross revenue and booking count per partner from ``since`` onwards, excluding cancelled bookings."""
    return (
        bookings.filter(
            (col("tsp_booked") >= timestamp_literal(since))
            & (col("is_cancelled_booking_flag") == 0)
        )
        .groupBy("partner_id", "partner_name")
        .agg(
            F.sum("gross_revenue_amt").cast(MONEY_TOTAL_TYPE).alias("total_revenue"),
            expr("count(*) AS total_bookings"),
        )
    )


def top_partners_90d(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    anchor: date = date(2025, 3, 31),
    days: int = 90,
    top: int = 10,
    in_brl: bool = False,
) -> DataFrame:
    """Export the ``top`` partners by gross revenue since ``days`` before ``anchor`` as CSV.

    Cancelled bookings are excluded. Amounts are summed without currency conversion unless ``in_brl`` is set.
    """
    since = start_of_day(anchor) - timedelta(days=days)
    bookings = open_models(spark, folder).since("raw_bookings", since).booking_ledger()
    revenue = partner_revenue(
        with_revenue_in_brl(bookings) if in_brl else bookings, since
    )
    sort_order = (desc("total_revenue"), "partner_id")
    return export_csv(
        revenue.orderBy(*sort_order).limit(top), output, "top_partners", *sort_order
    )


def cancellation_scores(bookings: DataFrame, deviations: float) -> DataFrame:
    """Compute each partner's cancellation rate and its z-score, weighting all partners equally."""
    rates = materialize(
        bookings.groupBy("partner_id", "partner_name")
        .agg(
            expr("count(*) AS total_bookings"),
            expr("sum(is_cancelled_booking_flag) AS total_cancellations"),
        )
        .withColumn("cancellation_rate", ratio("total_cancellations", "total_bookings"))
    )
    rate = col("cancellation_rate")
    stddev = when(F.min(rate) < F.max(rate), stddev_pop(rate)).otherwise(0.0)
    overall_stats = rates.agg(
        struct(avg(rate).alias("avg_rate"), stddev.alias("std_rate"))
    ).scalar()
    return (
        rates.withColumn("overall", overall_stats)
        .select(*rates.columns, "overall.*")
        .withColumn("z_score", ratio(rate - col("avg_rate"), "std_rate"))
        .withColumn("is_outlier_flag", outlier_flag("z_score", deviations))
    )


def partner_cancellation_outliers(
    spark: SparkSession, folder: str, output: str | None = None, deviations: float = 2.0
) -> DataFrame:
    """Export each partner's cancellation rate, z-score across partners and outlier flag as CSV."""
    scores = cancellation_scores(
        open_models(spark, folder).booking_ledger(), deviations
    )
    return export_csv(
        scores,
        output,
        "partner_cancellation_outliers",
        desc("cancellation_rate"),
        "partner_id",
    )


def ticket_quantiles(bookings: DataFrame) -> DataFrame:
    """Estimate quantiles of confirmed BRL amounts. Sketches are mergeable, so large partners do not cause skew."""
    amount = col("total_amount_brl_amt").cast("double")
    quantile_exprs = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(TICKET_QUANTILES)
    )
    return (
        bookings.filter(f"{IS_GROSS_BOOKING} AND total_amount_brl_amt IS NOT NULL")
        .rollup("partner_id")
        .agg(
            expr("count(*) AS nr_bookings"),
            percentile_approx(
                amount, list(TICKET_QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        .selectExpr("partner_id", "nr_bookings", *quantile_exprs)
    )


def approx_ticket_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of BRL booking value, per partner and overall (null ``partner_id``)."""
    return ticket_quantiles(open_models(spark, folder)["int_valid_bookings"])


def count_active_rentals(bookings: DataFrame) -> DataFrame:
    """Count active confirmed rentals per partner, car category and day.

    Pickup and drop-off dates are inclusive. Days without active rentals are omitted.
    """
    rentals = bookings.filter(IS_GROSS_BOOKING).selectExpr(
        "*", "date_add(dt_dropoff, 1) AS dt_free"
    )
    group_columns = ("partner_id", "car_category_name")
    return sum_active_spans_by_day(
        rentals, "dt_pickup", "dt_free", {"nr_cars_out": lit(1)}, by=group_columns
    ).filter("nr_cars_out > 0")


def rentals_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily active rentals per partner and car category, on past and future dates, for fleet planning."""
    return count_active_rentals(open_models(spark, folder)["int_valid_bookings"])
