"""Cancellation reports: lost revenue, excess refunds and rebooking rates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    when,
)

from rentmart.functions.numbers import MONEY_TOTAL_TYPE, brl_commission, ratio, total
from rentmart.functions.text import normalise_code
from rentmart.functions.times import to_micros, micros_between
from rentmart.models.access import open_models
from rentmart.models.facts import get_latest_cancellations
from rentmart.operators.asof import forward_fill
from rentmart.sources.scratch import materialize

CAUSE_COLUMNS = ["cancellation_reason", "cancelled_by"]


def losses_by_cause(bookings: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Aggregate the ledger's cancelled bookings by the reason and initiator of their latest cancellation."""
    losses = materialize(
        bookings.filter("is_cancelled_booking_flag = 1")
        .select("booking_id", "total_amount_brl_amt", "commission_rate_num")
        .join(get_latest_cancellations(cancellations), "booking_id", "left")
        .fillna("no_record", CAUSE_COLUMNS)
        .groupBy(*CAUSE_COLUMNS)
        .agg(
            expr("count(*) AS nr_bookings"),
            total("total_amount_brl_amt").alias("lost_amount_brl"),
            total(brl_commission("total_amount_brl_amt", "commission_rate_num")).alias(
                "lost_commission_brl"
            ),
            expr("count_if(is_late_cancellation_flag) AS nr_late"),
            expr("count_if(is_refund_anomaly_flag) AS nr_refund_anomalies"),
        )
    )
    total_lost_amount = losses.agg(F.sum("lost_amount_brl")).scalar()
    return losses.withColumn(
        "share_of_lost_amount", ratio("lost_amount_brl", total_lost_amount)
    )


def cancellation_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report the booking value and commission lost to cancellations, by reason and initiator.

    Cancelled bookings without a cancellation record are grouped under 'no_record'.
    """
    models = open_models(spark, folder)
    return losses_by_cause(models.booking_ledger(), models["int_cancellations"])


def with_next_booking(bookings: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Match each recorded cancellation of a known user to their first confirmed booking at or after it (``again``)."""
    user_bookings = bookings.filter("user_id IS NOT NULL")
    cancelled = (
        user_bookings.filter("is_cancelled_booking_flag = 1")
        .select("booking_id", "user_id", "partner_id")
        .join(get_latest_cancellations(cancellations), "booking_id")
        .selectExpr(
            "user_id",
            "tsp_cancelled AS happened_at",
            "booking_id",
            "partner_id",
            "cancellation_reason",
        )
    )
    confirmed = user_bookings.filter("is_gross_booking_flag = 1").selectExpr(
        "user_id",
        "tsp_booked AS happened_at",
        "struct(tsp_booked, booking_id, partner_id) AS booking",
    )
    events = cancelled.unionByName(confirmed, allowMissingColumns=True)
    latest_first = [desc("happened_at"), desc_nulls_last("booking"), "booking_id"]
    return forward_fill(events, "user_id", latest_first, "booking", "again").filter(
        "booking IS NULL"
    )


def rebooking_after_cancellation(
    spark: SparkSession, folder: str, days: int = 7
) -> DataFrame:
    """Report rebookings within ``days``, same-partner rebookings and time to rebook per cancellation reason.

    This distinguishes reasons that lead to churn from those that only lead to a replacement booking.
    """
    models = open_models(spark, folder)
    micros_to_rebook = micros_between("happened_at", "again.tsp_booked")
    is_rebooked = micros_to_rebook <= to_micros(timedelta(days=days))
    return (
        with_next_booking(models.booking_ledger(), models["int_cancellations"])
        .groupBy("cancellation_reason")
        .agg(
            count("*").alias("nr_cancelled"),
            count_if(is_rebooked).alias("nr_rebooked"),
            count_if(is_rebooked & expr("again.partner_id = partner_id")).alias(
                "nr_with_same_partner"
            ),
            ratio(count_if(is_rebooked), count("*")).alias("rebooking_rate"),
            (
                avg(when(is_rebooked, micros_to_rebook)) / to_micros(timedelta(hours=1))
            ).alias("avg_hours_to_rebook"),
        )
    )


def find_excess_refunds(bookings: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Return staged bookings whose total refunds, excluding denied ones, exceed the booking amount."""
    refunds = (
        cancellations.filter(
            "refund_amount_amt > 0 AND lower(refund_status) != 'denied'"
        )
        .groupBy("booking_id")
        .agg(
            expr("count(*) AS nr_refunds"),
            expr("sum(refund_amount_amt) AS refunded"),
            expr(
                "sum(if(lower(refund_status) = 'pending', refund_amount_amt, 0)) AS pending"
            ),
        )
    )
    return (
        bookings.join(refunds, "booking_id")
        .filter("refunded > total_amount_amt")
        .withColumn("currency", normalise_code("currency_code"))
        .selectExpr(
            "booking_id",
            "partner_id",
            "currency",
            "total_amount_amt",
            "nr_refunds",
            f"cast(refunded - total_amount_amt AS {MONEY_TOTAL_TYPE}) AS excess_amt",
            f"cast(least(refunded - total_amount_amt, pending) AS {MONEY_TOTAL_TYPE}) AS stoppable_amt",
        )
    )


def over_refunded_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Report over-refunded bookings and how much of the excess is still pending and can be stopped.

    The refund flag in the booking fact table checks each cancellation individually, so it misses bookings that
    are refunded twice. Amounts are in the booking's currency.
    """
    models = open_models(spark, folder)
    return find_excess_refunds(models["stg_bookings"], models["stg_cancellations"])
