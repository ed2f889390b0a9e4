"""Booking and session fact tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, desc, expr, first, struct, when

from rentmart.functions.compact import encode_ids, decode_ids
from rentmart.functions.numbers import COMMISSION_TYPE, brl_commission
from rentmart.functions.times import timestamp_literal
from rentmart.models import rules
from rentmart.operators.dedup import first_per_key
from rentmart.operators.joins import lookup_join

VISITOR_IDS = ("session_id", "user_id")
SESSION_DATE_EXPR = "date(tsp_started) AS dt_session"

BOOKING_INPUT_COLUMNS = (
    "booking_id",
    "session_id",
    "user_id",
    "partner_id",
    "tsp_booked",
    "dt_pickup",
    "dt_dropoff",
    "total_amount_amt",
    "daily_rate_amt",
    "total_amount_brl_amt",
    "daily_rate_brl_amt",
    "is_missing_fx_rate_flag",
    "booking_status",
    "pickup_location_name",
    "car_category_name",
    "currency_code",
    "payment_method_name",
)
SESSION_LOOKUP_COLUMNS = ("channel_name", "device_type", "session_country")
PARTNER_LOOKUP_COLUMNS = (
    "partner_name",
    "tier_name",
    "commission_rate_num",
    "commission_tier_name",
)
CANCELLATION_LOOKUP_COLUMNS = (
    "cancellation_id",
    "refund_amount_amt",
    "is_refund_anomaly_flag",
    "is_late_cancellation_flag",
)
STATUS_FLAGS = (
    "is_gross_booking_flag",
    "is_realized_booking_flag",
    "is_cancelled_booking_flag",
)
REVENUE_COLUMNS = (
    "gross_revenue_amt",
    "commission_revenue_amt",
    "gross_revenue_brl_amt",
    "commission_revenue_brl_amt",
)


def booking_ledger(
    bookings: DataFrame, partners: DataFrame, *extra_columns: str
) -> DataFrame:
    """Enrich valid bookings with the partner attributes, status flags and revenue of the booking fact.

    Revenue is 0 unless the booking is confirmed or completed; for those bookings, BRL revenue is null if the
    exchange rate is missing. ``extra_columns`` lists additional ``bookings`` columns to pass through.
    """
    with_partner = lookup_join(
        bookings,
        partners.select("partner_id", *PARTNER_LOOKUP_COLUMNS),
        "partner_id",
        spread_by="booking_id",
    )
    return with_partner.selectExpr(
        *BOOKING_INPUT_COLUMNS,
        *extra_columns,
        *PARTNER_LOOKUP_COLUMNS,
        f"if({rules.IS_GROSS_BOOKING}, 1, 0) AS is_gross_booking_flag",
        "if(booking_status = 'completed', 1, 0) AS is_realized_booking_flag",
        "if(booking_status = 'cancelled', 1, 0) AS is_cancelled_booking_flag",
        "if(is_outlier_high_value_flag, 1, 0) AS is_high_value_booking",
        f"if({rules.IS_GROSS_BOOKING}, total_amount_amt, 0) AS gross_revenue_amt",
        f"if({rules.IS_GROSS_BOOKING}, total_amount_brl_amt, 0) AS gross_revenue_brl_amt",
    ).withColumns(
        {
            "commission_revenue_amt": expr(
                f"cast(gross_revenue_amt * commission_rate_num AS {COMMISSION_TYPE})"
            ),
            "commission_revenue_brl_amt": brl_commission(
                "gross_revenue_brl_amt", "commission_rate_num"
            ),
        }
    )


def with_revenue_in_brl(ledger: DataFrame) -> DataFrame:
    """Replace ``gross_revenue_amt`` with its BRL value, or 0 if the exchange rate is missing."""
    return ledger.withColumn(
        "gross_revenue_amt", expr("coalesce(gross_revenue_brl_amt, 0)")
    )


def get_latest_cancellations(cancellations: DataFrame) -> DataFrame:
    """Return the latest cancellation for each booking, breaking ties by the smallest cancellation ID."""
    return first_per_key(
        cancellations, "booking_id", desc("tsp_cancelled"), "cancellation_id"
    )


def booking_fact(
    bookings: DataFrame,
    partners: DataFrame,
    sessions: DataFrame,
    cancellations: DataFrame,
) -> DataFrame:
    """Build the booking fact: the booking ledger enriched with session and cancellation attributes.

    Every lookup table is unique on its join key, so the joins cannot fan out and the result needs no deduplication.
    Partner and revenue columns are added last to avoid shuffling them.
    """
    latest_cancellations = get_latest_cancellations(cancellations).select(
        "booking_id", *CANCELLATION_LOOKUP_COLUMNS
    )
    session_lookup = sessions.withColumnRenamed(
        "country_code", "session_country"
    ).select("session_id", *SESSION_LOOKUP_COLUMNS)
    with_cancellation = encode_ids(bookings, VISITOR_IDS).join(
        latest_cancellations, "booking_id", "left"
    )
    joined = lookup_join(
        with_cancellation,
        encode_ids(session_lookup, ["session_id"]),
        "session_id",
        spread_by="booking_id",
    )
    return booking_ledger(
        decode_ids(joined, VISITOR_IDS),
        partners,
        *SESSION_LOOKUP_COLUMNS,
        *CANCELLATION_LOOKUP_COLUMNS,
    ).selectExpr(
        *BOOKING_INPUT_COLUMNS,
        *SESSION_LOOKUP_COLUMNS,
        *PARTNER_LOOKUP_COLUMNS,
        *CANCELLATION_LOOKUP_COLUMNS,
        *STATUS_FLAGS,
        "if(cancellation_id IS NULL, 0, 1) AS has_cancellation_flag",
        *REVENUE_COLUMNS,
        "is_high_value_booking",
    )


def effective_session_end(run_time: datetime) -> Column:
    """Return the recorded session end, falling back to start + 24 hours if that is before ``run_time``, else null."""
    deadline = expr(f"tsp_started + INTERVAL {rules.MAX_SESSION_MINUTES} MINUTES")
    return coalesce("tsp_ended", when(deadline < timestamp_literal(run_time), deadline))


def _with_totals(
    sessions: DataFrame, searching: DataFrame, booking: DataFrame
) -> DataFrame:
    """Left-join search and booking totals to sessions and add ``dt_session``. Missing totals are null."""
    joined = sessions.join(searching, "session_id", "left").join(
        booking, "session_id", "left"
    )
    return joined.selectExpr("*", SESSION_DATE_EXPR)


def _with_totals_by_day(
    sessions: DataFrame, searching: DataFrame, booking: DataFrame
) -> DataFrame:
    """Return the same rows as :func:`_with_totals`, range-partitioned by session date and ID.

    Each partition covers few dates, and a very large date spans several partitions. The totals are tagged with
    their session's date and repartitioned together with the sessions, so full session rows are shuffled only once.
    """
    partition_keys = ("dt_session", "session_id")
    totals = (
        _with_totals(
            sessions.selectExpr("session_id", "date(tsp_started) AS tsp_started"),
            searching,
            booking,
        )
        .filter("nr_searches IS NOT NULL OR nr_bookings IS NOT NULL")
        .select(
            *partition_keys,
            struct(*searching.columns[1:], *booking.columns[1:]).alias("_totals"),
        )
    )
    return (
        sessions.selectExpr("*", SESSION_DATE_EXPR)
        .unionByName(totals, allowMissingColumns=True)
        .repartitionByRange(*partition_keys)
        .withColumn(
            "_own",
            first("_totals", ignorenulls=True).over(
                Window.partitionBy(*partition_keys)
            ),
        )
        .filter("_totals IS NULL")
        .select(*sessions.columns, "dt_session", "_own.*")
    )


def session_fact(
    sessions: DataFrame,
    searches: DataFrame,
    bookings: DataFrame,
    run_time: datetime,
    by_day: bool = False,
) -> DataFrame:
    """Build the session fact with search, booking, revenue, conversion and engagement metrics.

    Searches and bookings are aggregated per session before the join, so hot sessions do not skew it.
    Dashboards rely on two counterintuitive definitions: ``total_revenue_amt`` includes bookings of every
    status, and a session with no searches has ``engagement_level`` 'high'.

    With ``by_day``, the same rows are repartitioned for a write partitioned by ``dt_session``.
    """
    searches, bookings = (encode_ids(df, ["session_id"]) for df in (searches, bookings))
    search_totals = searches.groupBy("session_id").agg(
        expr("count(*) AS nr_searches"),
        expr("max(nr_searches_5min) AS max_search_intensity"),
    )
    booking_totals = bookings.groupBy("session_id").agg(
        expr("count(*) AS nr_bookings"),
        expr(f"count_if({rules.IS_GROSS_BOOKING}) AS nr_valid_bookings"),
        expr("count_if(booking_status = 'completed') AS nr_completed_bookings"),
        expr("sum(total_amount_brl_amt) AS total_revenue_amt"),
    )
    measures = search_totals.columns[1:] + booking_totals.columns[1:]
    joined = (_with_totals_by_day if by_day else _with_totals)(
        encode_ids(sessions, VISITOR_IDS), search_totals, booking_totals
    )
    return (
        decode_ids(joined, VISITOR_IDS)
        .withColumn("tsp_ended_final", effective_session_end(run_time))
        .selectExpr(
            "session_id",
            "user_id",
            "tsp_started",
            "tsp_ended",
            "nr_session_duration_minutes",
            "dt_session",
            "tsp_ended_final",
            "channel_name",
            "device_type",
            "country_code",
            "utm_source",
            "utm_campaign",
            "is_bot_flag",
            "page_views_qty",
            *(f"coalesce({name}, 0) AS {name}" for name in measures),
            "if(nr_searches > 0, 1, 0) AS has_search_flag",
            "if(nr_bookings > 0, 1, 0) AS has_booking_flag",
            "if(nr_valid_bookings > 0, 1, 0) AS has_valid_booking_flag",
            "if(nr_searches > 0 AND nr_valid_bookings > 0, 1, 0) AS is_converted_session",
            "CASE WHEN nr_searches BETWEEN 1 AND 2 THEN 'low' WHEN nr_searches BETWEEN 3 AND 5 THEN 'medium' "
            "ELSE 'high' END AS engagement_level",
            "is_24h_session_duration_flag",
            "1 AS rn",
        )
    )
