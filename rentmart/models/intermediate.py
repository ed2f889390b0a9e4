"""Intermediate models: business rules, anomaly flags and currency conversion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from rentmart.functions.compact import encode_ids, decode_ids
from rentmart.functions.numbers import BRL_AMOUNT_TYPE
from rentmart.functions.text import normalise_code
from rentmart.functions.times import minutes_between
from rentmart.models import rules
from rentmart.operators.asof import asof_join
from rentmart.operators.frames import is_broadcast_enabled
from rentmart.operators.joins import lookup_join
from rentmart.operators.rolling import trailing_count

HAS_RENTAL_PERIOD = "coalesce(dt_dropoff >= dt_pickup, false)"


def commission_tier() -> Column:
    """Bucket ``commission_rate_num`` into tiers. Rates outside the valid range are also assigned a tier."""
    return expr(
        "CASE WHEN commission_rate_num >= 0.20 THEN 'high' WHEN commission_rate_num >= 0.10 THEN 'medium' "
        "ELSE 'low' END"
    )


def classify_partners(partners: DataFrame) -> DataFrame:
    """Add the active flag, valid-commission flag and commission tier without dropping any partners."""
    is_valid_commission = col("commission_rate_num").between(
        rules.MIN_COMMISSION, rules.MAX_COMMISSION
    )
    return partners.withColumns(
        {
            "is_active_partner_flag": expr("partner_status <=> 'active'"),
            "is_valid_commission_flag": coalesce(is_valid_commission, lit(False)),
            "commission_tier_name": commission_tier(),
        }
    )


def measure_sessions(sessions: DataFrame) -> DataFrame:
    """Add the duration, anonymous-user flag and valid-duration flag without dropping any sessions."""
    duration = when(
        expr("tsp_ended >= tsp_started"), minutes_between("tsp_started", "tsp_ended")
    )
    return sessions.withColumn("nr_session_duration_minutes", duration).selectExpr(
        "*",
        "user_id IS NULL AS is_anonymous_user_flag",
        f"coalesce(nr_session_duration_minutes <= {rules.MAX_SESSION_MINUTES}, false) AS is_24h_session_duration_flag",
    )


def with_search_intensity(
    searches: DataFrame, sessions: DataFrame | None = None, staged: bool = False
) -> DataFrame:
    """Add ``nr_searches_5min``, the session's trailing five-minute search count, including the current search.

    If ``sessions`` is given, only searches from those sessions are kept. Set ``staged`` when the searches come
    directly from staging, where scanning them twice is cheaper than materializing them.
    """
    id_columns = ("search_id", "session_id")
    encoded_sessions = (
        None if sessions is None else encode_ids(sessions, ["session_id"])
    )
    # With broadcast joins disabled, staging shuffles every search, which is too expensive to repeat.
    rescan = staged and is_broadcast_enabled(searches)
    encoded_searches = encode_ids(searches, id_columns)
    with_counts = trailing_count(
        encoded_searches,
        "session_id",
        "tsp_searched",
        rules.BURST_WINDOW,
        "nr_searches_5min",
        "search_id",
        encoded_sessions,
        rescan,
    )
    return decode_ids(with_counts, id_columns)


def filter_valid_searches(searches: DataFrame, partners: DataFrame) -> DataFrame:
    """Keep searches with ``nr_searches_5min`` below the bot threshold and no click on an unknown partner."""
    non_burst_searches = searches.filter(
        f"nr_searches_5min < {rules.BURST_SEARCH_THRESHOLD}"
    )
    partner_lookup = partners.selectExpr(
        "partner_id AS partner_id_clicked", "partner_id AS valid_partner_id"
    )
    joined = lookup_join(
        non_burst_searches, partner_lookup, "partner_id_clicked", spread_by="search_id"
    )
    return joined.filter("partner_id_clicked <=> valid_partner_id").selectExpr(
        *searches.columns, "valid_partner_id"
    )


def valid_searches(
    searches: DataFrame, sessions: DataFrame, partners: DataFrame
) -> DataFrame:
    """Return valid searches from non-bot sessions. Intensity is computed first, so it includes dropped searches."""
    return filter_valid_searches(
        with_search_intensity(searches, sessions, staged=True), partners
    )


def with_fx_rate(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``exchange_rate``, the latest rate to BRL as of the booking date, and ``applied_fx_rate``."""
    currency = normalise_code("currency_code")
    brl_rates = rates.filter(f"to_currency_code = '{rules.HOME_CURRENCY}'").select(
        "from_currency_code", "date_day", "exchange_rate"
    )
    with_rate = asof_join(
        bookings, currency, expr("date(tsp_booked)"), brl_rates, spread_by="booking_id"
    )
    applied_rate = when(currency == rules.HOME_CURRENCY, 1).otherwise(
        col("exchange_rate")
    )
    return with_rate.withColumn("applied_fx_rate", applied_rate)


def valid_bookings(
    bookings: DataFrame, partners: DataFrame, rates: DataFrame
) -> DataFrame:
    """Keep bookings with a valid rental period and an active partner, and add their amounts in BRL.

    Bookings without an exchange rate are kept and flagged, with null BRL amounts.
    """
    active_partners = partners.filter("is_active_partner_flag").select("partner_id")
    filtered_bookings = lookup_join(
        bookings.filter(HAS_RENTAL_PERIOD),
        active_partners,
        "partner_id",
        "left_semi",
        spread_by="booking_id",
    )
    return with_fx_rate(filtered_bookings, rates).selectExpr(
        *bookings.columns,
        "partner_id AS valid_partner_id",
        "exchange_rate",
        "applied_fx_rate",
        "true AS is_valid_date_flag",
        "true AS is_valid_revenue_flag",
        "true AS is_valid_partner_flag",
        f"cast(total_amount_amt * applied_fx_rate AS {BRL_AMOUNT_TYPE}) AS total_amount_brl_amt",
        f"cast(daily_rate_amt * applied_fx_rate AS {BRL_AMOUNT_TYPE}) AS daily_rate_brl_amt",
        "applied_fx_rate IS NULL AS is_missing_fx_rate_flag",
        f"total_amount_amt > {rules.HIGH_VALUE_AMOUNT} AS is_outlier_high_value_flag",
    )


def tie_cancellations(cancellations: DataFrame, bookings: DataFrame) -> DataFrame:
    """Inner-join cancellations to bookings, flagging refunds above the booking total and cancellations after pickup."""
    booking_amounts = bookings.select("booking_id", "total_amount_amt")
    return lookup_join(
        cancellations,
        booking_amounts,
        "booking_id",
        "inner",
        spread_by="cancellation_id",
    ).selectExpr(
        *cancellations.columns,
        "total_amount_amt",
        "coalesce(refund_amount_amt > total_amount_amt, false) AS is_refund_anomaly_flag",
        "coalesce(days_before_pickup_qty < 0, false) AS is_late_cancellation_flag",
    )
