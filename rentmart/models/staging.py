"""Staging models: deduplicate by ID, apply warehouse column names and normalise text.

The source may deliver an ID multiple times; rows with the same ID and timestamp are exact duplicates. Bots are
filtered out before deduplication, so a session is kept if any version is non-bot. Searches and bookings are
validated after deduplication, so an earlier valid version never replaces an invalid latest one.

If the input has a ``load_no`` column, only rows from each ID's latest load are considered.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from rentmart.functions.text import title_case
from rentmart.operators.dedup import first_per_mostly_unique_key, latest_per_key

HAS_ORDERED_DATES = "(dt_dropoff IS NULL OR dt_dropoff >= dt_pickup)"
HAS_POSITIVE_AMOUNT = "coalesce(total_amount_amt > 0, false)"


def _deduplicate_latest(df: DataFrame, key: str, *order: Column | str) -> DataFrame:
    """Keep the first row per key by ``order``, taken from the key's latest load if ``load_no`` is present."""
    load_order = [desc("load_no")] if "load_no" in df.columns else []
    return first_per_mostly_unique_key(df, key, *load_order, *order)


def _get_latest_non_bot_sessions(raw_sessions: DataFrame) -> DataFrame:
    if "load_no" in raw_sessions.columns:
        # Filter bots after deduplicating, because bot rows in a later load supersede non-bot rows in earlier loads.
        return _deduplicate_latest(
            raw_sessions, "session_id", "is_bot", desc("started_at")
        ).filter("NOT is_bot")
    return _deduplicate_latest(
        raw_sessions.filter("NOT is_bot"), "session_id", desc("started_at")
    )


def standardize_partner_columns(raw_partners: DataFrame) -> DataFrame:
    """Map raw partner columns to the warehouse schema, keeping all rows."""
    return raw_partners.selectExpr(
        "partner_id",
        "lower(partner_name) AS partner_name",
        "upper(country) AS country_code",
        "lower(tier) AS tier_name",
        "lower(status) AS partner_status",
        "commission_rate AS commission_rate_num",
        "created_at AS tsp_created",
        "updated_at AS tsp_updated",
        "contact_email AS email",
    )


def clean_partners(raw_partners: DataFrame) -> DataFrame:
    """Return the latest version of each partner, treating a null ``updated_at`` as the oldest."""
    return standardize_partner_columns(
        latest_per_key(raw_partners, "partner_id", "updated_at")
    )


def clean_sessions(raw_sessions: DataFrame) -> DataFrame:
    """Return the latest non-bot version of each session."""
    return _get_latest_non_bot_sessions(raw_sessions).selectExpr(
        "session_id",
        "user_id",
        "lower(channel) AS channel_name",
        "lower(device) AS device_type",
        "upper(country) AS country_code",
        "is_bot AS is_bot_flag",
        "started_at AS tsp_started",
        "ended_at AS tsp_ended",
        "page_views AS page_views_qty",
        "coalesce(utm_source, 'unknown') AS utm_source",
        "coalesce(utm_campaign, 'unknown') AS utm_campaign",
    )


def standardize_search_columns(raw_searches: DataFrame) -> DataFrame:
    """Map raw search columns to the warehouse schema, keeping all rows."""
    location_columns = {
        name: title_case(name) for name in ("pickup_location", "dropoff_location")
    }
    return raw_searches.withColumns(location_columns).selectExpr(
        "search_id",
        "session_id",
        "searched_at AS tsp_searched",
        "pickup_location AS pickup_location_name",
        "dropoff_location AS dropoff_location_name",
        "pickup_date AS dt_pickup",
        "dropoff_date AS dt_dropoff",
        "lower(car_category) AS car_category_name",
        "num_results AS results_qty",
        "partner_id_clicked",
        "price_shown AS price_shown_amt",
    )


def get_latest_searches(raw_searches: DataFrame) -> DataFrame:
    """Return the latest version of each search without validating it."""
    return standardize_search_columns(
        _deduplicate_latest(raw_searches, "search_id", desc("searched_at"))
    )


def clean_searches(raw_searches: DataFrame) -> DataFrame:
    """Return the latest version of each search, excluding those with a drop-off date before the pickup date."""
    return get_latest_searches(raw_searches).filter(HAS_ORDERED_DATES)


def standardize_booking_columns(raw_bookings: DataFrame) -> DataFrame:
    """Map raw booking columns to the warehouse schema, keeping all rows. Currency codes are not normalised."""
    return raw_bookings.withColumn(
        "pickup_location", title_case("pickup_location")
    ).selectExpr(
        "booking_id",
        "session_id",
        "user_id",
        "partner_id",
        "booked_at AS tsp_booked",
        "pickup_date AS dt_pickup",
        "dropoff_date AS dt_dropoff",
        "pickup_location AS pickup_location_name",
        "lower(car_category) AS car_category_name",
        "daily_rate AS daily_rate_amt",
        "total_amount AS total_amount_amt",
        "currency AS currency_code",
        "lower(status) AS booking_status",
        "coalesce(payment_method, 'unknown') AS payment_method_name",
    )


def get_latest_bookings(raw_bookings: DataFrame) -> DataFrame:
    """Return the latest version of each booking without validating it."""
    return standardize_booking_columns(
        _deduplicate_latest(raw_bookings, "booking_id", desc("booked_at"))
    )


def clean_bookings(raw_bookings: DataFrame) -> DataFrame:
    """Return the latest version of each booking, if it has a positive amount."""
    return get_latest_bookings(raw_bookings).filter(HAS_POSITIVE_AMOUNT)


def clean_cancellations(raw_cancellations: DataFrame) -> DataFrame:
    """Return the latest version of each cancellation, defaulting reason, initiator and refund status to 'unknown'."""
    return _deduplicate_latest(
        raw_cancellations, "cancellation_id", desc("cancelled_at")
    ).selectExpr(
        "cancellation_id",
        "booking_id",
        "cancelled_at AS tsp_cancelled",
        "coalesce(reason, 'unknown') AS cancellation_reason",
        "coalesce(cancelled_by, 'unknown') AS cancelled_by",
        "refund_amount AS refund_amount_amt",
        "coalesce(refund_status, 'unknown') AS refund_status",
        "days_before_pickup AS days_before_pickup_qty",
    )
