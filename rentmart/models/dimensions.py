"""The conformed dimensions."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from rentmart.functions.compact import encode_ids, decode_ids
from rentmart.operators.dedup import first_per_key
from rentmart.operators.timeline import explode_date_range

# The minimum range (inclusive) that the date dimension covers.
CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2026, 12, 30)

# PII columns that the privacy policy prohibits in all marts.
CONTACT_COLUMNS = ("email", "contact_email")


def typed_rates(exchange_rates: DataFrame) -> DataFrame:
    """Return exchange rates with uppercase currency codes, without filtering, deduplicating or filling gaps."""
    return exchange_rates.selectExpr(
        "date_day",
        "upper(from_currency_code) AS from_currency_code",
        "upper(to_currency_code) AS to_currency_code",
        "exchange_rate",
    )


def covering_calendar(
    raw_sessions: DataFrame, raw_bookings: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the date dimension, with one row per day from :data:`CALENDAR_START` to :data:`CALENDAR_END`.

    The range is extended to cover all sessions, all bookings and the run time. Sunday is weekday 0, and month and
    weekday names are right-padded to nine characters.
    """
    days = raw_sessions.selectExpr("date(started_at) AS day").union(
        raw_bookings.selectExpr("date(booked_at)")
    )
    date_range = days.selectExpr(
        f"least(min(day), date'{min(CALENDAR_START, run_time.date())}') AS first_day",
        f"greatest(max(day), date'{max(CALENDAR_END, run_time.date())}') AS last_day",
    )
    return explode_date_range(date_range, "first_day", "last_day").selectExpr(
        "dt_date",
        "year(dt_date) AS nr_year",
        "month(dt_date) AS nr_month",
        "day(dt_date) AS nr_day",
        "date_format(dt_date, 'yyyy-MM') AS ds_year_month",
        "rpad(date_format(dt_date, 'MMMM'), 9) AS ds_month_name",
        "rpad(date_format(dt_date, 'EEEE'), 9) AS ds_weekday_name",
        "dayofweek(dt_date) - 1 AS nr_weekday",
        "dayofweek(dt_date) IN (1, 7) AS fl_is_weekend",
    )


def first_touch_users(sessions: DataFrame) -> DataFrame:
    """Return each identified user with the start time, channel, device and country of their first session."""
    user_sessions = encode_ids(sessions.filter("user_id IS NOT NULL"), ["user_id"])
    return decode_ids(
        first_per_key(user_sessions, "user_id", "tsp_started", "session_id"),
        ["user_id"],
    ).selectExpr(
        "user_id",
        "tsp_started AS first_session_at",
        "channel_name AS first_channel",
        "device_type AS first_device",
        "country_code AS first_country",
        "false AS is_anonymous_user",
    )


def partners_without_contact(partners: DataFrame) -> DataFrame:
    """Return all partners with the contact columns dropped."""
    return partners.drop(*CONTACT_COLUMNS)


def require_no_contact_columns(df: DataFrame, model_name: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if it has a contact column."""
    pii_columns = [column for column in df.columns if column.lower() in CONTACT_COLUMNS]
    if pii_columns:
        raise ValueError(
            f"{model_name} must not hold contact addresses, but has {', '.join(pii_columns)}"
        )
    return df
