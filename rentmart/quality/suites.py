"""Data quality test suites for the warehouse models."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rentmart.models import facts, funnel, rules
from rentmart.models.access import open_models
from rentmart.quality.checks import (
    DataTest,
    accepted_values,
    between,
    greater_than,
    no_future_dates,
    not_null,
    primary_key,
    relationship,
    unique_combination,
    warn,
)
from rentmart.quality.runner import run_tests

# Accepted values that downstream dashboards support.
DEVICES = ("desktop", "mobile", "tablet", "unknown")
CHANNELS = ("google_cpc", "direct", "affiliate", "unknown")
PARTNER_STATES = ("active", "inactive", "suspended")

STAGING_AND_INTERMEDIATE_TESTS = (
    *primary_key("stg_partners", "partner_id"),
    *primary_key("stg_sessions", "session_id"),
    *primary_key("stg_searches", "search_id"),
    *primary_key("stg_bookings", "booking_id"),
    no_future_dates("stg_bookings", "tsp_booked"),
    *primary_key("stg_cancellations", "cancellation_id"),
    *primary_key("int_partners", "partner_id"),
    *not_null("int_partners", "partner_status", "commission_rate_num"),
    *not_null("int_partners", "is_active_partner_flag", "is_valid_commission_flag"),
    accepted_values("int_partners", "partner_status", *PARTNER_STATES),
    warn(
        between(
            "int_partners",
            "commission_rate_num",
            rules.MIN_COMMISSION,
            rules.MAX_COMMISSION,
            where="is_active_partner_flag",
        )
    ),
    *primary_key("int_valid_sessions", "session_id"),
    *not_null("int_valid_sessions", "nr_session_duration_minutes"),
    *not_null(
        "int_valid_sessions", "is_24h_session_duration_flag", "is_anonymous_user_flag"
    ),
    *primary_key("int_valid_searches", "search_id"),
    *not_null("int_valid_searches", "nr_searches_5min"),
    relationship(
        "int_valid_searches", "partner_id_clicked", "int_partners", "partner_id"
    ),
    *primary_key("int_valid_bookings", "booking_id"),
    greater_than("int_valid_bookings", "dt_dropoff", "dt_pickup"),
    relationship("int_valid_bookings", "partner_id", "int_partners"),
    *primary_key("int_cancellations", "cancellation_id"),
    *not_null(
        "int_cancellations", "is_refund_anomaly_flag", "is_late_cancellation_flag"
    ),
    relationship("int_cancellations", "booking_id", "stg_bookings"),
)

CORE_TESTS = (
    *primary_key("dim_dates", "dt_date"),
    *not_null(
        "dim_exchange_rates",
        "date_day",
        "from_currency_code",
        "to_currency_code",
        "exchange_rate",
    ),
    accepted_values("dim_exchange_rates", "to_currency_code", rules.HOME_CURRENCY),
    between("dim_exchange_rates", "exchange_rate", 0),
    *primary_key("dim_partners", "partner_id"),
    *primary_key("dim_users", "user_id"),
    *not_null("dim_users", "first_country"),
    accepted_values("dim_users", "first_device", *DEVICES),
    accepted_values("dim_users", "first_channel", *CHANNELS),
    *primary_key("fct_bookings", "booking_id"),
    warn(accepted_values("fct_bookings", "is_missing_fx_rate_flag", False)),
    *(between("fct_bookings", column, 0) for column in facts.REVENUE_COLUMNS),
    relationship("fct_bookings", "session_id", "fct_sessions"),
    relationship("fct_bookings", "user_id", "dim_users"),
    relationship("fct_bookings", "partner_id", "dim_partners"),
    *primary_key("fct_sessions", "session_id"),
    warn(accepted_values("fct_sessions", "channel_name", *CHANNELS)),
    relationship("fct_sessions", "user_id", "dim_users"),
)

FUNNEL_TESTS = (
    unique_combination("mart_funnel", *funnel.GRAIN),
    *not_null("mart_funnel", *funnel.GRAIN),
    *not_null(
        "mart_funnel",
        "nr_sessions",
        "nr_sessions_with_search",
        "nr_sessions_with_booking",
    ),
    *not_null(
        "mart_funnel",
        "nr_sessions_with_valid_booking",
        "nr_total_searches",
        "total_revenue_amt",
    ),
    warn(accepted_values("mart_funnel", "device_type", *DEVICES)),
    *(
        between("mart_funnel", rate, 0, 1)
        for rate in ("search_rate", "booking_rate", "search_to_booking_rate")
    ),
    greater_than("mart_funnel", "nr_sessions", "nr_sessions_with_search"),
    greater_than("mart_funnel", "nr_sessions_with_search", "nr_sessions_with_booking"),
)

ALL_TESTS = STAGING_AND_INTERMEDIATE_TESTS + CORE_TESTS + FUNNEL_TESTS


def get_model_tests(models: Iterable[str]) -> list[DataTest]:
    """Return the tests declared for the given models."""
    model_names = set(models)
    return [test for test in ALL_TESTS if test.model in model_names]


def dq_preparation_tests(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Test the staging and intermediate models, and store the failing rows for review."""
    return run_tests(
        open_models(spark, folder, run_time), STAGING_AND_INTERMEDIATE_TESTS, output
    )


def dq_core_tests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Test the dimension and fact tables, and store the failing rows for review."""
    return run_tests(open_models(spark, folder), CORE_TESTS, output)


def dq_funnel_tests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Test the funnel mart, including its grain and stage ordering, and store the failing rows for review."""
    return run_tests(open_models(spark, folder), FUNNEL_TESTS, output)
