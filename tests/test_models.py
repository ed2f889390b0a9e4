"""Test the models' business rules on small datasets with hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from rentmart.models.access import open_models
from rentmart.models.catalog import MODELS, STAGES, select_models
from rentmart.models.dimensions import require_no_contact_columns
from rentmart.models.keys import find_key_collisions, with_surrogate_keys
from rentmart.sources.schemas import SCHEMAS
from tests.support.compare import (
    assert_same_records,
    collect_by_key,
    collect_records,
    run_reference_sql,
)
from tests.support.rows import (
    booking,
    cancellation,
    partner,
    exchange_rate,
    search,
    session,
    write_source_tables,
)


@pytest.fixture
def models_of(spark, tmp_path):
    return lambda **tables: open_models(spark, write_source_tables(tmp_path, **tables))


def test_models_depend_only_on_sources_and_earlier_stages():
    available_inputs = set(SCHEMAS)
    for stage in STAGES:
        assert all(available_inputs.issuperset(model.inputs) for model in stage)
        available_inputs.update(model.name for model in stage)


def test_model_selection():
    assert select_models() == list(MODELS)
    assert select_models(["+dim_users"]) == [
        "stg_sessions",
        "int_valid_sessions",
        "dim_users",
    ]
    assert select_models(["int_valid_searches+"]) == [
        "int_valid_searches",
        "fct_sessions",
        "mart_funnel",
    ]
    assert select_models(["marts_analytics", "fct_*"]) == [
        "fct_bookings",
        "fct_sessions",
        "mart_funnel",
    ]
    with pytest.raises(ValueError, match="no_such"):
        select_models(["no_such"])


def test_bot_sessions_are_filtered_before_deduplication(models_of):
    bot_sessions = [session("S1", is_bot=True), session("S2", is_bot=True)]
    models = models_of(raw_sessions=[session("S1", "2025-01-01"), *bot_sessions])
    assert collect_by_key(models["stg_sessions"], "session_id", "tsp_started") == {
        "S1": datetime(2025, 1, 1)
    }


def test_invalid_latest_record_does_not_fall_back_to_earlier_version(models_of):
    models = models_of(
        raw_bookings=[booking("B1", "2025-01-01"), booking("B1", total_amount="0")],
        raw_searches=[
            search("Q1", "2025-01-01"),
            search("Q1", dropoff_date="2025-04-30"),
        ],
    )
    assert models["stg_bookings"].isEmpty()
    assert models["stg_searches"].isEmpty()


def test_rolling_search_count_includes_filtered_out_searches(models_of):
    unknown_partner_searches = [
        search(f"X{i}", "2025-03-30 12:00:00", partner_id_clicked="P9")
        for i in range(48)
    ]
    later_search_times = [
        ("A", "12:01:00"),
        ("B", "12:05:00"),
        ("C", "12:05:00.000001"),
    ]
    searches = unknown_partner_searches + [
        search(search_id, f"2025-03-30 {time}")
        for search_id, time in later_search_times
    ]
    models = models_of(raw_sessions=[session()], raw_searches=searches)
    assert collect_by_key(
        models["int_valid_searches"], "search_id", "nr_searches_5min"
    ) == {"A": 49, "C": 3}


def test_bookings_are_converted_at_the_last_known_rate(models_of):
    rates = [
        exchange_rate("2024-01-01", "USD", "5.1"),
        exchange_rate("2024-01-03", "usd", "5.2"),
        exchange_rate("2024-01-01", "ARS", "0.006"),
    ]
    bookings = [
        booking("before", "2023-12-31 23:59:59", currency="USD"),
        booking("between", "2024-01-02 23:59:59", currency=" usd "),
        booking("on the day", "2024-01-03", currency="USD"),
        booking("long after", "2025-02-02", currency="ARS"),
        booking("home", "2023-01-01", currency="brl"),
    ]
    valid_df = models_of(raw_bookings=bookings, exchange_rates=rates)[
        "int_valid_bookings"
    ]
    assert collect_by_key(valid_df, "booking_id", "total_amount_brl_amt") == {
        "before": None,
        "between": 510,
        "on the day": 520,
        "long after": Decimal("0.6"),
        "home": 100,
    }


def test_lookup_joins_do_not_duplicate_or_drop_bookings(models_of):
    models = models_of(
        raw_bookings=[
            booking("B1"),
            booking("B2", status="pending"),
            booking("B3", currency="CAD"),
        ],
        raw_cancellations=[
            cancellation("C0", "2025-01-01"),
            cancellation("C2"),
            cancellation("C1"),
        ],
    )
    assert collect_by_key(
        models["fct_bookings"],
        "booking_id",
        "cancellation_id",
        "commission_revenue_brl_amt",
    ) == {
        "B1": ("C1", 10),
        "B2": (None, 0),
        "B3": (None, None),
    }


def test_session_timeout_and_engagement_level(models_of):
    start_times = {
        "overdue": "2025-03-30 23:59:59",
        "due": "2025-03-31",
        "fresh": "2025-03-31 23:00:00",
    }
    searches = [search("Q", session_id="due")] + [
        search(f"Q{i}", session_id="fresh") for i in range(3)
    ]
    models = models_of(
        raw_sessions=[session(*item) for item in start_times.items()],
        raw_searches=searches,
    )
    assert collect_by_key(
        models["fct_sessions"], "session_id", "tsp_ended_final", "engagement_level"
    ) == {
        "overdue": (datetime(2025, 3, 31, 23, 59, 59), "high"),
        "due": (None, "low"),
        "fresh": (None, "medium"),
    }


def test_marts_exclude_contact_emails(models_of):
    # Synthetic email address.
    models = models_of(raw_partners=[partner(contact_email="desk@example.com")])
    assert "desk@" not in str(collect_records(models["dim_partners"]))
    with pytest.raises(ValueError, match="contact"):
        require_no_contact_columns(models["int_partners"], "dim_partners")


def test_date_dimension(spark, models_of, awkward_folder):
    days = collect_by_key(
        models_of()["dim_dates"],
        "dt_date",
        "ds_month_name",
        "nr_weekday",
        "fl_is_weekend",
    )
    assert (len(days), max(days)) == (1095, date(2026, 12, 30))
    assert days[date(2024, 3, 3)] == ("March    ", 0, True)
    dates_df = open_models(spark, awkward_folder)["dim_dates"]
    assert_same_records(
        collect_records(dates_df), run_reference_sql("dim_dates", awkward_folder)
    )


def test_date_dimension_extends_to_run_date(spark, tmp_path):
    assert (
        open_models(spark, write_source_tables(tmp_path), datetime(2027, 1, 6))[
            "dim_dates"
        ].count()
        == 1095 + 7
    )


def test_detects_surrogate_key_collisions(models_of):
    keyed_df = with_surrogate_keys(
        models_of(raw_bookings=[booking("B1"), booking("B2")])["stg_bookings"]
    )
    assert find_key_collisions(keyed_df).isEmpty()
    colliding_df = keyed_df.withColumn("booking_sk", keyed_df.user_sk)
    assert [row.kind for row in find_key_collisions(colliding_df).collect()] == [
        "booking_sk"
    ]
