"""Test which rows incremental runs upsert and which they leave unchanged."""

from datetime import datetime

import pytest

from rentmart.plans.drift import incremental_state_changes, lookback_coverage
from rentmart.plans.incremental import (
    fct_bookings_incremental,
    fct_sessions_incremental,
)
from rentmart.plans.warehouse import warehouse_incremental_run
from rentmart.sources.tables import Table
from tests.support.compare import collect_by_key
from tests.support.rows import booking, search, session, write_source_tables
from tests.support.stories import collect_sorted_rows


def test_bookings_within_lookback_are_upserted_and_backfill_extends_window(
    spark, tmp_path, output
):
    booking_times = {
        "newest": "2025-03-31",
        "edge": "2025-03-24",
        "old": "2025-03-23 23:59:59",
        "zeroed": "2025-03-30",
    }
    folder = write_source_tables(
        tmp_path,
        raw_bookings=[
            booking(*item, status="pending")
            for item in [*booking_times.items(), ("moved", "2025-01-01")]
        ],
        next_bookings=[
            *(
                booking(booking_id, booking_times[booking_id])
                for booking_id in ("newest", "edge", "old")
            ),
            booking("zeroed", booking_times["zeroed"], total_amount="0"),
            booking("moved", "2025-03-29"),
            booking("late", "2025-03-10"),
        ],
    )
    expected_daily = dict.fromkeys(["newest", "edge", "moved"], "confirmed") | {
        "old": "pending",
        "zeroed": "pending",
    }
    assert (
        collect_by_key(
            fct_bookings_incremental(spark, folder, output),
            "booking_id",
            "booking_status",
        )
        == expected_daily
    )
    backfilled_df = fct_bookings_incremental(spark, folder, output, lookback_days=30)
    assert collect_by_key(
        backfilled_df, "booking_id", "booking_status"
    ) == expected_daily | {"old": "confirmed", "late": "confirmed"}


def test_loads_all_rows_when_fact_table_is_empty(spark, tmp_path):
    folder = write_source_tables(
        tmp_path, next_bookings=[booking("B1", "2020-01-01"), booking("B2")]
    )
    assert fct_bookings_incremental(spark, folder).count() == 2


def test_incremental_run_closes_open_sessions_and_is_idempotent(
    spark, tmp_path, output
):
    folder = write_source_tables(
        tmp_path,
        raw_sessions=[
            session("ends", "2025-03-31 10:00:00"),
            session("abandoned", "2025-03-31 11:00:00"),
            session("old", "2025-03-22 23:00:00"),
            session("now a bot", "2025-03-30", ended_at="2025-03-30 01:00:00"),
        ],
        next_sessions=[
            session("ends", "2025-03-31 10:00:00", ended_at="2025-03-31 10:30:00"),
            session("old", "2025-03-22 23:00:00", ended_at="2025-03-31"),
            session("now a bot", "2025-03-30", is_bot=True),
            session("new", "2025-04-01 20:00:00"),
        ],
        raw_searches=[search("Q1", "2024-10-01", session_id="ends")],
    )
    for _ in range(2):
        stored_df = fct_sessions_incremental(spark, folder, output)
        assert collect_by_key(
            stored_df, "session_id", "tsp_ended_final", "nr_searches"
        ) == {
            "ends": (datetime(2025, 3, 31, 10, 30), 1),
            "abandoned": (datetime(2025, 4, 1, 11), 0),
            "old": (datetime(2025, 3, 23, 23), 0),
            "now a bot": (datetime(2025, 3, 30, 1), 0),
            "new": (None, 0),
        }


@pytest.fixture
def changing_states(tmp_path):
    return write_source_tables(
        tmp_path,
        raw_sessions=[session("S0"), session("S1", "2025-03-31 10:00:00")],
        next_sessions=[
            session("S1", "2025-03-31 10:00:00", ended_at="2025-03-31 11:00:00")
        ],
        raw_bookings=[
            booking("recent", status="pending"),
            booking("old", "2025-03-03", status="pending"),
        ],
        next_bookings=[
            booking("recent"),
            booking("old", "2025-03-03"),
            booking("new", "2025-04-01"),
        ],
    )


def test_state_changes_count_rows_upserted_by_incremental_run(
    spark, changing_states, output
):
    warehouse_incremental_run(spark, changing_states, output)
    assert collect_sorted_rows(incremental_state_changes(spark, output)) == [
        ("fct_bookings", None, "confirmed", 1, 1),
        ("fct_bookings", "pending", "confirmed", 2, 1),
        ("fct_sessions", "open", "ended", 1, 1),
    ]
    assert collect_sorted_rows(lookback_coverage(spark, output)) == [
        ("fct_bookings", 1, 1, 0, 0.333333),
        ("fct_bookings", 3, 0, 1, 0.666667),
        ("fct_bookings", 30, 0, 1, 1),
        ("fct_sessions", 2, 0, 1, 1),
    ]


def test_state_changes_detect_skipped_upsert(spark, changing_states, monkeypatch):
    monkeypatch.setattr(Table, "upsert", lambda table, batch, key: table)
    assert collect_sorted_rows(
        incremental_state_changes(spark, changing_states).groupBy().sum()
    ) == [(4, 0)]
