"""Test the revenue, commission and cancellation jobs against hand-calculated results for synthetic bookings."""

import pytest

from rentmart.finance.reconciliation import find_imbalances, revenue_reconciliation
from rentmart.reports.revenue import revenue_daily_trend
from tests.support.rows import (
    booking,
    cancellation,
    partner,
    exchange_rate,
    session,
    write_source_tables,
)
from tests.support.stories import collect_sorted_rows, run_jobs_concurrently

SOURCE_ROWS = {
    "raw_partners": [
        partner("P1", None, commission_rate="0.05", status="inactive"),
        partner("P1", "2025-01-01", commission_rate="0.05", status="INACTIVE"),
        partner("P1", "2025-03-01"),
        partner("P1", "2025-03-01"),
        partner("P2", "2025-06-01", commission_rate="0.20"),
    ],
    "raw_sessions": [
        session("S1", "2025-02-28"),
        session("S2", "2025-03-02"),
        session("S3", "2025-03-03"),
    ],
    "raw_bookings": [
        booking("B1", "2025-02-28"),
        booking(
            "B2",
            "2025-03-01",
            currency=" usd",
            total_amount=60,
            pickup_date="2025-05-03",
        ),
        booking(
            "B3",
            "2025-03-07",
            currency="CAD",
            total_amount=40,
            partner_id="P2",
            session_id="S2",
        ),
        booking(
            "B4",
            "2025-03-07",
            session_id="gone",
            pickup_date="2025-05-05",
            dropoff_date="2025-05-05",
        ),
        booking(
            "B5", "2025-03-02", session_id="S2", status="cancelled", total_amount=150
        ),
        booking(
            "B6", "2025-03-02", session_id="S2", status="cancelled", total_amount=50
        ),
        booking("B7", "2025-03-03", session_id="S3", status="pending", total_amount=7),
    ],
    "raw_cancellations": [
        cancellation(
            "C1",
            "2025-03-05",
            booking_id="B5",
            refund_amount=140,
            refund_status="processed",
        ),
        cancellation(
            "C2",
            "2025-03-04",
            booking_id="B5",
            refund_amount=999,
            refund_status="denied",
        ),
        cancellation(
            "C3",
            "2025-03-06",
            booking_id="B5",
            refund_amount=30,
            refund_status="pending",
            reason="price",
            days_before_pickup=-1,
        ),
    ],
    "exchange_rates": [
        exchange_rate("2025-02-01", "USD", 5),
        exchange_rate("2025-03-02", "USD", 9),
    ],
    "rate_feed_lines": [
        {"line_id": 2, "line": "2025-02-01,usd,BRL,6"},
        {"line_id": 1, "line": "2025-02-01,USD,BRL,8"},
        {"line_id": 3, "line": "2025-03-07,CAD,BRL,4"},
        {"line_id": 4, "line": "2025-01-01,BRL,BRL,2"},
    ],
}

EXPECTED = {
    "partner_history_scd2": [
        ("P1", 1, 0.05, "low", None, "inactive", None, "2025-03-01 00:00:00", False),
        ("P1", 2, 0.1, "medium", None, "active", "2025-03-01 00:00:00", None, True),
        ("P2", 1, 0.2, "high", None, "active", None, None, True),
    ],
    "commission_at_booking_time": [
        ("B1", "P1", 0.05, False, 0.1, 5, 5),
        ("B2", "P1", 0.1, True, 0.1, 6, 0),
        ("B3", "P2", 0.2, True, 0.2, 8, 0),
        ("B4", "P1", 0.1, True, 0.1, 10, 0),
    ],
    "fx_restatement": [
        ("B2", "USD", 5, 6, 300, 360),
        ("B3", "CAD", None, 4, None, 160),
    ],
    "revenue_reconciliation": [
        ("2025-02-01", 400, 300, 0, 0, 100, 0, 0, 100, 10, 0),
        ("2025-03-01", 207, 0, 300, 100, 607, 200, 7, 400, 40, 1),
    ],
    "revenue_by_currency": [
        ("2025-02-01", "BRL", 1, 100, 0, 0, 100, 1, 1),
        ("2025-03-01", "BRL", 1, 100, 0, 0, 100, 1, 0.25),
        ("2025-03-01", "CAD", 1, 40, 1, 40, 0, None, 0),
        ("2025-03-01", "USD", 1, 60, 0, 0, 300, 5, 0.75),
    ],
    "revenue_daily_trend": [
        ("2025-02-28", False, 1, 0, 100, 10, 100, 100),
        ("2025-03-01", True, 1, 0, 300, 30, 400, 300),
        ("2025-03-02", True, 2, 0, 0, 0, 400, 300),
        ("2025-03-03", False, 1, 0, 0, 0, 400, 300),
        *((f"2025-03-0{day}", False, 0, 0, 0, 0, 400, 300) for day in (4, 5, 6)),
        ("2025-03-07", False, 2, 1, 100, 10, 400, 400),
    ],
    "glossary_kpis_monthly": [
        ("2025-02-01", 1, 1, 1, 1, 0, 0, 100),
        ("2025-03-01", 2, 1, 0.5, 3, 2, 0.666667, 200),
    ],
    "cancellation_impact": [
        ("no_record", "no_record", 1, 50, 5, 0, 0, 0.25),
        ("price", "unknown", 1, 150, 15, 1, 0, 0.75),
    ],
    "over_refunded_bookings": [("B5", "P1", "BRL", 150, 2, 20, 20)],
    "rebooking_after_cancellation": [("price", 1, 1, 0, 1, 24)],
    "rentals_in_progress": [
        *(
            ("P1", None, f"2025-05-0{day}", rental_count)
            for day, rental_count in ((1, 1), (2, 1), (3, 2), (5, 1))
        ),
        *(("P2", None, f"2025-05-0{day}", 1) for day in (1, 2, 3)),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("finance"), **SOURCE_ROWS)


@pytest.fixture(scope="module")
def result(spark, folder):
    return run_jobs_concurrently(spark, folder, " ".join(EXPECTED))


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(result, name):
    assert result(name) == EXPECTED[name]


def test_reconciliation_reports_smallest_imbalance(spark, folder):
    bridge_df = revenue_reconciliation(spark, folder)
    assert find_imbalances(bridge_df).isEmpty()
    imbalanced_df = bridge_df.withColumn(
        "gross_brl",
        bridge_df.gross_brl.cast("decimal(30, 8)") + bridge_df.nr_missing_fx / 10**8,
    )
    assert [row[:2] for row in collect_sorted_rows(find_imbalances(imbalanced_df))] == [
        ("2025-03-01", "booked to gross")
    ]


def test_date_spine_covers_all_booking_dates(spark, tmp_path):
    days = ["2023-12-31", "2026-12-30", "2026-12-31", "2027-01-05"]
    trend = collect_sorted_rows(
        revenue_daily_trend(
            spark,
            write_source_tables(
                tmp_path, raw_bookings=[booking(day, day) for day in days]
            ),
        )
    )
    assert len(trend) == 1 + 1096 + 5 and [row[0] for row in trend if row[2]] == days
