"""Test report options and the tables that jobs write for manual review."""

import json

import pytest

from rentmart.customers.value import cohort_ltv
from rentmart.finance.rates import exchange_rate_seed_load
from rentmart.quality.quarantine import high_value_load_gate, rejected_rows_quarantine
from rentmart.quality.suites import dq_preparation_tests
from rentmart.reports.partners import partner_cancellation_outliers, top_partners_90d
from rentmart.sources.tables import Table
from tests.support.compare import collect_by_key
from tests.support.rows import (
    booking,
    partner,
    exchange_rate,
    session,
    write_source_tables,
)


def read_output_table(spark, output, name):
    return Table(spark, f"{output}/{name}").read()


def test_revenue_can_be_aggregated_in_brl(spark, tmp_path):
    source_dir = write_source_tables(
        tmp_path,
        raw_partners=[partner("P1"), partner("P2")],
        raw_sessions=[session()],
        raw_bookings=[
            booking("B1"),
            booking("B2", partner_id="P2", total_amount="9000", currency="ARS"),
        ],
        exchange_rates=[exchange_rate("2025-01-01", "ARS", "0.005")],
    )
    assert collect_by_key(
        top_partners_90d(spark, source_dir, top=1), "partner_id", "total_revenue"
    ) == {"P2": 9000}
    assert collect_by_key(
        top_partners_90d(spark, source_dir, top=1, in_brl=True),
        "partner_id",
        "total_revenue",
    ) == {"P1": 100}
    assert cohort_ltv(spark, source_dir, in_brl=True).first().total_ltv == 145


def test_z_score_is_null_when_cancellation_rates_are_equal(spark, tmp_path):
    partner_ids = ("P1", "P2", "P3")
    statuses = ["cancelled"] + ["confirmed"] * 9
    bookings = [
        booking(f"{partner_id}-{n}", partner_id=partner_id, status=statuses[n])
        for partner_id in partner_ids
        for n in range(10)
    ]
    source_dir = write_source_tables(
        tmp_path, raw_partners=list(map(partner, partner_ids)), raw_bookings=bookings
    )
    scores = collect_by_key(
        partner_cancellation_outliers(spark, source_dir),
        "partner_id",
        "z_score",
        "is_outlier_flag",
    )
    assert scores == dict.fromkeys(partner_ids, (None, 0))


def test_partner_with_z_score_of_exactly_two_is_not_an_outlier(spark, tmp_path):
    partner_ids = ("P1", "P2", "P3", "P4", "P5")
    bookings = [
        booking(f"{partner_id}-{n}", partner_id=partner_id)
        for partner_id in partner_ids
        for n in range(6)
    ]
    bookings.append(booking("the only cancelled", status="cancelled"))
    source_dir = write_source_tables(
        tmp_path, raw_partners=list(map(partner, partner_ids)), raw_bookings=bookings
    )
    worst_partner = partner_cancellation_outliers(spark, source_dir).first()
    assert (
        worst_partner.partner_id,
        worst_partner.z_score,
        worst_partner.is_outlier_flag,
    ) == ("P1", pytest.approx(2), 0)


def test_entire_load_is_quarantined_or_released(spark, tmp_path, output):
    load_sizes = {"2025-03-01": 50, "2025-03-02": 51}
    bookings = [
        booking(f"{day}/{n}", day, total_amount="15000" if n else "15000.01")
        for day, size in load_sizes.items()
        for n in range(size)
    ]
    high_value_load_gate(
        spark, write_source_tables(tmp_path, raw_bookings=bookings), output
    )
    assert [
        read_output_table(spark, output, f"{status}_bookings").count()
        for status in ("quarantined", "released")
    ] == [50, 51]


def test_quarantine_keeps_all_raw_rows_for_rejected_id(spark, tmp_path, output):
    bookings = [
        booking("B1", "2025-01-01"),
        booking("B1", total_amount="-1", partner_id="P9"),
        booking("B2"),
    ]
    rejected_rows_quarantine(
        spark, write_source_tables(tmp_path, raw_bookings=bookings), output
    )
    quarantined = collect_by_key(
        read_output_table(spark, output, "rejected/raw_bookings"),
        "total_amount",
        "booking_id",
        "reject_reason",
    )
    assert quarantined == {100: ("B1", "bad_amount"), -1: ("B1", "bad_amount")}


def test_malformed_rate_lines_are_quarantined_with_raw_text(spark, tmp_path, output):
    # The second line is malformed on purpose.
    lines = [
        {"line_id": 1, "line": "2025-04-01,usd,BRL,5.7"},
        {"line_id": 2, "line": "2025-04-01,USD,BRL,5,7"},
    ]
    exchange_rate_seed_load(
        spark, write_source_tables(tmp_path, rate_feed_lines=lines), output
    )
    assert collect_by_key(
        read_output_table(spark, output, "rate_feed"), "line_id", "from_currency_code"
    ) == {1: "USD"}
    rejects = collect_by_key(
        read_output_table(spark, output, "rate_feed_rejects"), "line", "reject_reason"
    )
    assert rejects == {"2025-04-01,USD,BRL,5,7": "5 fields instead of 4"}


def test_violating_rows_are_stored_without_contact_emails(spark, tmp_path, output):
    # The email address is synthetic.
    source_dir = write_source_tables(
        tmp_path,
        raw_partners=[partner(status="closed", contact_email="desk@example.com")],
    )
    dq_preparation_tests(spark, source_dir, output)
    (violation,) = read_output_table(spark, output, "offending_rows").collect()
    assert (violation.column_name, json.loads(violation.row)["partner_status"]) == (
        "partner_status",
        "closed",
    )
    assert "desk@" not in violation.row
