"""Test fraud signals, demand reports and raw-data audits on synthetic data against hand-computed results."""

from collections import Counter

import pytest

from rentmart.quality.anomalies import funnel_anomalies
from tests.support.rows import (
    NOON,
    booking,
    cancellation,
    partner,
    search,
    session,
    write_source_tables,
)
from tests.support.stories import collect_sorted_rows, run_jobs_concurrently


def timestamp_at_second(second):
    return f"2025-03-30 12:00:{second:02}"


FRAUD_ROWS = {
    "raw_sessions": [
        session("fast", user_id="a"),
        session("limit", user_id="b"),
        session("robot", user_id="x", is_bot=True),
    ],
    "raw_searches": [
        *(
            search(f"F{n}", timestamp_at_second(n), session_id="fast")
            for n in range(52)
        ),
        *(
            search(f"L{n}", timestamp_at_second(n), session_id="limit")
            for n in range(40)
        ),
        *(search(f"R{n}", session_id="robot") for n in range(51)),
        *(search(f"U{n % 50}", session_id="unknown") for n in range(60)),
    ],
    "raw_bookings": [
        booking("B0", "2025-02-27", session_id="robot", user_id="a", total_amount=1000),
        booking("B1", "2025-02-28", session_id="fast", user_id="b", total_amount=90),
        booking("B2", "2025-03-29", session_id="fast", user_id="b", total_amount=110),
        booking("B3", session_id="limit", user_id="c", total_amount=120),
        booking(
            "B4", session_id="limit", user_id=None, total_amount=79, currency="brl "
        ),
    ],
}

DEMAND_ROWS = {
    "raw_partners": [partner("P1"), partner("P2")],
    "raw_sessions": [
        session("S1"),
        session("S2", channel=None),
        session("S3", "2025-02-01", user_id=None),
    ],
    "raw_searches": [
        search(
            "Q1",
            timestamp_at_second(0),
            partner_id_clicked="P1",
            price_shown=10,
            num_results=0,
        ),
        search(
            "Q2",
            timestamp_at_second(10),
            partner_id_clicked="P1",
            price_shown=30,
            pickup_location="RECIFE",
        ),
        search(
            "Q3", session_id="S2", dropoff_location="Natal", dropoff_date="2025-05-06"
        ),
        search("Q4", session_id="S2", dropoff_location="recife", dropoff_date=None),
        search("Q5", pickup_location="Natal"),
        search("Q6", pickup_location="Belém"),
    ],
    "raw_bookings": [
        booking("B1", timestamp_at_second(10)),
        booking("B2", timestamp_at_second(40)),
        booking("B3", session_id="S3"),
    ],
}

# These rows contain intentional data quality defects.
DIRTY_ROWS = {
    "raw_partners": [partner(status="Active")],
    "raw_sessions": [
        session(
            "S1",
            "2025-03-29 08:00:00",
            device="Mobile ",
            ended_at="2025-03-30 08:00:01",
        ),
        session(
            "S1", "2025-03-30 08:00:00", ended_at="2025-03-31 08:00:00", is_bot=True
        ),
        session(
            "S2",
            "2025-03-30 08:00:01",
            country="br",
            ended_at="2025-03-01",
            channel=None,
        ),
    ],
    "raw_searches": [
        *[search("Q1", session_id="s1", pickup_location="recife")] * 2,
        search(
            "Q2", session_id="s1", dropoff_date="2025-04-30", partner_id_clicked="P9"
        ),
    ],
    "raw_bookings": [
        booking(f"B{n}", total_amount=amount)
        for n, amount in enumerate((-1, 0, 15000, 15001, None))
    ],
    "raw_cancellations": [
        cancellation("C1", days_before_pickup=-1),
        cancellation("C2", booking_id="B9"),
    ],
}


@pytest.fixture(scope="module")
def fraud(spark, tmp_path_factory):
    job_names = "suspect_sessions search_burst_sessions linked_account_groups booking_amount_rolling_zscore"
    return run_jobs_concurrently(
        spark,
        write_source_tables(tmp_path_factory.mktemp("fraud"), **FRAUD_ROWS),
        job_names,
    )


@pytest.fixture(scope="module")
def demand(spark, tmp_path_factory):
    job_names = "partner_click_to_booking destination_demand funnel_cube"
    return run_jobs_concurrently(
        spark,
        write_source_tables(tmp_path_factory.mktemp("demand"), **DEMAND_ROWS),
        job_names,
    )


@pytest.fixture(scope="module")
def audit(spark, tmp_path_factory):
    job_names = "raw_defect_audit raw_column_profile orphan_references source_freshness"
    return run_jobs_concurrently(
        spark,
        write_source_tables(tmp_path_factory.mktemp("dirty"), **DIRTY_ROWS),
        job_names,
    )


def test_suspect_sessions_count_only_cleaned_searches(fraud):
    assert fraud("suspect_sessions") == [("fast", "a", "BR", "mobile", 49, 49)]


def test_search_bursts_report_unfiltered_rate_and_ignore_duplicates(fraud):
    assert fraud("search_burst_sessions") == [
        (
            "fast",
            52,
            2,
            52,
            timestamp_at_second(51),
            timestamp_at_second(50),
            "unflagged",
        ),
        ("robot", 51, 51, 51, NOON, NOON, "bot"),
    ]


def test_account_links_are_transitive_and_exclude_bot_sessions(fraud):
    assert fraud("linked_account_groups") == [
        ("a", "a", 3, 1, 4),
        ("b", "a", 3, 2, 4),
        ("c", "a", 3, 1, 4),
    ]


def test_rolling_zscore_uses_preceding_30_days(fraud):
    scores = {row[0]: row[3:] for row in fraud("booking_amount_rolling_zscore")}
    assert (scores["B0"], scores["B1"]) == (
        (0, None, None, None, 0),
        (1, 1000, 0, None, 0),
    )
    assert (scores["B3"], scores["B4"]) == ((2, 100, 10, 2, 0), (2, 100, 10, -2.1, 1))


def test_bookings_are_attributed_to_last_click(demand):
    assert demand("partner_click_to_booking") == [
        ("P1", 2, 3, 2, 1, 0.5, 15),
        ("P2", 0, 0, 0, 0, None, None),
    ]


def test_destination_ranking_breaks_ties_by_name(demand):
    assert demand("destination_demand") == [
        ("2025-05-01", "Belém", 2, 1, 1, 0, 0, 2, None),
        ("2025-05-01", "Natal", 3, 1, 1, 0, 0, 2, None),
        ("2025-05-01", "Recife", 1, 4, 2, 0.25, 1, 3, 20),
    ]


def test_cube_distinguishes_null_channel_from_subtotal(demand):
    cells = {row[:5]: row[5:] for row in demand("funnel_cube")}
    assert cells[15, None, None, None, None] == (3, 1, 2, 1, 300, 0.333333)
    assert cells[11, None, None, None, None] == (1, 1, 1, 0, 0, 0)
    assert cells[7, "2025-02-01", None, None, None] == (1, 0, 0, 0, 100, 0)
    assert Counter(
        key[0] for key, metrics in cells.items() for _ in range(metrics[0])
    ) == dict.fromkeys(range(16), 3)


def test_defects_are_counted_on_raw_rows(audit):
    counts = {
        f"{row[0].removeprefix('raw_')} {row[1]}": row[2:4]
        for row in audit("raw_defect_audit")
    }
    session_defects = (
        "bot country_case device_case duplicate_id ends_before_start over_24h".split()
    )
    assert len(counts) == 18
    assert {name: count for name, count in counts.items() if count[0]} == {
        "partners status_case": (1, 1),
        **{f"sessions {defect}": (1, 3) for defect in session_defects},
        "searches duplicate_id": (1, 3),
        "searches inverted_dates": (1, 3),
        "searches location_case": (2, 3),
        **{f"bookings {kind}_amount": (1, 5) for kind in ("negative", "zero", "high")},
        "cancellations after_pickup": (1, 2),
    }


def test_columns_are_profiled(audit):
    profile = {row[:2]: row[2:] for row in audit("raw_column_profile")}
    assert len(profile) == 53
    assert profile["raw_sessions", "device"] == (3, 0, 0, 2, 1, 7)
    assert profile["raw_sessions", "utm_source"] == (3, 3, 1, 0, 0, None)
    assert profile["raw_bookings", "total_amount"] == (5, 1, 0.2, 4, None, None)


def test_orphan_references_reports_unmatched_foreign_keys(audit):
    assert audit("orphan_references") == [
        ("raw_cancellations", "booking_id", "B9", "raw_bookings", 1, 1),
        ("raw_searches", "partner_id_clicked", "P9", "raw_partners", 1, 1),
        ("raw_searches", "session_id", "s1", "raw_sessions", 3, 2),
    ]


def test_freshness_window_includes_both_bounds_and_excludes_later_rows(audit):
    freshness_by_date = {
        row[1][:10]: row[2:]
        for row in audit("source_freshness")
        if row[0] == "raw_sessions"
    }
    assert len(freshness_by_date) == 183
    assert freshness_by_date["2025-03-28"] == (None, None, 0, False)
    assert freshness_by_date["2025-03-30"] == ("2025-03-30 08:00:00", 0, 2, True)
    assert freshness_by_date["2025-04-01"] == ("2025-03-30 08:00:01", 2879, 0, False)


def test_channel_dropping_to_zero_sessions_is_anomalous(spark, tmp_path):
    daily_counts = {"direct": (4, 6, 0), "email": (1, 1, 2)}
    sessions = [
        session(f"{channel}{day}-{n}", f"2025-03-0{day}", channel=channel)
        for channel, counts in daily_counts.items()
        for day, count in enumerate(counts, start=1)
        for n in range(count)
    ]
    anomalies_df = funnel_anomalies(
        spark, write_source_tables(tmp_path, raw_sessions=sessions), days=2
    )
    assert collect_sorted_rows(anomalies_df) == [
        ("direct", "2025-03-03", "nr_sessions", 0, 5, 1, -5)
    ]
