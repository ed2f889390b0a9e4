"""Test the customer jobs against hand-calculated results for three synthetic customers."""

from decimal import Decimal
from itertools import permutations

import pytest

from rentmart.cli import main
from rentmart.customers.daily import customer_success_incremental_run
from rentmart.customers.health import fct_customer_health
from rentmart.customers.leaving import cancellation_churn_monthly
from rentmart.customers.release import (
    CUSTOMER_TABLES,
    customer_success_release,
    get_customer_table,
)
from rentmart.models.rules import DEFAULT_RUN_TIME
from rentmart.plans.warehouse import Warehouse
from rentmart.sources.raw import Sources
from rentmart.sources.tables import Table
from tests.support.rows import (
    booking,
    cancellation,
    partner,
    exchange_rate,
    search,
    session,
    write_source_tables,
)
from tests.support.stories import collect_sorted_rows, run_jobs_concurrently

SOURCE_ROWS = {
    "raw_partners": [partner("P1"), partner("P2", commission_rate="0.20")],
    "raw_sessions": [
        session("S1", "2025-01-01 10:00:00", user_id="ana"),
        session("S2", "2025-01-01 15:00:00", user_id="ana"),
        session("S3", "2025-01-31", user_id="ana"),
        session("S4", "2025-03-31", user_id="ana"),
        session("S5", "2025-01-30", user_id="bia"),
        session("S6", "2025-02-28", user_id="bia"),
        session("S7", "2025-03-25", user_id="caio", device="smart_tv"),
        session("S8", "2025-02-10", user_id=None),
    ],
    "raw_searches": [
        search("Q1", "2025-01-01 10:30:00"),
        search("Q2", "2025-01-01 11:00:01"),
    ],
    "raw_bookings": [
        booking(
            "B1",
            "2025-01-01 11:10:00",
            user_id="ana",
            total_amount=1000,
            status="completed",
        ),
        booking("B2", "2025-03-31", user_id="ana", total_amount=9000, partner_id="P2"),
        booking("B3", "2025-01-30", user_id="bia", total_amount=200),
        booking("B4", "2025-02-28", user_id="bia", total_amount=300),
        booking(
            "B5", "2025-02-28", user_id="bia", total_amount=500, status="cancelled"
        ),
        booking(
            "B6",
            "2025-03-25",
            user_id="caio",
            total_amount=70,
            partner_id="P2",
            currency="CAD",
        ),
        booking("B7", "2025-02-10", user_id=None),
    ],
    "next_sessions": [
        session("S9", "2025-04-01", user_id="bia"),
        session("S7", "2025-03-25", is_bot=True),
    ],
    "next_bookings": [
        booking("B2", "2025-03-31", total_amount=0),
        booking("B3", "2025-01-30", user_id="bia"),
    ],
}

EXPECTED = {
    "int_user_activity": [
        ("ana", "2025-01-01", 2, 2, "2025-01-01 15:00:00", None),
        ("ana", "2025-01-31", 1, 0, "2025-01-31 00:00:00", 30),
        ("ana", "2025-03-31", 1, 0, "2025-03-31 00:00:00", 59),
        ("bia", "2025-01-30", 1, 0, "2025-01-30 00:00:00", None),
        ("bia", "2025-02-28", 1, 0, "2025-02-28 00:00:00", 29),
        ("caio", "2025-03-25", 1, 0, "2025-03-25 00:00:00", None),
    ],
    "int_user_revenue": [
        ("ana", "2025-01-01", 1000, 100, 1, 1),
        ("ana", "2025-03-31", 9000, 1800, 1, 0),
        ("bia", "2025-01-30", 200, 20, 1, 0),
        ("bia", "2025-02-28", 300, 30, 2, 0),
        ("caio", "2025-03-25", 0, 0, 1, 0),
    ],
    "customer_health_percentiles": [
        ("ana", 100, 50, 100, 85),
        ("bia", 0, 0, 0, 0),
        ("caio", 50, 50, 0, 35),
    ],
    "mart_cs_cohorts": [
        ("2025-01-01", 0, 2, 2, 1, 600),
        ("2025-01-01", 1, 2, 1, 0.5, 150),
        ("2025-01-01", 2, 2, 1, 0.5, 4500),
        ("2025-03-01", 0, 1, 1, 1, 0),
    ],
    "churn_retention_monthly": [
        ("2025-01-01", 2, 0, 0, 0, 2, 0, None, None),
        ("2025-02-01", 1, 2, 1, 1, 0, 0, 0.5, 0.5),
        ("2025-03-01", 2, 1, 0, 1, 1, 1, 1, 0),
    ],
    "churn_by_definition": [
        (30, "booking", 1, 1, 1, 1),
        (30, "session", 2, 1, 0.5, 1),
        (60, "booking", 2, 0, 0, 0),
        (60, "session", 2, 0, 0, 0),
    ],
    "user_lifetime_value": [
        ("ana", 2, 10_000, 1900, 10_000, 1900, "vip"),
        ("bia", 3, 500, 50, 500, 50, "standard"),
        ("caio", 1, 70, 14, 0, 0, "standard"),
    ],
    "partner_lifetime_value": [
        ("P1", "test cars", 2, 2, 10_500, 1950, 10_500, 1950, 150, 5250, 975),
        ("P2", "test cars", 1, 0, 70, 14, 0, 0, 0, 0, 0),
    ],
    "arpu_expansion_monthly": [
        ("2025-01-01", 2, 1200, 600, 0, 0, 0),
        ("2025-02-01", 1, 300, 300, 2, 1, -900),
        ("2025-03-01", 2, 9000, 4500, 1, 0, -300),
    ],
}
OTHER_JOBS = (
    "fct_customer_health mart_cs_kpis active_users_daily sessionize_user_activity"
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("customers"), **SOURCE_ROWS)


@pytest.fixture(scope="module")
def result(spark, folder):
    return run_jobs_concurrently(spark, folder, " ".join([*EXPECTED, OTHER_JOBS]))


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(result, name):
    assert result(name) == EXPECTED[name]


def test_month_end_snapshots(result):
    assert [row[:-1] for row in result("fct_customer_health")] == [
        ("ana", "2025-01-31", 1, 1, 0, 0, 0, True, False),
        ("ana", "2025-02-28", 0, 1, 0, 0, 28, True, False),
        ("ana", "2025-03-31", 1, 1, 1, 9000, 0, True, False),
        ("bia", "2025-01-31", 1, 1, 1, 200, 1, True, False),
        ("bia", "2025-02-28", 1, 2, 3, 500, 0, True, False),
        ("bia", "2025-03-31", 0, 0, 0, 0, 31, False, True),
        ("caio", "2025-03-31", 1, 1, 1, 0, 6, True, False),
    ]


def test_health_score_is_monotonic_in_recency_activity_and_revenue(
    spark, awkward_folder
):
    rows = fct_customer_health(spark, awkward_folder).collect()
    scores = {
        (
            (-row.days_since_last_activity, row.activity_30d, row.revenue_30d),
            row.health_score,
        )
        for row in rows
    }
    assert len(scores) > 20 and all(0 <= score <= 100 for _, score in scores)
    for (metrics, score), (other_metrics, other_score) in permutations(scores, 2):
        min_diff = min(
            value - other_value for value, other_value in zip(metrics, other_metrics)
        )
        assert (
            min_diff < 0
            or score > other_score
            or (min_diff == 0 and score == other_score)
        )


def test_daily_kpis_and_active_users(result):
    kpis, active_users = (
        {row[0]: row[1:] for row in result(name)}
        for name in ("mart_cs_kpis", "active_users_daily")
    )
    assert len(kpis) == len(active_users) == 90
    assert kpis["2025-01-01"] == (1, None, None, 1000, 100, 0)
    assert kpis["2025-01-31"] == (2, 1, 0, 100, 60, -1000)
    assert kpis["2025-03-31"] == (2, 0.5, 0.5, 4500, 650, -300)
    assert [
        active_users[f"2025-{day}"]
        for day in ("01-01", "01-07", "01-08", "01-31", "03-29", "03-30")
    ] == [
        (1, 1, 1, 1),
        (0, 1, 1, 0),
        (0, 0, 1, 0),
        (1, 2, 2, 0),
        (0, 1, 2, 0),
        (0, 1, 1, 0),
    ]


def test_sessionization_splits_only_on_gaps_over_30_minutes(result):
    assert result("sessionize_user_activity")[:3] == [
        ("ana", 1, "2025-01-01 10:00:00", "2025-01-01 10:30:00", 1, 1, 0),
        ("ana", 2, "2025-01-01 11:00:01", "2025-01-01 11:10:00", 0, 1, 1),
        ("ana", 3, "2025-01-01 15:00:00", "2025-01-01 15:00:00", 1, 0, 0),
    ]


def test_incremental_run_preserves_history_drops_emptied_days_and_is_idempotent(
    spark, folder, output
):
    for _ in range(2):
        stored_df = customer_success_incremental_run(spark, folder, output)
        assert collect_sorted_rows(
            stored_df.select(
                "user_id", "dt_date", "nr_sessions", "nr_bookings", "gross_revenue"
            )
        ) == [
            ("ana", "2025-01-01", 2, 1, 1000),
            ("ana", "2025-01-31", 1, 0, 0),
            ("ana", "2025-03-31", 1, 0, 0),
            ("bia", "2025-01-30", 1, 1, 200),
            ("bia", "2025-02-28", 1, 2, 300),
            ("bia", "2025-04-01", 1, 0, 0),
            ("caio", "2025-03-25", 0, 1, 0),
        ]
    assert (
        collect_sorted_rows(Table(spark, f"{output}/int_user_activity").read())[-1][-1]
        == 32
    )


def test_release_publishes_passing_tables_and_leaves_blocked_tables_unchanged(
    spark, folder, result, tmp_path, output, caplog
):
    totals = dict(zip(CUSTOMER_TABLES, [(6, None), (5, 10_500), (7, 9700), (4, None)]))
    totals["mart_cs_kpis"] = (90, sum(row[-1] for row in result("mart_cs_kpis")))
    expected = sorted(
        (name, row_count, revenue, 0, 0, 0, "published", row_count)
        for name, (row_count, revenue) in totals.items()
    )
    assert (
        collect_sorted_rows(customer_success_release(spark, folder, output)) == expected
    )
    assert "1 rows offend accepted_values of fct_sessions.device_type" in caplog.text

    invalid_folder = write_source_tables(
        tmp_path / "spoilt",
        **SOURCE_ROWS,
        exchange_rates=[exchange_rate("2025-01-01", "CAD", -1)],
    )
    Warehouse(spark, output).run(
        Sources(spark, invalid_folder),
        DEFAULT_RUN_TIME,
        ["dim_exchange_rates+"],
        full_refresh=True,
    )
    assert collect_sorted_rows(
        customer_success_release(
            spark, output, select=["int_user_activity", "int_user_revenue"]
        )
    ) == [
        ("int_user_activity", 6, None, 0, 0, 0, "published", 6),
        ("int_user_revenue", 5, 10_430, 0, 0, 1, "blocked", 5),
    ]
    for name in CUSTOMER_TABLES:
        assert collect_sorted_rows(
            get_customer_table(spark, output, name, published=True).read()
        ) == result(name)
    assert (
        main(
            ["sql", output, "SELECT * FROM mart_cs_cohorts", "--published"],
            spark.newSession(),
        )
        == 0
    )


def test_release_checks_count_failing_rows(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('a', 1, 0.0, 0.0), ('a', 1, -1.0, -1.0), (null, 1, 5.0, 0.0), (null, 1, null, 0.0) "
        "AS rows(user_id, dt_date, gross_revenue, net_revenue)"
    )
    assert list(CUSTOMER_TABLES["int_user_revenue"].findings(df).values()) == [
        4,
        Decimal(4),
        2,
        2,
        1,
    ]


def test_churn_by_cancellation(spark, tmp_path):
    initiators = {
        "left": "customer",
        "stays": "customer",
        "ended": "partner",
        "later": "Customer",
        "twice": "admin",
    }
    folder = write_source_tables(
        tmp_path,
        raw_sessions=[
            session(user, "2025-02-28", user_id=user)
            for user in ("left", "stays", "twice", "other")
        ],
        raw_bookings=[
            *(
                booking(user, "2025-01-05", user_id=user, status="cancelled")
                for user in initiators
            ),
            booking("second", user_id="twice", status="cancelled", total_amount=50),
            booking("no record", user_id="other", status="cancelled"),
            booking(
                "running",
                "2025-01-05",
                user_id="stays",
                pickup_date="2025-03-01",
                dropoff_date="2025-03-30",
            ),
            booking(
                "over",
                "2025-01-05",
                user_id="ended",
                pickup_date="2025-03-01",
                dropoff_date="2025-03-29",
            ),
            booking("next month", "2025-04-01", user_id="later"),
        ],
        raw_cancellations=[
            *(
                cancellation(f"C-{user}", booking_id=user, cancelled_by=initiator)
                for user, initiator in initiators.items()
            ),
            cancellation("D-tie", booking_id="second", cancelled_by="customer"),
        ],
    )
    assert collect_sorted_rows(cancellation_churn_monthly(spark, folder)) == [
        ("2025-03-01", "involuntary", 2, 250, 4, 1, 0.25),
        ("2025-03-01", "unknown", 1, 100, 4, 0, 0),
        ("2025-03-01", "voluntary", 1, 100, 4, 1, 0.25),
    ]
