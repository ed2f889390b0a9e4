"""Test jobs with no reference SQL against brute-force implementations and exact values."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

import pytest

from rentmart.customers.activity import approx_active_users
from rentmart.fraud.amounts import booking_amount_sigma_clipping
from rentmart.reports.attribution import (
    compute_channel_attribution,
    channel_removal_attribution,
)
from rentmart.reports.briefing import monthly_briefing
from rentmart.reports.demand import (
    MAX_TRACKED_ROUTES,
    approx_frequent_routes,
    frequent_routes,
)
from rentmart.reports.partners import TICKET_QUANTILES, approx_ticket_percentiles
from tests.support.compare import (
    assert_same_records,
    collect_by_key,
    collect_records,
    run_reference_sql,
)
from tests.support.rows import booking, session, write_source_tables


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_folder, data_dir):
    return awkward_folder if request.param == "awkward" else str(data_dir / "sf0.01")


def test_approx_active_users_is_within_tolerance(spark, folder):
    sessions = [
        row
        for row in run_reference_sql("stg_sessions", folder)
        if row["user_id"] is not None
    ]
    last_day = max(row["tsp_started"].date() for row in sessions)
    active_users = defaultdict(set)
    for row in sessions:
        session_day = row["tsp_started"].date()
        for offset in range(min(30, (last_day - session_day).days + 1)):
            for country in (row["country_code"], None):
                active_users[session_day + timedelta(days=offset), country].add(
                    row["user_id"]
                )
    for offset in range((last_day - min(day for day, _ in active_users)).days):
        active_users.setdefault((last_day - timedelta(days=offset), None), set())
    estimates = approx_active_users(spark, folder).collect()
    assert Counter(row[:2] for row in estimates) == Counter(active_users.keys())
    for day, country, estimate in estimates:
        assert estimate == pytest.approx(
            len(active_users[day, country]), rel=0.05, abs=2
        )


def test_day_without_active_users_has_zero_total_row(spark, tmp_path):
    folder = write_source_tables(
        tmp_path,
        raw_sessions=[session("S1", "2025-01-01"), session("S2", "2025-02-01")],
    )
    estimates = approx_active_users(spark, folder).collect()
    assert len(estimates) == 2 * 31 + 1
    assert [row[1:] for row in estimates if str(row.dt_date) == "2025-01-31"] == [
        (None, 0)
    ]


def test_ticket_percentiles_are_within_one_percent_rank_error(spark, folder):
    amounts = defaultdict(list)
    for row in run_reference_sql("int_valid_bookings", folder):
        if (
            row["booking_status"] in ("confirmed", "completed")
            and row["total_amount_brl_amt"] is not None
        ):
            for partner_id in (row["partner_id"], None):
                amounts[partner_id].append(float(row["total_amount_brl_amt"]))
    estimates = collect_by_key(
        approx_ticket_percentiles(spark, folder),
        "partner_id",
        "nr_bookings",
        *TICKET_QUANTILES,
    )
    assert estimates.keys() == amounts.keys()
    for partner_id, (count, *quantiles) in estimates.items():
        sorted_amounts = sorted(amounts[partner_id])
        assert count == len(sorted_amounts)
        for q, estimate in zip(TICKET_QUANTILES.values(), quantiles):
            allowed = sorted_amounts[
                max(math.floor((q - 0.01) * count) - 1, 0) : math.ceil(
                    (q + 0.01) * count
                )
                + 1
            ]
            assert estimate in allowed


def assert_frequent_routes(estimates, counts):
    total = counts.total()
    rows_by_route = {
        (row.pickup_location_name, row.dropoff_location_name): row for row in estimates
    }
    assert len(rows_by_route) == len(estimates)
    assert rows_by_route.keys() >= {
        route for route, count in counts.items() if count >= 0.002 * total
    }
    for route, row in rows_by_route.items():
        assert counts[route] >= 0.001 * total
        assert (row.searches_estimate, row.total_searches) == (
            pytest.approx(counts[route], abs=0.001 * total),
            total,
        )


def get_route(pickup, dropoff):
    return pickup, pickup if dropoff is None else dropoff


def test_frequent_routes(spark, folder):
    searches = run_reference_sql("stg_searches", folder)
    counts = Counter(
        get_route(row["pickup_location_name"], row["dropoff_location_name"])
        for row in searches
    )
    assert_frequent_routes(approx_frequent_routes(spark, folder).collect(), counts)


def test_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    searches = spark.range(12 * MAX_TRACKED_ROUTES).selectExpr(
        "string(if(id % 3 = 0, int(sqrt(id)), -id)) AS pickup_location_name",
        "string(null) AS dropoff_location_name",
    )
    assert_frequent_routes(
        frequent_routes(searches).collect(),
        Counter(get_route(*row) for row in searches.collect()),
    )


def sigma_clip(currency, amounts):
    """Return the outliers removed by brute-force 3-sigma clipping of log amounts, given amounts by booking ID."""
    inliers = {key: math.log(amount) for key, amount in amounts.items()}
    outliers = []
    for iteration in range(1, len(amounts) + 1):
        mean, stddev = statistics.mean(inliers.values()), statistics.pstdev(
            inliers.values()
        )
        outlier_ids = [
            key for key, value in inliers.items() if abs(value - mean) > 3 * stddev
        ]
        if not outlier_ids:
            break
        for key in outlier_ids:
            record = {
                "booking_id": key,
                "currency": currency,
                "total_amount_amt": amounts[key],
            }
            outliers.append(
                {
                    **record,
                    "removed_in_round": iteration,
                    "z_score": (inliers.pop(key) - mean) / stddev,
                }
            )
    return outliers


def test_sigma_clipping_detects_masked_outliers(spark, tmp_path):
    rng = random.Random(2)
    values = {
        "BRL": [rng.randrange(90, 110) for _ in range(200)]
        + [10**12, 10**6, 10**6, 2000, 200, 60, "0.01"],
        "USD": [rng.randrange(10, 500) for _ in range(50)] + [10**7],
        "EUR": [33] * 20,
        "CAD": [5],
    }
    amounts = {
        code: {f"{code}{n}": Decimal(value) for n, value in enumerate(group)}
        for code, group in values.items()
    }
    bookings = [
        booking(
            key, total_amount=amount, currency=rng.choice((code, f" {code.lower()}"))
        )
        for code, amounts_by_id in amounts.items()
        for key, amount in amounts_by_id.items()
    ]
    ignored = [
        booking("BRL0", "2025-01-01", total_amount="1"),
        booking("none", total_amount=None),
        *bookings[:5],
    ]
    at_threshold = [
        booking(f"P{n}", total_amount=9 if n else 70, currency="PEN") for n in range(10)
    ]
    folder = write_source_tables(
        tmp_path, raw_bookings=bookings + ignored + at_threshold
    )
    expected = [
        row
        for code, amounts_by_id in amounts.items()
        for row in sigma_clip(code, amounts_by_id)
    ]
    assert max(row["removed_in_round"] for row in expected) >= 3
    assert_same_records(
        collect_records(booking_amount_sigma_clipping(spark, folder)), expected
    )


def build_journeys(sessions):
    """Return each journey as a list of states: None (start), its channels, then a conversion flag."""
    journeys, open_journeys = [], defaultdict(list)
    for row in sorted(
        sessions, key=lambda row: (row["tsp_started"], row["session_id"])
    ):
        if row["user_id"] is not None:
            open_journeys[row["user_id"]].append(
                "unknown" if row["channel_name"] is None else row["channel_name"]
            )
            if row["has_valid_booking_flag"]:
                journeys.append([None, *open_journeys.pop(row["user_id"]), True])
    return journeys + [[None, *channels, False] for channels in open_journeys.values()]


def compute_conversion_probability(journeys, removed_channels=()):
    transitions = Counter(
        transition for journey in journeys for transition in pairwise(journey)
    )
    out_counts = Counter(state for journey in journeys for state in journey[:-1])
    probs = {True: 1.0}
    for _ in range(2000):
        prev_probs = probs
        probs = defaultdict(float, {True: 1.0})
        for (origin, target), count in transitions.items():
            probs[origin] += (
                0
                if target in removed_channels
                else count / out_counts[origin] * prev_probs.get(target, 0)
            )
    return probs[None]


def test_removal_effects_match_reference_markov_chain(spark, folder):
    journeys = build_journeys(run_reference_sql("fct_sessions", folder))
    first_touches = Counter(journey[1] for journey in journeys if journey[-1])
    channels = {state for journey in journeys for state in journey[1:-1]}
    baseline = compute_conversion_probability(journeys)
    effects = {
        channel: 1 - compute_conversion_probability(journeys, [channel]) / baseline
        for channel in channels
    }
    expected = [
        {
            "channel_name": channel,
            "removal_effect": effect,
            "attributed_conversions": first_touches.total()
            * effect
            / sum(effects.values()),
            "first_touch_conversions": first_touches[channel],
        }
        for channel, effect in effects.items()
    ]
    assert_same_records(
        collect_records(channel_removal_attribution(spark, folder)), expected
    )


def test_attribution_is_null_without_conversions(spark, tmp_path):
    folder = write_source_tables(tmp_path, raw_sessions=[session()])
    assert channel_removal_attribution(spark, folder).collect() == [
        ("direct", None, None, 0)
    ]


def test_attribution_supports_high_channel_cardinality(spark):
    """Each of 4,000 users visits two channels unique to that user, and half of the users convert."""
    sessions = spark.range(8000).selectExpr(
        "string(id DIV 2) AS user_id",
        "id AS tsp_started",
        "id AS session_id",
        "string(id) AS channel_name",
        "int(id % 4 = 1) AS has_valid_booking_flag",
    )
    actual = collect_by_key(
        compute_channel_attribution(sessions),
        "channel_name",
        "removal_effect",
        "attributed_conversions",
    )
    assert actual == {
        str(n): (1 / 2000, 0.5) if n % 4 < 2 else (0, 0) for n in range(8000)
    }


def test_monthly_briefing_reports_key_metrics(spark, tmp_path):
    bookings = [
        booking("B0", "2025-02-01"),
        booking("B1", total_amount="1500"),
        booking("B2", status="cancelled"),
    ]
    folder = write_source_tables(
        tmp_path, raw_sessions=[session("S1"), session("S2")], raw_bookings=bookings
    )
    summaries = collect_by_key(
        monthly_briefing(spark, folder).filter("month_start = '2025-03-01'"),
        "topic",
        "facts",
    )
    assert "The conversion rate was 50.0%" in summaries["funnel"]
    assert (
        "Gross revenue was BRL 1,500, up 1,400.0% on the month before"
        in summaries["revenue"]
    )
    assert "worth BRL 100 were cancelled" in summaries["cancellations"]
