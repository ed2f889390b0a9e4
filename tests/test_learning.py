"""Test the ML models for holdout performance and target leakage."""

import math
import statistics
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from rentmart.learning.prices import search_price_anomalies
from rentmart.learning.reasons import cancellation_reason_from_notes, predict_reasons
from rentmart.learning.risk import (
    bot_session_model,
    cancellation_risk_model,
    churn_risk_model,
)
from rentmart.learning.segments import customer_segments
from rentmart.sources.tables import Table
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import collect_by_key, collect_records, run_reference_sql
from tests.support.rows import booking, cancellation, session, write_source_tables


@pytest.fixture
def sample(data_dir):
    return str(data_dir / "sf0.1")


def area_under_roc(labels, scores):
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


@pytest.mark.parametrize(
    "job, table, least_area",
    [
        (churn_risk_model, "churn_risk", 0.66),
        (cancellation_risk_model, "cancellation_risk", 0.65),
        (bot_session_model, "bot_sessions", 0.8),
    ],
)
def test_classifiers_report_holdout_auc_and_meet_threshold(
    spark, sample, output, job, table, least_area
):
    predictions_pdf = pd.DataFrame(collect_records(job(spark, sample, output)))
    labels = predictions_pdf.iloc[:, 1].astype(bool)
    probabilities = predictions_pdf.iloc[:, 2]
    auc = area_under_roc(labels, probabilities)
    assert auc >= least_area
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.06)
    assert Table(
        spark, f"{output}/{table}_quality"
    ).read().first().area_under_roc == pytest.approx(auc)


@pytest.mark.parametrize(
    "job, table, time, cutoff, change",
    [
        (
            churn_risk_model,
            "raw_sessions",
            "started_at",
            datetime(2025, 3, 2),
            {"user_id": "agency"},
        ),
        (
            cancellation_risk_model,
            "raw_bookings",
            "booked_at",
            datetime(2025, 2, 1),
            {"status": "cancelled"},
        ),
        (
            bot_session_model,
            "raw_sessions",
            "started_at",
            datetime(2025, 3, 1),
            {"is_bot": True},
        ),
        (
            search_price_anomalies,
            "raw_searches",
            "searched_at",
            datetime(2025, 3, 1),
            {"price_shown": "1"},
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_scores(
    spark, awkward_folder, tmp_path, job, table, time, cutoff, change
):
    tables = generate_edge_case_tables()
    tables[table] = [
        row | change if row[time] >= cutoff else row for row in tables[table]
    ]
    scored_df, rescored_df = (
        job(spark, folder)
        for folder in (awkward_folder, write_source_tables(tmp_path, **tables))
    )
    before, after = (
        collect_by_key(df, scored_df.columns[0], scored_df.columns[2])
        for df in (scored_df, rescored_df)
    )
    assert before and all(score > 0 for score in before.values())
    assert {key: after[key] for key in before} == pytest.approx(before, rel=1e-6)


def test_churn_model_scores_recently_active_users_with_30_day_label_window(
    spark, awkward_folder
):
    def get_active_users(start, end):
        sessions = run_reference_sql("stg_sessions", awkward_folder)
        return {
            row["user_id"] for row in sessions if start <= row["tsp_started"] < end
        } - {None}

    active_before_cutoff = get_active_users(datetime(2025, 1, 31), datetime(2025, 3, 2))
    active_after_cutoff = get_active_users(datetime(2025, 3, 2), datetime(2025, 4, 1))
    churn_labels = collect_by_key(
        churn_risk_model(spark, awkward_folder), "user_id", "churned"
    )
    assert churn_labels == {
        user: int(user not in active_after_cutoff) for user in active_before_cutoff
    }


def test_latest_record_version_determines_scoring_eligibility(spark, awkward_folder):
    def get_holdout_rows(rows, timestamp_col, cutoff):
        return [row for row in rows if row[timestamp_col] >= cutoff]

    bookings = get_holdout_rows(
        run_reference_sql("stg_bookings", awkward_folder),
        "tsp_booked",
        datetime(2025, 2, 1),
    )
    cancellation_labels = collect_by_key(
        cancellation_risk_model(spark, awkward_folder), "booking_id", "was_cancelled"
    )
    assert cancellation_labels == {
        row["booking_id"]: int(row["booking_status"] == "cancelled") for row in bookings
    }

    searches = get_holdout_rows(
        run_reference_sql("stg_searches", awkward_folder),
        "tsp_searched",
        datetime(2025, 3, 1),
    )
    prices = collect_by_key(
        search_price_anomalies(spark, awkward_folder), "search_id", "price_shown_amt"
    )
    assert prices == {
        row["search_id"]: row["price_shown_amt"]
        for row in searches
        if (row["price_shown_amt"] or 0) > 0
    }

    versions = sorted(
        generate_edge_case_tables()["raw_sessions"], key=lambda row: row["started_at"]
    )
    bot_labels = collect_by_key(
        bot_session_model(spark, awkward_folder), "session_id", "is_bot"
    )
    assert bot_labels == {
        row["session_id"]: row["is_bot"]
        for row in get_holdout_rows(versions, "started_at", datetime(2025, 3, 1))
    }


def test_classifier_predicts_equal_probabilities_without_training_data(spark, tmp_path):
    folder = write_source_tables(tmp_path, raw_bookings=[booking()])
    assert cancellation_risk_model(spark, folder).collect() == [("B1", 0, 0.5)]


def test_price_model_outperforms_median_baseline(spark, sample):
    predictions = search_price_anomalies(spark, sample).collect()
    prices = [float(row.price_shown_amt) for row in predictions]
    errors = [
        abs(math.log(price / row.expected_price))
        for price, row in zip(prices, predictions)
    ]
    median_price = statistics.median(prices)
    assert statistics.median(errors) <= 0.6 * statistics.median(
        abs(math.log(price / median_price)) for price in prices
    )
    assert [row.is_anomaly for row in predictions] == [
        error > math.log(3) for error in errors
    ]


def test_reason_classifier_meets_holdout_accuracy_threshold(spark, sample):
    labelled_rows = [
        row
        for row in cancellation_reason_from_notes(spark, sample).collect()
        if row.stated_reason
    ]
    assert (
        statistics.mean(
            row.predicted_reason == row.stated_reason for row in labelled_rows
        )
        >= 0.75
    )


def test_reason_classifier_uses_full_notes_and_is_case_insensitive(spark, tmp_path):
    # Synthetic notes. The only informative token for "C3" is at the end of a long note.
    notes = [
        ("C1", "far too expensive"),
        ("C2", "my flight was delayed"),
        ("C3", "zz " * 9000 + "FLIGHT"),
    ]
    notes += [
        ("C4", "EXPENSIV!"),
        ("C4", "expensiv!"),
        ("C4", None),
        ("C5", "  "),
        ("C9", "flight"),
    ]
    labelled_rows = [
        cancellation("C1", "2025-01-01", reason="price"),
        cancellation("C2", "2025-01-01", reason="travel"),
    ]
    folder = write_source_tables(
        tmp_path,
        raw_cancellations=[
            *labelled_rows,
            cancellation("C3", "2025-01-01"),
            cancellation("C4"),
            cancellation("C5"),
        ],
        cancellation_notes=[
            {"cancellation_id": key, "note": note} for key, note in notes
        ],
    )
    predictions = collect_by_key(
        cancellation_reason_from_notes(spark, folder),
        "cancellation_id",
        "predicted_reason",
    )
    assert predictions == {"C3": "travel", "C4": "price"}


def test_segments_have_low_within_cluster_variance(spark, sample, output):
    users_pdf = pd.DataFrame(collect_records(customer_segments(spark, sample, output)))
    features = np.column_stack(
        [
            users_pdf.recency_days,
            np.log1p(users_pdf.nr_sessions),
            np.log1p(users_pdf.nr_bookings),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[users_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segments = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segments == users_pdf.segment).mean() >= 0.9
    assert ((features - centroids[users_pdf.segment]) ** 2).sum() <= 0.38 * (
        features**2
    ).sum()
    stored_centroids = collect_by_key(
        Table(spark, f"{output}/customer_segment_centres").read(), "segment", "centre"
    )
    assert np.array(
        [stored_centroids[segment] for segment in range(5)]
    ) == pytest.approx(centroids)


def test_customer_segmentation_features(spark, tmp_path):
    sessions = [
        session("S1", "2025-03-01"),
        session("S2", "2025-03-30 23:59:59"),
        session("S3", user_id=None),
    ]
    bookings = [
        booking("B1"),
        booking("B2", status="pending"),
        booking("B3", user_id="without a session"),
    ]
    folder = write_source_tables(tmp_path, raw_sessions=sessions, raw_bookings=bookings)
    assert customer_segments(spark, folder).collect() == [("U1", 2, 2, 1, 0)]


def test_customers_with_identical_features_share_a_segment(spark, tmp_path):
    sessions = [
        session("S1", user_id="a"),
        session("S2", user_id="b"),
        session("S3", "2025-01-01", user_id="c"),
    ]
    segments = collect_by_key(
        customer_segments(spark, write_source_tables(tmp_path, raw_sessions=sessions)),
        "user_id",
        "segment",
    )
    assert segments["a"] == segments["b"] != segments["c"]


def test_class_prior_is_applied_once_per_cancellation(spark):
    """With a 3:1 likelihood ratio per note for 'travel', five notes outweigh the 1:5 prior odds but one does not."""
    columns = "cancellation_id, stated_reason, note"
    majority_class_sql = ", ".join(["('C', 'price', 'pay')"] * 7)
    training_df = spark.sql(
        f"SELECT * FROM VALUES {majority_class_sql}, ('C', 'travel', 'fly') AS notes({columns})"
    )
    notes_df = (
        spark.range(6)
        .selectExpr("if(id = 0, 'one', 'five')", "string(null)", "'fly'")
        .toDF(*training_df.columns)
    )
    predictions = collect_by_key(
        predict_reasons(training_df, notes_df), "cancellation_id", "predicted_reason"
    )
    assert predictions == {"one": "price", "five": "travel"}
