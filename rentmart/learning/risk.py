"""Risk models for customer churn, booking cancellations and bot sessions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, isnull, lit

from rentmart.customers.events import ACTIVE_DAYS, get_user_sessions
from rentmart.functions.times import timestamp_literal, start_of_day, minutes_between
from rentmart.learning.linear import log_bucket_expr, predict_probability
from rentmart.learning.quality import evaluate_classifier, report_model_metrics
from rentmart.models.access import open_models
from rentmart.operators.dedup import latest_per_key
from rentmart.sources.scratch import (
    materialize,
    resolve_output_folder,
    temporary_scratch,
)
from rentmart.sources.tables import store

CHURN_FEATURES = {
    "idle_days": "idle_days div 4",
    "sessions": log_bucket_expr("sessions", 2),
    "earlier_sessions": log_bucket_expr("earlier_sessions", 2),
    "known_days": f"least(known_days, {2 * ACTIVE_DAYS}) div 10",
}

CANCELLATION_FEATURES = {
    "partner": "partner_id",
    "payment": "payment_method_name",
    "category": "car_category_name",
    "is_anonymous": "user_id IS NULL",
    "lead_days": log_bucket_expr("datediff(dt_pickup, date(tsp_booked))", 2),
    "rental_days": log_bucket_expr("datediff(dt_dropoff, dt_pickup)"),
}

BOT_FEATURES = {
    "is_anonymous": "is_anonymous",
    "channel": "lower(channel)",
    "device": "lower(device)",
    "is_untagged": "is_untagged",
    "time_of_day": "hour(started_at) div 3",
    "page_views": log_bucket_expr("page_views", 2),
    "minutes": log_bucket_expr("minutes"),
    "pages_per_minute": log_bucket_expr("page_views / (1 + greatest(minutes, 0))"),
    "searches": log_bucket_expr("nr_searches", 2),
    "clicks": log_bucket_expr("nr_clicks"),
}


def _store_scores(
    scores: DataFrame,
    output: str | None,
    name: str,
    label_col: str,
    probability_col: str,
) -> DataFrame:
    output = resolve_output_folder(scores.sparkSession, output)
    stored_scores = store(scores, output, name)
    report_model_metrics(
        evaluate_classifier(stored_scores, label_col, probability_col), output, name
    )
    return stored_scores


def build_churn_snapshots(sessions: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Build activity features and a churn label for users active in the 30 days before each cutoff.

    A user has churned if they have no session in the 30 days starting at the cutoff.
    """
    session_ages = (
        sessions.select("user_id", "dt_date", explode(lit(cutoffs)).alias("cutoff"))
        .selectExpr("*", "datediff(cutoff, dt_date) AS age")
        .filter(f"age > -{ACTIVE_DAYS}")
    )
    return (
        session_ages.groupBy("user_id", "cutoff")
        .agg(
            expr("min(if(age > 0, age, null)) AS idle_days"),
            expr("max(age) AS known_days"),
            expr(f"count_if(age BETWEEN 1 AND {ACTIVE_DAYS}) AS sessions"),
            expr(
                f"count_if(age BETWEEN {ACTIVE_DAYS + 1} AND {2 * ACTIVE_DAYS}) AS earlier_sessions"
            ),
            expr("int(min(age) > 0) AS churned"),
        )
        .filter("sessions > 0")
    )


@temporary_scratch()
def churn_risk_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: date = date(2025, 3, 2),
    alert_from: float = 0.5,
) -> DataFrame:
    """Predict the churn probability of each user active before ``cutoff`` and flag high-risk users.

    Churn means no session in the 30 days starting at ``cutoff``. The model is trained on three earlier snapshots
    whose labels were already known by ``cutoff``.
    """
    training_cutoffs = [
        cutoff - timedelta(days=ACTIVE_DAYS + offset_days)
        for offset_days in (0, 15, 30)
    ]
    snapshots = materialize(
        build_churn_snapshots(
            get_user_sessions(open_models(spark, folder)), [cutoff, *training_cutoffs]
        )
    )
    is_holdout = col("cutoff") == cutoff
    scores = predict_probability(
        snapshots.filter(~is_holdout),
        snapshots.filter(is_holdout),
        CHURN_FEATURES,
        "churned",
        "churn_probability",
    ).select(
        "user_id",
        "churned",
        "churn_probability",
        (col("churn_probability") >= alert_from).alias("is_alert"),
    )
    return _store_scores(scores, output, "churn_risk", "churned", "churn_probability")


def cancellation_risk_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: date = date(2025, 2, 1),
) -> DataFrame:
    """Predict the cancellation probability of each booking from ``cutoff`` onwards, training on earlier bookings."""
    models = open_models(spark, folder)
    start = start_of_day(cutoff)
    label_expr = "if(booking_status = 'cancelled', 1, 0) AS was_cancelled"
    training = (
        models["stg_bookings"]
        .filter(col("tsp_booked") < timestamp_literal(start))
        .selectExpr("*", label_expr)
    )
    holdout = models.since("raw_bookings", start)["stg_bookings"].filter(
        col("tsp_booked") >= timestamp_literal(start)
    )
    scores = predict_probability(
        training, holdout, CANCELLATION_FEATURES, "was_cancelled", "cancel_probability"
    )
    scores = scores.selectExpr("booking_id", label_expr, "cancel_probability")
    return _store_scores(
        scores, output, "cancellation_risk", "was_cancelled", "cancel_probability"
    )


def build_session_features(
    raw_sessions: DataFrame, raw_searches: DataFrame
) -> DataFrame:
    """Return the latest record per session, including bots, with its duration and its search and click counts."""
    search_counts = (
        latest_per_key(raw_searches, "search_id", "searched_at")
        .groupBy("session_id")
        .agg(
            expr("count(*) AS nr_searches"),
            expr("count(partner_id_clicked) AS nr_clicks"),
        )
    )
    sessions = latest_per_key(raw_sessions, "session_id", "started_at").select(
        "session_id",
        "is_bot",
        "started_at",
        "channel",
        "device",
        "page_views",
        isnull("user_id").alias("is_anonymous"),
        isnull("utm_source").alias("is_untagged"),
        minutes_between("started_at", "ended_at").alias("minutes"),
    )
    return sessions.join(search_counts, "session_id", "left")


@temporary_scratch()
def bot_session_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: date = date(2025, 3, 1),
) -> DataFrame:
    """Predict the bot probability of each session from ``cutoff`` onwards, training on earlier labelled sessions."""
    models = open_models(spark, folder)
    sessions = materialize(
        build_session_features(models["raw_sessions"], models["raw_searches"])
    )
    is_holdout = col("started_at") >= timestamp_literal(start_of_day(cutoff))
    scores = predict_probability(
        sessions.filter(~is_holdout),
        sessions.filter(is_holdout),
        BOT_FEATURES,
        "is_bot",
        "bot_probability",
    ).select("session_id", "is_bot", "bot_probability")
    return _store_scores(scores, output, "bot_sessions", "is_bot", "bot_probability")
