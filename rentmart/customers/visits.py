"""Sessionize user activity into visits as defined by the business glossary, rather than by tracked sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rentmart.customers.events import get_user_sessions
from rentmart.functions.numbers import total
from rentmart.models.access import open_models
from rentmart.models.rules import VISIT_GAP
from rentmart.operators.frames import union_all
from rentmart.operators.sessionize import (
    aggregate_activity_cells,
    merge_cells_into_visits,
)

VISIT_COUNT_COLUMNS = ("nr_session_starts", "nr_searches", "nr_bookings")


def build_user_visits(
    sessions: DataFrame, searches: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Group identified users' session starts, searches and bookings into visits.

    Searches are pre-aggregated into 30-minute cells before the join that adds ``user_id``, so a scraper's
    session contributes few rows.
    """
    # Apply the join's null filter up front so both uses of ``sessions`` share one deduplication.
    sessions = sessions.filter("session_id IS NOT NULL")
    count = F.count("*")
    session_cells = aggregate_activity_cells(
        sessions, "user_id", "tsp_started", VISIT_GAP, {"nr_session_starts": count}
    )
    search_cells = aggregate_activity_cells(
        searches, "session_id", "tsp_searched", VISIT_GAP, {"nr_searches": count}
    )
    search_cells = search_cells.join(
        sessions.select("session_id", "user_id"), "session_id"
    ).drop("session_id")
    booking_cells = aggregate_activity_cells(
        bookings, "user_id", "tsp_booked", VISIT_GAP, {"nr_bookings": count}
    )
    cells = (
        union_all(
            [session_cells, search_cells, booking_cells.filter("user_id IS NOT NULL")],
            fill_missing=True,
        )
        .groupBy("user_id", "cell")
        .agg(
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
            *(total(name).alias(name) for name in VISIT_COUNT_COLUMNS),
        )
    )
    visits = merge_cells_into_visits(cells, "user_id", VISIT_GAP)
    return visits.withColumnsRenamed(
        {"first_at": "visit_start", "last_at": "visit_end"}
    )


def sessionize_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize identified users' session starts, searches and bookings with a 30-minute inactivity timeout."""
    models = open_models(spark, folder)
    return build_user_visits(
        get_user_sessions(models), models["stg_searches"], models["stg_bookings"]
    )
