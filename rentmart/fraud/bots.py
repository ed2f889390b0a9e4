"""Detect likely bot sessions from their search rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, max_by, struct, when

from rentmart.functions.times import epoch_micros
from rentmart.models.access import open_models
from rentmart.models.intermediate import with_search_intensity
from rentmart.models.rules import BURST_SEARCH_THRESHOLD
from rentmart.sources.exports import export_csv


def suspect_sessions(
    spark: SparkSession, folder: str, output: str | None = None, threshold: int = 40
) -> DataFrame:
    """Export a CSV of sessions that are not flagged as bots but have a search intensity above ``threshold``.

    ``fct_sessions`` includes only searches within the rate limit, so its intensity never reaches 50.
    Use ``search_burst_sessions`` for the unfiltered intensity.
    """
    suspects = (
        open_models(spark, folder)["fct_sessions"]
        .filter(col("max_search_intensity") > threshold)
        .select(
            "session_id",
            "user_id",
            "country_code",
            "device_type",
            "nr_searches",
            "max_search_intensity",
        )
    )
    return export_csv(
        suspects, output, "suspect_sessions", desc("max_search_intensity"), "session_id"
    )


def detect_search_bursts(searches: DataFrame, limit: int) -> DataFrame:
    """Return sessions where a staged search has an intensity above ``limit``, with their first breach and peak."""
    exceeds_limit = col("nr_searches_5min") > limit
    peak_sort_key = when(
        exceeds_limit, struct("nr_searches_5min", -epoch_micros("tsp_searched"))
    )
    return (
        with_search_intensity(searches)
        .groupBy("session_id")
        .agg(
            count("*").alias("nr_searches"),
            count_if(exceeds_limit).alias("nr_over_limit"),
            F.max("nr_searches_5min").alias("peak_intensity"),
            max_by("tsp_searched", peak_sort_key).alias("peak_at"),
            F.min(when(exceeds_limit, col("tsp_searched"))).alias("first_breach_at"),
        )
        .filter("nr_over_limit > 0")
    )


def search_burst_sessions(
    spark: SparkSession, folder: str, limit: int = BURST_SEARCH_THRESHOLD
) -> DataFrame:
    """Report sessions with more than ``limit`` searches within five minutes, and whether they are known bots."""
    models = open_models(spark, folder)
    state_expr = expr("if(bool_and(is_bot), 'bot', 'unflagged') AS session_state")
    session_states = models["raw_sessions"].groupBy("session_id").agg(state_expr)
    bursts = detect_search_bursts(models["stg_searches"], limit)
    return bursts.join(session_states, "session_id", "left").fillna(
        "unknown", ["session_state"]
    )
