"""Streaming jobs for search deduplication and burst alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from rentmart.models import rules, staging
from rentmart.sources.raw import Sources
from rentmart.sources.scratch import resolve_output_folder
from rentmart.streaming.changes import ChangeTable
from rentmart.streaming.feeds import replay_as_stream
from rentmart.streaming.job import StreamJob
from rentmart.streaming.state import sliding_counts, drop_exact_duplicates


def clean_search_job(raw_searches: DataFrame, output: str) -> StreamJob:
    """Build a job that incrementally maintains the staged searches in ``output/clean_searches``.

    A newer version replaces the stored one, or deletes the search if its rental dates are inverted.
    """
    table = ChangeTable(
        raw_searches.sparkSession, f"{output}/clean_searches", "search_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = staging.get_latest_searches(batch_df).selectExpr(
            "*",
            "tsp_searched AS version",
            f"NOT {staging.HAS_ORDERED_DATES} AS is_removed",
        )
        table.upsert_batch(changes, batch_id)

    return StreamJob(raw_searches, table, process_batch)


def stream_search_dedup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the raw searches into a clean table, handling duplicates, corrections and late-arriving rows."""
    output = resolve_output_folder(spark, output)
    return clean_search_job(
        replay_as_stream(Sources(spark, folder), "raw_searches", output), output
    ).drain()


def burst_alert_job(
    raw_searches: DataFrame, output: str, limit: int = rules.BURST_SEARCH_THRESHOLD
) -> StreamJob:
    """Build a job that maintains one alert per session and five-minute window with more than ``limit`` searches.

    Alerts are written to ``output/burst_alerts``. Windows slide by one minute, and a late-arriving search updates
    an alert's counts in place.
    """
    table = ChangeTable(
        raw_searches.sparkSession,
        f"{output}/burst_alerts",
        ("session_id", "window_start"),
    )
    is_click = isnotnull("partner_id_clicked").alias("is_click")
    searches = raw_searches.select("search_id", "searched_at", "session_id", is_click)
    count_conditions = {"nr_searches": lit(True), "nr_clicks": col("is_click")}
    deduplicated = drop_exact_duplicates(searches, ["search_id", "searched_at"])
    window_counts = sliding_counts(
        deduplicated, "session_id", "searched_at", rules.BURST_WINDOW, count_conditions
    )
    return StreamJob(
        window_counts.filter(col("nr_searches") > limit), table, table.upsert_batch
    )


def stream_search_burst_alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    limit: int = rules.BURST_SEARCH_THRESHOLD,
) -> DataFrame:
    """Stream the raw searches and raise an alert when a session exceeds ``limit`` searches in five minutes."""
    output = resolve_output_folder(spark, output)
    return burst_alert_job(
        replay_as_stream(Sources(spark, folder), "raw_searches", output), output, limit
    ).drain()
