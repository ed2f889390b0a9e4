"""Streaming jobs that close sessions and sessionize click events."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from rentmart.functions.times import timestamp_literal
from rentmart.models import rules
from rentmart.models.facts import effective_session_end
from rentmart.operators.dedup import latest_per_key
from rentmart.operators.sessionize import (
    aggregate_activity_cells,
    merge_cells_into_visits,
)
from rentmart.sources.files import Location
from rentmart.sources.raw import Sources
from rentmart.sources.schemas import SESSIONS
from rentmart.sources.scratch import resolve_output_folder
from rentmart.streaming.changes import ChangeTable
from rentmart.streaming.feeds import (
    get_files_per_batch,
    deliver_source_table,
    replay_as_stream,
    read_parquet_stream,
)
from rentmart.streaming.job import StreamJob
from rentmart.streaming.state import drop_exact_duplicates


def _latest_states(versions: DataFrame, now: datetime) -> DataFrame:
    latest = latest_per_key(versions, "session_id", "version")
    return latest.withColumn("tsp_ended_final", effective_session_end(now)).withColumn(
        "state", expr(rules.SESSION_STATE)
    )


def close_idle_sessions(table: ChangeTable, now: datetime) -> datetime:
    """Force-close stored sessions that passed the 24-hour limit since the last call.

    Returns the table's as-of time, which never decreases and at which every stored state is valid.
    """
    if not table.exists():
        return now
    as_of = datetime.fromisoformat(table.notes()["clock"])
    if now <= as_of:
        return as_of
    timeout = timedelta(minutes=rules.MAX_SESSION_MINUTES)
    is_expired = (col("tsp_started") >= timestamp_literal(as_of - timeout)) & (
        col("tsp_started") < timestamp_literal(now - timeout)
    )
    candidates = table.between([((as_of - timeout).date(), (now - timeout).date())])
    expired_sessions = candidates.filter(is_expired & (col("state") == "open")).drop(
        "change_no"
    )
    table.upsert(_latest_states(expired_sessions, now), clock=now.isoformat())
    return now


def session_state_job(
    raw_sessions: DataFrame, output: str, clock: Callable[[], datetime]
) -> StreamJob:
    """Build a job that tracks sessions in ``output/session_states`` as 'open', 'ended' or, after 24 hours, 'forced'.

    Input rows must include their ``load_no``. A later load supersedes earlier ones; within a load, the latest
    non-bot version takes precedence. Each batch also closes sessions that have expired according to ``clock``.
    """
    table = ChangeTable(
        raw_sessions.sparkSession,
        f"{output}/session_states",
        "session_id",
        dated_by="tsp_started",
    )
    versions = raw_sessions.selectExpr(
        "session_id",
        "user_id",
        "started_at AS tsp_started",
        "ended_at AS tsp_ended",
        "struct(load_no, NOT is_bot AS is_human, started_at) AS version",
        "is_bot AS is_removed",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        now = close_idle_sessions(table, clock())
        table.upsert_batch(
            _latest_states(batch_df, now), batch_id, clock=now.isoformat()
        )

    return StreamJob(versions, table, process_batch)


def _deliver_load(sources: Sources, landing_path: str, load_no: int) -> int:
    """Copy the daily load to ``landing_path``, where later loads cannot overwrite it, and return its file count."""
    spark, prefix = sources.spark, f"load-{load_no}-"
    folder_name = prefix + sources.fingerprints(["next_sessions"])["next_sessions"]
    existing_folders = [
        name
        for name in Location(spark, landing_path).names()
        if name.startswith(prefix)
    ]
    if existing_folders and folder_name not in existing_folders:
        existing_df = (
            spark.read.parquet(*(f"{landing_path}/{name}" for name in existing_folders))
            .drop("load_no")
            .distinct()
        )
        if not existing_df.exceptAll(sources["next_sessions"]).isEmpty():
            raise ValueError(
                f"load {load_no} came before with other rows; give this one a greater load_no"
            )
    return deliver_source_table(
        sources, "next_sessions", f"{landing_path}/{folder_name}", load_no=load_no
    )


def stream_session_close(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = rules.NEXT_RUN_TIME,
    load_no: int = 1,
) -> DataFrame:
    """Stream the daily session load, applying actual end times and force-closing sessions expired at ``run_time``.

    Raw sessions not yet processed into ``output`` are streamed first, as of the previous day. A load may gain rows
    between runs, but each day's load needs a higher ``load_no``: reusing a number with changed or missing rows
    fails the job.
    """
    sources, output = Sources(spark, folder), resolve_output_folder(spark, output)
    landing_path = f"{output}/inbox/session_loads"
    raw_sessions = replay_as_stream(sources, "raw_sessions", output).withColumn(
        "load_no", lit(0)
    )

    def build_job(now: datetime, num_files: int = 0) -> StreamJob:
        loads = read_parquet_stream(
            spark,
            f"{landing_path}/load-*",
            f"{SESSIONS.ddl}, load_no int",
            get_files_per_batch(spark, num_files),
        )
        return session_state_job(raw_sessions.unionByName(loads), output, lambda: now)

    build_job(run_time - rules.RUN_INTERVAL).start().awaitTermination()
    job = build_job(run_time, _deliver_load(sources, landing_path, load_no))
    close_idle_sessions(job.table, run_time)
    return job.drain()


def click_activity_job(
    events: DataFrame, output: str, gap: timedelta = rules.VISIT_GAP
) -> StreamJob:
    """Build a job that counts clicks and purchases per user and ``gap``-sized bucket in ``output/click_activity``.

    Spark's session windows either drop late events or re-emit all sessions in every batch. Here a late event
    updates a single stored row, even when it merges two sessions.
    """
    table = ChangeTable(
        events.sparkSession, f"{output}/click_activity", ("user_id", "cell")
    )
    valid_events = events.filter("user_id IS NOT NULL AND ts IS NOT NULL")
    deduplicated = drop_exact_duplicates(
        valid_events, ["event_id", "user_id", "ts", "event_type"]
    )
    aggregations = {
        "nr_events": count("*"),
        "nr_purchases": expr("count_if(event_type = 'purchase')"),
    }
    return StreamJob(
        aggregate_activity_cells(deduplicated, "user_id", "ts", gap, aggregations),
        table,
        table.upsert_batch,
    )


def click_sessions(activity: DataFrame, gap: timedelta = rules.VISIT_GAP) -> DataFrame:
    """Build sessions from the activity table maintained by :func:`click_activity_job`."""
    return merge_cells_into_visits(activity, "user_id", gap).selectExpr(
        "user_id",
        "first_at AS session_start",
        "last_at AS session_end",
        "nr_events",
        "nr_purchases",
    )


def stream_sessionize_events(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sessionize the click stream with a 30-minute inactivity gap, including sessions that are still open."""
    output = resolve_output_folder(spark, output)
    return click_sessions(
        click_activity_job(
            replay_as_stream(Sources(spark, folder), "events", output), output
        ).drain()
    )
