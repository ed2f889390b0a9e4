"""Incremental updates of the two fact tables, reprocessing only recent rows.

Bookings change status and sessions end after they are first loaded, so each run reprocesses a lookback window
before the high-water mark. Older changes require a full refresh; :mod:`rentmart.plans.drift` reports them.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rentmart.functions.times import timestamp_literal, start_of_day
from rentmart.models.access import Models
from rentmart.models.catalog import MODELS
from rentmart.models.facts import effective_session_end
from rentmart.models.rules import NEXT_RUN_TIME, RUN_INTERVAL, SESSION_STATE
from rentmart.operators.joins import semi_join_batch, prefilter_by_batch_keys
from rentmart.sources.raw import Sources
from rentmart.sources.scratch import (
    materialize,
    resolve_output_folder,
    temporary_scratch,
)
from rentmart.sources.tables import Table


@dataclass(frozen=True)
class Lookback:
    """Lookback windows for an incremental run, in days. Backfills use 30 for ``booking_days``."""

    booking_days: int = 7
    session_end_days: int = 7
    session_start_days: int = 10


@dataclass(frozen=True)
class BatchFilter:
    """The ``condition`` that selects a run's bookings or sessions. No matching row is older than ``since``."""

    condition: Column
    since: datetime


def booking_batch(
    newest: datetime, run_time: datetime, lookback: Lookback
) -> BatchFilter:
    """Build the filter for bookings made at or after the high-water mark ``newest`` minus the lookback."""
    since = newest - timedelta(days=lookback.booking_days)
    return BatchFilter(col("tsp_booked") >= timestamp_literal(since), since)


def session_batch(
    newest_end: datetime | None, run_time: datetime, lookback: Lookback
) -> BatchFilter:
    """Build the filter for recently started sessions that are open or ended after ``newest_end`` minus the lookback."""
    needs_update = effective_session_end(run_time).isNull()
    if newest_end is not None:
        needs_update |= effective_session_end(run_time) > timestamp_literal(
            newest_end - timedelta(days=lookback.session_end_days)
        )
    since = start_of_day(run_time) - timedelta(days=lookback.session_start_days)
    return BatchFilter(
        needs_update & (col("tsp_started") >= timestamp_literal(since)), since
    )


@dataclass(frozen=True)
class IncrementalFact:
    """Configuration of an incremental model and its main columns.

    The fact has one row per row of the ``base`` model, and ``batch`` builds the filter for the rows to reprocess.
    ``related`` maps its other large upstream models to their join keys.
    """

    base: str
    batch: Callable[[datetime | None, datetime, Lookback], BatchFilter]
    related: dict[str, str]
    key: str
    day: str
    amount: str
    state: str


FACTS = {
    "fct_bookings": IncrementalFact(
        base="int_valid_bookings",
        batch=booking_batch,
        related={"int_valid_sessions": "session_id", "int_cancellations": "booking_id"},
        key="booking_id",
        day="date(tsp_booked)",
        amount="total_amount_brl_amt",
        state="booking_status",
    ),
    "fct_sessions": IncrementalFact(
        base="int_valid_sessions",
        batch=session_batch,
        related={
            "int_valid_searches": "session_id",
            "int_valid_bookings": "session_id",
        },
        key="session_id",
        day="dt_session",
        amount="total_revenue_amt",
        state=SESSION_STATE,
    ),
}


def get_incremental_rows(
    name: str, table: Table, models: Models, lookback: Lookback
) -> DataFrame:
    """Return the fact rows to upsert into ``table``, or all rows if the table is empty.

    Only recent partitions of the base model are read. Related rows may be of any age, so those models are
    scanned in full, but only rows matching the batch are aggregated and joined.
    """
    if not table.current().folders:
        return models.derive(name)
    fact = FACTS[name]
    batch_filter = fact.batch(table.high_water_mark(), models.run_time, lookback)
    recent_models = models.since(MODELS[name].dated_by, batch_filter.since)
    batch_df = materialize(recent_models[fact.base].filter(batch_filter.condition))
    overrides = {fact.base: batch_df}
    if "int_valid_searches" in fact.related and not models.is_stored(
        "int_valid_searches"
    ):
        # Search intensity is computed per session, so searches from other sessions can be filtered out early.
        overrides["stg_searches"] = prefilter_by_batch_keys(
            recent_models["stg_searches"], batch_df, "session_id"
        )
    recent_models = recent_models.replacing(**overrides)
    related_dfs = {
        model_name: semi_join_batch(recent_models[model_name], batch_df, join_key)
        for model_name, join_key in fact.related.items()
    }
    return recent_models.replacing(**{fact.base: batch_df}, **related_dfs).derive(name)


@temporary_scratch()
def update_fact(name: str, table: Table, models: Models, lookback: Lookback) -> Table:
    """Upsert recent rows into a fact table in a single commit."""
    return table.upsert(
        get_incremental_rows(name, table, models, lookback), FACTS[name].key
    )


def get_or_build_fact(
    name: str, sources: Sources, output: str | None, run_time: datetime
) -> Table:
    """Return the fact table in ``output``, building it as of the day before ``run_time`` if it does not exist."""
    table = MODELS[name].table(
        sources.spark, resolve_output_folder(sources.spark, output)
    )
    return (
        table
        if table.exists()
        else Models(sources, run_time - RUN_INTERVAL).store(name, table)
    )


def _apply_load(
    name: str,
    sources: Sources,
    output: str | None,
    run_time: datetime,
    lookback: Lookback,
) -> DataFrame:
    table = get_or_build_fact(name, sources, output, run_time)
    return update_fact(
        name, table, Models(sources.after_load(), run_time), lookback
    ).read()


def fct_bookings_incremental(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    lookback_days: int = Lookback.booking_days,
) -> DataFrame:
    """Apply the daily load to the booking fact table, capturing recent changes and late-arriving bookings.

    If ``output`` has no booking fact yet, it is first built from the sources as they were before the load.
    """
    lookback = Lookback(booking_days=lookback_days)
    return _apply_load(
        "fct_bookings", Sources(spark, folder), output, NEXT_RUN_TIME, lookback
    )


def fct_sessions_incremental(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = NEXT_RUN_TIME,
    end_lookback_days: int = Lookback.session_end_days,
    start_lookback_days: int = Lookback.session_start_days,
) -> DataFrame:
    """Apply the daily load to the session fact table, closing open sessions and adding late-arriving ones.

    If ``output`` has no session fact yet, it is first built as of the day before, without the load.
    """
    lookback = Lookback(
        session_end_days=end_lookback_days, session_start_days=start_lookback_days
    )
    return _apply_load(
        "fct_sessions", Sources(spark, folder), output, run_time, lookback
    )
