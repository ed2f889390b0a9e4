"""Failure recovery drill: interrupt the daily run mid-write, restart it, and report reconciliation totals."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rentmart.functions.compact import encode_ids
from rentmart.functions.numbers import total
from rentmart.models.access import Models
from rentmart.models.rules import NEXT_RUN_TIME
from rentmart.operators.frames import union_all
from rentmart.plans.incremental import FACTS
from rentmart.plans.warehouse import (
    ModelRun,
    RunFailed,
    Warehouse,
    get_or_build_previous_warehouse,
)
from rentmart.sources.raw import Sources

log = logging.getLogger(__name__)


class DrillStop(RuntimeError):
    """Raised deliberately to interrupt a run during a recovery drill."""


def _stop(written: DataFrame) -> None:
    raise DrillStop("stopped on purpose between writing the files and committing them")


def simulate_interrupted_run(
    warehouse: Warehouse, sources: Sources, run_time: datetime, stop_in: str
) -> list[ModelRun]:
    """Fail a run after model ``stop_in`` writes its files but before it commits, and return the run report."""
    try:
        Warehouse(warehouse.spark, warehouse.root, audits={stop_in: _stop}).run(
            sources, run_time
        )
    except RunFailed as exc:
        if any(
            entry.error and not entry.error.startswith(DrillStop.__name__)
            for entry in exc.report
        ):
            raise
        return exc.report
    raise ValueError(f"the run did not stop: it writes no table called {stop_in}")


def daily_fact_totals(models: Models) -> DataFrame:
    """Return the row count, distinct id count and BRL total per fact and day, to detect missing or duplicate rows."""
    facts_df = union_all(
        models[name].selectExpr(
            f"'{name}' AS fact",
            f"{fact.day} AS dt_date",
            f"{fact.key} AS id",
            f"{fact.amount} AS amount",
        )
        for name, fact in FACTS.items()
    )
    return (
        encode_ids(facts_df, ["id"])
        .groupBy("fact", "dt_date")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT id) AS distinct_ids"),
            total("amount").alias("amount_brl"),
        )
    )


def warehouse_restart_after_stop(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = NEXT_RUN_TIME,
    stop_in: str = "fct_sessions",
) -> DataFrame:
    """Interrupt the daily run while it writes ``stop_in``, restart it, and return the daily fact totals."""
    sources = Sources(spark, folder)
    warehouse = get_or_build_previous_warehouse(sources, output, run_time)
    simulate_interrupted_run(warehouse, sources.after_load(), run_time, stop_in)
    log.info("restarting the run that was stopped in %s", stop_in)
    warehouse.run(sources.after_load(), run_time)
    return daily_fact_totals(warehouse.models())
