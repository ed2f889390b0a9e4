"""Full builds and incremental updates of the warehouse."""

import logging
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from rentmart.functions.numbers import BRL_AMOUNT_TYPE
from rentmart.models.access import Models, open_models, get_run_journal
from rentmart.models.catalog import MODELS, STAGES, select_models, get_source_tables
from rentmart.models.rules import DEFAULT_RUN_TIME, NEXT_RUN_TIME, RUN_INTERVAL
from rentmart.operators.frames import literal_frame, union_all
from rentmart.plans.incremental import FACTS, Lookback, update_fact
from rentmart.session import run_concurrently
from rentmart.sources.files import Location
from rentmart.sources.raw import Sources
from rentmart.sources.scratch import resolve_output_folder
from rentmart.sources.tables import Audit, Table

log = logging.getLogger(__name__)

# Amount column summed to reconcile each model with its upstream and downstream models.
CONTROL_AMOUNTS = {
    "int_valid_bookings": "total_amount_brl_amt",
    "fct_bookings": "total_amount_brl_amt",
    "fct_sessions": "total_revenue_amt",
    "mart_funnel": "total_revenue_amt",
}


@dataclass(frozen=True)
class ModelRun:
    """The result of running one model.

    ``status`` is 'view', 'built', 'updated', 'kept' (finished before a restart), 'error', or 'skipped'
    (an earlier stage failed). ``rows`` is the table's row count after the run, or None for a view.
    """

    model: str
    status: str
    rows: int | None = None
    seconds: float = 0.0
    error: str | None = None

    def __str__(self) -> str:
        rows_text = "" if self.rows is None else f"{self.rows:,} rows"
        return f"{self.model:<20}{self.status:<9}{rows_text:>20}{self.seconds:>9.1f} s  {self.error or ''}".rstrip()


class RunFailed(RuntimeError):
    """Raised when a run fails. No table is left partially written, so the run is safe to retry."""

    def __init__(self, report: list[ModelRun]):
        super().__init__(
            "; ".join(
                f"{entry.model}: {entry.error}" for entry in report if entry.error
            )
        )
        self.report = report


class Warehouse:
    """Models materialized as tables under ``root``, one folder per layer.

    ``audits`` optionally maps model names to checks that newly written rows must pass before they are committed.
    """

    def __init__(
        self, spark: SparkSession, root: str, audits: Mapping[str, Audit] | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._audits = dict(audits or {})
        self._runs = get_run_journal(spark, self.root)

    def exists(self) -> bool:
        """Return whether a run has ever been started in this warehouse."""
        return len(self._runs) > 0

    def is_settled(self) -> bool:
        """Return whether the last run finished, leaving the tables consistent with each other."""
        return self.exists() and self._runs.last()["state"] == "finished"

    def table(self, name: str, **metadata: str) -> Table:
        """Return a model's table. ``metadata`` is recorded with its commits."""
        return MODELS[name].table(
            self.spark, self.root, self._audits.get(name), **metadata
        )

    def models(self) -> Models:
        """Return the stored models and the staging views over the last run's sources."""
        if not self.exists():
            raise FileNotFoundError(f"no warehouse has been built in {self.root}")
        return open_models(self.spark, self.root)

    def register_views(self, select: Iterable[str] = ()) -> None:
        """Register each selected model that has been built as a temp view of the same name."""
        models = self.models()
        for name in select_models(select):
            if MODELS[name].is_view or self.table(name).exists():
                models[name].createOrReplaceTempView(name)

    def run(
        self,
        sources: Sources,
        run_time: datetime,
        select: Iterable[str] = (),
        full_refresh: bool = False,
        lookback: Lookback = Lookback(),
    ) -> list[ModelRun]:
        """Build the selected models stage by stage, reading unselected dependencies as stored.

        Facts are updated incrementally within ``lookback`` unless ``full_refresh`` is set; other tables are
        overwritten. If the last run was interrupted and had the same settings and source files, it is resumed.
        Each commit records its run id, so a model is atomically marked as finished and made visible to readers.
        """
        names = select_models(select)
        sources.open(get_source_tables(names))
        settings = {
            "sources": [Location(self.spark, folder).uri for folder in sources.folders],
            "with_load": sources.with_load,
            "source_files": {
                table: str(fingerprint)
                for table, fingerprint in sources.fingerprints(
                    get_source_tables(names)
                ).items()
            },
            "run_time": run_time.isoformat(),
            "models": names,
            "full_refresh": full_refresh,
            "lookback": asdict(lookback),
        }
        run = {
            "run_id": self._stopped_run(settings) or uuid.uuid4().hex,
            "settings": settings,
        }
        self._record(run, "started", [])
        models = Models(sources, run_time, self.root)
        build = partial(
            self._build,
            models=models,
            run_id=run["run_id"],
            lookback=None if full_refresh else lookback,
        )
        report: list[ModelRun] = []
        for stage in STAGES:
            report += run_concurrently(
                self.spark,
                build,
                [model.name for model in stage if model.name in names],
            )
            if any(entry.error for entry in report):
                report += [ModelRun(name, "skipped") for name in names[len(report) :]]
                self._record(run, "stopped", report)
                raise RunFailed(report)
        self._record(run, "finished", report)
        return report

    def _stopped_run(self, settings: dict[str, Any]) -> str | None:
        last_run = self._runs.last()
        return (
            last_run["run_id"]
            if last_run
            and last_run["state"] != "finished"
            and last_run["settings"] == settings
            else None
        )

    def _record(self, run: dict[str, Any], state: str, report: list[ModelRun]) -> None:
        self._runs.add(
            len(self._runs) + 1,
            {**run, "state": state, "report": [asdict(entry) for entry in report]},
        )

    def _build(
        self, name: str, models: Models, run_id: str, lookback: Lookback | None
    ) -> ModelRun:
        """Build one model and return its result. Errors are captured so the rest of the stage can finish."""
        start_time = time.monotonic()
        try:
            status, row_count = self._write(name, models, run_id, lookback)
            entry = ModelRun(name, status, row_count, time.monotonic() - start_time)
        except Exception as exc:
            log.debug("%s failed", name, exc_info=True)
            entry = ModelRun(
                name,
                "error",
                None,
                time.monotonic() - start_time,
                f"{type(exc).__name__}: {exc}",
            )
        log.info("%s", entry)
        return entry

    def _write(
        self, name: str, models: Models, run_id: str, lookback: Lookback | None
    ) -> tuple[str, int | None]:
        """Materialize a model and return its status and row count. Without a ``lookback``, facts are fully rebuilt."""
        if MODELS[name].is_view:
            models[name].createOrReplaceTempView(name)
            return "view", None
        table = self.table(name, run_id=run_id)
        current_commit = table.current()
        if current_commit and current_commit.notes.get("run_id") == run_id:
            return "kept", table.read().count()
        if current_commit and lookback and name in FACTS:
            return "updated", update_fact(name, table, models, lookback).read().count()
        return "built", models.store(name, table).read().count()


def control_totals(models: Models, names: Sequence[str]) -> DataFrame:
    """Return each model's layer, materialization, row count and, if it has a control amount, BRL total."""
    metadata_df = literal_frame(
        models.spark,
        (
            {
                "model": name,
                "layer": MODELS[name].layer,
                "materialized": MODELS[name].materialized,
            }
            for name in names
        ),
        "model string, layer string, materialized string",
    )

    def select_amounts(name: str) -> DataFrame:
        amount = expr(CONTROL_AMOUNTS.get(name, "null")).cast(BRL_AMOUNT_TYPE)
        return models[name].select(lit(name).alias("model"), amount.alias("amount"))

    totals_df = (
        union_all(run_concurrently(models.spark, select_amounts, names))
        .groupBy("model")
        .agg(expr("count(*) AS row_count"), expr("sum(amount) AS amount_brl"))
    )
    return metadata_df.join(totals_df, "model", "left").withColumns(
        {
            "row_count": expr("coalesce(row_count, 0)"),
            "amount_brl": when(
                col("model").isin(*CONTROL_AMOUNTS), expr("coalesce(amount_brl, 0)")
            ),
        }
    )


def warehouse_full_build(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    select: Sequence[str] = (),
) -> DataFrame:
    """Build the warehouse from the sources, as an initial load or full refresh, and return its control totals."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output))
    sources = Sources(spark, folder)
    warehouse.run(sources, run_time, select, full_refresh=True)
    return control_totals(
        Models(sources, run_time, warehouse.root), select_models(select)
    )


def get_or_build_previous_warehouse(
    sources: Sources, output: str | None, run_time: datetime
) -> Warehouse:
    """Return the warehouse in ``output``. If missing, build it from ``sources`` as of the day before ``run_time``."""
    warehouse = Warehouse(sources.spark, resolve_output_folder(sources.spark, output))
    if not warehouse.exists():
        warehouse.run(sources, run_time - RUN_INTERVAL, full_refresh=True)
    return warehouse


def open_or_build_warehouse(
    spark: SparkSession, folder: str, output: str | None
) -> Warehouse:
    """Open ``folder`` if it is a warehouse; otherwise use its source tables to build one in ``output``."""
    warehouse = Warehouse(spark, folder)
    if not warehouse.exists():
        warehouse = Warehouse(spark, resolve_output_folder(spark, output))
        warehouse.run(Sources(spark, folder), DEFAULT_RUN_TIME, full_refresh=True)
    return warehouse


def warehouse_incremental_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = NEXT_RUN_TIME,
    select: Sequence[str] = (),
) -> DataFrame:
    """Apply the daily incremental load to both fact tables and the funnel mart, and return the stored mart."""
    sources = Sources(spark, folder)
    warehouse = get_or_build_previous_warehouse(sources, output, run_time)
    warehouse.run(sources.after_load(), run_time, select)
    return warehouse.table("mart_funnel").read()
