"""Access to any model's DataFrame by name, with or without a built warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rentmart.models import dimensions, facts, intermediate
from rentmart.models.catalog import MODELS, get_source_tables
from rentmart.models.rules import DEFAULT_RUN_TIME
from rentmart.operators.frames import is_small
from rentmart.sources.files import Journal
from rentmart.sources.raw import Sources
from rentmart.sources.scratch import materialize
from rentmart.sources.tables import Table


class Models:
    """Resolves sources and models by name. Models are read from ``warehouse`` if set, otherwise computed on demand."""

    def __init__(
        self,
        sources: Sources,
        run_time: datetime = DEFAULT_RUN_TIME,
        warehouse: str | None = None,
    ):
        self.spark = sources.spark
        self.sources = sources
        self.run_time = run_time
        self.warehouse = warehouse
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name not in MODELS:
                self._opened[name] = self.sources[name]
            elif self.is_stored(name):
                self._opened[name] = self._read(name)
            elif name == "fct_sessions":
                self._opened[name] = self._whole_session_fact()
            else:
                self._opened[name] = self.derive(name)
        return self._opened[name]

    def is_stored(self, name: str) -> bool:
        """Return whether the model is read from a table rather than computed."""
        return self.warehouse is not None and not MODELS[name].is_view

    def derive(self, name: str, **options: bool) -> DataFrame:
        """Compute a model from its inputs, even if it is stored. ``options`` are passed to its build function."""
        model = MODELS[name]
        if self.warehouse is None:
            self.sources.open(get_source_tables([name]))
        if model.is_view:
            return self.sources.staged(*model.inputs, model.build)
        inputs = [
            self[source] if source in MODELS else self.sources.versions(source)
            for source in model.inputs
        ]
        df = model.build(
            *inputs, *(getattr(self, setting) for setting in model.settings), **options
        )
        return dimensions.require_no_contact_columns(df, name) if model.is_mart else df

    def store(self, name: str, table: Table) -> Table:
        """Run a full refresh of a model, overwriting ``table``."""
        if name == "fct_sessions" and not is_small(self["int_valid_sessions"]):
            df = (
                self.derive(name, by_day=True)
                if self.warehouse
                else self._whole_session_fact(by_day=True)
            )
            return table.replace(df, by_day=True)
        return table.replace(self.derive(name) if self.warehouse else self[name])

    def since(self, table: str, start_time: datetime) -> "Models":
        """Return a copy that prunes partitions before ``start_time`` from stored models with ``dated_by == table``.

        The caller must still filter out any results derived from earlier rows of ``table``.
        """
        return Models(
            self.sources.since(table, start_time), self.run_time, self.warehouse
        )

    def replacing(self, **models: DataFrame) -> "Models":
        """Return a copy with the named models overridden, including where they are inputs to computed models."""
        overridden = Models(self.sources, self.run_time, self.warehouse)
        overridden._opened = models
        return overridden

    def reusable(self, name: str, *columns: str) -> DataFrame:
        """Return a model or selected columns of it, materialized for repeated reads unless it is already stored."""
        df = self[name].selectExpr(*columns) if columns else self[name]
        return df if self.is_stored(name) else materialize(df)

    def booking_ledger(self) -> DataFrame:
        """Return the rows of ``fct_bookings`` for jobs that do not need its session or cancellation columns."""
        if self.warehouse:
            return self["fct_bookings"]
        return facts.booking_ledger(self["int_valid_bookings"], self["int_partners"])

    def _read(self, name: str) -> DataFrame:
        table = MODELS[name].table(self.spark, self.warehouse)
        start = self.sources.starts.get(MODELS[name].dated_by)
        return table.read_from(start.date()) if start else table.read()

    def _whole_session_fact(self, by_day: bool = False) -> DataFrame:
        """Build ``fct_sessions``, skipping the sessions scan that filters orphan searches, as the join drops them."""
        self.sources.open(get_source_tables(["fct_sessions"]))
        enriched_searches = intermediate.with_search_intensity(
            self["stg_searches"], staged=True
        )
        searches = intermediate.filter_valid_searches(
            enriched_searches, self["int_partners"]
        )
        sessions = self["int_valid_sessions"]
        bookings = self["int_valid_bookings"]
        return facts.session_fact(sessions, searches, bookings, self.run_time, by_day)


def get_run_journal(spark: SparkSession, warehouse: str) -> Journal:
    """Return the journal that holds the warehouse's run history."""
    return Journal(spark, f"{warehouse}/_runs")


def open_models(
    spark: SparkSession, path: str, run_time: datetime | None = None
) -> Models:
    """Open the models at ``path``, which contains either source tables or a built warehouse."""
    last_run = get_run_journal(spark, path).last()
    if last_run is None:
        return Models(Sources(spark, path), run_time or DEFAULT_RUN_TIME)
    settings = last_run["settings"]
    sources = Sources(spark, settings["sources"])
    if settings["with_load"]:
        sources = sources.after_load()
    return Models(
        sources, run_time or datetime.fromisoformat(settings["run_time"]), path
    )
