"""The catalog of models, with their dependencies and materializations."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession

from rentmart.models import dimensions, facts, funnel, intermediate, staging
from rentmart.sources.tables import Audit, DatePartitions, Table

# A model's name prefix determines its layer and materialization.
LAYERS = {
    "stg": ("staging", "view"),
    "int": ("intermediate", "table"),
    "dim": ("marts_core", "table"),
    "fct": ("marts_core", "incremental"),
    "mart": ("marts_analytics", "table"),
}


@dataclass(frozen=True)
class Model:
    """A model definition. ``build`` is called with one DataFrame per entry in ``inputs``, then the run's ``settings``.

    ``dated_by`` names the source whose event time determines the ``partitions``. ``high_water`` names the high-water
    mark column; an incremental run looks back from its maximum value.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    settings: tuple[str, ...] = ()
    partitions: DatePartitions | None = None
    dated_by: str | None = None
    high_water: str | None = None

    @property
    def layer(self) -> str:
        return LAYERS[self.name.partition("_")[0]][0]

    @property
    def materialized(self) -> str:
        return LAYERS[self.name.partition("_")[0]][1]

    @property
    def is_view(self) -> bool:
        return self.materialized == "view"

    @property
    def is_mart(self) -> bool:
        return self.layer.startswith("marts")

    def path(self, warehouse: str) -> str:
        return f"{warehouse}/{self.layer}/{self.name}"

    def table(
        self,
        spark: SparkSession,
        warehouse: str,
        audit: Audit | None = None,
        **metadata: str,
    ) -> Table:
        """Return this model's table in the warehouse directory."""
        return Table(
            spark,
            self.path(warehouse),
            self.partitions,
            metadata,
            audit,
            self.high_water,
        )


# Each stage depends only on earlier stages, so its models can be built in parallel.
STAGES = (
    (
        Model("stg_partners", staging.clean_partners, ("raw_partners",)),
        Model("stg_sessions", staging.clean_sessions, ("raw_sessions",)),
        Model("stg_searches", staging.clean_searches, ("raw_searches",)),
        Model("stg_bookings", staging.clean_bookings, ("raw_bookings",)),
        Model("stg_cancellations", staging.clean_cancellations, ("raw_cancellations",)),
    ),
    (
        Model("int_partners", intermediate.classify_partners, ("stg_partners",)),
        Model(
            "int_valid_sessions",
            intermediate.measure_sessions,
            ("stg_sessions",),
            partitions=DatePartitions.weekly(
                "week_started", "tsp_started", gathered=False
            ),
            dated_by="raw_sessions",
        ),
        Model(
            "int_cancellations",
            intermediate.tie_cancellations,
            ("stg_cancellations", "stg_bookings"),
        ),
        Model("dim_exchange_rates", dimensions.typed_rates, ("exchange_rates",)),
        Model(
            "dim_dates",
            dimensions.covering_calendar,
            ("raw_sessions", "raw_bookings"),
            settings=("run_time",),
        ),
    ),
    (
        Model(
            "int_valid_searches",
            intermediate.valid_searches,
            ("stg_searches", "int_valid_sessions", "int_partners"),
        ),
        Model(
            "int_valid_bookings",
            intermediate.valid_bookings,
            ("stg_bookings", "int_partners", "dim_exchange_rates"),
            partitions=DatePartitions.weekly(
                "week_booked", "tsp_booked", gathered=False
            ),
            dated_by="raw_bookings",
        ),
        Model("dim_users", dimensions.first_touch_users, ("int_valid_sessions",)),
        Model("dim_partners", dimensions.partners_without_contact, ("int_partners",)),
    ),
    (
        Model(
            "fct_bookings",
            facts.booking_fact,
            (
                "int_valid_bookings",
                "int_partners",
                "int_valid_sessions",
                "int_cancellations",
            ),
            partitions=DatePartitions.weekly(
                "week_booked", "tsp_booked", gathered=False
            ),
            dated_by="raw_bookings",
            high_water="tsp_booked",
        ),
        Model(
            "fct_sessions",
            facts.session_fact,
            ("int_valid_sessions", "int_valid_searches", "int_valid_bookings"),
            settings=("run_time",),
            partitions=DatePartitions("dt_session"),
            dated_by="raw_sessions",
            high_water="tsp_ended_final",
        ),
    ),
    (Model("mart_funnel", funnel.daily_funnel, ("fct_sessions",)),),
)

MODELS = {model.name: model for stage in STAGES for model in stage}


def get_upstream(names: Iterable[str]) -> set[str]:
    """Return the given models and all their upstream models and sources."""
    upstream = set(names)
    for model in reversed(MODELS.values()):
        if model.name in upstream:
            upstream.update(model.inputs)
    return upstream


def get_downstream(names: Iterable[str]) -> set[str]:
    """Return the given models and all their downstream models."""
    downstream = set(names)
    for model in MODELS.values():
        if downstream.intersection(model.inputs):
            downstream.add(model.name)
    return downstream


def get_source_tables(names: Iterable[str]) -> set[str]:
    """Return the source tables that the given models depend on."""
    return get_upstream(names) - MODELS.keys()


def select_models(selectors: Iterable[str] = ()) -> list[str]:
    """Return the selected model names in dependency order, or all of them if no selector is given.

    A selector is a model name, a layer or a glob pattern such as ``dim_*``. A leading ``+`` includes upstream
    models, and a trailing ``+`` includes downstream models.
    """
    selected: set[str] = set()
    for selector in list(selectors) or ["*"]:
        pattern = selector.strip("+")
        matched = {
            name
            for name, model in MODELS.items()
            if fnmatchcase(name, pattern) or model.layer == pattern
        }
        if not matched:
            raise ValueError(f"{selector!r} matches no model or layer")
        selected |= matched
        if selector.startswith("+"):
            selected |= get_upstream(matched)
        if selector.endswith("+"):
            selected |= get_downstream(matched)
    return [name for name in MODELS if name in selected]
