"""Build, validate and publish the five customer-success tables in one run."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, expr, lit, struct

from rentmart.customers.daily import (
    GRAIN,
    aggregate_daily_activity,
    aggregate_daily_revenue,
)
from rentmart.customers.events import (
    FIRST_MONTH_END,
    LAST_MONTH_END,
    aggregate_daily_totals,
    aggregate_monthly_totals,
    build_user_events_from_daily,
)
from rentmart.customers.health import build_month_end_snapshots, with_health_score
from rentmart.customers.kpis import compute_daily_kpis
from rentmart.customers.retention import compute_cohort_retention
from rentmart.functions.compact import get_id_columns, encode_ids, decode_ids
from rentmart.functions.numbers import BRL_AMOUNT_TYPE, total
from rentmart.models.access import Models
from rentmart.operators.frames import literal_frame
from rentmart.plans.warehouse import open_or_build_warehouse
from rentmart.quality.checks import accepted_values, warn
from rentmart.quality.runner import run_tests
from rentmart.quality.suites import DEVICES
from rentmart.session import run_concurrently
from rentmart.sources.tables import DatePartitions, Table, store

log = logging.getLogger(__name__)

BOOKING_STATUSES = ("confirmed", "completed", "pending", "cancelled", "no_show")

# Check for values the customer metrics are not defined for. These tests only warn and never block publishing.
ACCEPTED_VALUES_TESTS = (
    warn(accepted_values("fct_bookings", "booking_status", *BOOKING_STATUSES)),
    warn(accepted_values("fct_sessions", "device_type", *DEVICES)),
)

VIOLATION_COLUMNS = ("duplicate_rows", "null_rows", "out_of_range_rows")
TEST_RESULT_SCHEMA = (
    f"model string, row_count bigint, revenue_brl {BRL_AMOUNT_TYPE}, duplicate_rows bigint, null_rows bigint, "
    "out_of_range_rows bigint, decision string, published_rows bigint"
)


@dataclass(frozen=True)
class CustomerTableSpec:
    """Storage and validation settings for a table. ``limits`` maps each non-negative column to an optional maximum."""

    key: tuple[str, ...]
    partitions: DatePartitions | None
    limits: dict[str, int | None]
    revenue: str | None = None

    def findings(self, df: DataFrame) -> dict[str, Any]:
        """Return the ``row_count``, ``revenue_brl`` and violation counts (:data:`VIOLATION_COLUMNS`) for ``df``."""
        required_columns = {
            *self.key,
            *(
                name
                for name, dtype in df.dtypes
                if dtype.startswith(("bigint", "decimal"))
            ),
        }
        has_null = " OR ".join(f"{name} IS NULL" for name in sorted(required_columns))
        is_out_of_range = " OR ".join(
            f"{name} < 0 OR {name} > {limit or 'null'}"
            for name, limit in self.limits.items()
        )
        metrics = encode_ids(df, get_id_columns(df)).agg(
            count("*").alias("row_count"),
            (total(self.revenue) if self.revenue else lit(None)).alias("revenue_brl"),
            (count("*") - count_distinct(struct(*self.key))).alias("duplicate_rows"),
            count_if(expr(has_null)).alias("null_rows"),
            count_if(expr(is_out_of_range)).alias("out_of_range_rows"),
        )
        return metrics.first().asDict()


DAILY_PARTITIONS = DatePartitions("dt_date")
CUSTOMER_TABLES = {
    "int_user_activity": CustomerTableSpec(
        GRAIN, DAILY_PARTITIONS, {"nr_sessions": None}
    ),
    "int_user_revenue": CustomerTableSpec(
        GRAIN,
        DAILY_PARTITIONS,
        {"gross_revenue": None, "net_revenue": None},
        "gross_revenue",
    ),
    "fct_customer_health": CustomerTableSpec(
        ("user_id", "dt_reference"),
        DatePartitions("dt_reference"),
        {
            "activity_7d": None,
            "activity_30d": None,
            "revenue_30d": None,
            "health_score": 100,
        },
        "revenue_30d",
    ),
    "mart_cs_cohorts": CustomerTableSpec(
        ("cohort_month", "period_index"), None, {"revenue_per_user": None}
    ),
    "mart_cs_kpis": CustomerTableSpec(
        ("dt_date",),
        DatePartitions("dt_date", one_row_each=True),
        {"active_users": None, "arpu": None, "ltv_avg": None, "churn_rate": 1},
        "expansion_revenue",
    ),
}


def get_customer_table(
    spark: SparkSession, root: str, name: str, published: bool = False
) -> Table:
    """Return a customer table under ``root``: the latest build, or the consumer-facing copy if ``published``."""
    subdir = "published" if published else "customer_success"
    return Table(spark, f"{root}/{subdir}/{name}", CUSTOMER_TABLES[name].partitions)


def build_customer_tables(
    facts: Models,
    root: str,
    names: Sequence[str],
    first_month_end: date,
    last_month_end: date,
) -> None:
    """Write the named tables and their dependencies. The facts are read only once, to build the two daily tables."""
    daily_builders = {
        "int_user_activity": lambda: aggregate_daily_activity(facts["fct_sessions"]),
        "int_user_revenue": lambda: aggregate_daily_revenue(facts["fct_bookings"]),
    }
    derived_builders = {
        "fct_customer_health": lambda events: with_health_score(
            decode_ids(
                build_month_end_snapshots(events, first_month_end, last_month_end),
                ["user_id"],
            )
        ),
        "mart_cs_cohorts": lambda events: compute_cohort_retention(
            aggregate_monthly_totals(events)
        ),
        "mart_cs_kpis": lambda events: compute_daily_kpis(
            aggregate_daily_totals(events)
        ),
    }

    def build(
        builders: dict[str, Callable[..., DataFrame]],
        selected: Sequence[str],
        *inputs: DataFrame,
    ) -> list[Table]:
        def write(name: str) -> Table:
            return get_customer_table(facts.spark, root, name).replace(
                builders[name](*inputs)
            )

        return run_concurrently(
            facts.spark, write, [name for name in builders if name in selected]
        )

    if derived_builders.keys().isdisjoint(names):
        build(daily_builders, names)
    else:
        activity, revenue = build(daily_builders, list(daily_builders))
        events = encode_ids(
            build_user_events_from_daily(activity.read(), revenue.read()), ["user_id"]
        )
        # Each user has at most two rows per day, so one shuffle on user_id covers all of a table's aggregates and windows.
        build(derived_builders, names, events.repartition("user_id"))


def validate_and_publish_table(
    spark: SparkSession, root: str, name: str
) -> dict[str, Any]:
    """Validate a table's current version and publish it if it passes; otherwise leave the published copy unchanged."""
    staged = get_customer_table(spark, root, name)
    published = get_customer_table(spark, root, name, published=True)
    version = staged.current()
    metrics = CUSTOMER_TABLES[name].findings(staged.read(version))
    failed_checks = [check for check in VIOLATION_COLUMNS if metrics[check]]
    for check in failed_checks:
        log.warning("%s has %d %s", name, metrics[check], check.replace("_", " "))
    if not failed_checks:
        published.mirror(staged, version)
    decision = "blocked" if failed_checks else "published"
    log.log(
        logging.WARNING if failed_checks else logging.INFO, "%s is %s", name, decision
    )
    published_count = published.read().count() if published.exists() else 0
    return {
        "model": name,
        **metrics,
        "decision": decision,
        "published_rows": published_count,
    }


def customer_success_release(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    select: Sequence[str] = (),
    first_month_end: date = FIRST_MONTH_END,
    last_month_end: date = LAST_MONTH_END,
) -> DataFrame:
    """Build the five customer-success tables from the stored facts, validate them, and publish each one that passes.

    Tables are written to ``customer_success`` and ``published`` under ``output``, which defaults to the warehouse root.
    ``select`` lists the tables to release (default: all). If ``folder`` contains source tables instead of a warehouse,
    the warehouse is built in ``output`` first.
    """
    if unknown := set(select) - CUSTOMER_TABLES.keys():
        raise ValueError(
            f"there is no customer table called {', '.join(sorted(unknown))}"
        )
    warehouse = open_or_build_warehouse(spark, folder, output)
    names = list(dict.fromkeys(select or CUSTOMER_TABLES))
    if not warehouse.is_settled():
        raise RuntimeError("the last run has not finished; nothing was released")
    facts = warehouse.models()
    root = (output or warehouse.root).rstrip("/")
    run_tests(facts, ACCEPTED_VALUES_TESTS, f"{root}/customer_success/quality")
    build_customer_tables(facts, root, names, first_month_end, last_month_end)
    results = run_concurrently(
        spark, lambda name: validate_and_publish_table(spark, root, name), names
    )
    return store(
        literal_frame(spark, results, TEST_RESULT_SCHEMA),
        f"{root}/customer_success/quality",
        "decisions",
    )
