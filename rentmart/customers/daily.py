"""Materialized tables of daily activity and revenue per user."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rentmart.functions.compact import encode_ids, decode_ids
from rentmart.functions.numbers import total
from rentmart.functions.times import start_of_day
from rentmart.models.access import Models, open_models
from rentmart.models.rules import NEXT_RUN_TIME
from rentmart.operators.joins import semi_join
from rentmart.quality.checks import (
    DataTest,
    between,
    not_null,
    unique_combination,
    warn,
)
from rentmart.quality.runner import validated_table
from rentmart.session import run_concurrently
from rentmart.sources.scratch import resolve_output_folder
from rentmart.sources.tables import DatePartitions, Table

GRAIN = ("user_id", "dt_date")


def aggregate_daily_activity(
    sessions_df: DataFrame, history_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate sessions per identified user and day, adding the days since the user's previous active day.

    For incremental runs, ``sessions_df`` holds only recent sessions and ``history_df`` the stored rows before them.
    """
    daily_df = (
        encode_ids(sessions_df.filter("user_id IS NOT NULL"), ["user_id"])
        .groupBy("user_id", col("dt_session").alias("dt_date"))
        .agg(
            expr("count(*) AS nr_sessions"),
            expr("sum(nr_searches) AS nr_searches"),
            expr("max(tsp_started) AS last_session_at"),
        )
    )
    if history_df is not None:
        returning_users_df = semi_join(
            history_df.select(*GRAIN), sessions_df, "user_id"
        )
        history_by_user = encode_ids(returning_users_df, ["user_id"]).groupBy("user_id")
        daily_df = daily_df.unionByName(
            history_by_user.agg(F.max("dt_date").alias("dt_date")),
            allowMissingColumns=True,
        )
    previous_date_expr = "lag(dt_date) OVER (PARTITION BY user_id ORDER BY dt_date)"
    activity_df = daily_df.selectExpr(
        "*", f"datediff(dt_date, {previous_date_expr}) AS days_since_last_activity"
    )
    return decode_ids(activity_df.filter("nr_sessions IS NOT NULL"), ["user_id"])


def aggregate_daily_revenue(bookings_df: DataFrame) -> DataFrame:
    """Aggregate booking counts, gross revenue and commission (net revenue) in BRL per identified user and day."""
    daily_df = (
        encode_ids(bookings_df.filter("user_id IS NOT NULL"), ["user_id"])
        .groupBy("user_id", expr("date(tsp_booked) AS dt_date"))
        .agg(
            total("gross_revenue_brl_amt").alias("gross_revenue"),
            total("commission_revenue_brl_amt").alias("net_revenue"),
            expr("count(*) AS nr_bookings"),
            expr("sum(is_realized_booking_flag) AS nr_completed_bookings"),
        )
    )
    return decode_ids(daily_df, ["user_id"])


@dataclass(frozen=True)
class DailyTable:
    """A table with one row per user and day. ``metrics`` must be non-null; negative ``amounts`` trigger a warning.

    ``build`` takes the models and, when the ``dated_by`` source is filtered to recent rows, the table's earlier rows.
    """

    name: str
    build: Callable[..., DataFrame]
    dated_by: str
    metrics: tuple[str, ...]
    amounts: tuple[str, ...] = ()

    @property
    def tests(self) -> list[DataTest]:
        return [
            unique_combination(self.name, *GRAIN),
            *not_null(self.name, *GRAIN, *self.metrics, *self.amounts),
            *(warn(between(self.name, amount_col, 0)) for amount_col in self.amounts),
        ]

    def table(self, spark: SparkSession, output: str | None) -> Table:
        return validated_table(
            spark, output, self.name, DatePartitions("dt_date"), self.tests
        )


ACTIVITY_TABLE = DailyTable(
    "int_user_activity",
    lambda models, history_df=None: aggregate_daily_activity(
        models["fct_sessions"], history_df
    ),
    dated_by="raw_sessions",
    metrics=("nr_sessions", "nr_searches", "last_session_at"),
)
REVENUE_TABLE = DailyTable(
    "int_user_revenue",
    lambda models, history_df=None: aggregate_daily_revenue(models.booking_ledger()),
    dated_by="raw_bookings",
    metrics=("nr_bookings", "nr_completed_bookings"),
    amounts=("gross_revenue", "net_revenue"),
)


def int_user_activity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily session and search counts per identified user. Searches are attributed to the session start date."""
    return (
        ACTIVITY_TABLE.table(spark, output)
        .replace(ACTIVITY_TABLE.build(open_models(spark, folder)))
        .read()
    )


def int_user_revenue(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily bookings and revenue per identified user, logging a warning if revenue is negative."""
    return (
        REVENUE_TABLE.table(spark, output)
        .replace(REVENUE_TABLE.build(open_models(spark, folder)))
        .read()
    )


def customer_success_incremental_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_date: date = NEXT_RUN_TIME.date(),
    lookback_days: int = 30,
) -> DataFrame:
    """Overwrite the lookback window of the activity and revenue tables to pick up late-arriving corrections.

    Reads from a warehouse as is, or from source tables with their daily load applied. A table missing from
    ``output`` is first built in full. Facts are read only for the lookback window; each user's last active day
    before the window comes from the stored table. Returns the full outer join of the two tables.
    """
    output, start_date = resolve_output_folder(spark, output), run_date - timedelta(
        days=lookback_days
    )
    base_models = open_models(spark, folder)
    current_models = (
        base_models
        if base_models.warehouse
        else Models(base_models.sources.after_load())
    )

    def refresh_table(table_spec: DailyTable) -> DataFrame:
        table = table_spec.table(spark, output)
        if not table.exists():
            table.replace(table_spec.build(base_models))
        recent_models = current_models.since(
            table_spec.dated_by, start_of_day(start_date)
        )
        history_df = table.read().filter(col("dt_date") < start_date)
        return table.replace_from(
            start_date, table_spec.build(recent_models, history_df)
        ).read()

    activity_df, revenue_df = run_concurrently(
        spark, refresh_table, (ACTIVITY_TABLE, REVENUE_TABLE)
    )
    columns = (*ACTIVITY_TABLE.metrics, *REVENUE_TABLE.metrics, *REVENUE_TABLE.amounts)
    metric_exprs = (
        name if name == "last_session_at" else f"coalesce({name}, 0) AS {name}"
        for name in columns
    )
    return activity_df.join(revenue_df, list(GRAIN), "full").selectExpr(
        *GRAIN, *metric_exprs
    )
