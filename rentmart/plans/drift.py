"""Drift detection: compare stored facts with a full refresh to see which changes incremental runs capture or miss.

Given a built warehouse, these jobs read each fact's snapshots from before and after the last run and compare
both with a full refresh. Given source tables, they first build the facts in a separate folder
and apply the daily load at ``run_time``.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, datediff, expr, greatest, lit

from rentmart.functions.compact import encode_ids, row_digest, decode_ids
from rentmart.functions.numbers import ratio
from rentmart.models.access import Models, open_models, get_run_journal
from rentmart.models.catalog import MODELS
from rentmart.models.rules import NEXT_RUN_TIME
from rentmart.operators.frames import union_all
from rentmart.plans.incremental import FACTS, Lookback, get_or_build_fact, update_fact
from rentmart.session import run_concurrently
from rentmart.sources.tables import Commit, Table

SNAPSHOT_NAMES = ("before", "stored", "refreshed")


def diff_fact_snapshots(
    name: str,
    before_df: DataFrame,
    stored_df: DataFrame,
    refreshed_df: DataFrame,
    unchanged_df: DataFrame | None = None,
) -> DataFrame:
    """Return the fact rows that differ between the pre-run, post-run and full refresh snapshots.

    ``before``, ``stored`` and ``refreshed`` are structs of ``day``, ``amount`` and ``state``, null if the row is absent.
    ``is_picked_up`` is true if the stored row matches the refreshed row in every column. Rows are compared by
    digest to avoid shuffling full rows. Rows in ``unchanged_df`` belong to both ``before`` and ``stored``.
    """
    fact = FACTS[name]
    inputs = [
        (before_df, ["before"]),
        (stored_df, ["stored"]),
        (refreshed_df, ["refreshed"]),
    ]
    if unchanged_df is not None:
        inputs.append((unchanged_df, ["before", "stored"]))
    combined_df = union_all(
        df.select(
            *refreshed_df.columns,
            *(
                lit(snapshot in snapshots).alias(f"_is_{snapshot}")
                for snapshot in SNAPSHOT_NAMES
            ),
        )
        for df, snapshots in inputs
    )
    summary_df = combined_df.select(
        col(fact.key).alias("row_id"),
        *(f"_is_{snapshot}" for snapshot in SNAPSHOT_NAMES),
        expr(
            f"struct({fact.day} AS day, {fact.amount} AS amount, {fact.state} AS state) AS summary"
        ),
        row_digest(refreshed_df.columns).alias("digest"),
    )
    diff_df = (
        encode_ids(summary_df, ["row_id"])
        # A row's versions are in different partitions, so map-side aggregation would only widen the shuffled rows.
        .repartition("row_id")
        .groupBy("row_id")
        .agg(
            *(
                expr(f"max(if(_is_{snapshot}, summary, null))").alias(snapshot)
                for snapshot in SNAPSHOT_NAMES
            ),
            *(
                expr(f"max(if(_is_{snapshot}, digest, null)) AS {snapshot}_row")
                for snapshot in SNAPSHOT_NAMES
            ),
            expr("count_if(_is_stored) AS nr_stored"),
        )
        .withColumn(
            "is_picked_up", expr("stored_row <=> refreshed_row AND nr_stored <= 1")
        )
        .filter("NOT (is_picked_up AND before_row <=> refreshed_row)")
    )
    return decode_ids(diff_df, ["row_id"]).selectExpr(
        f"'{name}' AS fact", "row_id", *SNAPSHOT_NAMES, "is_picked_up"
    )


def _diff_fact_table(
    name: str, table: Table, before_commit: Commit, refreshed_df: DataFrame
) -> DataFrame:
    """Run :func:`diff_fact_snapshots` on ``table``, reading partitions unchanged since ``before_commit`` only once."""

    def read_folders(commit: Commit, folders: set[str]) -> DataFrame:
        return table.read(replace(commit, folders=sorted(folders)))

    current_commit = table.current()
    old = set(before_commit.folders)
    new = set(current_commit.folders)
    return diff_fact_snapshots(
        name,
        read_folders(before_commit, old - new),
        read_folders(current_commit, new - old),
        refreshed_df,
        read_folders(current_commit, old & new),
    )


def diff_facts(
    models: Models, run_time: datetime, lookback: Lookback = Lookback()
) -> DataFrame:
    """Run :func:`diff_fact_snapshots` on both facts and union the results."""

    def diff_fact(name: str) -> DataFrame:
        if models.is_stored(name):
            table = MODELS[name].table(models.spark, models.warehouse)
            last_run_id = get_run_journal(models.spark, models.warehouse).last()[
                "run_id"
            ]
            before_commit = (
                table.previous()
                if table.current().notes.get("run_id") == last_run_id
                else table.current()
            )
            return _diff_fact_table(name, table, before_commit, models.derive(name))
        table = get_or_build_fact(name, models.sources, None, run_time)
        post_load_models = Models(models.sources.after_load(), run_time)
        before_commit = table.current()
        return _diff_fact_table(
            name,
            update_fact(name, table, post_load_models, lookback),
            before_commit,
            post_load_models[name],
        )

    return union_all(run_concurrently(models.spark, diff_fact, FACTS))


def incremental_drift(
    spark: SparkSession, folder: str, run_time: datetime = NEXT_RUN_TIME
) -> DataFrame:
    """Return the fact rows that incremental runs leave 'missing', 'obsolete' or 'outdated' versus a full refresh."""
    drifted_df = diff_facts(open_models(spark, folder), run_time).filter(
        "NOT is_picked_up"
    )
    return drifted_df.selectExpr(
        "fact",
        "row_id",
        "CASE WHEN stored IS NULL THEN 'missing' WHEN refreshed IS NULL THEN 'obsolete' ELSE 'outdated' END AS drift",
        "stored.amount AS stored_brl",
        "refreshed.amount AS refreshed_brl",
    )


def incremental_state_changes(
    spark: SparkSession, folder: str, run_time: datetime = NEXT_RUN_TIME
) -> DataFrame:
    """Count bookings and sessions per state transition, and how many of them the run captured.

    This is the acceptance check for the daily run: pending bookings must become confirmed, and open sessions must
    end. A null state means that the row is absent; equal states mean that another column changed.
    """
    return (
        diff_facts(open_models(spark, folder), run_time)
        .groupBy(
            "fact",
            col("before.state").alias("state_before"),
            col("refreshed.state").alias("state_after"),
        )
        .agg(
            expr("count(*) AS nr_rows"), expr("count_if(is_picked_up) AS nr_picked_up")
        )
    )


def lookback_coverage(
    spark: SparkSession, folder: str, run_time: datetime = NEXT_RUN_TIME
) -> DataFrame:
    """Return the age distribution of new and changed fact rows at ``run_time``, for sizing the lookback window.

    ``covered_share`` is the share of a fact's new and changed rows that are at most ``age_days`` old.
    """
    age_days = greatest(datediff(lit(run_time.date()), "refreshed.day"), lit(0))
    age_counts_df = (
        diff_facts(open_models(spark, folder), run_time)
        .filter("refreshed IS NOT NULL")
        .groupBy("fact", age_days.alias("age_days"))
        .agg(
            expr("count_if(before IS NULL) AS nr_new"),
            expr("count(before) AS nr_changed"),
        )
    )
    row_count = expr("sum(nr_new + nr_changed)")
    fact_window = Window.partitionBy("fact")
    return age_counts_df.withColumn(
        "covered_share",
        ratio(
            row_count.over(fact_window.orderBy("age_days")), row_count.over(fact_window)
        ),
    )
