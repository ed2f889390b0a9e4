"""Quarantine rejected rows and suspicious loads, and record the reasons."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rentmart.functions.numbers import ratio, total
from rentmart.models import rules, staging
from rentmart.models.access import Models, open_models
from rentmart.models.intermediate import HAS_RENTAL_PERIOD, with_search_intensity
from rentmart.operators.frames import union_all
from rentmart.operators.joins import lookup_join
from rentmart.session import run_concurrently
from rentmart.sources.schemas import SCHEMAS
from rentmart.sources.scratch import materialize, resolve_output_folder
from rentmart.sources.tables import store


def _first_reject_reason(df: DataFrame, key: str, **conditions: str) -> DataFrame:
    """Return ``key`` and ``reject_reason`` for rows matching any condition. The reason names the first match."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in conditions.items()
    )
    return df.selectExpr(key, f"CASE {when_clauses} END AS reject_reason").filter(
        "reject_reason IS NOT NULL"
    )


def rejected_sessions(models: Models) -> DataFrame:
    """Return the sessions flagged as a bot in every version."""
    human_counts_df = (
        models["raw_sessions"]
        .groupBy("session_id")
        .agg(expr("count_if(NOT is_bot) AS nr_human"))
    )
    return _first_reject_reason(human_counts_df, "session_id", bot="nr_human = 0")


def rejected_searches(models: Models) -> DataFrame:
    """Return the searches excluded from ``int_valid_searches``.

    When measuring search frequency, searches with inverted dates are counted separately from the rest of their session.
    """
    sessions_df = models["int_valid_sessions"].selectExpr(
        "session_id", "true AS has_session"
    )
    partners_df = models["int_partners"].selectExpr(
        "partner_id AS partner_id_clicked", "true AS has_partner"
    )
    searches_df = lookup_join(
        staging.get_latest_searches(models["raw_searches"]),
        sessions_df,
        "session_id",
        spread_by="search_id",
    )
    partition_key = expr(
        f"concat(session_id, if({staging.HAS_ORDERED_DATES}, '+', '-'))"
    )
    intensity_df = with_search_intensity(
        searches_df.withColumn("session_id", partition_key)
    )
    return _first_reject_reason(
        lookup_join(
            intensity_df, partners_df, "partner_id_clicked", spread_by="search_id"
        ),
        "search_id",
        inverted_dates=f"NOT {staging.HAS_ORDERED_DATES}",
        no_valid_session="has_session IS NULL",
        too_frequent=f"nr_searches_5min >= {rules.BURST_SEARCH_THRESHOLD}",
        unknown_partner="partner_id_clicked IS NOT NULL AND has_partner IS NULL",
    )


def rejected_bookings(models: Models) -> DataFrame:
    """Return the bookings excluded from ``int_valid_bookings``."""
    partners_df = models["int_partners"].select("partner_id", "is_active_partner_flag")
    return _first_reject_reason(
        lookup_join(
            staging.get_latest_bookings(models["raw_bookings"]),
            partners_df,
            "partner_id",
            spread_by="booking_id",
        ),
        "booking_id",
        bad_amount=f"NOT {staging.HAS_POSITIVE_AMOUNT}",
        bad_dates=f"NOT {HAS_RENTAL_PERIOD}",
        unknown_partner="is_active_partner_flag IS NULL",
        inactive_partner="NOT is_active_partner_flag",
    )


def rejected_cancellations(models: Models) -> DataFrame:
    """Return the cancellations excluded from ``int_cancellations``."""
    bookings_df = models["stg_bookings"].select("booking_id")
    unmatched_df = lookup_join(
        models["stg_cancellations"],
        bookings_df,
        "booking_id",
        "left_anti",
        spread_by="cancellation_id",
    )
    return _first_reject_reason(
        unmatched_df, "cancellation_id", no_valid_booking="true"
    )


REJECT_BUILDERS: dict[str, Callable[[Models], DataFrame]] = {
    "raw_sessions": rejected_sessions,
    "raw_searches": rejected_searches,
    "raw_bookings": rejected_bookings,
    "raw_cancellations": rejected_cancellations,
}


def rejected_rows_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return every id dropped during cleaning, with the first rule that its latest version violates.

    All raw rows for these ids are written with their ``reject_reason`` to one table per source under
    ``output/rejected``.
    """
    models, output = open_models(spark, folder), resolve_output_folder(spark, output)

    def quarantine_rows(table: str) -> DataFrame:
        key = SCHEMAS[table].id
        rejected_df = materialize(REJECT_BUILDERS[table](models))
        quarantined_df = store(
            lookup_join(models[table], rejected_df, key, "inner"),
            output,
            f"rejected/{table}",
        )
        return quarantined_df.selectExpr(
            f"'{table}' AS source_table", f"{key} AS row_id", "reject_reason AS reason"
        )

    all_quarantined_df = union_all(
        run_concurrently(spark, quarantine_rows, REJECT_BUILDERS)
    )
    return all_quarantined_df.groupBy("source_table", "row_id", "reason").agg(
        expr("count(*) AS nr_raw_rows")
    )


def flag_loads_for_quarantine(bookings_df: DataFrame) -> DataFrame:
    """Compute the share of high-value bookings per ``load_date`` and flag loads that reach the quarantine threshold."""
    loads_df = bookings_df.groupBy("load_date").agg(
        expr("count(*) AS nr_bookings"),
        expr("sum(is_high_value_booking) AS nr_high_value"),
        total("gross_revenue_brl_amt").alias("gross_brl"),
    )
    flagged_df = loads_df.withColumns(
        {
            "high_value_share": ratio("nr_high_value", "nr_bookings"),
            "is_quarantined": expr(
                f"nr_high_value >= {rules.QUARANTINE_THRESHOLD} * nr_bookings"
            ),
        }
    )
    return flagged_df.selectExpr(
        "* EXCEPT (gross_brl)",
        "if(is_quarantined, 0, nr_bookings) AS released_bookings",
        "if(is_quarantined, gross_brl, 0) AS held_gross_brl",
    )


def high_value_load_gate(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine a day's bookings if 2% or more are high-value, which suggests an upstream data issue.

    Every booking is written to exactly one of ``released_bookings`` and ``quarantined_bookings``.
    Return the decision for each day.
    """
    output = resolve_output_folder(spark, output)
    bookings_df = (
        open_models(spark, folder)
        .reusable("fct_bookings")
        .selectExpr("date(tsp_booked) AS load_date", "*")
    )
    loads_df = store(flag_loads_for_quarantine(bookings_df), output, "load_verdicts")
    quarantined_dates_df = loads_df.filter("is_quarantined").select("load_date")
    join_types = {"quarantined_bookings": "left_semi", "released_bookings": "left_anti"}

    def write_bookings(name: str) -> None:
        store(
            lookup_join(
                bookings_df,
                quarantined_dates_df,
                "load_date",
                join_types[name],
                spread_by="booking_id",
            ),
            output,
            name,
        )

    run_concurrently(spark, write_bookings, join_types)
    return loads_df
