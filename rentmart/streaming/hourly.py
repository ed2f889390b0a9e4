"""Streaming hourly revenue totals that are corrected when bookings are revised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, max_by, struct

from rentmart.functions.numbers import MONEY_TOTAL_TYPE
from rentmart.functions.text import normalise_code
from rentmart.functions.times import hour_start
from rentmart.models import rules, staging
from rentmart.operators.joins import semi_join
from rentmart.sources.raw import Sources
from rentmart.sources.scratch import resolve_output_folder
from rentmart.streaming.changes import EARLIER_UPSERTS, LAST_UPSERT, ChangeTable
from rentmart.streaming.feeds import replay_as_stream
from rentmart.streaming.job import StreamJob

GRAIN = ("hour_start", "currency")

# The contribution of one valid booking to the totals for its hour and currency.
MEASURES = {
    "nr_bookings": "1L",
    "nr_cancelled": "if(booking_status = 'cancelled', 1L, 0L)",
    "nr_high_value": f"if(total_amount_amt > {rules.HIGH_VALUE_AMOUNT}, 1L, 0L)",
    "gross_amt": f"cast(if({rules.IS_GROSS_BOOKING}, total_amount_amt, 0) AS {MONEY_TOTAL_TYPE})",
}


def get_latest_contributions(raw_bookings: DataFrame) -> DataFrame:
    """Return the latest contribution and the dates of all versions for each booking updated in a batch."""
    contribution = struct(
        hour_start("tsp_booked").alias("hour_start"),
        normalise_code("currency_code").alias("currency"),
        *(expr(measure).alias(name) for name, measure in MEASURES.items()),
        expr(f"NOT {staging.HAS_POSITIVE_AMOUNT}").alias("is_removed"),
    )
    return (
        staging.standardize_booking_columns(raw_bookings)
        .groupBy("booking_id")
        .agg(
            max_by(contribution, "tsp_booked").alias("share"),
            expr("collect_set(date(tsp_booked)) AS days"),
            count("*").alias("nr_versions"),
        )
        .select("booking_id", "share.*", "days", "nr_versions")
    )


def _compute_deltas(contributions: ChangeTable) -> DataFrame:
    """Return the last batch's contributions, plus retractions for the bookings it revises.

    The lookup of a revised booking's previous contribution is limited to the dates of its versions.
    """
    batch_df = contributions.history(LAST_UPSERT)
    additions = batch_df.filter("NOT is_removed").select(*GRAIN, *MEASURES)
    revised = batch_df.filter("nr_versions > 1")
    prior_history = contributions.on_days(
        revised.select(explode("days")), EARLIER_UPSERTS
    )
    superseded = contributions.resolve(semi_join(prior_history, revised, "booking_id"))
    return additions.union(
        superseded.selectExpr(*GRAIN, *(f"-{name}" for name in MEASURES))
    )


def _compute_updated_totals(
    totals: ChangeTable, contributions: ChangeTable
) -> DataFrame:
    """Return new totals for the hours affected by the last batch, marking those with no bookings for deletion."""
    partial_totals = _compute_deltas(contributions).withColumn("is_touched", lit(True))
    if totals.exists():
        current_totals = totals.resolve(
            totals.on_days(contributions.history(LAST_UPSERT).select(explode("days")))
        )
        partial_totals = partial_totals.unionByName(
            current_totals.withColumn("is_touched", lit(False))
        )
    return (
        partial_totals.groupBy(*GRAIN)
        .agg(
            *(F.sum(name).alias(name) for name in MEASURES),
            F.max("is_touched").alias("is_touched"),
        )
        .filter("is_touched")
        .selectExpr(*GRAIN, *MEASURES, "nr_bookings = 0 AS is_removed")
    )


def hourly_revenue_job(raw_bookings: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains booking counts and revenue per hour and currency in ``output/hourly_revenue``.

    Each booking's contribution is stored alongside the totals so it can be retracted if the booking is revised.
    """
    totals = ChangeTable(
        raw_bookings.sparkSession,
        f"{output}/hourly_revenue",
        GRAIN,
        dated_by="hour_start",
    )
    contributions = ChangeTable(
        raw_bookings.sparkSession,
        f"{totals.path}/shares",
        "booking_id",
        dated_by="hour_start",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        contributions.upsert_batch(batch_df, batch_id)
        if not totals.has_batch(batch_id):
            totals.upsert_batch(
                _compute_updated_totals(totals, contributions), batch_id
            )

    return StreamJob(get_latest_contributions(raw_bookings), totals, process_batch)


def stream_hourly_revenue(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the raw bookings into hourly totals per currency, correcting them when a booking is revised."""
    output = resolve_output_folder(spark, output)
    return hourly_revenue_job(
        replay_as_stream(Sources(spark, folder), "raw_bookings", output), output
    ).drain()
