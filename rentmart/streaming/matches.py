"""Match a stream of cancellations to a stream of bookings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr

from rentmart.functions.times import minutes_between
from rentmart.operators.dedup import latest_per_key
from rentmart.operators.joins import semi_join, lookup_join
from rentmart.session import run_concurrently
from rentmart.sources.raw import Sources
from rentmart.sources.scratch import materialize, resolve_output_folder
from rentmart.streaming.changes import ChangeTable
from rentmart.streaming.feeds import replay_as_stream
from rentmart.streaming.job import StreamJob


def _get_affected_bookings(
    raw_bookings: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Return the latest version and cancellation dates, from keyed state, of each cancelled booking in a batch."""
    versions = raw_bookings.selectExpr(
        "booking_id", "struct(booked_at, total_amount) AS booking"
    )
    cancellation_dates = cancellations.selectExpr(
        "booking_id", "date(tsp_cancelled) AS day"
    )
    return (
        versions.unionByName(cancellation_dates, allowMissingColumns=True)
        .groupBy("booking_id")
        .agg(F.max("booking").alias("booking"), collect_set("day").alias("days"))
        .filter("size(days) > 0")
    )


def _match_cancellations(
    cancellation_table: ChangeTable, affected_bookings: DataFrame
) -> DataFrame:
    """Join every cancellation of ``affected_bookings`` to its booking.

    A superseded version of a cancellation may also be matched, but the newer one takes precedence in the table.
    """
    candidates = cancellation_table.on_days(affected_bookings.select(explode("days")))
    cancellations = cancellation_table.resolve(
        semi_join(candidates, affected_bookings, "booking_id")
    )
    bookings = affected_bookings.filter("booking.total_amount > 0").select(
        "booking_id", "booking.*"
    )
    return lookup_join(
        cancellations, bookings, "booking_id", spread_by="cancellation_id"
    ).select(
        *cancellations.columns,
        expr("total_amount IS NOT NULL AS is_matched"),
        col("total_amount").alias("total_amount_amt"),
        minutes_between("booked_at", "tsp_cancelled").alias("minutes_to_cancel"),
        expr(
            "coalesce(refund_amount_amt > total_amount, false) AS is_refund_anomaly_flag"
        ),
        col("tsp_cancelled").alias("version"),
    )


def cancellation_match_job(
    raw_bookings: DataFrame, raw_cancellations: DataFrame, output: str
) -> StreamJob:
    """Build a job that matches cancellations to their latest booking version in ``output/cancellation_matches``.

    A stream-stream join can neither wait indefinitely nor retract a match when a booking is revised. Bookings are
    therefore held in keyed state, while cancellations go to a table because one booking may have very many. Each
    batch recomputes only the affected matches and reads only their cancellation dates.
    """
    spark = raw_bookings.sparkSession
    match_table = ChangeTable(
        spark, f"{output}/cancellation_matches", "cancellation_id"
    )
    cancellation_table = ChangeTable(
        spark,
        f"{match_table.path}/cancellations",
        "cancellation_id",
        dated_by="tsp_cancelled",
    )
    cancellations = raw_cancellations.selectExpr(
        "cancellation_id",
        "booking_id",
        "cancelled_at AS tsp_cancelled",
        "refund_amount AS refund_amount_amt",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, spark)
        if not match_table.has_batch(batch_id):
            new_cancellations = batch_df.filter("days IS NULL").selectExpr(
                *cancellations.columns, "tsp_cancelled AS version"
            )
            cancellation_table.upsert_batch(
                latest_per_key(new_cancellations, cancellation_table.key, "version"),
                batch_id,
            )
            match_table.upsert_batch(
                _match_cancellations(
                    cancellation_table, batch_df.filter("days IS NOT NULL")
                ),
                batch_id,
            )

    combined_stream = cancellations.unionByName(
        _get_affected_bookings(raw_bookings, cancellations), allowMissingColumns=True
    )
    return StreamJob(combined_stream, match_table, process_batch)


def stream_booking_cancellation_match(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Match the cancellation and booking streams to detect excessive refunds and missing bookings."""
    sources, output = Sources(spark, folder), resolve_output_folder(spark, output)
    streams = run_concurrently(
        spark,
        lambda table: replay_as_stream(sources, table, output),
        ("raw_bookings", "raw_cancellations"),
    )
    return cancellation_match_job(*streams, output).drain()
