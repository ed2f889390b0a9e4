"""Maintain the booking fact table from a stream of bookings."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, struct

from rentmart.models import facts, intermediate, staging
from rentmart.models.access import Models, open_models, get_run_journal
from rentmart.operators.frames import union_all
from rentmart.session import run_concurrently
from rentmart.sources.files import Location
from rentmart.sources.scratch import (
    materialize,
    resolve_output_folder,
    temporary_scratch,
)
from rentmart.streaming.changes import ChangeTable
from rentmart.streaming.feeds import (
    write_atomically,
    replay_as_stream,
    read_parquet_stream,
)
from rentmart.streaming.job import StreamJob

ALL_FILES = 2**31 - 1


def _lookup_version(static_models: Models) -> str:
    """Return a hash that changes whenever the static sessions or cancellations may have changed."""
    fingerprints = static_models.sources.fingerprints(
        ["raw_sessions", "raw_cancellations"]
    )
    last_run = (
        static_models.warehouse
        and get_run_journal(static_models.spark, static_models.warehouse).last()
    )
    return hashlib.sha256(str((fingerprints, last_run)).encode()).hexdigest()[:16]


def _build_lookup_stream(static_models: Models, inbox: str) -> DataFrame:
    """Build a stream that emits each ``session`` and each booking's ``cancellation`` by ``key`` in one micro-batch.

    A new snapshot is emitted only when the inputs change. It has a higher ``rank`` and includes tombstones at an
    intermediate rank for the previous snapshot's keys, which clears the values of keys that no longer exist.
    """
    spark = static_models.spark
    session_expr = (
        "struct(session_id, channel_name, device_type, country_code) AS session"
    )
    cancellations = facts.get_latest_cancellations(static_models["stg_cancellations"])
    snapshots = [
        name for name in Location(spark, inbox).names() if name.startswith("edition-")
    ]
    rank = 2 * len(snapshots) + 1
    version = _lookup_version(static_models)
    dfs = [
        static_models["int_valid_sessions"].selectExpr(
            "session_id AS key", f"{rank} AS rank", session_expr
        ),
        cancellations.selectExpr(
            "booking_id AS key", f"{rank} AS rank", "struct(*) AS cancellation"
        ),
    ]
    if snapshots:
        previous_df = spark.read.parquet(f"{inbox}/{snapshots[-1]}").filter(
            f"rank = {rank - 2}"
        )
        dfs.append(previous_df.selectExpr("key", f"{rank - 1} AS rank"))
    snapshot_df = union_all(dfs, fill_missing=True)
    if not snapshots or not snapshots[-1].endswith(version):
        write_atomically(snapshot_df, f"{inbox}/edition-{len(snapshots):06d}-{version}")
    return read_parquet_stream(
        spark, f"{inbox}/edition-*", snapshot_df.schema.toNullable(), ALL_FILES
    )


def _with_lookups(raw_bookings: DataFrame, lookups: DataFrame) -> DataFrame:
    """Union each micro-batch's ``booking`` rows with the ``lookups`` they reference, fetched from keyed state."""
    lookup_keys = raw_bookings.selectExpr(
        "explode(array(session_id, booking_id)) AS key", "0 AS rank"
    )
    lookup_results = (
        lookups.unionByName(lookup_keys, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            expr("min(rank) = 0 AS is_asked"),
            *(
                F.max(struct("rank", name))[name].alias(name)
                for name in ("session", "cancellation")
            ),
        )
        .filter("is_asked")
        .select("session", "cancellation")
    )
    return raw_bookings.selectExpr("struct(*) AS booking").unionByName(
        lookup_results, allowMissingColumns=True
    )


def booking_fact_job(
    raw_bookings: DataFrame, static_models: Models, output: str
) -> StreamJob:
    """Build a job that maintains ``output/live_bookings`` as the booking fact table of all rows seen so far.

    Each micro-batch reuses the batch models' transformations. Partners, sessions, cancellations and rates come from
    ``static_models`` as of job start. Sessions and cancellations are held in keyed state, so each micro-batch uses
    key lookups instead of a scan. A booking whose latest version is invalid is deleted.
    """
    spark = raw_bookings.sparkSession
    table = ChangeTable(spark, f"{output}/live_bookings", "booking_id")
    partners, rates = run_concurrently(
        spark, static_models.reusable, ("int_partners", "dim_exchange_rates")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch, spark)
        if table.has_batch(batch_id):
            return
        bookings, sessions, cancellations = (
            batch.filter(isnotnull(col)).select(f"{col}.*") for col in batch.columns
        )
        latest = materialize(staging.get_latest_bookings(bookings))
        staged = latest.filter(staging.HAS_POSITIVE_AMOUNT)
        fact = facts.booking_fact(
            intermediate.valid_bookings(staged, partners, rates),
            partners,
            sessions,
            intermediate.tie_cancellations(cancellations, staged),
        )
        changes = latest.selectExpr("booking_id", "tsp_booked AS version").join(
            fact, "booking_id", "left"
        )
        table.upsert_batch(
            changes.selectExpr("*", "tsp_booked IS NULL AS is_removed"), batch_id
        )

    return StreamJob(
        _with_lookups(
            raw_bookings,
            _build_lookup_stream(static_models, f"{output}/inbox/booking_lookups"),
        ),
        table,
        process_batch,
    )


@temporary_scratch()
def stream_fct_bookings_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the raw bookings stream into the booking fact table, accepting arbitrarily late changes."""
    models = open_models(spark, folder)
    output = resolve_output_folder(spark, output)
    return booking_fact_job(
        replay_as_stream(models.sources, "raw_bookings", output), models, output
    ).drain()
