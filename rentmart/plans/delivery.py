"""Delivery of the marts as plain Parquet folders that dashboards can read without this library.

Each new version is written to a staging folder and then renamed into place, so readers never see a partial write.
The previous version is kept as a backup rather than deleted. The destination file system must support atomic folder
renames, and a reader that lists a folder between the two renames must retry.
"""

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, struct

from rentmart.functions.compact import get_id_columns, encode_ids
from rentmart.functions.numbers import BRL_AMOUNT_TYPE, total
from rentmart.models import funnel
from rentmart.models.catalog import MODELS, select_models
from rentmart.models.dimensions import require_no_contact_columns
from rentmart.models.rules import NEXT_RUN_TIME
from rentmart.operators.frames import union_all
from rentmart.plans.publish import MARTS, get_area_table
from rentmart.plans.warehouse import CONTROL_AMOUNTS, Warehouse, open_or_build_warehouse
from rentmart.session import run_concurrently
from rentmart.sources.files import Location
from rentmart.sources.raw import Sources
from rentmart.sources.retention import DEFAULT_DESTINATION, TRASH_FOLDER
from rentmart.sources.scratch import materialize
from rentmart.sources.tables import COMPRESSION, Table

# Marker file that records the delivered version. Parquet readers skip names that start with an underscore.
DELIVERY_MARKER = "_DELIVERED"

MART_KEYS = {
    "dim_dates": ("dt_date",),
    "dim_users": ("user_id",),
    "dim_partners": ("partner_id",),
    "fct_bookings": ("booking_id",),
    "fct_sessions": ("session_id",),
    "mart_funnel": funnel.GRAIN,
}


def deliver_table(table: Table, name: str, destination: str) -> None:
    """Replace ``destination/name`` with the current version of the mart, unless it is already up to date."""
    spark, commit = table.spark, table.current()
    version = hashlib.sha256(str((commit.schema, commit.folders)).encode()).hexdigest()
    folder = Location(spark, f"{destination}/{name}")
    marker = Location(spark, f"{destination}/{name}/{DELIVERY_MARKER}")
    if folder.exists() and not marker.exists():
        raise FileExistsError(
            f"{folder.uri} holds something other than an earlier delivery"
        )
    if folder.exists() and marker.read_text() == version:
        return

    staging_path = f"{destination}/{TRASH_FOLDER}/{name}-{uuid.uuid4().hex}"
    df = require_no_contact_columns(table.read(commit), name)
    partitions = MODELS[name].partitions
    # A partitioned write of an empty table produces no data files, so the schema would be lost.
    if commit.folders and partitions and not partitions.expression:
        # Each stored file holds a single date, so no shuffle is needed to keep the file count low.
        df.write.partitionBy(partitions.column).parquet(
            staging_path, compression=COMPRESSION
        )
    else:
        df.write.parquet(staging_path, compression=COMPRESSION)
    Location(spark, f"{staging_path}/{DELIVERY_MARKER}").create_text(version)

    backup = Location(spark, f"{staging_path}-replaced")
    if folder.exists():
        folder.move_to(backup)
    try:
        Location(spark, staging_path).move_to(folder)
    finally:
        if backup.exists() and not folder.exists():
            backup.move_to(folder)


def deliver_marts(
    warehouse: Warehouse,
    destination: str,
    select: Sequence[str] = (),
    published: bool = False,
) -> DataFrame:
    """Deliver the latest built (or ``published``) version of the selected marts, and read each one back.

    Returns one row per delivered model with ``row_count``, ``distinct_keys`` and, where applicable, ``amount_brl``.
    """
    if not published and not warehouse.is_settled():
        raise RuntimeError("the last run has not finished; nothing was delivered")
    mart_names = [name for name in select_models(select) if name in MARTS]
    tables = {
        name: (
            get_area_table(warehouse, "published", name)
            if published
            else warehouse.table(name)
        )
        for name in mart_names
    }
    available_marts = [name for name in mart_names if tables[name].exists()]
    if not available_marts:
        raise FileNotFoundError(
            f"{warehouse.root} has none of the selected marts to deliver"
        )

    def deliver_and_summarize(name: str) -> DataFrame:
        deliver_table(tables[name], name, destination.rstrip("/"))
        distinct_keys = (
            count_distinct(struct(*MART_KEYS[name])) if name in MART_KEYS else lit(None)
        )
        amount = total(CONTROL_AMOUNTS[name]) if name in CONTROL_AMOUNTS else lit(None)
        delivered_df = require_no_contact_columns(
            warehouse.spark.read.parquet(f"{destination}/{name}"), name
        )
        return encode_ids(delivered_df, get_id_columns(delivered_df)).agg(
            lit(name).alias("model"),
            count("*").alias("row_count"),
            distinct_keys.cast("bigint").alias("distinct_keys"),
            amount.cast(BRL_AMOUNT_TYPE).alias("amount_brl"),
        )

    return materialize(
        union_all(
            run_concurrently(warehouse.spark, deliver_and_summarize, available_marts)
        )
    )


def consumer_mart_delivery(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    destination: str | None = None,
    select: Sequence[str] = (),
) -> DataFrame:
    """Deliver the dimensions, facts and funnel mart as plain Parquet tables, each at a stable path.

    If ``folder`` is a warehouse, it is delivered as is. If it holds source tables, a warehouse is built in ``output``
    and delivered, then updated with the daily load and delivered again. ``destination`` defaults to ``consumers`` under
    ``output``, or else under the warehouse root. Returns metrics from reading the files back after each delivery.
    """
    is_warehouse = Warehouse(spark, folder).exists()
    warehouse = open_or_build_warehouse(spark, folder, output)
    destination = destination or f"{output or warehouse.root}/{DEFAULT_DESTINATION}"
    summaries = [deliver_marts(warehouse, destination, select)]
    if not is_warehouse:
        warehouse.run(Sources(spark, folder).after_load(), NEXT_RUN_TIME)
        summaries.append(deliver_marts(warehouse, destination, select))
    return union_all(
        df.selectExpr(f"{delivery_no} AS delivery", "*")
        for delivery_no, df in enumerate(summaries, start=1)
    )
