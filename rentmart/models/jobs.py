"""Jobs that each build a single model from the source tables in ``folder``.

Staging models are views and write nothing. The other jobs overwrite their table under ``output`` and return it.
To build multiple models and reuse intermediate results, use :class:`rentmart.plans.warehouse.Warehouse`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rentmart.models.access import open_models
from rentmart.models.catalog import MODELS
from rentmart.models.dimensions import require_no_contact_columns
from rentmart.sources.scratch import resolve_output_folder
from rentmart.sources.tables import Table


def build_table(
    spark: SparkSession,
    folder: str,
    model_name: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Compute a model from its inputs, overwrite its table and read it back."""
    model = MODELS[model_name]
    models = open_models(spark, folder, run_time)
    df = (
        models.derive(model_name)
        if models.is_stored(model_name)
        else models[model_name]
    )
    return (
        Table(spark, model.path(resolve_output_folder(spark, output)), model.partitions)
        .replace(df)
        .read()
    )


def stg_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each partner, with normalised case."""
    return open_models(spark, folder)["stg_partners"]


def stg_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated non-bot sessions, with missing UTM tags filled."""
    return open_models(spark, folder)["stg_sessions"]


def stg_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated searches with normalised location names, excluding those with inverted rental dates."""
    return open_models(spark, folder)["stg_searches"]


def stg_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each booking, if it has a positive amount."""
    return open_models(spark, folder)["stg_bookings"]


def stg_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each cancellation, with missing reasons and statuses filled."""
    return open_models(spark, folder)["stg_cancellations"]


def int_partners(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build partners with an active flag, valid-commission flag and commission tier."""
    return build_table(spark, folder, "int_partners", output)


def int_valid_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build sessions with their duration and flags for anonymous users and durations within 24 hours."""
    return build_table(spark, folder, "int_valid_sessions", output)


def int_valid_searches(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build searches with their trailing five-minute count, excluding bots and clicks on unknown partners."""
    return build_table(spark, folder, "int_valid_searches", output)


def int_valid_bookings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build bookings with valid dates and an active partner, converted to BRL at the last known rate."""
    return build_table(spark, folder, "int_valid_bookings", output)


def int_cancellations(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build cancellations joined to their bookings, flagging excessive refunds and late cancellations."""
    return build_table(spark, folder, "int_cancellations", output)


def dim_exchange_rates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the exchange rate dimension with typed columns and upper-case currency codes."""
    return build_table(spark, folder, "dim_exchange_rates", output)


def dim_users(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build the user dimension with first-touch attribution: first session, channel, device and country."""
    return build_table(spark, folder, "dim_users", output)


def dim_partners(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the partner dimension, then validate that the written table has no contact columns."""
    return require_no_contact_columns(
        build_table(spark, folder, "dim_partners", output), "dim_partners"
    )


def fct_bookings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the booking fact: valid bookings with session, partner, cancellation, and gross and commission revenue."""
    return build_table(spark, folder, "fct_bookings", output)


def fct_sessions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build the session fact with search, booking and conversion metrics, closing sessions expired by ``run_time``."""
    return build_table(spark, folder, "fct_sessions", output, run_time)


def mart_funnel(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the daily funnel by channel, device and country, with volumes, revenue and conversion rates."""
    return build_table(spark, folder, "mart_funnel", output)
