"""Conversion funnel reports, from session to search to booking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from rentmart.functions.numbers import ratio, rounded_ratio
from rentmart.functions.times import month_start
from rentmart.models.access import open_models
from rentmart.sources.exports import export_csv
from rentmart.sources.scratch import materialize

# Maps each conversion rate to its (numerator, denominator) funnel stages.
CONVERSION_STEPS = {
    "session_to_search": ("sessions_with_search", "sessions"),
    "search_to_booking": ("sessions_with_booking", "sessions_with_search"),
    "session_to_booking": ("sessions_with_booking", "sessions"),
}

# Maps each cube dimension to the bit set in the ``rolled_up`` grouping ID when it is aggregated away.
CUBE_DIMENSIONS = {
    "month_start": 8,
    "channel_name": 4,
    "device_type": 2,
    "country_code": 1,
}

# Maps each additive cube measure to the per-session expression to sum.
CUBE_MEASURES = {
    "nr_sessions": "1",
    "nr_sessions_with_search": "has_search_flag",
    "nr_converted_sessions": "is_converted_session",
    "total_revenue_amt": "total_revenue_amt",
}

# Target number of (user, dimensions) combinations per cube task. Each one expands into 16 grouping sets.
COMBINATIONS_PER_TASK = 25_000


def conversion_rates(sessions: DataFrame, *group_columns: str) -> DataFrame:
    """Compute funnel stage counts (session, search, confirmed booking) and conversion rates by ``group_columns``."""
    stage_counts = sessions.groupBy(*group_columns).agg(
        F.expr("count(*) AS sessions"),
        F.expr("sum(has_search_flag) AS sessions_with_search"),
        F.expr("sum(has_valid_booking_flag) AS sessions_with_booking"),
    )
    return stage_counts.withColumns(
        {
            name: rounded_ratio(*step, places=4).cast("decimal(18, 4)")
            for name, step in CONVERSION_STEPS.items()
        }
    )


def conversion_by_country_device(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export conversion rates from session to search to confirmed booking per country and device as CSV."""
    rates = conversion_rates(
        open_models(spark, folder)["fct_sessions"], "country_code", "device_type"
    )
    return export_csv(
        rates,
        output,
        "conversion_by_country_device",
        desc("sessions"),
        "country_code",
        "device_type",
    )


def monthly_kpis(sessions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute the monthly business glossary KPIs from the session fact table and the booking ledger."""
    session_rows = sessions.select(
        month_start("dt_session").alias("month_start"), "has_valid_booking_flag"
    )
    booking_rows = bookings.select(
        month_start("tsp_booked").alias("month_start"),
        "is_gross_booking_flag",
        "is_cancelled_booking_flag",
        F.expr("if(is_gross_booking_flag = 1, total_amount_brl_amt, null) AS ticket"),
    )
    nr_sessions = count("has_valid_booking_flag")
    nr_converted = F.expr("count_if(has_valid_booking_flag = 1)")
    nr_confirmed = F.expr("count_if(is_gross_booking_flag = 1)")
    nr_cancelled = F.expr("count_if(is_cancelled_booking_flag = 1)")
    return (
        session_rows.unionByName(booking_rows, allowMissingColumns=True)
        .groupBy("month_start")
        .agg(
            nr_sessions.alias("nr_sessions"),
            nr_converted.alias("nr_converted_sessions"),
            ratio(nr_converted, nr_sessions).alias("conversion_rate"),
            nr_confirmed.alias("nr_confirmed"),
            nr_cancelled.alias("nr_cancelled"),
            ratio(nr_cancelled, nr_confirmed).alias("cancellation_rate"),
            ratio(F.sum("ticket"), count("ticket")).alias("avg_ticket_brl"),
        )
    )


def glossary_kpis_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly conversion rate, average ticket and cancellation rate as defined in the business glossary.

    The glossary defines the cancellation rate as cancelled over confirmed bookings, so it can exceed 1.
    """
    models = open_models(spark, folder)
    return monthly_kpis(models["fct_sessions"], models.booking_ledger())


def build_funnel_cube(sessions: DataFrame) -> DataFrame:
    """Aggregate the session fact table over all 16 grouping sets of the cube, with exact distinct user counts.

    A plain cube with a distinct count would shuffle every session 16 times. Instead, sessions are pre-aggregated
    and repartitioned by user, so each user is expanded into all 16 grouping sets within a single task.
    The partition count is derived from a row count because Spark would size partitions before the explode.
    """
    pre_aggregated = materialize(
        sessions.withColumn("month_start", month_start("dt_session"))
        .groupBy("user_id", *CUBE_DIMENSIONS)
        .agg(
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in CUBE_MEASURES.items())
        )
    )
    num_partitions = pre_aggregated.count() // COMBINATIONS_PER_TASK + 1
    sum_exprs = [F.sum(name).alias(name) for name in CUBE_MEASURES]
    dimension_exprs = (
        f"if(rolled_up & {bit} = 0, {name}, null) AS {name}"
        for name, bit in CUBE_DIMENSIONS.items()
    )
    per_user = (
        pre_aggregated.repartition(
            max(num_partitions, sessions.sparkSession.sparkContext.defaultParallelism),
            "user_id",
        )
        .selectExpr(
            "*", f"explode(sequence(0, {sum(CUBE_DIMENSIONS.values())})) AS rolled_up"
        )
        .selectExpr("user_id", "rolled_up", *dimension_exprs, *CUBE_MEASURES)
        .groupBy("user_id", "rolled_up", *CUBE_DIMENSIONS)
        .agg(*sum_exprs)
    )
    return (
        per_user.groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(sum_exprs[0], count("user_id").alias("nr_users"), *sum_exprs[1:])
        .withColumn("conversion_rate", ratio("nr_converted_sessions", "nr_sessions"))
    )


def funnel_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Report funnel metrics by month, channel, device and country, with distinct users and all subtotals.

    The ``rolled_up`` grouping ID distinguishes a subtotal from a null channel.
    """
    return build_funnel_cube(open_models(spark, folder)["fct_sessions"])
