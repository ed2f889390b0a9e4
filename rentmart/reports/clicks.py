"""Last-click attribution of bookings to search clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc_nulls_last

from rentmart.functions.numbers import ratio
from rentmart.functions.times import micros_between
from rentmart.models.access import open_models
from rentmart.operators.asof import forward_fill

CLICK_COUNTS = {
    "nr_clicks": "count_if(NOT is_booking)",
    "nr_bookings": "count_if(is_booking)",
    "nr_credited_bookings": "count(credited)",
    "nr_converting_clicks": "count(DISTINCT credited.search_id)",
}


def attribute_bookings_to_clicks(searches: DataFrame, bookings: DataFrame) -> DataFrame:
    """Union click and booking events, with each booking's attributed click in ``credited``.

    A booking is attributed to the latest click at or before it for the same session and partner; ties go to the
    smallest ``search_id``. Forward filling avoids a many-to-many join between a session's clicks and bookings.
    """
    click_events = searches.filter("partner_id_clicked IS NOT NULL").selectExpr(
        "session_id",
        "partner_id_clicked AS partner_id",
        "tsp_searched AS happened_at",
        "struct(search_id, tsp_searched) AS click",
    )
    booking_events = bookings.selectExpr(
        "session_id", "partner_id", "tsp_booked AS happened_at", "booking_id"
    )
    events = click_events.unionByName(booking_events, allowMissingColumns=True)
    event_order = ["happened_at", desc_nulls_last("click"), "booking_id"]
    filled_events = forward_fill(
        events, ("session_id", "partner_id"), event_order, "click", "last_click"
    )
    return filled_events.selectExpr(
        "partner_id",
        "happened_at",
        "click IS NULL AS is_booking",
        "if(click IS NULL, last_click, null) AS credited",
    )


def click_conversion(
    searches: DataFrame, bookings: DataFrame, partners: DataFrame
) -> DataFrame:
    """Compute clicks, attributed bookings and time to book per partner, including partners with no activity."""
    seconds_to_book = micros_between("credited.tsp_searched", "happened_at") / 1e6
    count_exprs = (F.expr(f"{expr} AS {name}") for name, expr in CLICK_COUNTS.items())
    per_partner = (
        attribute_bookings_to_clicks(searches, bookings)
        .groupBy("partner_id")
        .agg(*count_exprs, avg(seconds_to_book).alias("avg_seconds_to_book"))
    )
    return (
        partners.join(per_partner, "partner_id", "left")
        .fillna(0, list(CLICK_COUNTS))
        .withColumn("click_conversion_rate", ratio("nr_converting_clicks", "nr_clicks"))
        .select(
            "partner_id", *CLICK_COUNTS, "click_conversion_rate", "avg_seconds_to_book"
        )
    )


def partner_click_to_booking(spark: SparkSession, folder: str) -> DataFrame:
    """Report same-session click-to-booking conversion and average time to book for every partner."""
    models = open_models(spark, folder)
    return click_conversion(
        models["int_valid_searches"], models["stg_bookings"], models["int_partners"]
    )
