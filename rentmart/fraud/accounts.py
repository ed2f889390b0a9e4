"""Detect accounts with high booking velocity or with bookings in other users' sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rentmart.functions.numbers import total
from rentmart.models.access import open_models
from rentmart.operators.components import connected_components
from rentmart.operators.joins import lookup_join
from rentmart.sources.scratch import materialize


def find_high_velocity_days(bookings: DataFrame, min_bookings: int) -> DataFrame:
    """Return one row per identified user and day with at least ``min_bookings`` staged bookings."""
    return (
        bookings.filter("user_id IS NOT NULL")
        .groupBy("user_id", expr("date(tsp_booked) AS dt_date"))
        .agg(
            expr("count(*) AS nr_bookings"),
            expr("count(DISTINCT partner_id) AS nr_partners"),
            expr("count(DISTINCT session_id) AS nr_sessions"),
            expr("min(tsp_booked) AS first_booked_at"),
            expr("max(tsp_booked) AS last_booked_at"),
        )
        .filter(col("nr_bookings") >= min_bookings)
    )


def same_day_booking_velocity(
    spark: SparkSession, folder: str, min_bookings: int = 4
) -> DataFrame:
    """Report users who made ``min_bookings`` or more bookings in one day, which indicates chargeback risk."""
    return find_high_velocity_days(
        open_models(spark, folder)["stg_bookings"], min_bookings
    )


def find_account_links(bookings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return distinct, unordered pairs of different users where one booked in the other's session."""
    session_owners = sessions.filter("user_id IS NOT NULL").selectExpr(
        "session_id", "user_id AS host_id"
    )
    return (
        lookup_join(
            bookings.filter("user_id IS NOT NULL"),
            session_owners,
            "session_id",
            "inner",
            spread_by="booking_id",
        )
        .filter("user_id != host_id")
        .selectExpr(
            "least(user_id, host_id) AS one_user",
            "greatest(user_id, host_id) AS other_user",
        )
        .distinct()
    )


def group_linked_accounts(bookings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each linked user's degree and connected component, with the component's size and booking count."""
    edges = materialize(find_account_links(bookings, sessions))
    degrees = (
        edges.selectExpr("explode(array(one_user, other_user)) AS user_id")
        .groupBy("user_id")
        .agg(expr("count(*) AS nr_linked_users"))
    )
    booking_counts = bookings.groupBy("user_id").agg(expr("count(*) AS nr_bookings"))
    components = connected_components(edges).toDF("user_id", "group_id")
    members = materialize(
        components.join(degrees, "user_id").join(booking_counts, "user_id", "left")
    )
    group_stats = members.groupBy("group_id").agg(
        expr("count(*) AS group_size"), total("nr_bookings").alias("group_bookings")
    )
    return lookup_join(
        members, group_stats, "group_id", "inner", spread_by="user_id"
    ).select("user_id", "group_id", "group_size", "nr_linked_users", "group_bookings")


def linked_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that are directly or transitively linked by bookings in one another's sessions."""
    models = open_models(spark, folder)
    return group_linked_accounts(models["stg_bookings"], models["int_valid_sessions"])
