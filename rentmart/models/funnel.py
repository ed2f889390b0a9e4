"""The daily funnel mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rentmart.functions.numbers import ratio

GRAIN = ("dt_date", "channel_name", "device_type", "country_code")


def daily_funnel(sessions: DataFrame) -> DataFrame:
    """Aggregate the session fact into volumes, revenue and conversion rates by day, channel, device and country."""
    volumes = (
        sessions.withColumnRenamed("dt_session", "dt_date")
        .groupBy(*GRAIN)
        .agg(
            expr("count(*) AS nr_sessions"),
            expr("sum(has_search_flag) AS nr_sessions_with_search"),
            expr("sum(nr_searches) AS nr_total_searches"),
            expr("sum(has_booking_flag) AS nr_sessions_with_booking"),
            expr("sum(has_valid_booking_flag) AS nr_sessions_with_valid_booking"),
            expr("sum(total_revenue_amt) AS total_revenue_amt"),
            expr("avg(nr_searches) AS avg_searches_per_session"),
            expr("count_if(engagement_level = 'high') AS nr_high_engagement_sessions"),
        )
    )
    return volumes.withColumns(
        {
            "search_rate": ratio("nr_sessions_with_search", "nr_sessions"),
            "booking_rate": ratio("nr_sessions_with_booking", "nr_sessions"),
            "search_to_booking_rate": ratio(
                "nr_sessions_with_booking", "nr_sessions_with_search"
            ),
            "revenue_per_session": ratio("total_revenue_amt", "nr_sessions"),
            "avg_ticket": ratio("total_revenue_amt", "nr_sessions_with_booking"),
        }
    )
