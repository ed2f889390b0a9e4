"""Revenue over time and by currency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rentmart.functions.numbers import MONEY_TOTAL_TYPE, ratio, total
from rentmart.functions.text import normalise_code
from rentmart.functions.times import month_start
from rentmart.models.access import open_models
from rentmart.operators.timeline import fill_gaps


def daily_trend(bookings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate the ledger by ``calendar`` day from the first booking to the last, with running totals."""
    daily_totals = bookings.groupBy(expr("date(tsp_booked) AS dt_date")).agg(
        expr("count(*) AS nr_bookings"),
        expr("count_if(is_missing_fx_rate_flag) AS nr_missing_fx"),
        total("gross_revenue_brl_amt").alias("gross_brl"),
        total("commission_revenue_brl_amt").alias("commission_brl"),
    )
    trend = fill_gaps(daily_totals, "dt_date").selectExpr(
        "*",
        "sum(gross_brl) OVER (ORDER BY dt_date ROWS 6 PRECEDING) AS gross_brl_7d",
        "sum(gross_brl) OVER (PARTITION BY trunc(dt_date, 'month') ORDER BY dt_date) AS gross_brl_mtd",
    )
    return calendar.select("dt_date", "fl_is_weekend").join(trend, "dt_date")


def revenue_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report gap-filled daily revenue in BRL, with trailing seven-day and month-to-date totals."""
    models = open_models(spark, folder)
    return daily_trend(models.booking_ledger(), models["dim_dates"])


def currency_mix(bookings: DataFrame) -> DataFrame:
    """Aggregate the ledger's gross revenue by month and currency, with each currency's share of the monthly BRL total."""
    gross_amount = F.sum("gross_revenue_amt")
    unconverted_amount = expr("sum(if(is_missing_fx_rate_flag, gross_revenue_amt, 0))")
    gross_brl = total("gross_revenue_brl_amt")
    return (
        bookings.filter("is_gross_booking_flag = 1")
        .groupBy(
            month_start("tsp_booked").alias("month_start"),
            normalise_code("currency_code").alias("currency"),
        )
        .agg(
            expr("count(*) AS nr_bookings"),
            gross_amount.cast(MONEY_TOTAL_TYPE).alias("gross_amt"),
            expr("count_if(is_missing_fx_rate_flag) AS nr_missing_fx"),
            unconverted_amount.cast(MONEY_TOTAL_TYPE).alias("unconverted_amt"),
            gross_brl.alias("gross_brl"),
            ratio(gross_brl, gross_amount - unconverted_amount).alias("effective_rate"),
        )
        .withColumn(
            "share_of_month",
            ratio(
                "gross_brl", F.sum("gross_brl").over(Window.partitionBy("month_start"))
            ),
        )
    )


def revenue_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly gross revenue per currency, with the effective exchange rate and the unconverted amount."""
    return currency_mix(open_models(spark, folder).booking_ledger())
