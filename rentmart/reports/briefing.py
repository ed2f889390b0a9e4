"""Monthly text summaries for executive reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_number,
    format_string,
    lag,
    lit,
    try_multiply,
    when,
)

from rentmart.functions.numbers import ratio, total
from rentmart.functions.times import month_start
from rentmart.models.access import open_models
from rentmart.reports.conversion import monthly_kpis
from rentmart.sources.tables import store


def _format_percent(value: Column | str) -> Column:
    return concat(format_number(try_multiply(value, lit(100)), 1), lit("%"))


def _describe_trend(measure: str) -> Column:
    """Describe the change in ``measure`` from the previous calendar month as text."""
    month_window = Window.orderBy("month_start")
    has_previous_month = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    previous_value = when(has_previous_month, lag(measure).over(month_window))
    change = ratio(col(measure) - previous_value, F.abs(previous_value))
    direction = when(change > 0, "up").otherwise("down")
    return (
        when(change.isNull(), "with no earlier month to compare")
        .when(F.abs(change) < 0.005, "level with the month before")
        .otherwise(
            format_string(
                "%s %s on the month before", direction, _format_percent(F.abs(change))
            )
        )
    )


def _render_sentence(template: str, *values: Column) -> Column:
    """Render ``template`` with ``values``, or return null if any value is null."""
    return when(concat(*values).isNotNull(), format_string(template, *values))


def briefing_sentences(sessions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Build a text summary (``facts``) per month and ``topic`` (funnel, revenue, cancellations)."""
    monthly_revenue = bookings.groupBy(
        month_start("tsp_booked").alias("month_start")
    ).agg(
        total("gross_revenue_brl_amt").cast("double").alias("gross_brl"),
        total("commission_revenue_brl_amt").alias("commission_brl"),
        total(expr("if(is_cancelled_booking_flag = 1, total_amount_brl_amt, 0)")).alias(
            "lost_brl"
        ),
    )

    def format_integer(column: str) -> Column:
        return format_number(coalesce(column, lit(0)), 0)

    sentences_by_topic = {
        "funnel": (
            _render_sentence(
                "There were %s sessions, %s.",
                format_integer("nr_sessions"),
                _describe_trend("nr_sessions"),
            ),
            _render_sentence(
                "The conversion rate was %s, %s.",
                _format_percent("conversion_rate"),
                _describe_trend("conversion_rate"),
            ),
        ),
        "revenue": (
            _render_sentence(
                "Gross revenue was BRL %s, %s.",
                format_integer("gross_brl"),
                _describe_trend("gross_brl"),
            ),
            _render_sentence(
                "It earned BRL %s in commission.", format_integer("commission_brl")
            ),
            _render_sentence(
                "The average ticket was BRL %s.", format_number("avg_ticket_brl", 2)
            ),
        ),
        "cancellations": (
            _render_sentence(
                "%s bookings worth BRL %s were cancelled.",
                format_integer("nr_cancelled"),
                format_integer("lost_brl"),
            ),
            _render_sentence(
                "That is %s of confirmed bookings, %s.",
                _format_percent("cancellation_rate"),
                _describe_trend("cancellation_rate"),
            ),
        ),
    }
    metrics = monthly_kpis(sessions, bookings).join(
        monthly_revenue, "month_start", "left"
    )
    summaries = metrics.select(
        "month_start",
        *(
            concat_ws(" ", *sentences).alias(topic)
            for topic, sentences in sentences_by_topic.items()
        )
    )
    return summaries.unpivot("month_start", None, "topic", "facts")


def monthly_briefing(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store templated text summaries of each month's funnel, revenue and cancellation metrics."""
    models = open_models(spark, folder)
    return store(
        briefing_sentences(models["fct_sessions"], models.booking_ledger()),
        output,
        "monthly_briefing",
    )
