"""Time series with one row per day or month.

The window functions here run over an entire series. This is safe at any data volume, because each series is already
aggregated to a daily or monthly grain.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    expr,
    inline,
    lead,
    struct,
)

from rentmart.operators.skew import nr_tasks

# Date ranges are split into chunks of this many days, so they can be exploded in parallel.
CHUNK_DAYS = 2048


def explode_date_range(spans_df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each row into one per ``dt_date`` from ``start_col`` to ``end_col`` inclusive, dropping both columns."""
    chunks_df = spans_df.withColumn(
        start_col,
        expr(f"explode(sequence({start_col}, {end_col}, INTERVAL {CHUNK_DAYS} DAYS))"),
    )
    days = expr(
        f"explode(sequence({start_col}, least({end_col}, {start_col} + {CHUNK_DAYS - 1})))"
    )
    return (
        chunks_df.repartition(nr_tasks(spans_df), start_col, end_col)
        .withColumn("dt_date", days)
        .drop(start_col, end_col)
    )


def fill_gaps(
    series_df: DataFrame,
    period_col: str,
    step: str = "day",
    by: Sequence[str] = (),
    through: str | None = None,
) -> DataFrame:
    """Add the missing days (or months) between the first and last period, with all measures set to 0.

    If ``by`` is given, each group is filled as a separate series. If ``through`` is given, the series is extended to
    the period in that column, which is then dropped.
    """
    interval = f"INTERVAL 1 {step}"
    measures = [
        name for name in series_df.columns if name not in (*by, period_col, through)
    ]
    return (
        series_df.withColumn(
            "_next", lead(period_col).over(Window.partitionBy(*by).orderBy(period_col))
        )
        .selectExpr(
            "*",
            f"coalesce(date(_next - {interval}), {through or period_col}) AS _until",
        )
        .selectExpr(
            "*",
            f"posexplode(sequence({period_col}, _until, {interval})) AS (_offset, _period)",
        )
        .selectExpr(
            *by,
            f"_period AS {period_col}",
            *(f"if(_offset = 0, {name}, 0) AS {name}" for name in measures),
        )
    )


def trim_series(series_df: DataFrame, period_col: str, condition: str) -> DataFrame:
    """Drop the leading and trailing periods that do not meet ``condition``."""
    matching_period = f"if({condition}, {period_col}, null)"
    in_range = f"{period_col} BETWEEN min({matching_period}) OVER () AND max({matching_period}) OVER ()"
    return (
        series_df.withColumn("_inside", expr(in_range))
        .filter("_inside")
        .drop("_inside")
    )


def sum_active_spans_by_day(
    spans_df: DataFrame,
    start_col: str,
    end_col: str,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum ``measures`` over the spans active on each ``dt_date``, optionally grouped by the ``by`` columns.

    A span is active from ``start_col`` (inclusive) to ``end_col`` (exclusive), or open-ended if ``end_col`` is null.
    Regardless of its length, it produces two delta rows: a positive one at its start and a negative one at its end.
    The days between changes are filled in last, in parallel.
    """
    start_delta = struct(
        col(start_col).alias("dt_date"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    end_delta = struct(
        col(end_col).alias("dt_date"),
        *((-measure).alias(name) for name, measure in measures.items()),
    )
    deltas_df = (
        spans_df.select(*by, inline(array(start_delta, end_delta)))
        .filter("dt_date IS NOT NULL")
        .groupBy(*by, "dt_date")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    date_window = Window.partitionBy(*by).orderBy("dt_date")
    running_totals_df = deltas_df.select(
        *by,
        col("dt_date").alias("_first"),
        coalesce(date_sub(lead("dt_date").over(date_window), 1), "dt_date").alias(
            "_last"
        ),
        *(F.sum(name).over(date_window).alias(name) for name in measures),
    )
    return explode_date_range(running_totals_df, "_first", "_last").select(
        *by, "dt_date", *measures
    )
