"""Detect booking amount outliers using per-currency statistics instead of one fixed threshold."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, expr, lit, ln, unix_date

from rentmart.functions.numbers import Z_TOLERANCE, outlier_flag, ratio
from rentmart.functions.text import normalise_code
from rentmart.models.access import open_models
from rentmart.operators.frames import union_all
from rentmart.operators.joins import lookup_join, materialize_unless_small
from rentmart.sources.scratch import materialize


def select_booking_amounts(bookings: DataFrame) -> DataFrame:
    """Select the ID, normalised currency, amount and date of each staged booking."""
    currency = normalise_code("currency_code").alias("currency")
    return bookings.select(
        "booking_id", currency, "total_amount_amt", expr("date(tsp_booked) AS dt_date")
    )


def compute_daily_baselines(amounts: DataFrame, days: int) -> DataFrame:
    """Compute the count, mean and standard deviation of amounts over the preceding ``days``, per currency and date.

    Bookings are pre-aggregated into daily moments, which are then pooled around the window mean.
    A window over individual bookings would sort all rows for a currency in a single task.
    """
    daily_stats = amounts.groupBy("currency", "dt_date").agg(
        expr("count(*) AS n"),
        expr("sum(total_amount_amt) AS total"),
        expr("var_pop(total_amount_amt) AS variance"),
        expr("min(total_amount_amt) AS lowest"),
        expr("max(total_amount_amt) AS highest"),
    )
    window = (
        Window.partitionBy("currency")
        .orderBy(unix_date("dt_date"))
        .rangeBetween(-days, -1)
    )
    sum_of_squares = "aggregate(moments, 0D, (sum, day) -> sum + day.n * (day.variance + pow(day.mean - baseline_mean, 2)))"
    return daily_stats.select(
        "currency",
        "dt_date",
        coalesce(F.sum("n").over(window), lit(0)).alias("baseline_count"),
        ratio(F.sum("total").over(window), F.sum("n").over(window)).alias(
            "baseline_mean"
        ),
        (F.min("lowest").over(window) < F.max("highest").over(window)).alias("varies"),
        collect_list(expr("struct(n, double(total) / n AS mean, variance)"))
        .over(window)
        .alias("moments"),
    ).selectExpr(
        "* EXCEPT (varies, moments)",
        f"CASE varies WHEN true THEN sqrt({sum_of_squares} / baseline_count) WHEN false THEN 0 END AS baseline_std",
    )


def compute_rolling_z_scores(
    amounts: DataFrame, days: int, deviations: float
) -> DataFrame:
    """Add a baseline, z-score and outlier flag to each amount. The z-score is null for an empty or constant baseline."""
    baselines = materialize_unless_small(compute_daily_baselines(amounts, days))
    return (
        lookup_join(amounts, baselines, ["currency", "dt_date"], spread_by="booking_id")
        .select(
            "booking_id",
            "currency",
            "total_amount_amt",
            "baseline_count",
            "baseline_mean",
            "baseline_std",
        )
        .withColumn(
            "z_score", ratio(expr("total_amount_amt - baseline_mean"), "baseline_std")
        )
        .withColumn("is_outlier_flag", outlier_flag("z_score", deviations))
    )


def booking_amount_rolling_zscore(
    spark: SparkSession, folder: str, days: int = 30, deviations: float = 2.0
) -> DataFrame:
    """Score each booking amount against bookings in the same currency over the preceding ``days``."""
    return compute_rolling_z_scores(
        select_booking_amounts(open_models(spark, folder)["stg_bookings"]),
        days,
        deviations,
    )


def _update_clipping_bounds(
    counts: DataFrame, bounds: DataFrame, deviations: float
) -> DataFrame:
    """Run one sigma-clipping iteration and return new bounds for the currencies that still have outliers.

    Log amounts are centred on the previous mean to keep the weighted variance numerically stable.
    """
    inliers = lookup_join(
        counts,
        bounds,
        "currency",
        "inner",
        spread_by="log",
        when=expr("log BETWEEN low AND high"),
    )
    moments = inliers.groupBy(
        "currency", "low", "high", "mean", "removed_in_round"
    ).agg(
        expr("sum(n * (log - mean)) / sum(n) AS shift"),
        expr("sum(n * pow(log - mean, 2)) / sum(n) AS square"),
        expr("min(log) AS lowest"),
        expr("max(log) AS highest"),
    )
    updated_stats = {
        "mean": expr("mean + shift"),
        "std": expr("sqrt(greatest(square - shift * shift, 0))"),
    }
    margin = f"{deviations + Z_TOLERANCE}D * std"
    return (
        moments.withColumns(updated_stats)
        .filter(
            f"lowest < highest AND std > 0 AND (lowest < mean - {margin} OR highest > mean + {margin})"
        )
        .selectExpr(
            "currency",
            "removed_in_round + 1 AS removed_in_round",
            "mean",
            "std",
            "low AS previous_low",
            "high AS previous_high",
            f"greatest(low, mean - {margin}) AS low",
            f"least(high, mean + {margin}) AS high",
        )
    )


def find_sigma_clipped_outliers(amounts: DataFrame, deviations: float) -> DataFrame:
    """Sigma-clip log amounts per currency until convergence and return the clipped bookings.

    A currency's inliers always form one contiguous range, so each iteration reads only the counts per
    distinct amount and writes one row per currency.
    """
    log_amounts = amounts.withColumn("log", ln("total_amount_amt"))
    counts = materialize(
        log_amounts.groupBy("currency", "log").agg(expr("count(*) AS n"))
    )
    initial_bounds = counts.groupBy("currency").agg(
        expr("0 AS removed_in_round"),
        expr("sum(n * log) / sum(n) AS mean"),
        expr("min(log) AS low"),
        expr("max(log) AS high"),
    )
    bounds = [
        materialize(
            _update_clipping_bounds(
                counts, materialize_unless_small(initial_bounds), deviations
            )
        )
    ]
    while not bounds[-1].isEmpty():
        bounds.append(
            materialize(_update_clipping_bounds(counts, bounds[-1], deviations))
        )
    is_clipped = expr(
        "log BETWEEN previous_low AND previous_high AND log NOT BETWEEN low AND high"
    )
    return lookup_join(
        log_amounts,
        union_all(bounds),
        "currency",
        "inner",
        spread_by="booking_id",
        when=is_clipped,
    ).selectExpr(
        "booking_id",
        "currency",
        "total_amount_amt",
        "removed_in_round",
        "(log - mean) / std AS z_score",
    )


def booking_amount_sigma_clipping(
    spark: SparkSession, folder: str, deviations: float = 3.0
) -> DataFrame:
    """Report amount outliers per currency, clipping iteratively so extreme outliers do not mask milder ones."""
    return find_sigma_clipped_outliers(
        select_booking_amounts(open_models(spark, folder)["stg_bookings"]), deviations
    )
