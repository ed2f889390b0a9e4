"""Anomaly detection for the prices shown in searches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp

from rentmart.functions.times import timestamp_literal, start_of_day
from rentmart.learning.linear import log_bucket_expr, predict_value
from rentmart.learning.quality import report_model_metrics
from rentmart.models.access import open_models
from rentmart.sources.scratch import resolve_output_folder
from rentmart.sources.tables import store

PRICE_FEATURES = {
    "place": "trim(pickup_location_name)",
    "category": "car_category_name",
    "season": "month(dt_pickup)",
    "lead_days": log_bucket_expr("datediff(dt_pickup, date(tsp_searched))", 2),
    "rental_days": log_bucket_expr("datediff(dt_dropoff, dt_pickup)", 2),
}


def predict_prices(
    training_searches: DataFrame, holdout_searches: DataFrame, factor: float
) -> DataFrame:
    """Predict the expected price of each holdout search and flag anomalies. Only positive prices are included.

    The model is log-linear: location, category, season, lead time and rental length each have a multiplicative
    effect on the price.
    """
    training, holdout = (
        searches.filter("price_shown_amt > 0")
        for searches in (training_searches, holdout_searches)
    )
    expected_price = exp("log_price")
    is_in_range = col("price_shown_amt").between(
        expected_price / factor, expected_price * factor
    )
    return predict_value(
        training, holdout, PRICE_FEATURES, "ln(price_shown_amt)", "log_price"
    ).select(
        "search_id",
        "price_shown_amt",
        expected_price.alias("expected_price"),
        (~is_in_range).alias("is_anomaly"),
    )


def search_price_anomalies(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: date = date(2025, 3, 1),
    factor: float = 3.0,
) -> DataFrame:
    """Predict search prices from ``cutoff`` onwards and flag shown prices over ``factor`` times higher or lower."""
    models = open_models(spark, folder)
    output = resolve_output_folder(spark, output)
    start = start_of_day(cutoff)
    is_holdout = col("tsp_searched") >= timestamp_literal(start)
    holdout = models.since("raw_searches", start)["stg_searches"].filter(is_holdout)
    scores = store(
        predict_prices(models["stg_searches"].filter(~is_holdout), holdout, factor),
        output,
        "search_prices",
    )
    metrics = scores.selectExpr(
        "count(*) AS nr_rows",
        "count_if(is_anomaly) AS nr_anomalies",
        "percentile_approx(abs(ln(price_shown_amt / expected_price)), 0.5) AS median_log_error",
    )
    report_model_metrics(metrics, output, "search_prices")
    return scores
