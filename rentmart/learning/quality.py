"""Model evaluation metrics for the holdout period."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from rentmart.functions.numbers import ratio
from rentmart.operators.ranks import rank_table
from rentmart.sources.tables import store

log = logging.getLogger(__name__)


def evaluate_classifier(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the row count, the actual and predicted positive rates, and the exact ROC AUC."""
    outcomes = predictions.selectExpr(
        "0 AS whole",
        f"int({label_col}) AS outcome",
        f"{probability_col} AS probability",
    )
    positive_counts = outcomes.groupBy("probability").agg(
        expr("sum(outcome) AS nr_ones")
    )
    nr_positives = expr("double(sum(nr_ones))")
    nr_rows = F.sum("nr_equal")
    mann_whitney_u = (
        expr("sum(nr_ones * (nr_below + nr_equal / 2))")
        - nr_positives * nr_positives / 2
    )
    return (
        rank_table(outcomes, "whole", "probability")
        .join(positive_counts, "probability")
        .agg(
            coalesce(nr_rows, lit(0)).alias("nr_rows"),
            ratio(nr_positives, nr_rows).alias("actual_share"),
            ratio(expr("sum(nr_equal * probability)"), nr_rows).alias(
                "predicted_share"
            ),
            ratio(mann_whitney_u, nr_positives * (nr_rows - nr_positives)).alias(
                "area_under_roc"
            ),
        )
    )


def report_model_metrics(metrics: DataFrame, output: str, model_name: str) -> None:
    """Store and log a model's single row of evaluation metrics."""
    log.info(
        "%s: %s",
        model_name,
        store(metrics, output, f"{model_name}_quality").first().asDict(),
    )
