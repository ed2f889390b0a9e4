"""Classification of cancellation reasons from free-text notes."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    element_at,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    zip_with,
)

from rentmart.learning.quality import report_model_metrics
from rentmart.models.access import open_models
from rentmart.operators.dedup import latest_per_key
from rentmart.operators.joins import lookup_join
from rentmart.sources.scratch import (
    materialize,
    resolve_output_folder,
    temporary_scratch,
)
from rentmart.sources.tables import store

# Features are character n-grams of this length, because a typo leaves most of a word's n-grams unchanged.
NGRAM_LENGTH = 5
NUM_HASH_FEATURES = 1 << 16


def _with_features(notes: DataFrame) -> DataFrame:
    normalised_text = regexp_replace(
        concat(lit(" "), "note", lit(" ")), r"[^\p{L}\p{N}]+", " "
    )
    ngrams = regexp_extract_all(normalised_text, lit(f"(?=(.{{{NGRAM_LENGTH}}}))"), 1)
    hasher = HashingTF(
        inputCol="grams",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hasher.transform(notes.withColumn("grams", ngrams))


def predict_reasons(training: DataFrame, notes: DataFrame) -> DataFrame:
    """Fit naive Bayes on the ``stated_reason`` of the ``training`` notes and predict one reason per cancellation.

    Each note is scored independently and in full, then the scores are summed per cancellation. This avoids
    collecting an unbounded number of notes into a single row.
    """
    group_cols = ["cancellation_id", "stated_reason"]
    indexer = StringIndexer(inputCol="stated_reason", outputCol="label").fit(training)
    if len(indexer.labels) < 2:
        only_reason = lit(indexer.labels[0] if indexer.labels else None).cast("string")
        return notes.select(
            *group_cols, only_reason.alias("predicted_reason")
        ).distinct()
    model = NaiveBayes(smoothing=0.5).fit(_with_features(indexer.transform(training)))
    # Each note's score includes the class log prior, which must be counted only once per cancellation.
    likelihoods = zip_with(
        vector_to_array(Summarizer.sum(col("rawPrediction"))),
        array(
            *((count("*") - 1) * log_prior for log_prior in model.pi.toArray().tolist())
        ),
        lambda score, excess_prior: score - excess_prior,
    )
    scores = (
        model.transform(_with_features(notes))
        .groupBy(*group_cols)
        .agg(likelihoods.alias("likelihoods"))
    )
    best_index = expr("int(array_position(likelihoods, array_max(likelihoods)))")
    return scores.select(
        *group_cols,
        element_at(lit(indexer.labels), best_index).alias("predicted_reason"),
    )


def build_labelled_notes(
    raw_cancellations: DataFrame, notes: DataFrame, cutoff: date
) -> DataFrame:
    """Return the deduplicated notes of each known cancellation, with ``stated_reason`` and an ``is_training`` flag."""
    cancellations = latest_per_key(
        raw_cancellations, "cancellation_id", "cancelled_at"
    ).selectExpr(
        "cancellation_id",
        "reason AS stated_reason",
        f"reason IS NOT NULL AND cancelled_at < timestamp_ntz'{cutoff}' AS is_training",
    )
    distinct_notes = (
        notes.filter("trim(note) != ''")
        .selectExpr("cancellation_id", "lower(upper(note)) AS note")
        .distinct()
    )
    return lookup_join(
        distinct_notes, cancellations, "cancellation_id", "inner", spread_by="note"
    )


@temporary_scratch()
def cancellation_reason_from_notes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: date = date(2025, 3, 1),
) -> DataFrame:
    """Predict reasons from notes for cancellations that have no stated reason or occur on or after ``cutoff``.

    The model is trained on earlier cancellations that have a stated reason.
    """
    models = open_models(spark, folder)
    output = resolve_output_folder(spark, output)
    notes = materialize(
        build_labelled_notes(
            models["raw_cancellations"], models["cancellation_notes"], cutoff
        )
    )
    predictions = predict_reasons(
        notes.filter("is_training"), notes.filter("NOT is_training")
    )
    stored_predictions = store(predictions, output, "cancellation_reasons")
    metric_exprs = (
        "count(stated_reason) AS nr_rows",
        "avg(int(stated_reason = predicted_reason)) AS accuracy",
    )
    report_model_metrics(
        stored_predictions.selectExpr(*metric_exprs), output, "cancellation_reasons"
    )
    return stored_predictions
