"""Linear models over categorical features.

Numeric features are bucketed and all values are hashed. This avoids collecting a vocabulary, needs no special
handling for null or unseen values, and lets identical training rows be aggregated into one weighted row before
fitting. The aggregated rows are sorted so that the coefficients do not depend on input row order.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rentmart.sources.scratch import materialize, temporary_scratch

NUM_HASH_FEATURES = 1 << 15
MAX_ITERATIONS = 40

# L2 regularisation strength, expressed as an equivalent number of training rows.
REGULARIZATION_STRENGTH = 4.0


def log_bucket_expr(value_expr: str, buckets_per_doubling: int = 1) -> str:
    """Return a SQL expression that assigns a number to a log-scale bucket. Negative values share one bucket."""
    return f"if({value_expr} < 0, -1, floor({buckets_per_doubling} * log2(1 + double({value_expr}))))"


def _with_feature_terms(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    terms = ", ".join(
        f"concat_ws('=', '{name}', string({expr}))" for name, expr in features.items()
    )
    return df.selectExpr("*", f"array({terms}) AS terms")


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_HASH_FEATURES
    ).transform(df)


def _get_solver_params(nr_rows: int) -> dict:
    return {
        "weightCol": "weight",
        "regParam": REGULARIZATION_STRENGTH / nr_rows,
        "standardization": False,
        "maxIter": MAX_ITERATIONS,
        "tol": 1e-4,
    }


@temporary_scratch()
def predict_probability(
    training: DataFrame,
    scored: DataFrame,
    features: Mapping[str, str],
    label: str,
    name: str,
) -> DataFrame:
    """Fit a logistic regression on ``training`` and add the probability of the binary ``label`` to ``scored``.

    ``features`` maps feature names to SQL expressions. If the training data does not contain both classes, every
    row gets the Laplace-smoothed positive rate.
    """
    examples = materialize(
        _with_feature_terms(training, features)
        .groupBy("terms", F.expr(f"double({label}) AS label"))
        .agg(F.expr("count(*) AS weight"))
        .sortWithinPartitions("terms", "label")
    )
    nr_rows, nr_positives = examples.selectExpr(
        "coalesce(sum(weight), 0)", "coalesce(sum(weight * label), 0)"
    ).first()
    if not 0 < nr_positives < nr_rows:
        return scored.withColumn(name, lit((nr_positives + 1) / (nr_rows + 2)))
    model = LogisticRegression(family="binomial", **_get_solver_params(nr_rows)).fit(
        _hash_features(examples)
    )
    predictions = model.transform(_hash_features(_with_feature_terms(scored, features)))
    return predictions.select(
        *scored.columns, vector_to_array("probability")[1].alias(name)
    )


@temporary_scratch()
def predict_value(
    training: DataFrame,
    scored: DataFrame,
    features: Mapping[str, str],
    target: str,
    name: str,
) -> DataFrame:
    """Fit a ridge regression on the SQL expression ``target`` and add its prediction to ``scored``.

    Predicts 0 if there is no training data.
    """
    examples = materialize(
        _with_feature_terms(training, features)
        .groupBy("terms")
        .agg(F.expr(f"avg({target}) AS label"), F.expr("count(*) AS weight"))
        .sortWithinPartitions("terms")
    )
    nr_rows, min_label, max_label = examples.selectExpr(
        "sum(weight)", "min(label)", "max(label)"
    ).first()
    if min_label == max_label:
        return scored.withColumn(name, lit(min_label or 0.0))
    model = LinearRegression(
        solver="l-bfgs", predictionCol=name, **_get_solver_params(nr_rows)
    ).fit(_hash_features(examples))
    return model.transform(
        _hash_features(_with_feature_terms(scored, features))
    ).select(*scored.columns, name)
