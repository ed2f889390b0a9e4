"""Customer segmentation by recency, visit frequency and bookings."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, datediff, lit

from rentmart.customers.events import get_user_sessions
from rentmart.models.access import Models, open_models
from rentmart.models.rules import DEFAULT_RUN_TIME, IS_GROSS_BOOKING
from rentmart.operators.joins import lookup_join
from rentmart.session import run_concurrently
from rentmart.sources.scratch import materialize
from rentmart.sources.tables import store

# Maps each customer feature to the SQL transform applied before computing distances.
SEGMENT_FEATURES = {
    "recency_days": "double(recency_days)",
    "nr_sessions": "log1p(nr_sessions)",
    "nr_bookings": "log1p(nr_bookings)",
}

# K-means converges to a local optimum, so keep the best of several seeds. Retry if every run has an empty cluster.
KMEANS_RUNS = 4
MAX_KMEANS_RUNS = 40


def build_customer_features(models: Models, today: date) -> DataFrame:
    """Compute recency in days, session count and confirmed or completed booking count for each user with a session."""
    sessions = get_user_sessions(models).select("user_id", "dt_date")
    bookings = (
        models["stg_bookings"]
        .filter(f"user_id IS NOT NULL AND {IS_GROSS_BOOKING}")
        .select("user_id")
    )
    return (
        sessions.unionByName(bookings, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            datediff(lit(today), F.max("dt_date")).alias("recency_days"),
            F.expr("count(dt_date) AS nr_sessions"),
            F.expr("count_if(dt_date IS NULL) AS nr_bookings"),
        )
        .filter("nr_sessions > 0")
    )


def build_weighted_points(customers: DataFrame) -> DataFrame:
    """Return each distinct feature combination with its ``nr_users`` weight and standardised ``point``.

    The features are small integers, so cardinality stays low regardless of the number of customers.
    """
    stats = customers.selectExpr(
        *(
            f"struct(avg({expr}), stddev_pop({expr}))"
            for expr in SEGMENT_FEATURES.values()
        )
    ).first()
    scaled = [
        (F.expr(expr) - mean) / std if std else lit(0.0)
        for expr, (mean, std) in zip(SEGMENT_FEATURES.values(), stats)
    ]
    return (
        customers.groupBy(*SEGMENT_FEATURES)
        .agg(F.expr("count(*) AS nr_users"))
        .withColumn("point", array(*scaled))
    )


def assign_segments(points: DataFrame, nr_segments: int) -> DataFrame:
    """Add ``segment`` using weighted k-means. With at most ``nr_segments`` points, each gets its own segment."""
    first_rows = points.select("point").take(nr_segments + 1)
    if len(first_rows) <= nr_segments:
        centroids = array(*(lit(row.point) for row in sorted(first_rows))).cast(
            "array<array<double>>"
        )
        return points.withColumn(
            "segment", (array_position(centroids, col("point")) - 1).cast("int")
        )
    vectors = points.withColumn("features", array_to_vector("point"))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=nr_segments,
            weightCol="nr_users",
            predictionCol="segment",
            maxIter=30,
            tol=0.01,
            seed=seed,
        )
        return kmeans.fit(vectors)

    for first_seed in range(0, MAX_KMEANS_RUNS, KMEANS_RUNS):
        fitted_models = run_concurrently(
            points.sparkSession, fit, range(first_seed, first_seed + KMEANS_RUNS)
        )
        valid_models = [
            model for model in fitted_models if all(model.summary.clusterSizes)
        ]
        if valid_models:
            return (
                min(valid_models, key=lambda model: model.summary.trainingCost)
                .transform(vectors)
                .drop("features")
            )
    raise RuntimeError(
        f"k-means found no {nr_segments} segments that all have customers"
    )


def compute_segment_centroids(points: DataFrame) -> DataFrame:
    """Compute each segment's user count, standardised centroid (``centre``) and unscaled feature means."""

    def weighted_mean(expr: str) -> Column:
        return F.expr(f"sum(double(nr_users) * {expr}) / sum(nr_users)")

    return points.groupBy("segment").agg(
        F.expr("sum(nr_users) AS nr_users"),
        array(
            *(weighted_mean(f"point[{i}]") for i in range(len(SEGMENT_FEATURES)))
        ).alias("centre"),
        *(
            weighted_mean(feature).alias(f"avg_{feature}")
            for feature in SEGMENT_FEATURES
        ),
    )


def customer_segments(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_TIME.date(),
    nr_segments: int = 5,
) -> DataFrame:
    """Cluster customers into segments and store each segment's size and centroid."""
    customers = materialize(build_customer_features(open_models(spark, folder), today))
    points = materialize(
        assign_segments(materialize(build_weighted_points(customers)), nr_segments)
    )
    store(compute_segment_centroids(points), output, "customer_segment_centres")
    segments = points.select(*SEGMENT_FEATURES, "segment")
    return lookup_join(
        customers, segments, list(SEGMENT_FEATURES), "inner", spread_by="user_id"
    ).select("user_id", *SEGMENT_FEATURES, "segment")
