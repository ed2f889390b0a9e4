"""Search demand by pickup location and route."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, from_json, row_number, spark_partition_id

from rentmart.models.access import open_models
from rentmart.operators.joins import lookup_join
from rentmart.operators.ranks import exact_median
from rentmart.sources.scratch import materialize

LOCATION_MONTH_KEY = ["pickup_month", "pickup_location_name"]

DEMAND_COLUMNS = (
    "trunc(dt_pickup, 'month') AS pickup_month",
    "pickup_location_name",
    "session_id",
    "if(dropoff_location_name != pickup_location_name, 1, 0) AS is_one_way",
    "results_qty = 0 AS is_without_results",
    "datediff(dt_dropoff, dt_pickup) AS rental_days",
    "price_shown_amt",
)

DEMAND_MEASURES = {
    "nr_searches": "count(*)",
    "nr_sessions": "count(DISTINCT session_id)",
    "one_way_share": "avg(is_one_way)",
    "nr_without_results": "count_if(is_without_results)",
    "avg_rental_days": "avg(rental_days)",
}

# A frequent-items sketch of this size has an error below 0.05% of all searches. A 0.15% threshold
# therefore keeps every route with at least 0.2% of searches, and none with less than 0.1%.
MAX_TRACKED_ROUTES = 10_000
FREQUENT_ROUTE_THRESHOLD = 0.0015

# Merge per-task sketches into this many partial sketches and sum their counts, so no single task merges thousands.
NUM_PARTIAL_SKETCHES = 64


def get_top_pickup_locations(searches: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` pickup locations per month with their demand metrics.

    ``searches`` must have the columns produced by ``DEMAND_COLUMNS`` and is read twice.
    """
    rank_window = Window.partitionBy("pickup_month").orderBy(
        desc("nr_searches"), "pickup_location_name"
    )
    top_locations = materialize(
        searches.groupBy(*LOCATION_MONTH_KEY)
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in DEMAND_MEASURES.items()))
        .select(
            *LOCATION_MONTH_KEY,
            row_number().over(rank_window).alias("demand_rank"),
            *DEMAND_MEASURES,
        )
        .filter(col("demand_rank") <= top)
    )
    top_location_searches = lookup_join(
        searches,
        top_locations.select(*LOCATION_MONTH_KEY),
        LOCATION_MONTH_KEY,
        "left_semi",
    )
    medians = exact_median(
        top_location_searches, LOCATION_MONTH_KEY, "price_shown_amt", "median_price"
    )
    return top_locations.join(medians, LOCATION_MONTH_KEY, "left")


def destination_demand(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Report the most searched pickup locations per pickup month, with one-way share, empty results and median price."""
    return get_top_pickup_locations(
        open_models(spark, folder).reusable("int_valid_searches", *DEMAND_COLUMNS), top
    )


def frequent_routes(searches: DataFrame) -> DataFrame:
    """Estimate the frequent routes in staged searches. A null drop-off location defaults to the pickup location."""
    route_expr = "to_json(array(pickup_location_name, coalesce(dropoff_location_name, pickup_location_name)))"
    sketch_expr = (
        f"approx_top_k({route_expr}, {MAX_TRACKED_ROUTES}, {MAX_TRACKED_ROUTES})"
    )
    partial_sketches = (
        searches.withColumn("part", spark_partition_id() % NUM_PARTIAL_SKETCHES)
        .groupBy("part")
        .agg(F.expr(f"{sketch_expr} AS routes"), F.expr("count(*) AS nr_searches"))
        .selectExpr("routes", "sum(nr_searches) OVER () AS total_searches")
    )
    return (
        partial_sketches.selectExpr(
            "inline(routes) AS (route, estimate)", "total_searches"
        )
        .groupBy("route", "total_searches")
        .agg(F.expr("sum(estimate) AS searches_estimate"))
        .filter(
            col("searches_estimate") >= FREQUENT_ROUTE_THRESHOLD * col("total_searches")
        )
        .withColumn("places", from_json("route", "array<string>"))
        .selectExpr(
            "places[0] AS pickup_location_name",
            "places[1] AS dropoff_location_name",
            "searches_estimate",
            "total_searches",
        )
    )


def approx_frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the most searched routes, with counts estimated in a single pass using a fixed-size sketch."""
    return frequent_routes(open_models(spark, folder)["stg_searches"])
