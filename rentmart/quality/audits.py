"""Audits of the raw tables before cleaning. Counts include duplicate rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from rentmart.functions.numbers import ratio
from rentmart.functions.text import title_case
from rentmart.models.access import open_models
from rentmart.models.rules import HIGH_VALUE_AMOUNT
from rentmart.operators.frames import union_all
from rentmart.operators.joins import lookup_join
from rentmart.session import run_concurrently
from rentmart.sources.schemas import RAW_TABLES, SCHEMAS

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("raw_searches", "session_id", "raw_sessions"),
    ("raw_searches", "partner_id_clicked", "raw_partners"),
    ("raw_bookings", "session_id", "raw_sessions"),
    ("raw_bookings", "partner_id", "raw_partners"),
    ("raw_cancellations", "booking_id", "raw_bookings"),
)


def get_defect_conditions() -> dict[str, dict[str, Column]]:
    """Return the condition that detects each defect type, keyed by raw table."""
    status_not_lowercase = expr("status != lower(status)")
    return {
        "raw_partners": {"status_case": status_not_lowercase},
        "raw_sessions": {
            "device_case": expr("device != lower(device)"),
            "country_case": expr("country != upper(country)"),
            "over_24h": expr("ended_at > started_at + INTERVAL 24 HOURS"),
            "ends_before_start": expr("ended_at < started_at"),
            "bot": col("is_bot"),
        },
        "raw_searches": {
            "inverted_dates": expr("dropoff_date < pickup_date"),
            "location_case": col("pickup_location") != title_case("pickup_location"),
        },
        "raw_bookings": {
            "status_case": status_not_lowercase,
            "negative_amount": expr("total_amount < 0"),
            "zero_amount": expr("total_amount = 0"),
            "high_amount": expr(f"total_amount > {HIGH_VALUE_AMOUNT}"),
        },
        "raw_cancellations": {"after_pickup": expr("days_before_pickup < 0")},
    }


def count_defects(
    table: str, df: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    """Count a table's affected rows per defect type, including 'duplicate_id', in a single scan."""
    counts_df = df.agg(
        expr("count(*) AS total_rows"),
        expr(f"count(*) - count(DISTINCT {SCHEMAS[table].id}) AS duplicate_id"),
        *(
            count_if(condition).alias(defect)
            for defect, condition in conditions.items()
        ),
    )
    return counts_df.unpivot("total_rows", None, "defect", "affected_rows").select(
        lit(table).alias("source_table"),
        "defect",
        "affected_rows",
        "total_rows",
        ratio("affected_rows", "total_rows").alias("affected_share"),
    )


def raw_defect_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows affected by each known defect type in every raw table."""
    models = open_models(spark, folder)
    return union_all(
        count_defects(table, models[table], conditions)
        for table, conditions in get_defect_conditions().items()
    )


def find_orphan_rows(
    child_df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Return ``child_id`` and ``missing_id`` for rows whose non-null foreign key ``column`` matches no parent.

    The id must be the first column of both DataFrames.
    """
    references_df = (
        child_df.filter(f"{column} IS NOT NULL")
        .select(child_df.columns[0], column)
        .toDF("child_id", "missing_id")
    )
    return lookup_join(
        references_df,
        parent_df.select(parent_df.columns[0]).distinct().toDF("missing_id"),
        "missing_id",
        "left_anti",
    )


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return the foreign key values missing from their parent table, with the number of raw rows referencing each."""
    models = open_models(spark, folder)

    def check_foreign_key(foreign_key: tuple[str, str, str]) -> DataFrame:
        child_table, column, parent_table = foreign_key
        return find_orphan_rows(
            models[child_table], column, models[parent_table]
        ).selectExpr(
            f"'{child_table}' AS child_table",
            f"'{column}' AS column_name",
            f"'{parent_table}' AS parent_table",
            "*",
        )

    models.sources.open(RAW_TABLES)
    return (
        union_all(run_concurrently(spark, check_foreign_key, FOREIGN_KEYS))
        .groupBy("child_table", "column_name", "missing_id", "parent_table")
        .agg(
            expr("count(*) AS nr_rows"),
            expr("count(DISTINCT child_id) AS nr_child_ids"),
        )
    )
