"""SCD Type 2 history of partner terms. The warehouse itself stores only each partner's latest terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rentmart.functions.numbers import COMMISSION_TYPE
from rentmart.models.access import open_models
from rentmart.models.intermediate import commission_tier
from rentmart.models.rules import IS_GROSS_BOOKING
from rentmart.models.staging import standardize_partner_columns
from rentmart.operators.joins import lookup_join
from rentmart.sources.tables import store

PARTNER_TERM_COLUMNS = ("commission_rate_num", "tier_name", "partner_status")


def build_partner_scd2(raw_partners: DataFrame) -> DataFrame:
    """Return one row per version of a partner's terms, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    The first version has a null start and the last a null end, so every timestamp matches exactly one version.
    """
    versions = (
        standardize_partner_columns(raw_partners)
        .selectExpr("partner_id", "tsp_updated", *PARTNER_TERM_COLUMNS)
        .distinct()
    )
    terms = f"struct({', '.join(PARTNER_TERM_COLUMNS)})"
    partner_window = "OVER (PARTITION BY partner_id ORDER BY tsp_updated NULLS FIRST)"
    return (
        versions.selectExpr(
            "*", f"NOT {terms} <=> lag({terms}) {partner_window} AS is_change"
        )
        .filter("is_change")
        .selectExpr(
            "*",
            f"row_number() {partner_window} AS version_no",
            f"lead(tsp_updated) {partner_window} AS valid_to",
        )
        .withColumn("commission_tier_name", commission_tier())
        .selectExpr(
            "partner_id",
            "version_no",
            "commission_rate_num",
            "commission_tier_name",
            "tier_name",
            "partner_status",
            "if(version_no > 1, tsp_updated, null) AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def partner_history_scd2(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each partner's commission, tier and status."""
    return store(
        build_partner_scd2(open_models(spark, folder)["raw_partners"]),
        output,
        "partner_history",
    )


def compute_historical_commissions(
    bookings: DataFrame, partner_history: DataFrame
) -> DataFrame:
    """Compute point-in-time commissions for confirmed staged bookings, dropping those with no matching partner."""
    terms = partner_history.selectExpr(
        "*",
        "max_by(commission_rate_num, version_no) OVER (PARTITION BY partner_id) AS rate_current",
    )
    is_effective = expr(
        "coalesce(valid_from <= tsp_booked, true) AND coalesce(tsp_booked < valid_to, true)"
    )
    confirmed = bookings.filter(IS_GROSS_BOOKING)
    return lookup_join(
        confirmed,
        terms,
        "partner_id",
        "inner",
        spread_by="booking_id",
        when=is_effective,
    ).selectExpr(
        "booking_id",
        "partner_id",
        "commission_rate_num AS rate_at_booking",
        "partner_status = 'active' AS was_active",
        "rate_current",
        f"cast(total_amount_amt * commission_rate_num AS {COMMISSION_TYPE}) AS commission_at_booking",
        f"cast(total_amount_amt * (rate_current - commission_rate_num) AS {COMMISSION_TYPE}) AS commission_difference",
    )


def commission_at_booking_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each confirmed booking's commission at the booking-time rate and at the current rate."""
    models = open_models(spark, folder)
    return compute_historical_commissions(
        models["stg_bookings"], build_partner_scd2(models["raw_partners"])
    )
