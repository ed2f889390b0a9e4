"""Load exchange rates from CSV lines and restate bookings when rates are corrected."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    get,
    regexp_replace,
    size,
    split,
    trim,
    upper,
    when,
)

from rentmart.functions.numbers import BRL_AMOUNT_TYPE
from rentmart.functions.text import normalise_code
from rentmart.models.access import open_models
from rentmart.models.intermediate import with_fx_rate
from rentmart.operators.dedup import latest_per_key
from rentmart.sources.schemas import EXCHANGE_RATES
from rentmart.sources.scratch import resolve_output_folder
from rentmart.sources.tables import store

RATE_KEY = ["date_day", "from_currency_code", "to_currency_code"]
CSV_HEADER = ",".join(EXCHANGE_RATES.types)

# Maps each field to its validation regex and the description used in reject reasons.
FIELD_FORMATS = {
    "date_day": (r"(?!0000)\d{4}-\d{2}-\d{2}", "a real date written yyyy-MM-dd"),
    "from_currency_code": ("[A-Za-z]{3}", "three letters"),
    "to_currency_code": ("[A-Za-z]{3}", "three letters"),
    "exchange_rate": (
        r"\d{1,12}(\.\d{1,6})?",
        "an unsigned number with at most six decimal places",
    ),
}


def _extract_field(position: int) -> Column:
    """Extract the field at ``position``, strip one pair of enclosing double quotes, then trim spaces."""
    return trim(regexp_replace(get("fields", position), r'(?s)\A"(.*)"\z', "$1"))


def parse_rate_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into the exchange rate schema or set its ``reject_reason``; skip blank and header lines.

    Lines are split manually because a permissive CSV reader would accept a stray quote or a
    decimal comma as a valid rate.
    """
    raw_fields = (
        lines.filter(f"trim(line) != '' AND line != '{CSV_HEADER}'")
        .withColumn("fields", split("line", ","))
        .withColumns(
            {
                name: _extract_field(position)
                for position, name in enumerate(EXCHANGE_RATES.types)
            }
        )
    )
    field_count = size("fields")
    reason = when(
        field_count != len(FIELD_FORMATS),
        format_string("%d fields instead of 4", field_count),
    )
    typed_columns = {
        name: upper(name).try_cast(dtype)
        for name, dtype in EXCHANGE_RATES.types.items()
    }
    for name, (pattern, description) in FIELD_FORMATS.items():
        is_valid_field = (
            col(name).rlike(rf"\A{pattern}\z") & typed_columns[name].isNotNull()
        )
        reason = reason.when(~is_valid_field, f"{name} is not {description}")
    is_valid = col("reject_reason").isNull()
    return raw_fields.withColumn("reject_reason", reason).select(
        "line_id",
        "line",
        is_valid.alias("is_valid"),
        *(when(is_valid, value).alias(name) for name, value in typed_columns.items()),
        "reject_reason",
    )


def exchange_rate_seed_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the rate feed into the typed table ``rate_feed`` and quarantine malformed lines with their raw text.

    Returns the outcome of every line, read back from ``rate_feed`` and ``rate_feed_rejects``.
    """
    output = resolve_output_folder(spark, output)
    parsed = parse_rate_lines(open_models(spark, folder)["rate_feed_lines"])
    loaded = store(
        parsed.filter("is_valid").select("line_id", *EXCHANGE_RATES.types),
        output,
        "rate_feed",
    )
    malformed = parsed.filter("NOT is_valid").select("line_id", "line", "reject_reason")
    rejected = store(malformed, output, "rate_feed_rejects")
    return loaded.unionByName(rejected, allowMissingColumns=True).selectExpr(
        "line_id",
        "reject_reason IS NULL AS is_valid",
        *EXCHANGE_RATES.types,
        "reject_reason",
    )


def upsert_rates(rates: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the latest ``feed`` record for each date and currency pair into ``rates``."""
    corrections = latest_per_key(feed, RATE_KEY, "line_id").select(*rates.columns)
    return rates.join(corrections, RATE_KEY, "left_anti").unionByName(corrections)


def find_restated_bookings(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the valid bookings whose applied FX rate changes under ``rates``, with old and new BRL amounts."""
    with_old_rate = bookings.drop("exchange_rate").withColumnRenamed(
        "applied_fx_rate", "old_fx_rate"
    )
    return (
        with_fx_rate(with_old_rate, rates)
        .filter("NOT old_fx_rate <=> applied_fx_rate")
        .withColumn("currency", normalise_code("currency_code"))
        .selectExpr(
            "booking_id",
            "currency",
            "old_fx_rate",
            "applied_fx_rate AS new_fx_rate",
            "total_amount_brl_amt AS old_amount_brl",
            f"cast(total_amount_amt * applied_fx_rate AS {BRL_AMOUNT_TYPE}) AS new_amount_brl",
        )
    )


def fx_restatement(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the rate feed into the table ``merged_exchange_rates`` and return the bookings whose rate changes."""
    models = open_models(spark, folder)
    feed = parse_rate_lines(models["rate_feed_lines"]).filter("is_valid")
    merged = store(
        upsert_rates(models["dim_exchange_rates"], feed),
        output,
        "merged_exchange_rates",
    )
    return find_restated_bookings(models["int_valid_bookings"], merged)
