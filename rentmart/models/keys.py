"""Hashed surrogate keys. They depend only on the natural key, so they are deterministic across runs and tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rentmart.models.access import open_models

# Maps each surrogate key column to the SQL expression it hashes.
SURROGATE_KEY_INPUTS = {
    "booking_sk": "booking_id",
    "session_sk": "session_id",
    "user_sk": "user_id",
    "partner_sk": "partner_id",
    "user_day_sk": "concat(user_id, '-', string(date(tsp_booked)))",
}


def with_surrogate_keys(bookings: DataFrame) -> DataFrame:
    """Add MD5 surrogate keys for the booking, session, user, partner and user-day. A null ID yields a null key."""
    return bookings.selectExpr(
        "*",
        *(
            f"md5({input_expr}) AS {key_name}"
            for key_name, input_expr in SURROGATE_KEY_INPUTS.items()
        ),
    )


def find_key_collisions(df: DataFrame) -> DataFrame:
    """Return surrogate keys shared by different natural keys within the same key column."""
    stack_args = ", ".join(
        f"'{key_name}', {key_name}, {input_expr}"
        for key_name, input_expr in SURROGATE_KEY_INPUTS.items()
    )
    return (
        df.selectExpr(
            f"stack({len(SURROGATE_KEY_INPUTS)}, {stack_args}) AS (kind, digest, text)"
        )
        .filter("digest IS NOT NULL")
        .groupBy("digest", "kind")
        .agg(expr("min(text) AS one_id"), expr("max(text) AS another_id"))
        .filter("one_id != another_id")
    )


def booking_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the booking, session, user, partner and user-day keys per booking. Raise ``ValueError`` on a collision."""
    with_keys = with_surrogate_keys(open_models(spark, folder)["stg_bookings"])
    collision = find_key_collisions(with_keys).first()
    if collision:
        raise ValueError(
            f"{collision.one_id} and {collision.another_id} have the same {collision.kind}"
        )
    return with_keys.select("booking_id", *SURROGATE_KEY_INPUTS)
