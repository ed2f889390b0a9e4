"""Exact decimal arithmetic for money, and ratios that return null on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    try_divide,
    when,
)

# Decimal types with enough scale to hold each kind of product without rounding.
MONEY_TOTAL_TYPE = "decimal(38, 2)"
COMMISSION_TYPE = "decimal(38, 6)"
BRL_AMOUNT_TYPE = "decimal(38, 8)"
BRL_COMMISSION_TYPE = "decimal(38, 12)"

# Prevents floating-point error from flagging a z-score that is exactly at the threshold.
Z_TOLERANCE = 1e-9


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def total(value: Column | str) -> Column:
    """Return the sum of a group, or 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    return try_divide(_to_column(dividend).cast("double"), divisor)


def rounded_ratio(dividend: str, divisor: str, places: int) -> Column:
    """Return the exact quotient of two non-negative numbers rounded half up, or null if the divisor is 0.

    Uses integer division because decimal division would round twice.
    """
    scale_factor = 10**places
    scaled_quotient = (
        f"({dividend} * {2 * scale_factor} + {divisor}) div (2 * nullif({divisor}, 0))"
    )
    return expr(
        f"cast(cast({scaled_quotient} AS decimal(19, 0)) / {scale_factor} AS decimal(38, {places}))"
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, rounded towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def brl_commission(brl_amount: str, commission_rate: str) -> Column:
    """Multiply a BRL amount by a commission rate, keeping all twelve decimal places.

    The amount is cast to a lower precision first because Spark reduces the scale of a product over 38 digits.
    """
    return expr(
        f"cast(cast({brl_amount} AS decimal(28, 8)) * {commission_rate} AS {BRL_COMMISSION_TYPE})"
    )


def brl_difference(minuend: str, subtrahend: str) -> Column:
    """Subtract two BRL amounts. Both are cast to precision 37 so that Spark does not drop a decimal place."""
    return expr(
        f"cast({minuend} AS decimal(37, 8)) - cast({subtrahend} AS decimal(37, 8))"
    )


def outlier_flag(z_score: str, threshold: float) -> Column:
    """Return 1 if the absolute ``z_score`` exceeds ``threshold``, otherwise 0 (including for nulls)."""
    return when(F.abs(z_score) > threshold + Z_TOLERANCE, 1).otherwise(0)
