"""Test the column expression helpers."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import concat, explode, lit

from rentmart.functions.numbers import (
    brl_commission,
    brl_difference,
    outlier_flag,
    ratio,
    rounded_ratio,
)
from rentmart.functions.text import normalise_code, title_case
from rentmart.functions.times import (
    hour_start,
    micros_between,
    minutes_between,
    time_bucket,
)
from tests.support.compare import collect_by_key, collect_records


def evaluate_expression(spark, expression, **columns):
    df = spark.range(1).selectExpr(
        *(f"{literal} AS {name}" for name, literal in columns.items())
    )
    return collect_records(df.select(expression.alias("value")))[0]["value"]


def test_title_case_capitalises_after_every_separator(spark):
    expected = {
        "são-do-vale d'ouro": "São-Do-Vale D'Ouro",
        "  ÁGUA  branca ": "  Água  Branca ",
        "3RD st.(b2B)": "3rd St.(B2b)",
        'a\n"b"_c': 'A\n"B"_C',
        "İzmir": "İzmir",
        "--": "--",
        "": "",
        None: None,
    }
    places_df = spark.range(1).select(explode(lit(list(expected))).alias("raw"))
    assert (
        collect_by_key(places_df.withColumn("name", title_case("raw")), "raw", "name")
        == expected
    )


def test_title_case_is_consistent_with_and_without_punctuation(spark):
    names = [
        f" {letter}{letter}  a{letter} {letter}"
        for letter in map(chr, range(256))
        if letter.isalpha()
    ]
    places_df = spark.range(1).select(explode(lit(names)).alias("raw"))
    punctuated_title = title_case(concat("raw", lit(".")))
    assert (
        places_df.filter(
            punctuated_title != concat(title_case("raw"), lit("."))
        ).collect()
        == []
    )


def test_normalise_code_trims_spaces_only(spark):
    assert (
        evaluate_expression(spark, normalise_code("code"), code=r"' usd\t '") == "USD\t"
    )


def test_rounded_ratio_rounds_exact_quotient_half_up(spark):
    assert evaluate_expression(
        spark, rounded_ratio("a", "b", 4), a="1L", b="32L"
    ) == Decimal("0.0313")
    assert evaluate_expression(
        spark, rounded_ratio("a", "b", 2), a="49999999.99", b="10000000000L"
    ) == Decimal("0.00")


def test_ratios_return_null_on_division_by_zero(spark):
    assert evaluate_expression(spark, ratio("a", "b"), a=1, b=0) is None
    assert evaluate_expression(spark, rounded_ratio("a", "b", 4), a=1, b=0) is None


def test_brl_arithmetic_preserves_decimal_precision(spark):
    amount = "cast(123456789.12345679 AS decimal(38, 8))"
    commission = evaluate_expression(
        spark, brl_commission("a", "b"), a=amount, b="cast(0.1237 AS decimal(9, 4))"
    )
    assert commission == Decimal("123456789.12345679") * Decimal("0.1237")
    difference = evaluate_expression(
        spark,
        brl_difference("a", "b"),
        a=amount,
        b="cast(0.00000001 AS decimal(38, 8))",
    )
    assert difference == Decimal("123456789.12345678")


def test_z_score_at_threshold_is_not_an_outlier(spark):
    flags = [
        evaluate_expression(spark, outlier_flag("z", 2), z=f"double({z})")
        for z in ("2.0000000000000004", "-2.001", "null")
    ]
    assert flags == [0, 1, 0]


def test_time_arithmetic_ignores_dst_transition(spark):
    timestamps = {
        "a": "timestamp_ntz'2025-03-09 01:30:00.000001'",
        "b": "timestamp_ntz'2025-03-09 02:30:00'",
    }
    assert (
        evaluate_expression(spark, micros_between("a", "b"), **timestamps)
        == 3_599_999_999
    )
    assert evaluate_expression(spark, minutes_between("a", "b"), **timestamps) == 59
    assert evaluate_expression(spark, minutes_between("b", "a"), **timestamps) == -60
    assert evaluate_expression(spark, hour_start("b"), **timestamps) == datetime(
        2025, 3, 9, 2
    )


def test_time_bucket_handles_pre_epoch_timestamps(spark):
    assert (
        evaluate_expression(
            spark,
            time_bucket("a", timedelta(hours=1)),
            a="timestamp_ntz'1969-12-31 23:59:59'",
        )
        == -1
    )
