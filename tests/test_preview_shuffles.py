"""Test that a preview compares two versions of a model without shuffling full rows."""

from rentmart.plans.preview import compare_rows
from tests.support.scans import shuffles


def test_rows_are_compared_by_hash(spark):
    before_df = spark.createDataFrame(
        [("a", None), ("a", None), ("b", "x")], "key string, note string"
    )
    after_df = spark.createDataFrame(
        [("a", None), ("b", "X")], "key string, note string"
    )
    with shuffles(spark) as exchanges:
        diff = compare_rows("notes", before_df, after_df).first()
    assert (diff.rows_removed, diff.rows_added) == (2, 1)
    assert exchanges and not any("note" in columns for _, columns in exchanges)
