"""Test that key checks shuffle compactly encoded IDs without collisions between distinct strings."""

from rentmart.quality.checks import relationship, unique, unique_combination
from rentmart.quality.findings import DataTestResults
from rentmart.sources.scratch import materialize
from tests.support.scans import shuffled_rows

# Synthetic test value.
UUID = "0123abcd-4567-89ef-0123-456789abcdef"


def test_uuid_keys_are_packed_and_duplicate_rows_are_found(spark, output):
    spark.createDataFrame(
        [(UUID,), (UUID,), (UUID.upper(),), (None,), (None,)], "id string"
    ).write.parquet(output)
    test = unique("visits", "id")
    results = DataTestResults(
        {"visits": spark.read.parquet(output)}, [test], keep_keys=True
    )
    assert (
        results.count() == {test: 2}
        and results.offending_rows(test).collect() == [(UUID,)] * 2
    )
    assert [len(row["_key"]) for row in results._keys.collect()] == [16]


def test_parent_key_is_shuffled_once_across_data_tests(spark):
    def create_ids_df(*values):
        return materialize(
            spark.createDataFrame([(value,) for value in values], "id int").coalesce(1)
        )

    tables = {
        "users": create_ids_df(*range(1000), 7, None),
        "visits": create_ids_df(7, 8, 8, -1, -1, -1, None),
        "orders": create_ids_df(7, -2),
    }
    tests = [
        relationship("visits", "id", "users"),
        unique("users", "id"),
        relationship("orders", "id", "users"),
    ]
    with shuffled_rows(spark) as row_counts:
        results = DataTestResults(tables, tests, keep_keys=True)
    assert sum(row_counts) == 1000 + 3 + 2
    assert results.count() == dict(zip(tests, [3, 2, 1]))
    assert [
        [row.id for row in results.offending_rows(test).collect()] for test in tests
    ] == [[-1] * 3, [7, 7], [-2]]


def test_composite_keys_with_same_leading_column_are_checked_independently(spark):
    df = spark.createDataFrame([(1, 1, 1), (1, 1, 2), (1, 2, 3)], "a int, b int, c int")
    tests = [
        unique("rows", "a"),
        unique_combination("rows", "a", "b"),
        unique_combination("rows", "a", "c"),
    ]
    assert DataTestResults({"rows": df}, tests).count() == dict(zip(tests, [3, 2, 0]))
