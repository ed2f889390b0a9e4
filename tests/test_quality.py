"""Test that each type of data quality check reports exactly the rows that violate it."""

from datetime import datetime

import pytest

from rentmart.models.catalog import MODELS
from rentmart.quality import checks, suites
from rentmart.quality.findings import DataTestResults
from rentmart.quality.runner import DataTestError, validate

RUN_TIME = datetime(2025, 1, 2)

# Maps each data test to the IDs of the rows that violate it.
EXPECTED_VIOLATIONS = {
    checks.unique("child", "code"): {1, 2},
    checks.unique_combination("child", "code", "low"): {4, 5},
    checks.not_null("child", "code")[0]: {4, 5},
    checks.accepted_values("child", "code", "it's"): {1, 2},
    checks.between("child", "low", 1, 2): {3},
    checks.between("child", "low", 2, where="id > 1"): set(),
    checks.greater_than("child", "high", "low"): {1},
    checks.greater_than("child", "low", "high", or_equal=True): {2},
    checks.no_future_dates("child", "seen_at"): {2},
    checks.relationship("child", "code", "parent"): {3},
}


@pytest.fixture
def frames(spark):
    child_df = spark.sql("""
        SELECT * FROM VALUES
            (1, 'a', 1, 1, timestamp_ntz'2025-01-02'),
            (2, 'a', 2, 3, timestamp_ntz'2025-01-02 00:00:00.000001'),
            (3, "it's", 3, null, null),
            (4, null, null, 1, null),
            (5, null, null, 1, null)
        AS child(id, code, low, high, seen_at)
        """)
    return {
        "child": child_df,
        "parent": spark.sql("SELECT explode(array('a', 'a', null)) AS code"),
    }


def test_counts_violations_for_all_checks_together(frames):
    assert DataTestResults(frames, list(EXPECTED_VIOLATIONS), RUN_TIME).count() == {
        test: len(ids) for test, ids in EXPECTED_VIOLATIONS.items()
    }


@pytest.mark.parametrize("test", EXPECTED_VIOLATIONS, ids=str)
def test_returns_violating_rows(frames, test):
    violations_df = DataTestResults(
        frames, list(EXPECTED_VIOLATIONS), RUN_TIME, keep_keys=True
    ).offending_rows(test)
    assert sorted(row.id for row in violations_df.collect()) == sorted(
        EXPECTED_VIOLATIONS[test]
    )


def test_validation_logs_warnings_and_raises_errors(frames, caplog):
    validate(frames["child"], [checks.warn(checks.unique("child", "code"))])
    assert "2 rows offend unique of child.code" in caplog.text
    with pytest.raises(DataTestError, match="unique of child.code"):
        validate(frames["child"], [checks.unique("child", "code")])


def test_every_model_has_tests_and_test_names_are_unique():
    assert {test.model for test in suites.ALL_TESTS} == set(MODELS)
    assert len({str(test) for test in suites.ALL_TESTS}) == len(suites.ALL_TESTS) == 83
