"""Run data quality tests on models and store the results, or validate new rows before they are committed."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rentmart.models.access import Models
from rentmart.models.catalog import MODELS
from rentmart.models.dimensions import CONTACT_COLUMNS
from rentmart.operators.frames import literal_frame, union_all
from rentmart.quality.checks import DataTest
from rentmart.quality.findings import DataTestResults
from rentmart.session import run_concurrently
from rentmart.sources.scratch import resolve_output_folder, temporary_scratch
from rentmart.sources.tables import DatePartitions, Table, store

log = logging.getLogger(__name__)

TEST_COLUMNS = "model string, column_name string, test string, severity string"


class DataTestError(ValueError):
    """Raised when rows fail a test with severity 'error'."""


def _describe(test: DataTest) -> dict[str, str]:
    return {
        "model": test.model,
        "column_name": test.column,
        "test": test.kind,
        "severity": test.severity,
    }


def _log_failures(failure_counts: Mapping[DataTest, int]) -> list[DataTest]:
    failed_tests = [test for test, count in failure_counts.items() if count]
    for test in failed_tests:
        log.warning("%s: %d rows offend %s", test.severity, failure_counts[test], test)
    return failed_tests


def _load_tested_models(
    models: Models, tests: Sequence[DataTest]
) -> dict[str, DataFrame]:
    """Load the models referenced by ``tests``. Non-view models are computed only once."""
    model_names = sorted(
        {test.model for test in tests}
        | {test.parent[0] for test in tests if test.parent}
    )

    def load_model(name: str) -> DataFrame:
        return models[name] if MODELS[name].is_view else models.reusable(name)

    return dict(
        zip(model_names, run_concurrently(models.spark, load_model, model_names))
    )


def _format_failing_rows(results: DataTestResults, test: DataTest) -> DataFrame:
    metadata_exprs = (f"'{value}' AS {name}" for name, value in _describe(test).items())
    failing_rows = results.offending_rows(test).drop(*CONTACT_COLUMNS)
    return failing_rows.selectExpr(
        *metadata_exprs, "to_json(struct(*), map('ignoreNullFields', 'false')) AS row"
    )


@temporary_scratch()
def run_tests(
    models: Models, tests: Sequence[DataTest], output: str | None = None
) -> DataFrame:
    """Run all ``tests`` without stopping on failures and return one row per test.

    Overwrites two tables in ``output``: ``test_results``, and ``offending_rows`` with each failing row as JSON.
    """
    spark = models.spark
    output = resolve_output_folder(models.spark, output)
    results = DataTestResults(
        _load_tested_models(models, tests), tests, models.run_time, keep_keys=True
    )
    failure_counts = results.count()
    failure_dfs = [
        _format_failing_rows(results, test) for test in _log_failures(failure_counts)
    ]
    store(
        union_all(
            [literal_frame(spark, [], f"{TEST_COLUMNS}, row string"), *failure_dfs]
        ),
        output,
        "offending_rows",
    )
    summary_rows = (
        {**_describe(test), "failures": count} for test, count in failure_counts.items()
    )
    return store(
        literal_frame(spark, summary_rows, f"{TEST_COLUMNS}, failures bigint"),
        output,
        "test_results",
    )


def validate(df: DataFrame, tests: Sequence[DataTest]) -> None:
    """Log every test that ``df`` fails, and raise :class:`DataTestError` if any has severity 'error'."""
    failed_tests = _log_failures(
        DataTestResults({test.model: df for test in tests}, tests).count()
    )
    errors = [str(test) for test in failed_tests if test.severity == "error"]
    if errors:
        raise DataTestError(f"failed: {', '.join(errors)}")


def validated_table(
    spark: SparkSession,
    output: str | None,
    name: str,
    partitions: DatePartitions,
    tests: Sequence[DataTest],
) -> Table:
    """Return the partitioned table ``name`` in ``output``, which commits new rows only if they pass ``tests``."""
    return Table(
        spark,
        f"{resolve_output_folder(spark, output)}/{name}",
        partitions,
        audit=lambda df: validate(df, tests),
    )
