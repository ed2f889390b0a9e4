"""Run data tests on the warehouse and publish only the marts that pass."""

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from rentmart.models.catalog import MODELS, select_models
from rentmart.models.rules import QUARANTINE_THRESHOLD
from rentmart.operators.frames import literal_frame
from rentmart.plans.warehouse import Warehouse, open_or_build_warehouse
from rentmart.quality.runner import run_tests
from rentmart.quality.suites import get_model_tests
from rentmart.session import run_concurrently
from rentmart.sources.tables import Commit, Table, store

log = logging.getLogger(__name__)

MARTS = tuple(name for name, model in MODELS.items() if model.is_mart)

# Target warehouse folder for each publish decision. Blocked marts have no target.
DECISION_AREAS = {"published": "published", "quarantined": "quarantine"}

DECISION_COLUMNS = (
    "model string, row_count bigint, failed_tests bigint, warned_tests bigint, high_value_share double, "
    "decision string, published_rows bigint"
)


def get_area_table(warehouse: Warehouse, decision: str, name: str) -> Table:
    """Return the table holding the latest 'published' or 'quarantined' version of a mart."""
    return Table(warehouse.spark, f"{warehouse.root}/{DECISION_AREAS[decision]}/{name}")


def register_published(warehouse: Warehouse, select: Sequence[str] = ()) -> None:
    """Make the published versions of the selected marts, and nothing else, available to ``spark.sql``."""
    for name in select_models(select):
        table = get_area_table(warehouse, "published", name)
        if table.exists():
            table.read().createOrReplaceTempView(name)


def summarize_results_by_model(results_df: DataFrame) -> DataFrame:
    """Aggregate per-test results into one row per model."""
    counts_df = results_df.groupBy("model").agg(
        expr("count(*) AS tests"),
        expr("count_if(failures = 0) AS passed"),
        expr("count_if(failures > 0 AND severity = 'warn') AS warned"),
        expr("count_if(failures > 0 AND severity = 'error') AS failed"),
        expr("sum(failures) AS failing_rows"),
    )
    return counts_df.selectExpr(
        "*",
        "CASE WHEN failed > 0 THEN 'error' WHEN warned > 0 THEN 'warn' ELSE 'pass' END AS status",
    )


def check_models(
    warehouse: Warehouse, select: Sequence[str] = (), output: str | None = None
) -> DataFrame:
    """Test the selected models as stored, write the results under ``quality``, and return a summary per model."""
    tests = get_model_tests(select_models(select))
    return summarize_results_by_model(
        run_tests(warehouse.models(), tests, f"{output or warehouse.root}/quality")
    )


def warehouse_test_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    select: Sequence[str] = (),
) -> DataFrame:
    """Run the declared data tests against the stored models and report the outcome per model.

    If ``folder`` holds source tables instead of a warehouse, one is built in ``output`` first.
    """
    return check_models(open_or_build_warehouse(spark, folder, output), select, output)


def decide_publication(
    row_count: int, high_value_count: int | None, failed_or_warned_count: int
) -> str:
    """Return 'quarantined' for too many high-value bookings, 'blocked' if a test failed or warned, else 'published'."""
    if high_value_count and high_value_count >= QUARANTINE_THRESHOLD * row_count:
        return "quarantined"
    return "blocked" if failed_or_warned_count else "published"


def _apply_decision(
    warehouse: Warehouse, name: str, version: Commit, df: DataFrame, summary: Row
) -> dict[str, Any]:
    """Publish, quarantine or block the tested ``version`` of a mart and return the decision record."""
    high_value_expr = "sum(is_high_value_booking)" if name == "fct_bookings" else "null"
    row_count, high_value_count = df.selectExpr("count(*)", high_value_expr).first()
    decision = decide_publication(
        row_count, high_value_count, summary.failed + summary.warned
    )
    if decision in DECISION_AREAS:
        get_area_table(warehouse, decision, name).mirror(warehouse.table(name), version)
    level = logging.INFO if decision == "published" else logging.WARNING
    log.log(
        level,
        "%s is %s: %d tests failed, %d warned",
        name,
        decision,
        summary.failed,
        summary.warned,
    )
    published_table = get_area_table(warehouse, "published", name)
    return {
        "model": name,
        "row_count": row_count,
        "failed_tests": summary.failed,
        "warned_tests": summary.warned,
        "high_value_share": (
            None if high_value_count is None else high_value_count / row_count
        ),
        "decision": decision,
        "published_rows": (
            published_table.read().count() if published_table.exists() else 0
        ),
    }


def publish(warehouse: Warehouse) -> DataFrame:
    """Test every mart, then publish, block or quarantine each independently. Return the decisions.

    Publishing is a single zero-copy commit that points consumers at the tested files. If a mart is blocked or
    quarantined, consumers keep reading the previously published version.
    """
    if not warehouse.is_settled():
        raise RuntimeError("the last run has not finished; nothing was published")
    spark = warehouse.spark
    quality_path = f"{warehouse.root}/quality"
    versions = {name: warehouse.table(name).current() for name in MARTS}
    models = warehouse.models()
    summaries = {
        row.model: row
        for row in summarize_results_by_model(
            run_tests(models, get_model_tests(MARTS), quality_path)
        ).collect()
    }
    if any(
        warehouse.table(name).current() != version for name, version in versions.items()
    ):
        raise RuntimeError(
            "the warehouse changed while it was being tested; nothing was published"
        )
    decisions = run_concurrently(
        spark,
        lambda name: _apply_decision(
            warehouse, name, versions[name], models[name], summaries[name]
        ),
        MARTS,
    )
    return store(
        literal_frame(spark, decisions, DECISION_COLUMNS),
        quality_path,
        "publish_decisions",
    )


def warehouse_publish_gate(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish each mart only if all its tests pass, and quarantine bookings if too many are high-value.

    If ``folder`` holds source tables instead of a warehouse, one is built in ``output`` first.
    """
    return publish(open_or_build_warehouse(spark, folder, output))
