"""Helpers that capture scan and shuffle statistics from Spark query plans and metrics."""

import re
from collections import Counter
from contextlib import contextmanager


def _scala_seq_to_list(spark, sequence):
    return list(spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(sequence))


def _get_sql_status_store(spark):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return spark._jsparkSession.sharedState().statusStore()


def _get_last_execution_id(spark):
    store = _get_sql_status_store(spark)
    return (
        store.executionsList().last().executionId() if store.executionsCount() else -1
    )


@contextmanager
def largest_scans(spark, *marks):
    """Yield a counter, populated on exit, of the maximum Parquet scan row count for each pattern in ``marks``.

    A scan matches when its description contains every word of the pattern.
    """
    max_rows = Counter()
    first_execution_id = _get_last_execution_id(spark) + 1
    yield max_rows
    store = _get_sql_status_store(spark)
    for execution_id in range(first_execution_id, _get_last_execution_id(spark) + 1):
        metrics_text = store.executionMetrics(execution_id).mkString("\n\n")
        metrics_by_id = dict(
            entry.split(" -> ") for entry in metrics_text.split("\n\n") if entry
        )
        for node in _scala_seq_to_list(spark, store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet"):
                (rows_metric,) = (
                    metric
                    for metric in _scala_seq_to_list(spark, node.metrics())
                    if metric.name() == "number of output rows"
                )
                row_count = int(
                    metrics_by_id.get(str(rows_metric.accumulatorId()), "0").replace(
                        ",", ""
                    )
                )
                for pattern in marks:
                    if all(word in node.desc() for word in pattern.split()):
                        max_rows[pattern] = max(max_rows[pattern], row_count)


@contextmanager
def shuffled_rows(spark):
    """Yield a list, populated on exit, of the number of rows written by each shuffle in the block."""
    row_counts = []
    first_execution_id = _get_last_execution_id(spark) + 1
    yield row_counts
    store = _get_sql_status_store(spark)
    for execution_id in range(first_execution_id, _get_last_execution_id(spark) + 1):
        metrics_text = store.executionMetrics(execution_id).mkString("\n\n")
        metrics_by_id = dict(
            entry.split(" -> ") for entry in metrics_text.split("\n\n") if entry
        )
        for node in _scala_seq_to_list(spark, store.planGraph(execution_id).allNodes()):
            if node.name() == "Exchange":
                (rows_metric,) = (
                    metric
                    for metric in _scala_seq_to_list(spark, node.metrics())
                    if metric.name() == "shuffle records written"
                )
                row_counts.append(
                    int(
                        metrics_by_id.get(
                            str(rows_metric.accumulatorId()), "0"
                        ).replace(",", "")
                    )
                )


@contextmanager
def shuffles(spark):
    """Yield a list, populated on exit, of the partitioning and input columns of each shuffle planned in the block."""
    exchanges = []
    first_execution_id = _get_last_execution_id(spark) + 1
    yield exchanges
    store = _get_sql_status_store(spark)
    for execution_id in range(first_execution_id, _get_last_execution_id(spark) + 1):
        plan = store.execution(execution_id).get().physicalPlanDescription()
        for columns, partitioning in re.findall(
            r"\) Exchange\nInput \S+ (.*)\nArguments: (.*)", plan
        ):
            exchanges.append((partitioning, set(re.findall(r"(\w+)#\d", columns))))
