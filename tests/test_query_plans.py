"""Test the physical plan properties that determine how the models scale."""

import re
from itertools import pairwise

import pytest

from rentmart.models.access import Models, open_models
from rentmart.models.catalog import MODELS
from rentmart.plans.incremental import Lookback, get_incremental_rows


@pytest.fixture
def models(spark, awkward_folder):
    return open_models(spark, awkward_folder)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["fct_bookings", "mart_funnel", "dim_users"])
def test_models_avoid_python_udfs_cross_joins_and_single_partitions(
    models, plan_of, name
):
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition", plan_of(models[name])
    )


def test_partial_deduplication_runs_before_shuffle(models, plan_of):
    assert "row_number(), 1, Partial" in plan_of(models["stg_searches"])


def test_fct_sessions_scans_each_source_once_and_prunes_pickup_location(
    models, plan_of
):
    plan = plan_of(models["fct_sessions"])
    assert [
        plan.count(f"{table}.parquet")
        for table in ("raw_sessions", "raw_searches", "raw_bookings")
    ] == [1, 1, 1]
    assert "pickup_location" not in plan


def test_applying_load_adds_no_join_or_shuffle(models, plan_of):
    plan = plan_of(Models(models.sources.after_load())["stg_sessions"])
    assert "Join" not in plan and plan.count("hashpartitioning") == 1


def test_incremental_sessions_filter_searches_and_bookings_before_aggregating(
    spark, models, output
):
    table = (
        MODELS["fct_sessions"]
        .table(spark, output)
        .replace(models["fct_sessions"].limit(1))
    )
    batch_df = get_incremental_rows("fct_sessions", table, models, Lookback())
    plan = batch_df._jdf.queryExecution().analyzed().toString()
    nodes = re.findall(r"Aggregate \[session_id#\d+], \S+ count|Join \w+", plan)
    assert [
        next_node for node, next_node in pairwise(nodes) if node.startswith("Aggregate")
    ] == ["Join LeftSemi"] * 2


def test_tables_are_not_broadcast_unless_known_to_be_small(
    spark_without_broadcasts, awkward_folder, plan_of
):
    assert "Broadcast" not in plan_of(
        open_models(spark_without_broadcasts, awkward_folder)["fct_bookings"]
    )
