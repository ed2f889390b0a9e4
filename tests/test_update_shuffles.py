"""Test that writing the session fact shuffles its rows once and incremental updates do not shuffle historical rows."""

from datetime import datetime, timedelta

import pytest

from rentmart.models.access import Models
from rentmart.models.catalog import MODELS
from rentmart.models.rules import NEXT_RUN_TIME
from rentmart.plans import incremental
from rentmart.sources.raw import Sources
from tests.support.rows import search, session, write_source_tables
from tests.support.scans import shuffled_rows, shuffles
from tests.support.stories import collect_sorted_rows

# 100 sessions on each of 10 dates spaced 30 days apart, ending on 2025-03-31.
TIMES = [
    datetime(2025, 3, 31, 9) - timedelta(days=30 * (n // 100)) for n in range(1000)
]


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("history"),
        raw_sessions=[session(f"S{n}", ts) for n, ts in enumerate(TIMES)],
        raw_searches=[
            search(f"Q{n}", ts, session_id=f"S{n}") for n, ts in enumerate(TIMES)
        ],
        next_searches=[search("late", TIMES[0], session_id="S0")],
    )


def test_full_session_rows_are_shuffled_only_by_date(
    spark, spark_without_small_tables, awkward_folder, output
):
    sources = Sources(spark_without_small_tables, awkward_folder)
    with shuffles(spark) as exchanges:
        table = incremental.get_or_build_fact(
            "fct_sessions", sources, output, NEXT_RUN_TIME
        )
    session_partitionings = [
        partitioning
        for partitioning, columns in exchanges
        if "page_views_qty" in columns
    ]
    assert session_partitionings and all(
        "dt_session" in partitioning for partitioning in session_partitionings
    )
    expected = Models(Sources(spark, awkward_folder))["fct_sessions"]
    assert table.read().dtypes == expected.dtypes and collect_sorted_rows(
        table.read()
    ) == collect_sorted_rows(expected)


def test_upsert_does_not_shuffle_existing_keys(
    spark, spark_without_small_tables, history, output
):
    incremental.get_or_build_fact(
        "fct_sessions", Sources(spark, history), output, NEXT_RUN_TIME
    )
    table = MODELS["fct_sessions"].table(spark_without_small_tables, output)
    before = collect_sorted_rows(table.read())
    with shuffled_rows(spark) as row_counts:
        table.upsert(table.read().filter("session_id IN ('S0', 'S1')"), "session_id")
    assert 0 < max(row_counts) <= 100 and collect_sorted_rows(table.read()) == before


def test_incremental_batch_aggregates_only_searches_for_its_sessions(
    spark, spark_without_small_tables, history, output
):
    table = incremental.get_or_build_fact(
        "fct_sessions", Sources(spark, history), output, NEXT_RUN_TIME
    )
    models = Models(
        Sources(spark_without_small_tables, history).after_load(), NEXT_RUN_TIME
    )
    assert models["stg_searches"].count() == 1001
    with shuffled_rows(spark) as row_counts:
        batch = incremental.get_incremental_rows(
            "fct_sessions", table, models, incremental.Lookback()
        ).collect()
    assert {row.session_id: row.max_search_intensity for row in batch} == {
        f"S{n}": 1 for n in range(100)
    } | {"S0": 2}
    assert 0 < max(row_counts) < len(TIMES) / 2
