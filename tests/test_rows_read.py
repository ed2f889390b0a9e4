"""Use scan row counts to verify that daily runs and micro-batches read recent data, not the full history."""

from datetime import datetime, timedelta

import pytest

from rentmart.customers.daily import customer_success_incremental_run
from rentmart.models.access import Models, open_models
from rentmart.models.rules import DEFAULT_RUN_TIME
from rentmart.plans.incremental import Lookback, update_fact
from rentmart.plans.loads import merge_load
from rentmart.plans.warehouse import Warehouse
from rentmart.reports.partners import top_partners_90d
from rentmart.sources.raw import Sources
from rentmart.streaming.bookings import stream_fct_bookings_upsert
from rentmart.streaming.hourly import stream_hourly_revenue
from rentmart.streaming.matches import stream_booking_cancellation_match
from rentmart.streaming.sessions import stream_session_close
from tests.support.rows import (
    booking,
    cancellation,
    search,
    session,
    write_parquet_file,
    write_source_tables,
)
from tests.support.scans import largest_scans
from tests.support.stories import collect_sorted_rows

# Ten rows on each of 20 Mondays, the last on 31 March 2025.
TIMES = [datetime(2025, 3, 31, 9) - timedelta(weeks=n // 10) for n in range(200)]
HISTORICAL_ROWS = {
    "raw_sessions": [session(f"S{n}", time) for n, time in enumerate(TIMES)],
    "raw_searches": [
        search(f"Q{n}", time, session_id=f"S{n}") for n, time in enumerate(TIMES)
    ],
    "raw_bookings": [
        booking(f"B{n}", time, session_id=f"S{n}") for n, time in enumerate(TIMES)
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("history"), **HISTORICAL_ROWS)


@pytest.fixture(scope="module")
def warehouse(spark, folder, tmp_path_factory):
    built_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    built_warehouse.run(Sources(spark, folder), DEFAULT_RUN_TIME)
    return built_warehouse


@pytest.mark.parametrize(
    "name, base, time, nr_recent",
    [
        ("fct_bookings", "int_valid_bookings", "tsp_booked", 20),
        ("fct_sessions", "int_valid_sessions", "tsp_ended_final", 30),
    ],
)
def test_fact_update_reads_only_keys_from_old_partitions(
    spark, warehouse, name, base, time, nr_recent
):
    rows_before = collect_sorted_rows(warehouse.table(name).read())
    with largest_scans(spark, f"/{base}/", f"/{name}/ {time}") as rows_scanned:
        update_fact(name, warehouse.table(name), warehouse.models(), Lookback())
    assert rows_scanned == {f"/{base}/": nr_recent, f"/{name}/ {time}": 20}
    assert collect_sorted_rows(warehouse.table(name).read()) == rows_before


def test_top_partners_report_scans_last_90_days(spark, warehouse):
    with largest_scans(spark, "/fct_bookings/") as rows_scanned:
        assert top_partners_90d(spark, warehouse.root).first().total_bookings == 130
    assert rows_scanned["/fct_bookings/"] == 140


def test_incremental_customer_run_scans_last_30_days(spark, warehouse, output):
    initial_rows = collect_sorted_rows(
        customer_success_incremental_run(spark, warehouse.root, output)
    )
    with largest_scans(spark, "/fct_sessions/", "/fct_bookings/") as rows_scanned:
        assert (
            collect_sorted_rows(
                customer_success_incremental_run(spark, warehouse.root, output)
            )
            == initial_rows
        )
    assert rows_scanned == {"/fct_sessions/": 50, "/fct_bookings/": 50}


@pytest.mark.parametrize("kind", ["stored table", "folder by date"])
def test_time_filter_prunes_old_source_partitions(spark, folder, output, kind):
    sources = Sources(spark, folder)
    if kind == "stored table":
        merge_load(sources, "raw_bookings", output)
    else:
        bookings_df = sources["raw_bookings"].selectExpr(
            "*", "date(booked_at) AS event_date"
        )
        bookings_df.write.partitionBy("event_date").parquet(f"{output}/raw_bookings")
    with largest_scans(spark, "/raw_bookings") as rows_scanned:
        assert (
            Models(Sources(spark, output))
            .since("raw_bookings", TIMES[10])["stg_bookings"]
            .count()
            == 20
        )
    assert rows_scanned["/raw_bookings"] == 20


def test_large_search_table_is_materialized_before_hot_key_detection(
    spark_without_broadcasts, folder
):
    searches_df = open_models(spark_without_broadcasts, folder)["int_valid_searches"]
    assert (
        not any("raw_searches" in file for file in searches_df.inputFiles())
        and searches_df.count() == 200
    )


@pytest.mark.parametrize(
    "job",
    [
        stream_fct_bookings_upsert,
        stream_booking_cancellation_match,
        stream_hourly_revenue,
        stream_session_close,
    ],
)
def test_micro_batch_with_late_update_does_not_scan_full_history(
    spark, tmp_path, output, job
):
    times = [datetime(2025, 3, 1) - timedelta(minutes=5 * n) for n in range(40_000)]
    history = {
        "raw_sessions": [
            session(f"S{n}", time)
            for n, time in enumerate([*times, "2025-04-01 12:00:00"])
        ],
        "raw_cancellations": [
            cancellation(f"C{n}", time, booking_id=f"B{n}")
            for n, time in enumerate(times)
        ],
    }
    source_dir = write_source_tables(
        tmp_path / "sources", folders=["raw_bookings"], **history
    )
    bookings_dir = tmp_path / "sources/raw_bookings"
    write_parquet_file(
        bookings_dir / "1.parquet",
        "raw_bookings",
        [booking(f"B{n}", time) for n, time in enumerate(times)],
    )
    before_df = job(spark, source_dir, output)

    write_parquet_file(
        bookings_dir / "2.parquet",
        "raw_bookings",
        [booking("B30000", total_amount=7, session_id="S39999")],
    )
    options = {"run_time": datetime(2025, 4, 3)} if job is stream_session_close else {}
    with largest_scans(spark, "parquet") as rows_scanned:
        after_df = job(spark, source_dir, output, **options)
    assert 0 < rows_scanned["parquet"] <= len(times) / 10
    assert after_df.exceptAll(before_df).count() == (
        2 if job is stream_hourly_revenue else 1
    )
