"""Test streaming jobs with late and out-of-order data, restarting from the checkpoint between loads."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest

from rentmart.jobs import JOBS
from rentmart.models.access import open_models
from rentmart.sources.raw import Sources
from rentmart.sources.schemas import SCHEMAS
from rentmart.streaming.bookings import booking_fact_job, stream_fct_bookings_upsert
from rentmart.streaming.changes import MERGE_WIDTH, ChangeTable
from rentmart.streaming.feeds import MIN_BATCHES, replay_as_stream, read_parquet_stream
from rentmart.streaming.hourly import hourly_revenue_job
from rentmart.streaming.matches import cancellation_match_job
from rentmart.streaming.searches import burst_alert_job, clean_search_job
from rentmart.streaming.sessions import (
    click_activity_job,
    click_sessions,
    close_idle_sessions,
    session_state_job,
    stream_session_close,
)
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_same_records,
    collect_by_key,
    collect_records,
    run_reference_sql,
)
from tests.support.rows import (
    booking,
    cancellation,
    search,
    session,
    write_parquet_file,
    write_source_tables,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


class LandingDirectory:
    """A landing directory for one table's Parquet files, read as a stream."""

    def __init__(self, spark, root, table):
        self.table, self.folder = table, root / table
        self.folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self.folder), SCHEMAS[table].ddl, files_per_batch=1
        )

    def add(self, *rows):
        write_parquet_file(
            self.folder / f"{uuid.uuid4().hex}.parquet", self.table, rows
        )


def remove_last_checkpoint_commit(job):
    """Simulate a crash after the last micro-batch was applied but before it was committed to the checkpoint."""
    commits_dir = Path(job.table.path) / "_checkpoint/commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_timestamp(hour, minute=0):
    return datetime(2025, 3, 30, hour, minute)


def test_stale_version_does_not_restore_deleted_search(spark, tmp_path, output):
    landing = LandingDirectory(spark, tmp_path, "raw_searches")
    job = clean_search_job(landing.stream, output)
    assert job.drain().isEmpty()
    landing.add(search("Q1", make_timestamp(2)), search("Q2", make_timestamp(2)))
    assert job.drain().count() == 2
    landing.add(
        search("Q1", make_timestamp(3), dropoff_date="2025-01-01"),
        search("Q2", make_timestamp(3)),
    )
    job.drain()
    landing.add(
        search("Q1", make_timestamp(1)),
        search("Q2", make_timestamp(1)),
        search("Q2", make_timestamp(3)),
    )
    assert collect_by_key(job.drain(), "search_id", "tsp_searched") == {
        "Q2": make_timestamp(3)
    }


def test_streaming_booking_fact_reflects_latest_version(spark, tmp_path, output):
    landing = LandingDirectory(spark, tmp_path, "raw_bookings")
    job = booking_fact_job(
        landing.stream,
        open_models(spark, write_source_tables(tmp_path / "static")),
        output,
    )
    landing.add(
        booking("B1", make_timestamp(2)),
        booking("B2", make_timestamp(2)),
        booking("B3", make_timestamp(2), total_amount="0"),
    )
    assert job.drain().count() == 2
    landing.add(
        booking("B1", make_timestamp(3), total_amount="300"),
        booking("B2", make_timestamp(3), partner_id="P9"),
        booking("B3", make_timestamp(1)),
    )
    job.drain()
    remove_last_checkpoint_commit(job)
    assert collect_by_key(job.drain(), "booking_id", "commission_revenue_brl_amt") == {
        "B1": 30
    }


def test_hourly_totals_apply_retractions_exactly_once(spark, tmp_path, output):
    landing = LandingDirectory(spark, tmp_path, "raw_bookings")
    job = hourly_revenue_job(landing.stream, output)
    landing.add(
        booking("B1", make_timestamp(1)),
        booking("B2", make_timestamp(2)),
        booking("B3", make_timestamp(2, 30)),
    )
    assert collect_by_key(job.drain(), "hour_start", "gross_amt") == {
        make_timestamp(1): 100,
        make_timestamp(2): 200,
    }
    landing.add(
        booking("B1", make_timestamp(2, 5), total_amount="7"),
        booking("B2", make_timestamp(3), total_amount="0"),
        booking("B3", make_timestamp(0)),
    )
    assert collect_by_key(job.drain(), "hour_start", "gross_amt") == {
        make_timestamp(2): 107
    }
    remove_last_checkpoint_commit(job)
    assert collect_by_key(job.drain(), "hour_start", "nr_bookings", "gross_amt") == {
        make_timestamp(2): (2, 107)
    }


def test_cancellations_join_bookings_in_any_arrival_order(spark, tmp_path, output):
    bookings = LandingDirectory(spark, tmp_path, "raw_bookings")
    cancellations = LandingDirectory(spark, tmp_path, "raw_cancellations")
    job = cancellation_match_job(bookings.stream, cancellations.stream, output)

    def collect_matches():
        return collect_by_key(
            job.drain(), "cancellation_id", "total_amount_amt", "is_refund_anomaly_flag"
        )

    cancellations.add(
        cancellation("C1", make_timestamp(5), refund_amount="150"),
        cancellation("C2", make_timestamp(5)),
    )
    bookings.add(booking("B2", make_timestamp(1), total_amount="20"))
    assert collect_matches() == {"C1": (None, False), "C2": (None, False)}
    cancellations.add(cancellation("C2", make_timestamp(6), booking_id="B2"))
    bookings.add(booking("B1", make_timestamp(1)))
    assert collect_matches() == {"C1": (100, True), "C2": (20, False)}
    bookings.add(booking("B1", make_timestamp(2), total_amount="0"))
    assert collect_matches() == {"C1": (None, False), "C2": (20, False)}


def test_burst_alert_counts_late_searches_and_ignores_duplicates(
    spark, tmp_path, output
):
    landing = LandingDirectory(spark, tmp_path, "raw_searches")
    job = burst_alert_job(landing.stream, output, limit=2)
    landing.add(
        search("Q1", make_timestamp(1)),
        search("Q1", make_timestamp(1)),
        search("Q2", make_timestamp(1, 4)),
        search("Q9", "2026-01-01"),
    )
    assert job.drain().isEmpty()
    landing.add(
        search("Q1", make_timestamp(1)),
        search("Q3", make_timestamp(1, 2), partner_id_clicked="P1"),
    )
    assert collect_by_key(job.drain(), "window_start", "nr_searches", "nr_clicks") == {
        make_timestamp(1): (3, 1)
    }


def test_idle_session_times_out_without_input_and_end_event_overrides_timeout(
    spark, tmp_path, output
):
    def create_job_at(now):
        stream = read_parquet_stream(
            spark,
            str(tmp_path / "inbox"),
            f"{SCHEMAS['raw_sessions'].ddl}, load_no int",
        )
        return session_state_job(stream, output, lambda: now)

    first_load = [
        session("S1", make_timestamp(9)),
        session("S2", make_timestamp(9)),
        session("S2", make_timestamp(10), is_bot=True),
        session("S3", make_timestamp(10)),
    ]
    write_parquet_file(
        tmp_path / "inbox/load_no=0/rows.parquet", "raw_sessions", first_load
    )
    job = create_job_at(make_timestamp(12))
    assert set(collect_by_key(job.drain(), "session_id", "state").values()) == {"open"}
    close_idle_sessions(job.table, datetime(2025, 3, 31, 10))
    assert collect_by_key(job.table.read(), "session_id", "state") == {
        "S1": "forced",
        "S2": "forced",
        "S3": "open",
    }
    second_load = [
        session("S1", make_timestamp(8), ended_at=make_timestamp(11)),
        session("S2", make_timestamp(1), is_bot=True),
    ]
    write_parquet_file(
        tmp_path / "inbox/load_no=1/rows.parquet", "raw_sessions", second_load
    )
    assert collect_by_key(
        create_job_at(datetime(2025, 4, 1)).drain(), "session_id", "state"
    ) == {"S1": "ended", "S3": "forced"}


def test_late_event_merges_two_sessions(spark, tmp_path, output):
    landing = LandingDirectory(spark, tmp_path, "events")
    job = click_activity_job(landing.stream, output)
    first, middle, last = (
        {"event_id": 1, "user_id": 1, "ts": ts}
        for ts in (make_timestamp(1), make_timestamp(1, 30), make_timestamp(2))
    )
    landing.add(first, last)
    assert click_sessions(job.drain()).count() == 2
    landing.add(middle, first)
    assert collect_by_key(
        click_sessions(job.drain()), "session_start", "session_end", "nr_events"
    ) == {make_timestamp(1): (make_timestamp(2), 3)}


@pytest.mark.parametrize("nr_files", [None, 1, 6])
def test_replay_reads_directories_in_place_and_splits_only_standalone_files(
    spark, tmp_path, output, nr_files
):
    searches = [search(f"Q{n}") for n in range(60)]
    paths = (
        [f"raw_searches/{part}.parquet" for part in range(nr_files)]
        if nr_files
        else ["raw_searches.parquet"]
    )
    for part, path in enumerate(paths):
        write_parquet_file(
            tmp_path / path, "raw_searches", searches[part :: len(paths)]
        )
    job = clean_search_job(
        replay_as_stream(Sources(spark, str(tmp_path)), "raw_searches", output), output
    )
    assert job.drain().count() == 60
    assert job.table.has_batch(MIN_BATCHES - 1) == (nr_files != 1)
    assert (Path(output) / "inbox").exists() == (nr_files is None)


@pytest.fixture(scope="module")
def after_growing(spark, tmp_path_factory):
    """Run each streaming job as its sources grow to one, two and four files; return futures of the final records."""
    root = tmp_path_factory.mktemp("growing")
    tables = generate_edge_case_tables()
    streaming_tables = [
        "raw_sessions",
        "next_sessions",
        "raw_searches",
        "raw_bookings",
        "raw_cancellations",
        "events",
    ]

    def run_incrementally(name):
        # The streaming booking fact treats all other tables as static.
        job_tables = (
            ["raw_bookings"]
            if name == "stream_fct_bookings_upsert"
            else streaming_tables
        )
        folder = write_source_tables(
            root / name / "sources", folders=job_tables, **tables
        )
        for parts in ([0], [1], [2, 3]):
            for table, part in product(job_tables, parts):
                write_parquet_file(
                    f"{folder}/{table}/{part}.parquet", table, tables[table][part::4]
                )
            result_df = JOBS[name](spark, folder, str(root / name / "output"))
        return collect_records(result_df)

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_incrementally, name) for name in STREAMING_JOBS}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_incremental_streaming_runs_match_batch_result(
    after_growing, awkward_folder, name
):
    assert_same_records(
        after_growing[name].result(), run_reference_sql(name, awkward_folder)
    )


def test_reused_load_number_accepts_appends_but_rejects_changed_rows(
    spark, tmp_path, output
):
    def run_load(rows, **options):
        write_parquet_file(tmp_path / "next_sessions.parquet", "next_sessions", rows)
        return collect_by_key(
            stream_session_close(spark, folder, output, **options),
            "session_id",
            "state",
        )

    folder = write_source_tables(tmp_path)
    run_load([session("S1")])
    write_parquet_file(
        tmp_path / "raw_sessions.parquet", "raw_sessions", [session("S0")]
    )
    assert run_load([session("S1"), session("S2")]) == dict.fromkeys(
        ["S0", "S1", "S2"], "forced"
    )
    with pytest.raises(ValueError, match="greater load_no"):
        run_load([session("S1", make_timestamp(1), ended_at=make_timestamp(2))])
    assert (
        run_load(
            [session("S1", make_timestamp(1), ended_at=make_timestamp(2))], load_no=2
        )["S1"]
        == "ended"
    )


def test_streaming_booking_fact_reloads_lookups_on_restart(spark, tmp_path, output):
    def run_load(load_no, **static_tables):
        folder = write_source_tables(
            tmp_path / "sources", folders=["raw_bookings"], **static_tables
        )
        bookings = [
            booking(f"B{n}", make_timestamp(load_no), session_id=f"S{n}")
            for n in (1, 2)
        ]
        write_parquet_file(
            f"{folder}/raw_bookings/{load_no}.parquet", "raw_bookings", bookings
        )
        fact_df = stream_fct_bookings_upsert(spark, folder, output)
        return collect_by_key(fact_df, "booking_id", "channel_name", "cancellation_id")

    first_result = run_load(
        1,
        raw_sessions=[session("S1"), session("S2")],
        raw_cancellations=[cancellation()],
    )
    assert first_result == {"B1": ("direct", "C1"), "B2": ("direct", None)}
    assert run_load(2, raw_sessions=[session("S1", channel="affiliate")]) == {
        "B1": ("affiliate", None),
        "B2": (None, None),
    }


def test_compaction_limits_folder_count_and_keeps_latest_versions(spark, output):
    table = ChangeTable(spark, output, "key")
    expected = {}
    for value in range(MERGE_WIDTH + 2):
        key, version = value % 3, value * 7 % 19
        table.upsert(
            spark.sql(f"SELECT {key} AS key, {version} AS version, {value} AS value")
        )
        expected[key] = max(expected.get(key, ()), (version, value))
    assert len(table.notes()["sizes"]) < MERGE_WIDTH
    assert collect_by_key(table.read(), "key", "value") == {
        key: value for key, (_, value) in expected.items()
    }
