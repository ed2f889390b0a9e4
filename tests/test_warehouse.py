"""Test warehouse runs, failure recovery, data tests and publishing through the Python API and the CLI."""

import shutil
from pathlib import Path

import pytest

from rentmart.cli import build_parser, main
from rentmart.jobs import JOBS
from rentmart.models.rules import NEXT_RUN_TIME
from rentmart.plans.delivery import deliver_marts, deliver_table
from rentmart.plans.drift import incremental_drift
from rentmart.plans.preview import compare_rows, warehouse_change_preview
from rentmart.plans.publish import get_area_table, decide_publication, publish
from rentmart.plans.restart import simulate_interrupted_run
from rentmart.plans.warehouse import RunFailed, Warehouse
from rentmart.sources.files import Location
from rentmart.sources.raw import Sources
from rentmart.sources.retention import find_unused_folders
from rentmart.sources.tables import Table
from tests.support.compare import collect_by_key
from tests.support.rows import (
    NOON,
    booking,
    cancellation,
    partner,
    search,
    session,
    write_parquet_file,
    write_source_tables,
)
from tests.support.stories import collect_sorted_rows

# Sources that pass every data test.
CLEAN_ROWS = {
    "raw_sessions": [
        session(session_id, ended_at=NOON) for session_id in ("S1", "S2", "S3")
    ],
    "raw_searches": [search("Q1"), search("Q2", session_id="S2")],
    "raw_bookings": [booking("B1", status="pending")],
    "next_sessions": [session("S4", "2025-04-01 10:00:00")],
    "next_bookings": [booking("B1"), booking("late", "2025-01-01", session_id="S0")],
}


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    return Sources(
        spark, write_source_tables(tmp_path_factory.mktemp("clean"), **CLEAN_ROWS)
    )


@pytest.fixture(scope="module")
def built(spark, sources, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("built"))
    assert (
        main(
            [
                "build",
                "--input",
                *sources.folders,
                "--output",
                root,
                "--run-time",
                "2025-04-01",
            ],
            spark,
        )
        == 0
    )
    return root


@pytest.fixture
def warehouse(spark, built, output):
    return Warehouse(spark, shutil.copytree(built, output))


def get_model_statuses(report):
    return {
        entry.model: entry.status
        for entry in report
        if entry.status not in ("view", "kept")
    }


def test_restart_builds_only_unfinished_models(spark, warehouse, sources):
    new_sources = sources.after_load()
    first_run = get_model_statuses(
        simulate_interrupted_run(warehouse, new_sources, NEXT_RUN_TIME, "fct_sessions")
    )
    assert [
        first_run[name] for name in ("fct_bookings", "fct_sessions", "mart_funnel")
    ] == ["updated", "error", "skipped"]
    assert warehouse.table("fct_sessions").read().count() == 3
    assert any(
        "fct_sessions" in folder
        for folder in find_unused_folders(spark, warehouse.root)
    )
    with pytest.raises(RuntimeError, match="not finished"):
        publish(warehouse)

    second_run = get_model_statuses(
        simulate_interrupted_run(warehouse, new_sources, NEXT_RUN_TIME, "fct_sessions")
    )
    assert second_run == {"fct_sessions": "error", "mart_funnel": "skipped"}
    assert get_model_statuses(warehouse.run(new_sources, NEXT_RUN_TIME)) == {
        "fct_sessions": "updated",
        "mart_funnel": "built",
    }
    assert collect_by_key(
        warehouse.table("fct_bookings").read(), "booking_id", "booking_status"
    ) == {"B1": "confirmed"}
    assert sorted(
        collect_by_key(
            warehouse.table("mart_funnel").read(), "dt_date", "nr_sessions"
        ).values()
    ) == [1, 3]
    assert collect_by_key(
        incremental_drift(spark, warehouse.root), "row_id", "drift"
    ) == {"late": "missing"}

    warehouse.run(new_sources, NEXT_RUN_TIME, ["fct_bookings"], full_refresh=True)
    assert warehouse.table("fct_bookings").read().count() == 2


def test_failed_run_restarts_from_scratch_when_sources_change(spark, tmp_path, output):
    def fail_audit(staged_df):
        raise ValueError("refused")

    folder = write_source_tables(tmp_path)
    with pytest.raises(RunFailed, match="dim_partners: ValueError: refused"):
        Warehouse(spark, output, {"dim_partners": fail_audit}).run(
            Sources(spark, folder), NEXT_RUN_TIME, ["+dim_partners"]
        )
    write_source_tables(tmp_path, raw_partners=[partner("P1"), partner("P2")])
    report = Warehouse(spark, output).run(
        Sources(spark, folder), NEXT_RUN_TIME, ["+dim_partners"]
    )
    assert [(entry.status, entry.rows) for entry in report] == [
        ("view", None),
        ("built", 2),
        ("built", 2),
    ]


def test_two_percent_high_value_rate_quarantines_mart_even_if_tests_fail():
    assert [
        decide_publication(50, 1, 1),
        decide_publication(51, 1, 1),
        decide_publication(51, 1, 0),
    ] == ["quarantined", "blocked", "published"]


def test_last_good_version_stays_published(spark, warehouse, tmp_path):
    assert main(["publish", warehouse.root], spark) == 0

    bad_rows = {
        "raw_bookings": [booking(total_amount="20000")],
        "raw_sessions": [session(device="smart_tv")],
    }
    folder = write_source_tables(tmp_path / "spoilt", **bad_rows)
    warehouse.run(
        Sources(spark, folder),
        NEXT_RUN_TIME,
        ["+dim_users", "int_valid_bookings", "fct_bookings"],
    )
    decisions = collect_by_key(publish(warehouse), "model", "decision")
    assert {
        name: decision
        for name, decision in decisions.items()
        if decision != "published"
    } == {
        "dim_users": "blocked",
        "fct_bookings": "quarantined",
    }
    sql_args = [
        "sql",
        warehouse.root,
        "SELECT first_device FROM dim_users",
        "--published",
        "--output",
        str(tmp_path),
    ]
    assert main(sql_args, spark.newSession()) == 0
    assert [export.read_text() for export in tmp_path.glob("query/*/*.csv")] == [
        "first_device\nmobile\n"
    ]
    assert (
        get_area_table(warehouse, "published", "fct_bookings")
        .read()
        .first()
        .total_amount_amt
        == 100
    )
    assert (
        get_area_table(warehouse, "quarantined", "fct_bookings")
        .read()
        .first()
        .total_amount_amt
        == 20000
    )
    assert not any(
        "marts_core" in folder for folder in find_unused_folders(spark, warehouse.root)
    )

    assert main(["test", warehouse.root, "--select", "dim_users"], spark) == 1
    assert main(["test", warehouse.root, "--select", "dim_partners"], spark) == 0


def test_delivered_parquet_matches_current_rows_after_two_runs(
    spark, warehouse, sources, tmp_path
):
    destination = tmp_path / "consumers"
    mart_names = ["fct_sessions", "mart_funnel"]
    deliver_marts(warehouse, str(destination), mart_names)
    warehouse.run(sources.after_load(), NEXT_RUN_TIME)
    assert (
        main(
            [
                "deliver",
                warehouse.root,
                str(destination),
                "--as-built",
                "--select",
                *mart_names,
            ],
            spark,
        )
        == 0
    )
    for name in mart_names:
        stored_df = warehouse.table(name).read()
        delivered_df = spark.read.parquet(str(destination / name))
        assert sorted(delivered_df.dtypes) == sorted(
            stored_df.dtypes
        ) and collect_sorted_rows(
            delivered_df.select(stored_df.columns)
        ) == collect_sorted_rows(
            stored_df
        )
    assert (destination / "fct_sessions/dt_session=2025-04-01").is_dir()

    files_before = sorted(destination.rglob("*"))
    redelivery_df = deliver_marts(warehouse, str(destination), mart_names)
    assert collect_sorted_rows(redelivery_df) == [
        ("fct_sessions", 4, 4, 100),
        ("mart_funnel", 2, 2, 100),
    ]
    assert (
        sorted(destination.rglob("*")) == files_before
        and len(find_unused_folders(spark, str(destination))) == 2
    )
    with pytest.raises(FileNotFoundError, match="none of the selected marts"):
        deliver_marts(warehouse, str(destination), mart_names, published=True)


def test_failed_delivery_preserves_previous_delivery(
    spark, warehouse, tmp_path, monkeypatch
):
    def fail_staging_move(source, target, original_move=Location.move_to):
        if target.uri.endswith("/fct_sessions") and not source.uri.endswith("replaced"):
            raise OSError("made to fail for the test")
        original_move(source, target)

    table = warehouse.table("fct_sessions")
    df = warehouse.table("fct_sessions").read()
    deliver_table(table, "fct_sessions", str(tmp_path))
    with pytest.raises(ValueError, match="contact addresses"):
        deliver_table(
            table.replace(df.selectExpr("*", "user_id AS email")),
            "fct_sessions",
            str(tmp_path),
        )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", fail_staging_move)
        deliver_table(table.replace(df.limit(0)), "fct_sessions", str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/fct_sessions").count() == 3

    deliver_table(table, "fct_sessions", str(tmp_path))
    delivered_df = spark.read.parquet(f"{tmp_path}/fct_sessions")
    assert delivered_df.isEmpty() and delivered_df.dtypes == df.dtypes


def test_delivery_does_not_overwrite_unmanaged_directory(warehouse, tmp_path):
    (tmp_path / "dim_users").mkdir()
    with pytest.raises(FileExistsError, match="other than an earlier delivery"):
        deliver_marts(warehouse, str(tmp_path), ["dim_users"])


def test_preview_rebuilds_only_affected_models_without_modifying_production(
    spark, built, tmp_path, output
):
    write_parquet_file(
        tmp_path / "raw_cancellations.parquet", "raw_cancellations", [cancellation()]
    )
    files_before = sorted(Path(built).rglob("*"))
    assert collect_sorted_rows(
        warehouse_change_preview(
            spark, built, output, "raw_cancellations", str(tmp_path)
        )
    ) == [
        ("fct_bookings", 1, 1, 1, 1, 100, 100, 0, 0),
        ("int_cancellations", 0, 1, 0, 1, None, None, 0, 0),
        ("stg_cancellations", 0, 1, 0, 1, None, None, 0, 0),
    ]
    assert sorted(Path(built).rglob("*")) == files_before
    assert [table.name for table in Path(output).glob("provisional/marts*/*")] == [
        "fct_bookings"
    ]


def test_compare_rows_counts_duplicates_and_ignores_double_type_columns(spark):
    before = spark.sql(
        "SELECT * FROM VALUES ('a', 1D), ('a', 1D), (null, 1D), ('b', 1D) AS rows(name, share)"
    )
    after = spark.sql(
        "SELECT * FROM VALUES ('a', 2D), (null, 2D), ('B', 1D) AS rows(name, share)"
    )
    assert collect_sorted_rows(compare_rows("dim_users", before, after)) == [
        ("dim_users", 4, 3, 2, 1, None, None)
    ]


def test_build_fails_when_upstream_table_is_missing(spark, sources, output, capsys):
    assert (
        main(
            [
                "build",
                "--input",
                *sources.folders,
                "--output",
                output,
                "--select",
                "mart_funnel",
            ],
            spark,
        )
        == 1
    )
    assert "no table has been written" in capsys.readouterr().out


def test_sql_command_queries_views_and_tables(spark, built, capsys):
    query = "SELECT concat('rows:', count(*)) FROM stg_searches JOIN fct_sessions USING (session_id)"
    assert main(["sql", built, query], spark.newSession()) == 0
    assert "rows:2" in capsys.readouterr().out


def test_run_command_accepts_job_specific_options(spark, built, output):
    path_args = ["--input", built, "--output", output]
    assert (
        main(
            ["run", "same_day_booking_velocity", *path_args, "--min-bookings", "1"],
            spark,
        )
        == 0
    )
    assert Table(spark, f"{output}/same_day_booking_velocity").read().count() == 1
    assert (
        main(
            [
                "run",
                "top_partners_90d",
                *path_args,
                "--anchor",
                "2025-04-30",
                "--days",
                "31",
            ],
            spark,
        )
        == 0
    )
    (export,) = Path(output).glob("top_partners/*/*.csv")
    assert export.read_text().splitlines()[1:] == ["P1,test cars,0.00,1"]


def test_models_are_listed_with_their_inputs(capsys):
    assert main(["models"]) == 0
    header, _, inputs = capsys.readouterr().out.splitlines()[-3:]
    assert (header, inputs) == (
        "mart_funnel (marts_analytics, table, 17 tests)",
        "  Built from: fct_sessions",
    )


def test_every_job_is_listed_and_parses_with_default_options(capsys):
    assert main(["jobs"]) == 0
    stdout_tokens = capsys.readouterr().out.split()
    parser = build_parser()
    for name in JOBS:
        assert name in stdout_tokens
        assert parser.parse_args(["run", name, "--input", "somewhere"]).job == name
    assert parser.parse_args(
        ["run", "churn_by_definition", "--input", "x", "--windows", "7", "14"]
    ).windows == [7, 14]
