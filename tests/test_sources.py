"""Test source schema enforcement, scratch directories and exports."""

import csv
import os
from datetime import datetime
from decimal import Decimal
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc, lit, posexplode

from rentmart.models.access import Models
from rentmart.models.rules import DEFAULT_RUN_TIME
from rentmart.plans.loads import read_validated_load, merge_load
from rentmart.plans.warehouse import (
    Warehouse,
    warehouse_full_build,
    warehouse_incremental_run,
)
from rentmart.session import using_defaults
from rentmart.sources.exports import export_csv
from rentmart.sources.files import Location
from rentmart.sources.raw import Sources
from rentmart.sources.schemas import CANCELLATIONS, SchemaError
from rentmart.sources.scratch import (
    IterationCheckpoint,
    materialize,
    get_scratch_root,
    temporary_scratch,
)
from rentmart.streaming.searches import stream_search_dedup
from tests.support.compare import collect_by_key
from tests.support.rows import (
    make_arrow_table,
    booking,
    cancellation,
    search,
    session,
    write_parquet_file,
    write_source_tables,
)

RATE_HEADER = "date_day,from_currency_code,to_currency_code,exchange_rate"


def load_rates_from_csv(spark, source_dir, *lines):
    (source_dir / "exchange_rates.csv").write_text("\n".join(lines))
    return Sources(spark, str(source_dir))["exchange_rates"]


def test_csv_columns_are_cast_to_declared_types(spark, tmp_path):
    rates_df = load_rates_from_csv(
        spark, tmp_path, RATE_HEADER, '2024-01-02,"USD",BRL,5.1'
    )
    assert dict(rates_df.dtypes)["date_day"] == "date"
    assert collect_by_key(rates_df, "from_currency_code", "exchange_rate") == {
        "USD": Decimal("5.1")
    }


def test_csv_distinguishes_empty_string_from_null(spark, tmp_path):
    assert load_rates_from_csv(spark, tmp_path, RATE_HEADER, ',"",,').collect() == [
        (None, "", None, None)
    ]


def test_missing_column_raises_schema_error(spark, tmp_path):
    with pytest.raises(SchemaError, match="exchange_rate$"):
        load_rates_from_csv(
            spark, tmp_path, RATE_HEADER.rpartition(",")[0], "2024-01-02,USD,BRL"
        )


@pytest.mark.parametrize(
    "day, value",
    [
        ("2024-02-30", 5),
        ("2025", 5),
        ("2025-03-04 junk", 5),
        ("2024-01-02", "five"),
        ("2024-01-02", "0.0000001"),
    ],
)
def test_invalid_or_lossy_cast_fails_job(spark, tmp_path, day, value):
    with pytest.raises(PySparkException, match="does not fit"):
        load_rates_from_csv(
            spark, tmp_path, RATE_HEADER, f"{day},USD,BRL,{value}"
        ).collect()


def test_timestamp_must_be_complete_without_time_zone_or_excess_precision(
    spark, tmp_path
):
    def read_timestamp(timestamp):
        (tmp_path / "events.csv").write_text(
            f"event_id,ts,user_id,event_type\n1,{timestamp},1,click"
        )
        return Sources(spark, str(tmp_path))["events"].first().ts

    assert read_timestamp("2025-03-04T10:11:12.5") == datetime(
        2025, 3, 4, 10, 11, 12, 500_000
    )
    for timestamp in (
        "2025-03",
        "2025-03-04 10:11:12+02:00",
        "2025-03-04 10:11:12.1234567",
    ):
        with pytest.raises(PySparkException, match="does not fit"):
            read_timestamp(timestamp)


def write_sources_with_missing_column(
    source_dir, table, make_row, missing_column, file_index
):
    """Write the source tables with three files for ``table``, omitting a column from the one at ``file_index``."""
    write_source_tables(source_dir, folders=[table])
    (source_dir / table).mkdir()
    for n in range(3):
        arrow_table = make_arrow_table(table, [make_row(f"id{n}")])
        pq.write_table(
            arrow_table.drop_columns([missing_column] * (n == file_index)),
            source_dir / table / f"a+ {n}.parquet",
        )
    return str(source_dir)


@pytest.mark.parametrize("position", range(3))
@pytest.mark.parametrize(
    "job, table",
    [
        (partial(warehouse_full_build, select=["int_cancellations"]), "raw_bookings"),
        (
            partial(warehouse_incremental_run, select=["int_cancellations"]),
            "next_bookings",
        ),
        (
            lambda spark, source_dir, output: merge_load(
                Sources(spark, source_dir), "raw_bookings", output
            ),
            "next_bookings",
        ),
    ],
    ids=["full build", "daily run", "load merge"],
)
def test_missing_column_in_any_file_fails_job(
    spark, tmp_path, output, job, table, position
):
    source_dir = write_sources_with_missing_column(
        tmp_path / "sources", table, booking, "total_amount", position
    )
    write_parquet_file(
        f"{source_dir}/raw_cancellations.parquet", "raw_cancellations", [cancellation()]
    )
    Warehouse(spark, output).run(
        Sources(spark, source_dir), DEFAULT_RUN_TIME, ["stg_partners"]
    )
    with pytest.raises(Exception, match="lacks the columns? total_amount"):
        job(spark, source_dir, output)


@pytest.mark.parametrize("column", ["user_id", "ended_at", "page_views", "is_bot"])
def test_distinguishes_missing_column_from_all_null_column(spark, tmp_path, column):
    make_row = partial(session, **{column: None})
    full_schema_dir = write_sources_with_missing_column(
        tmp_path / "whole", "raw_sessions", make_row, column, None
    )
    assert [
        row[column] for row in Sources(spark, full_schema_dir)["raw_sessions"].collect()
    ] == [None] * 3
    with pytest.raises(Exception, match=f"1.parquet lacks the column {column}"):
        Sources(
            spark,
            write_sources_with_missing_column(
                tmp_path / "holed", "raw_sessions", make_row, column, 1
            ),
        )["raw_sessions"].collect()


def test_file_with_missing_column_fails_stream(spark, tmp_path):
    with pytest.raises(Exception, match="lacks the column dropoff_date"):
        stream_search_dedup(
            spark,
            write_sources_with_missing_column(
                tmp_path, "raw_searches", search, "dropoff_date", 2
            ),
        )


def test_directory_fingerprint_detects_same_size_rewrite(spark, tmp_path):
    fingerprints = []
    for text, mtime in (("a", 1000), ("a", 1000), ("b", 2000)):
        (tmp_path / "rows.csv").write_text(text)
        os.utime(tmp_path / "rows.csv", (mtime, mtime))
        fingerprints.append(Location(spark, str(tmp_path)).fingerprint())
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


def test_load_supersedes_raw_rows_regardless_of_timestamp(spark, tmp_path):
    source_dir = write_source_tables(
        tmp_path,
        raw_bookings=[booking("B1"), booking("B2")],
        next_bookings=[booking("B1", "2024-01-01")],
    )
    loaded_sources = Sources(spark, source_dir).after_load()
    assert collect_by_key(loaded_sources["raw_bookings"], "booking_id", "booked_at")[
        "B1"
    ] == datetime(2024, 1, 1)
    for sources in (
        loaded_sources,
        loaded_sources.since("raw_bookings", datetime(2025, 1, 1)),
    ):
        recent_df = Models(sources)["stg_bookings"].filter("tsp_booked >= '2025-01-01'")
        assert [row.booking_id for row in recent_df.collect()] == ["B2"]


def test_merged_loads_accumulate_and_can_be_read_as_sources(spark, tmp_path, output):
    first_load_dir = write_source_tables(
        tmp_path / "first",
        raw_bookings=[booking("B1")] * 2,
        next_bookings=[booking("B2")],
    )
    updated_booking = booking("B1", "2025-01-01", status="no_show")
    write_parquet_file(
        tmp_path / "second/next_bookings.parquet", "next_bookings", [updated_booking]
    )
    merge_load(Sources(spark, first_load_dir), "raw_bookings", output)
    merge_metrics = [
        merge_load(
            Sources(spark, str(tmp_path / "second")), "raw_bookings", output
        ).first()
        for _ in range(2)
    ]
    assert [
        (row.rows_before, row.rows_deleted, row.rows_after) for row in merge_metrics
    ] == [(3, 2, 2), (2, 1, 2)]
    merged_sources = Sources(spark, [output, first_load_dir])
    assert collect_by_key(merged_sources["raw_bookings"], "booking_id", "status") == {
        "B1": "no_show",
        "B2": "confirmed",
    }
    assert merged_sources["raw_partners"].count() == 1


def test_load_with_unknown_column_raises_schema_error(spark, tmp_path):
    (tmp_path / "next_cancellations.csv").write_text(
        ",".join([*CANCELLATIONS.types, "voucher"])
    )
    with pytest.raises(SchemaError, match="voucher"):
        read_validated_load(Sources(spark, str(tmp_path)), "raw_cancellations")


def test_temporary_scratch_removes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_scratch():
        files = [Path(urlparse(uri).path) for uri in materialize(outer_df).inputFiles()]
        assert all(
            file.is_relative_to(urlparse(get_scratch_root(spark)).path)
            and file.exists()
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_iteration_checkpoint_keeps_only_latest_state(spark):
    checkpoint = IterationCheckpoint(spark.range(3))
    files = [Path(urlparse(uri).path) for uri in checkpoint.rows.inputFiles()]
    assert checkpoint.advance(checkpoint.rows.filter("id > 0")).count() == 2
    assert not any(file.exists() for file in files)


def make_fake_spark_session(master, **settings):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, applicationId="app"
    )
    return SimpleNamespace(
        conf={f"spark.{name}.dir": value for name, value in settings.items()},
        sparkContext=context,
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    assert (
        get_scratch_root(make_fake_spark_session(master, checkpoint="hdfs:///scratch/"))
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_spark_session(master, local="/disk"))


def test_local_mode_uses_spark_local_dir_for_scratch():
    assert (
        get_scratch_root(make_fake_spark_session("local[2]", local="/first,/second"))
        == "file:/first/rentmart-app"
    )


def test_defaults_are_temporary_and_do_not_override_session_config(spark):
    with using_defaults(
        spark, {"spark.sql.shuffle.partitions": "99", "rentmart.test": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") != "99"
        assert spark.conf.get("rentmart.test") == "on"
    assert spark.conf.get("rentmart.test", None) is None


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_csv_export_is_sorted_and_round_trips(request, session, output):
    names = [' cars, "quick" ', "two\nlines", "ágil"]
    report_df = (
        request.getfixturevalue(session)
        .range(1)
        .select(posexplode(lit(names)).alias("n", "name"))
    )
    result_df = export_csv(report_df, output, "report", desc("n"))
    exported_names = []
    for file in sorted(Path(output).glob("report/*/*.csv")):
        with file.open(encoding="utf-8", newline="") as csv_file:
            exported_names += [row["name"] for row in csv.DictReader(csv_file)]
    assert exported_names == [row.name for row in result_df.collect()] == names[::-1]
