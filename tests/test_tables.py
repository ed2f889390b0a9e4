"""Test that table writes are atomic."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from rentmart.sources.files import Journal
from rentmart.sources.retention import find_unused_folders
from rentmart.sources.schemas import SchemaError
from rentmart.sources.tables import DatePartitions, Table
from tests.support.compare import collect_by_key


def rows(spark, *records):
    """Build a DataFrame from (id, day of January 2025, value) tuples."""
    values_sql = ", ".join(
        f"('{key}', make_date(2025, 1, {day or 'null'}), {value})"
        for key, day, value in records
    )
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS listed(id, day, value)")


def read_values_by_id(table):
    return collect_by_key(table.read(), "id", "value")


@pytest.fixture
def table(spark, output):
    return Table(spark, output, DatePartitions("day")).replace(
        rows(spark, ("a", 1, 1), ("b", 2, 2), ("c", 3, 3))
    )


def test_replace_preserves_snapshot_for_existing_reader(spark, table):
    snapshot_df = table.read()
    table.replace(rows(spark, ("z", 9, 9)))
    assert read_values_by_id(table) == {"z": 9}
    assert snapshot_df.count() == 3


def test_upsert_moves_key_and_rewrites_only_affected_partitions(spark, table):
    before = set(table.current().folders)
    for _ in range(2):
        table.upsert(rows(spark, ("a", 3, 10), ("d", 4, 4)), "id")
        assert read_values_by_id(table) == {"a": 10, "b": 2, "c": 3, "d": 4}
    after = set(table.current().folders)
    assert [folder[-10:] for folder in before & after] == ["2025-01-02"]
    assert not any(folder.endswith("2025-01-01") for folder in after)


def test_upsert_replaces_rows_in_null_partition(spark, table):
    table.upsert(rows(spark, ("n", None, 1), ("m", None, 1)), "id").upsert(
        rows(spark, ("n", 1, 2)), "id"
    )
    assert read_values_by_id(table) == {"a": 1, "b": 2, "c": 3, "m": 1, "n": 2}


def test_empty_upsert_is_noop_and_empty_table_keeps_schema(table):
    empty_df = table.read().filter("false")
    assert read_values_by_id(table.upsert(empty_df, "id")) == {"a": 1, "b": 2, "c": 3}
    assert table.replace(empty_df).read().dtypes == empty_df.dtypes
    assert read_values_by_id(table) == {}


def test_replace_from_drops_recent_partitions_without_new_data(spark, table):
    table.replace_from(date(2025, 1, 2), rows(spark, ("a", 1, 10), ("b", 2, 20)))
    assert read_values_by_id(table) == {"a": 1, "b": 20}


def test_upsert_rejects_schema_mismatch(spark, table):
    with pytest.raises(SchemaError, match="value"):
        table.upsert(rows(spark, ("a", 1, "'text'")), "id")


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(8).selectExpr(
        "string(id)", "date'2025-01-01' AS day", "int(1 / (id - 7)) AS value"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert read_values_by_id(table) == {"a": 1, "b": 2, "c": 3}


def test_rows_failing_audit_are_not_committed(spark, table):
    def fail_audit(staged_df):
        raise ValueError(f"{staged_df.count()} rows refused")

    with pytest.raises(ValueError, match="1 rows refused"):
        Table(spark, table.path, table.partitions, audit=fail_audit).upsert(
            rows(spark, ("a", 1, 10)), "id"
        )
    assert read_values_by_id(table)["a"] == 1
    assert len(find_unused_folders(spark, table.path)) == 1


def test_only_superseded_partitions_are_unused(spark, table):
    first_partition, *_ = sorted(table.live_folders())
    table.upsert(rows(spark, ("a", 1, 10)), "id")
    assert find_unused_folders(spark, table.path) == [first_partition]


def test_second_concurrent_writer_fails_to_commit(spark, table):
    base_version = table.current()
    conflicting_df = rows(spark, ("late", 1, 1))
    Table(spark, table.path, table.partitions).replace(rows(spark, ("early", 1, 1)))
    with pytest.raises(FileExistsError):
        table.commit(
            base_version, conflicting_df.schema, table.write_folders(conflicting_df)
        )
    assert read_values_by_id(table) == {"early": 1}


def test_reopened_journal_returns_latest_record(spark, output):
    for number in range(1, 12):
        Journal(spark, output).add(number, {"number": number})
        assert Journal(spark, output).last() == {"number": number}


def test_high_water_mark_tracks_current_max_after_upsert(spark, output):
    def make_timestamped_df(*records):
        return rows(spark, *records).selectExpr(
            "*", "make_timestamp_ntz(2025, 2, value, 0, 0, 0) AS time"
        )

    Table(spark, output, DatePartitions("day")).replace(
        make_timestamped_df(("a", 1, 9), ("b", 2, 5))
    )
    table = Table(spark, output, DatePartitions("day"), high_water="time")
    assert table.high_water_mark() == datetime(2025, 2, 9)
    assert table.upsert(
        make_timestamped_df(("a", 3, 1)), "id"
    ).high_water_mark() == datetime(2025, 2, 5)
    assert sorted(table.current().newest.values()) == [
        "2025-02-01 00:00:00",
        "2025-02-05 00:00:00",
    ]
    assert collect_by_key(table.read_previous(), "id", "value") == {"a": 9, "b": 5}
