"""Test that a large source is checked for duplicate IDs only once, regardless of how often it is read."""

from rentmart.models.access import Models
from rentmart.sources.raw import Sources
from rentmart.sources.scratch import temporary_scratch
from tests.support.compare import collect_by_key
from tests.support.rows import booking, write_source_tables
from tests.support.scans import shuffles


def test_duplicate_id_filter_is_reused_across_source_reads(
    spark_without_small_tables, tmp_path
):
    source_dir = write_source_tables(
        tmp_path,
        raw_bookings=[
            booking("B1", "2025-03-01", status="pending"),
            booking("B1"),
            booking("B2", status="pending"),
        ],
        next_bookings=[booking("B2", "2025-03-01", status="completed")],
    )
    sources = Sources(spark_without_small_tables, source_dir)

    def get_booking_statuses(input_sources):
        return collect_by_key(
            Models(input_sources)["stg_bookings"], "booking_id", "booking_status"
        )

    with temporary_scratch():
        initial_statuses = get_booking_statuses(sources)
    with shuffles(sources.spark) as exchanges:
        assert (
            get_booking_statuses(sources)
            == initial_statuses
            == {"B1": "confirmed", "B2": "pending"}
        )
    assert exchanges and all(
        "booking_id" in partition_keys for partition_keys, _ in exchanges
    )
    assert get_booking_statuses(sources.after_load()) == {
        "B1": "confirmed",
        "B2": "completed",
    }
