"""Test that drift detection avoids shuffling full fact rows."""

from rentmart.plans.drift import diff_fact_snapshots, incremental_drift
from tests.support.rows import session, write_source_tables
from tests.support.scans import shuffled_rows


def test_wide_rows_are_compared_by_hash(spark):
    def build_snapshot(changed_id):
        return spark.range(3).selectExpr(
            "string(id) AS booking_id",
            "timestamp_ntz'2025-03-01' AS tsp_booked",
            "1.5 AS total_amount_brl_amt",
            "'confirmed' AS booking_status",
            f"concat(repeat('long ', 200), if(id = {changed_id}, 'new', 'old')) AS note",
        )

    diff_df = diff_fact_snapshots(
        "fct_bookings", build_snapshot(-1), build_snapshot(-1), build_snapshot(1)
    )
    assert [(row.row_id, row.is_picked_up) for row in diff_df.collect()] == [
        ("1", False)
    ]
    plan = diff_df._jdf.queryExecution().optimizedPlan().toString()
    assert "sha2" in plan and ", note, " not in plan


def test_unchanged_partitions_are_shuffled_once(spark, tmp_path):
    old_sessions = [session(f"S{i}", "2025-01-01") for i in range(1000)]
    updated_sessions = [
        session("S0", "2025-01-01", device="tablet"),
        session("recent", device="tablet"),
    ]
    folder = write_source_tables(
        tmp_path,
        raw_sessions=[*old_sessions, session("recent")],
        next_sessions=updated_sessions,
    )
    drift_df = incremental_drift(spark, folder)
    with shuffled_rows(spark) as row_counts:
        assert [(row.row_id, row.drift) for row in drift_df.collect()] == [
            ("S0", "outdated")
        ]
    assert max(row_counts) == 2 * len(old_sessions) + 3
