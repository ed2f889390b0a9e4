"""Tests that the funnel cube keeps the work per task bounded."""

import re

from rentmart.reports.conversion import build_funnel_cube
from tests.support.scans import shuffles


def test_task_count_scales_with_user_count(spark):
    sessions_df = spark.range(200_000).selectExpr(
        "string(id div 2) AS user_id",
        "date'2025-03-01' AS dt_session",
        "if(id % 2 = 0, 'direct', null) AS channel_name",
        "'mobile' AS device_type",
        "'BR' AS country_code",
        "1 AS has_search_flag",
        "0 AS is_converted_session",
        "1.5 AS total_revenue_amt",
    )
    with shuffles(spark) as exchanges:
        cube = build_funnel_cube(sessions_df).collect()
    assert len(cube) == 24 and {row.nr_users for row in cube} == {100_000}
    assert all(
        row.nr_sessions == (200_000 if row.rolled_up & 4 else 100_000) for row in cube
    )
    (nr_tasks,) = {
        int(count)
        for partitioning, _ in exchanges
        for count in re.findall(r"\(user_id#\d+, (\d+)\)", partitioning)
    }
    assert nr_tasks >= 8
