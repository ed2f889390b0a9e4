"""Test that a customer release shuffles daily user activity once per derived table."""

from datetime import date

import pytest

from rentmart.customers.release import build_customer_tables, get_customer_table
from rentmart.models.access import open_models
from rentmart.sources.scratch import materialize
from tests.support.rows import session, write_source_tables
from tests.support.scans import shuffled_rows

# Synthetic user IDs.
USERS = [f"{n:08x}-4567-89ef-0123-456789abcdef" for n in range(499)] + [
    "Not a UUID, but just as long"
]
MONTH_END = date(2025, 3, 31)


@pytest.fixture(scope="module")
def facts(spark, tmp_path_factory):
    sessions = [
        session(f"S{n}", "2025-03-10", user_id=user_id)
        for n, user_id in enumerate(USERS)
    ]
    models = open_models(
        spark,
        write_source_tables(tmp_path_factory.mktemp("users"), raw_sessions=sessions),
    )
    return models.replacing(
        **{name: materialize(models[name]) for name in ("fct_sessions", "fct_bookings")}
    )


def test_daily_activity_does_not_fan_out_before_shuffle(spark, facts, output):
    with shuffled_rows(spark) as row_counts:
        build_customer_tables(
            facts, output, ["mart_cs_kpis", "fct_customer_health"], MONTH_END, MONTH_END
        )
    assert max(row_counts) == len(USERS)
    assert [
        row.active_users
        for row in get_customer_table(spark, output, "mart_cs_kpis").read().collect()
    ] == [len(USERS)]
    for name in ("int_user_activity", "fct_customer_health"):
        assert (
            sorted(
                row.user_id
                for row in get_customer_table(spark, output, name).read().collect()
            )
            == USERS
        )
