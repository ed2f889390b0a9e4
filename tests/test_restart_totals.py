"""Test that the totals computed after a restart count IDs in their packed form."""

from rentmart.models.access import open_models
from rentmart.plans.restart import daily_fact_totals
from rentmart.sources.scratch import materialize
from tests.support.rows import session, write_source_tables
from tests.support.stories import collect_sorted_rows

# Synthetic session ID.
UUID = "0123abcd-4567-89ef-0123-456789abcdef"


def test_totals_detect_duplicates_using_packed_ids(spark, tmp_path, capsys):
    models = open_models(
        spark,
        write_source_tables(
            tmp_path, raw_sessions=[session(UUID), session(UUID.upper())]
        ),
    )
    duplicated_facts = {
        name: materialize(models[name].union(models[name]))
        for name in ("fct_sessions", "fct_bookings")
    }
    totals_df = daily_fact_totals(models.replacing(**duplicated_facts))
    assert collect_sorted_rows(totals_df) == [("fct_sessions", "2025-03-30", 4, 2, 0)]
    totals_df.explain()
    assert "unhex" in capsys.readouterr().out
