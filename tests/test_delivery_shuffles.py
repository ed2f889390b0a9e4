"""Test that delivery copies a mart without a shuffle."""

from rentmart.models.access import open_models
from rentmart.models.catalog import MODELS
from rentmart.plans.delivery import deliver_table
from tests.support.scans import shuffles
from tests.support.stories import collect_sorted_rows


def test_fct_sessions_is_delivered_in_daily_partitions_without_shuffle(
    spark, awkward_folder, output
):
    table = (
        MODELS["fct_sessions"]
        .table(spark, output)
        .replace(open_models(spark, awkward_folder)["fct_sessions"])
    )
    with shuffles(spark) as recorded_shuffles:
        deliver_table(table, "fct_sessions", f"{output}/consumers")
    delivered_df = spark.read.parquet(f"{output}/consumers/fct_sessions")
    stored_df = table.read()
    assert not recorded_shuffles and len(delivered_df.inputFiles()) <= len(
        stored_df.inputFiles()
    )
    assert collect_sorted_rows(
        delivered_df.select(*stored_df.columns)
    ) == collect_sorted_rows(stored_df)
