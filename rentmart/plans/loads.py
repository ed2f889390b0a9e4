"""Upserts of the daily load into stored copies of the event tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rentmart.functions.numbers import total
from rentmart.operators.frames import union_all
from rentmart.operators.upsert import delete_insert
from rentmart.session import run_concurrently
from rentmart.sources.raw import Sources, source_partitions
from rentmart.sources.schemas import DAILY_LOADS, SCHEMAS, SchemaError
from rentmart.sources.scratch import resolve_output_folder
from rentmart.sources.tables import Table


def read_validated_load(sources: Sources, name: str) -> DataFrame:
    """Read the daily load for table ``name``. Fails on missing columns, and on extra ones, which would be lost."""
    load_name = DAILY_LOADS[name]
    raw_df = sources.as_stored(load_name)
    if sources.is_parquet_folder(load_name):
        raw_df = sources.spark.read.option("mergeSchema", True).parquet(
            sources.path(load_name)
        )
    extra_cols = [
        column for column in raw_df.columns if column not in SCHEMAS[name].types
    ]
    if extra_cols:
        raise SchemaError(
            f"{load_name} has columns that {name} lacks: {', '.join(extra_cols)}"
        )
    return sources[load_name]


def reconcile_merge(
    name: str, before_df: DataFrame, load_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Return one row of counts reconciling the load with the table before and after the merge."""
    key = SCHEMAS[name].id
    dfs_by_state = {"before": before_df, "load": load_df, "after": after_df}
    ids_df = union_all(
        df.selectExpr(key, f"'{state}' AS state") for state, df in dfs_by_state.items()
    )
    id_counts_df = ids_df.groupBy(key).agg(
        *(expr(f"count_if(state = '{state}') AS nr_{state}") for state in dfs_by_state)
    )
    return id_counts_df.agg(
        lit(name).alias("source_table"),
        total("nr_before").alias("rows_before"),
        total(expr("if(nr_load > 0, nr_before, 0)")).alias("rows_deleted"),
        total("nr_load").alias("rows_inserted"),
        total("nr_after").alias("rows_after"),
        expr("count_if(nr_load > 0 AND nr_before > 0) AS ids_updated"),
        expr("count_if(nr_load > 0 AND nr_before = 0) AS ids_added"),
        expr("count_if(nr_after > 0) AS ids_after"),
    )


def merge_load(sources: Sources, name: str, output: str) -> DataFrame:
    """Upsert one table's load into its stored copy, initialized from the raw table, and reconcile the merge."""
    schema = SCHEMAS[name]
    load_df = read_validated_load(sources, name)
    table = Table(sources.spark, f"{output}/{name}", source_partitions(name))
    if table.exists():
        before_df = table.read()
        table.upsert(load_df, schema.id)
    else:
        before_df = sources[name]
        table.replace(delete_insert(before_df, load_df, schema.id))
    return reconcile_merge(name, before_df, load_df, table.read())


def source_load_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the daily load into the stored event tables using delete+insert by id, without cleaning the data.

    The merge is idempotent and never modifies its inputs. ``output`` can then
    be used as a source folder. Returns one reconciliation row per table.
    """
    sources, output = Sources(spark, folder), resolve_output_folder(spark, output)
    return union_all(
        run_concurrently(
            spark, lambda name: merge_load(sources, name, output), DAILY_LOADS
        )
    )
