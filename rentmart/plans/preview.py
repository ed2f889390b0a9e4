"""Preview of a change's impact before release, in isolation from the production warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from rentmart.finance.rates import upsert_rates, parse_rate_lines
from rentmart.functions.compact import row_digest
from rentmart.functions.numbers import BRL_AMOUNT_TYPE, total
from rentmart.models.access import Models
from rentmart.models.catalog import MODELS, STAGES, get_downstream
from rentmart.operators.frames import union_all
from rentmart.plans.warehouse import CONTROL_AMOUNTS, open_or_build_warehouse
from rentmart.quality.runner import run_tests
from rentmart.quality.suites import get_model_tests
from rentmart.session import run_concurrently
from rentmart.sources.raw import Sources
from rentmart.sources.scratch import resolve_output_folder
from rentmart.sources.tables import store


def build_preview(
    production: Models,
    affected_models: list[str],
    preview_folder: str,
    proposal: str | None = None,
) -> Models:
    """Fully rebuild ``affected_models`` in ``preview_folder``. All others are read from ``production`` as stored.

    Source tables in the ``proposal`` folder override the production sources.
    """
    sources = Sources(
        production.spark, [*filter(None, [proposal]), *production.sources.folders]
    )
    sources = sources.after_load() if production.sources.with_load else sources
    models, rebuilt_dfs = Models(sources, production.run_time, production.warehouse), {}

    def rebuild_model(name: str) -> DataFrame:
        return (
            MODELS[name]
            .table(models.spark, preview_folder)
            .replace(models.derive(name))
            .read()
        )

    for stage in STAGES:
        model_names = [
            model.name
            for model in stage
            if model.name in affected_models and not model.is_view
        ]
        rebuilt_dfs.update(
            zip(model_names, run_concurrently(models.spark, rebuild_model, model_names))
        )
        models = models.replacing(**rebuilt_dfs)
    return models


def compare_rows(name: str, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return one row comparing two versions of a model: row counts, BRL totals, and rows removed and added.

    Duplicates are counted and nulls compare equal. Doubles are ignored, as their last digits depend on summation order.
    A column missing from one version is treated as null. Rows are compared by digest to avoid shuffling full rows.
    """
    versions = {"before": before_df, "after": after_df}
    combined_df = union_all(
        (df.withColumn("_side", lit(side)) for side, df in versions.items()),
        fill_missing=True,
    )
    compare_cols = [
        column
        for column, dtype in combined_df.drop("_side").dtypes
        if dtype != "double"
    ]
    amount = expr(CONTROL_AMOUNTS.get(name, "null")).cast(BRL_AMOUNT_TYPE)
    digest_totals_df = combined_df.groupBy(row_digest(compare_cols)).agg(
        *(count_if(col("_side") == side).alias(f"_{side}") for side in versions),
        *(
            F.sum(when(col("_side") == side, amount)).alias(f"_amount_{side}")
            for side in versions
        ),
    )
    sum_fn = total if name in CONTROL_AMOUNTS else F.sum
    return digest_totals_df.agg(
        lit(name).alias("model"),
        *(total(f"_{side}").alias(f"rows_{side}") for side in versions),
        total(expr("greatest(_before - _after, 0)")).alias("rows_removed"),
        total(expr("greatest(_after - _before, 0)")).alias("rows_added"),
        *(sum_fn(f"_amount_{side}").alias(f"amount_brl_{side}") for side in versions),
    )


def _write_feed_rates_proposal(production: Models, folder: str) -> str:
    feed_df = parse_rate_lines(production["rate_feed_lines"]).filter("is_valid")
    store(
        upsert_rates(production["dim_exchange_rates"], feed_df),
        folder,
        "exchange_rates",
    )
    return folder


def warehouse_change_preview(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    changed: str = "exchange_rates",
    proposal: str | None = None,
) -> DataFrame:
    """Rebuild and test only the models affected by a change, in isolation, and compare them with production.

    ``changed`` is a model whose code has changed, or a source table whose new version is in the ``proposal`` folder.
    For ``exchange_rates``, the proposal defaults to the current rates with the rate feed upserted. Rebuilt tables and test
    results are written to ``output/provisional``. Given source tables, a warehouse is first built in ``output``.
    """
    affected_models = [name for name in MODELS if name in get_downstream([changed])]
    if not affected_models:
        raise ValueError(
            f"{changed!r} is no model, and no source that one is built from"
        )
    production = open_or_build_warehouse(spark, folder, output).models()
    preview_folder = f"{resolve_output_folder(spark, output)}/provisional"
    if changed == "exchange_rates" and proposal is None:
        proposal = _write_feed_rates_proposal(production, f"{preview_folder}/sources")
    versions = {
        "before": production,
        "after": build_preview(production, affected_models, preview_folder, proposal),
    }

    def count_failing_rows(side: str) -> DataFrame:
        results_df = run_tests(
            versions[side],
            get_model_tests(affected_models),
            f"{preview_folder}/quality_{side}",
        )
        return results_df.groupBy("model").agg(
            F.sum("failures").alias(f"failing_rows_{side}")
        )

    failures_before_df, failures_after_df = run_concurrently(
        spark, count_failing_rows, versions
    )
    comparison_df = union_all(
        compare_rows(name, production[name], versions["after"][name])
        for name in affected_models
    )
    return store(
        comparison_df.join(
            failures_before_df.join(failures_after_df, "model"), "model"
        ),
        preview_folder,
        "comparison",
    )
