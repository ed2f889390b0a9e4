"""Command-line interface. Commands exit with status 1 on failure so that a scheduler can stop downstream tasks."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from rentmart.customers.release import CUSTOMER_TABLES, get_customer_table
from rentmart.jobs import JOBS_BY_AREA, JOBS, Job
from rentmart.models.catalog import MODELS
from rentmart.plans.delivery import deliver_marts
from rentmart.plans.incremental import Lookback
from rentmart.plans.publish import check_models, publish, register_published
from rentmart.plans.warehouse import RunFailed, Warehouse
from rentmart.quality.suites import get_model_tests
from rentmart.session import get_session
from rentmart.sources.exports import write_csv
from rentmart.sources.raw import Sources
from rentmart.sources.retention import find_unused_folders
from rentmart.sources.scratch import temporary_scratch
from rentmart.sources.tables import store

DEFAULT_SHOW_ROWS = 20
SHOW_OPTION = {
    "type": int,
    "default": DEFAULT_SHOW_ROWS,
    "help": "rows to show; default: %(default)s",
}
SELECT_OPTION = {
    "nargs": "+",
    "default": (),
    "help": "models, layers or patterns; a leading + adds their inputs, a trailing + what is built from them",
}

# Parsers for argument types that cannot be constructed directly from a string.
TYPE_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Callable: pkgutil.resolve_name,
}


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0].replace("``", "")


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _show(df: DataFrame, num_rows: int = DEFAULT_SHOW_ROWS) -> None:
    df.show(num_rows, truncate=60)


def _build(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Build or update the warehouse, or resume an interrupted run."""
    sources = Sources(spark, options.input)
    run_time = options.run_time or datetime.now(timezone.utc).replace(
        tzinfo=None, microsecond=0
    )
    lookback = Lookback(
        options.booking_days, options.session_end_days, options.session_start_days
    )
    try:
        report = Warehouse(spark, options.output).run(
            sources.after_load() if options.with_load else sources,
            run_time,
            options.select,
            options.full_refresh,
            lookback,
        )
    except RunFailed as exc:
        print(
            *exc.report,
            f"To continue, repeat the command with --run-time {run_time.isoformat()}",
            sep="\n",
        )
        return False
    print(*report, sep="\n")
    return True


def _test(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run data tests on the stored models; fail if any test with severity 'error' fails."""
    results_df = check_models(Warehouse(spark, options.warehouse), options.select)
    _show(results_df.orderBy("model"))
    return results_df.filter("status = 'error'").isEmpty()


def _publish(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Publish the marts that pass all their tests; fail if any mart is blocked or quarantined."""
    decisions_df = publish(Warehouse(spark, options.warehouse))
    _show(decisions_df.orderBy("model"))
    return decisions_df.filter("decision != 'published'").isEmpty()


def _deliver(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Export the published marts to plain Parquet folders that any tool can read."""
    report_df = deliver_marts(
        Warehouse(spark, options.warehouse),
        options.destination,
        options.select,
        not options.as_built,
    )
    _show(report_df.orderBy("model"))
    return True


def _sql(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a Spark SQL query over the models and customer tables of a warehouse, and show or export the result."""
    warehouse = Warehouse(spark, options.warehouse)
    referenced_models = [name for name in MODELS if name in options.query.lower()]
    if referenced_models and options.published:
        register_published(warehouse, referenced_models)
    elif referenced_models:
        warehouse.register_views(referenced_models)
    for name in CUSTOMER_TABLES:
        if name in options.query.lower():
            get_customer_table(
                spark, warehouse.root, name, options.published
            ).read().createOrReplaceTempView(name)
    result_df = spark.sql(options.query)
    if options.output:
        print(write_csv(result_df, options.output, "query"))
    else:
        _show(result_df, options.show)
    return True


def _unused(spark: SparkSession, options: argparse.Namespace) -> bool:
    """List the data folders not referenced by any current table. Nothing is deleted."""
    for folder in find_unused_folders(spark, options.folder):
        print(folder)
    return True


def _run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a job and show the first rows of its result."""
    job = JOBS[options.job]
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    if "output" in inspect.signature(job).parameters:
        result_df = job(spark, options.input, output=options.output, **job_kwargs)
    else:
        result_df = job(spark, options.input, **job_kwargs)
        result_df = (
            store(result_df, options.output, options.job)
            if options.output
            else result_df
        )
    _show(result_df, options.show)
    return True


def _list_jobs() -> None:
    for area, jobs in JOBS_BY_AREA.items():
        print(
            area,
            *(f"  {job.__name__:<36}{_get_doc_summary(job)}" for job in jobs),
            sep="\n",
        )


def _list_models() -> None:
    for name, model in MODELS.items():
        print(
            f"{name} ({model.layer}, {model.materialized}, {len(get_model_tests([name]))} tests)"
        )
        print(
            f"  {_get_doc_summary(model.build)}",
            f"  Built from: {', '.join(model.inputs) or 'nothing'}",
            sep="\n",
        )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return [
        parameters[name]
        for name in parameters
        if name not in ("spark", "folder", "output")
    ]


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    """Infer the ``add_argument`` keyword arguments for a job parameter from its type annotation."""
    arg_type = parameter.annotation
    kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if arg_type is bool:
        return {"action": "store_true"}
    if isinstance(arg_type, UnionType):
        arg_type = get_args(arg_type)[0]
    if get_origin(arg_type) is Sequence:
        arg_type, kwargs["nargs"] = get_args(arg_type)[0], "+"
    return {
        **kwargs,
        "type": TYPE_PARSERS.get(get_origin(arg_type) or arg_type, arg_type),
    }


def _add_build_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        required=True,
        nargs="+",
        help="folders of source tables; the first match wins",
    )
    parser.add_argument("--output", required=True, help="the warehouse folder")
    parser.add_argument(
        "--run-time", type=datetime.fromisoformat, help="default: now, in UTC"
    )
    parser.add_argument("--select", **SELECT_OPTION)
    parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the facts instead of updating them",
    )
    parser.add_argument(
        "--with-load",
        action="store_true",
        help="read the sources with their daily load applied",
    )
    for name, days in vars(Lookback()).items():
        parser.add_argument(
            _to_cli_flag(name),
            type=int,
            default=days,
            help="lookback; default: %(default)s",
        )


def _add_job_subparsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(
        dest="job", required=True, metavar="JOB", help="see 'rentmart jobs'"
    )
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, description=inspect.getdoc(job).replace("``", "")
        )
        job_parser.add_argument(
            "--input",
            required=True,
            help="a folder of source tables, or a built warehouse",
        )
        job_parser.add_argument(
            "--output", help="the folder for the job's tables and exports"
        )
        job_parser.add_argument("--show", **SHOW_OPTION)
        for parameter in _get_job_parameters(job):
            job_parser.add_argument(
                _to_cli_flag(parameter.name), **_get_argument_kwargs(parameter)
            )


def _add_sql_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("query")
    parser.add_argument(
        "--published", action="store_true", help="see only what consumers see"
    )
    parser.add_argument("--output", help="export the result as CSV to this folder")
    parser.add_argument("--show", **SHOW_OPTION)


def _add_delivery_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("destination", help="the folder that gets one folder per mart")
    parser.add_argument("--select", **SELECT_OPTION)
    parser.add_argument(
        "--as-built",
        action="store_true",
        help="deliver the marts whether or not they are published",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="rentmart",
        description="A Spark warehouse for a vehicle-rental marketplace.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, requires_warehouse: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(action=handler)
        if requires_warehouse:
            subparser.add_argument("warehouse", help="the warehouse folder")
        return subparser

    _add_build_options(add_command("build", _build))
    add_command("test", _test, requires_warehouse=True).add_argument(
        "--select", **SELECT_OPTION
    )
    add_command("publish", _publish, requires_warehouse=True)
    _add_delivery_options(add_command("deliver", _deliver, requires_warehouse=True))
    _add_sql_options(add_command("sql", _sql, requires_warehouse=True))
    _add_job_subparsers(add_command("run", _run))
    add_command("unused", _unused).add_argument(
        "folder", help="a whole warehouse, output or destination folder"
    )
    subparsers.add_parser("jobs", help="List the jobs that 'run' knows.").set_defaults(
        listing=_list_jobs
    )
    subparsers.add_parser(
        "models", help="List the models and their inputs."
    ).set_defaults(listing=_list_models)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code."""
    options = build_parser().parse_args(argv)
    if "listing" in options:
        options.listing()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rentmart").setLevel(logging.INFO)
    with temporary_scratch():
        return (
            0
            if options.action(
                spark or get_session(f"rentmart {options.command}"), options
            )
            else 1
        )
