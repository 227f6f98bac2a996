"""Command-line interface for batch jobs, streaming jobs and individual reports."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.cafes import jobs as cafes
from tallyhouse.plans.cars import jobs as cars
from tallyhouse.plans.payroll import jobs as payroll
from tallyhouse.plans.totals import control_totals
from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import jobs as streams
from tallyhouse.streaming.sink import run_available_now

STREAMS = {
    "log-work": streams.log_work,
    "rate-history": streams.rate_history,
    "employee-upsert": streams.employee_upsert,
    "rate-changes": streams.rate_changes,
    "project-overruns": streams.project_overruns,
    "car-files": streams.car_files,
    "cafe-yearly-bills": streams.cafe_yearly_bills,
    "daily-cumulative": streams.daily_cumulative,
}
QUERY_PACKAGES = (
    "plans.cars",
    "plans.cafes",
    "plans.payroll",
    "plans.timelines",
    "plans.audits",
    "plans.checksums",
    "streaming",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries that run directly on an input directory, keyed like ``cafes.find_nearest_competitor``."""
    return {
        f"{package.removeprefix('plans.')}.{name}": function
        for package in QUERY_PACKAGES
        for name, function in vars(
            import_module(f"tallyhouse.{package}.queries")
        ).items()
        if _is_query(name, function)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its control totals or the first rows of its result."""
    options = _build_parser().parse_args(argv)
    result = options.run(build_session(), options)
    if result is not None:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Spark jobs for operational business data."
    )
    subparsers = parser.add_subparsers(title="jobs", required=True)

    def add_command(
        name: str, summary: str, run: Callable, namespace: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--input", required=True, help="folder that holds the job's input"
        )
        subparser.add_argument(
            "--output", required=True, help="warehouse folder; created if absent"
        )
        if namespace:
            subparser.add_argument(
                "--namespace", default=namespace, help="catalog namespace of the tables"
            )
        subparser.set_defaults(run=run)
        return subparser

    for name, summary, module, run in (
        (
            "cars",
            "load delivered CSV files, normalise them and write the car reports",
            cars,
            cars.run,
        ),
        (
            "cars-delivery",
            "merge delivered CSV files into the kept car tables by sale id",
            cars,
            cars.run_delivery,
        ),
        (
            "cafes",
            "normalise venue reports and menus and write the restaurant reports",
            cafes,
            cafes.run,
        ),
        (
            "cafes-delivery",
            "carry new, late and corrected reports into the kept tables",
            cafes,
            cafes.run_delivery,
        ),
        (
            "payroll-update",
            "apply new staff changes, calls and work to the kept tables",
            payroll,
            payroll.run_updates,
        ),
        (
            "payroll-replay",
            "rebuild the payroll tables from all feeds in time order",
            payroll,
            payroll.run_replay,
        ),
    ):
        add_command(name, summary, partial(_run_batch_job, run), module.NAMESPACE)
    month_parser = add_command(
        "payroll-month",
        "merge staff changes, log work and pay a month",
        _run_payroll_month,
        payroll.NAMESPACE,
    )
    payday_parser = add_command(
        "payroll-payday",
        "apply all feeds up to a month's end and pay it",
        _run_payday,
        payroll.NAMESPACE,
    )
    payday_parser.add_argument(
        "--since",
        type=_month,
        help="also pay what is left over from this month on, as YYYY-MM",
    )
    for subparser in (month_parser, payday_parser):
        subparser.add_argument(
            "--month", required=True, type=_month, help="the month to pay, as YYYY-MM"
        )
    add_command(
        "payroll-restate",
        "put late changes and calls in order and issue back pay",
        _run_restatement,
        payroll.NAMESPACE,
    )
    subparser = add_command(
        "stream", "follow a feed from where the last run stopped", _run_stream
    )
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; default: catch up and stop",
    )
    subparser.add_argument(
        "--files-per-batch",
        type=int,
        help="the most new files that one micro-batch takes",
    )

    queries = discover_queries()
    subparser = subparsers.add_parser(
        "query",
        help="run any single report, or try a job on a trial warehouse",
        epilog="\n".join(f"{name}: {query.__doc__}" for name, query in queries.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.add_argument(
        "name", choices=queries, metavar="name", help="one of the names below"
    )
    subparser.add_argument(
        "--input", required=True, help="folder that holds the input tables"
    )
    subparser.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: print its first rows",
    )
    subparser.set_defaults(run=_run_query)
    return parser


def _is_query(name: str, member: object) -> bool:
    signature = {"spark": SparkSession, "data_dir": str, "return": DataFrame}
    return (
        inspect.isfunction(member)
        and not name.startswith("_")
        and inspect.get_annotations(member) == signature
    )


def _month(text: str) -> date:
    try:
        return datetime.strptime(text, "%Y-%m").date()
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a month like 2024-01"
        ) from None


def _run_batch_job(
    run: Callable[..., DataFrame], spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    return run(spark, options.input, options.output, options.namespace)


def _run_payroll_month(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return _compute_pay_totals(
        payroll.run_month_end(
            spark, options.input, options.output, options.month, options.namespace
        )
    )


def _run_payday(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    payslips = payroll.run_payday(
        spark,
        options.input,
        options.output,
        options.month,
        options.since,
        options.namespace,
    )
    return _compute_pay_totals(payslips.filter(payslips.month_start == options.month))


def _run_restatement(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    adjustments = payroll.run_restatement(
        spark, options.input, options.output, options.namespace
    )
    return control_totals(
        {"pay_adjustments": adjustments}, {"pay_adjustments": "amount"}, scale=2
    )


def _compute_pay_totals(payslips: DataFrame) -> DataFrame:
    return control_totals({"payslips": payslips}, {"payslips": "salary"}, scale=2)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    writer = STREAMS[options.name](
        options.input, Warehouse(spark, options.output), options.files_per_batch
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    result = discover_queries()[options.name](spark, options.input)
    if options.output is None:
        return result
    result.write.parquet(options.output)
    return None
