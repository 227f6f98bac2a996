"""Streaming job definitions.

Each job streams one feed from an input folder, applies the same logic and validation as its batch counterpart, and
returns an unstarted writer. Required tables missing from the warehouse are initialized from the input folder.
``files_per_batch`` limits the number of files per micro-batch. If a payroll job has registered the warehouse's tables
in the SQL catalog, the payroll streams keep those catalog entries up to date.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.cafes import jobs as cafes
from tallyhouse.plans.cars import staging
from tallyhouse.plans.payroll import jobs as payroll
from tallyhouse.plans.payroll.calls import UPDATE_RATES, filter_by_kind
from tallyhouse.plans.payroll.rates import ARRIVAL_ORDER
from tallyhouse.plans.payroll.sql_reports import offer
from tallyhouse.plans.payroll.tables import EMPLOYEES, PROJECTS, WORK_LOGS
from tallyhouse.plans.timelines.reports import count_daily_posts, with_running_count
from tallyhouse.plans.timelines.tables import DAILY_POSTS
from tallyhouse.sources import inputs
from tallyhouse.sources.csv_files import stream_lines
from tallyhouse.sources.inputs import read_input, stream_input
from tallyhouse.sources.spec import TableSpec
from tallyhouse.sources.warehouse import Release, Warehouse
from tallyhouse.streaming.sink import build_warehouse_writer

Job = Callable[..., DataStreamWriter]


def log_work(
    input_folder: str, warehouse: Warehouse, files_per_batch: int | None = None
) -> DataStreamWriter:
    """Load valid work entries into the timesheet and quarantine the rest.

    Late and future-dated entries are flagged, never dropped.
    """
    _initialize_table(warehouse, input_folder, PROJECTS)
    entries_df = stream_input(
        warehouse.spark, input_folder, inputs.WORK_ENTRIES, files_per_batch
    )
    return build_warehouse_writer(
        entries_df, warehouse, "log_work", payroll.log_work, offer
    )


def rate_history(
    input_folder: str, warehouse: Warehouse, files_per_batch: int | None = None
) -> DataStreamWriter:
    """Append a history row for every employee change."""
    changes_df = stream_input(
        warehouse.spark, input_folder, inputs.EMPLOYEE_CHANGES, files_per_batch
    )
    return build_warehouse_writer(
        changes_df, warehouse, "rate_history", payroll.record_changes, offer
    )


def employee_upsert(
    input_folder: str, warehouse: Warehouse, files_per_batch: int | None = None
) -> DataStreamWriter:
    """Upsert the latest change for each employee, even if changes arrive out of order."""
    _initialize_table(warehouse, input_folder, EMPLOYEES)
    changes_df = stream_input(
        warehouse.spark, input_folder, inputs.EMPLOYEE_CHANGES, files_per_batch
    )
    return build_warehouse_writer(
        changes_df, warehouse, "employee_upsert", payroll.upsert_staff, offer
    )


def rate_changes(
    input_folder: str, warehouse: Warehouse, files_per_batch: int | None = None
) -> DataStreamWriter:
    """Apply percentage changes to the current rates in arrival order, and record each resulting rate."""

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        payroll.replay_rates(
            release, filter_by_kind(batch_df, UPDATE_RATES), order=ARRIVAL_ORDER
        )

    _initialize_table(warehouse, input_folder, EMPLOYEES)
    calls_df = stream_input(
        warehouse.spark, input_folder, inputs.PAYROLL_CALLS, files_per_batch
    )
    return build_warehouse_writer(
        calls_df, warehouse, "rate_changes", process_batch, offer
    )


def project_overruns(
    input_folder: str, warehouse: Warehouse, files_per_batch: int | None = None
) -> DataStreamWriter:
    """Track projects that exceed their estimate, adding streamed hours to those already logged."""
    projects_df, logs_df = (
        read_input(warehouse.spark, input_folder, spec)
        for spec in (PROJECTS, WORK_LOGS)
    )
    with warehouse.release() as release:
        payroll.initialize_overruns(release, projects_df, logs_df)
    entries_df = stream_input(
        warehouse.spark, input_folder, inputs.WORK_ENTRIES, files_per_batch
    )
    return build_warehouse_writer(
        entries_df, warehouse, "project_overruns", payroll.count_entries
    )


def car_files(
    input_folder: str, warehouse: Warehouse, files_per_batch: int | None = None
) -> DataStreamWriter:
    """Ingest each CSV file in the folder once: load valid lines, quarantine the rest, and write a load record."""
    lines_df = stream_lines(warehouse.spark, input_folder, files_per_batch)
    return build_warehouse_writer(lines_df, warehouse, "car_files", staging.land_files)


def cafe_yearly_bills(
    input_folder: str, warehouse: Warehouse, files_per_batch: int | None = None
) -> DataStreamWriter:
    """Maintain each venue's daily bills and yearly averages, handling late reports and corrections."""
    reports_df = stream_input(
        warehouse.spark, input_folder, inputs.CAFE_SALES_RAW, files_per_batch
    )
    return build_warehouse_writer(
        reports_df, warehouse, "cafe_yearly_bills", cafes.update_live_bills
    )


def daily_cumulative(
    input_folder: str, warehouse: Warehouse, files_per_batch: int | None = None
) -> DataStreamWriter:
    """Maintain daily post counts and their running total. The state store holds one counter per calendar day."""

    def process_batch(release: Release, daily_counts_df: DataFrame) -> None:
        release.replace(DAILY_POSTS, with_running_count(daily_counts_df))

    posts_df = stream_input(
        warehouse.spark, input_folder, inputs.EVENTS, files_per_batch
    )
    return build_warehouse_writer(
        count_daily_posts(posts_df), warehouse, "daily_cumulative", process_batch
    ).outputMode("complete")


def _initialize_table(warehouse: Warehouse, input_folder: str, spec: TableSpec) -> None:
    with warehouse.release() as release:
        payroll.initialize_tables(release, input_folder, spec)
