"""Queries that run each streaming job over all data in an input folder, writing to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.cafes.tables import LIVE_YEARLY_BILLS
from tallyhouse.plans.cars.tables import LANDED_FILES
from tallyhouse.plans.payroll import tables
from tallyhouse.plans.payroll.timesheets import get_entry_outcomes
from tallyhouse.plans.timelines.tables import DAILY_POSTS
from tallyhouse.sources.warehouse import Snapshot, Warehouse
from tallyhouse.streaming import jobs
from tallyhouse.streaming.sink import run_available_now


def log_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation outcome of every streamed work entry."""
    snapshot = _run(jobs.log_work, spark, data_dir)
    return get_entry_outcomes(
        snapshot.read(tables.WORK_LOGS), snapshot.read(tables.REJECTED_ENTRIES)
    ).drop("is_paid")


def rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate history for the streamed employee changes."""
    history_df = _run(jobs.rate_history, spark, data_dir).read(tables.RATE_HISTORY)
    return history_df.select(
        "change_id", "history_id", "employee_id", "rate", "from_date"
    )


def employee_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees table after upserting the streamed changes."""
    return (
        _run(jobs.employee_upsert, spark, data_dir)
        .read(tables.EMPLOYEES)
        .drop("change_id")
        .drop("call_id")
    )


def rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resulting rate for each update applied from the streamed calls."""
    history_df = _run(jobs.rate_changes, spark, data_dir).read(tables.RATE_HISTORY)
    return history_df.select(
        "call_id", "element_no", "employee_id", "rate", "from_date"
    )


def project_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projects that exceed their estimate after processing the streamed entries."""
    return _run(jobs.project_overruns, spark, data_dir).read(tables.PROJECT_OVERRUNS)


def cafe_yearly_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's yearly average bill after processing the streamed reports."""
    return _run(jobs.cafe_yearly_bills, spark, data_dir).read(LIVE_YEARLY_BILLS)


def daily_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily counts and running total of the streamed posts."""
    return _run(jobs.daily_cumulative, spark, data_dir).read(DAILY_POSTS)


def _run(job: jobs.Job, spark: SparkSession, input_folder: str) -> Snapshot:
    warehouse = Warehouse.trial(spark, job.__name__)
    run_available_now(job(input_folder, warehouse))
    return warehouse.snapshot()
