"""Entry points that run payroll jobs and reports on an input directory. Jobs write to a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.comparison import register_comparisons
from tallyhouse.operators.updates import union_all
from tallyhouse.plans.payroll import (
    calls,
    hours,
    jobs,
    rates,
    salaries,
    sql_reports,
    staff,
    tables,
    timesheets,
)
from tallyhouse.plans.payroll.feeds import Feeds
from tallyhouse.session import materialize, new_run_folder
from tallyhouse.sources import inputs
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.spec import TableSpec
from tallyhouse.sources.warehouse import Release, Snapshot, Warehouse

INDEXATION_PERCENT = 10
PAY_PERIOD = (date(2023, 12, 1), date(2023, 12, 31))
PAYROLL_MONTH = date(2024, 1, 1)
TRIAL_NAMESPACE = f"trial_{jobs.NAMESPACE}"


def month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the month-end job on the feeds and return its payslips."""
    return jobs.run_month_end(
        spark,
        data_dir,
        new_run_folder(spark, "payroll-month"),
        PAYROLL_MONTH,
        TRIAL_NAMESPACE,
    )


def replay_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all payroll tables from all feeds and return their control totals."""
    return jobs.run_replay(
        spark, data_dir, new_run_folder(spark, "payroll-replay"), TRIAL_NAMESPACE
    )


def running_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute two pay runs on one warehouse and return all payslips. The second also pays arrears from the first."""
    run_dir = new_run_folder(spark, "payroll-running")
    first_month = PAY_PERIOD[0]
    jobs.run_payday(spark, data_dir, run_dir, first_month, namespace=TRIAL_NAMESPACE)
    return jobs.run_payday(
        spark,
        data_dir,
        run_dir,
        PAYROLL_MONTH,
        since=first_month,
        namespace=TRIAL_NAMESPACE,
    )


def live_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the payroll tables in the catalog, apply all feeds, and return the union of both SQL reports."""
    run_dir = new_run_folder(spark, "payroll-live")
    jobs.run_initial_load(spark, data_dir, run_dir, TRIAL_NAMESPACE)
    jobs.run_updates(spark, data_dir, run_dir, TRIAL_NAMESPACE)
    top_workers = spark.table(f"{TRIAL_NAMESPACE}.{sql_reports.BEST_WORKERS_VIEW}")
    month_sql = f"DATE '{PAYROLL_MONTH}'"
    salaries_due = spark.sql(
        f"SELECT * FROM {TRIAL_NAMESPACE}_period_salary({month_sql}, last_day({month_sql}))"
    )
    reports = [
        top_workers.selectExpr("*", "'best_workers' AS report", "total_hours AS hours"),
        salaries_due.selectExpr("*", "'salary' AS report", "worked_hours AS hours"),
    ]
    columns = [
        "report",
        "project_id",
        "place",
        "name",
        "employee_id",
        "required_review",
        "hours",
        "salary",
    ]
    return union_all(reports).select(columns)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply on-time messages, then late-arriving ones, and return every employee's state after each run."""
    warehouse = Warehouse.trial(spark, "payroll-late")
    states = []
    for run_no, feeds in enumerate(Feeds.read(spark, data_dir).split_late(), start=1):
        jobs.run_updates(spark, data_dir, warehouse.root, TRIAL_NAMESPACE, feeds)
        snapshot = warehouse.snapshot()
        employees = snapshot.read(tables.EMPLOYEES).selectExpr(
            f"{run_no} AS run_no", "id", "name", "rate"
        )
        logs_by_employee = snapshot.read(tables.WORK_LOGS).groupBy(
            col("employee_id").alias("id")
        )
        total_hours = logs_by_employee.agg(F.sum("work_hours").alias("total_hours"))
        states.append(
            _with_update_counts(employees, snapshot, "n_history").join(
                total_hours, "id", "left"
            )
        )
    return (
        union_all(states)
        .select("run_no", "id", "name", "rate", "n_history", "total_hours")
        .fillna(0, "total_hours")
    )


def back_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run payroll on the on-time messages, restate it with the late ones, and return the payslip adjustments."""
    run_dir, (on_time_feeds, _) = (
        new_run_folder(spark, "payroll-back-pay"),
        Feeds.read(spark, data_dir).split_late(),
    )
    jobs.run_payday(
        spark,
        data_dir,
        run_dir,
        PAYROLL_MONTH,
        PAY_PERIOD[0],
        TRIAL_NAMESPACE,
        on_time_feeds,
    )
    return jobs.run_restatement(spark, data_dir, run_dir, TRIAL_NAMESPACE).drop(
        "release_no"
    )


def rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the percentage-change calls in order and return each employee's old and new rate."""
    with _create_trial_release(spark, data_dir, tables.EMPLOYEES) as release:
        jobs.replay_rates(
            release,
            calls.filter_by_kind(_read_calls(spark, data_dir), calls.UPDATE_RATES),
        )
    return _with_update_counts(
        _get_old_and_new_rates(release, data_dir), release, "n_updates"
    )


def replay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply percentage changes and indexations in event-time order and return each employee's old and new rate."""
    with _create_trial_release(spark, data_dir, tables.EMPLOYEES) as release:
        jobs.replay_rates(release, _read_calls(spark, data_dir))
    return _with_update_counts(
        _get_old_and_new_rates(release, data_dir), release, "n_updates"
    )


def indexation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an indexation effective today and return each employee's old and new rate."""
    with _create_trial_release(spark, data_dir, tables.EMPLOYEES) as release:
        jobs.index_rates(release, INDEXATION_PERCENT, "trial indexation", date.today())
    return _get_old_and_new_rates(release, data_dir)


def employee_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the employee changes and return the resulting table with the action taken on each row."""
    with _create_trial_release(spark, data_dir, tables.EMPLOYEES) as release:
        jobs.merge_staff(release, _changes(spark, data_dir))
    action_sql = "CASE WHEN was_stored IS NULL THEN 'inserted' WHEN change_id IS NULL THEN 'kept' ELSE 'updated' END"
    existing_ids = _employees(spark, data_dir).selectExpr("id", "true AS was_stored")
    merged = release.read(tables.EMPLOYEES).join(existing_ids, "id", "left")
    return _with_update_counts(
        merged.selectExpr("id", "name", "rate", f"{action_sql} AS action"),
        release,
        "n_changes",
    )


def rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the rate history, record every employee change, and return the history."""
    with _create_trial_release(spark, data_dir, tables.EMPLOYEES) as release:
        jobs.seed_rate_history(release, _employees(spark, data_dir))
        jobs.record_changes(release, _changes(spark, data_dir))
    return release.read(tables.RATE_HISTORY).select(
        "history_id", "employee_id", "rate", "from_date"
    )


def log_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the submitted entries into an empty work log table and return each entry's outcome."""
    with _create_trial_release(spark, data_dir, tables.PROJECTS) as release:
        jobs.log_work(release, _read_entries(spark, data_dir))
    return timesheets.get_entry_outcomes(
        release.read(tables.WORK_LOGS), release.read(tables.REJECTED_ENTRIES)
    )


def close_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the requested projects and return each call's outcome and bonus."""
    with _create_trial_release(
        spark, data_dir, tables.PROJECTS, tables.WORK_LOGS
    ) as release:
        jobs.close_projects(release, _read_calls(spark, data_dir))
    return release.read(tables.CLOSINGS).drop("called_at", "argument")


def replay_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply work entries and project closings in event-time order and return each project's final state."""
    with _create_trial_release(
        spark, data_dir, tables.PROJECTS, tables.WORK_LOGS
    ) as release:
        jobs.replay_timesheets(
            release, _read_entries(spark, data_dir), _read_calls(spark, data_dir)
        )
    closed_projects = release.read(tables.CLOSINGS).filter(
        col("outcome") == timesheets.DONE
    )
    rejected_counts = (
        release.read(tables.REJECTED_ENTRIES)
        .groupBy("project_id")
        .agg(count("*").alias("n_refused"))
    )
    log_totals = (
        release.read(tables.WORK_LOGS)
        .groupBy("project_id")
        .agg(
            count("entry_id").alias("n_accepted"),
            F.sum("work_hours").alias("total_hours"),
        )
    )
    metric_columns = ["n_accepted", "n_refused", "bonus_hours", "total_hours"]
    return (
        release.read(tables.PROJECTS)
        .selectExpr("id AS project_id")
        .join(closed_projects, "project_id", "left")
        .join(rejected_counts, "project_id", "left")
        .join(log_totals, "project_id", "left")
        .selectExpr("project_id", "called_at AS closed_at", *metric_columns)
        .fillna(0, metric_columns)
    )


def settle_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the pay period's rows as paid and return the work logs."""
    with _create_trial_release(
        spark, data_dir, tables.EMPLOYEES, tables.WORK_LOGS
    ) as release:
        return jobs.settle_period(release, *PAY_PERIOD).select(
            "id", "employee_id", "work_date", "is_paid", "settled"
        )


def period_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pay period's salaries. Also write its review warnings and register the report as a SQL function."""
    logs = _logs(spark, data_dir)
    employees = _employees(spark, data_dir)
    sql_reports.register_period_salary(logs, employees)
    salaries_due = materialize(salaries.period_salary(logs, employees, *PAY_PERIOD))
    with _create_trial_release(spark, data_dir) as release:
        warnings = salaries.review_warnings(salaries_due).withColumn(
            "month_start", lit(PAY_PERIOD[0])
        )
        release.append(tables.REVIEW_WARNINGS, warnings)
    return salaries_due


def review_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees whose hours in the pay period require review before payment."""
    salaries_due = salaries.period_salary(
        _logs(spark, data_dir), _employees(spark, data_dir), *PAY_PERIOD
    )
    return salaries.review_warnings(salaries_due)


def monthly_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outstanding pay per employee and month."""
    return salaries.compute_monthly_salaries(
        _logs(spark, data_dir), _employees(spark, data_dir)
    )


def double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work records that are duplicated under different ids and so counted more than once in salaries."""
    return salaries.find_double_payments(
        _logs(spark, data_dir), _employees(spark, data_dir)
    )


def cost_at_historic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's monthly cost at the rates effective on each work date."""
    return salaries.compute_cost_at_historic_rates(
        _logs(spark, data_dir), rate_periods(spark, data_dir)
    )


def bonus_per_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bonuses that would be due if every open project closed now."""
    projects = read_input(spark, data_dir, inputs.PROJECTS)
    return timesheets.compute_bonus_per_worker(
        projects, _logs(spark, data_dir), _employees(spark, data_dir)
    )


def rate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the elements of the rate calls into typed rows."""
    return calls.parse_rate_records(_read_calls(spark, data_dir))


def rejected_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate and indexation calls that fail validation, with the rejection reason."""
    rate_calls = calls.filter_by_kind(
        _read_calls(spark, data_dir), calls.UPDATE_RATES, calls.INDEX_RATES
    ).distinct()
    validated_calls = materialize(
        calls.validate_rate_calls(rate_calls).select("call_id", "kind", "reason")
    )
    return validated_calls.filter("reason IS NOT NULL")


def rate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate history as validity periods."""
    return staff.build_rate_periods(
        _employees(spark, data_dir), _changes(spark, data_dir)
    )


def rate_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's rate progression under repeated raises until it reaches the target."""
    return rates.build_rate_progression(_employees(spark, data_dir))


def employee_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored employees with their latest changes. Also register the SQL comparison functions."""
    register_comparisons(spark)
    return staff.compare_versions(
        _employees(spark, data_dir), _changes(spark, data_dir)
    )


def paid_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's worked days with their paid days. Also register the SQL comparison functions."""
    register_comparisons(spark)
    return hours.compare_paid_days(_logs(spark, data_dir))


def best_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three workers by hours on each project. Also register the report as a SQL function."""
    logs = _logs(spark, data_dir)
    employees = _employees(spark, data_dir)
    sql_reports.register_best_workers(logs, employees)
    return hours.best_workers(logs, employees)


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's top three days by hours worked."""
    return hours.get_busiest_days(_logs(spark, data_dir))


def running_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every work log with its project's running total of hours."""
    return hours.running_hours(_logs(spark, data_dir))


def project_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily calendar for each project."""
    return hours.build_project_calendar(_logs(spark, data_dir))


def project_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate headcount per project and month."""
    return hours.estimate_project_workers(_logs(spark, data_dir))


def work_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated union of stored work logs and submitted entries."""
    return hours.get_distinct_work_records(
        _logs(spark, data_dir), _read_entries(spark, data_dir)
    )


def _create_trial_release(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Release:
    """Create the first release of a scratch warehouse, initialized with the given input tables."""
    release = Warehouse.trial(spark, "payroll").release()
    jobs.initialize_tables(release, data_dir, *specs)
    return release


def _get_old_and_new_rates(snapshot: Snapshot, data_dir: str) -> DataFrame:
    old_rates = _employees(snapshot.spark, data_dir).selectExpr(
        "id", "rate AS old_rate"
    )
    return old_rates.join(
        snapshot.read(tables.EMPLOYEES).selectExpr("id", "rate AS new_rate"), "id"
    )


def _with_update_counts(
    employees: DataFrame, snapshot: Snapshot, alias: str
) -> DataFrame:
    counts = (
        snapshot.read(tables.RATE_HISTORY)
        .groupBy(col("employee_id").alias("id"))
        .agg(count("*").alias(alias))
    )
    return employees.join(counts, "id", "left").fillna({alias: 0})


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, inputs.EMPLOYEES)


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, inputs.EMPLOYEE_CHANGES)


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, inputs.PAYROLL_CALLS)


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, inputs.WORK_LOGS)


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, inputs.WORK_ENTRIES)
