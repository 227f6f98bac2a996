"""Jobs and steps that update the payroll warehouse tables.

The ``run_`` functions are end-to-end jobs: they validate the tables, publish them atomically, and register them for
SQL access. The other steps write to an open release, so any number of them can be published atomically. Each step is
idempotent: it skips work that the stored tables show has already been done.
"""

import calendar
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators.joins import broadcast_if_small, join_lookup
from tallyhouse.operators.key_set import KeySet
from tallyhouse.operators.updates import (
    upsert_by_key,
    split_valid_and_rejected,
    union_all,
)
from tallyhouse.plans.payroll import (
    back_pay,
    rates,
    salaries,
    sql_reports,
    staff,
    tables,
    timesheets,
)
from tallyhouse.plans.payroll.calls import (
    CLOSE_PROJECT,
    INDEX_RATES,
    UPDATE_RATES,
    validate_rate_calls,
    filter_by_kind,
)
from tallyhouse.plans.payroll.feeds import Feeds
from tallyhouse.plans.totals import control_totals
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.inputs import (
    EMPLOYEE_CHANGES,
    WORK_ENTRIES,
    input_path,
    read_input,
)
from tallyhouse.sources.spec import TableSpec
from tallyhouse.sources.warehouse import Release, Snapshot, Warehouse

NAMESPACE = "payroll"

# The output tables of a replay, and the column summed for each table's control total.
REPLAY_OUTPUTS = (
    tables.EMPLOYEES,
    tables.PROJECTS,
    tables.WORK_LOGS,
    tables.RATE_HISTORY,
    tables.CLOSINGS,
    tables.REJECTED_CALLS,
    tables.REJECTED_ENTRIES,
)
CONTROL_COLUMNS = {
    "employees": "rate",
    "projects": "INT(is_active)",
    "work_logs": "work_hours",
    "rate_history": "rate",
    "closings": "bonus_hours",
    "rejected_entries": "work_hours",
}


def run_month_end(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    month: date,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Merge staff changes, log submitted work, pay the month containing ``month``, and return its payslips.

    Each month is paid only once; a rerun returns the stored payslips.
    """
    start_date, end_date = _get_month_bounds(month)
    with _job_release(spark, input_folder, output_folder, namespace) as release:
        if not release.has_run(_payment_name(start_date)):
            merge_staff(release, read_input(spark, input_folder, EMPLOYEE_CHANGES))
            log_work(release, read_input(spark, input_folder, WORK_ENTRIES))
            _pay_period(release, start_date, end_date)
    return (
        release.read(tables.PAYSLIPS)
        .filter(col("month_start") == start_date)
        .drop("month_start", "rate")
    )


def run_updates(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    namespace: str = NAMESPACE,
    feeds: Feeds | None = None,
) -> DataFrame:
    """Incrementally apply unprocessed staff changes, calls and entries, and return control totals.

    ``feeds`` defaults to the feeds in the input folder. Late-arriving messages are applied to the current table state
    without rolling anything back. Only inserted or updated rows are written and validated. Earlier payments are
    unaffected.
    """
    with _job_release(spark, input_folder, output_folder, namespace) as release:
        apply_feeds(release, feeds or Feeds.read(spark, input_folder))
    return _compute_control_totals(release)


def run_payday(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    month: date,
    since: date | None = None,
    namespace: str = NAMESPACE,
    feeds: Feeds | None = None,
) -> DataFrame:
    """Apply messages with an event time up to the end of ``month``, pay that month, and return payslips for all months.

    The payment covers unpaid hours from ``since`` (default: the first day of the month), so it can include hours left
    unpaid in earlier months. Each month is paid only once; a rerun only applies newly arrived messages.
    ``feeds`` defaults to the feeds in the input folder.
    """
    start_date, end_date = _get_month_bounds(month)
    with _job_release(spark, input_folder, output_folder, namespace) as release:
        apply_feeds(release, (feeds or Feeds.read(spark, input_folder)).until(end_date))
        if not release.has_run(_payment_name(start_date)):
            _pay_period(release, since or start_date, end_date)
    return release.read(tables.PAYSLIPS)


def run_restatement(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Reprocess all staff changes and rate calls in event-time order, and return all pay adjustments to date.

    Employees and rate history are corrected to match a full replay, even for months already paid, and each payslip
    with an incorrect rate gets an adjustment. Only changed rows are written, and the work logs are not read. The input
    folder must still contain the complete feeds.
    """
    feeds = Feeds.read(spark, input_folder)
    with _job_release(spark, input_folder, output_folder, namespace) as release:
        restate_rates(
            release,
            read_input(spark, input_folder, tables.EMPLOYEES),
            feeds.calls,
            feeds.changes,
        )
    return release.read(tables.PAY_ADJUSTMENTS)


def run_initial_load(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    namespace: str = NAMESPACE,
) -> Snapshot:
    """Initialize the warehouse tables from the inputs and register them for SQL access, without applying any feeds."""
    with _job_release(spark, input_folder, output_folder, namespace) as release:
        return release


def run_replay(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Rebuild employees, projects, work logs and rate history from all feeds, and return control totals.

    Every run is a full refresh from the input tables, so even late-arriving messages are applied in event-time order.
    """
    with _job_release(
        spark, input_folder, output_folder, namespace, afresh=True
    ) as release:
        apply_feeds(release, Feeds.read(spark, input_folder))
    return _compute_control_totals(release)


def apply_feeds(release: Release, feeds: Feeds) -> None:
    """Apply new messages from all feeds in global event-time order.

    On equal timestamps, staff changes come first, then calls by ID, then work entries. Rates and timesheets are
    independent, so replaying them concurrently gives the same result.
    """
    run_concurrently(
        release.spark,
        lambda: replay_timesheets(release, feeds.entries, feeds.calls),
        lambda: replay_rates(release, feeds.calls, feeds.changes),
    )


def initialize_tables(release: Release, input_folder: str, *specs: TableSpec) -> None:
    """Initialize any missing warehouse tables from the input tables of the same name."""
    for spec in specs:
        release.adopt(spec, input_path(input_folder, spec))


def seed_rate_history(release: Release, employees: DataFrame) -> None:
    """Seed the rate history with one row for each of the initial ``employees``, unless it is already seeded."""
    run_name = "rate history seed"
    if not (release.has(tables.RATE_HISTORY) and release.has_run(run_name)):
        release.append(tables.RATE_HISTORY, staff.build_current_rate_history(employees))
        release.record_run(run_name)


def record_changes(release: Release, changes: DataFrame) -> None:
    """Append a rate history row for each staff change that is not yet recorded."""
    release.append(tables.RATE_HISTORY, _get_missing_history_rows(release, changes))


def upsert_staff(release: Release, changes: DataFrame) -> None:
    """Upsert the latest change for each employee, inserting rows for new IDs."""
    release.upsert(
        tables.EMPLOYEES,
        staff.get_rows_to_upsert(release.read(tables.EMPLOYEES), changes),
    )


def merge_staff(release: Release, changes: DataFrame) -> None:
    """Apply staff changes and record them in the rate history."""
    upsert_staff(release, changes)
    record_changes(release, changes)


def index_rates(release: Release, percent: int, run_name: str, run_date: date) -> None:
    """Apply an indexation to all rates and record them in the history. No-op if ``run_name`` has already run."""
    if release.has_run(run_name):
        return
    indexed_employees = rates.apply_indexation(release.read(tables.EMPLOYEES), percent)
    release.replace(
        tables.EMPLOYEES, staff.advance_version(indexed_employees, run_date)
    )
    release.append(
        tables.RATE_HISTORY,
        staff.build_current_rate_history(
            release.read(tables.EMPLOYEES), run_date, run_name
        ),
    )
    release.record_run(run_name)


def replay_rates(
    release: Release,
    calls: DataFrame,
    changes: DataFrame | None = None,
    order: Sequence[str] = rates.EVENT_TIME_ORDER,
) -> None:
    """Apply new rate calls, indexations and staff ``changes`` in order, appending a history row for every update.

    A change older than the employee's current version is recorded in the history but does not update the name or rate.
    """
    rate_calls = filter_by_kind(calls, UPDATE_RATES, INDEX_RATES)
    new_calls = release.unseen(
        rate_calls, "call_id", tables.APPLIED_CALLS, tables.REJECTED_CALLS
    )
    accepted, rejected = split_valid_and_rejected(
        materialize(validate_rate_calls(new_calls))
    )
    release.append(tables.APPLIED_CALLS, accepted)
    release.append(tables.REJECTED_CALLS, rejected)

    employees = release.read(tables.EMPLOYEES)
    if changes is None:
        changes = current = outdated = EMPLOYEE_CHANGES.empty(release.spark)
    else:
        new_changes = release.unseen(changes, "change_id", tables.APPLIED_CHANGES)
        changes = materialize(staff.flag_outdated_changes(employees, new_changes))
        release.append(tables.APPLIED_CHANGES, changes)
        current = changes.filter("NOT is_outdated")
        outdated = changes.filter("is_outdated")
    steps = union_all(
        [rates.build_call_steps(accepted), rates.build_staff_steps(current)]
    )
    final_rates, updates = rates.replay_steps(
        employees, steps, rates.collect_indexations(accepted), order
    )
    release.upsert(
        tables.EMPLOYEES,
        staff.build_replayed_staff(employees, current, final_rates, updates),
    )

    # Another job may have recorded a change in the history without applying it in this order.
    recorded = (
        release.read(tables.RATE_HISTORY)
        .select("change_id")
        .join(changes, "change_id", "left_semi")
    )
    unrecorded = join_lookup(
        union_all([updates, rates.build_staff_steps(outdated)]),
        recorded,
        ["change_id"],
        how="left_anti",
    )
    release.append(tables.RATE_HISTORY, staff.build_history_from_updates(unrecorded))


def restate_rates(
    release: Release, initial_employees: DataFrame, calls: DataFrame, changes: DataFrame
) -> None:
    """Replay all rate calls and staff changes from ``initial_employees``, and correct stored rows that differ.

    All employees are replayed, because one late change can shift the mean used by a later indexation and so affect
    any employee's rate. Raises ``ValueError`` if the history contains an update that is in neither feed.
    """
    if unmatched_row := staff.find_unmatched_history(
        release.read(tables.RATE_HISTORY), calls, changes
    ).first():
        raise ValueError(
            f"Restating would undo rate updates that the feeds do not hold, such as {unmatched_row.asDict()}"
        )
    validated = materialize(
        validate_rate_calls(filter_by_kind(calls, UPDATE_RATES, INDEX_RATES).distinct())
    )
    new_calls = release.unseen(
        validated.drop("changes"),
        "call_id",
        tables.APPLIED_CALLS,
        tables.REJECTED_CALLS,
    )
    for spec, df in zip(
        (tables.APPLIED_CALLS, tables.REJECTED_CALLS),
        split_valid_and_rejected(new_calls),
    ):
        _append_if_not_empty(release, spec, df)
    _append_if_not_empty(
        release,
        tables.APPLIED_CHANGES,
        release.unseen(changes, "change_id", tables.APPLIED_CHANGES),
    )
    _append_if_not_empty(
        release, tables.RATE_HISTORY, _get_missing_history_rows(release, changes)
    )

    (accepted, _), changes = split_valid_and_rejected(validated), changes.distinct()
    steps = union_all(
        [rates.build_call_steps(accepted), rates.build_staff_steps(changes)]
    )
    final_rates, updates = rates.replay_steps(
        initial_employees, steps, rates.collect_indexations(accepted)
    )
    month_end_rates = back_pay.compute_month_end_rates(initial_employees, updates)
    adjustments = back_pay.compute_adjustments(
        release.read(tables.PAYSLIPS),
        release.read(tables.PAY_ADJUSTMENTS),
        month_end_rates,
    )
    _append_if_not_empty(
        release,
        tables.PAY_ADJUSTMENTS,
        adjustments.withColumn("release_no", lit(release.number)),
    )

    updated_employees = staff.build_replayed_staff(
        initial_employees, changes, final_rates, updates
    )
    release.sync(
        tables.EMPLOYEES, upsert_by_key(initial_employees, updated_employees, ["id"])
    )
    # A staff change sets an absolute rate, so only the history rows produced by calls depend on ordering.
    call_history = staff.build_history_from_updates(
        updates.filter("call_id IS NOT NULL")
    )
    release.sync(tables.RATE_HISTORY, call_history, KeySet(accepted.select("call_id")))


def log_work(
    release: Release, entries: DataFrame, closings: DataFrame | None = None
) -> None:
    """Validate new entries, append the accepted ones to the work logs, and quarantine the rejected ones."""
    new_entries = release.unseen(
        entries, "entry_id", tables.WORK_LOGS, tables.REJECTED_ENTRIES
    )
    validated = timesheets.validate_entries(
        new_entries, release.read(tables.PROJECTS), closings
    )
    accepted, rejected = split_valid_and_rejected(materialize(validated))
    release.append(tables.WORK_LOGS, timesheets.build_work_logs(accepted))
    release.append(tables.REJECTED_ENTRIES, rejected)


def close_projects(release: Release, calls: DataFrame) -> None:
    """Process new closing calls: deactivate the projects, log their bonuses, and record each call's outcome."""
    _close(release, _validate_new_closings(release, calls))


def replay_timesheets(release: Release, entries: DataFrame, calls: DataFrame) -> None:
    """Apply work entries and project closings in event-time order.

    Entries submitted after a project closes are rejected; earlier ones are included in its bonus calculation.
    """
    closings = _validate_new_closings(release, calls)
    log_work(release, entries, closings)
    _close(release, closings)


def settle_period(release: Release, start_date: date, end_date: date) -> DataFrame:
    """Mark a pay period's work logs as paid, and return all work logs with a ``settled`` flag.

    Only rows due in the period are joined and written; other rows are not rewritten.
    """
    logs = release.read(tables.WORK_LOGS)
    is_due = salaries.is_due_sql(start_date, end_date)
    period_logs = release.read(tables.WORK_LOGS, (start_date, end_date))
    due_logs = salaries.with_settled_flag(
        period_logs, release.read(tables.EMPLOYEES), start_date, end_date
    )
    if due_logs.filter("settled").isEmpty():
        return logs.withColumn("settled", lit(False))
    unsettled_write = release.replace_where(
        tables.WORK_LOGS, is_due, due_logs.filter("NOT settled")
    )
    settled_write = release.append(
        tables.WORK_LOGS, due_logs.filter("settled").withColumn("is_paid", lit(True))
    )
    parts = [
        (logs.filter(f"({is_due}) IS NOT TRUE"), False),
        (unsettled_write.result(), False),
        (settled_write.result(), True),
    ]
    return union_all(
        df.withColumn("settled", lit(is_settled)) for df, is_settled in parts
    )


def initialize_overruns(release: Release, projects: DataFrame, logs: DataFrame) -> None:
    """Initialize the project hours and overruns tables from existing work logs, unless already initialized."""
    if not release.has(tables.PROJECT_HOURS):
        _upsert_project_hours(release, timesheets.compute_initial_hours(projects, logs))


def count_entries(release: Release, entries: DataFrame) -> None:
    """Add the hours from new entries to the project totals, and update the overruns table."""
    valid_entries = entries.filter(timesheets.HAS_VALID_HOURS_SQL).select(
        "entry_id", "project_id", "work_hours"
    )
    new_entries = materialize(
        release.unseen(valid_entries, "entry_id", tables.COUNTED_ENTRIES)
    )
    release.append(tables.COUNTED_ENTRIES, new_entries)
    _upsert_project_hours(
        release, timesheets.add_hours(release.read(tables.PROJECT_HOURS), new_entries)
    )


@contextmanager
def _job_release(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    namespace: str,
    afresh: bool = False,
) -> Iterator[Release]:
    """Yield a release initialized from the input tables; on success, validate, publish and register it for SQL."""
    with Warehouse(spark, output_folder).release(patch=not afresh) as release:
        if afresh and release.has(tables.PAYSLIPS):
            raise ValueError(
                f"A replay would undo the payments recorded in {output_folder}; give it its own folder"
            )
        if afresh:
            release.forget(
                *REPLAY_OUTPUTS, tables.APPLIED_CALLS, tables.APPLIED_CHANGES
            )
        initialize_tables(
            release, input_folder, tables.EMPLOYEES, tables.PROJECTS, tables.WORK_LOGS
        )
        seed_rate_history(release, read_input(spark, input_folder, tables.EMPLOYEES))
        release.record_note(sql_reports.NAMESPACE_METADATA_KEY, namespace)
        yield release
        release.check(tables.EMPLOYEES, tables.PROJECTS, tables.RATE_HISTORY)
    sql_reports.offer(release)


def _get_missing_history_rows(snapshot: Snapshot, changes: DataFrame) -> DataFrame:
    """Build rate history rows for the staff changes that are not yet recorded."""
    return staff.build_history_from_updates(
        rates.build_staff_steps(
            snapshot.unseen(changes, "change_id", tables.RATE_HISTORY)
        )
    )


def _append_if_not_empty(release: Release, spec: TableSpec, df: DataFrame) -> None:
    """Append ``df`` only if it has rows, since even an empty append may compact small folders and publish a release."""
    if not (materialized := materialize(df)).isEmpty():
        release.append(spec, materialized)


def _compute_control_totals(snapshot: Snapshot) -> DataFrame:
    return control_totals(
        {spec.name: snapshot.read(spec) for spec in REPLAY_OUTPUTS},
        CONTROL_COLUMNS,
        scale=0,
    )


def _get_month_bounds(day: date) -> tuple[date, date]:
    return day.replace(day=1), day.replace(
        day=calendar.monthrange(day.year, day.month)[1]
    )


def _payment_name(month: date) -> str:
    return f"month end {month:%Y-%m}"


def _upsert_project_hours(release: Release, project_hours: DataFrame) -> None:
    # Hours only increase, so rows never need to be deleted from the overruns table.
    project_hours = materialize(project_hours)
    release.upsert(tables.PROJECT_HOURS, project_hours)
    release.upsert(tables.PROJECT_OVERRUNS, timesheets.find_overruns(project_hours))


def _validate_new_closings(release: Release, calls: DataFrame) -> DataFrame:
    new_calls = release.unseen(
        filter_by_kind(calls, CLOSE_PROJECT), "call_id", tables.CLOSINGS
    )
    return materialize(
        timesheets.validate_closings(new_calls, release.read(tables.PROJECTS))
    )


def _close(release: Release, closings: DataFrame) -> None:
    accepted = closings.filter(col("outcome") == timesheets.DONE)
    release.upsert(
        tables.PROJECTS,
        accepted.selectExpr("project_id AS id", "estimated_time", "false AS is_active"),
    )

    estimates = broadcast_if_small(
        accepted.select("call_id", "called_at", "project_id", "estimated_time")
    )
    logs = (
        tables.WORK_LOGS.empty(release.spark)
        if estimates.isEmpty()
        else release.read(tables.WORK_LOGS)
    )
    bonuses = broadcast_if_small(timesheets.compute_closing_bonuses(estimates, logs))
    release.append(tables.WORK_LOGS, timesheets.build_bonus_logs(logs, bonuses))
    outcomes = closings.join(
        bonuses.selectExpr("call_id", "bonus_hours", "n_logs AS bonus_rows"),
        "call_id",
        "left",
    )
    release.append(
        tables.CLOSINGS, outcomes.fillna({"bonus_hours": 0, "bonus_rows": 0})
    )


def _pay_period(release: Release, start_date: date, end_date: date) -> None:
    """Run payroll for a period and record it as the payment for the month containing ``end_date``."""
    logs = release.read(tables.WORK_LOGS, (start_date, end_date))
    month_start = lit(end_date.replace(day=1))
    payslips = materialize(
        salaries.payslips(logs, release.read(tables.EMPLOYEES), start_date, end_date)
    )
    release.append(tables.PAYSLIPS, payslips.withColumn("month_start", month_start))
    release.append(
        tables.REVIEW_WARNINGS,
        salaries.review_warnings(payslips).withColumn("month_start", month_start),
    )
    updated_logs = salaries.mark_logs_paid(logs, payslips, start_date, end_date)
    release.replace_where(
        tables.WORK_LOGS, salaries.is_due_sql(start_date, end_date), updated_logs
    )
    release.record_run(_payment_name(end_date))
