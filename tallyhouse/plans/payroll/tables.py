"""Table definitions for the payroll warehouse.

Rows derived from a feed keep their source message id, which is used to detect redelivered messages.
"""

from tallyhouse.sources import inputs
from tallyhouse.sources.spec import Field, TableSpec, plain_fields

# An employee row's version is the latest change or call applied to it, ordered by these columns with nulls first.
VERSION_FIELDS = plain_fields(
    changed_at="timestamp_ntz", call_id="bigint", change_id="bigint"
)
EMPLOYEES = TableSpec(
    "employees", [*inputs.EMPLOYEES.fields, *VERSION_FIELDS], primary_key=["id"]
)
PROJECTS = inputs.PROJECTS
WORK_LOGS = TableSpec(
    "work_logs",
    [
        *plain_fields(
            id="string",
            employee_id="string",
            project_id="string",
            work_date="date",
            work_hours="int",
        ),
        Field("required_review", "boolean", default="false"),
        Field("is_paid", "boolean", default="false"),
        Field("entry_id", "bigint"),
    ],
    primary_key=["id"],
    monthly_by="work_date",
)
RATE_HISTORY = TableSpec(
    "rate_history",
    [
        Field("history_id", "string", is_uuid=True),
        Field("employee_id", "string", required=True, parent=EMPLOYEES),
        Field("rate", "int"),
        Field("from_date", "date", required=True),
        *plain_fields(change_id="bigint", call_id="bigint", element_no="int"),
    ],
    primary_key=["history_id"],
)
CORE_TABLES = (EMPLOYEES, PROJECTS, WORK_LOGS, RATE_HISTORY)

APPLIED_CHANGES = TableSpec(
    "applied_changes", plain_fields(change_id="bigint"), primary_key=["change_id"]
)
APPLIED_CALLS = TableSpec(
    "applied_calls",
    plain_fields(call_id="bigint", called_at="timestamp_ntz", kind="string"),
    primary_key=["call_id"],
)
REJECTED_CALLS = inputs.PAYROLL_CALLS.quarantine("rejected_calls")
REJECTED_ENTRIES = inputs.WORK_ENTRIES.quarantine("rejected_entries")
CLOSINGS = TableSpec(
    "closings",
    plain_fields(
        call_id="bigint",
        called_at="timestamp_ntz",
        argument="string",
        project_id="string",
        outcome="string",
        bonus_hours="int",
        bonus_rows="bigint",
    ),
    primary_key=["call_id"],
)

PAYSLIPS = TableSpec(
    "payslips",
    plain_fields(
        month_start="date",
        employee_id="string",
        required_review="boolean",
        rate="int",
        worked_hours="bigint",
        salary="decimal(18,2)",
    ),
)
PAY_ADJUSTMENTS = TableSpec(
    "pay_adjustments",
    plain_fields(
        release_no="int",
        month_start="date",
        employee_id="string",
        required_review="boolean",
        worked_hours="bigint",
        old_rate="int",
        rate="int",
        amount="decimal(19,2)",
    ),
)
REVIEW_WARNINGS = TableSpec(
    "review_warnings",
    plain_fields(
        month_start="date",
        employee_id="string",
        worked_hours="bigint",
        warning="string",
    ),
)

COUNTED_ENTRIES = TableSpec(
    "counted_entries", plain_fields(entry_id="bigint"), primary_key=["entry_id"]
)
PROJECT_HOURS = TableSpec(
    "project_hours",
    plain_fields(
        project_id="string",
        estimated_time="int",
        stored_hours="bigint",
        new_hours="bigint",
    ),
    primary_key=["project_id"],
)
PROJECT_OVERRUNS = TableSpec(
    "project_overruns",
    [*PROJECT_HOURS.fields, *plain_fields(hours_over="bigint", newly_over="boolean")],
    primary_key=["project_id"],
)
