"""Business rules for logging work and closing projects. Nulls and unknown ids do not violate any rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, lower, struct, to_date

from tallyhouse.functions.ids import stable_uuid
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.updates import first_rejection_reason, union_all
from tallyhouse.session import materialize

# Valid range of hours per entry, and the thresholds that flag an entry for review.
MIN_HOURS = 1
MAX_HOURS = 24
REVIEW_ABOVE_HOURS = 16
REVIEW_AFTER_DAYS = 7

# Fraction of the unused estimate awarded as bonuses when a project closes, and the cap on hours per bonus.
BONUS_SHARE = "0.75"
MAX_BONUS_HOURS = 16

# Request outcomes.
LOGGED = "logged"
DONE = "done"
UNKNOWN = "unknown"
PROJECT_CLOSED = "Project closed"
HOURS_OUT_OF_BOUNDS = "Hours out of bounds"

IS_OPEN_SQL = "is_active IS NOT FALSE"
HAS_VALID_HOURS_SQL = f"work_hours BETWEEN {MIN_HOURS} AND {MAX_HOURS}"


def validate_entries(
    entries: DataFrame, projects: DataFrame, closings: DataFrame | None = None
) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid entries.

    All entries for an inactive project are rejected. If validated ``closings`` are provided, entries submitted at or
    after the call that closed their project are also rejected.
    """
    closed = projects.filter("NOT is_active").selectExpr(
        "id AS project_id", "CAST(NULL AS TIMESTAMP_NTZ) AS called_at"
    )
    if closings is not None:
        closed = closed.unionByName(
            closings.filter(col("outcome") == DONE).select(closed.columns)
        )
    reason = first_rejection_reason(
        {
            PROJECT_CLOSED: "is_closed AND (called_at IS NULL OR submitted_at >= called_at)",
            HOURS_OUT_OF_BOUNDS: f"NOT ({HAS_VALID_HOURS_SQL})",
        }
    )
    with_status = join_lookup(
        entries, closed.withColumn("is_closed", lit(True)), ["project_id"]
    )
    return with_status.select(*entries.columns, reason.alias("reason"))


def build_work_logs(accepted_entries: DataFrame) -> DataFrame:
    """Build work logs from accepted entries. Lateness is based on the submission date, not the current time."""
    days_late = "datediff(date(submitted_at), work_date)"
    needs_review = f"work_hours > {REVIEW_ABOVE_HOURS} OR {days_late} NOT BETWEEN 0 AND {REVIEW_AFTER_DAYS}"
    return accepted_entries.withColumns(
        {
            "id": stable_uuid("work log", "entry_id"),
            "required_review": expr(f"({needs_review}) IS TRUE"),
        }
    )


def get_entry_outcomes(logs: DataFrame, rejected_entries: DataFrame) -> DataFrame:
    """Return the outcome of every entry, from the stored work logs and the quarantine table."""
    logged = logs.filter("entry_id IS NOT NULL").withColumn("outcome", lit(LOGGED))
    return union_all(
        [logged, rejected_entries.withColumnRenamed("reason", "outcome")]
    ).select(
        "entry_id",
        "employee_id",
        "project_id",
        "work_date",
        "work_hours",
        "outcome",
        "required_review",
        "is_paid",
    )


def validate_closings(calls: DataFrame, projects: DataFrame) -> DataFrame:
    """Add ``project_id``, ``estimated_time`` and ``outcome`` to deduplicated closing calls.

    Only the earliest call for a project can close it.
    """
    sort_key = struct("called_at", "call_id")
    requests = calls.withColumn("id", lower("argument"))
    target_projects = (
        requests.groupBy("id")
        .agg(F.min(sort_key).alias("first_call"))
        .join(projects, "id")
    )
    outcome = first_rejection_reason(
        {
            UNKNOWN: "project_id IS NULL",
            DONE: f"{IS_OPEN_SQL} AND call_id = first_call.call_id",
            PROJECT_CLOSED: "true",
        }
    )
    joined = join_lookup(
        requests, target_projects.withColumn("project_id", col("id")), ["id"]
    )
    return joined.select(
        *calls.columns, "project_id", "estimated_time", outcome.alias("outcome")
    )


def compute_worker_totals(logs: DataFrame) -> DataFrame:
    """Aggregate work logs into total ``hours`` and a row count ``n_logs`` per project and employee."""
    by_worker = logs.groupBy("project_id", "employee_id")
    return by_worker.agg(F.sum("work_hours").alias("hours"), count("*").alias("n_logs"))


def compute_bonuses(estimates: DataFrame, worker_totals: DataFrame) -> DataFrame:
    """Return the projects in ``estimates`` that qualify for a bonus, with ``bonus_hours`` and ``n_logs``."""
    project_totals = worker_totals.groupBy("project_id").agg(
        F.sum("hours").alias("hours"),
        count("employee_id").alias("n_workers"),
        F.sum("n_logs").alias("n_logs"),
    )
    share = f"({BONUS_SHARE} * (estimated_time - hours)) DIV nullif(n_workers, 0)"
    eligible = estimates.join(project_totals, "project_id").filter(f"{share} > 0")
    return eligible.selectExpr(
        *estimates.columns,
        f"INT(least({share}, {MAX_BONUS_HOURS})) AS bonus_hours",
        "n_logs",
    )


def compute_closing_bonuses(estimates: DataFrame, logs: DataFrame) -> DataFrame:
    """Run ``compute_bonuses`` for a small set of projects, filtering out other projects' logs before aggregating."""
    project_logs = join_lookup(
        logs, estimates.select("project_id"), ["project_id"], how="left_semi"
    )
    return compute_bonuses(estimates, compute_worker_totals(project_logs))


def build_bonus_logs(logs: DataFrame, granted_bonuses: DataFrame) -> DataFrame:
    """Build work logs for granted bonuses: one per existing log of the project, not one per worker."""
    return join_lookup(logs, granted_bonuses, ["project_id"], how="inner").select(
        stable_uuid("bonus", "call_id", "id").alias("id"),
        "employee_id",
        "project_id",
        to_date("called_at").alias("work_date"),
        col("bonus_hours").alias("work_hours"),
    )


def get_open_project_estimates(projects: DataFrame) -> DataFrame:
    """Return ``project_id`` and ``estimated_time`` for open projects that have an estimate."""
    return projects.filter(f"{IS_OPEN_SQL} AND estimated_time IS NOT NULL").selectExpr(
        "id AS project_id", "estimated_time"
    )


def compute_bonus_per_worker(
    projects: DataFrame, logs: DataFrame, employees: DataFrame
) -> DataFrame:
    """Compute bonus hours and pay, assuming every open project closes now and pays each worker one bonus."""
    totals = materialize(compute_worker_totals(logs))
    bonuses = join_lookup(
        totals.drop("n_logs"),
        compute_bonuses(get_open_project_estimates(projects), totals),
        ["project_id"],
        how="inner",
    )
    rates = employees.selectExpr("id AS employee_id", "rate")
    with_rates = join_lookup(
        bonuses.filter("employee_id IS NOT NULL"), rates, ["employee_id"]
    )
    return with_rates.selectExpr(
        "project_id",
        "employee_id",
        "bonus_hours",
        "BIGINT(bonus_hours) * rate AS bonus_pay",
    )


def compute_initial_hours(projects: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each open project's estimate and ``stored_hours``, with ``new_hours`` initialized to zero."""
    stored_hours = logs.groupBy("project_id").agg(
        F.sum("work_hours").alias("stored_hours")
    )
    project_hours = get_open_project_estimates(projects).join(
        stored_hours, "project_id", "left"
    )
    return project_hours.fillna({"stored_hours": 0}).withColumn("new_hours", lit(0))


def add_hours(project_hours: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the hours in ``entries`` to ``new_hours`` and return only the affected projects."""
    increments = entries.groupBy("project_id").agg(F.sum("work_hours").alias("added"))
    return (
        project_hours.join(increments, "project_id")
        .withColumn("new_hours", expr("new_hours + added"))
        .drop("added")
    )


def find_overruns(project_hours: DataFrame) -> DataFrame:
    """Return the projects that exceed their estimate, flagging those where the new hours caused the overrun."""
    return project_hours.selectExpr(
        "*",
        "stored_hours + new_hours - estimated_time AS hours_over",
        "stored_hours <= estimated_time AS newly_over",
    ).filter("hours_over > 0")
