"""Apply the change feed to the employees table and build the rate history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc,
    expr,
    lag,
    lead,
    lit,
    struct,
    to_date,
)

from tallyhouse.functions.ids import stable_uuid
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.operators.updates import compare_by_key, union_all, with_outdated_flag
from tallyhouse.plans.payroll.tables import VERSION_FIELDS

# Effective date of the initial stored rates.
HISTORY_START = date(2020, 12, 26)
VERSION_COLUMNS = [field.name for field in VERSION_FIELDS]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each employee's latest change, using the column names of the employees table."""
    latest = first_per_group(
        changes, ["employee_id"], [desc("changed_at"), desc("change_id")]
    )
    return latest.selectExpr(
        "employee_id AS id", "name", "rate", "changed_at", "change_id"
    )


def flag_outdated_changes(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``is_outdated``, which is true if this change, or a later change or call, was applied to the employee."""
    versioned = changes.selectExpr("*", "employee_id AS id", "BIGINT(NULL) AS call_id")
    existing = employees.filter("changed_at IS NOT NULL").join(
        versioned.select("id").distinct(), "id", "left_semi"
    )
    return with_outdated_flag(versioned, existing, ["id"], VERSION_COLUMNS).select(
        *changes.columns, "is_outdated"
    )


def get_rows_to_upsert(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the employee rows to insert or update. A late-arriving change never overwrites a newer version."""
    latest = get_latest_changes(changes).withColumnRenamed("id", "employee_id")
    return (
        flag_outdated_changes(employees, latest)
        .filter("NOT is_outdated")
        .withColumnRenamed("employee_id", "id")
    )


def build_replayed_staff(
    employees: DataFrame, changes: DataFrame, final_rates: DataFrame, updates: DataFrame
) -> DataFrame:
    """Build the employee rows from a replay's input ``changes``, applied ``updates`` and ``final_rates``.

    A row's version never decreases, so applying a late-arriving call cannot cause an outdated change to be accepted.
    """
    version_sql = f"struct({', '.join(VERSION_COLUMNS)}) AS version"
    parts = [
        final_rates,
        employees.join(final_rates, "id", "left_semi").selectExpr(
            "id", "struct(0 AS turn, name) AS naming", version_sql
        ),
        get_latest_changes(changes).selectExpr(
            "id", "struct(1 AS turn, name) AS naming"
        ),
        updates.withColumnRenamed("happened_at", "changed_at").selectExpr(
            "employee_id AS id", version_sql
        ),
    ]
    merged = (
        union_all(parts)
        .groupBy("id")
        .agg(*(F.max(name).alias(name) for name in ("naming", "rate", "version")))
    )
    return merged.select("id", "naming.name", "rate", "version.*")


def advance_version(employees: DataFrame, cutoff_date: date) -> DataFrame:
    """Advance each employee's version so that all changes before ``cutoff_date`` are treated as outdated."""
    cutoff_sql = f"TIMESTAMP_NTZ '{cutoff_date}'"
    version_exprs = {
        name: expr(f"IF(changed_at >= {cutoff_sql}, {name}, NULL)")
        for name in VERSION_COLUMNS
    }
    return employees.withColumns(
        version_exprs | {"changed_at": expr(f"greatest(changed_at, {cutoff_sql})")}
    )


def build_current_rate_history(
    employees: DataFrame, from_date: date = HISTORY_START, id_salt: str = "opening"
) -> DataFrame:
    """Build a history row for each employee's current rate. ``id_salt`` prevents id collisions across dates."""
    return employees.select(
        stable_uuid(f"rate history {id_salt}", "id").alias("history_id"),
        col("id").alias("employee_id"),
        "rate",
        lit(from_date).alias("from_date"),
    )


def build_history_from_updates(updates: DataFrame) -> DataFrame:
    """Build a history row for every rate update, including no-ops, effective from its ``happened_at`` date."""
    id_columns = [
        column
        for column in ("change_id", "call_id", "element_no")
        if column in updates.columns
    ]
    return updates.withColumns(
        {
            "history_id": stable_uuid("rate history", "employee_id", *id_columns),
            "from_date": to_date("happened_at"),
        }
    )


def find_unmatched_history(
    history: DataFrame, calls: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the history rows with no match in ``calls`` or ``changes``, excluding initial rates."""
    unmatched = history.filter(
        f"coalesce(call_id, change_id) IS NOT NULL OR from_date != DATE '{HISTORY_START}'"
    )
    for feed, join_key in ((calls, "call_id"), (changes, "change_id")):
        unmatched = join_lookup(
            unmatched, feed.select(join_key).distinct(), [join_key], how="left_anti"
        )
    return unmatched


def build_rate_periods(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping rate periods per employee (SCD Type 2); the last has a null ``valid_to``.

    Only the latest change of each day is used, and an unchanged rate does not start a new period. Deduplicating to
    one row per day first bounds each employee's window partition by the number of calendar days.
    """
    initial_rates = employees.select(
        col("id").alias("employee_id"), lit(HISTORY_START).alias("valid_from"), "rate"
    )
    rate_events = union_all(
        [initial_rates, changes.withColumn("valid_from", to_date("changed_at"))]
    )
    employee_window = Window.partitionBy("employee_id").orderBy("valid_from")
    is_rate_unchanged = struct("rate").eqNullSafe(
        lag(struct("rate")).over(employee_window)
    )
    return (
        first_per_group(
            rate_events,
            ["employee_id", "valid_from"],
            [desc("changed_at"), desc("change_id")],
        )
        .withColumn("repeats_rate", is_rate_unchanged)
        .filter("NOT repeats_rate")
        .withColumn("valid_to", date_sub(lead("valid_from").over(employee_window), 1))
        .select("employee_id", "valid_from", "valid_to", "rate")
    )


def compare_versions(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Compare each employee's stored name and rate with those in their latest change."""
    return compare_by_key(
        employees, get_latest_changes(changes), ["id"], ["name", "rate"]
    )
