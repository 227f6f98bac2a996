"""SQL interface to the payroll: tables registered in the catalog, and reports as table-valued functions."""

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import sql_name, table_name
from tallyhouse.plans.payroll import tables
from tallyhouse.plans.payroll.salaries import SALARY_SQL
from tallyhouse.sources.catalog import create_or_alter_view, register_tables
from tallyhouse.sources.layout import month_range_filter_sql
from tallyhouse.sources.warehouse import Snapshot

# Warehouse metadata key for the catalog namespace in which its tables are registered.
NAMESPACE_METADATA_KEY = "payroll namespace"
BEST_WORKERS_VIEW = "best_workers_by_project"


def offer(snapshot: Snapshot) -> None:
    """Register a snapshot's tables and reports in the warehouse's catalog namespace, if a job has set one.

    The namespace holds the core tables and the view ``best_workers_by_project``. As Spark cannot call a table
    function by a qualified name, the reports are named ``<namespace>_best_workers(project)`` and
    ``<namespace>_period_salary(first_day, last_day)``. They reference the tables by name, so they always read the
    currently registered snapshot.
    """
    namespace = snapshot.note(NAMESPACE_METADATA_KEY)
    spark = snapshot.spark
    if namespace is None:
        return
    register_tables(snapshot, namespace, tables.CORE_TABLES)
    logs, employees = (
        table_name(namespace, spec.name)
        for spec in (tables.WORK_LOGS, tables.EMPLOYEES)
    )
    create_or_alter_view(
        spark,
        table_name(namespace, BEST_WORKERS_VIEW),
        _best_workers_by_project_sql(logs, employees),
    )
    month_filter = month_range_filter_sql(tables.WORK_LOGS, "first_day", "last_day")
    reports = {
        "best_workers": _best_workers_function_sql(logs, employees),
        "period_salary": _period_salary(logs, employees, month_filter),
    }
    for report_name, definition in reports.items():
        if not spark.catalog.functionExists(
            function_name := sql_name(f"{namespace}_{report_name}")
        ):
            spark.sql(f"CREATE FUNCTION {function_name}{definition}")


def register_best_workers(logs: DataFrame, employees: DataFrame) -> None:
    """Register the temporary function ``best_workers(project)``. The project filter is pushed down to the scan."""
    definition = _best_workers_function_sql(
        *_create_temp_views("best_workers", logs, employees)
    )
    logs.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION best_workers{definition}"
    )


def register_period_salary(logs: DataFrame, employees: DataFrame) -> None:
    """Register the temporary function ``period_salary(first_day, last_day)`` over the given DataFrames."""
    definition = _period_salary(*_create_temp_views("period_salary", logs, employees))
    logs.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION period_salary{definition}"
    )


def _create_temp_views(
    report_name: str, logs: DataFrame, employees: DataFrame
) -> tuple[str, str]:
    logs.createOrReplaceTempView(f"{report_name}_logs")
    employees.createOrReplaceTempView(f"{report_name}_employees")
    return f"{report_name}_logs", f"{report_name}_employees"


def _best_workers_by_project_sql(logs: str, employees: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT project_id,
                   row_number() OVER (
                       PARTITION BY project_id ORDER BY sum(hours) DESC NULLS FIRST, sum(n_logs) DESC, name NULLS LAST
                   ) AS place,
                   name, sum(hours) AS total_hours
            FROM (
                SELECT project_id, employee_id, sum(work_hours) AS hours, count(*) AS n_logs
                FROM {logs} WHERE project_id IS NOT NULL GROUP BY project_id, employee_id
            ) JOIN {employees} ON id = employee_id
            GROUP BY project_id, name
        ) WHERE place <= 3"""


def _best_workers_function_sql(logs: str, employees: str) -> str:
    return f"""(project STRING)
        RETURNS TABLE (place INT, name STRING, total_hours BIGINT)
        RETURN SELECT place, name, total_hours FROM ({_best_workers_by_project_sql(logs, employees)})
        WHERE project_id = project"""


def _period_salary(logs: str, employees: str, month_filter: str = "true") -> str:
    return f"""(first_day DATE, last_day DATE)
        RETURNS TABLE (employee_id STRING, required_review BOOLEAN, worked_hours BIGINT, salary DECIMAL(18, 2))
        RETURN SELECT employee_id, required_review, worked_hours, {SALARY_SQL}
        FROM (
            SELECT employee_id, required_review, sum(work_hours) AS worked_hours
            FROM {logs}
            WHERE work_date >= first_day AND work_date <= last_day AND {month_filter} AND NOT is_paid
            GROUP BY employee_id, required_review
        ) JOIN {employees} ON id = employee_id"""
