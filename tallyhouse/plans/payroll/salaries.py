"""Cost calculations for logged hours: salaries with overtime, and project costs at historic rates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, format_string, isnotnull, trunc

from tallyhouse.functions.sql import all_not_null_sql
from tallyhouse.operators.intervals import join_effective_period
from tallyhouse.operators.joins import broadcast_if_small, join_lookup
from tallyhouse.plans.payroll.hours import WORK_RECORD_COLUMNS

# Hours above NORM_HOURS are overtime and earn a premium, expressed as a fraction of the rate.
NORM_HOURS = 160
OVERTIME_PREMIUM = "0.25"

OVERTIME_HOURS_SQL = f"greatest(worked_hours - {NORM_HOURS}, 0)"
SALARY_SQL = f"try_cast(rate * (worked_hours + {OVERTIME_PREMIUM} * {OVERTIME_HOURS_SQL}) AS DECIMAL(18, 2))"


def is_due_sql(start_date: date, end_date: date) -> str:
    """Return a SQL predicate matching unpaid work logs between the two dates, inclusive."""
    return (
        f"work_date BETWEEN DATE '{start_date}' AND DATE '{end_date}' AND NOT is_paid"
    )


def payslips(
    logs: DataFrame, employees: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the pay for a period's unpaid hours, along with the current ``rate`` used.

    Hours pending review are also paid, but on a separate row with its own overtime threshold.
    """
    return (
        logs.filter(is_due_sql(start_date, end_date))
        .groupBy("employee_id", "required_review")
        .agg(F.sum("work_hours").alias("worked_hours"))
        .join(_select_rates(employees), "employee_id")
        .selectExpr(
            "employee_id",
            "required_review",
            "rate",
            "worked_hours",
            f"{SALARY_SQL} AS salary",
        )
    )


def period_salary(
    logs: DataFrame, employees: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return a period's ``payslips`` without the ``rate`` column."""
    return payslips(logs, employees, start_date, end_date).drop("rate")


def review_warnings(salaries: DataFrame) -> DataFrame:
    """Return a warning for each employee whose pay includes hours pending review."""
    warning = format_string("Hours of employee %s need a review", "employee_id")
    return salaries.filter("required_review").select(
        "employee_id", "worked_hours", warning.alias("warning")
    )


def mark_logs_paid(
    logs: DataFrame, salaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return a period's unpaid work logs, setting ``is_paid`` on those that match a non-null salary."""
    join_keys = ["employee_id", "required_review"]
    paid_keys = broadcast_if_small(
        salaries.filter("salary IS NOT NULL").selectExpr(
            *join_keys, "true AS has_salary"
        )
    )
    due_logs = join_lookup(
        logs.filter(is_due_sql(start_date, end_date)),
        paid_keys,
        join_keys,
        nulls_match=True,
    )
    return due_logs.withColumn("is_paid", isnotnull("has_salary"))


def with_settled_flag(
    logs: DataFrame, employees: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return a period's unpaid work logs with a ``settled`` flag that is true if the employee has a rate."""
    due_logs = join_lookup(
        logs.filter(is_due_sql(start_date, end_date)),
        _select_rates(employees),
        ["employee_id"],
    )
    return due_logs.selectExpr(*logs.columns, "rate IS NOT NULL AS settled")


def compute_monthly_salaries(logs: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute outstanding pay per employee and month, with one overtime threshold each, and its running total."""
    employee_window = Window.partitionBy("employee_id").orderBy("month_start")
    return (
        logs.filter("NOT is_paid AND work_date IS NOT NULL AND work_hours IS NOT NULL")
        .groupBy("employee_id", trunc("work_date", "month").alias("month_start"))
        .agg(
            F.sum("work_hours").alias("worked_hours"),
            (count_if("required_review") > 0).alias("needs_review"),
        )
        .join(_select_rates(employees), "employee_id")
        .withColumns(
            {"overtime_hours": expr(OVERTIME_HOURS_SQL), "salary": expr(SALARY_SQL)}
        )
        .withColumn(
            "owed_to_date",
            F.sum("salary").over(employee_window).try_cast("decimal(18,2)"),
        )
        .select(
            "employee_id",
            "month_start",
            "worked_hours",
            "overtime_hours",
            "salary",
            "owed_to_date",
            "needs_review",
        )
    )


def compute_cost_at_historic_rates(
    logs: DataFrame, rate_periods: DataFrame
) -> DataFrame:
    """Compute each project's monthly hours and cost at the rates effective on each work date, without overtime pay."""
    valid_logs = logs.filter(all_not_null_sql("project_id", "work_date", "work_hours"))
    return (
        join_effective_period(valid_logs, rate_periods, ["employee_id"], "work_date")
        .groupBy("project_id", trunc("work_date", "month").alias("month_start"))
        .agg(
            F.sum("work_hours").alias("total_hours"),
            expr("sum(IF(rate IS NULL, work_hours, 0)) AS unpriced_hours"),
            expr("sum(BIGINT(work_hours) * coalesce(rate, 0)) AS cost"),
        )
    )


def find_double_payments(logs: DataFrame, employees: DataFrame) -> DataFrame:
    """Find work records duplicated under different ids, with their extra cost at the current rate, before overtime.

    Nulls compare as equal, because duplicate rows with a null project are still paid twice.
    """
    duplicates = (
        logs.groupBy(WORK_RECORD_COLUMNS)
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    with_rates = join_lookup(duplicates, _select_rates(employees), ["employee_id"])
    return with_rates.selectExpr(
        *WORK_RECORD_COLUMNS, "n_rows", "(n_rows - 1) * work_hours * rate AS extra_cost"
    )


def _select_rates(employees: DataFrame) -> DataFrame:
    return employees.selectExpr("id AS employee_id", "rate")
