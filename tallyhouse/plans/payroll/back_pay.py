"""Back pay owed on past payslips after late-arriving staff changes and rate calls are replayed in event-time order.

Payslips are immutable. Any underpayment or overpayment is recorded as an *adjustment*, so that a payslip plus all its
adjustments equals the salary at the rate in effect at the end of its month.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, desc, lead, max_by, to_date, trunc

from tallyhouse.operators.intervals import join_effective_period
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.operators.updates import union_all
from tallyhouse.plans.payroll.rates import EVENT_TIME_ORDER
from tallyhouse.plans.payroll.salaries import SALARY_SQL

PAYSLIP_COLUMNS = ["month_start", "employee_id", "required_review", "worked_hours"]


def compute_month_end_rates(
    initial_employees: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each employee's month-end ``rate``, effective from ``valid_from`` to ``valid_to`` (null if current).

    The rates in ``initial_employees`` apply until the first of the ``updates``. Reducing to one row per month first
    bounds each employee's window partition by the number of months.
    """
    initial_rates = initial_employees.selectExpr(
        "id AS employee_id", f"DATE '{date.min}' AS valid_from", "rate"
    )
    all_rates = union_all(
        [
            initial_rates,
            updates.withColumn("valid_from", trunc(to_date("happened_at"), "month")),
        ]
    )
    latest_rates = first_per_group(
        all_rates,
        ["employee_id", "valid_from"],
        [desc(column) for column in EVENT_TIME_ORDER],
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("employee_id").orderBy("valid_from")
    )
    return latest_rates.select(
        "employee_id",
        "valid_from",
        date_sub(next_valid_from, 1).alias("valid_to"),
        "rate",
    )


def compute_adjustments(
    payslips: DataFrame, prior_adjustments: DataFrame, month_end_rates: DataFrame
) -> DataFrame:
    """Return the ``amount`` still owed on each payslip after ``prior_adjustments``; negative for an overpayment.

    ``old_rate`` is the rate at which the payslip was last settled. Payslips are omitted if they are already correct,
    if their salary is null (the hours are still due), or if the correct rate is unknown.
    """
    salaries = payslips.filter("salary IS NOT NULL").selectExpr(
        *PAYSLIP_COLUMNS, "rate", "salary AS amount", "0 AS release_no"
    )
    paid_totals = (
        union_all([salaries, prior_adjustments])
        .groupBy(PAYSLIP_COLUMNS)
        .agg(
            max_by("rate", "release_no").alias("old_rate"),
            F.sum("amount").alias("paid"),
        )
    )
    with_rates = join_effective_period(
        paid_totals, month_end_rates, ["employee_id"], "month_start"
    )
    return with_rates.selectExpr(
        *PAYSLIP_COLUMNS, "old_rate", "rate", f"{SALARY_SQL} - paid AS amount"
    ).filter("amount != 0")
