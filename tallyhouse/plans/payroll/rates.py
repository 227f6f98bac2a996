"""Hourly rates: percentage changes, company-wide indexation, and replay of both in event-time order.

Each result is rounded and clamped to the minimum rate before the next change applies, so changes are not commutative
and cannot be combined into one factor. A *step* is a single update to one rate: either a percentage change from a
call or an absolute rate.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, posexplode, when

from tallyhouse.functions.percentages import apply_percentage_change, parse_percentage
from tallyhouse.operators.scan import ordered_scan
from tallyhouse.operators.series import generate_series
from tallyhouse.operators.updates import upsert_by_key, union_all
from tallyhouse.plans.payroll.calls import INDEX_RATES, filter_by_kind
from tallyhouse.session import materialize

# The minimum rate after a percentage change, and the extra percentage points of indexation for below-mean rates.
MIN_RATE = 500
BELOW_MEAN_EXTRA_PERCENT = 2

MAX_RATE = 2**31 - 1
# A larger percentage overflows every non-zero rate, and a percentage below the reciprocal has no effect.
MAX_PERCENT = 10**12

# The scan state of an id whose rate has not been set yet. Percentage changes are no-ops in this state.
NOT_HIRED_SENTINEL = -(2**62)

# Nulls sort first, so stored rates precede all steps and employee changes precede calls with the same timestamp.
EVENT_TIME_ORDER = ("happened_at", "call_id", "change_id", "element_no")
ARRIVAL_ORDER = ("call_id", "change_id", "element_no")


@dataclass(frozen=True)
class Indexation:
    """An accepted call to raise all rates."""

    called_at: datetime
    call_id: int
    percent: int

    @property
    def moment(self) -> str:
        """SQL for the ``(happened_at, call_id)`` sort key that orders this indexation relative to the steps."""
        return f"struct(TIMESTAMP_NTZ '{self.called_at}' AS happened_at, {self.call_id}L AS call_id)"


def adjust_rate(rate: int | None, percent: str | None) -> int | None:
    """Apply a percentage change using exact arithmetic. Return None if either input is None or the result overflows."""
    if rate is None or percent is None:
        return None
    return _scale_rate(rate, *_percent_to_factor(percent))


def adjust_rate_expr(rate: Column, percent: Column) -> Column:
    """Build the Spark expression equivalent to ``adjust_rate``, for a percentage parsed by ``parse_percentage``."""
    clamped_rate = greatest(apply_percentage_change(rate, percent), lit(MIN_RATE))
    return when(rate.isNotNull() & percent.isNotNull(), clamped_rate.try_cast("int"))


def apply_indexation(employees: DataFrame, percent: int) -> DataFrame:
    """Raise every ``rate`` by ``percent``, plus extra points if strictly below the mean. No minimum rate applies."""
    # An integer is below the mean if and only if it is below the ceiling of the mean.
    mean_ceiling = employees.selectExpr(
        "(sum(rate) + pmod(-sum(rate), count(rate))) DIV count(rate)"
    ).scalar()
    clamped = max(-MAX_PERCENT, min(percent, MAX_PERCENT))
    raise_percent = when(
        col("rate") < mean_ceiling, clamped + BELOW_MEAN_EXTRA_PERCENT
    ).otherwise(clamped)
    return employees.withColumn(
        "rate", _raise_rate(col("rate"), raise_percent).try_cast("int")
    )


def build_call_steps(accepted_calls: DataFrame) -> DataFrame:
    """Explode the accepted rate calls into one step per element, dropping elements with a null employee id."""
    exploded = accepted_calls.select(
        "call_id", "called_at", posexplode("changes").alias("element_no", "change")
    )
    steps = exploded.selectExpr(
        "change.employee_id",
        "called_at AS happened_at",
        "call_id",
        "element_no",
        "change.percent",
    )
    return steps.filter("employee_id IS NOT NULL")


def build_staff_steps(changes: DataFrame) -> DataFrame:
    """Build one step per employee change. Each sets an absolute rate and treats an unknown id as a new hire."""
    return changes.selectExpr(
        "employee_id",
        "changed_at AS happened_at",
        "change_id",
        "true AS sets_rate",
        "rate",
    )


def collect_indexations(accepted_calls: DataFrame) -> list[Indexation]:
    """Collect the accepted indexations to the driver, in order. Each scans all employees, so few are expected."""
    rows = sorted(
        filter_by_kind(accepted_calls, INDEX_RATES)
        .select("called_at", "call_id", "argument")
        .collect()
    )
    return [
        Indexation(called_at, call_id, int(Decimal(percent)))
        for called_at, call_id, percent in rows
    ]


def replay_steps(
    employees: DataFrame,
    steps: DataFrame,
    raises: Iterable[Indexation] = (),
    order: Sequence[str] = EVENT_TIME_ORDER,
) -> tuple[DataFrame, DataFrame]:
    """Apply the steps in ``order``, interleaving the indexations by event time.

    Returns the final ``id`` and ``rate`` of updated employees and new hires, and every applied update with its
    resulting ``rate``. Employees are processed independently, except that each indexation needs the mean rate just
    before it and so splits the replay into phases. Each phase scans only the employees who have steps in it.
    """
    rates = employees.selectExpr("id AS employee_id", "rate")
    updates = []
    for indexation in raises:
        is_earlier = expr(f"struct(happened_at, call_id) < {indexation.moment}")
        updated_rates, applied_steps = _apply_steps(
            rates, steps.filter(is_earlier), order
        )
        rates = materialize(
            apply_indexation(
                upsert_by_key(rates, updated_rates, ["employee_id"]), indexation.percent
            )
        )
        steps = steps.filter(~is_earlier)
        updates += [
            applied_steps,
            rates.selectExpr("*", f"inline(array({indexation.moment}))"),
        ]
    updated_rates, applied_steps = _apply_steps(rates, steps, order)
    rates = (
        upsert_by_key(rates, updated_rates, ["employee_id"])
        if updates
        else updated_rates
    )
    return rates.withColumnRenamed("employee_id", "id"), union_all(
        [*updates, applied_steps]
    )


def build_rate_progression(
    employees: DataFrame, target: int = 3000, percent: int = 5
) -> DataFrame:
    """Raise each non-null rate repeatedly, with one row per ``step``, up to the first that reaches ``target``."""
    # The longest possible progression is one whose first raise is clamped to the minimum rate.
    max_steps, rate = 1, MIN_RATE
    while rate < target:
        next_rate = adjust_rate(rate, str(percent))
        if next_rate is None or next_rate <= rate:
            raise ValueError(
                f"Raises of {percent}% never take a rate of {rate} to {target}"
            )
        max_steps, rate = max_steps + 1, next_rate

    return generate_series(
        employees.select("id", "rate"),
        "rate",
        advance=lambda current: greatest(
            _raise_rate(current, lit(percent)), lit(MIN_RATE)
        ),
        goes_on=lambda current: current < target,
        max_steps=max_steps,
    )


def _raise_rate(rate: Column, percent: Column) -> Column:
    return F.round(rate.cast("decimal(10,0)") * (100 + percent) * lit(Decimal("0.01")))


def _percent_to_factor(percent: str) -> tuple[int, int]:
    """Return 1 + percent / 100 as an integer ratio. Extreme magnitudes are special-cased to avoid huge integers."""
    approx_percent = float(percent)
    if abs(approx_percent) < 1 / MAX_PERCENT:
        return 1, 1
    clamped = (
        Decimal(percent)
        if abs(approx_percent) < MAX_PERCENT
        else math.copysign(MAX_PERCENT, approx_percent)
    )
    numerator, denominator = clamped.as_integer_ratio()
    return 100 * denominator + numerator, 100 * denominator


def _scale_rate(rate: int, numerator: int, denominator: int) -> int | None:
    result = max(MIN_RATE, (2 * rate * numerator + denominator) // (2 * denominator))
    return result if result <= MAX_RATE else None


def _apply_steps(
    rates: DataFrame, steps: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the final rates of the employees in ``steps``, and the applied steps with the rate after each."""
    initial_rates = rates.join(
        steps.select("employee_id").distinct(), "employee_id", "left_semi"
    )
    parsed_steps = steps.withColumn("percent", parse_percentage("percent"))
    timeline = materialize(
        union_all([initial_rates.withColumn("sets_rate", lit(True)), parsed_steps])
    )
    scanned = ordered_scan(
        timeline,
        "employee_id",
        order,
        ["sets_rate", "rate", "percent"],
        _next_rate_expr,
        NOT_HIRED_SENTINEL,
    )
    hired = scanned.filter(~col("state").eqNullSafe(NOT_HIRED_SENTINEL))
    applied = materialize(
        hired.selectExpr(
            "employee_id", "CAST(state AS INT) AS rate", "is_last", *EVENT_TIME_ORDER
        )
    )
    return applied.filter("is_last").select(rates.columns), applied.filter(
        "happened_at IS NOT NULL"
    ).drop("is_last")


def _next_rate_expr(
    current: Column, sets_rate: Column, rate: Column, percent: Column
) -> Column:
    return (
        when(sets_rate, rate)
        .when(current == NOT_HIRED_SENTINEL, current)
        .otherwise(adjust_rate_expr(current, percent))
    )
