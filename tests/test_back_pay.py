"""Test back pay against hand-calculated cases and a sequential request replay. All IDs and calls are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.payroll import back_pay, jobs, queries, tables
from tallyhouse.sources import inputs
from tests.helpers import (
    bag,
    connect_duckdb,
    write_input_file,
    count_written_rows,
    table,
)
from tests.test_payroll import (
    ANN,
    BO,
    CY,
    DECEMBER,
    JANUARY,
    at,
    handle_requests,
    make_work_log,
    pay_period,
    make_rate_call,
    load_reference_payroll,
)

DEE = "dddddddd-0000-4000-8000-000000000000"


def on_time_feeds(data_dir: str):
    """Return a DuckDB connection to the sample tables with late-arriving messages removed.

    A message is late if the preceding message has a later timestamp.
    """
    connection = connect_duckdb(data_dir)
    for spec in (inputs.EMPLOYEE_CHANGES, inputs.PAYROLL_CALLS, inputs.WORK_ENTRIES):
        id_column, time_column, *_ = spec.columns
        in_order = f"(lag({time_column}) OVER (ORDER BY {id_column}) > {time_column}) IS NOT TRUE"
        on_time_sql = f"FROM (SELECT DISTINCT * FROM {spec.name}) QUALIFY {in_order}"
        connection.execute(f"CREATE TABLE own_{spec.name} AS {on_time_sql}")
        connection.execute(
            f"CREATE OR REPLACE VIEW {spec.name} AS FROM own_{spec.name}"
        )
    return connection


def test_back_pay_equals_difference_between_full_and_on_time_replays(
    spark, data_dir, duck
):
    paid = load_reference_payroll(duck)
    corrected = load_reference_payroll(duck)
    expected = []
    handle_requests(on_time_feeds(data_dir), paid, last_day=JANUARY[1])
    handle_requests(duck, corrected, last_day=JANUARY[1])
    for employee_id, review, old_rate, hours, salary in pay_period(
        paid, DECEMBER[0], JANUARY[1]
    ):
        rate = corrected.staff[employee_id][1]
        if None not in (salary, rate) and (
            amount := rate * (hours + Decimal(max(hours - 160, 0)) / 4) - salary
        ):
            expected.append(
                (JANUARY[0], employee_id, review, hours, old_rate, rate, amount)
            )
    assert expected and bag(queries.back_pay(spark, data_dir)) == bag(expected)


def test_restatement_applies_late_messages_in_event_time_order(
    spark, warehouse, tmp_path, capsys
):
    for spec in (inputs.PROJECTS, inputs.WORK_ENTRIES):
        write_input_file(tmp_path, spec, [])
    write_input_file(
        tmp_path,
        inputs.EMPLOYEES,
        [(ANN, "Ann", 900), (BO, "Bo", 1000), (CY, "Cy", 600)],
    )
    write_input_file(
        tmp_path,
        inputs.WORK_LOGS,
        [make_work_log(key, key, 10, day=JANUARY[0]) for key in (ANN, BO, CY)],
    )
    write_input_file(tmp_path, inputs.PAYROLL_CALLS, [(1, at(10), "index_rates", "10")])
    input_dir = write_input_file(
        tmp_path, inputs.EMPLOYEE_CHANGES, [(1, at(20), DEE, "Dee", 800)]
    )
    payslips = bag(jobs.run_payday(spark, input_dir, warehouse.root, JANUARY[0]))

    # The late call is initially applied to an employee who was hired after its event time.
    late_calls = [make_rate_call(2, 15, (DEE, 50)), (3, at(16), "update_rates", "[")]
    with warehouse.release(patch=True) as release:
        jobs.replay_rates(release, table(spark, inputs.PAYROLL_CALLS, late_calls[:1]))
    write_input_file(tmp_path, inputs.PAYROLL_CALLS, late_calls)
    # The late raise pushes the mean above Bo's rate, so Bo is due two more percentage points of indexation.
    write_input_file(
        tmp_path, inputs.EMPLOYEE_CHANGES, [(2, at(5), ANN, "Anne", 2000)] * 2
    )
    adjustments = jobs.run_restatement(spark, input_dir, warehouse.root).select(
        "employee_id", "old_rate", "rate", "amount"
    )

    assert bag(adjustments) == bag([(ANN, 990, 2200, 12_100), (BO, 1100, 1120, 200)])
    employees = warehouse.read(tables.EMPLOYEES).select("name", "rate")
    assert bag(employees) == bag(
        [("Anne", 2200), ("Bo", 1120), ("Cy", 672), ("Dee", 800)]
    )
    call_updates = spark.sql(
        "SELECT call_id, employee_id, rate FROM payroll.rate_history WHERE call_id IS NOT NULL"
    )
    assert bag(call_updates) == bag([(1, ANN, 2200), (1, BO, 1120), (1, CY, 672)])
    assert [
        count_written_rows(warehouse, spec)
        for spec in (*tables.CORE_TABLES, tables.REJECTED_CALLS)
    ] == [3, 0, 0, 4, 1]
    assert bag(warehouse.read(tables.PAYSLIPS)) == payslips

    restated_version = warehouse.snapshot().number
    main(["payroll-restate", "--input", input_dir, "--output", warehouse.root])
    assert (
        "12300.00" in capsys.readouterr().out
        and warehouse.snapshot().number == restated_version
    )


def test_adjustments_use_month_end_rates_without_double_counting(spark):
    december = DECEMBER[0]
    january = JANUARY[0]
    new_year = datetime(2024, 1, 1)
    initial_employees = table(
        spark, inputs.EMPLOYEES, [(ANN, "Ann", 1000), (BO, "Bo", 1000), (CY, "Cy", 700)]
    )
    updates = [
        (ANN, new_year, None, 9, None, 1500),
        (ANN, new_year, 1, None, 0, 1800),
        (ANN, new_year, 1, None, 1, 2000),
        (ANN, datetime(2024, 2, 1), None, 10, None, 9000),
        (BO, datetime(2023, 12, 31, 23, 59), None, 11, None, 900),
        (BO, at(9), None, 12, None, None),
    ]
    payslips = [
        (december, ANN, False, 1000, 10, Decimal(10_000)),
        (january, ANN, False, 1000, 164, Decimal(165_000)),
        (january, ANN, None, 1000, 2, Decimal(2000)),
        (december, BO, True, 1000, 10, Decimal(10_000)),
        (january, BO, False, 1000, 10, Decimal(10_000)),
        (january, CY, False, None, 10, None),
        (january, DEE, False, 1000, 10, Decimal(10_000)),
    ]
    schema = "employee_id string, happened_at timestamp_ntz, call_id long, change_id long, element_no int, rate int"
    adjustments = back_pay.compute_adjustments(
        table(spark, tables.PAYSLIPS, payslips),
        table(
            spark,
            tables.PAY_ADJUSTMENTS,
            [(2, january, ANN, None, 2, 1000, 1500, Decimal(1000))],
        ),
        back_pay.compute_month_end_rates(
            initial_employees, table(spark, schema, updates)
        ),
    )
    expected = [
        (january, ANN, False, 164, 1000, 2000, 165_000),
        (january, ANN, None, 2, 1500, 2000, 1000),
        (december, BO, True, 10, 1000, 900, -1000),
    ]
    assert bag(adjustments) == bag(expected)


@pytest.mark.parametrize("source", [{"change_id": 7}, {"call_id": 7}, {}])
def test_restatement_fails_if_stored_update_is_missing_from_feeds(
    spark, warehouse, source
):
    update = {
        "history_id": ANN,
        "employee_id": ANN,
        "rate": 900,
        "from_date": date(2023, 5, 1),
        **source,
    }
    with warehouse.release() as release:
        release.append(tables.RATE_HISTORY, table(spark, tables.RATE_HISTORY, [update]))
    empty_dfs = (
        spec.empty(spark)
        for spec in (tables.EMPLOYEES, inputs.PAYROLL_CALLS, inputs.EMPLOYEE_CHANGES)
    )
    with pytest.raises(ValueError, match="would undo"), warehouse.release(
        patch=True
    ) as release:
        jobs.restate_rates(release, *empty_dfs)
    assert warehouse.snapshot().number == 1
