"""Test payroll jobs against hand-computed cases and a sequential reference model. All ids and calls are synthetic."""

import json
import random
import re
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, input_file_name

from tallyhouse.cli import main
from tallyhouse.functions.percentages import parse_percentage
from tallyhouse.operators.constraints import ConstraintError
from tallyhouse.operators.updates import union_all
from tallyhouse.plans.payroll import (
    calls,
    expected_sql,
    hours,
    jobs,
    queries,
    rates,
    sql_reports,
    tables,
    timesheets,
)
from tallyhouse.plans.payroll.salaries import find_double_payments, period_salary
from tallyhouse.sources import inputs
from tallyhouse.streaming import jobs as stream_jobs
from tallyhouse.streaming import queries as streams
from tallyhouse.streaming.sink import run_available_now
from tests.brute_force import ReferencePayroll
from tests.helpers import (
    bag,
    write_input_file,
    final_plan,
    count_written_rows,
    table,
    values,
)

ANN, BO, CY = (f"{letter * 8}-0000-4000-8000-000000000000" for letter in "abc")
HISTORY_COLUMNS = ["call_id", "element_no", "employee_id", "rate", "from_date"]
DECEMBER = (date(2023, 12, 1), date(2023, 12, 31))
JANUARY = (date(2024, 1, 1), date(2024, 1, 31))


def at(day: int) -> datetime:
    return datetime(2024, 1, day, 12)


def make_rate_call(call_id, day, *changes):
    argument = json.dumps(
        [
            {"employee_id": employee, "rate_change": percent}
            for employee, percent in changes
        ]
    )
    return (call_id, at(day), "update_rates", argument)


def make_work_log(
    log_id,
    employee,
    work_hours,
    project="p",
    day=date(2023, 12, 5),
    review=False,
    paid=False,
):
    return (log_id, employee, project, day, work_hours, review, paid)


def load_reference_payroll(duck) -> ReferencePayroll:
    payroll = ReferencePayroll()
    payroll.staff = {row[0]: row[1:] for row in duck.sql("FROM employees").fetchall()}
    payroll.projects = {row[0]: row[1:] for row in duck.sql("FROM projects").fetchall()}
    for row in duck.sql("FROM work_logs").fetchall():
        payroll.logs[row[2]].append(row[1:])
    return payroll


def replay_reference_calls(duck, kind_pattern: str, order_by: str) -> ReferencePayroll:
    payroll = load_reference_payroll(duck)
    for call in duck.sql(
        f"SELECT DISTINCT * FROM payroll_calls WHERE kind LIKE '{kind_pattern}' ORDER BY {order_by}"
    ).fetchall():
        payroll.call(*call)
    return payroll


def handle_requests(
    duck,
    payroll: ReferencePayroll,
    first_day: date = date.min,
    last_day: date = date.max,
) -> None:
    handlers = {
        "employee_changes": payroll.change_staff,
        "payroll_calls": payroll.call,
        "work_entries": payroll.submit,
    }
    requests = [
        (row[1], priority, row[0], handler, row)
        for priority, (feed, handler) in enumerate(handlers.items())
        for row in duck.sql(f"SELECT DISTINCT * FROM {feed}").fetchall()
        if first_day <= row[1].date() <= last_day
    ]
    for *_, handler, row in sorted(requests):
        handler(*row)


def pay_period(payroll: ReferencePayroll, start: date, end: date) -> list[tuple]:
    """Return payslips as (employee, review flag, rate, hours, salary). Mark logs with a computed salary as paid."""
    unpaid, payslips = defaultdict(list), []
    for rows in payroll.logs.values():
        for index, (employee, _, day, _, review, paid) in enumerate(rows):
            if (
                employee in payroll.staff
                and paid is False
                and day
                and start <= day <= end
            ):
                unpaid[employee, review].append((rows, index))
    for (employee, review), log_refs in unpaid.items():
        logged_hours = [
            rows[index][3] for rows, index in log_refs if rows[index][3] is not None
        ]
        rate = payroll.staff[employee][1]
        total_hours = sum(logged_hours) if logged_hours else None
        salary = None
        if rate is not None and logged_hours:
            salary = rate * (
                min(total_hours, 160) + Decimal("1.25") * max(total_hours - 160, 0)
            )
            for rows, index in log_refs:
                rows[index] = (*rows[index][:5], True)
        payslips.append((employee, review, rate, total_hours, salary))
    return payslips


@pytest.mark.parametrize(
    "query, kinds",
    [(queries.rate_changes, "update_rates"), (queries.replay_rates, "%rates")],
)
def test_rates_match_sequential_replay(spark, data_dir, duck, query, kinds):
    before = load_reference_payroll(duck)
    after = replay_reference_calls(duck, kinds, "called_at, call_id")
    updated_ids = [row[2] for row in after.history]
    expected = [
        (key, rate, after.staff[key][1], updated_ids.count(key))
        for key, (_, rate) in before.staff.items()
    ]
    assert bag(query(spark, data_dir)) == bag(expected)


def test_streamed_rates_match_replay_in_arrival_order(spark, data_dir, duck):
    assert bag(streams.rate_changes(spark, data_dir)) == bag(
        replay_reference_calls(duck, "update_rates", "call_id").history
    )


def test_rejected_calls_match_sequential_replay(spark, data_dir, duck):
    rejected = sorted(values(queries.rejected_calls(spark, data_dir).select("call_id")))
    assert rejected == replay_reference_calls(duck, "%rates", "call_id").rejected_calls


def test_replaying_all_feeds_matches_sequential_replay(
    spark, data_dir, duck, warehouse
):
    payroll = load_reference_payroll(duck)
    payroll.history = [
        (None, None, key, rate, date(2020, 12, 26))
        for key, (_, rate) in payroll.staff.items()
    ]
    handle_requests(duck, payroll)

    totals = bag(jobs.run_replay(spark, data_dir, warehouse.root))
    assert bag(jobs.run_replay(spark, data_dir, warehouse.root)) == totals
    employees = warehouse.read(tables.EMPLOYEES).select("id", "name", "rate")
    assert bag(employees) == bag((key, *row) for key, row in payroll.staff.items())
    assert bag(warehouse.read(tables.PROJECTS)) == bag(
        (key, *row) for key, row in payroll.projects.items()
    )
    assert bag(warehouse.read(tables.RATE_HISTORY).select(HISTORY_COLUMNS)) == bag(
        payroll.history
    )
    logs = warehouse.read(tables.WORK_LOGS).drop("id", "entry_id")
    assert bag(logs) == bag(row for rows in payroll.logs.values() for row in rows)
    with warehouse.release() as release:
        release.check(
            tables.EMPLOYEES, tables.WORK_LOGS, tables.RATE_HISTORY, tables.CLOSINGS
        )


def test_consecutive_paydays_match_sequential_replay(spark, data_dir, duck):
    payroll = load_reference_payroll(duck)
    expected = []
    for first_day, (month, last_day) in [(date.min, DECEMBER), (JANUARY[0], JANUARY)]:
        handle_requests(duck, payroll, first_day, last_day)
        expected += [
            (month, *payslip) for payslip in pay_period(payroll, DECEMBER[0], last_day)
        ]
    assert bag(queries.running_payroll(spark, data_dir)) == bag(expected)


def test_live_reports_reflect_all_requests(spark, data_dir, duck):
    payroll = load_reference_payroll(duck)
    reports = queries.live_reports(spark, data_dir).collect()
    handle_requests(duck, payroll)
    salaries = [
        (employee, review, *totals)
        for employee, review, _, *totals in pay_period(payroll, *JANUARY)
    ]
    assert bag(row[4:] for row in reports if row.report == "salary") == bag(salaries)

    logs = table(
        spark,
        inputs.WORK_LOGS,
        [(None, *row) for rows in payroll.logs.values() for row in rows],
    )
    employees = table(
        spark, inputs.EMPLOYEES, [(key, *row) for key, row in payroll.staff.items()]
    )
    best_workers = [
        (*row[1:4], row.hours) for row in reports if row.report == "best_workers"
    ]
    assert bag(best_workers) == bag(hours.best_workers(logs, employees))


def test_updates_after_payday_are_applied_and_visible_in_sql(
    spark, warehouse, tmp_path
):
    write_input_file(tmp_path, inputs.EMPLOYEES, [(ANN, "Ann", 1000)])
    write_input_file(tmp_path, inputs.PROJECTS, [("p", 100, True), ("q", 0, True)])
    write_input_file(
        tmp_path, inputs.WORK_LOGS, [make_work_log("a", ANN, 20, review=True)]
    )
    write_input_file(tmp_path, inputs.EMPLOYEE_CHANGES, [(1, at(2), BO, "Bo", 600)])
    write_input_file(
        tmp_path,
        inputs.PAYROLL_CALLS,
        [(1, at(3), "index_rates", "10"), (2, at(9), "close_project", "p")],
    )
    input_dir = write_input_file(
        tmp_path, inputs.WORK_ENTRIES, [(1, at(9), BO, "q", at(9).date(), 17)]
    )

    december = (DECEMBER[0], ANN, True, 1000, 20, 20_000)
    assert jobs.run_payday(
        spark, input_dir, warehouse.root, DECEMBER[0], namespace="firm"
    ).collect() == [december]
    run_available_now(stream_jobs.rate_history(input_dir, warehouse))
    main(
        [
            "payroll-update",
            "--input",
            input_dir,
            "--output",
            warehouse.root,
            "--namespace",
            "firm",
        ]
    )
    assert bag(spark.sql("SELECT name, rate FROM firm.employees")) == bag(
        [("Ann", 1100), ("Bo", 672)]
    )
    assert spark.sql("SELECT * FROM firm_best_workers('p')").collect() == [
        (1, "Ann", 36)
    ]

    january = [
        (JANUARY[0], ANN, False, 1100, 16, 17_600),
        (JANUARY[0], BO, True, 672, 17, 11_424),
    ]
    for _ in range(2):
        payslips = jobs.run_payday(
            spark, input_dir, warehouse.root, JANUARY[0], namespace="firm"
        )
        assert bag(payslips) == bag([december, *january])
    warnings = warehouse.read(tables.REVIEW_WARNINGS).select(
        "month_start", "employee_id"
    )
    assert bag(warnings) == bag([(DECEMBER[0], ANN), (JANUARY[0], BO)])
    assert sorted(values(spark.sql("SELECT rate FROM firm.rate_history"))) == [
        600,
        672,
        1000,
        1100,
    ]

    write_input_file(
        tmp_path, inputs.WORK_ENTRIES, [(2, at(20), BO, "q", at(20).date(), 1)]
    )
    run_available_now(stream_jobs.log_work(input_dir, warehouse))
    unpaid_salaries = spark.sql(
        "SELECT * FROM firm_period_salary(DATE '2023-12-01', DATE '2024-01-31')"
    )
    assert unpaid_salaries.collect() == [(BO, False, 1, 672)]


def test_late_arrivals_match_sequential_replay_per_run(spark, data_dir, duck):
    payroll = load_reference_payroll(duck)
    runs = {1: [], 2: []}
    expected = []
    payroll.history = [(None, None, key) for key in payroll.staff]
    handlers = {
        "employee_changes": payroll.change_staff,
        "payroll_calls": payroll.call,
        "work_entries": payroll.submit,
    }
    for priority, (feed, handler) in enumerate(handlers.items()):
        rows = duck.sql(f"SELECT DISTINCT * FROM {feed} ORDER BY 1").fetchall()
        for previous, row in pairwise([rows[0], *rows]):
            runs[2 if previous[1] > row[1] else 1].append(
                (row[1], priority, row[0], handler, row)
            )
    for run_no, requests in runs.items():
        for *_, handler, row in sorted(requests):
            handler(*row)
        history_keys, logs = [row[2] for row in payroll.history], [
            row for rows in payroll.logs.values() for row in rows
        ]
        for key, row in payroll.staff.items():
            expected.append(
                (
                    run_no,
                    key,
                    *row,
                    history_keys.count(key),
                    sum(log[3] or 0 for log in logs if log[0] == key),
                )
            )
    assert runs[2] and bag(queries.late_arrivals(spark, data_dir)) == bag(expected)


def test_stale_change_is_written_only_to_history(
    spark, warehouse, tmp_path, stopped_before_publishing
):
    for spec in (inputs.PROJECTS, inputs.WORK_ENTRIES):
        write_input_file(tmp_path, spec, [])
    write_input_file(
        tmp_path,
        inputs.EMPLOYEES,
        [(ANN, "Ann", 900), (BO, "Bo", 1000), (CY, "Cy", 600)],
    )
    write_input_file(tmp_path, inputs.WORK_LOGS, [make_work_log("a", ANN, 10)])
    write_input_file(tmp_path, inputs.PAYROLL_CALLS, [make_rate_call(1, 9, (BO, 10))])
    input_dir = write_input_file(
        tmp_path,
        inputs.EMPLOYEE_CHANGES,
        [(1, datetime(2023, 12, 1), ANN, "New", 2000)],
    )
    jobs.run_updates(spark, input_dir, warehouse.root)

    # The late-arriving call is applied, but the employee keeps the version set by the on-time call.
    with warehouse.release(patch=True) as release:
        jobs.replay_rates(
            release,
            table(spark, inputs.PAYROLL_CALLS, [make_rate_call(2, 3, (BO, 10))]),
        )
    late_changes = [
        (2, datetime(2022, 3, 1), ANN, "Old", 700),
        (3, at(9), BO, "Old", 800),
        (4, at(1), CY, "Late", 650),
    ]
    write_input_file(tmp_path, inputs.EMPLOYEE_CHANGES, late_changes)
    with stopped_before_publishing():
        jobs.run_updates(spark, input_dir, warehouse.root)
    jobs.run_updates(spark, input_dir, warehouse.root)
    rows_per_attempt = [
        count_written_rows(warehouse, spec) / 2 for spec in tables.CORE_TABLES
    ]
    assert rows_per_attempt == [1, 0, 0, 3]

    assert values(
        jobs.run_payday(spark, input_dir, warehouse.root, DECEMBER[0]).select("salary")
    ) == [20_000]
    employees = warehouse.read(tables.EMPLOYEES).select("name", "rate")
    assert bag(employees) == bag([("New", 2000), ("Bo", 1210), ("Late", 650)])
    history = (
        warehouse.read(tables.RATE_HISTORY)
        .where("change_id IS NOT NULL")
        .select("change_id", "rate")
    )
    assert bag(history) == bag([(1, 2000), (2, 700), (3, 800), (4, 650)])


def test_indexation_supersedes_earlier_changes(spark, warehouse):
    warehouse.publish(
        {
            tables.EMPLOYEES: table(
                spark, inputs.EMPLOYEES, [(ANN, "Ann", 1000), (BO, "Bo", 1000)]
            )
        }
    )
    changes = table(
        spark,
        inputs.EMPLOYEE_CHANGES,
        [(1, at(4), ANN, "Old", 700), (2, at(5), BO, "New", 800)],
    )
    with warehouse.release() as release:
        jobs.index_rates(release, 10, "new year", at(5).date())
        jobs.upsert_staff(release, changes)
    assert bag(release.read(tables.EMPLOYEES).select("name", "rate")) == bag(
        [("Ann", 1100), ("New", 800)]
    )


def test_period_salary_prunes_work_log_partitions(spark, warehouse, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})
    days = [date(2023, 11, 30), *DECEMBER, JANUARY[0], None]
    logs = table(
        spark,
        inputs.WORK_LOGS,
        [make_work_log(str(n), ANN, 2**n, day=day) for n, day in enumerate(days)],
    )
    with warehouse.release() as release:
        release.append(tables.WORK_LOGS, logs)
        for spec in (tables.PROJECTS, tables.RATE_HISTORY):
            release.append(spec, spec.empty(spark))
        release.append(
            tables.EMPLOYEES, table(spark, inputs.EMPLOYEES, [(ANN, "Ann", 1000)])
        )
        release.record_note(sql_reports.NAMESPACE_METADATA_KEY, "monthly")
    sql_reports.offer(release)
    api_df = period_salary(
        release.read(tables.WORK_LOGS, DECEMBER),
        release.read(tables.EMPLOYEES),
        *DECEMBER,
    )
    sql_df = spark.sql(
        "SELECT * FROM monthly_period_salary(DATE '2023-12-01', DATE '2023-12-31')"
    )
    for salary_df in (api_df, sql_df):
        assert salary_df.collect() == [(ANN, False, 6, 6000)]
        assert re.search(
            r"PartitionFilters: \[[^]]*>= 202312[^]]*<= 202312", final_plan(salary_df)
        )
    assert bag(release.read(tables.WORK_LOGS).drop("entry_id")) == bag(logs)
    assert spark.table("monthly.work_logs").count() == len(days)


def test_orphaned_history_fails_foreign_key_check(spark, data_dir, warehouse):
    with warehouse.release() as release:
        jobs.record_changes(
            release, table(spark, inputs.EMPLOYEE_CHANGES, [(-1, at(2), CY, "Cy", 600)])
        )
    with pytest.raises(ConstraintError, match="foreign key employee_id"):
        jobs.run_initial_load(spark, data_dir, warehouse.root)
    assert warehouse.snapshot().number == 1


@pytest.mark.parametrize("stream_first", [True, False])
def test_streaming_before_or_after_month_end_yields_same_payslips(
    spark, data_dir, duck, warehouse, stream_first
):
    if stream_first:
        run_available_now(stream_jobs.log_work(data_dir, warehouse))
    payslips = jobs.run_month_end(spark, data_dir, warehouse.root, JANUARY[0])
    run_available_now(stream_jobs.log_work(data_dir, warehouse))
    assert bag(payslips) == bag(duck.sql(expected_sql.PAYSLIPS).fetchall())
    logged_entries = duck.sql(
        f"FROM ({expected_sql.ENTRY_OUTCOMES}) WHERE outcome = 'logged'"
    )
    assert warehouse.read(tables.WORK_LOGS).count() == len(
        duck.sql("FROM work_logs")
    ) + len(logged_entries)


def test_second_replay_orders_late_call_by_event_time(spark, warehouse, tmp_path):
    for spec in (
        inputs.PROJECTS,
        inputs.WORK_LOGS,
        inputs.WORK_ENTRIES,
        inputs.EMPLOYEE_CHANGES,
    ):
        write_input_file(tmp_path, spec, [])
    write_input_file(tmp_path, inputs.EMPLOYEES, [(ANN, "Ann", 600)])
    for call in (make_rate_call(1, 9, (ANN, 10)), make_rate_call(2, 3, (ANN, -50))):
        jobs.run_replay(
            spark,
            write_input_file(tmp_path, inputs.PAYROLL_CALLS, [call]),
            warehouse.root,
        )
    assert values(
        warehouse.read(tables.RATE_HISTORY).orderBy("from_date").select("rate")
    ) == [600, 500, 550]


@pytest.mark.parametrize(
    "rate, percent, expected",
    [
        (505, "10", 556),
        (600, "-50", 500),
        (300, "0", 500),
        (1000, "0.04999999999999999999999999999999", 1000),
        (1000, "5e-2", 1001),
        (2**31 - 1, "0", 2**31 - 1),
        (2**31 - 1, "0.001", None),
        (1000, "1e999999999", None),
        (0, "1e99999999999999999999", 500),
        (1000, "-1e999999999", 500),
        (1000, "-1e-999999999", 1000),
        (600, None, None),
        (None, "-200", None),
    ],
)
def test_single_rate_adjustment(spark, rate, percent, expected):
    assert rates.adjust_rate(rate, percent) == expected
    assert adjust_rates_with_spark(spark, [(rate, percent)]) == [expected]


def adjust_rates_with_spark(spark, cases) -> list:
    df = table(spark, "rate int, percent string", cases).withColumn(
        "percent", parse_percentage("percent")
    )
    return values(df.select(rates.adjust_rate_expr(col("rate"), col("percent"))))


def test_spark_rate_adjustment_matches_exact_arithmetic(spark):
    rng = random.Random(5)
    base_rates = [0, 1, -700, 501, 777, 3**19, 2**31 - 1, -(2**31)]
    percents = [
        "0",
        "-0.0",
        "+.5",
        "7.",
        "007.50E+1",
        "-100",
        "-250",
        "4e11",
        "-4e11",
        "21474836460",
        "2.4e-8",
        "0e99",
    ]
    percents += [
        f"{rng.uniform(-9, 9):.{rng.randint(0, 30)}f}e{rng.randint(-12, 12)}"
        for _ in range(150)
    ]
    cases = list(product(base_rates, percents))
    for rate, digits, offset in product([777, 3**19], [12, 45, 400], [0, 1]):
        # At this precision, the two percentages that bracket the rounding boundary (a rate change of exactly 0.5).
        cases += [
            (rate, f"{sign}{50 * 10**digits // rate + offset}e-{digits}")
            for sign in "+-"
        ]
    assert adjust_rates_with_spark(spark, cases) == [
        rates.adjust_rate(*case) for case in cases
    ]


def test_rate_scan_uses_no_python_udfs(spark, data_dir, monkeypatch):
    scans, original_scan = [], rates.ordered_scan
    monkeypatch.setattr(
        rates,
        "ordered_scan",
        lambda *args: scans.append(original_scan(*args)) or scans[-1],
    )
    queries.rate_changes(spark, data_dir)
    [plan] = map(final_plan, scans)
    assert "aggregate(" in plan and not re.search("Python|Arrow|Pandas", plan)


def test_rate_changes_compound_in_event_time_order_and_are_idempotent(spark, warehouse):
    employees = [(ANN, "Ann", 600), (BO, "Bo", 600), (CY, "Cy", 300)]
    warehouse.publish({tables.EMPLOYEES: table(spark, inputs.EMPLOYEES, employees)})
    feed = [
        make_rate_call(1, 2, (ANN, 10), (BO, -50)),
        make_rate_call(2, 1, (ANN.upper(), "-50"), (BO, 10), (None, 5)),
        make_rate_call(3, 3, (CY, 10), ("E-1", 10)),
    ]
    for _ in range(2):
        with warehouse.release() as release:
            jobs.replay_rates(release, table(spark, inputs.PAYROLL_CALLS, feed * 2))
    assert values(warehouse.read(tables.EMPLOYEES).orderBy("id").select("rate")) == [
        550,
        500,
        300,
    ]
    history = warehouse.read(tables.RATE_HISTORY).orderBy("employee_id", "from_date")
    assert values(history.select("rate")) == [500, 550, 660, 500]
    rejected = warehouse.read(tables.REJECTED_CALLS).select("call_id", "reason")
    assert rejected.collect() == [(3, "employee_id is not a UUID")]


def test_quoted_and_unquoted_percentages_preserve_precision(spark):
    cases = {
        "1e00001": (1100, 10),
        "4.9999999999999999999e-2": (1000, Decimal("0.05")),
        "1e999999999": (None, None),
    }
    cases |= {"0.04" + "9" * 1100: (1000, Decimal("0.05")), "-1e-999999999": (1000, 0)}
    arguments = [
        f'[{{"rate_change": {quote}{percent}{quote}}}]'
        for quote in ("", '"')
        for percent in cases
    ]
    feed = table(
        spark,
        inputs.PAYROLL_CALLS,
        [(n, at(1), "update_rates", text) for n, text in enumerate(arguments)],
    )
    percents = values(
        calls.validate_rate_calls(feed)
        .where("reason IS NULL")
        .selectExpr("changes[0].percent")
    )
    parsed = values(
        calls.parse_rate_records(feed).orderBy("call_id").select("rate_change")
    )
    assert (
        list(zip((rates.adjust_rate(1000, percent) for percent in percents), parsed))
        == [*cases.values()] * 2
    )


def test_employees_without_steps_bypass_ordered_scan(spark, monkeypatch):
    scanned_ids = set()
    original_scan = rates.ordered_scan

    def scan_spy(df, *args):
        scanned_ids.update(values(df.select("employee_id")))
        return original_scan(df, *args)

    monkeypatch.setattr(rates, "ordered_scan", scan_spy)
    valid_calls = calls.validate_rate_calls(
        table(spark, inputs.PAYROLL_CALLS, [make_rate_call(1, 2, (ANN, 10))])
    )
    steps = union_all(
        [
            rates.build_call_steps(valid_calls),
            rates.build_staff_steps(inputs.EMPLOYEE_CHANGES.empty(spark)),
        ]
    )
    employees = table(spark, inputs.EMPLOYEES, [(ANN, "Ann", 1000), (BO, "Bo", 1000)])
    final_rates, _ = rates.replay_steps(
        employees, steps, [rates.Indexation(at(5), 2, 10)]
    )
    assert bag(final_rates) == bag([(ANN, 1210), (BO, 1120)]) and scanned_ids == {ANN}


def test_skewed_employee_key_is_distributed_across_tasks(spark, warehouse, many_tasks):
    rng = random.Random(7)
    feed = [
        make_rate_call(
            n,
            rng.randint(1, 9),
            *((key, rng.choice([-12.5, 3, 10])) for key in [ANN] * 5 + [BO, CY]),
        )
        for n in range(400)
    ]
    feed.append((400, at(5), "index_rates", "-7"))
    payroll = ReferencePayroll(staff={ANN: ("Ann", 600), BO: ("Bo", 900)})
    warehouse.publish(
        {
            tables.EMPLOYEES: table(
                spark, inputs.EMPLOYEES, [(k, *v) for k, v in payroll.staff.items()]
            )
        }
    )
    with warehouse.release() as release:
        jobs.replay_rates(release, table(spark, inputs.PAYROLL_CALLS, feed))

    for call in sorted(feed, key=lambda call: (call[1], call[0])):
        payroll.call(*call)
    history = warehouse.read(tables.RATE_HISTORY)
    assert bag(history.select(HISTORY_COLUMNS)) == bag(payroll.history)
    # Count by file: each scan task wrote one file, whereas read partitioning depends on the number of cores.
    rows_per_task = values(history.groupBy(input_file_name()).count().select("count"))
    assert max(rows_per_task) / sum(rows_per_task) < 0.25


def test_rate_call_argument_edge_cases(spark):
    cases = {
        "[]": (None, []),
        '[{"rate_change": "x", "rate_change": "-1.0000005"}, {}]': (
            None,
            [(None, Decimal("-1.000001")), (None, None)],
        ),
        '[{"rate_change": 1e12}]': (None, [(None, None)]),
        '[{"rate_change": -1e400}]': (None, [(None, None)]),
        '[{"rate_change": "Infinity"}]': (
            "rate_change is not a number",
            [(None, None)],
        ),
        '[{"employee_id": 7, "rate_change": 2E1}]': (
            "employee_id is not a UUID",
            [(None, Decimal(20))],
        ),
        '[{"employee_id": "\\u0041", "rate_change": null}]': (
            "employee_id is not a UUID",
            [("A", None)],
        ),
        '[{"rate_change": true}]': ("rate_change is not a number", [(None, None)]),
        '[{"rate_change": "NaN"}]': ("rate_change is not a number", [(None, None)]),
        '[null, "{}"]': ("element is not an object", [(None, None), (None, None)]),
        '{"rate_change": 1}': ("not a JSON array", []),
        "[{}] and more": ("not a JSON array", []),
        None: ("missing argument", []),
    }
    feed = table(
        spark,
        inputs.PAYROLL_CALLS,
        [(n, at(1), "update_rates", text) for n, text in enumerate(cases)],
    )
    assert values(calls.validate_rate_calls(feed).select("reason")) == [
        reason for reason, _ in cases.values()
    ]
    expected = [
        (n, i, *record)
        for n, (_, rows) in enumerate(cases.values())
        for i, record in enumerate(rows)
    ]
    assert bag(calls.parse_rate_records(feed)) == bag(expected)


@pytest.mark.parametrize(
    "before, percent, after",
    [
        ([400, 1000, 1600, None], 10, [448, 1100, 1760, None]),
        ([1000, 1001], 0, [1020, 1001]),
        ([-5, -5], 10, [-6, -6]),
        ([0, 2**31 - 1], 10**30, [0, None]),
        ([None], 10, [None]),
    ],
)
def test_indexation_uses_exact_mean(spark, before, percent, after):
    assert (
        values(
            rates.apply_indexation(
                table(spark, "rate int", [(rate,) for rate in before]), percent
            )
        )
        == after
    )


def test_indexation_is_idempotent_per_run_name(spark, warehouse):
    warehouse.publish(
        {tables.EMPLOYEES: table(spark, inputs.EMPLOYEES, [(ANN, "Ann", 1000)])}
    )
    for run_name in ["spring", "spring", "autumn"]:
        with warehouse.release() as release:
            jobs.index_rates(release, 10, run_name, date(2024, 3, 1))
            release.check(tables.RATE_HISTORY)
    assert values(warehouse.read(tables.EMPLOYEES).select("rate")) == [1210]
    assert sorted(values(warehouse.read(tables.RATE_HISTORY).select("rate"))) == [
        1100,
        1210,
    ]


def test_non_terminating_rate_progression_is_rejected(spark):
    with pytest.raises(ValueError, match="never"):
        rates.build_rate_progression(inputs.EMPLOYEES.empty(spark), percent=0)


def test_work_entry_validation_boundaries(spark, warehouse):
    projects = [("open", 0, True), ("closed", 0, False), ("unset", 0, None)]
    warehouse.publish({tables.PROJECTS: table(spark, inputs.PROJECTS, projects)})
    rejected = ("Hours out of bounds", None, None)
    accepted = ("logged", False, False)
    flagged = ("logged", True, False)
    cases = {
        ("open", 10, 0): rejected,
        ("open", 10, 1): accepted,
        ("open", 10, 16): accepted,
        ("open", 10, 17): flagged,
    }
    cases |= {
        ("open", 10, 24): flagged,
        ("open", 10, 25): rejected,
        ("open", 10, None): accepted,
    }
    cases |= {
        ("open", 2, 8): flagged,
        ("open", 3, 8): accepted,
        ("open", 11, 8): flagged,
    }
    cases |= {
        ("closed", 10, 30): ("Project closed", None, None),
        ("unset", 10, 8): accepted,
        ("unknown", 10, 8): accepted,
    }
    entries = [
        (n, at(10), ANN, project, at(day).date(), work_hours)
        for n, (project, day, work_hours) in enumerate(cases)
    ]
    with warehouse.release() as release:
        jobs.log_work(release, table(spark, inputs.WORK_ENTRIES, entries))
    outcomes = timesheets.get_entry_outcomes(
        warehouse.read(tables.WORK_LOGS), warehouse.read(tables.REJECTED_ENTRIES)
    )
    actual = (
        outcomes.orderBy("entry_id")
        .select("outcome", "required_review", "is_paid")
        .collect()
    )
    assert actual == list(cases.values())


def test_bonuses_are_capped_and_granted_once_per_timesheet_row(spark, warehouse):
    estimates = {"p100": 100, "p50": 50, "p42": 42, "none": None}
    employee_hours = [(ANN, 10), (ANN, 10), (BO, 20)]
    logs = [
        make_work_log(f"{project}-{n}", *row, project)
        for project in estimates
        for n, row in enumerate(employee_hours)
    ]
    projects = table(
        spark,
        inputs.PROJECTS,
        [(project, estimate, None) for project, estimate in estimates.items()],
    )
    warehouse.publish(
        {
            tables.PROJECTS: projects,
            tables.WORK_LOGS: table(spark, inputs.WORK_LOGS, logs),
        }
    )
    feed = [
        (n, at(9), "close_project", target)
        for n, target in enumerate([*estimates, "P100", " p50"])
    ]
    for _ in range(2):
        with warehouse.release() as release:
            jobs.close_projects(release, table(spark, inputs.PAYROLL_CALLS, feed))
    closings = warehouse.read(tables.CLOSINGS).orderBy("call_id")
    assert values(closings.select("outcome")) == ["done"] * 4 + [
        "Project closed",
        "unknown",
    ]
    assert values(closings.select("bonus_hours")) == [16, 3, 0, 0, 0, 0]
    bonuses = (
        warehouse.read(tables.WORK_LOGS)
        .where("work_date = '2024-01-09'")
        .select("employee_id", "work_hours")
    )
    assert bag(bonuses) == bag(
        (employee, bonus) for employee, _ in employee_hours for bonus in (16, 3)
    )
    assert values(warehouse.read(tables.PROJECTS).select("is_active")) == [False] * 4


def test_month_end_is_idempotent_after_interrupted_run(
    spark, warehouse, tmp_path, stopped_before_publishing
):
    january = date(2024, 1, 9)
    write_input_file(tmp_path, inputs.EMPLOYEES, [(ANN, "Ann", 900), (BO, "Bo", None)])
    write_input_file(
        tmp_path,
        inputs.EMPLOYEE_CHANGES,
        [(1, at(2), ANN, "Ann", 1000), (2, at(1), ANN, "Ann", 950)],
    )
    write_input_file(tmp_path, inputs.PROJECTS, [("p", 0, True)])
    write_input_file(
        tmp_path,
        inputs.WORK_ENTRIES,
        [(1, at(9), ANN, "p", january, 20), (2, at(9), ANN, "p", january, 99)],
    )
    logs = [
        make_work_log("a", ANN, 170, day=january),
        make_work_log("b", BO, 8, day=january),
        make_work_log("c", ANN, 5),
    ]
    input_dir = write_input_file(tmp_path, inputs.WORK_LOGS, logs)

    with stopped_before_publishing():
        jobs.run_month_end(spark, input_dir, warehouse.root, january)
    payslips = [
        (ANN, False, 170, Decimal(172_500)),
        (ANN, True, 20, Decimal(20_000)),
        (BO, False, 8, None),
    ]
    for _ in range(2):
        assert bag(
            jobs.run_month_end(spark, input_dir, warehouse.root, january)
        ) == bag(payslips)
    payment_status = warehouse.read(tables.WORK_LOGS).select("work_hours", "is_paid")
    assert bag(payment_status) == bag([(170, True), (20, True), (8, False), (5, False)])
    assert values(warehouse.read(tables.REVIEW_WARNINGS).select("employee_id")) == [ANN]

    assert jobs.run_month_end(
        spark, input_dir, warehouse.root, DECEMBER[0]
    ).collect() == [(ANN, False, 5, Decimal(5000))]
    counts = [
        warehouse.read(spec).count()
        for spec in (tables.WORK_LOGS, tables.RATE_HISTORY, tables.REJECTED_ENTRIES)
    ]
    assert counts == [4, 4, 1]
    with pytest.raises(ValueError, match="undo the payments"):
        jobs.run_replay(
            spark, write_input_file(tmp_path, inputs.PAYROLL_CALLS, []), warehouse.root
        )


def test_settle_period_is_idempotent(spark, warehouse):
    logs = [
        make_work_log("due", ANN, 8, review=True),
        make_work_log("no rate", BO, 8),
        make_work_log("unknown", CY, 8),
        make_work_log("null", ANN, 8, paid=None),
    ]
    employees = table(spark, inputs.EMPLOYEES, [(ANN, "Ann", 900), (BO, "Bo", None)])
    warehouse.publish(
        {
            tables.EMPLOYEES: employees,
            tables.WORK_LOGS: table(spark, inputs.WORK_LOGS, logs),
        }
    )
    for expected_ids in (["due"], []):
        with warehouse.release() as release:
            assert (
                values(
                    jobs.settle_period(release, *DECEMBER).where("settled").select("id")
                )
                == expected_ids
            )
        assert warehouse.snapshot().number == 2
    assert bag(warehouse.read(inputs.WORK_LOGS)) == bag(
        [make_work_log("due", ANN, 8, review=True, paid=True), *logs[1:]]
    )


def test_settle_period_writes_only_unpaid_rows_in_period(
    spark, data_dir, duck, warehouse
):
    with warehouse.release() as release:
        jobs.initialize_tables(release, data_dir, tables.EMPLOYEES, tables.WORK_LOGS)
        jobs.settle_period(release, *DECEMBER)
    source_dir, *written_dirs = release.folders(tables.WORK_LOGS)
    unpaid = duck.sql(
        "FROM work_logs WHERE strftime(work_date, '%Y-%m') = '2023-12' AND NOT is_paid"
    )
    assert source_dir.endswith(inputs.input_path(data_dir, tables.WORK_LOGS))
    assert spark.read.parquet(*written_dirs, recursiveFileLookup=True).count() == len(
        unpaid
    )
    stored = warehouse.read(tables.WORK_LOGS).select(
        "id", "employee_id", "work_date", "is_paid"
    )
    assert bag(stored) == bag(
        row[:4] for row in duck.sql(expected_sql.SETTLED_LOGS).fetchall()
    )


def test_detects_double_payment_with_null_project(spark):
    logs = table(
        spark,
        inputs.WORK_LOGS,
        [make_work_log(log_id, ANN, 8, project=None) for log_id in "ab"],
    )
    double_payments = find_double_payments(
        logs, table(spark, inputs.EMPLOYEES, [(ANN, "Ann", 1000)])
    )
    assert double_payments.collect() == [(ANN, None, date(2023, 12, 5), 8, 2, 8000)]


def test_reports_are_callable_as_sql_table_functions(spark, data_dir, duck):
    logs, employees = (
        inputs.read_input(spark, data_dir, spec)
        for spec in (inputs.WORK_LOGS, inputs.EMPLOYEES)
    )
    sql_reports.register_period_salary(logs, employees)
    salaries = spark.sql(
        "SELECT * FROM period_salary(DATE '2023-12-01', DATE '2023-12-31')"
    )
    assert bag(salaries) == bag(duck.sql(expected_sql.PERIOD_SALARY).fetchall())

    sql_reports.register_best_workers(logs, employees)
    all_best_workers = duck.sql(expected_sql.BEST_WORKERS).fetchall()
    project = all_best_workers[0][0]
    best_workers = spark.sql(f"SELECT * FROM best_workers('{project}')")
    assert bag(best_workers) == bag(
        row[1:] for row in all_best_workers if row[0] == project
    )
    assert f"EqualTo(project_id,{project})" in final_plan(best_workers)


def test_worker_estimates_are_within_tolerance_on_sample_data(spark, data_dir, duck):
    exact_counts = duck.sql(expected_sql.EXACT_PROJECT_WORKERS).fetchall()
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=1) for row in exact_counts
    }
    assert {
        row[:3]: row[3:] for row in queries.project_workers(spark, data_dir).collect()
    } == expected


def test_worker_estimates_are_within_tolerance_at_high_cardinality(spark):
    logs = spark.range(200_000).selectExpr(
        "'p' AS project_id",
        "STRING(id % 150000) AS employee_id",
        "make_date(2024, 1 + INT(id DIV 100000), 9) AS work_date",
    )
    estimates = (
        hours.estimate_project_workers(logs)
        .orderBy("month_start")
        .select("workers", "workers_to_date")
        .collect()
    )
    assert [*estimates[0], *estimates[1]] == pytest.approx(
        [100_000, 100_000, 100_000, 150_000], rel=0.05
    )
