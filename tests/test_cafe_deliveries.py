"""Test incremental loads of the restaurant tables against a full load. All managers and phone numbers are synthetic."""

import random
from datetime import date, datetime, timedelta

from tallyhouse.cli import main
from tallyhouse.plans.cafes import (
    expected_sql,
    jobs,
    normalize,
    queries,
    revisions,
    tables,
)
from tallyhouse.sources.inputs import CAFE_MENUS, CAFE_SALES_RAW
from tallyhouse.sources.warehouse import Warehouse
from tests.helpers import (
    bag,
    write_input_file,
    count_written_rows,
    count_shuffled_rows,
    table,
)


def random_report(rng: random.Random, report_id: int) -> tuple:
    column_choices = [
        [*(date(2024, 1, day) for day in range(1, 9)), None],
        [*"ABCDE", None],
        ["bar", "bar", "bar", "pizzeria", "kiosk"],
        [10, 20, 30, -1, None],
        ["Ann", "Bo", "Cy", None],
        ["1", "2", "3", "4", "9" * 21],
        [0.0, 0.0, -0.0, 1.5, None],
    ]
    return report_id, datetime(2024, 2, 1), *map(rng.choice, column_choices), 0.0


def daily_report(
    report_id: int, cafe_name: str, day_offset: int, bill: int = 10
) -> tuple:
    return (
        report_id,
        datetime(2024, 2, 1),
        date(2020, 1, 1) + timedelta(day_offset),
        cafe_name,
        "bar",
        bill,
        "Ann",
        "1",
        0.0,
        0.0,
    )


def test_incremental_loads_match_full_load(spark, warehouse, tmp_path):
    rng = random.Random(3)
    reports = [random_report(rng, report_id) for report_id in range(300)]
    menus = [("A", "{}"), ("A", '{"x": {}}'), ("B", "{}"), ("C", "{}"), ("D", "[")]
    jobs.load_incremental(
        warehouse,
        table(spark, CAFE_SALES_RAW, reports[10:280]),
        table(spark, CAFE_MENUS, menus),
    )

    # Reports with lower IDs reassign phone numbers between managers. One cafe loses its menu and another gains one.
    menus = table(spark, CAFE_MENUS, [*menus[:3], ("E", "{}")])
    incremental = jobs.load_incremental(
        warehouse, table(spark, CAFE_SALES_RAW, reports[:20] + reports[280:] * 2), menus
    )
    with Warehouse(spark, str(tmp_path / "fresh")).release() as full_load:
        jobs.load_all(full_load, table(spark, CAFE_SALES_RAW, reports), menus)
    for spec in (*tables.CURATED, *tables.QUARANTINES):
        assert bag(incremental.read(spec)) == bag(full_load.read(spec)), spec.name
    for spec in (tables.TENURES, tables.DAILY_BILLS):
        assert incremental.changes(spec).select("action").distinct().count() == 3


def test_single_correction_writes_one_bill_and_is_idempotent(
    spark, warehouse, tmp_path
):
    reports = [
        (
            n,
            datetime(2024, 2, 1),
            date(2024, 1, n),
            "A",
            "bar",
            10,
            "Ann",
            "1",
            0.0,
            0.0,
        )
        for n in range(1, 31)
    ]
    write_input_file(tmp_path, CAFE_MENUS, [("A", "{}")])
    command = [
        "cafes-delivery",
        "--input",
        write_input_file(tmp_path, CAFE_SALES_RAW, reports),
        "--output",
        warehouse.root,
    ]
    main(command)
    write_input_file(
        tmp_path, CAFE_SALES_RAW, [(31, *reports[9][1:5], 40, *reports[9][6:])]
    )
    for _ in range(2):
        main(command)
    assert warehouse.snapshot().number == 2
    assert [count_written_rows(warehouse, spec) for spec in tables.CURATED] == [
        0,
        0,
        0,
        1,
    ]
    assert spark.sql(
        "SELECT count(*), sum(avg_check) FROM cafes.daily_bills"
    ).first() == (30, 330)
    assert warehouse.read(tables.REJECTED_REPORTS).select(
        "report_id", "reason"
    ).collect() == [(10, "superseded")]


def test_refreshed_sample_matches_sql_and_preserves_uuids(spark, data_dir, duck):
    rows = queries.delivery_refresh(spark, data_dir).collect()
    expected = duck.sql(expected_sql.REVISED_ROWS)
    assert bag([row[column] for column in expected.columns] for row in rows) == bag(
        expected.fetchall()
    )
    for row in rows:
        current_uuid = {
            "restaurants": row.restaurant_uuid,
            "managers": row.manager_uuid,
        }.get(row.table_name)
        assert row.old_uuid == (None if row.status == "added" else current_uuid)


def test_finding_rejected_reports_does_not_shuffle_accepted_reports(spark, many_tasks):
    new_reports = [
        daily_report(1000, "A", 5),
        daily_report(1001, "B", 5),
        daily_report(1002, "A", 6, bill=-1),
    ]
    reports = table(
        spark,
        CAFE_SALES_RAW,
        [daily_report(n, "A", n) for n in range(1000)] + new_reports * 2,
    )
    rejected = normalize.rejected_reports(
        reports, table(spark, "cafe_name string", [("A",)])
    )
    expected = [(5, "superseded"), (1001, "no restaurant"), (1002, "negative bill")]
    assert (
        bag(rejected.select("report_id", "reason")) == bag(expected)
        and count_shuffled_rows(rejected) < 20
    )


def test_snapshot_diff_compares_only_incrementally_written_rows(
    spark, warehouse, many_tasks
):
    initial_reports = [daily_report(n, "AB"[n % 2], n // 2) for n in range(1000)]
    new_reports = [daily_report(1000, "A", 5, bill=20), daily_report(1001, "B", 500)]
    menus = table(spark, CAFE_MENUS, [("A", "{}"), ("B", "{}")])
    before, after = (
        jobs.load_incremental(warehouse, table(spark, CAFE_SALES_RAW, rows), menus)
        for rows in (initial_reports, new_reports)
    )
    diff_df = revisions.compare_snapshots(before, after)
    status_counts = (
        diff_df.filter("table_name = 'daily_bills'").groupBy("status").count()
    )
    assert dict(status_counts.collect()) == {"same": 999, "changed": 1, "added": 1}
    assert count_shuffled_rows(diff_df) < 1100

    with warehouse.release() as compacted:
        compacted.compact(tables.DAILY_BILLS)
    assert bag(revisions.compare_snapshots(before, compacted)) == bag(diff_df)
