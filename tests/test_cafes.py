"""Tests for the restaurant jobs using hand-computed cases. All managers and phone numbers are fictional."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.plans.cafes import (
    bills,
    expected_sql,
    jobs,
    menus,
    normalize,
    queries,
    tables,
)
from tallyhouse.sources.inputs import CAFE_MENUS, CAFE_SALES_RAW, DISTRICTS, read_input
from tests.helpers import bag, write_input_file, table, values


def report(report_id, name, day, bill, **overrides):
    return {
        "report_id": report_id,
        "received_at": datetime(2024, 7, 1),
        "report_date": day and date.fromisoformat(day),
        "cafe_name": name,
        "cafe_type": "bar",
        "avg_check": bill,
        "manager": "Ann",
        "manager_phone": "1",
        "longitude": 0.0,
        "latitude": 0.0,
        **overrides,
    }


@pytest.fixture
def chain(tmp_path) -> str:
    cafe_b_fields = {"longitude": 0.01, "manager": "Bo", "manager_phone": "2"}
    reports = [
        report(1, "A", "2019-01-01", 100),
        report(2, "A", "2021-01-01", 999),
        report(3, "A", "2021-01-01", 110),
        report(4, "A", "2021-01-01", -1),
        report(4, "A", "2021-01-01", -1),
        report(5, "A", "2021-01-05", 111, manager="Bo", manager_phone="3"),
        report(6, "A", "2023-01-01", 500),
        report(7, "A", "2024-01-01", 221, manager="Cy"),
        report(8, "B", "2019-01-01", 0, **cafe_b_fields),
        report(9, "B", "2020-01-01", 50, **cafe_b_fields),
        report(10, "C", "2020-01-01", None, longitude=1.0),
        report(11, "D", "2020-01-01", 7),
        report(12, "A", None, 7, cafe_type="kiosk"),
    ]
    menu_rows = [
        ("A", '{"Пицца": {"p": 500, "q": 700}}'),
        ("A", '{"\\u041fицца": {"q": 1, "q": 7e2, "p": 500.0}}'),
        ("B", '{"Пицца": {"r": "900", "s": 650.5}, "note": "closed on Mondays"}'),
        ("B", '{"Пицца": ["t"]}'),
        ("C", "{}"),
        ("D", '{"Пицца": {"cut": 1'),
    ]
    write_input_file(
        tmp_path,
        DISTRICTS,
        [(1, "Centre", [[(-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1)]])],
    )
    write_input_file(tmp_path, CAFE_MENUS, menu_rows)
    return write_input_file(tmp_path, CAFE_SALES_RAW, reports)


def test_job_recovers_from_interruption_before_publish(
    spark, warehouse, chain, stopped_before_publishing
):
    with stopped_before_publishing():
        jobs.run(spark, chain, warehouse.root, "chain")
    assert warehouse.read(tables.RESTAURANTS).count() == 0
    row_counts = {
        name: n_rows
        for name, n_rows, _ in jobs.run(spark, chain, warehouse.root, "chain").collect()
    }
    assert [row_counts[spec.name] for spec in tables.CURATED] == [4, 3, 8, 10]

    expected_top = [
        ("bar", 1, "C", None),
        ("bar", 2, "A", Decimal("208.40")),
        ("bar", 3, "B", Decimal(25)),
    ]
    assert bag(spark.table("chain.top_three_by_type")) == bag(expected_top)
    changes = spark.sql(
        "SELECT cafe_name, year_sales, pct_change FROM chain.yearly_change WHERE prev_year IS NOT NULL"
    )
    assert bag(changes) == bag(
        [("A", 2021, Decimal("10.50")), ("A", 2024, Decimal(100)), ("B", 2020, None)]
    )
    assert bag(spark.table("chain.manager_turnover")) == bag(
        [("A", 3), ("B", 2), ("C", 1)]
    )
    assert bag(spark.table("chain.largest_menu")) == bag([("A", 2), ("B", 2)])
    assert bag(spark.table("chain.priciest_pizza")) == bag(
        [("A", "Пицца", "q", 700), ("B", "Пицца", "s", 651)]
    )
    assert spark.table("chain.closest_pair").collect() == [
        ("A", "B", "bar", pytest.approx(1113.1949))
    ]
    assert spark.table("chain.district_extremes").collect() == [("Centre", 2)]

    rejected_reports = {
        2: "superseded",
        4: "negative bill",
        11: "no restaurant",
        12: "missing date",
    }
    for spec, column, reasons in [
        (tables.REJECTED_REPORTS, "report_id", rejected_reports),
        (tables.REJECTED_PLACES, "cafe_name", {"A": "unknown type", "D": "no menu"}),
        (tables.REJECTED_MENUS, "cafe_name", {"D": "not a JSON object"}),
        (tables.REJECTED_MANAGERS, "manager", {"Cy": "phone taken"}),
    ]:
        assert bag(warehouse.read(spec).select(column, "reason")) == bag(
            reasons.items()
        )


def test_new_report_appears_in_view_but_not_in_snapshot(spark, chain, tmp_path):
    queries.top_three_by_type(spark, chain)
    queries.yearly_change(spark, chain)
    write_input_file(
        tmp_path, CAFE_SALES_RAW, [report(20, "C", "2020-01-01", 30, longitude=1.0)]
    )
    assert values(
        spark.sql("SELECT cafe_name FROM top_three_by_type ORDER BY place")
    ) == ["A", "C", "B"]
    assert values(
        spark.sql(
            "SELECT year_avg FROM trial_cafes.yearly_change WHERE cafe_name = 'C'"
        )
    ) == [None]


def test_bill_trend_matches_least_squares_fit(spark, data_dir, duck):
    expected = {
        row[0]: pytest.approx(row[1:], abs=1e-6)
        for row in duck.sql(expected_sql.BILL_TREND).fetchall()
    }
    assert {
        row[0]: row[1:] for row in queries.bill_trend(spark, data_dir).collect()
    } == expected


def test_bill_trend_has_zero_slope_for_constant_bills_and_skips_short_series(
    spark, tmp_path
):
    cafe_days = [("flat", day) for day in range(10, 20)] + [
        ("short", day) for day in range(10, 19)
    ]
    reports = [
        report(i, name, f"2020-03-{day}", Decimal("33.33"))
        for i, (name, day) in enumerate(cafe_days)
    ]
    assert queries.bill_trend(
        spark, write_input_file(tmp_path, CAFE_SALES_RAW, reports)
    ).collect() == [("flat", 10, 0.0, 33.33)]


def assert_within_rank_error(row, amounts):
    assert row.n_reports == len(amounts)
    for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        low_rank = bisect_left(amounts, estimate)
        high_rank = bisect_right(amounts, estimate)
        assert (
            low_rank < high_rank
            and low_rank / len(amounts) <= quantile + 0.005
            and high_rank / len(amounts) >= quantile - 0.005
        )


def test_percentiles_are_within_rank_error_on_sample_data(spark, data_dir, duck):
    groups = duck.sql(
        f"""SELECT cafe_type, year(report_date), list(avg_check ORDER BY avg_check) FROM cafe_sales_raw
            WHERE report_date IS NOT NULL AND avg_check >= 0 AND cafe_type IN {tables.CAFE_TYPES} GROUP BY ALL"""
    ).fetchall()
    actual = {
        row[:2]: row for row in queries.bill_percentiles(spark, data_dir).collect()
    }
    assert len(actual) == len(groups)
    for cafe_type, year, amounts in groups:
        assert_within_rank_error(actual[cafe_type, year], amounts)


def test_percentiles_are_within_rank_error_when_group_exceeds_sketch_size(spark):
    reports = spark.range(200_000).selectExpr(
        "'bar' AS cafe_type",
        "DATE '2020-01-01' AS report_date",
        "CAST(id * id AS DECIMAL(18, 2)) AS avg_check",
    )
    assert_within_rank_error(
        bills.estimate_percentiles(reports).first(), [i**2 for i in range(200_000)]
    )


def test_every_report_is_either_accepted_or_rejected(spark, data_dir):
    reports, raw_menus = (
        read_input(spark, data_dir, spec) for spec in (CAFE_SALES_RAW, CAFE_MENUS)
    )
    accepted = normalize.build_daily_bills(reports).join(
        normalize.build_sites(reports, raw_menus), "cafe_name", "left_semi"
    )
    rejected = queries.rejected_reports(spark, data_dir).select("report_id")
    assert bag(accepted.select("report_id").union(rejected)) == bag(
        reports.select("report_id").distinct()
    )


def test_menu_parsing_tolerates_huge_numbers_and_deep_nesting(spark):
    # Synthetic menus that exceed a JSON parser's number length and nesting depth limits.
    members = [
        '"Soup": {"huge": 1' + "0" * 1100 + "}",
        '"deep": ' + "[" * 1100 + "]" * 1100,
    ]
    documents = [
        f'{{{member}, "Tea": {{"green": 1.004{"9" * 40}}}}}' for member in members
    ]
    raw_menus = table(spark, CAFE_MENUS, zip("AB", documents))
    expected = [
        ("A", "Soup", "huge", None),
        *((name, "Tea", "green", Decimal("1.00")) for name in "AB"),
    ]
    assert bag(menus.build_price_list(raw_menus)) == bag(expected)
    assert values(normalize.validate_menus(raw_menus).select("reason")) == [None, None]
