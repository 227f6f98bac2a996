from pathlib import Path

import pytest

from tallyhouse.cli import main, discover_queries
from tallyhouse.plans.payroll.expected_sql import PAYSLIPS
from tallyhouse.plans.timelines.expected_sql import DAILY_CUMULATIVE
from tallyhouse.plans.timelines.tables import DAILY_POSTS
from tests.helpers import bag


def test_payroll_month_prints_total_salary(data_dir, duck, warehouse, capsys):
    main(
        [
            "payroll-month",
            "--input",
            data_dir,
            "--output",
            warehouse.root,
            "--month",
            "2024-01",
        ]
    )
    [(total,)] = duck.sql(f"SELECT sum(salary) FROM ({PAYSLIPS})").fetchall()
    assert str(total) in capsys.readouterr().out


def test_stream_processes_available_data_and_exits(data_dir, duck, warehouse):
    main(
        ["stream", "daily-cumulative", "--input", data_dir, "--output", warehouse.root]
    )
    assert bag(warehouse.read(DAILY_POSTS)) == bag(
        duck.sql(DAILY_CUMULATIVE).fetchall()
    )


def test_named_query_writes_result_to_parquet(spark, data_dir, duck, tmp_path):
    main(
        [
            "query",
            "timelines.daily_cumulative",
            "--input",
            data_dir,
            "--output",
            str(tmp_path / "days"),
        ]
    )
    assert bag(spark.read.parquet(str(tmp_path / "days"))) == bag(
        duck.sql(DAILY_CUMULATIVE).fetchall()
    )


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_queries() if f"`{name}`" not in readme] == []


def test_invalid_month_exits_with_error_message(capsys):
    with pytest.raises(SystemExit):
        main(["payroll-month", "--input", "a", "--output", "b", "--month", "2024-13"])
    assert "is not a month" in capsys.readouterr().err
