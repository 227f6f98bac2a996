"""Compare each query that can be expressed in SQL with its reference SQL in DuckDB."""

import re

import pytest
from tallyhouse.plans.cafes import expected_sql as cafes_sql
from tallyhouse.plans.cafes import queries as cafes
from tallyhouse.plans.payroll import expected_sql as payroll_sql
from tallyhouse.plans.payroll import queries as payroll
from tallyhouse.streaming import queries as streams
from tests.helpers import bag

# Queries with a generated UUID of unspecified value. Together with the other listed columns, it must be a unique key.
UUID_CASES = [
    (cafes.restaurants, cafes_sql.RESTAURANTS, ["restaurant_uuid"]),
    (cafes.manager_dimension, cafes_sql.MANAGERS, ["manager_uuid"]),
    (cafes.normalized, cafes_sql.DAILY_BILLS, ["restaurant_uuid", "sales_date"]),
    (payroll.rate_history, payroll_sql.RATE_HISTORY, ["history_id"]),
    (streams.rate_history, payroll_sql.CHANGE_HISTORY, ["history_id"]),
]


def parametrize_cases(cases, argnames):
    ids = [f"{query.__module__.split('.')[-2]}.{query.__name__}" for query, *_ in cases]
    return pytest.mark.parametrize(argnames, cases, ids=ids)


def assert_same_rows(rows, expected):
    assert rows
    assert bag([row[column] for column in expected.columns] for row in rows) == bag(
        expected.fetchall()
    )


@parametrize_cases(UUID_CASES, "query, sql, key")
def test_result_with_uuid_key(spark, data_dir, duck, query, sql, key):
    rows = query(spark, data_dir).collect()
    assert_same_rows(rows, duck.sql(sql))
    assert all(
        re.fullmatch("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", row[key[0]])
        for row in rows
    )
    assert len({tuple(row[column] for column in key) for row in rows}) == len(rows)
