"""Stress-test copies of the sample tables: every nullable column has nulls, and hot keys hold a third of the rows."""

from pathlib import Path

import duckdb

# Table name -> (non-nullable columns, column to skew with a hot key).
TABLES = {
    "car_feed_lines": (["line_id", "file_name", "line_no", "line_text"], None),
    "car_sales_raw": (["id"], "phone"),
    "cafe_sales_raw": (["report_id", "received_at"], "manager_phone"),
    "cafe_menus": ([], None),
    "districts": (["district_id"], None),
    "employees": (["id"], "name"),
    "projects": (["id"], None),
    "work_logs": (["id"], "employee_id"),
    "work_entries": (["entry_id", "submitted_at"], "project_id"),
    "payroll_calls": (["call_id", "called_at", "kind"], None),
    "employee_changes": (["change_id", "changed_at", "employee_id"], "employee_id"),
    "dividends": (["client_id"], "client_id"),
    "events": (["event_id"], "user_id"),
    "documents": (["doc_id"], None),
    "conversations": (["conv_id"], "conv_id"),
}


def write_rough_copy(source: Path, target: Path) -> None:
    """Copy the sample tables, injecting nulls and key skew.

    Changes are chosen by hashing the whole row, so duplicate feed messages remain identical.
    """
    connection = duckdb.connect()
    for name, (required_columns, skew_column) in TABLES.items():
        path = source / f"{name}.parquet"
        columns = connection.sql(f"FROM '{path}'").columns
        select_exprs = []
        for column in columns:
            hash_expr = f"md5_number(CAST(original AS VARCHAR) || '{column}')"
            value_expr = f'"{column}"'
            if column == skew_column:
                value_expr = (
                    f"IF({hash_expr} % 3 = 0, max({value_expr}) OVER (), {value_expr})"
                )
            if column not in required_columns:
                value_expr = f"IF({hash_expr} % 50 = 0, NULL, {value_expr})"
            select_exprs.append(f'{value_expr} AS "{column}"')
        connection.execute(
            f"COPY (SELECT {', '.join(select_exprs)} FROM '{path}' AS original) TO '{target / path.name}'"
        )
