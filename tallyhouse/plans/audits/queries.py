"""Audit queries that run directly against an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.constraints import (
    find_domain_violations,
    find_duplicate_keys,
    find_check_violations,
    find_orphan_keys,
)
from tallyhouse.operators.updates import union_all
from tallyhouse.plans.audits import rules
from tallyhouse.plans.payroll.calls import CLOSE_PROJECT, filter_by_kind
from tallyhouse.sources.inputs import (
    CAFE_SALES_RAW,
    CAR_SALES_RAW,
    PAYROLL_CALLS,
    read_input,
)
from tallyhouse.sources.spec import TableSpec


def unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or incomplete (venue, day) keys, and phone numbers shared by several people."""
    reports = read_input(spark, data_dir, CAFE_SALES_RAW)
    sales = read_input(spark, data_dir, CAR_SALES_RAW)
    venue_days = find_duplicate_keys(
        reports, rules.VENUE_REPORTS.primary_key, primary=True
    )
    violations = {
        "venue_day": venue_days.toDF("key_text", "key_date", "n_rows"),
        "manager_phone": _find_shared_phones(reports, "manager", "manager_phone"),
        "buyer_phone": _find_shared_phones(sales, "person", "phone"),
    }
    return union_all(
        keys.select(lit(rule).alias("rule"), "*") for rule, keys in violations.items()
    )


def foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference missing employees, projects or menus."""
    return union_all(
        find_orphan_keys(
            read_input(spark, data_dir, child),
            column.name,
            read_input(spark, data_dir, column.parent),
            column.parent.primary_key[0],
        ).select(
            lit(child.name).alias("child_table"),
            lit(column.name).alias("child_column"),
            "*",
        )
        for child in (
            rules.WORK_LOGS,
            rules.WORK_ENTRIES,
            rules.EMPLOYEE_CHANGES,
            rules.VENUE_REPORTS,
        )
        for column in child.fields
        if column.parent
    )


def checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find venue reports and car sales that violate NOT NULL or CHECK constraints, listing every failed rule."""
    violations = union_all(
        _format_violations(
            find_check_violations(df, spec),
            spec,
            "array_join(failed_rules, ',') AS failed_rules",
        )
        for spec, df in _read_reports_and_sales(spark, data_dir).items()
    )
    return violations.distinct()


def domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values outside their curated column's domain in venue reports, car sales and close-project calls."""
    closing_calls = filter_by_kind(
        read_input(spark, data_dir, PAYROLL_CALLS), CLOSE_PROJECT
    )
    violations = union_all(
        _format_violations(
            find_domain_violations(df, spec), spec, "column_name", "problem"
        )
        for spec, df in {
            **_read_reports_and_sales(spark, data_dir),
            rules.CLOSING_CALLS: closing_calls,
        }.items()
    )
    return violations.distinct()


def _read_reports_and_sales(
    spark: SparkSession, data_dir: str
) -> dict[TableSpec, DataFrame]:
    return {
        rules.VENUE_REPORTS: read_input(spark, data_dir, CAFE_SALES_RAW),
        rules.CAR_SALES: read_input(spark, data_dir, CAR_SALES_RAW),
    }


def _find_shared_phones(df: DataFrame, owner_col: str, phone_col: str) -> DataFrame:
    return find_duplicate_keys(
        df.select(owner_col, phone_col).distinct(), [phone_col]
    ).toDF("key_text", "n_rows")


def _format_violations(
    violations: DataFrame, spec: TableSpec, *detail_exprs: str
) -> DataFrame:
    return violations.selectExpr(
        f"'{spec.name}' AS source_table", f"{spec.columns[0]} AS row_id", *detail_exprs
    )
