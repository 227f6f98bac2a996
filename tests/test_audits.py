"""Test that write-time constraint validation rejects exactly the violations reported by the audits."""

import pytest

from tallyhouse.operators.constraints import ConstraintError
from tallyhouse.plans.audits import expected_sql, rules
from tallyhouse.sources import inputs
from tests.helpers import table


@pytest.mark.parametrize(
    "spec",
    [rules.VENUE_REPORTS, rules.CAR_SALES, rules.WORK_LOGS],
    ids=lambda spec: spec.name,
)
def test_constraint_violations_match_audit_findings(
    spark, data_dir, duck, warehouse, spec
):
    findings_sql = f"""
        SELECT 'check ' || unnest(string_split(failed_rules, ',')) AS rule, 1 AS n_rows, source_table
        FROM ({expected_sql.FAILED_CHECKS})
        UNION ALL SELECT problem || ' of ' || column_name, 1, source_table FROM ({expected_sql.DOMAIN_VIOLATIONS})
        UNION ALL SELECT 'foreign key ' || child_column, n_rows, child_table FROM ({expected_sql.FOREIGN_KEYS})
        UNION ALL SELECT 'unique cafe_name, report_date', n_rows, 'cafe_sales_raw' FROM ({expected_sql.UNIQUE_KEYS})
        WHERE key_text IS NOT NULL AND key_date IS NOT NULL"""
    dedup_cte = f"cafe_sales_raw AS (SELECT DISTINCT * FROM '{inputs.input_path(data_dir, rules.VENUE_REPORTS)}')"
    expected = duck.sql(
        f"""WITH {dedup_cte}
            SELECT rule, sum(n_rows) FROM ({findings_sql}) WHERE source_table = '{spec.name}' GROUP BY rule"""
    )

    with pytest.raises(ConstraintError) as exc_info, warehouse.release() as release:
        for parent in (rules.MENUS, inputs.EMPLOYEES, inputs.PROJECTS):
            release.adopt(parent, inputs.input_path(data_dir, parent))
        release.admit(
            spec, spark.read.parquet(inputs.input_path(data_dir, spec)).distinct()
        )
    assert exc_info.value.violations == {
        (spec.name, rule): n_rows for rule, n_rows in expected.fetchall()
    }
    assert warehouse.snapshot().number == 0


def test_admit_accepts_valid_rows_and_rejects_existing_key(spark, warehouse):
    df = table(spark, "id string", [("a",), ("b",)])
    with warehouse.release() as release:
        release.admit(rules.WORK_LOGS, df)
    with pytest.raises(
        ConstraintError, match="unique id"
    ), warehouse.release() as release:
        release.admit(rules.WORK_LOGS, df.limit(1))
    assert warehouse.read(rules.WORK_LOGS).count() == 2
