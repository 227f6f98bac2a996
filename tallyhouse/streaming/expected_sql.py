"""Expected final results of the streaming queries, as DuckDB SQL over the full input tables."""

from tallyhouse.plans.cars.expected_sql import TYPED_LINES
from tallyhouse.plans.payroll.expected_sql import CURRENT_STAFF, ENTRY_OUTCOMES

STREAMED_ENTRIES = f"SELECT * EXCLUDE (is_paid) FROM ({ENTRY_OUTCOMES})"

STREAMED_STAFF = f"SELECT id, name, rate, changed_at FROM ({CURRENT_STAFF})"

LOAD_RECORDS = f"""
    SELECT file_name, count(*) FILTER (is_valid) AS n_valid, count(*) FILTER (is_valid IS NOT TRUE) AS n_invalid,
           CAST(coalesce(sum(price) FILTER (is_valid), 0) AS DECIMAL(28, 5)) AS total_price
    FROM ({TYPED_LINES}) WHERE line_text <> '' GROUP BY file_name"""

PROJECT_OVERRUNS = """
    WITH hours AS (
        SELECT id AS project_id, estimated_time,
               (SELECT CAST(coalesce(sum(work_hours), 0) AS BIGINT) FROM work_logs
                WHERE work_logs.project_id = projects.id) AS stored_hours,
               (SELECT CAST(coalesce(sum(work_hours), 0) AS BIGINT) FROM (SELECT DISTINCT * FROM work_entries) AS e
                WHERE e.project_id = projects.id AND work_hours BETWEEN 1 AND 24) AS new_hours
        FROM projects WHERE is_active IS NOT FALSE)
    SELECT *, stored_hours + new_hours - estimated_time AS hours_over, stored_hours <= estimated_time AS newly_over
    FROM hours WHERE hours_over > 0"""
