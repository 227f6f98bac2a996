"""Expected results of the timeline queries, written in DuckDB SQL over the input tables."""

NEXT_OR_LAST = """
    WITH candidates (client_id, displayed_dividend) AS (
        SELECT client_id, min(dividend_time) FROM dividends WHERE dividend_time >= '2024-01-15 12:00' GROUP BY ALL
        UNION ALL
        SELECT client_id, max(dividend_time) FROM dividends WHERE dividend_time < '2024-01-15 12:00' GROUP BY ALL
        UNION ALL
        SELECT DISTINCT client_id, TIMESTAMP '1970-01-01' FROM dividends WHERE dividend_time IS NULL)
    FROM candidates QUALIFY displayed_dividend = max(displayed_dividend) OVER (PARTITION BY client_id)"""

DAILY_CUMULATIVE = """
    SELECT DISTINCT CAST(ts AS DATE) AS dt, count(*) OVER (PARTITION BY dt) AS cnt,
           count(*) OVER (ORDER BY dt NULLS LAST) AS running_cnt
    FROM events"""
