"""Expected results of the payroll queries, as DuckDB SQL over the input tables. UUID keys are excluded."""

from tallyhouse.plans.expected_sql import verdict

_LATEST_CHANGES = """
    SELECT employee_id AS id, name, rate, changed_at, count(*) OVER (PARTITION BY employee_id) AS n_changes
    FROM (SELECT DISTINCT * FROM employee_changes)
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, change_id DESC) = 1"""

CURRENT_STAFF = f"""
    SELECT *, IF(id IN (SELECT id FROM employees), 'updated', 'inserted') AS action FROM ({_LATEST_CHANGES})
    UNION ALL
    SELECT id, name, rate, NULL, 0, 'kept' FROM employees WHERE id NOT IN (SELECT employee_id FROM employee_changes)"""

EMPLOYEE_UPSERT = f"SELECT id, name, rate, action, n_changes FROM ({CURRENT_STAFF})"

EMPLOYEE_VERSIONS = f"""
    SELECT id, {verdict("e.name", "c.name")} AS name_cmp, {verdict("e.rate", "c.rate")} AS rate_cmp
    FROM employees AS e JOIN ({_LATEST_CHANGES}) AS c USING (id)"""

CHANGE_HISTORY = """
    SELECT DISTINCT change_id, employee_id, rate, CAST(changed_at AS DATE) AS from_date FROM employee_changes"""

RATE_HISTORY = f"""
    SELECT employee_id, rate, from_date FROM ({CHANGE_HISTORY})
    UNION ALL SELECT id, rate, DATE '2020-12-26' FROM employees"""

_DAILY_RATES = """
    SELECT employee_id, valid_from, rate
    FROM (SELECT employee_id, CAST(changed_at AS DATE) AS valid_from, rate, changed_at, change_id FROM employee_changes
          UNION ALL SELECT id, DATE '2020-12-26', rate, NULL, NULL FROM employees)
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, valid_from ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1"""

RATE_PERIODS = f"""
    WITH starts AS (
        FROM ({_DAILY_RATES}) WINDOW days AS (PARTITION BY employee_id ORDER BY valid_from)
        QUALIFY row_number() OVER days = 1 OR rate IS DISTINCT FROM lag(rate) OVER days)
    SELECT employee_id, valid_from,
           lead(valid_from) OVER (PARTITION BY employee_id ORDER BY valid_from) - 1 AS valid_to, rate
    FROM starts"""

COST_AT_HISTORIC_RATES = f"""
    SELECT project_id, CAST(date_trunc('month', work_date) AS DATE) AS month_start,
           CAST(sum(work_hours) AS BIGINT) AS total_hours,
           CAST(coalesce(sum(work_hours) FILTER (rate IS NULL), 0) AS BIGINT) AS unpriced_hours,
           CAST(coalesce(sum(CAST(work_hours AS BIGINT) * rate), 0) AS BIGINT) AS cost
    FROM work_logs AS l ASOF LEFT JOIN ({_DAILY_RATES}) AS r
      ON l.employee_id = r.employee_id AND work_date >= valid_from
    WHERE project_id IS NOT NULL AND work_date IS NOT NULL AND work_hours IS NOT NULL GROUP BY ALL"""

INDEXATION = """
    SELECT id, rate AS old_rate,
           TRY_CAST(round(CAST(rate AS DECIMAL(20, 0))
                          * IF(rate * count(rate) OVER () < sum(rate) OVER (), 1.12, 1.10)) AS INTEGER) AS new_rate
    FROM employees"""

RATE_LADDER = """
    WITH RECURSIVE ladder AS (
        SELECT id, 0 AS step, rate FROM employees WHERE rate IS NOT NULL
        UNION ALL
        SELECT id, step + 1, CAST(round(greatest(CAST(rate AS DECIMAL(20, 0)) * 1.05, 500)) AS INTEGER)
        FROM ladder WHERE rate < 3000)
    FROM ladder"""

RATE_RECORDS = r"""
    WITH lists AS MATERIALIZED (
        SELECT DISTINCT call_id, argument FROM payroll_calls
        WHERE kind = 'update_rates' AND CASE WHEN json_valid(argument) THEN json_type(argument) = 'ARRAY' END)
    SELECT call_id, CAST(item.key AS INTEGER) AS element_no,
           IF(json_type(item.value, '$.employee_id') = 'VARCHAR', item.value ->> '$.employee_id', NULL) AS employee_id,
           TRY_CAST(item.value ->> '$.rate_change' AS DECIMAL(18, 6)) AS rate_change
    FROM lists, json_each(argument) AS item"""

# Exact for percentages with at most twelve digits on either side of the decimal point.
CHANGED_RATES = r"""
    WITH RECURSIVE lists AS MATERIALIZED (
        SELECT DISTINCT call_id, called_at, argument FROM payroll_calls
        WHERE kind = 'update_rates' AND CASE WHEN json_valid(argument) THEN json_type(argument) = 'ARRAY' END),
    items AS (
        SELECT call_id, called_at, CAST(item.key AS INTEGER) AS element_no, item.type = 'OBJECT' AS is_object,
               lower(item.value ->> '$.employee_id') AS employee_id, item.value ->> '$.rate_change' AS points
        FROM lists, json_each(argument) AS item),
    accepted AS MATERIALIZED (
        FROM items QUALIFY bool_and(
            is_object
            AND regexp_full_match(employee_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') IS NOT FALSE
            AND regexp_full_match(points, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') IS NOT FALSE
        ) OVER (PARTITION BY call_id)),
    steps AS MATERIALIZED (
        SELECT employee_id AS id, (100 + CAST(points AS DECIMAL(24, 12))) * 0.01 AS factor,
               row_number() OVER (PARTITION BY employee_id ORDER BY called_at, call_id, element_no) - 1 AS n_updates
        FROM accepted),
    folded AS (
        SELECT id, rate AS old_rate, rate AS new_rate, CAST(0 AS BIGINT) AS n_updates FROM employees
        UNION ALL
        SELECT id, old_rate, IF(new_rate * factor < 500, 500, TRY_CAST(round(new_rate * factor) AS INTEGER)),
               n_updates + 1
        FROM folded JOIN steps USING (id, n_updates))
    FROM folded QUALIFY n_updates = max(n_updates) OVER (PARTITION BY id)"""

ENTRY_OUTCOMES = """
    SELECT entry_id, employee_id, project_id, work_date, work_hours,
           CASE WHEN is_active = false THEN 'Project closed'
                WHEN work_hours NOT BETWEEN 1 AND 24 THEN 'Hours out of bounds' ELSE 'logged' END AS outcome,
           IF(outcome = 'logged',
              coalesce(work_hours > 16 OR work_date > CAST(submitted_at AS DATE)
                       OR work_date < CAST(submitted_at AS DATE) - 7, false),
              NULL) AS required_review,
           IF(outcome = 'logged', false, NULL) AS is_paid
    FROM (SELECT DISTINCT * FROM work_entries) LEFT JOIN projects ON id = project_id"""

_BONUS = """
    CAST(least(greatest(coalesce(
        3 * (any_value(estimated_time) - sum(work_hours)) // nullif(4 * count(DISTINCT employee_id), 0),
    0), 0), 16) AS INTEGER)"""

_PROJECT_BONUSES = f"""
    SELECT project_id, {_BONUS} AS bonus, count(*) AS n_logs
    FROM work_logs JOIN projects ON projects.id = project_id WHERE is_active IS NOT FALSE GROUP BY project_id"""

CLOSINGS = f"""
    WITH answered AS (
        SELECT call_id, id AS project_id,
               CASE WHEN id IS NULL THEN 'unknown'
                    WHEN is_active = false OR row_number() OVER (PARTITION BY id ORDER BY called_at, call_id) > 1
                    THEN 'Project closed' ELSE 'done' END AS outcome
        FROM (SELECT DISTINCT * FROM payroll_calls WHERE kind = 'close_project')
        LEFT JOIN projects ON id = lower(argument))
    SELECT answered.*, IF(outcome = 'done', coalesce(bonus, 0), 0) AS bonus_hours,
           IF(bonus_hours > 0, n_logs, 0) AS bonus_rows
    FROM answered LEFT JOIN ({_PROJECT_BONUSES}) USING (project_id)"""

BONUS_PER_WORKER = f"""
    SELECT DISTINCT project_id, employee_id, bonus AS bonus_hours, CAST(bonus AS BIGINT) * rate AS bonus_pay
    FROM work_logs JOIN ({_PROJECT_BONUSES}) USING (project_id) LEFT JOIN employees ON employees.id = employee_id
    WHERE bonus > 0 AND employee_id IS NOT NULL"""

PROJECTS_AFTER_REPLAY = f"""
    WITH closing AS (
        SELECT id AS project_id, estimated_time, is_active,
               (SELECT min(called_at) FROM payroll_calls
                WHERE kind = 'close_project' AND lower(argument) = id AND is_active IS NOT FALSE) AS closed_at
        FROM projects),
    entries AS (
        SELECT *, coalesce(is_active = false OR submitted_at >= closed_at OR work_hours < 1 OR work_hours > 24, false)
                      AS is_refused
        FROM (SELECT DISTINCT * FROM work_entries) JOIN closing USING (project_id)),
    counted AS (
        SELECT project_id, count(*) FILTER (NOT is_refused) AS accepted, count(*) FILTER (is_refused) AS refused
        FROM entries GROUP BY project_id),
    logged AS (
        SELECT project_id, sum(work_hours) AS hours, count(*) AS n_logs, {_BONUS} AS bonus
        FROM (SELECT project_id, employee_id, work_hours FROM work_logs
              UNION ALL SELECT project_id, employee_id, work_hours FROM entries WHERE NOT is_refused)
        JOIN closing USING (project_id) GROUP BY project_id)
    SELECT project_id, closed_at, coalesce(accepted, 0) AS n_accepted, coalesce(refused, 0) AS n_refused,
           IF(closed_at IS NULL, 0, coalesce(bonus, 0)) AS bonus_hours,
           CAST(coalesce(hours + bonus_hours * n_logs, 0) AS BIGINT) AS total_hours
    FROM closing LEFT JOIN counted USING (project_id) LEFT JOIN logged USING (project_id)"""


def _salaries_sql(logs_sql: str, staff_sql: str, month: str) -> str:
    return f"""
        SELECT employee_id, required_review, CAST(sum(work_hours) AS BIGINT) AS worked_hours,
               CAST(any_value(rate) * IF(worked_hours > 160, 160 + (worked_hours - 160) * 1.25, worked_hours)
                    AS DECIMAL(18, 2)) AS salary
        FROM ({logs_sql}) JOIN ({staff_sql}) AS staff ON staff.id = employee_id
        WHERE is_paid = false AND strftime(work_date, '%Y-%m') = '{month}' GROUP BY employee_id, required_review"""


PERIOD_SALARY = _salaries_sql("FROM work_logs", "FROM employees", "2023-12")

PAYSLIPS = _salaries_sql(
    f"FROM work_logs UNION ALL BY NAME FROM ({ENTRY_OUTCOMES})",
    CURRENT_STAFF,
    "2024-01",
)

REVIEW_WARNINGS = f"""
    SELECT employee_id, worked_hours, 'Hours of employee ' || employee_id || ' need a review' AS warning
    FROM ({PERIOD_SALARY}) WHERE required_review"""

MONTHLY_SALARIES = """
    WITH months AS (
        SELECT employee_id, CAST(date_trunc('month', work_date) AS DATE) AS month_start,
               CAST(sum(work_hours) AS BIGINT) AS worked_hours, greatest(worked_hours - 160, 0) AS overtime_hours,
               CAST(any_value(rate) * (worked_hours + 0.25 * overtime_hours) AS DECIMAL(18, 2)) AS salary,
               coalesce(bool_or(required_review), false) AS needs_review
        FROM work_logs JOIN employees ON employees.id = employee_id
        WHERE is_paid = false AND work_date IS NOT NULL AND work_hours IS NOT NULL GROUP BY employee_id, month_start)
    SELECT * EXCLUDE (needs_review),
           CAST(sum(salary) OVER (PARTITION BY employee_id ORDER BY month_start) AS DECIMAL(18, 2)) AS owed_to_date,
           needs_review
    FROM months"""

DOUBLE_PAYMENTS = """
    SELECT employee_id, project_id, work_date, work_hours, count(*) AS n_rows,
           CAST((sum(work_hours) - work_hours) * any_value(rate) AS BIGINT) AS extra_cost
    FROM work_logs LEFT JOIN employees ON employees.id = employee_id
    GROUP BY employee_id, project_id, work_date, work_hours HAVING count(*) > 1"""

SETTLED_LOGS = """
    WITH marked AS (
        SELECT *, coalesce(strftime(work_date, '%Y-%m') = '2023-12' AND is_paid = false
                           AND employee_id IN (SELECT id FROM employees WHERE rate IS NOT NULL), false) AS settled
        FROM work_logs)
    SELECT id, employee_id, work_date, settled OR is_paid AS is_paid, settled FROM marked"""

BEST_WORKERS = """
    SELECT project_id,
           CAST(row_number() OVER (
               PARTITION BY project_id ORDER BY sum(work_hours) DESC NULLS FIRST, count(*) DESC, name NULLS LAST
           ) AS INTEGER) AS place,
           name, CAST(sum(work_hours) AS BIGINT) AS total_hours
    FROM work_logs JOIN employees ON employees.id = employee_id
    WHERE project_id IS NOT NULL GROUP BY project_id, name QUALIFY place <= 3"""

BUSIEST_DAYS = """
    SELECT employee_id, work_date, CAST(sum(work_hours) AS BIGINT) AS day_hours,
           CAST(rank() OVER (PARTITION BY employee_id ORDER BY sum(work_hours) DESC) AS INTEGER) AS day_rank
    FROM work_logs WHERE employee_id IS NOT NULL AND work_date IS NOT NULL AND work_hours IS NOT NULL
    GROUP BY employee_id, work_date QUALIFY day_rank <= 3"""

RUNNING_HOURS = """
    SELECT id, project_id, work_date,
           CAST(sum(work_hours) OVER (PARTITION BY project_id ORDER BY work_date NULLS LAST) AS BIGINT)
               AS running_hours,
           count(work_hours) OVER (PARTITION BY project_id) AS n_timed
    FROM work_logs"""

PROJECT_CALENDAR = """
    WITH numbered AS (
        SELECT project_id, min(work_date) AS first_day,
               CAST(unnest(range(max(work_date) - min(work_date) + 1)) AS INTEGER) + 1 AS day_no
        FROM work_logs WHERE project_id IS NOT NULL GROUP BY project_id),
    calendar AS (SELECT project_id, first_day + day_no - 1 AS work_date, day_no FROM numbered)
    SELECT project_id, work_date, day_no, CAST(coalesce(sum(work_hours), 0) AS BIGINT) AS day_hours
    FROM calendar LEFT JOIN work_logs USING (project_id, work_date) GROUP BY ALL"""

EXACT_PROJECT_WORKERS = """
    SELECT DISTINCT project_id, CAST(date_trunc('month', work_date) AS DATE) AS month_start,
           count(*) OVER (PARTITION BY project_id, month_start) AS n_logs,
           count(DISTINCT employee_id) OVER (PARTITION BY project_id, month_start) AS workers,
           count(DISTINCT employee_id) OVER (PARTITION BY project_id ORDER BY month_start) AS workers_to_date
    FROM work_logs WHERE project_id IS NOT NULL AND employee_id IS NOT NULL AND work_date IS NOT NULL"""

WORK_RECORDS = """
    SELECT employee_id, project_id, work_date, work_hours FROM work_logs
    UNION SELECT employee_id, project_id, work_date, work_hours FROM work_entries"""

PAID_DAYS = f"""
    WITH lists AS (
        SELECT employee_id, list_sort(list(DISTINCT coalesce(work_date, DATE 'infinity'))) AS worked,
               list_sort(list(DISTINCT coalesce(work_date, DATE 'infinity')) FILTER (is_paid)) AS paid
        FROM work_logs WHERE employee_id IS NOT NULL GROUP BY employee_id)
    SELECT employee_id, CAST(len(worked) AS INTEGER) AS n_worked, CAST(coalesce(len(paid), 0) AS INTEGER) AS n_paid,
           {verdict("worked", "paid")} AS verdict
    FROM lists"""
