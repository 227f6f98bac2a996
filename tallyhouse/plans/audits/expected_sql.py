"""DuckDB reference queries that compute the expected audit results from the input tables."""

UNIQUE_KEYS = """
    SELECT 'venue_day' AS rule, cafe_name AS key_text, report_date AS key_date, count(*) AS n_rows
    FROM cafe_sales_raw GROUP BY cafe_name, report_date
    HAVING count(*) > 1 OR cafe_name IS NULL OR report_date IS NULL
    UNION ALL
    SELECT 'manager_phone', manager_phone, NULL, count(DISTINCT [manager]) AS n
    FROM cafe_sales_raw WHERE manager_phone IS NOT NULL GROUP BY manager_phone HAVING n > 1
    UNION ALL
    SELECT 'buyer_phone', phone, NULL, count(DISTINCT [person]) AS n
    FROM car_sales_raw WHERE phone IS NOT NULL GROUP BY phone HAVING n > 1"""

FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, {column} AS missing_value, count(*) AS n_rows
        FROM {child} AS child
        WHERE {column} IS NOT NULL AND NOT EXISTS (FROM {parent} AS parent WHERE parent.{key} = child.{column})
        GROUP BY {column}"""
    for child, column, parent, key in [
        ("work_logs", "employee_id", "employees", "id"),
        ("work_entries", "employee_id", "employees", "id"),
        ("employee_changes", "employee_id", "employees", "id"),
        ("work_logs", "project_id", "projects", "id"),
        ("work_entries", "project_id", "projects", "id"),
        ("cafe_sales_raw", "cafe_name", "cafe_menus", "cafe_name"),
    ]
)

FAILED_CHECKS = """
    WITH failures AS (
        SELECT 'cafe_sales_raw' AS source_table, report_id AS row_id,
               unnest([IF(report_date IS NULL, 'report_date', NULL), IF(cafe_name IS NULL, 'cafe_name', NULL),
                       IF(cafe_type IS NULL, 'cafe_type', NULL), IF(manager IS NULL, 'manager', NULL),
                       IF(manager_phone IS NULL, 'manager_phone', NULL), IF(longitude IS NULL, 'longitude', NULL),
                       IF(latitude IS NULL, 'latitude', NULL), IF(avg_check < 0, 'avg_check', NULL)]) AS rule
        FROM cafe_sales_raw
        UNION
        SELECT 'car_sales_raw', id,
               unnest([IF(auto IS NULL, 'auto', NULL), IF(price IS NULL, 'price', NULL),
                       IF(sale_date IS NULL, 'sale_date', NULL), IF(person IS NULL, 'person', NULL),
                       IF(phone IS NULL, 'phone', NULL)])
        FROM car_sales_raw)
    SELECT source_table, row_id, string_agg(rule, ',' ORDER BY rule) AS failed_rules
    FROM failures WHERE rule IS NOT NULL GROUP BY source_table, row_id"""

DOMAIN_VIOLATIONS = """
    SELECT 'cafe_sales_raw' AS source_table, report_id AS row_id, 'cafe_type' AS column_name, 'enum' AS problem
    FROM cafe_sales_raw WHERE cafe_type NOT IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')
    UNION
    SELECT 'cafe_sales_raw', report_id, 'manager', 'length' FROM cafe_sales_raw WHERE length(manager) > 40
    UNION
    SELECT 'cafe_sales_raw', report_id, 'manager_phone', 'length' FROM cafe_sales_raw WHERE length(manager_phone) > 20
    UNION
    SELECT 'car_sales_raw', id, 'phone', 'length' FROM car_sales_raw WHERE length(phone) > 40
    UNION
    SELECT 'car_sales_raw', id, 'brand_origin', 'length' FROM car_sales_raw WHERE length(brand_origin) > 40
    UNION
    SELECT 'car_sales_raw', id, 'price', 'range' FROM car_sales_raw WHERE abs(price) >= 9999999.995
    UNION
    SELECT 'payroll_calls', call_id, 'argument', 'uuid' FROM payroll_calls
    WHERE kind = 'close_project'
      AND regexp_replace(argument, '[0-9a-fA-F]', '0', 'g') <> '00000000-0000-0000-0000-000000000000'"""
