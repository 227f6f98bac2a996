"""DuckDB SQL for the expected car query results over the input tables. Nondeterministic surrogate keys are omitted."""

from tallyhouse.plans.expected_sql import mean, ratio, control_totals_sql

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_COLUMNS = "id, auto, gasoline_consumption, price, sale_date, person, phone, discount, brand_origin"

TYPED_LINES = f"""
    WITH cut AS (
        SELECT file_name, line_text, regexp_full_match(line_text, '{",".join([_FIELD_PATTERN] * 9)}') AS has_nine_fields,
               [CASE WHEN f = 'null' THEN NULL WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)] AS v
        FROM car_feed_lines WHERE line_no <> 1),
    typed AS (
        SELECT *, TRY_CAST(v[1] AS BIGINT) AS id, v[2] AS auto, TRY_CAST(v[3] AS DECIMAL(3, 1)) AS gasoline_consumption,
               TRY_CAST(v[4] AS DECIMAL(12, 5)) AS price, TRY_CAST(v[5] AS DATE) AS sale_date, v[6] AS person,
               v[7] AS phone, TRY_CAST(v[8] AS INTEGER) AS discount, v[9] AS brand_origin
        FROM cut)
    SELECT file_name, line_text, has_nine_fields, {_COLUMNS},
           has_nine_fields AND id IS NOT NULL AND regexp_full_match(v[1], '{_INTEGER_PATTERN}')
           AND (v[3] IS NULL OR gasoline_consumption IS NOT NULL AND regexp_full_match(v[3], '{_DECIMAL_PATTERN}'))
           AND (v[4] IS NULL OR price IS NOT NULL AND regexp_full_match(v[4], '{_DECIMAL_PATTERN}'))
           AND (v[5] IS NULL OR sale_date IS NOT NULL AND regexp_full_match(v[5], '{_DATE_PATTERN}'))
           AND (v[8] IS NULL OR discount IS NOT NULL AND regexp_full_match(v[8], '{_INTEGER_PATTERN}')) AS is_valid
    FROM typed"""

LOADED_SALES = f"""
    SELECT * FROM (SELECT DISTINCT {_COLUMNS} FROM ({TYPED_LINES}) WHERE is_valid)
    QUALIFY count(*) OVER (PARTITION BY id) = 1"""

MERGED_SALES = f"""
    WITH loaded AS ({LOADED_SALES})
    SELECT *, CASE WHEN id NOT IN (SELECT id FROM car_sales_raw) THEN 'inserted'
                   WHEN id IN (SELECT id FROM (FROM loaded INTERSECT FROM car_sales_raw)) THEN 'unchanged'
                   ELSE 'updated' END AS action
    FROM loaded
    UNION ALL SELECT *, 'kept' FROM car_sales_raw WHERE id NOT IN (SELECT id FROM loaded)"""

_NORMALISED = """
    WITH cut AS (
        SELECT *, split_part(trim(person, ' '), ' ', 1) AS name, split_part(trim(person, ' '), ' ', 2) AS surname,
               regexp_full_match(auto, '(?s)[^ ,]{0,20} [^,]{0,19},.{0,20}') AS has_valid_auto,
               unnest(regexp_extract(auto, '(?s)^([^ ,]*)( [^,]*),(.*)$', ['brand', 'model', 'color']))
        FROM car_sales_raw),
    one_time AS (
        SELECT * FROM cut WHERE person IS NOT NULL AND phone IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY name, surname, phone) = 1),
    buyers AS (
        SELECT * FROM one_time WHERE length(name) <= 20 AND length(surname) <= 40 AND length(phone) <= 40
        QUALIFY id = min(id) OVER (PARTITION BY phone)),
    cars AS (
        SELECT brand, model, gasoline_consumption, brand_origin AS origin,
               count(DISTINCT (gasoline_consumption, brand_origin)) OVER (PARTITION BY brand, model) AS n_descriptions
        FROM cut WHERE has_valid_auto AND length(brand_origin) <= 40
        QUALIFY id = min(id) OVER (PARTITION BY brand, model)),
    purchases AS (
        SELECT id AS sale_id, name, surname, phone, brand, model, color, cars.gasoline_consumption, origin, sale_date,
               CAST(round(price, 2) AS DECIMAL(9, 2)) AS price, discount
        FROM buyers JOIN cars USING (brand, model)
        WHERE has_valid_auto AND sale_date IS NOT NULL AND abs(round(price, 2)) < 10000000
          AND person = name || ' ' || surname)"""

BUYERS = f"{_NORMALISED} SELECT name, surname, phone FROM buyers"
MODELS = f"{_NORMALISED} SELECT * FROM cars"
PURCHASES = f"{_NORMALISED} SELECT * FROM purchases"

COLORS = """
    SELECT DISTINCT regexp_replace(auto, '^[^,]*,', '') AS color FROM car_sales_raw WHERE length(color) <= 20"""

ORIGINS = """
    SELECT DISTINCT brand_origin AS origin FROM car_sales_raw WHERE coalesce(length(brand_origin), 0) <= 40"""

LOST_SALES = f"""{_NORMALISED}
    SELECT id, CASE WHEN id NOT IN (SELECT id FROM buyers) THEN 'no_buyer'
                    WHEN has_valid_auto IS NOT TRUE THEN 'bad_auto'
                    WHEN origin IS NULL THEN 'no_car'
                    WHEN sale_date IS NULL THEN 'no_date'
                    WHEN price IS NULL OR abs(round(price, 2)) >= 10000000 THEN 'bad_price'
                    ELSE 'person_mismatch' END AS reason
    FROM cut LEFT JOIN cars USING (brand, model)
    WHERE id NOT IN (SELECT sale_id FROM purchases)"""

FUEL_COVERAGE = f"""
    SELECT count(*) AS n_sales, count(gasoline_consumption) AS n_with_fuel,
           {ratio("count(gasoline_consumption)", "count(*)", 3)} AS share
    FROM car_sales_raw"""

BRAND_YEAR_PRICE = f"""{_NORMALISED}
    SELECT brand, CAST(year(sale_date) AS INTEGER) AS sale_year, {mean("price", 9)} AS avg_price
    FROM purchases GROUP BY 1, 2"""

MONTHLY_PRICE = f"""{_NORMALISED}
    SELECT CAST(month(sale_date) AS INTEGER) AS sale_month, 2022 AS sale_year, {mean("price", 9)} AS avg_price
    FROM purchases WHERE year(sale_date) = 2022 GROUP BY 1"""

CARS_PER_BUYER = f"""{_NORMALISED}
    SELECT name || ' ' || surname AS person,
           string_agg(brand || ' ' || model, ',' ORDER BY brand || ' ' || model) AS cars
    FROM purchases GROUP BY 1"""

_LIST_PRICE = ratio(
    "CAST(price AS DECIMAL(30, 2)) * 100", "100 - CAST(discount AS BIGINT)"
)
LIST_PRICE_RANGE = f"""{_NORMALISED}
    SELECT origin, max({_LIST_PRICE}) AS max_price, min({_LIST_PRICE}) AS min_price FROM purchases GROUP BY 1"""

BUYERS_BY_PREFIX = f"{_NORMALISED} SELECT count(*) AS persons_from_usa_count FROM buyers WHERE phone[1:2] = '+1'"

REPEAT_BUYERS = f"""{_NORMALISED}
    SELECT name, surname, phone, count(*) AS n_sales, CAST(sum(round(price, 2)) AS DECIMAL(22, 2)) AS total_paid,
           min(sale_date) AS first_date, max(sale_date) AS last_date,
           count(DISTINCT regexp_extract(auto, '^[^ ]*')) AS n_brands
    FROM cut WHERE person IS NOT NULL AND phone IS NOT NULL
    GROUP BY name, surname, phone HAVING count(*) >= 2"""

ALL_BUYERS = f"""{_NORMALISED}
    SELECT name, surname, phone,
           min(CASE WHEN year(sale_date) < 2020 THEN 1 WHEN year(sale_date) <= 2022 THEN 2 ELSE 3 END) AS first_batch,
           count(*) AS n_sales
    FROM cut WHERE person IS NOT NULL AND phone IS NOT NULL
    GROUP BY name, surname, phone"""

SALES_LEDGER = """
    SELECT id,
           row_number() OVER (ORDER BY brand_origin NULLS LAST, sale_date NULLS LAST, price DESC NULLS FIRST, id)
               AS ledger_no,
           brand_origin, sale_date, price
    FROM car_sales_raw"""

PRICE_RANK = "SELECT id, price, dense_rank() OVER (ORDER BY price DESC NULLS FIRST) AS price_rank FROM car_sales_raw"

CONTROL_TOTALS = (
    f"WITH car_sales_raw AS MATERIALIZED ({LOADED_SALES}) "
    + control_totals_sql(
        5,
        staging=("FROM car_sales_raw", "price"),
        purchases=(PURCHASES, "price"),
        buyers=(BUYERS, "NULL"),
        colors=(COLORS, "NULL"),
        origins=(ORIGINS, "NULL"),
        models=(MODELS, "gasoline_consumption"),
        fuel_coverage=(FUEL_COVERAGE, "share"),
        brand_year_price=(BRAND_YEAR_PRICE, "avg_price"),
        monthly_price=(MONTHLY_PRICE, "avg_price"),
        per_buyer=(CARS_PER_BUYER, "NULL"),
        list_price_range=(LIST_PRICE_RANGE, "max_price"),
        buyers_by_prefix=(BUYERS_BY_PREFIX, "persons_from_usa_count"),
    )
)


def _merged_sales_sql(sales_table: str, lines_table: str) -> str:
    return MERGED_SALES.replace("car_sales_raw", sales_table).replace(
        "car_feed_lines", lines_table
    )


def _curated_rows_sql(number: int) -> str:
    """Return SQL for the rows of all five curated tables after delivery ``number``, with their natural keys."""
    return f"""
        SELECT {number} AS delivery, * FROM (
            SELECT 'buyers' AS table_name, [name, surname, phone] AS identity, * FROM ({BUYERS})
            UNION ALL BY NAME SELECT 'colors' AS table_name, [color] AS identity, * FROM ({COLORS})
            UNION ALL BY NAME SELECT 'origins' AS table_name, [origin] AS identity, * FROM ({ORIGINS})
            UNION ALL BY NAME
            SELECT 'cars' AS table_name, [brand, model] AS identity, * EXCLUDE (n_descriptions) FROM ({MODELS})
            UNION ALL BY NAME
            SELECT 'purchases' AS table_name, [CAST(sale_id AS VARCHAR)] AS identity, *
            EXCLUDE (gasoline_consumption, origin) FROM ({PURCHASES}))""".replace(
        "car_sales_raw", f"sales_{number}"
    )


CHANGE_LOG = f"""
    WITH lines_1 AS (FROM car_feed_lines QUALIFY file_name < max(file_name) OVER ()),
    lines_2 AS (FROM car_feed_lines QUALIFY file_name = max(file_name) OVER ()),
    sales_0 AS (FROM car_sales_raw),
    sales_1 AS MATERIALIZED (SELECT {_COLUMNS} FROM ({_merged_sales_sql("sales_0", "lines_1")})),
    sales_2 AS MATERIALIZED (SELECT {_COLUMNS} FROM ({_merged_sales_sql("sales_1", "lines_2")})),
    kept AS MATERIALIZED ({" UNION ALL ".join(map(_curated_rows_sql, range(3)))}),
    earlier AS (SELECT * REPLACE (delivery + 1 AS delivery) FROM kept WHERE delivery < 2),
    later AS (FROM kept WHERE delivery > 0),
    differences AS (
        SELECT *, 'insert' AS side FROM (FROM later EXCEPT FROM earlier)
        UNION ALL SELECT *, 'delete' FROM (FROM earlier EXCEPT FROM later))
    SELECT delivery, table_name, IF(count(*) OVER one_row = 2, 'update', side) AS action, sale_id, name, surname, phone,
           brand, model, color, gasoline_consumption, origin, sale_date, price, discount
    FROM differences WINDOW one_row AS (PARTITION BY delivery, table_name, identity)
    QUALIFY side = 'insert' OR count(*) OVER one_row = 1"""

REFRESHED_PRICES = f"""
    WITH merged_sales AS MATERIALIZED (SELECT {_COLUMNS} FROM ({MERGED_SALES}))
    SELECT brand, model, origin, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, discount,
           count(*) AS n_purchases, CAST(sum(price) AS DECIMAL(28, 2)) AS total_price,
           min(price) AS min_price, max(price) AS max_price
    FROM ({PURCHASES.replace("car_sales_raw", "merged_sales")}) GROUP BY ALL"""
