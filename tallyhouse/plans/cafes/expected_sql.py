"""Expected results of the restaurant queries, as DuckDB SQL over the input tables. UUID keys are excluded."""

from tallyhouse.plans.expected_sql import mean, ratio, control_totals_sql, verdict

_OBJECT_MENUS = """
    SELECT DISTINCT cafe_name, menu FROM cafe_menus
    WHERE cafe_name IS NOT NULL AND CASE WHEN json_valid(menu) THEN json_type(menu) = 'OBJECT' END"""

_NORMALISED = f"""
    WITH sites AS (
        SELECT DISTINCT cafe_name, cafe_type, longitude, latitude FROM cafe_sales_raw
        WHERE cafe_type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')
          AND abs(longitude) <= 180 AND abs(latitude) <= 90
          AND cafe_name IN (SELECT cafe_name FROM ({_OBJECT_MENUS}))),
    venues AS (SELECT DISTINCT cafe_name, cafe_type FROM sites),
    bills AS (
        SELECT cafe_name, report_date, CAST(year(report_date) AS INTEGER) AS year_sales, avg_check FROM cafe_sales_raw
        WHERE cafe_name IS NOT NULL AND report_date IS NOT NULL AND coalesce(avg_check, 0) >= 0
        QUALIFY row_number() OVER (PARTITION BY cafe_name, report_date ORDER BY report_id DESC) = 1),
    managers AS (
        SELECT arg_min(manager, report_id) AS manager, manager_phone FROM cafe_sales_raw
        WHERE length(manager) <= 40 AND length(manager_phone) <= 20 GROUP BY manager_phone)"""

# Menus are deduplicated by their JSON members down to dish level, the maximum nesting depth in the input tables.
_WITH_MENUS = f"""{_NORMALISED},
    texts AS MATERIALIZED ({_OBJECT_MENUS}),
    categories AS MATERIALIZED (
        SELECT cafe_name, menu, c.key AS category, c.value AS content, c.type = 'OBJECT' AS has_dishes
        FROM texts, json_each(menu) AS c
        QUALIFY row_number() OVER (PARTITION BY cafe_name, menu, c.key ORDER BY c.id DESC) = 1),
    dishes AS (
        SELECT cafe_name, menu, category, d.key AS dish, CAST(d.value AS VARCHAR) AS written,
               d.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number
        FROM categories, json_each(content) AS d WHERE has_dishes
        QUALIFY row_number() OVER (PARTITION BY cafe_name, menu, category, d.key ORDER BY d.id DESC) = 1),
    leaves AS (
        SELECT cafe_name, menu, [category, IF(has_dishes, '', CAST(content AS VARCHAR))] AS leaf FROM categories
        UNION ALL
        SELECT cafe_name, menu, [category, dish, IF(is_number, CAST(TRY_CAST(written AS DOUBLE) AS VARCHAR), written)]
        FROM dishes),
    menus AS (
        SELECT cafe_name, min(menu) AS menu
        FROM (SELECT cafe_name, menu, list(leaf ORDER BY leaf) AS content
              FROM texts LEFT JOIN leaves USING (cafe_name, menu) GROUP BY cafe_name, menu)
        GROUP BY cafe_name, content),
    restaurants AS (SELECT * FROM sites JOIN menus USING (cafe_name))"""

_WITH_DISTRICTS = f"""{_NORMALISED},
    rings AS (SELECT district_id, district_name, unnest(district_geom) AS ring FROM districts),
    edges AS (SELECT district_id, district_name, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings),
    tested AS (
        SELECT *, (b.lon - a.lon) * (latitude - a.lat) - (b.lat - a.lat) * (longitude - a.lon) AS turn
        FROM sites JOIN edges ON latitude BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)),
    held AS (
        SELECT cafe_name, cafe_type, longitude, latitude, district_id, district_name FROM tested GROUP BY ALL
        HAVING count_if(latitude < greatest(a.lat, b.lat) AND turn * (b.lat - a.lat) < 0) % 2 = 1
           AND count_if(turn = 0 AND longitude BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon)) = 0)"""

RESTAURANTS = (
    f"{_WITH_MENUS} SELECT cafe_name, cafe_type, longitude, latitude FROM restaurants"
)

MANAGERS = f"{_NORMALISED} SELECT * FROM managers"

DAILY_BILLS = f"""{_WITH_MENUS}
    SELECT cafe_name, cafe_type, longitude, latitude, report_date AS sales_date, avg_check
    FROM restaurants JOIN bills USING (cafe_name)"""

REJECTED_REPORTS = f"""{_NORMALISED}
    SELECT DISTINCT report_id,
           CASE WHEN cafe_name IS NULL THEN 'missing name' WHEN report_date IS NULL THEN 'missing date'
                WHEN avg_check < 0 THEN 'negative bill'
                WHEN cafe_name IN (SELECT cafe_name FROM sites) THEN 'superseded' ELSE 'no restaurant' END AS reason
    FROM cafe_sales_raw
    WHERE report_id NOT IN (
        SELECT max(report_id) FROM cafe_sales_raw
        WHERE report_date IS NOT NULL AND (avg_check < 0) IS NOT TRUE AND cafe_name IN (SELECT cafe_name FROM sites)
        GROUP BY cafe_name, report_date)"""

MANAGER_TENURE = f"""{_NORMALISED}
    SELECT cafe_name, manager, managers.manager_phone, min(report_date) AS date_begin, max(report_date) AS date_end
    FROM cafe_sales_raw JOIN managers USING (manager)
    WHERE report_date IS NOT NULL AND cafe_name IN (SELECT cafe_name FROM sites) GROUP BY ALL"""

MANAGER_TURNOVER = f"""
    SELECT cafe_name, count(*) AS cnt FROM ({MANAGER_TENURE}) GROUP BY cafe_name ORDER BY cnt DESC, cafe_name LIMIT 3"""

TOP_THREE_BY_TYPE = f"""{_NORMALISED}
    SELECT cafe_type,
           CAST(row_number() OVER (PARTITION BY cafe_type ORDER BY avg(avg_check) DESC NULLS FIRST, cafe_name)
                AS INTEGER) AS place,
           cafe_name, {mean("avg_check")} AS avg_check
    FROM venues JOIN bills USING (cafe_name) GROUP BY cafe_type, cafe_name QUALIFY place <= 3"""

_YEARLY_MEANS = f"""{_NORMALISED}
    SELECT year_sales, cafe_name, cafe_type, {mean("avg_check")} AS year_avg
    FROM venues JOIN bills USING (cafe_name) WHERE year_sales <> 2023 GROUP BY year_sales, cafe_name, cafe_type"""

YEARLY_CHANGE = f"""
    WITH yearly AS ({_YEARLY_MEANS})
    SELECT this.*, earlier.year_avg AS prev_year,
           {ratio("CAST(this.year_avg - earlier.year_avg AS DECIMAL(30, 2)) * 100", "earlier.year_avg", 24)}
               AS pct_change
    FROM yearly AS this ASOF LEFT JOIN yearly AS earlier
      ON this.cafe_name = earlier.cafe_name AND this.cafe_type = earlier.cafe_type
     AND this.year_sales > earlier.year_sales"""

YEARLY_REFRESH = f"""
    WITH early_reports AS (FROM cafe_sales_raw WHERE received_at < TIMESTAMP '2022-02-01'),
    stale AS (WITH cafe_sales_raw AS (FROM early_reports) FROM ({_YEARLY_MEANS})),
    fresh AS ({_YEARLY_MEANS})
    SELECT year_sales, cafe_name, cafe_type, stale.year_avg AS old_avg, fresh.year_avg AS new_avg,
           CASE WHEN stale.cafe_name IS NULL THEN 'added'
                WHEN old_avg IS DISTINCT FROM new_avg THEN 'changed' ELSE 'same' END AS status
    FROM fresh LEFT JOIN stale USING (year_sales, cafe_name, cafe_type)"""

YEARLY_BILLS = f"""{_NORMALISED}
    SELECT cafe_name, year_sales, count(*) AS n_days, {mean("avg_check")} AS year_avg
    FROM bills GROUP BY cafe_name, year_sales"""

BILL_TREND = f"""{_NORMALISED}
    SELECT cafe_name, count(*) AS n_days,
           regr_slope(avg_check, report_date - DATE '2024-07-01') * 365.25 AS slope_per_year,
           regr_intercept(avg_check, report_date - DATE '2024-07-01') AS forecast
    FROM bills WHERE avg_check IS NOT NULL GROUP BY cafe_name HAVING count(*) >= 10"""

MENU_ITEMS = f"""{_WITH_MENUS}
    SELECT DISTINCT cafe_name, category, dish, IF(is_number, TRY_CAST(written AS DECIMAL(18, 2)), NULL) AS price
    FROM dishes"""

LARGEST_MENU = f"""{_WITH_MENUS}
    SELECT cafe_name, count(*) AS cnt FROM restaurants JOIN dishes USING (cafe_name, menu)
    WHERE category = 'Пицца' GROUP BY cafe_name QUALIFY cnt = max(cnt) OVER ()"""

PRICIEST_PIZZA = f"""{_WITH_MENUS}
    SELECT DISTINCT ON (cafe_name)
           cafe_name, category, dish AS pizza, TRY_CAST(TRY_CAST(written AS DECIMAL(20, 0)) AS INTEGER) AS price
    FROM dishes
    WHERE category = 'Пицца' AND is_number AND price IS NOT NULL AND cafe_name IN (SELECT cafe_name FROM sites)
    ORDER BY cafe_name, price DESC, pizza"""

SITE_DISTRICTS = f"""{_WITH_DISTRICTS}
    SELECT * FROM sites LEFT JOIN held USING (cafe_name, cafe_type, longitude, latitude)"""

DISTRICT_EXTREMES = f"""{_WITH_DISTRICTS}
    SELECT district_name, count(*) AS cnt FROM held GROUP BY district_name
    QUALIFY least(rank() OVER (ORDER BY cnt), rank() OVER (ORDER BY cnt DESC)) = 1"""

DISTRICT_BILLS = f"""{_WITH_DISTRICTS},
    means AS (
        SELECT district_id, cafe_type, year_sales, count(DISTINCT (cafe_name, longitude, latitude)) AS n_sites,
               {mean("avg_check")} AS avg_check
        FROM held JOIN bills USING (cafe_name) WHERE avg_check IS NOT NULL GROUP BY district_id, cafe_type, year_sales)
    SELECT *, CAST(dense_rank() OVER (PARTITION BY cafe_type, year_sales ORDER BY avg_check DESC) AS INTEGER)
                  AS district_rank
    FROM means"""

_REPORTS_WITH_MANAGER = """
    FROM cafe_sales_raw WHERE cafe_name IS NOT NULL AND report_date IS NOT NULL AND manager_phone IS NOT NULL"""

MANAGER_STINTS = f"""
    WITH days AS (
        SELECT cafe_name, report_date, arg_max(manager_phone, report_id) AS phone {_REPORTS_WITH_MANAGER} GROUP BY ALL),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY cafe_name ORDER BY report_date)
                  - row_number() OVER (PARTITION BY cafe_name, phone ORDER BY report_date) AS island
        FROM days)
    SELECT cafe_name, CAST(row_number() OVER (PARTITION BY cafe_name ORDER BY min(report_date)) AS INTEGER) AS stint_no,
           phone AS manager_phone, min(report_date) AS date_begin, max(report_date) AS date_end, count(*) AS n_days
    FROM islands GROUP BY cafe_name, phone, island"""

TENURE_OVERLAPS = f"""
    WITH spans AS (
        SELECT manager_phone, cafe_name, min(report_date) AS first_day, max(report_date) AS last_day
        {_REPORTS_WITH_MANAGER} GROUP BY ALL)
    SELECT manager_phone, a.cafe_name AS name_1, b.cafe_name AS name_2,
           greatest(a.first_day, b.first_day) AS overlap_begin, least(a.last_day, b.last_day) AS overlap_end,
           CAST(overlap_end - overlap_begin + 1 AS INTEGER) AS overlap_days
    FROM spans AS a JOIN spans AS b USING (manager_phone)
    WHERE a.cafe_name < b.cafe_name AND overlap_begin <= overlap_end"""

MOVE_ENDPOINTS = """
    SELECT report_id, lag(report_id) OVER trail AS prev_report_id, manager_phone,
           report_date - lag(report_date) OVER trail AS days_between,
           lag(longitude) OVER trail AS from_longitude, lag(latitude) OVER trail AS from_latitude, longitude, latitude
    FROM (SELECT DISTINCT * FROM cafe_sales_raw)
    WHERE manager_phone IS NOT NULL AND report_date IS NOT NULL AND abs(longitude) <= 180 AND abs(latitude) <= 90
    WINDOW trail AS (PARTITION BY manager_phone ORDER BY report_date, report_id)
    QUALIFY longitude <> from_longitude OR latitude <> from_latitude"""

REPORT_CORRECTIONS = f"""
    WITH reports AS (SELECT DISTINCT * FROM cafe_sales_raw)
    SELECT this.report_id, earlier.report_id AS prev_report_id,
           {verdict("this.avg_check", "earlier.avg_check")} AS bill_cmp,
           {verdict("this.manager", "earlier.manager")} AS manager_cmp,
           {verdict("this.received_at", "earlier.received_at")} AS time_cmp,
           {verdict("CAST(this.received_at AS DATE)", "CAST(earlier.received_at AS DATE)")} AS day_cmp
    FROM reports AS this ASOF JOIN reports AS earlier
      ON this.cafe_name = earlier.cafe_name AND this.report_date = earlier.report_date
     AND this.report_id > earlier.report_id"""

SITES = f"{_NORMALISED} SELECT * FROM sites"

CONTROL_TOTALS = control_totals_sql(
    2,
    daily_bills=(DAILY_BILLS, "avg_check"),
    tenures=(f"FROM ({MANAGER_TENURE}) JOIN ({RESTAURANTS}) USING (cafe_name)", "NULL"),
    restaurants=(RESTAURANTS, "NULL"),
    managers=(MANAGERS, "NULL"),
    top_three_by_type=(TOP_THREE_BY_TYPE, "avg_check"),
    yearly_change=(YEARLY_CHANGE, "year_avg"),
    manager_turnover=(MANAGER_TURNOVER, "cnt"),
    largest_menu=(LARGEST_MENU, "cnt"),
    priciest_pizza=(PRICIEST_PIZZA, "price"),
    closest_pair=(
        f"SELECT cafe_type FROM ({SITES}) GROUP BY cafe_type HAVING count(*) > 1 LIMIT 1",
        "NULL",
    ),
    district_extremes=(DISTRICT_EXTREMES, "cnt"),
)

VENUE_REACH = """
    WITH RECURSIVE moves AS (
        SELECT DISTINCT lag(cafe_name) OVER (PARTITION BY manager_phone ORDER BY report_date, report_id) AS source,
               cafe_name AS target
        FROM cafe_sales_raw WHERE cafe_name IS NOT NULL AND manager_phone IS NOT NULL AND report_date IS NOT NULL),
    reached(cafe_name, hops, seed_name) USING KEY (cafe_name) AS (
        SELECT DISTINCT cafe_name, 0, cafe_name FROM cafe_sales_raw WHERE cafe_name IS NOT NULL AND avg_check < 0
        UNION ALL
        SELECT target, min(hops) + 1, min(seed_name) FROM reached JOIN moves ON source = cafe_name
        WHERE target NOT IN (SELECT cafe_name FROM recurring.reached) GROUP BY target)
    FROM reached"""

# The rows of all four tables, each with its natural key and the values that an incremental load can update.
_CURATED_ROWS = f"""{_WITH_MENUS},
    spans AS (
        SELECT cafe_name, manager, min(report_date) AS date_begin, max(report_date) AS date_end FROM cafe_sales_raw
        WHERE report_date IS NOT NULL GROUP BY ALL)
    SELECT *, (table_name, cafe_name, cafe_type, longitude, latitude, menu, manager_phone, report_date) AS identity,
           (IF(table_name = 'managers', manager, NULL), date_begin, date_end, avg_check) AS content
    FROM (
        SELECT 'restaurants' AS table_name, * FROM restaurants
        UNION ALL BY NAME SELECT 'managers' AS table_name, * FROM managers
        UNION ALL BY NAME
        SELECT 'tenures' AS table_name, * FROM restaurants JOIN spans USING (cafe_name) JOIN managers USING (manager)
        UNION ALL BY NAME SELECT 'daily_bills' AS table_name, * FROM restaurants JOIN bills USING (cafe_name))"""

REVISED_ROWS = f"""
    WITH first_delivery AS (FROM cafe_sales_raw WHERE received_at < TIMESTAMP '2024-01-01'),
    earlier AS (SELECT identity, content FROM ({_CURATED_ROWS.replace("cafe_sales_raw", "first_delivery")}))
    SELECT table_name,
           CASE WHEN earlier.identity IS NULL THEN 'added'
                WHEN earlier.content IS DISTINCT FROM later.content THEN 'changed' ELSE 'same' END AS status,
           cafe_name, cafe_type, longitude, latitude, manager, manager_phone, date_begin, date_end,
           report_date AS sales_date, avg_check
    FROM ({_CURATED_ROWS}) AS later LEFT JOIN earlier ON earlier.identity IS NOT DISTINCT FROM later.identity"""
