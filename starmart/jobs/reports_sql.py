"""Independent check SQL (DuckDB) for the report jobs, over the ``wh_`` tables."""

from __future__ import annotations

from starmart.jobs.sql_support import hundredths, key, paise, round_int

TOTAL_ORDERS_SQL = "SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders FROM wh_fact_orders"

_REVENUE_TEXT = f"CAST({round_int(paise('sum(price_inr)'), '100000000')} AS VARCHAR) || ' Million'"
_PRICE_TEXT = f"CAST({hundredths(round_int(paise('sum(price_inr)'), 'count(price_inr)'), 'DECIMAL(38,2)')} AS VARCHAR) || ' Rupees'"
_RATING_TEXT = f"CAST({hundredths(round_int(paise('sum(rating)'), 'count(rating)'), 'DECIMAL(38,2)')} AS VARCHAR)"

TOTAL_REVENUE_SQL = f"SELECT {_REVENUE_TEXT} AS total_revenue FROM wh_fact_orders"
AVG_DISH_PRICE_SQL = f"SELECT {_PRICE_TEXT} AS avg_dish_price FROM wh_fact_orders"
AVG_RATING_SQL = f"SELECT {_RATING_TEXT} AS avg_rating FROM wh_fact_orders"
KPI_SUMMARY_SQL = f"""
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       {_REVENUE_TEXT} AS total_revenue,
       {_PRICE_TEXT} AS avg_dish_price,
       {_RATING_TEXT} AS avg_rating
FROM wh_fact_orders
"""

_PCT = hundredths(round_int("10000 * (total_orders - previous_month)", "previous_month"), "DECIMAL(10,2)")


def _trend_sql(group_cols: list[str], partition: str | None) -> str:
    cols = ", ".join(f"d.{c}" for c in group_cols)
    order = ", ".join(group_cols)
    named = " AND ".join(f"{c} IS NOT NULL" for c in group_cols)
    placed = " AND ".join(f"{c} IS NOT NULL" for c in group_cols if c != "month_name")
    nulls_first = ", ".join(f"{c} NULLS FIRST" for c in group_cols)
    parts = f"{partition}, placed" if partition else "placed"
    over = f"PARTITION BY {parts} ORDER BY {nulls_first} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"""
WITH t AS (
  SELECT {cols}, CAST(count(*) AS BIGINT) AS total_orders,
         CAST(sum(f.price_inr) AS DECIMAL(20,2)) AS revenue
  FROM wh_fact_orders f JOIN wh_dim_date d ON f.date_id = d.date_id
  GROUP BY {cols}
), c AS (SELECT *, ({placed}) AS placed, CASE WHEN {named} THEN total_orders END AS named_orders FROM t
), g AS (
  SELECT *, CASE WHEN placed THEN CAST(last_value(named_orders IGNORE NULLS) OVER ({over}) AS BIGINT) END AS previous_month FROM c
)
SELECT {order}, total_orders, revenue, previous_month, {_PCT} AS pct FROM g ORDER BY {order}
"""


MONTHLY_TREND_SQL = _trend_sql(["year", "month", "month_name"], "year")
MONTHLY_TREND_CONTINUOUS_SQL = _trend_sql(["year", "month", "month_name"], None)
QUARTERLY_TREND_SQL = _trend_sql(["year", "quarter"], "year")
QUARTERLY_TREND_CONTINUOUS_SQL = _trend_sql(["year", "quarter"], None)
YEARLY_TREND_SQL = _trend_sql(["year"], "year")
YEARLY_TREND_CONTINUOUS_SQL = _trend_sql(["year"], None)

DAY_OF_WEEK_PATTERN_SQL = """
SELECT CAST(dayofweek(d.full_date) + 1 AS INTEGER) AS day_of_week, dayname(d.full_date) AS day,
       CAST(count(*) AS BIGINT) AS total_orders, CAST(sum(f.price_inr) AS DECIMAL(20,2)) AS revenue
FROM wh_fact_orders f JOIN wh_dim_date d ON f.date_id = d.date_id
GROUP BY 1, 2 ORDER BY 1
"""

STATE_REVENUE_SHARE_SQL = f"""
WITH s AS (
  SELECT min(l.state) AS state, sum(f.price_inr) AS revenue
  FROM wh_fact_orders f JOIN wh_dim_location l ON f.location_id = l.location_id
  GROUP BY {key('l.state')}
), t AS (SELECT sum(price_inr) AS total FROM wh_fact_orders)
SELECT state, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       {hundredths(round_int(f"10000 * {paise('revenue')}", paise('total')), 'DECIMAL(5,2)')} AS pct_cont
FROM s, t ORDER BY pct_cont DESC NULLS LAST, state NULLS FIRST
"""

RATING_DISTRIBUTION_SQL = """
SELECT rating, CAST(count(*) AS BIGINT) AS cnt FROM wh_fact_orders GROUP BY rating
ORDER BY cnt DESC, rating NULLS FIRST
"""

RATING_BANDS_SQL = f"""
WITH b AS (SELECT CAST(CASE WHEN rating < 1 THEN 0 ELSE least(floor(rating), 5) END AS INTEGER) AS rating_band,
                  CAST(count(*) AS BIGINT) AS orders FROM wh_fact_orders GROUP BY 1)
SELECT rating_band, orders, CAST({round_int('100 * orders', 'sum(orders) OVER ()')} AS INTEGER) AS pct
FROM b ORDER BY rating_band NULLS FIRST
"""

_AVG_RATING = hundredths(round_int(paise("sum(f.rating)"), "count(f.rating)"), "DECIMAL(4,2)")

CUISINE_PERFORMANCE_SQL = f"""
SELECT min(c.category) AS category, CAST(count(*) AS BIGINT) AS order_cnt, {_AVG_RATING} AS avg_rating
FROM wh_fact_orders f JOIN wh_dim_category c ON f.category_id = c.category_id
GROUP BY {key('c.category')} ORDER BY order_cnt DESC, category NULLS FIRST
"""

_BUCKET = """CASE WHEN price_inr < 100 THEN 'under 100'
  WHEN price_inr BETWEEN 100 AND 199 THEN '100-199'
  WHEN price_inr BETWEEN 200 AND 299 THEN '200-299'
  WHEN price_inr BETWEEN 300 AND 499 THEN '300-499' ELSE '500+' END"""

_BUCKET_CONTIGUOUS = """CASE WHEN price_inr IS NULL THEN NULL WHEN price_inr < 100 THEN 'under 100'
  WHEN price_inr < 200 THEN '100-199' WHEN price_inr < 300 THEN '200-299'
  WHEN price_inr < 500 THEN '300-499' ELSE '500+' END"""

PRICE_BUCKET_SQL = f"SELECT order_id, price_inr, {_BUCKET} AS customer_spend FROM wh_fact_orders"


def _spend_sql(bucket: str) -> str:
    return f"""
WITH b AS (SELECT {bucket} AS customer_spend, CAST(count(*) AS BIGINT) AS total_orders
           FROM wh_fact_orders GROUP BY 1)
SELECT customer_spend, total_orders, CAST(sum(total_orders) OVER () AS BIGINT) AS total,
       CAST({round_int('100 * total_orders', 'sum(total_orders) OVER ()')} AS INTEGER) AS pct
FROM b ORDER BY customer_spend DESC NULLS LAST
"""


SPEND_DISTRIBUTION_SQL = _spend_sql(_BUCKET)
SPEND_DISTRIBUTION_CONTIGUOUS_SQL = _spend_sql(_BUCKET_CONTIGUOUS)


def _top_sql(col: str, dim: str, id_col: str, extra: str = "") -> str:
    return f"""
SELECT min(d.{col}) AS {col}, CAST(count(*) AS BIGINT) AS order_cnt{extra}
FROM wh_fact_orders f JOIN {dim} d ON f.{id_col} = d.{id_col}
GROUP BY {key('d.' + col)} ORDER BY order_cnt DESC, {col} NULLS FIRST LIMIT 10
"""


TOP_CITIES_SQL = _top_sql("city", "wh_dim_location", "location_id")
TOP_RESTAURANTS_SQL = _top_sql("restaurant_name", "wh_dim_restaurant", "restaurant_id")
TOP_CATEGORIES_SQL = _top_sql("category", "wh_dim_category", "category_id")
TOP_DISHES_SQL = _top_sql("dish_name", "wh_dim_dish", "dish_id", f", {_AVG_RATING} AS avg_rating")

TOP_RESTAURANTS_PER_CATEGORY_SQL = f"""
WITH p AS (
  SELECT {key('c.category')} AS kc, min(c.category) AS category, min(r.restaurant_name) AS restaurant_name,
         CAST(count(*) AS BIGINT) AS orders
  FROM wh_fact_orders f
  JOIN wh_dim_category c ON f.category_id = c.category_id
  JOIN wh_dim_restaurant r ON f.restaurant_id = r.restaurant_id
  GROUP BY {key('c.category')}, {key('r.restaurant_name')}
), r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY kc ORDER BY orders DESC) AS INTEGER) AS rnk FROM p)
SELECT category, restaurant_name, orders, rnk FROM r WHERE rnk <= 3
"""

DENORMALIZE_STAR_SQL = """
SELECT f.order_id, f.date_id, d.full_date, d.year, d.month, d.month_name, d.quarter, d.day, d.week,
       f.price_inr, f.rating, f.rating_count, f.location_id, l.state, l.city, l.location,
       f.restaurant_id, r.restaurant_name, f.category_id, c.category, f.dish_id, di.dish_name
FROM wh_fact_orders f
JOIN wh_dim_date d ON f.date_id = d.date_id
JOIN wh_dim_location l ON f.location_id = l.location_id
JOIN wh_dim_restaurant r ON f.restaurant_id = r.restaurant_id
JOIN wh_dim_category c ON f.category_id = c.category_id
JOIN wh_dim_dish di ON f.dish_id = di.dish_id
"""

CONFORM_SCHEMA_SQL = f"""
SELECT state, city, full_date AS order_date, restaurant_name, location, category, dish_name, price_inr,
       CAST(rating AS FLOAT) AS rating, rating_count FROM ({DENORMALIZE_STAR_SQL})
"""

DAILY_TREND_SQL = f"""
WITH o AS (
  SELECT d.full_date, count(*) AS n, sum(f.price_inr) AS r
  FROM wh_fact_orders f JOIN wh_dim_date d ON f.date_id = d.date_id WHERE d.full_date IS NOT NULL GROUP BY 1
), c AS (
  SELECT CAST(unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY)) AS DATE) AS full_date FROM o
), t AS (
  SELECT c.full_date, CAST(coalesce(o.n, 0) AS BIGINT) AS total_orders, CAST(coalesce(o.r, 0) AS DECIMAL(20,2)) AS revenue
  FROM c LEFT JOIN o ON c.full_date = o.full_date
), w AS (
  SELECT *, sum(total_orders) OVER seven AS s, count(*) OVER seven AS days FROM t
  WINDOW seven AS (ORDER BY full_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT full_date, total_orders, revenue,
       CASE WHEN days = 7 THEN {hundredths(round_int('100 * s', '7'), 'DECIMAL(12,2)')} END AS avg_orders_7d FROM w
"""


def _location_level(level: str, names: list[str]) -> str:
    shown = ", ".join(f"min(l.{c}) AS {c}" if c in names else f"CAST(NULL AS VARCHAR) AS {c}" for c in ("state", "city", "location"))
    groups = ", ".join(key(f"l.{c}") for c in names)
    return f"""
SELECT '{level}' AS level, {shown}, CAST(count(*) AS BIGINT) AS total_orders, CAST(sum(f.price_inr) AS DECIMAL(20,2)) AS revenue
FROM wh_fact_orders f JOIN wh_dim_location l ON f.location_id = l.location_id
{f"GROUP BY {groups}" if names else "HAVING count(*) > 0"}
"""


LOCATION_DRILLDOWN_SQL = "UNION ALL".join(_location_level(level, names) for level, names in [
    ("all", []), ("state", ["state"]), ("city", ["state", "city"]), ("location", ["state", "city", "location"])])

_FK = [
    ("date_id", "wh_dim_date"),
    ("location_id", "wh_dim_location"),
    ("restaurant_id", "wh_dim_restaurant"),
    ("category_id", "wh_dim_category"),
    ("dish_id", "wh_dim_dish"),
]

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS foreign_key, CAST(count(*) AS BIGINT) AS orphan_rows FROM wh_fact_orders f "
    f"WHERE f.{k} IS NOT NULL AND f.{k} NOT IN (SELECT {k} FROM {t} WHERE {k} IS NOT NULL)"
    for k, t in _FK
)

_UNIQUE = [
    ("wh_dim_date", "date_id", "date_id"),
    ("wh_dim_date", "full_date", "full_date"),
    ("wh_dim_location", "location_id", "location_id"),
    ("wh_dim_location", "state,city,location", f"{key('state')}, {key('city')}, {key('location')}"),
    ("wh_dim_restaurant", "restaurant_id", "restaurant_id"),
    ("wh_dim_restaurant", "restaurant_name", key("restaurant_name")),
    ("wh_dim_category", "category_id", "category_id"),
    ("wh_dim_category", "category", key("category")),
    ("wh_dim_dish", "dish_id", "dish_id"),
    ("wh_dim_dish", "dish_name", key("dish_name")),
    ("wh_fact_orders", "order_id", "order_id"),
]

CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{name}' AS key_name, CAST(count(*) AS BIGINT) AS duplicate_keys, "
    f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows "
    f"FROM (SELECT count(*) AS n FROM {t} GROUP BY {expr} HAVING count(*) > 1)"
    for t, name, expr in _UNIQUE
)

_WH_TABLES = ["wh_dim_date", "wh_dim_location", "wh_dim_restaurant", "wh_dim_category", "wh_dim_dish", "wh_fact_orders"]

STAR_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ["order_rows", *_WH_TABLES]
)

STAR_AUDIT_SQL = f"""
WITH c AS ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n FROM {t}" for t in _WH_TABLES)}),
o AS ({CHECK_FOREIGN_KEYS_SQL}),
u AS ({CHECK_UNIQUE_KEYS_SQL})
SELECT 'row_count' AS "check", table_name, CAST(NULL AS VARCHAR) AS key_name, n AS value FROM c
UNION ALL SELECT 'orphan_rows', 'wh_fact_orders', foreign_key, orphan_rows FROM o
UNION ALL SELECT 'duplicate_keys', table_name, key_name, duplicate_keys FROM u
UNION ALL SELECT 'surplus_rows', table_name, key_name, surplus_rows FROM u
"""


SALES_CUBE_SQL = f"""
WITH t AS (
  SELECT d.year, l.state, c.category, {key("l.state")} AS ks, {key("c.category")} AS kc,
         {key("r.restaurant_name")} AS kr, f.price_inr, f.rating
  FROM wh_fact_orders f JOIN wh_dim_date d USING (date_id) JOIN wh_dim_location l USING (location_id)
  JOIN wh_dim_category c USING (category_id) JOIN wh_dim_restaurant r USING (restaurant_id)
), g AS (
  SELECT grouping(year) AS gy, grouping(ks) AS gs, grouping(kc) AS gc, year, min(state) AS state, min(category) AS category,
         CAST(count(*) AS BIGINT) AS total_orders, CAST(sum(price_inr) AS DECIMAL(20,2)) AS revenue,
         {hundredths(round_int(paise("sum(rating)"), "count(rating)"), "DECIMAL(4,2)")} AS avg_rating,
         CAST(count(DISTINCT kr) AS BIGINT) AS restaurants
  FROM t GROUP BY CUBE (year, ks, kc)
)
SELECT coalesce(nullif(concat_ws(',', CASE gy WHEN 0 THEN 'year' END, CASE gs WHEN 0 THEN 'state' END,
         CASE gc WHEN 0 THEN 'category' END), ''), 'all') AS level,
       year, CASE gs WHEN 0 THEN state END AS state, CASE gc WHEN 0 THEN category END AS category,
       total_orders, revenue, avg_rating, restaurants
FROM g
"""

RESTAURANT_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT {key("restaurant_name")} AS k, date_trunc('month', full_date) AS m
  FROM wh_fact_orders JOIN wh_dim_date USING (date_id) JOIN wh_dim_restaurant USING (restaurant_id)
  WHERE full_date IS NOT NULL AND restaurant_name IS NOT NULL
), c AS (SELECT k, min(m) AS cohort FROM a GROUP BY k),
s AS (SELECT cohort, count(*) AS restaurants FROM c GROUP BY cohort),
months AS (SELECT cohort, restaurants, unnest(generate_series(cohort, (SELECT max(m) FROM a), INTERVAL 1 MONTH)) AS m FROM s),
n AS (SELECT cohort, m, count(*) AS active FROM a JOIN c USING (k) GROUP BY ALL)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(datediff('month', cohort, m) AS INTEGER) AS months_since, restaurants,
       coalesce(active, 0) AS active, {hundredths(round_int("10000 * coalesce(active, 0)", "restaurants"), "DECIMAL(5,2)")} AS active_pct
FROM months LEFT JOIN n USING (cohort, m)
"""
