"""Independent check SQL (DuckDB) for building the star and loading the feed."""

from __future__ import annotations

from starmart.jobs.sql_support import key
from starmart.jobs.reports_sql import CONFORM_SCHEMA_SQL
from starmart.jobs.staging_sql import ADD_SURROGATE_KEY_SQL, CLEAN_STAGING_SQL, CONVERT_ORDER_DATE_SQL, TEN, TEXT, groups, parsed_date

_CLEAN = f"({CLEAN_STAGING_SQL})"


def _text_dim(id_col: str, cols: list[str]) -> str:
    shown = ", ".join(f"min({c}) AS {c}" for c in cols)
    by = ", ".join(key(c) for c in cols)
    order = ", ".join(f"{c} NULLS FIRST" for c in cols)
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS {id_col}, *
FROM (SELECT {shown} FROM {_CLEAN} GROUP BY {by})
"""


BUILD_DIM_LOCATION_SQL = _text_dim("location_id", ["state", "city", "location"])
BUILD_DIM_RESTAURANT_SQL = _text_dim("restaurant_id", ["restaurant_name"])
BUILD_DIM_CATEGORY_SQL = _text_dim("category_id", ["category"])
BUILD_DIM_DISH_SQL = _text_dim("dish_id", ["dish_name"])

BUILD_DIM_DATE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY full_date) AS BIGINT) AS date_id, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       monthname(full_date) AS month_name, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(day(full_date) AS INTEGER) AS day, CAST(strftime(full_date, '%U') AS INTEGER) AS week
FROM (SELECT DISTINCT order_date AS full_date FROM {_CLEAN} WHERE order_date IS NOT NULL)
"""


DIM_DATE_CALENDAR_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY full_date) AS BIGINT) AS date_id, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       monthname(full_date) AS month_name, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(day(full_date) AS INTEGER) AS day, CAST(strftime(full_date, '%U') AS INTEGER) AS week
FROM (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS full_date FROM {_CLEAN})
"""


def star_view_sql(clean: str) -> str:
    """Facts of a clean row set with dense keys, as the star-building job returns them."""
    return f"""
WITH c AS (SELECT * FROM {clean}),
dd AS (SELECT row_number() OVER (ORDER BY full_date) AS date_id, full_date
       FROM (SELECT DISTINCT order_date AS full_date FROM c WHERE order_date IS NOT NULL)),
dl AS (SELECT row_number() OVER (ORDER BY state NULLS FIRST, city NULLS FIRST, location NULLS FIRST) AS location_id, *
       FROM (SELECT min(state) AS state, min(city) AS city, min(location) AS location, {key('state')} AS ks,
                    {key('city')} AS kc, {key('location')} AS kl FROM c GROUP BY ks, kc, kl)),
dr AS (SELECT row_number() OVER (ORDER BY restaurant_name NULLS FIRST) AS restaurant_id, *
       FROM (SELECT min(restaurant_name) AS restaurant_name, {key('restaurant_name')} AS k FROM c GROUP BY k)),
dc AS (SELECT row_number() OVER (ORDER BY category NULLS FIRST) AS category_id, *
       FROM (SELECT min(category) AS category, {key('category')} AS k FROM c GROUP BY k)),
dh AS (SELECT row_number() OVER (ORDER BY dish_name NULLS FIRST) AS dish_id, *
       FROM (SELECT min(dish_name) AS dish_name, {key('dish_name')} AS k FROM c GROUP BY k)),
f AS (
  SELECT dd.date_id, dd.full_date, dl.location_id, dl.state, dl.city, dl.location,
         dr.restaurant_id, dr.restaurant_name, dc.category_id, dc.category, dh.dish_id, dh.dish_name,
         c.price_inr, CAST(c.rating AS DECIMAL(4,2)) AS rating, c.rating_count
  FROM c
  JOIN dd ON c.order_date = dd.full_date
  JOIN dl ON {key('c.state')} = dl.ks AND {key('c.city')} = dl.kc AND {key('c.location')} = dl.kl
  JOIN dr ON {key('c.restaurant_name')} = dr.k
  JOIN dc ON {key('c.category')} = dc.k
  JOIN dh ON {key('c.dish_name')} = dh.k
)
SELECT CAST(row_number() OVER (ORDER BY date_id, price_inr NULLS FIRST, rating NULLS FIRST,
         rating_count NULLS FIRST, location_id, restaurant_id, category_id, dish_id) AS BIGINT) AS order_id,
       full_date, state, city, location, restaurant_name, category, dish_name, price_inr, rating, rating_count
FROM f
"""


BUILD_STAR_SQL = star_view_sql(_CLEAN)
MIGRATE_OLD_WAREHOUSE_SQL = star_view_sql(
    f"(SELECT {TEN} FROM ({groups(f'SELECT {TEN} FROM ({CONFORM_SCHEMA_SQL}) UNION ALL {CONVERT_ORDER_DATE_SQL}')}))")

# Feed parsing: commas outside double quotes become a unit separator, then split.
_NUMBERS = {
    "price_inr": ("[+-]?[0-9]+([.][0-9]{1,2})?", "DECIMAL(10,2)"),
    "rating": ("[+-]?[0-9]+([.][0-9]+)?", "FLOAT"),
    "rating_count": ("-?[0-9]+", "INTEGER"),
}
_COLUMNS = TEN.split(", ")


def _field(i: int) -> str:
    return f"f[{i + 1}]"


def _numeric_text(i: int) -> str:
    return f"(CASE WHEN {_field(i)} = '\\N' OR {_field(i)} = '' THEN NULL ELSE {_field(i)} END)"


def _valid(col: str) -> str:
    i = _COLUMNS.index(col)
    return f"({_numeric_text(i)} IS NULL OR regexp_full_match({_numeric_text(i)}, '{_NUMBERS[col][0]}'))"


_TYPED = ", ".join(
    f"CAST({_numeric_text(i)} AS {_NUMBERS[c][1]}) AS {c}" if c in _NUMBERS
    else f"(CASE WHEN {_field(i)} = '\\N' THEN NULL ELSE {_field(i)} END) AS {c}"
    for i, c in enumerate(_COLUMNS)
)

PARSED_FEED = f"""
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS body FROM feed_lines WHERE line_no > 1
), s AS (
  SELECT *, list_transform(
      string_split(regexp_replace(body, '((?:[^,"]|"[^"]*")*),', '\\1' || chr(31), 'g'), chr(31)),
      lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS f
  FROM l
), p AS (
  SELECT *, CASE WHEN body = '' THEN 'empty' WHEN len(f) <> 10 THEN 'field_count'
                 WHEN NOT ({_valid('price_inr')} AND {_valid('rating')} AND {_valid('rating_count')})
                 THEN 'bad_number' END AS reason
  FROM s
)
"""

_FILES = """
SELECT 'feed_files' AS table_name, * FROM feed_files UNION ALL SELECT 'resend_files', * FROM resend_files
"""
_DATA_LINES = """
SELECT 'feed_files' AS table_name, file_name, line_no, regexp_replace(line, '\\r$', '') AS body FROM feed_lines WHERE line_no > 1
UNION ALL SELECT 'resend_files', file_name, line_no, regexp_replace(line, '\\r$', '') FROM resend_lines WHERE line_no > 1
"""

FEED_RESEND_CHECK_SQL = f"""
WITH f AS ({_FILES}), l AS ({_DATA_LINES}),
t AS (SELECT table_name, file_name, list(DISTINCT struct_pack(line_no, body) ORDER BY struct_pack(line_no, body)) AS content
      FROM l GROUP BY ALL),
r AS (SELECT table_name, file_name, regexp_replace(file_name, '_resend[.]csv$', '.csv') AS original_name
      FROM f WHERE file_name LIKE '%\\_resend.csv' ESCAPE '\\')
SELECT r.*, CASE WHEN o.file_name IS NOT NULL THEN a.content IS NOT DISTINCT FROM b.content END AS same_lines
FROM r LEFT JOIN feed_files o ON o.file_name = r.original_name
LEFT JOIN t a ON a.table_name = r.table_name AND a.file_name = r.file_name
LEFT JOIN t b ON b.table_name = 'feed_files' AND b.file_name = r.original_name
"""

LOAD_LATEST_FILES_SQL = f"""
WITH files AS ({_FILES}), data_lines AS ({_DATA_LINES}),
counted AS (
  SELECT f.*, coalesce(n, 0) AS n, coalesce(n, 0) >= coalesce(declared_rows, 0) AS complete,
         regexp_replace(f.file_name, '_resend[.]csv$', '.csv') AS delivery
  FROM files f LEFT JOIN (SELECT table_name, file_name, count(*) AS n FROM data_lines WHERE body <> '' GROUP BY ALL) c
    ON c.table_name = f.table_name AND c.file_name = f.file_name
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY delivery ORDER BY complete DESC, CASE WHEN complete THEN 0 ELSE n END DESC,
    arrived_at DESC, file_name DESC, table_name DESC) AS place FROM counted
), chosen AS (SELECT table_name, file_name FROM ranked WHERE place = 1),
all_lines AS (
  SELECT l.* FROM feed_lines l JOIN chosen c ON c.table_name = 'feed_files' AND c.file_name = l.file_name
  UNION ALL SELECT l.* FROM resend_lines l JOIN chosen c ON c.table_name = 'resend_files' AND c.file_name = l.file_name
)
SELECT * FROM ({PARSED_FEED.replace("FROM feed_lines", "FROM all_lines")} SELECT file_name, line_no, {_TYPED} FROM p WHERE reason IS NULL)
"""

INGEST_FEED_FILES_SQL = f"{PARSED_FEED} SELECT file_name, line_no, {_TYPED} FROM p WHERE reason IS NULL"
QUARANTINE_BAD_LINES_SQL = f"{PARSED_FEED} SELECT file_name, line_no, line, reason FROM p WHERE reason IS NOT NULL"
RECONCILE_FEED_COUNTS_SQL = f"""{PARSED_FEED},
c AS (SELECT file_name, count_if(reason IS DISTINCT FROM 'empty') AS data_lines,
             count_if(reason IS NULL) AS loaded_rows FROM p GROUP BY file_name)
SELECT ff.file_name, ff.declared_rows, CAST(coalesce(c.data_lines, 0) AS BIGINT) AS data_lines,
       CAST(coalesce(c.loaded_rows, 0) AS BIGINT) AS loaded_rows,
       CASE WHEN ff.declared_rows IS NULL THEN 'undeclared'
            WHEN coalesce(c.data_lines, 0) = ff.declared_rows THEN 'match'
            WHEN coalesce(c.data_lines, 0) < ff.declared_rows THEN 'short' ELSE 'over' END AS status
FROM feed_files ff LEFT JOIN c ON ff.file_name = c.file_name
"""

# Columns that every fact has a value in.
_NEEDED = "order_date, state, city, location, restaurant_name, category, dish_name".split(", ")

# Every complete clean row becomes a new fact, so the batch's part can be counted without the members.
APPEND_AND_REPORT_SQL = f"""
WITH orders AS (
  SELECT full_date, price_inr, FALSE AS added FROM wh_fact_orders JOIN wh_dim_date USING (date_id) WHERE full_date IS NOT NULL
  UNION ALL SELECT order_date, price_inr, TRUE FROM {_CLEAN} WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _NEEDED)}
)
SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month, count(*) AS total_orders,
       CAST(sum(price_inr) AS DECIMAL(20,2)) AS revenue, count_if(added) AS added_orders,
       CAST(sum(price_inr) FILTER (added) AS DECIMAL(20,2)) AS added_revenue
FROM orders GROUP BY 1, 2
"""

# What equal rows have in common; every column is converted first.
_EQUAL = ", ".join(key(c) if c in TEXT else c for c in TEN.split(", "))
TRACE_FEED_LINES_SQL = f"""{PARSED_FEED},
typed AS (SELECT file_name, line_no, {_TYPED} FROM p WHERE reason IS NULL),
dated AS (SELECT * REPLACE ({parsed_date()} AS order_date) FROM typed),
ranked AS (
  SELECT d.file_name, d.line_no, {" AND ".join(f"d.{c} IS NOT NULL" for c in _NEEDED)} AS complete,
         first_value(d.file_name) OVER w AS kept_file, first_value(d.line_no) OVER w AS kept_line_no
  FROM dated d LEFT JOIN feed_files USING (file_name)
  WINDOW w AS (PARTITION BY {_EQUAL} ORDER BY arrived_at NULLS LAST, d.file_name, d.line_no)
)
SELECT file_name, line_no, CASE WHEN file_name <> kept_file OR line_no <> kept_line_no THEN 'repeated'
         WHEN complete THEN 'loaded' ELSE 'incomplete' END AS outcome, kept_file, kept_line_no FROM ranked
UNION ALL SELECT file_name, line_no, 'rejected', NULL, NULL FROM p WHERE reason IS NOT NULL
"""

_FEED_ROWS = f"({PARSED_FEED} SELECT {_TYPED} FROM p WHERE reason IS NULL)"
_FEED_CONVERTED = (
    f"SELECT state, city, {parsed_date()} AS order_date, restaurant_name, location, category, dish_name, "
    f"price_inr, rating, rating_count FROM {_FEED_ROWS}"
)

MERGE_FEED_INTO_CLEAN_SQL = f"""
SELECT {TEN} FROM ({groups(f"SELECT {TEN} FROM ({CLEAN_STAGING_SQL}) UNION ALL {_FEED_CONVERTED}")})
"""

STREAM_INGEST_FEED_SQL = INGEST_FEED_FILES_SQL
STREAM_DEDUP_ORDERS_SQL = f"SELECT {TEN} FROM ({groups(_FEED_CONVERTED)})"
STREAM_MONTHLY_ORDERS_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS total_orders, CAST(sum(price_inr) AS DECIMAL(20,2)) AS revenue
FROM ({_FEED_CONVERTED}) WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

_FEED_CLEAN = f"(SELECT {TEN} FROM ({groups(_FEED_CONVERTED)}))"
FEED_TO_MONTHLY_TREND_SQL = f"""
WITH s AS ({star_view_sql(_FEED_CLEAN)}),
t AS (SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
             monthname(full_date) AS month_name, CAST(count(*) AS BIGINT) AS total_orders,
             CAST(sum(price_inr) AS DECIMAL(20,2)) AS revenue FROM s GROUP BY 1, 2, 3),
g AS (SELECT *, CAST(lag(total_orders) OVER (PARTITION BY year ORDER BY month) AS BIGINT) AS previous_month FROM t)
SELECT year, month, month_name, total_orders, revenue, previous_month,
       CAST(CAST((CASE WHEN previous_month = 0 THEN NULL ELSE
         sign(10000 * (total_orders - previous_month)) *
         ((2 * abs(CAST(10000 * (total_orders - previous_month) AS HUGEINT)) + previous_month) // (2 * previous_month))
       END) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS pct
FROM g
"""

APPEND_TABLE_SQL = f"""
WITH s AS ({ADD_SURROGATE_KEY_SQL}), n AS ({ADD_SURROGATE_KEY_SQL.replace("order_rows", _FEED_ROWS)})
SELECT * FROM s UNION ALL SELECT {TEN}, row_key + (SELECT count(*) FROM s) FROM n
"""

LATE_FEED_ROWS_SQL = f"""
WITH r AS (SELECT file_name, {parsed_date()} AS order_date FROM ({PARSED_FEED} SELECT file_name, f[3] AS order_date FROM p WHERE reason IS NULL)),
c AS (SELECT r.file_name, CAST(count(*) AS BIGINT) AS loaded_rows,
             CAST(count_if(r.order_date < ff.business_date - INTERVAL 30 DAY) AS BIGINT) AS late_rows,
             CAST(count_if(r.order_date IS NULL) AS BIGINT) AS undated_rows, min(r.order_date) AS oldest_order_date
      FROM r JOIN feed_files ff ON r.file_name = ff.file_name GROUP BY r.file_name)
SELECT ff.file_name, ff.source, ff.business_date, coalesce(c.loaded_rows, 0) AS loaded_rows,
       coalesce(c.late_rows, 0) AS late_rows, coalesce(c.undated_rows, 0) AS undated_rows, c.oldest_order_date
FROM feed_files ff LEFT JOIN c ON ff.file_name = c.file_name
"""

REFRESH_WAREHOUSE_SQL = f"""
WITH p AS ({PARSED_FEED} SELECT * FROM p),
c AS ({groups(_FEED_CONVERTED)}),
f AS ({star_view_sql(_FEED_CLEAN)})
SELECT 'staging' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM p WHERE reason IS NULL
UNION ALL SELECT 'quarantine', CAST(count(*) AS BIGINT) FROM p WHERE reason IS NOT NULL
UNION ALL SELECT 'clean', CAST(count(*) AS BIGINT) FROM c
UNION ALL SELECT 'dim_date', CAST(count(DISTINCT order_date) AS BIGINT) FROM c
UNION ALL SELECT 'dim_location', CAST(count(*) AS BIGINT)
  FROM (SELECT DISTINCT {key('state')}, {key('city')}, {key('location')} FROM c)
UNION ALL SELECT 'dim_restaurant', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT {key('restaurant_name')} FROM c)
UNION ALL SELECT 'dim_category', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT {key('category')} FROM c)
UNION ALL SELECT 'dim_dish', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT {key('dish_name')} FROM c)
UNION ALL SELECT 'fact_orders', CAST(count(*) AS BIGINT) FROM f
"""


def _survivors(table: str, id_col: str, name_col: str) -> str:
    return (
        f"SELECT d.{id_col} AS id, s.survivor FROM {table} d JOIN "
        f"(SELECT {key(name_col)} AS k, min({id_col}) AS survivor FROM {table} GROUP BY {key(name_col)}) s "
        f"ON {key('d.' + name_col)} IS NOT DISTINCT FROM s.k"
    )


REPAIR_DOUBLE_LOADED_MEMBERS_SQL = f"""
WITH r AS ({_survivors('wh_dim_restaurant', 'restaurant_id', 'restaurant_name')}),
h AS ({_survivors('wh_dim_dish', 'dish_id', 'dish_name')}),
f AS (
  SELECT f.order_id, f.date_id, f.price_inr, f.rating, f.rating_count, f.location_id,
         coalesce(r.survivor, f.restaurant_id) AS restaurant_id, f.category_id,
         coalesce(h.survivor, f.dish_id) AS dish_id
  FROM wh_fact_orders f
  LEFT JOIN r ON f.restaurant_id = r.id
  LEFT JOIN h ON f.dish_id = h.id
)
SELECT min(order_id) AS order_id, date_id, price_inr, rating, rating_count, location_id, restaurant_id,
       category_id, dish_id
FROM f GROUP BY date_id, price_inr, rating, rating_count, location_id, restaurant_id, category_id, dish_id
"""
