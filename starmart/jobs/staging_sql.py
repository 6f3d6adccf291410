"""Independent check SQL (DuckDB) for the staging jobs, over ``order_rows``."""

from __future__ import annotations

from starmart.jobs.sql_support import key

TEN = "state, city, order_date, restaurant_name, location, category, dish_name, price_inr, rating, rating_count"
TEXT = ["state", "city", "restaurant_name", "location", "category", "dish_name"]


def parsed_date(col: str = "order_date") -> str:
    """Day-month-year text as a date; NULL unless it is a real day in that exact shape."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%d-%m-%Y') AS DATE) END"
    )


def converted(source: str = "order_rows") -> str:
    """The ten columns of ``source`` with the order date converted."""
    return (
        f"SELECT state, city, {parsed_date()} AS order_date, restaurant_name, location, category, "
        f"dish_name, price_inr, rating, rating_count FROM {source}"
    )


def groups(source_sql: str) -> str:
    """Groups of equal rows of ``source_sql``: one spelling per text column and ``cnt``."""
    shown = ", ".join(f"min({c}) AS {c}" if c in TEXT else c for c in TEN.split(", "))
    by = ", ".join(key(c) if c in TEXT else c for c in TEN.split(", "))
    return f"SELECT {shown}, CAST(count(*) AS BIGINT) AS cnt FROM ({source_sql}) GROUP BY {by}"


CONVERT_ORDER_DATE_SQL = converted()

CHECK_DATE_CONVERSION_SQL = f"""
SELECT order_date, {parsed_date()} AS order_date_new FROM order_rows
ORDER BY order_date NULLS FIRST LIMIT 10
"""

LOAD_CSV_SQL = f"SELECT {TEN} FROM order_rows"
WRITE_TABLE_SQL = CONVERT_ORDER_DATE_SQL

_ORDER_TEN = ", ".join(f"{c} NULLS FIRST" for c in TEN.split(", "))

PREVIEW_STAGING_SQL = f"SELECT {TEN} FROM order_rows ORDER BY {_ORDER_TEN} LIMIT 10"

NULL_PROFILE_SQL = f"""
SELECT CAST(count_if(state IS NULL) AS BIGINT) AS null_state,
       CAST(count_if(city IS NULL) AS BIGINT) AS null_city,
       CAST(count_if(restaurant_name IS NULL) AS BIGINT) AS null_restaurant,
       CAST(count_if(location IS NULL) AS BIGINT) AS null_location,
       CAST(count_if(category IS NULL) AS BIGINT) AS null_category,
       CAST(count_if(dish_name IS NULL) AS BIGINT) AS null_dish,
       CAST(count_if(price_inr IS NULL) AS BIGINT) AS null_price,
       CAST(count_if(rating IS NULL) AS BIGINT) AS null_rating,
       CAST(count_if(rating_count IS NULL) AS BIGINT) AS null_count,
       CAST(count_if(order_date IS NULL) AS BIGINT) AS null_date
FROM ({converted()})
"""

FIND_BLANK_ROWS_SQL = f"SELECT * FROM ({converted()}) WHERE " + " OR ".join(f"{c} = ''" for c in TEXT)
FIND_BLANK_ROWS_TRIMMED_SQL = f"SELECT * FROM ({converted()}) WHERE " + " OR ".join(
    f"trim({c}, ' ') = ''" for c in TEXT
)

FIND_DUPLICATES_SQL = f"SELECT * FROM ({groups(converted())}) WHERE cnt > 1"

SURPLUS_DUPLICATES_SQL = f"""
SELECT {TEN}, CAST(unnest(range(2, cnt + 1)) AS INTEGER) AS cnt
FROM ({groups(converted())}) WHERE cnt > 1
"""

CLEAN_STAGING_SQL = f"SELECT {TEN} FROM ({groups(converted())})"

FIND_INVALID_DATES_SQL = f"SELECT {TEN} FROM order_rows WHERE order_date IS NOT NULL AND ({parsed_date()}) IS NULL"

STAGING_QUALITY_REPORT_SQL = f"""
WITH s AS (
  SELECT CAST(count(*) AS BIGINT) AS rows,
         CAST(count_if(order_date IS NOT NULL AND ({parsed_date()}) IS NULL) AS BIGINT) AS invalid_dates,
         CAST(count_if({" OR ".join(f"coalesce({c} = '', false)" for c in TEXT)}) AS BIGINT) AS blank_rows
  FROM order_rows
), g AS (
  SELECT CAST(count_if(cnt > 1) AS BIGINT) AS duplicate_groups,
         CAST(coalesce(sum(cnt - 1), 0) AS BIGINT) AS surplus_rows,
         CAST(count(*) AS BIGINT) AS clean_rows
  FROM ({groups(converted())})
)
SELECT rows, invalid_dates, blank_rows, duplicate_groups, surplus_rows, clean_rows FROM s, g
"""

ADD_SURROGATE_KEY_SQL = f"SELECT {TEN}, CAST(row_number() OVER (ORDER BY {_ORDER_TEN}) AS BIGINT) AS row_key FROM order_rows"
