"""Schemas of the order records and the star.

The staging table holds ten business columns; the clean table has the same
columns with a real date. Surrogate keys are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import types as T

TEXT_COLUMNS = ["state", "city", "restaurant_name", "location", "category", "dish_name"]

BUSINESS_COLUMNS = [
    "state",
    "city",
    "order_date",
    "restaurant_name",
    "location",
    "category",
    "dish_name",
    "price_inr",
    "rating",
    "rating_count",
]

PRICE_TYPE = "decimal(10,2)"
FACT_RATING_TYPE = "decimal(4,2)"
REVENUE_TYPE = "decimal(20,2)"


def _business(date_type: T.DataType) -> list[T.StructField]:
    return [
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("order_date", date_type),
        T.StructField("restaurant_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("dish_name", T.StringType()),
        T.StructField("price_inr", T.DecimalType(10, 2)),
        T.StructField("rating", T.FloatType()),
        T.StructField("rating_count", T.IntegerType()),
    ]


STAGING = T.StructType(_business(T.StringType()))
CLEAN = T.StructType(_business(T.DateType()))

FEED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

FEED_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("business_date", T.DateType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("declared_rows", T.IntegerType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_id", T.LongType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
    ]
)

FACT_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("date_id", T.LongType()),
        T.StructField("price_inr", T.DecimalType(10, 2)),
        T.StructField("rating", T.DecimalType(4, 2)),
        T.StructField("rating_count", T.IntegerType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("dish_id", T.LongType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_ORDERS.fields]
