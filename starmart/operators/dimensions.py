"""Dimensions built from clean order rows, and the fact table that points at them.

A text dimension has one member per distinct natural key (text compared
ignoring case and accents); NULL and blank text are members too. The date
dimension has one member per observed, non-NULL day. Members are keyed 1..N in
natural key order, so the same clean rows always give the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import key_name, month_name, sunday_week, text_key
from starmart.model import (
    DIM_CATEGORY,
    DIM_DATE,
    DIM_DISH,
    DIM_LOCATION,
    DIM_RESTAURANT,
    TEXT_DIMENSIONS,
    DimensionSpec,
    Star,
)
from starmart.operators.joins import join_members, join_small
from starmart.operators.keys import add_surrogate_key
from starmart.schemas import FACT_COLUMNS, FACT_RATING_TYPE


def each_once(values: DataFrame) -> DataFrame:
    """Distinct rows of ``values``, combined within each task first.

    The count keeps Spark from leaving this step out below a minimum, which would then sort all
    rows instead of the few different ones.
    """
    return values.groupBy(*values.columns).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 0").drop("_rows")


def distinct_members(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Distinct natural keys of ``df`` under the text rule, one spelling each."""
    return each_once(df.select(*columns)).groupBy(*[text_key(c).alias(key_name(c)) for c in columns]).agg(
        *[F.min(c).alias(c) for c in columns]
    ).select(*columns)


def all_members(clean: DataFrame) -> DataFrame:
    """Members of all five dimensions from one pass over the clean rows.

    Each row gives one value per dimension. Equal spellings are combined within each task;
    only the different ones are folded and grouped by dimension and natural key.
    Returns ``dimension``, ``full_date`` (set for dates only) and ``parts``, the natural key
    of a text member.
    """
    width = max(len(spec.natural_key) for spec in TEXT_DIMENSIONS)

    def value(spec: DimensionSpec):
        names = [] if spec is DIM_DATE else [*spec.natural_key]
        date = F.col("order_date") if spec is DIM_DATE else F.lit(None)
        text = lambda columns, i: (F.col(columns[i]) if i < len(columns) else F.lit(None)).cast("string")
        return F.struct(F.lit(spec.name).alias("dimension"), date.cast("date").alias("full_date"),
                        *[text(names, i).alias(f"v{i}") for i in range(width)])

    spellings = each_once(clean.select(F.inline(F.array(*[value(spec) for spec in (DIM_DATE, *TEXT_DIMENSIONS)]))))
    members = spellings.groupBy("dimension", "full_date", *[text_key(f"v{i}").alias(f"k{i}") for i in range(width)]).agg(
        *[F.min(f"v{i}").alias(f"v{i}") for i in range(width)])
    return members.select("dimension", "full_date", F.array(*[f"v{i}" for i in range(width)]).alias("parts"))


def key_members(members: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One dimension from ``all_members``, keyed 1..N in natural key order; dates leave out NULL."""
    own = members.where(F.col("dimension") == spec.name)
    if spec.name == DIM_DATE.name:
        rows = date_attributes(own.where("full_date is not null"))
    else:
        rows = own.select(*[F.get("parts", F.lit(i)).alias(c) for i, c in enumerate(spec.natural_key)])
    return add_surrogate_key(rows, spec.id_col, list(spec.natural_key))


def build_dimension(clean: DataFrame, spec: DimensionSpec) -> DataFrame:
    """A text dimension: distinct natural keys with surrogate keys 1..N."""
    members = distinct_members(clean, spec.natural_key)
    return add_surrogate_key(members, spec.id_col, list(spec.natural_key))


def date_attributes(dates: DataFrame, col: str = "full_date") -> DataFrame:
    """Calendar attributes of a column of dates."""
    d = F.col(col)
    return dates.select(
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.dayofmonth(d).alias("day"),
        sunday_week(d).alias("week"),
    )


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per observed non-NULL order date, with its calendar attributes."""
    days = clean.select(F.col("order_date").alias("full_date")).filter(F.col("full_date").isNotNull()).distinct()
    return add_surrogate_key(date_attributes(days), DIM_DATE.id_col, ["full_date"])


def calendar_days(df: DataFrame, col: str) -> DataFrame:
    """``full_date``: every calendar day from the smallest to the largest ``col``; none without a date."""
    span = df.agg(F.min(col).alias("first"), F.max(col).alias("last")).where("first is not null")
    return span.select(F.explode(F.sequence("first", "last")).alias("full_date"))


def dim_date_calendar(clean: DataFrame) -> DataFrame:
    """One row per calendar day of the observed span, days without orders included.

    Keys count the days from the first one, so they need no sort.
    """
    days = calendar_days(clean, "order_date")
    first = Window.partitionBy(F.lit(0))  # one row per calendar day
    keyed = date_attributes(days).withColumn(
        "date_id", F.date_diff("full_date", F.min("full_date").over(first)).cast("long") + 1)
    return keyed.select("date_id", "full_date", "year", "month", "month_name", "quarter", "day", "week")


def dim_location(clean: DataFrame) -> DataFrame:
    return build_dimension(clean, DIM_LOCATION)


def dim_restaurant(clean: DataFrame) -> DataFrame:
    return build_dimension(clean, DIM_RESTAURANT)


def dim_category(clean: DataFrame) -> DataFrame:
    return build_dimension(clean, DIM_CATEGORY)


def dim_dish(clean: DataFrame) -> DataFrame:
    return build_dimension(clean, DIM_DISH)


FACT_NATURAL_COLUMNS = ["order_date", "state", "city", "location", "restaurant_name", "category", "dish_name"]


def resolve_members(clean: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Swap natural keys for surrogate keys through five inner equi-joins.

    Rows with a NULL natural key match no member and drop out; blank text
    matches its blank member. Each dimension is broadcast when its row count is
    within the broadcast limit; otherwise the hottest names are joined apart. The result carries
    the ids and the measures only: names would make up most of what is sorted and stored.
    """
    rows = clean.filter(
        F.greatest(*[F.col(c).isNull().cast("int") for c in FACT_NATURAL_COLUMNS]) == 0
    )
    rows = rows.select(
        "order_date", "price_inr", "rating", "rating_count",
        *[text_key(c).alias(key_name(c)) for c in ("state", "city", "location", "restaurant_name", "category", "dish_name")],
    )
    date_dim = dims["dim_date"].select("date_id", F.col("full_date").alias("order_date"))
    rows = join_small(rows, date_dim, "order_date")
    for spec in TEXT_DIMENSIONS:
        keys = [key_name(c) for c in spec.natural_key]
        dim = dims[spec.name].select(
            spec.id_col, *[text_key(c).alias(key_name(c)) for c in spec.natural_key]
        )
        rows = join_members(rows, dim, keys)
    return rows.select(
        "date_id", "price_inr", F.col("rating").cast(FACT_RATING_TYPE).alias("rating"), "rating_count",
        *[spec.id_col for spec in TEXT_DIMENSIONS])


def build_fact(clean: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact table: ids and measures, keyed 1..N by ``order_id``.

    ``order_id`` follows the eight other fact columns in schema order, so a
    re-run on the same input assigns the same keys.
    """
    order = [c for c in FACT_COLUMNS if c != "order_id"]
    return add_surrogate_key(resolve_members(clean, dims), "order_id", order).select(*FACT_COLUMNS)


def with_member_names(star: Star) -> DataFrame:
    """Facts with the natural values of their members beside the ids."""
    rows = star.fact_orders
    for spec in (DIM_DATE, *TEXT_DIMENSIONS):
        rows = join_small(rows, star.dimension(spec).select(spec.id_col, *spec.natural_key), spec.id_col)
    return rows


def denormalize(star: Star) -> DataFrame:
    """The fact table joined to all five dimensions, each key once.

    Facts whose key has no dimension row drop out.
    """
    out = star.fact_orders
    for spec in (DIM_DATE, DIM_LOCATION, DIM_RESTAURANT, DIM_CATEGORY, DIM_DISH):
        out = join_small(out, star.dimension(spec), spec.id_col)
    return out.select(
        "order_id", "date_id", "full_date", "year", "month", "month_name", "quarter", "day", "week",
        "price_inr", "rating", "rating_count",
        "location_id", "state", "city", "location",
        "restaurant_id", "restaurant_name",
        "category_id", "category",
        "dish_id", "dish_name",
    )
