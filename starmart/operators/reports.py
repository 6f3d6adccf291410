"""Business reports over the star.

An order is a fact row and revenue is the sum of its non-NULL prices. Reports
that group by a dimension attribute first aggregate the fact table by the
dimension's integer key (a hash aggregation combined map-side, so the shuffle
carries one row per key per task however large or skewed the fact table), then
join that small result to the dimension and regroup by the attribute. Facts
whose key has no dimension row drop out at the join. Text attributes group under
the case- and accent-insensitive key and show their binary-smallest spelling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import day_name, key_name, ratio, spend_bucket, text_key
from starmart.model import DIM_CATEGORY, DIM_DISH, DIM_LOCATION, DIM_RESTAURANT, Star
from starmart.operators.dimensions import calendar_days
from starmart.schemas import FACT_RATING_TYPE, REVENUE_TYPE

PCT_TYPE = "decimal(10,2)"


# --- building blocks ---------------------------------------------------------


def totals_by_key(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Orders, revenue and rating sums per fact key; unused measures are pruned."""
    return facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price_inr").alias("revenue"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
    )


def _sum_totals() -> list[Column]:
    return [
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rating_n").alias("rating_n"),
    ]


def totals_by_attribute(
    facts: DataFrame,
    dim: DataFrame,
    id_col: str,
    attributes: Sequence[str],
    text: bool = True,
) -> DataFrame:
    """Totals per dimension attribute group, via a pre-aggregation on ``id_col``.

    Returns the attributes (one spelling per group), ``orders``, ``revenue``,
    ``rating_sum`` and ``rating_n``.
    """
    per_id = totals_by_key(facts, [id_col])
    joined = per_id.join(dim.select(id_col, *attributes), id_col)
    if not text:
        return joined.groupBy(*attributes).agg(*_sum_totals())
    grouped = joined.groupBy(*[text_key(a).alias(key_name(a)) for a in attributes]).agg(
        *[F.min(a).alias(a) for a in attributes], *_sum_totals()
    )
    return grouped.drop(*[key_name(a) for a in attributes])


def revenue_col(col: str = "revenue") -> Column:
    return F.col(col).cast(REVENUE_TYPE).alias("revenue")


def avg_rating_col() -> Column:
    return ratio("rating_sum", "rating_n", 2, FACT_RATING_TYPE).alias("avg_rating")


def top_k(df: DataFrame, by: str, k: int, name_cols: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``by``; ties broken by name, NULL first.

    Plans as a top-k (each task keeps its best ``k``), never a full sort.
    """
    order = [F.col(by).desc()] + [F.col(c).asc_nulls_first() for c in name_cols]
    return df.orderBy(*order).limit(k)


def growth_pct(current: Column, previous: Column, result_type: str = PCT_TYPE) -> Column:
    """``100 * (current - previous) / previous`` rounded to 2 places; NULL without a previous."""
    return ratio((current - previous) * F.lit(100), previous, 2, result_type)


def period_growth(
    totals: DataFrame,
    order_cols: Sequence[str],
    restart_cols: Sequence[str] = (),
    label_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous_month`` (the previous period with orders) and ``pct``.

    ``restart_cols`` makes the look-back restart within each value (each year).
    A period with a NULL in a restart or order column is not earlier or later than
    any other: it has no previous period and is never one. ``label_cols`` are order
    columns that only name a period (the month's name): a period without a name has
    a previous one, but is not one for others. The input has one row per period; with no restart the
    window runs in one task over those few rows (twelve per year).
    """
    placed = named = F.lit(True)
    for c in [*restart_cols, *order_cols]:
        named = named & F.col(c).isNotNull()
        if c not in label_cols:
            placed = placed & F.col(c).isNotNull()
    earlier = Window.partitionBy(*restart_cols, "_placed").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.when(F.col("_placed"), F.last(F.when(named, F.col("total_orders")), ignorenulls=True).over(earlier))
    return (
        totals.withColumn("_placed", placed)
        .withColumn("previous_month", prev)
        .withColumn("pct", growth_pct(F.col("total_orders"), F.col("previous_month")))
        .drop("_placed")
    )


# --- headline KPIs -----------------------------------------------------------


def by_order_word(facts: DataFrame, *measures: Column) -> DataFrame:
    """One row per 64 neighbouring order ids: ``_orders``, a bit for each id seen, and ``measures``.

    Order ids are 64-bit integers. Stored in order, 64 of them leave a task as one row; far apart,
    each takes one row, as with a plain distinct count. NULL ids share a row without bits.
    """
    order_id = F.col("order_id").cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), order_id.bitwiseAND(F.lit(63)).cast("int"))
    return facts.groupBy(F.shiftright(order_id, 6).alias("_word")).agg(F.bit_or(bit).alias("_orders"), *measures)


def _distinct_orders() -> Column:
    return F.coalesce(F.sum(F.bit_count("_orders")), F.lit(0)).cast("long").alias("total_orders")


def total_orders(facts: DataFrame) -> DataFrame:
    """Exact number of distinct order ids; NULL does not count."""
    return by_order_word(facts).agg(_distinct_orders())


def _total_revenue_text(total: Column) -> Column:
    return F.concat(ratio(total, F.lit(1_000_000), 0).cast("string"), F.lit(" Million"))


def _avg_price_text(total: Column, n: Column) -> Column:
    return F.concat(ratio(total, n, 2).cast("string"), F.lit(" Rupees"))


def _avg_rating_text(total: Column, n: Column) -> Column:
    return ratio(total, n, 2).cast("string")


def total_revenue(facts: DataFrame) -> DataFrame:
    """Revenue in whole millions as text, such as ``22 Million``."""
    return facts.agg(_total_revenue_text(F.sum("price_inr")).alias("total_revenue"))


def avg_dish_price(facts: DataFrame) -> DataFrame:
    """Mean price as text with two decimals, such as ``262.12 Rupees``."""
    return facts.agg(_avg_price_text(F.sum("price_inr"), F.count("price_inr")).alias("avg_dish_price"))


def avg_rating(facts: DataFrame) -> DataFrame:
    """Mean rating, not weighted by rating count, as text such as ``3.70``."""
    return facts.agg(_avg_rating_text(F.sum("rating"), F.count("rating")).alias("avg_rating"))


def kpi_summary(facts: DataFrame) -> DataFrame:
    """The four headline KPIs in one row, from one scan."""
    words = by_order_word(
        facts, F.sum("price_inr").alias("_price"), F.count("price_inr").alias("_prices"),
        F.sum("rating").alias("_rating"), F.count("rating").alias("_ratings"),
    )
    price, prices, rating, ratings = (F.sum(c) for c in ("_price", "_prices", "_rating", "_ratings"))
    return words.agg(
        _distinct_orders(),
        _total_revenue_text(price).alias("total_revenue"),
        _avg_price_text(price, prices).alias("avg_dish_price"),
        _avg_rating_text(rating, ratings).alias("avg_rating"),
    )


# --- date reports ------------------------------------------------------------


def _date_totals(star: Star, attributes: Sequence[str]) -> DataFrame:
    return totals_by_attribute(star.fact_orders, star.dim_date, "date_id", attributes, text=False)


def monthly_trend(star: Star, continuous: bool = False) -> DataFrame:
    """Orders and revenue per month with month-on-month order growth.

    By default the look-back restarts each year; ``continuous`` carries it
    across years.
    """
    totals = _date_totals(star, ["year", "month", "month_name"]).select(
        "year", "month", "month_name", F.col("orders").alias("total_orders"), revenue_col()
    )
    out = period_growth(totals, ["year", "month", "month_name"], () if continuous else ["year"],
                        label_cols=["month_name"])
    return out.orderBy("year", "month", "month_name")


def monthly_additions(facts: DataFrame, added: DataFrame, dates: DataFrame) -> DataFrame:
    """Orders and revenue per calendar month of all ``facts``, and the part that ``added`` has in them.

    ``added`` holds those of the facts that are new. Facts without a date drop out.
    """
    calendar = dates.where("full_date IS NOT NULL").select(
        "date_id", F.year("full_date").alias("year"), F.month("full_date").alias("month"))

    def per_month(rows: DataFrame, orders: str, revenue: str) -> DataFrame:
        totals = totals_by_attribute(rows, calendar, "date_id", ["year", "month"], text=False)
        return totals.select("year", "month", F.col("orders").alias(orders), F.col("revenue").cast(REVENUE_TYPE).alias(revenue))

    months = per_month(facts, "total_orders", "revenue").join(
        per_month(added, "added_orders", "added_revenue"), ["year", "month"], "left")
    return months.fillna(0, ["added_orders"])


def quarterly_trend(star: Star, continuous: bool = False) -> DataFrame:
    """Orders and revenue per quarter with quarter-on-quarter order growth."""
    totals = _date_totals(star, ["year", "quarter"]).select(
        "year", "quarter", F.col("orders").alias("total_orders"), revenue_col()
    )
    out = period_growth(totals, ["year", "quarter"], () if continuous else ["year"])
    return out.orderBy("year", "quarter")


def yearly_trend(star: Star, continuous: bool = False) -> DataFrame:
    """Orders and revenue per year.

    As the original report words it, the look-back is partitioned by year, so
    ``previous_month`` and ``pct`` are always NULL; ``continuous`` gives real
    year-on-year growth.
    """
    totals = _date_totals(star, ["year"]).select("year", F.col("orders").alias("total_orders"), revenue_col())
    out = period_growth(totals, ["year"], () if continuous else ["year"])
    return out.orderBy("year")


def day_of_week_pattern(star: Star) -> DataFrame:
    """Orders and revenue per weekday, Sunday = 1."""
    per_day = totals_by_key(star.fact_orders, ["date_id"]).join(
        star.dim_date.select("date_id", "full_date"), "date_id"
    )
    return (
        per_day.groupBy(
            F.dayofweek("full_date").alias("day_of_week"), day_name("full_date").alias("day")
        )
        .agg(F.sum("orders").alias("total_orders"), F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))
        .orderBy("day_of_week")
    )


def daily_trend(star: Star) -> DataFrame:
    """Orders and revenue of every calendar day between the first and last day with orders.

    ``avg_orders_7d`` is the mean of a day and the six before it; the first six days
    have none. Days without orders count as zero.
    """
    per_day = _date_totals(star, ["full_date"]).where("full_date is not null").select(
        "full_date", F.col("orders").alias("total_orders"), revenue_col())
    days = calendar_days(per_day, "full_date").join(per_day, "full_date", "left").fillna(0, ["total_orders", "revenue"])
    # One row per calendar day: the window over all of them is one small task.
    week = Window.partitionBy(F.lit(0)).orderBy("full_date").rowsBetween(-6, 0)
    mean = F.when(F.count("*").over(week) == 7, ratio(F.sum("total_orders").over(week), F.lit(7), 2, "decimal(12,2)"))
    return days.select("full_date", "total_orders", revenue_col(), mean.alias("avg_orders_7d")).orderBy("full_date")


# --- location, restaurant, category and dish reports -------------------------


def state_revenue_share(star: Star) -> DataFrame:
    """Revenue per state and its share of the revenue of all facts, orphans included."""
    per_location = totals_by_key(star.fact_orders, ["location_id"])
    # One row: the grand total, taken from the same per-key aggregation.
    grand = per_location.agg(F.sum("revenue").alias("_all"))
    joined = per_location.join(star.dim_location.select("location_id", "state"), "location_id")
    states = joined.groupBy(text_key("state").alias("_k")).agg(
        F.min("state").alias("state"), F.sum("revenue").alias("revenue")
    )
    return (
        states.crossJoin(F.broadcast(grand))
        .select(
            "state",
            revenue_col(),
            ratio(F.col("revenue") * F.lit(100), F.col("_all"), 2, "decimal(5,2)").alias("pct_cont"),
        )
        .orderBy(F.col("pct_cont").desc_nulls_last(), F.col("state").asc_nulls_first())
    )


def location_drilldown(star: Star) -> DataFrame:
    """Orders and revenue in total, per state, per city and per area, as rows of one table.

    ``level`` is ``all``, ``state``, ``city`` or ``location``; names below a row's level
    are NULL. Facts are first added up per location, so the levels are built from
    rows of the dimension's size.
    """
    names = DIM_LOCATION.natural_key
    joined = totals_by_key(star.fact_orders, ["location_id"]).join(star.dim_location, "location_id")
    # The grouping id has one bit for each name left out, the last name in the lowest bit.
    levels = joined.rollup(*[text_key(c).alias(key_name(c)) for c in names]).agg(
        F.grouping_id().alias("_left_out"), *[F.min(c).alias(c) for c in names],
        F.sum("orders").alias("total_orders"), F.sum("revenue").alias("revenue"))
    left_out = F.col("_left_out")
    level = F.when(left_out == 0, "location").when(left_out == 1, "city").when(left_out == 3, "state").otherwise("all")
    shown = [F.when(left_out < bound, F.col(c)).alias(c) for c, bound in zip(names, (7, 3, 1))]
    return levels.select(level.alias("level"), *shown, "total_orders", revenue_col())


def top_cities(star: Star, k: int = 10) -> DataFrame:
    """Cities with most orders; same-named cities of different states merge."""
    t = totals_by_attribute(star.fact_orders, star.dim_location, DIM_LOCATION.id_col, ["city"])
    return top_k(t.select("city", F.col("orders").alias("order_cnt")), "order_cnt", k, ["city"])


def top_restaurants(star: Star, k: int = 10) -> DataFrame:
    """Restaurants with most orders; a name loaded under two ids is one group."""
    t = totals_by_attribute(star.fact_orders, star.dim_restaurant, DIM_RESTAURANT.id_col, ["restaurant_name"])
    return top_k(
        t.select("restaurant_name", F.col("orders").alias("order_cnt")), "order_cnt", k, ["restaurant_name"]
    )


def top_categories(star: Star, k: int = 10) -> DataFrame:
    """Categories with most orders."""
    t = totals_by_attribute(star.fact_orders, star.dim_category, DIM_CATEGORY.id_col, ["category"])
    return top_k(t.select("category", F.col("orders").alias("order_cnt")), "order_cnt", k, ["category"])


def top_dishes(star: Star, k: int = 10) -> DataFrame:
    """Most ordered dishes with their mean rating."""
    t = totals_by_attribute(star.fact_orders, star.dim_dish, DIM_DISH.id_col, ["dish_name"])
    return top_k(
        t.select("dish_name", F.col("orders").alias("order_cnt"), avg_rating_col()),
        "order_cnt",
        k,
        ["dish_name"],
    )


def cuisine_performance(star: Star) -> DataFrame:
    """Orders and mean rating per category (cuisine)."""
    t = totals_by_attribute(star.fact_orders, star.dim_category, DIM_CATEGORY.id_col, ["category"])
    return t.select("category", F.col("orders").alias("order_cnt"), avg_rating_col()).orderBy(
        F.col("order_cnt").desc(), F.col("category").asc_nulls_first()
    )


def top_restaurants_per_category(star: Star, n: int = 3) -> DataFrame:
    """Restaurants with the ``n`` highest order counts per category, all ties kept.

    The rank has no tie-breaker, so a category can return more than ``n`` rows.
    The window runs over per-(category, restaurant) totals, not over facts.
    """
    per_pair = totals_by_key(star.fact_orders, ["category_id", "restaurant_id"])
    joined = per_pair.join(star.dim_category.select("category_id", "category"), "category_id").join(
        star.dim_restaurant.select("restaurant_id", "restaurant_name"), "restaurant_id"
    )
    pairs = joined.groupBy(
        text_key("category").alias("_kc"), text_key("restaurant_name").alias("_kr")
    ).agg(
        F.min("category").alias("category"),
        F.min("restaurant_name").alias("restaurant_name"),
        F.sum("orders").alias("orders"),
    )
    w = Window.partitionBy("_kc").orderBy(F.col("orders").desc())
    ranked = pairs.withColumn("rnk", F.dense_rank().over(w))
    return ranked.filter(F.col("rnk") <= n).select("category", "restaurant_name", "orders", "rnk")


# --- distributions -----------------------------------------------------------


def rating_distribution(facts: DataFrame) -> DataFrame:
    """Rows per exact rating value (NULL is a group), commonest first."""
    return (
        facts.groupBy("rating")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("cnt").desc(), F.col("rating").asc_nulls_first())
    )


def rating_bands(facts: DataFrame) -> DataFrame:
    """Orders per whole-star rating band (1 to 5; below 1 is band 0, NULL its own row) and share.

    The share is a whole-number percentage of all orders.
    """
    r = F.col("rating")
    band = F.when(r < 1, F.lit(0)).otherwise(F.least(F.floor(r), F.lit(5))).cast("int")
    per_band = facts.groupBy(band.alias("rating_band")).agg(F.count(F.lit(1)).alias("orders"))
    # At most seven rows: the window over all of them is one small task.
    total = F.sum("orders").over(Window.partitionBy())
    return per_band.select(
        "rating_band", "orders", ratio(F.col("orders") * F.lit(100), total, 0, "int").alias("pct")
    ).orderBy(F.col("rating_band").asc_nulls_first())


def price_bucket(facts: DataFrame, contiguous: bool = False) -> DataFrame:
    """Each order with its customer spend bucket."""
    return facts.select("order_id", "price_inr", spend_bucket("price_inr", contiguous).alias("customer_spend"))


def spend_distribution(facts: DataFrame, contiguous: bool = False) -> DataFrame:
    """Orders per spend bucket, the grand total and a whole-number percentage.

    Rows sort by label, descending. The percentages need not sum to 100.
    """
    buckets = facts.groupBy(spend_bucket("price_inr", contiguous).alias("customer_spend")).agg(
        F.count(F.lit(1)).alias("total_orders")
    )
    # At most six rows: the window over all of them is one small task.
    total = F.sum("total_orders").over(Window.partitionBy())
    return (
        buckets.withColumn("total", total)
        .withColumn("pct", ratio(F.col("total_orders") * F.lit(100), F.col("total"), 0, "int"))
        .orderBy(F.col("customer_spend").desc_nulls_last())
    )
