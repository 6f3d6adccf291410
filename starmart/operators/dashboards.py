"""Stored summaries that dashboards read in place of the facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import key_name, ratio, text_key
from starmart.model import Star
from starmart.operators.joins import join_small
from starmart.operators.keys import add_surrogate_key, materialize
from starmart.operators.reports import avg_rating_col, revenue_col, totals_by_key

CUBE_COLUMNS = ("year", "state", "category")


def _with_places(members: DataFrame, id_col: str, column: str) -> tuple[DataFrame, DataFrame]:
    """Members with their text key and the place of their spelling in binary order; the spelling at each place."""
    place = f"_{column}"
    places = materialize(add_surrogate_key(members.select(column).distinct(), place, [column]))
    spelled = places.select(place, F.col(column).alias("_spelling"))
    placed = members.join(F.broadcast(spelled), F.col(column).eqNullSafe(F.col("_spelling")))
    return placed.select(id_col, place, text_key(column).alias(key_name(column))), places


def _first_ids(restaurants: DataFrame) -> DataFrame:
    """``_restaurant``: the smallest id of each restaurant's name, ignoring case and accents; NULL without a name."""
    names = restaurants.select("restaurant_id", text_key("restaurant_name").alias("_name"))
    firsts = names.groupBy("_name").agg(F.min("restaurant_id").alias("_restaurant"))
    return materialize(names.join(firsts, "_name", "left").drop("_name"))


def sales_cube(star: Star) -> DataFrame:
    """Orders, revenue, mean rating and active restaurants for every subtotal of year, state and category.

    ``level`` names the columns that a row is grouped by (``year,state``; ``all`` for none);
    the others are NULL. A restaurant name counts once in each group, whatever ids it has, so
    subtotals of ``restaurants`` are not sums. Facts without a row in one of the four
    dimensions drop out. The facts shrink to one row per group and restaurant
    within each task before anything is shuffled. Names stand as numbers until the end, as
    Spark would sort all rows to find the smallest of several texts.
    """
    facts = star.fact_orders.select("date_id", "location_id", "category_id", "restaurant_id", "price_inr", "rating")
    state, category = key_name("state"), key_name("category")
    locations, states = _with_places(star.dim_location, "location_id", "state")
    categories, category_names = _with_places(star.dim_category, "category_id", "category")
    facts = join_small(facts, star.dim_date.select("date_id", "year"), "date_id")
    facts = join_small(facts, locations, "location_id")
    facts = join_small(facts, categories, "category_id")
    totals = totals_by_key(facts, ["year", "_state", state, "_category", category, "restaurant_id"])
    cube = join_small(totals, _first_ids(star.dim_restaurant), "restaurant_id").cube("year", state, category).agg(
        F.sum("orders").alias("total_orders"), F.sum("revenue").alias("revenue"),
        F.sum("rating_sum").alias("rating_sum"), F.sum("rating_n").alias("rating_n"),
        F.min("_state").alias("_state"), F.min("_category").alias("_category"),
        F.count_distinct("_restaurant").alias("restaurants"),
        *[F.grouping(key).alias(f"_all_{c}") for c, key in zip(CUBE_COLUMNS, ("year", state, category))],
    ).drop(state, category)
    cube = cube.join(F.broadcast(states), "_state").join(F.broadcast(category_names), "_category")

    def grouped(column: str, value: Column) -> Column:
        return F.when(F.col(f"_all_{column}") == 0, value)

    named = F.concat_ws(",", *[grouped(c, F.lit(c)) for c in CUBE_COLUMNS])
    return cube.select(
        F.when(named == "", "all").otherwise(named).alias("level"),
        *[grouped(c, F.col(c)).alias(c) for c in CUBE_COLUMNS],
        "total_orders", revenue_col(), avg_rating_col(), "restaurants",
    )


def restaurant_retention(star: Star) -> DataFrame:
    """How many restaurants of each starting month have orders in each month since.

    A restaurant is a name, ignoring case and accents, and starts in the first month that it has an
    order in. Every month up to the last one with orders has a row, also without active restaurants.
    Facts without a date or a name drop out.
    """
    months = star.dim_date.where("full_date IS NOT NULL").select(
        "date_id", (F.year("full_date") * 12 + F.month("full_date") - 1).alias("_month"))
    names = star.dim_restaurant.where("restaurant_name IS NOT NULL").select(
        "restaurant_id", text_key("restaurant_name").alias("_name"))
    active = join_small(star.fact_orders.select("date_id", "restaurant_id"), months, "date_id")
    active = join_small(active.select("_month", "restaurant_id").distinct(), names, "restaurant_id")
    # A set holds at most one number for each month of the calendar.
    per_name = active.groupBy("_name").agg(F.collect_set("_month").alias("_months"))
    counts = per_name.select(F.array_min("_months").alias("_cohort"), F.explode("_months").alias("_month")).groupBy(
        "_cohort", "_month").agg(F.count(F.lit(1)).alias("_active"))
    # From here on there is one row for each pair of months.
    by_month = counts.groupBy("_cohort").agg(F.map_from_entries(F.collect_list(F.struct("_month", "_active"))).alias("_by_month"))
    last = counts.agg(F.max("_month").alias("_last"))
    rows = by_month.join(F.broadcast(last)).select(
        "_cohort", "_by_month", F.explode(F.sequence("_cohort", "_last")).alias("_month"))
    size, now = F.col("_by_month")[F.col("_cohort")], F.coalesce(F.col("_by_month")[F.col("_month")], F.lit(0))
    return rows.select(
        F.make_date(F.floor(F.col("_cohort") / 12).cast("int"), F.col("_cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("_month") - F.col("_cohort")).alias("months_since"), size.alias("restaurants"), now.cast("long").alias("active"),
    ).withColumn("active_pct", ratio(F.col("active") * 100, "restaurants", 2, "decimal(5,2)"))
