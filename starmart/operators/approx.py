"""Cheap estimates for dashboards: distinct orders, heavy-hitter dishes, price quantiles.

Each runs in bounded memory per task and combines partial results before the
shuffle: HyperLogLog++ registers for the distinct count, per-key counts for the
heavy hitters and Greenwald-Khanna summaries for the quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import text_key
from starmart.model import DIM_CATEGORY, DIM_DISH, Star
from starmart.operators.joins import join_small
from starmart.operators.reports import totals_by_attribute

# Relative standard deviation of the distinct-count sketch: 0.5 % (2^16 registers).
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile summaries: relative rank error 1 / 10000.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
_LOWER_BY = (0.0, *(2.0**-k for k in range(2, 8)))


def approx_total_orders(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct order ids."""
    return facts.agg(F.approx_count_distinct("order_id", rsd).cast("double").alias("total_orders_estimate"))


def frequent_dishes(star: Star, share: float = 0.01) -> DataFrame:
    """Dish name groups taking at least ``share`` of the joined orders, with their counts.

    Orders are first counted per dish id (one hash-map entry per dish in each
    task, combined map-side), so the counts are exact and memory is bounded by
    the dimension, not by the facts. The grand total comes from the same
    per-dish counts.
    """
    per_name = totals_by_attribute(star.fact_orders, star.dim_dish, DIM_DISH.id_col, ["dish_name"])
    counts = per_name.select("dish_name", F.col("orders").alias("order_cnt_estimate"))
    # One row: the number of joined orders.
    total = counts.agg(F.sum("order_cnt_estimate").alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("order_cnt_estimate") >= F.col("_total") * F.lit(share))
        .select("dish_name", F.col("order_cnt_estimate").cast("long").alias("order_cnt_estimate"))
        .orderBy(F.col("order_cnt_estimate").desc(), F.col("dish_name").asc_nulls_first())
    )


def price_quantiles(star: Star, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of price per category group.

    Each value is an actual price of the group. A summary answers a fraction ``f`` with
    the price of rank ``ceil(f * n)``, which in small groups may be one above the
    nearest rank. So it is also asked for fractions a little lower, by halving steps:
    for every ``n`` up to 128 one of them is between half a rank and a whole rank lower.
    The answer whose rank is nearest to ``q * n`` is kept.
    """
    dim = star.dim_category.select(DIM_CATEGORY.id_col, "category")
    joined = join_small(star.fact_orders.select(DIM_CATEGORY.id_col, "price_inr"), dim, DIM_CATEGORY.id_col)
    fractions = [q - step for q in QUANTILES for step in _LOWER_BY]
    grouped = joined.groupBy(text_key("category").alias("_k")).agg(
        F.min("category").alias("category"),
        F.count("price_inr").alias("_n"),
        F.percentile_approx("price_inr", fractions, accuracy).alias("_q"),
    )
    n = F.col("_n")

    def pick(i: int, q: float):
        asked = range(i * len(_LOWER_BY), (i + 1) * len(_LOWER_BY))
        distance = lambda k: F.abs(100 * F.ceil(F.lit(fractions[k]) * n) - round(100 * q) * n)
        return F.array_min(F.array(*[F.struct(distance(k).alias("distance"), F.col("_q")[k].alias("price")) for k in asked]))["price"]

    names = ["p50", "p90", "p99"]
    return grouped.select("category", *[pick(i, q).alias(names[i]) for i, q in enumerate(QUANTILES)])
