"""Running totals over any number of rows, without one task seeing a whole group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROWS_PER_RANGE = 4096


def add_running_total(rows: DataFrame, group: str, key: str, amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over earlier rows of the same ``group``, by ``key``.

    ``key`` must be a 64-bit hash, so equal ranges of it hold about equally many
    rows; each range is sorted by itself and starts from the sum of the ranges
    before it. Rows with equal keys follow in the order of their amounts. ``group``
    may not be null. ``rows`` is read three times, so store it if it is costly.
    """
    largest = rows.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    bits = max(1, math.ceil(math.log2(max(largest, 1) / _ROWS_PER_RANGE))) if largest > _ROWS_PER_RANGE else 1
    ranged = rows.withColumn("_range", F.shiftright(key, 64 - bits))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(group, "_range").agg(F.sum(amount).alias("_sum"))
        .select(group, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(group, "_range").orderBy(key, amount).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .join(starts, [group, "_range"])
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_range", "_within", "_start")
    )
