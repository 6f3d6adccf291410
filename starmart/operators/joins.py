"""Joins that broadcast a side only after checking its size, and treat very common keys apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import materialize

BROADCAST_ROWS_CONF = "starmart.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int | None = None) -> DataFrame:
    """Join, broadcasting ``small`` when it has at most ``max_rows`` rows.

    Counting runs a job, so ``small`` should be a stored or checkpointed table.
    Above the limit the join is left to the planner (sort-merge, with adaptive
    skew splitting for hot keys).
    """
    limit = broadcast_limit(small) if max_rows is None else max_rows
    if small.count() <= limit:
        small = F.broadcast(small)
    return big.join(small, on, how)


# Keys that a join treats apart, and so the rows of the table that it broadcasts for them.
HOT_KEYS = 1000


def join_members(
    rows: DataFrame, members: DataFrame, on: Sequence[str], max_rows: int | None = None, hot_keys: int = HOT_KEYS
) -> DataFrame:
    """Inner join of ``rows`` to a stored table with one row per key, however common a key is.

    ``members`` is broadcast when it has at most ``max_rows`` rows. If it is larger, only
    the members of the ``hot_keys`` most common keys are, and the rows of these stay where
    they are; the other rows are shuffled by key. ``rows`` is then read three times.
    """
    if members.count() <= (broadcast_limit(members) if max_rows is None else max_rows):
        return rows.join(F.broadcast(members), on)
    common = rows.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows")).orderBy(F.desc("_rows"), *on).limit(hot_keys)
    hot = materialize(members.join(F.broadcast(common.select(*on)), on, "left_semi"))
    rest = rows.join(F.broadcast(hot.select(*on)), on, "left_anti").join(members, on)
    return rows.join(F.broadcast(hot), on).unionByName(rest)
