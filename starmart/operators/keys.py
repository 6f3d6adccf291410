"""Dense, repeatable surrogate keys.

A global ``row_number()`` window moves every row into one partition. Instead the
rows are range-partitioned and sorted on the declared order, each row records its
partition and its position within it, and that result is checkpointed to the
shared checkpoint folder so both passes below see the same rows in the same
places. A small per-partition count table (one row per partition) then gives
each partition its offset. Keys are 1..N in the declared order whatever the input
layout; equal rows take consecutive keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def add_surrogate_key(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str | Column],
    start: int = 1,
    offset: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start``, ``start + 1``, ... in ``order_by`` order.

    ``offset`` is an optional one-row DataFrame whose single column is added to
    every key (for example the largest key already in use). With an empty
    ``order_by`` the keys are dense but follow the stored layout.
    """
    order_cols = [_as_col(c) for c in order_by]
    # Range partitioning samples its input before the checkpoint reads it again:
    # keep the input for the second read rather than computing it twice.
    source = df.persist(StorageLevel.MEMORY_AND_DISK) if order_cols else df
    if order_cols:
        # Without an explicit count, adaptive execution coalesces neighbouring
        # ranges, so a small table does not become thousands of tiny files.
        spread = (
            source.repartitionByRange(num_partitions, *order_cols)
            if num_partitions
            else source.repartitionByRange(*order_cols)
        )
        ordered = spread.sortWithinPartitions(*order_cols)
    else:
        ordered = source
    try:
        tagged = materialize(
            ordered.select(
                "*",
                F.spark_partition_id().alias("_part"),
                F.monotonically_increasing_id().alias("_row"),
            )
        )
    finally:
        if order_cols:
            source.unpersist()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    position = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    key = F.col("_before") + position + F.lit(start)
    # One row per partition: the size of this table is bounded by the partition count.
    keyed = tagged.join(F.broadcast(offsets), "_part")
    if offset is not None:
        first = offset.columns[0]
        keyed = keyed.crossJoin(F.broadcast(offset.select(F.col(first).alias("_offset"))))
        key = key + F.col("_offset")
    return keyed.select(key.cast("long").alias(id_col), *df.columns)


# Keys that one task writes out for one group of equal rows.
KEYS_PER_TASK = 100_000


def number_repeated_rows(
    df: DataFrame, id_col: str, order_by: Sequence[str | Column], start: int = 1, offset: DataFrame | None = None
) -> DataFrame:
    """Like ``add_surrogate_key``, for rows that may stand there very often.

    Equal rows are counted first, which combines them before any shuffle, and only one of
    each is sorted. Sums of the counts give every group its first key. The rows are then
    written out from the counts, large groups in blocks by different tasks.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    numbered = add_surrogate_key(groups, "_place", order_by)
    # Places are dense, so blocks of them hold equally many groups.
    ranged = numbered.withColumn("_range", F.floor(F.col("_place") / KEYS_PER_TASK))
    sizes = ranged.groupBy("_range").agg(F.sum("_n").alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("_before") + F.coalesce(F.sum("_n").over(within), F.lit(0)) + F.lit(start)
    keyed = ranged.join(F.broadcast(starts), "_range")
    if offset is not None:
        keyed = keyed.crossJoin(F.broadcast(offset.select(F.col(offset.columns[0]).alias("_offset"))))
        first = first + F.col("_offset")
    firsts = materialize(keyed.select(first.cast("long").alias("_first"), "_n", *df.columns))
    few = firsts.where(F.col("_n") <= KEYS_PER_TASK)
    blocks = firsts.where(F.col("_n") > KEYS_PER_TASK).select(
        F.explode(F.sequence("_first", F.col("_first") + F.col("_n") - 1, F.lit(KEYS_PER_TASK))).alias("_from"),
        (F.col("_first") + F.col("_n")).alias("_end"), *df.columns)
    # A block is one short row until it is written out, so the number of tasks must not follow from its size.
    dealt = blocks.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_from").select(
        F.col("_from").alias("_first"), F.least(F.lit(KEYS_PER_TASK), F.col("_end") - F.col("_from")).alias("_n"), *df.columns)
    keys = F.explode(F.sequence("_first", F.col("_first") + F.col("_n") - 1))
    return few.unionByName(dealt).select(keys.alias(id_col), *df.columns)


def add_stored_position(df_with_metadata: DataFrame, id_col: str = "id") -> DataFrame:
    """Number rows 1..N in stored order: by file path, then row index within the file.

    ``df_with_metadata`` must carry ``_file`` and ``_row_index`` columns taken from a
    Parquet scan's hidden ``_metadata`` column. Needs no sort: each file's offset
    comes from a per-file row count.
    """
    files = df_with_metadata.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row per file.
    keyed = df_with_metadata.join(F.broadcast(offsets), "_file")
    key = (F.col("_before") + F.col("_row_index") + F.lit(1)).cast("long")
    cols = [c for c in df_with_metadata.columns if c not in ("_file", "_row_index")]
    return keyed.select(key.alias(id_col), *cols)
