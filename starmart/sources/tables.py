"""Reading and writing Parquet tables.

Tables are folders of Parquet files. Writes either replace a table or append to
it; appended surrogate keys continue after the largest existing key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import STAR_TABLES, Star
from starmart.operators.keys import materialize, number_repeated_rows
from starmart.operators.quality import conform_schema

INPUT_PARTITIONS_CONF = "starmart.input.partitions"

SPLIT_CONF = "spark.sql.files.maxPartitionBytes"
SPLIT_BYTES = "8m"
SHUFFLE_PARTS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``; a single ``.parquet`` file or folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def use_small_splits(spark: SparkSession) -> None:
    """Let each task read at most 8 MB of stored rows, unless the session sets a size itself.

    Order rows repeat their names, so they unfold to more than ten times their stored
    size. Tasks that sort or group them before a shuffle hold that much in memory.
    """
    spark.conf.set(SPLIT_CONF, spark.conf.get(SPLIT_CONF, SPLIT_BYTES))


def shuffle_in_small_parts(df: DataFrame) -> DataFrame:
    """Let the session shuffle into at least as many parts as ``df``, a table as read, has splits.

    With a fixed number of parts, the rows that one task sorts or groups would grow with the table.
    Adaptive execution puts small neighbouring parts together again.
    """
    conf = df.sparkSession.conf
    parts = int(conf.get(SHUFFLE_PARTS_CONF, None) or conf.get("spark.sql.shuffle.partitions"))
    splits = df.rdd.getNumPartitions()
    if splits > parts:
        conf.set(SHUFFLE_PARTS_CONF, str(splits))
    return df


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows out to as many tasks as ``starmart.input.partitions`` says; unset, return ``df``.

    Only for small inputs stored as one or two unsplittable blocks, whose parsing
    would else run in as many tasks. Large inputs arrive in enough splits, and
    dealing them out would shuffle every column for nothing.
    """
    partitions = int(df.sparkSession.conf.get(INPUT_PARTITIONS_CONF, "0"))
    return df.repartition(partitions) if partitions else df


def read_star(spark: SparkSession, folder: str, prefix: str = "") -> Star:
    """Read the six star tables, named ``<prefix><table>``, from a folder."""
    return Star(**{name: read_table(spark, folder, prefix + name) for name in STAR_TABLES})


def scan_table(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    limit: int | None = None,
    order_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """A table whole, or chosen columns of its first ``limit`` rows.

    ``order_by`` makes the limit repeatable; without it the rows are whichever
    the scan meets first. An ordered limit plans as a top-k, not a full sort.
    """
    out = df.select(*columns) if columns else df
    if order_by:
        out = out.orderBy(*order_by)
    if limit is not None:
        out = out.limit(limit)
    return out


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Like ``write_table``, but ``df`` may read the table at ``path`` itself.

    The new rows are checkpointed before the old ones go, so a failed write loses nothing.
    """
    return write_table(materialize(df), path)


def rows_to_append(df: DataFrame, existing: DataFrame, id_col: str | None = None) -> DataFrame:
    """``df`` in the schema of ``existing``, with keys in ``id_col`` that continue after its largest one.

    Keys follow the order of the other columns.
    """
    if id_col is None:
        return conform_schema(df, existing.schema)
    order = [c for c in existing.columns if c != id_col]
    largest = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_max"))
    sort = [F.col(c).asc_nulls_first() for c in order]
    return conform_schema(number_repeated_rows(df.select(*order), id_col, sort, offset=largest), existing.schema)


def append_table(df: DataFrame, path: str, id_col: str | None = None) -> DataFrame:
    """Append rows to the table at ``path`` as ``rows_to_append`` makes them; doing so twice adds them twice."""
    spark = df.sparkSession
    rows_to_append(df, spark.read.parquet(path), id_col).write.mode("append").parquet(path)
    return spark.read.parquet(path)
