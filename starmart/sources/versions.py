"""Stored tables with fixed names that are replaced as a whole.

A job writes its tables to a new folder first. Then one small file names the folders
of all of them as the newest version of the job's output. That file is the switch:
before it appears, readers see the last version; after it, all new tables at once. A job
that fails changes nothing, and running it again leaves one copy of each table.

A version can also add folders to those of the last one, which appends rows without
writing stored ones again. Earlier versions stay readable for queries that have begun;
``outdated_folders`` lists what can be deleted later.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import new_run_dir, output_root
from starmart.sources.tables import table_path

_SCHEMA = "version long, id string, tables map<string, array<string>>"


def _switch_folder(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}/versions"


def _versions(spark: SparkSession, name: str) -> DataFrame:
    """All versions of the output ``name``; none if it was never published."""
    try:
        return spark.read.schema(_SCHEMA).option("recursiveFileLookup", True).parquet(_switch_folder(spark, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _SCHEMA)


def _newest(spark: SparkSession, name: str) -> tuple[int, dict[str, list[str]]]:
    newest = _versions(spark, name).agg(F.max_by(F.struct("version", "tables"), F.struct("version", "id")).alias("newest")).first().newest
    return (newest.version, newest.tables) if newest else (0, {})


def published_tables(spark: SparkSession, name: str) -> dict[str, list[str]]:
    """The folders of each table in the newest version of the output ``name``; empty if there is none."""
    return _newest(spark, name)[1]


def publish(spark: SparkSession, name: str, tables: Mapping[str, Sequence[str]]) -> None:
    """Make ``tables``, whose rows are in the given folders, the newest version of the output ``name``.

    They replace all tables of the last version. Of two versions published at the same
    moment, one wins as a whole.
    """
    version, unique = _newest(spark, name)[0] + 1, uuid.uuid4().hex
    row = spark.createDataFrame([(version, unique, {table: list(folders) for table, folders in tables.items()})], _SCHEMA)
    row.coalesce(1).write.parquet(f"{_switch_folder(spark, name)}/{unique}")


def publish_folder(spark: SparkSession, name: str, folder: str, tables: Iterable[str]) -> None:
    """Publish the named tables that a job wrote to ``folder``."""
    publish(spark, name, {table: [table_path(folder, table)] for table in tables})


def publish_rows(spark: SparkSession, name: str, tables: Mapping[str, DataFrame], replace: bool = False) -> None:
    """Write each DataFrame to a new folder and publish these.

    The rows are added to those that the output ``name`` has, or with ``replace`` take the
    place of its whole tables; either way they may come from these same tables. Tables of the
    output that are not named stay as they are.
    """
    folder, published = new_run_dir(spark, name), published_tables(spark, name)
    for table, rows in tables.items():
        rows.write.parquet(table_path(folder, table))
        published[table] = [*([] if replace else published.get(table, [])), table_path(folder, table)]
    publish(spark, name, published)


def read_published(spark: SparkSession, name: str, table: str) -> DataFrame:
    """The newest version of ``table`` in the output ``name``."""
    folders = published_tables(spark, name).get(table)
    if not folders:
        raise ValueError(f"no table {table} was published under {name}")
    return spark.read.parquet(*folders)


def outdated_folders(spark: SparkSession, name: str) -> DataFrame:
    """``folder``: those that earlier versions of the output ``name`` hold and the newest one doesn't."""
    current = [folder for folders in published_tables(spark, name).values() for folder in folders]
    folders = _versions(spark, name).select(F.explode(F.flatten(F.map_values("tables"))).alias("folder")).distinct()
    return folders.where(~F.col("folder").isin(current))
