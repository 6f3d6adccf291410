"""Jobs that write tables: cleaning, building and refreshing the warehouse.

Each job writes to a folder given by the caller, a new one for each run, and running
it twice on the same input writes the same tables. Dimensions are
written before the facts that point at them, and the fact join reads the
stored dimensions, whose row counts decide whether they are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model import DIMENSIONS, FACT_TABLE, STAR_TABLES, Star
from starmart.functions import key_name, text_key
from starmart.operators import dimensions as dims_ops
from starmart.operators.keys import materialize
from starmart.operators.quality import (
    conform_schema,
    convert_date_column,
    dedup_distinct,
    equal_row_groups,
    find_blank_rows,
    null_profile,
    row_counts,
)
from starmart.schemas import BUSINESS_COLUMNS, CLEAN, TEXT_COLUMNS
from starmart.sources.feed import loaded_rows, parse_lines, rejected_lines
from starmart.session import run_concurrently
from starmart.sources.tables import read_star, table_path, write_table


def _writer(df: DataFrame, path: str) -> Callable[[], None]:
    return lambda: df.write.mode("overwrite").parquet(path)


@dataclass
class CleanResult:
    clean: DataFrame
    null_profile: DataFrame
    blank_rows: DataFrame
    duplicates: DataFrame


CLEAN_TABLES = ("clean", "null_profile", "blank_rows", "duplicate_groups")


def clean_staging(staging_text: DataFrame, folder: str) -> CleanResult:
    """Convert dates, remove repeated rows and report NULLs, blanks and duplicates.

    Writes the tables ``clean``, ``null_profile``, ``blank_rows`` and ``duplicate_groups`` in
    ``folder`` and returns them read back. The staging rows are read once and nothing is
    cached: ``clean`` keeps in ``cnt`` how many staging rows each of its rows stands for,
    from which the reports follow. Equal rows agree in their NULLs and blanks.
    """
    converted = convert_date_column(staging_text.select(*BUSINESS_COLUMNS))
    stored = write_table(equal_row_groups(converted), table_path(folder, "clean"))
    reports = {
        "null_profile": null_profile(stored, weight="cnt"),
        "blank_rows": find_blank_rows(stored),
        "duplicate_groups": stored.filter(F.col("cnt") > 1),
    }
    back = run_concurrently({
        name: (lambda df=df, name=name: write_table(df, table_path(folder, name))) for name, df in reports.items()})
    return CleanResult(stored.select(*BUSINESS_COLUMNS), back["null_profile"], back["blank_rows"], back["duplicate_groups"])


def build_star(clean: DataFrame, folder: str) -> tuple[Star, DataFrame]:
    """Build and store the five dimensions, then the fact table, in ``folder``.

    Returns the stored star and its facts with natural values beside ids and measures.
    """
    spark = clean.sparkSession
    members = materialize(dims_ops.all_members(clean))
    # Each dimension is a few small jobs over its members; build them side by side.
    run_concurrently({
        spec.name: (lambda spec=spec: _writer(dims_ops.key_members(members, spec), table_path(folder, spec.name))())
        for spec in DIMENSIONS
    })
    stored = {name: spark.read.parquet(table_path(folder, name)) for name in STAR_TABLES if name != FACT_TABLE}
    write_table(dims_ops.build_fact(clean, stored), table_path(folder, FACT_TABLE))
    star = read_star(spark, folder)
    return star, dims_ops.with_member_names(star)


@dataclass
class FeedLoad:
    staging: DataFrame
    quarantine: DataFrame


def parsed_folders(folder: str) -> dict[str, str]:
    """Where ``ingest_feed`` puts the rows of each table: the two parts of one stored table."""
    path = table_path(folder, "parsed_lines")
    return {"staging": f"{path}/loaded=true", "quarantine": f"{path}/loaded=false"}


def ingest_feed(lines: DataFrame, folder: str) -> FeedLoad:
    """Parse feed lines and store them once, loaded rows apart from rejected lines."""
    parsed = parse_lines(lines)
    parsed = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))  # only rejected lines are needed as text
    parsed.withColumn("loaded", F.col("reason").isNull()).write.partitionBy("loaded").parquet(table_path(folder, "parsed_lines"))
    parts, spark = parsed_folders(folder), lines.sparkSession
    for part in parts.values():
        # A file without rows, so that a part without any can be read too.
        spark.createDataFrame([], parsed.schema).coalesce(1).write.mode("append").parquet(part)
    return FeedLoad(loaded_rows(spark.read.parquet(parts["staging"])), rejected_lines(spark.read.parquet(parts["quarantine"])))


@dataclass
class Refresh:
    load: FeedLoad
    clean: CleanResult
    star: Star
    facts_wide: DataFrame

    def row_counts(self) -> DataFrame:
        """``table_name, row_count`` of every written table."""
        return row_counts({"staging": self.load.staging, "quarantine": self.load.quarantine, "clean": self.clean.clean,
                           **self.star.tables()})


def refresh_warehouse(lines: DataFrame, folder: str) -> Refresh:
    """Load the feed, clean it, and rebuild and store the star, replacing earlier outputs."""
    load = ingest_feed(lines, folder)
    cleaned = clean_staging(load.staging, folder)
    star, facts_wide = build_star(cleaned.clean, f"{folder.rstrip('/')}/star")
    return Refresh(load, cleaned, star, facts_wide)


def missing_rows(new_rows: DataFrame, clean: DataFrame) -> DataFrame:
    """One row for each group of equal ``new_rows`` that the clean table lacks.

    ``new_rows`` has the ten columns with a real date. Equal rows follow the
    de-duplication rule (NULL equals NULL), so merging the same rows again adds nothing.
    """
    def keyed(df: DataFrame) -> DataFrame:
        return df.select(
            *BUSINESS_COLUMNS,
            *[text_key(c).alias(key_name(c)) if c in TEXT_COLUMNS else F.col(c).alias(key_name(c))
              for c in BUSINESS_COLUMNS],
        )

    incoming = keyed(dedup_distinct(conform_schema(new_rows, CLEAN)))
    present = keyed(clean).select(*[F.col(key_name(c)).alias(f"_e{key_name(c)}") for c in BUSINESS_COLUMNS])
    cond = [F.col(key_name(c)).eqNullSafe(F.col(f"_e{key_name(c)}")) for c in BUSINESS_COLUMNS]
    return incoming.join(present, cond, "left_anti").select(*BUSINESS_COLUMNS)


def merge_into_clean(new_rows: DataFrame, clean_path: str) -> DataFrame:
    """Append ``missing_rows`` to the clean table at ``clean_path`` and return it read back."""
    spark = new_rows.sparkSession
    materialize(missing_rows(new_rows, spark.read.parquet(clean_path))).write.mode("append").parquet(clean_path)
    return spark.read.parquet(clean_path)
