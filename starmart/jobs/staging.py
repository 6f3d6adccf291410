"""Jobs over the staging table (``order_rows``): conversion, checks and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import keys, quality
from starmart.plans import warehouse as plans
from starmart.schemas import BUSINESS_COLUMNS
from starmart.session import new_run_dir
from starmart.sources import csv_files, feed, tables, versions
from starmart.sources.csv_files import write_csv
from starmart.sources.tables import read_table, scan_table, shuffle_in_small_parts, spread, use_small_splits


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_splits(spark)
    return spread(shuffle_in_small_parts(read_table(spark, data_dir, "order_rows").select(*BUSINESS_COLUMNS)))


def converted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.convert_date_column(order_rows(spark, data_dir))


def convert_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return converted_rows(spark, data_dir)


def check_date_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_date_conversion(order_rows(spark, data_dir))


def preview_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    order = [F.col(c).asc_nulls_first() for c in BUSINESS_COLUMNS]
    return scan_table(order_rows(spark, data_dir), limit=10, order_by=order)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(converted_rows(spark, data_dir))


def find_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.find_blank_rows(converted_rows(spark, data_dir))


def find_blank_rows_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.find_blank_rows(converted_rows(spark, data_dir), trim=True)


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.find_duplicates(converted_rows(spark, data_dir))


def surplus_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.surplus_duplicates(converted_rows(spark, data_dir))


def find_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with an unparseable date, written to their own quarantine table."""
    invalid = quality.find_invalid_dates(order_rows(spark, data_dir))
    versions.publish_rows(spark, "find_invalid_dates", {"invalid_dates": invalid}, replace=True)
    return versions.read_published(spark, "find_invalid_dates", "invalid_dates")


def staging_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.staging_quality_summary(order_rows(spark, data_dir))


def add_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    order = [F.col(c).asc_nulls_first() for c in BUSINESS_COLUMNS]
    keyed = keys.number_repeated_rows(order_rows(spark, data_dir), "row_key", order)
    return keyed.select(*BUSINESS_COLUMNS, "row_key")


def load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staging rows to CSV files and load these again, value for value."""
    path = f"{new_run_dir(spark, 'load_csv')}/order_rows"
    write_csv(order_rows(spark, data_dir), path, escaped=True)
    return csv_files.load_csv(spark, path, escaped=True)


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the staging rows and replace them by a query over the stored table: the same rows with real dates."""
    output, table = "write_table", "order_rows"
    versions.publish_rows(spark, output, {table: order_rows(spark, data_dir)}, replace=True)
    converted = quality.convert_date_column(versions.read_published(spark, output, table))
    versions.publish_rows(spark, output, {table: converted}, replace=True)
    return versions.read_published(spark, output, table)


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's rows to the stored, keyed staging rows; keys go on after the largest."""
    output, table = "append_table", "order_rows"
    versions.publish_rows(spark, output, {table: add_surrogate_key(spark, data_dir)}, replace=True)
    delivered = feed.loaded_rows(feed.parse_lines(spread(read_table(spark, data_dir, "feed_lines"))))
    new = tables.rows_to_append(delivered.select(*BUSINESS_COLUMNS), versions.read_published(spark, output, table), "row_key")
    versions.publish_rows(spark, output, {table: new})
    return versions.read_published(spark, output, table)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each group's first stored row, with its stored position as ``id``."""
    use_small_splits(spark)
    raw = read_table(spark, data_dir, "order_rows").select(
        *BUSINESS_COLUMNS,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row_index"),
    )
    positioned = keys.add_stored_position(shuffle_in_small_parts(raw), "id")
    return quality.dedup_keep_first(quality.convert_date_column(positioned), "id")


def clean_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "clean_staging")
    plans.clean_staging(order_rows(spark, data_dir), folder)
    versions.publish_folder(spark, "clean_staging", folder, plans.CLEAN_TABLES)
    return versions.read_published(spark, "clean_staging", "clean").select(*BUSINESS_COLUMNS)
