"""Jobs that build, refresh and maintain the warehouse, and load the feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import DIM_DATE, DIM_DISH, DIM_RESTAURANT, FACT_TABLE, STAR_TABLES
from starmart.operators import dimensions as dims_ops
from starmart.operators import deliveries, maintenance, reports
from starmart.operators.audit import orphan_facts
from starmart.operators.joins import join_small
from starmart.operators.keys import materialize
from starmart.operators.quality import convert_date_column, dedup_distinct
from starmart.operators.tracing import trace_lines
from starmart.plans import warehouse as plans
from starmart.schemas import BUSINESS_COLUMNS
from starmart.session import new_run_dir, run_concurrently
from starmart.sources import feed
from starmart.sources.tables import read_table, spread, table_path, write_table
from starmart.sources.versions import publish, publish_folder, publish_rows, read_published
from starmart.jobs.reports import WAREHOUSE_PREFIX, conform_schema, warehouse
from starmart.jobs.staging import order_rows

STAR_VIEW_COLUMNS = [
    "order_id", "full_date", "state", "city", "location", "restaurant_name", "category", "dish_name",
    "price_inr", "rating", "rating_count",
]


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows of ``order_rows``, materialized once for the steps that reuse them."""
    return materialize(dedup_distinct(convert_date_column(order_rows(spark, data_dir))))


def _dimension_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return getattr(dims_ops, name)(_clean(spark, data_dir))


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_job(spark, data_dir, "dim_date")


def dim_date_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of the observed span. Removing repeated rows changes no first or last day, so it is left out."""
    return dims_ops.dim_date_calendar(convert_date_column(order_rows(spark, data_dir)))


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_job(spark, data_dir, "dim_location")


def build_dim_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_job(spark, data_dir, "dim_restaurant")


def build_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_job(spark, data_dir, "dim_category")


def build_dim_dish(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_job(spark, data_dir, "dim_dish")


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the star from the clean rows; return the facts with natural values."""
    folder = new_run_dir(spark, "build_star")
    _, facts_wide = plans.build_star(_clean(spark, data_dir), folder)
    publish_folder(spark, "build_star", folder, STAR_TABLES)
    return facts_wide.select(*STAR_VIEW_COLUMNS)


def _feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "feed_lines"))


def _feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files")


def _load_feed(spark: SparkSession, lines: DataFrame, folder: str, output: str, reports) -> plans.FeedLoad:
    """Parse ``lines`` into staging and quarantine; publish them with the tables that ``reports(load)`` gives."""
    load = plans.ingest_feed(lines, folder)
    written = reports(load)
    for name, report in written.items():
        write_table(report, table_path(folder, name))
    publish(spark, output, {name: [path] for name, path in plans.parsed_folders(folder).items()}
            | {name: [table_path(folder, name)] for name in written})
    return load


def ingest_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every feed file, write staging and quarantine, report per-file counts."""
    counts = lambda load: {"feed_counts": reconcile_from_load(_feed_files(spark, data_dir), load)}
    folder = new_run_dir(spark, "ingest_feed_files")
    return _load_feed(spark, _feed_lines(spark, data_dir), folder, "ingest_feed_files", counts).staging


def reconcile_from_load(files: DataFrame, load: plans.FeedLoad) -> DataFrame:
    """Per-file counts from a stored load: loaded rows plus non-empty rejects are the data lines."""
    parsed = load.staging.select("file_name", F.lit(None).cast("string").alias("reason")).unionByName(
        load.quarantine.select("file_name", "reason")
    )
    return feed.reconcile_counts(files, parsed)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.rejected_lines(feed.parse_lines(_feed_lines(spark, data_dir)))


def reconcile_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = feed.parse_lines(_feed_lines(spark, data_dir)).select("file_name", "reason")
    return feed.reconcile_counts(_feed_files(spark, data_dir), parsed)


def trace_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each delivered line became an order, and if not, why."""
    return trace_lines(feed.parse_lines(_feed_lines(spark, data_dir)), _feed_files(spark, data_dir))


def _refresh(spark: SparkSession, data_dir: str) -> plans.Refresh:
    """Load, clean and build everything and publish all tables at once."""
    folder = new_run_dir(spark, "refresh_warehouse")
    refreshed = plans.refresh_warehouse(_feed_lines(spark, data_dir), folder)
    write_table(reconcile_from_load(_feed_files(spark, data_dir), refreshed.load), table_path(folder, "feed_counts"))
    publish(spark, "refresh_warehouse", {name: [path] for name, path in plans.parsed_folders(folder).items()}
            | {name: [table_path(folder, name)] for name in ("feed_counts", *plans.CLEAN_TABLES)}
            | {name: [table_path(f"{folder}/star", name)] for name in STAR_TABLES})
    return refreshed


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, clean and build everything; report the row count of each table written."""
    return _refresh(spark, data_dir).row_counts()


def migrate_old_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star from the old warehouse's orders and the staging rows together, each order once.

    Old facts that point to no dimension row are written to ``orphan_facts``.
    """
    folder = new_run_dir(spark, "migrate_old_warehouse")
    write_table(orphan_facts(warehouse(spark, data_dir)), table_path(folder, "orphan_facts"))
    both = conform_schema(spark, data_dir).unionByName(convert_date_column(order_rows(spark, data_dir)))
    clean = write_table(dedup_distinct(both), table_path(folder, "clean"))
    _, facts_wide = plans.build_star(clean, folder)
    publish_folder(spark, "migrate_old_warehouse", folder, ["orphan_facts", "clean", *STAR_TABLES])
    return facts_wide.select(*STAR_VIEW_COLUMNS)


# Each published report and its column that counts orders, if it has one.
PUBLISHED_REPORTS = {
    "kpi_summary": (lambda star: reports.kpi_summary(star.fact_orders), "total_orders"),
    "monthly_trend": (reports.monthly_trend, "total_orders"),
    "quarterly_trend": (reports.quarterly_trend, "total_orders"),
    "yearly_trend": (reports.yearly_trend, "total_orders"),
    "day_of_week_pattern": (reports.day_of_week_pattern, "total_orders"),
    "top_cities": (reports.top_cities, "order_cnt"),
    "state_revenue_share": (reports.state_revenue_share, None),
    "top_restaurants": (reports.top_restaurants, "order_cnt"),
    "top_categories": (reports.top_categories, "order_cnt"),
    "top_restaurants_per_category": (reports.top_restaurants_per_category, "orders"),
    "top_dishes": (reports.top_dishes, "order_cnt"),
    "spend_distribution": (lambda star: reports.spend_distribution(star.fact_orders), "total_orders"),
    "rating_distribution": (lambda star: reports.rating_distribution(star.fact_orders), "cnt"),
    "cuisine_performance": (reports.cuisine_performance, "order_cnt"),
}


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the staging rows, build the star, store every report; return rows and orders of each."""
    folder = new_run_dir(spark, "publish_reports")
    clean = write_table(dedup_distinct(convert_date_column(order_rows(spark, data_dir))), table_path(folder, "clean"))
    star, _ = plans.build_star(clean, folder)
    stored = run_concurrently({
        name: (lambda name=name, report=report: write_table(report(star), table_path(folder, name)))
        for name, (report, _) in PUBLISHED_REPORTS.items()})
    publish_folder(spark, "publish_reports", folder, ["clean", *STAR_TABLES, *PUBLISHED_REPORTS])
    figures = [
        stored[name].agg(F.count("*").alias("row_count"), (F.sum(orders) if orders else F.lit(None)).cast("long").alias("orders"))
        .select(F.lit(name).alias("report"), "row_count", "orders") for name, (_, orders) in PUBLISHED_REPORTS.items()]
    return reduce(DataFrame.unionByName, figures)


def _all_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Files and lines of the feed and of the resends kept beside it, by ``table_name``."""
    of = lambda kind: reduce(DataFrame.unionByName, [
        read_table(spark, data_dir, f"{source}_{kind}").withColumn("table_name", F.lit(f"{source}_files"))
        for source in ("feed", "resend")])
    return of("files"), of("lines")


def feed_resend_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each resent file repeats its original line by line."""
    return deliveries.compare_resends(*_all_deliveries(spark, data_dir))


def load_latest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest complete version of each delivery; list the versions left out in ``skipped_files``."""
    folder = new_run_dir(spark, "load_latest_files")
    files, lines = _all_deliveries(spark, data_dir)
    marked = write_table(deliveries.mark_latest_versions(files, lines), table_path(folder, "marked_files"))
    chosen = spread(join_small(lines, marked.where("is_latest").select(*deliveries.FILE_KEY), deliveries.FILE_KEY))
    skipped = lambda load: {"skipped_files": marked.where("not is_latest")}
    return _load_feed(spark, chosen, folder, "load_latest_files", skipped).staging


def feed_to_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw feed lines to the monthly trend report on the freshly built star."""
    return reports.monthly_trend(_refresh(spark, data_dir).star)


def merge_feed_into_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's parsed rows into the clean table built from ``order_rows``."""
    output, table = "merge_feed_into_clean", "clean"
    publish_rows(spark, output, {table: dedup_distinct(convert_date_column(order_rows(spark, data_dir)))}, replace=True)
    new_rows = convert_date_column(feed.loaded_rows(feed.parse_lines(_feed_lines(spark, data_dir))))
    publish_rows(spark, output, {table: plans.missing_rows(new_rows.select(*BUSINESS_COLUMNS), read_published(spark, output, table))})
    return read_published(spark, output, table)


def upsert_dim_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the staging restaurant names the dimension lacks, keeping every existing key."""
    name = DIM_RESTAURANT.name
    dim = read_table(spark, data_dir, WAREHOUSE_PREFIX + name)
    names = order_rows(spark, data_dir).select("restaurant_name").filter(F.col("restaurant_name").isNotNull())
    publish_rows(spark, "upsert_dim_restaurant", {name: maintenance.upsert_dimension(names, dim, DIM_RESTAURANT)}, replace=True)
    return read_published(spark, "upsert_dim_restaurant", name)


def append_batch_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the members and facts that the clean ``order_rows`` add to the warehouse; return the new facts.

    The published tables are the warehouse's stored rows and the new ones together;
    nothing that the warehouse already holds is copied.
    """
    output = "append_batch_to_star"
    folder, star = new_run_dir(spark, output), warehouse(spark, data_dir)
    added, new_facts = maintenance.append_batch(_clean(spark, data_dir), star, stable_inputs=True)
    rows = added | {FACT_TABLE: new_facts.select(*star.fact_orders.columns)}
    run_concurrently({name: (lambda df=df, name=name: write_table(df, table_path(folder, name))) for name, df in rows.items()})
    publish(spark, output, {
        name: [table_path(data_dir, WAREHOUSE_PREFIX + name), table_path(folder, name)] for name in STAR_TABLES})
    return new_facts


def append_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new batch to the warehouse, then report each month and what the batch added to it."""
    new_facts = append_batch_to_star(spark, data_dir)
    stored = {name: read_published(spark, "append_batch_to_star", name) for name in (FACT_TABLE, DIM_DATE.name)}
    report = reports.monthly_additions(stored[FACT_TABLE], new_facts, stored[DIM_DATE.name])
    publish_rows(spark, "append_and_report", {"monthly_orders": report}, replace=True)
    return read_published(spark, "append_and_report", "monthly_orders")


def repair_double_loaded_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair restaurant and dish double loads; write repaired dimensions and facts."""
    output = "repair_double_loaded_members"
    repaired_dims, facts = maintenance.repair_double_load(warehouse(spark, data_dir), [DIM_RESTAURANT, DIM_DISH])
    publish_rows(spark, output, repaired_dims | {FACT_TABLE: facts}, replace=True)
    return read_published(spark, output, FACT_TABLE)


LATE_DAYS = 30


def late_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: loaded rows and those dated more than 30 days before the file's business day.

    Late rows are what a monthly report must absorb after the month was first
    reported; files with many of them are worth a look.
    """
    files = _feed_files(spark, data_dir).select("file_name", "source", "business_date")
    rows = convert_date_column(feed.loaded_rows(feed.parse_lines(_feed_lines(spark, data_dir))))
    late = F.col("order_date") < F.date_sub(F.col("business_date"), LATE_DAYS)
    per_file = join_small(rows, files, "file_name").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.min("order_date").alias("oldest_order_date"),
        F.count_if(F.col("order_date").isNull()).alias("undated_rows"),
        F.count_if(late).alias("late_rows"),
    )
    return files.join(per_file, "file_name", "left").select(
        "file_name", "source", "business_date",
        F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"),
        F.coalesce("late_rows", F.lit(0)).alias("late_rows"),
        F.coalesce("undated_rows", F.lit(0)).alias("undated_rows"),
        "oldest_order_date",
    )
