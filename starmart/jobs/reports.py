"""Report jobs over the stored warehouse snapshot (the ``wh_`` tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.model import Star
from starmart.operators import audit, dashboards, quality, reports
from starmart.schemas import CLEAN
from starmart.sources.tables import read_star, read_table, shuffle_in_small_parts, use_small_splits

WAREHOUSE_PREFIX = "wh_"


def warehouse(spark: SparkSession, data_dir: str) -> Star:
    """The warehouse snapshot in ``data_dir``."""
    use_small_splits(spark)
    star = read_star(spark, data_dir, WAREHOUSE_PREFIX)
    shuffle_in_small_parts(star.fact_orders)
    return star


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WAREHOUSE_PREFIX + "fact_orders")


def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_orders(_facts(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_revenue(_facts(spark, data_dir))


def avg_dish_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_dish_price(_facts(spark, data_dir))


def avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_rating(_facts(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_summary(_facts(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(warehouse(spark, data_dir))


def monthly_trend_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(warehouse(spark, data_dir), continuous=True)


def quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quarterly_trend(warehouse(spark, data_dir))


def quarterly_trend_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quarterly_trend(warehouse(spark, data_dir), continuous=True)


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_trend(warehouse(spark, data_dir))


def yearly_trend_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_trend(warehouse(spark, data_dir), continuous=True)


def day_of_week_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.day_of_week_pattern(warehouse(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_trend(warehouse(spark, data_dir))


def location_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.location_drilldown(warehouse(spark, data_dir))


def state_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_revenue_share(warehouse(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rating_distribution(_facts(spark, data_dir))


def rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rating_bands(_facts(spark, data_dir))


def cuisine_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cuisine_performance(warehouse(spark, data_dir))


def price_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_bucket(_facts(spark, data_dir))


def spend_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spend_distribution(_facts(spark, data_dir))


def spend_distribution_contiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spend_distribution(_facts(spark, data_dir), contiguous=True)


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_cities(warehouse(spark, data_dir))


def top_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_restaurants(warehouse(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_categories(warehouse(spark, data_dir))


def top_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_dishes(warehouse(spark, data_dir))


def top_restaurants_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_restaurants_per_category(warehouse(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.sales_cube(warehouse(spark, data_dir))


def restaurant_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.restaurant_retention(warehouse(spark, data_dir))


def denormalize_star(spark: SparkSession, data_dir: str) -> DataFrame:
    from starmart.operators.dimensions import denormalize

    return denormalize(warehouse(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse's orders in the clean table's schema."""
    return quality.conform_schema(denormalize_star(spark, data_dir), CLEAN, {"order_date": "full_date"})


def _wh_names() -> dict[str, str]:
    from starmart.model import STAR_TABLES

    return {n: WAREHOUSE_PREFIX + n for n in STAR_TABLES}


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.check_foreign_keys(warehouse(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.check_unique_keys(warehouse(spark, data_dir), _wh_names())


def star_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.star_audit(warehouse(spark, data_dir), _wh_names())


def star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    star = warehouse(spark, data_dir)
    tables = {"order_rows": read_table(spark, data_dir, "order_rows")}
    tables |= {WAREHOUSE_PREFIX + n: df for n, df in star.tables().items()}
    return audit.star_row_counts(tables)


def approx_total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    from starmart.operators.approx import approx_total_orders as estimate

    return estimate(_facts(spark, data_dir))


def approx_top_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    from starmart.operators.approx import frequent_dishes

    return frequent_dishes(warehouse(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from starmart.operators.approx import price_quantiles

    return price_quantiles(warehouse(spark, data_dir))
