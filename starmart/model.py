"""The star: five dimensions and one fact table, and how each dimension is keyed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension: table name, surrogate key column and natural key columns."""

    name: str
    id_col: str
    natural_key: tuple[str, ...]
    text: bool = True

    @property
    def key_name(self) -> str:
        """The natural key as one label, such as ``state,city,location``."""
        return ",".join(self.natural_key)


DIM_DATE = DimensionSpec("dim_date", "date_id", ("full_date",), text=False)
DIM_LOCATION = DimensionSpec("dim_location", "location_id", ("state", "city", "location"))
DIM_RESTAURANT = DimensionSpec("dim_restaurant", "restaurant_id", ("restaurant_name",))
DIM_CATEGORY = DimensionSpec("dim_category", "category_id", ("category",))
DIM_DISH = DimensionSpec("dim_dish", "dish_id", ("dish_name",))

DIMENSIONS = (DIM_DATE, DIM_LOCATION, DIM_RESTAURANT, DIM_CATEGORY, DIM_DISH)
TEXT_DIMENSIONS = (DIM_LOCATION, DIM_RESTAURANT, DIM_CATEGORY, DIM_DISH)
FACT_TABLE = "fact_orders"
STAR_TABLES = tuple(d.name for d in DIMENSIONS) + (FACT_TABLE,)


@dataclass
class Star:
    """The five dimensions and the fact table as DataFrames."""

    dim_date: DataFrame
    dim_location: DataFrame
    dim_restaurant: DataFrame
    dim_category: DataFrame
    dim_dish: DataFrame
    fact_orders: DataFrame

    def dimension(self, spec: DimensionSpec) -> DataFrame:
        return getattr(self, spec.name)

    def tables(self) -> dict[str, DataFrame]:
        """Tables in dependency order, dimensions first."""
        return {name: getattr(self, name) for name in STAR_TABLES}
