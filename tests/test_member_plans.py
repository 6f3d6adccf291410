"""Building dimensions stays cheap for each order row."""

from __future__ import annotations

from starmart.model import DIM_DATE, FACT_TABLE, TEXT_DIMENSIONS, Star
from starmart import schemas
from starmart.operators import maintenance
from starmart.operators.dashboards import sales_cube
from starmart.operators.dimensions import all_members, resolve_members
from starmart.schemas import CLEAN, FACT_COLUMNS, FACT_ORDERS

SCHEMAS = {FACT_TABLE: FACT_ORDERS, DIM_DATE.name: "date_id long, full_date date, year int"} | {
    spec.name: ", ".join([f"{spec.id_col} long", *[f"{c} string" for c in spec.natural_key]]) for spec in TEXT_DIMENSIONS}


def test_equal_spellings_are_combined_before_any_sort(spark, capsys):
    all_members(spark.createDataFrame([], CLEAN)).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("HashAggregate") > plan.rindex("SortAggregate")


def test_facts_are_sorted_without_names(spark):
    dims = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    resolved = resolve_members(spark.createDataFrame([], CLEAN), dims)
    assert {*resolved.columns} == {*FACT_COLUMNS} - {"order_id"}


def test_cube_is_grouped_without_a_sort(spark, capsys):
    sales_cube(Star(**{name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()})).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_appended_facts_are_sorted_without_names(spark, monkeypatch):
    sorted_columns, number = {}, maintenance.add_surrogate_key

    def noted(df, id_col, *args, **kwargs):
        sorted_columns[id_col] = {*df.columns}
        return number(df, id_col, *args, **kwargs)

    monkeypatch.setattr(maintenance, "add_surrogate_key", noted)
    star = Star(**{name: spark.createDataFrame([], schema) for name, schema in (SCHEMAS | {DIM_DATE.name: schemas.DIM_DATE}).items()})
    maintenance.append_batch(spark.createDataFrame([], CLEAN), star)
    assert not sorted_columns["order_id"] & {c for spec in TEXT_DIMENSIONS for c in spec.natural_key}
