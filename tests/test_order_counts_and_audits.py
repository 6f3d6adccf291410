"""Distinct orders, one-pass audits, subtotals and line tracing on hand-worked rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.model import Star
from starmart.operators.audit import fact_key_figures
from starmart.operators.dashboards import restaurant_retention, sales_cube
from starmart.operators.maintenance import append_batch
from starmart.operators.reports import by_order_word, kpi_summary, monthly_additions, total_orders
from starmart.operators.tracing import trace_lines
from starmart.sources.feed import parse_lines

FACTS = "order_id long, date_id long, location_id long, restaurant_id long, category_id long, dish_id long, price_inr decimal(10,2), rating decimal(4,2)"


def _facts(spark, rows):
    decimal = lambda v: None if v is None else Decimal(v)
    return spark.createDataFrame([(*r[:6], *map(decimal, r[6:])) for r in rows], FACTS).select("*", F.lit(1).alias("rating_count"))


def _star(spark, facts):
    return Star(
        dim_date=spark.createDataFrame(
            [(1, date(2024, 1, 5), 2024), (2, date(2024, 3, 1), 2024), (3, None, None)], "date_id long, full_date date, year int"),
        dim_location=spark.createDataFrame([(1, "Goa", "P", "x"), (2, "GOA", "P", "y")], "location_id long, state string, city string, location string"),
        dim_restaurant=spark.createDataFrame([(1, "Café"), (2, "CAFE"), (3, "Dhaba"), (4, None)], "restaurant_id long, restaurant_name string"),
        dim_category=spark.createDataFrame([(1, "Tea"), (2, None)], "category_id long, category string"),
        dim_dish=spark.createDataFrame([(1, "Chai")], "dish_id long, dish_name string"),
        fact_orders=_facts(spark, facts),
    )


@pytest.mark.parametrize("ids", [
    [], [None, None], [0, 63, 64, 64, None], [-1, -64, -65, 1, -1], [-(2**63), 2**63 - 1, 0, 2**40, 2**40], list(range(-500, 500))])
def test_distinct_orders_are_exact_near_and_far_apart(spark, ids):
    facts = _facts(spark, [(i, *[None] * 7) for i in ids])
    expected = len(set(ids) - {None})
    assert total_orders(facts).collect() == [(expected,)]
    assert kpi_summary(facts).first().total_orders == expected


def test_neighbouring_order_ids_share_a_row(spark):
    facts = _facts(spark, [(i, *[None] * 7) for i in range(640)])
    assert by_order_word(facts).count() == 10


def test_fact_keys_are_judged_in_one_pass(spark):
    star = _star(spark, [(1, 1, 1, 1, 1, 1, 5, 4), (1, 9, 1, 1, 1, 1, 5, 4), (None, 9, None, 1, 1, 1, 5, 4), (None, 1, 2, 8, 1, 1, 5, 4)])
    keys = ["date_id", "location_id", "restaurant_id", "order_id"]
    assert [tuple(r) for r in fact_key_figures(star, keys).collect()] == [
        ("date_id", 4, 2, 2, 2), ("location_id", 4, 0, 1, 1), ("restaurant_id", 4, 1, 1, 2), ("order_id", 4, 0, 2, 2)]
    empty = fact_key_figures(_star(spark, []), keys)
    assert [tuple(r) for r in empty.collect()] == [(k, 0, 0, 0, 0) for k in keys]


def test_cube_counts_a_restaurant_name_once(spark):
    star = _star(spark, [(1, 1, 1, 1, 1, 1, 5, 4), (2, 2, 2, 2, 2, 1, None, 3), (3, 3, 1, 3, 1, 1, 7, None), (4, 1, 1, 9, 1, 1, 5, 4)])
    rows = {(r.level, r.year, r.state, r.category): (r.total_orders, r.revenue, r.avg_rating, r.restaurants) for r in sales_cube(star).collect()}
    assert rows["all", None, None, None] == (3, 12, 3.5, 2)
    assert rows["state", None, "GOA", None] == rows["all", None, None, None]
    assert rows["year", 2024, None, None] == (2, 5, 3.5, 1) and rows["year", None, None, None] == (1, 7, None, 1)
    assert rows["category", None, None, None] == (1, None, 3, 1)
    assert len(rows) == 1 + 2 + 1 + 2 + 2 + 3 + 2 + 3


def test_retention_shows_months_without_activity(spark):
    star = _star(spark, [(1, 1, 1, 1, 1, 1, 5, 4), (2, 2, 1, 2, 1, 1, 5, 4), (3, 2, 1, 3, 1, 1, 5, 4), (4, 1, 1, 4, 1, 1, 5, 4), (5, 3, 1, 3, 1, 1, 5, 4)])
    rows = restaurant_retention(star).orderBy("cohort_month", "months_since").collect()
    assert [(r.cohort_month.month, r.months_since, r.restaurants, r.active, r.active_pct) for r in rows] == [
        (1, 0, 1, 1, 100), (1, 1, 1, 0, 0), (1, 2, 1, 1, 100), (3, 0, 1, 1, 100)]
    assert restaurant_retention(_star(spark, [])).count() == 0


def test_monthly_additions_separate_new_orders(spark):
    star = _star(spark, [(1, 1, 1, 1, 1, 1, 5, 4), (2, 2, 1, 1, 1, 1, 7, 4), (3, 1, 1, 1, 1, 1, None, 4), (4, 3, 1, 1, 1, 1, 1, 4)])
    rows = monthly_additions(star.fact_orders, star.fact_orders.where("order_id = 3"), star.dim_date).orderBy("month").collect()
    assert [tuple(r) for r in rows] == [(2024, 1, 2, 5, 1, None), (2024, 3, 1, 7, 0, None)]


def test_new_members_never_adopt_facts_without_one(spark):
    star = _star(spark, [(1, 4, 3, 5, 3, 2, 5, 4)])
    batch = spark.createDataFrame(
        [("Delhi", "D", date(2025, 1, 1), "Annapurna", "z", "Soup", "Rasam", None, None, None)],
        "state string, city string, order_date date, restaurant_name string, location string, category string, "
        "dish_name string, price_inr decimal(10,2), rating float, rating_count int")
    dates = star.dim_date.select("*", *[F.lit(0).alias(c) for c in ("month", "quarter", "day", "week")], F.lit("").alias("month_name"))
    fact = append_batch(batch, replace(star, dim_date=dates))[1].first()
    assert (fact.order_id, fact.date_id, fact.location_id, fact.restaurant_id, fact.category_id, fact.dish_id) == (2, 5, 4, 6, 4, 3)


def test_every_line_is_traced_to_the_one_kept(spark):
    # Invented order lines.
    order = "Goa,Panaji,05-03-2024,{},Old Town,Snacks,Tea,120.00,4.1,12"
    lines = [("late", 2, order.format("Café")), ("early", 2, order.format("CAFE")), ("early", 3, order.format("Cafe ")),
             ("unlisted", 2, order.format("cafe")), ("early", 4, order.format("\\N")), ("early", 5, "x"), ("early", 1, "header")]
    parsed = parse_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    files = spark.createDataFrame([("late", datetime(2024, 3, 7)), ("early", datetime(2024, 3, 6))], "file_name string, arrived_at timestamp_ntz")
    rows = {(r.file_name, r.line_no): (r.outcome, r.kept_file, r.kept_line_no) for r in trace_lines(parsed, files).collect()}
    assert rows == {
        ("early", 2): ("loaded", "early", 2), ("late", 2): ("repeated", "early", 2), ("unlisted", 2): ("repeated", "early", 2),
        ("early", 3): ("loaded", "early", 3), ("early", 4): ("incomplete", "early", 4), ("early", 5): ("rejected", None, None)}
