"""Fourteen invented order rows with hand-worked answers for every stage.

The rows are made up for the test. They hold exact and accent/case duplicates,
an impossible date, NULLs, a blank and a whitespace-only value, prices in the
bucket gaps and ties in the rankings.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from starmart.operators import quality, reports
from starmart.plans import warehouse as plans
from starmart.sources.csv_files import load_csv

EDGE_CSV = r'''state,city,order_date,restaurant_name,location,category,dish_name,price_inr,rating,rating_count
S1,C1,31-12-2024,Cafe One,L1,Snacks,Samosa,99.99,4.3,10
S1,C1,31-12-2024,Cafe One,L1,Snacks,Samosa,99.99,4.3,10
S1,C1,31-12-2024,Cafe One,L1,Snacks,Samosa,99.99,4.3,10
S1,C1,01-01-2025,Cafe One,L1,Snacks,Samosa,100.00,4.3,10
S1,C1,01-01-2025,CAFÉ ONE,L1,Snacks,Samosa,100.00,4.3,10
S1,C2,05-01-2025,Grill,L1,Mains,"Rice, fried",199.00,4.0,0
S1,C2,5-1-2025,Grill,L1,Mains,"Pizza 7""",199.50,4.0,0
S2,C3,10-03-2025,Bakery,L2,Snacks,Cake,299.50,5.0,3
S2,C3,11-03-2025,Diner,L2,Snacks,Cake,499.00,1.0,3
S2,C1,01-04-2025,Kiosk,,Snacks,Thali,500.00,3.5,7
S2,C3,02-04-2025,Diner,L2,Mains," ",\N,\N,\N
S2,C3,03-04-2025,Diner,L2,\N,Thali,200.00,3.5,7
S2,C3,31-02-2025,Diner,L2,Mains,Thali,300.00,3.5,7
S2,C3,04-04-2025,Diner,L2,Mains,Thali,200.00,3.5,7
'''


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    csv_path = os.path.join(folder, "orders.csv")
    with open(csv_path, "w", encoding="utf-8") as fh:
        fh.write(EDGE_CSV)
    staging = load_csv(spark, csv_path)
    converted = quality.convert_date_column(staging)
    cleaned = plans.clean_staging(staging, folder)
    star, facts_wide = plans.build_star(cleaned.clean, os.path.join(folder, "star"))
    return {"staging": staging, "converted": converted, "clean": cleaned, "star": star, "facts": facts_wide}


def test_csv_load_keeps_blanks_and_nulls(edge):
    rows = edge["staging"].collect()
    assert len(rows) == 14
    kiosk = [r for r in rows if r.restaurant_name == "Kiosk"][0]
    assert kiosk.location == ""
    blank_dish = [r for r in rows if r.dish_name == " "][0]
    assert blank_dish.price_inr is None and blank_dish.rating is None and blank_dish.rating_count is None
    assert any(r.dish_name == 'Pizza 7"' for r in rows)


def test_null_profile(edge):
    row = edge["clean"].null_profile.collect()[0].asDict()
    assert row == {
        "null_state": 0, "null_city": 0, "null_restaurant": 0, "null_location": 0, "null_category": 1,
        "null_dish": 0, "null_price": 1, "null_rating": 1, "null_count": 1, "null_date": 1,
    }


def test_blank_rows(edge):
    assert edge["clean"].blank_rows.count() == 1
    assert quality.find_blank_rows(edge["converted"], trim=True).count() == 2


def test_duplicates_and_surplus(edge):
    groups = sorted(r.cnt for r in edge["clean"].duplicates.collect())
    assert groups == [2, 3]
    surplus = quality.surplus_duplicates(edge["converted"]).collect()
    assert sorted(r.cnt for r in surplus) == [2, 2, 3]


def test_clean_rows_and_binary_rule(edge):
    assert edge["clean"].clean.count() == 11
    binary = quality.dedup_distinct(edge["converted"], text_columns=[])
    assert binary.count() == 12


def test_dimensions(edge):
    star = edge["star"]
    assert star.dim_date.count() == 9
    assert star.dim_location.count() == 4
    assert star.dim_restaurant.count() == 5
    assert sorted((r.category is None) for r in star.dim_category.collect()) == [False, False, True]
    assert star.dim_dish.count() == 6
    names = {r.restaurant_name for r in star.dim_restaurant.collect()}
    assert "CAFÉ ONE" in names and "Cafe One" not in names
    weeks = {r.full_date: r.week for r in star.dim_date.collect()}
    assert weeks[dt.date(2024, 12, 31)] == 52
    assert weeks[dt.date(2025, 1, 1)] == 0
    assert weeks[dt.date(2025, 1, 5)] == 1
    for dim, id_col in [(star.dim_date, "date_id"), (star.dim_dish, "dish_id")]:
        ids = sorted(r[0] for r in dim.select(id_col).collect())
        assert ids == list(range(1, len(ids) + 1))


def test_facts(edge):
    star = edge["star"]
    assert star.fact_orders.count() == 9
    assert sorted(r.order_id for r in star.fact_orders.collect()) == list(range(1, 10))


def test_kpis(edge):
    facts = edge["star"].fact_orders
    row = reports.kpi_summary(facts).collect()[0]
    assert row.total_orders == 9
    assert row.total_revenue == "0 Million"
    assert row.avg_dish_price == "262.12 Rupees"
    assert row.avg_rating == "3.70"


def test_state_share(edge):
    rows = {r.state: (r.revenue, r.pct_cont) for r in reports.state_revenue_share(edge["star"]).collect()}
    assert rows == {"S2": (Decimal("1498.50"), Decimal("71.46")), "S1": (Decimal("598.49"), Decimal("28.54"))}


def test_trends(edge):
    star = edge["star"]
    monthly = [(r.year, r.month, r.total_orders, r.previous_month, r.pct) for r in reports.monthly_trend(star).collect()]
    assert monthly == [
        (2024, 12, 1, None, None),
        (2025, 1, 3, None, None),
        (2025, 3, 2, 3, Decimal("-33.33")),
        (2025, 4, 3, 2, Decimal("50.00")),
    ]
    cont = {(r.year, r.month): (r.previous_month, r.pct) for r in reports.monthly_trend(star, True).collect()}
    assert cont[(2025, 1)] == (1, Decimal("200.00"))
    quarterly = [(r.year, r.quarter, r.total_orders, r.previous_month, r.pct)
                 for r in reports.quarterly_trend(star).collect()]
    assert quarterly == [(2024, 4, 1, None, None), (2025, 1, 5, None, None), (2025, 2, 3, 5, Decimal("-40.00"))]
    yearly = [(r.year, r.total_orders, r.previous_month, r.pct) for r in reports.yearly_trend(star).collect()]
    assert yearly == [(2024, 1, None, None), (2025, 8, None, None)]
    yearly_cont = [(r.year, r.previous_month, r.pct) for r in reports.yearly_trend(star, True).collect()]
    assert yearly_cont[1] == (2025, 1, Decimal("700.00"))


def test_top_restaurants_per_category_keeps_ties(edge):
    rows = {(r.category, r.restaurant_name): r.rnk for r in reports.top_restaurants_per_category(edge["star"]).collect()}
    assert rows == {
        ("Snacks", "CAFÉ ONE"): 1, ("Snacks", "Bakery"): 2, ("Snacks", "Diner"): 2, ("Snacks", "Kiosk"): 2,
        ("Mains", "Diner"): 1, ("Mains", "Grill"): 1,
    }


def test_spend_distribution(edge):
    facts = edge["star"].fact_orders
    rows = [(r.customer_spend, r.total_orders, r.pct) for r in reports.spend_distribution(facts).collect()]
    assert rows == [("under 100", 1, 11), ("500+", 4, 44), ("300-499", 1, 11), ("200-299", 1, 11), ("100-199", 2, 22)]
    cont = {r.customer_spend: r.total_orders for r in reports.spend_distribution(facts, True).collect()}
    assert cont == {"under 100": 1, "100-199": 3, "200-299": 2, "300-499": 1, "500+": 1, None: 1}


def test_top_cities_merge_states(edge):
    rows = [(r.city, r.order_cnt) for r in reports.top_cities(edge["star"]).collect()]
    assert rows == [("C3", 4), ("C1", 3), ("C2", 2)]


def test_csv_round_trip_is_exact(spark, edge, tmp_path):
    from starmart.sources.csv_files import write_csv

    path = str(tmp_path / "round_trip")
    write_csv(edge["staging"], path)
    back = load_csv(spark, path)
    assert back.exceptAll(edge["staging"]).count() == 0
    assert edge["staging"].exceptAll(back).count() == 0


def test_bucketize_adds_the_spend_column(edge):
    from starmart.operators.quality import bucketize

    rows = bucketize(edge["converted"]).select("price_inr", "customer_spend").collect()
    got = {(str(r.price_inr) if r.price_inr is not None else None): r.customer_spend for r in rows}
    assert got["199.50"] == "500+" and got["99.99"] == "under 100" and got[None] == "500+"
