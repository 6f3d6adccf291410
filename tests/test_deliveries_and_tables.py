"""Resent files, CSV round trips, in-place replacement and new reports on invented rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.jobs.staging import order_rows
from starmart.model import Star
from starmart.operators import approx, audit, deliveries, reports
from starmart.schemas import STAGING
from starmart.sources.csv_files import load_csv, write_csv
from starmart.sources.tables import append_table, replace_table, shuffle_in_small_parts, table_path, write_table

FILES = "table_name string, file_name string, arrived_at int, declared_rows int"
LINES = "table_name string, file_name string, line_no int, line string"


def test_csv_keeps_every_value(spark, scratch_dir):
    # Texts made up to be hard to write as CSV.
    hard = [None, "", " ", "\\N", "NULL", '"', '""', "a,b", "\\", "\\\\N", "\\n", "two\nlines", "\r", "\r\n", "é\\", "#x", " y ", "state"]
    rows = [(t, t, t, t, t, t, t, Decimal("1.50") if i % 2 else None, 4.3, i) for i, t in enumerate(hard)]
    df = spark.createDataFrame(rows, STAGING)
    write_csv(df, f"{scratch_dir}/csv", escaped=True)
    back = load_csv(spark, f"{scratch_dir}/csv", escaped=True)
    assert back.schema == STAGING
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_table_is_replaced_by_a_query_over_itself(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    for _ in range(2):
        stored = write_table(spark.range(5), path)
        assert replace_table(stored.select((F.col("id") * 2).alias("twice")), path).columns == ["twice"]
    assert sorted(r.twice for r in spark.read.parquet(path).collect()) == [0, 2, 4, 6, 8]


def test_appended_keys_go_on_after_the_largest(spark, scratch_dir):
    write_table(spark.createDataFrame([("b", 1), ("a", 2)], "name string, key long"), f"{scratch_dir}/t")
    new = spark.createDataFrame([("d",), (None,), ("b",)], "name string")
    rows = append_table(new, f"{scratch_dir}/t", "key").orderBy("key").collect()
    assert [r.name for r in rows] == ["b", "a", None, "b", "d"]


def _lines(spark, files):
    return spark.createDataFrame([(table, name, i + 1, line) for table, name, lines in files for i, line in enumerate(lines)], LINES)


def test_resends_compare_by_data_line(spark):
    names = [("feed_files", "a.csv"), ("feed_files", "a_resend.csv"), ("resend_files", "a_resend.csv"),
             ("feed_files", "e.csv"), ("resend_files", "e_resend.csv"), ("resend_files", "x_resend.csv")]
    files = spark.createDataFrame([(*n, 1, None) for n in names], FILES)
    lines = _lines(spark, [("feed_files", "a.csv", ["h", "1", "2"]), ("feed_files", "a_resend.csv", ["H", "1\r", "2\r"]),
                           ("resend_files", "a_resend.csv", ["h", "2", "1"]), ("feed_files", "e.csv", ["h"])])
    found = {(r.table_name, r.file_name): r.same_lines for r in deliveries.compare_resends(files, lines).collect()}
    assert found == {("feed_files", "a_resend.csv"): True, ("resend_files", "a_resend.csv"): False,
                     ("resend_files", "e_resend.csv"): True, ("resend_files", "x_resend.csv"): None}


def test_latest_complete_version_wins(spark):
    files = spark.createDataFrame([
        ("feed_files", "a.csv", 1, 2), ("resend_files", "a_resend.csv", 2, 2),  # the resend was cut short
        ("feed_files", "b.csv", 1, 1), ("resend_files", "b_resend.csv", 2, None),
        ("feed_files", "c.csv", 3, 9), ("feed_files", "c_resend.csv", 2, 9)], FILES)
    lines = _lines(spark, [
        ("feed_files", "a.csv", ["h", "1", "2"]), ("resend_files", "a_resend.csv", ["h", "1", "\r"]), ("feed_files", "b.csv", ["h", "1"]),
        ("feed_files", "c.csv", ["h", "1"]), ("feed_files", "c_resend.csv", ["h", "1", "2"])])
    latest = deliveries.mark_latest_versions(files, lines).where("is_latest").collect()
    assert sorted(r.file_name for r in latest) == ["a.csv", "b_resend.csv", "c_resend.csv"]


@pytest.fixture()
def small_star(spark):
    """Five facts: three on 1 May, one on 9 May, one whose keys no dimension has."""
    facts = [(1, 1, "10.00", 1), (2, 1, None, 2), (3, 1, "5.00", 3), (4, 2, "1.00", 4), (5, 9, "7.00", 9)]
    facts = spark.createDataFrame([(o, d, Decimal(p) if p else None, x, 1, 1, 1, None) for o, d, p, x in facts],
                                  "order_id long, date_id long, price_inr decimal(10,2), location_id long, restaurant_id long, category_id long, dish_id long, rating decimal(4,2)")
    places = [(1, "S", "C", "L"), (2, "s", "Ç", None), (3, "S", "D", ""), (4, None, "C", "L")]
    one = lambda name: spark.createDataFrame([(1, "x")], f"{name}_id long, name string")
    return Star(spark.createDataFrame([(1, dt.date(2024, 5, 1)), (2, dt.date(2024, 5, 9))], "date_id long, full_date date"),
                spark.createDataFrame(places, "location_id long, state string, city string, location string"),
                one("restaurant"), one("category"), one("dish"), facts)


def test_daily_trend_fills_days_without_orders(small_star):
    rows = reports.daily_trend(small_star).collect()
    assert [r.total_orders for r in rows] == [3, 0, 0, 0, 0, 0, 0, 0, 1]
    assert [str(r.avg_orders_7d) for r in rows[5:]] == ["None", "0.43", "0.00", "0.14"] and rows[0].revenue == Decimal("15.00")


def test_location_levels_add_up(small_star):
    rows = reports.location_drilldown(small_star).collect()
    of = lambda level: sorted((r.total_orders for r in rows if r.level == level), reverse=True)
    assert (of("all"), of("state"), of("city"), of("location")) == ([4], [3, 1], [2, 1, 1], [1, 1, 1, 1])
    assert reports.location_drilldown(Star(**{**small_star.tables(), "fact_orders": small_star.fact_orders.limit(0)})).isEmpty()


def test_facts_without_a_member_are_orphans(small_star):
    assert [r.order_id for r in audit.orphan_facts(small_star).collect()] == [5]


def test_price_quantiles_take_the_nearest_rank(spark, small_star):
    sizes = range(1, 160)
    facts = spark.createDataFrame([(n, Decimal(r)) for n in sizes for r in range(1, n + 1)], "category_id long, price_inr decimal(10,2)")
    names = spark.createDataFrame([(n, str(n)) for n in sizes], "category_id long, category string")
    star = Star(**{**small_star.tables(), "fact_orders": facts, "dim_category": names})
    for row in approx.price_quantiles(star).collect():
        n = int(row.category)
        for q, price in ((50, row.p50), (90, row.p90), (99, row.p99)):
            nearest = min(abs(100 * r - q * n) for r in range(1, n + 1))
            assert abs(100 * int(price) - q * n) <= max(n, nearest), (n, q, price)


def test_order_rows_are_read_in_small_splits_unless_the_session_sets_a_size(spark, scratch_dir):
    write_table(spark.createDataFrame([], STAGING), table_path(scratch_dir, "order_rows"))
    session = spark.newSession()
    order_rows(session, scratch_dir)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "8m"
    session.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    order_rows(session, scratch_dir)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "8m"


def test_large_tables_are_shuffled_in_as_many_parts_as_they_have_splits(spark, scratch_dir):
    write_table(spark.createDataFrame([("Goa",)] * 60, "state string").repartition(6), f"{scratch_dir}/t")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1")
    rows = shuffle_in_small_parts(session.read.parquet(f"{scratch_dir}/t"))
    assert int(session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) >= 6
    assert rows.groupBy("state").count().collect() == [("Goa", 60)]
