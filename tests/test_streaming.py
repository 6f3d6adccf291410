"""Streaming feed jobs on invented feed files: restarts neither lose nor repeat rows."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from starmart.sources.tables import table_path
from starmart.streaming import feed_stream

HEADER = "state,city,order_date,restaurant_name,location,category,dish_name,price_inr,rating,rating_count"


def _land(folder: str, name: str, lines: list[str], stamp: float) -> None:
    # Feed files invented for the test, one Parquet file of numbered lines each.
    rows = [(name, i + 1, line) for i, line in enumerate([HEADER, *lines])]
    path = os.path.join(folder, f"{name}.parquet")
    pd.DataFrame(rows, columns=["file_name", "line_no", "line"]).astype({"line_no": "int32"}).to_parquet(path)
    os.utime(path, (stamp, stamp))


def test_ingest_and_monthly_totals_survive_a_restart(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    checkpoint_ingest = os.path.join(scratch_dir, "ckpt-ingest")
    checkpoint_monthly = os.path.join(scratch_dir, "ckpt-monthly")
    monthly_path = os.path.join(scratch_dir, "monthly")

    def run():
        feed_stream.start_ingest(feed_stream.feed_stream(spark, landing), scratch_dir, checkpoint_ingest).awaitTermination()
        feed_stream.start_monthly(feed_stream.feed_stream(spark, landing), monthly_path, checkpoint_monthly).awaitTermination()

    _land(landing, "a.csv", ["S,C,05-03-2024,R,L,Cat,Dish,100.00,4.0,1", "bad line"], 1_700_000_000)
    _land(landing, "b.csv", ["S,C,06-03-2024,R,L,Cat,Dish,50.00,4.0,1"], 1_700_000_100)
    run()
    _land(landing, "c.csv", ["S,C,01-01-2024,R,L,Cat,Dish,10.00,4.0,1"], 1_700_000_200)
    _land(landing, "b_resend.csv", ["S,C,06-03-2024,R,L,Cat,Dish,50.00,4.0,1"], 1_700_000_300)
    run()

    staged = feed_stream.read_batches(spark, table_path(scratch_dir, "staging"))
    keys = sorted((r.file_name, r.line_no) for r in staged.collect())
    assert keys == [("a.csv", 2), ("b.csv", 2), ("b_resend.csv", 2), ("c.csv", 2)]
    rejected = feed_stream.read_batches(spark, table_path(scratch_dir, "quarantine")).collect()
    assert [(r.file_name, r.reason) for r in rejected] == [("a.csv", "field_count")]
    monthly = {(r.year, r.month): (r.total_orders, str(r.revenue)) for r in spark.read.parquet(monthly_path).collect()}
    assert monthly == {(2024, 3): (3, "200.00"), (2024, 1): (1, "10.00")}


def test_distinct_rows_count_resends_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    out = os.path.join(scratch_dir, "distinct")
    checkpoint = os.path.join(scratch_dir, "ckpt")
    _land(landing, "a.csv", ["S,C,05-03-2024,Café,L,Cat,Dish,100.00,4.0,1",
                             "S,C,05-03-2024,CAFE,L,Cat,Dish,100.00,4.0,1"], 1_700_000_000)
    feed_stream.start_dedup(feed_stream.feed_stream(spark, landing), out, checkpoint).awaitTermination()
    _land(landing, "a_resend.csv", ["S,C,05-03-2024,Café,L,Cat,Dish,100.00,4.0,1"], 1_700_000_100)
    feed_stream.start_dedup(feed_stream.feed_stream(spark, landing), out, checkpoint).awaitTermination()
    assert spark.read.parquet(out).count() == 1


def test_star_facts_keep_their_keys_across_a_restart(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    star_dir = os.path.join(scratch_dir, "star")
    checkpoint = os.path.join(scratch_dir, "ckpt")

    def run():
        feed_stream.start_star_facts(feed_stream.feed_stream(spark, landing), star_dir, checkpoint).awaitTermination()

    def dims():
        return {r.restaurant_name: r.restaurant_id
                for r in feed_stream.read_batches(spark, table_path(star_dir, "dim_restaurant")).collect()}

    _land(landing, "a.csv", ["S,C,05-03-2024,Grill,L,Cat,Dish,100.00,4.0,1",
                             "S,C,05-03-2024,Diner,L,Cat,Dish,90.00,4.0,1",
                             "S,C,\\N,Diner,L,Cat,Dish,90.00,4.0,1"], 1_700_000_000)
    run()
    first = dims()
    _land(landing, "b.csv", ["S,C,06-03-2024,GRILL,L,Cat,Dish,80.00,4.0,1",
                             "S,C,06-03-2024,Kiosk,L,Cat,Dish,70.00,4.0,1",
                             "S,C,05-03-2024,Grill,L,Cat,Dish,100.00,4.0,1"], 1_700_000_100)
    run()
    second = dims()
    assert all(second[name] == key for name, key in first.items())
    assert set(second) == {"Grill", "Diner", "Kiosk"} and len(set(second.values())) == 3
    facts = feed_stream.read_batches(spark, table_path(star_dir, "facts_resolved")).collect()
    assert len(facts) == 4
    assert len({f.order_id for f in facts}) == 4
    grill = {f.restaurant_id for f in facts if f.restaurant_name.lower() == "grill"}
    assert grill == {first["Grill"]}


STARTS = {
    "ingest": feed_stream.start_ingest,
    "dedup": feed_stream.start_dedup,
    "monthly": feed_stream.start_monthly,
    "star facts": feed_stream.start_star_facts,
}


@pytest.mark.parametrize("name", STARTS)
def test_waiting_files_are_taken_together(spark, scratch_dir, name):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    for i in range(3):
        _land(landing, f"{i}.csv", [f"S,C,0{i + 1}-03-2024,R,L,Cat,Dish,100.00,4.0,1"], 1_700_000_000 + i)
    query = STARTS[name](feed_stream.feed_stream(spark, landing), os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt"))
    query.awaitTermination()
    assert len({p.batchId for p in query.recentProgress if p.numInputRows}) == 1


def test_a_small_size_takes_files_one_by_one_in_order(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    for name, stamp in (("b.csv", 1_700_000_100), ("c.csv", 1_700_000_200), ("a.csv", 1_700_000_000)):
        _land(landing, name, ["S,C,05-03-2024,R,L,Cat,Dish,100.00,4.0,1"], stamp)
    lines = feed_stream.feed_stream(spark, landing, bytes_per_trigger=1)
    feed_stream.start_ingest(lines, scratch_dir, os.path.join(scratch_dir, "ckpt")).awaitTermination()
    staged = spark.read.parquet(table_path(scratch_dir, "staging")).orderBy("batch_id").collect()
    assert [r.file_name for r in staged] == ["a.csv", "b.csv", "c.csv"]


def test_monthly_totals_keep_few_parts_of_state(spark, scratch_dir):
    landing, checkpoint = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "ckpt")
    os.makedirs(landing)
    _land(landing, "a.csv", ["S,C,05-03-2024,R,L,Cat,Dish,100.00,4.0,1"], 1_700_000_000)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        feed_stream.start_monthly(feed_stream.feed_stream(spark, landing), f"{scratch_dir}/monthly", checkpoint).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "16"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [name for name in os.listdir(f"{checkpoint}/state/0") if name.isdigit()]
    assert len(parts) == feed_stream.MONTHLY_STATE_PARTS
