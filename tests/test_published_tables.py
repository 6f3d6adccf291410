"""Outputs with fixed names, repeated rows and very common keys, on stored tables and invented rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.jobs import staging, warehouse
from starmart.model import STAR_TABLES, TEXT_DIMENSIONS
from starmart.operators import dimensions, keys
from starmart.operators.joins import join_members
from starmart.operators.quality import convert_date_column, dedup_distinct
from starmart.sources import versions
from support import data_dir

# Each job and tables that it writes.
JOBS = {
    staging.write_table: ["order_rows"],
    staging.append_table: ["order_rows"],
    staging.clean_staging: ["clean", "null_profile", "blank_rows", "duplicate_groups"],
    warehouse.ingest_feed_files: ["staging", "quarantine", "feed_counts"],
    warehouse.load_latest_files: ["staging", "quarantine", "skipped_files"],
    warehouse.build_star: [*STAR_TABLES],
    warehouse.refresh_warehouse: ["staging", "clean", *STAR_TABLES],
    warehouse.publish_reports: ["clean", "monthly_trend", "top_dishes", *STAR_TABLES],
    warehouse.append_batch_to_star: [*STAR_TABLES],
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_running_a_job_again_leaves_one_copy(spark, job):
    sizes = []
    for _ in range(2):
        job(spark, data_dir("sf0.001"))
        sizes.append({table: versions.read_published(spark, job.__name__, table).count() for table in JOBS[job]})
    assert sizes[0] == sizes[1] and max(sizes[0].values()) > 0


def test_readers_see_whole_versions_only(spark):
    publish = lambda rows, **how: versions.publish_rows(spark, "whole_versions", {"a": rows, "b": rows}, **how)
    read = lambda table: sorted(r.id for r in versions.read_published(spark, "whole_versions", table).collect())
    publish(spark.range(3))
    begun = versions.read_published(spark, "whole_versions", "a")
    failing = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        versions.publish_rows(spark, "whole_versions", {"a": spark.range(9), "b": failing}, replace=True)
    assert read("a") == read("b") == [0, 1, 2]
    publish(spark.range(7, 8))
    assert read("a") == read("b") == [0, 1, 2, 7]
    publish(begun, replace=True)
    assert read("a") == [0, 1, 2] and begun.count() == 3
    assert versions.outdated_folders(spark, "whole_versions").count() == 4
    with pytest.raises(ValueError):
        versions.read_published(spark, "whole_versions", "c")


def test_equal_rows_are_numbered_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(keys, "KEYS_PER_TASK", 1000)
    rows = spark.range(10_000).select(F.lit("b").alias("name"), F.lit(None).cast("int").alias("n")).union(
        spark.createDataFrame([("a", 1), (None, 2), ("c", 1), ("c", 1), ("a", 0)], "name string, n int"))
    order = [F.col("name").asc_nulls_first(), F.col("n").asc_nulls_first()]
    numbered = keys.number_repeated_rows(rows, "key", order, offset=spark.createDataFrame([(100,)], "m long"))
    found = numbered.orderBy("key").collect()
    assert [r.key for r in found] == list(range(101, 10_106))
    assert [(r.name, r.n) for r in found] == [(None, 2), ("a", 0), ("a", 1), *[("b", None)] * 10_000, ("c", 1), ("c", 1)]
    assert numbered.where("name = 'b'").groupBy(F.spark_partition_id()).count().count() > 1
    assert keys.number_repeated_rows(rows.limit(0), "key", order).count() == 0


def test_a_very_common_name_is_not_shuffled(spark):
    # One name has nine tenths of the rows, and the table of names counts as too large to broadcast.
    rows = spark.range(9000).select("id", F.lit("chain").alias("name")).union(
        spark.range(9000, 10_000).select("id", F.concat(F.lit("n"), F.col("id") % 50)))
    members = spark.createDataFrame([("chain", 0), *[(f"n{i}", i + 1) for i in range(45)]], "name string, member int")
    joined = join_members(rows, members, ["name"], max_rows=0, hot_keys=1)
    expected = rows.join(members, "name")
    assert joined.count() == expected.count() == 9900 and joined.exceptAll(expected).count() == 0
    shuffled = joined.where("name <> 'chain'").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert shuffled < 900


def test_one_pass_finds_the_members_of_every_dimension(spark):
    clean = keys.materialize(dedup_distinct(convert_date_column(staging.order_rows(spark, data_dir("sf0.001")))))
    members = keys.materialize(dimensions.all_members(clean))
    for spec in TEXT_DIMENSIONS:
        expected = dimensions.build_dimension(clean, spec)
        assert sorted(map(repr, dimensions.key_members(members, spec).collect())) == sorted(map(repr, expected.collect()))
    assert dimensions.key_members(members, dimensions.DIM_DATE).exceptAll(dimensions.dim_date(clean)).count() == 0
