"""Properties that hold whatever the data: dense keys, idempotence, exact bounds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starmart.jobs import reports as report_jobs
from starmart.jobs import staging as staging_jobs
from starmart.model import DIM_RESTAURANT
from starmart.operators import approx, keys, maintenance, quality
from starmart.plans import warehouse as plans
from starmart.schemas import BUSINESS_COLUMNS
from starmart.sources.tables import read_table
from support import data_dir


def test_surrogate_keys_are_dense_and_layout_independent(spark):
    rows = spark.range(0, 5000).select((F.col("id") % 137).alias("a"), (F.col("id") % 11).alias("b"))
    results = []
    for parts in (1, 3, 7, None):
        source = rows.repartition(parts) if parts else rows
        keyed = keys.add_surrogate_key(source, "k", ["a", "b"], num_partitions=parts + 2 if parts else None)
        got = keyed.orderBy("k").collect()
        assert [r.k for r in got] == list(range(1, 5001))
        results.append([(r.a, r.b) for r in got])
    assert results[0] == results[1] == results[2] == results[3]
    assert results[0] == sorted(results[0])


def test_surrogate_key_offset(spark):
    rows = spark.range(0, 10).select(F.col("id").alias("v"))
    offset = spark.createDataFrame([(100,)], "m long")
    got = sorted(r.k for r in keys.add_surrogate_key(rows, "k", ["v"], offset=offset).collect())
    assert got == list(range(101, 111))


def test_clean_is_idempotent_and_counts_add_up(spark):
    converted = staging_jobs.converted_rows(spark, data_dir("sf0.01"))
    clean = quality.dedup_distinct(converted)
    again = quality.dedup_distinct(clean)
    assert clean.count() == again.count()
    surplus = quality.surplus_duplicates(converted).count()
    assert converted.count() == clean.count() + surplus


def test_keep_first_agrees_with_distinct(spark):
    folder = data_dir("sf0.01")
    first = staging_jobs.dedup_keep_first(spark, folder)
    assert first.count() == staging_jobs.clean_staging(spark, folder).count()
    ids = first.select("id")
    assert ids.distinct().count() == ids.count()
    total = read_table(spark, folder, "order_rows").count()
    assert first.agg(F.max("id")).first()[0] <= total


def test_merge_twice_is_a_no_op(spark, scratch_dir):
    folder = data_dir("sf0.01")
    clean_path = os.path.join(scratch_dir, "clean.parquet")
    converted = staging_jobs.converted_rows(spark, folder)
    quality.dedup_distinct(converted).write.parquet(clean_path)
    batch = converted.limit(0).unionByName(converted.filter(F.col("city").startswith("A")))
    first = plans.merge_into_clean(batch, clean_path).count()
    second = plans.merge_into_clean(batch, clean_path).count()
    assert first == second == quality.dedup_distinct(converted).count()


def test_upsert_adds_nothing_the_second_time(spark):
    folder = data_dir("sf0.01")
    dim = report_jobs.warehouse(spark, folder).dim_restaurant
    names = staging_jobs.order_rows(spark, folder).select("restaurant_name").filter(F.col("restaurant_name").isNotNull())
    once = maintenance.upsert_dimension(names, dim, DIM_RESTAURANT)
    twice = maintenance.upsert_dimension(names, once, DIM_RESTAURANT)
    assert once.count() == twice.count() > dim.count()
    max_old = dim.agg(F.max("restaurant_id")).first()[0]
    new_ids = [r[0] for r in once.join(dim, "restaurant_id", "left_anti").select("restaurant_id").collect()]
    assert new_ids and min(new_ids) > max_old and len(set(new_ids)) == len(new_ids)


def test_approx_total_orders_within_two_percent(spark):
    facts = report_jobs.warehouse(spark, data_dir("sf0.1")).fact_orders
    estimate = approx.approx_total_orders(facts).first()[0]
    exact = facts.select("order_id").distinct().count()
    assert abs(estimate - exact) <= 0.02 * exact


def test_frequent_dishes_against_brute_force(spark):
    star = report_jobs.warehouse(spark, data_dir("sf0.01"))
    joined = star.fact_orders.join(star.dim_dish, "dish_id")
    total = joined.count()
    pdf = joined.select("dish_name").toPandas()
    pdf["k"] = pdf["dish_name"].str.lower()
    counts = pdf.groupby("k", dropna=False).size()
    got = {r.dish_name.lower(): r.order_cnt_estimate for r in approx.frequent_dishes(star).collect()}
    for key, c in counts.items():
        if c >= 0.01 * total:
            assert abs(got[key] - c) <= 0.001 * total
        if c < 0.009 * total:
            assert key not in got


def test_price_quantiles_rank_error(spark):
    star = report_jobs.warehouse(spark, data_dir("sf0.01"))
    got = {r.category: r for r in approx.price_quantiles(star).collect()}
    joined = star.fact_orders.join(star.dim_category, "category_id").select("category", "price_inr").toPandas()
    joined["k"] = joined["category"].fillna("<null>").str.lower()
    for category, group in joined.groupby("k"):
        prices = sorted(p for p in group["price_inr"] if p is not None)
        row = [r for c, r in got.items() if (c or "<null>").lower() == category][0]
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert any(abs(r / len(prices) - q) <= 0.01 for r in ranks), (category, q)


def test_report_plans_stay_in_the_jvm(spark):
    star = report_jobs.warehouse(spark, data_dir("sf0.01"))
    for df in [
        report_jobs.reports.monthly_trend(star),
        report_jobs.reports.top_restaurants_per_category(star),
        quality.dedup_distinct(staging_jobs.converted_rows(spark, data_dir("sf0.01"))),
    ]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_aggregate_facts_before_the_dimension_join(spark):
    star = report_jobs.warehouse(spark, data_dir("sf0.01"))
    plan = report_jobs.reports.top_restaurants(star)._jdf.queryExecution().optimizedPlan().toString()
    # The fact scan is aggregated by restaurant_id below the join with the dimension.
    join_at = plan.index("Join Inner")
    assert "Aggregate [restaurant_id" in plan[join_at:]


def test_business_columns_survive_cleaning(spark):
    clean = staging_jobs.clean_staging(spark, data_dir("sf0.001"))
    assert clean.columns == BUSINESS_COLUMNS


def test_append_table_continues_keys_and_repeats_rows(spark, scratch_dir):
    from starmart.sources.tables import append_table, write_table

    path = os.path.join(scratch_dir, "dim.parquet")
    write_table(spark.createDataFrame([(1, "a"), (2, "b")], "dish_id long, dish_name string"), path)
    batch = spark.createDataFrame([("c",), ("d",)], "dish_name string")
    once = append_table(batch, path, id_col="dish_id")
    assert sorted(map(tuple, once.collect())) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
    twice = append_table(batch, path, id_col="dish_id")
    assert sorted(r.dish_id for r in twice.collect()) == [1, 2, 3, 4, 5, 6]


def test_conform_schema_renames_adds_and_casts(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([("1", "x")], "n string, old string")
    schema = T.StructType([T.StructField("new", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("extra", T.DateType())])
    out = quality.conform_schema(df, schema, renames={"new": "old"})
    assert out.schema == schema
    assert tuple(out.first()) == ("x", 1, None)


def test_append_batch_reuses_members_and_keys_new_ones_above(spark):
    from starmart.functions import text_key
    from starmart.model import DIMENSIONS

    folder = data_dir("sf0.001")
    star = report_jobs.warehouse(spark, folder)
    clean = quality.dedup_distinct(staging_jobs.converted_rows(spark, folder))
    added, facts = maintenance.append_batch(clean, star)
    rows = facts.collect()
    assert len(rows) == maintenance.fact_candidates(clean).count()
    max_order = star.fact_orders.agg(F.max("order_id")).first()[0]
    ids = [r.order_id for r in rows]
    assert len(set(ids)) == len(ids) and min(ids) > max_order
    for spec in DIMENSIONS:
        dim = star.dimension(spec)
        new_ids = [r[0] for r in added[spec.name].select(spec.id_col).collect()]
        if new_ids:
            assert min(new_ids) > dim.agg(F.max(spec.id_col)).first()[0]
    # A restaurant name already in the dimension resolves to its smallest id there.
    existing = {r.k: r.i for r in star.dim_restaurant.groupBy(text_key("restaurant_name").alias("k"))
                .agg(F.min("restaurant_id").alias("i")).collect()}
    seen = 0
    for r in facts.select(text_key("restaurant_name").alias("k"), "restaurant_id").distinct().collect():
        if r.k in existing:
            assert r.restaurant_id == existing[r.k]
            seen += 1
    assert seen > 0


def test_denormalized_star_restores_the_clean_fact_rows(spark, scratch_dir):
    from starmart.functions import text_key
    from starmart.operators.dimensions import denormalize

    clean = quality.dedup_distinct(staging_jobs.converted_rows(spark, data_dir("sf0.001")))
    star, _ = plans.build_star(clean, scratch_dir)
    texts = ["state", "city", "location", "restaurant_name", "category", "dish_name"]

    def canon(df, date_col):
        return df.select(
            F.col(date_col).alias("d"), *[text_key(c).alias(c) for c in texts], "price_inr",
            F.col("rating").cast("decimal(4,2)").alias("rating"), "rating_count",
        )

    wide = canon(denormalize(star), "full_date")
    expected = canon(maintenance.fact_candidates(clean), "order_date")
    assert wide.count() == expected.count()
    assert wide.exceptAll(expected).count() == 0 and expected.exceptAll(wide).count() == 0


def test_null_names_form_one_group(spark):
    # Invented dimension rows for the test: two NULL-named members and a case variant.
    dim = spark.createDataFrame([(1, "Grill"), (2, None), (3, "GRILL"), (4, None)],
                                "restaurant_id long, restaurant_name string")
    survivors = {r.restaurant_id: r._survivor for r in maintenance.survivor_map(dim, DIM_RESTAURANT).collect()}
    assert survivors == {1: 1, 2: 2, 3: 1, 4: 2}
    values = spark.createDataFrame([(None,), ("grill",), ("Kiosk",)], "restaurant_name string")
    merged = maintenance.upsert_dimension(values, dim, DIM_RESTAURANT)
    added = merged.join(dim, "restaurant_id", "left_anti").collect()
    assert [(r.restaurant_id, r.restaurant_name) for r in added] == [(5, "Kiosk")]
