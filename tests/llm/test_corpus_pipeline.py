"""Every stage of the corpus pipeline on documents made here, with null and repeated ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from starmart.sources.tables import write_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed, n=120):
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(3000)}" for _ in range(n))


@pytest.fixture()
def tables(spark, scratch_dir):
    """Made-up documents: 40 plain ones, one loaded three times, two without an id, one id with two texts."""
    rows = [(i, _text(i), "en", "ab"[i % 2], 1) for i in range(40)]
    rows += [(40, _text(40), "en", "a", 1)] * 3 + [(None, _text(41), "en", "b", 1), (None, _text(42), "en", None, 1)]
    rows += [(43, _text(43), "en", "a", 1), (43, _text(44), "en", "a", 1)]
    write_table(spark.createDataFrame([(i, 1, 0) for i in range(44)], "doc_id long, quality int, toxic int"), f"{scratch_dir}/labels.parquet")
    write_table(spark.createDataFrame([(1, _text(3, 60)), (2, None)], "item_id long, text string"), f"{scratch_dir}/benchmark.parquet")
    return write_table(spark.createDataFrame(rows, DOCS), f"{scratch_dir}/documents.parquet"), scratch_dir


def _rows(df):
    return sorted((repr(r.doc_id), r.text) for r in df.collect())


def test_filtering_stages_judge_each_row(spark, tables):
    docs, folder = tables
    rows = _rows(docs)
    short = docs.limit(1).selectExpr("cast(null as long) doc_id", "'too short' text", "lang", "source", "n_chars")
    good = corpus_pipeline.keep_good(spark, write_table(docs.union(short), f"{folder}/with_short"), folder)
    trusted = [r for r in rows if r[0] != "None"]
    assert good.columns == docs.columns and [r for r in _rows(good) if r[0] != "None"] == trusted
    assert set(_rows(good)) <= set(rows)
    assert _rows(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, folder)) == sorted(set(rows))
    assert _rows(corpus_pipeline.drop_contaminated(spark, docs, folder)) == [r for r in rows if r != ("3", _text(3))]


def test_mix_and_shards_neither_lose_nor_multiply_rows(spark, tables):
    docs, folder = tables
    mixed = write_table(corpus_pipeline.mix(spark, docs, folder), f"{folder}/mixed")
    counts = {row: _rows(mixed).count(row) / _rows(docs).count(row) for row in _rows(docs)}
    assert mixed.columns == docs.columns and set(_rows(mixed)) <= set(_rows(docs)) and max(counts.values()) <= 3
    assert abs(mixed.count() - docs.count()) <= 3 and any(id == "None" for id, _ in _rows(mixed))
    sharded = corpus_pipeline.shard(spark, mixed, folder)
    assert _rows(sharded) == _rows(mixed) and len({(r.shard, r.slot) for r in sharded.collect()}) == mixed.count()


def test_stages_take_a_table_without_rows(spark, tables):
    docs, folder = tables
    none = write_table(docs.limit(0), f"{folder}/none")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
