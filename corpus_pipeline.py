"""Turn a table of documents into sharded training text.

``run(spark, data_dir)`` applies the stages to ``documents`` in order: quality
rules, removal of near duplicates, removal of texts that hold test items, mixing of
sources by weight, and sharding. ``data_dir`` also holds ``labels`` and
``benchmark``. Each stage's result is stored before the next one reads it, so a lost
executor repeats a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.contamination import find_test_items
from starmart.llm.jaccard_join import jaccard_components
from starmart.llm.jobs import is_contaminated, trusted_documents
from starmart.llm.mixing import mix_sources
from starmart.llm.quality import judge_quality
from starmart.llm.shards import assign_shards
from starmart.operators.joins import join_small
from starmart.operators.keys import materialize
from starmart.session import new_run_dir
from starmart.sources.tables import read_table, write_table


# Names a stored row within a stage, as ids may be null or repeated.
ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number for each row, which stays the same as long as the stored table does."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return join_small(docs, materialize(dropped.select(ROW)), ROW, "left_anti").drop(ROW)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Rows with a null or repeated id are judged by their own text, as all others.
    """
    docs = _numbered(docs)
    trusted = join_small(docs.select(ROW, "doc_id"), materialize(trusted_documents(spark, data_dir)), "doc_id", "left_semi")
    return _without(docs, judge_quality(docs, trusted.select(ROW), id_col=ROW).where("not kept"))


def _with_unique_ids(docs: DataFrame) -> DataFrame:
    """Add ``_id``: the document's id, or a number above all ids where it is null or an earlier row has it."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(ROW).alias("_first"), F.count("*").alias("_n"))
    firsts = materialize(repeated.where("_n > 1").select("doc_id", "_first"))
    own = F.col("doc_id").isNotNull() & (F.coalesce("_first", ROW) == F.col(ROW))
    return join_small(docs, firsts, "doc_id", "left").withColumn(
        "_id", F.when(own, F.col("doc_id")).otherwise(F.lit(1 << 62) + F.col(ROW))).drop("_first")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id.

    A document loaded twice stays once. Rows with the same id but different texts all stay,
    and so do texts without words. Null ids count as larger than all others.
    """
    columns, docs = docs.columns, _with_unique_ids(_numbered(docs))
    dropped = materialize(jaccard_components(docs, id_col="_id").where("component_id <> _id").select("_id"))
    return join_small(docs, dropped, "_id", "left_anti").select(columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share less than a twentieth of their words with test items.

    Rows with a null or repeated id are judged by their own text, as all others.
    """
    docs = _numbered(docs)
    return _without(docs, find_test_items(docs, read_table(spark, data_dir, "benchmark"), id_col=ROW).where(is_contaminated()))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, in whole.

    Rows with a null or repeated id are taken one by one, as all others.
    """
    columns, docs = docs.columns, _numbered(docs)
    copies = materialize(mix_sources(docs, id_col=ROW, order_col="doc_id").where("copies > 0").select(ROW, "copies"))
    return join_small(docs, copies, ROW).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the shard and slot of each row; a repeated document has one for each copy."""
    columns, docs = docs.columns, _numbered(docs)
    places = materialize(assign_shards(docs, id_col=ROW).select(ROW, "shard", "slot"))
    return join_small(docs, places, ROW).select(*columns, "shard", "slot")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_near_duplicates),
    ("contamination", drop_contaminated),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{i}")
    return docs
