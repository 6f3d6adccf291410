"""Resent feed files: whether they repeat their original, and which version to load.

Files and lines come with a ``table_name``, as resends may be kept apart from the
feed. A resend carries its original's name with ``_resend`` before the ending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.csv_fields import strip_trailing_cr
from starmart.operators.joins import join_small
from starmart.operators.keys import materialize
from starmart.sources.feed import HEADER_LINE

RESEND_ENDING = "_resend.csv"
FILE_KEY = ["table_name", "file_name"]


def original_name(file_name: Column) -> Column:
    """The name without one ``_resend`` before its ending; other names stay as they are."""
    return F.regexp_replace(file_name, r"_resend\.csv\z", ".csv")


def compare_resends(files: DataFrame, lines: DataFrame, feed: str = "feed_files") -> DataFrame:
    """Per resent file, whether its data lines equal those of its original in table ``feed``.

    Returns ``table_name``, ``file_name``, ``original_name`` and ``same_lines``, which is
    NULL without an original. Lines are equal if number and text are, a carriage return
    at the end aside. Only lines of resends and their originals are shuffled, by line.
    """
    resends = files.where(F.endswith("file_name", F.lit(RESEND_ENDING))).select(
        *FILE_KEY, original_name(F.col("file_name")).alias("original_name")).distinct()
    originals = files.where(F.col("table_name") == feed).select(
        F.col("file_name").alias("original_name"), F.lit(True).alias("has_original")).distinct()
    pairs = materialize(resends.join(originals, "original_name", "left"))
    body = lines.where(F.col("line_no") > HEADER_LINE).select(*FILE_KEY, "line_no", strip_trailing_cr(F.col("line")).alias("body"))
    sent_again = join_small(body, pairs.select(*FILE_KEY), FILE_KEY).withColumn("resent", F.lit(True))
    # A file may have been sent again more than once; its lines then count for each resend.
    sent_first = join_small(
        body.where(F.col("table_name") == feed).select(F.col("file_name").alias("original_name"), "line_no", "body"),
        pairs.where("has_original"), "original_name").select(*FILE_KEY, "line_no", "body", F.lit(False).alias("resent"))
    per_line = sent_again.union(sent_first).groupBy(*FILE_KEY, "line_no", "body").agg(
        (F.bool_or("resent") & F.bool_or(~F.col("resent"))).alias("in_both"))
    same = per_line.groupBy(*FILE_KEY).agg(F.bool_and("in_both").alias("same"))
    return pairs.join(same, FILE_KEY, "left").select(
        *FILE_KEY, "original_name", F.when(F.col("has_original"), F.coalesce("same", F.lit(True))).alias("same_lines"))


def mark_latest_versions(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every file with its number of ``data_lines`` and whether it is the version to load.

    Of a delivery's versions, one that has all its declared rows wins over one cut
    short, a longer one over a shorter one if all were cut short, then the one that
    arrived last, then the greater name and table name.
    """
    filled = (F.col("line_no") > HEADER_LINE) & (strip_trailing_cr(F.col("line")) != "")
    counts = lines.where(filled).groupBy(*FILE_KEY).agg(F.count("*").alias("data_lines"))
    counted = files.join(counts, FILE_KEY, "left").fillna(0, "data_lines")
    complete = F.coalesce(F.col("data_lines") >= F.col("declared_rows"), F.lit(True))
    order = F.struct(complete.alias("complete"), F.when(~complete, F.col("data_lines")).alias("lines"),
                     "arrived_at", "file_name", "table_name")
    versions = materialize(counted.withColumn("delivery", original_name(F.col("file_name"))).withColumn("order", order))
    best = versions.groupBy("delivery").agg(F.max("order").alias("best"))
    return versions.join(best, "delivery").select(*files.columns, "data_lines", (F.col("order") == F.col("best")).alias("is_latest"))
