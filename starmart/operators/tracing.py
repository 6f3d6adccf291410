"""What became of each delivered line on its way to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import text_key
from starmart.operators.dimensions import FACT_NATURAL_COLUMNS
from starmart.operators.joins import join_small
from starmart.operators.keys import materialize
from starmart.operators.quality import convert_date_column
from starmart.schemas import BUSINESS_COLUMNS, TEXT_COLUMNS


def trace_lines(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """``outcome`` of every parsed feed line, and the line that was kept for it.

    A line is ``rejected`` if it did not parse, ``repeated`` if an equal line came first,
    ``incomplete`` if it lacks a value that facts need, and otherwise ``loaded``. The first of
    equal lines is the one whose file arrived first, then by file name and line number;
    files that ``files`` does not list come last. ``kept_file`` and ``kept_line_no``
    name it on every line of its group and are NULL for rejected lines.
    """
    equal = F.struct(*[(text_key(c) if c in TEXT_COLUMNS else F.col(c)).alias(c) for c in BUSINESS_COLUMNS])
    complete = F.lit(True)
    for column in FACT_NATURAL_COLUMNS:
        complete = complete & F.col(column).isNotNull()
    # One digest stands for the ten values. Adding zero makes -0.0 equal to 0.0, as grouping does.
    rows = convert_date_column(parsed).withColumn("rating", F.col("rating") + F.lit(0).cast("float"))
    rows = materialize(rows.select(
        "file_name", "line_no", F.when(F.col("reason").isNull(), F.sha2(F.to_json(equal, {"ignoreNullFields": "false"}), 256)).alias("_row"),
        complete.alias("_complete"),
    ))
    good = join_small(rows.where("_row IS NOT NULL"), files.select("file_name", "arrived_at"), "file_name", "left")
    place = F.struct(F.col("arrived_at").isNull(), "arrived_at", "file_name", "line_no")
    first = good.groupBy("_row").agg(F.min(place).alias("_first")).select(
        "_row", F.col("_first.file_name").alias("kept_file"), F.col("_first.line_no").alias("kept_line_no"))
    kept = (F.col("file_name") == F.col("kept_file")) & (F.col("line_no") == F.col("kept_line_no"))
    outcome = F.when(~kept, "repeated").when(F.col("_complete"), "loaded").otherwise("incomplete")
    columns = ["file_name", "line_no", "outcome", "kept_file", "kept_line_no"]
    traced = good.join(first, "_row").withColumn("outcome", outcome).select(*columns)
    rejected = rows.where("_row IS NULL").select(
        "file_name", "line_no", F.lit("rejected").alias("outcome"),
        F.lit(None).cast("string").alias("kept_file"), F.lit(None).cast("int").alias("kept_line_no"))
    return traced.unionByName(rejected)
