"""Loading the delivered feed: CSV files stored as numbered lines.

Each delivered file is a header line followed by comma-separated data lines in
the header's column order. Parsing is a narrow projection over the lines (no
shuffle): a trailing carriage return is dropped, the line splits on commas
outside double quotes, quoted fields are unquoted, and the three numeric fields
are validated against their patterns before they are cast, so a bad value never
raises. A line that does not parse is quarantined with a reason:

- ``empty``: nothing is left after removing a trailing carriage return
- ``field_count``: the line does not have exactly ten fields
- ``bad_number``: a numeric field is neither ``\\N``, empty nor a number
  that fits its column

Nothing is de-duplicated here: resent files and repeated lines load again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.csv_fields import (
    COUNT_PATTERN,
    PRICE_PATTERN,
    RATING_PATTERN,
    is_valid_number,
    numeric_text,
    quote_count,
    split_fields,
    strip_trailing_cr,
    text_value,
    unquote,
)
from starmart.schemas import BUSINESS_COLUMNS, PRICE_TYPE

FIELD_COUNT = len(BUSINESS_COLUMNS)
HEADER_LINE = 1

STAGED_COLUMNS = ["file_name", "line_no", *BUSINESS_COLUMNS]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines (line number above 1) into typed fields and a ``reason``.

    ``reason`` is NULL for a line that parses. Output columns: ``file_name``,
    ``line_no``, ``line`` (as stored), the ten business columns and ``reason``.
    Each step is its own projection so that the split and the checks run once
    per line.
    """
    numeric = {"price_inr": PRICE_PATTERN, "rating": RATING_PATTERN, "rating_count": COUNT_PATTERN}
    data = lines.filter(F.col("line_no") > HEADER_LINE)
    step1 = data.select("file_name", "line_no", "line", strip_trailing_cr(F.col("line")).alias("_body"))
    step2 = step1.select("*", quote_count(F.col("_body")).alias("_quotes"))
    # Most lines have no quotes, so nothing to remove from their fields.
    fields = F.when(F.col("_quotes") == 0, F.split("_body", ",", -1)).otherwise(
        F.transform(split_fields(F.col("_body"), F.col("_quotes")), unquote))
    step3 = step2.select("file_name", "line_no", "line", "_body", fields.alias("_f"))
    values = []
    for i, name in enumerate(BUSINESS_COLUMNS):
        field = F.get(F.col("_f"), i)
        value = numeric_text(field) if name in numeric else text_value(field)
        values.append(value.alias(name))
    step4 = step3.select(
        "file_name", "line_no", "line", "_body", F.size("_f").alias("_n"), *values
    )
    typed = {"price_inr": PRICE_TYPE, "rating": "float", "rating_count": "int"}
    numbers_ok = F.lit(True)
    for name, pattern in numeric.items():
        numbers_ok = numbers_ok & is_valid_number(F.col(name), pattern, typed[name])
    reason = (
        F.when(F.col("_body") == "", F.lit("empty"))
        .when(F.col("_n") != FIELD_COUNT, F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    # Spark moves filters on ``reason`` below projections, with a copy of all checks and of the split for
    # each use of a field. It doesn't move them below an ``explode``, here of one value for each line.
    step5 = step4.select("*", F.explode(F.array(reason)).alias("reason"))
    good = F.col("reason").isNull()
    return step5.select(
        "file_name",
        "line_no",
        "line",
        *[
            F.when(good, F.col(c).try_cast(typed[c]) if c in typed else F.col(c)).alias(c)
            for c in BUSINESS_COLUMNS
        ],
        "reason",
    )


def loaded_rows(parsed: DataFrame) -> DataFrame:
    """Lines that parse: ``file_name``, ``line_no`` and the ten business columns."""
    return parsed.filter(F.col("reason").isNull()).select(*STAGED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines that do not parse, with the line as stored and the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def reconcile_counts(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Declared rows against data lines received and rows loaded, per delivered file.

    ``data_lines`` counts non-empty lines after the header; ``status`` is
    ``undeclared``, ``match``, ``short`` or ``over``.
    """
    per_file = parsed.groupBy("file_name").agg(
        F.count_if(F.coalesce(F.col("reason") != "empty", F.lit(True))).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("loaded_rows"),
    )
    joined = files.select("file_name", "declared_rows").join(per_file, "file_name", "left")
    data_lines = F.coalesce(F.col("data_lines"), F.lit(0)).cast("long")
    loaded = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("long")
    declared = F.col("declared_rows")
    status = (
        F.when(declared.isNull(), "undeclared")
        .when(data_lines == declared, "match")
        .when(data_lines < declared, "short")
        .otherwise("over")
    )
    return joined.select(
        "file_name", "declared_rows", data_lines.alias("data_lines"), loaded.alias("loaded_rows"),
        status.alias("status"),
    )
