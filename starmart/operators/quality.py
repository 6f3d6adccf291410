"""Data quality checks and de-duplication of staging rows.

Two staging rows are equal when all ten business columns are equal, text
compared ignoring case and accents (see ``starmart.functions.text``), NULL equal
to NULL and floats compared exactly. Every group of equal rows is found with one
aggregation on binary keys, combined map-side before the shuffle, so a key
holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import is_invalid_date_text, key_name, parse_order_date, spend_bucket, text_key
from starmart.functions.dates import DATE_FORMAT
from starmart.schemas import BUSINESS_COLUMNS, TEXT_COLUMNS


def convert_date_column(
    df: DataFrame, col: str = "order_date", fmt: str = DATE_FORMAT, on_error: str = "null"
) -> DataFrame:
    """Replace day-month-year text in ``col`` with a date, keeping name and position.

    With ``on_error="null"`` text that is not a real day becomes NULL; with
    ``"raise"`` the job fails on the first such value, as a strict load would.
    """
    parsed = parse_order_date(col, fmt)
    if on_error == "raise":
        bad = F.col(col).isNotNull() & parsed.isNull()
        message = F.concat(F.lit(f"invalid date in {col}: "), F.col(col))
        parsed = F.when(bad, F.raise_error(message).cast("date")).otherwise(parsed)
    elif on_error != "null":
        raise ValueError("on_error must be 'null' or 'raise'")
    return df.withColumn(col, parsed)


def check_date_conversion(
    df: DataFrame, col: str = "order_date", fmt: str = DATE_FORMAT, limit: int = 10
) -> DataFrame:
    """The first ``limit`` texts in binary order (NULLs first) beside their parsed dates."""
    return (
        df.select(F.col(col), parse_order_date(col, fmt).alias(f"{col}_new"))
        .orderBy(F.col(col).asc_nulls_first())
        .limit(limit)
    )


def conform_schema(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename, add, drop, reorder and retype columns to match ``schema``.

    ``renames`` maps new names to existing ones. Missing columns become NULL.
    """
    renames = renames or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        source = renames.get(field.name, field.name)
        base = F.col(source) if source in present else F.lit(None)
        cols.append(base.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def find_blank_rows(df: DataFrame, cols: Sequence[str] = TEXT_COLUMNS, trim: bool = False) -> DataFrame:
    """Rows where any of ``cols`` is the empty string (or only spaces, with ``trim``).

    NULL never matches.
    """
    def blank(c: str) -> Column:
        value = F.trim(F.col(c)) if trim else F.col(c)
        return value == ""

    cond = blank(cols[0])
    for c in cols[1:]:
        cond = cond | blank(c)
    return df.filter(F.coalesce(cond, F.lit(False)))


def bucketize(df: DataFrame, col: str = "price_inr", contiguous: bool = False,
              name: str = "customer_spend") -> DataFrame:
    """Add the spend bucket of ``col`` as ``name``."""
    return df.withColumn(name, spend_bucket(col, contiguous))


def find_invalid_dates(df: DataFrame, col: str = "order_date") -> DataFrame:
    """Rows whose date text is present but is not a valid day-month-year date."""
    return df.filter(is_invalid_date_text(col))


# Output names of the NULL profile, in order, with the column each one counts.
NULL_PROFILE_COLUMNS = [
    ("null_state", "state"),
    ("null_city", "city"),
    ("null_restaurant", "restaurant_name"),
    ("null_location", "location"),
    ("null_category", "category"),
    ("null_dish", "dish_name"),
    ("null_price", "price_inr"),
    ("null_rating", "rating"),
    ("null_count", "rating_count"),
    ("null_date", "order_date"),
]


def null_profile(
    df: DataFrame, columns: Sequence[tuple[str, str]] = NULL_PROFILE_COLUMNS, weight: str | None = None
) -> DataFrame:
    """One row of NULL counts, computed in a single pass.

    ``weight`` names a column that says how many rows each row stands for.
    """
    def nulls(c: str) -> Column:
        missing = F.col(c).isNull()
        return F.count_if(missing) if weight is None else F.coalesce(F.sum(F.when(missing, F.col(weight))), F.lit(0)).cast("long")

    return df.agg(*[nulls(c).alias(name) for name, c in columns])


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _group_keys(columns: Sequence[str], text_columns: Sequence[str]) -> list[Column]:
    return [text_key(c).alias(key_name(c)) if c in text_columns else F.col(c) for c in columns]


def equal_row_groups(
    df: DataFrame,
    columns: Sequence[str] = BUSINESS_COLUMNS,
    text_columns: Sequence[str] = TEXT_COLUMNS,
) -> DataFrame:
    """One row per group of equal rows: the columns (one spelling each) and ``cnt``."""
    keys = _group_keys(columns, text_columns)
    grouped = df.groupBy(*keys).agg(
        *[F.min(c).alias(c) for c in columns if c in text_columns],
        F.count(F.lit(1)).alias("cnt"),
    )
    return grouped.select(*columns, "cnt")


def dedup_distinct(
    df: DataFrame,
    columns: Sequence[str] = BUSINESS_COLUMNS,
    text_columns: Sequence[str] = TEXT_COLUMNS,
) -> DataFrame:
    """One row per group of equal rows; running it on its own output changes nothing."""
    return equal_row_groups(df, columns, text_columns).select(*columns)


def find_duplicates(
    df: DataFrame,
    columns: Sequence[str] = BUSINESS_COLUMNS,
    text_columns: Sequence[str] = TEXT_COLUMNS,
) -> DataFrame:
    """Groups of equal rows holding more than one row, with their row count ``cnt``."""
    return equal_row_groups(df, columns, text_columns).filter(F.col("cnt") > 1)


_COPIES_PER_TASK = 100_000


def surplus_duplicates(
    df: DataFrame,
    columns: Sequence[str] = BUSINESS_COLUMNS,
    text_columns: Sequence[str] = TEXT_COLUMNS,
) -> DataFrame:
    """All copies but one of each group: ``n - 1`` rows with copy numbers 2..n as ``cnt``.

    Built from the group counts, so no group is ever sorted or gathered whole. Large
    groups are cut into blocks of copy numbers that different tasks write out.
    """
    blocks = find_duplicates(df, columns, text_columns).select(
        *columns, "cnt", F.explode(F.sequence(F.lit(2), F.col("cnt").cast("int"), F.lit(_COPIES_PER_TASK))).alias("_from"))
    last = F.least(F.col("cnt").cast("int"), F.col("_from") + (_COPIES_PER_TASK - 1))
    # A block is one short row until it is written out, so the number of tasks must not follow from its size.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(tasks, *columns, "_from").select(*columns, F.explode(F.sequence("_from", last)).alias("cnt"))


def dedup_keep_first(
    df: DataFrame,
    id_col: str = "id",
    columns: Sequence[str] = BUSINESS_COLUMNS,
    text_columns: Sequence[str] = TEXT_COLUMNS,
) -> DataFrame:
    """Keep the row with the smallest ``id_col`` of each group, with its own spelling.

    Surviving ids are not renumbered.
    """
    keys = _group_keys(columns, text_columns)
    first = F.min(F.struct(F.col(id_col), *[F.col(c) for c in columns])).alias("_first")
    return df.groupBy(*keys).agg(first).select(
        F.col(f"_first.{id_col}").alias(id_col), *[F.col(f"_first.{c}").alias(c) for c in columns]
    )


def staging_quality_summary(staging_text: DataFrame) -> DataFrame:
    """One row: rows, invalid_dates, blank_rows, duplicate_groups, surplus_rows, clean_rows.

    ``staging_text`` holds the order date as text. One scan counts rows, invalid
    dates and blanks; one aggregation over the equal-row groups gives the rest.
    """
    blank_cond = F.lit(False)
    for c in TEXT_COLUMNS:
        blank_cond = blank_cond | F.coalesce(F.col(c) == "", F.lit(False))
    scan = staging_text.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_invalid_date_text("order_date")).alias("invalid_dates"),
        F.count_if(blank_cond).alias("blank_rows"),
    )
    groups = equal_row_groups(convert_date_column(staging_text)).agg(
        F.count_if(F.col("cnt") > 1).alias("duplicate_groups"),
        F.coalesce(F.sum(F.col("cnt") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
        F.count(F.lit(1)).alias("clean_rows"),
    )
    # Both sides are single rows.
    return scan.crossJoin(F.broadcast(groups)).select(
        "rows", "invalid_dates", "blank_rows", "duplicate_groups", "surplus_rows", "clean_rows"
    )
