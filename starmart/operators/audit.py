"""Audits of a stored star: orphan foreign keys, repeated keys and row counts.

Each check reads one or a few columns of a table (the scans are pruned to
them), aggregates by key with map-side combining and reports a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import text_key
from starmart.model import DIMENSIONS, FACT_TABLE, Star
from starmart.operators.joins import join_small
from starmart.operators.quality import row_counts


def fact_key_figures(star: Star, keys: Sequence[str]) -> DataFrame:
    """One row per fact column in ``keys``, all from one pass over the facts.

    ``key_name``; ``row_count`` of the facts; ``orphan_rows`` whose non-NULL value its dimension lacks
    (0 for a column that refers to none); ``duplicate_keys`` held by several rows (NULL equals NULL) and their ``surplus_rows``.
    An empty fact table gives zeros. Facts are counted per column and value within
    each task, so a very common value is one row in the shuffle.
    """
    pairs = ", ".join(f"'{k}', CAST({k} AS BIGINT)" for k in keys)
    values = star.fact_orders.select(F.expr(f"stack({len(keys)}, {pairs}) AS (key_name, _value)"))
    counts = values.groupBy("key_name", "_value").agg(F.count(F.lit(1)).alias("_n"))
    ids = [
        star.dimension(spec).select(F.lit(spec.id_col).alias("key_name"), F.col(spec.id_col).cast("long").alias("_value"))
        for spec in DIMENSIONS
    ]
    known = reduce(DataFrame.unionByName, ids).distinct().withColumn("_known", F.lit(True))
    counts = counts.join(known, ["key_name", "_value"], "left")
    is_reference = F.col("key_name").isin([spec.id_col for spec in DIMENSIONS])
    orphan, repeated = is_reference & F.col("_value").isNotNull() & F.col("_known").isNull(), F.col("_n") > 1
    figures = {
        "row_count": F.col("_n"), "orphan_rows": F.when(orphan, F.col("_n")),
        "duplicate_keys": F.when(repeated, 1), "surplus_rows": F.when(repeated, F.col("_n") - 1),
    }

    def total(key: str, figure: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("key_name") == key, figure)), F.lit(0)).cast("long")

    per_key = [F.struct(F.lit(k).alias("key_name"), *[total(k, f).alias(n) for n, f in figures.items()]) for k in keys]
    return counts.agg(F.array(*per_key).alias("_keys")).select(F.inline("_keys"))


def check_foreign_keys(star: Star) -> DataFrame:
    """``foreign_key, orphan_rows`` for the five fact keys."""
    figures = fact_key_figures(star, [spec.id_col for spec in DIMENSIONS])
    return figures.select(F.col("key_name").alias("foreign_key"), "orphan_rows")


def orphan_facts(star: Star) -> DataFrame:
    """Facts with a key that is NULL or that no dimension row has."""
    facts = star.fact_orders
    columns = facts.columns
    found = F.lit(True)
    for spec in DIMENSIONS:
        known = f"_has_{spec.id_col}"
        members = star.dimension(spec).select(spec.id_col, F.lit(True).alias(known))
        facts, found = join_small(facts, members, spec.id_col, "left"), found & F.col(known).isNotNull()
    return facts.where(~found).select(*columns)


def repeated_keys(df: DataFrame, columns: tuple[str, ...], text: bool) -> DataFrame:
    """One row: ``duplicate_keys`` (values held by several rows) and ``surplus_rows``.

    Text compares ignoring case and accents; NULL equals NULL.
    """
    keys = [text_key(c).alias(f"_k{i}") if text else F.col(c) for i, c in enumerate(columns)]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return counts.agg(
        F.count(F.lit(1)).alias("duplicate_keys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
    )


def _dimension_key_checks(star: Star, names: dict[str, str]) -> DataFrame:
    parts = []
    for spec in DIMENSIONS:
        dim = star.dimension(spec)
        checks = [(spec.id_col, (spec.id_col,), False), (spec.key_name, spec.natural_key, spec.text)]
        parts += [
            repeated_keys(dim, columns, text).select(
                F.lit(names[spec.name]).alias("table_name"), F.lit(key).alias("key_name"), "duplicate_keys", "surplus_rows"
            )
            for key, columns, text in checks
        ]
    return reduce(DataFrame.unionByName, parts)


def check_unique_keys(star: Star, table_names: dict[str, str] | None = None) -> DataFrame:
    """Repeated surrogate keys and repeated natural keys, eleven rows.

    ``table_names`` maps star table names to the names to report.
    """
    names = {n: n for n in star.tables()} | (table_names or {})
    orders = repeated_keys(star.fact_orders, ("order_id",), text=False).select(
        F.lit(names[FACT_TABLE]).alias("table_name"), F.lit("order_id").alias("key_name"), "duplicate_keys", "surplus_rows"
    )
    return _dimension_key_checks(star, names).unionByName(orders)


def star_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each named table."""
    return row_counts(tables)


def star_audit(star: Star, table_names: dict[str, str] | None = None) -> DataFrame:
    """Row counts, orphan keys and repeated keys in one long report; the facts are read once.

    Columns ``check, table_name, key_name, value``.
    """
    names = {n: n for n in star.tables()} | (table_names or {})
    facts = fact_key_figures(star, [*[spec.id_col for spec in DIMENSIONS], "order_id"]).select(
        F.lit(names[FACT_TABLE]).alias("table_name"), "key_name",
        F.expr("""explode(IF(key_name = 'order_id',
            map('row_count', row_count, 'duplicate_keys', duplicate_keys, 'surplus_rows', surplus_rows),
            map('orphan_rows', orphan_rows))) AS (check, value)"""),
    )
    counts = row_counts({names[spec.name]: star.dimension(spec) for spec in DIMENSIONS}).select(
        "table_name", F.lit(None).cast("string").alias("key_name"), F.lit("row_count").alias("check"),
        F.col("row_count").alias("value"),
    )
    # Each key check is computed once and unpivoted into its two figures.
    unique = _dimension_key_checks(star, names).select(
        "table_name", "key_name",
        F.expr("stack(2, 'duplicate_keys', duplicate_keys, 'surplus_rows', surplus_rows) AS (check, value)"),
    )
    # A row count belongs to the table, not to the key that it was counted by.
    key_name = F.when(F.col("check") != "row_count", F.col("key_name")).alias("key_name")
    return facts.unionByName(counts).unionByName(unique).select("check", "table_name", key_name, "value")
