"""Keeping an existing star up to date: new members, appended facts, repairs.

Existing keys never change. A value matches an existing member when its
natural key is equal under the text rule (dates by day); when several members
match, the smallest id wins. New members and new facts get keys above the
largest key in use, taken from a one-row aggregate rather than collected to the Spark
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import key_name, text_key
from starmart.model import DIM_DATE, DIMENSIONS, DimensionSpec, Star
from starmart.operators.dimensions import FACT_NATURAL_COLUMNS, date_attributes, each_once
from starmart.operators.joins import join_members, join_small
from starmart.operators.keys import add_surrogate_key, materialize
from starmart.schemas import FACT_COLUMNS, FACT_RATING_TYPE
from starmart.session import run_concurrently


def _member_keys(spec: DimensionSpec) -> list:
    if spec.text:
        return [text_key(c).alias(key_name(c)) for c in spec.natural_key]
    return [F.col(c).alias(key_name(c)) for c in spec.natural_key]


def _keys(spec: DimensionSpec) -> list[str]:
    return [key_name(c) for c in spec.natural_key]


def max_id(df: DataFrame, id_col: str) -> DataFrame:
    """One row, one column: the largest ``id_col`` (0 for an empty table)."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("_max_id"))


def largest_keys(facts: DataFrame) -> DataFrame:
    """One row with the largest ``order_id`` and the largest id that the facts refer to in each dimension (0 for none)."""
    columns = ["order_id", *[spec.id_col for spec in DIMENSIONS]]
    return facts.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in columns])


def existing_members(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per natural key group of a dimension: its smallest id and that row's spelling."""
    first = F.min(F.struct(F.col(spec.id_col), *[F.col(c) for c in spec.natural_key])).alias("_first")
    grouped = dim.groupBy(*_member_keys(spec)).agg(first)
    return grouped.select(
        *_keys(spec),
        F.col(f"_first.{spec.id_col}").alias(spec.id_col),
        *[F.col(f"_first.{c}").alias(c) for c in spec.natural_key],
    )


def new_members(values: DataFrame, dim: DataFrame, spec: DimensionSpec, used: DataFrame | None = None) -> DataFrame:
    """Groups of ``values`` matching no member, keyed above the dimension's largest id.

    ``values`` holds the natural key columns. Returns the dimension's columns. With ``used``
    (see ``largest_keys``), keys also start above every id that a fact refers to, so that facts
    whose member is missing don't pass to a new one.
    """
    ids = dim.select(spec.id_col) if used is None else dim.select(spec.id_col).unionByName(used.select(spec.id_col))
    incoming = each_once(values.select(*spec.natural_key)).groupBy(*_member_keys(spec)).agg(*[F.min(c).alias(c) for c in spec.natural_key])
    known = dim.select(*[k.alias(f"_known{i}") for i, k in enumerate(_member_keys(spec))]).distinct()
    # NULL is a value here: a NULL name matches an existing NULL member.
    same = [F.col(k).eqNullSafe(F.col(f"_known{i}")) for i, k in enumerate(_keys(spec))]
    unmatched = incoming.join(known, same, "left_anti").select(*spec.natural_key)
    if spec.name == DIM_DATE.name:
        unmatched = date_attributes(unmatched, "full_date")
    keyed = add_surrogate_key(unmatched, spec.id_col, list(spec.natural_key), offset=max_id(ids, spec.id_col))
    return keyed.select(*dim.columns)


def upsert_dimension(values: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Every existing row unchanged plus one new row per unmatched value group.

    Applying it again to its own output adds nothing.
    """
    return dim.unionByName(materialize(new_members(values, dim, spec)))


def _batch_values(batch: DataFrame, spec: DimensionSpec) -> DataFrame:
    if spec.name == DIM_DATE.name:
        return batch.select(F.col("order_date").alias("full_date"))
    return batch.select(*spec.natural_key)


def fact_candidates(clean: DataFrame) -> DataFrame:
    """Clean rows that can become facts: every natural key present."""
    cond = F.lit(True)
    for c in FACT_NATURAL_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return clean.filter(cond)


def append_batch(
    batch_clean: DataFrame,
    star: Star,
    stable_inputs: bool = False,
    order_id_floor: DataFrame | None = None,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """New dimension members and new facts for a batch of clean rows.

    Returns ``(new_members_by_dimension, new_facts)``. ``new_facts`` has the ids,
    the natural values they resolve to and the measures; its ``order_id`` values
    start above the largest existing one. Both are materialized, so appending
    them to the tables they were computed from is safe; with ``stable_inputs``
    (the star will not change under them) the extra materialization is skipped.
    ``order_id_floor`` is an optional one-row DataFrame holding the largest
    order id in use, saving a scan of the fact table; give it only for a star whose facts all
    have their members. The five dimensions are computed side by side.
    """
    facts = fact_candidates(batch_clean)
    keep = (lambda df: df) if stable_inputs else materialize

    used = materialize(largest_keys(star.fact_orders)) if order_id_floor is None else None

    def fresh_members(spec: DimensionSpec) -> DataFrame:
        return keep(new_members(_batch_values(facts, spec), star.dimension(spec), spec, used))

    added = run_concurrently({spec.name: (lambda spec=spec: fresh_members(spec)) for spec in DIMENSIONS})
    # Names stay out of the sort by fact columns: each row only keeps where its members stand.
    place = lambda spec: f"_{spec.name}"
    members = run_concurrently({
        spec.name: (lambda spec=spec: materialize(existing_members(star.dimension(spec).unionByName(added[spec.name]), spec)
                                                  .withColumn(place(spec), F.monotonically_increasing_id())))
        for spec in DIMENSIONS
    })
    rows = facts.select(
        F.col("order_date").alias("full_date"), "state", "city", "location", "restaurant_name",
        "category", "dish_name", "price_inr", F.col("rating").cast(FACT_RATING_TYPE).alias("rating"),
        "rating_count",
    )
    for spec in DIMENSIONS:
        m = members[spec.name]
        keyed = rows.select(
            "*", *[(text_key(c) if spec.text else F.col(c)).alias(key_name(c)) for c in spec.natural_key]
        ).drop(*spec.natural_key)
        rows = join_members(keyed, m.drop(*spec.natural_key), _keys(spec)).drop(*_keys(spec))
    order = [c for c in FACT_COLUMNS if c != "order_id"]
    floor = order_id_floor if used is None else used.select("order_id")
    new_facts = keep(add_surrogate_key(rows, "order_id", order, offset=floor))
    for spec in DIMENSIONS:
        new_facts = join_small(new_facts, members[spec.name].select(place(spec), *spec.natural_key), place(spec))
    return added, new_facts.select(
        "order_id", "date_id", "full_date", "location_id", "state", "city", "location",
        "restaurant_id", "restaurant_name", "category_id", "category", "dish_id", "dish_name",
        "price_inr", "rating", "rating_count",
    )


def survivor_map(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Each id of a dimension with its group's survivor: the smallest id of equal names.

    NULL names form one group. The window runs over the dimension, one name
    group per partition key.
    """
    group = Window.partitionBy(*_member_keys(spec))
    return dim.select(spec.id_col, F.min(spec.id_col).over(group).alias("_survivor")).distinct()


def repair_double_load(star: Star, specs: Sequence[DimensionSpec]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Undo a double dimension load for ``specs``.

    Returns the repaired dimensions (one row per name group, the survivor) and
    the repaired facts: keys moved to survivors (ids in no dimension row stay),
    then facts equal in every column but ``order_id`` collapsed to the smallest
    ``order_id``.
    """
    facts = star.fact_orders
    repaired: dict[str, DataFrame] = {}
    for spec in specs:
        dim = star.dimension(spec)
        mapping = survivor_map(dim, spec)
        repaired[spec.name] = dim.join(
            mapping.filter(F.col(spec.id_col) == F.col("_survivor")).select(spec.id_col), spec.id_col, "left_semi"
        )
        facts = facts.join(mapping, spec.id_col, "left").select(
            *[F.coalesce("_survivor", spec.id_col).alias(spec.id_col) if c == spec.id_col else F.col(c)
              for c in FACT_COLUMNS]
        )
    rest = [c for c in FACT_COLUMNS if c != "order_id"]
    collapsed = facts.groupBy(*rest).agg(F.min("order_id").alias("order_id")).select(*FACT_COLUMNS)
    return repaired, collapsed
