"""Mix sources to target weights, repeating small sources a limited number of times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.running import add_running_total
from starmart.operators.keys import add_surrogate_key, materialize

# A word is a run of characters other than the space and tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def _targets(sources: DataFrame, epochs: int) -> DataFrame:
    """Share the size of all sources by weight, none above ``epochs`` times its own size.

    What a full source cannot take goes to the others by weight. So all sources that
    are not full get the same number of words per unit of weight; each step finds the
    sources which that number fills and raises it for the rest.
    """
    level = 0.0
    limit = F.col("source_size") * F.lit(float(epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        is_full = F.col("weight") * F.lit(level) > limit
        full, weight = sources.agg(F.sum(F.when(is_full, limit)), F.sum(F.when(~is_full, F.col("weight")))).first()
        raised = (total - (full or 0.0)) / weight if weight else level
        if raised <= level:
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))
        level = raised


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), epochs: int = 3, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    order_col: str | None = None,
) -> DataFrame:
    """Return ``(<id_col>, size, source_size, target, taken, copies)``, one row per row of ``docs``.

    Sizes count words. Sources in code point order, null last, have the ``weights``
    in turn, repeated as needed. Each source's documents lie in an order fixed by a
    hash of ``order_col``, which is the id if not set, and ``seed``. The mix takes whole passes over that order and then its
    beginning, up to exactly the source's target in whole words: ``taken`` words of
    a document, so that only the one at the cut may be taken in part. ``copies`` is
    how often the document occurs, a part counting as one. Texts without words, and
    null texts, have size, taken words and copies 0. Other columns are ignored.
    """
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(order_col or id_col), F.lit(seed)).alias("key")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = add_surrogate_key(sources, "place", [F.col("source").isNull(), "source"], start=0)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    targets = _targets(materialize(ranked.withColumn("weight", weight)), epochs).withColumnRenamed("source", "of_source")
    rows = materialize(sized.join(targets, F.col("source").eqNullSafe(F.col("of_source"))))
    budget = F.floor("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.expr("floor(target) div source_size")).otherwise(0)
    rest = budget - passes * F.col("source_size")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("before")))
    return (
        add_running_total(rows, "place", "key", "size", "before")
        .withColumn("taken", taken.cast("long"))
        .select(F.col("id").alias(id_col), "size", "source_size", "target", "taken",
                F.when(F.col("size") > 0, F.expr("(taken + size - 1) div size")).otherwise(0).cast("long").alias("copies"))
    )
