"""Deal texts out to shards of equal size that keep linked texts together, with DataFrame functions only."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.running import add_running_total
from starmart.operators.keys import materialize

_MAX_ROUNDS = 6


def _share(*columns) -> Column:
    """A number from 0 to 1 that depends only on the given columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 20)) / F.lit(float(1 << 20))


def _move_to_neighbours(nodes: DataFrame, shards: int, quota: float) -> DataFrame:
    """Move linked texts to the shards where most of their group already is, as far as those have room.

    A group larger than a shard's quota aims for as many shards as it fills. Each
    round admits to a shard no more than its quota leaves open beside the linked texts
    that stay; texts without links give way later. Adds ``linked``.
    """
    for turn in range(_MAX_ROUNDS):
        most = Window.partitionBy("link").orderBy(F.desc("count"), F.xxhash64("link", "shard"))
        # At most one row per group and shard, so no window grows with the group.
        favourites = materialize(
            nodes.groupBy("link", "shard").count()
            .select("link", "shard", F.row_number().over(most).alias("rank"),
                    F.sum("count").over(Window.partitionBy("link")).alias("members"))
            .where((F.col("members") > 1) & (F.col("rank") <= F.ceil(F.col("members") / F.lit(quota))))
            .groupBy("link").agg(F.sort_array(F.collect_list("shard")).alias("favourites")))
        chosen = F.get("favourites", F.pmod(F.xxhash64("id", F.lit(turn)), F.size("favourites")).cast("int"))
        is_content = F.col("favourites").isNull() | F.array_contains("favourites", F.col("shard"))
        wishes = materialize(
            nodes.drop("linked").join(favourites, "link", "left")
            .withColumn("linked", F.col("favourites").isNotNull())
            .withColumn("wish", F.when(is_content, F.col("shard")).otherwise(chosen))
            # Small groups move as one; members of a group that spans shards move one by one.
            .withColumn("turn", F.when(F.size("favourites") > 1, _share("id", F.lit(turn))).otherwise(_share("link", F.lit(turn))))
            .drop("favourites"))
        moves = F.col("wish") != F.col("shard")
        demand = wishes.where("linked").groupBy("wish").agg(
            F.count_if(moves).alias("come"), F.count_if(~moves).alias("stay")).collect()  # one row per shard
        room = [1.0] * shards
        for row in demand:
            if row.come:
                room[row.wish] = min(1.0, max(0.0, (quota - row.stay) / row.come))
        admitted = F.col("turn") < F.get(F.array(*[F.lit(r) for r in room]), F.col("wish"))
        nodes = wishes.withColumn("shard", F.when(admitted, F.col("wish")).otherwise(F.col("shard"))).drop("wish", "turn")
        if not any(row.come for row in demand):
            break
    return materialize(nodes)


def assign_shards(
    docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``(<id_col>, size, text_crc32, shard, slot)``, one row per row of ``docs``.

    Texts are linked if they are equal, null and empty ones included. Shards start
    from a hash of the id; rounds of moves then gather linked texts. At the end,
    shards above their quota pass rows on, those without links first, so that row
    counts differ by one at most. ``slot`` numbers a shard's rows from 0 without gaps.
    ``size`` is the text's UTF-8 length plus 16 bytes for the row. Other columns are
    ignored. Rows with equal ids and texts can share neither shard nor slot twice.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    nodes = materialize(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text, F.crc32(text.cast("binary"))).alias("link"),
        F.pmod(F.xxhash64(id_col), F.lit(shards)).cast("int").alias("shard")))
    total = nodes.count()
    nodes = _move_to_neighbours(nodes, shards, max(1.0, total / shards))
    return _fill_quotas(nodes, shards, total).select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")


def _fill_quotas(nodes: DataFrame, shards: int, total: int) -> DataFrame:
    """Number each shard's rows and move those beyond its quota to free slots elsewhere."""
    counts = [[0, 0] for _ in range(shards)]
    for row in nodes.groupBy("shard", "linked").count().collect():  # two rows per shard
        counts[row["shard"]][not row["linked"]] = row["count"]
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    surplus = [max(0, sum(c) - q) for c, q in zip(counts, quotas)]
    free = [max(0, q - sum(c)) for c, q in zip(counts, quotas)]
    array = lambda values: F.array(*[F.lit(int(v)) for v in values])
    before = lambda values: [0, *itertools.accumulate(values)][:shards]
    placed = add_running_total(
        nodes.withColumn("part", F.col("shard") * 2 + F.when(F.col("linked"), 0).otherwise(1))
        .withColumn("key", F.xxhash64("id", "link")).withColumn("one", F.lit(1)), "part", "key", "one", "before")
    of = lambda values, shard="shard": F.get(array(values), F.col(shard))
    slot = F.col("before") + F.when(F.col("linked"), 0).otherwise(of([c[0] for c in counts]))
    moved = F.col("slot") - of(quotas) + of(before(surplus))
    starts = before(free)
    # The last shard whose free slots begin at or before the row's number among those passed on.
    open_shards = [s for s in range(shards) if free[s]] or [0]
    target = F.element_at(F.filter(array(open_shards), lambda s: F.get(array(starts), s) <= F.col("moved")), -1)
    return (
        placed.withColumn("slot", slot)
        .withColumn("moved", F.when(F.col("slot") >= of(quotas), moved))
        .withColumn("target", F.when(F.col("moved").isNotNull(), target).otherwise(F.col("shard")).cast("int"))
        .withColumn("slot", F.when(F.col("moved").isNull(), F.col("slot"))
                    .otherwise(of([sum(c) for c in counts], "target") + F.col("moved") - of(starts, "target")).cast("long"))
        .withColumn("shard", F.col("target"))
    )
