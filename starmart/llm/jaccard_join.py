"""Similarity join on word shingles, exact and without comparing all pairs.

Two texts link when their sets of word shingles have a Jaccard similarity of at
least the given percentage. The search goes through these steps:

1. Texts with equal shingle sets collapse into one representative.
2. Each set is ordered rare-first. Two similar sets must share a shingle in their
   prefixes, the rarest fifth or so, so only prefixes are joined.
3. Sets that share a prefix shingle are compared only if their lengths and the
   shingle's positions in both leave room for enough overlap.
4. Each remaining pair is verified once, on the whole texts: a suffix filter
   bounds the overlap by parts of the hash range, then the sets are intersected.

A shingle shared by thousands of near copies would still pair each with each.
Therefore every shingle first links its holders to one of them, the pivot. Holders
already in one component need no further comparison; the others go on to the next
pivot or, when few pairs are left, to the full join. No pair that could link two
components is left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.tally import tally
from starmart.llm.words import hash_words, shingle_hashes, text_slices
from starmart.operators.joins import join_small
from starmart.operators.keys import materialize

# Counters of the frequency table that orders shingles: 4 bytes each, 8 MB in all.
# Shingles that share a counter only lose some of the order's sharpness.
_COUNTERS = 1 << 21
# Shingles seen this much more often than the average counter are common; they are
# sure to be shared, so their holders need not meet in one task to find that out.
_COMMON = 10_000
# The full join takes over once it compares at most this many pairs per prefix entry,
# or once another pivot would hardly lower their number.
_PAIRS_PER_ENTRY = 4
_MAX_PIVOT_ROUNDS = 8
_SUFFIX_PARTS = 16


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(_COUNTERS - 1)).astype(np.int64)


def _sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    hashes, runs = shingle_hashes(hash_words(texts), words)
    return [np.unique(s) for s in np.split(hashes, np.cumsum(runs)[:-1])]


def _records(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each text's set size, a 128-bit digest of its set and its rare-first prefix.

    ``n_rare`` is the number of shingles in the prefix that come before the common ones.
    """

    def counters(part):
        return _counter(shingle_hashes(hash_words(part.column("text")), words)[0])

    totals = tally(docs.select("text"), counters, _COUNTERS)
    common = _COMMON + 2 * int(totals.mean())
    frequency = docs.sparkSession.sparkContext.broadcast(np.minimum(totals, 2**32 - 1).astype(np.uint32))

    def prefixes(batches):
        often = frequency.value
        for part in text_slices(batches):
            rows = []
            for s in _sets(part.column("text"), words):
                n = len(s)
                kept = n - -(-n * percent // 100) + 1 if n else 0
                order = np.lexsort((s, often[_counter(s)]))[:kept]
                rows.append((n, int(s.sum().view(np.int64)) if n else 0,
                             int((s * (s | np.uint64(1))).sum().view(np.int64)) if n else 0, s[order].view(np.int64),
                             int((often[_counter(s[order])] < common).sum())))
            n, a, b, prefix, n_rare = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(prefix, pa.list_(pa.int64())), pa.array(n_rare, pa.int32())],
                ["id", "n", "digest_a", "digest_b", "prefix", "n_rare"])

    return docs.mapInArrow(prefixes, "id long, n long, digest_a long, digest_b long, prefix array<long>, n_rare int")


def _may_link(percent: int) -> Column:
    """Length and positional filter for entries ``x`` and ``y`` of one shingle."""
    return F.expr(
        f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n) and "
        f"{100 + percent} * least(x.n - x.place, y.n - y.place) >= {percent} * (x.n + y.n)"
    )


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose whole texts are similar enough."""
    pairs = pairs.select("a", "b")
    first = join_small(docs.select(F.col("id").alias("a"), F.col("text").alias("text_a")), pairs, "a")
    second = join_small(docs.select(F.col("id").alias("b"), F.col("text").alias("text_b")),
                        materialize(pairs.select("b").distinct()), "b")
    both = first.join(second, "b")

    def similar(batches):
        edges = np.linspace(0, 2.0**64, _SUFFIX_PARTS + 1)[1:-1].astype(np.uint64)
        for part in text_slices(batches, "text_a"):
            linked = []
            for x, y in zip(_sets(part.column("text_a"), words), _sets(part.column("text_b"), words)):
                total = len(x) + len(y)
                parts = [np.diff(np.searchsorted(s, edges), prepend=0, append=len(s)) for s in (x, y)]
                most = int(np.minimum(*parts).sum())
                if (100 + percent) * most >= percent * total:
                    most = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * most >= percent * (total - most))
            yield part.select(["a", "b"]).filter(pa.array(linked))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long")


def jaccard_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``(<id_col>, n_shingles, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest id that a row reaches over links, its own
    included. A text with fewer than ``words`` words has its whole sequence as one
    shingle. A text without words, or null, has no shingles and no links. Rows with
    the same id count as one document. A row without id has no component. Other
    columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    records = _records(docs, words, percent)
    digest = ["n", "digest_a", "digest_b"]
    sets = materialize(
        records.where("n > 0 and id is not null").groupBy(*digest)
        .agg(F.min("id").alias("id"), F.first("prefix").alias("prefix"), F.first("n_rare").alias("n_rare"))
    )
    component = _search(_shared_entries(sets), docs, words, percent)
    found = sets.select(*digest, "id")
    if component is not None:
        found = join_small(found, component, "id", "left")
    else:
        found = found.withColumn("component", F.lit(None).cast("long"))
    found = found.select(*digest, F.coalesce("component", "id").alias("component"))
    return records.select("id", *digest).join(found, digest, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def _shared_entries(sets: DataFrame) -> DataFrame:
    """Prefix shingles that more than one set has, with their holders and places.

    ``before`` is the shingle before it in the holder's order.
    """
    entries = sets.select("id", "n", "n_rare", "prefix", F.posexplode("prefix").alias("place", "shingle")).withColumn(
        "before", F.get("prefix", F.col("place") - 1))
    holders = Window.partitionBy("shingle").orderBy("id")
    columns = ["shingle", "id", "n", "place", "before"]
    rare = entries.where("place < n_rare").select(
        *columns, (F.lag("id").over(holders).isNotNull() | F.lead("id").over(holders).isNotNull()).alias("shared"))
    return materialize(rare.where("shared").select(*columns).union(entries.where("place >= n_rare").select(*columns)))


def _search(entries: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame | None:
    """Components ``(id, component)`` of all sets that link to others; None if nothing is shared."""
    component = tested = None
    pairs_before = math.inf
    entries, is_last = entries.withColumn("component", F.col("id")), False
    for turn in range(_MAX_PIVOT_ROUNDS + 1):
        if turn:
            # Only shingles whose holders are in several components can still join any.
            open_lists = materialize(
                entries.groupBy("shingle", "component").count().groupBy("shingle")
                .agg(F.sum("count").alias("holders"), F.sum(F.col("count") * F.col("count")).alias("within"))
                .where("holders * holders > within"))
            holders, n_pairs = open_lists.agg(F.sum("holders"), F.sum(F.expr("holders * holders - within") / 2)).first()
            if not holders:
                break
            entries = materialize(join_small(entries, open_lists.select("shingle"), "shingle"))
            is_last = n_pairs <= _PAIRS_PER_ENTRY * holders or 2 * n_pairs > pairs_before or turn == _MAX_PIVOT_ROUNDS
            pairs_before = n_pairs
        others = entries
        if not is_last:
            # The same few sets win in all their shingles, so few distinct pairs arise. The
            # smallest id comes first: copies tend to follow their original, which is like them all.
            rank = F.xxhash64("id", F.lit(turn)) if turn else F.col("id")
            first = F.min_by(F.struct("id", "n", "place", "component"), rank)
            others = materialize(entries.groupBy("shingle").agg(first.alias("p")).select("shingle", "p.*"))
        # Two sets that also share the shingle before this one have met there already.
        order = F.expr("x.id < y.id and not coalesce(x.before = y.before, false)") if is_last else F.lit(True)
        pairs = (
            entries.alias("x").join(others.alias("y"), F.expr("x.shingle = y.shingle and x.component <> y.component")
                                    & order & _may_link(percent))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
        )
        if tested is not None:
            pairs = join_small(pairs, tested, ["a", "b"], "left_anti")
        pairs = materialize(pairs)
        tested = pairs if tested is None else tested.union(pairs)
        found = materialize(_verified(pairs, docs, words, percent))
        # Earlier links count as one from each set to its component, which keeps chains short.
        links = found if component is None else found.union(component.select("id", "component"))
        component = connected_components(links).withColumnRenamed("node", "id")
        if is_last:
            break
        entries = join_small(entries, component.withColumnRenamed("component", "joined"), "id", "left").withColumn(
            "component", F.coalesce("joined", "component")).drop("joined")
    return component
