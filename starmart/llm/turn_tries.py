"""A trie of the turns that conversations begin with, to see what a shared prefix saves.

Equal conversations are first counted together. The rest is sorted by turns and cut into
shards of neighbours, each of which becomes a double-array trie: a node's child by
turn ``t`` stands at ``BASE[node] + t``, where ``CHECK`` names the node. All conversations of a
shard walk through the arrays at once, a turn at a time, and add up on the nodes they
meet.

Only nodes on the paths of a shard's first and last conversation can also be in other
shards. These few are merged over all shards, and sums over their subtrees are passed
up in steps of doubling length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_small
from starmart.operators.keys import materialize

# Turns in a shard; a longer conversation is a shard of its own.
SHARD_TURNS = 1 << 18
# Ids are listed in blocks of 2 ** _BLOCK_BITS neighbouring numbers.
_BLOCK_BITS = 12
# Hex digits of a turn's hash.
_DIGITS = 32
# Slots in which a node with several children is first tried.
_WINDOW = 256
_NO_ENDS = hashlib.sha256().hexdigest()


class DoubleArray:
    """A trie over dense turn ids in two arrays; node 0 is the root."""

    def __init__(self, size: int):
        self.base = np.zeros(size + 1, np.int64)
        self.check = np.full(size + 1, -1, np.int64)
        self.check[0] = 0
        self._window = 1

    def _reserve(self, last: int) -> None:
        missing = last + 1 - len(self.check)
        if missing > 0:
            missing = max(missing, len(self.check))
            self.base = np.concatenate([self.base, np.zeros(missing, np.int64)])
            self.check = np.concatenate([self.check, np.full(missing, -1, np.int64)])

    def _place(self, turns: np.ndarray) -> int:
        """A base from which the slots of all ``turns``, in ascending order, are free."""
        while True:
            self._reserve(self._window + _WINDOW + int(turns[-1] - turns[0]))
            free = self._window + np.flatnonzero(self.check[self._window : self._window + _WINDOW] < 0)
            # Few slots are tried at once for a node with many children.
            for start in free if len(turns) > _WINDOW else [free] if len(free) else []:
                bases = np.atleast_1d(start) - turns[0]
                fits = (self.check[bases[:, None] + turns] < 0).all(axis=1)
                if fits.any():
                    return int(bases[np.argmax(fits)])
            self._window += _WINDOW

    def add(self, nodes: np.ndarray, turns: np.ndarray) -> None:
        """Give ``nodes`` a child by each of ``turns``; a node's rows stand together, by ascending turn."""
        first = np.flatnonzero(np.diff(nodes, prepend=-1))
        sizes = np.diff(first, append=len(nodes))
        for i in np.flatnonzero(sizes > 1):
            node, children = nodes[first[i]], turns[first[i] : first[i] + sizes[i]]
            self.base[node] = self._place(children)
            self.check[self.base[node] + children] = node
        # Only children fill the gaps that are left.
        alone = first[sizes == 1]
        free = np.flatnonzero(self.check < 0)
        if len(free) < len(alone):
            self._reserve(len(self.check) + len(alone))
            free = np.flatnonzero(self.check < 0)
        slots = free[: len(alone)]
        self.base[nodes[alone]], self.check[slots] = slots - turns[alone], nodes[alone]

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``turns``, or -1 where there is none."""
        slots = self.base[nodes] + turns
        inside = (slots > 0) & (slots < len(self.check))
        return np.where(inside & (self.check[np.where(inside, slots, 0)] == nodes), slots, -1)


class Path(NamedTuple):
    """All conversations of the same turns: hashes, text lengths, number, smallest id, digest of the ids."""

    turns: str
    chars: list[int]
    n: int
    conv_id: int
    ends: str


def _prefix_digests(turns: str) -> list[str]:
    """A digest for each prefix of a path, the empty one included."""
    running, digests = hashlib.md5(), [hashlib.md5().hexdigest()]
    for i in range(0, len(turns), _DIGITS):
        running.update(turns[i : i + _DIGITS].encode())
        digests.append(running.hexdigest())
    return digests


def _shard_nodes(paths: list[Path]) -> pa.RecordBatch:
    """Nodes of sorted paths; those that other shards may have too carry their own share only."""
    lengths = np.array([len(p.chars) for p in paths])
    start = np.cumsum(lengths) - lengths
    hashes = np.frombuffer("".join(p.turns for p in paths).encode(), f"S{_DIGITS}")
    turns = np.unique(hashes, return_inverse=True)[1]
    text_chars = np.array([c for p in paths for c in p.chars], np.int64)
    n, ids = np.array([p.n for p in paths]), np.array([p.conv_id for p in paths])

    trie, at = DoubleArray(len(turns)), np.zeros(len(paths), np.int64)
    levels, chars_of, edges = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], [[0], [0]]
    members = [(at.copy(), n, ids)]
    alive = np.flatnonzero(lengths > 0)
    while len(alive):
        place = start[alive] + len(levels) - 1
        nodes, next_turns = at[alive], turns[place]
        new = np.flatnonzero((np.diff(nodes, prepend=-1) != 0) | (np.diff(next_turns, prepend=-1) != 0))
        trie.add(nodes[new], next_turns[new])
        at[alive] = trie.step(nodes, next_turns)
        levels.append(at[alive[new]])
        chars_of.append(text_chars[place[new]])
        members.append((at[alive], n[alive], ids[alive]))
        for path, edge in zip((0, len(paths) - 1), edges):
            if lengths[path] >= len(levels) - 1:
                edge.append(int(at[path]))
        alive = alive[lengths[alive] >= len(levels)]

    size = len(trie.check)
    n_convs, low = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    for slots, count, conv_ids in members:
        np.add.at(n_convs, slots, count)
        np.minimum.at(low, slots, conv_ids)
    shared = np.zeros(size, bool)
    shared[edges[0]] = shared[edges[1]] = True
    n_children, n_leaves, saved = (np.zeros(size, np.int64) for _ in range(3))
    for slots, chars in zip(levels[::-1], chars_of[::-1]):
        own = slots[~shared[slots]]
        n_leaves[own] += n_children[own] == 0
        saved[own] += ((n_convs[slots] - 1) * chars)[~shared[slots]]
        for total, amount in ((n_children, 1), (n_leaves, n_leaves[own]), (saved, saved[own])):
            np.add.at(total, trie.check[own], amount)

    digests = {}
    for path, edge in zip((paths[0], paths[-1]), edges):
        found = _prefix_digests(path.turns)
        digests.update(zip(edge, zip(found, [None, *found])))
    slots = np.concatenate(levels)
    ends = dict(zip(at.tolist(), (p.ends for p in paths)))
    above = trie.check[slots]
    known = ~shared[slots] & ~shared[above]
    return pa.RecordBatch.from_pydict({
        "path": pa.array([digests[s][0] if s in digests else None for s in slots.tolist()], pa.string()),
        "parent": pa.array([digests[s][1] if s in digests else digests[a][0] if a in digests else None
                            for s, a in zip(slots.tolist(), above.tolist())], pa.string()),
        "depth": np.repeat(np.arange(len(levels)), [len(level) for level in levels]),
        "chars": np.concatenate(chars_of), "conv_id": low[slots], "parent_conv_id": pa.array(low[above], mask=~known),
        "n_convs": n_convs[slots], "n_children": n_children[slots], "n_leaves": n_leaves[slots], "saved_tokens": saved[slots],
        "ends_sha256": pa.array([ends.get(s) for s in slots.tolist()], pa.string())})


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Path]:
    """Join the neighbouring blocks of each path's ids."""
    path, digest = None, hashlib.sha256()
    for batch in batches:
        for row in batch.to_pylist():
            if path and path.turns == row["turns"]:
                digest.update(b",")
                path = path._replace(n=path.n + row["n"])
            else:
                if path:
                    yield path._replace(ends=digest.hexdigest())
                path, digest = Path(row["turns"], row["chars"], row["n"], row["conv_id"], ""), hashlib.sha256()
            digest.update(row["ids"].encode())
    if path:
        yield path._replace(ends=digest.hexdigest())


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, turns = [], 0
    for path in _paths(batches):
        if shard and turns + len(path.chars) > SHARD_TURNS:
            yield _shard_nodes(shard)
            shard, turns = [], 0
        shard.append(path)
        turns += len(path.chars) + 1
    if shard:
        yield _shard_nodes(shard)


def _merge_shared(parts: DataFrame) -> DataFrame:
    """Whole nodes from the shares that shards have in them, with sums over all their subtrees."""
    merged = materialize(parts.groupBy("path").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.max("chars").alias("chars"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256")))
    above = merged.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = merged.groupBy(F.col("parent").alias("path")).agg(F.count("*").alias("_shared_children"))
    n_children = F.col("n_children") + F.coalesce("_shared_children", F.lit(0))
    nodes = materialize(merged.join(below, "path", "left").join(above, "parent", "left").select(
        "path", "depth", "conv_id", "parent_conv_id", "n_convs", n_children.alias("n_children"), "ends_sha256",
        F.col("parent").alias("up"), (F.col("n_leaves") + (n_children == 0).cast("long")).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")))
    sums = nodes.select("path", "up", "n_leaves", "saved_tokens")
    # After k steps a node has the sums of all nodes less than 2 ** k below it.
    while not sums.where("up is not null").isEmpty():
        passed = sums.groupBy(F.col("up").alias("path")).agg(F.sum("n_leaves").alias("_leaves"), F.sum("saved_tokens").alias("_saved"))
        further = sums.select(F.col("path").alias("up"), F.col("up").alias("_up"))
        sums = materialize(sums.join(passed, "path", "left").join(further, "up", "left").select(
            "path", F.col("_up").alias("up"), (F.col("n_leaves") + F.coalesce("_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("_saved", F.lit(0))).alias("saved_tokens")))
    return nodes.drop("up", "n_leaves", "saved_tokens").join(sums.drop("up"), "path")


def prefix_nodes(chats: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row for each distinct sequence of turns that a conversation begins with, the empty one included.

    ``chats`` has a whole number and an array of (role, text) in each row. Returned are

    - ``conv_id``: the smallest id among the conversations that begin so, and ``depth``, the
      number of turns; together they name the node,
    - ``parent_conv_id``: the smallest id of the node one turn shorter; null for the root,
    - ``n_convs`` and ``n_children``: conversations that begin so, and different next turns,
    - ``n_leaves``: nodes without children in the subtree, the node itself included,
    - ``saved_tokens``: characters that need not be processed again if every node of the
      subtree is processed once for all its conversations,
    - ``ends_sha256``: digest of the ascending, comma-joined ids of conversations that end here.

    Null roles and texts are empty, null or empty turns make a conversation that ends at
    the root. Rows with equal id and turns count once; rows without an id are left out,
    and other columns are ignored. Without rows there is no node.
    """
    hashed = lambda t: F.md5(F.concat(F.length(F.coalesce(t["role"], F.lit(""))).cast("string"), F.lit(":"),
                                      F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))))
    rows = chats.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(turns_col).alias("turns")).select(
        "id", F.coalesce(F.array_join(F.transform("turns", hashed), ""), F.lit("")).alias("turns"),
        F.coalesce(F.transform("turns", lambda t: F.coalesce(F.length(t["text"]), F.lit(0))), F.array().cast("array<int>")).alias("chars"))
    blocks = rows.groupBy("turns", F.shiftright("id", _BLOCK_BITS).alias("block")).agg(
        F.any_value("chars").alias("chars"), F.sort_array(F.collect_set("id")).alias("ids"))
    listed = blocks.select("turns", "block", "chars", F.size("ids").cast("long").alias("n"), F.get("ids", F.lit(0)).alias("conv_id"),
                           F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("ids"))
    parts = materialize(listed.repartitionByRange("turns").sortWithinPartitions("turns", "block").mapInArrow(
        _build_shards, "path string, parent string, depth long, chars long, conv_id long, parent_conv_id long, n_convs long, "
                       "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"))
    shared = materialize(_merge_shared(parts.where("path is not null")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256")]
    above = shared.select(F.col("path").alias("parent"), F.col("conv_id").alias("_above"))
    own = join_small(parts.where("path is null"), above, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_above"))
    return own.select(columns).union(shared.select(columns))
