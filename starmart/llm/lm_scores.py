"""Score texts by the difference of two n-gram models' losses.

One model counts trusted texts, the other the whole corpus. Both have the same
vocabulary and the same smoothing, so what differs is the text they saw. A low score
marks text that reads more like the trusted ones.

Every word and every pair of neighbouring words is counted exactly. Texts are dealt
to groups of a bounded size. Each group sends its distinct words and pairs with their
counts to the ranges of keys that they belong to, where they are added up, and gets
the totals back. So no task holds a whole model, and a very common word reaches its
range only once from each group. A group sends nothing to ranges of which it has no key,
so it never sends more rows than it has different words and pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import Words, hash_words, mix, text_slices
from starmart.operators.joins import join_small
from starmart.operators.keys import materialize

# Bytes of text in a group, on average, and of the text whose keys make up a range. Both bound a task's memory.
GROUP_BYTES = 1 << 22
RANGE_BYTES = 1 << 23
# A pair's frequency counts fully once its first word was seen far more often than this.
_PRIOR = 50.0


def _keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Even key of every word and odd key of the pair that it forms with the word before it in its text."""
    before = np.concatenate([[np.uint64(0)], words.hashes[:-1]]) if len(words.hashes) else words.hashes
    before[words.first[:-1][words.counts() > 0]] = 0
    return words.hashes & ~np.uint64(1), mix(before * np.uint64(3) + words.hashes) | np.uint64(1)


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their equal bytes side by side, which compresses well."""
    return numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: list[bytes]) -> np.ndarray:
    """The numbers of all of ``packed``, one after the other."""
    return np.concatenate([np.frombuffer(p, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for p in packed])


def _unpack_keys(packed: list[bytes]) -> np.ndarray:
    """The keys of all of ``packed``, each of which holds sorted keys as steps from one to the next."""
    return np.concatenate([np.cumsum(_unpack([p]), dtype=np.uint64) for p in packed])


def _losses(word: np.ndarray, pair: np.ndarray, first: np.ndarray, model: tuple) -> np.ndarray:
    """Negative log probability of every word after the one before it."""
    counts, total, vocabulary = model
    alone = (counts[word] + 1.0) / (total + vocabulary)
    context = np.concatenate([[0.0], counts[word[:-1]]]) if len(word) else np.empty(0)
    seen = counts[pair].astype(np.float64)
    context[first] = seen[first] = 0.0
    return -np.log((seen + _PRIOR * alone) / (context + _PRIOR))


def score_texts(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(<id_col>, n_words, trusted_loss, corpus_loss, score)``, one row per row of ``docs``.

    Losses are means per word in nats; ``score`` is the first less the second. They
    are null for a text without words or a null text. ``trusted(<id_col>)`` names the
    trusted texts; without any, that model knows no word. Repeated rows get equal
    results; other columns are ignored.
    """
    ids = materialize(trusted.select(F.col(id_col).alias("id")).dropna().distinct().withColumn("trusted", F.lit(True)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, ranges = 1 + size // GROUP_BYTES, 1 + size // RANGE_BYTES
    texts = join_small(rows, ids, "id", "left").select(
        F.pmod(F.xxhash64("id", "text"), F.lit(groups)).alias("group"), "id", "text", "trusted")

    def count(table):
        """The group's counts, a row for each range that it has keys of."""
        keys, trusted_keys = [], []
        for part in text_slices(table.to_batches()):
            words = hash_words(part.column("text"))
            is_trusted = np.repeat(part.column("trusted").is_valid().to_numpy(zero_copy_only=False), words.counts())
            for found in _keys(words):
                keys.append(found)
                trusted_keys.append(found[is_trusted])
        keys, n = np.unique(np.concatenate(keys), return_counts=True)
        trusted_keys, n_found = np.unique(np.concatenate(trusted_keys), return_counts=True)
        n_trusted = np.zeros(len(keys), np.int64)
        n_trusted[np.searchsorted(keys, trusted_keys)] = n_found
        starts = np.searchsorted(keys, np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64))
        held = np.flatnonzero(np.diff(starts, prepend=0, append=len(keys)))
        columns = [[_pack(x) for x in np.split(column, starts) if len(x)] for column in (n, n_trusted)]
        steps = [_pack(np.diff(x, prepend=np.uint64(0))) for x in np.split(keys, starts) if len(x)]
        return pa.table([pa.array([table["group"][0].as_py()] * len(held), pa.int64()), pa.array(held, pa.int64()),
                         *(pa.array(c, pa.binary()) for c in (steps, *columns))], ["group", "range", "keys", "n", "n_trusted"])

    def add_up(table):
        """For each group, the totals of its keys in this range; the first row also has those of all words in it."""
        of_range = lambda total: pa.array([total] + [0] * (len(table) - 1), pa.int64())
        sent = table["keys"].to_pylist()
        keys, place = np.unique(_unpack_keys(sent), return_inverse=True)
        ends = np.cumsum([len(s) // 8 for s in sent])[:-1]
        is_word = keys & np.uint64(1) == 0
        columns = {"group": table["group"], "range": table["range"],
                   "vocabulary": of_range(int(is_word.sum()))}
        for name in ("n", "n_trusted"):
            totals = np.bincount(place, _unpack(table[name].to_pylist()), len(keys))
            columns[name] = pa.array([_pack(x) for x in np.split(totals[place], ends)], pa.binary())
            columns[f"{name}_words"] = of_range(int(totals[is_word].sum()))
        return pa.table(columns)

    def score(table, totals):
        totals = totals.sort_by("range")
        # A group without any word gets no totals and needs none.
        of_model = lambda name: totals[name][0].as_py() if len(totals) else 0
        models = [(_unpack(totals[name].to_pylist() or [b""]), of_model(f"{name}_words"), of_model("vocabulary"))
                  for name in ("n_trusted", "n")]
        keys = np.unique(np.concatenate([found for part in text_slices(table.to_batches()) for found in _keys(hash_words(part.column("text")))]))
        scored = []
        for part in text_slices(table.to_batches()):
            ids, words = part.column("id"), hash_words(part.column("text"))
            n, (word, pair) = words.counts(), (np.searchsorted(keys, found) for found in _keys(words))
            first = words.first[:-1][n > 0]
            means = []
            for counted in models:
                sums = np.add.reduceat(_losses(word, pair, first, counted), first) if len(first) else np.empty(0)
                mean = np.full(len(n), np.nan)
                mean[n > 0] = sums / n[n > 0]
                means.append(mean)
            columns = [pa.array(x, from_pandas=True) for x in (*means, means[0] - means[1])]
            scored.append(pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), *columns], ["id", "n_words", "trusted_loss", "corpus_loss", "score"]))
        return pa.Table.from_batches(scored)

    counts = texts.groupBy("group").applyInArrow(count, "group long, range long, keys binary, n binary, n_trusted binary")
    totals = counts.groupBy("range").applyInArrow(
        add_up, "group long, range long, vocabulary long, n binary, n_words long, n_trusted binary, n_trusted_words long")
    sums = ("vocabulary", "n_words", "n_trusted_words")
    # One row. Within one query, Spark shuffles texts and counts once for both uses.
    totals = totals.drop(*sums).crossJoin(F.broadcast(totals.agg(*[F.sum(c).alias(c) for c in sums])))
    kind = rows.schema["id"].dataType.simpleString()
    scored = texts.groupBy("group").cogroup(totals.groupBy("group")).applyInArrow(
        score, f"id {kind}, n_words long, trusted_loss double, corpus_loss double, score double")
    return scored.withColumnRenamed("id", id_col)
