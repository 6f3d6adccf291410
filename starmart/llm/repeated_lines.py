"""Remove passages that repeat elsewhere in the corpus, keeping the first of each."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import text_slices
from starmart.operators.keys import materialize

# A unit is a sentence, or what a line has left after its last one.
_UNIT = re.compile(r"[^\n.!?。！？]*+(?:[.!?]++(?!\s|\Z)[^\n.!?。！？]*+)*+[.!?。！？]*+")
# Thai to Burmese, Khmer, Japanese and Chinese have no spaces between words; two characters count as a word.
_UNSPACED = re.compile("[฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff]")
_DIGEST = np.dtype([("a", "<i8"), ("b", "<i8")])


def _runs(text: str, min_words: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, bytes]]]:
    """Places of the text's units, and its shortest runs of neighbouring units with enough words.

    A run is given by its first unit, end unit and digest; case and spacing don't count.
    For every unit there are the shortest run that starts and the one that ends with it,
    so these cover any longer passage to its last unit.
    """
    places, units, sizes = [], [], []
    unspaced = not text.isascii() and _UNSPACED.search(text)
    for m in _UNIT.finditer(text):
        if words := m[0].lower().split():
            places.append(m.span())
            units.append(" ".join(words))
            sizes.append(len(words) + (len(_UNSPACED.findall(m[0])) // 2 if unspaced else 0))
    before, runs = [0, *accumulate(sizes)], set()
    for i, size in enumerate(sizes):
        if size >= min_words:
            runs.add((i, i + 1))
            continue
        if (end := bisect_left(before, before[i] + min_words)) < len(before):
            runs.add((i, end))
        if (first := bisect_right(before, before[i + 1] - min_words) - 1) >= 0:
            runs.add((first, i + 1))
    return places, [(i, end, xxhash.xxh3_128_digest(" ".join(units[i:end]).encode())) for i, end in sorted(runs)]


def drop_repeated_lines(
    docs: DataFrame, min_words: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``(<id_col>, text, n_removed, removed)``, one row per row of ``docs``.

    Lines are cut after sentences, so that a passage is also found inside a longer
    line. Of equal passages, each a sentence or run of neighbouring ones with at least
    ``min_words`` words in all, the one in the text with the smallest id stays, and
    there the first. ``removed`` lists the places (start, end) of the others' sentences
    in the original text in code points; ``text`` is what remains. A null
    text stays null. Rows with equal ids count as copies of one text and are treated
    alike. Rows without id only lose what repeats within them. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def digests(batches):
        for part in text_slices(batches):
            found = [{run[2] for run in _runs(t or "", min_words)[1]} for t in part.column("text").to_pylist()]
            ids = np.repeat(np.asarray(part.column("id")), [len(f) for f in found])
            flat = np.frombuffer(b"".join(d for f in found for d in f), _DIGEST)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, flat["a"].copy(), flat["b"].copy())], ["id", "a", "b"])

    passages = rows.where("id is not null").mapInArrow(digests, "id long, a long, b long")
    # Stored before the join, so that a very common passage can be split over tasks.
    repeated = materialize(passages.groupBy("a", "b").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                           .where("first < last").drop("last"))
    surplus = (
        passages.join(repeated, ["a", "b"]).where("id > first")
        .groupBy("id").agg(F.collect_set(F.struct("a", "b")).alias("surplus"))
    )

    def cut(batches):
        place = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for part in text_slices(batches):
            texts, removed = [], []
            for text, known in zip(part.column("text").to_pylist(), part.column("surplus").to_pylist()):
                units, runs = _runs(text or "", min_words)
                # Where the first of equal passages ends; one that an earlier text has is surplus anywhere.
                ends = {np.array([(d["a"], d["b"])], _DIGEST).tobytes(): 0 for d in known or ()}
                surplus_units = set()
                for first, end, digest in runs:
                    if first >= ends.setdefault(digest, end):
                        surplus_units.update(range(first, end))
                kept, done, places = [], 0, []
                for start, end in (units[i] for i in sorted(surplus_units)):
                    kept.append(text[done:start])
                    done = end
                    places.append({"start": start, "end": end})
                texts.append("".join([*kept, text[done:]]) if places else text)
                removed.append(places)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(texts, pa.string()), pa.array([len(r) for r in removed], pa.int64()),
                 pa.array(removed, place)], ["id", "text", "n_removed", "removed"])

    return (
        rows.join(surplus, "id", "left").select("id", "text", "surplus")
        .mapInArrow(cut, "id long, text string, n_removed long, removed array<struct<start:long,end:long>>")
        .withColumnRenamed("id", id_col)
    )
