"""Find test items inside training texts, word for word.

Every shard of training texts gets a suffix array: the places where a test item
could begin to match, sorted by the words that follow. All suffixes of the test
items are then looked up by binary search. Places whose first two words follow each
other in no test item cannot start a match and are left out of the array.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import NOT_ALPHANUMERIC, Words, hash_words, mix, text_slices
from starmart.operators.keys import materialize

# Test items are searched in blocks of about so much text, one pass over the corpus each.
_BLOCK_BYTES = 8 << 20

_MATCH = "struct<item_id:string,item_start:bigint,start:bigint,length:bigint>"
_MATCH_ARROW = pa.list_(pa.struct([("item_id", pa.string()), *((n, pa.int64()) for n in ("item_start", "start", "length"))]))


class _Suffixes(NamedTuple):
    """Test suffixes of ``window`` words, or of a shorter item's whole text."""

    items: list
    keys: np.ndarray  # sorted by nothing; big-endian words, so that bytes compare as words do
    last: np.ndarray  # the greatest key that starts with the same words
    item: np.ndarray
    at: np.ndarray
    length: np.ndarray
    openings: np.ndarray


def _keys(words: Words, places: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """The ``window`` words from each place on as bytes; zeros after the text's end."""
    table = np.zeros((len(places), window), ">u8")
    for i in range(window):
        within = places + i < ends
        table[within, i] = words.hashes[places[within] + i] | np.uint64(1)
    return table.view(f"S{8 * window}").reshape(-1)


def _openings(words: Words, places: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the two words at each place; zero stands for a missing second word."""
    after = np.where(places + 1 < ends, words.hashes[np.minimum(places + 1, len(words.hashes) - 1)], np.uint64(0))
    return mix(words.hashes[places] * np.uint64(5) + after)


def _suffixes(rows: list, window: int) -> _Suffixes:
    words = hash_words(pa.array([r.text for r in rows], pa.string()), NOT_ALPHANUMERIC)
    n = words.counts()
    starts = np.where(n >= window, n - window + 1, np.minimum(n, 1))
    item = np.repeat(np.arange(len(rows)), starts)
    at = np.arange(len(item)) - np.repeat(np.cumsum(starts) - starts, starts)
    places, length = words.first[item] + at, np.minimum(n[item], window)
    keys = _keys(words, places, places + length, window)
    last = np.full((len(item), window), np.iinfo(np.uint64).max, ">u8")
    for i in range(window):
        has = i < length
        last[has, i] = words.hashes[places[has] + i] | np.uint64(1)
    openings = np.unique(_openings(words, places, places + length)) if len(places) else places.astype(np.uint64)
    return _Suffixes([r.item_id for r in rows], keys, last.view(f"S{8 * window}").reshape(-1), item, at, length, openings)


def _search(words: Words, tests: _Suffixes, window: int) -> tuple[np.ndarray, ...]:
    """Longest matches as (text, item, place in item, place in text, words)."""
    text = np.repeat(np.arange(len(words.first) - 1), words.counts())
    places, ends = np.arange(len(text)), words.first[1:][text]
    if not len(places) or not len(tests.item):
        return (np.empty(0, np.int64),) * 5
    opens = np.isin(_openings(words, places, ends), tests.openings)
    if (tests.length == 1).any():  # one-word items match before any second word
        opens |= np.isin(_openings(words, places, places + 1), tests.openings)
    places = places[opens]
    keys = _keys(words, places, ends[places], window)
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    low, high = np.searchsorted(keys, tests.keys, "left"), np.searchsorted(keys, tests.last, "right")
    found = np.repeat(np.arange(len(low)), high - low)
    place = places[np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[found]]
    item, at, length = tests.item[found], tests.at[found], tests.length[found]
    # Matches that continue each other by one word, in text and item alike, are one longer match.
    order = np.lexsort((place, place - at, item))
    place, item, at, length = place[order], item[order], at[order], length[order]
    starts = np.ones(len(place), bool)
    starts[1:] = ~((item[1:] == item[:-1]) & (place[1:] == place[:-1] + 1) & (at[1:] == at[:-1] + 1)
                   & (text[place[1:]] == text[place[:-1]]))
    starts = np.flatnonzero(starts)
    runs = np.diff(np.append(starts, len(place)))
    return text[place[starts]], item[starts], at[starts], place[starts], length[starts] + runs - 1


def find_test_items(
    docs: DataFrame, tests: DataFrame, window: int = 13,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
) -> DataFrame:
    """Return ``(<id_col>, n_words, n_hit, matches)``, one row per row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters; case is ignored
    for A-Z. A match is the longest stretch of at least ``window`` equal words, or a
    shorter item's whole text; ``matches`` lists item, place in the item, place in the
    text and length, in words. ``n_hit`` counts the text's words inside any match. Null
    and empty texts have no words. Items without words or id match nothing; items with
    one id count as one. Repeated rows get equal results; other columns are ignored.
    """
    tests = tests.select(F.col(item_col).cast("string").alias("item_id"), F.col("text").cast("string")).dropna()
    total = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // _BLOCK_BYTES) + 1
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.array().cast(f"array<{_MATCH}>").alias("matches"))
    kind = rows.schema["id"].dataType.simpleString()
    for block in range(blocks):
        part_of = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        suffixes = docs.sparkSession.sparkContext.broadcast(_suffixes(part_of.collect(), window))
        is_last = block == blocks - 1

        def search(batches, suffixes=suffixes, is_last=is_last):
            tests = suffixes.value
            for part in text_slices(batches):
                words = hash_words(part.column("text"), NOT_ALPHANUMERIC)
                matches = part.column("matches").to_pylist() if blocks > 1 else [[] for _ in range(len(part))]
                for text, item, at, place, length in zip(*(x.tolist() for x in _search(words, tests, window))):
                    matches[text].append({"item_id": tests.items[item], "item_start": at,
                                          "start": place - int(words.first[text]), "length": length})
                found = pa.array(matches, _MATCH_ARROW)
                if not is_last:
                    yield pa.RecordBatch.from_arrays([part.column("id"), part.column("text"), found], ["id", "text", "matches"])
                    continue
                n, hit = words.counts(), np.zeros(len(part), np.int64)
                for i in (i for i, m in enumerate(matches) if m):
                    inside = np.zeros(n[i], bool)
                    for m in matches[i]:
                        inside[m["start"] : m["start"] + m["length"]] = True
                    hit[i] = inside.sum()
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(n, pa.int64()), pa.array(hit), found],
                                                 ["id", "n_words", "n_hit", "matches"])

        if is_last:
            rows = rows.mapInArrow(search, f"id {kind}, n_words long, n_hit long, matches array<{_MATCH}>")
        else:
            rows = materialize(rows.mapInArrow(search, f"id {kind}, text string, matches array<{_MATCH}>"))
    return rows.withColumnRenamed("id", id_col)
