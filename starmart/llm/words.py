"""Words of whole texts as 64-bit hashes, computed for an Arrow batch at a time.

Texts stay in Arrow's buffers: a word's hash comes from running sums over the
batch's bytes, so no Python object is made per word. Equal words have equal
hashes in every task and run. Different words share one with a chance of about
2**-64; letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute

# Bytes that separate words. All are ASCII, so no UTF-8 character is cut.
SPACES = frozenset([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = frozenset([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]) - frozenset(range(0x41, 0x5B))

# Bytes of text handled at once; only a single longer text exceeds it.
SLICE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """Hashes of all words of a slice; text ``i`` has ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A fixed random-looking value per byte, the same for both cases of a letter."""
    lower = np.arange(256, dtype=np.uint64)
    lower[0x41:0x5B] += np.uint64(0x20)
    return mix(lower + np.uint64(1))


_BYTE_VALUES = _byte_values()


def _powers(base: np.uint64, n: int, kept: dict = {}) -> np.ndarray:
    """The first ``n`` powers of ``base``; those of an ordinary slice are kept for the next one."""
    if n > SLICE_BYTES:
        return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base)]), dtype=np.uint64)
    if base not in kept:
        kept[base] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(SLICE_BYTES - 1, base)]), dtype=np.uint64)
    return kept[base][:n]


def hash_words(texts: pa.Array, separators: frozenset[int] = SPACES) -> Words:
    """Hash every word of every text; a null text has no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    begin, end = int(offsets[0]), int(offsets[-1])
    if begin == end:
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(data, np.uint8)[begin:end]
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    inside = is_word[data]
    # A word starts after a separator or at its text's start, and ends likewise.
    new_text = np.zeros(len(data) + 1, bool)
    new_text[offsets - begin] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | new_text[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | new_text[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = np.cumsum(_BYTE_VALUES[data] * _powers(_STEP, len(data)), dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mix((sums[ends] - before) * _powers(_STEP_INVERSE, len(data))[starts])
    return Words(hashes, np.searchsorted(starts, offsets - begin))


def shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words, and the number of runs per text.

    A text with fewer words, but not none, has its whole sequence as one run.
    """
    counts = words.counts()
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    first = np.repeat(words.first[:-1], runs)
    place = first + np.arange(len(first)) - np.repeat(np.cumsum(runs) - runs, runs)
    size = np.repeat(np.minimum(counts, length), runs)
    combined = size.astype(np.uint64)
    for i in range(length):
        word = words.hashes[np.minimum(place + i, len(words.hashes) - 1)] if len(place) else combined
        combined = np.where(i < size, combined * _STEP + word, combined)
    return mix(combined), runs


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``SLICE_BYTES`` of text, or one text."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(texts), 0), np.int64)
        total, begin = np.cumsum(sizes), 0
        while begin < len(batch):
            done = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, done + SLICE_BYTES, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end
