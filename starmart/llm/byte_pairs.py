"""Byte-pair encoding of texts, decoding, and re-encoding around edits.

Merging gives every prefix of a piece of text exactly one last token. So the
encoding of a text is one number for each of its bytes: the last token of the prefix
that ends there. Walking back from the end reads the tokens off. A token can be last
only if merging leaves it and the last token before it as they are, which concerns
those two alone. An append therefore keeps all earlier numbers, and an edit changes
only those of the pieces around it.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import text_slices

# Text is cut into contractions, words, numbers, other signs and spaces before it is encoded.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters after a piece that can decide where it ends.
_LOOKAHEAD = 2
# Encodings of pieces up to this length are remembered, so a common word is encoded once.
_SHORT_PIECE = 64
# Many different words begin with the same bytes, whose last tokens are remembered too.
_STEM = 6


class BytePairs:
    """A vocabulary of byte strings, in which a lower id is merged first."""

    def __init__(self, rank_lines: bytes, pattern: str = PIECES):
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.pieces = regex.compile(pattern)
        # Every end of a token, with the token's id if it is a whole one and -1 if not.
        self._endings = {token[i:]: -1 for token in self.ids for i in range(1, len(token))} | self.ids
        self._stay_apart = lru_cache(1 << 18)(self._merge_keeps)
        self._edge = lru_cache(None)(self._edge_parts)
        self._short = lru_cache(1 << 17)(self._encode_piece)
        self._stem = lru_cache(1 << 17)(self.last_tokens)

    def merge(self, data: bytes, until: int = 1) -> list[bytes]:
        """Join the neighbours with the lowest id, the first ones on a tie, until ``until`` parts are left or none can be joined."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > until:
            joined = [self.ids.get(a + b, len(self.ids)) for a, b in zip(parts, parts[1:])]
            lowest = min(joined)
            if lowest == len(self.ids):
                break
            i = joined.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def check(self) -> BytePairs:
        """Fail unless merging rebuilds each token from its bytes, which the unique last tokens rest on."""
        if any(len(self.merge(token)) > 1 for token in self.ids) or sorted(self.tokens) != list(range(len(self.ids))):
            raise ValueError("the vocabulary has ids with gaps or tokens that merging cannot make")
        return self

    def _edge_parts(self, token: int, last: bool) -> list[tuple[bytes, int, int]]:
        """Parts that stand at one edge of a token while it is merged: bytes, and the ids that make and end each."""
        data, made = self.tokens[token], token
        parts = [(data, made if len(data) > 1 else -1, len(self.ids))]
        while len(data) > 1:
            data = self.merge(data, 2)[last]
            ended, made = made, self.ids[data]
            parts.append((data, made if len(data) > 1 else -1, ended))
        return parts

    def _merge_keeps(self, left: int, right: int) -> bool:
        """Whether no part at the end of ``left`` joins one at the start of ``right`` before its own token does."""
        for a, made_a, ended_a in self._edge(left, True):
            for b, made_b, ended_b in self._edge(right, False):
                joined = self.ids.get(a + b)
                if joined is not None and (at := max(joined, made_a, made_b)) < ended_a and at <= ended_b:
                    return False
        return True

    def last_tokens(self, piece: bytes, known: Sequence[int] = ()) -> list[int]:
        """The last token of every prefix of ``piece``; ``known`` holds those of its first prefixes."""
        last, endings, stay_apart = list(known), self._endings, self._stay_apart
        for end in range(len(last) + 1, len(piece) + 1):
            start = end - 1
            token = endings[piece[start:end]]
            while token < 0 or start and not stay_apart(last[start - 1], token):
                start -= 1
                token = endings[piece[start:end]]
            last.append(token)
        return last

    def read_tokens(self, last: np.ndarray | Sequence[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes stand for."""
        found, end = [], len(last)
        while end:
            token = int(last[end - 1])
            found.append(token if token >= 0 else ~token)
            end -= len(self.tokens[found[-1]])
        return found[::-1]

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        tokens = self.read_tokens(self.last_tokens(data, self._stem(data[:_STEM])))
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def encode(self, text: str) -> bytes:
        """Ids of the text's tokens as little-endian 32-bit numbers."""
        pieces = (m[0] for m in self.pieces.finditer(text)) if len(text) > 1 << 20 else self.pieces.findall(text)
        return b"".join([self._short(p) if len(p) <= _SHORT_PIECE else self._encode_piece(p) for p in pieces])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _piece_table(self, piece: str, known: Sequence[int] = ()) -> list[int]:
        last = self.last_tokens(piece.encode(), known)
        return [~last[0], *last[1:]]

    def prefixes(self, text: str) -> np.ndarray:
        """The last token for each byte of the text; its complement where a piece begins."""
        return np.array([t for piece in self.pieces.findall(text) for t in self._piece_table(piece)], np.int32)

    def edit(self, text: str, prefixes: np.ndarray, start: int, end: int, added: str) -> tuple[str, np.ndarray]:
        """Replace characters ``start`` to ``end`` by ``added``; encode anew only the pieces that this changes."""
        edited = text[:start] + added + text[end:]
        if not text:
            return edited, self.prefixes(edited)
        data, begins = text.encode(), np.flatnonzero(prefixes < 0)
        near = len(text[: max(start - _LOOKAHEAD, 0)].encode())
        first = int(begins[np.searchsorted(begins, near, side="right") - 1])
        unchanged = prefixes[first : len(text[:start].encode())].tolist()
        further = np.flatnonzero(np.array(unchanged[1:]) < 0)
        known = unchanged[: int(further[0]) + 1] if len(further) else unchanged
        known = [~known[0], *known[1:]] if known else known
        grown, last_changed = len(edited.encode()) - len(data), len((text[:start] + added).encode())
        boundaries, made, at = set(begins.tolist()), [], first
        for match in self.pieces.finditer(edited, len(data[:first].decode())):
            piece = match[0].encode()
            made += self._piece_table(match[0], known[: len(piece)])
            at, known = at + len(piece), []
            if at >= last_changed and at - grown in boundaries:
                break
        return edited, np.concatenate([prefixes[:first], np.array(made, np.int32), prefixes[at - grown :]])


@lru_cache(2)
def _load(rank_lines: bytes) -> BytePairs:
    """The vocabulary, made once for all tasks of a process."""
    return BytePairs(rank_lines)


def _rank_lines(rank_file: str) -> bytes:
    """The vocabulary, read once and sent along with the work, as executors may lack the file."""
    with open(rank_file, "rb") as lines:
        found = lines.read()
    _load(found).check()
    return found


def encode_texts(docs: DataFrame, rank_file: str, prefixes: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(<id_col>, tokens)``, one row per row of ``docs``.

    ``tokens`` holds ids as little-endian 32-bit numbers. ``rank_file`` lists a token in
    base64 and its id on each line. Marks for special tokens are ordinary text. With
    ``prefixes``, a further column of that name holds the last token for each byte, which
    ``edit_texts`` needs. Null and empty texts have no tokens. Repeated rows give equal
    results; other columns are ignored.
    """
    lines = docs.sparkSession.sparkContext.broadcast(_rank_lines(rank_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _load(lines.value)
        for part in text_slices(batches):
            texts = [text or "" for text in part.column("text").to_pylist()]
            columns = {"id": part.column("id"), "tokens": pa.array(map(vocabulary.encode, texts), pa.binary())}
            if prefixes:
                columns["prefixes"] = pa.array([vocabulary.prefixes(t).tobytes() for t in texts], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, tokens binary" + (", prefixes binary" if prefixes else "")
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``: the bytes that ``tokens`` stand for; null for null."""
    lines = encoded.sparkSession.sparkContext.broadcast(_rank_lines(rank_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _load(lines.value)
        for part in text_slices(batches, "tokens"):
            decoded = [None if ids is None else vocabulary.decode(ids) for ids in part.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], [*part.schema.names, "decoded"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "decoded"]
    return encoded.drop("decoded").mapInArrow(decode, ", ".join([*fields, "decoded binary"]))


def edit_texts(edits: DataFrame, rank_file: str, id_col: str = "doc_id") -> DataFrame:
    """Return ``(<id_col>, text, tokens, prefixes)`` after one edit per row.

    ``edits`` has ``text`` and ``prefixes`` as ``encode_texts`` gives them, and replaces the
    characters from ``start`` up to ``end`` by ``added``; at the end of the text this is an
    append. Only pieces around the edit are encoded again. Null texts count as empty,
    null places as the end of the text. Other columns are ignored.
    """
    lines = edits.sparkSession.sparkContext.broadcast(_rank_lines(rank_file))

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _load(lines.value)
        for part in text_slices(batches):
            texts, tables, tokens = [], [], []
            for row in part.to_pylist():
                table = np.frombuffer(row["prefixes"], np.int32)
                text, table = vocabulary.edit(row["text"], table, row["start"], row["end"], row["added"])
                texts.append(text)
                tables.append(table.tobytes())
                tokens.append(np.array(vocabulary.read_tokens(table), "<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(texts, pa.string()), pa.array(tokens, pa.binary()), pa.array(tables, pa.binary())],
                ["id", "text", "tokens", "prefixes"])

    text = F.coalesce("text", F.lit(""))
    place = lambda name: F.greatest(F.lit(0), F.least(F.coalesce(name, F.length(text)), F.length(text))).cast("int")
    rows = edits.select(
        F.col(id_col).alias("id"), text.alias("text"), F.coalesce("prefixes", F.lit(b"")).alias("prefixes"),
        place("start").alias("start"), F.greatest(place("start"), place("end")).alias("end"), F.coalesce("added", F.lit("")).alias("added"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(change, f"id {kind}, text string, tokens binary, prefixes binary").withColumnRenamed("id", id_col)
