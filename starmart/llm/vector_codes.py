"""Compress vectors to one byte for each of their parts.

Every part position has a codebook. A part's code is the index of the nearest entry,
and the codebooks are improved in rounds, as in k-means. Components are whole
numbers, so results don't depend on the order of rows or on the number of tasks.

An entry and the parts nearest to it form a ball. Only entries closer to its centre
than twice its radius can be nearer to one of its parts: its neighbours. A part that is
less than half as far from the centre as the closest neighbour is in the stable core
and keeps its entry. Other parts lie in rings around the core: one in the k-th ring is
compared with the k closest neighbours only. Each round starts from the codes of the
last one, which are stored with the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_small
from starmart.operators.keys import materialize

# Components become floor(SCALE * x).
SCALE = 256
# Larger scaled components are cut to this, so that squared distances fit 64 bits.
_LIMIT = 1 << 24
# Vectors handled at once.
_ROWS = 1 << 14


def _whole_numbers(vector: Column) -> Column:
    """The scaled components, or null if the vector has a null or non-finite one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.greatest(F.lit(-_LIMIT), F.least(F.lit(_LIMIT), F.floor(x.cast("double") * SCALE))).cast("int"))
    return F.when(usable, scaled)


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances between parts and entries, row by row, in whole numbers."""
    apart = parts - entries
    return np.einsum("ij,ij->i", apart, apart)


def nearest_entries(parts: np.ndarray, entries: np.ndarray, codes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lowest on a tie, and the squared distance to it.

    ``codes`` are the entries that the parts belonged to so far; good ones save
    comparisons, but any give the same result. Without them parts start in the ball that
    floating-point arithmetic puts nearest.
    """
    if codes is None:
        codes = np.argmin(np.square(entries, dtype=float).sum(1) - 2.0 * (parts.astype(float) @ entries.T.astype(float)), axis=1)
    codes = codes.astype(np.int64)
    best, own = codes.copy(), _distances(parts, entries[codes])
    nearest = own.copy()
    between = np.stack([_distances(entries, entry) for entry in entries])
    np.fill_diagonal(between, -1)
    order = np.argsort(between, axis=1, kind="stable")
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, codes, own)
    neighbours = np.count_nonzero(between <= 4 * radius[:, None], axis=1) - 1
    beyond = np.arange(len(parts))
    for ring in range(1, 1 + int(neighbours.max())):
        other = order[codes[beyond], ring]
        reached = between[codes[beyond], other] <= 4 * own[beyond]
        beyond, other = beyond[reached], other[reached]
        found = _distances(parts[beyond], entries[other])
        closer = (found < nearest[beyond]) | ((found == nearest[beyond]) & (other < best[beyond]))
        best[beyond[closer]], nearest[beyond[closer]] = other[closer], found[closer]
    return best, nearest


def _split(vectors: pa.Array, n_parts: int) -> np.ndarray:
    """Vectors of equal length as (row, part, component)."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), n_parts, -1)


def _assign(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """Set ``code`` and ``error`` of all rows by the codebooks."""
    n_parts = len(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, _ROWS) for i in range(0, len(batch), _ROWS)):
                vectors, known = _split(part.column("vector"), n_parts), part.column("code")
                old = None if known.null_count else np.frombuffer(b"".join(known.to_pylist()), np.uint8).reshape(-1, n_parts)
                found = [nearest_entries(vectors[:, i], books[i], None if old is None else old[:, i]) for i in range(n_parts)]
                codes = np.stack([best for best, _ in found], 1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"), part.column("vector"), pa.array([c.tobytes() for c in codes], pa.binary()),
                     pa.array(sum(distance for _, distance in found), pa.int64())], ["id", "label", "vector", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.select("id", "label", "vector", "code").mapInArrow(
        assign, f"id {kinds['id']}, label {kinds['label']}, vector array<int>, code binary, error long")


def _means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry moved to the mean of its parts, rounded down."""
    n_parts, n_entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The task's sums, whose size is that of the codebooks."""
        sums, counts = np.zeros_like(books), np.zeros((n_parts, n_entries), np.int64)
        for part in batches:
            vectors = _split(part.column("vector"), n_parts)
            codes = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(-1, n_parts)
            for i in range(n_parts):
                np.add.at(sums[i], codes[:, i], vectors[:, i])
                counts[i] += np.bincount(codes[:, i], minlength=n_entries)
        place, entry = np.nonzero(counts)
        for component in range(width):
            yield pa.RecordBatch.from_pydict({
                "place": place, "entry": entry, "component": np.full(len(place), component),
                "total": sums[place, entry, component], "n": counts[place, entry]})

    totals = rows.select("vector", "code").mapInArrow(add_up, "place long, entry long, component long, total long, n long")
    moved = books.copy()
    # One row for each number in the codebooks.
    for row in totals.groupBy("place", "entry", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[row.place, row.entry, row.component] = row.total // row.n
    return moved


def compress_vectors(
    vectors: DataFrame, n_parts: int = 16, n_entries: int = 64, rounds: int = 2,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Return ``(<id_col>, <label_col>, code, error)`` and the codebooks (part, entry, component).

    ``code`` has a byte per part and ``error`` is the squared distance between the scaled
    vector and what its code stands for. Rows whose vector is null or has null or
    non-finite components are left out. Components beyond 65,536 count as that. All other
    vectors must have the same length, a multiple of ``n_parts``. The codebooks start as
    the vectors with the ``n_entries`` (256 at most) smallest ids, null ids last, and are
    improved by ``rounds``. Repeated rows count as often as they stand there; other columns are
    ignored. Without vectors the codebooks are empty.
    """
    rows = materialize(vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), _whole_numbers(F.col(vector_col)).alias("vector"),
        F.lit(None).cast("binary").alias("code"), F.lit(0).cast("long").alias("error")).where("vector is not null"))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(n_entries).select("vector").collect()
    if first:
        books = np.array([row.vector for row in first], np.int64).reshape(len(first), n_parts, -1).transpose(1, 0, 2)
        for _ in range(rounds):
            rows = materialize(_assign(rows, books))
            books = _means(rows, books)
        rows = materialize(_assign(rows, books).drop("vector"))
    else:
        books = np.empty((n_parts, 0, 0), np.int64)
    return rows.select(F.col("id").alias(id_col), F.col("label").alias(label_col), "code", "error"), books


def add_label_error(coded: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``label_error``: the error summed over all rows with the same label; null is a label too."""
    totals = materialize(coded.groupBy(F.struct(label_col).alias("_label")).agg(F.sum("error").alias("label_error")))
    return join_small(coded.withColumn("_label", F.struct(label_col)), totals, "_label").drop("_label")
