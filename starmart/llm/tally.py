"""Corpus-wide counts in tables of a fixed size.

Every task counts its own texts in NumPy arrays, tasks hand on their arrays in
short pieces, and Spark adds equal pieces up. What reaches Spark's driver is the
finished table, whose size is the caller's choice and not the corpus's.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.words import text_slices

_PIECE = 1 << 13


def tally(docs: DataFrame, places: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """Count how often each place below ``size`` occurs in ``places(slice)`` over all slices of ``docs``."""

    def of_task(batches):
        total = np.zeros(size, np.int64)
        for part in text_slices(batches):
            np.add.at(total, places(part), 1)
        pieces = [(i, total[i : i + _PIECE]) for i in range(0, size, _PIECE)]
        pieces = [(i, p) for i, p in pieces if p.any()]
        for i, piece in pieces:
            yield narrow(i, piece)

    def narrow(place, piece):
        """A row with counts in the smallest type that holds them all."""
        small = piece.astype(np.min_scalar_type(int(piece.max())))
        return pa.RecordBatch.from_pydict(
            {"place": pa.array([place], pa.int64()), "width": pa.array([small.itemsize], pa.int32()),
             "counts": pa.array([small.tobytes()], pa.binary())})

    def added(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, width, counts in zip(*(column.to_pylist() for column in batch.columns)):
                piece = np.frombuffer(counts, f"u{width}").astype(np.int64)
                totals[i] = totals[i] + piece if i in totals else piece
        for i, piece in totals.items():
            yield narrow(i, piece)

    schema = "place long, width int, counts binary"
    table = np.zeros(size, np.int64)
    pieces = docs.mapInArrow(of_task, schema).repartition("place").mapInArrow(added, schema)
    for row in pieces.toLocalIterator():
        piece = np.frombuffer(row.counts, f"u{row.width}").astype(np.int64)
        table[row.place : row.place + len(piece)] = piece
    return table
