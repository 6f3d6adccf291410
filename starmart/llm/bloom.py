"""A blocked Bloom filter of a table's keys, bounded in size whatever the table holds.

Each key sets a few bits of one 64-bit block. Spark builds the blocks with one
aggregation, so no task and no driver sees the keys themselves. A filter only
saves work: what passes must still be joined to the keys, which removes false hits.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**20 blocks of 8 bytes: an 8 MB filter at most, with few false hits up to some six million keys.
MAX_BLOCKS = 1 << 20
_BITS_PER_KEY = 4


def bloom_filter(keys: DataFrame, blocks: int = MAX_BLOCKS) -> Callable[[Column], Column]:
    """Build the filter over all columns of ``keys``; returns a test for a 64-bit key hash.

    The test takes ``xxhash64`` of the same columns in the same order and is false
    only for keys that ``keys`` lacks. ``blocks`` must be a power of two.
    """
    key = F.xxhash64(*keys.columns)
    # The low bits choose the block, six bits each further up choose the bits in it.
    mask = F.lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        mask = mask.bitwiseOR(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(_key, {40 + 6 * i}) & 63 as int))"))
    built = (
        keys.select(key.alias("_key"))
        .select(F.col("_key").bitwiseAND(F.lit(blocks - 1)).alias("block"), mask.alias("mask"))
        .groupBy("block")
        .agg(F.bit_or("mask").alias("bits"))
    )
    table = np.zeros(blocks, np.int64)
    for row in built.toLocalIterator():
        table[row.block] = row.bits
    shared = keys.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def may_hold(hashes: pd.Series) -> pd.Series:
        h = hashes.to_numpy(np.int64)
        need = np.zeros(len(h), np.uint64)
        for i in range(_BITS_PER_KEY):
            need |= np.uint64(1) << ((h.view(np.uint64) >> np.uint64(40 + 6 * i)) & np.uint64(63))
        bits = shared.value[h & (blocks - 1)].view(np.uint64)
        return pd.Series((bits & need) == need)

    return may_hold
