"""A size-bounded Bloom filter for pruning most non-matching rows at scan time, ahead of a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BYTES = 64 * 1024**2
_BYTES_PER_KEY = 16
# A key's low bits select a 64-bit block. The 6-bit field at each of these shifts selects one bit in that block.
_PROBE_SHIFTS = (58, 52, 46)


def build_bloom_filter(df: DataFrame, key: Column) -> np.ndarray:
    """Build a Bloom filter from a column of 64-bit hashes. Hitting `MAX_BYTES` only raises the false positive rate."""
    keys_df = df.select(key.alias("key"))
    num_blocks = (
        min(1 << (keys_df.count() * _BYTES_PER_KEY + 7).bit_length(), MAX_BYTES) // 8
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(key, {shift}) & 63))"
        for shift in _PROBE_SHIFTS
    )
    blocks_df = keys_df.groupBy(
        F.col("key").bitwiseAND(num_blocks - 1).alias("cell")
    ).agg(F.bit_or(F.expr(mask_expr)).alias("bits"))
    table = blocks_df.toArrow()
    blocks = np.zeros(num_blocks, np.int64)
    blocks[table["cell"].to_numpy()] = table["bits"].to_numpy()
    return blocks.view(np.uint64)


def probe_bloom_filter(keys: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the unsigned keys that may be in the filter."""
    blocks = bloom_filter.take(keys.view(np.int64) & (len(bloom_filter) - 1))
    indices = np.flatnonzero(blocks != 0)
    for shift in _PROBE_SHIFTS:
        indices = indices[blocks[indices] >> (keys[indices] >> shift & 63) & 1 == 1]
    return indices
