"""A fixed-size filter that tells which 64-bit keys are surely absent from a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26  # 2**26 bits, 8 MB, however many keys there are


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """One bit for each key, combined on the executors.

    The result is at most 8 MB, so it can go to every task. The more keys there are,
    the more absent ones pass; present ones always do. A join must follow.
    """
    bit = F.col(column).bitwiseAND(F.lit((1 << BITS) - 1))
    words = (
        keys.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bits"))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    out = np.zeros(1 << (BITS - 6), np.uint64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return out


def may_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False where a key (as unsigned integer) is surely absent."""
    low = keys & np.uint64((1 << BITS) - 1)
    return (bits[(low >> np.uint64(6)).astype(np.int64)] >> (low & np.uint64(63))) & np.uint64(1) > 0
