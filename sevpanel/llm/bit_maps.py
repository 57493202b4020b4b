"""Bitmaps of fixed size that tell which hashes are surely not in a large set.

They keep rows that cannot match out of a shuffle; an exact join settles the rest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a map, whatever the size of the set.
BITS = 1 << 26


def bit_map(hashes: DataFrame) -> np.ndarray:
    """The map of a single column of 64-bit hashes."""
    at = F.pmod(F.col(hashes.columns[0]), F.lit(BITS)).alias("at")
    words = hashes.select(at).groupBy(F.expr("at div 32").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(at % 32))")).alias("bits"))
    found = words.toArrow()  # BITS / 32 rows at most
    out = np.zeros(BITS // 32, "<u4")
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint8)


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of an array of hashes may be in the set; all that are in it are among them."""
    at = hashes.view(np.int64) & (BITS - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
