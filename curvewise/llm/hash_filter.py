"""A bitmap that tells most hashes outside a set from those inside, in a fixed number of bytes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of one value of Spark's bitmap functions.
_PART = 32768


def hash_filter(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """One bit for each possible low end of a hash, a power of two of them: set where a value of ``column`` has it."""
    low = hashes.where(F.col(column).isNotNull()).select(F.pmod(column, F.lit(bits)).alias("bit"))
    parts = low.groupBy(F.floor(F.col("bit") / _PART).alias("part")).agg(F.bitmap_construct_agg(F.col("bit") % _PART).alias("bits"))
    found = np.zeros((bits // _PART, _PART // 8), np.uint8)
    for row in parts.collect():
        found[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def passes(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that are surely not in the set."""
    low = hashes & np.uint64(8 * len(found) - 1)
    return (found[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
