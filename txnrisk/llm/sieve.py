"""Bitmaps of hashes, to tell in a task which rows are worth shuffling.

A sieve lets through all hashes it was made from and a few others, which then
find no partner. Its size grows with the hashes up to a fixed bound.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import shuffles_removed

#: Bits of a sieve, as powers of two: least and most.
BITS = 20, 28


def make_sieve(hashes: DataFrame) -> np.ndarray:
    """The sieve of a table with one column of 64-bit hashes, with 16 bits for
    each within ``BITS``. At most 32 MB reach Spark's driver."""
    column = hashes.columns[0]
    with shuffles_removed(hashes.sparkSession):
        bits = min(max((16 * hashes.count()).bit_length(), BITS[0]), BITS[1])
        place = F.shiftrightunsigned(column, 64 - bits)
        bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - bits}) & 63 as int))")
        rows = hashes.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    sieve = np.zeros(1 << (bits - 6), np.uint64)
    sieve[rows["at"].to_numpy()] = rows["bits"].to_numpy().astype(np.uint64)
    return sieve


def passes(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - (len(sieve).bit_length() + 5))
    return (sieve[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
