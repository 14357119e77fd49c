"""A set of 64-bit keys as a bitmap of fixed size, to send to every task.

The bitmap may also hold keys that were never added, so it only saves later work: whatever
passes it is matched exactly afterwards.  Its size does not depend on the number of keys.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_bitmap(keys: DataFrame, column: str, bits: int) -> np.ndarray:
    """Bitmap of 2**``bits`` bits (at least 64) of the bigint ``column``, as 64-bit cells.

    Spark combines the cells; the driver receives at most 2**(bits - 6) of them.
    """
    place = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    cell = F.shiftright(place, 6).cast("int")
    bit = F.expr(f"shiftleft(1L, cast({column} & 63 as int))")
    cells = keys.select(cell.alias("cell"), bit.alias("bit")).groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << (bits - 6), dtype=np.uint64)
    out[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return out


def may_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each unsigned 64-bit key, whether the bitmap holds it; true for all keys added."""
    place = keys & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
