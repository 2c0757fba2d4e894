"""Fixed-size membership filters that let a scan skip rows without partners."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 25  # 2^25 bits: a filter takes 4 MB, whatever the number of keys


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of the 64-bit keys in the only column of ``keys``.

    Its size is fixed, so it may be broadcast at any scale. A key's bit may be
    set by another key; whoever uses the filter must cope with extra rows, and
    gets more of them as the number of keys nears the number of bits.
    """
    slot = F.col(keys.columns[0]).bitwiseAND((1 << BITS) - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    words = keys.select(F.shiftright(slot, 6).alias("at"), bit.alias("bits")).groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << (BITS - 6), np.uint64)
    out[words.column("at").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return out


def in_filter(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit key may be in the filter."""
    slot = keys & np.uint64((1 << BITS) - 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
