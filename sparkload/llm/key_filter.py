"""A set of 64-bit keys of limited size that can be sent to every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS_A_KEY = 16
MOST_FILTER_BITS = 1 << 27


class KeyFilter:
    """A Bloom filter over the column ``key``, with two bits for each.

    It has every key and a few others. With more keys than fit well into its
    largest size it has more and more others."""

    def __init__(self, keys: DataFrame):
        wanted = FILTER_BITS_A_KEY * max(keys.count(), 64)
        size = min(1 << (wanted - 1).bit_length(), MOST_FILTER_BITS)
        places = F.array(F.col("key").bitwiseAND(size - 1), F.shiftright("key", 32).bitwiseAND(size - 1))
        longs = keys.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")
        )
        rows = longs.toArrow()  # at most MOST_FILTER_BITS / 64 rows
        bits = np.zeros(size // 64, np.int64)
        bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
        self.size, self.bits = size, keys.sparkSession.sparkContext.broadcast(bits)

    def has(self, keys: np.ndarray) -> np.ndarray:
        bits, found = self.bits.value.view(np.uint64), np.ones(len(keys), bool)
        for place in (keys & np.uint64(self.size - 1), (keys >> np.uint64(32)) & np.uint64(self.size - 1)):
            found &= (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found
