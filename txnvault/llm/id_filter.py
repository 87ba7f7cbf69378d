"""A small filter that tells which rows may belong to a set of ids, before they are shuffled."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in the filter: 8 MB, however many ids there are.
N_BITS = 1 << 26


class IdFilter:
    """A bitmap of hashed ids for use on the executors.

    Every id of the set passes. Others pass the more often the larger the set
    is, so a join must follow; the filter only spares it rows.
    """

    def __init__(self, ids: DataFrame, column: str):
        bit = F.pmod(F.col(column), F.lit(N_BITS))
        words = ids.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod({column}, 64) as int))").alias("bits"))
        found = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        bitmap = np.zeros(N_BITS // 64, np.uint64)
        bitmap[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
        self.bitmap = ids.sparkSession.sparkContext.broadcast(bitmap)

    def may_have(self, ids: np.ndarray) -> np.ndarray:
        bit = ids.astype(np.int64).view(np.uint64) % np.uint64(N_BITS)
        return (self.bitmap.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
