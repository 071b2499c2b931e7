"""A filter of fixed size for a set of 64-bit keys, to leave out most other rows before a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27  # 2**27 bits, 16 MB at any number of keys


@dataclass
class KeyFilter:
    """Never misses a key; lets through others the more often the more keys it holds."""

    table: np.ndarray

    @classmethod
    def build(cls, keys: DataFrame) -> KeyFilter:
        """From the only column of `keys`, hashes spread over all 64 bits. The driver gets 2**21 numbers at most."""
        bit = F.shiftrightunsigned(keys.columns[0], 64 - BITS)
        marks = keys.select(F.shiftright(bit, 6).alias("slot"), bit.bitwiseAND(F.lit(63)).cast("int").alias("place"))
        marks = marks.groupBy("slot").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("bits")).toArrow()
        table = np.zeros(1 << (BITS - 6), np.int64)
        table[marks["slot"].to_numpy()] = marks["bits"].to_numpy()
        return cls(table.view(np.uint64))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        slot = keys.view(np.uint64) >> np.uint64(64 - BITS)
        return (self.table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def matching(rows: DataFrame, key: str, keys: DataFrame, wanted: bool = True) -> DataFrame:
    """Rows whose `key` may be among `keys`, or with `wanted=False` those for which it certainly is not."""
    sent = rows.sparkSession.sparkContext.broadcast(KeyFilter.build(keys))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(sent.value.holds(batch.column(key).to_numpy()) == wanted))

    return rows.mapInArrow(choose, rows.schema)
