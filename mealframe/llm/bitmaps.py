"""Bitmaps of fixed size that executors fill and Python workers look things up in."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26


def slots_of(hashes: np.ndarray) -> np.ndarray:
    """The bitmap slots of unsigned 64-bit hashes."""
    return (hashes % np.uint64(SLOTS)).astype(np.int64)


def filled_bitmap(df: DataFrame, slot: Column) -> np.ndarray:
    """The bitmap with every `slot` of `df` set: 8 MB, whatever the number of rows."""
    rows = (df.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toArrow())
    bitmap = np.zeros(SLOTS // 8, np.uint8)
    for bucket, bits in zip(rows["bucket"].to_pylist(), rows["bits"].to_pylist()):
        bitmap[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(bits, np.uint8)
    return bitmap


def is_set(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
