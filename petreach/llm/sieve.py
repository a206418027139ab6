"""A small bitmap that tells which rows of a large table cannot match a key.

Rows with long texts then pass a join by, and only those that may match are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The bitmap has 16 to 32 bits for each key, but never more than this: beyond it, more rows pass for nothing.
MOST_BITS = 1 << 30
#: Bits of one piece that Spark's bitmap functions build.
_PIECE = 1 << 15


def sieve(keys: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test of hashes, for use in tasks, against the only column of ``keys``, hashes too.

    It is true for every hash that is among them, and for few others.
    """
    bits = min(max(_PIECE, 1 << (16 * keys.count()).bit_length()), MOST_BITS)
    at = keys.select((F.pmod(F.col(keys.columns[0]), F.lit(bits)) + 1).alias("at"))
    pieces = at.groupBy(F.bitmap_bucket_number("at").alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    bitmap = np.zeros((bits // _PIECE, _PIECE // 8), np.uint8)
    for piece, held in pieces.collect():
        bitmap[piece - 1] = np.frombuffer(held, np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def test(hashes: np.ndarray) -> np.ndarray:
        place = hashes & (bits - 1)
        return (shared.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1

    return test


def may_be_among(keys: DataFrame) -> Callable[[Column], Column]:
    """The test of ``sieve`` for a column of hashes."""
    test = sieve(keys)

    def tested(hashes: pd.Series) -> pd.Series:
        return pd.Series(test(hashes.to_numpy(np.int64)))

    return F.pandas_udf(tested, "boolean")
