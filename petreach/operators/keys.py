"""The first row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top1(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under a total ``order``.

    Planned as a window with ``row_number() == 1``: Spark inserts a partial
    group limit before the shuffle, so each map task sends at most one row per
    key and a hot key costs no more than a cold one after the exchange.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


#: Values this close together are counted as one before the middle one is sought among them.
_NEIGHBOURS = 4096


def lower_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The exact median of the whole numbers ``value`` per ``keys``: of an even number, the lower middle one.

    Nulls do not count; a key with nothing else has no row.  Counts of ranges
    tell which range holds the middle, and only its values are put in order, so
    a key with very many rows is never sorted as a whole.
    """
    keys = list(keys)
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_range", F.floor(F.col(value) / _NEIGHBOURS))
    whole = Window.partitionBy(*keys)
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in"))
    ranges = ranges.withColumns({"_upto": F.sum("_in").over(whole.orderBy("_range")), "_all": F.sum("_in").over(whole)})
    ranges = ranges.withColumn("_left", F.expr("(_all + 1) div 2 - (_upto - _in)")).filter("_left BETWEEN 1 AND _in")
    upto = F.sum("_n").over(whole.orderBy(value))
    inside = counts.join(ranges.select(*keys, "_range", "_left"), [*keys, "_range"]).withColumn("_upto", upto)
    return inside.filter("_upto >= _left").groupBy(*keys).agg(F.min(value).alias(value))
