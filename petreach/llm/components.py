"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petreach.llm.scratch import stored


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node of ``edges`` (a > b) has either one smaller neighbour or only larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1 AND up > 0").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (a, b) the smallest node of its component, as (node, component).

    Alternates two star steps until only stars are left: every node passes its
    smallest neighbour first to its larger neighbours, then to its smaller
    ones.  Each step aggregates minima before the shuffle and joins them back,
    so a node with very many neighbours is never gathered in one task.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(larger.distinct(), instead_of=(edges,))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b")
        edges = stored(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), instead_of=(edges,))
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return stored(edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots), instead_of=(edges,))
