"""Products that are ordered together, as candidates for messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petreach.session import stored_frame

#: A larger order's SKUs meet in blocks of about so many, dealt over several tasks.
BLOCK = 1000
SEGMENT = "Affinity Product"


def sku_partners(lines: DataFrame) -> DataFrame:
    """Per SKU of ``lines`` (order_id, sku) the one it shares most orders with, for their number: sku, partner, affinity.

    The affinity is the number of orders with both over that of orders with either.
    """
    # Stored, as the orders of a SKU, the size of an order and both sides of the pairs all read it.
    held = stored_frame(lines.filter("order_id IS NOT NULL").select("order_id", "sku").distinct())
    orders = held.groupBy("sku").agg(F.count("*").alias("orders"))
    sized = held.withColumn("skus", F.count("*").over(Window.partitionBy("order_id"))).filter("skus > 1")
    blocks = F.ceil(F.col("skus") / BLOCK).cast("int")
    one = sized.select("order_id", F.col("sku").alias("sku"), F.pmod(F.xxhash64("sku"), blocks).cast("int").alias("block"))
    other = sized.select("order_id", F.col("sku").alias("partner"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    pairs = one.join(other, ["order_id", "block"]).filter("sku < partner").groupBy("sku", "partner").agg(F.count("*").alias("both"))
    pairs = pairs.join(orders, "sku").join(orders.select(F.col("sku").alias("partner"), F.col("orders").alias("others")), "partner")
    pairs = stored_frame(pairs.select("sku", "partner", (F.col("both") / (F.col("orders") + F.col("others") - F.col("both"))).alias("affinity")))
    both_ways = pairs.unionByName(pairs.select(F.col("partner").alias("sku"), F.col("sku").alias("partner"), "affinity"))
    best = F.min(F.struct((-F.col("affinity")).alias("by"), "partner"))
    return both_ways.groupBy("sku").agg(best.alias("best")).select("sku", "best.partner", (-F.col("best.by")).alias("affinity"))


def affinity_candidates(order_lines: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Per email the partner of the SKU it bought last: email, segment, sku, affinity."""
    lines = order_lines.filter("line_item_status = 'Valid' AND sku IS NOT NULL").dropDuplicates(["line_id"])
    last = F.max(F.struct("created_at", "line_id", "sku"))
    by_id = lines.filter("customer_id IS NOT NULL").groupBy(F.col("customer_id").cast("string").alias("customer_id")).agg(last.alias("last"))
    by_email = by_id.join(identity_map.filter("email IS NOT NULL"), "customer_id").groupBy("email").agg(F.max("last").alias("last"))
    found = by_email.select("email", F.col("last.sku").alias("sku")).join(sku_partners(lines), "sku")
    return found.select("email", F.lit(SEGMENT).alias("segment"), F.col("partner").alias("sku"), "affinity")
