"""Dealing out products whose stock is limited to the customers of a pool."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petreach.config import DEFAULT_RULES, Rules
from petreach.operators.keys import lower_medians
from petreach.operators.segments import preference, ranked_candidates
from petreach.session import checkpoint_frame

#: About so many customers share a range of turns; one task orders no more of a SKU's takers than that.
RANGE = 50_000


def sku_stock(candidates: DataFrame) -> DataFrame:
    """(sku, stock) of SKUs that have any: the median of what their distinct candidate rows say."""
    return lower_medians(candidates, ["sku"], "total_inventory").filter("total_inventory > 0").withColumnRenamed("total_inventory", "stock")


def _last_takers(chosen: DataFrame, stock: DataFrame) -> DataFrame:
    """(sku, last): of every SKU that more rows of ``chosen`` want than there is stock, the turn of the last to get it."""
    ranges = chosen.groupBy("sku", "turn_range").agg(F.count("*").alias("takers"))
    by_range = Window.partitionBy("sku").orderBy("turn_range")
    ranges = ranges.withColumns({"upto": F.sum("takers").over(by_range), "wanted": F.sum("takers").over(Window.partitionBy("sku"))})
    cut = ranges.join(stock, "sku").filter("wanted > stock").withColumn("left", F.expr("stock - (upto - takers)")).filter("left BETWEEN 1 AND takers")
    place = F.row_number().over(Window.partitionBy("sku", "turn_range").orderBy("turn"))
    return chosen.join(cut.select("sku", "turn_range", "left"), ["sku", "turn_range"]).withColumn("place", place).filter("place = left").select("sku", F.col("turn").alias("last"))


def allocate_stock(pool: DataFrame, candidates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per email of ``pool`` with a candidate SKU: the best one that is left when its turn comes.

    Turns go by label rank, then email.  ``segment`` and ``sku`` are null if
    nothing is left; ``first_sku`` is what the email would have liked best.

    Nobody has to wait for a turn.  All emails ask for their best candidate at
    once; a SKU that too many want turns away those who come last, who then ask
    for their next one.  A SKU never takes back whom it turned away, so this ends,
    and it ends with what taking turns would give.
    """
    rows = ranked_candidates(candidates.select("email", "segment", "sku", "total_inventory").distinct(), rules).filter("sku IS NOT NULL")
    stock = checkpoint_frame(sku_stock(rows))
    people = checkpoint_frame(pool.select("customer_id", "email", "priority_rank"))
    turns = people.repartitionByRange(people.count() // RANGE + 1, "priority_rank", "email")
    turns = turns.select("customer_id", "email", F.struct("priority_rank", "email").alias("turn"), F.spark_partition_id().alias("turn_range"))
    wishes = rows.join(turns, "email").withColumn("wish", F.row_number().over(Window.partitionBy("email").orderBy(*preference(), "segment")))
    wishes = checkpoint_frame(wishes.select("customer_id", "email", "turn", "turn_range", "wish", "segment", "sku"))
    in_stock = wishes.join(stock.select("sku"), "sku", "left_semi").select("email", "turn", "turn_range", "wish", "segment", "sku")
    best = F.min(F.struct("wish", "turn", "turn_range", "segment", "sku")).alias("best")
    lasts = None
    while True:
        open_to = in_stock if lasts is None else in_stock.join(lasts, "sku", "left").filter("last IS NULL OR turn <= last")
        chosen = checkpoint_frame(open_to.groupBy("email").agg(best).select("email", "best.*"))
        turned_away = checkpoint_frame(_last_takers(chosen, stock))
        if turned_away.isEmpty():
            break
        lasts = checkpoint_frame((turned_away if lasts is None else lasts.unionByName(turned_away)).groupBy("sku").agg(F.min("last").alias("last")))
    first = wishes.filter("wish = 1").select("customer_id", "email", F.col("sku").alias("first_sku"))
    return first.join(chosen.select("email", "segment", "sku"), "email", "left").select("customer_id", "email", "segment", "sku", "first_sku")
