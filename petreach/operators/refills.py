"""When customers run out of what they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petreach.operators.keys import lower_medians
from petreach.operators.selection import valid_lines
from petreach.operators.timelines import with_latest_mark
from petreach.session import stored_frame

_ITEM = ["email", "sku"]


def purchases(order_lines: DataFrame, identity_map: DataFrame) -> DataFrame:
    """One row per email, SKU and order: its time and its units; orders without units are left out."""
    lines = valid_lines(order_lines).filter("sku IS NOT NULL").dropDuplicates(["line_id"])
    total = [F.min("at").alias("at"), F.sum("units").alias("units")]
    lines = lines.select(F.col("customer_id").cast("string"), "sku", "order_id", F.col("created_at").alias("at"), F.col("quantity").cast("long").alias("units"))
    # Lines are summed up by buyer before they meet the addresses, and again for buyers that share one.
    by_id = lines.groupBy("customer_id", "sku", "order_id").agg(*total)
    known = by_id.join(identity_map.filter("email IS NOT NULL"), "customer_id")
    return known.groupBy(*_ITEM, "order_id").agg(*total).filter("units >= 1")


def refill_calendar(order_lines: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Per email and SKU the last purchase and when it is used up.

    A purchase's pace is the seconds that each of its units lasted until the
    email's next purchase of the SKU.  The median of the email's own paces
    counts; an email that bought once gets the median over all emails.  SKUs
    that nobody bought twice have no pace and no rows.

    Purchases and paces are stored, since each median reads its rows more than once.
    """
    bought = stored_frame(purchases(order_lines, identity_map))
    marked = bought.select(*_ITEM, "at", F.col("order_id").alias("turn"), F.struct("at", "units").alias("mark"))
    seconds = "CAST(CAST(at - latest.at AS INTERVAL SECOND) AS DECIMAL(18, 6))"
    paces = with_latest_mark(marked, _ITEM).filter("latest IS NOT NULL").select(*_ITEM, F.expr(f"CAST(floor({seconds} / latest.units) AS BIGINT)").alias("pace"))
    paces = stored_frame(paces)
    last = bought.groupBy(*_ITEM).agg(F.max(F.struct("at", "order_id", "units")).alias("last"))
    found = last.join(lower_medians(paces, _ITEM, "pace"), _ITEM, "left").join(lower_medians(paces.withColumnRenamed("pace", "usual"), ["sku"], "usual"), "sku")
    runs_out = F.expr("last.at + make_dt_interval(0, 0, 0, last.units * coalesce(pace, usual))")
    return found.select(*_ITEM, F.col("last.at").alias("bought_at"), F.col("last.units").alias("units"), runs_out.alias("runs_out_at"))
