"""What last happened to a customer before each moment of their history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petreach.config import DEFAULT_RULES, Rules
from petreach.operators.selection import filter_non_exempt_templates, valid_lines

#: A purchase is credited to a message that came at most so long before it.
CREDIT_WINDOW = "INTERVAL 168 HOURS"
#: Contacts on so many days before a message, and earlier on its own day, make it a breach.
CONTACT_DAYS = 7
_LAST = (1 << 63) - 1


def with_latest_mark(rows: DataFrame, keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """``rows`` (keys, at, turn, mark, ...) with ``latest``, the last mark before each row.

    Rows of a key are ordered by ``at``, then ``turn``; a null mark is none.
    Each day is a group of its own, and the days' last marks are carried over
    apart, so a customer with a tenth of all rows is many small groups.
    """
    rows = rows.withColumn("_day", F.to_date("at"))
    before = Window.partitionBy(*keys, "_day").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, "_day").agg(F.max(F.struct(F.col("mark").isNotNull().alias("marked"), "at", "turn", "mark")).alias("top"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, "_day", F.last(F.when(F.col("top.marked"), F.col("top.mark")), ignorenulls=True).over(earlier).alias("_carried"))
    found = rows.withColumn("_own", F.last("mark", ignorenulls=True).over(before)).join(days, [*keys, "_day"])
    return found.withColumn("latest", F.coalesce("_own", "_carried")).drop("_day", "_own", "_carried")


def _messages(log: DataFrame, rules: Rules) -> DataFrame:
    return filter_non_exempt_templates(log, rules).filter(F.col("customer_id").isNotNull()).dropDuplicates(["message_id"])


def message_purchase_attribution(log: DataFrame, order_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per template: messages delivered, and buyers, orders and units credited to them.

    Each valid order line goes to its buyer's last delivered message within
    CREDIT_WINDOW before it, or to none.
    """
    messages = _messages(log.filter(F.col("delivered_at").isNotNull()), rules)
    mark = F.struct(F.col("delivered_at").alias("at"), "template_name")
    nothing = {"order_id": F.lit(None).cast("long"), "quantity": F.lit(None).cast("long")}
    sent = messages.select("customer_id", F.col("delivered_at").alias("at"), F.col("message_id").alias("turn"), mark.alias("mark")).withColumns(nothing)
    lines = valid_lines(order_lines).dropDuplicates(["line_id"])
    bought = lines.select(
        "customer_id", F.col("created_at").alias("at"), F.lit(_LAST).alias("turn"), F.lit(None).cast(sent.schema["mark"].dataType).alias("mark"), "order_id", F.col("quantity").cast("long").alias("quantity")
    )
    credited = with_latest_mark(sent.unionByName(bought)).filter(f"mark IS NULL AND latest.at >= at - {CREDIT_WINDOW}")
    credited = credited.select("latest.template_name", F.lit(0).cast("long").alias("messages"), "customer_id", "order_id", "quantity")
    counted = messages.groupBy("template_name").agg(F.count("*").alias("messages")).withColumns({"customer_id": F.lit(None).cast("long")} | nothing)
    return credited.unionByName(counted).groupBy("template_name").agg(
        F.sum("messages").alias("messages"), F.count_distinct("customer_id").alias("buyers"), F.count_distinct("order_id").alias("orders"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")
    )


def suppression_breach_audit(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per template: its messages, those sent although the customer had been contacted shortly before, and to how many."""
    sent = _messages(log, rules).groupBy("customer_id", "sent_at", "template_name").agg(F.count("*").alias("messages"))
    times = sent.select("customer_id", F.col("sent_at").alias("at")).distinct().withColumns({"turn": F.lit(0), "mark": F.col("at")})
    too_early = F.col("latest") >= F.date_sub(F.to_date("at"), CONTACT_DAYS).cast("timestamp_ntz")
    times = with_latest_mark(times).select("customer_id", F.col("at").alias("sent_at"), F.coalesce(too_early, F.lit(False)).alias("breach"))
    judged = sent.join(times, ["customer_id", "sent_at"])
    breaches = F.sum(F.when(F.col("breach"), F.col("messages")).otherwise(0))
    people = judged.groupBy("template_name", "customer_id").agg(F.sum("messages").alias("messages"), breaches.alias("breaches"))
    return people.groupBy("template_name").agg(F.sum("messages").alias("messages"), F.sum("breaches").alias("breaches"), F.count_if(F.col("breaches") > 0).alias("customers"))
