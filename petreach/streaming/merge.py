"""Daily merge of messages into a per-customer contact-state table.

The table holds one partial state per send day.  Merging a day computes its
part anew from all its messages, so rows that arrived late count at the next
merge and repeating a merge changes nothing.  A message's copies share its send
day, so the days' counts add up exactly.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petreach.functions.ids import id_text_of
from petreach.operators.activity import unique_messages
from petreach.streaming.state_table import folded, read_parts, write_parts

STATE_SCHEMA = (
    StructType().add("customer_id", "string").add("last_sent_at", "timestamp_ntz").add("last_delivered_at", "timestamp_ntz")
    .add("last_failed_at", "timestamp_ntz").add("messages", "long").add("day", "date")
)


def merge_days(log: DataFrame, target: str, days: list[_dt.date] | None = None) -> None:
    """Merge the messages sent on ``days`` (all days of ``log`` by default) into ``target``."""
    day = F.to_date("sent_at")
    log = log.filter(F.col("customer_id").isNotNull())
    rows = unique_messages(log if days is None else log.filter(day.isin(*days)))
    states = rows.groupBy(id_text_of(rows).alias("customer_id"), day.alias("day")).agg(
        F.max("sent_at").alias("last_sent_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.max("failed_at").alias("last_failed_at"),
        F.count("*").alias("messages"),
    )
    write_parts(states.hint("rebalance", "day"), target, "day")


def merged_days(spark: SparkSession, target: str) -> list[_dt.date]:
    """The send days that the table holds."""
    return sorted(r[0] for r in read_parts(spark, target, STATE_SCHEMA).select("day").distinct().collect())


def read_state(spark: SparkSession, target: str) -> DataFrame:
    """The contact state of every customer over all merged days."""
    return folded(read_parts(spark, target, STATE_SCHEMA), ["customer_id"])
