"""Audiences of several days ahead, where being chosen once keeps a customer out for a while."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petreach.config import DEFAULT_RULES, AudienceRequest, Rules
from petreach.functions.times import ntz
from petreach.operators.cap import budget_cut
from petreach.operators.selection import contacted_customers, last_purchase
from petreach.session import checkpoint_frame

#: Whoever is planned on a day is left out on so many days after it.
REST_DAYS = 7


def campaign_calendar(
    labeled: DataFrame, log: DataFrame, order_lines: DataFrame, request: AudienceRequest, days: int, daily_target: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rows of ``labeled`` per ``day`` on which they are planned, from ``request.as_of`` on.

    Each day takes the first ``daily_target`` of those whom its rules
    allow, by label rank, then email.  The rules of all days follow from each
    customer's last message and last purchase, so the logs are read once; every
    day then only adds its number to the rows that it takes.
    """
    contacts = contacted_customers(log, request.with_(event_type="sent"), rules).select("customer_id", "last_sent_at")
    bought = last_purchase(order_lines).select("customer_id", "last_purchase_at")
    people = labeled.join(bought, "customer_id").join(contacts, "customer_id", "left")
    people = checkpoint_frame(people.withColumn("planned", F.expr("CAST(array() AS ARRAY<INT>)")))
    for number in range(days):
        today = request.with_(as_of=request.as_of + dt.timedelta(days=number))
        rested = F.coalesce(F.try_element_at("planned", F.lit(-1)) + REST_DAYS < number, F.lit(True))
        spared = F.coalesce(F.col("last_sent_at") < ntz(today.message_cutoff), F.lit(True))
        allowed = rested & spared & (F.col("last_purchase_at") >= ntz(today.purchase_cutoff))
        # Emails are unique, so the last one that fits is one row.
        inside, last, _ = budget_cut(people.filter(allowed), daily_target)
        planned = F.when(allowed & (inside | last), F.array_append("planned", F.lit(number))).otherwise(F.col("planned"))
        people = checkpoint_frame(people.withColumn("planned", planned))
    return people.withColumn("number", F.explode("planned")).select(F.date_add(F.lit(request.as_of), F.col("number")).alias("day"), *labeled.columns)
