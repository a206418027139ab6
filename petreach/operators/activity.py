"""Message-log and purchase activity per customer, template and day.

The message log holds exact copies of some messages; every count here treats
rows sharing a ``message_id`` as one message.  Copies are removed with a
shuffle on ``message_id`` (never on the customer, whose hot seed-list account
would land in one task) before any per-customer aggregation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petreach.config import DEFAULT_RULES, AudienceRequest, Rules
from petreach.functions.ids import id_text_of
from petreach.functions.times import midnight, ntz


def _midnight(d: _dt.date, days_back: int):
    return midnight(d, days_back)


def unique_messages(log: DataFrame) -> DataFrame:
    """Each message once (rows equal in ``message_id`` are copies)."""
    return log.dropDuplicates(["message_id"])


def not_exempt(rules: Rules = DEFAULT_RULES):
    t = F.col("template_name")
    return t.isNull() | ~t.isin(*rules.exempt_templates)


def contact_frequency(log: DataFrame, as_of: _dt.date, windows=(7, 30, 90), rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per customer, counted messages sent since midnight of ``as_of`` minus each window."""
    widest = max(windows)
    rows = unique_messages(
        log.filter(F.col("customer_id").isNotNull() & not_exempt(rules) & (F.col("sent_at") >= _midnight(as_of, widest)))
    )
    return rows.groupBy(id_text_of(rows).alias("customer_id")).agg(
        *[F.count_if(F.col("sent_at") >= _midnight(as_of, w)).alias(f"last_{w}d") for w in windows]
    )


def template_delivery_daily(log: DataFrame) -> DataFrame:
    """Per send day and template: sent, delivered, failed and pending messages."""
    rows = unique_messages(log)
    d, f = F.col("delivered_at").isNotNull(), F.col("failed_at").isNotNull()
    return rows.groupBy(F.to_date("sent_at").alias("day"), "template_name").agg(
        F.count("*").alias("sent"),
        F.count_if(d).alias("delivered"),
        F.count_if(f).alias("failed"),
        F.count_if(~d & ~f).alias("pending"),
    )


def failed_templates(log: DataFrame, as_of: _dt.date, days: int) -> DataFrame:
    """Distinct template names, as stored, that failed since the lookback midnight; ordered, numbered."""
    if not isinstance(days, int) or not 1 <= days <= 365:
        raise ValueError(f"days must be between 1 and 365, got {days!r}")
    t = F.col("template_name")
    names = (
        log.filter((F.col("failed_at") >= _midnight(as_of, days)) & t.isNotNull() & (F.trim(t) != ""))
        .select("template_name")
        .distinct()
    )
    # The name list is bounded by the template catalogue, so one ordered window is small.
    from pyspark.sql import Window

    return names.select(
        F.row_number().over(Window.orderBy("template_name")).cast("int").alias("position"), "template_name"
    )


def last_contact(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per customer over the whole log: latest counted send time and distinct counted messages."""
    rows = unique_messages(log.filter(F.col("customer_id").isNotNull() & not_exempt(rules)))
    return rows.groupBy(id_text_of(rows).alias("customer_id")).agg(
        F.max("sent_at").alias("last_sent_at"), F.count("*").alias("messages")
    )


def suppression_impact_by_template(log: DataFrame, eligible: DataFrame, request: AudienceRequest,
                                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per non-exempt template: eligible ids it suppresses today, and those it alone suppresses."""
    window = log.filter(
        F.col("customer_id").isNotNull() & not_exempt(rules)
        & (F.col("sent_at") >= ntz(request.message_cutoff))
    )
    pairs = (
        window.select(id_text_of(window).alias("customer_id"), "template_name")
        .distinct()
        .join(eligible.select("customer_id"), "customer_id", "left_semi")
    )
    per_customer = pairs.groupBy("customer_id").agg(F.count("*").alias("_n"))
    return (
        pairs.join(per_customer, "customer_id")
        .groupBy("template_name")
        .agg(F.count("*").alias("customers"), F.count_if(F.col("_n") == 1).alias("only_reason"))
    )


def purchase_recency_distribution(eligible: DataFrame, last_purchase: DataFrame, as_of: _dt.date) -> DataFrame:
    """Eligible ids bucketed by whole days since their last valid purchase."""
    days = F.datediff(F.lit(as_of), F.to_date("last_purchase_at"))
    bucket = (
        F.when(F.col("last_purchase_at").isNull(), "never")
        .when(days < 0, "future")
        .when(days <= 30, "0-30")
        .when(days <= 90, "31-90")
        .when(days <= 180, "91-180")
        .when(days <= 365, "181-365")
        .when(days <= 730, "366-730")
        .otherwise("731+")
    )
    return (
        eligible.join(last_purchase, "customer_id", "left")
        .groupBy(bucket.alias("bucket"))
        .agg(F.count("*").alias("customers"))
    )


def cohort_transitions(cohorts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Moves between lifecycle cohorts of each address from one calendar month to the next."""
    from petreach.functions.text import normalize_email

    monthly = (
        cohorts.filter(F.col("email").isNotNull() & F.col("month").rlike(r"^[0-9]{6}$"))
        .groupBy(normalize_email("email").alias("email"), "month")
        .agg(F.coalesce(F.min("cohort"), F.lit(rules.default_customer_cohort)).alias("cohort"))
    )
    nxt = F.date_format(F.add_months(F.to_date(F.try_to_timestamp("month", F.lit("yyyyMM"))), 1), "yyyyMM")
    a = monthly.select("email", F.col("month").alias("from_month"), nxt.alias("_to"), F.col("cohort").alias("from_cohort"))
    b = monthly.select("email", F.col("month").alias("_to"), F.col("cohort").alias("to_cohort"))
    return a.join(b, ["email", "_to"]).groupBy("from_month", "from_cohort", "to_cohort").agg(
        F.count("*").alias("emails")
    )
