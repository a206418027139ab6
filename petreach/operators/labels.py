"""Label every eligible email: segment, signal categories, waterfall label and cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petreach.config import DEFAULT_RULES, AudienceRequest, Rules
from petreach.functions import offers
from petreach.functions.text import lookup, normalize_email
from petreach.operators.keys import top1
from petreach.schemas import LABELED_COLUMNS


def label_rows(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``comms_label``, ``comms_cohort`` and ``priority_rank`` to rows with segment and categories."""
    label = offers.comms_label("segment", "recency_category", "behavior_category")
    labelled = df.select("*", label.alias("comms_label"))
    return labelled.select(
        "*",
        offers.comms_cohort("comms_label", "recency_category", "behavior_category").alias("comms_cohort"),
        lookup(rules.label_ranks, F.col("comms_label")).cast("int").alias("priority_rank"),
    )


def labeled_base(eligible: DataFrame, collapsed: DataFrame, signals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible emails with their best segment (else Generic), signal categories and label.

    All three inputs are already one row per email and hash-partitioned on it
    by their own aggregations, so the two left joins add no exchange.
    """
    joined = (
        eligible.join(collapsed, "email", "left")
        .join(signals, "email", "left")
        .withColumn("segment", F.coalesce(F.col("segment"), F.lit("Generic")))
    )
    return label_rows(joined, rules).select(*LABELED_COLUMNS)


def best_label_per_email(labeled: DataFrame) -> DataFrame:
    """Keep the best-ranked label per email, ties to the smallest id as text."""
    return top1(labeled, ["email"], [F.col("priority_rank").asc_nulls_last(), F.col("customer_id").asc_nulls_last()])


def filter_month_snapshot(cohorts: DataFrame, request: AudienceRequest) -> DataFrame:
    """Cohort rows of the run's month (key ``yyyyMM``; other spellings do not match)."""
    return cohorts.filter(F.col("month") == F.lit(request.month_key))


def monthly_cohort_by_email(cohorts: DataFrame, request: AudienceRequest, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """This month's lifecycle cohort per normalised email: smallest non-NULL value, else the default."""
    return (
        filter_month_snapshot(cohorts, request).filter(F.col("email").isNotNull())
        .groupBy(normalize_email("email").alias("email"))
        .agg(F.coalesce(F.min("cohort"), F.lit(rules.default_customer_cohort)).alias("customer_cohort"))
    )


def campaign_assignment(labeled: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each label cohort of the pool with its campaign key, campaign id and row count."""
    return (
        labeled.groupBy("comms_cohort")
        .agg(F.count("*").alias("rows"))
        .withColumn("comms_cohort1", offers.campaign_key("comms_cohort", rules))
        .withColumn("campaign_id", offers.campaign_id("comms_cohort1", rules))
        .select("comms_cohort", "comms_cohort1", "campaign_id", "rows")
    )
