"""Sketch-based summaries: distinct counts (HyperLogLog++) and quantiles (Greenwald-Khanna).

Both sketches merge map-side, so a hot template or category costs one small
sketch per task instead of shipping its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petreach.config import DEFAULT_RULES, Rules
from petreach.functions.text import normalize_email
from petreach.operators.activity import unique_messages

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most count / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_emails(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source table: estimated distinct normalised emails and exact row count."""
    out = None
    for name, df in sources.items():
        part = df.agg(
            F.approx_count_distinct(normalize_email("email"), DISTINCT_RSD).cast("double").alias("distinct_emails"),
            F.count("*").alias("rows"),
        ).select(F.lit(name).alias("source"), "distinct_emails", "rows")
        out = part if out is None else out.unionByName(part)
    return out


def approx_reach_by_template(log: DataFrame) -> DataFrame:
    """Per template as stored: estimated distinct recipients and exact message rows."""
    return (
        log.groupBy("template_name")
        .agg(
            F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("reach"),
            F.count("*").alias("messages"),
            F.count("customer_id").alias("_known"),
        )
        .filter(F.col("_known") > 0)
        .select("template_name", "reach", "messages")
    )


def approx_score_quantiles(signals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Approximate median and 90th percentile of each score kind per category."""
    cat = F.col("ah_category")
    rows = signals.filter(cat.isNotNull() & ~cat.isin(*rules.excluded_categories))
    kinds = F.explode(
        F.array(
            F.struct(F.lit("recency").alias("kind"), F.col("recency_score").alias("score")),
            F.struct(F.lit("behavior").alias("kind"), F.col("behavior_score").alias("score")),
        )
    ).alias("k")
    scores = rows.select("ah_category", kinds).select("ah_category", "k.kind", "k.score").filter(
        F.col("score").isNotNull() & ~F.isnan("score")
    )
    q = F.percentile_approx("score", [0.5, 0.9], QUANTILE_ACCURACY)
    return scores.groupBy("ah_category", "kind").agg(q.alias("q"), F.count("*").alias("n")).select(
        "ah_category", "kind", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), "n"
    )


def approx_delivery_latency(log: DataFrame) -> DataFrame:
    """Per template: approximate median and 95th percentile delivery delay in seconds."""
    msgs = unique_messages(
        log.filter(F.col("delivered_at").isNotNull() & (F.col("delivered_at") >= F.col("sent_at")))
    )
    latency = (F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("delivered_at")) / F.lit(1e6)).cast("double")
    q = F.percentile_approx(latency, [0.5, 0.95], QUANTILE_ACCURACY)
    return msgs.groupBy("template_name").agg(q.alias("q"), F.count("*").alias("delivered")).select(
        "template_name", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), "delivered"
    )
