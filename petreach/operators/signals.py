"""Warehouse category scores: reconcile ids, pick each customer's top categories.

Each score kind (recency, behaviour) names at most one category per customer:
the highest score, ties to the smallest category.  Winners are computed per id
and then pooled over all ids that share an address, so a shopper with two
accounts gets the best category of either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petreach.config import DEFAULT_RULES, Rules
from petreach.functions.ids import double_id_text, id_text_of

KINDS = ("recency", "behavior")


def _score(kind: str) -> str:
    return f"{kind}_score"


def stage_category_signals(signals: DataFrame) -> DataFrame:
    """Typed staging of the scores: text ids, NaN scores as NULL, one row per input row."""
    return signals.select(
        id_text_of(signals).alias("customer_id"),
        "ah_category",
        F.nanvl("recency_score", F.lit(None).cast("double")).alias("recency_score"),
        F.nanvl("behavior_score", F.lit(None).cast("double")).alias("behavior_score"),
    )


def _raw_id_present(signals: DataFrame) -> Column:
    """The id is present before conversion (NaN and infinities count as missing), so the filter reaches the scan."""
    c = signals["customer_id"]
    if isinstance(signals.schema["customer_id"].dataType, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return c.isNotNull()


def _category_ok(rules: Rules) -> Column:
    cat = F.col("ah_category")
    return cat.isNotNull() & ~cat.isin(*rules.excluded_categories)


def _score_ok(kind: str) -> Column:
    s = F.col(_score(kind))
    return s.isNotNull() & ~F.isnan(s)


def filter_signal_rows(signals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per input row and score kind that can carry a category reason; repeats stay."""
    staged = signals.select(id_text_of(signals).alias("customer_id"), "ah_category", "recency_score", "behavior_score")
    per_kind = F.explode(
        F.array(
            *[
                F.when(_score_ok(k), F.struct(F.lit(k).alias("kind"), F.col(_score(k)).alias("score")))
                for k in KINDS
            ]
        )
    ).alias("ks")
    return (
        staged.filter(_category_ok(rules))
        .select("customer_id", "ah_category", per_kind)
        .filter(F.col("ks").isNotNull())
        .select("customer_id", F.col("ks.kind").alias("kind"), "ah_category", F.col("ks.score").alias("score"))
    )


def _best(kind: str, ok: Column) -> Column:
    # Smallest (-score, category) is the highest score with ties to the smallest category.
    return F.min(F.when(ok, F.struct((-F.col(_score(kind))).alias("neg"), F.col("ah_category").alias("cat"))))


def signal_winners(signals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per text id: the winning (negated score, category) of both kinds in one aggregation.

    Both kinds share one partial-then-final aggregate on ``customer_id``, so a
    customer with many score rows is reduced map-side before the shuffle.
    """
    raw = signals.filter(_category_ok(rules) & _raw_id_present(signals))
    base = raw.select(id_text_of(raw).alias("customer_id"), "ah_category", "recency_score", "behavior_score")
    return (
        base.groupBy("customer_id")
        .agg(*[_best(k, _score_ok(k)).alias(k) for k in KINDS])
    )


def top_category(signals: DataFrame, kind: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each signal customer's top category for one score kind, with the winning score."""
    w = signal_winners(signals, rules)
    return w.filter(F.col(kind).isNotNull()).select(
        "customer_id", F.col(f"{kind}.cat").alias("ah_category"), (-F.col(f"{kind}.neg")).alias(_score(kind))
    )


def top_recency_category(signals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return top_category(signals, "recency", rules)


def top_behavior_category(signals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return top_category(signals, "behavior", rules)


def signals_to_email(signals: DataFrame, id_map: DataFrame) -> DataFrame:
    """Every signal row with its id as text and that id's email (NULL when unknown)."""
    staged = signals.select(
        id_text_of(signals).alias("customer_id"), "ah_category", "recency_score", "behavior_score"
    )
    return staged.join(id_map, "customer_id", "left").select(
        "customer_id", "email", "ah_category", "recency_score", "behavior_score"
    )


def email_winners(signals: DataFrame, id_map: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per normalised email: the winning (negated score, category) of each kind over all its ids."""
    per_id = signal_winners(signals, rules)
    mapped = per_id.join(id_map.filter(F.col("email").isNotNull()), "customer_id", "inner")
    pooled = mapped.groupBy("email").agg(*[F.min(k).alias(k) for k in KINDS])
    return pooled.filter(F.col(KINDS[0]).isNotNull() | F.col(KINDS[1]).isNotNull())


def best_signal_per_email(signals: DataFrame, id_map: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per (email, kind) with the pooled winning category and its score."""
    w = email_winners(signals, id_map, rules)
    kinds = F.explode(
        F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("win")) for k in KINDS])
    ).alias("kw")
    return (
        w.select("email", kinds)
        .filter(F.col("kw.win").isNotNull())
        .select(
            "email",
            F.col("kw.kind").alias("kind"),
            F.col("kw.win.cat").alias("ah_category"),
            (-F.col("kw.win.neg")).alias("score"),
        )
    )


def customer_signals(signals: DataFrame, id_map: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each email's top recency and top behaviour category; either may be NULL."""
    w = email_winners(signals, id_map, rules)
    return w.select(
        "email",
        F.col("recency.cat").alias("recency_category"),
        F.col("behavior.cat").alias("behavior_category"),
    )


def normalize_customer_ids(signals: DataFrame, identities: DataFrame) -> DataFrame:
    """Distinct raw float ids with their text form and whether a shop id matches it."""
    raw = (
        signals.select(F.col("customer_id").alias("raw_customer_id"))
        .filter(F.col("raw_customer_id").isNotNull() & ~F.isnan("raw_customer_id"))
        .distinct()
        .withColumn("customer_id_text", double_id_text(F.col("raw_customer_id")))
    )
    shop = identities.select(id_text_of(identities).alias("customer_id_text")).distinct().withColumn("matched", F.lit(True))
    return raw.join(shop, "customer_id_text", "left").select(
        "raw_customer_id", "customer_id_text", F.coalesce("matched", F.lit(False)).alias("matched")
    )


def unmatched_signal_ids(signals: DataFrame, identities: DataFrame) -> DataFrame:
    """Signal ids (NaN and NULL together as NULL) that no shop id matches, with their row counts."""
    counted = signals.groupBy(id_text_of(signals).alias("customer_id")).agg(F.count("*").alias("rows"))
    shop = identities.select(id_text_of(identities).alias("customer_id"))
    return counted.join(shop, "customer_id", "left_anti")
