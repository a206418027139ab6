"""Data-quality checks that return their violations as rows instead of aborting.

Each check is an ordinary aggregation over every row, so an empty result is a
proof over the whole input.  ``strict`` raises when a check finds anything.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petreach.config import DEFAULT_RULES, Rules
from petreach.functions.ids import id_text_of
from petreach.functions.text import lookup, normalize_email, normalize_segment
from petreach.operators.customers import eligible_ids


class CheckFailed(RuntimeError):
    """A strict check found violations."""


def strict(violations: DataFrame, what: str) -> DataFrame:
    """Fail when the check result has any row; otherwise return it unchanged.

    One counting job decides; only a failing check fetches a sample row.
    """
    n = violations.agg(F.count("*").alias("n")).collect()[0]["n"]
    if n:
        sample = violations.limit(1).collect()
        raise CheckFailed(f"{what}: {n} violations, e.g. {sample[0].asDict() if sample else None}")
    return violations


def check_unique(relations: Mapping[str, DataFrame], key: str, name_col: str, key_col: str,
                 strict_mode: bool = False) -> DataFrame:
    """Key values repeated within any of several named relations, in one aggregation.

    The relations' keys are stacked with their names and counted together, so
    the check is a single exchange however many relations it covers.
    ``strict_mode`` fails when any relation repeats a key.
    """
    stacked = None
    for name, df in relations.items():
        part = df.select(F.lit(name).alias(name_col), F.col(key).cast("string").alias(key_col))
        stacked = part if stacked is None else stacked.unionByName(part)
    out = (
        stacked.filter(F.col(key_col).isNotNull())
        .groupBy(name_col, key_col)
        .agg(F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    return strict(out, f"{key} must be unique") if strict_mode else out


def check_segment_domain(candidates: DataFrame, rules: Rules = DEFAULT_RULES, strict_mode: bool = False) -> DataFrame:
    """Normalised segments without a raw rank, split by whether the row has an email.

    ``strict_mode`` fails when a row with an email has an unknown segment.
    """
    seg = normalize_segment("segment")
    unknown = candidates.filter(lookup(rules.raw_segment_ranks, seg).isNull())
    out = unknown.groupBy(seg.alias("segment")).agg(
        F.count_if(F.col("email").isNotNull()).alias("with_email"),
        F.count_if(F.col("email").isNull()).alias("without_email"),
    )
    if strict_mode:
        strict(out.filter(F.col("with_email") > 0), "segments with an email must have a rank")
    return out


def check_signal_email_not_null(recency: DataFrame, behavior: DataFrame, id_map: DataFrame) -> DataFrame:
    """Per score kind: winners, and winners whose id maps to no email."""
    tagged = recency.select("customer_id", F.lit("recency").alias("kind")).unionByName(
        behavior.select("customer_id", F.lit("behavior").alias("kind"))
    )
    joined = tagged.join(id_map, "customer_id", "left")
    agg = joined.agg(
        *[F.count_if(F.col("kind") == k).alias(f"{k}_w") for k in ("recency", "behavior")],
        *[F.count_if((F.col("kind") == k) & F.col("email").isNull()).alias(f"{k}_n") for k in ("recency", "behavior")],
    )
    return agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("kind"), F.col(f"{k}_w").alias("winners"), F.col(f"{k}_n").alias("without_email"))
                    for k in ("recency", "behavior")
                ]
            )
        ).alias("r")
    ).select("r.*")


def check_row_cap(audience: DataFrame, target: int, strict_mode: bool = False) -> DataFrame:
    """One row: audience size, the target and whether the size is over it.

    ``strict_mode`` fails when the audience is over the target.
    """
    out = audience.agg(F.count("*").alias("rows")).select(
        "rows", F.lit(target).cast("long").alias("daily_target"), (F.col("rows") > F.lit(target)).alias("over")
    )
    if strict_mode:
        strict(out.filter("over"), "the audience must not exceed the daily target")
    return out


def audience_quality_report(identities: DataFrame, profiles: DataFrame, candidates: DataFrame, signals: DataFrame,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every violated invariant of the flagship inputs as (check, value, count)."""
    elig = identities.join(eligible_ids(profiles), "customer_id", "left_semi").filter(F.col("email").isNotNull())
    shared = (
        elig.groupBy(normalize_email("email").alias("value"))
        .agg(F.count_distinct("customer_id").alias("count"))
        .filter(F.col("count") >= 2)
        .select(F.lit("unique_eligible_email").alias("check"), "value", "count")
    )
    seg = normalize_segment("segment")
    unknown = (
        candidates.filter(lookup(rules.raw_segment_ranks, seg).isNull())
        .groupBy(F.coalesce(seg, F.lit("NULL")).alias("value"))
        .agg(F.count("*").alias("count"))
        .select(F.lit("unknown_segment").alias("check"), "value", "count")
    )
    sig = signals.select(id_text_of(signals).alias("customer_id")).filter(F.col("customer_id").isNotNull())
    with_email = (
        identities.filter(F.col("email").isNotNull()).select(id_text_of(identities).alias("customer_id")).distinct()
    )
    orphan = (
        sig.join(with_email, "customer_id", "left_anti")
        .groupBy(F.col("customer_id").alias("value"))
        .agg(F.count("*").alias("count"))
        .select(F.lit("signal_without_email").alias("check"), "value", "count")
    )
    return shared.unionByName(unknown).unionByName(orphan)
