"""Product-led reasons: clean the segment candidates and keep each email's best one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petreach.config import DEFAULT_RULES, Rules
from petreach.functions.text import lookup, normalize_email, normalize_segment
from petreach.operators.keys import top1


def distinct_segment_candidates(candidates: DataFrame) -> DataFrame:
    """Distinct raw candidate rows (NULLs equal) with the number of copies of each."""
    return candidates.groupBy("email", "segment", "sku", "total_inventory").agg(F.count("*").alias("copies"))


def segment_domain(candidates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each raw segment spelling, its normalised form, its raw rank and its row count."""
    return (
        candidates.groupBy("segment")
        .agg(F.count("*").alias("rows"))
        .select(
            "segment",
            normalize_segment("segment").alias("normalized"),
            lookup(rules.raw_segment_ranks, normalize_segment("segment")).cast("int").alias("priority"),
            "rows",
        )
    )


def preference() -> list[Column]:
    """Which of an email's candidates comes first, on rows of ``ranked_candidates``."""
    return [F.col("_rank").asc(), F.col("total_inventory").desc_nulls_last(), F.col("sku").asc_nulls_last()]


def ranked_candidates(candidates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Candidates with an email, their email and segment normalised, with the segment's rank as ``_rank``.

    Every row with an email must carry a known segment; an unknown one fails
    the job through ``raise_error`` inside the rank that the ordering reads, so
    it is checked on every row, not just the winners.
    """
    seg = normalize_segment("segment")
    rank = F.coalesce(
        lookup(rules.raw_segment_ranks, seg),
        F.raise_error(F.concat(F.lit("unknown segment with an email: "), F.coalesce(seg, F.lit("NULL")))),
    )
    return candidates.filter(F.col("email").isNotNull()).select(
        normalize_email("email").alias("email"),
        seg.alias("segment"),
        "sku",
        "total_inventory",
        rank.alias("_rank"),
    )


def collapse_segments(candidates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per email: best-ranked segment, then most stock, then smallest SKU.

    Exact repeats cannot change a winner, so they need no separate distinct pass.
    """
    best = top1(ranked_candidates(candidates, rules), ["email"], preference())
    return best.select("email", "segment", "sku", "total_inventory")


def unmatched_segment_skus(candidates: DataFrame, variants: DataFrame) -> DataFrame:
    """Candidate SKUs that no variant carries exactly, with rows and distinct emails."""
    counted = candidates.filter(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.count("*").alias("rows"), F.count_distinct(normalize_email("email")).alias("emails")
    )
    return counted.join(variants.select("sku"), "sku", "left_anti")
