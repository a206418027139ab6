"""The daily budget: fill tier by tier in label-rank order, cutting the tier where it runs out.

The eight tiers are counted.  In the tier where the budget runs out, emails are
counted by their first characters, one more each time, until the last one that
fits lies among a few thousand, which are sorted.  So nothing large is sorted,
and who gets in follows from a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petreach.session import checkpoint_frame

#: So many emails are sorted at once to find the last one that fits.
FEW = 10_000


def last_email(tier: DataFrame, take: int) -> tuple[str, int]:
    """The email of row number ``take`` of ``tier`` in email order, and how many of its rows are up to that number."""
    emails = tier.select(F.coalesce("email", F.lit("")).alias("email"))
    start = ""
    while True:
        inside = emails.filter(F.startswith("email", F.lit(start)))
        parts = inside.groupBy(F.substring("email", 1, len(start) + 1).alias("part")).count().collect()
        for part, n in sorted(map(tuple, parts)):
            if take <= n:
                break
            take -= n
        if part == start:
            return part, take
        if n <= FEW:
            found = emails.filter(F.startswith("email", F.lit(part))).groupBy("email").count().collect()
            for email, n in sorted(map(tuple, found)):
                if take <= n:
                    return email, take
                take -= n
        start = part


def budget_cut(pool: DataFrame, target: int) -> tuple[Column, Column, int]:
    """Who of ``pool`` gets in by label rank then email.

    Returns a condition for rows that do, one for rows of the last email that fits,
    and how many of the latter do.
    """
    rank, email = F.col("priority_rank"), F.coalesce("email", F.lit(""))
    tiers = pool.filter(rank.isNotNull()).groupBy("priority_rank").count().orderBy("priority_rank").collect()
    for tier, n in map(tuple, tiers):
        if n > target:
            if target <= 0:
                return rank < tier, F.lit(False), 0
            last, rows = last_email(pool.filter(rank == tier), target)
            return (rank < tier) | ((rank == tier) & (email < last)), (rank == tier) & (email == last), rows
        target -= n
    return rank.isNotNull(), F.lit(False), 0


def daily_cap(pool: DataFrame, target: int) -> DataFrame:
    """The first ``target`` rows by label rank then email; rows without a rank are dropped."""
    stable = checkpoint_frame(pool.filter(F.col("priority_rank").isNotNull()))
    inside, last, rows = budget_cut(stable, target)
    kept = stable.filter(inside)
    return kept.unionByName(stable.filter(last).limit(rows)) if rows else kept
