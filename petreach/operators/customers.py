"""Customer base: eligibility, one id per email and the id-to-email map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petreach.functions.ids import id_text_of
from petreach.functions.text import normalize_email


def eligible_ids(profiles: DataFrame) -> DataFrame:
    """Ids with at least one profile row that carries an acquisition date."""
    return profiles.filter(F.col("customer_doa").isNotNull()).select("customer_id")


def eligible_customers(identities: DataFrame, profiles: DataFrame) -> DataFrame:
    """One eligible customer per normalised email: the smallest id as text.

    An identity row is eligible when its id has a dated profile; the semi join
    keeps each identity row once however many profile rows match.
    """
    elig = identities.join(eligible_ids(profiles), "customer_id", "left_semi")
    return (
        elig.filter(F.col("email").isNotNull())
        .select(id_text_of(elig).alias("customer_id"), normalize_email("email").alias("email"))
        .groupBy("email")
        .agg(F.min("customer_id").alias("customer_id"))
        .select("customer_id", "email")
    )


def identity_map(identities: DataFrame) -> DataFrame:
    """Every id, eligible or not, with its smallest normalised email (NULL when it has none)."""
    return (
        identities.select(id_text_of(identities).alias("customer_id"), normalize_email("email").alias("email"))
        .groupBy("customer_id")
        .agg(F.min("email").alias("email"))
    )


def shared_email_groups(identities: DataFrame, profiles: DataFrame) -> DataFrame:
    """Addresses held by two or more ids, with how many are eligible and which one is messaged."""
    elig = eligible_ids(profiles).distinct().withColumn("_eligible", F.lit(True))
    ids = identities.filter(F.col("email").isNotNull()).select(
        "customer_id", normalize_email("email").alias("email")
    )
    tagged = ids.join(elig, "customer_id", "left")
    tid = F.col("customer_id").cast("string")
    return (
        tagged.groupBy("email")
        .agg(
            F.count_distinct("customer_id").alias("ids"),
            F.count_distinct(F.when(F.col("_eligible"), F.col("customer_id"))).alias("eligible_ids"),
            F.min(F.when(F.col("_eligible"), tid)).alias("kept_id"),
        )
        .filter(F.col("ids") >= 2)
        .select("email", "ids", "eligible_ids", "kept_id")
    )
