"""Identity resolution: connected components of ids linked by shared addresses or phones.

Ids are linked through keys: normalised emails and the last ten phone digits.
Only a key that several ids share links anybody, and it links each of them to
the smallest one, so a key shared by a third of all ids is never expanded into
pairs.  Most ids share nothing and take no part in the search for components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petreach.functions.text import normalize_email
from petreach.llm.components import components
from petreach.session import stored_frame


def phone_key(c) -> Column:
    """Last ten digits of a phone after removing every non-digit; NULL when fewer than ten remain."""
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def identity_links(identities: DataFrame, phones: DataFrame | None = None) -> DataFrame:
    """Distinct (customer_id, key) links: non-empty emails and ten-digit phone keys.

    ``phones`` (customer_id, phone) adds further numbers of ids that ``identities`` has.
    """
    email = normalize_email("email")
    keys = F.array(
        F.when(email.isNotNull() & (email != ""), F.concat(F.lit("e:"), email)),
        F.when(phone_key(F.col("phone")).isNotNull(), F.concat(F.lit("p:"), phone_key(F.col("phone")))),
        F.when(phone_key(F.col("crm_phone")).isNotNull(), F.concat(F.lit("p:"), phone_key(F.col("crm_phone")))),
    )
    links = identities.select("customer_id", F.explode(keys).alias("key"))
    if phones is not None:
        known = phones.join(identities, "customer_id", "left_semi")
        links = links.unionByName(known.select("customer_id", F.concat(F.lit("p:"), phone_key(F.col("phone"))).alias("key")))
    return links.filter(F.col("key").isNotNull()).distinct()


def identity_clusters(identities: DataFrame, phones: DataFrame | None = None) -> DataFrame:
    """Per id: the smallest id of its connected component and the component's size; ``phones`` adds numbers."""
    links = stored_frame(identity_links(identities, phones))
    shared = links.groupBy("key").agg(F.min("customer_id").alias("b"), F.max("customer_id").alias("last")).filter("b < last")
    found = components(links.join(shared, "key").select(F.col("customer_id").alias("a"), "b"))
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    linked = found.join(sizes, "component").withColumnRenamed("node", "customer_id")
    ids = identities.select("customer_id").filter("customer_id IS NOT NULL").distinct()
    return stored_frame(ids.join(linked, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("cluster_id"), F.coalesce("size", F.lit(1)).alias("cluster_size")
    ))
