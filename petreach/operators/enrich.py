"""Message columns for selected customers: product, link, campaign, coupon, contact and copy.

Each enrichment side is reduced to one row per join key before it meets the
audience, so enrichment never adds or drops audience rows.  When enriching a
small selection, the large tables are first cut to the selection's keys with
semi joins; adaptive execution broadcasts the selection when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petreach.config import DEFAULT_RULES, AudienceRequest, Rules
from petreach.functions import offers
from petreach.functions.ids import id_text_of
from petreach.functions.text import normalize_email
from petreach.operators.keys import top1
from petreach.operators.labels import monthly_cohort_by_email
from petreach.schemas import AUDIENCE_COLUMNS


def product_by_sku(variants: DataFrame, products: DataFrame) -> DataFrame:
    """One listed product per exact SKU: the smallest product id; title and handle unchanged."""
    joined = variants.join(products, "product_id", "inner").select("sku", "product_id", "title", "handle")
    return top1(joined, ["sku"], [F.col("product_id").asc()])


def customer_attributes(identities: DataFrame, profiles: DataFrame, pets: DataFrame, tags: DataFrame,
                        keys: DataFrame | None = None) -> DataFrame:
    """Per customer id (text), every per-id attribute the message needs, in one aggregation.

    The four id-keyed sources are projected to one shape and stacked, so a
    single shuffle on ``customer_id`` replaces four aggregations and three
    joins.  Each attribute is a minimum over its own source's rows (NULLs
    ignored): the best identity row as (phone, delivery flag) with NULLs last,
    the smallest card issuer, the smallest first-pet name and the smallest tags
    value.  ``has_identity`` and ``has_tags`` say which sources know the id.
    ``keys`` (a one-column ``customer_id`` text frame) limits the stacked rows
    to those ids with one semi join before the shuffle.
    """
    def shape(df: DataFrame, kind: str, ident=None, issuer=None, pet=None, tag=None) -> DataFrame:
        null_s = F.lit(None).cast("string")
        return df.select(
            id_text_of(df).alias("customer_id"),
            F.lit(kind).alias("kind"),
            (ident if ident is not None else F.lit(None).cast(_IDENT_TYPE)).alias("ident"),
            (issuer if issuer is not None else null_s).alias("issuer"),
            (pet if pet is not None else null_s).alias("pet"),
            (tag if tag is not None else null_s).alias("tag"),
        )

    phone = F.coalesce("crm_phone", "phone")
    ident = F.struct(
        phone.isNull().alias("p_null"), phone.alias("final_phone"),
        F.col("delivery_flag").isNull().alias("d_null"), F.col("delivery_flag").alias("delivery_flag"),
    )
    stacked = (
        shape(identities, "i", ident=ident)
        .unionByName(shape(profiles, "p", issuer=F.col("payment_card_issuer")))
        .unionByName(shape(pets.filter(F.col("pet_number") == 1), "q", pet=F.col("pet_name")))
        .unionByName(shape(tags, "t", tag=F.col("tags")))
    )
    if keys is not None:
        stacked = stacked.join(keys, "customer_id", "left_semi")
    return stacked.groupBy("customer_id").agg(
        F.min("ident").alias("ident"),
        F.min("issuer").alias("payment_card_issuer"),
        F.min("pet").alias("pet_name"),
        F.min("tag").alias("tags"),
        (F.count_if(F.col("kind") == "i") > 0).alias("has_identity"),
        (F.count_if(F.col("kind") == "t") > 0).alias("has_tags"),
    )


_IDENT_TYPE = "struct<p_null:boolean,final_phone:string,d_null:boolean,delivery_flag:string>"


def _contact_columns(attrs: DataFrame, rules: Rules) -> list:
    return [
        F.col("ident.final_phone").alias("final_phone"),
        F.col("payment_card_issuer"),
        F.coalesce("pet_name", F.lit(rules.default_pet_name)).alias("pet_name"),
        offers.delivery_copy(F.col("ident.delivery_flag"), rules).alias("copy_3"),
        offers.bank_from_issuer("payment_card_issuer", rules).alias("bank"),
    ]


def _coupon_columns(rules: Rules) -> list:
    coupon = offers.coupon_from_tags("tags", rules)
    return [coupon.alias("coupon"), offers.coupon_discount(coupon, rules).alias("coupon_discount")]


def people_offers(attrs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Contact, coupon (defaulted when the id has no tag row), discount, bank and offer copy per id."""
    coupon, discount = _coupon_columns(rules)
    with_coupon = attrs.select(
        "customer_id", "has_identity", *_contact_columns(attrs, rules),
        F.coalesce(F.when(F.col("has_tags"), coupon), F.lit(rules.default_coupon)).alias("coupon"),
        F.coalesce(F.when(F.col("has_tags"), discount), F.lit(rules.default_discount)).alias("coupon_discount"),
    )
    return with_coupon.select("*", offers.offer_copy("coupon", "coupon_discount", F.col("bank")).alias("copy_2"))


def coupon_by_customer(tags: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per tagged id: smallest tags value, the coupon it earns and the coupon's discount text."""
    per_id = tags.groupBy(id_text_of(tags).alias("customer_id")).agg(F.min("tags").alias("tags"))
    return per_id.select("customer_id", "tags", *_coupon_columns(rules))


def contact_bundle(identities: DataFrame, profiles: DataFrame, pets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per identity id: phone to use, card issuer and bank, first pet's name and delivery copy.

    The chosen candidate is the smallest (final_phone, delivery_flag, issuer,
    pet_name) over identity x profile x first-pet rows of the id.  Because the
    order is lexicographic and the three factors are independent, that equals
    the best identity row, the smallest issuer and the smallest first-pet name
    taken separately, so no per-id product of rows is ever formed.
    """
    no_tags = identities.sparkSession.createDataFrame([], "customer_id BIGINT, tags STRING")
    attrs = customer_attributes(identities, profiles, pets, no_tags).filter("has_identity")
    return attrs.select("customer_id", *_contact_columns(attrs, rules))


def offer_lines(identities: DataFrame, profiles: DataFrame, pets: DataFrame, tags: DataFrame,
                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Coupon, discount, bank and offer copy for every identity id, from one attribute aggregation."""
    people = people_offers(customer_attributes(identities, profiles, pets, tags), rules)
    return people.filter("has_identity").select("customer_id", "coupon", "coupon_discount", "bank", "copy_2")


def with_product(rows: DataFrame, products: DataFrame) -> DataFrame:
    """``rows`` (email, sku) with the columns of ``products`` (sku) for their SKU.

    Rows without a SKU join on their email behind a zero character, which no SKU
    has, so they spread over all tasks and match nothing.
    """
    key = F.coalesce("sku", F.concat(F.lit("\0"), F.col("email")))
    return rows.withColumn("_sku", key).join(products.withColumnRenamed("sku", "_sku"), "_sku", "left").drop("_sku")


def product_links(labeled: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per labelled email: product name to show and landing link."""
    joined = with_product(labeled, products.select("sku", "title", "handle"))
    return joined.select(
        "email",
        offers.landing_url("handle", "comms_cohort", rules).alias("handle"),
        offers.product_name("comms_label", "title", rules).alias("product_name"),
    )


def enrich_payload(
    selected: DataFrame,
    tables,
    request: AudienceRequest,
    rules: Rules = DEFAULT_RULES,
    restrict: bool = True,
) -> DataFrame:
    """Add the twelve message columns to labelled rows, keeping every row exactly once.

    ``restrict`` cuts each source to the selection's ids, emails or SKUs first
    (right for a daily selection far smaller than the tables); without it the
    lookups are built over whole tables, as for the uncapped candidate list.
    """
    identities, profiles, pets, tags = tables["identities"], tables["profiles"], tables["pets"], tables["customer_tags"]
    variants, products, cohorts = tables["variants"], tables["products"], tables["monthly_cohorts"]

    id_keys = selected.select("customer_id").distinct() if restrict else None
    if restrict:
        variants = variants.join(selected.select("sku").distinct(), "sku", "left_semi")
        emails = selected.select("email").distinct()
        cohorts = cohorts.join(emails, normalize_email(cohorts["email"]) == emails["email"], "left_semi")

    sku_products = product_by_sku(variants, products)
    attrs = customer_attributes(identities, profiles, pets, tags, id_keys)
    coupon, discount = _coupon_columns(rules)
    people = attrs.select(
        "customer_id", *_contact_columns(attrs, rules),
        # Coupons come only from tag rows; an id without one gets the defaults below.
        F.when(F.col("has_tags"), coupon).alias("coupon"),
        F.when(F.col("has_tags"), discount).alias("coupon_discount"),
    )
    month = monthly_cohort_by_email(cohorts, request, rules)

    sku_products = sku_products.select("sku", "title", F.col("handle").alias("_product_handle"))
    out = with_product(selected.join(month, "email", "left"), sku_products).join(people, "customer_id", "left")
    coupon = F.coalesce("coupon", F.lit(rules.default_coupon))
    discount = F.coalesce("coupon_discount", F.lit(rules.default_discount))
    key = offers.campaign_key("comms_cohort", rules)
    values = {
        "customer_cohort": F.coalesce("customer_cohort", F.lit(rules.default_customer_cohort)),
        "handle": offers.landing_url("_product_handle", "comms_cohort", rules),
        "product_name": offers.product_name("comms_label", "title", rules),
        "comms_cohort1": key,
        "campaign_id": offers.campaign_id(key, rules),
        "coupon": coupon,
        "coupon_discount": discount,
        "pet_name": F.coalesce("pet_name", F.lit(rules.default_pet_name)),
        "copy_3": F.coalesce("copy_3", F.lit(rules.default_delivery_copy)),
        "copy_2": offers.offer_copy(coupon, discount, F.col("bank")),
    }
    out = out.select(*[values[c].alias(c) if c in values else F.col(c) for c in AUDIENCE_COLUMNS],
                     *(["priority_rank"] if "priority_rank" in selected.columns else []))
    return out
