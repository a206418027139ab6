"""Rule lookups that turn a selected row into campaign, link, coupon and copy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from petreach.config import DEFAULT_RULES, Rules
from petreach.functions.text import lookup, strip


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def comms_label(segment, recency_category, behavior_category) -> Column:
    """Eight-tier waterfall: the first reason that applies names the label."""
    seg, rc, bc = _col(segment), _col(recency_category), _col(behavior_category)
    return (
        F.when(seg == "Abandoned Product", F.lit("Abandoned Product"))
        .when(seg == "Price Drop Sku", F.lit("Price Drop Sku"))
        .when(rc.isNotNull(), F.lit("Recency"))
        .when(seg == "Recommended Product", F.lit("Recommended Product"))
        .when(seg == "Major Sku", F.lit("Major Sku"))
        .when(seg == "Affinity Product", F.lit("Affinity Product"))
        .when(bc.isNotNull(), F.lit("Behavior"))
        .otherwise(F.lit("Generic"))
    )


def comms_cohort(label, recency_category, behavior_category) -> Column:
    """The matching category for category-led labels, else the label itself."""
    lab = _col(label)
    return (
        F.when(lab == "Recency", _col(recency_category))
        .when(lab == "Behavior", _col(behavior_category))
        .otherwise(lab)
    )


def campaign_key(cohort, rules: Rules = DEFAULT_RULES) -> Column:
    """Campaign key of the stripped cohort, case-sensitive; unknown, blank or NULL give the generic key."""
    return F.coalesce(lookup(rules.campaign_keys, strip(_col(cohort))), F.lit(rules.fallback_campaign_key))


def campaign_id(key, rules: Rules = DEFAULT_RULES) -> Column:
    """Numeric id of a campaign key."""
    return lookup(rules.campaign_ids, _col(key)).cast("long")


def product_name(label, title, rules: Rules = DEFAULT_RULES) -> Column:
    """The product title, unless the label hides it or it is missing."""
    lab, t = _col(label), _col(title)
    default = F.lit(rules.default_product_name)
    return F.when(lab.isin(*rules.generic_name_labels), default).otherwise(F.coalesce(t, default))


def landing_url(handle, cohort, rules: Rules = DEFAULT_RULES) -> Column:
    """Product page when the SKU has a handle, else the category collection page, else the site root."""
    root = F.lit(rules.site_root)
    h = _col(handle)
    collection = lookup(rules.collection_paths, F.upper(strip(_col(cohort))))
    return (
        F.when(h.isNotNull(), F.concat(root, F.lit("products/"), strip(h)))
        .when(collection.isNotNull(), F.concat(root, collection))
        .otherwise(root)
    )


def coupon_from_tags(tags, rules: Rules = DEFAULT_RULES) -> Column:
    """First coupon rule whose text occurs in the tags (case-sensitive substring), else the default."""
    t = _col(tags)
    expr = None
    for needle, code in rules.coupon_rules:
        cond = t.contains(needle)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(rules.default_coupon))


def coupon_discount(coupon, rules: Rules = DEFAULT_RULES) -> Column:
    """Discount text of a coupon; the default coupon's text for unknown or NULL."""
    return F.coalesce(lookup(rules.coupon_discounts, _col(coupon)), F.lit(rules.default_discount))


def bank_from_issuer(issuer, rules: Rules = DEFAULT_RULES) -> Column:
    """First bank code, in rule order, found in the card issuer text; NULL when none."""
    i = _col(issuer)
    expr = None
    for code in rules.bank_codes:
        cond = i.contains(code)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def delivery_copy(flag, rules: Rules = DEFAULT_RULES) -> Column:
    """Delivery promise for the exact delivery flag, else the default promise."""
    return F.coalesce(lookup(rules.delivery_copy, _col(flag)), F.lit(rules.default_delivery_copy))


def offer_copy(coupon, discount, bank) -> Column:
    """``*COUPON* & Get *DISCOUNT* + `` then the bank offer, or a generic bank line."""
    b = _col(bank)
    tail = F.when(b.isNull(), F.lit("*Extra Bank Discounts on*")).otherwise(F.concat(F.lit("*Extra 5% OFF* on "), b))
    return F.concat(F.lit("*"), _col(coupon), F.lit("* & Get *"), _col(discount), F.lit("* + "), tail)
