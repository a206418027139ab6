"""Declared schemas of the eleven inputs and the column order of the outputs.

Every source is read with its declared schema, so a type drift in a file is a
read error instead of a silent change of join semantics.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _I, _D = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType()
_TS, _DT = T.TimestampNTZType(), T.DateType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "identities": _struct(("customer_id", _L), ("email", _S), ("phone", _S), ("crm_phone", _S), ("delivery_flag", _S)),
    "profiles": _struct(("customer_id", _L), ("customer_doa", _DT), ("payment_card_issuer", _S)),
    "pets": _struct(("customer_id", _L), ("pet_number", _I), ("pet_name", _S)),
    "customer_tags": _struct(("customer_id", _L), ("tags", _S)),
    "segment_candidates": _struct(("email", _S), ("segment", _S), ("sku", _S), ("total_inventory", _L)),
    "category_signals": _struct(("customer_id", _D), ("ah_category", _S), ("recency_score", _D), ("behavior_score", _D)),
    "monthly_cohorts": _struct(("email", _S), ("cohort", _S), ("month", _S)),
    "message_log": _struct(
        ("message_id", _L), ("customer_id", _L), ("template_name", _S),
        ("sent_at", _TS), ("delivered_at", _TS), ("failed_at", _TS),
    ),
    "order_lines": _struct(
        ("line_id", _L), ("order_id", _L), ("customer_id", _L), ("created_at", _TS),
        ("line_item_status", _S), ("sku", _S), ("quantity", _I),
    ),
    "products": _struct(("product_id", _L), ("title", _S), ("handle", _S)),
    "variants": _struct(("product_id", _L), ("sku", _S)),
}

SOURCE_TABLES = tuple(INPUT_SCHEMAS)

#: Phone numbers given for deliveries; only the household jobs read them.
INPUT_SCHEMAS["delivery_phones"] = _struct(("customer_id", _L), ("phone", _S))

# Labelled pool: one row per eligible email.
LABELED_COLUMNS = (
    "customer_id", "email", "segment", "sku", "total_inventory", "recency_category",
    "behavior_category", "comms_label", "comms_cohort", "priority_rank",
)

# The daily audience, in output order.
AUDIENCE_COLUMNS = (
    "customer_id", "email", "segment", "sku", "total_inventory", "recency_category",
    "behavior_category", "comms_label", "comms_cohort", "customer_cohort", "handle",
    "product_name", "comms_cohort1", "campaign_id", "coupon", "final_phone",
    "payment_card_issuer", "pet_name", "copy_3", "coupon_discount", "bank", "copy_2",
)

PREVIEW_COLUMNS = ("email", "customer_id", "pet_name", "final_phone", "comms_label", "comms_cohort", "product_name")
