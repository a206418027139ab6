"""Request and business rules.

The request is the five-field record a caller sends for one daily run plus the
``as_of`` date that anchors every lookback.  The rules are the shop's lookup
tables: label ranks, campaign keys and ids, collection paths, coupon and bank
rules, delivery copy and the templates that never suppress a customer.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

EVENT_TYPES = ("sent", "delivered", "failed")

# Raw segment ranks: the product-led reasons a candidate row may carry.
RAW_SEGMENT_RANKS = {
    "Abandoned Product": 1,
    "Price Drop Sku": 2,
    "Recommended Product": 4,
    "Major Sku": 5,
    "Affinity Product": 6,
}

# Label waterfall, in rank order: the first that applies wins, and the daily
# budget fills in this order.
LABEL_RANKS = {
    "Abandoned Product": 1,
    "Price Drop Sku": 2,
    "Recency": 3,
    "Recommended Product": 4,
    "Major Sku": 5,
    "Affinity Product": 6,
    "Behavior": 7,
    "Generic": 8,
}

# Labels whose row shows a generic product name instead of the SKU's title.
GENERIC_NAME_LABELS = ("Recency", "Behavior", "Generic")

# Categories of the warehouse scores that never carry a category reason.
EXCLUDED_SIGNAL_CATEGORIES = ("CLINIC & AHS", "OTHERS")

# Campaign key of each label cohort: six labels, then the 19 product categories.
CAMPAIGN_KEYS = {
    "Abandoned Product": "abc",
    "Price Drop Sku": "pd",
    "Recommended Product": "reco",
    "Major Sku": "sku",
    "Affinity Product": "affinity",
    "Generic": "gen",
    "BEDDING, MATS & TRAVEL SUPPLIES": "bmt",
    "BOWLS & FEEDERS": "bowls",
    "CARDIAC CARE": "cardiac",
    "CLOTHING": "clothing",
    "COLLAR, LEASHES, HARNESSES": "clh",
    "DEWORMING": "deworming",
    "DIGESTIVE CARE": "digestive",
    "DRY FOOD": "dry_food",
    "GROOMING": "grooming",
    "JOINT CARE": "joint",
    "KIDNEY CARE": "kidney",
    "LITTER": "litter",
    "LIVER CARE": "liver",
    "SKIN CARE": "skin",
    "SUPPLEMENTS": "supplements",
    "TICK & FLEA": "tick",
    "TOYS": "toys",
    "TREATS": "treats",
    "WET FOOD": "wet_food",
}

# Landing-page path of each product category, relative to the site root.
COLLECTION_PATHS = {
    "BEDDING, MATS & TRAVEL SUPPLIES": "collections/beds-and-travel-supplies",
    "BOWLS & FEEDERS": "collections/bowls-feeders",
    "CARDIAC CARE": "collections/cardiac-medicine-for-dogs-cats",
    "CLOTHING": "collections/clothing",
    "COLLAR, LEASHES, HARNESSES": "collections/collars-leashes-harnesses",
    "DEWORMING": "collections/pet-deworming-medicine",
    "DIGESTIVE CARE": "collections/pet-digestive-care-medicine",
    "DRY FOOD": "collections/dry-food",
    "GROOMING": "collections/grooming",
    "JOINT CARE": "collections/joint-pain-medicine-for-dogs-cats",
    "KIDNEY CARE": "collections/kidney-medicine-for-dogs-cats",
    "LITTER": "collections/cat-litter",
    "LIVER CARE": "collections/liver-medications-for-dogs-cats",
    "SKIN CARE": "collections/pet-skin-care",
    "SUPPLEMENTS": "collections/supplements",
    "TICK & FLEA": "collections/tick-and-flea",
    "TOYS": "collections/pet-toys",
    "TREATS": "collections/pet-treats",
    "WET FOOD": "collections/wet-food",
}

# Store tag -> coupon, tested in this order by case-sensitive substring.
COUPON_RULES = (
    ("Order_Count:1", "STSECOND"),
    ("Order_Count:2", "STTHIRD"),
    ("LOD:90Days", "MISSEDYOU"),
)
DEFAULT_COUPON = "SAVE100"

# Coupon -> discount text.
COUPON_DISCOUNTS = {
    "SAVE100": "100 OFF",
    "MISSEDYOU": "300 OFF",
    "STSECOND": "150 OFF",
    "STTHIRD": "150 OFF",
}
DEFAULT_DISCOUNT = "100 OFF"

# Card issuer codes that earn the bank offer, tested in this order.
BANK_CODES = ("ICIC", "HDFC", "UTIB")

# Delivery flag -> delivery promise copy.
DELIVERY_COPY = {
    "same_day": "in same day",
    "30_min": "in 30 mins",
    "120_min": "in 120 mins",
    "next_day": "next day",
}
DEFAULT_DELIVERY_COPY = "at your doorstep"

DEFAULT_PRODUCT_NAME = "your pet's favourite"
DEFAULT_PET_NAME = "your pet"
DEFAULT_CUSTOMER_COHORT = "BF"

# Templates whose messages never suppress a customer (service messages).
EXEMPT_TEMPLATES = (
    "order_confirmation",
    "shipping_update",
    "out_for_delivery",
    "delivery_otp",
    "payment_receipt",
    "refund_processed",
    "address_confirmation",
    "subscription_renewal",
    "grooming_slot_booked",
    "journey_cart",
    "journey_welcome",
)

SITE_ROOT = "https://shop.example/"
FIRST_CAMPAIGN_ID = 1001


def campaign_ids(keys, first_id: int = FIRST_CAMPAIGN_ID) -> dict[str, int]:
    """Numeric campaign id per key: ``first_id`` plus the key's alphabetical position."""
    return {k: first_id + i for i, k in enumerate(sorted(set(keys)))}


@dataclass(frozen=True)
class Rules:
    """The shop's rule tables; every default can be replaced per tenant."""

    raw_segment_ranks: dict = field(default_factory=lambda: dict(RAW_SEGMENT_RANKS))
    label_ranks: dict = field(default_factory=lambda: dict(LABEL_RANKS))
    generic_name_labels: tuple = GENERIC_NAME_LABELS
    excluded_categories: tuple = EXCLUDED_SIGNAL_CATEGORIES
    campaign_keys: dict = field(default_factory=lambda: dict(CAMPAIGN_KEYS))
    collection_paths: dict = field(default_factory=lambda: dict(COLLECTION_PATHS))
    coupon_rules: tuple = COUPON_RULES
    default_coupon: str = DEFAULT_COUPON
    coupon_discounts: dict = field(default_factory=lambda: dict(COUPON_DISCOUNTS))
    default_discount: str = DEFAULT_DISCOUNT
    bank_codes: tuple = BANK_CODES
    delivery_copy: dict = field(default_factory=lambda: dict(DELIVERY_COPY))
    default_delivery_copy: str = DEFAULT_DELIVERY_COPY
    default_product_name: str = DEFAULT_PRODUCT_NAME
    default_pet_name: str = DEFAULT_PET_NAME
    default_customer_cohort: str = DEFAULT_CUSTOMER_COHORT
    exempt_templates: tuple = EXEMPT_TEMPLATES
    site_root: str = SITE_ROOT
    first_campaign_id: int = FIRST_CAMPAIGN_ID

    @property
    def campaign_ids(self) -> dict[str, int]:
        return campaign_ids(self.campaign_keys.values(), self.first_campaign_id)

    @property
    def fallback_campaign_key(self) -> str:
        return self.campaign_keys["Generic"]


DEFAULT_RULES = Rules()

MAX_DAILY_TARGET = 2**31 - 1


@dataclass(frozen=True)
class AudienceRequest:
    """One daily run: which event suppresses, the two lookbacks and the budget."""

    as_of: _dt.date
    event_type: str = "sent"
    days: int = 7
    purchase_days: int = 365
    daily_target: int = 400
    selected_templates: tuple = ()

    def __post_init__(self):
        if isinstance(self.as_of, str):
            object.__setattr__(self, "as_of", _dt.date.fromisoformat(self.as_of))
        object.__setattr__(self, "selected_templates", tuple(self.selected_templates))
        self.validate()

    def validate(self) -> "AudienceRequest":
        if self.event_type not in EVENT_TYPES:
            raise ValueError(f"event_type must be one of {EVENT_TYPES}, got {self.event_type!r}")
        if not isinstance(self.days, int) or not 1 <= self.days <= 365:
            raise ValueError(f"days must be between 1 and 365, got {self.days!r}")
        if not isinstance(self.purchase_days, int) or not 1 <= self.purchase_days <= 3650:
            raise ValueError(f"purchase_days must be between 1 and 3650, got {self.purchase_days!r}")
        if not isinstance(self.daily_target, int) or not 0 < self.daily_target <= MAX_DAILY_TARGET:
            raise ValueError(f"daily_target must be between 1 and {MAX_DAILY_TARGET}, got {self.daily_target!r}")
        if not isinstance(self.as_of, _dt.date):
            raise ValueError("as_of must be a date")
        return self

    @property
    def month_key(self) -> str:
        """Cohort month key ``yyyyMM`` of the run date."""
        return self.as_of.strftime("%Y%m")

    @property
    def message_cutoff(self) -> _dt.datetime:
        """Midnight ``days`` before ``as_of``; messages at or after it count."""
        return _dt.datetime.combine(self.as_of - _dt.timedelta(days=self.days), _dt.time())

    @property
    def purchase_cutoff(self) -> _dt.datetime:
        """Midnight ``purchase_days`` before ``as_of``; purchases at or after it count."""
        return _dt.datetime.combine(self.as_of - _dt.timedelta(days=self.purchase_days), _dt.time())

    def with_(self, **changes) -> "AudienceRequest":
        values = {
            "as_of": self.as_of,
            "event_type": self.event_type,
            "days": self.days,
            "purchase_days": self.purchase_days,
            "daily_target": self.daily_target,
            "selected_templates": self.selected_templates,
        }
        values.update(changes)
        return AudienceRequest(**values)


# The standard daily request of the shop's runbook.
STANDARD_REQUEST = AudienceRequest(as_of=_dt.date(2025, 6, 30))
