"""Text keys: white-space stripping, email and segment normalisation, map lookups."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python treats as white space (str.isspace), built by rule:
# tabs, newlines, the ASCII separators, no-break and ideographic spaces.
WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space of every Unicode kind.

    Spark's ``trim`` removes only the space character, so tabs, newlines and
    no-break spaces would survive and split one address into two keys.
    """
    return F.btrim(_col(c), _literal(("whitespace",), lambda: F.lit(WHITESPACE)))


# Constant columns are immutable expressions; building them once saves a JVM
# round trip per entry each time a plan uses a rule table.
_LITERALS: dict = {}


def _literal(key, build) -> Column:
    col = _LITERALS.get(key)
    if col is None:
        col = _LITERALS[key] = build()
    return col


def normalize_email(c) -> Column:
    """Email join key: stripped and lower-cased; NULL stays NULL, blank gives ""."""
    return F.lower(strip(c))


def normalize_segment(c) -> Column:
    """Segment spelling to its canonical form: ``' price_drop_sku '`` gives ``'Price Drop Sku'``."""
    return F.initcap(F.translate(strip(c), "_", " "))


def map_literal(mapping: Mapping) -> Column:
    """A constant ``MapType`` column from a Python dict."""

    def build() -> Column:
        items = []
        for k, v in mapping.items():
            items.extend([F.lit(k), F.lit(v)])
        return F.create_map(*items)

    return _literal(("map", tuple(mapping.items())), build)


def lookup(mapping: Mapping, c) -> Column:
    """Value of ``c`` in a constant map; NULL for a missing or NULL key."""
    return F.try_element_at(map_literal(mapping), _col(c))
