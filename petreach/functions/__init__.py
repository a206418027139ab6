"""Column expressions: key normalisation, rule lookups and message copy.

Everything here returns a ``Column`` built from Spark's own expressions, so the
work stays inside whole-stage code generation; there is no Python UDF.
"""

from petreach.functions import offers
from petreach.functions.ids import customer_id_text
from petreach.functions.text import WHITESPACE, strip, normalize_email, normalize_segment, lookup

__all__ = ["WHITESPACE", "strip", "normalize_email", "normalize_segment", "lookup", "customer_id_text", "offers"]
