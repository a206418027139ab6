"""petreach: pick, each day, which shop customers to message and with what offer.

The library is a set of lazy Spark DataFrame transformations.  Inputs are the
shop's operational tables (identities, profiles, pets, tags, order lines,
message log, catalogue) and the warehouse's category scores; the flagship
output is the daily messaging audience with label, campaign, product link,
coupon and message copy for every selected customer.
"""

from petreach.config import AudienceRequest, Rules, DEFAULT_RULES, STANDARD_REQUEST

__all__ = ["AudienceRequest", "Rules", "DEFAULT_RULES", "STANDARD_REQUEST"]
