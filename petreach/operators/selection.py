"""Who may be messaged today: suppression by recent messages, the purchase keep, the cap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petreach.config import DEFAULT_RULES, AudienceRequest, Rules
from petreach.functions.ids import id_text_of
from petreach.functions.times import ntz


def _event_col(event_type: str) -> str:
    return f"{event_type}_at"


def message_window(log: DataFrame, request: AudienceRequest) -> DataFrame:
    """Messages whose chosen event time is at or after the lookback midnight; no upper bound."""
    ts = F.col(_event_col(request.event_type))
    return log.filter(ts >= ntz(request.message_cutoff))


def filter_non_exempt_templates(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Messages whose template may suppress: not on the exempt list, NULL templates included."""
    return log.filter(_not_exempt(rules))


def filter_selected_templates(log: DataFrame, selected) -> DataFrame:
    """Messages of the selected templates (exact names); an empty selection keeps all."""
    return log.filter(F.col("template_name").isin(*selected)) if selected else log


def _not_exempt(rules: Rules) -> Column:
    t = F.col("template_name")
    return t.isNull() | ~t.isin(*rules.exempt_templates)


def contacted_customers(log: DataFrame, request: AudienceRequest, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ids with a non-exempt (or NULL-template) message in the window, with latest time and count."""
    ts = _event_col(request.event_type)
    rows = filter_non_exempt_templates(message_window(log, request), rules).filter(F.col("customer_id").isNotNull())
    return rows.groupBy(id_text_of(rows).alias("customer_id")).agg(
        F.max(ts).alias(f"last_{ts}"), F.count("*").alias("messages")
    )


def failed_contact_customers(log: DataFrame, request: AudienceRequest) -> DataFrame:
    """Ids with a failure of a selected template in the window; an empty selection counts every failure."""
    failed = request.with_(event_type="failed")
    rows = filter_selected_templates(message_window(log, failed), request.selected_templates)
    rows = rows.filter(F.col("customer_id").isNotNull())
    return rows.groupBy(id_text_of(rows).alias("customer_id")).agg(F.count("*").alias("failures"))


def suppressed_ids(log: DataFrame, request: AudienceRequest, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ids today's request keeps out: recent contacts, or recent failures in failed mode."""
    if request.event_type == "failed":
        return failed_contact_customers(log, request).select("customer_id")
    return contacted_customers(log, request, rules).select("customer_id")


def suppress_contacted(labeled: DataFrame, log: DataFrame, request: AudienceRequest, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Labelled rows whose kept id is not suppressed; other ids sharing the email play no part."""
    return labeled.join(suppressed_ids(log, request, rules), "customer_id", "left_anti")


def valid_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with status exactly ``Valid`` and a known buyer."""
    return order_lines.filter((F.col("line_item_status") == "Valid") & F.col("customer_id").isNotNull())


def last_purchase(order_lines: DataFrame) -> DataFrame:
    """Latest valid purchase time and number of valid lines per buyer."""
    lines = valid_lines(order_lines)
    return lines.groupBy(id_text_of(lines).alias("customer_id")).agg(
        F.max("created_at").alias("last_purchase_at"), F.count("*").alias("valid_lines")
    )


def recent_purchasers(order_lines: DataFrame, request: AudienceRequest) -> DataFrame:
    """Buyers with a valid line at or after the purchase cutoff (later than ``as_of`` counts).

    ``max(created_at) >= cutoff`` equals "some valid line is at or after the
    cutoff", so the filter runs at the scan and no per-customer maximum is kept.
    """
    lines = valid_lines(order_lines).filter(F.col("created_at") >= ntz(request.purchase_cutoff))
    return lines.select(id_text_of(lines).alias("customer_id")).distinct()


def keep_recent_purchasers(pool: DataFrame, order_lines: DataFrame, request: AudienceRequest) -> DataFrame:
    """Only customers who bought within the purchase lookback stay."""
    return pool.join(recent_purchasers(order_lines, request), "customer_id", "left_semi")


def audience_order_lines(order_lines: DataFrame, pool: DataFrame) -> DataFrame:
    """Order lines of the pool's customers, unchanged; the id set stays distributed."""
    keys = pool.select(F.col("customer_id").alias("_cid")).distinct()
    return order_lines.join(keys, order_lines["customer_id"].cast("string") == keys["_cid"], "left_semi")
