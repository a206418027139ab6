"""Runnable jobs: each takes a session and the folder holding the source tables.

Every job reads the eleven sources as ``<folder>/<table>.parquet`` with their
declared schemas and applies the shop's standard daily request (run date
2025-06-30, suppression by sends in the last 7 days, purchases in the last 365
days, a budget of 400) unless the job says otherwise.  Jobs return lazy
DataFrames; those that must write (CSV export, history, staged tables) write
under the session's shared checkpoint folder and return the written result.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petreach.config import DEFAULT_RULES, STANDARD_REQUEST, AudienceRequest
from petreach.functions.ids import id_text_of
from petreach.functions.text import normalize_email
from petreach.operators import activity, affinity, allocation, approx, calendar, cap, checks, customers, enrich, labels, refills, segments, selection, signals, timelines
from petreach.plans import reports
from petreach.plans.audience import AudiencePlan, SharedPlans
from petreach.schemas import AUDIENCE_COLUMNS, LABELED_COLUMNS
from petreach.session import checkpoint_frame, state_path, work_path
from petreach.sources import sinks
from petreach.sources.tables import SourceTables

log = logging.getLogger("petreach")
RULES = DEFAULT_RULES
FAILED_MODE_TEMPLATES = ("promo_weekend_sale", "journey_cart")


def _tables(spark: SparkSession, folder: str) -> SourceTables:
    return SourceTables(spark, folder)


def _plan(spark: SparkSession, folder: str, request: AudienceRequest = STANDARD_REQUEST) -> AudiencePlan:
    return AudiencePlan(_tables(spark, folder), request, RULES)


def _run_id() -> str:
    return uuid.uuid4().hex[:12]


# --- The daily audience --------------------------------------------------------------------------


def _export(plan: AudiencePlan, name: str) -> DataFrame:
    """Write the audience as CSV with a header, in label-rank then email order, and return it in the same order.

    The enriched audience (at most the daily target) is checkpointed once, so
    the CSV and the returned frame read the same materialised rows.
    """
    # The collapses feed both the uniqueness check and the cap: cached once, and the check runs
    # as a concurrent job while the audience is built; nothing is written unless it passes.
    with plan.cached_collapses() as repeated, ThreadPoolExecutor(max_workers=1) as pool:
        pending = pool.submit(_require_unique, repeated)
        audience = checkpoint_frame(plan.audience)
        pending.result()
    _write_csv(audience, plan.request, name)
    return audience.orderBy("priority_rank", "email").select(*AUDIENCE_COLUMNS)


def _require_unique(repeated: DataFrame) -> None:
    checks.strict(repeated, "emails must be unique after each collapse")


def _write_csv(audience: DataFrame, request: AudienceRequest, name: str) -> int:
    """Write the audience under a fresh path; the number of rows written."""
    path = work_path(audience.sparkSession, "exports", f"{name}_{request.as_of:%Y%m%d}_{_run_id()}")
    return sinks.publish_csv(audience, path, order=["priority_rank", "email"], columns=list(AUDIENCE_COLUMNS))


def audience_export(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: today's audience with label, campaign, product link, coupon and copy, written as CSV."""
    return _export(_plan(spark, folder), "audience")


def audience_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Today's audience when only messages delivered in the lookback suppress."""
    return _export(_plan(spark, folder, STANDARD_REQUEST.with_(event_type="delivered")), "audience_delivered")


def audience_failed(spark: SparkSession, folder: str) -> DataFrame:
    """Today's audience without customers whose selected templates failed recently."""
    req = STANDARD_REQUEST.with_(event_type="failed", selected_templates=FAILED_MODE_TEMPLATES)
    return _export(_plan(spark, folder, req), "audience_failed")


def audience_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Size of today's audience and its first 50 rows in label-rank, email order, written as JSON records."""
    preview = _plan(spark, folder).preview()
    path = work_path(spark, "previews", _run_id())
    preview.write.option("ignoreNullFields", "false").json(path)
    return spark.read.schema(preview.schema).json(path)


def audience_history_append(spark: SparkSession, folder: str) -> DataFrame:
    """Write today's audience into a history partitioned by run date, replacing only that day."""
    plan = _plan(spark, folder)
    cols = ["customer_id", "email", "comms_label", "comms_cohort", "comms_cohort1", "campaign_id", "sku", "coupon"]
    day = plan.audience.select(F.lit(plan.request.as_of).alias("as_of"), *cols)
    path = state_path(spark, "audience_history")
    sinks.append_history(day, path)
    return spark.read.parquet(path).filter(F.col("as_of") == F.lit(plan.request.as_of)).select("as_of", *cols)


def enriched_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled email with all message columns, before suppression, purchase keep and cap."""
    plan = _plan(spark, folder)
    path = work_path(spark, "candidates", _run_id())
    sinks.write_partitioned(plan.enriched_candidates(), path, "comms_label")
    return spark.read.parquet(path).select(*AUDIENCE_COLUMNS)


def capped_audience(spark: SparkSession, folder: str) -> DataFrame:
    """The daily budget filled tier by tier from the suppressed, recent-purchaser pool."""
    return _plan(spark, folder).capped.select(*LABELED_COLUMNS)


def audience_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after each stage of the flagship run, and the pool per label."""
    return reports.audience_funnel(_plan(spark, folder))


def label_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each label tier's size before and after the cap."""
    return reports.label_tier_counts(_plan(spark, folder))


def campaign_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Audience rows per campaign, label and coupon."""
    return reports.campaign_volume(_plan(spark, folder).audience)


def audience_missing_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Selected customers lacking a phone, a pet name or a product link, per label."""
    return reports.audience_missing_contact(_plan(spark, folder).audience, RULES)


def check_row_cap(spark: SparkSession, folder: str) -> DataFrame:
    """The audience size against the daily target."""
    plan = _plan(spark, folder)
    # Counting the stored rows shows a lookup that doubles some; the optimiser would skip its join.
    return checks.check_row_cap(checkpoint_frame(plan.audience), plan.request.daily_target)


# --- Customers, segments and signals -------------------------------------------------------------


def eligible_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The base pool: one eligible customer per normalised email."""
    t = _tables(spark, folder)
    return customers.eligible_customers(t.identities, t.profiles)


def identity_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer id with its smallest normalised email."""
    return customers.identity_map(_tables(spark, folder).identities)


def shared_email_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses held by several ids, with eligible ids and the id that is messaged."""
    t = _tables(spark, folder)
    return customers.shared_email_groups(t.identities, t.profiles)


def normalize_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw address across identities, candidates and cohorts with its join key."""
    t = _tables(spark, folder)
    raw = (
        t.identities.select("email")
        .unionByName(t.segment_candidates.select("email"))
        .unionByName(t.monthly_cohorts.select("email"))
        .filter(F.col("email").isNotNull())
    )
    return raw.groupBy(F.col("email").alias("raw_email")).agg(F.count("*").alias("sources")).select(
        "raw_email", normalize_email("raw_email").alias("normalized"), "sources"
    )


def normalize_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse float ids with their decimal text and whether a shop id matches."""
    t = _tables(spark, folder)
    return signals.normalize_customer_ids(t.category_signals, t.identities)


def stage_category_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-read the warehouse scores, type them and write the staging table."""
    from petreach.sources.tables import run_with_read_retry

    path = work_path(spark, "staging", f"category_signals_{_run_id()}")

    def stage(raw: DataFrame) -> None:
        signals.stage_category_signals(raw).write.mode("overwrite").parquet(path)

    # Bulk read with the vectorised reader's large batches; the retry falls back to defaults.
    run_with_read_retry(spark, f"{folder}/category_signals.parquet", "category_signals", stage,
                        settings={"spark.sql.parquet.columnarReaderBatchSize": "16384"})
    return spark.read.parquet(path)


def filter_signal_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Signal rows that can carry a category reason, per score kind."""
    return signals.filter_signal_rows(_tables(spark, folder).category_signals, RULES)


def top_recency_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each signal customer's highest-recency category."""
    return signals.top_recency_category(_tables(spark, folder).category_signals, RULES)


def top_behavior_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each signal customer's highest-behaviour category."""
    return signals.top_behavior_category(_tables(spark, folder).category_signals, RULES)


def signals_to_email(spark: SparkSession, folder: str) -> DataFrame:
    """Every signal row with its reconciled id and that id's email."""
    t = _tables(spark, folder)
    return signals.signals_to_email(t.category_signals, customers.identity_map(t.identities))


def best_signal_per_email(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled winning category per email and score kind."""
    t = _tables(spark, folder)
    return signals.best_signal_per_email(t.category_signals, customers.identity_map(t.identities), RULES)


def customer_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Each email's top recency and behaviour categories."""
    return _plan(spark, folder).signals


def unmatched_signal_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Signal ids that no shop identity carries."""
    t = _tables(spark, folder)
    return signals.unmatched_signal_ids(t.category_signals, t.identities)


def distinct_segment_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw candidate rows with their copy counts."""
    return segments.distinct_segment_candidates(_tables(spark, folder).segment_candidates)


def segment_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Raw segment spellings, their normal form and rank."""
    return segments.segment_domain(_tables(spark, folder).segment_candidates, RULES)


def collapse_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Each email's best-ranked segment with its SKU and stock."""
    return segments.collapse_segments(_tables(spark, folder).segment_candidates, RULES)


def unmatched_segment_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate SKUs that no variant carries."""
    t = _tables(spark, folder)
    return segments.unmatched_segment_skus(t.segment_candidates, t.variants)


def labeled_base(spark: SparkSession, folder: str) -> DataFrame:
    """Every eligible email with segment, categories, label and cohort."""
    return _plan(spark, folder).labeled


def best_label_per_email(spark: SparkSession, folder: str) -> DataFrame:
    """Best-ranked label per email over every identity row with an address."""
    plan = _plan(spark, folder)
    ident = plan.tables["identities"].filter(F.col("email").isNotNull())
    rows = ident.select(id_text_of(ident).alias("customer_id"), normalize_email("email").alias("email"))
    joined = (
        rows.join(plan.collapsed, "email", "left")
        .join(plan.signals, "email", "left")
        .withColumn("segment", F.coalesce("segment", F.lit("Generic")))
    )
    labelled = labels.label_rows(joined, RULES)
    return labels.best_label_per_email(labelled).select("email", "customer_id", "comms_label", "priority_rank")


def monthly_cohort_by_email(spark: SparkSession, folder: str) -> DataFrame:
    """This month's lifecycle cohort per address."""
    return labels.monthly_cohort_by_email(_tables(spark, folder).monthly_cohorts, STANDARD_REQUEST, RULES)


def campaign_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each label cohort with its campaign key, id and row count."""
    return labels.campaign_assignment(_plan(spark, folder).labeled, RULES)


def signal_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per label, how many eligible emails carry segment and category signals."""
    return reports.signal_coverage(_plan(spark, folder).labeled)


def cohort_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Lifecycle cohort moves between consecutive months."""
    return activity.cohort_transitions(_tables(spark, folder).monthly_cohorts, RULES)


# --- Messages and purchases ----------------------------------------------------------------------


def message_window(spark: SparkSession, folder: str) -> DataFrame:
    """Messages sent in the lookback window, as stored."""
    return selection.message_window(_tables(spark, folder).message_log, STANDARD_REQUEST)


def contacted_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers contacted recently by a non-exempt template."""
    return selection.contacted_customers(_tables(spark, folder).message_log, STANDARD_REQUEST, RULES)


def failed_contact_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose selected templates failed recently."""
    req = STANDARD_REQUEST.with_(event_type="failed", selected_templates=FAILED_MODE_TEMPLATES)
    return selection.failed_contact_customers(_tables(spark, folder).message_log, req)


def suppress_contacted(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled pool without recently contacted customers."""
    return _plan(spark, folder).suppressed


def failed_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Template names that failed in the last 7 days, ordered and numbered."""
    return activity.failed_templates(_tables(spark, folder).message_log, STANDARD_REQUEST.as_of, 7)


def last_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Each buyer's latest valid purchase."""
    return selection.last_purchase(_tables(spark, folder).order_lines)


def recent_purchasers(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers within the purchase lookback."""
    return selection.recent_purchasers(_tables(spark, folder).order_lines, STANDARD_REQUEST)


def audience_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines of the suppressed pool's customers."""
    plan = _plan(spark, folder)
    return selection.audience_order_lines(plan.tables["order_lines"], plan.suppressed)


def template_delivery_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily send, delivery and failure counts per template."""
    return activity.template_delivery_daily(_tables(spark, folder).message_log)


def contact_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Counted messages per customer in the last 7, 30 and 90 days."""
    return activity.contact_frequency(_tables(spark, folder).message_log, STANDARD_REQUEST.as_of, rules=RULES)


def suppression_impact_by_template(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible customers each template keeps out today."""
    plan = _plan(spark, folder)
    return activity.suppression_impact_by_template(plan.tables["message_log"], plan.eligible, plan.request, RULES)


def purchase_recency_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible customers bucketed by days since their last valid purchase."""
    plan = _plan(spark, folder)
    return activity.purchase_recency_distribution(
        plan.eligible, selection.last_purchase(plan.tables["order_lines"]), plan.request.as_of
    )


def suppression_window_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Pool size for each suppression event type and lookback."""
    return reports.suppression_window_sweep(_plan(spark, folder))


def audience_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Capped audience size per label for every day of June 2025."""
    return reports.audience_backfill(_plan(spark, folder), _dt.date(2025, 6, 1), _dt.date(2025, 6, 30))


# --- Enrichment lookups --------------------------------------------------------------------------


def product_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """One listed product per SKU."""
    t = _tables(spark, folder)
    return enrich.product_by_sku(t.variants, t.products)


def coupon_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each tagged customer's coupon and discount."""
    return enrich.coupon_by_customer(_tables(spark, folder).customer_tags, RULES)


def contact_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Phone, issuer, bank, pet name and delivery copy per customer."""
    t = _tables(spark, folder)
    return enrich.contact_bundle(t.identities, t.profiles, t.pets, RULES)


def offer_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon, discount, bank and offer line per customer."""
    t = _tables(spark, folder)
    return enrich.offer_lines(t.identities, t.profiles, t.pets, t.customer_tags, RULES)


def product_links(spark: SparkSession, folder: str) -> DataFrame:
    """Product name and landing link per labelled email."""
    plan = _plan(spark, folder)
    t = plan.tables
    return enrich.product_links(plan.labeled, enrich.product_by_sku(t["variants"], t["products"]), RULES)


def coupon_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon and bank mix over eligible customers."""
    return reports.coupon_mix(_plan(spark, folder))


def customer_profile_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One wide analyst row per customer, written sorted by customer id."""
    path = work_path(spark, "profiles", _run_id())
    sinks.write_sorted_by_key(reports.customer_profile_wide(_plan(spark, folder)), path, "customer_id")
    return spark.read.parquet(path)


# --- Checks --------------------------------------------------------------------------------------


def check_unique_email(spark: SparkSession, folder: str) -> DataFrame:
    """Emails repeated after a collapse that must leave one row per email."""
    plan = _plan(spark, folder)
    rels = {
        "eligible_customers": plan.eligible,
        "collapse_segments": plan.collapsed,
        "customer_signals": plan.signals,
        "labeled_base": plan.labeled,
    }
    return checks.check_unique(rels, "email", "relation", "email")


def check_segment_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Segment values without a rank, with and without an email."""
    return checks.check_segment_domain(_tables(spark, folder).segment_candidates, RULES)


def check_join_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Keys repeated on either side of the flagship's one-to-one joins."""
    plan = _plan(spark, folder)
    sig = plan.tables["category_signals"]
    by_email = checks.check_unique(
        {"eligible_customers": plan.eligible, "collapse_segments": plan.collapsed, "customer_signals": plan.signals},
        "email", "side", "key_value",
    )
    by_id = checks.check_unique(
        {
            "top_recency_category": signals.top_recency_category(sig, RULES),
            "top_behavior_category": signals.top_behavior_category(sig, RULES),
            "identity_map": plan.identity_map,
        },
        "customer_id", "side", "key_value",
    )
    return by_email.unionByName(by_id)


def check_signal_email_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Signal winners per kind whose id maps to no email."""
    t = _tables(spark, folder)
    sig = t.category_signals
    return checks.check_signal_email_not_null(
        signals.top_recency_category(sig, RULES), signals.top_behavior_category(sig, RULES),
        customers.identity_map(t.identities),
    )


def audience_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every violated input invariant with its values, written as a table."""
    t = _tables(spark, folder)
    report = checks.audience_quality_report(t.identities, t.profiles, t.segment_candidates, t.category_signals, RULES)
    path = work_path(spark, "quality", _run_id())
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- Sketches ------------------------------------------------------------------------------------


def approx_distinct_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct addresses per source."""
    t = _tables(spark, folder)
    return approx.approx_distinct_emails(
        {"identities": t.identities, "segment_candidates": t.segment_candidates, "monthly_cohorts": t.monthly_cohorts}
    )


def approx_reach_by_template(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct recipients per template."""
    return approx.approx_reach_by_template(_tables(spark, folder).message_log)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate score quantiles per category and kind."""
    return approx.approx_score_quantiles(_tables(spark, folder).category_signals, RULES)


def approx_delivery_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate delivery delay percentiles per template."""
    return approx.approx_delivery_latency(_tables(spark, folder).message_log)


# --- Identity resolution -------------------------------------------------------------------------


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Ids grouped into people or households through shared addresses and phone numbers."""
    from petreach.operators.clusters import identity_clusters as clusters

    return clusters(_tables(spark, folder).identities)


# --- Ingest validation ---------------------------------------------------------------------------


def source_ingest_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-breaking rows of every source, quarantined per table and rule, with their counts."""
    from petreach.operators.ingest import quarantine
    from petreach.schemas import SOURCE_TABLES

    out = work_path(spark, "quarantine", _run_id())
    return quarantine(_tables(spark, folder), SOURCE_TABLES, out, STANDARD_REQUEST.as_of)


# --- Further audience reports --------------------------------------------------------------------


def audience_household_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """People or households (linked ids) that today's audience would message more than once."""
    from petreach.operators.clusters import identity_clusters as clusters

    plan = _plan(spark, folder)
    return reports.household_duplicates(plan.audience, clusters(plan.tables["identities"]))


def audience_stockout_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Per label, selected rows that promote a SKU with zero, negative or unknown stock."""
    return reports.stockout_promotions(_plan(spark, folder).audience)


# --- What messages achieve, and who gets them ----------------------------------------------------


def message_purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases credited to the last message received in the week before them, per template."""
    tables = _tables(spark, folder)
    return timelines.message_purchase_attribution(tables["message_log"], tables["order_lines"], RULES)


def suppression_breach_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How often each template reached customers whom the seven-day contact rule should have spared."""
    return timelines.suppression_breach_audit(_tables(spark, folder)["message_log"], RULES)


def affinity_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh candidates from what shoppers order together, one per email."""
    tables = _tables(spark, folder)
    return affinity.affinity_candidates(tables["order_lines"], customers.identity_map(tables["identities"]))


def audience_cap_large_budget(spark: SparkSession, folder: str) -> DataFrame:
    """The whole pool, split at a budget of half its size."""
    pool = checkpoint_frame(_plan(spark, folder).pool)
    # Emails of the pool are unique, so the last one that fits is one row.
    inside, last, _ = cap.budget_cut(pool, (pool.count() + 1) // 2)
    return pool.select(*LABELED_COLUMNS, (inside | last).alias("selected"))


def audience_decision_log(spark: SparkSession, folder: str) -> DataFrame:
    """Why each account is or isn't in today's audience."""
    return _plan(spark, folder).decisions()


def identity_cluster_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Today's audience with one message per household, written as CSV."""
    plan = _plan(spark, folder, STANDARD_REQUEST.with_(daily_target=100_000)).of_households()
    return _export(plan, "household_audience").join(plan.households, "customer_id").select(*AUDIENCE_COLUMNS, "cluster_id")


def run_requests(tables: SourceTables, requests: list[tuple[str, AudienceRequest]]) -> list[tuple[str, str, str, int | None, str | None]]:
    """Carry out (kind, request) pairs: kind, event type, status, row count, and the preview as JSON.

    A request that fails gets the status ``error`` and leaves no output; the others go on.
    Requests with the same date and purchase lookback read the tables together.
    """
    alike = {}
    for _, request in requests:
        alike.setdefault((request.as_of, request.purchase_days), []).append(request)
    shared = {key: SharedPlans(tables, own, RULES) for key, own in alike.items()}
    results = []
    for kind, request in requests:
        try:
            plans, preview = shared[request.as_of, request.purchase_days], None
            plan = plans.plan(request)
            if kind == "preview":
                preview, rows = reports.preview_array(plan.preview())
            else:
                _require_unique(plans.labeled_buyers[1])
                rows = _write_csv(plan.audience, request, f"audience_{request.event_type}")
            results.append((kind, request.event_type, "done", rows, preview))
        except Exception:
            log.exception("the %s for event type %s failed", kind, request.event_type)
            results.append((kind, request.event_type, "error", None, None))
    return results


def daily_run_results(spark: SparkSession, folder: str) -> DataFrame:
    """The day's preview and three exports, with each one's status, row count and preview records."""
    failed = STANDARD_REQUEST.with_(event_type="failed", selected_templates=FAILED_MODE_TEMPLATES)
    requests = [("preview", STANDARD_REQUEST), ("export", STANDARD_REQUEST), ("export", STANDARD_REQUEST.with_(event_type="delivered")), ("export", failed)]
    return spark.createDataFrame(run_requests(_tables(spark, folder), requests), "kind string, event_type string, status string, row_count long, preview string")


# --- Stock and refills ---------------------------------------------------------------------------


def promotion_stock_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """A product for each customer of the pool, none promised more often than there is stock."""
    plan = _plan(spark, folder)
    return allocation.allocate_stock(plan.pool, plan.tables["segment_candidates"], RULES)


def refill_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """When each customer runs out of each product they bought."""
    tables = _tables(spark, folder)
    return refills.refill_calendar(tables["order_lines"], customers.identity_map(tables["identities"]))


def campaign_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Two weeks of audiences ahead; each day may take a fiftieth of all labelled emails."""
    plan = _plan(spark, folder)
    labeled = checkpoint_frame(plan.labeled.select("customer_id", "email", "comms_label", "comms_cohort", "priority_rank"))
    target = -(-labeled.count() // 50)
    return calendar.campaign_calendar(labeled, plan.tables["message_log"], plan.tables["order_lines"], STANDARD_REQUEST, 14, target, RULES)
