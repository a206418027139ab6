"""The daily audience pipeline.

``AudiencePlan`` wires the operators into one lazy plan per stage:

    identities + profiles -> eligible customers, one per email
    segment candidates    -> best segment and SKU per email
    category signals      -> top recency / behaviour category per email
      -> eight-tier label -> drop recently contacted -> keep recent purchasers
      -> cap to the daily target by tier -> product, link, campaign, coupon,
         contact and copy

Every stage is a DataFrame, so reports (funnel, tier counts, coverage) reuse
the same plan pieces instead of re-implementing them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petreach.config import DEFAULT_RULES, EVENT_TYPES, AudienceRequest, Rules
from petreach.functions.text import normalize_email
from petreach.functions.times import ntz
from petreach.operators import cap, checks, clusters, customers, enrich, labels, segments, selection, signals
from petreach.schemas import AUDIENCE_COLUMNS
from petreach.session import checkpoint_frame, stored_frame


class AudiencePlan:
    """Lazy stages of one daily run over a set of source tables."""

    def __init__(self, tables, request: AudienceRequest, rules: Rules = DEFAULT_RULES):
        self.tables = tables
        self.request = request.validate()
        self.rules = rules

    @cached_property
    def eligible(self) -> DataFrame:
        return customers.eligible_customers(self.tables["identities"], self.tables["profiles"])

    @cached_property
    def identity_map(self) -> DataFrame:
        return customers.identity_map(self.tables["identities"])

    @cached_property
    def collapsed(self) -> DataFrame:
        return segments.collapse_segments(self.tables["segment_candidates"], self.rules)

    @cached_property
    def signals(self) -> DataFrame:
        return signals.customer_signals(self.tables["category_signals"], self.identity_map, self.rules)

    @cached_property
    def labeled(self) -> DataFrame:
        return labels.labeled_base(self.eligible, self.collapsed, self.signals, self.rules)

    @contextmanager
    def cached_collapses(self) -> Iterator[DataFrame]:
        """Emails that are not unique after some collapse; the collapses are cached meanwhile, for all that reads them."""
        collapses = {"eligible_customers": self.eligible, "collapse_segments": self.collapsed, "customer_signals": self.signals}
        for df in collapses.values():
            df.persist()
        try:
            yield checks.check_unique({**collapses, "labeled_base": self.labeled}, "email", "relation", "email")
        finally:
            for df in collapses.values():
                df.unpersist()

    @cached_property
    def suppressed(self) -> DataFrame:
        return selection.suppress_contacted(self.labeled, self.tables["message_log"], self.request, self.rules)

    @cached_property
    def pool(self) -> DataFrame:
        return selection.keep_recent_purchasers(self.suppressed, self.tables["order_lines"], self.request)

    @cached_property
    def capped(self) -> DataFrame:
        """The capped selection, checkpointed: it is small and feeds six enrichment joins."""
        return checkpoint_frame(cap.daily_cap(self.pool, self.request.daily_target))

    @cached_property
    def audience(self) -> DataFrame:
        """The 22 audience columns plus ``priority_rank`` for ordering."""
        return enrich.enrich_payload(self.capped, self.tables, self.request, self.rules)

    @cached_property
    def households(self) -> DataFrame:
        """(customer_id, cluster_id): ids linked by addresses or numbers, those given for deliveries included."""
        found = clusters.identity_clusters(self.tables["identities"], self.tables["delivery_phones"])
        return found.select(F.col("customer_id").cast("string").alias("customer_id"), "cluster_id")

    def of_households(self) -> AudiencePlan:
        """This plan with one row of each household in its pool: the best label, then the first email."""
        plan = AudiencePlan(self.tables, self.request, self.rules)
        first = F.min(F.struct("priority_rank", "email", F.struct(*self.pool.columns).alias("row")))
        plan.households = self.households
        plan.pool = self.pool.join(self.households, "customer_id").groupBy("cluster_id").agg(first.alias("first")).select("first.row.*")
        return plan

    def decisions(self) -> DataFrame:
        """Per account (customer_id, email) why it is or isn't in the audience, and its label.

        What is known of an id, and of an email, is brought together first, so
        accounts are joined twice however many reasons there are.
        """
        identities = self.tables["identities"]
        accounts = identities.select(F.col("customer_id").cast("string").alias("customer_id"), normalize_email("email").alias("email")).distinct()
        request, log = self.request, self.tables["message_log"]
        ids = {
            "eligible": customers.eligible_ids(self.tables["profiles"]).select(F.col("customer_id").cast("string")),
            "contacted": selection.suppressed_ids(log, request, self.rules),
            "bought": selection.recent_purchasers(self.tables["order_lines"], request),
        }
        flags = [df.select("customer_id", *(F.lit(name == own).alias(name) for name in ids)) for own, df in ids.items()]
        by_id = flags[0].unionByName(flags[1]).unionByName(flags[2]).groupBy("customer_id").agg(*(F.max(name).alias(name) for name in ids))
        chosen = self.capped.select("email", F.lit(True).alias("chosen"))
        by_email = self.labeled.select("email", F.col("customer_id").alias("kept_id"), F.col("comms_label").alias("label")).join(chosen, "email", "left")
        known = accounts.filter("email IS NOT NULL").join(by_id, "customer_id", "left").join(by_email, "email", "left")
        outcome = F.expr("""CASE WHEN NOT coalesce(eligible, false) THEN 'not_eligible' WHEN NOT kept_id <=> customer_id THEN 'other_account'
            WHEN contacted THEN 'contacted' WHEN NOT bought THEN 'no_recent_purchase' WHEN chosen THEN 'selected' ELSE 'over_budget' END""")
        known = known.withColumn("outcome", outcome).withColumn("comms_label", F.when(~F.col("outcome").isin("not_eligible", "other_account"), F.col("label")))
        unknown = accounts.filter("email IS NULL").withColumns({"outcome": F.lit("no_email"), "comms_label": F.lit(None).cast("string")})
        return known.select("customer_id", "email", "outcome", "comms_label").unionByName(unknown)

    def final(self) -> DataFrame:
        """The audience in label-rank then email order, 22 columns."""
        return self.audience.orderBy("priority_rank", "email").select(*AUDIENCE_COLUMNS)

    def preview(self, limit: int = 50) -> DataFrame:
        """Size of the whole enriched audience and its first ``limit`` rows."""
        from petreach.plans.reports import audience_preview

        return audience_preview(checkpoint_frame(self.audience), limit)

    def enriched_candidates(self) -> DataFrame:
        """Every labelled email with all message columns: no suppression, purchase keep or cap."""
        return enrich.enrich_payload(self.labeled, self.tables, self.request, self.rules, restrict=False).select(
            *AUDIENCE_COLUMNS
        )


class SharedPlans:
    """Plans of several requests with the same date and purchase lookback, which share what they have in common.

    The labelled recent purchasers and the recent messages are stored once, and
    the selections of all requests get their message columns together.
    """

    def __init__(self, tables, requests: Sequence[AudienceRequest], rules: Rules = DEFAULT_RULES):
        self.tables = tables
        self.requests = list(dict.fromkeys(requests))
        self.rules = rules

    @cached_property
    def labeled_buyers(self) -> tuple[DataFrame, DataFrame]:
        """The labelled recent purchasers, and the emails that are not unique after some collapse."""
        plan = AudiencePlan(self.tables, self.requests[0], self.rules)
        with plan.cached_collapses() as repeated, ThreadPoolExecutor(max_workers=1) as pool:
            pending = pool.submit(checkpoint_frame, repeated)
            buyers = stored_frame(selection.keep_recent_purchasers(plan.labeled, self.tables["order_lines"], plan.request))
            return buyers, pending.result()

    @cached_property
    def messages(self) -> DataFrame:
        """The part of the message log that some request looks back on."""
        since = ntz(min(request.message_cutoff for request in self.requests))
        events = [f"{event}_at" for event in EVENT_TYPES]
        recent = reduce(lambda a, b: a | b, (F.col(event) >= since for event in events))
        return stored_frame(self.tables["message_log"].filter(recent).select("customer_id", "template_name", *events))

    @cached_property
    def selections(self) -> dict[AudienceRequest, DataFrame | Exception]:
        """Who each request selects, or why it failed."""
        found = {}
        for request in self.requests:
            try:
                plan = AudiencePlan(self.tables, request, self.rules)
                plan.pool = selection.suppress_contacted(self.labeled_buyers[0], self.messages, request, self.rules)
                found[request] = plan.capped
            except Exception as error:
                found[request] = error
        return found

    @cached_property
    def enriched(self) -> DataFrame:
        """All selected customers with their message columns."""
        selected = reduce(DataFrame.unionByName, (x for x in self.selections.values() if isinstance(x, DataFrame))).distinct()
        return checkpoint_frame(enrich.enrich_payload(checkpoint_frame(selected), self.tables, self.requests[0], self.rules))

    def plan(self, request: AudienceRequest) -> AudiencePlan:
        """The plan of one of the requests, its audience being ready; raises the error that its selection met."""
        selected = self.selections[request]
        if isinstance(selected, Exception):
            raise selected
        plan = AudiencePlan(self.tables, request, self.rules)
        plan.capped = selected
        plan.audience = self.enriched.join(selected.select("email"), "email", "left_semi")
        return plan
