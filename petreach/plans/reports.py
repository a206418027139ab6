"""Reports over the audience plan: funnel, tier counts, sweeps, backfill and mixes.

These reuse the plan's stages.  The day-by-day backfill and the window sweep
do not rerun the pipeline per parameter: suppression and the purchase keep
only compare each customer's latest qualifying time with a cutoff, so one
pass computes those latest times and every parameter value becomes a
predicate or a bounded day range over the same rows.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petreach.config import DEFAULT_RULES, Rules
from petreach.functions.ids import id_text_of
from petreach.functions.times import midnight, ntz
from petreach.operators import activity, enrich, labels, selection
from petreach.plans.audience import AudiencePlan
from petreach.session import checkpoint_frame


def _stack(pairs: list[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs]))


def _label_dim(spark, rules: Rules) -> DataFrame:
    # The label list is a fixed eight-row dimension from the rules.
    rows = sorted(rules.label_ranks.items(), key=lambda kv: kv[1])
    return spark.createDataFrame(rows, "comms_label STRING, priority_rank INT")


def _flag_pool(plan: AudiencePlan) -> DataFrame:
    """Labelled rows flagged with whether they survive suppression and the purchase keep."""
    supp = selection.suppressed_ids(plan.tables["message_log"], plan.request, plan.rules).withColumn("_s", F.lit(True))
    buyers = selection.recent_purchasers(plan.tables["order_lines"], plan.request).withColumn("_p", F.lit(True))
    flagged = plan.labeled.join(supp, "customer_id", "left").join(buyers, "customer_id", "left")
    return flagged.select(
        "comms_label", "priority_rank",
        F.col("_s").isNull().alias("unsuppressed"),
        (F.col("_s").isNull() & F.col("_p").isNotNull()).alias("in_pool"),
    )


def tier_counts(plan: AudiencePlan) -> DataFrame:
    """Per label: labelled rows, pool after suppression and purchase keep, and rows kept by the cap.

    The cap fills tiers in rank order, so a tier keeps
    ``min(pool, max(0, target - pool of better tiers))`` (an eight-row window).
    """
    per_label = _flag_pool(plan).groupBy("comms_label").agg(
        F.count("*").alias("labelled"),
        F.count_if("unsuppressed").alias("suppressed"),
        F.count_if("in_pool").alias("pool"),
    )
    dim = _label_dim(plan.tables["identities"].sparkSession, plan.rules)
    full = dim.join(per_label, "comms_label", "left").fillna(0, ["labelled", "suppressed", "pool"])
    before = F.coalesce(
        F.sum("pool").over(Window.orderBy("priority_rank").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    room = F.greatest(F.lit(plan.request.daily_target) - before, F.lit(0))
    return full.withColumn("kept", F.least(F.col("pool"), room).cast("long")).select(
        "comms_label", "priority_rank", "labelled", "suppressed", "pool", "kept"
    )


def label_tier_counts(plan: AudiencePlan) -> DataFrame:
    return tier_counts(plan).select("comms_label", "priority_rank", "labelled", "pool", "kept")


def audience_funnel(plan: AudiencePlan) -> DataFrame:
    """Rows left after each stage of the run, plus the pool per label.

    Every stage's own rows are counted.  Those that later stages share are stored
    first, so a lookup that doubles rows shows in the counts.
    """
    plan.labeled = checkpoint_frame(plan.labeled)
    month = labels.monthly_cohort_by_email(plan.tables["monthly_cohorts"], plan.request, plan.rules)
    plan.pool = checkpoint_frame(plan.pool)
    stages = {
        "signals": plan.signals, "eligible": plan.eligible, "labelled": plan.labeled,
        "cohort": checkpoint_frame(plan.labeled.join(month, "email", "left")),
        "suppressed": plan.suppressed, "purchasers": plan.pool, "capped": plan.capped,
    }
    counts = [rows.agg(F.count("*").alias("rows")).select(F.lit(stage).alias("stage"), "rows") for stage, rows in stages.items()]
    pools = plan.pool.groupBy(F.concat(F.lit("pool:"), F.col("comms_label")).alias("stage")).agg(F.count("*").alias("rows"))
    return reduce(DataFrame.unionByName, counts, pools)


def _latest_times(plan: AudiencePlan) -> DataFrame:
    """Per labelled row: latest counted send, delivery and failure, and latest valid purchase."""
    log = plan.tables["message_log"].filter(F.col("customer_id").isNotNull())
    ne = activity.not_exempt(plan.rules)
    msg = log.groupBy(id_text_of(log).alias("customer_id")).agg(
        F.max(F.when(ne, F.col("sent_at"))).alias("last_sent"),
        F.max(F.when(ne, F.col("delivered_at"))).alias("last_delivered"),
        F.max("failed_at").alias("last_failed"),
    )
    buys = selection.last_purchase(plan.tables["order_lines"]).select("customer_id", "last_purchase_at")
    return plan.labeled.join(msg, "customer_id", "left").join(buys, "customer_id", "left")


def suppression_window_sweep(plan: AudiencePlan, event_types=("sent", "delivered", "failed"), days=(1, 3, 7, 14, 30)) -> DataFrame:
    """Pool size for each event type and lookback, in one aggregation over the labelled rows."""
    rows = _latest_times(plan)
    as_of = plan.request.as_of
    purchase_cut = ntz(plan.request.purchase_cutoff)
    buyer = F.col("last_purchase_at") >= purchase_cut
    pairs = []
    for ev in event_types:
        for d in days:
            cut = midnight(as_of, d)
            last = F.col(f"last_{ev}")
            kept = buyer & (last.isNull() | (last < cut))
            pairs.append((f"{ev}|{d}", F.count_if(kept)))
    agg = rows.agg(*[c.alias(n) for n, c in pairs])
    stacked = agg.select(_stack([(n, F.col(f"`{n}`")) for n, _ in pairs], "key", "pool").alias("r")).select("r.*")
    return stacked.select(
        F.split("key", r"\|")[0].alias("event_type"),
        F.split("key", r"\|")[1].cast("int").alias("days"),
        F.col("pool").cast("long"),
    )


def audience_backfill(plan: AudiencePlan, start: _dt.date, end: _dt.date) -> DataFrame:
    """Capped audience size per label for each ``as_of`` day in ``[start, end]`` under the plan's request.

    A row is in day d's pool when its latest counted event is before midnight of
    d minus ``days`` and its latest valid purchase is at or after midnight of d
    minus ``purchase_days``: a contiguous day range per row, exploded over at
    most the backfill's length, then capped per day by tier fill.
    """
    req = plan.request
    ev = req.event_type
    rows = _latest_times(plan)
    if ev == "failed" and req.selected_templates:
        log = plan.tables["message_log"].filter(
            F.col("customer_id").isNotNull() & F.col("template_name").isin(*req.selected_templates)
        )
        sel = log.groupBy(id_text_of(log).alias("customer_id")).agg(F.max("failed_at").alias("_sel_failed"))
        rows = rows.join(sel, "customer_id", "left").withColumn("last_failed", F.col("_sel_failed"))
    last = F.col(f"last_{ev}")
    first_day = F.greatest(F.lit(start), F.coalesce(F.date_add(F.to_date(last), req.days + 1), F.lit(start)))
    last_day = F.least(F.lit(end), F.date_add(F.to_date("last_purchase_at"), req.purchase_days))
    pool_days = rows.filter(F.col("last_purchase_at").isNotNull() & (first_day <= last_day)).select(
        "comms_label", "priority_rank",
        F.explode(F.sequence(first_day, last_day)).alias("as_of"),
    )
    per_day = pool_days.groupBy("as_of", "comms_label", "priority_rank").agg(F.count("*").alias("pool"))
    w = Window.partitionBy("as_of").orderBy("priority_rank").rowsBetween(Window.unboundedPreceding, -1)
    room = F.greatest(F.lit(req.daily_target) - F.coalesce(F.sum("pool").over(w), F.lit(0)), F.lit(0))
    return (
        per_day.withColumn("kept", F.least(F.col("pool"), room).cast("long"))
        .filter(F.col("kept") > 0)
        .select("as_of", "comms_label", "kept")
    )


def signal_coverage(labeled: DataFrame) -> DataFrame:
    """Per label: emails, and how many carry a segment, a recency or a behaviour category."""
    seg = F.col("segment") != "Generic"
    rec, beh = F.col("recency_category").isNotNull(), F.col("behavior_category").isNotNull()
    return labeled.groupBy("comms_label").agg(
        F.count("*").alias("emails"),
        F.count_if(seg).alias("with_segment"),
        F.count_if(rec).alias("with_recency"),
        F.count_if(beh).alias("with_behavior"),
        (F.count_if(seg | rec | beh) / F.count("*")).cast("double").alias("share_any"),
    )


def coupon_mix(plan: AudiencePlan) -> DataFrame:
    """Coupon and bank offer mix over all eligible ids."""
    t, rules = plan.tables, plan.rules
    people = enrich.people_offers(
        enrich.customer_attributes(t["identities"], t["profiles"], t["pets"], t["customer_tags"]), rules
    )
    joined = plan.eligible.select("customer_id").join(people.select("customer_id", "coupon", "bank"), "customer_id", "left")
    return joined.groupBy(F.coalesce("coupon", F.lit(rules.default_coupon)).alias("coupon"), "bank").agg(
        F.count("*").alias("customers")
    )


def campaign_volume(audience: DataFrame) -> DataFrame:
    """Audience rows per campaign, label and coupon."""
    return audience.groupBy("campaign_id", "comms_cohort1", "comms_label", "coupon").agg(F.count("*").alias("rows"))


def audience_missing_contact(audience: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per label: rows without phone, with the default pet name, or without a product link."""
    product_prefix = rules.site_root + "products/"
    return audience.groupBy("comms_label").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("final_phone").isNull()).alias("no_phone"),
        F.count_if(F.col("pet_name") == rules.default_pet_name).alias("default_pet"),
        F.count_if(~F.col("handle").startswith(product_prefix)).alias("generic_link"),
    )


def audience_preview(audience: DataFrame, limit: int = 50, total: int | None = None) -> DataFrame:
    """First ``limit`` audience rows by label rank then email, numbered, with the audience size.

    ``total`` may be passed when the size is already known (the capped count).
    """
    from petreach.schemas import PREVIEW_COLUMNS

    if total is None:
        total = audience.count()
    head = audience.orderBy("priority_rank", "email").limit(limit)
    # At most ``limit`` rows reach this window, so one ordered partition is fine.
    pos = F.row_number().over(Window.orderBy("priority_rank", "email")).cast("int")
    return head.select(pos.alias("position"), *PREVIEW_COLUMNS, F.lit(total).cast("long").alias("total_rows"))


def preview_array(preview: DataFrame) -> tuple[str, int]:
    """The preview's rows as one JSON array, NULLs kept, and the size of the whole audience."""
    from petreach.schemas import PREVIEW_COLUMNS

    rows = F.sort_array(F.collect_list(F.struct("position", F.struct(*PREVIEW_COLUMNS).alias("row"))))
    records = F.to_json(F.transform(rows, lambda r: r["row"]), {"ignoreNullFields": "false"})
    return tuple(preview.agg(records, F.coalesce(F.max("total_rows"), F.lit(0))).collect()[0])


def preview_json(preview: DataFrame) -> DataFrame:
    """Preview rows as JSON records with NULL fields kept."""
    cols = [c for c in preview.columns if c != "total_rows"]
    return preview.select(
        "position", F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("record"), "total_rows"
    )


def customer_profile_wide(plan: AudiencePlan) -> DataFrame:
    """One wide row per identity id: email, eligibility, label, last contact and purchase, offer."""
    t, rules = plan.tables, plan.rules
    ids = plan.identity_map
    # "Eligible" means kept for the id's own (smallest) email, so both keys join.
    kept = plan.eligible.select("customer_id", "email", F.lit(True).alias("eligible"))
    labels = plan.labeled.select("customer_id", "email", "comms_label")
    contact = activity.last_contact(t["message_log"], rules).select("customer_id", "last_sent_at")
    buys = selection.last_purchase(t["order_lines"]).select("customer_id", "last_purchase_at")
    people = enrich.people_offers(
        enrich.customer_attributes(t["identities"], t["profiles"], t["pets"], t["customer_tags"]), rules
    ).select("customer_id", "coupon", "bank", "final_phone")
    out = (
        ids.join(kept, ["customer_id", "email"], "left")
        .join(labels, ["customer_id", "email"], "left")
        .join(contact, "customer_id", "left")
        .join(buys, "customer_id", "left")
        .join(people, "customer_id", "left")
    )
    return out.select(
        "customer_id", "email",
        F.coalesce("eligible", F.lit(False)).alias("eligible"),
        "comms_label", "last_sent_at", "last_purchase_at",
        F.coalesce("coupon", F.lit(rules.default_coupon)).alias("coupon"),
        "bank", "final_phone",
    )


def household_duplicates(audience: DataFrame, clusters: DataFrame) -> DataFrame:
    """Identity clusters (people or households) that receive more than one message today."""
    ids = clusters.select(F.col("customer_id").cast("string").alias("customer_id"), "cluster_id", "cluster_size")
    joined = audience.join(ids, "customer_id", "left")
    return (
        joined.filter(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id", "cluster_size")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("email").alias("emails"),
            F.min("email").alias("first_email"),
        )
        .filter(F.col("rows") > 1)
    )


def stockout_promotions(audience: DataFrame) -> DataFrame:
    """Per label: audience rows that promote a SKU whose candidate stock is zero or negative."""
    inv = F.col("total_inventory")
    return audience.filter(F.col("sku").isNotNull()).groupBy("comms_label").agg(
        F.count("*").alias("with_sku"),
        F.count_if(inv <= 0).alias("out_of_stock"),
        F.count_if(inv.isNull()).alias("unknown_stock"),
    )
