"""Edge cases of the rules, on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from petreach.config import AudienceRequest, STANDARD_REQUEST
from petreach.functions import offers
from petreach.functions.ids import customer_id_text
from petreach.functions.text import normalize_email, normalize_segment
from petreach.operators import cap, enrich, labels, segments, selection, signals
from petreach.plans.audience import AudiencePlan
from petreach.schemas import AUDIENCE_COLUMNS, INPUT_SCHEMAS
from petreach.sources.tables import FrameTables
from pyspark.sql import types as T


def _df(spark, name, rows):
    return spark.createDataFrame(rows, INPUT_SCHEMAS[name])


def test_normalize_email(spark):
    df = spark.createDataFrame([(" A@X.com\t",), ("  ",), (None,), (" Ünï@X.COM\n",)], "e STRING")
    got = [r[0] for r in df.select(normalize_email("e")).collect()]
    assert got == ["a@x.com", "", None, "ünï@x.com"]


def test_double_ids(spark):
    rows = [(12345678.0,), (1.5,), (6000000012345.0,), (float("nan"),), (None,), (1e20,), (1.5e-7,), (-2.5,),
            (float("inf"),), (-0.0,), (123456789.125,)]
    df = spark.createDataFrame(rows, "d DOUBLE")
    got = [r[0] for r in df.select(customer_id_text("d", T.DoubleType())).collect()]
    assert got == ["12345678", "1.5", "6000000012345", None, None, "100000000000000000000", "0.00000015", "-2.5",
                   None, "0", "123456789.125"]


def test_text_ids(spark):
    df = spark.createDataFrame([(" 007.0 ",), ("1.00",), ("ab.0",)], "s STRING")
    got = [r[0] for r in df.select(customer_id_text("s", T.StringType())).collect()]
    assert got == ["007", "1.00", "ab.0"]


def test_segment_spellings(spark):
    df = spark.createDataFrame([(" PRICE_DROP_SKU ",), ("abandoned_product",), ("affinity product",), (None,)], "s STRING")
    got = [r[0] for r in df.select(normalize_segment("s")).collect()]
    assert got == ["Price Drop Sku", "Abandoned Product", "Affinity Product", None]


def test_collapse_prefers_rank_then_stock_then_sku(spark):
    rows = [("x@y", "major_sku", "A", 99), ("x@y", "abandoned_product", "B", 1),
            ("X@y ", "abandoned_product", "C", 5), ("x@y", "abandoned_product", "D", None)]
    out = segments.collapse_segments(_df(spark, "segment_candidates", rows)).collect()
    assert [(r.email, r.segment, r.sku, r.total_inventory) for r in out] == [("x@y", "Abandoned Product", "C", 5)]


def test_unknown_segment_aborts_only_with_email(spark):
    bad = _df(spark, "segment_candidates", [("a@b", "generic", "S", 1)])
    with pytest.raises(Exception, match="unknown segment"):
        segments.collapse_segments(bad).collect()
    ok = _df(spark, "segment_candidates", [(None, "generic", "S", 1), ("a@b", "major_sku", "S", 1)])
    assert segments.collapse_segments(ok).count() == 1


def test_top_category_excludes_and_keeps_negative(spark):
    rows = [(1.0, "OTHERS", 9.0, None), (1.0, None, 8.0, None), (1.0, "TOYS", -1.0, None),
            (2.0, "B", 3.0, None), (2.0, "A", 3.0, None), (3.0, "A", float("nan"), None)]
    out = signals.top_recency_category(_df(spark, "category_signals", rows)).collect()
    assert sorted((r.customer_id, r.ah_category, r.recency_score) for r in out) == [("1", "TOYS", -1.0), ("2", "A", 3.0)]


def test_signals_pool_over_shared_email_and_suppress_only_kept_id(spark):
    ident = _df(spark, "identities", [(1, "s@x", None, None, None), (2, "S@x", None, None, None)])
    prof = _df(spark, "profiles", [(1, dt.date(2020, 1, 1), None), (2, None, None)])
    sig = _df(spark, "category_signals", [(2.0, "TOYS", 5.0, None), (1.0, "TREATS", 1.0, None)])
    log = _df(spark, "message_log", [(1, 2, "promo", dt.datetime(2025, 6, 29), None, None)])
    tables = FrameTables(spark, {
        "identities": ident, "profiles": prof, "category_signals": sig, "message_log": log,
        "segment_candidates": _df(spark, "segment_candidates", []),
    })
    plan = AudiencePlan(tables, STANDARD_REQUEST)
    row = plan.suppressed.collect()
    assert [(r.customer_id, r.recency_category, r.comms_label) for r in row] == [("1", "TOYS", "Recency")]


def test_exempt_and_null_templates(spark):
    log = _df(spark, "message_log", [
        (1, 1, "journey_cart", dt.datetime(2025, 6, 29), None, None),
        (2, 2, "journey_cart", dt.datetime(2025, 6, 29), None, None),
        (3, 2, "Journey_Cart", dt.datetime(2025, 6, 29), None, None),
        (4, 3, None, dt.datetime(2025, 6, 29), None, None),
    ])
    got = sorted(r.customer_id for r in selection.contacted_customers(log, STANDARD_REQUEST).collect())
    assert got == ["2", "3"]


def test_failed_mode_selection(spark):
    log = _df(spark, "message_log", [
        (1, 1, "journey_cart", dt.datetime(2025, 6, 1), None, dt.datetime(2025, 6, 29)),
        (2, 2, "promo_a", dt.datetime(2025, 6, 1), None, dt.datetime(2025, 6, 29)),
    ])
    none = STANDARD_REQUEST.with_(event_type="failed")
    assert sorted(r.customer_id for r in selection.failed_contact_customers(log, none).collect()) == ["1", "2"]
    sel = none.with_(selected_templates=("promo_a",))
    assert [r.customer_id for r in selection.failed_contact_customers(log, sel).collect()] == ["2"]


def test_cutoffs_are_inclusive_and_open_ended(spark):
    cutoff = dt.datetime(2025, 6, 23)
    log = _df(spark, "message_log", [
        (1, 1, "p", cutoff, None, None),
        (2, 2, "p", cutoff - dt.timedelta(microseconds=1), None, None),
        (3, 3, "p", dt.datetime(2025, 7, 3), None, None),
    ])
    assert sorted(r.customer_id for r in selection.contacted_customers(log, STANDARD_REQUEST).collect()) == ["1", "3"]
    lines = _df(spark, "order_lines", [
        (1, 1, 1, dt.datetime(2024, 6, 30), "Valid", "s", 1),
        (2, 1, 2, dt.datetime(2024, 6, 29, 23, 59, 59, 999999), "Valid", "s", 1),
        (3, 1, 3, dt.datetime(2025, 6, 29), "Returned", "s", 1),
        (4, 1, 4, dt.datetime(2025, 6, 29), "valid", "s", 1),
    ])
    assert [r.customer_id for r in selection.recent_purchasers(lines, STANDARD_REQUEST).collect()] == ["1"]


@pytest.mark.parametrize("target,expected", [(1, [1, 0, 0]), (4, [2, 2, 0]), (99, [2, 3, 4])])
def test_cap_fills_tiers_in_order(spark, target, expected):
    rows = [(f"c{r}{i}", f"e{r}{i}@x", r) for r, n in ((1, 2), (3, 3), (8, 4)) for i in range(n)]
    rows.append(("cz", "z@x", None))
    pool = spark.createDataFrame(rows, "customer_id STRING, email STRING, priority_rank INT").repartition(3)
    out = cap.daily_cap(pool, target).collect()
    counts = [sum(1 for r in out if r.priority_rank == k) for k in (1, 3, 8)]
    assert counts == expected
    kept8 = sorted(r.email for r in out if r.priority_rank == 8)
    assert kept8 == sorted(e for _, e, r in rows if r == 8)[: expected[2]]


def test_coupon_and_bank_rules(spark):
    df = spark.createDataFrame(
        [("Order_Count:12", "HDFC,ICIC"), ("Order_Count:2, LOD:90Days", "hdfc"),
         ("Order_Count:3, LOD:90Days", None), (None, "UTIB0001"), ("order_count:2", "OTHER")],
        "tags STRING, issuer STRING",
    )
    got = df.select(offers.coupon_from_tags("tags").alias("c"), offers.bank_from_issuer("issuer").alias("b")).collect()
    assert [(r.c, r.b) for r in got] == [
        ("STSECOND", "ICIC"), ("STTHIRD", None), ("MISSEDYOU", None), ("SAVE100", "UTIB"), ("SAVE100", None)
    ]


def test_campaign_and_landing_url(spark):
    df = spark.createDataFrame([("Wet Food", None), ("UNLISTED", None), ("DRY FOOD", None), ("Generic", " h-1 "),
                                ("Recency", "")], "cohort STRING, handle STRING")
    got = df.select(offers.campaign_key("cohort").alias("k"), offers.landing_url("handle", "cohort").alias("u")).collect()
    assert [(r.k, r.u) for r in got] == [
        ("gen", "https://shop.example/collections/wet-food"),
        ("gen", "https://shop.example/"),
        ("dry_food", "https://shop.example/collections/dry-food"),
        ("gen", "https://shop.example/products/h-1"),
        ("gen", "https://shop.example/products/"),
    ]


def test_contact_bundle_one_row_per_id(spark):
    ident = _df(spark, "identities", [(1, "a@x", "999 1", "", "same_day"), (1, "a@x", "999 0", None, "next_day"),
                                      (2, "b@x", None, None, None)])
    prof = _df(spark, "profiles", [(1, None, "HDFC,ICIC"), (1, None, "ZZZ")])
    pets = _df(spark, "pets", [(1, 1, "Rex"), (1, 1, "Ace"), (2, 2, "Other")])
    out = {r.customer_id: r for r in enrich.contact_bundle(ident, prof, pets).collect()}
    assert len(out) == 2
    assert (out["1"].final_phone, out["1"].pet_name, out["1"].bank, out["1"].copy_3) == ("", "Ace", "ICIC", "in same day")
    assert (out["2"].final_phone, out["2"].pet_name, out["2"].bank, out["2"].copy_3) == (None, "your pet", None, "at your doorstep")


def test_everyone_suppressed_gives_empty_full_schema(spark, small_dir):
    from petreach.sources.tables import SourceTables

    base = SourceTables(spark, small_dir)
    log = base.identities.select(
        F.monotonically_increasing_id().alias("message_id"), "customer_id", F.lit("promo").alias("template_name"),
        F.lit(dt.datetime(2025, 6, 29)).cast("timestamp_ntz").alias("sent_at"),
        F.lit(None).cast("timestamp_ntz").alias("delivered_at"), F.lit(None).cast("timestamp_ntz").alias("failed_at"),
    )
    frames = {n: base[n] for n in INPUT_SCHEMAS}
    frames["message_log"] = log
    out = AudiencePlan(FrameTables(spark, frames), STANDARD_REQUEST).final()
    assert out.columns == list(AUDIENCE_COLUMNS)
    assert out.count() == 0


def test_request_bounds():
    with pytest.raises(ValueError):
        AudienceRequest(as_of=dt.date(2025, 6, 30), days=0)
    with pytest.raises(ValueError):
        AudienceRequest(as_of=dt.date(2025, 6, 30), purchase_days=4000)
    with pytest.raises(ValueError):
        AudienceRequest(as_of=dt.date(2025, 6, 30), daily_target=0)
    with pytest.raises(ValueError):
        AudienceRequest(as_of=dt.date(2025, 6, 30), event_type="opened")


def test_monthly_cohort_collapses_case_variants(spark):
    rows = [("A@x", "P", "202506"), ("a@x ", "Q", "202506"), ("b@x", "R", "202505"), ("c@x", None, "202506"),
            ("d@x", "S", "2025-06")]
    out = labels.monthly_cohort_by_email(_df(spark, "monthly_cohorts", rows), STANDARD_REQUEST).collect()
    assert sorted((r.email, r.customer_cohort) for r in out) == [("a@x", "P"), ("c@x", "BF")]


def test_household_duplicates_found_through_shared_phone(spark):
    from petreach.operators.clusters import identity_clusters
    from petreach.plans import reports

    # Made-up customers: 1 and 2 have different addresses but one phone; 3 stands alone.
    ident = _df(spark, "identities", [(1, "a@x", "999 12345 67890", None, None),
                                      (2, "b@x", "+999-1234567890", None, None),
                                      (3, "c@x", "999 00000 00000", None, None)])
    prof = _df(spark, "profiles", [(i, dt.date(2020, 1, 1), None) for i in (1, 2, 3)])
    lines = _df(spark, "order_lines", [(i, i, i, dt.datetime(2025, 6, 1), "Valid", "s", 1) for i in (1, 2, 3)])
    frames = {n: spark.createDataFrame([], INPUT_SCHEMAS[n]) for n in INPUT_SCHEMAS}
    frames.update({"identities": ident, "profiles": prof, "order_lines": lines})
    plan = AudiencePlan(FrameTables(spark, frames), STANDARD_REQUEST)
    out = reports.household_duplicates(plan.audience, identity_clusters(ident)).collect()
    assert [(r.cluster_id, r.cluster_size, r.rows, r.emails, r.first_email) for r in out] == [(1, 2, 2, 2, "a@x")]


def test_cutoffs_do_not_move_with_the_session_zone(spark, small_dir):
    from petreach.plans import jobs
    from petreach.streaming import jobs as stream_jobs

    base = sorted(tuple(r) for r in jobs.contacted_customers(spark, small_dir).collect())
    hours = stream_jobs.hourly_send_volume_stream
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = sorted(tuple(r) for r in jobs.contacted_customers(spark, small_dir).collect())
        schema = dict(hours(spark, small_dir).dtypes)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert shifted == base
    assert schema["window_start"] == "timestamp_ntz"


def test_preview_counts_the_capped_audience_and_shows_fifty(spark, data_root):
    import os

    from petreach.sources.tables import SourceTables

    plan = AudiencePlan(SourceTables(spark, os.path.join(data_root, "sf0.01")), STANDARD_REQUEST.with_(daily_target=60))
    assert plan.pool.count() > 60
    rows = plan.preview().orderBy("position").collect()
    assert len(rows) == 50 and {r.total_rows for r in rows} == {60}
    full = plan.final().limit(50).collect()
    assert [r.email for r in rows] == [r.email for r in full]


def test_strict_checks_fail_only_on_violations(spark):
    from petreach.operators import checks

    cands = _df(spark, "segment_candidates", [(None, "winback_test", "S", 1), ("a@x", "major_sku", "S", 1)])
    assert checks.check_segment_domain(cands, strict_mode=True).count() == 1
    bad = _df(spark, "segment_candidates", [("a@x", "winback_test", "S", 1)])
    with pytest.raises(checks.CheckFailed):
        checks.check_segment_domain(bad, strict_mode=True)
    aud = spark.createDataFrame([("a",), ("b",)], "email STRING")
    assert checks.check_row_cap(aud, 2, strict_mode=True).collect()[0].over is False
    with pytest.raises(checks.CheckFailed):
        checks.check_row_cap(aud, 1, strict_mode=True)
    dup = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "email STRING")
    with pytest.raises(checks.CheckFailed):
        checks.check_unique({"r": dup}, "email", "relation", "email", strict_mode=True)


def test_rows_without_a_sku_spread_and_find_no_product(spark):
    from petreach.operators.enrich import with_product

    rows = spark.createDataFrame([("a@x", None), ("b@x", None), ("c@x", "s1"), ("d@x", "s2")], "email STRING, sku STRING")
    products = spark.createDataFrame([("s1", "Bowl"), (None, "Nothing")], "sku STRING, title STRING")
    found = {r.email: (r.sku, r.title) for r in with_product(rows, products).collect()}
    assert found == {"a@x": (None, None), "b@x": (None, None), "c@x": ("s1", "Bowl"), "d@x": ("s2", None)}


def test_funnel_and_row_cap_show_a_lookup_that_doubles_rows(spark, small_dir, monkeypatch):
    from petreach.operators import labels
    from petreach.plans import jobs

    once = labels.monthly_cohort_by_email

    def doubled(*args):
        months = once(*args)
        return months.unionByName(months)

    honest = {r.stage: r.rows for r in jobs.audience_funnel(spark, small_dir).collect()}
    monkeypatch.setattr(labels, "monthly_cohort_by_email", doubled)
    funnel = {r.stage: r.rows for r in jobs.audience_funnel(spark, small_dir).collect()}
    assert honest["cohort"] == honest["labelled"] == funnel["labelled"] < funnel["cohort"]
