"""Credit for purchases, the contact rule, households and several requests in one run, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from petreach.config import STANDARD_REQUEST
from petreach.operators import cap, enrich, segments, selection
from petreach.operators.affinity import sku_partners
from petreach.operators.timelines import message_purchase_attribution, suppression_breach_audit
from petreach.plans import jobs
from petreach.plans.audience import AudiencePlan
from petreach.schemas import INPUT_SCHEMAS
from petreach.sources.tables import SourceTables

T0 = dt.datetime(2025, 3, 1, 12)
WEEK = dt.timedelta(days=7)
STEP = dt.timedelta(microseconds=1)


def _log(spark, rows):
    return spark.createDataFrame([(i, c, t, at, at, None) for i, c, t, at in rows], INPUT_SCHEMAS["message_log"])


def test_purchases_go_to_the_last_message_of_the_week_before(spark):
    log = _log(spark, [(1, 1, "a", T0), (1, 1, "a", T0), (2, 1, "b", T0), (3, 2, None, T0), (4, 3, "a", T0), (5, None, "a", T0), (6, 4, "c", T0)])
    lines = [
        (1, 10, 1, T0, "Valid", "x", 2),  # at the same moment; the greater message id wins: b
        (2, 11, 1, T0 + WEEK, "Valid", "x", 3), (2, 11, 1, T0 + WEEK, "Valid", "x", 3),  # the last moment: b, once
        (3, 12, 1, T0 + WEEK + STEP, "Valid", "x", 5), (4, 13, 1, T0 - STEP, "Valid", "x", 7),  # too late, too early
        (5, 14, 2, T0 + STEP, "Valid", "x", 1), (6, 15, 3, T0 + STEP, "Returned", "x", 1), (7, 16, None, T0, "Valid", "x", 1),
    ]
    found = message_purchase_attribution(log, spark.createDataFrame(lines, INPUT_SCHEMAS["order_lines"])).collect()
    assert sorted(map(tuple, found), key=str) == sorted([("a", 2, 0, 0, 0), ("b", 1, 1, 2, 5), (None, 1, 1, 1, 1), ("c", 1, 0, 0, 0)], key=str)


def test_messages_within_a_week_of_another_are_breaches(spark):
    midnight = dt.datetime(2025, 3, 1)
    rows = [(1, 1, "a", midnight), (2, 1, "b", midnight + WEEK + dt.timedelta(hours=23)), (3, 2, "a", midnight - STEP), (4, 2, "b", midnight + WEEK), (5, 3, "a", T0), (6, 3, "a", T0)]
    assert sorted(map(tuple, suppression_breach_audit(_log(spark, rows)).collect())) == [("a", 4, 0, 0), ("b", 2, 1, 1)]


def test_a_customer_with_a_tenth_of_the_log(spark):
    rows = [(i, 0 if i % 10 == 0 else i, "a", T0 + i * dt.timedelta(hours=1)) for i in range(1, 4000)]
    assert [tuple(r) for r in suppression_breach_audit(_log(spark, rows)).collect()] == [("a", 3999, 398, 1)]


@pytest.mark.parametrize("few", [1, 10_000])
def test_the_cut_lies_at_the_same_email_however_it_is_searched(spark, monkeypatch, few):
    monkeypatch.setattr(cap, "FEW", few)
    emails = sorted({f"{a}{b}{c}" for a in "aé語" for b in ["", "a", "b", "😀"] for c in ["", "x", "xy"]})
    pool = spark.createDataFrame([(e, 1) for e in emails], "email string, priority_rank int")
    for target in (0, 1, 7, len(emails) - 1, len(emails), len(emails) + 5):
        assert sorted(r.email for r in cap.daily_cap(pool, target).collect()) == emails[:target]


def test_partners_of_large_orders(spark, monkeypatch):
    monkeypatch.setattr("petreach.operators.affinity.BLOCK", 3)
    lines = [(1, f"s{i:02}") for i in range(20)] + [(2, "s00"), (2, "s07"), (3, "alone")]
    found = {r.sku: (r.partner, r.affinity) for r in sku_partners(spark.createDataFrame(lines, "order_id long, sku string")).collect()}
    assert len(found) == 20 and found["s00"] == ("s07", 1.0) and found["s01"] == ("s02", 1.0)


def test_partners_come_from_lines_that_are_read_once(spark):
    lines = [(1, "a"), (1, "b"), (1, "b"), (2, "a"), (2, "b"), (2, "c"), (None, "a"), (None, "d"), (3, "d"), (3, "d")]
    partners = sku_partners(spark.createDataFrame(lines * 2, "order_id long, sku string"))
    plan = partners._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan and "Join" not in plan and plan.count("Exchange") == 1
    assert sorted(map(tuple, partners.collect())) == [("a", "b", 1.0), ("b", "a", 1.0), ("c", "a", 0.5)]
    assert sku_partners(spark.createDataFrame([], "order_id long, sku string")).collect() == []


def test_one_message_for_each_household(spark, small_dir):
    found = jobs.identity_cluster_audience(spark, small_dir).collect()
    pool = {r.email for r in jobs.audience_cap_large_budget(spark, small_dir).collect()}
    assert found and len({r.cluster_id for r in found}) == len({r.email for r in found}) == len(found) < len(pool)
    assert {r.email for r in found} <= pool


def test_a_failed_request_does_not_stop_the_others(spark, small_dir, data_root):
    found = jobs.daily_run_results(spark, small_dir).collect()
    assert [r.status for r in found] == ["done"] * 4 and found[0].row_count == found[1].row_count > 0
    assert found[0].preview.startswith('[{"email":') and found[1].preview is None
    odd = SourceTables(spark, os.path.join(data_root, "odd"))
    assert jobs.run_requests(odd, [("export", STANDARD_REQUEST)]) == [("export", "sent", "error", None, None)]


def test_requests_of_one_run_share_their_stages(spark, small_dir, monkeypatch):
    calls = Counter()

    def counted(module, name):
        original = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *args, **kwargs: calls.update([name]) or original(*args, **kwargs))

    def capped(pool, target, original=cap.daily_cap):
        return original(pool, target) if target != 7 else 1 / 0

    tables = SourceTables(spark, small_dir)
    short, delivered = STANDARD_REQUEST.with_(purchase_days=60), STANDARD_REQUEST.with_(event_type="delivered", days=30, daily_target=20)
    alone = {request: AudiencePlan(tables, request).audience.count() for request in (STANDARD_REQUEST, short, delivered)}
    monkeypatch.setattr(cap, "daily_cap", capped)
    for module, name in ((segments, "collapse_segments"), (selection, "recent_purchasers"), (enrich, "enrich_payload")):
        counted(module, name)
    broken = STANDARD_REQUEST.with_(daily_target=7)
    found = jobs.run_requests(tables, [("preview", STANDARD_REQUEST), ("export", broken), ("export", STANDARD_REQUEST), ("export", delivered)])
    assert calls == {"collapse_segments": 1, "recent_purchasers": 1, "enrich_payload": 1}
    assert [r[2:4] for r in found] == [("done", alone[STANDARD_REQUEST]), ("error", None), ("done", alone[STANDARD_REQUEST]), ("done", alone[delivered])]
    assert [r[2:4] for r in jobs.run_requests(tables, [("export", short), ("export", delivered)])] == [("done", alone[short]), ("done", alone[delivered])]
