"""Properties of the daily selection over the test tables under varied requests."""

from __future__ import annotations

import pytest

from petreach.config import STANDARD_REQUEST
from petreach.plans.audience import AudiencePlan
from petreach.schemas import INPUT_SCHEMAS
from petreach.sources.tables import FrameTables, SourceTables


def _emails(df):
    return {r.email for r in df.select("email").collect()}


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return SourceTables(spark, small_dir)


def test_longer_lookback_never_adds_survivors(tables):
    pools = [_emails(AudiencePlan(tables, STANDARD_REQUEST.with_(days=d)).suppressed) for d in (1, 7, 30, 365)]
    for shorter, longer in zip(pools, pools[1:]):
        assert longer <= shorter


def test_longer_purchase_window_never_removes_survivors(tables):
    pools = [_emails(AudiencePlan(tables, STANDARD_REQUEST.with_(purchase_days=d)).pool) for d in (30, 365, 3650)]
    for shorter, longer in zip(pools, pools[1:]):
        assert shorter <= longer


@pytest.mark.parametrize("target", [1, 10, 45, 1000])
def test_cap_size_uniqueness_and_tier_order(tables, target):
    plan = AudiencePlan(tables, STANDARD_REQUEST.with_(daily_target=target))
    pool = plan.pool.collect()
    capped = plan.capped.collect()
    assert len(capped) == min(target, len(pool))
    assert len({r.email for r in capped}) == len(capped)
    worst_kept = max((r.priority_rank for r in capped), default=0)
    left_out = [r for r in pool if r.email not in {c.email for c in capped}]
    assert all(r.priority_rank >= worst_kept for r in left_out)
    cut = [r.email for r in capped if r.priority_rank == worst_kept]
    assert all(e > max(cut) for e in (r.email for r in left_out if r.priority_rank == worst_kept))


def test_repartitioned_inputs_change_nothing(spark, tables):
    frames = {n: tables[n].repartition(5) for n in INPUT_SCHEMAS}
    a = AudiencePlan(tables, STANDARD_REQUEST).final().collect()
    b = AudiencePlan(FrameTables(spark, frames), STANDARD_REQUEST).final().collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


@pytest.mark.parametrize("target", [7, 60, 100000])
def test_cap_equals_sort_and_limit(spark, tables, target):
    from petreach.operators import cap

    pool = AudiencePlan(tables, STANDARD_REQUEST).pool
    top_k = pool.filter("priority_rank IS NOT NULL").orderBy("priority_rank", "email").limit(target).collect()
    distributed = cap.daily_cap(pool, target).collect()
    assert sorted(tuple(r) for r in top_k) == sorted(tuple(r) for r in distributed)
