"""Sketch-based summaries stay within their stated error of the exact answers."""

from __future__ import annotations

import os

from petreach.plans import jobs
from petreach.plans.oracle_sql import EXCLUDED, NORM_EMAIL
from tests.helpers import duck_rows


def _close(a, b, rel):
    return abs(a - b) <= rel * max(abs(b), 1e-9)


def test_distinct_emails(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.source: (r.distinct_emails, r.rows) for r in jobs.approx_distinct_emails(spark, folder).collect()}
    for t in ("identities", "segment_candidates", "monthly_cohorts"):
        _, [(exact, rows)] = duck_rows(folder, f"SELECT count(DISTINCT {NORM_EMAIL('email')}), count(*) FROM {t}")
        assert got[t][1] == rows
        assert _close(got[t][0], exact, 0.03)


def test_reach_by_template(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.template_name: (r.reach, r.messages) for r in jobs.approx_reach_by_template(spark, folder).collect()}
    _, exact = duck_rows(folder, "SELECT template_name, count(DISTINCT customer_id), count(*) FROM message_log "
                                 "GROUP BY 1 HAVING count(customer_id) > 0")
    assert set(got) == {t for t, _, _ in exact}
    for t, reach, messages in exact:
        assert got[t][1] == messages
        assert _close(got[t][0], reach, 0.05)


def test_score_quantiles_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = jobs.approx_score_quantiles(spark, folder).collect()
    for r in got:
        col = f"{r.kind}_score"
        _, [(n, below50, upto50, below90, upto90)] = duck_rows(
            folder,
            f"SELECT count(*), count(*) FILTER (WHERE {col} < {r.p50}), count(*) FILTER (WHERE {col} <= {r.p50}), "
            f"count(*) FILTER (WHERE {col} < {r.p90}), count(*) FILTER (WHERE {col} <= {r.p90}) "
            f"FROM category_signals WHERE ah_category = '{r.ah_category.replace(chr(39), chr(39) * 2)}' "
            f"AND ah_category NOT IN {EXCLUDED} AND {col} IS NOT NULL AND NOT isnan({col})",
        )
        assert n == r.n
        tol = 0.01 * n + 1
        assert below50 - tol <= 0.5 * n <= upto50 + tol
        assert below90 - tol <= 0.9 * n <= upto90 + tol


def test_delivery_latency_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.template_name: r for r in jobs.approx_delivery_latency(spark, folder).collect()}
    _, exact = duck_rows(folder, "SELECT template_name, count(DISTINCT message_id), "
                                 "quantile_disc((epoch_us(delivered_at) - epoch_us(sent_at)) / 1e6, [0.49, 0.51, 0.94, 0.96]) "
                                 "FROM message_log WHERE delivered_at IS NOT NULL AND delivered_at >= sent_at GROUP BY 1")
    assert set(got) == {t for t, _, _ in exact}
    for t, n, (low, high, low95, high95) in exact:
        assert got[t].delivered == n
        assert low <= got[t].p50 <= high and low95 <= got[t].p95 <= high95
