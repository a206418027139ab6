"""Writers round-trip values; plans stay on the JVM and never form a cartesian product."""

from __future__ import annotations

import json
import os
import tempfile
from types import SimpleNamespace

import pytest

from petreach.config import STANDARD_REQUEST
from petreach.plans import reports
from petreach.plans.audience import AudiencePlan
from petreach.session import STATE_DIR, state_path
from petreach.sources import sinks
from petreach.sources.tables import SourceTables


def test_csv_round_trip_keeps_quotes_commas_and_padding(spark):
    rows = [("a", ' say "hi", ok '), ("b", ""), ("c", None), ("d", "\ttab")]
    df = spark.createDataFrame(rows, "k STRING, v STRING")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    assert sinks.export_csv(df, path, order=["k"], single_file=True) == 4
    back = spark.read.options(**sinks.CSV_OPTIONS).schema(df.schema).csv(path).orderBy("k").collect()
    assert [r.v for r in back][:2] == [' say "hi", ok ', None] or [r.v for r in back][:2] == [' say "hi", ok ', ""]
    assert back[3].v == "\ttab"


def test_history_partition_is_replaced_on_rerun(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="hist-"), "h")
    import datetime as dt

    day1 = spark.createDataFrame([(dt.date(2025, 6, 29), "x")], "as_of DATE, email STRING")
    day2 = spark.createDataFrame([(dt.date(2025, 6, 30), "y"), (dt.date(2025, 6, 30), "z")], "as_of DATE, email STRING")
    sinks.append_history(day1, path)
    sinks.append_history(day2, path)
    sinks.append_history(day2, path)
    got = sorted((str(r.as_of), r.email) for r in spark.read.parquet(path).collect())
    assert got == [("2025-06-29", "x"), ("2025-06-30", "y"), ("2025-06-30", "z")]


def test_preview_json_keeps_nulls(spark, small_dir):
    plan = AudiencePlan(SourceTables(spark, small_dir), STANDARD_REQUEST)
    preview = reports.audience_preview(plan.audience)
    rows = reports.preview_json(preview).orderBy("position").collect()
    assert 0 < len(rows) <= 50
    first = json.loads(rows[0].record)
    assert set(first) == {"position", "email", "customer_id", "pet_name", "final_phone", "comms_label",
                          "comms_cohort", "product_name"}
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_flagship_plan_has_no_python_or_cartesian_nodes(spark, small_dir):
    plan = AudiencePlan(SourceTables(spark, small_dir), STANDARD_REQUEST)
    text = plan.final()._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
    labeled = plan.labeled._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in labeled and "BatchEvalPython" not in labeled


def test_scan_reads_only_needed_columns(spark, small_dir):
    from petreach.operators.selection import recent_purchasers

    t = SourceTables(spark, small_dir)
    plan = recent_purchasers(t.order_lines, STANDARD_REQUEST)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(line_item_status), IsNotNull(customer_id), IsNotNull(created_at), EqualTo(line_item_status,Valid)" in plan or "EqualTo(line_item_status,Valid)" in plan
    assert "quantity" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_warehouse_read_retries_with_defaults(spark, small_dir):
    from petreach.sources.tables import run_with_read_retry

    calls = []

    def action(df):
        calls.append(df)
        if len(calls) == 1:
            raise RuntimeError("simulated failed bulk read")
        return df.count()

    n = run_with_read_retry(spark, os.path.join(small_dir, "category_signals.parquet"), "category_signals", action,
                            settings={"spark.sql.parquet.columnarReaderBatchSize": "77"})
    assert n > 0 and len(calls) == 2


def test_history_job_reruns_leave_one_copy(spark, small_dir, tmp_path):
    from petreach.plans import jobs

    spark.conf.set(STATE_DIR, str(tmp_path))
    try:
        first = jobs.audience_history_append(spark, small_dir).count()
        again = jobs.audience_history_append(spark, small_dir)
        assert again.count() == first > 0
        assert again.groupBy("email").count().filter("count > 1").count() == 0
    finally:
        spark.conf.unset(STATE_DIR)


def test_a_cluster_without_a_state_folder_is_refused():
    cluster = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master="spark://somewhere:7077"))
    with pytest.raises(RuntimeError, match="petreach.state.dir"):
        state_path(cluster, "history")


#: Jobs that keep something from run to run.
LASTING = [
    "audience_history_append",
    "contact_state_merge",
    "failed_templates_stream",
    "hourly_send_volume_closed",
    "hourly_send_volume_stream",
    "last_contact_stream",
    "last_purchase_stream",
    "message_log_dedup_stream",
]


@pytest.mark.parametrize("name", LASTING)
def test_lasting_jobs_need_only_the_shared_folder_on_a_cluster(spark, small_dir, monkeypatch, caplog, name):
    from petreach.plans import jobs
    from petreach.streaming import jobs as stream_jobs

    monkeypatch.setattr(spark.sparkContext, "master", "spark://somewhere:7077")
    run = getattr(jobs, name, None) or getattr(stream_jobs, name)
    assert run(spark, small_dir).count() > 0
    assert STATE_DIR in caplog.text
