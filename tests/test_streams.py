"""Streams equal batch results whatever the order of files, across replays and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from petreach.operators.activity import last_contact
from petreach.operators.selection import last_purchase
from petreach.schemas import INPUT_SCHEMAS
from petreach.session import STATE_DIR
from petreach.streaming import jobs as sj
from petreach.streaming import merge
from petreach.streaming.state_table import read_state, upsert


def _files_newest_first(spark, small_dir, name, parts, tmp_path) -> tuple[str, object]:
    """The table as files in reverse order of time; each repeats a few rows of the one before."""
    key, time = sj.STREAM_KEYS[name]
    table = spark.read.schema(INPUT_SCHEMAS[name]).parquet(os.path.join(small_dir, f"{name}.parquet"))
    rows = table.toArrow().sort_by([(time, "descending"), (key, "ascending")])
    import pyarrow.parquet as pq

    size = -(-len(rows) // parts)
    os.makedirs(tmp_path / name)
    for i in range(parts):
        path = str(tmp_path / name / f"{i:03d}.parquet")
        pq.write_table(rows.slice(max(0, i * size - 20), size + 20), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(tmp_path / name), table


def _rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_last_contact_keeps_late_rows_and_restarts(spark, small_dir, tmp_path):
    source, log = _files_newest_first(spark, small_dir, "message_log", 3, tmp_path)
    columns = ["customer_id", "last_sent_at", "messages"]
    for _ in range(2):
        state = sj.run_state_job(spark, source, "message_log", sj.last_contact_state, ["customer_id"], str(tmp_path / "out"), 1)
        assert _rows(state, columns) == _rows(last_contact(log), columns)


def test_last_purchase_and_failed_templates_equal_batch_results(spark, small_dir, tmp_path):
    source, lines = _files_newest_first(spark, small_dir, "order_lines", 2, tmp_path)
    state = sj.run_state_job(spark, source, "order_lines", sj.last_purchase_state, ["customer_id"], str(tmp_path / "a"), 1)
    valid = lines.filter("line_item_status = 'Valid' AND customer_id IS NOT NULL")
    assert _rows(state, ["customer_id", "last_purchase_at"]) == _rows(last_purchase(lines), ["customer_id", "last_purchase_at"])
    assert state.agg(F.sum("valid_lines")).first()[0] == valid.select("line_id").distinct().count()

    source, log = _files_newest_first(spark, small_dir, "message_log", 2, tmp_path)
    state = sj.run_state_job(spark, source, "message_log", sj.failed_template_state, ["template_name"], str(tmp_path / "b"), 1)
    log.createOrReplaceTempView("failing_log")
    expected = spark.sql("""SELECT template_name, min(failed_at), max(failed_at), count(DISTINCT message_id) FROM failing_log
        WHERE failed_at IS NOT NULL AND trim(template_name) <> '' GROUP BY template_name""")
    assert _rows(state, state.columns) == _rows(expected, expected.columns)


def test_hourly_volume_equals_batch_result_and_emits_hours_once(spark, small_dir, tmp_path):
    source, log = _files_newest_first(spark, small_dir, "message_log", 3, tmp_path)
    live = sj.run_hourly_job(spark, source, str(tmp_path / "out"), 1)
    log.createOrReplaceTempView("hourly_log")
    expected = spark.sql("""SELECT date_trunc('hour', sent_at), count(DISTINCT message_id), count(DISTINCT customer_id),
        count(DISTINCT CASE WHEN failed_at IS NOT NULL THEN message_id END) FROM hourly_log GROUP BY 1""")
    assert [tuple(map(str, r)) for r in _rows(live, live.columns)] == [tuple(map(str, r)) for r in _rows(expected, expected.columns)]
    closed = spark.read.parquet(str(tmp_path / "out" / "closed"))
    assert closed.count() == closed.select("window_start").distinct().count() > 0


def test_a_failure_between_landing_and_state_is_repaired(spark, small_dir, tmp_path, monkeypatch):
    source, log = _files_newest_first(spark, small_dir, "message_log", 2, tmp_path)
    whole = sj.upsert

    def broken(changes, table, keys, batch_id):
        if batch_id == 1:
            raise RuntimeError("made up: the job ends here")
        whole(changes, table, keys, batch_id)

    args = (spark, source, "message_log", sj.last_contact_state, ["customer_id"], str(tmp_path / "out"), 1)
    monkeypatch.setattr(sj, "upsert", broken)
    with pytest.raises(Exception, match="made up"):
        sj.run_state_job(*args)
    monkeypatch.setattr(sj, "upsert", whole)
    columns = ["customer_id", "last_sent_at", "messages"]
    assert _rows(sj.run_state_job(*args), columns) == _rows(last_contact(log), columns)


def test_landed_log_has_each_message_once_and_resumes(spark, small_dir, tmp_path):
    source, log = _files_newest_first(spark, small_dir, "message_log", 2, tmp_path)
    for _ in range(2):
        landed = sj.land_messages(spark, source, str(tmp_path / "out"), 1)
        assert _rows(landed, landed.columns) == _rows(log.distinct(), landed.columns)


def test_state_survives_replays_and_folding(spark, tmp_path):
    table, keys = str(tmp_path / "t"), ["customer_id"]
    for batch_id in (0, 1, 2, 2, 3, 4, 4, 5):
        changes = spark.createDataFrame([("a", 1), (f"c{batch_id}", 10)], "customer_id STRING, messages LONG")
        upsert(changes, table, keys, batch_id, fold_every=2)
    state = dict(map(tuple, read_state(spark, table, changes.schema, keys).collect()))
    assert state == {"a": 6} | {f"c{i}": 10 for i in range(6)}


def test_contact_state_counts_late_rows_once(spark, tmp_path):
    noon = dt.datetime(2025, 6, 1, 12)
    log = spark.createDataFrame([(1, 7, "t", noon, None, None), (2, 7, "t", noon, noon, None), (2, 7, "t", noon, noon, None), (3, 8, "t", noon + dt.timedelta(1), None, noon)], INPUT_SCHEMAS["message_log"])
    target = str(tmp_path / "state")
    merge.merge_days(log.filter("message_id > 1"), target)
    for days in (None, [noon.date()], None):
        merge.merge_days(log, target, days)
    assert merge.merged_days(spark, target) == [dt.date(2025, 6, 1), dt.date(2025, 6, 2)]
    assert _rows(merge.read_state(spark, target), ["customer_id", "messages", "last_delivered_at"]) == [("7", 2, noon), ("8", 1, None)]


def test_configured_state_folder_lets_a_job_resume(spark, small_dir, tmp_path):
    spark.conf.set(STATE_DIR, str(tmp_path))
    try:
        first = sj.last_contact_stream(spark, small_dir).count()
        assert sj.last_contact_stream(spark, small_dir).count() == first > 0
        assert len(os.listdir(tmp_path / "last_contact")) == 1
    finally:
        spark.conf.unset(STATE_DIR)


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01"])
def test_closed_hours_after_a_stop_at_each_delivery(spark, data_root, tmp_path, folder_name):
    import duckdb

    folder = os.path.join(data_root, folder_name)
    paths = [os.path.join(folder, f"message_feed_{i}.parquet") for i in range(1, 5)]
    con = duckdb.connect()
    for i, path in enumerate(paths, 1):
        con.execute(f"CREATE VIEW message_feed_{i} AS SELECT * FROM read_parquet('{path}')")
    expected = con.execute(sj.HOURLY_SEND_VOLUME_CLOSED_SQL).fetchall()
    for upto in (1, 2, 2, 3, 4):
        found = sj.run_deliveries_job(spark, paths[:upto], str(tmp_path / "out")).collect()
        assert sorted(map(tuple, found)) == sorted(r for r in expected if r[4] <= upto)
    assert expected
