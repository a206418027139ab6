"""Exports, checks and reports on inputs that hold nothing bad, or values out of the ordinary."""

from __future__ import annotations

import datetime as dt

from petreach.operators.activity import cohort_transitions
from petreach.operators.ingest import quarantine
from petreach.sources.sinks import export_csv


def test_a_value_with_a_line_break_is_one_row(spark, tmp_path):
    rows = spark.createDataFrame([("a\nb", 1), ("c", 2)], "name string, n int")
    assert export_csv(rows, str(tmp_path / "one"), order=["n"], single_file=True) == 2
    assert export_csv(rows, str(tmp_path / "many"), order=["n"]) == 2
    back = spark.read.option("header", True).option("multiLine", True).csv(str(tmp_path / "one"))
    assert sorted(r.name for r in back.collect()) == ["a\nb", "c"]


def test_an_impossible_month_has_no_next_one(spark):
    rows = [("a@x", "New", "202599"), ("a@x", "New", "202504"), ("a@x", "Old", "202505")]
    found = cohort_transitions(spark.createDataFrame(rows, "email string, cohort string, month string")).collect()
    assert [tuple(r) for r in found] == [("202504", "New", "Old", 1)]


def test_a_table_without_bad_rows_has_no_counts(spark, tmp_path):
    tables = {"products": spark.createDataFrame([(1, "Ball", "ball")], "product_id long, title string, handle string")}
    assert quarantine(tables, ["products"], str(tmp_path), dt.date(2025, 6, 30)).collect() == []


def test_a_failed_tuned_read_is_repeated_with_default_settings(spark, small_dir):
    from petreach.sources.tables import run_with_read_retry

    setting, seen = "spark.sql.parquet.columnarReaderBatchSize", []

    def action(df):
        seen.append(df.sparkSession.conf.get(setting))
        if len(seen) == 1:
            raise RuntimeError("made up: the first read fails")
        return df.count()

    assert run_with_read_retry(spark, f"{small_dir}/category_signals.parquet", "category_signals", action, settings={setting: "77"}) > 0
    assert seen[0] == "77" and seen[1] == spark.conf.get(setting) != "77"
