"""Ingest validation: count and quarantine the rows that break a type or domain rule.

Good rows are never rewritten; each rule's offending rows are copied to a
quarantine folder per table, partitioned by rule, and the counts are read
back from what was written.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petreach.functions.text import normalize_email
from petreach.functions.times import ntz

VALID_STATUSES = ("Valid", "Returned", "Cancelled", "Refunded")

# Tables whose rows sharing this key are exact copies: repeats are found by the key alone.
COPY_KEYS = {"message_log": ["message_id"], "order_lines": ["line_id"]}


def _null_id(df: DataFrame) -> Column:
    c = df["customer_id"]
    if dict(df.dtypes)["customer_id"] in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def row_rules(name: str, df: DataFrame, end_of_day: _dt.datetime) -> dict[str, Column]:
    """Row-level rules that apply to one table, as boolean columns."""
    rules: dict[str, Column] = {}
    cols = set(df.columns)
    if "customer_id" in cols:
        rules["null_key"] = _null_id(df)
    elif "email" in cols:
        rules["null_key"] = F.col("email").isNull()
    if "email" in cols:
        rules["blank_email"] = normalize_email("email") == ""
    if name == "monthly_cohorts":
        rules["bad_month"] = F.col("month").isNull() | ~F.col("month").rlike(r"^[0-9]{6}$")
    if name == "order_lines":
        st = F.col("line_item_status")
        rules["unknown_status"] = st.isNull() | ~st.isin(*VALID_STATUSES)
        rules["future_time"] = F.col("created_at") > ntz(end_of_day)
    if name == "message_log":
        rules["future_time"] = F.col("sent_at") > ntz(end_of_day)
        rules["delivered_before_sent"] = F.col("delivered_at") < F.col("sent_at")
    return rules


def bad_rows(name: str, df: DataFrame, as_of: _dt.date) -> DataFrame:
    """Offending rows of one table with a ``rule`` column; a row breaking two rules appears twice."""
    end = _dt.datetime.combine(as_of, _dt.time(23, 59, 59, 999999))
    rules = row_rules(name, df, end)
    flagged = df.select(
        *df.columns,
        F.explode(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules.items()])).alias("rule"),
    ).filter(F.col("rule").isNotNull())
    # Copies beyond the first of each group of identical rows.
    key = COPY_KEYS.get(name)
    if key:
        groups = df.groupBy(*key).agg(F.first(F.struct(*df.columns)).alias("_row"), F.count("*").alias("_n"))
        groups = groups.select(*[F.col(f"_row.{c}").alias(c) for c in df.columns], "_n")
    else:
        groups = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    repeats = groups.filter(F.col("_n") > 1).select(
        *df.columns, F.explode(F.array_repeat(F.lit("repeated_row"), (F.col("_n") - 1).cast("int"))).alias("rule")
    )
    return flagged.unionByName(repeats)


def quarantine(tables, names, out_dir: str, as_of: _dt.date) -> DataFrame:
    """Write every table's bad rows under ``out_dir/<table>/rule=<rule>`` and return the counts."""
    counts = None
    for name in names:
        path = os.path.join(out_dir, name)
        bad = bad_rows(name, tables[name], as_of)
        bad.write.mode("overwrite").partitionBy("rule").parquet(path)
        # A table without bad rows leaves no file to take the schema from.
        written = bad.sparkSession.read.schema(bad.schema).parquet(path)
        part = written.groupBy("rule").agg(F.count("*").alias("bad_rows")).select(
            F.lit(name).alias("table"), "rule", "bad_rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts.filter(F.col("bad_rows") > 0)
