"""Structured Streaming jobs over the message log and the order lines.

Each job reads its table as a file stream and lands every message (or order
line) once: a micro-batch keeps the rows whose id the landed table lacks on
the same day, however late they come.  Only these new rows change the job's
state.  Everything a micro-batch writes is a part of its own that a replay
replaces, so a restart neither loses rows nor counts them twice.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petreach.config import DEFAULT_RULES, Rules
from petreach.functions.ids import id_text_of
from petreach.functions.times import ntz
from petreach.schemas import INPUT_SCHEMAS
from petreach.session import state_path
from petreach.sources.tables import read_table
from petreach.streaming import merge
from petreach.streaming.state_table import read_parts, read_state, upsert, write_parts

#: Id and event time of the streamed tables; rows equal in the id are copies with the same time.
STREAM_KEYS = {"message_log": ("message_id", "sent_at"), "order_lines": ("line_id", "created_at")}
#: The day under which a row lands: its own, or the first of its month for the years of order lines.
LANDING_DAYS = {"message_log": F.to_date, "order_lines": lambda time: F.trunc(F.to_date(time), "month")}
#: Hours count as final when the newest message is this much younger.
FINAL_AFTER_DAYS = 7
HOURLY_SCHEMA = StructType().add("window_start", "timestamp_ntz").add("messages", "long").add("customers", "long").add("failed", "long")


def read_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a file stream with its declared schema.

    ``path`` is the folder where files land, or a single file, which is streamed
    from its parent folder by its name.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    folder, _, file = path.rstrip("/").rpartition("/")
    if [f.rpartition("/")[2] for f in spark.read.schema(INPUT_SCHEMAS[name]).parquet(path).inputFiles()] == [file]:
        reader, path = reader.option("pathGlobFilter", file), folder
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _landed(spark: SparkSession, table: str, name: str) -> DataFrame:
    schema = StructType(list(INPUT_SCHEMAS[name].fields)).add("day", "date").add("batch", "long")
    return read_parts(spark, table, schema)


def _on(days: list[_dt.date | None]) -> Column:
    """Rows of the given days, those without a time included."""
    return F.col("day").isin([d for d in days if d is not None]) | F.col("day").isNull()


def land(batch: DataFrame, batch_id: int, table: str, name: str) -> list[_dt.date | None]:
    """Append the rows of a micro-batch that ``table`` lacks; return the days that the batch has rows of.

    Only those days of the table are read.
    """
    key, time = STREAM_KEYS[name]
    rows = batch.withColumns({"day": LANDING_DAYS[name](time), "batch": F.lit(batch_id).cast("long")})
    days = [r[0] for r in rows.select("day").distinct().collect()]
    known = _landed(batch.sparkSession, table, name).filter(_on(days) & (F.col("batch") != batch_id)).select(key)
    write_parts(rows.dropDuplicates([key]).join(known, key, "left_anti").hint("rebalance", "day"), table, "day", "batch")
    return days


def _run(stream: DataFrame, out_dir: str, step: Callable[[DataFrame, int], None]) -> None:
    """Pass all input that is new since the last run through ``step``, micro-batch by micro-batch."""
    writer = stream.writeStream.option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    writer.foreachBatch(step).trigger(availableNow=True).start().awaitTermination()


def last_contact_state(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per customer: latest counted send and number of counted messages."""
    t = F.col("template_name")
    rows = rows.filter(F.col("customer_id").isNotNull() & (t.isNull() | ~t.isin(*rules.exempt_templates)))
    return rows.groupBy(id_text_of(rows).alias("customer_id")).agg(
        F.max("sent_at").alias("last_sent_at"), F.count("*").alias("messages")
    )


def failed_template_state(rows: DataFrame) -> DataFrame:
    """Per failing template: first and last failure and number of failed messages."""
    t = F.col("template_name")
    return rows.filter(F.col("failed_at").isNotNull() & t.isNotNull() & (F.trim(t) != "")).groupBy("template_name").agg(
        F.min("failed_at").alias("first_failed_at"), F.max("failed_at").alias("last_failed_at"),
        F.count("*").alias("failures"),
    )


def last_purchase_state(rows: DataFrame) -> DataFrame:
    """Per buyer: latest valid purchase and number of valid lines."""
    rows = rows.filter((F.col("line_item_status") == "Valid") & F.col("customer_id").isNotNull())
    return rows.groupBy(id_text_of(rows).alias("customer_id")).agg(
        F.max("created_at").alias("last_purchase_at"), F.count("*").alias("valid_lines")
    )


def hourly_volume(rows: DataFrame) -> DataFrame:
    """Per hour of the zone-less send time: messages, distinct recipients and failures."""
    hour = F.date_trunc("hour", "sent_at").cast("timestamp_ntz")
    per_customer = rows.groupBy("day", hour.alias("window_start"), "customer_id").agg(
        F.count("*").alias("messages"), F.count("failed_at").alias("failed")
    )
    return per_customer.groupBy("day", "window_start").agg(
        F.sum("messages").alias("messages"), F.count("customer_id").alias("customers"), F.sum("failed").alias("failed")
    )


def run_state_job(spark: SparkSession, source: str, name: str, build: Callable[[DataFrame], DataFrame], keys: list[str],
                  out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Run a stream to the end of its input, upserting the state that ``build`` makes of new rows; return the state."""
    landed, table = os.path.join(out_dir, "landed"), os.path.join(out_dir, "table")

    def step(batch: DataFrame, batch_id: int) -> None:
        days = land(batch, batch_id, landed, name)
        new = _landed(batch.sparkSession, landed, name).filter(_on(days) & (F.col("batch") == batch_id))
        upsert(build(new), table, keys, batch_id)

    _run(read_stream(spark, source, name, files_per_trigger), out_dir, step)
    schema = build(spark.createDataFrame([], INPUT_SCHEMAS[name])).schema
    return read_state(spark, table, schema, keys)


def emit_closed_hours(spark: SparkSession, live: str, closed: str) -> None:
    """Append to ``closed``, once, every hour that ended FINAL_AFTER_DAYS before the newest one."""
    table = read_parts(spark, live, HOURLY_SCHEMA)
    latest = table.agg(F.max("window_start")).collect()[0][0]
    if latest is None:
        return
    border = ntz(latest - _dt.timedelta(days=FINAL_AFTER_DAYS))
    final = table.filter(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= border)
    done = read_parts(spark, closed, HOURLY_SCHEMA).select("window_start")
    final.join(done, "window_start", "left_anti").write.mode("append").parquet(closed)


def run_hourly_job(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Hourly volumes of the log read as a stream; a micro-batch counts the days anew that it has rows of."""
    landed, live, closed = (os.path.join(out_dir, x) for x in ("landed", "table", "closed"))

    def step(batch: DataFrame, batch_id: int) -> None:
        days = land(batch, batch_id, landed, "message_log")
        write_parts(hourly_volume(_landed(batch.sparkSession, landed, "message_log").filter(_on(days))), live, "day")
        emit_closed_hours(batch.sparkSession, live, closed)

    _run(read_stream(spark, source, "message_log", files_per_trigger), out_dir, step)
    return read_parts(spark, live, HOURLY_SCHEMA).select(*HOURLY_SCHEMA.names)


def run_deliveries_job(spark: SparkSession, deliveries: list[str], out_dir: str) -> DataFrame:
    """Hourly volumes of a log that comes in ``deliveries``, each hour published once, when it is closed.

    After a delivery the horizon is FINAL_AFTER_DAYS before the newest message so
    far, and hours that ended by then close.  Messages of hours closed earlier go
    to ``late/``.  A delivery that was read to its end is not read again, and one
    that was interrupted replaces its own parts, so the job goes on where it stopped.
    """
    landed, latest, closed, late = (os.path.join(out_dir, x) for x in ("landed", "latest", "closed", "late"))
    ended = F.date_trunc("hour", "sent_at").cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")

    def horizon(upto: int) -> Column:
        newest = read_parts(spark, latest, StructType().add("sent_at", "timestamp_ntz").add("batch", "long"))
        time = newest.filter(F.col("batch") <= upto).agg(F.max("sent_at")).collect()[0][0]
        return ntz((time or _dt.datetime(1, 1, 9)) - _dt.timedelta(days=FINAL_AFTER_DAYS))

    def step(batch: DataFrame, number: int) -> None:
        land(batch, number, landed, "message_log")
        write_parts(batch.agg(F.max("sent_at").alias("sent_at")).withColumn("batch", F.lit(number).cast("long")), latest, "batch")
        before, now = horizon(number - 1), horizon(number)
        rows = _landed(spark, landed, "message_log")
        write_parts(rows.filter((F.col("batch") == number) & (ended <= before)).drop("day"), late, "batch")
        # Late messages lie in hours closed before, so none is among these.
        closing = rows.filter((F.col("day") >= F.date_sub(F.to_date(before), 1)) & (ended > before) & (ended <= now))
        write_parts(hourly_volume(closing).drop("day").withColumn("closed_by", F.lit(number)), closed, "closed_by")

    for number, path in enumerate(deliveries, 1):
        _run(read_stream(spark, path, "message_log"), os.path.join(out_dir, "deliveries", str(number)), lambda batch, _, number=number: step(batch, number))
    return read_parts(spark, closed, StructType(list(HOURLY_SCHEMA.fields)).add("closed_by", "integer"))


def land_messages(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Append each message once to a table partitioned by send date; return the landed table."""
    table = os.path.join(out_dir, "table")

    def step(batch: DataFrame, batch_id: int) -> None:
        land(batch, batch_id, table, "message_log")

    _run(read_stream(spark, source, "message_log", files_per_trigger), out_dir, step)
    return _landed(spark, table, "message_log").select(*INPUT_SCHEMAS["message_log"].names)


def _source(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def last_contact_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live per-customer last contact from the message log read as a stream."""
    source = _source(folder, "message_log")
    return run_state_job(spark, source, "message_log", last_contact_state, ["customer_id"], state_path(spark, "last_contact", source))


def failed_templates_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live list of failing templates with first and last failure and count."""
    source = _source(folder, "message_log")
    return run_state_job(spark, source, "message_log", failed_template_state, ["template_name"], state_path(spark, "failed_templates", source))


def last_purchase_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live latest valid purchase per customer from the order-line stream."""
    source = _source(folder, "order_lines")
    return run_state_job(spark, source, "order_lines", last_purchase_state, ["customer_id"], state_path(spark, "last_purchase", source))


def hourly_send_volume_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly message volume by event time; each hour also goes to ``closed/`` once it is final."""
    source = _source(folder, "message_log")
    return run_hourly_job(spark, source, state_path(spark, "hourly_volume", source))


def message_log_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The message log landed as a stream, each message once, partitioned by send date."""
    source = _source(folder, "message_log")
    return land_messages(spark, source, state_path(spark, "message_log_clean", source))


def hourly_send_volume_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly message volume from four deliveries of the log, each hour published once and never changed."""
    deliveries = [_source(folder, f"message_feed_{i}") for i in range(1, 5)]
    return run_deliveries_job(spark, deliveries, state_path(spark, "closed_hours", folder))


def contact_state_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer contact state, merged from all days of the log."""
    source = _source(folder, "message_log")
    target = state_path(spark, "contact_state", source)
    merge.merge_days(read_table(spark, source, "message_log"), target)
    return merge.read_state(spark, target)


# --- Reference SQL for the final state of each stream (DuckDB, views named after the tables) -----

_EXEMPT = "(" + ", ".join("'" + t + "'" for t in DEFAULT_RULES.exempt_templates) + ")"

LAST_CONTACT_STREAM_SQL = f"""SELECT CAST(customer_id AS VARCHAR) AS customer_id, max(sent_at) AS last_sent_at,
  count(DISTINCT message_id) AS messages
FROM message_log
WHERE customer_id IS NOT NULL AND (template_name IS NULL OR template_name NOT IN {_EXEMPT})
GROUP BY 1"""

FAILED_TEMPLATES_STREAM_SQL = """SELECT template_name, min(failed_at) AS first_failed_at, max(failed_at) AS last_failed_at,
  count(DISTINCT message_id) AS failures
FROM message_log
WHERE failed_at IS NOT NULL AND template_name IS NOT NULL AND trim(template_name) <> ''
GROUP BY 1"""

LAST_PURCHASE_STREAM_SQL = """SELECT CAST(customer_id AS VARCHAR) AS customer_id, max(created_at) AS last_purchase_at,
  count(DISTINCT line_id) AS valid_lines
FROM order_lines WHERE line_item_status = 'Valid' AND customer_id IS NOT NULL GROUP BY 1"""

HOURLY_SEND_VOLUME_STREAM_SQL = """SELECT date_trunc('hour', sent_at) AS window_start, count(DISTINCT message_id) AS messages,
  count(DISTINCT customer_id) AS customers, count(DISTINCT message_id) FILTER (WHERE failed_at IS NOT NULL) AS failed
FROM message_log GROUP BY 1"""

MESSAGE_LOG_DEDUP_STREAM_SQL = """SELECT DISTINCT message_id, customer_id, template_name, sent_at, delivered_at, failed_at
FROM message_log"""

CONTACT_STATE_MERGE_SQL = """SELECT CAST(customer_id AS VARCHAR) AS customer_id, max(sent_at) AS last_sent_at,
  max(delivered_at) AS last_delivered_at, max(failed_at) AS last_failed_at, count(DISTINCT message_id) AS messages
FROM message_log WHERE customer_id IS NOT NULL GROUP BY 1"""

HOURLY_SEND_VOLUME_CLOSED_SQL = """WITH feed AS (
  SELECT 1 AS n, * FROM message_feed_1 UNION ALL SELECT 2, * FROM message_feed_2
  UNION ALL SELECT 3, * FROM message_feed_3 UNION ALL SELECT 4, * FROM message_feed_4),
horizons AS (SELECT n, max(max(sent_at)) OVER (ORDER BY n) - INTERVAL 7 DAYS AS horizon FROM feed GROUP BY n),
once AS (SELECT DISTINCT ON (message_id) *, date_trunc('hour', sent_at) AS window_start FROM feed ORDER BY message_id, n),
placed AS (SELECT o.*, (SELECT min(h.n) FROM horizons h WHERE o.window_start + INTERVAL 1 HOUR <= h.horizon) AS closed_by FROM once o)
SELECT window_start, count(*) AS messages, count(DISTINCT customer_id) AS customers, count(failed_at) AS failed, closed_by
FROM placed WHERE closed_by >= n GROUP BY window_start, closed_by"""
