"""Forgetting customers: every table without their rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petreach.functions.ids import id_text_of
from petreach.functions.text import normalize_email
from petreach.sources.sinks import complete_or_absent


def forgotten_emails(identities: DataFrame, requests: DataFrame) -> DataFrame:
    """(email) of addresses that only customers in ``requests`` have; a shared one stays."""
    rows = identities.filter("email IS NOT NULL").select(id_text_of(identities).alias("customer_id"), normalize_email("email").alias("email"))
    asked = requests.select("customer_id", F.lit(True).alias("asked"))
    held = rows.distinct().join(asked, "customer_id", "left").groupBy("email").agg(F.bool_and(F.coalesce("asked", F.lit(False))).alias("gone"))
    return held.filter("gone").select("email")


def erase_customers(tables: Mapping[str, DataFrame], requests: DataFrame, folder: str) -> DataFrame:
    """Write ``tables`` without the customers in ``requests``; per table, how many rows went and stayed.

    ``requests`` has one row per customer_id, as text.  Tables with a
    customer_id lose the rows of these ids, tables with only an email those of
    addresses that nobody else in ``tables["identities"]`` has.  Rows without id
    or email stay.  The new tables are ``<folder>/<name>.parquet``, with the
    same columns; ``folder`` appears once all are written, and the old tables
    are left alone.
    """
    session = requests.sparkSession
    emails = forgotten_emails(tables["identities"], requests)
    counts = []
    with complete_or_absent(session, folder) as pending:
        for name, table in tables.items():
            gone = id_text_of(table) == requests["customer_id"] if "customer_id" in table.columns else normalize_email(table["email"]) == emails["email"]
            path = f"{pending}/{name}.parquet"
            table.join(requests if "customer_id" in table.columns else emails, gone, "left_anti").write.parquet(path)
            kept = session.read.schema(table.schema).parquet(path).count()
            counts.append((name, table.count() - kept, kept))
    return session.createDataFrame(counts, "table string, removed long, kept long")
