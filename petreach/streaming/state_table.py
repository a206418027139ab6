"""Tables that jobs keep up to date part by part, safely across repeats and crashes.

A table is a folder partitioned by what a job finishes at once: a micro-batch
or a send day.  Writing a part replaces it whole, so doing a part again after a
failure changes nothing.  State keyed by customer or template is kept as each
part's own sums; reading folds them into one row per key.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: How the values of two parts combine for a key.
FOLDS = {
    "last_sent_at": F.max, "last_delivered_at": F.max, "last_failed_at": F.max, "last_purchase_at": F.max,
    "first_failed_at": F.min, "messages": F.sum, "failures": F.sum, "valid_lines": F.sum,
}
#: Micro-batches after which their changes are folded into one table.
FOLD_EVERY = 50


def read_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``; empty when nothing was ever written there. Other read errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_parts(df: DataFrame, path: str, *parts: str) -> None:
    """Replace the partitions that ``df`` holds and leave all others as they are."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def folded(parts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key from the partial states of several parts."""
    return parts.groupBy(*keys).agg(*(fold(c).alias(c) for c, fold in FOLDS.items() if c in parts.columns))


def _with(schema: StructType, name: str) -> StructType:
    return StructType(list(schema.fields)).add(name, "long")


def read_state(spark: SparkSession, table: str, schema: StructType, keys: list[str], before: int | None = None) -> DataFrame:
    """The current row of every key, or that from the micro-batches before ``before``."""
    changes = read_parts(spark, os.path.join(table, "changes"), _with(schema, "batch"))
    base = read_parts(spark, os.path.join(table, "folded"), _with(schema, "upto"))
    if before is not None:
        changes, base = changes.filter(F.col("batch") < before), base.filter(F.col("upto") < before - 1)
    upto = base.agg(F.max("upto")).collect()[0][0]
    if upto is not None:
        changes = changes.filter(F.col("batch") > upto).drop("batch").unionByName(base.filter(F.col("upto") == upto).drop("upto"))
    return folded(changes, keys).select(*schema.names)


def upsert(changes: DataFrame, table: str, keys: list[str], batch_id: int, fold_every: int = FOLD_EVERY) -> None:
    """Merge one micro-batch's partial states into the table; a replayed batch replaces its own."""
    write_parts(changes.withColumn("batch", F.lit(batch_id).cast("long")), os.path.join(table, "changes"), "batch")
    if batch_id and batch_id % fold_every == 0:
        # Earlier batches are complete once this one has begun.
        state = read_state(changes.sparkSession, table, changes.schema, keys, before=batch_id)
        write_parts(state.withColumn("upto", F.lit(batch_id - 1).cast("long")), os.path.join(table, "folded"), "upto")
