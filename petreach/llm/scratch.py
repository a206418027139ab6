"""Intermediate tables of a running job, kept in the session's shared folder."""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from petreach.session import work_path

_SETTINGS = {
    # A finished write gives back the disk its shuffles took on the executors.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python tasks get rows by size, so long texts don't fill their memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


@contextmanager
def large_write(spark: SparkSession):
    """The session with the settings of a large write."""
    before = {name: spark.conf.get(name, None) for name in _SETTINGS}
    for name, value in _SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stored(df: DataFrame, instead_of: tuple[DataFrame, ...] = ()) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps read the files, so losing an executor never recomputes what
    lies before, and the plan stays short.  The tables ``instead_of``, which
    came from this function and which nothing reads any more, are then deleted.
    """
    spark = df.sparkSession
    path = os.path.join(work_path(spark), "table")
    with large_write(spark):
        df.write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table._stored_at = path
    discard(*instead_of)
    return table


def stored_apart(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """``df`` written once as two tables: the rows that fail ``condition``, and those that meet it."""
    path = os.path.join(work_path(df.sparkSession), "table")
    with large_write(df.sparkSession):
        df.withColumn("_part", condition.cast("int")).write.option("compression", "zstd").partitionBy("_part").parquet(path)
    tables = []
    for part in (0, 1):
        own = os.path.join(path, f"_part={part}")
        found = path_exists(df.sparkSession, own)
        table = df.sparkSession.read.schema(df.schema).parquet(own) if found else df.sparkSession.createDataFrame([], df.schema)
        table._stored_at = own
        tables.append(table)
    return tuple(tables)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, wherever Spark can reach it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(place)


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``stored`` returned; nothing may read them afterwards."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(table._stored_at)
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
