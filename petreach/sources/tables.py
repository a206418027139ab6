"""Typed readers for the shop's tables.

``SourceTables`` hands out one lazy DataFrame per input, read with its declared
schema.  Parquet is the default; any Spark batch format (ORC, Delta, JDBC via
``read_jdbc``) can stand behind the same names, so the jobs never care where
a table lives.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from petreach.schemas import INPUT_SCHEMAS

log = logging.getLogger("petreach")


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet", options: Mapping | None = None) -> DataFrame:
    """Read one source with its declared schema.

    Column pruning and filters reach the file scan because the result is a
    plain relation; nothing is cached or collected here.
    """
    reader = spark.read.format(fmt).schema(INPUT_SCHEMAS[name])
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    dbtable: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: Mapping | None = None,
) -> DataFrame:
    """Read an operational table over JDBC in parallel slices and cast it to its declared schema.

    With ``partition_column`` and bounds, Spark opens ``num_partitions``
    connections, each reading one range; filters on the result are pushed into
    the database's WHERE clause.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    schema = INPUT_SCHEMAS[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def run_with_read_retry(spark: SparkSession, path: str, name: str, action, fmt: str = "parquet",
                        settings: Mapping | None = None):
    """Run ``action(df)`` over a bulk warehouse read; when it fails, rerun once with default read settings.

    ``settings`` (for instance the reader's batch size) hold in a session of the
    first try's own, so nothing else that runs is affected.
    """
    if not settings:
        return action(read_table(spark, path, name, fmt))
    tuned = spark.newSession()
    for key, value in settings.items():
        tuned.conf.set(key, value)
    try:
        return action(read_table(tuned, path, name, fmt))
    except Exception:
        log.warning("reading %s with tuned settings failed; trying the defaults", path, exc_info=True)
        return action(read_table(spark, path, name, fmt))


class SourceTables:
    """Lazy, typed access to the eleven inputs stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.{self.fmt}")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in INPUT_SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.path(name), name, self.fmt)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_SCHEMAS:
            return self[name]
        raise AttributeError(name)


class FrameTables(SourceTables):
    """Inputs given as DataFrames, for tests and for callers that built them already."""

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame]):
        super().__init__(spark, root="", overrides=frames)

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[name]


class JdbcTables(SourceTables):
    """The inputs read from an operational database over JDBC, each cast to its declared schema.

    ``slices`` maps a table name to ``(dbtable, partition_column, lower, upper,
    num_partitions)``; a table without an entry is read as ``dbtable = name``
    in one connection.  Filters and projections of the jobs are pushed into
    each slice's query.
    """

    def __init__(self, spark: SparkSession, url: str, slices: Mapping[str, tuple] | None = None,
                 properties: Mapping | None = None):
        super().__init__(spark, root="")
        self.url = url
        self.slices = dict(slices or {})
        self.properties = dict(properties or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in INPUT_SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            dbtable, column, lower, upper, parts = self.slices.get(name, (name, None, None, None, None))
            self._frames[name] = read_jdbc(
                self.spark, self.url, name, dbtable, column, lower, upper, parts, self.properties
            )
        return self._frames[name]
