"""Writers: audience CSV, JSON preview records, date-partitioned history and plain tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("petreach")

# CSV options that keep values as they are: no trimming, quotes escaped by
# doubling, empty strings written as empty fields.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, order: list[str] | None = None, columns: list[str] | None = None,
               single_file: bool = False) -> int:
    """Write ``df`` as CSV with a header at ``path`` and return the number of rows written.

    ``order`` sorts the output globally (range-partitioned, so part files are
    in order too); ``columns`` picks the written columns after sorting.
    ``single_file`` sorts inside one task and writes one part file: use it only
    for a bounded result such as a capped daily audience.  The rows are counted
    as they are written, so a value with a line break counts once.
    """
    if single_file:
        out = df.coalesce(1)
        out = out.sortWithinPartitions(*order) if order else out
    else:
        out = df.orderBy(*order) if order else df
    if columns:
        out = out.select(*columns)
    counted = Observation()
    out.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    written = counted.get["rows"]
    log.info("wrote %d rows to %s", written, path)
    return written


@contextmanager
def complete_or_absent(session: SparkSession, path: str) -> Iterator[str]:
    """A place to write to that becomes ``path`` once all is written; after an error nothing is left."""
    pending = f"{path}.{uuid.uuid4().hex}.pending"
    source, target = (session._jvm.org.apache.hadoop.fs.Path(p) for p in (pending, path))
    files = target.getFileSystem(session._jsparkSession.sessionState().newHadoopConf())
    try:
        yield pending
        if files.exists(target) or not files.rename(source, target):
            raise FileExistsError(f"{path} exists or cannot be written")
    finally:
        files.delete(source, True)


def publish_csv(df: DataFrame, path: str, **options) -> int:
    """``export_csv`` that makes ``path`` appear only once it is complete; after an error nothing is left."""
    with complete_or_absent(df.sparkSession, path) as pending:
        return export_csv(df, pending, **options)


def append_history(df: DataFrame, path: str, partition_col: str = "as_of") -> None:
    """Write ``df`` into a table partitioned by ``partition_col``, replacing only the partitions it holds.

    Dynamic partition overwrite makes a rerun of the same day idempotent and
    leaves every other day's partition untouched.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write a table partitioned by one column (for example the label of each candidate).

    No shuffle on the partition column: with a handful of distinct values that
    would funnel the whole table through as many tasks.  Each task writes its
    own file per value instead.
    """
    df.write.mode("overwrite").partitionBy(partition_col).parquet(path)


def write_sorted_by_key(df: DataFrame, path: str, key: str, buckets: int | None = None) -> None:
    """Write a table range-partitioned and sorted by ``key`` so lookups and merges by key prune files.

    Without ``buckets`` the range count is left to adaptive execution, which
    coalesces small ranges so file sizes follow the data.
    """
    ranged = df.repartitionByRange(buckets, key) if buckets else df.repartitionByRange(key)
    ranged.sortWithinPartitions(key).write.mode("overwrite").parquet(path)
