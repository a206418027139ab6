"""Session helpers: the shared work folder and lineage cuts.

Intermediate tables, stream checkpoints and job outputs live under the
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
with no such setting gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("petreach")

#: The setting for durable state: histories, stream progress and merged tables.
STATE_DIR = "spark.petreach.state.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets a fresh private folder."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set spark.checkpoint.dir, and {STATE_DIR} for what must last, to folders every executor can reach")
    path = tempfile.mkdtemp(prefix="petreach-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the shared folder for one run's output."""
    base = checkpoint_dir(spark)
    return os.path.join(base, *parts) if parts else os.path.join(base, uuid.uuid4().hex)


def state_path(spark: SparkSession, job: str, source: str = "") -> str:
    """The folder of what ``job`` keeps from run to run for one source.

    It lies in the folder that ``spark.petreach.state.dir`` names, and is the same
    in every application.  Without that setting each call gets a fresh folder in
    the shared one, so the job starts anew; a warning says so.
    """
    base = spark.conf.get(STATE_DIR, None)
    if base is None:
        path = os.path.join(work_path(spark), job)
        log.warning("%s is not set: %s starts anew in %s, and the next run will not find it", STATE_DIR, job, path)
        return path
    return os.path.join(base, job, hashlib.sha256(source.encode()).hexdigest()[:16])


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint of ``df`` in the shared folder, cutting its lineage.

    The checkpoint files survive the loss of any executor, and the returned
    frame reads them instead of recomputing the plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_frame(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back: smaller than a checkpoint, for tables that several steps read."""
    path = work_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scale_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes``.

    Shuffle partitions start at one per ``target_partition_bytes`` of input so
    each task's sort and aggregation buffers fit in executor memory; adaptive
    execution then coalesces small partitions, splits skewed join partitions
    (a hot account or SKU) and turns joins against small measured sides into
    broadcasts.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }
