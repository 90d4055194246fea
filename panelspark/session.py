"""Session helpers: building a session and locating the shared output folder.

Jobs write their result tables under one shared folder.  On a cluster that
folder is the one named by ``spark.checkpoint.dir`` (or, if the user prefers a
separate location, ``spark.panelspark.output.dir``).  Only in local mode, where no
folder is configured, a fresh private folder is created and registered as the
checkpoint directory.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.panelspark.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "panelspark",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    AQE stays on so that joins against small aggregated frames and skewed
    partitions are re-planned at run time.  Timestamps are read without a time
    zone, so the session zone is pinned to UTC.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for written tables and checkpoints.

    Order of preference: ``spark.panelspark.output.dir``, then ``spark.checkpoint.dir``.
    When neither is set and the session is local, a new private folder is made
    and registered as the checkpoint directory for the rest of the session.
    A cluster session without either setting is an error: a machine-local
    folder is not visible to the executors.
    """
    out = spark.conf.get(OUTPUT_CONF, None)
    if out:
        return out
    checkpoint = spark.conf.get(CHECKPOINT_CONF, None)
    if checkpoint:
        return checkpoint
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (or {OUTPUT_CONF}) to a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="panelspark-")
    spark.conf.set(OUTPUT_CONF, folder)
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable directory to write to."""
    if spark.sparkContext.getCheckpointDir():
        return
    checkpoint = spark.conf.get(CHECKPOINT_CONF, None)
    if checkpoint:
        spark.sparkContext.setCheckpointDir(checkpoint)
        return
    spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))


def table_path(spark: SparkSession, name: str) -> str:
    """Lasting location in the shared folder of a table that streams maintain."""
    return os.path.join(shared_dir(spark), "tables", name)


def path_digest(path: str) -> str:
    """Short name of a path that does not depend on the working directory."""
    return hashlib.sha1((path if "://" in path else os.path.abspath(path)).encode()).hexdigest()[:12]


def source_table_name(name: str, root: str) -> str:
    """Name of the lasting table ``name`` made from the folder ``root``."""
    return f"{name}_{path_digest(root)}"


def source_table_path(spark: SparkSession, name: str, root: str) -> str:
    """Lasting location of the table ``name`` made from the folder ``root``.
    Later runs on the same folder find it again."""
    return table_path(spark, source_table_name(name, root))


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh location in the shared folder for one run's table ``name``.

    Every call gives another path, so runs over other inputs and sessions that
    share the folder neither mix nor replace each other's rows.
    """
    return os.path.join(shared_dir(spark), "tables", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the reliable checkpoint folder and return a frame
    that reads it, cutting the lineage.

    A reliable checkpoint computes its input twice (once for the job, once
    for the write) unless the input is cached, so the rows are cached only
    for the duration of the checkpoint and released afterwards.  Readers of
    the result survive the loss of any executor: the files are on the shared
    folder, not in executor memory.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = cached.checkpoint()
    cached.unpersist()
    return written
