"""Incremental maintenance of the current scores and the outcome panel.

Score releases arrive as Parquet files in any order and in any number of
micro-batches.  Each batch is merged into a target table partitioned by
edition (``ano``): only the editions a batch touches are rewritten.

A batch is made restart-safe in two steps.  The merged content of the
touched partitions is first written to a staging folder named after the
batch id and an id that is stored in the query's checkpoint folder; only when
that write has committed (its ``_SUCCESS`` marker exists) are the touched
partitions of the target replaced from the staging copy with a dynamic
partition overwrite.  Then the staging copy is removed.  A query whose
checkpoint was cleared has another id, so it never takes over old staging
copies.  If the stream stops anywhere in a
batch, Structured Streaming replays that batch id on restart: a committed
staging copy is reused as is (the target may already be half replaced, so
it is never re-read), otherwise the merge is recomputed from the untouched
target.  Merges are "latest release wins", so a replay cannot double count.
Progress (which files were read) lives in the query's checkpoint folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelspark.operators.cleaning import latest_per_key
from panelspark.plans.scores import build_panel, panel_rows
from panelspark.session import path_digest, table_path
from panelspark.sources.files import path_exists, read_parquet, remove_folder
from panelspark.sources.schemas import ASSESSMENT_SCORES, SCORE_KEY
from panelspark.sources.tables import table_file

PANEL_KEY = ["disciplina", "ano", "id_municipio"]


def merge_partitions(spark: SparkSession, updates: DataFrame, target: str, partition_col: str,
                     merge: Callable[[DataFrame | None, DataFrame], DataFrame], batch_id: int | str) -> None:
    """Replace the partitions of ``target`` that ``updates`` touches with
    ``merge(existing rows of those partitions, updates)``, restart-safely."""
    staging = os.path.join(target, "_staging", f"batch={batch_id}")
    data = os.path.join(target, "data")
    schema = updates.schema
    if not path_exists(spark, os.path.join(staging, "_SUCCESS")):
        touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
        if not touched:
            return
        existing = None
        if path_exists(spark, data):
            existing = read_parquet(spark, data, schema).where(F.col(partition_col).isin(touched))
        merge(existing, updates).write.mode("overwrite").parquet(staging)
    staged = read_parquet(spark, staging, schema)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(data))
    remove_folder(spark, staging)


def latest_merge(key: Sequence[str], order: str):
    def merge(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
        rows = updates if existing is None else existing.unionByName(updates)
        return latest_per_key(rows, key, order)
    return merge


def upsert_current_scores(spark: SparkSession, batch: DataFrame, target: str, batch_id: int) -> None:
    """Merge a batch of releases into the current-scores table at ``target``."""
    merge_partitions(spark, latest_per_key(batch, SCORE_KEY, "published_at"), target, "ano",
                     latest_merge(SCORE_KEY, "published_at"), batch_id)


def refresh_panel(spark: SparkSession, batch: DataFrame, current_target: str, panel_target: str,
                  batch_id: int) -> None:
    """Recompute the panel rows of the unit-years a batch touches, from the
    current scores, and merge them into the panel table."""
    touched = panel_rows(batch).select(*PANEL_KEY).distinct()
    years = [r[0] for r in touched.select("ano").distinct().collect()]
    if not years:
        return
    current = read_parquet(spark, os.path.join(current_target, "data"), ASSESSMENT_SCORES).where(
        F.col("ano").isin(years))
    fresh = build_panel(current.join(touched, PANEL_KEY, "left_semi"))
    fresh = fresh.select(*PANEL_KEY, "media")

    def merge(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
        if existing is None:
            return updates
        return existing.join(updates.select(*PANEL_KEY), PANEL_KEY, "left_anti").unionByName(updates)

    merge_partitions(spark, fresh, panel_target, "ano", merge, batch_id)


def read_release_stream(spark: SparkSession, source_dir: str, file_glob: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Score releases under ``source_dir`` whose file names match ``file_glob``, as a stream."""
    reader = spark.readStream.schema(ASSESSMENT_SCORES).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_current_scores_stream(spark: SparkSession, source_dir: str, file_glob: str, target: str,
                                checkpoint: str, files_per_batch: int | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``target`` equal to the latest release per key."""
    run = checkpoint_id(spark, checkpoint)
    stream = read_release_stream(spark, source_dir, file_glob, files_per_batch)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: upsert_current_scores(spark, df, target, f"{run}-{batch_id}")
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_panel_stream(spark: SparkSession, source_dir: str, file_glob: str, current_target: str,
                       panel_target: str, checkpoint: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the current scores and the panel up to date."""
    run = checkpoint_id(spark, checkpoint)

    def each_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        upsert_current_scores(spark, df, current_target, f"{run}-{batch_id}")
        refresh_panel(spark, df, current_target, panel_target, f"{run}-{batch_id}")
        df.unpersist()

    stream = read_release_stream(spark, source_dir, file_glob, files_per_batch)
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """The id stored in a checkpoint folder, as the name of an empty folder in
    it.  A folder without one gets a new id."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(checkpoint).getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.globStatus(path(checkpoint, "run=*"))
    if found:
        return found[0].getPath().getName()
    name = f"run={uuid.uuid4().hex}"
    files.mkdirs(path(checkpoint, name))
    return name


def score_source(spark: SparkSession, root: str) -> tuple[str, str]:
    """Folder and file pattern of the score releases, stored as files or as a
    folder of part files."""
    path = table_file(root, "assessment_scores")
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (path, "*.parquet") if files.isDirectory(where) else (root, SCORE_FILES)


def _stream_name(prefix: str, source_dir: str) -> str:
    return f"{prefix}_{path_digest(source_dir)}"


SCORE_FILES = "assessment_scores*.parquet"


def current_scores_table(spark: SparkSession, target: str) -> DataFrame:
    return read_parquet(spark, os.path.join(target, "data"), ASSESSMENT_SCORES)


def panel_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(os.path.join(target, "data")).select(*PANEL_KEY, "media")


# --- jobs -----------------------------------------------------------------

def score_release_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the score releases of ``root`` into a current-scores table
    (one per source folder, resumed on later runs) and return the table."""
    name = _stream_name("current_scores_stream", root)
    target = table_path(spark, name)
    query = start_current_scores_stream(spark, *score_source(spark, root), target,
                                        table_path(spark, f"_checkpoints/{name}"))
    query.awaitTermination()
    return current_scores_table(spark, target)


def score_panel_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Stream the score releases of ``root`` and keep the outcome panel current."""
    name = _stream_name("panel_stream", root)
    current_target = table_path(spark, f"{name}_current")
    panel_target = table_path(spark, f"{name}_panel")
    query = start_panel_stream(spark, *score_source(spark, root), current_target, panel_target,
                               table_path(spark, f"_checkpoints/{name}"))
    query.awaitTermination()
    return panel_table(spark, panel_target)
