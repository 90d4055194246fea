"""Removing lines that many documents repeat, reversibly.

An index counts for every line how many documents hold it.  Documents can be
added to it and deleted from it at any time, and the lines that documents lose
follow from the index alone.  So a line comes back once too few documents
repeat it.  The index has three tables:

* ``holders``: the lines of each document, as 128-bit keys;
* ``counts``: for each line its number of documents and the last of them;
* ``filters``: cuckoo filters of the repeated lines, one per shard of keys.

Most lines of most documents are not repeated.  The filters tell so without a
look at the exact counts, and only the few lines that pass are joined with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.cuckoo import MOST_FULL, CuckooFilter, slots_for
from panelspark.sources.files import store
from panelspark.sources.tables import table_file

MIN_CHARS, MIN_DOCS = 20, 3
SHARDS = 64
# Tasks that one shard's lines are dealt to, so that a line which very many
# documents hold does not end up in one task.  Each gets a copy of the filter.
SPREAD = 32
_BLANKS = b" \t\n\x0b\x0c\r"


class LineIndex(NamedTuple):
    holders: DataFrame  # doc_id, keys
    counts: DataFrame  # key, n_docs, last_doc, n_before (documents before the last change)
    filters: DataFrame  # shard, slots, filter


def line_keys(text: str) -> list[bytes | None]:
    """A key for each line, equal for lines that differ only in the case of A-Z
    and in white space at their ends.  Short lines have none."""
    from xxhash import xxh3_128_digest

    lines = (line.strip(_BLANKS) for line in text.encode("utf-8", "surrogatepass").lower().split(b"\n"))
    return [xxh3_128_digest(line) if len(line) >= 4 * MIN_CHARS or len(line) >= MIN_CHARS <= len(line.decode("utf-8", "surrogatepass"))
            else None for line in lines]


def _document_keys(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        keys = [list(set(line_keys(t.as_py() or "")) - {None}) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.binary()))], ["doc_id", "keys"])


def _id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _shard(key: str = "key") -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SHARDS)).cast("int")


def _as_numbers(keys):
    import numpy as np

    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64).reshape(-1, 2)


def _changed_filters(batches: Iterator) -> Iterator:
    """Filters after changes.  Rows come sorted by shard: first its filter, or
    only the number of slots of a new one, then keys to insert and to delete."""
    import pyarrow as pa
    import pyarrow.compute as pc

    def done():
        return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([filled.table.size], pa.int64()), pa.array([filled.to_bytes()])],
                                          ["shard", "slots", "filter"])

    shard, filled = None, None
    for batch in batches:
        for value in pc.unique(batch["shard"]).to_pylist():
            rows = batch.filter(pc.equal(batch["shard"], value))
            if value != shard:
                if shard is not None:
                    yield done()
                shard, (slots, old) = value, (rows["slots"][0].as_py(), rows["filter"][0].as_py())
                filled = CuckooFilter.empty(slots) if old is None else CuckooFilter.from_bytes(old)
            filled.insert(_as_numbers(rows["key"].filter(pc.equal(rows["step"], 1))))
            filled.delete(_as_numbers(rows["key"].filter(pc.equal(rows["step"], 2))))
    if shard is not None:
        yield done()


def _updated_filters(counts: DataFrame, filters: DataFrame | None) -> DataFrame:
    """Bring filters up to date with ``counts``.  A shard without a filter, or
    with one that has become too small, gets a new one with all its keys."""
    spark = counts.sparkSession
    now, before = F.col("n_docs") >= MIN_DOCS, F.col("n_before") >= MIN_DOCS
    keys = {r["shard"]: r["count"] for r in counts.where(now).groupBy(_shard().alias("shard")).count().collect()}  # one row per shard
    slots = {} if filters is None else {r["shard"]: r["slots"] for r in filters.select("shard", "slots").collect()}
    new = {s: slots_for(n) for s, n in keys.items() if n > MOST_FULL * slots.get(s, 0)}
    schema = "shard int, step int, slots bigint, filter binary, key binary"
    rows = spark.createDataFrame([(s, 0, n, None, None) for s, n in new.items()], schema)
    is_new = _shard().isin(list(new))
    step = F.when(is_new, F.when(now, 1)).when(now & ~before, 1).when(before & ~now, 2)
    changes = counts.select(_shard().alias("shard"), step.alias("step"), "key").where("step is not null")
    if filters is not None:
        rows = rows.unionByName(filters.where(~F.col("shard").isin(list(new))).withColumn("step", F.lit(0)), allowMissingColumns=True)
    rows = rows.unionByName(changes, allowMissingColumns=True).repartition("shard").sortWithinPartitions("shard", "step")
    return store(spark, rows.mapInArrow(_changed_filters, "shard int, slots bigint, filter binary"), "line_filters")


def _counted(holders: DataFrame) -> DataFrame:
    return (holders.select("doc_id", F.explode("keys").alias("key")).groupBy("key")
            .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc")))


def document_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``keys``, the distinct lines of each of ``docs``
    (``doc_id``, ``text``; other columns are ignored), written to a table.  A
    NULL text has one empty line."""
    return store(docs.sparkSession, docs.select("doc_id", "text").mapInArrow(
        _document_keys, f"doc_id {_id_type(docs)}, keys array<binary>"), "line_holders")


def insert_documents(lines: DataFrame, index: LineIndex | None = None) -> LineIndex:
    """The index with the documents of ``lines``, as ``document_lines`` returns them.

    Every row counts as a document.  A NULL ``doc_id`` is smaller than any other.
    """
    spark, holders = lines.sparkSession, lines
    counts = _counted(holders).withColumn("n_before", F.lit(0).cast("long"))
    if index is not None:
        counts = (counts.unionByName(index.counts.withColumn("n_before", F.col("n_docs"))).groupBy("key")
                  .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"), F.sum("n_before").alias("n_before")))
        holders = holders.unionByName(index.holders)
    counts = store(spark, counts, "line_counts")
    return LineIndex(holders, counts, _updated_filters(counts, index and index.filters))


def delete_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents whose ``doc_id`` is in ``doc_ids``.
    Ids that it lacks change nothing."""
    spark, doc_ids = doc_ids.sparkSession, doc_ids.select("doc_id").distinct()
    fewer = store(spark, _counted(index.holders.join(doc_ids, "doc_id", "left_semi")).toDF("key", "gone", "last_gone"), "line_deletions")
    holders = store(spark, index.holders.join(doc_ids, "doc_id", "left_anti"), "line_holders")
    counts = index.counts.drop("n_before").join(fewer, "key", "left")
    # Lines whose last document went get the last one of those that are left.
    orphans = counts.where(F.col("last_doc") == F.col("last_gone")).select("key")
    last = (holders.select("doc_id", F.explode("keys").alias("key")).join(orphans, "key", "left_semi")
            .groupBy("key").agg(F.max("doc_id").alias("last_left")))
    lost = F.coalesce(F.col("last_doc") == F.col("last_gone"), F.lit(False))
    counts = store(spark, counts.join(last, "key", "left").select(
        "key", (F.col("n_docs") - F.coalesce("gone", F.lit(0))).alias("n_docs"),
        F.when(lost, F.col("last_left")).otherwise(F.col("last_doc")).alias("last_doc"), F.col("n_docs").alias("n_before")), "line_counts")
    filters = _updated_filters(counts, index.filters)
    return LineIndex(holders, counts.where("n_docs > 0"), filters)


def _passing(batches: Iterator) -> Iterator:
    """Lines that their shard's filter lets pass.  Rows come sorted by shard and
    share, each with its filter first; without one, no line is repeated."""
    import numpy as np

    group, filled = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = batch["shard"].to_numpy().astype(np.int64) * SPREAD + batch["share"].to_numpy()
        starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        for a, b in zip(starts.tolist(), np.append(starts[1:], len(groups)).tolist()):
            if groups[a] != group:
                group, data = groups[a], batch["filter"][a].as_py()
                filled = None if data is None else CuckooFilter.from_bytes(data)
                a += data is not None
            if filled is not None and a < b:
                lines = batch.slice(a, b - a).select(["doc_id", "key"])
                passes = filled.contains(_as_numbers(lines["key"]))
                if passes.any():
                    yield lines.take(np.flatnonzero(passes))


def lost_lines(lines: DataFrame, index: LineIndex) -> DataFrame:
    """``doc_id`` and ``lost``, the keys of the lines that the documents of
    ``lines`` lose: those in at least ``MIN_DOCS`` documents of the index, but
    for the document with the largest ``doc_id`` among them."""
    id_type = _id_type(lines)
    lines = lines.select("doc_id", F.explode("keys").alias("key")).select(
        _shard().alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int").alias("share"), "doc_id", "key")
    shares = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("share")
    rows = (index.filters.select("shard", shares, "filter").unionByName(lines, allowMissingColumns=True)
            .repartition("shard", "share").sortWithinPartitions("shard", "share", F.col("filter").isNull()))
    passing = rows.mapInArrow(_passing, f"doc_id {id_type}, key binary")
    repeated = index.counts.where(F.col("n_docs") >= MIN_DOCS).select("key", "last_doc")
    lost = passing.join(repeated, "key").where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
    return lost.groupBy("doc_id").agg(F.collect_set("key").alias("lost"))


def _kept_texts(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        rows = []
        for text, lost in zip(batch.column(1), batch.column(2)):
            text = text.as_py() or ""
            n = text.count("\n") + 1
            if lost.is_valid:
                gone = set(lost.as_py())
                kept = [line for line, key in zip(text.split("\n"), line_keys(text)) if key not in gone]
                rows.append(("\n".join(kept), n, n - len(kept)))
            else:
                rows.append((text, n, 0))
        types = pa.string(), pa.int64(), pa.int64()
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]],
                                         ["doc_id", "text", "n_lines", "n_dropped"])


def without_repeated_lines(docs: DataFrame, lines: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` as ``doc_id``, the ``text`` that is left, ``n_lines`` (before)
    and ``n_dropped``.  ``lines`` are those of ``docs``, which are in the index."""
    lost = lost_lines(lines, index).withColumnRenamed("doc_id", "_id")
    rows = docs.select("doc_id", "text").join(lost, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select("doc_id", "text", "lost")
    return rows.mapInArrow(_kept_texts, f"doc_id {_id_type(docs)}, text string, n_lines bigint, n_dropped bigint")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without repeated lines: line counts and a digest of what is left."""
    docs = spark.read.parquet(table_file(root, "documents"))
    lines = document_lines(docs)
    return without_repeated_lines(docs, lines, insert_documents(lines)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
