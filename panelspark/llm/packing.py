"""Packing documents into fixed-length training sequences.

The number of pieces of each length is enough to plan the packing: best fit
runs over those counts, longest first, and places whole ranges of equal pieces
at once.  Each piece then takes the slot that its rank among the pieces of its
length points to.  The plan's size depends on the sequence length alone.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.tokens import vocabulary_file, worker_encoder
from panelspark.sources.files import store
from panelspark.sources.tables import table_file

SEQUENCE_TOKENS = 2048
END_ID = 0


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each document's ids and an end id.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and
    ``ids_crc32``.  A NULL or empty text is one piece with the end id alone.
    """
    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder, end = worker_encoder(vocabulary), END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                types = (batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit placement of ``counts[length]`` pieces of each length.

    Returns ranges of slots: length, first rank, pieces, pieces per sequence,
    first sequence, and offset of the first piece in it.
    """
    room_of: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, sequences)
    rooms: list[int] = []  # the keys in order
    slots, opened = [], 0

    def free(room: int, first: int, sequences: int) -> None:
        if room and sequences:
            if not room_of[room]:
                insort(rooms, room)
            room_of[room].append((first, sequences))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room = capacity
                first, sequences = opened, -(-left // (room // length))
                opened += sequences
            else:
                room = rooms[at]
                first, sequences = room_of[room].pop()
                if not room_of[room]:
                    rooms.pop(at)
            each = room // length
            placed = min(left, sequences * each)
            full, rest = divmod(placed, each)
            slots.append((length, rank, placed, each, first, capacity - room))
            free(room - each * length, first, full)
            free(room - rest * length, first + full, int(rest > 0))
            used = full + (rest > 0)
            free(room, first + used, sequences - used)
            rank, left = rank + placed, left - placed
    return slots


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and
    ``length`` (1 to ``capacity``).  ``pieces`` is read three times, so pass a
    stored table."""
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most one per length
    slots = spark.createDataFrame(plan_slots(counts, capacity), "length bigint, first_rank bigint, placed bigint, "
                                                                 "each bigint, first_sequence bigint, first_offset bigint")
    # A common length is numbered in shards, each starting where the last ended.
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sharded = pieces.withColumn("_shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    sizes = sharded.groupBy("length", "_shard").count()
    before = Window.partitionBy("length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    within = F.row_number().over(Window.partitionBy("length", "_shard").orderBy("doc_id", "piece")) - 1
    ranked = sharded.withColumn("_within", within).join(bases, ["length", "_shard"]).withColumn("_rank", F.col("_base") + F.col("_within"))
    nth = F.col("_rank") - F.col("first_rank")
    # A few slot ranges per length.
    return (ranked.join(F.broadcast(slots), "length").where((nth >= 0) & (nth < F.col("placed")))
            .select(*pieces.columns, (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                    (F.col("first_offset") + nth % F.col("each") * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode, cut and pack documents; the pieces are stored before planning."""
    return pack(store(docs.sparkSession, cut_documents(docs, vocabulary or vocabulary_file()), "pieces"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of all documents."""
    return pack_documents(spark.read.parquet(table_file(root, "documents")))
