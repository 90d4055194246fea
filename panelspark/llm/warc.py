"""Web archives (WARC) compressed with Zstandard.

An archive starts with its compression dictionary in a skippable frame; each
record after it is a frame of its own.  Reading checks every record's version,
headers and lengths, and the digest of every payload that is there.  Tasks
write archives of bounded size and read one archive at a time.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from itertools import chain, islice
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 32 * 1024
SAMPLE_RECORDS, SAMPLE_BYTES = 256, 1 << 22
# Uncompressed size at which a task starts its next archive.
ARCHIVE_BYTES = 1 << 25
READ_AHEAD = 1 << 14
RECORDS = ("record_id string, url string, record_type string, refers_to string, payload_bytes bigint, "
           "payload_digest string, payload binary")


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: for a payload that also comes with a larger
    ``page_id``, the largest of those, else NULL.  Payloads under ``min_bytes``
    always stand for themselves.  A NULL ``payload`` is empty."""
    keyed = pages.withColumn("payload", F.coalesce("payload", F.lit(""))).withColumn("_digest", F.sha2("payload", 256))
    last = (keyed.where(F.octet_length("payload") >= min_bytes).groupBy("_digest")
            .agg(F.max("page_id").alias("_last"), F.count("*").alias("_n")).where("_n > 1"))
    return (keyed.join(last.drop("_n"), "_digest", "left")
            .withColumn("refers_to", F.when(F.col("_last") != F.col("page_id"), F.col("_last"))).drop("_digest", "_last"))


def _record(record_id: str, url: str, date: str, payload: bytes, refers_to: str | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=~-._"), "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response"}
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def archive_chunks(records: Iterator[bytes]) -> Iterator[bytes]:
    """The bytes of one archive: a dictionary made from its first records, when
    there are enough to make one, then a frame for each record."""
    import zstandard

    sample, held = [], 0
    for record in islice(records, SAMPLE_RECORDS):
        sample.append(record)
        held += len(record)
        if held >= SAMPLE_BYTES:
            break
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:DICTIONARY_BYTES] for r in sample])
        stored = zstandard.ZstdCompressor().compress(trained.as_bytes())
        yield struct.pack("<II", DICTIONARY_MAGIC, len(stored)) + stored
        compressor = zstandard.ZstdCompressor(dict_data=trained)
    except zstandard.ZstdError:  # too few or too small records
        compressor = zstandard.ZstdCompressor()
    yield from map(compressor.compress, chain(sample, records))


def write_archives(pages: DataFrame, folder: str, date: str) -> int:
    """Write rows ``page_id``, ``url``, ``payload``, ``refers_to`` (a page_id or
    NULL) as archives in a new ``folder`` of the shared file system; returns the
    number of records.  A NULL url is empty.  A task that runs again replaces
    its own files whole."""
    from pyarrow import fs

    def write(batches: Iterator) -> Iterator:
        import pyarrow as pa

        files, root = fs.FileSystem.from_uri(folder)
        context, total = TaskContext.get(), 0

        def records() -> Iterator[bytes]:
            for batch in batches:
                for page, url, payload, other in zip(*batch.columns):
                    refers_to = None if other.as_py() is None else f"urn:page:{other}"
                    yield _record(f"urn:page:{page}", url.as_py() or "", date, payload.as_py().encode(), refers_to)

        pending, part = records(), 0
        for first in pending:
            def bounded(size: int = 0) -> Iterator[bytes]:
                nonlocal total
                record = first
                while record is not None:
                    total, size = total + 1, size + len(record)
                    yield record
                    record = next(pending, None) if size < ARCHIVE_BYTES else None

            name = f"{root}/part-{context.partitionId():05d}-{part:04d}.warc.zst"
            attempt = f"{name}.{context.taskAttemptId()}"
            with files.open_output_stream(attempt) as out:
                for chunk in archive_chunks(bounded()):
                    out.write(chunk)
            files.move(attempt, name)
            part += 1
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["records"])

    made, path = fs.FileSystem.from_uri(folder)
    made.create_dir(path)
    rows = pages.select("page_id", "url", "payload", "refers_to")
    return rows.mapInArrow(write, "records bigint").agg(F.coalesce(F.sum("records"), F.lit(0))).head()[0]


def frames(content) -> Iterator[bytes]:
    """The decompressed frames of an archive, its dictionary applied."""
    import zstandard

    content, at, trained = memoryview(content), 0, None
    if len(content) >= 8 and struct.unpack("<I", content[:4])[0] == DICTIONARY_MAGIC:
        at = 8 + struct.unpack("<I", content[4:8])[0]
        stored = bytes(content[8:at])
        if len(stored) + 8 != at:
            raise ValueError("the archive ends inside its dictionary")
        if stored.startswith(FRAME_MAGIC):
            stored = zstandard.ZstdDecompressor().decompress(stored)
        trained = zstandard.ZstdCompressionDict(stored)
    decompressor = zstandard.ZstdDecompressor(dict_data=trained) if trained else zstandard.ZstdDecompressor()
    while at < len(content):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(content):
                raise ValueError("the archive ends inside a record")
            chunk = content[at:at + READ_AHEAD]
            parts.append(frame.decompress(chunk))
            at += len(chunk) - len(frame.unused_data)
        yield b"".join(parts)


def _headers(text: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in text.decode("utf-8").split("\r\n")[1:])}


def parse_record(record: bytes) -> tuple:
    """Fields of ``RECORDS`` from a record; raises ValueError when it is not
    well formed.  A revisit has no payload and tells the full payload's size and
    digest in its headers."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    if not head.startswith(b"WARC/1.") or not gap:
        raise ValueError("a record does not start with WARC headers")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"a record lacks {', '.join(sorted(missing))}")
    if len(rest) != int(fields["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"{fields['warc-record-id']}: its length is not the one in its headers")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size, digest = int(_headers(http).get("content-length", len(payload))), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] == "revisit":
        payload = None
    elif size != len(payload) or digest and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError(f"{fields['warc-record-id']}: its payload does not match its size or digest")
    other = fields.get("warc-refers-to")
    return (fields["warc-record-id"].strip("<>"), fields.get("warc-target-uri"), fields["warc-type"],
            other and other.strip("<>"), size, digest, payload)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder`` (columns ``RECORDS``).

    ``payloads=False`` checks payloads but leaves them NULL.  A malformed
    archive stops the job.  An archive is held in memory whole, so it should be
    no larger than a few hundred MB."""
    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa

        types = (pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
        names = [x.split()[0] for x in RECORDS.split(", ")]
        for batch in batches:
            for content in batch.column(0):
                rows = map(parse_record, frames(content.as_buffer()))
                while some := list(islice(rows, 256)):
                    columns = list(zip(*some)) if payloads else [*list(zip(*some))[:-1], [None] * len(some)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("content").mapInArrow(read, RECORDS)
