"""BPE encoding through a lexicon of frequent words.

The corpus's most frequent words are compiled into a minimal acyclic automaton:
words share prefixes and suffixes, and the path of a word adds up to its number,
which leads to its ids.  The automaton is one file of plain numbers that every
worker of a machine maps into memory instead of holding a copy.  Words outside
it are merged by the tokenizer, so the ids are exact for any text.
"""

from __future__ import annotations

import io
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.expressions import text_or_empty, words_of
from panelspark.llm.frequency import most_frequent
from panelspark.llm.tokens import WordEncoder, vocabulary_file
from panelspark.session import shared_dir
from panelspark.sources.files import store
from panelspark.sources.tables import table_file

# Bound on the compiled words, and so on the automaton's size.
LEXICON_WORDS = 1 << 15
MAX_WORD_BYTES = 64
# Size at which a worker hands its results on.
OUTPUT_BYTES = 1 << 22


def compile_lexicon(entries: dict[bytes, bytes]):
    """Pack words and their ids (4 bytes each) into one array.

    Layout: numbers of states, columns and words, and the first state; then the
    column of each byte (0: in no word); then per state and column the state
    that follows (from 1) above the number of words it skips; then per state
    whether a word ends there; then where each word's ids start; then all ids.
    """
    import numpy as np

    words = sorted(entries)
    states: dict[tuple, int] = {}

    def state(low: int, high: int, depth: int) -> int:
        """The state of words[low:high], which agree on ``depth`` bytes.  Equal
        continuations give equal tuples and so the same state."""
        ends = low < high and len(words[low]) == depth
        skipped, edges, at = int(ends), [], low + int(ends)
        while at < high:
            after = bisect_left(words, words[at][:depth] + bytes([words[at][depth] + 1]), at, high) \
                if words[at][depth] < 255 else high
            edges.append((words[at][depth], state(at, after, depth + 1), skipped))
            skipped, at = skipped + after - at, after
        return states.setdefault((ends, tuple(edges)), len(states))

    root = state(0, len(words), 0)
    used = sorted({byte for word in words for byte in word})
    columns = np.zeros(256, "<u8")
    columns[used] = range(1, len(used) + 1)
    follow = np.zeros((len(states), len(used) + 1), "<u8")
    for (_, edges), number in states.items():
        for byte, target, skip in edges:
            follow[number, int(columns[byte])] = target + 1 << 32 | skip
    starts = np.cumsum([0] + [len(entries[w]) // 4 for w in words])
    ids = np.frombuffer(b"".join(entries[w] for w in words), "<u4")
    sizes = [*follow.shape, len(words), root]
    return np.concatenate([np.asarray(x, "<u8") for x in (
        sizes, columns, follow.ravel(), [ends for ends, _ in states], starts, ids)])


class Lexicon:
    """Look-ups in a compiled lexicon."""

    def __init__(self, packed):
        states, self.width, words, self.root = (int(x) for x in packed[:4])
        parts, at = [], 4
        for size in (256, states * self.width, states, words + 1):
            parts.append(packed[at:at + size])
            at += size
        self.columns = bytes(parts[0].astype("u1"))
        self.follow, self.ends, self.starts = (memoryview(x) for x in parts[1:])
        self.ids = packed[at:]

    def find(self, word: str) -> bytes | None:
        state, number, follow, width = self.root, 0, self.follow, self.width
        for column in word.encode("utf-8", "surrogatepass").translate(self.columns):
            step = follow[state * width + column]
            if not step:
                return None
            state, number = (step >> 32) - 1, number + (step & 0xFFFFFFFF)
        return self.ids[self.starts[number]:self.starts[number + 1]].astype("<u4").tobytes() if self.ends[state] else None


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """Up to ``limit`` most frequent words over all texts."""
    words = docs.select(F.explode(words_of(text_or_empty("text"))).alias("word"))
    counts = words.where(F.octet_length("word") <= MAX_WORD_BYTES).groupBy("word").count()
    # Words that occur once are merged as fast as they would be looked up.
    return [word for word, _ in most_frequent(store(docs.sparkSession, counts.where("count > 1"), "word_counts"), limit)]


def share_lexicon(spark: SparkSession, words: list[str], vocabulary: str) -> str:
    """Compile ``words``, write the file to the shared folder, and have Spark
    place it on every executor.  Returns its name there."""
    import numpy as np
    from pyarrow import fs

    encoder = WordEncoder(vocabulary)
    packed = compile_lexicon({w.encode(): ids for w, ids in zip(words, encoder.encode(words))})
    filesystem, folder = fs.FileSystem.from_uri(shared_dir(spark))
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    filesystem.create_dir(folder)
    content = io.BytesIO()
    np.save(content, packed)
    with filesystem.open_output_stream(f"{folder}/{name}") as out:
        out.write(content.getvalue())
    spark.sparkContext.addFile(f"{shared_dir(spark).rstrip('/')}/{name}")
    return name


@lru_cache(maxsize=1)
def _worker_tools(vocabulary: str, name: str) -> tuple[WordEncoder, list[str]]:
    """Encoder with the mapped lexicon, and the token of each id, per worker."""
    import numpy as np

    encoder = WordEncoder(vocabulary, Lexicon(np.load(SparkFiles.get(name), mmap_mode="r")).find)
    size = encoder.tokenizer.get_vocab_size(with_added_tokens=True)
    return encoder, [encoder.tokenizer.id_to_token(i) for i in range(size)]


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Ids of every text and the text they decode to.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit numbers) and
    ``decoded``.  A NULL or empty text has no ids and decodes to nothing.
    """
    name = share_lexicon(docs.sparkSession, frequent_words(docs), vocabulary)

    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder, tokens = _worker_tools(vocabulary, name)
        for batch in batches:
            names, rows, size = ["doc_id", "ids", "decoded"], [], 0
            types = batch.schema.field(0).type, pa.binary(), pa.string()
            for at, ids in enumerate(encoder.encode(x.as_py() for x in batch.column(1))):
                # The vocabulary has no decoder of its own: tokens are joined by spaces.
                text = " ".join(map(tokens.__getitem__, memoryview(ids).cast("I")))
                rows.append((batch.column(0)[at].as_py(), ids, text))
                size += len(ids) + len(text)
                if size > OUTPUT_BYTES or at + 1 == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, size = [], 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary, decoded string")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    docs = spark.read.parquet(table_file(root, "documents")).select("doc_id", "text")
    return encode_and_decode(docs, vocabulary_file()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
