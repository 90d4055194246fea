"""Near-duplicate documents by a MinHash forest.

Documents are compared by their distinct five-word shingles.  Each document
gets ``TREES`` labels of ``DEPTH`` min-hashes; each hash is in two labels, with
other hashes before it.  Sorting the documents by one
label puts those with the longest common prefix next to each other, so crowded
regions are told apart by deeper hashes and sparse ones by few.  Neighbours that
look alike by all their hashes become candidates, candidates are confirmed on
their full shingle sets, and confirmed links are joined into groups.

This sees only a few neighbours of each document.  So all documents that share
the first ``BAND`` hashes of a label are then compared with each other, unless
they are in one group already.  How crowded a region is has no influence on
what this finds: of pairs that are 75 percent alike, it misses about one in
40,000, and fewer of closer ones.  Tasks compare the shingles themselves and
return only links that join groups, so many texts that are almost alike cost
time in these tasks but no further rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelspark.llm.components import connected_components
from panelspark.llm.expressions import set_others_aside
from panelspark.sources.files import scratch_tables, store
from panelspark.sources.tables import table_file

SHINGLE_WORDS = 5
MIN_PERCENT = 75
TREES, DEPTH = 32, 8
# Labels by which documents are sorted to find neighbours; they hold each hash once.
ORDERS = TREES // 2
HASHES = TREES * DEPTH // 2
# First hashes of a label that documents share to be compared across groups.
BAND = 4
# Neighbours compared on either side in each order.
REACH = 8
# Share of hashes with equal last digits (of 16) below which a pair is no
# candidate: five standard deviations under what the similarity to find gives.
MIN_EQUAL_HASHES = 0.58
SHINGLES_AT_ONCE = 4096
# Words whose hashes a worker remembers, about 40 MB.
REMEMBERED_WORDS = 250_000
PAIRS_AT_ONCE = 1 << 16
# Shingles that stand for a text when bands are compared.  Longer texts are
# sampled, which blurs their similarity; what is less than five standard
# deviations below the similarity to find goes on to be confirmed.
SAMPLE = 4096
MIN_SAMPLED_PERCENT = 70
# Documents of a band that one task compares with as many others.
BLOCK = 2048
ROWS_AT_ONCE, COLUMNS_AT_ONCE = 256, 4096
# Most bits of a filter for documents: 8 MB, however many documents there are.
FILTER_BITS = 1 << 26


class _WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def _constants():
    import numpy as np

    random = np.random.default_rng(20)
    odd = random.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
    factors = random.integers(0, 1 << 31, (HASHES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
    return _WordHashes(), odd, factors, random.integers(0, 1 << 32, (HASHES, 1), np.uint32)


@lru_cache(maxsize=1)
def label_hashes():
    """The hashes in each tree's label: runs of neighbours in half of the trees,
    evenly spread ones in the other half."""
    import numpy as np

    runs = np.arange(HASHES).reshape(-1, DEPTH)
    return np.vstack([runs, np.arange(HASHES).reshape(DEPTH, -1).T])


def shingle_set(text: str | None):
    """Sorted 64-bit hashes of a text's distinct shingles.  A text with fewer
    words than a shingle is one shingle; one without words has none."""
    import numpy as np

    hashes, odd, _, _ = _constants()
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # lowers A-Z only
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if len(words) < SHINGLE_WORDS:
        values = np.append(values, np.zeros(SHINGLE_WORDS - len(words), np.uint64))
    n = len(values) - SHINGLE_WORDS + 1
    summed = sum(values[i:n + i] * odd[i] for i in range(SHINGLE_WORDS))
    return np.unique((summed ^ (summed >> np.uint64(32))) * odd[0])


def min_hashes(shingles):
    """The smallest value of each hash function over a set of shingles."""
    import numpy as np

    _, _, factors, offsets = _constants()
    short, least = (shingles >> np.uint64(32)).astype(np.uint32), None
    for at in range(0, len(short), SHINGLES_AT_ONCE):
        part = (short[at:at + SHINGLES_AT_ONCE] * factors + offsets).min(axis=1)
        least = part if least is None else np.minimum(least, part)
    return np.zeros(HASHES, np.uint32) if least is None else least


def mixed(least):
    """Min-hashes spread over all 32 bits.  Those of long texts are small
    numbers, whose upper bits alone are nearly always 0."""
    import numpy as np

    return least * np.uint32(0x9E3779B1)


def packed_digits(least):
    """A hexadecimal digit of each min-hash, two to a byte."""
    import numpy as np

    digits = (least >> 12 & 15).astype(np.uint8)
    return digits[0::2] << 4 | digits[1::2]


def _sketches(batches: Iterator) -> Iterator:
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            shingles = shingle_set(text.as_py())
            least = mixed(min_hashes(shingles))
            same = np.array([shingles.sum(), (shingles * shingles).sum()], np.uint64).tobytes()
            rows.append((doc_id.as_py(), len(shingles), same, (least >> 16).astype(">u2")[label_hashes()].tobytes(),
                         packed_digits(least).tobytes()))
        if rows:
            types = batch.schema.field(0).type, pa.int64(), pa.binary(), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["doc_id", "n_shingles", "set_id", "labels", "sketch"])
    # Workers outlive their tasks, and later stages need the memory.
    _constants()[0].clear()


@lru_cache(maxsize=1)
def _equal_digits():
    """How many of two packed digits are equal, by their exclusive or."""
    import numpy as np

    xor = np.arange(256)
    return ((xor >> 4 == 0) * 1 + (xor & 15 == 0)).astype(np.uint8)


def _neighbours(batches: Iterator) -> Iterator:
    """Alike pairs among rows that come sorted by tree and label."""
    import numpy as np
    import pyarrow as pa

    kept, equal_digits = None, _equal_digits()
    for batch in batches:
        table = pa.Table.from_batches([batch] if kept is None else [kept, batch]).combine_chunks()
        n, old = table.num_rows, 0 if kept is None else kept.num_rows
        kept = table.slice(max(0, n - REACH)).combine_chunks().to_batches()[0] if n else None
        if n < 2:
            continue
        tree, doc = table["tree"].to_numpy(), table["doc_id"].to_numpy()
        label = np.frombuffer(b"".join(table["label"].to_pylist()), ">u2").reshape(n, DEPTH)
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(n, HASHES // 2)
        near = (tree[1:] == tree[:-1]) & (label[1:, 0] == label[:-1, 0])
        region = np.append(0, np.cumsum(~near))
        crowded = (np.bincount(region) > REACH + 1)[region]
        alike = np.zeros((REACH + 1, n), np.float32)
        for step in range(1, min(REACH, n - 1) + 1):
            at = np.flatnonzero(region[step:] == region[:-step])
            at = at[at + step >= old]  # earlier pairs came with the batch before
            for some in np.array_split(at, len(at) // PAIRS_AT_ONCE + 1):
                alike[step, some] = equal_digits[sketch[some] ^ sketch[some + step]].sum(axis=1) / HASHES
        alike[alike < MIN_EQUAL_HASHES] = 0
        # In a crowded region a document's most alike neighbour on either side
        # stands for the rest, which are compared again if this leaves them in
        # different groups.
        back = np.zeros_like(alike)
        for step in range(1, min(REACH, n - 1) + 1):
            back[step, step:] = alike[step, :-step]
        best, best_back = alike.max(axis=0), back.max(axis=0)
        pairs = []
        for step in range(1, min(REACH, n - 1) + 1):
            found = alike[step, :-step]
            chosen = (found > 0) & (~crowded[:-step] | (found == best[:-step]) | (found == best_back[step:]))
            at = np.flatnonzero(chosen)
            pairs.append(np.stack([doc[at], doc[at + step]]))
        pairs = np.concatenate(pairs, axis=1)
        if pairs.size:
            yield pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=0)), pa.array(pairs.max(axis=0))], ["a", "b"])


def candidate_pairs(sketches: DataFrame) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of documents that look alike."""
    trees = F.array(*[F.struct(F.lit(t).alias("tree"), F.substring("labels", 2 * DEPTH * t + 1, 2 * DEPTH).alias("label"))
                      for t in range(ORDERS)])
    rows = sketches.select("doc_id", "sketch", F.explode(trees).alias("t")).select("t.*", "doc_id", "sketch")
    ordered = rows.repartitionByRange("tree", "label", "doc_id").sortWithinPartitions("tree", "label", "doc_id")
    return ordered.mapInArrow(_neighbours, "a bigint, b bigint").distinct()


def _whole_tasks(batches: Iterator) -> Iterator:
    """Rows that come sorted by ``task``, as tables that never part a task."""
    import numpy as np
    import pyarrow as pa

    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        task = batch["task"].to_numpy()
        if held and held[-1]["task"][-1].as_py() != task[0]:
            yield pa.Table.from_batches(held)
            held = []
        last = int(np.searchsorted(task, task[-1]))
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def text_sample(shingles) -> tuple[int, bytes]:
    """32-bit hashes of a text's shingles.  Each level halves the shingles kept,
    the same ones in every text, until at most ``SAMPLE`` are left."""
    import numpy as np

    level = max(0, (len(shingles) - 1) // SAMPLE).bit_length()
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    return level, np.unique(short[short < 1 << (32 - level)]).tobytes()


def shared_counts(a: list, b: list):
    """Sizes of the intersections of each sample in ``a`` with each in ``b``."""
    import numpy as np

    sizes = [len(x) for x in a + b]
    place, times = np.unique(np.concatenate(a + b), return_inverse=True, return_counts=True)[1:]
    row, often = np.repeat(np.arange(len(sizes)), sizes), times > 1
    column = (np.cumsum(often) - 1)[place]
    used = np.flatnonzero(often[place])
    used = used[np.argsort(column[used], kind="stable")]
    row, column = row[used], column[used]
    shared = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, int(often.sum()), COLUMNS_AT_ONCE):
        at = slice(*np.searchsorted(column, [start, start + COLUMNS_AT_ONCE]))
        has = np.zeros((len(sizes), COLUMNS_AT_ONCE if often.sum() > COLUMNS_AT_ONCE else int(often.sum())), np.float32)
        has[row[at], column[at] - start] = 1
        shared += has[:len(a)] @ has[len(a):].T
    return shared


def _joining_pairs(doc, group, block, across, level, samples) -> Iterator:
    """Pairs of a task's documents that may link different groups."""
    import numpy as np

    for top in np.unique(level):
        # Texts that differ by more than a level differ too much in size.
        ones, others = np.flatnonzero(level == top), np.flatnonzero((level == top) | (level == top - 1))
        cut = {i: samples[i][:np.searchsorted(samples[i], (1 << int(32 - top)) - 1, "right")] for i in others.tolist()}
        percent = MIN_SAMPLED_PERCENT if top else MIN_PERCENT
        for x in range(0, len(ones), ROWS_AT_ONCE):
            one = ones[x:x + ROWS_AT_ONCE]
            for y in range(0, len(others), ROWS_AT_ONCE):
                other = others[y:y + ROWS_AT_ONCE]
                differ = (group[one][:, None] != group[other]) & (~across[one][:, None] | (block[one][:, None] != block[other]))
                differ &= (level[other] < top) | (one[:, None] < other)  # each pair once
                if not differ.any():
                    continue
                shared = shared_counts([cut[i] for i in one.tolist()], [cut[i] for i in other.tolist()])
                sizes = [np.array([len(cut[i]) for i in some.tolist()]) for some in (one, other)]
                union = sizes[0][:, None] + sizes[1] - shared
                i, j = np.nonzero(differ & (100 * shared >= percent * union))
                if not len(i):
                    continue
                # One link that is certain stands for all between two groups.
                certain = (100 * (shared[i, j] - 1) >= MIN_PERCENT * (union[i, j] + 1)) & (top == 0)
                low, high = (f(group[one[i]], group[other[j]]) for f in (np.minimum, np.maximum))
                order = np.lexsort((high, low, ~certain))
                first = np.append(True, (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0))
                keep = order[first | ~certain[order]]
                yield doc[one[i[keep]]], doc[other[j[keep]]]


def _across_groups(batches: Iterator) -> Iterator:
    import numpy as np
    import pyarrow as pa

    for table in _whole_tasks(batches):
        task = table["task"].to_numpy()
        columns = [table[c].to_numpy() for c in ("doc_id", "component", "block", "across", "level")]
        samples = [np.frombuffer(x.as_py(), np.uint32) for x in table["sample"]]
        starts = np.flatnonzero(np.append(True, task[1:] != task[:-1]))
        found = []
        for a, b in zip(starts.tolist(), np.append(starts[1:], len(task)).tolist()):
            found += _joining_pairs(*[c[a:b] for c in columns], samples[a:b])
        if found:
            one, other = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one, other)), pa.array(np.maximum(one, other))], ["a", "b"])


def texts_of(docs: DataFrame, ids: DataFrame, convert: Callable, schema: str, keep: Callable) -> DataFrame:
    """What ``convert`` makes of the shingles of documents in ``ids`` (distinct
    ``doc_id``), with that ``doc_id``, stored by ``keep``.

    Texts are not shuffled: a filter of bounded size tells every task which
    documents may be meant, and only their shingles are joined with ``ids``.
    """
    import numpy as np

    ids, chunk = keep(ids, "wanted"), 1 << 15  # bits of one bitmap
    size = min(FILTER_BITS, max(chunk, 1 << (32 * ids.count()).bit_length()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(size)).alias("at")
    maps = (ids.select(place).groupBy(F.floor(F.col("at") / chunk).alias("chunk"))
            .agg(F.expr(f"bitmap_construct_agg(at % {chunk})").alias("bits")).collect())
    bits = np.zeros((size // chunk, chunk // 8), np.uint8)
    for r in maps:
        bits[r["chunk"]] = np.frombuffer(r["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits.tobytes())
    fields = list(to_arrow_schema(StructType.fromDDL(schema)))

    def rows(batches: Iterator) -> Iterator:
        import pyarrow as pa

        bits = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            at = batch["at"].to_numpy()
            meant = batch.take(np.flatnonzero(bits[at >> 3] >> (at & 7).astype(np.uint8) & 1))
            if meant.num_rows:
                made = [convert(shingle_set(t.as_py())) for t in meant["text"]]
                arrays = [pa.array([m[i] for m in made], f.type) for i, f in enumerate(fields)]
                yield pa.RecordBatch.from_arrays([meant["doc_id"], *arrays], ["doc_id", *[f.name for f in fields]])

    some = docs.select("doc_id", "text", place).mapInArrow(rows, f"doc_id bigint, {schema}")
    found = keep(some.join(ids, "doc_id", "left_semi"), "shingles")
    shared.destroy()
    return found


def links_across_groups(sketches: DataFrame, groups: DataFrame, docs: DataFrame, keep: Callable) -> DataFrame:
    """Pairs ``a`` < ``b`` that share a band, are in different groups, and may
    link them.  ``groups`` has ``node`` and ``component``; a document that it
    lacks is a group of its own.

    Bands of more than ``BLOCK`` documents are cut into blocks, and each pair of
    blocks is a task.
    """
    bands = F.array(*[F.xxhash64(F.lit(t), F.substring("labels", 2 * DEPTH * t + 1, 2 * BAND)) for t in range(TREES)])
    rows = (sketches.join(groups, sketches["doc_id"] == groups["node"], "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("component"), F.explode(bands).alias("band")))
    # Most bands hold one group only.
    same = rows.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count(F.lit(1)).alias("n"))
    mixed_bands = same.where("least < most").select("band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    shared = keep(rows.join(mixed_bands, "band"), "mixed_bands")
    block = F.pmod(F.xxhash64("doc_id", "band"), F.col("blocks")).cast("int")
    placed = shared.withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = placed.select(F.xxhash64("band", F.least("block", "with"), F.greatest("block", "with")).alias("task"),
                          (F.col("block") != F.col("with")).alias("across"), "block", "component", "doc_id")
    samples = texts_of(docs, shared.select("doc_id").distinct(), text_sample, "level int, sample binary", keep)
    ordered = tasks.join(samples, "doc_id").repartition("task").sortWithinPartitions("task")
    return ordered.mapInArrow(_across_groups, "a bigint, b bigint").distinct()


def confirmed_links(pairs: DataFrame, docs: DataFrame, keep: Callable) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = texts_of(docs, involved, lambda s: (s.astype("int64"),), "shingles array<bigint>", keep)
    both = (pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
            .withColumn("shared", F.size(F.array_intersect("a_set", "b_set"))))
    union = F.size("a_set") + F.size("b_set") - F.col("shared")
    return both.where(100 * F.col("shared") >= MIN_PERCENT * union).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents (``doc_id`` whole numbers; ``text``; other columns are ignored).

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links) and ``kept`` (whether it is that document).
    NULL, empty and blank texts have no shingles and stay on their own.  Rows
    that share a ``doc_id`` are linked if their texts are; a row whose
    ``doc_id`` is NULL has no links, and its group is NULL too.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with scratch_tables(spark) as keep:
        sketches = keep(docs.mapInArrow(
            _sketches, "doc_id bigint, n_shingles bigint, set_id binary, labels binary, sketch binary"), "sketches")
        # Equal sets need no comparison: their smallest document stands for them.
        filled = sketches.where("n_shingles > 0 and doc_id is not null")
        copies = filled.groupBy("n_shingles", "set_id").agg(F.min("doc_id").alias("first_id"))
        distinct = filled.join(copies.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
        pairs = keep(candidate_pairs(distinct), "candidates")
        groups = connected_components(confirmed_links(pairs, docs, keep), keep)
        missed = keep(links_across_groups(distinct, groups, docs, keep), "candidates")
        groups = connected_components(groups.toDF("a", "b").union(confirmed_links(missed, docs, keep)), keep)
        first = copies.join(groups, copies["first_id"] == groups["node"], "left").select(
            "n_shingles", "set_id", F.coalesce("component", "first_id").alias("component_id"))
        found = (sketches.select("doc_id", "n_shingles", "set_id").join(first, ["n_shingles", "set_id"], "left")
                 .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
                 .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
        return store(spark, found, "near_duplicates")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that nearly repeat an earlier one.

    A ``doc_id`` names one document, so one row stays of those that repeat it.
    Rows without ``doc_id`` are told apart by their text.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), -1 - F.shiftrightunsigned(F.xxhash64("text"), 1))
    kept = near_duplicates(docs.select(key.alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("_key")).distinct()
    rows, names = set_others_aside(docs.withColumn("text", F.struct(key.alias("key"), "text")))
    joined = rows.select(*names.values(), "text.*").join(kept, F.col("key") == F.col("_key"), "left_semi")
    number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return joined.withColumn("_number", number).where("_number = 1").select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(spark.read.parquet(table_file(root, "documents")))
