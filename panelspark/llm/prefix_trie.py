"""Which conversations begin alike: the trie of their turns.

A node of the trie is a distinct sequence of first turns; its members are the
conversations that start with it.  Conversations are sorted by their turns, so
the members of every node stand in one interval.  In the sorted order each
conversation has a number of turns in common with the one before it.  A sparse
table of range minima over these numbers tells, by binary search to the left
and to the right, how far a prefix reaches.  Sizes, leaves and saved words of a
subtree are then differences of running sums.

Every range of the sorted order is handled by one task.  Only prefixes that
touch the edge of a range can go on in the next one: at most the turns of two
conversations per range.  Their parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.expressions import text_or_empty, words_of
from panelspark.sources.files import store

KEY_BYTES = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()
_PIECES = """part int, key binary, parent_key binary, depth bigint, conv_id bigint, parent_conv_id bigint,
    n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends string, ends_sha256 string,
    at_end boolean, words_before bigint, words_through bigint"""


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order, as ``conv_id`` and ``path``: structs
    of ``key``, which tells role and text, and ``words``, the text's word count.

    ``turns`` has rows ``conv_id``, ``turn``, ``role``, ``text``; other columns
    are ignored.  Turns are ordered by number (NULL first), then role and text;
    repeated rows stay; a NULL role or text is empty.  Rows with a NULL
    ``conv_id`` belong to no conversation.
    """
    turn = F.struct("turn", text_or_empty("role").alias("role"), text_or_empty("text").alias("text"))
    ordered = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.md5(F.concat_ws(":", F.char_length(t["role"]), t["role"], t["text"])).alias("key"),
        F.size(words_of(t["text"])).alias("words"))).alias("path"))


def shared_turns(keys, start, depth):
    """How many first turns each row has in common with the row before; -1 for
    the first row.  Row ``i`` has ``depth[i]`` turns from ``keys[start[i]]`` on."""
    import numpy as np

    shared = np.full(len(depth), -1)
    shared[1:] = common = np.minimum(depth[1:], depth[:-1])
    row = np.repeat(np.arange(1, len(depth)), common)
    at = np.arange(len(row)) - np.repeat(np.cumsum(common) - common, common)
    differs = (keys[start[row] + at] != keys[start[row - 1] + at]).any(axis=1)
    np.minimum.at(shared, row[differs], at[differs])
    return shared


def sparse_table(values) -> list:
    """Minima of all runs of 1, 2, 4, ... values, by their first place."""
    import numpy as np

    levels, width = [values], 1
    while 2 * width <= len(values):
        levels.append(np.minimum(levels[-1][:-width], levels[-1][width:]))
        width *= 2
    return levels


def extents(table: list, row, depth):
    """First and last row that share at least ``depth`` turns with ``row``, each
    found by binary search over the range minima of ``shared_turns``."""
    import numpy as np

    n, left, right = len(table[0]), row.copy(), row.copy()
    for level in reversed(range(len(table))):
        width, least = 1 << level, table[level]
        inside = left >= width
        left -= width * (inside & (least[np.where(inside, left - width + 1, 0)] >= depth))
        inside = right + width < n
        right += width * (inside & (least[np.where(inside, right + 1, 0)] >= depth))
    return left, right


def range_minimum(table: list, left, right):
    """The smallest value between two places, both included."""
    import numpy as np

    level = np.frexp(right - left + 1)[1] - 1
    least = np.empty(len(left), table[0].dtype)
    for k in np.unique(level):
        at = level == k
        least[at] = np.minimum(table[k][left[at]], table[k][right[at] - (1 << k) + 1])
    return least


def _prefix_keys(keys) -> list[bytes]:
    """One key for each number of first turns, from none on."""
    found = [b""]
    for key in keys:
        found.append(hashlib.md5(found[-1] + key.tobytes()).digest())
    return found


def _range_nodes(batches: Iterator) -> Iterator:
    """The trie of one range of the sorted conversations."""
    import numpy as np
    import pyarrow as pa

    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    n, ids = table.num_rows, table["conv_id"].to_numpy()
    labels = table["label"].to_pylist()
    depth = np.fromiter(map(len, labels), np.int64, n) // KEY_BYTES
    start = np.cumsum(depth) - depth
    keys = np.frombuffer(b"".join(labels), np.uint64).reshape(-1, KEY_BYTES // 8)
    words = np.append(0, np.cumsum(table["words"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)))
    shared = shared_turns(keys, start, depth)

    # A row brings the prefixes that the row before lacks.
    new = depth - shared
    first = np.cumsum(new) - new
    row = np.repeat(np.arange(n), new)
    level = np.arange(len(row)) - first[row] + shared[row] + 1
    minima = sparse_table(shared)
    left, right = extents(minima, row, level)
    # It hangs them below the prefix that both rows have.
    home, _ = extents(minima, np.arange(1, n), shared[1:])
    parent = np.arange(len(row)) - 1
    brings = np.flatnonzero(new[1:])
    parent[first[1:][brings]] = (first[home] + shared[1:] - shared[home] - 1)[brings]

    members = right - left + 1
    smallest = range_minimum(sparse_table(ids), left, right)
    leaf = np.cumsum(np.append(shared[1:] < depth[:-1], False))
    leaves = leaf[right] - np.where(left > 0, leaf[left - 1], 0)
    in_common = np.cumsum(words[start + np.maximum(shared, 0)] - words[start])
    before = words[start[row] + np.maximum(level - 1, 0)] - words[start[row]]
    saved = in_common[right] - in_common[left] - (members - 1) * before

    # Equal conversations follow each other by id, and only the first is new.
    ends = [None] * len(row)
    opens = np.flatnonzero(new)
    for a, b in zip(opens, np.append(opens[1:], n)):
        ends[first[a] + new[a] - 1] = ",".join(map(str, ids[a:b].tolist()))
    at_start, at_end = left == 0, right == n - 1
    first_keys, last_keys = _prefix_keys(keys[:depth[0]]), _prefix_keys(keys[start[-1]:])
    key = [first_keys[d] if s else last_keys[d] if e else None for d, s, e in zip(level.tolist(), at_start.tolist(), at_end.tolist())]
    parents = parent.tolist()
    columns = [
        np.full(len(row), TaskContext.get().partitionId(), np.int32), key, [None] + [key[p] for p in parents[1:]],
        level, smallest, pa.array(smallest[parent], mask=parent < 0), members,
        np.bincount(parent[1:], minlength=len(row)), leaves, saved,
        [e if k is not None else None for e, k in zip(ends, key)],
        [None if k is not None else hashlib.sha256(e.encode()).hexdigest() if e else NO_ENDS for e, k in zip(ends, key)],
        at_end, before, words[start[row] + level] - words[start[row]]]
    types = [pa.int32(), pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.int64()]
    names = [c.split()[0] for c in _PIECES.split(",")]
    yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)], names)


def _digest_ends(batches: Iterator) -> Iterator:
    """Digests of lists that come in pieces, sorted by key and place.  Only one
    piece is held at a time, however long a list is."""
    import pyarrow as pa

    key, digest = None, None
    for batch in batches:
        done = []
        for k, ends in zip(batch.column(0).to_pylist(), batch.column(2)):
            if k == key:
                digest.update(b",")
            else:
                done += [] if digest is None else [(key, digest.hexdigest())]
                key, digest = k, hashlib.sha256()
            digest.update(ends.as_py().encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))],
                                         ["key", "ends_sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def _joined_nodes(edge: DataFrame) -> DataFrame:
    """Add up the parts of prefixes that touch an edge of a range."""
    # What the first row of a range shares with the last one of the range before.
    borders = edge.groupBy("part").agg(
        F.max(F.when(F.col("goes_on"), F.col("depth"))).alias("shared"),
        F.max(F.when(F.col("goes_on"), F.col("words_through"))).alias("shared_words"),
        F.max(F.when(F.col("at_end"), F.col("depth"))).alias("last_depth"))
    following = F.lead("shared").over(Window.orderBy("part"))  # one row per range
    borders = borders.select("part", "shared", "shared_words", F.coalesce(following < F.col("last_depth"), F.lit(True)).alias("ends_in_leaf"))
    parts = edge.join(F.broadcast(borders), "part")
    return parts.groupBy("key").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.first("parent_key").alias("parent_key"),
        F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - F.when(F.col("goes_on") & (F.col("shared") > F.col("depth")), 1).otherwise(0)).alias("n_children"),
        F.sum(F.col("n_leaves") + F.when(F.col("at_end") & F.col("ends_in_leaf"), 1).otherwise(0)).alias("n_leaves"),
        F.sum(F.col("saved_tokens") + F.when(F.col("goes_on"), F.col("shared_words") - F.col("words_before")).otherwise(0)).alias("saved_tokens"))


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """All nodes of the trie of ``paths``, as ``conversation_paths`` returns
    them (one row per ``conv_id``; an empty path is a conversation without turns).

    A node has ``conv_id`` (its smallest member), ``depth`` (turns, 0 for the
    root), ``parent_conv_id`` (NULL for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself
    included), ``saved_tokens`` (words that need not be computed again if each
    node of the subtree is computed once for all its members) and ``ends_sha256``
    (digest of the ids of the conversations that end here, ascending and joined
    by commas).  No conversations give no nodes.
    """
    spark = paths.sparkSession
    label = F.unhex(F.array_join(F.transform("path", lambda t: t["key"]), ""))
    rows = paths.select(F.col("conv_id").cast("long").alias("conv_id"), label.alias("label"), F.transform("path", lambda t: t["words"]).alias("words"))
    ordered = rows.repartitionByRange("label", "conv_id").sortWithinPartitions("label", "conv_id")
    pieces = store(spark, ordered.mapInArrow(_range_nodes, _PIECES), "trie_ranges")
    goes_on = F.row_number().over(Window.partitionBy("key").orderBy("part")) > 1
    edge = store(spark, pieces.where("key is not null").withColumn("goes_on", goes_on), "trie_edges")
    ends = (edge.where("ends is not null").select("key", "part", "ends").repartition("key").sortWithinPartitions("key", "part")
            .mapInArrow(_digest_ends, "key binary, ends_sha256 string"))
    joined = store(spark, _joined_nodes(edge).join(ends, "key", "left"), "trie_joined")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    names = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    crossing = joined.join(names, "parent_key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    # A prefix may have very many children, but not within one range.
    inner = pieces.where("key is null")
    names = edge.select("part", F.col("key").alias("parent_key")).join(names, "parent_key")
    below = inner.where("parent_key is not null").drop("parent_conv_id").join(names, ["part", "parent_key"])
    return (inner.where("parent_key is null").select(columns).unionByName(below.select(columns)).unionByName(crossing.select(columns)))
