"""A hidden Markov language model trained and applied over the whole corpus.

Every word met in training is an output with probabilities of its own in each
state.  Those of frequent words are held by every worker and learned anew in
every round of Baum-Welch training: workers add up expected counts over all
training texts, Spark sums them by output, and the driver gets one row per
output.  Rare words share one output in these rounds.  The trained model then
passes over the training texts once more to count in which states each of them
occurs.  These counts lie in a table keyed by word, which grows with the
vocabulary, and reach the texts to be scored by a join.  A text's probability is
computed exactly by the scaled forward recursion.

Long texts are cut into segments so that many recursions run side by side.  In
training, a later segment starts from the states' long-run shares; in scoring,
each segment gives a matrix from the state before it to the state after it, and
these are multiplied in order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.expressions import ascii_lower, text_or_empty, words_of
from panelspark.llm.frequency import most_frequent
from panelspark.sources.files import scratch_tables, store
from panelspark.sources.tables import table_file

STATES = 4
ROUNDS = 6
PRIOR_TOKENS = 1000
# Words whose outputs every worker holds.  Others find theirs by a join.
COMMON_WORDS = 1 << 16
SEGMENT = 128
TOKENS_AT_ONCE = 1 << 18
# Outputs: the end of a text, filler, which every state gives with certainty, and
# the common words by frequency.  The last output of a model stands for all rare
# words; a text's own rare words are numbered from there.
END, FILLER, WORDS = 0, 1, 2
# Expected counts of rare words are kept in these parts of a token.
PARTS = 1 << 12
BY_STATE = [f"s{j}" for j in range(STATES)]


class Model(NamedTuple):
    """``before``: state before the first token.  ``moves[i, j]``: from state i
    to j.  ``outputs[c, j]``: output c in state j."""

    before: object
    moves: object
    outputs: object


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all texts, with A-Z in lower case."""
    words = docs.select(F.explode(words_of(text_or_empty("text"))).alias("word"))
    # Lower-casing distinct words is cheaper than lower-casing texts.
    return words.groupBy("word").count().groupBy(ascii_lower(F.col("word")).alias("word")).agg(F.sum("count").alias("count"))


def packed(outputs) -> bytes:
    """Outputs as bytes, the lowest byte of each first, then the next: the high
    ones are nearly all zero and so compress to nothing."""
    import numpy as np

    return np.asarray(outputs, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes):
    import numpy as np

    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _encoded(docs: DataFrame, common: list[tuple[str, int]]) -> DataFrame:
    """Outputs of each text, a sum over its common words, and its distinct rare
    words with how often they occur.  ``row`` tells rows apart."""
    shared = docs.sparkSession.sparkContext.broadcast([(w.encode(), n) for w, n in common])

    def encode(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        places = {w: i for i, (w, _) in enumerate(shared.value, WORDS)}
        rare_place = WORDS + len(places)
        logs = np.log10([1] * WORDS + [n + 1 for _, n in shared.value] + [1])
        types = [pa.int64(), pa.float64(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64())]
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()  # lowers A-Z only
                at = np.fromiter(map(places.get, words, repeat(rare_place)), np.int64, len(words))
                common_logs, unknown, rare = logs[at].sum(), np.flatnonzero(at == rare_place), {}
                numbers = np.array([rare.setdefault(words[i], len(rare)) for i in unknown.tolist()], np.int64)
                at[unknown] += numbers
                rows.append((len(words) + 1, common_logs, packed(np.append(at, END)), list(rare), np.bincount(numbers)))
            if rows:
                kept = [n for n in batch.schema.names if n != "text"]
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                                                 [*kept, "n_tokens", "logs", "outputs", "rare_words", "rare_times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text").mapInArrow(
        encode, f"row bigint, doc_id {kind}, held_out boolean, n_tokens bigint, logs double, outputs binary, "
                "rare_words array<binary>, rare_times array<bigint>")


def _segments(texts: list[bytes], rare: int):
    """Outputs of texts as segments with filler at their ends, one column each,
    the number of segments of each text, and where its rare words start.  Rare
    words are numbered on from ``rare`` over all texts; the last start is their
    total."""
    import numpy as np

    outputs = [unpacked(t) for t in texts]
    sizes = np.array([-(-len(x) // SEGMENT) for x in outputs])
    starts = np.cumsum([0] + [max(int(x.max()) - rare + 1, 0) for x in outputs])
    flat = np.full(int(sizes.sum()) * SEGMENT, FILLER, np.int32)
    for x, at, start in zip(outputs, np.cumsum(sizes) - sizes, starts):
        flat[at * SEGMENT:at * SEGMENT + len(x)] = np.where(x < rare, x, x + start)
    return np.ascontiguousarray(flat.reshape(-1, SEGMENT).T), sizes, starts


def _groups(column, size: int) -> Iterator[list]:
    """Values of a binary column in lists of about ``size`` bytes."""
    group, held = [], 0
    for value in column:
        group.append(value.as_py())
        held += len(group[-1])
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def expected_counts(model: Model, segments, first):
    """Expected moves, states before a text, and outputs over segments
    (Baum-Welch).  ``first`` tells which segments start a text.  Rare words
    are counted one by one if ``segments`` numbers them."""
    import numpy as np

    steps, n = segments.shape
    rare = len(model.outputs) - 1
    gives = model.outputs[np.minimum(segments, rare)]
    forward = np.empty((steps + 1, n, STATES))
    forward[0] = np.where(first[:, None], model.before, np.linalg.matrix_power(model.moves, 1 << 12)[0])
    scale = np.empty((steps, n, 1))
    for t in range(steps):
        reached = forward[t] @ model.moves * gives[t]
        scale[t] = reached.sum(axis=1, keepdims=True)
        forward[t + 1] = reached / scale[t]
    gives /= scale
    moved = np.zeros((STATES, STATES))
    behind, weight = np.ones((n, STATES)), np.empty((steps, n, STATES))
    for t in range(steps - 1, -1, -1):
        weight[t] = forward[t + 1] * behind
        ahead = gives[t] * behind
        real = segments[t] != FILLER
        moved += forward[t][real].T @ ahead[real]
        behind = ahead @ model.moves.T
    outputs = np.stack([np.bincount(segments.ravel(), weight[:, :, j].ravel(), rare + 1) for j in range(STATES)], axis=1)
    outputs[FILLER] = 0
    return moved * model.moves, (forward[0] * behind)[first].sum(axis=0), outputs


def _counted(model: Model, segments, sizes) -> Iterator[tuple]:
    """``expected_counts`` over segments of texts.  Very long texts are taken in
    parts of whole segments."""
    import numpy as np

    first = np.zeros(segments.shape[1], bool)
    first[np.cumsum(sizes) - sizes] = True
    width = TOKENS_AT_ONCE // SEGMENT
    for at in range(0, len(first), width):
        yield expected_counts(model, np.ascontiguousarray(segments[:, at:at + width]), first[at:at + width])


def log10_probabilities(model: Model, segments, sizes) -> list[float]:
    """Exact log10 probability of each text's outputs."""
    import numpy as np

    steps, n = segments.shape
    # One row for each segment and state before it.
    rows, logs = np.tile(np.eye(STATES), (n, 1)), np.zeros((n * STATES, 1))
    for t in range(steps):
        rows = (rows @ model.moves).reshape(n, STATES, STATES) * model.outputs[segments[t]][:, None, :]
        rows = rows.reshape(-1, STATES)
        total = rows.sum(axis=1, keepdims=True)
        rows /= total
        logs += np.log10(total)
    rows, logs = rows.reshape(n, STATES, STATES), logs.reshape(n, STATES)
    highest = logs.max(axis=1)
    rows = rows * (10.0 ** (logs - highest[:, None]))[:, :, None]
    results, at = [], 0
    for size in sizes:
        state, total = model.before, 0.0
        for k in range(at, at + size):
            state = state @ rows[k]
            share = state.sum()
            state, total = state / share, total + math.log10(share) + highest[k]
        results.append(float(total))
        at += size
    return results


def first_model(shares) -> Model:
    """Overall output shares, disturbed a little differently in each state."""
    import numpy as np

    noise = np.random.default_rng(7).uniform(0.5, 1.5, (len(shares), STATES))
    moves = np.full((STATES, STATES), 0.1 / (STATES - 1))
    np.fill_diagonal(moves, 0.9)
    return Model(np.full(STATES, 1 / STATES), moves, _as_shares(shares[:, None] * noise))


def _as_shares(outputs):
    outputs = outputs / outputs.sum(axis=0)
    outputs[FILLER] = 1
    return outputs


def next_model(model: Model, encoded: DataFrame, shares) -> Model:
    """One Baum-Welch round over all texts in ``encoded``.  The overall output
    shares count as ``PRIOR_TOKENS`` more tokens in each state."""
    import numpy as np

    shared = encoded.sparkSession.sparkContext.broadcast(model)
    kinds = len(shares)

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        totals = np.zeros((kinds + STATES + 1, STATES))
        for batch in batches:
            for texts in _groups(batch.column(0), 4 * TOKENS_AT_ONCE):
                segments, sizes, _ = _segments(texts, kinds - 1)
                for moved, before, outputs in _counted(shared.value, np.minimum(segments, kinds - 1), sizes):
                    totals += np.vstack([outputs, moved, before])
        rows = np.flatnonzero(totals.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(totals[rows, j].astype(np.float32)) for j in range(STATES))], ["output", *BY_STATE])

    summed = encoded.select("outputs").mapInArrow(count, "output bigint, " + ", ".join(f"{c} float" for c in BY_STATE)) \
        .groupBy("output").agg(*[F.sum(c).alias(c) for c in BY_STATE])
    totals = np.zeros((kinds + STATES + 1, STATES))
    for row in summed.collect():  # one row per output and state
        totals[row["output"]] = row[1:]
    shared.destroy()
    moves = totals[kinds:-1] + 1e-3
    before = totals[-1] + 1e-3
    return Model(before / before.sum(), moves / moves.sum(axis=1, keepdims=True), _as_shares(totals[:kinds] + PRIOR_TOKENS * shares[:, None]))


def rare_word_states(encoded: DataFrame, model: Model) -> DataFrame:
    """``word``, ``count`` and expected counts by state (in ``PARTS``) of every rare
    word in ``encoded``."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        rare = len(shared.value.outputs) - 1
        for batch in batches:
            found = [np.empty((0, STATES))]
            for texts in _groups(batch.column("outputs"), 4 * TOKENS_AT_ONCE):
                segments, sizes, starts = _segments(texts, rare)
                totals = np.zeros((int(starts[-1]), STATES))
                for _, _, outputs in _counted(shared.value, segments, sizes):
                    own = outputs[rare:][:len(totals)]
                    totals[:len(own)] += own
                found.append(totals)
            found = np.rint(np.concatenate(found) * PARTS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("rare_words").flatten(), batch.column("rare_times").flatten(),
                                              *(pa.array(found[:, j]) for j in range(STATES))], ["word", "times", *BY_STATE])

    counted = encoded.select("outputs", "rare_words", "rare_times").mapInArrow(
        count, "word binary, times bigint, " + ", ".join(f"{c} bigint" for c in BY_STATE))
    return counted.groupBy("word").agg(F.sum("times").alias("count"), *[F.sum(c).alias(c) for c in BY_STATE])


def _scores(encoded: DataFrame, model: Model) -> DataFrame:
    """Log10 probability of each text's outputs, beside its other columns.
    ``found`` lists the factors by state of a text's rare words; those it leaves
    out have factors of 1."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        model = shared.value
        rare = len(model.outputs) - 1
        for batch in batches:
            scores, text = [], 0
            found = batch.column("found")
            ends = np.cumsum(np.append(0, pc.fill_null(pc.list_value_length(found), 0).to_numpy(zero_copy_only=False)))
            number, *factors = (c.to_numpy(zero_copy_only=False) for c in found.flatten().flatten())
            factors = np.stack(factors, axis=1)
            for texts in _groups(batch.column("outputs"), 4 * TOKENS_AT_ONCE):
                segments, sizes, starts = _segments(texts, rare)
                outputs = np.concatenate([model.outputs[:rare], np.repeat(model.outputs[rare:], starts[-1], axis=0)])
                mine = slice(ends[text], ends[text + len(texts)])
                first = np.repeat(starts[:-1], np.diff(ends[text:text + len(texts) + 1]))
                outputs[rare + first + number[mine]] *= factors[mine]
                scores += log10_probabilities(model._replace(outputs=outputs), segments, sizes)
                text += len(texts)
            names = [n for n in batch.schema.names if n not in ("outputs", "found")]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(scores, pa.float64())], [*names, "path_score"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in encoded.schema if f.name not in ("outputs", "found"))
    return encoded.mapInArrow(score, f"{kept}, path_score double")


def score_texts(docs: DataFrame, held_out: Column, common_words: int = COMMON_WORDS) -> DataFrame:
    """Train on the texts that are not ``held_out`` and score all of them.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns a
    row for each row of it, with ``doc_id``, ``held_out``,
    ``n_tokens`` (words and one end), ``n_known`` (those met in training),
    ``train_tokens``, ``base_score`` (add-one word frequencies) and ``score``
    (this model), both log10 probabilities.  A NULL or empty text is its end
    alone.  Rows with a NULL or repeated id are scored like any other.  Without
    training texts every word is unknown.  ``common_words`` bounds what workers
    hold in memory, not which words have outputs of their own.

    In a state that gives a share p of all rare tokens, a rare word with an
    expected count c there counts as c / p + 1 of them.  Unknown words count as 1.
    """
    import numpy as np

    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    with scratch_tables(spark) as keep:
        counts = keep(word_counts(docs.where("not held_out")), "word_counts")
        ends = docs.where("not held_out").count()
        words, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).head()
        common = most_frequent(counts, common_words)
        encoded = keep(_encoded(docs, common), "encoded_texts")
        training = encoded.where("not held_out")

        rare_tokens = words - sum(n for _, n in common)
        shares = np.array([ends + 1, 0, *(n + 1 for _, n in common), rare_tokens + 1], float)
        shares /= shares.sum()
        model = first_model(shares)
        for _ in range(ROUNDS):
            model = next_model(model, training, shares)

        learned = keep(rare_word_states(training, model), "rare_words")
        by_state = learned.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in BY_STATE]).head()
        # Where a state gives next to no rare words, their counts there mean nothing.
        factors = [(F.col(c) / max(total / max(rare_tokens, 1), 1e-6 * PARTS) + 1).cast("float").alias(c) for c, total in zip(BY_STATE, by_state)]
        met = (encoded.select("row", F.posexplode(F.arrays_zip("rare_words", "rare_times")).alias("number", "rare"))
               .select("row", "number", F.col("rare.rare_words").alias("word"), F.col("rare.rare_times").alias("times"))
               .join(learned, "word").select("row", "number", "times", "count", *BY_STATE)
               # Moving plain rows takes less room than moving lists begun before.
               .repartition("row").groupBy("row").agg(
                   F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("rare_logs"), F.sum("times").alias("rare_known"),
                   F.collect_list(F.struct("number", *factors)).alias("found")))
        n_rare = F.aggregate("rare_times", F.lit(0).cast("long"), lambda a, b: a + b)
        scored = _scores(encoded.withColumn("n_rare", n_rare).drop("rare_words", "rare_times").join(met, "row", "left"), model)
        tokens, kinds = words + ends, distinct + (ends > 0)
        logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + math.log10(ends + 1)
        return store(spark, scored.select(
            "doc_id", "held_out", "n_tokens",
            (F.col("n_tokens") - F.col("n_rare") + F.coalesce("rare_known", F.lit(0)) - int(ends == 0)).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (logs - F.col("n_tokens") * math.log10(tokens + kinds + 1)).alias("base_score"),
            (F.col("path_score") - F.col("n_rare") * math.log10(rare_tokens + distinct - len(common) + 1)).alias("score")), "text_scores")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; every seventh or so is held out, by its id's checksum."""
    docs = spark.read.parquet(table_file(root, "documents"))
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
