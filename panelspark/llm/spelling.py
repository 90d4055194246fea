"""Spelling variants of words, found by pivotal grams.

Two words are near if one inserted, deleted or replaced letter tells them
apart.  Letter pairs (grams) have a common order, the rarest first.  A word's
prefix is its three rarest grams, and its pivots are two of them that do not
overlap.  One changed letter spoils one pivot at most.  So of two near words,
the one whose prefix ends earlier has a pivot that stands in the other's prefix.

A changed letter that is not behind the first pivot is before the second.  So
either the first pivot is at the same place counted from the start, with equal
letters up to it, or the second is at the same place counted from the end, with
equal letters from it on.  Both are joined by equality, together with the
length, so no gram's words are all compared with each other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import xor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.sources.files import store

# Letters of words, after lower-casing A-Z.
LETTERS = "a-zÀ-ÿ"
GRAM, PREFIX, PIVOTS = 2, 3, 2
MIN_CHARS, MIN_COUNT = 5, 3
# A form has at least so many times the occurrences of its variant.
FORM_RATIO = 2
WORDS_AT_ONCE = 500_000


def lower_ascii(text: str) -> str:
    """Lower-case A-Z only."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def _counted(batches: Iterator) -> Iterator:
    """Counts of long enough words, added up over as many texts as fit."""
    import pyarrow as pa

    find, counts = re.compile(f"[{LETTERS}]+").findall, Counter()

    def taken():
        words = [w for w in counts if len(w) >= MIN_CHARS]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(find(lower_ascii(text.as_py() or "")))
            if len(counts) > WORDS_AT_ONCE:
                yield taken()
                counts.clear()
    yield taken()


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` of words with at least ``MIN_CHARS`` letters and
    ``MIN_COUNT`` occurrences in the column ``text``.  A NULL text has none."""
    counted = texts.select("text").mapInArrow(_counted, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def pivotal_places(grams: list[tuple[int, int]]) -> tuple[int, ...]:
    """Places of ``PIVOTS`` grams that do not overlap and are rarest in total.

    ``grams`` has (place, frequency) by place.  ``best[j][k]`` is the cheapest
    choice of ``k`` among the first ``j`` grams.
    """
    best = [[(0, ())] + [None] * PIVOTS]
    for j, (place, cost) in enumerate(grams):
        before = sum(p + GRAM <= place for p, _ in grams[:j])
        row = best[0][:1]
        for k in range(1, PIVOTS + 1):
            options = [best[j][k]]
            if best[before][k - 1]:
                total, places = best[before][k - 1]
                options.append((total + cost, (*places, place)))
            row.append(min(filter(None, options), default=None))
        best.append(row)
    return best[-1][PIVOTS][1]


def word_grams(word: str, frequency: dict[str, int]) -> tuple[tuple[int, str], list[int], tuple[int, ...]]:
    """The last gram of a word's prefix in the common order, the places of the
    prefix, and those of the pivots.  Further places of the last gram belong to
    the prefix, so equal grams need no order among themselves."""
    order = sorted((frequency[word[i:i + GRAM]], word[i:i + GRAM], i) for i in range(len(word) - GRAM + 1))
    last = order[PREFIX - 1][:2]
    first = sorted((i, n) for n, _, i in order[:PREFIX])
    return last, [i for n, gram, i in order if (n, gram) <= last], pivotal_places(first)


class _LetterBits(dict):
    """One of 63 bits for each letter."""

    def __missing__(self, letter: str) -> int:
        bit = self[letter] = 1 << ord(letter) % 63
        return bit


def odd_letters(word: str, bits=_LetterBits()) -> int:
    """Bits of the letters that occur an odd number of times.  Near words
    differ in two of them at most."""
    return reduce(xor, map(bits.__getitem__, word))


def _index_rows(frequency: dict[str, int]):
    """Rows under which words look for near words (pivots) or are found."""
    def rows(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from xxhash import xxh3_64_intdigest as digest

        for batch in batches:
            out = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                (count, gram), prefix, pivots = word_grams(word, frequency)
                letters, size = odd_letters(word), len(word)
                kept = [f"<{word[:place + GRAM]}" for place in prefix] + [f">{word[place:]}" for place in prefix]
                sought = f"<{word[:pivots[0] + GRAM]}", f">{word[pivots[-1]:]}"
                keys = [(f"{size}{k}", False) for k in kept] + [(f"{size + d}{k}", True) for k in sought for d in (-1, 0, 1)]
                out += [(digest(key) - (1 << 63), pivot, word, n, letters, count, gram) for key, pivot in keys]
            types = pa.int64(), pa.bool_(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * len(types), types)],
                                             ["key", "pivot", "word", "n", "letters", "last_n", "last_gram"])
    return rows


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words: ``word``, ``n``, ``other``, ``other_n``, each
    pair in both directions.  ``words`` has distinct ``word`` of at least
    ``MIN_CHARS`` letters as ``word_counts`` takes them, and ``n``."""
    places = F.sequence(F.lit(1), F.char_length("word") - GRAM + 1)
    grams = words.select(F.explode(F.transform(places, lambda i: F.substring("word", i, F.lit(GRAM)))).alias("gram"))
    # Words have 90 different letters, so there are at most 8,100 grams.
    frequency = {r["gram"]: r["count"] for r in grams.groupBy("gram").count().collect()}
    index = store(words.sparkSession, words.select("word", "n").mapInArrow(
        _index_rows(frequency), "key bigint, pivot boolean, word string, n bigint, letters bigint, last_n bigint, last_gram string"),
        "spelling_index")
    a, b = index.where("pivot").alias("a"), index.where("not pivot").alias("b")
    alike = F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & alike & (F.levenshtein("a.word", "b.word", 1) == 1)
                   & (F.struct("a.last_n", "a.last_gram") <= F.struct("b.last_n", "b.last_gram")))
    one, other = F.struct("a.word", "a.n"), F.struct("b.word", "b.n")
    pairs = pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    return both.select("p.a.word", "p.a.n", F.col("p.b.word").alias("other"), F.col("p.b.n").alias("other_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of its forms.  Every round doubles the
    forms followed; occurrences double with each form, so six rounds do for
    any count that fits a long."""
    spark = forms.sparkSession
    roots = store(spark, forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = roots.toDF("root", "next")
        moved = store(spark, roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def spelling_variants(texts: DataFrame) -> DataFrame:
    """Words of the column ``text`` and the forms they are variants of.

    Returns every word that ``word_counts`` finds, with ``form`` (the near word
    with most occurrences, ties to the first in code-point order, if it has at
    least ``FORM_RATIO`` times those of the word; else NULL), ``root`` (the last
    form that is reached over forms; the word itself if it has none), ``n``,
    ``n_near`` (near words) and ``form_n``.  Texts without such words give no rows.
    """
    words = store(texts.sparkSession, word_counts(texts), "word_counts")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other")).alias("best"))
    is_form = -F.col("best.minus_n") >= FORM_RATIO * F.col("n")
    found = store(texts.sparkSession, words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.minus_n")).alias("form_n")), "spelling_forms")
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
