"""Line-first quality rules for documents.

Each line is judged on its own: too many symbols, a navigation menu, a
boilerplate notice or a fragment without closing punctuation.  Failing lines
are removed, and a document that loses too large a share of its words is
rejected.  Document-level counts (repeated lines, repeated three-word windows)
reject texts that repeat themselves.

Everything is a column expression over one row, so the job is a single scan
without a shuffle and a very long text costs time in proportion to its length
(times the logarithm for one sort).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.expressions import WORD, let, set_others_aside, text_or_empty, words_of
from panelspark.sources.tables import table_file

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Share of a document's words that may go with its failing lines.
MAX_LOST = 0.5
# A line with a symbol or an exclamation for every third word is no prose.
MAX_MARKS_PER_WORD = 0.34
MARKS = r"[#*$%&|<>{}=~^\\]+|!{2,}"
SEPARATORS = r"[|»›•·]|\s[>/]\s"
CLOSING = r"[.!?…:;。！？][\"'”’»)\]]*\s*$"
MIN_OPEN_LINE_WORDS = 4
BOILERPLATE = (
    r"(?i)\b(cookie policy|privacy policy|terms of (use|service)|enable javascript|lorem ipsum|"
    r"all rights reserved|sign up for our newsletter|skip to (main )?content|click here to)\b"
)
MAX_BOILERPLATE_WORDS = 40

# Bits of a packed window key that hold the window's position.
_POSITION_BITS = 31


def _neighbour_equal(items: Column, key) -> Column:
    """Elements of a sorted array whose ``key`` equals that of a neighbour."""
    return F.filter(items, lambda x, i: F.coalesce(key(x) == key(F.get(items, i + 1)), F.lit(False))
                    | F.coalesce(key(x) == key(F.get(items, i - 1)), F.lit(False)))


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs more than once.

    Windows are sorted as packed (hash, position) numbers.  Those that share a
    hash are compared as strings, so a hash collision cannot change the count.
    """
    def window(i: Column) -> Column:
        return F.concat_ws(" ", F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    hashed = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.shiftleft(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), _POSITION_BITS)
        .bitwiseOR(i.cast("long")))

    def confirmed(packed: Column) -> Column:
        candidates = _neighbour_equal(packed, lambda x: F.shiftright(x, _POSITION_BITS))
        texts = F.transform(candidates, lambda x: let(
            x.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int"),
            lambda i: F.struct(window(i).alias("window"), i.alias("at"))))
        return let(F.sort_array(texts), lambda t: F.sort_array(
            F.transform(_neighbour_equal(t, lambda x: x["window"]), lambda x: x["at"])))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, i: F.least(
            F.lit(3), F.coalesce(F.get(starts, i + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    return let(F.sort_array(hashed), lambda packed: let(confirmed(packed), covered))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text")


def line_passes(line: Column) -> Column:
    """Whether a line that has words reads as prose."""
    def judged(n: Column) -> Column:
        marked = F.regexp_count(line, F.lit(MARKS)) > n * MAX_MARKS_PER_WORD
        navigation = let(F.regexp_count(line, F.lit(SEPARATORS)), lambda found: (found >= 3) & (found * 4 >= n))
        boilerplate = (n <= MAX_BOILERPLATE_WORDS) & line.rlike(BOILERPLATE)
        fragment = (n < MIN_OPEN_LINE_WORDS) & ~line.rlike(CLOSING)
        return ~(marked | navigation | boilerplate | fragment)

    return let(F.size(words_of(line)), judged)


def assess(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct column ``quality`` to ``docs``.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (counts over the whole text), ``base_failed`` (too short
    or mostly repeated), ``clean_text`` (lines that pass, joined by newlines),
    ``lost`` (share of words on removed lines) and ``kept``.  A NULL, empty or
    blank text has no words and is rejected.  An existing column of that name
    is replaced.
    """
    body = text_or_empty(text)

    def measured(t: Column, words: Column, lines: Column) -> Column:
        filled = F.filter(lines, lambda x: x.rlike(WORD))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(t, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_window_words(words).alias("n_repeat_words"),
            F.array_join(F.filter(lines, lambda x: ~x.rlike(WORD) | line_passes(x)), "\n").alias("clean_text"),
        )

    counts = let(body, lambda t: let(words_of(t), lambda w: let(F.split(t, "\n"), lambda x: measured(t, w, x))))

    def judged(q: Column) -> Column:
        failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])
        lost = F.when(q["n_words"] > 0, 1 - F.size(words_of(q["clean_text"])) / q["n_words"]).otherwise(0.0)
        return let(lost, lambda x: F.struct(*[q[c].alias(c) for c in COUNTS], failed.alias("base_failed"), x.alias("lost"),
                                            (~failed & (x <= MAX_LOST)).alias("kept")))

    return docs.withColumn("quality", let(counts, judged))


def keep_clean(docs: DataFrame) -> DataFrame:
    """The documents that pass, with failing lines removed and ``n_chars``, if
    there is such a column, brought up to date."""
    # A filter on the verdict would apply the rules twice, so passing rows are
    # taken from an array that has them only.
    rows, names = set_others_aside(docs)
    passing = F.filter(F.array("quality"), lambda q: q["kept"])
    judged = assess(rows).select(*names.values(), F.explode(F.transform(passing, lambda q: q["clean_text"])).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return judged.select(*[(new[c] if c in new else F.col(names[c])).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    docs = spark.read.parquet(table_file(root, "documents"))
    return assess(docs.select("doc_id", "text")).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                              "base_failed", "kept", "lost")])
