"""The head of a word count, for what every worker holds in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Steps into which each doubling of a count is divided.
STEPS = 64


def most_frequent(counts: DataFrame, limit: int) -> list[tuple[str, int]]:
    """Up to ``limit`` most frequent words of ``counts`` (``word``, ``count``),
    as pairs, the most frequent first and ties by word.

    Sorting with a limit would send ``limit`` words from every task to the
    driver.  Here the driver first sees how many words have a count of about
    each size, and then gets only the words above a bound on the count.  Words
    with about the same count come together or, if they are too many, not at all.
    ``counts`` is read twice, so it should be a stored table.
    """
    size = F.floor(F.log2("count") * STEPS)
    sizes = counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words"))
    least, words = None, 0
    for row in sorted(sizes.collect(), reverse=True):  # at most 64 * STEPS rows
        words += row["words"]
        if words > limit:
            break
        least = row["size"]
    if least is None:
        return []
    return sorted(((r["word"], r["count"]) for r in counts.where(size >= least).select("word", "count").collect()),
                  key=lambda r: (-r[1], r[0]))
