"""The most frequent words of a word count."""

from __future__ import annotations

from panelspark.llm.frequency import most_frequent


def test_most_frequent_words(spark):
    rows = [(f"w{i:03d}", 1 + 1000 // (i + 1)) for i in range(300)]
    counts = spark.createDataFrame(rows, "word string, count long").repartition(7)
    assert most_frequent(counts, 300) == sorted(rows, key=lambda r: (-r[1], r[0]))
    found = most_frequent(counts, 20)
    assert found == rows[:len(found)] and 15 <= len(found) <= 20
    # Words that tie stay together, even if none fits then.
    assert most_frequent(counts.selectExpr("word", "5L as count"), 299) == []
    assert most_frequent(counts.limit(0), 10) == []
