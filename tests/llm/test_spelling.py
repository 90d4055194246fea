"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from panelspark.llm.spelling import pivotal_places, spelling_variants


def one_edit_away(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_variants(texts: list[str | None]) -> dict[str, tuple]:
    lowered = "\n".join(t or "" for t in texts).translate({c: c + 32 for c in range(65, 91)})
    counts = {w: n for w, n in Counter(re.findall("[a-zÀ-ÿ]+", lowered)).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit_away(v, w)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def found_variants(spark, texts):
    rows = spelling_variants(spark.createDataFrame([(t, 1, "own") for t in texts], "text string, n int, word string")).collect()
    assert len(rows) == len({r["word"] for r in rows})
    return {r["word"]: tuple(r) for r in rows}


def test_variants_of_made_up_words(spark):
    pick = random.Random(5)
    words = ["".join(pick.choice("abé") for _ in range(pick.choice([4, 5, 6, 7]))) for _ in range(250)]
    words += ["receive", "recieve", "receve", "reçeive", "RECEIVE", "aaaaa", "aaaaaa", "aaaaaaa", "bbbbbbbbbbbb", "bbbbbbbbbbb"]
    texts = [None, "", " 12 \n"] + [" ".join([w] * pick.choice([1, 2, 3, 5, 11, 23, 50])) + pick.choice(["-", "1", "\n"]) + w for w in words]
    expected = expected_variants(texts)
    assert any(row[2] != row[1] and row[1] for row in expected.values())  # some forms have forms
    assert found_variants(spark, texts) == expected


def test_long_words_and_no_words(spark):
    # A made-up run of letters without a space.
    texts = [" ".join(["ab" * 5000] * 3), " ".join(["ab" * 5000 + "c"] * 7), "abc abc abc"]
    assert found_variants(spark, texts) == expected_variants(texts)
    assert found_variants(spark, [None]) == {}


def test_pivots_do_not_overlap_and_are_rare():
    assert pivotal_places([(0, 9), (1, 1), (2, 2)]) == (0, 2)
    assert pivotal_places([(0, 5), (3, 1), (5, 2)]) == (3, 5)
