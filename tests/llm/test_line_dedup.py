"""Line deduplication against a plain version, while documents come and go."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from panelspark.llm.cuckoo import CuckooFilter, slots_for
from panelspark.llm.line_dedup import delete_documents, document_lines, insert_documents, lost_lines, without_repeated_lines

BLANKS = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, keys string"


def expected_texts(docs: dict[int, str | None]) -> dict[int, tuple]:
    def key(line):
        return line.strip(BLANKS).translate({c: c + 32 for c in range(65, 91)})

    holders = defaultdict(set)
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def made_up_documents(seed: int, ids) -> dict[int, str | None]:
    pick = random.Random(seed)
    lines = [f"{'É' * 3} a line that some of the documents share {i}" for i in range(40)] + ["é" * 19, "é" * 20, "", "short", "\x1c" + "x" * 19]
    common = "All documents have this line in common"
    docs = {i: "\n".join(pick.choice([str.upper, str.lower, str])(pick.choice(lines)) + pick.choice(["", " ", "\r", "\x1f"])
                         for _ in range(pick.randrange(12))) + "\n" + pick.choice(["", "\t"]) + common for i in ids}
    return docs | {min(docs): None, max(docs): ""}


def rows(spark, docs):
    return spark.createDataFrame([(i, t, "own") for i, t in docs.items()], SCHEMA)


def kept(spark, docs, index):
    table = rows(spark, docs)
    return {r[0]: tuple(r)[1:] for r in without_repeated_lines(table, document_lines(table), index).collect()}


def test_documents_come_and_go(spark):
    first, second = made_up_documents(1, range(0, 120, 2)), made_up_documents(2, range(1, 160, 2))
    index = insert_documents(document_lines(rows(spark, first)))
    assert kept(spark, first, index) == expected_texts(first)
    both = first | second
    index = insert_documents(document_lines(rows(spark, second)), index)
    assert kept(spark, both, index) == expected_texts(both)
    gone = [i for i in both if i % 3 or i > 100]
    index = delete_documents(index, spark.createDataFrame([(i,) for i in [*gone, 7, 5000]], "doc_id long"))
    left = {i: t for i, t in both.items() if i not in gone and i != 7}
    assert kept(spark, left, index) == expected_texts(left)
    assert {r["doc_id"] for r in index.holders.collect()} == set(left)


def test_odd_documents(spark):
    line = "this line occurs in several documents"
    # NULL ids, repeated rows and a long text.
    docs = spark.createDataFrame([(None, line), (None, line), (4, line), (4, line), (3, (line + "\n") * 20_000)], "doc_id long, text string")
    lines = document_lines(docs)
    found = sorted((tuple(r) for r in without_repeated_lines(docs, lines, insert_documents(lines)).collect()), key=str)
    assert found == sorted([(None, "", 1, 1)] * 2 + [(4, line, 1, 0)] * 2 + [(3, "", 20_001, 20_000)], key=str)
    none = document_lines(docs.limit(0))
    assert lost_lines(none, insert_documents(none)).count() == 0


def test_filters_find_what_they_hold():
    keys = np.random.default_rng(3).integers(0, 1 << 63, (60_000, 2), np.uint64) * np.uint64(2)
    held, other = keys[:20_000], keys[20_000:]
    filled = CuckooFilter.empty(slots_for(len(held)))
    filled.insert(held[:5_000])
    filled.insert(held[5_000:])
    assert filled.table.size and filled.contains(held).all() and filled.contains(other).mean() < 0.001
    filled.delete(held[:15_000])
    again = CuckooFilter.from_bytes(filled.to_bytes())
    assert again.contains(held[15_000:]).all() and again.contains(held[:15_000]).mean() < 0.001
    again.delete(held[15_000:])
    assert not again.table.any()


def test_a_filter_that_is_too_small_passes_every_key():
    keys = np.random.default_rng(4).integers(0, 1 << 63, (500, 2), np.uint64)
    filled = CuckooFilter.empty(64)
    filled.insert(keys)
    assert not filled.table.size and filled.contains(keys).all()
