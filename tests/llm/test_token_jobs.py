"""Encoding, packing, near duplicates, archives, scoring and the pipeline
against plain versions."""

from __future__ import annotations

import itertools
import math
import re
from functools import partial

import numpy as np
import pytest

import corpus_pipeline
from panelspark.llm import hidden_markov, lexicon, near_dup, packing, tokens, warc
from panelspark.llm.components import connected_components
from panelspark.session import new_table_path
from panelspark.sources.files import store


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.load_tokenizer(tokens.vocabulary_file())


def test_lexicon_finds_its_words_only():
    words = {w.encode(): np.arange(n % 4, dtype="<u4").tobytes() for n, w in enumerate(["a", "ab", "abc", "bc", "xbc", "é", "running", "sinning", ""])}
    found = lexicon.Lexicon(lexicon.compile_lexicon(words))
    assert all(found.find(w.decode()) == ids for w, ids in words.items())
    assert [found.find(w) for w in ("b", "abcd", "runn", "è", "q")] == [None] * 5
    assert lexicon.Lexicon(lexicon.compile_lexicon({})).find("a") is None


def test_plan_equals_best_fit_piece_by_piece():
    random = np.random.default_rng(3)
    for _ in range(20):
        counts = {int(k): int(random.integers(1, 40)) for k in random.integers(1, 65, 12)}
        rooms = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fit = min((r for r in rooms if r >= length), default=None)
                if fit is None:
                    rooms.append(64 - length)
                else:
                    rooms[rooms.index(fit)] -= length
        slots = packing.plan_slots(counts, 64)
        assert max(first + -(-placed // each) for _, _, placed, each, first, _ in slots) == len(rooms)


def similar_groups(texts):
    """Component and shingle count of each text, comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(3 * g, len(s)) for g, s in zip(group, sets)]


def test_samples_of_long_texts_are_comparable():
    random = np.random.default_rng(13)
    long = np.unique(random.integers(0, 1 << 63, 20_000, np.uint64) * np.uint64(2))
    (level, whole), (other, part) = near_dup.text_sample(long), near_dup.text_sample(long[::4])
    assert (level, other) == (3, 1) and len(whole) <= 4 * near_dup.SAMPLE
    samples = [np.frombuffer(x, np.uint32) for x in (whole, part)]
    cut = samples[1][samples[1] < 1 << (32 - level)]
    assert near_dup.shared_counts([samples[0]], [cut])[0, 0] == len(cut) == len(np.intersect1d(*samples))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(3, 3), (50, 49), (49, 50)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), partial(store, spark)).collect()}
    assert found == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(8, 30)} | {50: 49}


def archived(spark, payloads):
    pages = spark.createDataFrame([(i, None if i % 2 else f"http://x.example/ü {i}\r\nX: y", p) for i, p in enumerate(payloads)],
                                  "page_id long, url string, payload string")
    folder = new_table_path(spark, "archives")
    written = warc.write_archives(warc.revisits(pages), folder, "2024-01-01T00:00:00Z")
    return written, warc.read_archives(spark, folder)


def made_up_model(random, outputs):
    n = hidden_markov.STATES
    gives = random.uniform(0.01, 0.2, (outputs, n))
    gives[hidden_markov.FILLER] = 1
    return hidden_markov.Model(random.dirichlet(np.ones(n)), random.dirichlet(np.ones(n), n), gives)


def test_forward_recursion_is_exact_over_segments():
    random = np.random.default_rng(1)
    model = made_up_model(random, 600)
    texts = [random.integers(2, 599, size) for size in (1, 5, hidden_markov.SEGMENT, 3 * hidden_markov.SEGMENT + 1)]
    found = hidden_markov.log10_probabilities(model, *hidden_markov._segments([hidden_markov.packed(t) for t in texts], 599)[:2])
    for text, score in zip(texts, found):
        state, total = model.before, 0.0
        for c in text:
            state = state @ model.moves * model.outputs[c]
            total, state = total + math.log10(state.sum()), state / state.sum()
        assert math.isclose(score, total, rel_tol=1e-9)


def test_expected_counts_equal_summing_all_paths():
    n = hidden_markov.STATES
    model = made_up_model(np.random.default_rng(2), 6)
    texts = [[2, 3, 2, 0], [5, 4, 6, 5, 0], [0]]  # output 5 and up: rare words
    segments, sizes, starts = hidden_markov._segments([hidden_markov.packed(t) for t in texts], 5)
    assert list(sizes) == [1, 1, 1] and list(starts) == [0, 0, 2, 2]
    moved, before, outputs = np.zeros((n, n)), np.zeros(n), np.zeros((7, n))
    for text in texts:
        paths = {}
        for path in itertools.product(range(n), repeat=len(text) + 1):
            chance = model.before[path[0]]
            for i, c in enumerate(text):
                chance *= model.moves[path[i], path[i + 1]] * model.outputs[min(c, 5), path[i + 1]]
            paths[path] = chance
        total = sum(paths.values())
        for path, chance in paths.items():
            before[path[0]] += chance / total
            for i, c in enumerate(text):
                moved[path[i], path[i + 1]] += chance / total
                outputs[c, path[i + 1]] += chance / total
    for mine, brute in zip(hidden_markov.expected_counts(model, segments, np.ones(3, bool)), (moved, before, outputs)):
        assert np.allclose(mine, brute)


def topics(seed, texts, words, length):
    """Texts in two made-up languages of so many words each that share no words."""
    random = np.random.default_rng(seed)
    return [" ".join(f"{'xy'[i % 2]}{n}" for n in random.integers(0, words, length)) for i in range(texts)]
