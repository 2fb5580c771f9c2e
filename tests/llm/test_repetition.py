"""Periodic runs against a search that tries every start and period; texts are made up here."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm.repetition import find_runs, periodic_runs

TEXTS = st.lists(st.one_of(
    st.lists(st.integers(0, 1), max_size=70), st.lists(st.integers(0, 3), max_size=60),
    st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=17), st.integers(1, 5), st.lists(st.integers(0, 2), max_size=9)).map(lambda t: t[2] + t[0] * t[1] + t[2]),
), max_size=4)


def plain_runs(words, least):
    """(start, length, period) of all maximal runs, by trying every period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i) + 1
    return sorted((a, n, q) for (a, n), q in found.items())


@settings(max_examples=1500, deadline=None)
@given(TEXTS, st.sampled_from([7, 12]))
def test_runs_equal_an_exhaustive_search(texts, least):
    words = np.array([w for t in texts for w in t], np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    runs = find_runs(words, owner, least)
    first = np.cumsum([0, *map(len, texts)])
    got = [sorted((a - first[i], b - a, q) for a, b, q in zip(runs.start, runs.stop, runs.period) if owner[a] == i) for i in range(len(texts))]
    assert got == [plain_runs(t, least) for t in texts]


def collapsed(words, runs):
    gone = {i for a, n, q in runs for i in range(a + q, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_documents_keep_their_order_and_words(docs):
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "É à b É à b É à b É à b É à b", "again " * 40_000, "漢字 x " * 12]
    for _ in range(150):
        part = [f"w{rng.randrange(9)}" for _ in range(rng.randrange(1, 12))]
        text = part * rng.randrange(1, 6) + [f"w{rng.randrange(300)}" for _ in range(rng.randrange(30))]
        texts.append(rng.choice(["", " "]) + rng.choice([" ", "\n\n", "\t"]).join(text) + rng.choice(["", " \r"]))
    got = periodic_runs(docs(texts).withColumnRenamed("lang", "runs").withColumnRenamed("source", "n_words"))
    assert got.columns == ["doc_id", "n_words", "runs", "collapsed"]
    rows = {r.doc_id: r for r in got.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(r) for r in rows[i].runs]
        assert rows[i].n_words == len(words)
        assert runs == ([(0, 40_000, 1)] if i == 5 else plain_runs(words, 12))
        assert rows[i].collapsed == collapsed(words, runs)


def test_an_empty_table_and_short_limits(docs):
    assert periodic_runs(docs(["a"]).limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_runs(np.zeros(9, np.int64), np.zeros(9, np.int64), 3)
