"""Phrase counts and collocations against plain counting; texts are made up here."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gridloom.llm import phrases
from gridloom.llm.phrases import collocations, phrase_counts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_counts(rows):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(w)
            for k in range(1, 5):
                counts[lang or "und"].update(" ".join(w[i : i + k]) for i in range(len(w) - k + 1))
    return counts, totals


def plain_collocations(rows, top, least, absorbed):
    counts, totals = plain_counts(rows)
    result = []
    for lang, f in counts.items():
        found = []
        candidates = {p: a for p, a in f.items() if a >= least and " " in p}
        for phrase, a in candidates.items():
            w = phrase.split(" ")
            cuts = []
            for k in range(1, len(w)):
                left, right = f[" ".join(w[:k])], f[" ".join(w[k:])]
                cuts.append((2_000_000 * a // (left + right), k, left, right))
            score, _, left, right = min(cuts)
            if not any(len(p.split(" ")) > len(w) and f" {phrase} " in f" {p} " and 100 * b >= absorbed * a for p, b in candidates.items()):
                found.append((-score, -a, phrase.encode(), left, right))
        found.sort()
        result += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(found[:top])]
    return sorted(result)


@pytest.fixture
def rows():
    rng = random.Random(6)
    common = ["New York City Hall", "É à", "of the", "x\x0b y", "漢字 漢字", "a.b,c"]
    texts = [None, "", " .,;\n", "One", "ONE one", "word " * 9000, "last word", "first. word"]
    texts += [" ".join(rng.choice(common) if rng.random() < 0.3 else f"w{rng.randrange(12)}{rng.choice(['', '', '', ',', '!'])}" for _ in range(rng.randrange(60)))
              for _ in range(500)]
    return [(rng.choice(["en", "en", "fr", None, "und"]), t) for t in texts]


@pytest.mark.parametrize("ranges", [1, 7])
def test_counts_equal_plain_counting(spark, rows, ranges, monkeypatch):
    monkeypatch.setattr(phrases, "GATHERED_STATES", 500)
    table = spark.createDataFrame(rows, "lang string, text string").repartition(5).withColumn("part", F.lit("clash"))
    counts, totals = plain_counts(rows)
    got, words = {}, Counter()
    for r in phrase_counts(table, 3, ranges).collect():
        if r.phrase is None:
            words[r.lang] += r.n
        else:
            assert (r.lang, r.phrase) not in got and r.words == r.phrase.count(" ") + 1
            got[r.lang, r.phrase] = r.n
    assert words == totals
    assert got == {(lang, p): n for lang, f in counts.items() for p, n in f.items() if n >= 3}


def test_collocations_equal_a_plain_search(spark, rows):
    table = spark.createDataFrame(rows, "lang string, text string")
    got = sorted(tuple(r) for r in collocations(table, 60, 5, 80).collect())
    assert got == plain_collocations(rows, 60, 5, 80)
    assert {r[0] for r in got} == {"en", "fr", "und"}


def test_an_empty_table_gives_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string"), 10).count() == 0
