"""Each operator against a plain version of itself on small rows made up here, odd ones included."""

import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridloom.llm import decontamination, fertility, licences, mixing, quality, repeats, sharding, simhash, token_files, toxicity
from gridloom.llm.components import component_roots
from gridloom.llm.perfect_hash import PerfectHash
from gridloom.llm.suffix_array import suffix_array

ODD = [None, "", " \n\t ", "one", "one", "É à b <|endoftext|> 漢字", "word " * 3000]


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def test_shards_are_contiguous_and_even(docs):
    rng = random.Random(1)
    table = docs(ODD + [words(rng, rng.randrange(1, 90)) for _ in range(300)])
    got = sharding.balanced_shards(table, sharding.document_bytes(), ["doc_id"], 5).toPandas().sort_values("doc_id")
    assert len(got) == 307 and list(got.columns) == [*table.columns, "shard", "slot"]
    assert (np.diff(got["shard"]) >= 0).all()
    sizes = got["text"].map(lambda t: len((t or "").encode()) + 8)
    assert sizes.groupby(got["shard"]).sum().sub(sizes.sum() / 5).abs().max() <= sizes.max()
    for _, part in got.groupby("shard"):
        assert part["slot"].tolist() == list(range(len(part)))
    assert sharding.balanced_shards(table.limit(0), sharding.document_bytes(), ["doc_id"], 5).count() == 0


def test_shares_fill_up_and_are_shared_again():
    assert mixing.share_out([100, 100, 100], [3, 1, 2], 450, 2) == [200, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert mixing.share_out([0, 10], [3, 1], 15, 2) == [0, 15]


def test_lengths_fit_the_budget_to_the_word():
    rng = random.Random(2)
    for _ in range(200):
        lengths = np.array(sorted(rng.sample(range(1, 60), 6)))
        counts = np.array([rng.randrange(1, 5) for _ in lengths])
        budget = rng.randrange(0, int((lengths * counts).sum()) + 1)
        taken = mixing.fit_lengths(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert 0 <= budget - (taken * lengths).sum() <= 60


def test_mix_meets_targets_and_repeats_itself(docs):
    rng = random.Random(3)
    table = docs(ODD + [words(rng, rng.randrange(1, 60)) for _ in range(400)], source=lambda i: None if i % 4 == 3 else f"s{i % 4}")
    got = mixing.mix_sources(table, mixing.word_count()).toPandas()
    assert len(got) == 407 and got["copies"].between(0, 2).all()
    for target, part in got.groupby("target"):
        assert abs((part["size"] * part["copies"]).sum() - target) <= 1
    again = mixing.mix_sources(table, mixing.word_count()).toPandas()
    assert sorted(zip(got["doc_id"], got["copies"])) == sorted(zip(again["doc_id"], again["copies"]))


def test_simhash_links_all_prints_within_three_bits(spark):
    rng = random.Random(4)
    prints = set()
    for _ in range(150):  # chains of close prints beside lone ones
        at = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 5)):
            prints.add(at)
            for _ in range(rng.randrange(1, 5)):
                at ^= 1 << rng.randrange(64)
    prints = sorted(prints)
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 3:
                root[find(a)] = find(b)
    want = {}
    for p in prints:
        want.setdefault(find(p), set()).add(p)
    table = spark.createDataFrame([(simhash._signed(p),) for p in prints], "print long")
    for crowded in (50_000, 1):  # under the first keys, and under longer ones
        groups = {}
        for node, top in component_roots(simhash.near_links(table, 3, crowded)).collect():
            groups.setdefault(top, set()).add(node % (1 << 64))
        assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_one_document_of_each_group_stays(docs):
    text = words(random.Random(5), 80)
    kept = simhash.one_of_each_group(docs([text, text, None, "", "alone " + text[::-1]])).toPandas()
    assert sorted(kept["doc_id"]) == [0, 2, 4]


def test_contamination_finds_full_passages_and_short_items(docs, spark):
    rng = random.Random(6)
    long, short = words(rng, 30, 10_000), "Tiny benchmark item"
    items = spark.createDataFrame([(10, long), (9, short), (8, long), (7, ""), (6, None)], "item_id long, text string")
    passage = long.split()
    texts = [*ODD, "x " + " ".join(passage[5:18]).upper() + " y", " ".join(passage[5:17]), "a TINY, benchmark... item b", long]
    got = {r["doc_id"]: r for r in decontamination.contamination(docs(texts), items).collect()}
    assert len(got) == len(texts)
    n = len(ODD)
    assert [got[i]["n_hit"] for i in range(len(texts))] == [0] * n + [13, 0, 3, 30]
    assert [got[i]["item_ids"] for i in range(n, n + 4)] == [["10", "8"], [], ["9"], ["10", "8"]]


def test_licences_follow_ordered_rules(docs):
    s = licences.SENTENCES
    texts = [*ODD, "Text.\n" + s["apache-2.0-notice"].upper(), s["mit-grant"] + "\n" + s["mit-keep-notice"], s["mit-keep-notice"] + " " + s["mit-grant"],
             " ".join(s[i] for i in ("bsd-use", "bsd-source", "bsd-binary", "bsd-endorse"))]
    got = {(r["doc_id"], r["licence"]) for r in licences.find_licences(docs(texts)).collect()}
    n = len(ODD)
    assert got == {(n, "Apache-2.0"), (n + 1, "MIT"), (n + 3, "BSD-3-Clause")}


def test_licence_rules_meet_wrapped_headers(docs):
    gpl = """# tool.py
# Copyright (C) 2020 The Authors
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
"""
    apache = """/*
 * Copyright 2020 The Authors
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 */"""
    texts = [gpl, gpl.replace("\n", "\r\n"), apache, "A heading\nLicensed under the\nMIT License\nCopyright 2020"]
    got = {(r["doc_id"], r["licence"]) for r in licences.find_licences(docs(texts)).collect()}
    assert got == {(0, "GPL-3.0-or-later"), (1, "GPL-3.0-or-later"), (2, "Apache-2.0"), (3, "MIT")}


def test_every_licence_rule_meets_its_wording(docs):
    def wrapped(text, width):
        return "\n".join(" * " + line for line in textwrap.wrap(text, width))

    cases = [(name, wrapped(" ".join(licences.SENTENCES[i] for i in ids), width)) for name, _, ids in licences.RULES for width in (30, 72)]
    got = {(r["doc_id"], r["rule"]) for r in licences.find_licences(docs([text for _, text in cases])).collect()}
    assert {(i, name) for i, (name, _) in enumerate(cases)} <= got


def test_licence_statements_in_usual_wordings(docs):
    cases = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": {"MIT"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"CC-BY-SA-4.0"},
        "# SPDX-License-Identifier: GPL-2.0-or-later\nimport os": {"GPL-2.0-or-later"},
        "Released under the terms of the GNU Lesser General Public License, version 2.1 or later.": {"LGPL-2.1-or-later"},
        "This library is distributed under the GPLv3+.": {"GPL-3.0-or-later"},
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": {"Apache-2.0", "MIT"},
        "This software is released under the\nMozilla Public License 2.0\nCopyright 2020": {"MPL-2.0"},
        "The code is available under the GNU AGPL v3.0.": {"AGPL-3.0-only"},
        "This project is not licensed under the MIT License.": set(),
        "Licensed under the terms that the owner sets.": set(),
    } | {f"This software is licensed under the {name} license.": {licence} for licence, names in licences.NAMES.items() for name in names
         if not name.endswith("later")}
    got = [set() for _ in cases]
    for row in licences.find_licences(docs(list(cases))).collect():
        got[row["doc_id"]].add(row["licence"])
    assert dict(zip(cases, got, strict=True)) == cases


def test_suffix_array_sorts_suffixes():
    rng = random.Random(7)
    for _ in range(300):
        text = [rng.randrange(1, 4) for _ in range(rng.randrange(0, 50))] + [0]
        assert suffix_array(np.array(text)) == sorted(range(len(text)), key=lambda i: text[i:])


def test_equal_windows_are_found_at_every_size():
    rng = random.Random(12)
    for _ in range(200):
        size, letters = rng.choice([1, 4, 5, 13, 30, 60]), rng.choice([b"a", b"ab", b"abc\0", bytes(range(97, 123))])
        base = bytes(rng.choices(letters, k=300))
        parts = [base[a : a + size + rng.randrange(150)] + bytes(rng.choices(letters, k=9)) for a in rng.sample(range(90), 4)]
        seen = Counter(p[i : i + size] for p in parts for i in range(len(p) - size + 1))
        want = {(k, i) for k, p in enumerate(parts) for i in range(len(p) - size + 1) if seen[p[i : i + size]] > 1}
        assert {(k, i) for k, a, b in repeats._equal_windows(parts, size).tolist() for i in range(a, b)} == want


@pytest.mark.parametrize("crowded", [1 << 20, 1])
def test_repeated_passages_match_a_count_of_all_windows(docs, crowded):
    rng, size = random.Random(8), 50
    shared = words(rng, 40)
    texts = ODD + ["a b " * 60, shared + words(rng, 20), words(rng, 9) + shared, words(rng, 30), words(rng, 5) + shared[20:140] + words(rng, 8)]
    texts += texts[-2:]
    seen = {}
    for t in texts:
        b = (t or "").encode()
        for i in range(len(b) - size + 1):
            seen[b[i : i + size]] = seen.get(b[i : i + size], 0) + 1
    got = {r["doc_id"]: r["windows"] for r in repeats.repeated_passages(docs(texts), size, crowded).collect()}
    for i, t in enumerate(texts):
        b = (t or "").encode()
        want = {w for w in range(len(b) - size + 1) if seen[b[w : w + size]] > 1}
        assert {w for r in got.get(i, []) for w in range(r["a"], r["b"])} == want


def test_perfect_hash_numbers_keys_and_knows_strangers():
    keys = np.unique(np.random.default_rng(9).integers(-(2**62), 2**62, 5000))
    index = PerfectHash.from_bytes(PerfectHash.of(keys).to_bytes())
    assert sorted(index.find(keys).tolist()) == list(range(len(keys)))
    assert (index.find(keys + 1) == -1).mean() > 0.99
    assert PerfectHash.of(keys[:0]).find(keys[:3]).tolist() == [-1] * 3


def test_token_files_hold_what_the_tokenizer_gives(docs, spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, texts = Tokenizer.from_file(path), [*ODD, "Don't STOP, it's 42 o'clock. ΑΣ İ", "Thing. thing, thing"]
    table = docs(texts).union(docs(["no key"]).withColumn("doc_id", F.lit(None).cast("long"))).union(docs(["again"]))
    token_files.write_token_files(table, str(tmp_path / "t"), path, 1, plain_letters=True)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    rows = token_files.token_ranges(spark, str(tmp_path / "t")).collect()
    assert len(rows) == len(texts) + 2
    crc = {r["doc_id"]: r["ids_crc32"] for r in rows if r["doc_id"]}
    assert crc == {i: zlib.crc32(np.array(v, "<u4").tobytes()) for i, v in ids.items() if i}
    assert sum(r["n_tokens"] for r in rows) == max(r["start"] + r["n_tokens"] for r in rows)
    found = {r["doc_id"]: r["ids"] for r in token_files.read_documents(spark, str(tmp_path / "t"), [3, 7, 99]).collect()}
    assert found == {3: ids[3], 7: ids[7]}


def test_text_measures(docs):
    texts = [*ODD, "a b c d e f\na b c d e g\n\n a\na b c d e f #$"]
    got = fertility.measure_texts(docs(texts), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).toPandas().set_index("doc_id")
    split = re.compile(r"[^\x20\x09-\x0D]+")
    assert got["n_words"].tolist() == [len(split.findall(t or "")) for t in texts]
    assert got["word_chars"].tolist() == [sum(map(len, split.findall(t or ""))) for t in texts]
    last = got.loc[len(ODD)]
    assert (last["n_symbols"], last["n_dup_lines"], last["n_repeat_words"]) == (2, 0, 17)
    assert got.loc[5, "byte_share"] > 0 and got.loc[6, "token_entropy"] < 2
    assert len(fertility.with_bands(docs(texts).sparkSession.createDataFrame(got.reset_index())).collect()) == len(texts)


@pytest.fixture(scope="module")
def judged(spark, data_dir):
    """Labelled English texts that pass the simple rules, with copies under negative doc_ids.

    The copies are made up for the test: marks are glued to every word of clean texts, and to the first 20 words of
    some, under doc_ids below -1,000,000, letters that no token of the vocabulary has.
    """
    rng, root = random.Random(12), f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    table = spark.read.parquet(f"{root}/documents.parquet").filter("lang = 'en' AND doc_id > 0").select("doc_id", "text", "lang")
    clean = table.join(labels.filter("quality = 1"), "doc_id").orderBy("doc_id").limit(300).collect()
    glued = [(-r["doc_id"], " ".join(w + rng.choice("&%") * 3 for w in r["text"].split()), "en") for r in clean]
    glued += [(-1_000_000 - r["doc_id"], " ".join(w + "\u16a0" for w in r["text"].split()[:20]), "en") for r in clean[:50]]
    both = table.union(spark.createDataFrame(glued, table.schema))
    measured = fertility.measure_texts(both, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return fertility.with_bands(measured).filter(~fertility.base_failed()).join(labels, "doc_id", "left").toPandas()


def test_long_junk_is_out_of_band(judged):
    kept = judged[judged["n_tokens"] >= 200].set_index("doc_id")
    assert not kept.loc[kept.index < 0, "in_band"].any()
    assert kept.loc[kept["quality"] == 0, "in_band"].mean() < 0.5
    assert kept.loc[kept["quality"] == 1, "in_band"].mean() > 0.98


def test_short_texts_are_judged_by_their_own_length(judged):
    short = judged[judged["n_tokens"] < 200].set_index("doc_id")
    assert (short.index < -1_000_000).sum() > 20 and not short.loc[short.index < -1_000_000, "in_band"].any()
    assert short.loc[short["quality"] == 1, "in_band"].mean() > 0.95


def test_one_of_each_group_whatever_the_doc_ids(spark):
    rng = random.Random(13)
    a, b, c, d = (words(rng, 60) for _ in range(4))
    rows = [(5, a), (5, b), (7, b), (None, c), (None, c), (None, a), (8, d), (8, d), (9, d)]
    got = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got) == sorted([(5, a), (5, b), (0, c), (8, d)])


def test_classifiers_learn_from_labels(docs, spark):
    rng = random.Random(10)
    bad = [i % 4 == 0 for i in range(600)]
    # Made-up texts: one word again and again for poor quality, an invented insult for toxicity.
    poor = docs(ODD + ["junk " * 50 if b else words(rng, 60) for b in bad])
    rude = docs(ODD + [words(rng, 40) + (" blorgface " if b else " ") + words(rng, 40) for b in bad])
    n = len(ODD)
    labels = spark.createDataFrame([(i + n, int(not b), int(b)) for i, b in enumerate(bad)] + [(1, None, None)], "doc_id long, quality int, toxic int")
    for scored, good in ((quality.score_quality(poor, quality.fit_quality(poor, labels)), lambda i: not bad[i - n]),
                         (toxicity.score_toxicity(rude, toxicity.fit_toxicity(rude, labels)), lambda i: bad[i - n])):
        rows = scored.collect()
        assert len(rows) == len(bad) + n and all(0 <= r["score"] <= 1 for r in rows)
        assert np.mean([(r["score"] >= 0.5) == good(r["doc_id"]) for r in rows if r["doc_id"] >= n]) > 0.95
    assert quality.good_documents(poor, labels.limit(0)).count() == poor.count()


def test_recurrent_network_slopes_match_differences():
    rng, network = np.random.default_rng(11), toxicity.RecurrentNetwork(3)
    network.w = {k: v.astype(np.float64) for k, v in network.w.items()}
    x, places, y = rng.normal(size=(toxicity.WINDOW, 3, 2 * toxicity.INPUT)), np.ones((toxicity.WINDOW, 3), bool), np.array([1.0, 0, 1])
    places[10:, 1] = False
    slopes, _ = network.slopes(x, places, y)

    def loss():
        z = network.logits(x, places)
        return np.mean(np.logaddexp(0, z) - y * z)

    for name, weights in network.w.items():
        at = tuple(rng.integers(0, n) for n in weights.shape)
        weights[at] += 1e-2
        up = loss()
        weights[at] -= 2e-2
        assert (up - loss()) / 2e-2 == pytest.approx(slopes[name][at], abs=1e-4)
        weights[at] += 1e-2
    assert network.text_scores(pa.array(["", "a"])).shape == (2,)
