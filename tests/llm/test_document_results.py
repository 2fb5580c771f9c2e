"""What the jobs over a folder of documents return, worked out again in plain Python; all texts are made up here."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

from gridloom.llm import decontamination, fertility, mixing, repeats, sharding, simhash
from gridloom.llm.components import component_roots

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, n):
    return " ".join(f"w{rng.randrange(500)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(21)
    shared, item = sentence(rng, 130), sentence(rng, 20)
    texts = [None, "", " \n", "one", "É à b 漢字 \0 x", "Mixed CASE Words É", "mixed case words É", "ab" * 900, "word " * 400]
    texts += [sentence(rng, rng.randrange(1, 40)) + " " + shared[rng.randrange(90):] + sentence(rng, rng.randrange(30)) for _ in range(12)]
    texts += [shared, shared, sentence(rng, 9) + " " + item + " end", " ".join(item.split()[:12])]
    texts += ["# % same line\n same line\nsame line\n" + sentence(rng, 20), *[sentence(rng, rng.randrange(1, 60)) for _ in range(60)]]
    return texts, [("a", item), ("b", "Tiny ITEM"), ("c", None), ("d", item)]


@pytest.fixture
def root(spark, docs, corpus, tmp_path):
    texts, items = corpus
    docs(texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_repeated_bytes(spark, root, corpus):
    data, size = [(t or "").encode() for t in corpus[0]], 400
    seen = Counter(b[i : i + size] for b in data for i in range(len(b) - size + 1))
    got = by_id(repeats.document_repeats(spark, root))
    assert len(got) == len(data) and sum(r.n_removed > 0 for r in got.values()) > 10
    for i, b in enumerate(data):
        gone = bytearray(len(b))
        for at in range(len(b) - size + 1):
            if seen[b[at : at + size]] > 1:
                gone[at : at + size] = b"\1" * size
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert tuple(got[i]) == (i, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest())


def test_fingerprints_and_groups(spark, root, corpus):
    prints = []
    for text in corpus[0]:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = by_id(simhash.simhash_groups(spark, root))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}


def test_links_of_crowded_keys(spark):
    rng = random.Random(22)
    prints = sorted({rng.getrandbits(14) << 3 * k for k in range(3) for _ in range(250)})
    group = {p: p for p in prints}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 2:
                low, high = sorted((top(a), top(b)))
                group[high] = low
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    roots = {r.node: r.root for r in component_roots(simhash.near_links(table, 2, 20)).collect()}
    assert {p: roots.get(p, p) for p in prints} == {p: top(p) for p in prints}


def test_text_counts(spark, root, corpus):
    got = by_id(fertility.document_fertility(spark, root))
    assert len(got) == len(corpus[0])
    for i, text in enumerate(corpus[0]):
        words = WORD.findall(text or "")
        windows = [tuple(words[a : a + 5]) for a in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {a + k for a, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r.kept)


def test_benchmark_words(spark, root, corpus):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for name, text in corpus[1]:
        of_item = words(text)
        for a in range(max(1, len(of_item) - 12) if of_item else 0):
            windows.setdefault(tuple(of_item[a : a + 13]), set()).add(name)
    got = by_id(decontamination.benchmark_contamination(spark, root))
    assert len(got) == len(corpus[0]) and any(r.contaminated for r in got.values())
    for i, text in enumerate(corpus[0]):
        of_text, hit, items = words(text), set(), set()
        for a in range(len(of_text)):
            for n in {len(w) for w in windows}:
                found = windows.get(tuple(of_text[a : a + n]), set()) if a + n <= len(of_text) else set()
                items |= found
                hit |= set(range(a, a + n)) if found else set()
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert tuple(got[i]) == (i, len(of_text), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(of_text))


def test_mix_and_shards(spark, root, corpus):
    mixed, sharded = by_id(mixing.mix_documents(spark, root)), by_id(sharding.shard_documents(spark, root))
    slots = {}
    for i, text in enumerate(corpus[0]):
        size = len(WORD.findall(text or ""))
        assert mixed[i].size == size and 0 <= mixed[i].taken <= 2 * size
        data = (text or "").encode()
        assert (sharded[i].size, sharded[i].text_crc32) == (len(data) + 8, zlib.crc32(data))
        slots.setdefault(sharded[i].shard, []).append(sharded[i].slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(24))
    for source in {i % 3 for i in mixed}:
        rows = [r for i, r in mixed.items() if i % 3 == source]
        assert {r.source_size for r in rows} == {sum(r.size for r in rows)}
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 1


def test_no_documents(spark, root, docs, tmp_path):
    docs([]).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    spark.read.parquet(f"{root}/benchmark.parquet").write.parquet(str(tmp_path / "none" / "benchmark.parquet"))
    for job in (repeats.document_repeats, simhash.simhash_groups, fertility.document_fertility,
                decontamination.benchmark_contamination, mixing.mix_documents, sharding.shard_documents):
        assert job(spark, str(tmp_path / "none")).count() == 0
