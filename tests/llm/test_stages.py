"""Pipeline stages on documents with unusual columns; all texts are made up here."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridloom.llm import decontamination, mixing

CLASHES = ["_id", "_key", "_times", "_copies", "_copy", "_size", "_part", "row", "text_key", "times", "copies", "shard", "slot", "size", "print"]


def test_lengths_reach_the_largest_sum():
    rng = random.Random(10)
    for _ in range(300):
        lengths = np.array(sorted(rng.sample(range(0, 90), 5))) * rng.choice([1, 2, 150])
        counts = np.array([rng.randrange(1, 4) for _ in lengths])
        budget = rng.randrange(0, int((lengths * counts).sum()) + 200)
        taken = mixing.fit_lengths(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        sums = {sum(n * int(length) for n, length in zip(ns, lengths)) for ns in itertools.product(*(range(c + 1) for c in counts))}
        assert (taken * lengths).sum() == max(s for s in sums if s <= budget)


@pytest.fixture
def root(spark, tmp_path):
    rng = random.Random(11)
    text = lambda: " ".join(f"w{rng.randrange(300)}" for _ in range(rng.randrange(20, 60)))
    spark.createDataFrame([(i, text()) for i in range(5)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path), [None, "", "copy of this text here", "copy of this text here", *[text() for _ in range(80)]]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:], ids=[n for n, _ in corpus_pipeline.STAGES[1:]])
def test_any_column_may_come_along(spark, docs, root, name, stage):
    folder, texts = root
    plain = docs(texts)
    odd = plain.withColumns({c: F.lit(f"own {c}") for c in CLASHES})
    expected = sorted(tuple(r)[:2] for r in stage(spark, plain, folder).select("doc_id", "source").collect())
    got = stage(spark, odd, folder)
    rows = got.collect()
    assert sorted((r.doc_id, r.source) for r in rows) == expected and rows
    kept = [c for c in odd.columns if name != "sharding" or c not in ("shard", "slot")]
    assert got.columns == (kept if name != "sharding" else [*kept, "shard", "slot"])
    assert all(r[c] == f"own {c}" for r in rows for c in kept if c in CLASHES)
    assert stage(spark, odd.limit(0), folder).count() == 0


def test_contaminated_documents_go(spark, docs, root):
    folder, texts = root
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    table = docs([item, "clean words only", f"before {item} after"])
    assert [r.doc_id for r in decontamination.without_benchmark(table, spark.read.parquet(f"{folder}/benchmark.parquet")).collect()] == [1]
