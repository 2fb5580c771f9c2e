"""A quality classifier on random-indexing word vectors.

Every word has a sparse random index vector.  Its word vector is the sum of
the index vectors of the words found near it, over the whole corpus, so
words used alike are near each other.  A document is the mean of its word
vectors, with the shares of word shapes and of immediate repeats; a
two-layer network turns it into a probability, calibrated by temperature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.labelled import Adam, held_out, labelled_sample, sigmoid, temperature
from gridloom.llm.texts import blocks, filled, read_texts
from gridloom.llm.tokens import hashed_words

#: Word vectors kept (words share them by hash) and their length: the table has this size for any corpus.
WORDS, DIMS = 8192, 32
#: Neighbours on each side that count as near.
REACH = 2
#: Labelled documents to learn from, at most.
LEARN_FROM = 20_000
#: A document with this probability or more is kept.
KEEP_FROM = 0.3


def _count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(WORDS * DIMS)
    for block in blocks(batches):
        words = hashed_words(filled(block.column("text")))
        word = (words.hashes % np.uint64(WORDS)).astype(np.int64)
        # Two places of an index vector are set, each to 1 or -1.
        marks = [((words.hashes >> np.uint64(s)) % np.uint64(DIMS)).astype(np.int64) for s in (20, 30)]
        signs = [1 - 2 * ((words.hashes >> np.uint64(s)) & np.uint64(1)).astype(np.float64) for s in (40, 41)]
        for step in range(1, REACH + 1):
            near = words.texts[step:] == words.texts[:-step]
            for here, there in ((slice(step, None), slice(None, -step)), (slice(None, -step), slice(step, None))):
                for mark, sign in zip(marks, signs, strict=True):
                    sums += np.bincount(word[here] * DIMS + mark[there], weights=sign[there] * near, minlength=len(sums))
    table = sums.reshape(WORDS, DIMS)
    used = np.flatnonzero(table.any(axis=1))
    columns = [pa.array(used.astype(np.int32)), *(pa.array(table[used, d]) for d in range(DIMS))]
    yield pa.RecordBatch.from_arrays(columns, names=["word", *(f"v{d}" for d in range(DIMS))])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors from all texts of ``docs``: a table of fixed size, rows of length one."""
    names = [f"v{d}" for d in range(DIMS)]
    counted = docs.select("text").mapInArrow(_count_neighbours, "word int, " + ", ".join(f"{n} double" for n in names))
    summed = counted.groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    table = np.zeros((WORDS, DIMS), np.float32)
    table[summed["word"].to_numpy()] = summed[names].to_numpy()
    norms = np.linalg.norm(table, axis=1, keepdims=True)
    table /= np.maximum(norms, 1e-9)
    return table


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row for each text: mean word vector and its length, shares of shapes and repeats, and size."""
    words = hashed_words(texts)
    n = len(texts)
    size = np.bincount(words.texts, minlength=n).astype(np.float32)
    out = np.zeros((n, DIMS + 8), np.float32)
    ids = (words.hashes % np.uint64(WORDS)).astype(np.int64)
    if len(ids):
        begins = np.flatnonzero(np.concatenate(([True], words.texts[1:] != words.texts[:-1])))
        stops = np.append(begins[1:], len(ids))
        for a in range(0, len(begins), 256):  # a few texts at a time: the gathered vectors are large
            lo, hi = begins[a], stops[min(a + 256, len(begins)) - 1]
            out[words.texts[begins[a : a + 256]], :DIMS] = np.add.reduceat(vectors[ids[lo:hi]], begins[a : a + 256] - lo, axis=0)
        again = np.concatenate(([False], (ids[1:] == ids[:-1]) & (words.texts[1:] == words.texts[:-1])))
        out[:, DIMS + 1] = np.bincount(words.texts, weights=again, minlength=n)
        for shape in range(5):
            out[:, DIMS + 2 + shape] = np.bincount(words.texts[words.shapes == shape], minlength=n)
    out[:, : DIMS + 7] /= np.maximum(size, 1)[:, None]
    out[:, DIMS] = np.linalg.norm(out[:, :DIMS], axis=1)
    out[:, DIMS + 7] = np.log1p(size)
    return out


class Network:
    """Two layers over standardised inputs, with a temperature for its logits."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 40, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.centre, self.spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
        order = rng.permutation(len(inputs))
        check, learn = order[: len(order) // 6], order[len(order) // 6 :]
        x, y = (inputs - self.centre) / self.spread, labels.astype(np.float32)
        self.w = {"a": rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)).astype(np.float32), "b": np.zeros(hidden, np.float32),
                  "c": rng.normal(0, hidden**-0.5, hidden).astype(np.float32), "d": np.zeros(1, np.float32)}
        self.heat, step = 1.0, Adam(self.w, 0.005)
        for _ in range(epochs):
            rng.shuffle(learn)
            for rows in np.array_split(learn, max(1, len(learn) // 128)):
                layer = np.maximum(x[rows] @ self.w["a"] + self.w["b"], 0)
                off = (sigmoid(layer @ self.w["c"] + self.w["d"]) - y[rows]) / max(1, len(rows))
                back = off[:, None] * self.w["c"] * (layer > 0)
                step({"a": x[rows].T @ back + 1e-4 * self.w["a"], "b": back.sum(0), "c": layer.T @ off, "d": off.sum(keepdims=True)})
        self.heat = temperature(self.logits(inputs[check]), y[check])

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        layer = np.maximum((inputs - self.centre) / self.spread @ self.w["a"] + self.w["b"], 0)
        return (layer @ self.w["c"] + self.w["d"]) / self.heat


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = LEARN_FROM) -> tuple[np.ndarray, Network | None]:
    """Word vectors from all ``docs``, and a network learnt from about ``most`` labels (doc_id, quality) at most.

    Without labels of both kinds there is no network, and every text scores 0.5.
    """
    vectors = word_vectors(docs)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows = pooled(filled(block.column("text")), vectors)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("label"), pa.array(list(rows), pa.list_(pa.float32()))], names=["doc_id", "label", "inputs"])

    sample = labelled_sample(docs, labels, "quality", most).mapInArrow(describe, "doc_id long, label int, inputs array<float>").toPandas()
    if sample["label"].nunique() < 2:
        return vectors, None
    sample = sample.sort_values("doc_id", kind="stable")
    return vectors, Network(np.stack(sample["inputs"].to_list()).astype(np.float32), sample["label"].to_numpy())


def score_quality(docs: DataFrame, model: tuple[np.ndarray, Network | None]) -> DataFrame:
    """doc_id and score (probability of good quality) for each row of ``docs``; null texts score like empty ones."""
    vectors, network = model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = filled(block.column("text"))
            scores = sigmoid(network.logits(pooled(texts, vectors))) if network else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(scores.astype(np.float64))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, with a flag for those whose labels were not learnt from."""
    docs = read_texts(spark, root)
    scored = score_quality(docs, fit_quality(docs, read_texts(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps; all columns stay."""
    model = fit_quality(docs, labels)
    vectors, network = model
    if network is None:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            scores = sigmoid(network.logits(pooled(filled(block.column("text")), vectors)))
            yield block.filter(pa.array(scores >= KEEP_FROM))

    return docs.mapInArrow(keep, docs.schema)
