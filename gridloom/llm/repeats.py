"""Long passages that occur more than once in a corpus, found with suffix arrays.

Suffixes of a whole corpus can't be sorted in one place.  So the places of
each text are dealt out by content: the smallest hash of the short runs
inside a passage-long window is the same wherever the window occurs, and
neighbouring windows mostly share it.  Stretches under one such anchor are
brought together, equal ones collapsed, and the different ones are sorted with a
suffix array, in which suffixes that share a passage are neighbours.  No pair of equal passages is missed, and only bytes
that are equal count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.suffix_array import suffix_array
from gridloom.llm.texts import blocks, filled, read_texts
from gridloom.session import scratch_path

#: Length of a passage in bytes.
PASSAGE_BYTES = 400
#: Bytes of a text that are hashed together.
PIECE_BYTES = 1 << 20
#: Bytes hashed together to choose the places at which suffixes are sorted.
WORD_CONTEXT = 4
#: Bytes of different stretches under one anchor that go into one suffix array; with more, their windows are counted by hash instead.
CROWDED_BYTES = 1 << 20


def _run_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each place on."""
    with np.errstate(over="ignore"):
        factor = np.uint64(0x9E3779B97F4A7C15)
        powers = np.multiply.accumulate(np.full(len(data), factor, np.uint64))
        inverse = np.multiply.accumulate(np.full(len(data) - length + 1, pow(int(factor), -1, 1 << 64), np.uint64))
        sums = np.concatenate(([np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)))
        x = (sums[length:] - sums[:-length]) * inverse
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _smallest(values: np.ndarray, window: int) -> np.ndarray:
    """The smallest of every ``window`` neighbours."""
    low, width = values, 1
    while 2 * width <= window:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    return np.minimum(low[: len(values) - window + 1], low[window - width :])


def _stretches(text: bytes, size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(first window, window after the last, anchor, hash of the bytes, 1 if the anchor comes again within) for each stretch of windows under one anchor."""
    run = max(1, size * 8 // 25)
    for at in range(0, len(text) - size + 1, PIECE_BYTES):
        piece = text[at : at + PIECE_BYTES + size - 1]
        hashes = _run_hashes(np.frombuffer(piece, np.uint8), run)
        anchors = _smallest(hashes, size - run + 1)
        cuts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(), len(anchors)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield at + a, at + b, int(anchors[a]), xxhash.xxh64_intdigest(piece[a : b + size - 1]), int(
                np.count_nonzero(hashes[a : b + size - run] == anchors[a]) > 1)


def _meeting_places(joined: bytes, near: int, context: int) -> np.ndarray:
    """Places chosen by the ``2 * near - 2 + context`` bytes from each on, at least one among ``near`` neighbours, so equal passages have the same ones."""
    hashes = _run_hashes(np.frombuffer(joined, np.uint8), context)
    edge = np.zeros(near - 1, np.uint64)
    lowest = np.concatenate((edge, _smallest(hashes, near), edge))
    places = np.flatnonzero(hashes == ~_smallest(~lowest, near)) - near + 1
    return places[places >= 0]


def _alike(rows: np.ndarray) -> np.ndarray:
    """How many bytes each row has in common with the row before it, from the first byte on; 0 for the first row."""
    return np.append(0, np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(axis=1))[: len(rows)]


def _equal_windows(parts: list[bytes], size: int) -> np.ndarray:
    """Rows (part, first place, place after the last) of neighbouring windows that occur more than once in ``parts``.

    A suffix array holds the suffixes that begin at meeting places.  They are
    cut into words that reach over the next place's deciding bytes: no word
    begins another, so the order of words is that of bytes.  A window is the
    few bytes before its first meeting place and the rest after it.  Two are
    equal if no neighbours between their suffixes part before the window's end,
    and none do in the same places sorted backwards by the bytes before them.
    """
    joined = b"\0".join(parts)
    starts = np.concatenate(([0], np.cumsum([len(p) + 1 for p in parts])))
    near, context = max(1, size // 12), min(WORD_CONTEXT, size)
    places = _meeting_places(joined, near, context)
    ends = (np.append(places[1:], len(joined)) + 2 * near - 2 + context).tolist()
    words = pa.array([joined[a:b] for a, b in zip(places.tolist(), ends, strict=True)], pa.binary()).dictionary_encode()
    rank = np.empty(len(words.dictionary), np.int64)
    rank[pc.sort_indices(words.dictionary).to_numpy()] = np.arange(1, len(rank) + 1)
    order = np.asarray(suffix_array(np.append(rank[words.indices.to_numpy()], 0)), np.int64)[1:]

    # Only suffixes that share all but the last ``near`` bytes of a passage with a neighbour can hold an equal window.
    at, head = places[order].tolist(), size - near
    same = np.array([False, *(joined[a : a + head] == joined[b : b + head] for a, b in zip(at[:-1], at[1:])), False])
    held = same[:-1] | same[1:]
    order, same = order[held], same[:-1][held]
    at, gap = places[order], np.diff(places, prepend=-1)[order]
    around = np.lib.stride_tricks.sliding_window_view(np.frombuffer(bytes(near) + joined + bytes(size), np.uint8), near)
    forward = np.where(same, _alike(around[at + size]), -1)
    before = around[at][:, ::-1]
    back_order = np.lexsort(before.T[::-1])
    backward, back_rank = _alike(before[back_order]), np.empty(len(at), np.int64)
    back_rank[back_order] = np.arange(len(at))
    part = np.searchsorted(starts, at, side="right") - 1

    again = [np.zeros(0, np.int64)]
    for back in range(near):  # windows that begin so many bytes before their first meeting place
        fits = np.flatnonzero((gap > back) & (at - back >= starts[part]) & (at - back + size < starts[part + 1]))
        kind = np.cumsum(forward < near - back)[fits] * (len(at) + 1) + np.cumsum(backward < back)[back_rank[fits]]
        _, number, times = np.unique(kind, return_inverse=True, return_counts=True)
        again.append(at[fits[times[number] > 1]] - back)
    again = np.sort(np.concatenate(again))
    begins = np.flatnonzero(np.diff(again, prepend=-2) != 1)
    first, last = again[begins], again[np.append(begins[1:], len(again)) - 1] if len(again) else again
    part = np.searchsorted(starts, first, side="right") - 1
    return np.stack([part, first - starts[part], last - starts[part] + 1], axis=1)


def _whole_anchors(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Tables of about ``limit`` bytes of data that split no anchor; rows come sorted by anchor."""
    held: list[pa.RecordBatch] = []
    for block in blocks(batches, "data", limit):
        anchors = block.column("anchor").to_numpy()
        last = int(np.searchsorted(anchors, anchors[-1]))  # first row of the block's last anchor
        if last or (held and held[-1].column("anchor")[0].as_py() != anchors[0]):
            yield pa.Table.from_batches([*held, block.slice(0, last)])
            held = []
        held.append(block.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _ranges(places: Column) -> Column:
    """Sorted places as pairs of the first of each unbroken run and the place after its last."""
    first = F.filter(places, lambda p, i: ~F.get(places, i - 1).eqNullSafe(p - 1))
    last = F.filter(places, lambda p, i: ~F.get(places, i + 1).eqNullSafe(p + 1))
    return F.arrays_zip(first.alias("first"), F.transform(last, lambda p: p + 1).alias("stop"))


def repeated_passages(docs: DataFrame, size: int = PASSAGE_BYTES, crowded: int = CROWDED_BYTES) -> DataFrame:
    """Where each text of ``docs`` (doc_id, text) repeats a passage of ``size`` UTF-8 bytes found elsewhere in any text.

    Returns doc_id, text_key (hash of the text) and ``windows``: pairs of the
    first place at which such a passage starts and the place after the last
    one.  Texts without any give no row.  Rows that are equal in doc_id and
    text count as two texts, and give one row.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows, owner = [], []
            for i, text in enumerate(filled(block.column("text")).to_pylist()):
                found = list(_stretches(text.encode(), size))
                rows += found
                owner += [i] * len(found)
            table = np.array(rows, np.uint64).reshape(-1, 5).view(np.int64)
            own = pa.array(owner, pa.int32())
            yield pa.RecordBatch.from_arrays([block.column("doc_id").take(own), block.column("text_key").take(own), *map(pa.array, table.T.copy())],
                                             names=["doc_id", "text_key", "a", "b", "anchor", "content", "loops"])

    path = scratch_path(spark, "stretches")
    keyed.mapInArrow(cut, "doc_id long, text_key long, a long, b long, anchor long, content long, loops long").write.parquet(path)
    stretches = spark.read.parquet(path)
    anchors = stretches.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), ((F.min("content") != F.max("content")) | (F.max("loops") > 0)).alias("differ"))
    shared_path = scratch_path(spark, "shared-stretches")
    stretches.join(anchors.filter("n > 1 OR differ").drop("n"), "anchor").write.parquet(shared_path)
    shared = spark.read.parquet(shared_path)

    # Stretches that differ from others under their anchor, or may repeat themselves: each different one is read once.
    contents_path = scratch_path(spark, "contents")
    shared.filter("differ").groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "text_key", "a", "b")).alias("at")).write.parquet(contents_path)
    contents = spark.read.parquet(contents_path)
    wanted = contents.groupBy(F.col("at.doc_id").alias("_id"), F.col("at.text_key").alias("_key")).agg(
        F.collect_list(F.struct("anchor", "content", "at.a", "at.b")).alias("wanted"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for text, places in zip(filled(block.column("text")).to_pylist(), block.column("wanted").to_pylist(), strict=True):
                data = text.encode()
                yield pa.RecordBatch.from_arrays([
                    pa.array([p["anchor"] for p in places], pa.int64()), pa.array([p["content"] for p in places], pa.int64()),
                    pa.array([data[p["a"] : p["b"] + size - 1] for p in places], pa.binary())], names=["anchor", "content", "data"])

    of_text = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    parts_path = scratch_path(spark, "parts")
    keyed.join(wanted, of_text).select("text", "wanted").mapInArrow(read, "anchor long, content long, data binary").dropDuplicates(
        ["anchor", "content"]).write.parquet(parts_path)
    parts = spark.read.parquet(parts_path)
    crowds = parts.groupBy("anchor").agg(F.sum(F.octet_length("data")).alias("held")).filter(F.col("held") > crowded).drop("held")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_anchors(batches, CROWDED_BYTES):
            found = _equal_windows(table.column("data").to_pylist(), size)
            part = pa.array(found[:, 0])
            yield from pa.table({"anchor": table.column("anchor").take(part), "content": table.column("content").take(part),
                                 "first": found[:, 1], "stop": found[:, 2]}).to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, data in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "data")), strict=True):
                hashes = _run_hashes(np.frombuffer(data, np.uint8), size).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), anchor)), pa.array(np.full(len(hashes), content)),
                                                  pa.array(np.arange(len(hashes))), pa.array(hashes)], names=["anchor", "content", "place", "window"])

    found = parts.join(crowds, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        sort, "anchor long, content long, first long, stop long")
    if not crowds.isEmpty():
        windows = parts.join(crowds, "anchor", "left_semi").mapInArrow(count, "anchor long, content long, place long, window long")
        twice = windows.groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        places = windows.join(twice, ["anchor", "window"]).groupBy("anchor", "content").agg(F.sort_array(F.collect_list("place")).alias("places"))
        found = found.union(places.select("anchor", "content", F.inline(_ranges(F.col("places")))))
    place = ["doc_id", "text_key", "a", "b"]
    again = shared.filter("differ").join(contents.filter("n > 1").select("anchor", "content"), ["anchor", "content"]).select(*place)
    single = contents.filter("n = 1").join(found, ["anchor", "content"]).select(
        "at.doc_id", "at.text_key", (F.col("at.a") + F.col("first")).alias("a"), (F.col("at.a") + F.col("stop")).alias("b"))
    return shared.filter("NOT differ").select(*place).union(again).union(single).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("a", "b")).alias("windows"))


def covered(windows: list[dict] | None, n_bytes: int, size: int) -> np.ndarray:
    """Which bytes of a text lie in its repeated passages."""
    steps = np.zeros(n_bytes + 1, np.int64)
    if windows:
        np.add.at(steps, [w["a"] for w in windows], 1)
        np.subtract.at(steps, [w["b"] + size - 1 for w in windows], 1)
    return np.cumsum(steps[:-1]) > 0


def document_repeats(spark: SparkSession, root: str, size: int = PASSAGE_BYTES) -> DataFrame:
    """How much of every document is repeated elsewhere, and the SHA-256 of what is left without it."""
    docs = read_texts(spark, root)
    found = repeated_passages(docs, size).withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    joined = keyed.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows = []
            for text, windows in zip(filled(block.column("text")).to_pylist(), block.column("windows").to_pylist(), strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                gone = covered(windows, len(data), size)
                rows.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)),
                             hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            n, removed, spans, digests = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return joined.select("doc_id", "text", "windows").mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
