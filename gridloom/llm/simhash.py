"""Near duplicates by SimHash, with candidates pruned around a ring of segments.

A 64-bit fingerprint is cut into eight segments on a ring.  If two
fingerprints differ in at most d bits, some segment starts a walk around the
ring on which the differing bits seen after n segments never pass n * d / 8.
For three bits this means: the first two segments agree, and the next three
hold at most one difference, so four of these five agree.  The four are
the key under which fingerprints meet; the rest of the walk is checked
before the full distance.  No pair within the distance is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.components import component_roots
from gridloom.llm.texts import blocks, filled, read_texts
from gridloom.session import scratch_path

SEGMENTS, SEGMENT_BITS = 8, 8
#: Most fingerprints under one key that a single task compares; those of a key with more meet again under longer keys.
CROWDED = 50_000


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the text's word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased and words lie between ASCII white space.  A text of
    fewer words than a shingle is one shingle.  A bit is set if more than
    half the shingles' XXH64 values (seed 42) have it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist(), strict=True)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _segment_mask(start: int, steps: tuple[int, ...]) -> int:
    return sum(0xFF << SEGMENT_BITS * ((start + s) % SEGMENTS) for s in steps)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _ring_keys(bits: int) -> list[tuple[int, int]]:
    """(start segment, mask of the bits that agree) for every way in which a walk can begin."""
    if not 0 <= bits <= 3:
        raise ValueError("distances from 0 to 3 bits are supported")
    if bits == 0:
        return [(0, _segment_mask(0, tuple(range(SEGMENTS))))]
    budget = [n * bits // SEGMENTS for n in range(1, SEGMENTS + 1)]
    exact = budget.index(1)
    loose = range(exact, budget.index(2) if 2 in budget else SEGMENTS)
    return [(start, _segment_mask(start, tuple(s for s in range(loose.stop) if s != out))) for start in range(SEGMENTS) for out in loose]


def _walk_holds(difference: np.ndarray, start: np.ndarray | int, bits: int) -> np.ndarray:
    """Whether the differing bits stay within their share after every segment, then in all."""
    turn = np.uint64(SEGMENT_BITS) * np.asarray(start, np.uint64)
    back = (np.uint64(64) - turn) % np.uint64(64)
    turned = np.where(turn == 0, difference, (difference >> turn) | (difference << back))
    holds = np.ones(len(difference), bool)
    for n in range(1, SEGMENTS + 1):
        seen = turned & np.uint64((1 << SEGMENT_BITS * n) - 1)
        holds[holds] = np.bitwise_count(seen[holds]) <= n * bits // SEGMENTS
    return holds


def _link_crowd(prints: np.ndarray, start: int, bits: int) -> list[np.ndarray]:
    """Links that join what is connected in one group: each print is visited once, so a dense group costs little."""
    links, free, queue = [], prints, []
    while len(free) or queue:
        if not queue:
            queue, free = [free[0]], free[1:]
        at = queue.pop()
        near = _walk_holds(free ^ at, start, bits)
        if near.any():
            found = free[near]
            links.append(np.stack([np.full(len(found), at), found]))
            queue.extend(found)
            free = free[~near]
    return links


def _linker(starts: list[int], bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; a key may go on in the next batch."""
        rest = [np.empty(0, np.int64)] * 3

        def linked(slot: np.ndarray, key: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            links = []
            if len(slot):
                group = np.cumsum(np.concatenate(([0], (slot[1:] != slot[:-1]) | (key[1:] != key[:-1]))))
                size = np.bincount(group)
                large = size > 16
                first, start_of, prints = np.cumsum(size) - size, np.asarray(starts)[slot], prints.view(np.uint64)
                for g in np.flatnonzero(large).tolist():
                    a = first[g]
                    links += _link_crowd(prints[a : a + size[g]], int(start_of[a]), bits)
                rows = np.flatnonzero(~large[group])
                for step in range(1, 16):
                    rows = rows[rows + step < len(group)]
                    rows = rows[group[rows] == group[rows + step]]
                    if not len(rows):
                        break
                    near = rows[_walk_holds(prints[rows] ^ prints[rows + step], start_of[rows], bits)]
                    links.append(np.stack([prints[near], prints[near + step]]))
            a, b = np.concatenate(links, axis=1).astype(np.uint64).view(np.int64) if links else np.empty((2, 0), np.int64)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            columns = [np.concatenate([old, new.to_numpy(zero_copy_only=False)]) for old, new in zip(rest, batch.columns, strict=True)]
            slot, key, _ = columns
            if not len(slot):
                continue
            open_from = int(np.flatnonzero((slot == slot[-1]) & (key == key[-1]))[0])
            rest = [c[open_from:] for c in columns]
            yield linked(*(c[:open_from] for c in columns))
        yield linked(*rest)

    return link


def _narrower(mask: int, bits: int) -> list[int]:
    """Masks that each take in one of ``bits`` + 1 shares of the bits that ``mask`` leaves out."""
    free = [i for i in range(64) if not mask >> i & 1]
    cuts = [n * len(free) // (bits + 1) for n in range(bits + 2)]
    return [mask | sum(1 << i for i in free[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def near_links(prints: DataFrame, bits: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect all within ``bits`` bits of each other.

    ``prints`` has one long column ``print`` of distinct values.  Prints
    under a crowded key meet again under longer keys: of ``bits`` + 1 shares
    of the bits outside the key, two near prints agree in one at least.  So
    no group that a task compares is larger than ``crowded``, or the 2 **
    ``bits`` prints that can differ in the last few bits.
    """
    spark, limit = prints.sparkSession, max(crowded, 2**bits)
    ways = _ring_keys(bits)
    keyed = prints.select("print", F.explode(F.array(*[F.lit(i) for i in range(len(ways))])).alias("slot"))
    links = None
    while True:
        masks = F.array(*[F.lit(_signed(mask)) for _, mask in ways])
        keyed = keyed.select("slot", F.col("print").bitwiseAND(F.get(masks, F.col("slot"))).alias("key"), "print")
        path = scratch_path(spark, "keys")
        keyed.groupBy("slot", "key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).write.parquet(path)
        shared = spark.read.parquet(path)
        met = keyed.join(shared.filter(F.col("n") <= limit).select("slot", "key"), ["slot", "key"])
        found = met.repartition("slot", "key").sortWithinPartitions("slot", "key", "print").select("slot", "key", "print").mapInArrow(
            _linker([start for start, _ in ways], bits), "a long, b long")
        links = found if links is None else links.union(found)
        crowds = shared.filter(F.col("n") > limit).select("slot", "key")
        if crowds.isEmpty():
            return links
        shares = F.array(*[F.lit(i) for i in range(bits + 1)])
        keyed = keyed.join(crowds, ["slot", "key"], "left_semi").select("print", "slot", F.explode(shares).alias("share")).select(
            "print", (F.col("slot") * (bits + 1) + F.col("share")).alias("slot"))
        ways = [(start, narrower) for start, mask in ways for narrower in _narrower(mask, bits)]


def _fingerprinter(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            values = np.array([fingerprint(t, shingle) for t in filled(block.column("text")).to_pylist()], np.uint64)
            kept = [name for name in block.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*map(block.column, kept), pa.array(values.view(np.int64))], names=[*kept, "print"])

    return run


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """doc_id, print (the fingerprint as a long) and component_id for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links of
    at most ``bits`` differing bits, the document's own included.  Null and
    empty texts share fingerprint 0.  Equal fingerprints are one node, so a
    group of exact copies costs no more than one text.  Null doc_ids get
    their group's id, and null if no row there has one.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "prints")
    docs.select("doc_id", "text").mapInArrow(_fingerprinter(shingle), "doc_id long, print long").write.parquet(path)
    printed = spark.read.parquet(path)
    nodes = printed.groupBy("print").agg(F.min("doc_id").alias("low_id"))
    roots = component_roots(near_links(nodes.select("print"), bits))
    rooted = nodes.join(roots, nodes["print"] == roots["node"]).select("print", "root", "low_id")
    named = rooted.join(rooted.groupBy("root").agg(F.min("low_id").alias("component_id")), "root").select("print", "component_id")
    labels = nodes.join(named, "print", "left").select("print", F.coalesce("component_id", "low_id").alias("component_id"))
    return printed.join(labels, "print").select("doc_id", "print", "component_id")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate group of every document: three-word shingles, at most three bits apart."""
    grouped = near_duplicates(read_texts(spark, root))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """One row of each group of near duplicates: the smallest doc_id, then the smallest hash of the text.

    A row without a doc_id stays only if its whole group has none.  Rows
    that share doc_id and text are one.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "prints")
    docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        _fingerprinter(shingle), "doc_id long, text_key long, print long").write.parquet(path)
    rows = spark.read.parquet(path).groupBy("print", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("times"))
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "times")
    nodes = rows.groupBy("print").agg(F.min(first).alias("first"))
    roots = component_roots(near_links(nodes.select("print"), bits))
    grouped = nodes.join(roots, nodes["print"] == roots["node"], "left").groupBy(F.coalesce("root", "print")).agg(F.min("first").alias("first"))
    kept = grouped.select("first.doc_id", "first.text_key", "first.times")
    given = docs.select(F.struct("*").alias("row"))  # whatever the columns are called
    found = given.join(kept, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_key")))
    repeated = found.filter("times > 1").dropDuplicates(["doc_id", "text_key"])
    return found.filter("times = 1").unionByName(repeated).select("row.*")
