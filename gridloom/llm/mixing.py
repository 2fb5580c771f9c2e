"""Mixing sources to target weights, to the word.

Every source gets a number of words to give.  Whole copies of the source
come first; what is left is a subset-sum problem over the *lengths* of its
documents, of which there are few: a histogram of lengths is thinned in
proportion, and a bounded-knapsack dynamic program fits the rest exactly.  Documents of a length are then drawn by a seeded
hash, so a rerun takes the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.llm.texts import read_texts
from gridloom.session import scratch_path

#: Words that are left to the exact program after proportional thinning.
EXACT_WORDS = 4096
#: Words that are left to it at most.
MOST_EXACT_WORDS = EXACT_WORDS * 16**3
#: Parts into which the documents of one source and length are dealt for drawing.
DRAW_PARTS = 1024


def word_count(text: str = "text"):
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], budget: float, most: float) -> list[float]:
    """Targets in proportion to ``weights`` that add up to ``budget``.

    No target passes ``most`` times its size; what a full source can't take
    is shared again by weight among the others.
    """
    targets = [0.0] * len(sizes)
    free = {i for i, size in enumerate(sizes) if size > 0}
    left = budget
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > most * sizes[i]}
        for i in full or free:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def _reach(lengths: np.ndarray, spare: np.ndarray, budget: int) -> np.ndarray:
    """How many of each length add up to the largest reachable sum within ``budget``: a bounded-knapsack dynamic program."""
    taken = np.zeros(len(lengths), np.int64)
    # Bit s of ``reach`` is set if the items so far can add up to s words; each item is 1, 2, 4, ... documents of a length.
    reach, mask, items = 1, (1 << (budget + 1)) - 1, []
    first = np.zeros(budget + 1, np.int32)  # the item that reached a sum first; what is before it was reached earlier
    for i in np.argsort(-spare, kind="stable").tolist():  # plentiful lengths first
        length, part = int(lengths[i]), 1
        left = min(int(spare[i]), budget // length) if length else 0
        while left and not reach >> budget & 1:
            n = min(part, left)
            new = (reach << n * length & mask) & ~reach
            if new:
                sums = np.frombuffer(new.to_bytes(budget // 8 + 1, "little"), np.uint8)
                first[np.flatnonzero(np.unpackbits(sums, bitorder="little"))] = len(items)
                items.append((i, n))
                reach |= new
            left, part = left - n, part * 2
    at = reach.bit_length() - 1
    while at:
        i, n = items[first[at]]
        taken[i] += n
        at -= n * int(lengths[i])
    return taken


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take, so that their words add up to ``budget``.

    Most documents are taken in proportion, so the length distribution stays,
    and the last ``EXACT_WORDS`` are fitted by a dynamic program.  Where that
    misses the budget, more and more words are left to the program, in the end
    all of them: the sum is then the largest one that can be reached.  Only a
    source that has missed with ``MOST_EXACT_WORDS`` left to the program stops there.
    """
    lengths, counts = np.asarray(lengths, np.int64), np.asarray(counts, np.int64)
    total = int((lengths * counts).sum())
    budget = min(budget, total)
    best, reached, exact = np.zeros(len(lengths), np.int64), 0, EXACT_WORDS
    while budget > 0:
        share = counts * (max(budget - exact, 0) / total)
        taken = np.minimum(np.floor(share).astype(np.int64), counts)
        left = budget - int((taken * lengths).sum())
        while left < 0:  # floating-point excess of very large sums
            i = int(np.argmax(taken * (lengths > 0)))
            taken[i] -= 1
            left += int(lengths[i])
        for i in np.argsort(taken - share, kind="stable").tolist():  # largest remainders first
            if left <= exact:
                break
            if taken[i] < counts[i] and 0 < lengths[i] <= left:
                taken[i] += 1
                left -= int(lengths[i])
        taken += _reach(lengths, counts - taken, left)
        sum_taken = int((taken * lengths).sum())
        if sum_taken > reached:
            best, reached = taken, sum_taken
        if reached == budget or exact >= min(budget, MOST_EXACT_WORDS):
            break
        exact *= 16
    return best


def _fit_source(part: pd.DataFrame) -> pd.DataFrame:
    part = part.sort_values("size", kind="stable")
    copies, extra = int(part["copies"].iloc[0]), int(part["extra"].iloc[0])
    return pd.DataFrame({"source_no": part["source_no"], "size": part["size"], "copies": copies,
                         "more": fit_lengths(part["size"].to_numpy(), part["n"].to_numpy(), extra)})


def mix_sources(docs: DataFrame, size, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 17) -> DataFrame:
    """One row for each document with the number of ``copies`` that the mix takes.

    ``docs`` needs doc_id and source; ``size`` is a column of word counts.
    Sources in code-point order, null last, weigh ``weights`` in turn.  They
    give ``share`` times all words together, and none more than ``most``
    times its own.  Returns doc_id, size, source_size, target, copies; a
    repeated doc_id keeps its rows.  Documents without words get the whole
    copies of their source.  One row for each source comes to the driver:
    the sources of a mix are named data sets with a weight each.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "sizes")
    docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("draw")).write.parquet(path)
    sized = spark.read.parquet(path)
    totals = {r["source"]: int(r["words"]) for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    names = sorted((s for s in totals if s is not None)) + [None] * (None in totals)
    sizes = [totals[s] for s in names]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(names))], share * sum(sizes), most)
    plan = []
    for i, (name, words, target) in enumerate(zip(names, sizes, targets, strict=True)):
        copies = min(round(target) // words, most) if words else 0
        plan.append((i, name, words, float(target), int(copies), int(round(target) - copies * words)))
    # One row for each source, as above.
    sources = F.broadcast(spark.createDataFrame(
        plan, "source_no int, named string, source_size long, target double, copies int, extra long"))
    numbered = sized.join(sources, F.col("source").eqNullSafe(F.col("named"))).withColumn("part", F.pmod("draw", F.lit(DRAW_PARTS)))

    # A task gets the distinct lengths of a source, never its documents.
    parts = numbered.groupBy("source_no", "size", "part", "copies", "extra").agg(F.count(F.lit(1)).alias("n"))
    fitted = parts.groupBy("source_no", "size", "copies", "extra").agg(F.sum("n").alias("n")).groupBy("source_no").applyInPandas(
        _fit_source, "source_no int, size long, copies int, more long")
    earlier = Window.partitionBy("source_no", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    quotas = parts.select("source_no", "size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).join(
        fitted.select("source_no", "size", "more"), ["source_no", "size"]).select(
        "source_no", "size", "part", (F.col("more") - F.col("before")).alias("quota"))
    # Documents of one source and length are dealt by their draw first, so no task ranks a whole hot group.
    drawn = Window.partitionBy("source_no", "size", "part").orderBy("draw", "doc_id")
    ranked = numbered.join(quotas, ["source_no", "size", "part"]).withColumn("rank", F.row_number().over(drawn))
    return ranked.select("doc_id", "size", "source_size", "target",
                         (F.col("copies") + (F.col("rank") <= F.col("quota")).cast("int")).alias("copies"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix over all documents: their size in words, their source's size and target, and the words taken."""
    mixed = mix_sources(read_texts(spark, root), word_count())
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mixed_rows(docs: DataFrame, size, **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes its document; all columns stay.

    Rows with an equal doc_id share their copies in proportion, rounded up.
    """
    copies = mix_sources(docs, size, **options).groupBy("doc_id").agg(F.ceil(F.avg("copies")).cast("int").alias("copies")).filter("copies > 0")
    rows = docs.select(F.struct("*").alias("row"))  # whatever the columns are called
    taken = rows.join(copies, F.col("row.doc_id").eqNullSafe(copies["doc_id"]))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
