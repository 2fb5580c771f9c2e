"""Phrases whose words occur together far more often than apart.

Each task counts the phrases of its texts in a weighted automaton, cut by
the range of their first words.  Automata of one range are brought together
and added up, so a phrase gets its count over the whole corpus while what
is shuffled stays a fraction of all phrase occurrences.  The counts of the
parts of a phrase come from composing it with the same automata: each cut of
a phrase asks for the weights of its two parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.llm.count_automata import DEPTH, CountAutomaton, packed, shard_automata, spelled, union, unpacked
from gridloom.llm.texts import blocks, filled, read_texts
from gridloom.llm.word_bytes import byte_set, cut_words
from gridloom.session import scratch_path

#: Occurrences that a phrase needs.
LEAST_COUNT = 30
#: Percentage of a phrase's occurrences that lie within one longer phrase, from which on the longer one stands for it.
ABSORBED_PERCENT = 80
#: States that are gathered before automata of one range are added up.
GATHERED_STATES = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
#: Bytes that end a piece of text: . , ; : ! ? and line breaks; phrases don't cross them.
_BREAK = byte_set((0x0A, 0x0D)) | np.isin(np.arange(256), list(b".,;:!?"))
_WORD = ~(_BREAK | np.isin(np.arange(256), list(b" \t")))


def _count(ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for lang in block.column("lang").unique().to_pylist():
                texts = filled(block.column("text").filter(pc.equal(block.column("lang"), lang)))
                cut = cut_words(texts, _WORD, _LOWER)
                piece = np.cumsum(_BREAK[cut.data])[cut.starts]
                joined = (piece[1:] == piece[:-1]) & (cut.owner[1:] == cut.owner[:-1])
                found = [(part, packed(automaton)) for part, automaton in shard_automata(cut.codes, joined, cut.distinct, ranges)]
                if found:
                    parts, automata = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(parts, pa.int32()), pa.array(automata, pa.binary())],
                        names=["lang", "part", "automaton"])

    return run


def _add_up(least: int):
    def result(lang: str, gathered: list[CountAutomaton]) -> pa.RecordBatch:
        whole = union(gathered)
        often = np.flatnonzero(whole.weight >= least)
        # The row without a phrase counts all words of the range.
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * (len(often) + 1), pa.string()), pa.array([*spelled(whole, often).to_pylist(), None], pa.string()),
             pa.array(np.append(whole.depth[often], 0)), pa.array(np.append(whole.weight[often], whole.weight[whole.depth == 1].sum()))],
            names=["lang", "phrase", "words", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by language and range."""
        key, gathered, held = None, [], 0
        for batch in batches:
            for lang, part, automaton in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (lang, part) != key:
                    if gathered:
                        yield result(key[0], gathered)
                    key, gathered, held = (lang, part), [], 0
                gathered.append(unpacked(automaton))
                held += len(gathered[-1].depth)
                if held > max(GATHERED_STATES, 2 * len(gathered[0].depth)):
                    gathered = [union(gathered)]
                    held = len(gathered[0].depth)
        if gathered:
            yield result(key[0], gathered)

    return run


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, ranges: int | None = None) -> DataFrame:
    """How often each phrase of 1 to 4 words occurs in the texts of each language.

    ``docs`` needs text and lang.  A-Z count as small letters; words lie
    between spaces, tabs and the marks that end a piece.  Returns lang, phrase,
    words and n for phrases with at least ``least`` occurrences, and rows with
    a null phrase that add up to the language's number of words.  A null lang
    is 'und'.  ``ranges`` follows the number of shuffle partitions unless given.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = texts.mapInArrow(_count(ranges), "lang string, part int, automaton binary")
    return counted.repartition("lang", "part").sortWithinPartitions("lang", "part").mapInArrow(
        _add_up(least), "lang string, phrase string, words long, n long")


def collocations(docs: DataFrame, top: int, least: int = LEAST_COUNT, absorbed: int = ABSORBED_PERCENT) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language whose parts occur mostly together.

    A phrase cut in two scores 2,000,000 times its count over the sum of the
    counts of both parts, rounded down; its weakest cut counts, the first of
    equal ones.  A phrase goes if at least ``absorbed`` percent of its
    occurrences may lie within one longer phrase.  Returns lang, rank (from 1,
    by score, then count, then phrase), phrase, a (its count), l and r (those
    of its parts), n (the language's words) and score.  Texts without words,
    and an empty table, give no rows; repeated rows count each time.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "phrases")
    phrase_counts(docs, least).write.parquet(path)
    counted = spark.read.parquet(path)
    totals = counted.filter("phrase IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    known = counted.filter("phrase IS NOT NULL")
    phrases = known.filter("words > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    def part(first, count):
        return F.array_join(F.slice("w", first, count), " ")

    # A part occurs at least as often as its phrase, so every part is known.
    size = F.size("w")
    cuts = phrases.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Decimal, as the product may pass 64 bits.
    score = F.expr("(2000000BD * CAST(a AS DECIMAL(20, 0))) DIV CAST(l + r AS DECIMAL(20, 0))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    def inner(count):
        """All parts of ``count`` words, if the phrase is longer."""
        return F.when(size > count, F.transform(F.sequence(F.lit(1), size - count + 1), lambda i: part(i, F.lit(count))))

    within = phrases.filter(size > 2).select("lang", "a", F.explode(F.flatten(F.array_compact(F.array(*map(inner, range(2, DEPTH)))))).alias("phrase"))
    longer = within.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a")))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, root: str, top: int = 2000) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(read_texts(spark, root), top)
