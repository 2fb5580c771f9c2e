"""Benchmark passages in training documents, found by winnowing.

Documents and benchmark items are cut into words.  Of the hashed runs of
``k`` words, winnowing keeps the smallest in every window of ``w``
neighbouring runs.  Two texts that share k + w - 1 words keep a common run,
so joining the kept ones finds every document that can hold a passage.
The hits are then extended: the passages around them are compared word by
word.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.texts import read_texts
from gridloom.session import scratch_path

#: Words of a passage that count as copied; a shorter benchmark item counts as a whole.
PASSAGE_WORDS = 13

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str = "text") -> Column:
    """Lower-cased (A-Z) runs of ASCII letters, digits and all other non-ASCII characters; none for a null text."""
    pieces = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(pieces, "")


def _runs(hashes: str, k: int) -> Column:
    """Hash of the ``k`` words from each place on."""
    at = F.col(hashes)
    return F.transform(F.slice(at, 1, F.greatest(F.size(at) - (k - 1), F.lit(0))),
                       lambda h, i: F.xxhash64(h, *[F.get(at, i + n) for n in range(1, k)]))


def _winnowed(runs: str, w: int) -> Column:
    """The smallest run of every window of ``w`` neighbours, without repeats."""
    at = F.col(runs)
    windows = F.slice(at, 1, F.greatest(F.size(at) - (w - 1), F.lit(0)))
    return F.array_distinct(windows if w == 1 else F.transform(windows, lambda h, i: F.least(h, *[F.get(at, i + n) for n in range(1, w)])))


def _with_kept_runs(texts: DataFrame, span: int, out: str) -> DataFrame:
    """Add the runs kept so that texts sharing ``span`` words share one; needs columns words and hashes."""
    k = (span + 1) // 2
    return texts.withColumn("_runs", _runs("hashes", k)).withColumn(out, _winnowed("_runs", span - k + 1)).drop("_runs")


def _each(array: str | Column) -> Column:
    """One row for each element, or a null.

    A plain explode also asks for non-empty arrays, and that filter would
    move down and work out the whole array expression anew for every element.
    """
    return F.explode_outer(array)


def _passages(size: int) -> Column:
    """Start places of the passages of an item: all full ones, or the whole of a shorter item."""
    return F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))


def _places(runs: str, wanted: str) -> Column:
    """Where the wanted runs stand, counted from 1."""
    found = F.transform(runs, lambda h, i: F.when(F.array_contains(F.col(wanted), h), i + 1))
    return F.filter(found, lambda i: i.isNotNull())


def _spots_around(places: str, k: int, length: int) -> Column:
    """Every passage of ``length`` words that holds one of the runs of ``k`` words at ``places``."""
    starts = F.transform(places, lambda i: F.sequence(F.greatest(i - (length - k), F.lit(1)), i))
    return F.transform(F.array_distinct(F.flatten(starts)), lambda s: F.struct(s.alias("start"), F.lit(length).alias("n")))


def contamination(docs: DataFrame, items: DataFrame, size: int = PASSAGE_WORDS) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): n_words, n_hit, and item_ids, the items that it repeats.

    A word is hit if it lies in a passage of ``size`` words that an item of
    ``items`` (item_id, text) also holds; an item with fewer words is a
    passage itself, and one without words none.  ``item_ids`` is an array of
    strings in string order.  Rows with a repeated doc_id are judged each by
    its own text; null texts have no words.
    """
    spark = docs.sparkSession
    hashed = F.transform("words", lambda w: F.xxhash64(w))

    items = items.select("item_id", words_of().alias("words")).filter(F.size("words") > 0).withColumn("hashes", hashed)
    short = items.filter(F.size("words") < size).agg(F.min(F.size("words"))).first()[0]
    # Texts share a full passage, or at least as many words as the shortest item has.
    spans = {"full": size} | ({"part": short} if short else {})
    known = None
    for name, span in spans.items():
        of_span = items.filter(F.size("words") >= size if name == "full" else F.size("words") < size)
        kept = _with_kept_runs(of_span, span, "kept").select(F.lit(name).alias("span"), _each("kept").alias("run"))
        known = kept if known is None else known.union(kept)
    runs_path = scratch_path(spark, "benchmark-runs")
    known.dropna().distinct().write.parquet(runs_path)
    known = spark.read.parquet(runs_path)

    # One pass over the texts; what follows reads numbers, and the texts of documents with a hit.
    read = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words_of().alias("words")).withColumn("hashes", hashed)
    for name, span in spans.items():
        read = _with_kept_runs(read, span, name)
    kept_path = scratch_path(spark, "document-runs")
    read.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), *spans).write.parquet(kept_path)
    read = spark.read.parquet(kept_path)
    per_span = [read.select("doc_id", "text_key", F.lit(name).alias("span"), F.explode(name).alias("run")) for name in spans]
    hits = per_span[0] if len(per_span) == 1 else per_span[0].union(per_span[1])
    hits = hits.join(known, ["span", "run"]).groupBy("doc_id", "text_key").agg(
        *[F.collect_set(F.when(F.col("span") == name, F.col("run"))).alias(f"hit_{name}") for name in spans])

    texts = items.withColumn("start", F.explode(_passages(size)))
    passages = texts.select(F.array_join(F.slice("words", F.col("start"), size), " ").alias("passage"), F.col("item_id").cast("string").alias("item"))
    passages = passages.groupBy("passage").agg(F.collect_set("item").alias("items"))
    lengths = [size] + ([r[0] for r in items.filter(F.size("words") < size).select(F.size("words")).distinct().collect()] if short else [])

    keyed = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"), "text")
    near = hits.join(keyed, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))).dropDuplicates(["doc_id", "text_key"])
    near = near.select("doc_id", "text_key", words_of().alias("words"), *[f"hit_{name}" for name in spans]).withColumn("hashes", hashed)
    spots = []
    for name, span in spans.items():
        near = near.withColumn(f"runs_{name}", _runs("hashes", (span + 1) // 2))
        near = near.withColumn(f"at_{name}", _places(f"runs_{name}", f"hit_{name}"))
        for length in lengths[:1] if name == "full" else lengths[1:]:
            spots.append(_spots_around(f"at_{name}", (span + 1) // 2, length))
    spots = near.select("doc_id", "text_key", "words", _each(F.concat(*spots)).alias("spot")).filter("spot.start + spot.n - 1 <= size(words)")
    spots = spots.select("doc_id", "text_key", "spot", F.array_join(F.slice("words", F.col("spot.start"), F.col("spot.n")), " ").alias("passage"))
    found = spots.join(passages, "passage").groupBy("doc_id", "text_key").agg(
        F.collect_set("spot").alias("spots"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
    covered = F.array_distinct(F.flatten(F.transform("spots", lambda s: F.sequence(s["start"], s["start"] + s["n"] - 1))))
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.size(covered).cast("long").alias("n_hit"), "item_ids")
    return read.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def is_contaminated() -> Column:
    """A twentieth of a document's words or more stand in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How far every document repeats items of the benchmark table."""
    judged = contamination(read_texts(spark, root), read_texts(spark, root, "benchmark"))
    return judged.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated; all columns stay."""
    bad = contamination(docs, items).filter(is_contaminated()).select("doc_id", "text_key").distinct()
    given = docs.select(F.struct("*").alias("row"))  # whatever the columns are called
    return given.join(bad, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_key")), "left_anti").select("row.*")
