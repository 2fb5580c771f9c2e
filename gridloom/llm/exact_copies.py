"""Exact copies of texts, with the most frequent ones settled before any shuffle.

A few texts (an error page, an empty text) can make up a large part of a
corpus.  A Misra-Gries summary of the texts' digests, built in one pass with
a fixed number of counters, holds every digest with more than a given share
of all rows.  Those digests are then counted exactly, and the verified ones
are sent with their winner to all executors, which settle their rows on the
spot.  No digest that is left has more than that share, so the rest is
grouped by an ordinary shuffle without a hot task.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.llm.texts import read_texts
from gridloom.session import scratch_path

#: Share of all rows above which a digest counts as frequent; the summary has 1 / share counters, so no more digests can be.
FREQUENT_SHARE = 0.0005


def _copy_groups(rows: DataFrame, share: float) -> DataFrame:
    """Add keep_id, group_size and kept to ``rows`` (doc_id, digest, row): of equal digests the highest (doc_id, row) stays."""
    last = F.max(F.struct("doc_id", "row"))
    # Spark's freqItems is a Misra-Gries summary: it misses no frequent digest, but may add others, so they are counted.
    candidates = rows.freqItems(["digest"], share).select(F.explode("digest_freqItems").alias("digest"))
    frequent = rows.join(F.broadcast(candidates), "digest").groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), last.alias("last"))
    path = scratch_path(rows.sparkSession, "frequent-texts")
    frequent.filter("group_size > 1").write.parquet(path)
    frequent = F.broadcast(rows.sparkSession.read.parquet(path))  # at most 1 / share rows

    columns = ["doc_id", "digest", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept")]
    settled = rows.join(frequent, "digest").select(*columns)
    group = Window.partitionBy("digest")
    rest = rows.join(frequent, "digest", "left_anti").withColumns({"group_size": F.count(F.lit(1)).over(group), "last": last.over(group)})
    return settled.unionByName(rest.select(*columns))


def exact_copies(docs: DataFrame, text: Column | None = None, share: float = FREQUENT_SHARE) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, digest, keep_id, group_size and kept.

    ``digest`` is the SHA-256 (hex) of the text in UTF-8; rows with an equal
    one are a group, and the row with the largest doc_id stays.  A null text
    counts as empty.  ``text`` is what to compare, the text as it is unless
    given.  Null doc_ids are lowest; of rows that share text and doc_id one
    stays, so every group keeps exactly one row.  Other columns don't matter.
    """
    compared = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    digests = docs.select("doc_id", F.sha2(compared.cast("binary"), 256).alias("digest"), F.monotonically_increasing_id().alias("row"))
    # Written once: what follows reads digests instead of texts, and row numbers stay the same.
    path = scratch_path(docs.sparkSession, "digests")
    digests.write.parquet(path)
    return _copy_groups(docs.sparkSession.read.schema(digests.schema).parquet(path), share)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one of its equal texts that stays."""
    groups = exact_copies(read_texts(spark, root))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_copies_sql() -> str:
    """DuckDB SQL stating what :func:`document_copies` returns."""
    return (Path(__file__).parent / "document_copies.sql").read_text()
