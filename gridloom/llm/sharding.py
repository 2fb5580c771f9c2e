"""Contiguous shards of nearly equal bytes.

Rows are put in key order over range partitions, each partition adds up its
own sizes, and the partition totals (a row for each partition, never the
rows themselves) give every partition the number of bytes before it.  A
row's place in the whole byte range then decides its shard, so the cuts
fall at equal targets whatever the sizes are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloom.llm.texts import read_texts
from gridloom.session import scratch_path

#: Bytes that a document takes beside its text: its length and end mark in a shard file.
FRAME_BYTES = 8


def document_bytes(text: str = "text"):
    """Size of a document in a shard; a null text has only its frame."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(FRAME_BYTES)


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each row the bytes and rows before it in its partition."""
    size_before, rows_before = 0, 0
    for batch in batches:
        sizes = batch.column("_size").to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes) + size_before
        places = np.arange(rows_before, rows_before + len(sizes), dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(ends - sizes), pa.array(places)],
            names=[*batch.schema.names, "_before", "_place"])
        if len(sizes):
            size_before, rows_before = int(ends[-1]), rows_before + len(sizes)


def balanced_shards(rows: DataFrame, size, order: Sequence[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard) to every row.

    ``size`` is a column of positive sizes; rows go in ``order``, nulls
    first, rows that tie in any order.  Shards hold consecutive rows, and a
    shard's bytes differ from the mean by less than the two rows at its
    ends.  All columns are kept, but for earlier ones called shard or slot,
    which the new ones replace; an empty table gives an empty result.  With
    fewer rows than shards some shards stay empty.
    """
    spark = rows.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(f"row.`{c}`").asc_nulls_first() for c in order]
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    ranged = rows.select(F.struct(*kept).alias("row"), size.cast("long").alias("_size")).repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
    ranged = ranged.withColumn("_part", F.spark_partition_id())
    added = [T.StructField("_before", T.LongType()), T.StructField("_place", T.LongType())]
    # Written once: the sampled range bounds differ between runs of the plan, and the totals must fit the rows.
    path = scratch_path(spark, "ranges")
    ranged.mapInArrow(_running, T.StructType([*ranged.schema.fields, *added])).write.parquet(path)
    stored = spark.read.parquet(path)

    totals = stored.groupBy("_part").agg(F.sum("_size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    # One row for each range partition.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    offsets = totals.select(
        "_part", F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_byte_offset"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_row_offset"), F.sum("_bytes").over(whole).alias("_total"))
    middle = (F.col("_byte_offset") + F.col("_before")).cast("double") + F.col("_size") / 2
    placed = stored.join(F.broadcast(offsets), "_part").withColumns({
        "shard": F.least(F.floor(middle * shards / F.col("_total")), F.lit(shards - 1)).cast("int"),
        "_row": F.col("_row_offset") + F.col("_place")})
    # One row for each shard.
    firsts = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "row.*", "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def shard_documents(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, in doc_id order, with nearly equal bytes in each shard.

    ``text_crc32`` is the unsigned CRC-32 of the text's UTF-8 bytes (0 for a
    null text); ``grown_shard`` is null, as shards are cut anew when their
    number changes.
    """
    docs = read_texts(spark, root).select(
        "doc_id", document_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = balanced_shards(docs, F.col("size"), ["doc_id", "text_crc32"], shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
