"""Consecutive row numbers over a whole table without a one-task window.

A window with no partition clause sorts every row in a single task, and a
window per group puts a hot group in a single task.  Instead rows are
range-partitioned on the sort key (Spark samples the key to balance the
ranges), sorted within each range, and given a per-range row id.  The ranges
are written once to the shared folder, so that the counting pass and the
numbering pass see the same partitioning, even after a lost executor, and
the input is never held in memory.  A small table of per-range counts -- at
most one row per (range, numbering partition) -- gives every range its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.session import scratch_path


def _sort_col(c: str | Column, nulls_first: bool) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_first() if nulls_first else col.asc_nulls_last()


def number_rows(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[str],
    start: int = 0,
    out: str = "position",
    nulls_first: bool = True,
    ranges: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` within each ``partition`` value, in ``order``.

    Rows that tie on ``partition + order`` get consecutive numbers in an
    unspecified order among themselves.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [_sort_col(c, True) for c in partition] + [_sort_col(c, nulls_first) for c in order]
    path = scratch_path(spark, "ranges")
    (df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
     .withColumns({"_range": F.spark_partition_id(), "_row_id": F.monotonically_increasing_id()}).write.parquet(path))
    ranged = spark.read.parquet(path)
    part = list(partition)
    counts = ranged.groupBy(*part, "_range").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first_id"))
    w = Window.partitionBy(*part).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    # At most (ranges + partition values) rows: a proven bound, so it is broadcast.
    offs = F.broadcast(offsets.select(*[F.col(k).alias("_k_" + k) for k in part], F.col("_range").alias("_k_range"),
                                      "_first_id", "_off"))
    cond = [ranged["_range"] == offs["_k_range"]] + [ranged[k].eqNullSafe(offs["_k_" + k]) for k in part]
    numbered = ranged.join(offs, cond, "inner").withColumn(
        out, (F.col("_off") + F.col("_row_id") - F.col("_first_id") + F.lit(start)).cast("long"))
    return numbered.drop("_range", "_row_id", "_first_id", "_off", *["_k_" + k for k in part], "_k_range")
