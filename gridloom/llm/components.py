"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.session import scratch_path


def component_roots(links: DataFrame) -> DataFrame:
    """For links (a, b) between numbers, one row (node, root) for each linked node.

    Alternates two steps until the links stop changing: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours too.
    Each step keeps components whole and roughly halves distances, so a chain of
    n nodes needs about log n rounds; at the end every node is linked to
    the smallest of its component.  Links are written to the shared folder
    after each round.
    """
    spark = links.sparkSession

    def stored(df: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(spark, "links")
        df.write.parquet(path)
        df = spark.read.parquet(path)
        mark = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return df, tuple(mark)

    now, mark = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while mark[0]:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")).distinct()
        now, after = stored(small)
        if after == mark:
            break
        mark = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
