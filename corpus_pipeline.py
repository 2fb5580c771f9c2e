"""From raw documents to training shards.

Each stage takes (spark, docs, root), works on all documents that the stage
before it kept, and returns a DataFrame.  ``run`` writes every stage's result
to the shared folder and reads it back for the next one, so a stage can be
looked at, or started again, by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm import decontamination, mixing, quality, sharding, simhash
from gridloom.llm.texts import read_texts
from gridloom.session import scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return quality.good_documents(docs, read_texts(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that don't repeat the benchmark."""
    return decontamination.without_benchmark(docs, read_texts(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sources at their target weights: some documents go, others come twice."""
    return mixing.mixed_rows(docs, mixing.word_count())


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their shard, and their place in it."""
    return sharding.balanced_shards(docs, sharding.document_bytes(), ["doc_id"], 24)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = read_texts(spark, root)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
