"""Continuous jobs over national deliveries as they arrive.

Deliveries are read with ``readStream`` from the folder (or file) they land
in.  Each job has a checkpoint location for the stream and merges every
micro-batch into a versioned table (see :mod:`gridloom.streaming.state`), so
a stopped job resumes where it stopped.  Merges are order-independent: the
latest stamp wins whatever the arrival order, and re-reading rows changes
nothing.  ``run_*`` functions process everything available and stop
(``availableNow``); with another trigger, such as ``{"processingTime":
"5 minutes"}``, they keep running until the stream is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloom.operators.relational import NATIONAL_KEY, latest, typed_national, upsert
from gridloom.plans.harmonize import RULES, base_table, crosswalk_dictionary, current_national, map_to_shared
from gridloom.plans.national import VERSION_ORDER, VERSION_PAYLOAD
from gridloom.session import scratch_path
from gridloom.settings import GLOBAL_REGION, HORIZON
from gridloom.sources.tables import SCHEMAS, Inputs, table_path
from gridloom.streaming.state import PartitionedVersions

CURRENT_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("param", T.StringType()),
    T.StructField("technology", T.StringType()), T.StructField("fuel", T.StringType()),
    T.StructField("emission", T.StringType()), T.StructField("timeslice", T.StringType()),
    T.StructField("mode_of_operation", T.IntegerType()), T.StructField("year", T.IntegerType()),
    T.StructField("region", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()), T.StructField("value", T.DoubleType()),
])


def table_stream(
    spark: SparkSession, table: str, source: str, pattern: str = "*.parquet", files_per_batch: int | None = None,
) -> DataFrame:
    """The input table ``table`` as it arrives at ``source``: one file, or a folder in which files matching ``pattern`` land."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        # A stream takes a single file only through a pattern; this one matches the path itself.
        source = f"{source[:-1]}[{source[-1]}]"
    return reader.parquet(source)


# Trigger of the stream runs: process what is available, then stop.  Pass for
# example {"processingTime": "5 minutes"} to keep a job running.
AVAILABLE_NOW = {"availableNow": True}


def national_stream(spark: SparkSession, source: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """National parameter lines as they arrive."""
    return table_stream(spark, "national_rows", source, pattern, files_per_batch)


def run_stream(stream_writer, checkpoint: str, trigger: dict | None = None) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- current rows

def merge_current(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Latest version per national key over the previous table and a batch of raw rows."""
    fresh = typed_national(batch).select(*[f.name for f in CURRENT_SCHEMA.fields])
    both = previous.unionByName(fresh)
    return latest(both, NATIONAL_KEY, VERSION_ORDER, VERSION_PAYLOAD).select(*[f.name for f in CURRENT_SCHEMA.fields])


def run_current_national_rows(
    spark: SparkSession, source: str, state_root: str, pattern: str = "*.parquet", files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Merge every delivered line into the current-rows table; returns the table after the run.

    The table is partitioned by country and parameter; a micro-batch reads
    and rewrites only the partitions its lines belong to.
    """
    table = PartitionedVersions(spark, f"{state_root}/table", CURRENT_SCHEMA, ["country", "param"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        # One row per (country, param) present in the batch: small, and needed to pick partitions.
        touched = [tuple(r) for r in batch.select("country", "param").distinct().collect()]
        table.write(merge_current(table.read(before=batch_id, only=touched), batch), batch_id)

    run_stream(national_stream(spark, source, pattern, files_per_batch).writeStream.foreachBatch(merge), f"{state_root}/checkpoint",
         trigger)
    return table.read()


def current_national_rows(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every national key, maintained by a stream over the deliveries."""
    return run_current_national_rows(spark, table_path(root, "national_rows"), scratch_path(spark, "current-national"))


# ---------------------------------------------------------------- deliveries per day

DAY_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("param", T.StringType()), T.StructField("lines", T.LongType()),
])


def run_national_deliveries_per_day(
    spark: SparkSession, source: str, state_root: str, pattern: str = "*.parquet", files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Lines per country and UTC day of their stamp, over one-day windows.

    Every micro-batch adds its window counts to those of its countries.  A day
    never closes, so a line counts in its own day however late it comes; a
    batch that is run again starts from the version before it.
    """
    table = PartitionedVersions(spark, f"{state_root}/table", DAY_SCHEMA, ["country"])
    columns = [f.name for f in DAY_SCHEMA.fields]

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Days since the epoch, so the UTC date does not depend on the session time zone.
        day = F.date_from_unix_date((F.unix_micros(F.col("w.start")) / 86_400_000_000).cast("int"))
        counts = batch.groupBy("country", "param", F.window("submitted_at", "1 day").alias("w")).agg(
            F.count(F.lit(1)).alias("lines")).withColumn("day", day)
        touched = [tuple(r) for r in batch.select("country").distinct().collect()]
        both = table.read(before=batch_id, only=touched).select(*columns).unionByName(counts.select(*columns))
        table.write(both.groupBy("country", "day", "param").agg(F.sum("lines").alias("lines")).select(*columns), batch_id)

    run_stream(national_stream(spark, source, pattern, files_per_batch).writeStream.foreachBatch(merge), f"{state_root}/checkpoint", trigger)
    return table.read().groupBy("country", "day").agg(
        F.sum("lines").cast("long").alias("lines"), F.count(F.lit(1)).alias("distinct_params"))


def national_deliveries_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines per country and UTC day, from a windowed stream over the deliveries."""
    return run_national_deliveries_per_day(spark, table_path(root, "national_rows"), scratch_path(spark, "deliveries"))


# ---------------------------------------------------------------- incremental capital cost

NAT_COST_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("technology", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("submitted_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()), T.StructField("value", T.DoubleType()),
])
SHARED_COST_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()), T.StructField("technology", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("value", T.DoubleType()),
])


def run_incremental_capital_cost(
    spark: SparkSession, source: str, crosswalk: DataFrame, base_rows: DataFrame, state_root: str,
    horizon: tuple[int, int] = HORIZON, pattern: str = "*.parquet", files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Harmonised CapitalCost kept current as deliveries arrive.

    Per micro-batch: merge the batch into the current national cost rows,
    recompute the shared technologies of its countries, which no other country
    feeds, and replace those countries' rows in the harmonised updates table.  The result is the base table with the
    updates upserted, within the horizon.
    """
    rule = RULES["CapitalCost"]
    dictionary = crosswalk_dictionary(crosswalk)
    national = PartitionedVersions(spark, f"{state_root}/national", NAT_COST_SCHEMA, ["country"])
    shared = PartitionedVersions(spark, f"{state_root}/shared", SHARED_COST_SCHEMA, ["country"])
    cols = [f.name for f in NAT_COST_SCHEMA.fields]

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = current_national(batch, rule, horizon).select(*cols)
        touched = [tuple(r) for r in fresh.select("country").distinct().collect()]
        merged = latest(
            national.read(before=batch_id, only=touched).unionByName(fresh),
            ["country", "technology", "year"], ["submitted_at", "line_no"], ["value"])
        national.write(merged, batch_id)
        written = national.read(before=batch_id + 1, only=touched)
        shared.write(
            map_to_shared(written, crosswalk, rule, dictionary)
            .groupBy("country", "shared", "year").agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"))
            .select("country", F.lit(GLOBAL_REGION).alias("region"), F.col("shared").alias("technology"), "year", "value"), batch_id)

    stream = national_stream(spark, source, pattern, files_per_batch).filter(F.col("param") == rule.table)
    run_stream(stream.writeStream.foreachBatch(merge), f"{state_root}/checkpoint", trigger)
    return upsert(base_table(base_rows, rule, horizon), shared.read().drop("country"), rule.out_key)


def incremental_capital_cost(spark: SparkSession, root: str) -> DataFrame:
    """Harmonised CapitalCost maintained by a stream over the deliveries."""
    inp = Inputs(spark, root)
    return run_incremental_capital_cost(
        spark, table_path(root, "national_rows"), inp.crosswalk, inp.base_rows, scratch_path(spark, "capital-cost"))
