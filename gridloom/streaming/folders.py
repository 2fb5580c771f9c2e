"""National model folders followed as they arrive: the lines of each file's latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloom.session import scratch_path
from gridloom.sources.national_files import FILE_KEY, VALUE_COLUMNS, file_lines, parameter_files
from gridloom.sources.tables import table_path
from gridloom.streaming.national import run_stream, table_stream
from gridloom.streaming.state import PartitionedVersions

_TYPES = {"mode_of_operation": T.IntegerType(), "year": T.IntegerType(), "value": T.DoubleType()}
LINE_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("param", T.StringType()), T.StructField("delivered_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()), *[T.StructField(c, _TYPES.get(c, T.StringType())) for c in VALUE_COLUMNS],
    T.StructField("rejected", T.StringType()),
])
QUARANTINE_SCHEMA = T.StructType([LINE_SCHEMA[c] for c in ("country", "param", "delivered_at", "line_no", "rejected")])
LINE_COLUMNS = ["country", "param", "line_no", "delivered_at", *VALUE_COLUMNS]


def run_national_folders(files: DataFrame, state_root: str, trigger: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Keep the typed lines of each parameter file's latest version; returns them, and the lines left out.

    ``files`` is a stream of (path, delivered_at, content).  A version replaces
    the ones before it whole; one that is older than what is there, or was sent
    before, changes nothing.  A batch writes only the files it renews and reads
    of the others no more than their header line, which stands for the version
    and keeps it known when the file has no data.  Lines left out go to a
    quarantine table of their own.
    """
    spark = files.sparkSession
    table = PartitionedVersions(spark, f"{state_root}/table", LINE_SCHEMA, ["country", "param"])
    quarantine = PartitionedVersions(spark, f"{state_root}/quarantine", QUARANTINE_SCHEMA, ["country", "param"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        sent = parameter_files(batch)
        newest = sent.groupBy("country", "param").agg(F.max("delivered_at").alias("delivered_at"))
        touched = [(r.country, r.param) for r in newest.collect()]  # a row for each file of the batch
        known = table.read(before=batch_id, only=touched).filter("line_no = 1").select("country", "param", F.col("delivered_at").alias("known"))
        renewed = newest.join(known, ["country", "param"], "left").filter("known IS NULL OR delivered_at > known").drop("known")
        versions = sent.join(renewed, FILE_KEY).dropDuplicates(FILE_KEY)
        marks = versions.select(*FILE_KEY, F.lit(1).cast("long").alias("line_no"))
        table.write(file_lines(versions).unionByName(marks, allowMissingColumns=True), batch_id)
        written = table.read(before=batch_id + 1, only=touched)
        quarantine.write(written.filter("line_no = 1 OR rejected IS NOT NULL"), batch_id)

    run_stream(files.writeStream.foreachBatch(merge), f"{state_root}/checkpoint", trigger)
    return table.read().filter("line_no > 1 AND rejected IS NULL").select(*LINE_COLUMNS), quarantine.read().filter("line_no > 1")


def read_national_folders(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Current typed lines of all national parameter files, kept up to date by a stream over the delivered ones.

    With a ``folder`` the stream goes on where an earlier run stopped.
    """
    files = table_stream(spark, "model_files", table_path(root, "model_files"))
    return run_national_folders(files, folder or scratch_path(spark, "national-folders"))[0]
