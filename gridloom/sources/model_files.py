"""Model files: one headed comma-separated table per parameter and per set.

A model on disk is a folder holding ``<Name>.csv`` per table.  Spark writes
each table as a directory of part files, each with the header; the readers
here accept a plain file or such a directory under the same name.  Output
always goes to a new location: a model is never rewritten in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloom.functions.codes import strip_space
from gridloom.schema import FILE_HEADER, index_of

INT_COLUMNS = ("year", "mode_of_operation")

#: Text survives as it is: spaces, quotes, line breaks, and empty text apart from a missing value.
WRITE_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
READ_OPTIONS = WRITE_OPTIONS | {"multiLine": True, "nullValue": "\0"}


def parameter_frame(long_rows: DataFrame, table: str, index: Sequence[str] | None = None) -> DataFrame:
    """Rows of one parameter with its index columns in file order, then VALUE; columns the rows lack are null.

    ``index`` names the columns if the file has others than the table usually does.
    """
    cols = [(F.col(c) if c in long_rows.columns else F.lit(None)).cast("int" if c in INT_COLUMNS else "string").alias(FILE_HEADER[c]) for c in index or index_of(table)]
    return long_rows.select(*cols, F.col("value").cast("double").alias("VALUE"))


def write_parameter(df: DataFrame, folder: str, table: str) -> str:
    """Write one parameter table (already in file layout) as ``folder/table.csv``."""
    path = f"{folder.rstrip('/')}/{table}.csv"
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path


def write_set(members: DataFrame, folder: str, set_name: str) -> str:
    """Write one set: a single VALUE column, members in the given order."""
    path = f"{folder.rstrip('/')}/{set_name}.csv"
    members.select(F.col("member").alias("VALUE")).write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path


def parameter_schema(table: str, index: Sequence[str] | None = None) -> T.StructType:
    """File schema of one parameter table: index columns, then VALUE."""
    fields = [T.StructField(FILE_HEADER[c], T.IntegerType() if c in INT_COLUMNS else T.StringType(), True) for c in index or index_of(table)]
    return T.StructType(fields + [T.StructField("VALUE", T.DoubleType(), True)])


def read_parameter(spark: SparkSession, folder: str, table: str, index: Sequence[str] | None = None) -> DataFrame:
    """Read a headed parameter file (header-only files are valid).

    Columns are checked against the header (``enforceSchema=False``), so a
    file with its columns in another order fails instead of being misread.
    Years and modes written as floats ('2031.0') are truncated to integers.
    """
    path = f"{folder.rstrip('/')}/{table}.csv"
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in parameter_schema(table, index).fields])
    raw = spark.read.schema(text_schema).options(**READ_OPTIONS).option("enforceSchema", False).csv(path)
    cols = []
    for c in index or index_of(table):
        h = FILE_HEADER[c]
        col = F.col(h).try_cast("double").try_cast("int") if c in INT_COLUMNS else F.col(h)
        cols.append(col.alias(c))
    return raw.select(*cols, F.col("VALUE").try_cast("double").alias("value"))


def read_members(spark: SparkSession, folder: str, set_name: str) -> DataFrame:
    """Members of one set file exactly as written."""
    path = f"{folder.rstrip('/')}/{set_name}.csv"
    return spark.read.schema("VALUE string").options(**READ_OPTIONS).csv(path).select(F.col("VALUE").alias("member"))


def read_set(spark: SparkSession, folder: str, set_name: str) -> DataFrame:
    """Members of one set file, trimmed, without empty lines."""
    raw = read_members(spark, folder, set_name).withColumnRenamed("member", "VALUE")
    return raw.select(strip_space("VALUE").alias("member")).filter(F.length("member") > 0)


def read_national_folders(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One parameter from every country's model folder, as delivered.

    National models sit in ``root/<node>/<table>.csv``; the country is the
    first three letters of the folder name, taken from each row's file path
    so that one scan covers every country; a table may be one file or a folder
    of part files.  Header-only files are valid.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in parameter_schema(table).fields])
    raw = (
        spark.read.schema(text_schema).option("header", True).option("enforceSchema", False)
        .csv(f"{root.rstrip('/')}/*/{table}.csv")
        .withColumn("_path", F.col("_metadata.file_path"))
    )
    folder = F.regexp_extract("_path", rf"([^/]+)/{table}\.csv(?:/[^/]*)?$", 1)
    cols = [F.substring(folder, 1, 3).alias("country")]
    for c in index_of(table):
        h = FILE_HEADER[c]
        cols.append((F.col(h).try_cast("double").try_cast("int") if c in INT_COLUMNS else F.col(h)).alias(c))
    return raw.select(*cols, F.col("VALUE").try_cast("double").alias("value"))
