"""Lines of national parameter files, delivered whole as text.

A delivery is a row (path, delivered_at, content); the path ends in
``<country folder>/<parameter>.csv``.  Files come from many teams: columns in
any order and some of their own, either line end, a byte order mark, blank
and broken lines.  All of it is taken apart with column expressions, so many
files are read at once, and as a stream or a table alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.codes import parse_int
from gridloom.schema import FILE_HEADER, LONG_INDEX
from gridloom.settings import KNOWN_PARAMETERS

FILE_KEY = ["country", "param", "delivered_at"]
VALUE_COLUMNS = [*LONG_INDEX, "value"]


def folder_stream(spark: SparkSession, root: str) -> DataFrame:
    """Files as they land under ``root/<country folder>/``, as deliveries stamped with their time of change."""
    files = spark.readStream.format("text").option("wholetext", True).option("pathGlobFilter", "*.csv").option(
        "recursiveFileLookup", True).load(root)
    return files.select(
        F.url_decode("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("value").alias("content"))


def parameter_files(files: DataFrame) -> DataFrame:
    """Country, param, delivered_at and content of the files that hold a known parameter.

    The country is the first three letters of the folder's name.
    """
    part = r"(?:^|/)([^/]+)/([^/]+)\.csv$"
    named = files.select(F.substring(F.regexp_extract("path", part, 1), 1, 3).alias("country"),
                         F.regexp_extract("path", part, 2).alias("param"), "delivered_at", "content")
    return named.filter(F.col("param").isin(list(KNOWN_PARAMETERS)))


def _fields(line: Column) -> Column:
    """Fields of a comma-separated line; quotes around a field go, and doubled ones within become single."""
    pieces = F.split(line, r',(?=(?:[^"]*"[^"]*")*[^"]*$)')
    return F.transform(pieces, lambda p: F.when(p.rlike(r'(?s)^".*"$'), F.replace(p.substr(F.lit(2), F.length(p) - 2), F.lit('""'), F.lit('"'))).otherwise(p))


def file_lines(files: DataFrame) -> DataFrame:
    """Every data line of :func:`parameter_files`: its file's key, line_no, typed columns and ``rejected``.

    Lines that aren't blank are numbered from the header, which is 1.  Columns
    are found by their header name, absent ones are null, and so are empty
    fields and years, modes and values that aren't numbers.  A line with more
    or fewer fields than the header is given back whole in ``rejected``, with
    its columns null.
    """
    text = F.regexp_replace("content", "^﻿", "")
    lines = files.select(*FILE_KEY, F.filter(F.split(text, r"\r\n|\n|\r"), lambda line: F.trim(line) != "").alias("lines"))
    numbered = lines.select(*FILE_KEY, _fields(F.get("lines", F.lit(0))).alias("header"), F.posexplode("lines").alias("at", "line")).filter("at > 0")
    cut = numbered.select(*FILE_KEY, (F.col("at") + 1).cast("long").alias("line_no"), "header", "line", _fields(F.col("line")).alias("fields"))
    whole = F.size("fields") == F.size("header")

    def column(name: str) -> Column:
        text = F.nullif(F.get("fields", F.array_position("header", FILE_HEADER[name]).cast("int") - 1), F.lit(""))
        typed = parse_int(text) if name in ("year", "mode_of_operation") else text.try_cast("double") if name == "value" else text
        return F.when(whole, typed).alias(name)

    return cut.select(*FILE_KEY, "line_no", *map(column, VALUE_COLUMNS), F.when(~whole, F.col("line")).alias("rejected"))
