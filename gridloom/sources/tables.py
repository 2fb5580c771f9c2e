"""Typed readers for the input tables.

Every input is read with a declared schema, so a delivery with a drifted
column type fails at the scan instead of deep inside a job, and Spark never
has to sample files to infer types.  Readers return lazy DataFrames; filters
and projections applied by the jobs are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridloom.session import scratch_path

S = T.StringType()
I64 = T.LongType()
F64 = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # One row per data line of a national parameter file.
    "national_rows": _schema(
        ("country", S), ("param", S), ("line_no", I64), ("submitted_at", T.TimestampType()),
        ("region", S), ("technology", S), ("fuel", S), ("emission", S), ("timeslice", S),
        ("mode_of_operation", S), ("year", S), ("value", F64),
    ),
    # Per node, kind and shared code: the national names it stands for.
    "crosswalk": _schema(("node", S), ("kind", S), ("code", S), ("sources", T.ArrayType(S))),
    # Parameter rows of the existing model, one row per CSV line.
    "base_rows": _schema(
        ("table_name", S), ("line_no", I64), ("region", S), ("technology", S), ("fuel", S),
        ("emission", S), ("timeslice", S), ("mode_of_operation", S), ("year", S), ("value", F64),
    ),
    # Set members of the existing model, one row per CSV line.
    "base_members": _schema(("set_name", S), ("value", S), ("line_no", I64)),
    "spec_countries": _schema(("country", S), ("ord", I64), ("nodes", T.ArrayType(S)), ("land_region", T.BooleanType())),
    "spec_end_uses": _schema(("sector", S), ("fuel", S), ("ord", I64)),
    "spec_plants": _schema(("plant", S), ("name", S), ("ratio", F64), ("type", S), ("ord", I64)),
    "spec_flows": _schema(("kind", S), ("fuel", S), ("ord", I64)),
    "spec_transformations": _schema(
        ("technology", S), ("in_fuel", S), ("iar", F64), ("out_fuel", S), ("oar", F64),
        ("name", S), ("mode", I64), ("ord", I64),
    ),
    # National model folders as delivered: one row per version of a file.
    "model_files": _schema(("path", S), ("delivered_at", T.TimestampType()), ("content", S)),
    # Seasons and dayparts of the study.
    "study_slices": _schema(
        ("label", S), ("kind", S), ("ord", I64), ("months", T.ArrayType(I64)), ("start_hour", I64), ("end_hour", I64)),
    "land_uses": _schema(("code", S), ("name", S), ("evt_share", F64), ("groundwater_share", F64)),
    "land_settings": _schema(("kind", S), ("key", S), ("value", F64)),
    "cluster_sheets": _schema(
        ("region", S), ("sheet", S), ("cluster_id", I64),
        ("area_km2", F64), ("lat", F64), ("lon", F64), ("elev_m", F64), ("slope", F64),
        ("soil", F64), ("tmean", F64), ("tmax", F64), ("tmin", F64), ("precipitation", F64),
        ("crops", T.ArrayType(T.StructType([T.StructField("label", S), T.StructField("value", F64)]))),
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of input table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def store(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` as the new table ``name`` and return the written rows.

    ``folder`` is a new location under the shared folder unless given.  A table
    that is already there is never replaced.
    """
    path = table_path(folder or scratch_path(df.sparkSession, "tables"), name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Inputs:
    """Lazy access to every input table under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
