"""What national teams change from one version of a parameter file to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.operators.relational import latest
from gridloom.schema import LONG_INDEX
from gridloom.sources.national_files import FILE_KEY, file_lines, parameter_files
from gridloom.sources.tables import Inputs


def national_folder_changes_from(model_files: DataFrame) -> DataFrame:
    """Keys that each version of a file adds, removes or gives another value, against the version before.

    Every line counts as new in its own version and as old in the next one, so
    one aggregate by version and key compares all neighbours at once.
    """
    files = parameter_files(model_files)
    path = Window.partitionBy("country", "param").orderBy("delivered_at")
    versions = files.select(*FILE_KEY).distinct().select(  # stamps only, never contents
        *FILE_KEY, F.lag("delivered_at").over(path).isNotNull().alias("follows"), F.lead("delivered_at").over(path).alias("next_at"))
    lines = latest(file_lines(files).filter("rejected IS NULL"), [*FILE_KEY, *LONG_INDEX], ["line_no"], ["value"])
    roles = F.array(F.struct(F.when(F.col("follows"), F.col("delivered_at")).alias("at"), F.lit(True).alias("new")),
                    F.struct(F.col("next_at").alias("at"), F.lit(False).alias("new")))
    compared = lines.join(versions, FILE_KEY).select("country", "param", *LONG_INDEX, "value", F.inline(roles)).filter("at IS NOT NULL")
    both = compared.groupBy("country", "param", F.col("at").alias("delivered_at"), *LONG_INDEX).agg(
        F.bool_or("new").alias("is_new"), F.bool_or(~F.col("new")).alias("is_old"),
        F.max(F.when(~F.col("new"), F.col("value"))).alias("old_value"), F.max(F.when(F.col("new"), F.col("value"))).alias("new_value"))
    change = F.when(~F.col("is_old"), "added").when(~F.col("is_new"), "removed").when(~F.col("old_value").eqNullSafe(F.col("new_value")), "changed")
    return both.select(*FILE_KEY, *LONG_INDEX, change.alias("change"), "old_value", "new_value").filter("change IS NOT NULL")


def national_folder_changes(spark: SparkSession, root: str) -> DataFrame:
    """Keys added, removed or changed by each new version of a national parameter file."""
    return national_folder_changes_from(Inputs(spark, root).model_files)
