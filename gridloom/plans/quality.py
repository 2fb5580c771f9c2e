"""Quality checks of national deliveries before they are harmonised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.operators.relational import NATIONAL_KEY
from gridloom.plans.national import _dictionary_by_context, _name_context, current_national_rows_from
from gridloom.settings import NO_LIMIT
from gridloom.sources.tables import Inputs

# Parameters whose values are shares of time or capacity and must lie in [0, 1].
SHARE_PARAMETERS = ("CapacityFactor", "AvailabilityFactor")


def national_mapping_coverage_from(national_rows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per country and parameter: delivered lines with a name, lines the crosswalk maps, and their share.

    A line is mapped when some crosswalk list of its country (technology kinds,
    or the demand kind for annual demands) holds its name exactly.  Lines are
    reduced to one row per (country, parameter, name) before the join.
    """
    counts = _name_context(national_rows).groupBy("country", "param", "name", "context").agg(
        F.count(F.lit(1)).alias("lines"))
    dictionary = _dictionary_by_context(crosswalk).withColumn("mapped", F.lit(True))
    joined = counts.join(dictionary, ["country", "name", "context"], "left")
    return joined.groupBy("country", "param").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum(F.when(F.col("mapped"), F.col("lines")).otherwise(0)).cast("long").alias("mapped_lines"),
        F.count(F.lit(1)).alias("names"),
        F.count("mapped").alias("mapped_names"),
    ).withColumn("mapped_share", F.col("mapped_lines") / F.col("lines"))


def national_mapping_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each country's delivered lines the crosswalk maps, per parameter."""
    inp = Inputs(spark, root)
    return national_mapping_coverage_from(inp.national_rows, inp.crosswalk)


def national_value_outliers_from(national_rows: DataFrame, fence: float = 3.0, accuracy: int = 10000) -> DataFrame:
    """Current national values far outside their parameter's usual range.

    Per parameter, the quartiles of the current values of all countries are
    estimated with mergeable percentile sketches (one pass); a value is
    flagged 'far_outside_quartiles' when it lies more than ``fence`` interquartile
    ranges outside the quartiles, and 'outside_0_1' when a share parameter
    leaves [0, 1].  The no-limit sentinel is not a measurement and is left out
    of the statistics and the flags.
    """
    cur = current_national_rows_from(national_rows).filter(
        F.col("value").isNotNull() & (F.col("value") != NO_LIMIT))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    stats = cur.groupBy("param").agg(q.alias("q")).select(
        "param", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    rows = cur.join(F.broadcast(stats), "param")  # one row per parameter; a shuffle would put all values of one in a task
    iqr = F.col("q3") - F.col("q1")
    share_bad = F.col("param").isin(list(SHARE_PARAMETERS)) & ((F.col("value") < 0) | (F.col("value") > 1))
    far = (F.col("value") < F.col("q1") - F.lit(fence) * iqr) | (F.col("value") > F.col("q3") + F.lit(fence) * iqr)
    reason = F.when(share_bad, F.lit("outside_0_1")).when((iqr > 0) & far, F.lit("far_outside_quartiles"))
    return rows.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        *NATIONAL_KEY, "value", "median", F.col("q1").alias("lower_quartile"), F.col("q3").alias("upper_quartile"), "reason")


def national_value_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Current national values far outside their parameter's usual range."""
    return national_value_outliers_from(Inputs(spark, root).national_rows)
