"""Checks of harmonised capacities: ceilings that existing plants exceed, and demand they can't cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.plans.harmonize import RULES, annual_demand_from, harmonize
from gridloom.settings import POWER_UNIT_CONSTANT
from gridloom.sources.tables import Inputs


def capacity_ceiling_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Technologies whose existing capacity reaches their ceiling in a year, so that the model has no solution."""
    inp = Inputs(spark, root)
    key = ["region", "technology", "year"]
    residual = harmonize(inp, RULES["ResidualCapacity"]).select(*key, F.col("value").alias("residual"))
    ceiling = harmonize(inp, RULES["TotalAnnualMaxCapacity"]).select(*key, F.col("value").alias("ceiling"))
    return residual.join(ceiling, key).filter(F.col("ceiling") <= F.col("residual"))


def electricity_adequacy_from(
    capacity: DataFrame, factors: DataFrame, availability: DataFrame, units: DataFrame, demand: DataFrame,
) -> DataFrame:
    """Per node and year: what existing plants can generate, the demand, and the shortfall.

    A plant without a factor, availability or unit counts as always running,
    always available and measured in the usual power unit.
    """
    def coded(column: str, pattern: str) -> Column:
        return F.regexp_extract(column, pattern, 1)

    plants = capacity.withColumn("node", coded("technology", r"(?s)\APWR.{3}(.{5})01\z")).filter(F.col("node") != "")
    factor = factors.groupBy("region", "technology", "year").agg(F.avg("value").alias("factor"))
    available = availability.select("region", "technology", "year", F.col("value").alias("available"))
    unit = units.select("region", "technology", F.col("value").alias("unit"))
    supply = (
        plants.join(factor, ["region", "technology", "year"], "left")
        .join(available, ["region", "technology", "year"], "left").join(unit, ["region", "technology"], "left")
        .select("node", "year", F.lit(0.0).alias("demand"), (
            F.coalesce("value", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0)) * F.coalesce("available", F.lit(1.0))
            * F.coalesce("unit", F.lit(POWER_UNIT_CONSTANT))).alias("supply"))
    )
    needed = demand.withColumn("node", coded("fuel", r"(?s)\A.{3}ELC(.{5})02\z")).filter(F.col("node") != "").select(
        "node", "year", F.coalesce("value", F.lit(0.0)).alias("demand"), F.lit(0.0).alias("supply"))
    both = supply.unionByName(needed).groupBy("node", "year").agg(F.sum("supply").alias("supply"), F.sum("demand").alias("demand"))
    return both.withColumn("shortfall", F.greatest(F.col("demand") - F.col("supply"), F.lit(0.0)))


def electricity_adequacy(spark: SparkSession, root: str) -> DataFrame:
    """Electricity that existing plants can generate against the demand, per node and year."""
    inp = Inputs(spark, root)
    tables = [harmonize(inp, RULES[t]) for t in ("ResidualCapacity", "CapacityFactor", "AvailabilityFactor", "CapacityToActivityUnit")]
    return electricity_adequacy_from(*tables, annual_demand_from(inp.national_rows, inp.crosswalk))
