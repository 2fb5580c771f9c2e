"""Structural checks of the base model's network: reachability and islands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.operators.graph import connected_components, gaining_components, reachability
from gridloom.plans.base import ratio_edges
from gridloom.plans.model import prepare_model_from
from gridloom.sources.tables import Inputs, store


def usable_edges(ratios: DataFrame) -> DataFrame:
    """Ratio rows that link a technology and a fuel, without empty and zero ratios."""
    return ratios.filter(
        F.col("technology").isNotNull() & F.col("fuel").isNotNull() & F.col("value").isNotNull() & (F.col("value") != 0)
    ).withColumnRenamed("mode_of_operation", "mode")


def inputs_and_outputs(edges: DataFrame) -> list[DataFrame]:
    """Distinct (technology, mode, fuel) of the input ratios, and of the output ratios."""
    return [
        edges.filter(F.col("table_name") == table).select("technology", "mode", "fuel").distinct()
        for table in ("InputActivityRatio", "OutputActivityRatio")]


def commodity_reachability_from(base_rows: DataFrame) -> DataFrame:
    """Which fuels an active chain of technologies can supply, and at what depth."""
    edges = usable_edges(ratio_edges(base_rows))
    depth = reachability(*inputs_and_outputs(edges))
    fuels = edges.select("fuel").distinct()
    return fuels.join(depth, "fuel", "left").select(
        "fuel", F.col("depth").isNotNull().alias("reachable"), F.col("depth").cast("int").alias("depth"))


def commodity_reachability(spark: SparkSession, root: str) -> DataFrame:
    """Which base-model fuels an active chain of technologies can supply, and at what depth."""
    return commodity_reachability_from(Inputs(spark, root).base_rows)


def network_components_from(base_rows: DataFrame) -> DataFrame:
    """Connected parts of the technology-commodity network."""
    links = ratio_edges(base_rows).filter(F.col("technology").isNotNull() & F.col("fuel").isNotNull())
    return connected_components(links.select("technology", "fuel"))


def network_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected parts of the base model's technology-commodity network."""
    return network_components_from(Inputs(spark, root).base_rows)


def unserved_demands_from(params: DataFrame) -> DataFrame:
    """Demands of a finished model that no chain of technologies can supply in their year.

    Every year is a network of its own; the years are searched together, with
    technologies and fuels named by their year.
    """
    def of_year(c: str) -> Column:
        return F.concat_ws("/", "year", c)

    edges = usable_edges(params.filter(F.col("table_name").isin("InputActivityRatio", "OutputActivityRatio"))).filter(
        F.col("mode").isNotNull() & F.col("year").isNotNull())
    reached = reachability(*inputs_and_outputs(edges.withColumns({c: of_year(c) for c in ("technology", "fuel")})))
    producers = edges.filter(F.col("table_name") == "OutputActivityRatio").groupBy("fuel", "year").agg(
        F.countDistinct("technology").alias("producers"))
    demands = params.filter((F.col("table_name") == "SpecifiedAnnualDemand") & (F.col("value") > 0))
    unserved = demands.join(reached.select(F.col("fuel").alias("reached")), of_year("fuel") == F.col("reached"), "left_anti")
    return unserved.join(producers, ["fuel", "year"], "left").select(
        "fuel", "year", F.col("value").alias("demand"), F.coalesce("producers", F.lit(0)).cast("long").alias("producers"))


def unserved_demands(spark: SparkSession, root: str) -> DataFrame:
    """Demands that make the finished model infeasible: nothing can supply them in their year."""
    return unserved_demands_from(store(prepare_model_from(Inputs(spark, root))[0], "finished-model"))


def energy_gain_loops_from(params: DataFrame) -> DataFrame:
    """Groups of fuels that a closed chain of technologies multiplies, per year of a finished model.

    A technology leads from one fuel to another if it takes nothing else in a
    mode; its gain is what it gives for each unit.  Gains are multiplied as
    sums of logarithms.
    """
    ratios = params.filter("technology IS NOT NULL AND fuel IS NOT NULL AND mode_of_operation IS NOT NULL AND year IS NOT NULL AND value > 0")
    line = ["year", "technology", "mode_of_operation"]
    taken = ratios.filter(F.col("table_name") == "InputActivityRatio").groupBy(*line).agg(
        F.min("fuel").alias("from"), F.max("fuel").alias("last"), F.min("value").alias("taken")).filter(F.col("from") == F.col("last"))
    steps = taken.join(ratios.filter(F.col("table_name") == "OutputActivityRatio"), line).select(
        F.struct("year", F.col("from").alias("fuel")).alias("a"), F.struct("year", "fuel").alias("b"), F.log(F.col("value") / F.col("taken")).alias("gain"))
    found = gaining_components(steps.groupBy("a", "b").agg(F.max("gain").alias("gain")))
    return found.select("component.year", "component.fuel", F.col("nodes").alias("fuels"))


def energy_gain_loops(spark: SparkSession, root: str) -> DataFrame:
    """Closed chains of technologies that let the finished model make energy from nothing."""
    return energy_gain_loops_from(store(prepare_model_from(Inputs(spark, root))[0], "finished-model"))
