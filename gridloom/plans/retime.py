"""The model on the seasons and dayparts of a study instead of its own timeslices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.operators.relational import timeslice_labels, years_frame
from gridloom.plans.harmonize import RULES, demand_profile_from, harmonize
from gridloom.plans.model import to_long
from gridloom.session import scratch_path
from gridloom.settings import HORIZON
from gridloom.sources.model_files import parameter_frame, write_parameter, write_set
from gridloom.sources.tables import Inputs, store


def _days(months: str, year: str) -> Column:
    """Days of a year that lie in ``months`` (numbers from 1 to 12; repeats count once)."""
    days = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda m: F.when(
        F.array_contains(months, m.cast("long")), F.dayofmonth(F.last_day(F.make_date(year, m, F.lit(1))))).otherwise(0))
    return F.aggregate(days, F.lit(0), lambda a, b: a + b)


def study_slices_from(slices: DataFrame) -> DataFrame:
    """The study's timeslices (timeslice, ord, months, hours of a day), by season, then daypart."""
    season, part = (slices.filter(F.col("kind") == kind) for kind in ("season", "daypart"))
    hours = F.greatest(F.least("end_hour", F.lit(25)) - F.greatest("start_hour", F.lit(1)), F.lit(0))
    hours = F.when(F.col("start_hour").isNotNull() & F.col("end_hour").isNotNull(), hours).otherwise(0)
    return timeslice_labels(season.select("label", "ord", "months"), part.select("label", "ord", hours.alias("hours")))


def retime_model_from(inputs: Inputs, horizon: tuple[int, int] = HORIZON) -> DataFrame:
    """YearSplit, SpecifiedDemandProfile and CapacityFactor (long form) for each timeslice of the study.

    A slice's share of a year counts calendar hours.  Demands spread evenly
    over the slices, and a plant's mean capacity factor holds in each of them.
    """
    slices = F.broadcast(study_slices_from(inputs.study_slices))  # a fixed, small table
    years = years_frame(inputs.spark, horizon)
    days = F.coalesce(_days("months", "year"), F.lit(0))
    split = slices.crossJoin(years).select("timeslice", "year", (days * F.col("hours") / (24 * F.dayofyear(F.make_date("year", F.lit(12), F.lit(31))))).alias("value"))
    count = F.broadcast(slices.agg(F.count(F.lit(1)).alias("slices")))
    profile = demand_profile_from(inputs.crosswalk, horizon, ["whole"]).drop("timeslice").crossJoin(count).withColumn(
        "value", 1 / F.col("slices")).crossJoin(slices.select("timeslice"))
    factors = harmonize(inputs, RULES["CapacityFactor"], horizon).groupBy("region", "technology", "year").agg(
        F.avg("value").alias("value")).crossJoin(slices.select("timeslice"))
    tables = {"YearSplit": split, "SpecifiedDemandProfile": profile, "CapacityFactor": factors}
    return reduce(DataFrame.unionByName, [to_long(df, name) for name, df in tables.items()])


def retime_model(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the three tables that depend on timeslices, and the TIMESLICE set, for the study's own ones; return their rows."""
    inp = Inputs(spark, root)
    folder = folder or scratch_path(spark, "retimed-model")
    rows = store(retime_model_from(inp), "retimed")
    for table in ("YearSplit", "SpecifiedDemandProfile", "CapacityFactor"):
        write_parameter(parameter_frame(rows.filter(F.col("table_name") == table), table), folder, table)
    write_set(study_slices_from(inp.study_slices).orderBy("ord").select(F.col("timeslice").alias("member")), folder, "TIMESLICE")
    return rows.select("table_name", "region", "technology", "fuel", "timeslice", "year", "value")
