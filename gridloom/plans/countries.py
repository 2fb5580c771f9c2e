"""One self-contained model per country, cut from the finished model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.codes import country_of, demand_fuel_code
from gridloom.operators.graph import closure
from gridloom.plans.model import PARAM_COLUMNS, PUBLISHED_SETS, prepare_model_from
from gridloom.plans.topology import usable_edges
from gridloom.session import scratch_path
from gridloom.settings import DEMAND_KIND
from gridloom.sources.model_files import WRITE_OPTIONS
from gridloom.sources.tables import Inputs, store


def country_models_from(params: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Rows of a finished model that each country needs, with the country.

    A country needs its demand fuels, every technology that gives a needed
    fuel and every fuel that a needed technology takes.  Rows of a technology
    go with it, other rows with their fuel; rows with neither go to all.
    """
    links = usable_edges(params)
    gives, takes = (links.filter(F.col("table_name") == t).select("technology", "fuel").distinct() for t in ("OutputActivityRatio", "InputActivityRatio"))
    demands = crosswalk.filter(F.col("kind") == DEMAND_KIND).select(
        country_of("node").alias("country"), demand_fuel_code("code", "node").alias("fuel")).distinct()
    behind = gives.join(takes.withColumnRenamed("fuel", "next"), "technology").select("fuel", "next").distinct()
    fuels = closure(demands, behind)
    technologies = fuels.join(gives, "fuel").select("country", "technology").distinct()

    by_technology = params.join(technologies, "technology")
    by_fuel = params.filter("technology IS NULL").join(fuels, "fuel")
    # One row for each country.
    shared = params.filter("technology IS NULL AND fuel IS NULL").crossJoin(demands.select("country").distinct())
    columns = ["country", *PARAM_COLUMNS]
    return by_technology.select(*columns).unionByName(by_fuel.select(*columns)).unionByName(shared.select(*columns))


def country_models(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write one model per country with its tables and sets, and return the rows of all.

    ``tables/country=.../table_name=...`` and ``sets/country=.../set_name=...``
    hold headed comma-separated files, written in one pass for all countries.
    """
    inp = Inputs(spark, root)
    folder = (folder or scratch_path(spark, "country-models")).rstrip("/")
    rows = store(country_models_from(store(prepare_model_from(inp)[0], "finished-model"), inp.crosswalk), "country-rows")
    member = F.inline(F.array(*[F.struct(F.lit(s).alias("set_name"), F.col(c).cast("string").alias("VALUE")) for s, c in PUBLISHED_SETS.items()]))
    sets = rows.select("country", member).filter("VALUE IS NOT NULL").distinct()
    for df, name, kind in ((rows, "tables", "table_name"), (sets, "sets", "set_name")):
        df.hint("rebalance", F.col("country"), F.col(kind)).write.mode("errorifexists").options(**WRITE_OPTIONS).partitionBy(
            "country", kind).csv(f"{folder}/{name}")
    return rows
