"""Generation of the technology-commodity network from the structure spec.

Every spec country expands to its nodes (one join), and each generator is a
set of edge templates evaluated over (node x spec item) rows.  The spec
tables (end uses, plants, flows, transformations) are fixed-size
configuration and are broadcast directly; base sets grow with the model, so
how to join them is left to Spark.  Creation
guards -- "only if the technology is not yet in the base" -- are anti joins
against the base sets; "the first plant with that fuel creates it" is a
minimum over the spec order.  Edges are year-free until the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.codes import plant_fuel
from gridloom.operators.edges import drop_zero, edge, emit, per_year
from gridloom.operators.relational import members
from gridloom.plans.base import merged_sets
from gridloom.session import scratch_path
from gridloom.settings import HORIZON
from gridloom.sources.tables import Inputs, store

ELC = "ELC"


def resolve_nodes_from(spec_countries: DataFrame) -> DataFrame:
    """Model nodes of every spec country: its listed nodes, or {c}XX when it has no list."""
    listed = (
        spec_countries.filter(F.col("nodes").isNotNull())
        .select("country", "ord", F.posexplode("nodes").alias("pos", "node"))
        .filter(F.col("node").isNotNull())
        .groupBy("country", "node").agg(F.min("ord").alias("ord"), F.min("pos").alias("pos"))
        .select("country", "node", "ord", (F.col("pos") + 1).cast("int").alias("position"))
    )
    default = spec_countries.filter(F.col("nodes").isNull()).select(
        "country", F.concat("country", F.lit("XX")).alias("node"), "ord", F.lit(1).alias("position"))
    return listed.unionByName(default)


def resolve_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The model nodes of every spec country."""
    return resolve_nodes_from(Inputs(spark, root).spec_countries)


def _base_set(base_members: DataFrame | None, set_name: str, col: str) -> DataFrame | None:
    if base_members is None:
        return None
    return members(base_members, set_name).select(F.col("member").alias(col))


def _new_only(df: DataFrame, existing: DataFrame | None, col: str) -> DataFrame:
    # Base sets grow with the model: broadcast only after a size check.
    return df if existing is None else df.join(existing, col, "left_anti")


# ---------------------------------------------------------------- demand side

def electricity_demand(nodes: DataFrame, end_uses: DataFrame, base_members: DataFrame | None) -> DataFrame:
    """DEM{s}ELC{n}02: takes ELC{n}02, gives {s}ELC{n}02, mode 1."""
    sectors = end_uses.filter(F.col("fuel") == ELC).select("sector").distinct()
    rows = nodes.select("country", "node").crossJoin(F.broadcast(sectors)).withColumn(
        "technology", F.concat(F.lit("DEM"), "sector", F.lit(ELC), "node", F.lit("02")))
    rows = _new_only(rows, _base_set(base_members, "TECHNOLOGY", "technology"), "technology")
    t = F.col("technology")
    return emit(rows, [
        edge("IAR", t, F.concat(F.lit(ELC), "node", F.lit("02")), 1),
        edge("OAR", t, F.concat("sector", F.lit(ELC), "node", F.lit("02")), 1),
    ])


def _end_use_fuels(end_uses: DataFrame) -> DataFrame:
    return end_uses.filter(F.col("fuel") != ELC).select("fuel").distinct()


def fuel_claims(nodes: DataFrame, end_uses: DataFrame, base_members: DataFrame | None) -> DataFrame:
    """New non-electric end-use fuels with the first country (spec order) that has a node."""
    fuels = _new_only(_end_use_fuels(end_uses), _base_set(base_members, "FUEL", "fuel"), "fuel")
    first = nodes.groupBy().agg(F.min(F.struct("ord", "country")).alias("_c")).select(F.col("_c.country").alias("country"))
    return fuels.crossJoin(F.broadcast(first)).filter(F.col("country").isNotNull())


def fuel_origin(nodes: DataFrame, end_uses: DataFrame, base_members: DataFrame | None) -> DataFrame:
    """MIN{f}{c} gives {f} (mode 1) and {f}{c} (mode 2); MIN{f}INT turns {f} into {f}INT."""
    claims = fuel_claims(nodes, end_uses, base_members)
    f, c = F.col("fuel"), F.col("country")
    mine = F.concat(F.lit("MIN"), f, c)
    pool = F.concat(F.lit("MIN"), f, F.lit("INT"))
    return emit(claims, [
        edge("OAR", mine, f, 1),
        edge("OAR", mine, F.concat(f, c), 2),
        edge("IAR", pool, f, 1),
        edge("OAR", pool, F.concat(f, F.lit("INT")), 1),
    ])


def fuel_supply(nodes: DataFrame, end_uses: DataFrame, base_members: DataFrame | None) -> DataFrame:
    """SUP{f}{n}: takes {f}INT (mode 1) or {f}{c} (mode 2), gives {f}{n} in both modes."""
    rows = nodes.select("country", "node").crossJoin(F.broadcast(_end_use_fuels(end_uses))).withColumn(
        "technology", F.concat(F.lit("SUP"), "fuel", "node"))
    rows = _new_only(rows, _base_set(base_members, "TECHNOLOGY", "technology"), "technology")
    t, f, n, c = F.col("technology"), F.col("fuel"), F.col("node"), F.col("country")
    return emit(rows, [
        edge("IAR", t, F.concat(f, F.lit("INT")), 1),
        edge("IAR", t, F.concat(f, c), 2),
        edge("OAR", t, F.concat(f, n), 1),
        edge("OAR", t, F.concat(f, n), 2),
    ])


def fuel_demand(nodes: DataFrame, end_uses: DataFrame, base_members: DataFrame | None) -> DataFrame:
    """DEM{s}{f}{n}: takes {f}{n}, gives {s}{f}{n}, mode 1."""
    pairs = end_uses.filter(F.col("fuel") != ELC).select("sector", "fuel").distinct()
    rows = nodes.select("country", "node").crossJoin(F.broadcast(pairs)).withColumn(
        "technology", F.concat(F.lit("DEM"), "sector", "fuel", "node"))
    rows = _new_only(rows, _base_set(base_members, "TECHNOLOGY", "technology"), "technology")
    t, s, f, n = F.col("technology"), F.col("sector"), F.col("fuel"), F.col("node")
    return emit(rows, [
        edge("IAR", t, F.concat(f, n), 1),
        edge("OAR", t, F.concat(s, f, n), 1),
    ])


# ---------------------------------------------------------------- power plants

def created_plants(spec_countries: DataFrame, plants: DataFrame, base_members: DataFrame | None) -> DataFrame:
    """Plant technologies created per land-region node: the first plant (spec order) of each fuel.

    Columns: country, node, fuel, plant, type, ratio, name, technology.
    """
    land_nodes = resolve_nodes_from(spec_countries.filter(F.col("land_region")))
    first = (
        plants.withColumn("fuel", plant_fuel("plant"))
        .groupBy("fuel").agg(F.min(F.struct("ord", "plant", "type", "ratio", "name")).alias("_p"))
        .select("fuel", "_p.plant", "_p.type", "_p.ratio", "_p.name")
    )
    rows = land_nodes.select("country", "node").crossJoin(F.broadcast(first)).withColumn(
        "technology", F.concat(F.lit("PWR"), "fuel", "node", F.lit("01")))
    return _new_only(rows, _base_set(base_members, "TECHNOLOGY", "technology"), "technology")


def renewable_plants(spec_countries: DataFrame, plants: DataFrame, base_members: DataFrame | None) -> DataFrame:
    """RNW{f}{n} gives {f}{n}; the plant takes it at its ratio and gives ELC{n}01."""
    rows = created_plants(spec_countries, plants, base_members).filter(F.col("type") == "RNW")
    t, f, n = F.col("technology"), F.col("fuel"), F.col("node")
    return emit(rows, [
        edge("OAR", F.concat(F.lit("RNW"), f, n), F.concat(f, n), 1),
        edge("IAR", t, F.concat(f, n), 1, F.col("ratio")),
        edge("OAR", t, F.concat(F.lit(ELC), n, F.lit("01")), 1),
    ])


def thermal_plants(spec_countries: DataFrame, end_uses: DataFrame, plants: DataFrame, base_members: DataFrame | None) -> DataFrame:
    """Thermal plants take {f}INT (mode 1) or {f}{c} (mode 2) and give ELC{n}01; plus missing mining chains.

    A chain is missing if neither the base nor :func:`fuel_origin` has it.
    """
    rows = created_plants(spec_countries, plants, base_members).filter(
        F.col("type").isNull() | (F.col("type") != "RNW"))
    t, f, n, c = F.col("technology"), F.col("fuel"), F.col("node"), F.col("country")
    plant_edges = emit(rows, [
        edge("IAR", t, F.concat(f, F.lit("INT")), 1, F.col("ratio")),
        edge("IAR", t, F.concat(f, c), 2, F.col("ratio")),
        edge("OAR", t, F.concat(F.lit(ELC), n, F.lit("01")), 1),
        edge("OAR", t, F.concat(F.lit(ELC), n, F.lit("01")), 2),
    ])
    present = fuel_origin(resolve_nodes_from(spec_countries), end_uses, base_members).select("technology")
    if base_members is not None:
        present = present.union(_base_set(base_members, "TECHNOLOGY", "technology"))
    mines = rows.select("fuel", "country").distinct().withColumn("technology", F.concat(F.lit("MIN"), "fuel", "country"))
    mines = _new_only(mines, present, "technology")
    mine_edges = emit(mines, [
        edge("OAR", t, f, 1),
        edge("OAR", t, F.concat(f, c), 2),
    ])
    pools = rows.select("fuel").distinct().withColumn("technology", F.concat(F.lit("MIN"), "fuel", F.lit("INT")))
    pools = _new_only(pools, present, "technology")
    pool_edges = emit(pools, [
        edge("IAR", t, f, 1),
        edge("OAR", t, F.concat(f, F.lit("INT")), 1),
    ])
    return plant_edges.unionByName(mine_edges).unionByName(pool_edges)


# ---------------------------------------------------------------- boundary flows

BOUNDARY_PREFIX = {"import": "IMP", "mining": "MIN", "renewable": "RNW", "export": "EXP"}


def boundary_flows(flows: DataFrame) -> DataFrame:
    """IMP/MIN/RNW{f} give {f}; EXP{f} takes it.  Other kinds give nothing."""
    rows = flows.select("kind", "fuel").distinct()
    prefix = F.lit(None).cast("string")
    for kind, p in BOUNDARY_PREFIX.items():
        prefix = F.when(F.col("kind") == kind, F.lit(p)).otherwise(prefix)
    rows = rows.withColumn("technology", F.concat(prefix, "fuel"))
    t, f = F.col("technology"), F.col("fuel")
    is_export = F.col("kind") == "export"
    return emit(rows, [
        edge("OAR", F.when(~is_export, t), f, 1),
        edge("IAR", F.when(is_export, t), f, 1),
    ])


def unused_boundary_fuels_from(flows: DataFrame, end_uses: DataFrame, plants: DataFrame, base_members: DataFrame) -> DataFrame:
    """Boundary fuels that neither the base nor the generated chains create."""
    known = (
        members(base_members, "FUEL").select(F.col("member").alias("fuel"))
        .unionByName(_end_use_fuels(end_uses))
        .unionByName(plants.filter(F.col("type").isNull() | (F.col("type") != "RNW")).select(plant_fuel("plant").alias("fuel")))
        .distinct()
    )
    return flows.select("kind", "fuel").distinct().join(known, "fuel", "left_anti").select("kind", "fuel")


# ---------------------------------------------------------------- transformations

def _present(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def transformation_edges_from(transformations: DataFrame, horizon: tuple[int, int] = HORIZON) -> DataFrame:
    """Input and output edges of configured transformation lines, per year; zero ratios dropped."""
    t = F.col("technology")
    year_free = emit(transformations, [
        edge("IAR", F.when(_present("in_fuel"), t), F.col("in_fuel"), F.col("mode"), F.col("iar")),
        edge("OAR", F.when(_present("out_fuel"), t), F.col("out_fuel"), F.col("mode"), F.col("oar")),
    ])
    return per_year(drop_zero(year_free), horizon)


# ---------------------------------------------------------------- registered jobs

def _spec(spark: SparkSession, root: str):
    inp = Inputs(spark, root)
    return inp, resolve_nodes_from(inp.spec_countries)


def electricity_demand_edges(spark, root):
    """Electricity demand technologies of every node and sector, per model year."""
    inp, nodes = _spec(spark, root)
    return per_year(electricity_demand(nodes, inp.spec_end_uses, inp.base_members))


def fuel_origin_edges(spark, root):
    """Mining and international pool chain of each new end-use fuel, per model year."""
    inp, nodes = _spec(spark, root)
    return per_year(fuel_origin(nodes, inp.spec_end_uses, inp.base_members))


def fuel_supply_edges(spark, root):
    """Supply technology of every node for every non-electric end-use fuel, per model year."""
    inp, nodes = _spec(spark, root)
    return per_year(fuel_supply(nodes, inp.spec_end_uses, inp.base_members))


def fuel_demand_edges(spark, root):
    """Final demand technology of every node, sector and non-electric fuel, per model year."""
    inp, nodes = _spec(spark, root)
    return per_year(fuel_demand(nodes, inp.spec_end_uses, inp.base_members))


def renewable_plant_edges(spark, root):
    """Renewable plants and their resource technologies on every land-region node, per year."""
    inp = Inputs(spark, root)
    return per_year(renewable_plants(inp.spec_countries, inp.spec_plants, inp.base_members))


def thermal_plant_edges(spark, root):
    """Thermal plants on every land-region node with missing mining chains, per year."""
    inp = Inputs(spark, root)
    return per_year(thermal_plants(inp.spec_countries, inp.spec_end_uses, inp.spec_plants, inp.base_members))


def boundary_flow_edges(spark, root):
    """Import, mining, renewable and export technologies of the boundary fuels, per year."""
    return per_year(boundary_flows(Inputs(spark, root).spec_flows))


def unused_boundary_fuels(spark, root):
    """Boundary fuels nothing else in the model creates (a warning list)."""
    inp = Inputs(spark, root)
    return unused_boundary_fuels_from(inp.spec_flows, inp.spec_end_uses, inp.spec_plants, inp.base_members)


def transformation_members(transformations: DataFrame) -> DataFrame:
    """Set members that the configured lines use: technologies with their name, and fuels."""
    line = F.explode(F.array(*[
        F.struct(F.lit(set_name).alias("set_name"), F.col(c).alias("member"), "ord", name.cast("string").alias("name"))
        for set_name, c, name in [("TECHNOLOGY", "technology", F.col("name")), ("FUEL", "in_fuel", F.lit(None)), ("FUEL", "out_fuel", F.lit(None))]]))
    return transformations.select(line.alias("m")).select("m.*").filter(_present("member"))


def transformation_edges(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the edges of the configured transformation lines, per model year, and the sets with their members added."""
    inp = Inputs(spark, root)
    folder = folder or scratch_path(spark, "transformations")
    store(merged_sets(inp.base_members, transformation_members(inp.spec_transformations)), "members", folder)
    return store(transformation_edges_from(inp.spec_transformations), "edges", folder)
