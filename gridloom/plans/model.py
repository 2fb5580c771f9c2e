"""Whole-model jobs: harmonise, build, extend and publish a complete model.

A model is held as two long DataFrames:

* parameters -- table_name, region, technology, fuel, emission, timeslice,
  mode_of_operation, year, value (index columns a table lacks are null);
* sets -- set_name, member, position.

Changing a table means replacing all its rows, so publishing a model is a
union of the changed tables with the base tables that were not changed
(an anti join on the small list of changed table names).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.codes import country_of, parse_int
from gridloom.operators.edges import drop_zero, per_year
from gridloom.operators.ordering import number_rows
from gridloom.operators.relational import current_base, latest, model_timeslices, typed_base
from gridloom.plans import harmonize as H
from gridloom.plans import land as LAND
from gridloom.plans import network as N
from gridloom.plans.base import merged_sets, ordered_members, power_unit_constants_from, write_model
from gridloom.schema import LONG_INDEX, PARAMETER_INDEX
from gridloom.session import scratch_path
from gridloom.settings import CONFIGURED_EMISSIONS, GLOBAL_REGION, HORIZON
from gridloom.sources.tables import Inputs, store

PARAM_COLUMNS = ["table_name", *LONG_INDEX, "value"]
SET_COLUMNS = ["set_name", "member", "position"]


def to_long(df: DataFrame, table: str) -> DataFrame:
    """A parameter table in long form (missing index columns become null)."""
    cols = []
    for c in LONG_INDEX:
        if c in df.columns:
            cols.append(F.col(c).cast("int" if c in ("year", "mode_of_operation") else "string").alias(c))
        else:
            cols.append(F.lit(None).cast("int" if c in ("year", "mode_of_operation") else "string").alias(c))
    return df.select(F.lit(table).alias("table_name"), *cols, F.col("value").cast("double").alias("value"))


def edges_to_long(edges: DataFrame) -> DataFrame:
    """Generated edges as InputActivityRatio / OutputActivityRatio rows."""
    table = F.when(F.col("direction") == "IAR", F.lit("InputActivityRatio")).otherwise(F.lit("OutputActivityRatio"))
    return edges.select(
        table.alias("table_name"), "region", "technology", "fuel",
        F.lit(None).cast("string").alias("emission"), F.lit(None).cast("string").alias("timeslice"),
        F.col("mode_of_operation").cast("int"), F.col("year").cast("int"), F.col("value").cast("double"),
    )


def base_parameters(base_rows: DataFrame) -> DataFrame:
    """The base model's parameters in long form, one row per current key."""
    return current_base(base_rows).select(*PARAM_COLUMNS)


def carry_over(base_params: DataFrame, changed_params: DataFrame, changed_tables: list[str]) -> DataFrame:
    """Changed tables replace their base tables whole; every other base table is kept."""
    spark = base_params.sparkSession
    names = F.broadcast(spark.createDataFrame([(t,) for t in changed_tables], "table_name string"))
    return base_params.join(names, "table_name", "left_anti").unionByName(changed_params.select(*PARAM_COLUMNS))


def publish_sets(sets: DataFrame) -> DataFrame:
    """Sets as published: the commodity set is written under the name FUEL."""
    return sets.withColumn("set_name", F.when(F.col("set_name") == "COMMODITY", F.lit("FUEL")).otherwise(F.col("set_name")))


# ---------------------------------------------------------------- harmonisation of a whole model

# Tables that national data replaces whole; those with a rule are upserted.
REPLACED_TABLES = ["SpecifiedAnnualDemand", "SpecifiedDemandProfile"]
HARMONISED_TABLES = [*H.RULES, *REPLACED_TABLES]


def national_parameters(inputs: Inputs, horizon=HORIZON) -> DataFrame:
    """Every row that national data gives the shared model, long form, from one scan of the deliveries."""
    values = H.shared_values(inputs.national_rows, inputs.crosswalk, [*H.RULES.values(), H.ANNUAL_DEMAND], horizon)
    return values.unionByName(to_long(H.demand_profile_from(inputs.crosswalk, horizon), "SpecifiedDemandProfile"))


def awaiting_national(params: DataFrame, horizon=HORIZON) -> DataFrame:
    """Model rows as national data meets them.

    Replaced tables are gone; tables with a rule hold only their own index
    columns and the years of the horizon.  Other tables stay as they are.
    """
    def ruled(test) -> Column:
        return F.coalesce(F.col("table_name").isin([t for t, r in H.RULES.items() if test(r)]), F.lit(False))

    kept = params.filter(~F.coalesce(F.col("table_name").isin(REPLACED_TABLES), F.lit(False)))
    kept = kept.filter(~ruled(lambda r: r.has_year) | F.col("year").between(*horizon))
    return kept.withColumns({c: F.when(~ruled(lambda r: c not in r.out_key), F.col(c)) for c in LONG_INDEX})


def layered(parts: list[DataFrame]) -> DataFrame:
    """Parameter rows of all ``parts``, one per key: the last part that has it wins, in it the highest line."""
    rows = [
        (p if "line_no" in p.columns else p.withColumn("line_no", F.lit(None).cast("long")))
        .select(*PARAM_COLUMNS, "line_no", F.lit(i).alias("layer")) for i, p in enumerate(parts)]
    return latest(reduce(DataFrame.unionByName, rows), PARAM_COLUMNS[:-1], ["layer", "line_no"], ["value"]).select(*PARAM_COLUMNS)


def harmonized_model(inputs: Inputs, horizon=HORIZON) -> tuple[DataFrame, DataFrame]:
    """The base model with national data in every harmonised table, and the base sets."""
    params = layered([awaiting_national(typed_base(inputs.base_rows), horizon), national_parameters(inputs, horizon)])
    sets = ordered_members(inputs.base_members).select(*SET_COLUMNS)
    return params, sets


def harmonize_model(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Harmonise every parameter for all countries and write the complete updated model.

    Returns one row per written file (name, kind, rows).
    """
    inp = Inputs(spark, root)
    params, sets = harmonized_model(inp)
    base_tables = [r[0] for r in inp.base_rows.select("table_name").distinct().collect()]
    tables = sorted(set(base_tables) | set(HARMONISED_TABLES))
    set_names = sorted(r[0] for r in inp.base_members.select("set_name").distinct().collect())
    return write_model(params, sets, folder or scratch_path(spark, "harmonized-model"), tables, set_names)


def harmonization_changes_from(inputs: Inputs, horizon=HORIZON) -> DataFrame:
    """What harmonisation does to each parameter key: updated, added or kept.

    One full outer join over all harmonised tables at once, keyed by table
    and the null-safe long key.  Base rows outside the horizon, or of a table
    that is replaced whole, are reported as 'removed'.
    """
    updates = national_parameters(inputs, horizon)
    base = base_parameters(inputs.base_rows).filter(F.col("table_name").isin(HARMONISED_TABLES))
    key = ["table_name", *LONG_INDEX]
    b = base.select(*[F.col(k).alias("b_" + k) for k in key], F.col("value").alias("base_value"))
    u = updates.select(*[F.col(k).alias("u_" + k) for k in key], F.col("value").alias("new_value"))
    cond = [b["b_" + k].eqNullSafe(u["u_" + k]) for k in key]
    joined = b.join(u, cond, "full_outer")
    in_base = F.col("b_table_name").isNotNull()
    in_upd = F.col("u_table_name").isNotNull()
    yearless = F.col("b_table_name").isin([t for t, r in H.RULES.items() if not r.has_year])
    stays = (yearless | F.col("b_year").between(*horizon)) & ~F.col("b_table_name").isin(REPLACED_TABLES)
    change = (
        F.when(in_base & in_upd, F.lit("updated"))
        .when(in_upd, F.lit("added"))
        .when(stays, F.lit("kept"))
        .otherwise(F.lit("removed"))
    )
    return joined.select(
        *[F.coalesce(F.col("u_" + k), F.col("b_" + k)).alias(k) for k in key],
        "base_value", "new_value", change.alias("change"),
    )


def harmonization_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per parameter key, whether a harmonisation run updates, adds, keeps or removes it."""
    return harmonization_changes_from(Inputs(spark, root))


# ---------------------------------------------------------------- generated structure

def generated_edges(inputs: Inputs, base_members: DataFrame | None, horizon=HORIZON) -> DataFrame:
    """Every generated year-free edge with its generation stage (demand, plants, boundary, transformations).

    Where two generators emit the same edge key, the earliest stage wins.
    """
    nodes = N.resolve_nodes_from(inputs.spec_countries)
    end_uses, plants = inputs.spec_end_uses, inputs.spec_plants
    stages = [
        N.electricity_demand(nodes, end_uses, base_members),
        N.fuel_origin(nodes, end_uses, base_members),
        N.fuel_supply(nodes, end_uses, base_members),
        N.fuel_demand(nodes, end_uses, base_members),
        N.renewable_plants(inputs.spec_countries, plants, base_members),
        N.thermal_plants(inputs.spec_countries, end_uses, plants, base_members),
        N.boundary_flows(inputs.spec_flows),
    ]
    cols = ["direction", "technology", "fuel", "mode_of_operation", "value"]
    out = None
    for i, s in enumerate(stages):
        s = s.select(*cols).withColumn("stage", F.lit(i))
        out = s if out is None else out.unionByName(s)
    t = inputs.spec_transformations
    trans = N.emit(t, [
        N.edge("IAR", F.when(N._present("in_fuel"), F.col("technology")), F.col("in_fuel"), F.col("mode"), F.col("iar")),
        N.edge("OAR", F.when(N._present("out_fuel"), F.col("technology")), F.col("out_fuel"), F.col("mode"), F.col("oar")),
    ], keep=["ord"]).select(*cols, (F.lit(len(stages)) + F.col("ord") / F.lit(1e12)).alias("stage"))
    out = out.unionByName(trans)
    first = drop_zero(out).groupBy("direction", "technology", "fuel", "mode_of_operation").agg(
        F.min(F.struct("stage", "value")).alias("_f"))
    return first.select("direction", "technology", "fuel", "mode_of_operation",
                        F.col("_f.value").alias("value"), F.col("_f.stage").alias("stage"))


def used_members(edges: DataFrame, set_name: str, col: str) -> DataFrame:
    """Members the generated edges use, with the stage that first uses them."""
    cand = edges.groupBy(F.col(col).alias("member")).agg(F.min("stage").alias("stage"))
    return cand.select(F.lit(set_name).alias("set_name"), "member", "stage")


def build_model_from(inputs: Inputs, horizon=HORIZON) -> tuple[DataFrame, DataFrame]:
    """A fresh model from the spec alone: dimension sets, technology and commodity sets, ratios."""
    spark = inputs.spark
    year_free = generated_edges(inputs, None, horizon)
    params = edges_to_long(per_year(year_free.drop("stage"), horizon))
    years = [(str(y),) for y in range(horizon[0], horizon[1] + 1)]
    dims = (
        [("YEAR", m) for (m,) in years]
        + [("TIMESLICE", s) for s in model_timeslices(spark)]
        + [("REGION", GLOBAL_REGION)]
        + [("EMISSION", e) for e in CONFIGURED_EMISSIONS]
    )
    dim_sets = spark.createDataFrame([(s, m, float(i)) for i, (s, m) in enumerate(dims)], "set_name string, member string, stage double")
    # Modes 1 and 2 always, as harmonised costs and emissions use them, then those that the ratios have.
    modes = year_free.select(F.col("mode_of_operation").alias("mode")).union(spark.createDataFrame([(1,), (2,)], "mode int")).filter(
        F.col("mode").isNotNull()).distinct()
    all_sets = reduce(DataFrame.unionByName, [
        dim_sets,
        modes.select(F.lit("MODE_OF_OPERATION").alias("set_name"), F.col("mode").cast("string").alias("member"), F.col("mode").cast("double").alias("stage")),
        *[used_members(year_free, name, column).withColumn("stage", F.col("stage").cast("double"))
          for name, column in (("TECHNOLOGY", "technology"), ("COMMODITY", "fuel"))]])
    sets = number_rows(all_sets, ["set_name"], ["stage", "member"], start=1).select(*SET_COLUMNS)
    return params, publish_sets(sets)


def build_model(spark: SparkSession, root: str) -> DataFrame:
    """The fresh model's rows: sets (kind 'set', member) and ratios (kind 'parameter')."""
    params, sets = build_model_from(Inputs(spark, root))
    p = params.select(F.lit("parameter").alias("kind"), *PARAM_COLUMNS, F.lit(None).cast("string").alias("member"),
                      F.lit(None).cast("long").alias("position"))
    s = sets.select(F.lit("set").alias("kind"), F.col("set_name").alias("table_name"),
                    *[F.lit(None).cast("int" if c in ("year", "mode_of_operation") else "string").alias(c) for c in LONG_INDEX],
                    F.lit(None).cast("double").alias("value"), "member", "position")
    return p.unionByName(s)


def technology_names(inputs: Inputs) -> DataFrame:
    """(technology, name) of the technologies that extend the base model and have a name.

    The first that applies counts: an electricity demand technology, a plant
    of the spec, a configured transformation line.
    """
    nodes = N.resolve_nodes_from(inputs.spec_countries)
    demands = N.electricity_demand(nodes, inputs.spec_end_uses, inputs.base_members)
    plants = N.created_plants(inputs.spec_countries, inputs.spec_plants, inputs.base_members)
    lines = N.transformation_members(inputs.spec_transformations).filter(F.col("set_name") == "TECHNOLOGY")

    def named(rows: DataFrame, rank: int, technology: str, name: Column, order: Column) -> DataFrame:
        return rows.select(F.col(technology).alias("technology"), F.struct(F.lit(rank).alias("rank"), order.cast("long").alias("ord"), name.alias("name")).alias("n"))

    every = [named(demands, 0, "technology", F.lit("Demand technology for "), F.lit(0)),
             named(plants, 1, "technology", F.col("name"), F.lit(0)), named(lines, 2, "member", F.col("name"), F.col("ord"))]
    return reduce(DataFrame.unionByName, every).groupBy("technology").agg(F.min("n").alias("n")).select("technology", "n.name")


def with_names(sets: DataFrame, names: DataFrame) -> DataFrame:
    """The sets with the names of new technologies; members of the base model have none."""
    new = (F.col("set_name") == "TECHNOLOGY") & (F.col("origin") == "new") & (F.col("member") == F.col("technology"))
    return sets.drop("name").join(names, new, "left").drop("technology")


def model_additions(inputs: Inputs, horizon=HORIZON) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """What extends the base model: generated ratios, land rows and power unit constants (long form), and all sets."""
    base_members = inputs.base_members
    year_free = generated_edges(inputs, base_members, horizon)
    generated = edges_to_long(per_year(year_free.drop("stage"), horizon))
    land = to_long(LAND.land_retirement_schedule_from(inputs.land_settings, horizon), "ResidualCapacity").unionByName(
        to_long(LAND.land_capital_cost_from(inputs.land_settings, horizon), "CapitalCost"))

    def used(rows: DataFrame, set_name: str, column: str, stage: Column) -> DataFrame:
        return rows.select(F.lit(set_name).alias("set_name"), F.col(column).alias("member"),
                           stage.cast("double").alias("ord"), F.lit(None).cast("string").alias("name"))

    emissions = inputs.spark.createDataFrame([(e, float(i)) for i, e in enumerate(CONFIGURED_EMISSIONS)], "emission string, stage double")
    sets = with_names(merged_sets(base_members, reduce(DataFrame.unionByName, [
        used(year_free, "TECHNOLOGY", "technology", F.col("stage")),
        used(year_free, "FUEL", "fuel", F.col("stage")),
        used(land, "TECHNOLOGY", "technology", F.lit(float("inf"))),  # after all generated ones
        used(emissions, "EMISSION", "emission", F.col("stage")),
    ])), technology_names(inputs))
    power = sets.filter((F.col("set_name") == "TECHNOLOGY")).select(
        "set_name", F.col("member").alias("value"), F.col("position").alias("line_no"))
    return generated, land, to_long(power_unit_constants_from(power), "CapacityToActivityUnit"), sets


def extend_model_from(inputs: Inputs, horizon=HORIZON) -> tuple[DataFrame, DataFrame]:
    """Base model plus generated structure, retirement schedule and land capital costs.

    Rows of the base model stay as they are: what is generated fills only keys
    that the base lacks.  Every technology with a row added here is in its set.
    CapacityToActivityUnit is rebuilt over the extended technology set.
    """
    generated, land, units, sets = model_additions(inputs, horizon)
    params = carry_over(layered([generated, land, typed_base(inputs.base_rows)]), units, ["CapacityToActivityUnit"])
    return params, publish_sets(sets.select(*SET_COLUMNS, "name"))


def extend_model(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the extended model to a new folder; one row per written file."""
    inp = Inputs(spark, root)
    params, sets = extend_model_from(inp)
    base_tables = {r[0] for r in inp.base_rows.select("table_name").distinct().collect()}
    tables = sorted(base_tables | {"InputActivityRatio", "OutputActivityRatio", "ResidualCapacity", "CapitalCost",
                                   "CapacityToActivityUnit"})
    set_names = sorted({r[0] for r in inp.base_members.select("set_name").distinct().collect()} | {"TECHNOLOGY", "FUEL", "EMISSION"})
    return write_model(params, sets, folder or scratch_path(spark, "extended-model"), tables, set_names)


def prepare_model_from(inputs: Inputs, horizon=HORIZON) -> tuple[DataFrame, DataFrame]:
    """The finished model: base and generated network first, national data of all countries on top.

    One aggregate settles every key.  Base ratios win over generated ones,
    while land rows win over the base's capacities and costs, and national
    data wins over both.
    """
    generated, land, units, sets = model_additions(inputs, horizon)
    base = typed_base(inputs.base_rows).filter(~F.col("table_name").eqNullSafe("CapacityToActivityUnit"))
    model = [awaiting_national(part, horizon) for part in (generated, base, land, units)]
    return layered([*model, national_parameters(inputs, horizon)]), publish_sets(sets.select(*SET_COLUMNS))


#: Sets of a published model, each with the column that uses its members.
PUBLISHED_SETS = {c.upper(): c for c in LONG_INDEX}


def finished_sets(inputs: Inputs, params: DataFrame) -> DataFrame:
    """Sets that declare everything a finished model uses: set_name, member, position, origin and name.

    Members of the base model come first, in their order; years and modes are
    whole numbers.
    """
    whole = F.col("set_name").isin("YEAR", "MODE_OF_OPERATION")
    base = publish_sets(inputs.base_members).withColumn("value", F.when(whole, parse_int("value").cast("string")).otherwise(F.col("value")))
    use = F.inline(F.array(*[F.struct(F.lit(s).alias("set_name"), F.col(c).cast("string").alias("member")) for s, c in PUBLISHED_SETS.items()]))
    used = params.select(use).filter("member IS NOT NULL").distinct()
    added = used.select("set_name", "member", F.lit(0).alias("ord"), F.lit(None).cast("string").alias("name"))
    return with_names(merged_sets(base, added), technology_names(inputs))


def publish_model_sets(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the finished model's sets with the names of their members; return all members."""
    inp = Inputs(spark, root)
    params = store(prepare_model_from(inp)[0], "finished-model")
    sets = store(finished_sets(inp, params), "sets", folder).filter(F.col("set_name").isin(list(PUBLISHED_SETS)))
    return sets.select("set_name", "member", (F.col("origin") == "base").alias("in_base"), "name")


def prepare_model(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the finished model, every known table and set, to a new folder; return its parameter rows.

    Tables without rows are written with their header only.
    """
    inp = Inputs(spark, root)
    params = store(prepare_model_from(inp)[0], "finished-model")
    sets = finished_sets(inp, params)
    tables = {r[0] for r in params.select("table_name").distinct().collect()} | set(PARAMETER_INDEX)
    set_names = {r[0] for r in sets.select("set_name").distinct().collect()}
    write_model(params, sets, folder or scratch_path(spark, "prepared-model"), sorted(tables), sorted(set_names))
    return params


def carry_over_model(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Publish the base model with its CapacityToActivityUnit rebuilt; untouched tables carried over.

    Returns one row per written file with whether it was changed or carried.
    """
    inp = Inputs(spark, root)
    units = to_long(power_unit_constants_from(inp.base_members), "CapacityToActivityUnit")
    params = carry_over(base_parameters(inp.base_rows), units, ["CapacityToActivityUnit"])
    sets = publish_sets(ordered_members(inp.base_members).select(*SET_COLUMNS))
    tables = sorted({r[0] for r in inp.base_rows.select("table_name").distinct().collect()} | {"CapacityToActivityUnit"})
    set_names = sorted({r[0] for r in sets.select("set_name").distinct().collect()})
    written = write_model(params, sets, folder or scratch_path(spark, "published-model"), tables, set_names)
    return written.withColumn("source", F.when(F.col("name") == "CapacityToActivityUnit", F.lit("changed")).otherwise(F.lit("base")))


def harmonization_changes_by_country_from(inputs: Inputs, horizon=HORIZON) -> DataFrame:
    """Per country and table: shared-model keys its deliveries update, add, or leave to the base.

    Every shared technology and demand fuel belongs to one node and so to one
    country; the crosswalk gives that country, and one join attaches it to the
    per-key changes.  A demand fuel without national names counts too, as it
    has a demand profile.  Base keys no delivery touches are counted as 'kept'
    for the country whose node the technology names, when the crosswalk
    lists that technology.
    """
    changes = harmonization_changes_from(inputs, horizon)
    technologies = H.crosswalk_dictionary(inputs.crosswalk).filter(
        F.col("kind").isin(list(H.TECHNOLOGY_KINDS))).select(F.col("shared").alias("owned"), "country")
    demands = inputs.crosswalk.filter(F.col("kind") == H.DEMAND_KIND).select(
        H.demand_fuel_code("code", "node").alias("owned"), country_of("node").alias("country"))
    owned = changes.withColumn("owned", F.coalesce("technology", "fuel")).join(technologies.union(demands).distinct(), "owned")
    return owned.groupBy("country", "table_name").agg(
        F.sum(F.when(F.col("change") == "updated", 1).otherwise(0)).cast("long").alias("updated"),
        F.sum(F.when(F.col("change") == "added", 1).otherwise(0)).cast("long").alias("added"),
        F.sum(F.when(F.col("change") == "kept", 1).otherwise(0)).cast("long").alias("kept"),
    )


def harmonization_changes_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country and table, how many shared-model values its deliveries update, add or leave."""
    return harmonization_changes_by_country_from(Inputs(spark, root))
