"""Harmonisation of national parameter deliveries into the shared model.

Every parameter follows one plan, parameterised by a :class:`Rule`:

1. scan the parameter's national rows (the ``param`` filter and the horizon
   filter reach the Parquet scan);
2. keep the current version of each national key (latest stamp, then
   highest line) -- a map-side-combining aggregate;
3. pre-aggregate per (country, national name, year) into a sum and a count,
   so the crosswalk join sees one row per name and year, however many
   timeslices, modes or emission species were delivered;
4. map names to shared technologies through the flattened crosswalk;
5. aggregate per shared technology and year (sum, or mean as sum/count);
6. copy to model timeslices or modes where the rule says so;
7. upsert into the base table (one aggregate over base and update rows) and
   keep the horizon.

Countries, nodes and crosswalk entries are rows, so the plan has the same
shape for two countries or for thousands of nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.codes import demand_fuel_code, technology_code
from gridloom.operators.relational import (
    clip_years,
    flatten_crosswalk,
    latest,
    model_timeslices,
    timeslices_frame,
    typed_base,
    typed_national,
    upsert,
    years_frame,
)
from gridloom.settings import (
    DEMAND_KIND,
    GLOBAL_REGION,
    HARMONISED_EMISSION,
    HORIZON,
    TECHNOLOGY_KINDS,
)
from gridloom.sources.tables import Inputs, store


# Index columns that can tell versions of a national value apart, besides country, name and year.
VERSION_COLUMNS = ("emission", "timeslice", "mode_of_operation")


@dataclass(frozen=True)
class Rule:
    """How one national parameter becomes a shared-model table."""

    table: str
    agg: str  # 'sum' (0 when all values are null) or 'mean' (null when all are null)
    has_year: bool = True
    version_key: tuple[str, ...] = ()  # national columns besides country, name and year that tell versions apart
    drop_null_values: bool = False
    spread: str | None = None  # 'timeslices' or 'modes'
    emission: str | None = None  # constant emission of the output rows
    name_col: str = "technology"
    kinds: tuple[str, ...] = TECHNOLOGY_KINDS

    @property
    def out_key(self) -> list[str]:
        key = ["region", "fuel" if self.name_col == "fuel" else "technology"]
        if self.spread == "timeslices":
            key.append("timeslice")
        if self.emission is not None:
            key.append("emission")
        if self.spread == "modes":
            key.append("mode_of_operation")
        if self.has_year:
            key.append("year")
        return key


RULES: dict[str, Rule] = {
    "CapacityFactor": Rule(
        "CapacityFactor", "mean", version_key=("timeslice",), drop_null_values=True,
        spread="timeslices", kinds=("PowerPlants",),
    ),
    "CapacityToActivityUnit": Rule("CapacityToActivityUnit", "mean", has_year=False),
    "CapitalCost": Rule("CapitalCost", "sum"),
    "FixedCost": Rule("FixedCost", "sum"),
    "VariableCost": Rule("VariableCost", "sum", version_key=("mode_of_operation",), spread="modes"),
    "EmissionActivityRatio": Rule(
        "EmissionActivityRatio", "mean", version_key=("emission", "mode_of_operation"),
        spread="modes", emission=HARMONISED_EMISSION,
    ),
    "ResidualCapacity": Rule("ResidualCapacity", "sum"),
    "OperationalLife": Rule("OperationalLife", "sum", has_year=False),
    "TotalAnnualMaxCapacity": Rule("TotalAnnualMaxCapacity", "sum"),
    "AvailabilityFactor": Rule("AvailabilityFactor", "mean", drop_null_values=True),
    "TotalTechnologyAnnualActivityUpperLimit": Rule(
        "TotalTechnologyAnnualActivityUpperLimit", "sum", drop_null_values=True),  # a missing limit is no limit of 0
}

# Replaces its base table whole instead of being upserted.
ANNUAL_DEMAND = Rule("SpecifiedAnnualDemand", "mean", name_col="fuel", kinds=(DEMAND_KIND,))


def _of(rules: Sequence[Rule], test: Callable[[Rule], bool]) -> Column:
    """Whether a row's parameter has a rule that passes ``test``."""
    return F.col("param").isin([r.table for r in rules if test(r)])


def current_deliveries(national_rows: DataFrame, rules: Sequence[Rule], horizon: tuple[int, int] | None = HORIZON) -> DataFrame:
    """Current version of each national key of all parameters in ``rules``, from one scan.

    Returns param, country, name (the national technology or fuel), emission,
    timeslice, mode_of_operation, year, submitted_at, line_no and value.
    Columns that don't tell a parameter's versions apart are null.
    """
    name = F.when(_of(rules, lambda r: r.name_col == "fuel"), F.col("fuel")).otherwise(F.col("technology"))
    parts = {c: F.when(_of(rules, lambda r: c in r.version_key), F.col(c)) for c in VERSION_COLUMNS}
    dated = _of(rules, lambda r: r.has_year)
    rows = typed_national(national_rows.filter(_of(rules, lambda r: True))).select(
        "param", "country", name.alias("name"), *[v.alias(c) for c, v in parts.items()],
        F.when(dated, F.col("year")).alias("year"), "submitted_at", "line_no", "value")
    rows = rows.filter(F.col("name").isNotNull() & (~dated | F.col("year").isNotNull()))
    if horizon is not None:
        rows = rows.filter(~dated | F.col("year").between(*horizon))
    cur = latest(rows, ["param", "country", "name", *VERSION_COLUMNS, "year"], ["submitted_at", "line_no"], ["value"])
    return cur.filter(~_of(rules, lambda r: r.drop_null_values) | F.col("value").isNotNull())


def current_national(national_rows: DataFrame, rule: Rule, horizon: tuple[int, int] | None = HORIZON) -> DataFrame:
    """Current version of each national key of one parameter, the name under its own column."""
    return current_deliveries(national_rows, [rule], horizon).withColumnRenamed("name", rule.name_col)


def crosswalk_dictionary(crosswalk: DataFrame) -> DataFrame:
    """(country, name, kind, shared) for every listed national name.

    Technology kinds map to shared technology codes, the demand kind to
    shared demand fuels.  Built once and shared by every rule of a run.
    """
    flat = flatten_crosswalk(crosswalk.filter(F.col("kind").isin([*TECHNOLOGY_KINDS, DEMAND_KIND])))
    shared = F.when(F.col("kind") == DEMAND_KIND, demand_fuel_code("code", "node")).otherwise(
        technology_code("kind", "code", "node"))
    return flat.select("country", F.col("source").alias("name"), "kind", shared.alias("shared")).distinct()


def map_to_shared(rows: DataFrame, crosswalk: DataFrame, rule: Rule, dictionary: DataFrame | None = None) -> DataFrame:
    """Attach the shared code of every crosswalk entry listing a row's name.

    Exact match on (country, name); a name under two codes or nodes feeds
    each, unlisted names drop out.  Adds a ``shared`` column.
    """
    if dictionary is None:
        dictionary = crosswalk_dictionary(crosswalk)
    d = dictionary.filter(F.col("kind").isin(list(rule.kinds))).select(
        "country", F.col("name").alias(rule.name_col), "shared").distinct()
    return rows.join(d, ["country", rule.name_col])


def shared_values(
    national_rows: DataFrame, crosswalk: DataFrame, rules: Sequence[Rule], horizon: tuple[int, int] | None = HORIZON,
) -> DataFrame:
    """Shared-model rows of all parameters in ``rules``, before the upsert, in long form.

    The deliveries are scanned, versioned, joined and aggregated once, whatever
    the number of rules: what differs between parameters is a column expression.
    """
    cur = current_deliveries(national_rows, rules, horizon)
    # Pre-aggregate to one row per national name and year before the join.
    partial = cur.groupBy("param", "country", "name", "year").agg(F.sum("value").alias("s"), F.count("value").alias("n"))
    kinds = sorted({k for r in rules for k in r.kinds})
    allowed = reduce(Column.__or__, [(F.col("kind") == k) & _of(rules, lambda r: k in r.kinds) for k in kinds])
    mapped = partial.join(crosswalk_dictionary(crosswalk).filter(F.col("kind").isin(kinds)), ["country", "name"]).filter(allowed)
    totals = mapped.groupBy("param", "shared", "year").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))

    value = F.when(_of(rules, lambda r: r.agg == "sum"), F.coalesce(F.col("s"), F.lit(0.0))).when(F.col("n") > 0, F.col("s") / F.col("n"))
    is_fuel = _of(rules, lambda r: r.name_col == "fuel")
    emission = F.coalesce(*[F.when(F.col("param") == r.table, F.lit(r.emission)) for r in rules])

    def place(timeslice: str | None = None, mode: int | None = None) -> Column:
        return F.struct(F.lit(timeslice).cast("string").alias("timeslice"), F.lit(mode).cast("int").alias("mode_of_operation"))

    places = (
        F.when(_of(rules, lambda r: r.spread == "timeslices"), F.array(*[place(timeslice=s) for s in model_timeslices(national_rows.sparkSession)]))
        .when(_of(rules, lambda r: r.spread == "modes"), F.array(place(mode=1), place(mode=2)))
        .otherwise(F.array(place()))
    )
    return totals.select("*", F.explode(places).alias("at")).select(
        F.col("param").alias("table_name"), F.lit(GLOBAL_REGION).alias("region"),
        F.when(~is_fuel, F.col("shared")).alias("technology"), F.when(is_fuel, F.col("shared")).alias("fuel"),
        emission.cast("string").alias("emission"), "at.timeslice", "at.mode_of_operation", "year", value.cast("double").alias("value"))


def harmonised_updates(
    national_rows: DataFrame, crosswalk: DataFrame, rule: Rule, horizon: tuple[int, int] | None = HORIZON,
) -> DataFrame:
    """Aggregated shared-model rows of one parameter, before the upsert: ``rule.out_key`` and value."""
    return shared_values(national_rows, crosswalk, [rule], horizon).select(*rule.out_key, "value")


def base_table(base_rows: DataFrame, rule: Rule, horizon: tuple[int, int] | None = HORIZON) -> DataFrame:
    """Current rows of the rule's base table, keyed like the output."""
    rows = typed_base(base_rows.filter(F.col("table_name") == rule.table))
    if rule.has_year and horizon is not None:
        rows = clip_years(rows, horizon)
    return rows.select(*rule.out_key, "line_no", "value")


def harmonize(inputs: Inputs, rule: Rule, horizon: tuple[int, int] = HORIZON) -> DataFrame:
    """Shared-model table of one parameter after national data overrides the base."""
    updates = harmonised_updates(inputs.national_rows, inputs.crosswalk, rule, horizon)
    base = base_table(inputs.base_rows, rule, horizon)
    return upsert(base, updates, rule.out_key)


def harmonize_table(spark: SparkSession, root: str, table: str, folder: str | None = None) -> DataFrame:
    """Harmonise one parameter table by name, write it under ``folder`` and return the written rows."""
    return store(harmonize(Inputs(spark, root), RULES[table]), table, folder)


def capacity_factor(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Power-plant capacity factors: mean per plant and year, spread over the model timeslices."""
    return harmonize_table(spark, root, "CapacityFactor", folder)


def capacity_to_activity_unit(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Capacity-to-activity units: mean per shared technology."""
    return harmonize_table(spark, root, "CapacityToActivityUnit", folder)


def capital_cost(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Capital costs: sum per shared technology and year."""
    return harmonize_table(spark, root, "CapitalCost", folder)


def fixed_cost(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Fixed costs: sum per shared technology and year."""
    return harmonize_table(spark, root, "FixedCost", folder)


def variable_cost(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Variable costs: sum over source modes per year, written for modes 1 and 2."""
    return harmonize_table(spark, root, "VariableCost", folder)


def emission_activity_ratio(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Emission ratios: every species as CO2, mean per year, for modes 1 and 2."""
    return harmonize_table(spark, root, "EmissionActivityRatio", folder)


def residual_capacity(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Residual capacities: sum per shared technology and year."""
    return harmonize_table(spark, root, "ResidualCapacity", folder)


def operational_life(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Operational lives: sum per shared technology (two 40-year plants give 80)."""
    return harmonize_table(spark, root, "OperationalLife", folder)


def total_annual_max_capacity(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Capacity ceilings: sum per shared technology and year, sentinels included."""
    return harmonize_table(spark, root, "TotalAnnualMaxCapacity", folder)


def availability_factor(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Availability factors: mean per shared technology and year."""
    return harmonize_table(spark, root, "AvailabilityFactor", folder)


def activity_upper_limit(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Upper limits on yearly activity: sum per shared technology and year; a missing limit never becomes 0."""
    return harmonize_table(spark, root, "TotalTechnologyAnnualActivityUpperLimit", folder)


def demand_profile_from(crosswalk: DataFrame, horizon: tuple[int, int] = HORIZON, slices: Sequence[str] | None = None) -> DataFrame:
    """Flat demand profile of every demand fuel of every node.

    Each fuel gets 1/len(slices) in every timeslice of every model year; the
    slices are the model's unless given.
    """
    spark = crosswalk.sparkSession
    slices = slices or model_timeslices(spark)
    fuels = (
        crosswalk.filter(F.col("kind") == DEMAND_KIND)
        .select(demand_fuel_code("code", "node").alias("fuel"))
        .distinct()
    )
    grid = F.broadcast(years_frame(spark, horizon).crossJoin(timeslices_frame(spark, slices)))
    return fuels.crossJoin(grid).select(
        F.lit(GLOBAL_REGION).alias("region"), "fuel", "timeslice", "year",
        F.lit(1.0 / len(slices)).alias("value"),
    )


def demand_profile(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the SpecifiedDemandProfile that replaces the base table: a flat profile for every demand fuel."""
    return store(demand_profile_from(Inputs(spark, root).crosswalk), "SpecifiedDemandProfile", folder)


def annual_demand_from(national_rows: DataFrame, crosswalk: DataFrame, horizon: tuple[int, int] = HORIZON) -> DataFrame:
    """SpecifiedAnnualDemand from national demands, mean per shared fuel and year."""
    return harmonised_updates(national_rows, crosswalk, ANNUAL_DEMAND, horizon)


def annual_demand(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the SpecifiedAnnualDemand that replaces the base table."""
    inp = Inputs(spark, root)
    return store(annual_demand_from(inp.national_rows, inp.crosswalk), "SpecifiedAnnualDemand", folder)
