"""Land-use, crop and water network of the land regions.

Cluster sheets arrive as four wide sheets per region (yield, precipitation,
evapotranspiration, irrigation deficit), one entry per crop label.  They are
lined up by (region, cluster, label) with one aggregate over the exploded
entries -- sheets are matched by key, never by row position -- and the
edges are written with significant-digit rounding.  Crop labels, crop
factors, land uses and operating modes are small configuration tables and
are broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.functions.codes import cluster_code, crop_parts
from gridloom.functions.rounding import round_sig
from gridloom.operators.edges import drop_zero, edge, emit, per_year
from gridloom.operators.relational import typed_base, upsert, years_frame
from gridloom.plans.base import merged_sets
from gridloom.plans.network import resolve_nodes_from
from gridloom.session import scratch_path
from gridloom.settings import GLOBAL_REGION, GROUNDWATER_PUMPING_ELECTRICITY, HORIZON
from gridloom.sources.tables import Inputs, store

SHEETS = ("yield", "precipitation", "evapotranspiration", "deficit")


def crop_entries(cluster_sheets: DataFrame) -> DataFrame:
    """Exploded crop entries: region, sheet, cluster_id, pos (0-based), label, value."""
    return cluster_sheets.select(
        "region", "sheet", "cluster_id", F.posexplode("crops").alias("pos", "entry")
    ).select("region", "sheet", "cluster_id", "pos", F.col("entry.label").alias("label"), F.col("entry.value").alias("value"))


def cluster_table_from(cluster_sheets: DataFrame) -> DataFrame:
    """One row per cluster and crop label with a yield, with the other sheets' values."""
    entries = crop_entries(cluster_sheets.filter(F.col("sheet").isin("yield", "evapotranspiration", "deficit")))
    sheet = F.col("sheet")
    lined = entries.groupBy("region", "cluster_id", "label").agg(
        F.max(F.when(sheet == "yield", F.col("value"))).alias("yield"),
        F.max(F.when(sheet == "evapotranspiration", F.col("value"))).alias("evapotranspiration"),
        F.max(F.when(sheet == "deficit", F.col("value"))).alias("deficit"),
    ).filter(F.col("yield").isNotNull())
    precipitation = (
        cluster_sheets.filter(sheet == "precipitation")
        .groupBy("region", "cluster_id").agg(F.max("precipitation").alias("precipitation"))
    )
    return lined.join(precipitation, ["region", "cluster_id"], "left").select(
        "region", "cluster_id", "label", "yield", "precipitation", "evapotranspiration", "deficit")


def cluster_table(spark: SparkSession, root: str) -> DataFrame:
    """Cluster sheets lined up per region, cluster and crop label."""
    return cluster_table_from(Inputs(spark, root).cluster_sheets)


def crop_combinations_from(cluster_sheets: DataFrame) -> DataFrame:
    """Every crop label split into crop, irrigation and intensity, with its combo code."""
    labels = crop_entries(cluster_sheets).select("label").filter(F.col("label").isNotNull()).distinct()
    parts = crop_parts("label")
    return labels.select("label", *[parts[k].alias(k) for k in ("crop", "irrigation", "intensity", "combo")])


def crop_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Crop labels split into crop, irrigation and intensity, with their combination code."""
    return crop_combinations_from(Inputs(spark, root).cluster_sheets)


def operating_modes_from(cluster_sheets: DataFrame, land_uses: DataFrame) -> DataFrame:
    """Mode numbers: crop combos with a yield (crops-list order), then land uses by code.

    Both inputs to the numbering are configuration-sized (one row per crop
    combination or land use), so a global window over them is cheap.
    """
    yields = crop_entries(cluster_sheets.filter(F.col("sheet") == "yield")).filter(F.col("value").isNotNull())
    combos = (
        yields.select("pos", crop_parts("label")["combo"].alias("item"))
        .groupBy("item").agg(F.min("pos").alias("pos"))
    )
    crop_modes = combos.select(
        "item", F.lit("crop").alias("kind"), F.row_number().over(Window.orderBy("pos", "item")).alias("mode"))
    k = crop_modes.agg(F.coalesce(F.max("mode"), F.lit(0)).alias("k"))
    uses = land_uses.select(F.col("code").alias("item")).filter(F.col("item").isNotNull()).distinct()
    use_modes = uses.crossJoin(F.broadcast(k)).select(
        "item", F.lit("land_use").alias("kind"), (F.row_number().over(Window.orderBy("item")) + F.col("k")).alias("mode"))
    return crop_modes.unionByName(use_modes).select("item", "kind", F.col("mode").cast("int").alias("mode"))


def operating_modes(spark: SparkSession, root: str) -> DataFrame:
    """Mode numbers of the land technologies: crop combinations, then land uses."""
    inp = Inputs(spark, root)
    return operating_modes_from(inp.cluster_sheets, inp.land_uses)


def land_network_from(cluster_sheets: DataFrame, land_uses: DataFrame, horizon=HORIZON) -> DataFrame:
    """MINLNDTOT gives LTOT; LND{x}TOT turns LTOT into L{x}TOT for each combo and land use."""
    items = operating_modes_from(cluster_sheets, land_uses).select("item").distinct()
    spark = cluster_sheets.sparkSession
    source = spark.createDataFrame([("MINLNDTOT",)], "technology string")
    x = F.col("item")
    tech = F.concat(F.lit("LND"), x, F.lit("TOT"))
    tracking = emit(items, [
        edge("IAR", tech, F.lit("LTOT"), 1),
        edge("OAR", tech, F.concat(F.lit("L"), x, F.lit("TOT")), 1),
    ])
    supply = emit(source, [edge("OAR", F.col("technology"), F.lit("LTOT"), 1)])
    return per_year(supply.unionByName(tracking), horizon)


def land_network_members(cluster_sheets: DataFrame, network: DataFrame) -> DataFrame:
    """Set members the land network adds: a CRP commodity per crop, named by it, and all its technologies and fuels."""
    unnamed = F.lit(None).cast("string").alias("name")
    crops = crop_combinations_from(cluster_sheets).select(
        F.lit("FUEL").alias("set_name"), F.concat(F.lit("CRP"), "crop").alias("member"), F.lit(0).alias("ord"), F.col("crop").alias("name"))
    techs = network.select(F.lit("TECHNOLOGY").alias("set_name"), F.col("technology").alias("member"), F.lit(1).alias("ord"), unnamed)
    fuels = network.select(F.lit("FUEL").alias("set_name"), F.col("fuel").alias("member"), F.lit(1).alias("ord"), unnamed)
    return crops.unionByName(techs).unionByName(fuels).distinct()


def land_network(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write land supply and land tracking per combination and land use, per year, and the sets with their members added."""
    inp = Inputs(spark, root)
    folder = folder or scratch_path(spark, "land-network")
    edges = store(land_network_from(inp.cluster_sheets, inp.land_uses), "edges", folder)
    store(merged_sets(inp.base_members, land_network_members(inp.cluster_sheets, edges)), "members", folder)
    return edges


def water_network_from(spec_countries: DataFrame, horizon=HORIZON) -> DataFrame:
    """Agricultural and public water supply of each land region, powered by its nodes."""
    land = spec_countries.filter(F.col("land_region"))
    nodes = resolve_nodes_from(land).select(F.col("country").alias("r"), F.col("node").alias("n"))
    r, n = F.col("r"), F.col("n")
    k = GROUNDWATER_PUMPING_ELECTRICITY
    per_node = emit(nodes, [
        edge("IAR", F.concat(F.lit("DEMAGRGWT"), r), F.concat(F.lit("AGRELC"), n, F.lit("02")), 1, k),
        edge("IAR", F.concat(F.lit("DEMPUBGWT"), r), F.concat(F.lit("COMELC"), n, F.lit("02")), 1, k),
    ])
    regions = land.select(F.col("country").alias("r")).distinct()
    per_region = emit(regions, [
        edge("OAR", F.concat(F.lit("DEMAGRGWT"), r), F.concat(F.lit("AGRWAT"), r), 1),
        edge("OAR", F.concat(F.lit("DEMPUBGWT"), r), F.concat(F.lit("PUBWAT"), r), 1),
        edge("IAR", F.concat(F.lit("DEMAGRSUR"), r), F.concat(F.lit("WTRSUR"), r), 1),
        edge("OAR", F.concat(F.lit("DEMAGRSUR"), r), F.concat(F.lit("AGRWAT"), r), 1),
        edge("IAR", F.concat(F.lit("DEMPUBSUR"), r), F.concat(F.lit("WTRSUR"), r), 1),
        edge("OAR", F.concat(F.lit("DEMPUBSUR"), r), F.concat(F.lit("PUBWAT"), r), 1),
        edge("OAR", F.concat(F.lit("MINPRC"), r), F.concat(F.lit("WTRPRC"), r), 1),
    ])
    return per_year(per_node.unionByName(per_region), horizon)


def water_network(spark: SparkSession, root: str) -> DataFrame:
    """Water supply technologies of every land region, powered by its nodes, per year."""
    return water_network_from(Inputs(spark, root).spec_countries)


def _crop_rows(cluster_sheets: DataFrame, land_uses: DataFrame | None = None) -> DataFrame:
    """Cluster table rows with their technology, crop parts and crop mode."""
    spark = cluster_sheets.sparkSession
    table = cluster_table_from(cluster_sheets)
    parts = crop_parts("label")
    empty_uses = spark.createDataFrame([], "code string, name string, evt_share double, groundwater_share double")
    modes = operating_modes_from(cluster_sheets, land_uses if land_uses is not None else empty_uses).filter(
        F.col("kind") == "crop").select(F.col("item").alias("combo"), "mode")
    rows = table.select(
        "*", cluster_code("region", "cluster_id").alias("technology"),
        parts["crop"].alias("crop"), parts["irrigation"].alias("irrigation"), parts["combo"].alias("combo"),
    )
    return rows.join(modes, "combo")


def crop_yield_edges_from(cluster_sheets: DataFrame, land_settings: DataFrame, horizon=HORIZON) -> DataFrame:
    """Per cluster and crop mode: takes L{combo}TOT, gives CRP{crop} at R(yield x crop factor)."""
    factors = land_settings.filter(F.col("kind") == "crop_factor").groupBy(F.col("key").alias("factor_key")).agg(
        F.first("value").alias("factor"))
    rows = _crop_rows(cluster_sheets).withColumn("factor_key", F.substring("label", 1, 3)).join(
        F.broadcast(factors), "factor_key", "left")
    t, m = F.col("technology"), F.col("mode")
    out_tech = F.when(F.col("factor").isNotNull(), t)
    return per_year(emit(rows, [
        edge("IAR", t, F.concat(F.lit("L"), "combo", F.lit("TOT")), m, 1.0),
        edge("OAR", out_tech, F.concat(F.lit("CRP"), "crop"), m, round_sig(F.col("yield") * F.col("factor"))),
    ]), horizon)


def crop_yield_edges(spark: SparkSession, root: str) -> DataFrame:
    """Land input and rounded crop output of every cluster technology per crop mode."""
    inp = Inputs(spark, root)
    return crop_yield_edges_from(inp.cluster_sheets, inp.land_settings)


def _setting(land_settings: DataFrame, kind: str) -> DataFrame:
    return land_settings.filter(F.col("kind") == kind).groupBy().agg(F.first("value").alias(kind))


def crop_water_balance_from(cluster_sheets: DataFrame, land_settings: DataFrame, horizon=HORIZON) -> DataFrame:
    """Per cluster and crop mode: rain and irrigation in; evaporation, groundwater and runoff out."""
    share = _setting(land_settings, "groundwater_share")
    rows = _crop_rows(cluster_sheets).crossJoin(F.broadcast(share))
    p = round_sig(F.col("precipitation"))
    i_raw = F.when(F.col("irrigation") == "Rain-fed", F.lit(0.0)).otherwise(round_sig(F.col("deficit")))
    i = F.when(i_raw < 0.0001, F.lit(0.0)).otherwise(i_raw)
    e = round_sig(F.col("evapotranspiration"))
    rows = rows.withColumns({"P": p, "I": i, "E": e})
    excess = F.col("P") + F.col("I") - F.col("E")
    s = F.col("groundwater_share")
    t, m, r = F.col("technology"), F.col("mode"), F.col("region")

    def present(*cols):
        cond = F.lit(True)
        for c in cols:
            cond = cond & c.isNotNull()
        return F.when(cond, t)

    P, I, E = F.col("P"), F.col("I"), F.col("E")
    return per_year(emit(rows, [
        edge("IAR", present(P), F.concat(F.lit("WTRPRC"), r), m, P),
        edge("IAR", present(I), F.concat(F.lit("AGRWAT"), r), m, I),
        edge("OAR", present(E), F.concat(F.lit("WTREVT"), r), m, E),
        edge("OAR", present(P, I, E, s), F.concat(F.lit("WTRGRC"), r), m, round_sig(excess * s)),
        edge("OAR", present(P, I, E, s), F.concat(F.lit("WTRSUR"), r), m, round_sig(excess * (F.lit(1.0) - s))),
    ]), horizon)


def crop_water_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rain, irrigation, evaporation, groundwater and runoff of every cluster per crop mode."""
    inp = Inputs(spark, root)
    return crop_water_balance_from(inp.cluster_sheets, inp.land_settings)


def land_cover_water_balance_from(cluster_sheets: DataFrame, land_uses: DataFrame, horizon=HORIZON) -> DataFrame:
    """Per cluster and land-use mode: land and rain in; evaporation, groundwater and runoff out."""
    clusters = (
        cluster_sheets.filter((F.col("sheet") == "precipitation") & F.col("precipitation").isNotNull())
        .groupBy("region", "cluster_id").agg(F.max("precipitation").alias("precipitation"))
        .withColumn("technology", cluster_code("region", "cluster_id"))
    )
    modes = operating_modes_from(cluster_sheets, land_uses).filter(F.col("kind") == "land_use").select(
        F.col("item").alias("code"), "mode")
    uses = land_uses.join(modes, "code").select("code", "mode", "evt_share", "groundwater_share")
    rows = clusters.crossJoin(F.broadcast(uses))
    rows = rows.withColumn("P", round_sig(F.col("precipitation")))
    rows = rows.withColumn("E", round_sig(F.col("P") * F.col("evt_share")))
    P, E, g = F.col("P"), F.col("E"), F.col("groundwater_share")
    t, m, r = F.col("technology"), F.col("mode"), F.col("region")
    return per_year(emit(rows, [
        edge("IAR", t, F.concat(F.lit("L"), "code", F.lit("TOT")), m, 1.0),
        edge("IAR", t, F.concat(F.lit("WTRPRC"), r), m, P),
        edge("OAR", t, F.concat(F.lit("WTREVT"), r), m, E),
        edge("OAR", t, F.concat(F.lit("WTRGRC"), r), m, round_sig((P - E) * g)),
        edge("OAR", t, F.concat(F.lit("WTRSUR"), r), m, round_sig((P - E) * (F.lit(1.0) - g))),
    ]), horizon)


def land_cover_water_balance(spark: SparkSession, root: str) -> DataFrame:
    """Land, rain, evaporation, groundwater and runoff of every cluster per land-use mode."""
    inp = Inputs(spark, root)
    return land_cover_water_balance_from(inp.cluster_sheets, inp.land_uses)


def cluster_codes_from(cluster_sheets: DataFrame) -> DataFrame:
    """The agricultural land technology of every yield-sheet cluster."""
    return (
        cluster_sheets.filter(F.col("sheet") == "yield").select("region", "cluster_id").distinct()
        .withColumn("technology", cluster_code("region", "cluster_id"))
    )


def cluster_codes(spark: SparkSession, root: str) -> DataFrame:
    """The agricultural land technology name of every cluster."""
    return cluster_codes_from(Inputs(spark, root).cluster_sheets)


def round_cluster_values_from(cluster_sheets: DataFrame) -> DataFrame:
    """Yield-sheet values with their two-significant-digit rounding."""
    entries = crop_entries(cluster_sheets.filter(F.col("sheet") == "yield")).filter(F.col("value").isNotNull())
    return entries.groupBy("region", "cluster_id", "label").agg(F.max("value").alias("value")).withColumn(
        "rounded", round_sig(F.col("value")))


def round_cluster_values(spark: SparkSession, root: str) -> DataFrame:
    """Yield-sheet values with the two-significant-digit rounding the network uses."""
    return round_cluster_values_from(Inputs(spark, root).cluster_sheets)


def land_retirement_schedule_from(land_settings: DataFrame, horizon=HORIZON) -> DataFrame:
    """Residual capacity of LND{key}, retired linearly: value x remaining / life while remaining > 0."""
    spark = land_settings.sparkSession
    life = _setting(land_settings, "retirement_years").withColumnRenamed("retirement_years", "life")
    caps = land_settings.filter((F.col("kind") == "residual_capacity") & F.col("key").isNotNull())
    rows = caps.crossJoin(F.broadcast(life)).crossJoin(F.broadcast(years_frame(spark, horizon)))
    remaining = F.col("life") - (F.col("year") - F.lit(horizon[0]))
    rows = rows.withColumn("remaining", remaining).filter(F.col("remaining") > 0)
    return rows.groupBy(
        F.lit(GLOBAL_REGION).alias("region"), F.concat(F.lit("LND"), "key").alias("technology"), "year"
    ).agg(F.sum(F.col("value") * F.col("remaining") / F.col("life")).alias("value"))


def append_to_base(inputs: Inputs, table: str, rows: DataFrame, folder: str | None) -> DataFrame:
    """Write base ``table`` with ``rows`` (by technology and year) added, in place of base rows with their key; return ``rows``."""
    key = ["region", "technology", "year"]
    base = typed_base(inputs.base_rows.filter(F.col("table_name") == table))
    store(upsert(base, rows, key), table, folder)
    return rows


def land_retirement_schedule(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Agricultural residual capacity retired linearly, per land technology and year, appended to ResidualCapacity."""
    inp = Inputs(spark, root)
    return append_to_base(inp, "ResidualCapacity", land_retirement_schedule_from(inp.land_settings), folder)


def land_capital_cost_from(land_settings: DataFrame, horizon=HORIZON) -> DataFrame:
    """Each configured land technology capital cost repeated for every model year."""
    spark = land_settings.sparkSession
    costs = land_settings.filter((F.col("kind") == "capital_cost") & F.col("key").isNotNull())
    return costs.crossJoin(F.broadcast(years_frame(spark, horizon))).select(
        F.lit(GLOBAL_REGION).alias("region"), F.col("key").alias("technology"), "year", "value")


def land_capital_cost(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Configured land capital costs repeated for every model year, appended to CapitalCost."""
    inp = Inputs(spark, root)
    return append_to_base(inp, "CapitalCost", land_capital_cost_from(inp.land_settings), folder)


# ---------------------------------------------------------------- the land model

def land_model_edges(inputs: Inputs, horizon=HORIZON) -> DataFrame:
    """Land, water and crop network of all land regions, without zero ratios."""
    sheets, uses, settings = inputs.cluster_sheets, inputs.land_uses, inputs.land_settings
    parts = [
        land_network_from(sheets, uses, horizon),
        water_network_from(inputs.spec_countries, horizon),
        crop_yield_edges_from(sheets, settings, horizon),
        crop_water_balance_from(sheets, settings, horizon),
        land_cover_water_balance_from(sheets, uses, horizon),
    ]
    return drop_zero(reduce(DataFrame.unionByName, parts))


def land_model_members(edges: DataFrame, cluster_sheets: DataFrame, land_uses: DataFrame) -> DataFrame:
    """Each technology, fuel and mode of ``edges`` once (set_name, member, name).

    Crops are named by their crop, modes by their crop combination or land use.
    """
    used = F.explode(F.array(*[
        F.struct(F.lit(c.upper()).alias("set_name"), F.col(c).cast("string").alias("member"))
        for c in ("technology", "fuel", "mode_of_operation")]))
    members = edges.select(used.alias("m")).select("m.*").filter(F.col("member").isNotNull()).distinct()
    crops = crop_combinations_from(cluster_sheets).select(
        F.lit("FUEL").alias("set_name"), F.concat(F.lit("CRP"), "crop").alias("member"), F.col("crop").alias("name"))
    use_names = land_uses.groupBy(F.col("code").alias("item")).agg(F.min("name").alias("use"))
    modes = operating_modes_from(cluster_sheets, land_uses).join(use_names, "item", "left").select(
        F.lit("MODE_OF_OPERATION").alias("set_name"), F.col("mode").cast("string").alias("member"),
        F.when(F.col("kind") == "land_use", F.coalesce("use", "item")).otherwise(F.col("item")).alias("name"))
    names = crops.unionByName(modes).groupBy("set_name", "member").agg(F.min("name").alias("name"))
    return members.join(names, ["set_name", "member"], "left")


def build_land_model(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the land, water and crop network as one model, its ratio tables and named sets; return its edges."""
    inp = Inputs(spark, root)
    folder = folder or scratch_path(spark, "land-model")
    edges = store(land_model_edges(inp), "edges", folder)
    for direction, table in (("IAR", "InputActivityRatio"), ("OAR", "OutputActivityRatio")):
        store(edges.filter(F.col("direction") == direction).drop("direction"), table, folder)
    store(land_model_members(edges, inp.cluster_sheets, inp.land_uses), "members", folder)
    return edges
