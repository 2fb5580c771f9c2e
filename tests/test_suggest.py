"""Crosswalk code suggestions recover held-out listed names."""

from pyspark.sql import functions as F

from gridloom.plans.suggest import crosswalk_code_suggestions_from
from gridloom.sources.tables import Inputs


def test_held_out_names_get_their_code_back(spark, data_dir):
    inp = Inputs(spark, f"{data_dir}/sf0.01")
    flat = inp.crosswalk.select("node", "kind", "code", F.posexplode("sources").alias("p", "source"))
    kinds = ["PowerPlants", "SupplyTechs", "FinalTechs"]
    held = flat.filter(F.col("kind").isin(kinds) & (F.abs(F.hash("source")) % 5 == 0))
    kept = flat.join(held.select("node", "kind", "code", "p"), ["node", "kind", "code", "p"], "left_anti")
    reduced = inp.crosswalk.select("node", "kind", "code").join(
        kept.groupBy("node", "kind", "code").agg(F.collect_list("source").alias("sources")), ["node", "kind", "code"], "left")
    suggestions = crosswalk_code_suggestions_from(inp.national_rows, reduced)
    truth = held.select(F.substring("node", 1, 3).alias("country"), F.col("source").alias("name"),
                        F.col("code").alias("true_code")).distinct()
    scored = suggestions.join(truth, ["country", "name"]).agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("code") == F.col("true_code")).cast("int")).alias("hits")).first()
    assert scored.n > 50
    assert scored.hits / scored.n >= 0.6


def test_every_unmapped_name_gets_at_most_one_suggestion(spark, data_dir):
    s = crosswalk_code_suggestions_from(*[getattr(Inputs(spark, f"{data_dir}/sf0.001"), t) for t in ("national_rows", "crosswalk")])
    assert s.count() == s.select("country", "name").distinct().count()


def test_unmapped_demand_fuels_get_a_demand_code(spark, tables):
    def line(param, technology, fuel):
        return ("AAA", param, 2, None, "R", technology, fuel, None, None, None, "2030", 1.0)

    root = tables(
        national_rows=[line("SpecifiedAnnualDemand", None, "RES_ELC_URBAN"), line("CapitalCost", "PP_HYD_NEW", None)],
        crosswalk=[("AAAXX", "SpecifiedDemand", "RESELC", ["RES_ELC_RURAL"]), ("AAAXX", "SpecifiedDemand", "INDCOA", ["IND_COA"]),
                   ("AAAXX", "PowerPlants", "HYD", ["PP_HYD_OLD"]), ("AAAXX", "PowerPlants", "ELC", ["RES_ELC_URB"])])
    inp = Inputs(spark, root)
    got = {(r.name, r.kind, r.code) for r in crosswalk_code_suggestions_from(inp.national_rows, inp.crosswalk).collect()}
    assert got == {("RES_ELC_URBAN", "SpecifiedDemand", "RESELC"), ("PP_HYD_NEW", "PowerPlants", "HYD")}
