"""Model files, documents, network generation and whole-model jobs."""

import json
import os

from pyspark.sql import functions as F

from gridloom.plans import base, model, network
from gridloom.sources.model_files import parameter_frame, read_parameter, read_set, write_parameter, write_set
from gridloom.sources.tables import Inputs


def test_parameter_file_round_trip_with_float_years_and_header_only(spark, tmp_path):
    long_rows = spark.createDataFrame(
        [("GLOBAL", "PWRCOACRIXX01", "COA", 1, 2030, 2.5), ("GLOBAL", "PWRCOACRIXX01", "COA", 2, 2031, 1.0e-5)],
        "region string, technology string, fuel string, mode_of_operation int, year int, value double")
    folder = str(tmp_path / "m")
    write_parameter(parameter_frame(long_rows, "InputActivityRatio"), folder, "InputActivityRatio")
    write_parameter(parameter_frame(long_rows.limit(0), "InputActivityRatio"), folder, "OutputActivityRatio")
    back = read_parameter(spark, folder, "InputActivityRatio")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in long_rows.collect())
    header = open([os.path.join(folder, "InputActivityRatio.csv", f) for f in os.listdir(os.path.join(folder, "InputActivityRatio.csv"))
                   if f.endswith(".csv")][0]).readline().strip()
    assert header == "REGION,TECHNOLOGY,FUEL,MODE_OF_OPERATION,YEAR,VALUE"
    assert read_parameter(spark, folder, "OutputActivityRatio").count() == 0
    # Years and modes delivered as floats are truncated on read.
    os.makedirs(tmp_path / "f" / "CapitalCost.csv")
    (tmp_path / "f" / "CapitalCost.csv" / "part.csv").write_text("REGION,TECHNOLOGY,YEAR,VALUE\nGLOBAL,T,2031.0,4\n")
    assert [tuple(r) for r in read_parameter(spark, str(tmp_path / "f"), "CapitalCost").collect()] == [("GLOBAL", "T", 2031, 4.0)]


def test_set_round_trip(spark, tmp_path):
    members = spark.createDataFrame([("A", 1), ("B ", 2)], "member string, position long")
    write_set(members.orderBy("position"), str(tmp_path), "TECHNOLOGY")
    assert sorted(r.member for r in read_set(spark, str(tmp_path), "TECHNOLOGY").collect()) == ["A", "B"]


def test_write_model_files_counts_match_files(spark, data_dir, tmp_path):
    folder = str(tmp_path / "out")
    summary = {(r.name, r.kind): r.rows for r in base.write_model_files(spark, f"{data_dir}/sf0.001", folder).collect()}
    for (name, kind), n in summary.items():
        path = os.path.join(folder, f"{name}.csv")
        lines = 0
        for f in os.listdir(path):
            if f.endswith(".csv"):
                lines += max(0, sum(1 for _ in open(os.path.join(path, f))) - 1)
        assert lines == n, name


def test_bundles_are_full_ordered_and_complete(spark, data_dir, tmp_path):
    docs = base.bundle_ratio_documents_from(Inputs(spark, f"{data_dir}/sf0.001").base_rows, size=100)
    rows = docs.orderBy("table_name", "bundle").collect()
    per_table = {}
    for r in rows:
        per_table.setdefault(r.table_name, []).append(r)
    for t, bundles in per_table.items():
        assert [b.bundle for b in bundles] == list(range(len(bundles)))
        assert all(b.item_count == 100 for b in bundles[:-1]) and 0 < bundles[-1].item_count <= 100
    path = str(tmp_path / "docs")
    assert base.write_documents(docs, path).exceptAll(docs).count() == 0
    written = [json.loads(line) for f in os.listdir(path) if f.endswith(".json") for line in open(os.path.join(path, f))]
    assert len(written) == len(rows)


def test_network_counts_for_a_small_spec(spark, tables):
    # A made-up spec: two countries, the second with two sub-region nodes; three end uses, two plant types.
    root = tables(
        spec_countries=[("AAA", 0, None, True), ("BBB", 1, ["BBBNO", "BBBSO"], True), ("CCC", 2, [], True)],
        spec_end_uses=[("RES", "ELC", 0), ("RES", "BIO", 1), ("TRA", "BIO", 2), ("TRA", "DSL", 3), ("RES", "ELC", 4)],
        spec_plants=[("PWRCOA", "Coal", 2.5, "MIN", 0), ("PWRHYD", "Hydro", 1.0, "RNW", 1), ("PWRCOACC", "Coal CC", 2.0, "MIN", 2)],
        base_members=[("TECHNOLOGY", "SUPDSLAAAXX", 2), ("FUEL", "DSL ", 3)],
    )
    counts = lambda df: df.filter("year = 2022").groupBy("direction").count().orderBy("direction").collect()
    assert [tuple(r) for r in counts(network.electricity_demand_edges(spark, root))] == [("IAR", 3), ("OAR", 3)]
    origin = network.fuel_origin_edges(spark, root).filter("year = 2022").collect()
    assert {r.technology for r in origin} == {"MINBIOAAA", "MINBIOINT"}  # DSL is in the base; AAA claims BIO
    supply = network.fuel_supply_edges(spark, root).filter("year = 2022")
    assert supply.select("technology").distinct().count() == 5  # 2 fuels x 3 nodes, minus SUPDSLAAAXX from the base
    demand = network.fuel_demand_edges(spark, root).filter("year = 2022")
    assert demand.select("technology").distinct().count() == 9
    thermal = network.thermal_plant_edges(spark, root).filter("year = 2022").collect()
    assert {r.technology for r in thermal} == {"PWRCOAAAAXX01", "PWRCOABBBNO01", "PWRCOABBBSO01", "MINCOAAAA", "MINCOABBB", "MINCOAINT"}
    assert {r.value for r in thermal if r.technology.startswith("PWR") and r.direction == "IAR"} == {2.5}


def test_extend_twice_adds_no_edges(spark, data_dir):
    inp = Inputs(spark, f"{data_dir}/sf0.001")
    params, sets = model.extend_model_from(inp)
    techs = sets.filter("set_name = 'TECHNOLOGY'").select(F.lit("TECHNOLOGY").alias("set_name"), F.col("member").alias("value"),
                                                           F.col("position").alias("line_no"))

    class Extended:
        spark = inp.spark

        def __getattr__(self, name):
            if name == "base_members":
                return inp.base_members.unionByName(techs)
            return getattr(inp, name)

    again = model.generated_edges(Extended(), Extended().base_members)
    # Configured transformation lines (the last stage) are written on every run; guarded generators add nothing.
    guarded = again.filter(F.col("stage") < 7)
    assert guarded.filter(F.col("technology").startswith("DEM") | F.col("technology").startswith("SUP")
                          | F.col("technology").startswith("PWR")).count() == 0


def test_extended_model_has_one_value_a_key_and_no_stray_technology(spark, data_dir):
    inp = Inputs(spark, f"{data_dir}/sf0.001")
    params, sets = model.extend_model_from(inp)
    params = params.cache()
    key = [c for c in params.columns if c != "value"]
    assert params.groupBy(*key).count().filter("count > 1").count() == 0
    base_rows = model.base_parameters(inp.base_rows).filter("table_name <> 'CapacityToActivityUnit'")
    assert base_rows.exceptAll(params).count() == 0  # the base's own rows are all kept
    land = params.filter("technology LIKE 'LND%' AND table_name IN ('ResidualCapacity', 'CapitalCost')").select("technology").distinct()
    known = sets.filter("set_name = 'TECHNOLOGY'").select(F.col("member").alias("technology"))
    assert land.count() > 0 and land.join(known, "technology", "left_anti").count() == 0
    assert sets.groupBy("set_name", "member").count().filter("count > 1").count() == 0
    params.unpersist()


def test_build_model_sets_cover_edges(spark, data_dir):
    out = model.build_model(spark, f"{data_dir}/sf0.001")
    techs = {r.member for r in out.filter("kind = 'set' and table_name = 'TECHNOLOGY'").select("member").collect()}
    fuels = {r.member for r in out.filter("kind = 'set' and table_name = 'FUEL'").select("member").collect()}
    edges = out.filter("kind = 'parameter'").select("technology", "fuel").distinct().collect()
    assert {e.technology for e in edges} == techs
    assert {e.fuel for e in edges} == fuels
    assert out.filter("kind = 'parameter' and value = 0").count() == 0


def test_harmonization_changes_cover_both_sides(spark, data_dir):
    changes = model.harmonization_changes(spark, f"{data_dir}/sf0.001")
    kinds = {r.change for r in changes.select("change").distinct().collect()}
    assert {"updated", "added", "kept"} <= kinds
    assert changes.filter("change = 'added' and base_value is not null").count() == 0
    # The demand profile is replaced whole: none of its base keys is merely kept.
    assert changes.filter("change = 'kept' and table_name IN ('SpecifiedDemandProfile', 'SpecifiedAnnualDemand')").count() == 0


def test_written_sets_keep_member_order(spark, data_dir, tmp_path):
    from gridloom.plans.base import ordered_members

    root = f"{data_dir}/sf0.01"
    folder = str(tmp_path / "ordered")
    base.write_model_files(spark, root, folder).collect()
    path = os.path.join(folder, "TECHNOLOGY.csv")
    members = []
    for f in sorted(os.listdir(path)):
        if f.endswith(".csv"):
            members += [line.rstrip("\n") for line in open(os.path.join(path, f))][1:]
    expected = [r.member for r in ordered_members(Inputs(spark, root).base_members, "TECHNOLOGY").orderBy("position").collect()]
    assert members == expected


def test_changes_by_country_add_up(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    inp = Inputs(spark, root)
    per_country = model.harmonization_changes_by_country(spark, root).collect()
    changes = model.harmonization_changes_from(inp)
    from gridloom.plans.harmonize import crosswalk_dictionary, demand_profile_from

    owners = crosswalk_dictionary(inp.crosswalk).filter(F.col("kind") != "SpecifiedDemand").select(
        F.col("shared").alias("technology"), "country").distinct()
    fuels = demand_profile_from(inp.crosswalk).select("fuel").distinct()
    owned = changes.join(owners, "technology").select("change").union(changes.filter("technology IS NULL").join(fuels, "fuel").select("change"))
    expected = owned.groupBy("change").count().collect()
    totals = {r["change"]: r["count"] for r in expected}
    assert sum(r.updated for r in per_country) == totals.get("updated", 0)
    assert sum(r.added for r in per_country) == totals.get("added", 0)
    assert sum(r.kept for r in per_country) == totals.get("kept", 0)
    tables = {r.table_name for r in per_country if r.updated + r.added}
    assert {"SpecifiedAnnualDemand", "SpecifiedDemandProfile"} <= tables
    # A shared technology is owned by one country only.
    assert owners.groupBy("technology").count().filter("count > 1").count() == 0
