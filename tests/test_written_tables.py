"""Jobs that write a table or a model: what lies on disk is what they return, on rows made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridloom.plans import base, capacity, harmonize, land, model, national, network, topology
from gridloom.sources.model_files import parameter_frame, read_national_folders, read_parameter, read_set, write_parameter
from gridloom.sources.tables import Inputs
from gridloom.schema import PARAMETER_INDEX

T0 = datetime(2026, 1, 5)
T1 = datetime(2026, 2, 5)


def nat(param, tech, value, year="2030", line=2, at=T0, country="CRI", fuel=None, ts=None):
    return (country, param, line, at, "CR", tech, fuel, None, ts, None, year, value)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("job,table", [
    (harmonize.capital_cost, "CapitalCost"), (harmonize.demand_profile, "SpecifiedDemandProfile"),
    (harmonize.annual_demand, "SpecifiedAnnualDemand"), (base.power_unit_constants, "CapacityToActivityUnit"),
    (network.transformation_edges, "edges"), (land.land_network, "edges"),
])
def test_returned_rows_are_on_disk(spark, data_dir, tmp_path, job, table):
    returned = rows(job(spark, f"{data_dir}/sf0.001", str(tmp_path)))
    assert returned and rows(spark.read.parquet(str(tmp_path / f"{table}.parquet"))) == returned


def test_land_rows_join_the_base_table(spark, tables, tmp_path):
    root = tables(
        land_settings=[("capital_cost", "LNDAGRCRIC01", 5.0)],
        base_rows=[("CapitalCost", 2, "GLOBAL", t, None, None, None, None, "2030", 1.0) for t in ("PWRCOA", "LNDAGRCRIC01")])
    returned = land.land_capital_cost(spark, root, str(tmp_path / "out"))
    table = {(r.technology, r.year): r.value for r in spark.read.parquet(str(tmp_path / "out" / "CapitalCost.parquet")).collect()}
    assert returned.count() == 29 and len(table) == 30
    assert table["PWRCOA", 2030] == 1.0 and table["LNDAGRCRIC01", 2030] == 5.0


def test_transformation_members_keep_their_first_name(spark, tables, tmp_path):
    root = tables(
        base_members=[("TECHNOLOGY", " OLD ", 2), ("FUEL", "COA", 2)],
        spec_transformations=[("NEW", "COA", 1.0, "ELC", 1.0, "second", 1, 5), ("NEW", "COA", 1.0, "HEA", 0.0, "first", 2, 4),
                              ("OLD", None, None, "", 1.0, "renamed", 1, 6)])
    network.transformation_edges(spark, root, str(tmp_path / "out"))
    got = rows(spark.read.parquet(str(tmp_path / "out" / "members.parquet")).select("set_name", "member", "position", "name"))
    assert got == [("FUEL", "COA", 1, None), ("FUEL", "ELC", 3, None), ("FUEL", "HEA", 2, None),
                   ("TECHNOLOGY", "NEW", 2, "first"), ("TECHNOLOGY", "OLD", 1, None)]


def test_missing_limits_never_become_zero(spark, tables):
    limit = "TotalTechnologyAnnualActivityUpperLimit"
    root = tables(
        national_rows=[nat(limit, "A", 3.0), nat(limit, "B", 4.0, line=3), nat(limit, "C", None, line=4),
                       nat(limit, "A", 1.0, year="2031"), nat(limit, "A", None, year="2031", at=T1)],  # withdrawn
        crosswalk=[("CRIXX", "PowerPlants", "HYD", ["A", "B", "B"]), ("CRIXX", "PowerPlants", "COA", ["C"])])
    assert rows(harmonize.activity_upper_limit(spark, root)) == [("GLOBAL", "PWRHYDCRIXX01", 2030, 7.0)]


def test_undeclared_members_compare_years_as_numbers(spark, tables):
    row = lambda tech, year, line: ("CapitalCost", line, "GLOBAL", tech, None, None, None, None, year, 1.0)
    root = tables(
        base_rows=[row("A", "2030", 2), row("A", "2030.0", 3), row("b", "2031", 4)],
        base_members=[("TECHNOLOGY", " A", 2), ("TECHNOLOGY", "B", 3), ("YEAR", "2030.0", 2), ("REGION", "GLOBAL", 2)])
    assert rows(base.undeclared_members(spark, root)) == [("CapitalCost", "TECHNOLOGY", "b", 1), ("CapitalCost", "YEAR", "2031", 1)]


def test_ceiling_conflicts_and_adequacy(spark, tables):
    root = tables(
        national_rows=[
            nat("ResidualCapacity", "H", 2.0), nat("TotalAnnualMaxCapacity", "H", 2.0),
            nat("ResidualCapacity", "H", 2.0, year="2031"), nat("TotalAnnualMaxCapacity", "H", 2.5, year="2031"),
            nat("CapacityFactor", "H", 0.5, ts="S1"), nat("SpecifiedAnnualDemand", None, 100.0, fuel="D"),
        ],
        crosswalk=[("CRIXX", "PowerPlants", "HYD", ["H"]), ("CRIXX", "SpecifiedDemand", "RESELC", ["D"])])
    assert rows(capacity.capacity_ceiling_conflicts(spark, root)) == [("GLOBAL", "PWRHYDCRIXX01", 2030, 2.0, 2.0)]
    got = {r.year: r for r in capacity.electricity_adequacy(spark, root).collect()}
    assert got[2030].node == "CRIXX" and got[2030].supply == pytest.approx(31.536) and got[2030].shortfall == pytest.approx(68.464)
    assert got[2031].supply == pytest.approx(63.072) and (got[2031].demand, got[2031].shortfall) == (0.0, 0.0)


def test_series_are_filled_between_points_only(spark, tables):
    cost = lambda year, value, tech="A": nat("CapitalCost", tech, value, year=year)
    root = tables(national_rows=[
        cost("2020", 10.0), cost("2024", 30.0), cost("2026", 999999.0), cost("2028", None),
        cost("2050", 1.0, "B"), cost("2052", 3.0, "B"), cost("2060", 1.0, "C")])
    got = [(r.technology, r.year, r.value, r.filled) for r in national.complete_national_series(spark, root).orderBy("technology", "year").collect()]
    assert got == [("A", 2022, 20.0, True), ("A", 2023, 25.0, True), ("A", 2024, 30.0, False), ("A", 2025, 30.0, True),
                   ("A", 2026, 999999.0, False), ("B", 2050, 1.0, False)]


def test_demands_are_unserved_where_fuels_only_supply_each_other(spark):
    ratio = lambda table, tech, fuel, year=2030, mode=1, value=1.0: (table, tech, fuel, mode, year, value)
    IAR, OAR = "InputActivityRatio", "OutputActivityRatio"
    params = spark.createDataFrame([
        ratio(OAR, "MINE", "COA"), ratio(IAR, "PLANT", "COA"), ratio(OAR, "PLANT", "ELC"),
        ratio(OAR, "PLANT", "ELC", 2031), ratio(IAR, "PLANT", "COA", 2031),  # no mine in 2031
        ratio(IAR, "T1", "X"), ratio(OAR, "T1", "Y"), ratio(IAR, "T2", "Y"), ratio(OAR, "T2", "X"),
        *[("SpecifiedAnnualDemand", None, f, None, y, v) for f, y, v in
          [("ELC", 2030, 5.0), ("ELC", 2031, 6.0), ("X", 2030, 1.0), ("NONE", 2030, 2.0), ("ZERO", 2030, 0.0)]],
    ], "table_name string, technology string, fuel string, mode_of_operation int, year int, value double")
    assert rows(topology.unserved_demands_from(params)) == [("ELC", 2031, 6.0, 1), ("NONE", 2030, 2.0, 0), ("X", 2030, 1.0, 1)]


def test_land_model_has_no_dangling_member(spark, data_dir, tmp_path):
    edges = land.build_land_model(spark, f"{data_dir}/sf0.001", str(tmp_path)).cache()
    key = [c for c in edges.columns if c != "value"]
    assert edges.count() == edges.select(key).distinct().count() and edges.filter("value = 0").count() == 0
    members = spark.read.parquet(str(tmp_path / "members.parquet")).collect()
    assert len(members) == len({(m.set_name, m.member) for m in members})
    for column in ("technology", "fuel", "mode_of_operation"):
        assert {str(r[0]) for r in edges.select(column).distinct().collect()} == {m.member for m in members if m.set_name == column.upper()}
    assert all(m.name == m.member[3:] for m in members if m.member.startswith("CRP"))
    assert all(m.name for m in members if m.set_name == "MODE_OF_OPERATION")
    written = sum(spark.read.parquet(str(tmp_path / f"{t}.parquet")).count() for t in ("InputActivityRatio", "OutputActivityRatio"))
    assert written == edges.count()


def test_finished_model_is_written_whole(spark, data_dir, tmp_path):
    root, folder = f"{data_dir}/sf0.001", str(tmp_path / "model")
    params = model.prepare_model(spark, root, folder)
    key = [c for c in params.columns if c != "value"]
    assert params.count() == params.select(key).distinct().count()
    for table in ("CapitalCost", "InputActivityRatio", "TradeRoute"):
        assert read_parameter(spark, folder, table).count() == params.filter(F.col("table_name") == table).count()
    techs = params.filter("table_name = 'OutputActivityRatio'").select(F.col("technology").alias("member")).distinct()
    stray = techs.join(read_set(spark, folder, "TECHNOLOGY"), "member", "left_anti")
    undeclared = base.undeclared_members(spark, root).filter("set_name = 'TECHNOLOGY'").select("member")  # in the base already
    assert stray.join(undeclared, "member", "left_anti").count() == 0
    # Each harmonised table equals its own job where the model adds nothing to the base.
    single = harmonize.variable_cost(spark, root)
    assert rows(params.filter("table_name = 'VariableCost'").select(*single.columns)) == rows(single)


def test_deliveries_are_scanned_once(spark, data_dir):
    params = model.national_parameters(Inputs(spark, f"{data_dir}/sf0.001"))
    plan = params._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("submitted_at") and plan.count("Relation [country") + plan.count("Relation[country") == 1


@pytest.mark.parametrize("table", sorted(PARAMETER_INDEX))
def test_every_table_has_its_columns(spark, table):
    frame = parameter_frame(spark.range(0).select(F.lit("x").alias("region"), F.lit(1.0).alias("value")), table)
    assert frame.columns[-1] == "VALUE" and len(frame.columns) == len(PARAMETER_INDEX[table]) + 1


def test_country_of_part_files(spark, tmp_path):
    costs = spark.createDataFrame([("R", "A", 2030, 1.0)], "region string, technology string, year int, value double")
    write_parameter(parameter_frame(costs, "CapitalCost"), str(tmp_path / "CRI"), "CapitalCost")
    (tmp_path / "PANXX").mkdir()
    (tmp_path / "PANXX" / "CapitalCost.csv").write_text("REGION,TECHNOLOGY,YEAR,VALUE\nR,B,2031.0,2\n")
    assert rows(read_national_folders(spark, str(tmp_path), "CapitalCost")) == [("CRI", "R", "A", 2030, 1.0), ("PAN", "R", "B", 2031, 2.0)]
