"""Jobs on whole models against plain versions of themselves; the small models are made up for the tests."""

import calendar
import os
import random
from collections import defaultdict

import pytest

from gridloom.operators.graph import strong_components
from gridloom.plans import base, model, network, retime, topology
from gridloom.plans.countries import country_models_from
from gridloom.sources.tables import SCHEMAS, Inputs

PARAMS = ("table_name string, region string, technology string, fuel string, emission string, timeslice string, "
          "mode_of_operation int, year int, value double")
IAR, OAR = "InputActivityRatio", "OutputActivityRatio"


def ratio(table, technology, fuel, mode=1, year=2030, value=1.0):
    return (table, "GLOBAL", technology, fuel, None, None, mode, year, value)


def test_files_come_back_as_they_were_written(spark, tables):
    odd = [None, "", " a ", "a,b", 'say "x"', "\\", "two\nlines", "\r", "É漢", "#x", "null"]
    lines = [("CapitalCost", i, "GLOBAL", t, None, None, None, None, "2030", 0.1 + i / 3) for i, t in enumerate(odd)]
    lines += [("DiscountRate", 1, None, None, None, None, None, None, None, None), ("VariableCost", 1, "", "T", None, "stray", None, "2.0", "2031.0", 1e-300)]
    root = tables(base_rows=lines, base_members=[("TECHNOLOGY", " a,b ", 2), ("TECHNOLOGY", 'say "x"', 3), ("YEAR", "2030", 1), ("FUEL", " ", 1)])
    got = {(r.name, r.kind): (r.rows_written, r.rows_read, r.identical) for r in base.model_round_trip(spark, root).collect()}
    assert got == {("CapitalCost", "parameter"): (11, 11, True), ("DiscountRate", "parameter"): (1, 1, True), ("VariableCost", "parameter"): (1, 1, True),
                   ("TECHNOLOGY", "set"): (2, 2, True), ("YEAR", "set"): (1, 1, True), ("FUEL", "set"): (0, 0, True)}


@pytest.mark.parametrize("old, new, read", [("2.5", "2.6", 3), ("PWRA", "PWRB", 3), ("GLOBAL,PWRA,2030,2.5\n", "", 2), ("PWRA,2030,2.5", "PWRA,2031,2.5", 3)])
def test_any_altered_file_is_found(spark, tmp_path, old, new, read):
    params = spark.createDataFrame([("FixedCost", "GLOBAL", t, None, None, None, None, 2030, v) for t, v in (("PWRA", 2.5), ("X", 1.0), ("Y", 3.0))], PARAMS)
    sets = spark.createDataFrame([("FUEL", "f", 1)], "set_name string, member string, position long")
    names = (["FixedCost"], ["FUEL"])
    folder = str(tmp_path / "model")
    base.write_model(params, sets, folder, *names)
    for name in os.listdir(f"{folder}/FixedCost.csv"):
        path = f"{folder}/FixedCost.csv/{name}"
        if name.startswith("part") and old in open(path).read():
            text = open(path).read().replace(old, new)
            open(path, "w").write(text)
            os.remove(f"{folder}/FixedCost.csv/.{name}.crc")
    got = {r.name: (r.rows_read, r.identical) for r in base.compare_files(params, sets, folder, *names).collect()}
    assert got == {"FixedCost": (read, False), "FUEL": (1, True)}


def test_capacity_factors_without_a_timeslice_count(spark, tables):
    import datetime

    at = datetime.datetime(2026, 1, 1)
    line = lambda i, s, v, day=0: ("AAA", "CapacityFactor", i, at + datetime.timedelta(day), "A", "PP", None, None, s, None, "2030", v)
    root = tables(national_rows=[line(1, None, 0.2), line(2, "x", 0.6), line(3, "y", 0.9), line(4, "y", None, 1)],
                  crosswalk=[("AAAXX", "PowerPlants", "COA", ["PP"])])
    from gridloom.plans.harmonize import capacity_factor

    got = capacity_factor(spark, root).collect()
    assert len(got) == 8 and {(r.technology, r.year, r.value) for r in got} == {("PWRCOAAAAXX01", 2030, 0.4)}  # y was withdrawn


def test_thermal_plants_leave_chains_of_end_uses_alone(spark, tables):
    root = tables(
        spec_countries=[("AAA", 0, None, True), ("BBB", 1, None, True)], spec_end_uses=[("IND", "COA", 0)],
        spec_plants=[("PWRCOA", "Coal", 2.5, "MIN", 0), ("PWRNGS", "Gas", 2.0, "MIN", 1)])
    made = {r.technology for r in network.thermal_plant_edges(spark, root).collect() if r.technology.startswith("MIN")}
    assert made == {"MINCOABBB", "MINNGSAAA", "MINNGSBBB", "MINNGSINT"}  # AAA's coal mine and the coal pool serve an end use
    sets = model.build_model_from(Inputs(spark, root))[1]
    assert {r.member for r in sets.filter("set_name = 'MODE_OF_OPERATION'").collect()} == {"1", "2"}


def test_modes_of_a_fresh_model_follow_its_ratios(spark, tables):
    root = tables(spec_transformations=[("REF", "CRU", 1.0, "DSL", 0.9, "Refinery", 4, 0)])
    sets = model.build_model_from(Inputs(spark, root))[1]
    assert [r.member for r in sets.filter("set_name = 'MODE_OF_OPERATION'").orderBy("position").collect()] == ["1", "2", "4"]


def test_published_sets_declare_all_and_name_the_new(spark, tables):
    root = tables(
        spec_countries=[("AAA", 0, None, True)], spec_end_uses=[("RES", "ELC", 0)], spec_plants=[("PWRHYD", "Hydro", 1.0, "RNW", 0)],
        spec_transformations=[("REF", "CRU", 1.0, "DSL", 0.9, "Refinery", 3, 1), ("REF", "CRU", 1.0, "KER", 0.1, "Other", 3, 2)],
        base_members=[("TECHNOLOGY", "OLD ", 2), ("YEAR", "2022.0", 1), ("YEAR", "soon", 2)],
        base_rows=[("FixedCost", 1, "GLOBAL", "UNDECLARED", None, None, None, None, "2030", 1.0)])
    got = {(r.set_name, r.member): (r.in_base, r["name"]) for r in model.publish_model_sets(spark, root).collect()}
    assert got["TECHNOLOGY", "OLD"] == (True, None) and got["YEAR", "2022"] == (True, None) and ("YEAR", "soon") not in got
    assert got["TECHNOLOGY", "DEMRESELCAAAXX02"] == (False, "Demand technology for ")
    assert got["TECHNOLOGY", "PWRHYDAAAXX01"] == (False, "Hydro") and got["TECHNOLOGY", "REF"] == (False, "Refinery")
    assert got["TECHNOLOGY", "UNDECLARED"] == (False, None) and got["MODE_OF_OPERATION", "3"] == (False, None)
    params = model.prepare_model_from(Inputs(spark, root))[0].collect()
    used = {(c.upper(), str(r[c])) for r in params for c in ("region", "technology", "fuel", "emission", "timeslice", "mode_of_operation", "year") if r[c] is not None}
    assert used <= got.keys()


def test_study_timeslices(spark, tables):
    slices = [("WET", "season", 1, [3, 4, 4, 13], None, None), ("DRY", "season", 0, [12, 1, 2], None, None), ("ODD", "season", 2, None, None, None),
              ("D", "daypart", 0, None, 1, 9), ("N", "daypart", 1, None, 9, 25)]
    base_rows = [("CapacityFactor", i, "GLOBAL", "P", None, None, s, None, "2030", v) for i, (s, v) in enumerate([("S1D1", 0.2), ("S1D2", 0.6), ("S1D3", None)])]
    root = tables(study_slices=slices, base_rows=base_rows, crosswalk=[("AAAXX", "SpecifiedDemand", "RESBIO", None)])
    got = defaultdict(dict)
    for r in retime.retime_model(spark, root).collect():
        got[r.table_name][r.technology or r.fuel, r.timeslice, r.year] = r.value
    months, hours = {"WET": {3, 4}, "DRY": {12, 1, 2}, "ODD": set()}, {"D": 8, "N": 16}
    for year in range(2022, 2051):
        for s, of_season in months.items():
            for d, n in hours.items():
                days = sum(calendar.monthrange(year, m)[1] for m in of_season)
                assert got["YearSplit"].pop((None, s + d, year)) == pytest.approx(days * n / 24 / (366 if calendar.isleap(year) else 365))
                assert got["SpecifiedDemandProfile"].pop(("RESBIOAAAXX", s + d, year)) == pytest.approx(1 / 6)
    assert got["CapacityFactor"] == {("P", s + d, 2030): pytest.approx(0.4) for s in months for d in hours}
    assert not got["YearSplit"] and not got["SpecifiedDemandProfile"]


def test_country_models_hold_every_chain(spark):
    rng = random.Random(8)
    rows = {ratio(rng.choice([IAR, OAR]), f"T{rng.randrange(14)}", f"F{rng.randrange(16)}", rng.choice([1, 2, None]), 2030, rng.choice([1.0, 2.0, 0.0, None]))[:8]: 0 for _ in range(50)}
    rows = [(*key, rng.choice([1.0, 1.0, 0.0, None])) for key in rows] + [
        ("FixedCost", "GLOBAL", f"T{i}", None, None, None, None, 2030, 1.0) for i in range(14)] + [
        ("SpecifiedAnnualDemand", "GLOBAL", None, f"F{i}", None, None, None, 2030, 1.0) for i in range(16)] + [("YearSplit", None, None, None, None, "S", None, 2030, 1.0)]
    crosswalk = [("AAAXX", "SpecifiedDemand", "x", None), ("BBBXX", "SpecifiedDemand", "y", None), ("CCCXX", "PowerPlants", "z", None)]
    rename = {"F0": "xAAAXX", "F1": "yBBBXX", "F2": "yBBBXX2"}
    rows = [(*r[:3], rename.get(r[3], r[3]), *r[4:]) for r in rows]
    got = sorted(map(tuple, country_models_from(spark.createDataFrame(rows, PARAMS), spark.createDataFrame(crosswalk, SCHEMAS["crosswalk"])).collect()), key=repr)
    expected = []
    live = [r for r in rows if r[0] in (IAR, OAR) and r[8]]
    for country, fuels in (("AAA", {"xAAAXX"}), ("BBB", {"yBBBXX"})):
        while True:
            needed = {r[2] for r in live if r[0] == OAR and r[3] in fuels}
            more = {r[3] for r in live if r[0] == IAR and r[2] in needed} - fuels
            if not more:
                break
            fuels |= more
        expected += [(country, *r) for r in rows if (r[2] in needed if r[2] else r[3] in fuels if r[3] else True)]
    assert got == sorted(expected, key=repr)


def reach(edges):
    found = defaultdict(set)
    for start in {a for a, _ in edges}:
        todo = [start]
        while todo:
            at = todo.pop()
            for a, b in edges:
                if a == at and b not in found[start]:
                    found[start].add(b)
                    todo.append(b)
    return found


def test_groups_that_reach_each_other(spark):
    rng = random.Random(9)
    edges = {(f"{g}{rng.randrange(8)}", f"{g}{rng.randrange(8)}") for g in "abcd" for _ in range(11)} | {("a1", "b2"), ("c3", "d4")}
    groups = defaultdict(set)
    for r in strong_components(spark.createDataFrame(sorted(edges), "a string, b string")).collect():
        groups[r.component].add(r.node)
    ways = reach(edges)
    for name, nodes in groups.items():
        assert name == min(nodes)
        assert len(nodes) == 1 or all(b in ways[a] for a in nodes for b in nodes)
    closed = {n for n in ways if n in ways[n]}
    assert {frozenset({b for b in ways[n] if n in ways[b]}) for n in closed} == {frozenset(g) for g in groups.values() if g & closed}


def test_loops_that_make_energy(spark):
    def chain(year, *fuels, gains, mode=1):
        rows = []
        for i, gain in enumerate(gains):
            t = f"T{year}{i}{fuels[i]}"
            rows += [ratio(IAR, t, fuels[i], mode, year, 2.0), ratio(OAR, t, fuels[(i + 1) % len(fuels)], mode, year, 2.0 * gain)]
        return rows

    rows = chain(2030, "a", "b", "c", gains=[0.5, 1.5, 1.4]) + chain(2031, "a", "b", "c", gains=[0.5, 1.5, 1.3])
    rows += chain(2031, "x", gains=[1.01]) + chain(2032, "x", gains=[1.0])
    rows += chain(2033, "d", "e", gains=[3.0, 2.0]) + [ratio(IAR, "T20330d", "water", 1, 2033)]  # takes something else too
    rows += chain(2034, "p", "q", gains=[1.5, 0.6]) + chain(2034, "q", "r", gains=[1.2, 0.9])  # one loop of two gains
    rows += chain(2035, "n", "m", gains=[3.0, 2.0], mode=None) + [ratio(OAR, "START", "a", 1, 2030), ratio(IAR, "END", "c", 1, 2030)]
    got = {tuple(r) for r in topology.energy_gain_loops_from(spark.createDataFrame(rows, PARAMS)).collect()}
    assert got == {(2030, "a", 3), (2031, "x", 1), (2034, "p", 3)}
