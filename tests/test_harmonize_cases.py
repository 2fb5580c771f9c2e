"""Hand-worked harmonisation cases on small tables built here (with odd rows).

All deliveries, crosswalk entries and base rows below are made up for the tests.
"""

from datetime import datetime

import pytest

from gridloom.plans import harmonize
from gridloom.plans.harmonize import RULES, harmonize as run_rule
from gridloom.sources.tables import Inputs

T0 = datetime(2026, 1, 5, 12, 0, 0)
T1 = datetime(2026, 2, 5, 12, 0, 0)


def nat(param, tech, value, year="2022", ts=None, mode=None, emission=None, line=2, at=T0, country="CRI", fuel=None):
    return (country, param, line, at, "CR", tech, fuel, emission, ts, mode, year, value)


def cw(node, kind, code, sources):
    return (node, kind, code, sources)


def base(table, tech, value, year="2022", line=2, ts=None, mode=None, emission=None, fuel=None):
    return (table, line, "GLOBAL", tech, fuel, emission, ts, mode, year, value)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_capacity_factor_mean_over_source_timeslices(spark, tables):
    root = tables(
        national_rows=[
            nat("CapacityFactor", "HYD_A", 0.5025, ts="S1D1", line=2),
            nat("CapacityFactor", "HYD_B", 0.4569, ts="WET", line=3),
            nat("CapacityFactor", "HYD_B", None, ts="DRY", line=4),  # null value: dropped
            nat("CapacityFactor", "HYD_A", 0.9, ts=None, line=5),  # no timeslice: counts like any other
            nat("CapacityFactor", "OTHER", 0.1, ts="S1D1", line=6),  # unmapped
        ],
        crosswalk=[cw("CRIXX", "PowerPlants", "HYD", ["HYD_A", "HYD_B", "HYD_A"]), cw("CRIXX", "PowerPlants", "EMP", None)],
        base_rows=[base("CapacityFactor", "PWRHYDCRIXX01", 0.1, ts="S1D1"), base("CapacityFactor", "PWRCOACRIXX01", 0.3, ts="S1D1")],
    )
    out = rows(harmonize.capacity_factor(spark, root))
    hyd = [r for r in out if r[1] == "PWRHYDCRIXX01"]
    assert len(hyd) == 8
    assert all(r[3] == 2022 and r[4] == pytest.approx((0.5025 + 0.4569 + 0.9) / 3) for r in hyd)
    assert ("GLOBAL", "PWRCOACRIXX01", "S1D1", 2022, 0.3) in out


def test_capacity_to_activity_unit_mean_and_all_null(spark, tables):
    root = tables(
        national_rows=[
            nat("CapacityToActivityUnit", "HYD_A", 31.536, year=None, line=2),
            nat("CapacityToActivityUnit", "HYD_B", 31.536, year=None, line=3),
            nat("CapacityToActivityUnit", "DSL_S", None, year=None, line=4),
        ],
        crosswalk=[cw("CRIXX", "PowerPlants", "HYD", ["HYD_A", "HYD_B"]), cw("CRIXX", "SupplyTechs", "DSL", ["DSL_S"])],
        base_rows=[base("CapacityToActivityUnit", "SUPDSLCRIXX", 1.0, year=None)],
    )
    out = dict(((r[1]), r[2]) for r in harmonize.capacity_to_activity_unit(spark, root).collect())
    assert out["PWRHYDCRIXX01"] == pytest.approx(31.536)
    assert "SUPDSLCRIXX" in out and out["SUPDSLCRIXX"] is None  # all values null: the update is null


def test_variable_cost_summed_over_modes_copied_to_both(spark, tables):
    root = tables(
        national_rows=[
            nat("VariableCost", "DSL_S", 12.1487, mode="1", line=2),
            nat("VariableCost", "DSL_S", 1.0, mode="2.0", year="2022.0", line=3),
        ],
        crosswalk=[cw("CRIXX", "SupplyTechs", "DSL", ["DSL_S"])],
    )
    out = rows(harmonize.variable_cost(spark, root))
    assert [(r[1], r[2], r[3]) for r in out] == [("SUPDSLCRIXX", 1, 2022), ("SUPDSLCRIXX", 2, 2022)]
    assert all(r[4] == pytest.approx(13.1487) for r in out)


def test_operational_life_sums_and_latest_version_wins(spark, tables):
    root = tables(
        national_rows=[
            nat("OperationalLife", "HYD_A", 40.0, year=None, line=2),
            nat("OperationalLife", "HYD_B", 40.0, year=None, line=3),
            nat("OperationalLife", "HYD_B", 30.0, year=None, line=9, at=T1),  # revised later: wins
            nat("OperationalLife", "HYD_A", 99.0, year=None, line=7),  # same stamp, later line: wins
        ],
        crosswalk=[cw("CRIXX", "PowerPlants", "HYD", ["HYD_A", "HYD_B"])],
    )
    out = rows(harmonize.operational_life(spark, root))
    assert out == [("GLOBAL", "PWRHYDCRIXX01", pytest.approx(129.0))]


def test_capital_cost_upsert_clip_and_all_null_sum(spark, tables):
    root = tables(
        national_rows=[
            nat("CapitalCost", "PP", 100.0, year="2030"),
            nat("CapitalCost", "PP", 5.0, year="2060", line=3),  # outside the horizon
            nat("CapitalCost", "SUP_X", None, year="2030", line=4),  # all null -> 0
            nat("CapitalCost", " PP", 7.0, year="2030", line=5),  # leading space: matches nothing
            nat("CapitalCost", "PP", 1.0, year=None, line=6),  # no year: dropped
        ],
        crosswalk=[cw("CRIXX", "PowerPlants", "COA", ["PP"]), cw("CRISO", "PowerPlants", "COA", ["PP"]),
                   cw("CRIXX", "SupplyTechs", "NGS", ["SUP_X"])],
        base_rows=[
            base("CapitalCost", "PWRCOACRIXX01", 1.0, year="2030", line=2),
            base("CapitalCost", "PWRGEOCRIXX01", 2.0, year="2030.0", line=3),
            base("CapitalCost", "PWRGEOCRIXX01", 3.0, year="2030", line=4),  # later line wins
            base("CapitalCost", "PWRGEOCRIXX01", 4.0, year="2019", line=5),  # clipped
        ],
    )
    out = rows(harmonize.capital_cost(spark, root))
    assert out == sorted([
        ("GLOBAL", "PWRCOACRIXX01", 2030, 100.0),
        ("GLOBAL", "PWRCOACRISO01", 2030, 100.0),
        ("GLOBAL", "PWRGEOCRIXX01", 2030, 3.0),
        ("GLOBAL", "SUPNGSCRIXX", 2030, 0.0),
    ])


def test_emission_ratio_all_species_as_co2(spark, tables):
    root = tables(
        national_rows=[
            nat("EmissionActivityRatio", "PP", 2.0, emission="CO2", mode="1"),
            nat("EmissionActivityRatio", "PP", 4.0, emission="co2", mode="1", line=3),
            nat("EmissionActivityRatio", "PP", 6.0, emission="Health", mode="2", line=4),
        ],
        crosswalk=[cw("CRIXX", "FinalTechs", "COMELC", ["PP"])],
    )
    out = rows(harmonize.emission_activity_ratio(spark, root))
    assert out == [("GLOBAL", "DEMCOMELCCRIXX02", "CO2", 1, 2022, 4.0), ("GLOBAL", "DEMCOMELCCRIXX02", "CO2", 2, 2022, 4.0)]


def test_demand_profile_and_annual_demand(spark, tables):
    root = tables(
        national_rows=[
            nat("SpecifiedAnnualDemand", None, 10.0265, fuel="COM_E"),
            nat("SpecifiedAnnualDemand", None, 5.0218, fuel="COM_E2", line=3),
        ],
        crosswalk=[cw("CRIXX", "SpecifiedDemand", "COMELC", ["COM_E", "COM_E2"]), cw("CRIXX", "SpecifiedDemand", "RESBIO", None),
                   cw("CRIXX", "SpecifiedDemand", "COMELC", ["COM_E"])],
    )
    profile = harmonize.demand_profile(spark, root)
    assert profile.count() == 2 * 29 * 8
    sums = profile.groupBy("fuel", "year").sum("value").collect()
    assert all(r[2] == pytest.approx(1.0) for r in sums)
    assert {r.fuel for r in profile.select("fuel").distinct().collect()} == {"COMELCCRIXX02", "RESBIOCRIXX"}
    demand = rows(harmonize.annual_demand(spark, root))
    assert demand == [("GLOBAL", "COMELCCRIXX02", 2022, pytest.approx(7.52415))]


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    inputs = Inputs(spark, f"{data_dir}/sf0.001")

    class Reshuffled:
        def __getattr__(self, name):
            return getattr(inputs, name).repartition(7)

        spark = inputs.spark

    a = rows(run_rule(inputs, RULES["CapacityFactor"]))
    b = rows(run_rule(Reshuffled(), RULES["CapacityFactor"]))
    assert len(a) == len(b)
    assert all(x[:4] == y[:4] and x[4] == pytest.approx(y[4]) for x, y in zip(a, b))


def test_upsert_is_idempotent(spark):
    from gridloom.operators.relational import upsert

    base = spark.createDataFrame([("A", 1, 1.0, 2), ("A", 1, 5.0, 3), ("B", None, 2.0, 2)], "k string, y int, value double, line_no long")
    upd = spark.createDataFrame([("A", 1, 9.0), ("C", 2, 3.0)], "k string, y int, value double")
    once = upsert(base, upd, ["k", "y"])
    twice = upsert(once.withColumn("line_no", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(1).cast("long")), upd, ["k", "y"])
    assert rows(once) == rows(twice) == [("A", 1, 9.0), ("B", None, 2.0), ("C", 2, 3.0)]
