"""Land and water edges against a plain-Python computation of the same formulas."""

import decimal

import pytest

from gridloom.functions.rounding import round_sig
from gridloom.plans import land

CTX = decimal.Context(prec=2, rounding=decimal.ROUND_HALF_EVEN)


def R(x):
    return float(CTX.create_decimal(repr(x)))


@pytest.mark.parametrize("x,expected", [(0.125, 0.12), (0.135, 0.14), (1250.0, 1200.0), (99.5, 100.0), (6.65, 6.6),
                                        (0.0, 0.0), (-0.125, -0.12), (1e-5, 1e-5), (0.0000996, 0.0001)])
def test_round_sig_cases(spark, x, expected):
    got = spark.createDataFrame([(x,)], "x double").select(round_sig("x").alias("r")).first().r
    assert got == expected


def test_round_sig_matches_decimal_on_many_values(spark):
    import random

    rnd = random.Random(11)
    values = [round(rnd.uniform(-50, 50), rnd.randint(1, 5)) for _ in range(3000)]
    values += [rnd.random() * 10 ** rnd.randint(-9, 9) for _ in range(3000)]
    got = spark.createDataFrame([(v,) for v in values], "x double").select("x", round_sig("x").alias("r")).collect()
    assert all(r.r == R(r.x) for r in got)


def test_crop_water_balance_worked_example(spark, tables):
    # Made-up cluster sheets for one region with one irrigated crop label.
    label = "MZE Irrigated High"
    sheets = [
        ("QRZ", "yield", 1, None, None, None, None, None, None, None, None, None, None, [(label, 4.0)]),
        ("QRZ", "precipitation", 1, None, None, None, None, None, None, None, None, None, 1.234, [(label, None)]),
        ("QRZ", "evapotranspiration", 1, None, None, None, None, None, None, None, None, None, None, [(label, 0.789)]),
        ("QRZ", "deficit", 1, None, None, None, None, None, None, None, None, None, None, [(label, 0.256)]),
    ]
    settings = [("groundwater_share", None, 0.051), ("crop_factor", "MZE", 1.0)]
    root = tables(cluster_sheets=sheets, land_settings=settings)
    out = land.crop_water_balance(spark, root).filter("year = 2022").collect()
    got = {(r.direction, r.fuel): r.value for r in out}
    assert got == {("IAR", "WTRPRCQRZ"): 1.2, ("IAR", "AGRWATQRZ"): 0.26, ("OAR", "WTREVTQRZ"): 0.79,
                   ("OAR", "WTRGRCQRZ"): 0.034, ("OAR", "WTRSURQRZ"): 0.64}
    assert {r.technology for r in out} == {"LNDAGRQRZC01"}


def test_land_edges_match_python_on_sample(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    table = land.cluster_table(spark, root).collect()
    modes = {r.item: r.mode for r in land.operating_modes(spark, root).collect()}
    from gridloom.sources.tables import Inputs

    inp = Inputs(spark, root)
    settings = inp.land_settings.collect()
    factors = {s.key: s.value for s in settings if s.kind == "crop_factor"}
    share = [s.value for s in settings if s.kind == "groundwater_share"][0]

    def combo(label):
        w = label.split(" ")
        return " ".join(w[:-2]) + w[-1][0] + w[-2][0], " ".join(w[:-2]), w[-2]

    expected_yield, expected_water = set(), set()
    for r in table:
        code, crop, irrigation = combo(r.label)
        tech = f"LNDAGR{r.region}C{r.cluster_id:02d}"
        m = modes[code]
        expected_yield.add(("IAR", tech, f"L{code}TOT", m, 1.0))
        if r.label[:3] in factors:
            expected_yield.add(("OAR", tech, f"CRP{crop}", m, R(r["yield"] * factors[r.label[:3]])))
        P = R(r.precipitation) if r.precipitation is not None else None
        I = None if r.deficit is None else (0.0 if irrigation == "Rain-fed" else R(r.deficit))
        if I is not None and I < 0.0001:
            I = 0.0
        E = R(r.evapotranspiration) if r.evapotranspiration is not None else None
        for d, f, v in (("IAR", "WTRPRC", P), ("IAR", "AGRWAT", I), ("OAR", "WTREVT", E)):
            if v is not None:
                expected_water.add((d, tech, f + r.region, m, v))
        if None not in (P, I, E):
            expected_water.add(("OAR", tech, "WTRGRC" + r.region, m, R((P + I - E) * share)))
            expected_water.add(("OAR", tech, "WTRSUR" + r.region, m, R((P + I - E) * (1 - share))))

    def got(df):
        return {(r.direction, r.technology, r.fuel, r.mode_of_operation, r.value) for r in df.filter("year = 2030").collect()}

    assert got(land.crop_yield_edges(spark, root)) == expected_yield
    assert got(land.crop_water_balance(spark, root)) == expected_water


def test_cluster_code_padding_and_crop_split(spark, tables):
    sheets = [("R", "yield", i, None, None, None, None, None, None, None, None, None, None, [("SUG CANE Rain-fed Low", 1.0)])
              for i in (7, 123)]
    root = tables(cluster_sheets=sheets)
    codes = {r.cluster_id: r.technology for r in land.cluster_codes(spark, root).collect()}
    assert codes == {7: "LNDAGRRC07", 123: "LNDAGRRC123"}
    combo = land.crop_combinations(spark, root).first()
    assert (combo.crop, combo.irrigation, combo.intensity, combo.combo) == ("SUG CANE", "Rain-fed", "Low", "SUG CANELR")


def test_retirement_schedule_worked_example(spark, tables):
    root = tables(land_settings=[("retirement_years", None, 10.0), ("residual_capacity", "MZER", 50.0)])
    got = [(r.year, r.value) for r in land.land_retirement_schedule(spark, root).orderBy("year").collect()]
    assert got == [(2022 + i, pytest.approx(50.0 - 5 * i)) for i in range(10)]


def test_crop_water_balance_closes_up_to_rounding(spark, data_dir):
    out = land.crop_water_balance(spark, f"{data_dir}/sf0.01").filter("year = 2022").collect()
    per = {}
    for r in out:
        per.setdefault((r.technology, r.mode_of_operation), {})[r.fuel[:6]] = r.value
    checked = 0
    for flows in per.values():
        if {"WTRPRC", "AGRWAT", "WTREVT", "WTRGRC", "WTRSUR"} <= set(flows):
            excess = flows["WTRPRC"] + flows["AGRWAT"] - flows["WTREVT"]
            # Each output is rounded to two significant digits of its own size.
            tolerance = 0.05 * (abs(flows["WTRGRC"]) + abs(flows["WTRSUR"])) + 1e-9
            assert abs(flows["WTRGRC"] + flows["WTRSUR"] - excess) <= tolerance
            checked += 1
    assert checked > 100
