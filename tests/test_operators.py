"""Small relational operators on rows built here (made up for the tests)."""

import random

import pytest

from gridloom.operators.ordering import number_rows
from gridloom.operators.relational import latest, members, model_timeslices, timeslice_labels, with_latest
from gridloom.sources.model_files import read_national_folders


def test_timeslices_are_season_major(spark):
    seasons = spark.createDataFrame([("S1", 0), ("S2", 1)], "label string, ord long")
    dayparts = spark.createDataFrame([(f"D{i}", i - 1) for i in range(1, 5)], "label string, ord long")
    got = [r.timeslice for r in timeslice_labels(seasons, dayparts).orderBy("ord").collect()]
    assert got == ["S1D1", "S1D2", "S1D3", "S1D4", "S2D1", "S2D2", "S2D3", "S2D4"]


def test_timeslices_come_from_one_setting(spark):
    assert model_timeslices(spark)[:2] == ("S1D1", "S1D2")
    spark.conf.set("spark.gridloom.timeslices", "DRY, WET")
    try:
        assert model_timeslices(spark) == ("DRY", "WET")
    finally:
        spark.conf.unset("spark.gridloom.timeslices")


def test_latest_is_order_independent_and_keeps_null_keys(spark):
    rows = [("A", None, 1, 10.0), ("A", None, 3, 30.0), ("A", None, 3, None), ("B", "x", 2, 5.0)]
    a = latest(spark.createDataFrame(rows, "k string, n string, line long, v double"), ["k", "n"], ["line"], ["v"])
    b = latest(spark.createDataFrame(list(reversed(rows)), "k string, n string, line long, v double").repartition(3),
               ["k", "n"], ["line"], ["v"])
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str) == [("A", None, 3, 30.0), ("B", "x", 2, 5.0)]


@pytest.mark.parametrize("share", [0.2, 0.001])
def test_every_row_meets_the_latest_of_its_key(spark, share):
    rng = random.Random(7)
    rows = [(rng.choice(["hot"] * 6 + ["a", "b", None]), rng.choice([None, "hot", "a"]), rng.randrange(20), rng.choice([None, 1.0, 2.0])) for _ in range(900)]
    best = {}
    for k, n, line, v in rows:
        best[k, n] = max(best.get((k, n), (-1, -1)), (line, -1 if v is None else v))
    got = with_latest(spark.createDataFrame(rows, "k string, n string, line long, v double"), ["k", "n"], ["line"], ["v"], share)
    assert got.columns == ["k", "n", "line", "v", "latest"]
    found = got.collect()
    assert sorted(((r.k, r.n, r.line, r.v) for r in found), key=str) == sorted(rows, key=str)
    assert all((r.latest.line, -1 if r.latest.v is None else r.latest.v) == best[r.k, r.n] for r in found)


def test_row_numbers_are_gapless_and_nothing_is_cached(spark):
    rows = [("hot" if i % 3 else f"k{i % 5}", i * 7 % 101) for i in range(400)] + [(None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = number_rows(df, ["k"], ["v"], start=1).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.k, []).append((r.position, r.v))
    for group in groups.values():
        group.sort()
        assert [p for p, _ in group] == list(range(1, len(group) + 1))
        assert [v for _, v in group] == sorted(v for _, v in group)
    assert len(got) == len(rows) and spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_read_national_folders_takes_country_from_folder(spark, tmp_path):
    for node, body in (("CRIXX", "REGION,TECHNOLOGY,YEAR,VALUE\nCR,PP,2031.0,4\n"), ("PANXX", "REGION,TECHNOLOGY,YEAR,VALUE\n")):
        (tmp_path / node).mkdir()
        (tmp_path / node / "CapitalCost.csv").write_text(body)
    got = [tuple(r) for r in read_national_folders(spark, str(tmp_path), "CapitalCost").collect()]
    assert got == [("CRI", "CR", "PP", 2031, 4.0)]


def test_members_strip_all_white_space(spark):
    rows = [("TECHNOLOGY", "\tPWRCOA \n", 3), ("TECHNOLOGY", "PWRCOA", 2), ("TECHNOLOGY", "   ", 4), ("TECHNOLOGY", "pwrcoa", 5)]
    got = sorted(tuple(r) for r in members(spark.createDataFrame(rows, "set_name string, value string, line_no long")).collect())
    assert got == [("TECHNOLOGY", "PWRCOA", 2), ("TECHNOLOGY", "pwrcoa", 5)]
