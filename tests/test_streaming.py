"""Streaming jobs: arrival order, restarts and late lines do not change the result.

The delivered lines below are made up for the tests.
"""

from datetime import datetime, timedelta

import pytest

from gridloom.plans.harmonize import RULES, harmonize
from gridloom.plans.national import current_national_rows_from
from gridloom.sources.tables import SCHEMAS, Inputs
from gridloom.streaming import national as streaming

BASE_T = datetime(2026, 3, 1, 10, 0, 0)


def line(tech, value, at, line_no, year="2030", param="CapitalCost", country="CRI"):
    return (country, param, line_no, at, "CR", tech, None, None, None, None, year, value)


def write_delivery(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS["national_rows"]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def deliveries(spark, tmp_path):
    folder = str(tmp_path / "landing")
    first = [line("PP", 1.0, BASE_T, 2), line("PP", 2.0, BASE_T, 3, year="2031"), line("GT", 5.0, BASE_T, 4)]
    # A revision delivered later, and a late line stamped 15 days before the first delivery.
    second = [line("PP", 10.0, BASE_T + timedelta(days=3), 2), line("GT", 7.0, BASE_T - timedelta(days=15), 9),
              line("PP", 10.0, BASE_T + timedelta(days=3), 2)]
    return folder, first, second


def test_current_rows_stream_equals_batch_and_survives_restart(spark, tmp_path, deliveries):
    folder, first, second = deliveries
    state = str(tmp_path / "state")
    # Newer delivery lands first; the older one arrives afterwards.
    write_delivery(spark, folder, "b=2", second)
    streaming.run_current_national_rows(spark, folder, state, pattern="*.parquet", files_per_batch=1)
    write_delivery(spark, folder, "b=1", first)
    result = streaming.run_current_national_rows(spark, folder, state, pattern="*.parquet", files_per_batch=1)
    # Rerunning with nothing new changes nothing.
    again = streaming.run_current_national_rows(spark, folder, state, pattern="*.parquet", files_per_batch=1)
    everything = spark.createDataFrame(first + second, SCHEMAS["national_rows"])
    expected = sorted_rows(current_national_rows_from(everything))
    assert sorted_rows(result) == expected == sorted_rows(again)
    gt = [r for r in expected if r[2] == "GT"]
    assert gt[0][-1] == 5.0  # the late line with an older stamp does not win


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_deliveries_per_day_counts_late_lines_in_their_own_day(spark, tmp_path, deliveries, zone):
    folder, first, second = deliveries
    write_delivery(spark, folder, "b=1", first)
    write_delivery(spark, folder, "b=2", second)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        out = streaming.run_national_deliveries_per_day(spark, folder, str(tmp_path / "days"), files_per_batch=1)
        got = {(r.country, r.day.isoformat()): (r.lines, r.distinct_params) for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {
        ("CRI", "2026-03-01"): (3, 1),
        ("CRI", "2026-03-04"): (2, 1),
        ("CRI", "2026-02-14"): (1, 1),
    }


def test_incremental_capital_cost_equals_batch(spark, tmp_path, tables, deliveries):
    folder, first, second = deliveries
    crosswalk = [("CRIXX", "PowerPlants", "COA", ["PP"]), ("CRIXX", "PowerPlants", "NGS", ["GT", "PP"])]
    base = [("CapitalCost", 2, "GLOBAL", "PWRHYDCRIXX01", None, None, None, None, "2030", 3.0),
            ("CapitalCost", 3, "GLOBAL", "PWRCOACRIXX01", None, None, None, None, "2030", 8.0)]
    root = tables(national_rows=first + second, crosswalk=crosswalk, base_rows=base)
    inp = Inputs(spark, root)
    write_delivery(spark, folder, "b=1", second)
    write_delivery(spark, folder, "b=2", first)
    streamed = streaming.run_incremental_capital_cost(
        spark, folder, inp.crosswalk, inp.base_rows, str(tmp_path / "cost"), files_per_batch=1)
    assert sorted_rows(streamed) == sorted_rows(harmonize(inp, RULES["CapitalCost"]))


def test_partitioned_state_keeps_untouched_partitions(spark, tmp_path):
    from pyspark.sql import types as T

    from gridloom.streaming.state import PartitionedVersions

    schema = T.StructType([T.StructField("country", T.StringType()), T.StructField("param", T.StringType()),
                           T.StructField("value", T.DoubleType())])
    table = PartitionedVersions(spark, str(tmp_path / "t"), schema, ["country", "param"])
    # Made-up partition values, one with characters that need escaping in folder names and one null.
    first = [("AAA", "Cost", 1.0), ("B/B=", "Cost", 2.0), (None, "Cost", 3.0)]
    table.write(spark.createDataFrame(first, schema), 0)
    table.write(spark.createDataFrame([("AAA", "Cost", 10.0)], schema), 1)
    got = sorted((tuple(r) for r in table.read().collect()), key=str)
    assert got == sorted([("AAA", "Cost", 10.0), ("B/B=", "Cost", 2.0), (None, "Cost", 3.0)], key=str)
    assert sorted(tuple(r) for r in table.read(only=[("B/B=", "Cost")]).collect()) == [("B/B=", "Cost", 2.0)]
    assert [tuple(r) for r in table.read(only=[(None, "Cost")]).collect()] == [(None, "Cost", 3.0)]
    assert sorted(tuple(r) for r in table.read(before=1, only=[("AAA", "Cost")]).collect()) == [("AAA", "Cost", 1.0)]


def test_streams_read_every_part_file_in_any_order(spark, data_dir, tmp_path):
    """Three part files, newest stamps first, one file for each batch: the results are those of the single file."""
    root = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{root}/national_rows.parquet")
    rows.repartitionByRange(3, rows["submitted_at"].desc()).write.parquet(str(tmp_path / "national_rows.parquet"))
    folder = str(tmp_path / "national_rows.parquet")
    days = streaming.run_national_deliveries_per_day(spark, folder, str(tmp_path / "days"), files_per_batch=1)
    assert days.selectExpr("sum(lines)").first()[0] == rows.count()
    assert days.exceptAll(streaming.national_deliveries_per_day(spark, root)).isEmpty()
    current = streaming.run_current_national_rows(spark, folder, str(tmp_path / "current"), files_per_batch=1)
    assert current.exceptAll(streaming.current_national_rows(spark, root)).isEmpty()
    assert current.count() == streaming.current_national_rows(spark, root).count()
