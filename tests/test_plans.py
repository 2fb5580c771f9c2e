"""Plan checks: no Python UDF nodes, filters reach the scan, small dimensions are broadcast."""

import pytest

from gridloom.plans import base, harmonize, land, national, network, quality, retime, revisions, topology
from gridloom.sources.tables import Inputs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


# Plans before anything is written; a job that writes returns no more than a scan of its table.
JOBS = {
    **{table: lambda i, table=table: harmonize.harmonize(i, harmonize.RULES[table]) for table in harmonize.RULES},
    "annual_demand": lambda i: harmonize.annual_demand_from(i.national_rows, i.crosswalk),
    "demand_profile": lambda i: harmonize.demand_profile_from(i.crosswalk),
    "ingest_national_rows": lambda i: national.validate_national(i.national_rows),
    "superseded_national_rows": lambda i: national.superseded_national_rows_from(i.national_rows),
    "national_folder_changes": lambda i: revisions.national_folder_changes_from(i.model_files),
    "retime_model": retime.retime_model_from,
    "bundle_ratio_documents": lambda i: base.bundle_ratio_documents_from(i.base_rows),
    **{job.__name__: lambda i, job=job: job(i.spark, i.root) for job in (
        national.national_coverage, national.unmapped_national_names, national.crosswalk_usage, base.current_base_rows,
        base.merge_technology_set, network.fuel_supply_edges, network.thermal_plant_edges, land.crop_water_balance, land.cluster_table)},
}


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf(spark, data_dir, name):
    text = plan_text(JOBS[name](Inputs(spark, f"{data_dir}/sf0.001")))
    assert "FileScan parquet" in text
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def _scans(df):
    return [line for line in plan_text(df).split("\n") if "FileScan parquet" in line]


def test_harmonisation_pushes_filters_and_broadcasts_crosswalk(spark, data_dir):
    df = harmonize.harmonize(Inputs(spark, f"{data_dir}/sf0.001"), harmonize.RULES["CapitalCost"])
    national_scan = [s for s in _scans(df) if "national_rows" in s][0]
    base_scan = [s for s in _scans(df) if "base_rows" in s][0]
    assert "(param#" in national_scan and "= CapitalCost)" in national_scan
    assert "(table_name#" in base_scan and "= CapitalCost)" in base_scan
    # Only the columns the job uses are read.
    assert "emission" not in national_scan.split("]")[0] and "timeslice" not in national_scan.split("]")[0]
    assert "BroadcastHashJoin" in plan_text(df)


def test_national_scan_reads_only_needed_columns(spark, data_dir):
    df = national.national_year_gaps(spark, f"{data_dir}/sf0.001")
    columns = _scans(df)[0].split("[")[1].split("]")[0]
    assert sorted(c.split("#")[0] for c in columns.split(",")) == ["country", "param", "technology", "year"]


def test_graph_jobs_have_no_python_udf(spark, data_dir):
    for job in (topology.commodity_reachability, topology.network_components):
        text = plan_text(job(spark, f"{data_dir}/sf0.001"))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_join_count_does_not_grow_with_the_crosswalk(spark, tables):
    from gridloom.plans.harmonize import RULES, harmonize
    from gridloom.sources.tables import Inputs

    def joins(n_entries):
        crosswalk = [(f"CRI{i:02d}", "PowerPlants", f"C{i:02d}", [f"N{i}"]) for i in range(n_entries)]
        root = tables(crosswalk=crosswalk)
        df = harmonize(Inputs(spark, root), RULES["CapitalCost"])
        return plan_text(df).count("Join")

    assert joins(3) == joins(60)


@pytest.mark.parametrize("job", [national.current_national_rows_batch, quality.national_value_outliers, base.current_base_rows])
def test_lines_are_dealt_into_limited_partitions_before_they_are_sorted(spark, data_dir, job):
    nodes = plan_text(job(spark, f"{data_dir}/sf0.001")).split("\n")
    scan = next(i for i, node in enumerate(nodes) if "FileScan parquet" in node)
    steps = [node for node in reversed(nodes[:scan]) if "Sort" in node or "Exchange" in node]
    assert "REBALANCE" in steps[0]
    # A key whose partition was split is reduced in each part before the parts meet.
    assert "SortAggregate" in steps[2] and "Exchange hashpartitioning" in steps[3]


def test_outliers_are_found_without_a_shuffle_by_parameter(spark, data_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with values too large to be sent to every task
    try:
        text = plan_text(quality.national_value_outliers(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
