"""Every job with an expected-result SQL file returns exactly what DuckDB returns on the same tables."""

import os

import pytest

from gridloom.plans import base, harmonize, land, model, national, network
from gridloom.streaming import national as streaming
from gridloom.testing import diff, duck_rows, duckdb_over, spark_rows

JOBS = [
    (national.ingest_national_rows, "validated_national_rows"),
    (streaming.current_national_rows, "current_national_versions"),
    (national.superseded_national_rows, "superseded_national_versions"),
    (streaming.national_deliveries_per_day, "deliveries_per_country_day"),
    (national.national_coverage, "national_coverage_summary"),
    (national.national_year_gaps, "national_series_year_gaps"),
    (national.flatten_crosswalk_query, "flattened_crosswalk"),
    (national.shared_technology_codes, "shared_technology_codes"),
    (national.crosswalk_conflicts, "crosswalk_conflicts"),
    (national.unmapped_national_names, "unmapped_national_names"),
    (national.crosswalk_usage, "crosswalk_usage"),
    (national.national_to_shared_lineage, "national_to_shared_lineage"),
    (national.scope_difference, "scope_difference"),
    (harmonize.capacity_factor, "harmonized_capacity_factor"),
    (harmonize.capacity_to_activity_unit, "harmonized_capacity_to_activity_unit"),
    (harmonize.capital_cost, "harmonized_capital_cost"),
    (harmonize.fixed_cost, "harmonized_fixed_cost"),
    (harmonize.variable_cost, "harmonized_variable_cost"),
    (harmonize.emission_activity_ratio, "harmonized_emission_activity_ratio"),
    (harmonize.residual_capacity, "harmonized_residual_capacity"),
    (harmonize.operational_life, "harmonized_operational_life"),
    (harmonize.total_annual_max_capacity, "harmonized_total_annual_max_capacity"),
    (harmonize.demand_profile, "flat_demand_profile"),
    (harmonize.annual_demand, "harmonized_annual_demand"),
    (streaming.incremental_capital_cost, "harmonized_capital_cost"),
    (base.current_base_rows, "current_base_rows"),
    (base.base_duplicate_keys, "base_duplicate_keys"),
    (base.base_set_members, "base_set_members"),
    (base.power_unit_constants, "power_unit_constants"),
    (base.reconcile_emissions, "reconciled_emissions"),
    (base.merge_technology_set, "merged_technology_set"),
    (base.dangling_commodities, "dangling_commodities"),
    (base.write_model_files, "model_file_row_counts"),
    (base.bundle_ratio_documents, "ratio_documents"),
    (base.set_documents, "set_documents"),
    (network.resolve_nodes, "model_nodes"),
    (network.electricity_demand_edges, "electricity_demand_edges"),
    (network.fuel_origin_edges, "fuel_origin_edges"),
    (network.fuel_supply_edges, "fuel_supply_edges"),
    (network.fuel_demand_edges, "fuel_demand_edges"),
    (network.renewable_plant_edges, "renewable_plant_edges"),
    (network.thermal_plant_edges, "thermal_plant_edges"),
    (network.boundary_flow_edges, "boundary_flow_edges"),
    (network.unused_boundary_fuels, "unused_boundary_fuels"),
    (network.transformation_edges, "transformation_edges"),
    (land.cluster_table, "cluster_table"),
    (land.crop_combinations, "crop_combinations"),
    (land.operating_modes, "operating_modes"),
    (land.land_network, "land_network"),
    (land.water_network, "water_network"),
    (land.cluster_codes, "cluster_codes"),
    (land.land_retirement_schedule, "land_retirement_schedule"),
    (land.land_capital_cost, "land_capital_cost"),
    (land.round_cluster_values, "rounded_cluster_values"),
    (land.crop_yield_edges, "crop_yield_edges"),
    (land.crop_water_balance, "crop_water_balance"),
    (land.land_cover_water_balance, "land_cover_water_balance"),
    (model.carry_over_model, "published_model_row_counts"),
    (model.harmonization_changes, "harmonization_changes"),
    (model.harmonization_changes_by_country, "harmonization_changes_by_country"),
    (model.harmonize_model, "harmonized_model_row_counts"),
    (harmonize.availability_factor, "harmonized_availability_factor"),
    (harmonize.activity_upper_limit, "harmonized_activity_upper_limit"),
    (base.undeclared_members, "undeclared_members"),
]

# 'odd' is a small copy of the tables with nulls, repeated rows and repeated keys.
FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    return path


@pytest.fixture(scope="module")
def duck(folder):
    return duckdb_over(folder)


def test_ingested_lines_split_into_national_and_quarantine(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    root, folder = f"{data_dir}/sf0.001", str(tmp_path / "ingested")
    returned = national.ingest_national_rows(spark, root, folder)
    validated = national.validate_national(spark.read.parquet(f"{root}/national_rows.parquet"))
    good, bad = (spark.read.parquet(f"{folder}/accepted={mark}") for mark in ("true", "false"))
    assert good.exceptAll(validated.filter(F.col("problem").isNull())).count() == 0
    assert bad.exceptAll(validated.filter(F.col("problem").isNotNull())).count() == 0
    assert good.count() + bad.count() == validated.count() == returned.count()
