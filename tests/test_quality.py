"""Delivery quality checks: mapping coverage and outlying values."""

from datetime import datetime

from gridloom.plans import quality
from gridloom.plans.sql import expected_sql
from gridloom.testing import diff, duck_rows, duckdb_over, spark_rows

T0 = datetime(2026, 1, 5)


def test_mapping_coverage_matches_sql(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = f"{data_dir}/{folder}"
        cols, got = spark_rows(quality.national_mapping_coverage(spark, root))
        expected = duck_rows(duckdb_over(root), expected_sql("national_mapping_coverage"), cols)
        assert got == expected, diff(got, expected)


def test_outliers_against_brute_force(spark, tables):
    # Made-up deliveries: 40 ordinary capacity factors, one impossible, one far off; costs with a sentinel.
    rows = [("CRI", "CapacityFactor", i + 2, T0, "CR", f"P{i}", None, None, "S1D1", None, "2030", 0.4 + 0.005 * (i % 10))
            for i in range(40)]
    rows += [("CRI", "CapacityFactor", 90, T0, "CR", "BAD", None, None, "S1D1", None, "2030", 1.7),
             ("PAN", "CapitalCost", 2, T0, "PA", "X", None, None, None, None, "2030", 999999.0),
             ("PAN", "CapitalCost", 3, T0, "PA", "Y", None, None, None, None, "2030", 100.0),
             ("PAN", "CapitalCost", 4, T0, "PA", "Z", None, None, None, None, "2030", 110.0),
             ("PAN", "CapitalCost", 5, T0, "PA", "W", None, None, None, None, "2030", 105.0),
             ("PAN", "CapitalCost", 6, T0, "PA", "V", None, None, None, None, "2030", 5000.0)]
    root = tables(national_rows=rows)
    got = {(r.technology, r.reason) for r in quality.national_value_outliers(spark, root).collect()}

    def brute(values):
        v = sorted(values)
        n = len(v)
        q1, q3 = v[max(0, -(-n // 4) - 1)], v[max(0, -(-3 * n // 4) - 1)]
        return q1, q3

    expected = set()
    for param in ("CapacityFactor", "CapitalCost"):
        vals = [(r[5], r[11]) for r in rows if r[1] == param and r[11] != 999999.0]
        q1, q3 = brute([v for _, v in vals])
        for tech, v in vals:
            if param == "CapacityFactor" and not 0 <= v <= 1:
                expected.add((tech, "outside_0_1"))
            elif q3 > q1 and (v < q1 - 3 * (q3 - q1) or v > q3 + 3 * (q3 - q1)):
                expected.add((tech, "far_outside_quartiles"))
    assert got == expected
    assert ("BAD", "outside_0_1") in got and ("V", "far_outside_quartiles") in got and not any(t == "X" for t, _ in got)
