"""Approximate summaries stay within their stated error of the exact answer."""

import math

import pytest

from pyspark.sql import functions as F

from gridloom.plans.national import distinct_names_estimate, national_value_quantiles


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_rank_within_one_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {(r.country, r.param): r for r in national_value_quantiles(spark, root).collect()}
    nat = spark.read.parquet(f"{root}/national_rows.parquet").filter(F.col("value").isNotNull())
    groups = {}
    for r in nat.select("country", "param", "value").collect():
        groups.setdefault((r.country, r.param), []).append(r.value)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (key, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimate_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    nat = spark.read.parquet(f"{root}/national_rows.parquet").filter(F.col("technology").isNotNull())
    exact = {r.country: (r.d, r.n) for r in nat.groupBy("country").agg(
        F.countDistinct("technology").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    got = {r.country: (r.estimate, r.lines) for r in distinct_names_estimate(spark, root).collect()}
    assert set(got) == set(exact)
    for c, (d, n) in exact.items():
        est, lines = got[c]
        assert lines == n and est >= 1 and abs(est - d) <= round(0.05 * d)
