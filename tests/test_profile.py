"""Exact quantiles, and estimated poverty per domain."""

import math

import pytest
from pyspark.sql import functions as F

from hogarlens.operators import profile as pr
from hogarlens.plans import jobs

SHARES = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]


def test_exact_quantiles_equal_percentile(spark):
    df = spark.range(50_001).select(
        F.randn(3).alias("distinct"), F.exp(40 * F.randn(4)).alias("wide"), F.floor(F.rand(5) * 3).alias("few"),
        F.when(F.col("id") == 7, -2.5).alias("one"), F.lit(None).cast("double").alias("none")).checkpoint()
    got = pr.exact_quantiles(df, df.columns, SHARES)
    assert set(got) == {"distinct", "wide", "few", "one"}
    for c, values in got.items():
        assert values == df.agg(F.percentile(F.col(c).cast("double"), SHARES)).first()[0]


def test_exact_quantiles_with_infinite_and_huge_values(spark):
    values = [-math.inf, -1.7e308, -1.0, 0.0, 5e-324, 1.7e308, math.inf]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert pr.exact_quantiles(df, ["x"], [i / 6 for i in range(7)])["x"] == values


def test_poverty_map_covers_all_test_households(spark, sf001):
    households = spark.read.parquet(f"{sf001}/test_households.parquet")
    found = jobs.poverty_map(spark, sf001).collect()
    assert len(found) == households.select("Depto").distinct().count()
    assert sum(r["n_households"] for r in found) == households.count()
    assert all(0 < r["poverty_rate"] < 1 and 0.8 < r["scored_share"] <= 1 for r in found)


def test_estimated_rate_by_hand(spark):
    households = spark.createDataFrame([("a", 1, 2.0), ("b", 1, 6.0), ("c", 1, 8.0), ("d", 2, 1.0)],
                                       "id string, Depto int, Fex_c double")
    scored = spark.createDataFrame([("a", 1.0), ("b", 0.5), ("c", None)], "id string, p_poor double")
    domains = spark.createDataFrame([(1, "NORTE")], "Depto int, Dominio string")
    got = pr.estimated_poverty_by_domain(households, scored, domains).orderBy("Depto").collect()
    assert [tuple(r) for r in got] == [(1, "NORTE", 3, 2, 0.5, pytest.approx(5 / 8)), (2, None, 1, 0, 0.0, None)]
