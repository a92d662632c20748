"""The nearest-value join equals pairing everything, for any bucketing."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from burnline.functions.columns import nulls_last
from burnline.operators.nearest import nearest_value_match


def brute_force(spark, probes, candidates):
    """Every distinct probe paired with every candidate; the least (distance, name, year, value)."""
    p = spark.createDataFrame([(x,) for x in probes], "x double").where("x IS NOT NULL").distinct()
    c = spark.createDataFrame(candidates, "name string, year int, k double").where("k IS NOT NULL")
    key = F.struct(
        F.abs(F.col("x") - F.col("k")).alias("d"),
        nulls_last(F.col("name")).alias("n"),
        nulls_last(F.col("year")).alias("y"),
        F.col("k"),
        F.col("name"),
        F.col("year"),
    )
    best = p.crossJoin(c).groupBy("x").agg(F.min(key).alias("m"))
    return {(r.x, r.m.d, r.m.k, r.m.name, r.m.year) for r in best.collect()}


def fast(spark, probes, candidates, buckets):
    p = spark.createDataFrame([(x,) for x in probes], "x double")
    c = spark.createDataFrame(candidates, "name string, year int, k double")
    out = nearest_value_match(p, "x", c, "k", ["name", "year"], ["name", "year"], buckets=buckets)
    return {(r.x, r.distance, r.k, r.name, r.year) for r in out.collect()}


def test_ties_duplicates_nulls_and_out_of_range(spark):
    candidates = [
        ("Beta", 2022, 3000.0),
        ("Beta", 2023, 3000.0),
        ("Alpha", 2022, 2000.0),
        ("Alpha", 2023, 2200.0),
        ("Gamma", 2022, 3200.0),
        (None, 2021, 2500.0),
        ("Delta", None, 2500.0),
        ("Eps", 2020, None),
    ]
    probes = [2800.0, 2100.0, 2500.0, 0.0, 10_000.0, 2100.0, None, 2600.0, 2400.0, -5.0]
    expected = brute_force(spark, probes, candidates)
    for buckets in (1, 2, 3, 7, 50):
        assert fast(spark, probes, candidates, buckets) == expected


def test_no_candidates_gives_no_rows(spark):
    assert fast(spark, [1.0, 2.0], [("A", 1, None)], 4) == set()


def test_hot_value_and_sparse_buckets(spark):
    rng = random.Random(7)
    candidates = [(f"c{i % 13}", 2000 + i % 5, float(rng.choice([1000, 1500, 5000, 9000]) + i % 3)) for i in range(40)]
    probes = [2500.0] * 300 + [rng.uniform(-100, 12000) for _ in range(200)]
    assert fast(spark, probes, candidates, 16) == brute_force(spark, probes, candidates)


values = st.one_of(st.none(), st.integers(-50, 50).map(float), st.floats(-60, 60, allow_nan=False).map(lambda v: round(v, 1)))


@settings(max_examples=12, deadline=None)
@given(
    probes=st.lists(values, min_size=1, max_size=40),
    candidates=st.lists(
        st.tuples(st.sampled_from(["A", "B", "C", None]), st.one_of(st.none(), st.integers(2010, 2013)), values),
        min_size=0,
        max_size=25,
    ),
    buckets=st.integers(1, 9),
)
def test_equals_brute_force(spark, probes, candidates, buckets):
    assert fast(spark, probes, candidates, buckets) == brute_force(spark, probes, candidates)


def test_plan_pairs_nothing(spark):
    p = spark.range(100).select((F.col("id") * 7.5).alias("x"))
    c = spark.range(30).select(F.lit("n").alias("name"), F.lit(1).alias("year"), (F.col("id") * 31.0).alias("k"))
    plan = nearest_value_match(p, "x", c, "k", ["name", "year"], ["name", "year"], buckets=4)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
