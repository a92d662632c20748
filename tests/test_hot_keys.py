"""A user-day that holds most stored rows is split over several tasks in every join on it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from burnline.operators.upsert import merge_upsert
from burnline.plans import activity, loads
from burnline.schemas import DAILY_COLUMNS, DAILY_KEY
from burnline.sources.tables import staged

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture()
def split_early(spark):
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in SETTINGS:
        spark.conf.unset(key)


@pytest.fixture()
def daily(spark, split_early):
    """Three rows in four belong to one user-day."""
    n = F.col("id")
    rows = spark.range(0, 200_000, 1, 8).select(
        F.when(n % 4 > 0, F.lit(0)).otherwise(n).alias("user_id"),
        F.lit(dt.date(2025, 1, 1)).alias("activity_date"),
        F.lit("band").alias("source_family"),
        (F.rand(1) * 4000).alias("calories_burned_kcal"),
        n.alias("steps"),
        F.rand(2).alias("distance_meters"),
        n.alias("active_zone_minutes"),
        F.lit("2025-01-02").cast("timestamp_ntz").alias("ingested_at"),
    )
    return staged(rows.select(*DAILY_COLUMNS), "hot-days")


def is_split(df) -> bool:
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_fact_join_is_split(spark, daily):
    best = daily.groupBy("user_id", "activity_date").agg(
        F.lit("Alpha").alias("closest_country_name"),
        F.lit(2020).alias("closest_year"),
        F.lit(2000.0).alias("closest_kcal_per_capita_per_day"),
        F.min("calories_burned_kcal").alias("kcal_diff"),
    )
    baseline = spark.createDataFrame([(2020, 2500.0)], "baseline_year int, world_avg_kcal_per_capita_per_day double")
    assert is_split(activity.personal_vs_world(daily, None, baseline, best=staged(best, "hot-best")))


def test_upsert_join_is_split(daily):
    batch = staged(daily.dropDuplicates(DAILY_KEY), "hot-batch")
    assert is_split(merge_upsert(daily, batch, F.col("_b_ingested_at")))


def test_reconciliation_join_is_split(daily):
    totals = staged(daily.dropDuplicates(DAILY_KEY).drop("ingested_at"), "hot-totals")
    assert is_split(loads.rollup_reconciliation(totals, daily))
