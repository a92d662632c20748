"""Local-day arithmetic and keyed upserts into the stored daily table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from burnline.functions.dates import check_range, day_bounds, local_date, lookback_window
from burnline.operators.upsert import (
    create_daily_table,
    daily_table_exists,
    merge_upsert,
    ntz_literal,
    read_daily_table,
    upsert_daily_table,
)
from burnline.schemas import DAILY_ACTIVITY, DAILY_COLUMNS


def test_day_bounds_across_daylight_saving(spark):
    df = spark.createDataFrame([(dt.date(2024, 9, 20),), (dt.date(2024, 10, 27),), (dt.date(2025, 3, 30),)], "d date")
    start, end = day_bounds(F.col("d"))
    got = {r.d: (r.s, r.e) for r in df.select("d", start.alias("s"), end.alias("e")).collect()}
    assert got == {
        dt.date(2024, 9, 20): (1726783200000, 1726869600000),
        dt.date(2024, 10, 27): (1729980000000, 1730070000000),
        dt.date(2025, 3, 30): (1743289200000, 1743372000000),
    }


def test_local_midnight_belongs_to_the_new_day(spark):
    rows = [(dt.datetime(2024, 9, 19, 22, 0, 0),), (dt.datetime(2024, 9, 19, 21, 59, 59),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = [r.d for r in df.select(local_date(F.col("ts")).alias("d")).collect()]
    assert got == [dt.date(2024, 9, 20), dt.date(2024, 9, 19)]


def test_lookback_and_range_rules():
    assert lookback_window(dt.date(2024, 3, 1), 3) == (dt.date(2024, 2, 27), dt.date(2024, 2, 29))
    assert check_range(dt.date(2024, 1, 1), dt.date(2024, 1, 1)) == (dt.date(2024, 1, 1), dt.date(2024, 1, 1))
    with pytest.raises(ValueError):
        check_range(dt.date(2024, 1, 2), dt.date(2024, 1, 1))
    with pytest.raises(ValueError):
        check_range(dt.date(2024, 1, 2), None)


OLD = dt.datetime(2024, 1, 10, 5, 0)
NOW = dt.datetime(2024, 2, 1, 5, 0)


def stored(spark):
    rows = [
        (1, dt.date(2024, 1, 1), "A", 2000.0, 1, 1.0, 1, OLD),
        (1, dt.date(2024, 1, 2), "A", 2100.0, 1, 1.0, 1, OLD),
        (1, dt.date(2024, 1, 2), "A", 2100.0, 1, 1.0, 1, OLD),  # a repeated row: both are updated
        (1, dt.date(2024, 1, 3), "A", 2200.0, 1, 1.0, 1, OLD),
    ]
    return spark.createDataFrame(rows, DAILY_ACTIVITY)


def batch(spark):
    rows = [
        (1, dt.date(2024, 1, 2), "A", 2500.0, 2, 2.0, 2),
        (1, dt.date(2024, 1, 3), "A", None, None, None, None),
        (1, dt.date(2024, 1, 4), "A", 2300.0, 3, 3.0, 3),
        (1, dt.date(2024, 1, 2), "B", 1800.0, 4, 4.0, 4),
    ]
    return spark.createDataFrame(
        rows,
        "user_id bigint, activity_date date, source_family string, calories_burned_kcal double, "
        "steps bigint, distance_meters double, active_zone_minutes bigint",
    ).withColumn("ingested_at", ntz_literal(NOW))


def as_set(df):
    return sorted(tuple(r) for r in df.select(*DAILY_COLUMNS).collect())


def test_merge_updates_inserts_and_keeps(spark):
    merged = merge_upsert(stored(spark), batch(spark), F.col("_b_ingested_at"))
    got = {(r.activity_date.day, r.source_family, r.calories_burned_kcal, r.ingested_at, r._action) for r in merged.collect()}
    assert got == {
        (1, "A", 2000.0, OLD, "unchanged"),
        (2, "A", 2500.0, NOW, "updated"),
        (3, "A", None, NOW, "updated"),
        (4, "A", 2300.0, NOW, "inserted"),
        (2, "B", 1800.0, NOW, "inserted"),
    }
    assert merged.count() == 6


def test_stored_upsert_counts_and_replays(spark, scratch_dir):
    path = str(scratch_dir / "daily")
    assert create_daily_table(spark, path, stored(spark))
    assert not create_daily_table(spark, path, stored(spark))
    assert upsert_daily_table(spark, path, batch(spark), F.col("_b_ingested_at")) == 5
    first = as_set(read_daily_table(spark, path))
    upsert_daily_table(spark, path, batch(spark), F.col("_b_ingested_at"))
    assert as_set(read_daily_table(spark, path)) == first
    empty = batch(spark).where("false")
    assert upsert_daily_table(spark, path, empty, F.col("_b_ingested_at")) == 0
    assert as_set(read_daily_table(spark, path)) == first


def test_null_key_fails_and_writes_nothing(spark, scratch_dir):
    path = str(scratch_dir / "daily")
    bad = stored(spark).withColumn("source_family", F.when(F.col("activity_date") == "2024-01-03", None).otherwise(F.col("source_family")))
    with pytest.raises(Exception, match="NULL key"):
        create_daily_table(spark, path, bad)
    assert not daily_table_exists(spark, path)
