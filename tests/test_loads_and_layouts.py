"""Acceptance of odd bodies and lines, tables stored as folders, standing tables, published facts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from burnline.functions.payloads import with_parsed
from burnline.plans import activity, jobs, quality
from burnline.sources.csv_chunks import supply_csv_rejects, supply_csv_rows
from burnline.sources.standing import read_standing, replace_table


@pytest.mark.parametrize(
    ("body", "reason"),
    [
        ('{"bucket":[]} garbage', "invalid_json"),
        ('{"bucket":[]}{"bucket":[]}', "invalid_json"),
        ('{"bucket":[]}}', "invalid_json"),
        ("", "invalid_json"),
        ('{"a":[{"mapVal":[{"value":{"fpVal": "1.5"}}]}]}', "mistyped_value"),
        ('{"a":{"intVal": 1.5}}', "mistyped_value"),
        ('{"a":{"intVal": 12 }, "b":{"fpVal": null}}', None),
        ('{"a":"a text with \\"fpVal\\": \\"x\\""}', None),
        ("[]", None),
        ("null", None),
        ("5", None),
        ('{"bucket":{}}', None),
        ('{"bucket":[],"bucket":[]}', None),
        ('{"a":{"b":1,"b":[{"c":1,"c":2}]}}', None),
        ('{"a":1,"a":2} x', "invalid_json"),
        ('{"a":1,"a":2}] [', "invalid_json"),
        ('{"a":1,"a":2}} x', "invalid_json"),
        ('{"a":1,"a":2},{}', "invalid_json"),
        ('{"a":1,"a":2},"b":{}', "invalid_json"),
        ('{"a":1,"a":2', "invalid_json"),
        ("{'a':1,'a':2}", "invalid_json"),
        ('{"a":"it\'s \\"so\\"","a":2}', None),
        ('{"a":"two\nlines","a":2}', "invalid_json"),
        ('{"a":1,"a":{"fpVal":"1"}}', "mistyped_value"),
    ],
)
def test_bodies_are_judged_whole(spark, body, reason):
    # Bodies made up for the test.
    row = with_parsed(spark.createDataFrame([(body,)], "payload string")).select("reject_reason").first()
    assert row[0] == reason


def test_every_csv_line_lands_in_one_output(spark):
    good = "1,'004,A,2901,'S,I,664,E,2020,2020,kcal,1.5,A,"
    lines = ["header", good, "", "  ", good.replace("1,", "12345678901234567890,", 1), "1,2"]
    df = spark.createDataFrame([("fbs_chunk_1.csv", i, x) for i, x in enumerate(lines, 1)], "file_name string, line_no long, line string")
    assert supply_csv_rows(df).count() == 1
    assert [r.line_no for r in supply_csv_rejects(df).orderBy("line_no").collect()] == [3, 4, 5, 6]


@pytest.mark.parametrize(("table", "job"), [("activity_responses", jobs.stream_upsert), ("activity_points", jobs.stream_points_rollup)])
def test_streams_read_tables_of_many_files(spark, data_dir, scratch_dir, table, job):
    source = str(data_dir / "sf0.001")
    for name in {table, "daily_activity"}:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    one, many = job(spark, source), job(spark, str(scratch_dir))
    assert one.count() == many.count() > 0
    rounded = lambda df: df.select(*[F.round(c, 6).alias(c) if t == "double" else c for c, t in df.dtypes])
    assert rounded(one).exceptAll(rounded(many)).count() == 0


def test_a_point_dated_ahead_removes_no_other_day(spark, scratch_dir):
    day = dt.datetime(2025, 1, 10, 12)
    rows = [(1, "f", "calories", t, 10.0, r) for t, r in [(dt.datetime(2035, 1, 1), day), (day, day)]]
    schema = "user_id long, source_family string, data_type string, ts timestamp_ntz, value double, received_at timestamp_ntz"
    from burnline.streaming.points import read_rollup_table, start_points_rollup

    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/points")
        start_points_rollup(spark, f"{scratch_dir}/points", f"{scratch_dir}/t", f"{scratch_dir}/c").awaitTermination()
    assert read_rollup_table(spark, f"{scratch_dir}/t").count() == 2


def test_loads_build_on_a_standing_table(spark, data_dir, scratch_dir):
    base, table = str(data_dir / "odd"), f"{scratch_dir}/daily"
    first = jobs.points_refresh_upsert(spark, base, table_path=table).count()
    assert jobs.points_refresh_upsert(spark, base, table_path=table).count() == first
    later = jobs.lookback_refresh(spark, base, table_path=table)
    assert later.where(F.col("ingested_at") == F.lit(jobs.AS_OF_NOW)).count() > 0


def test_a_failed_replacement_keeps_the_old_rows(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    replace_table(spark.range(10), path)
    with pytest.raises(Exception, match="broken"):
        replace_table(spark.range(5).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), path)
    assert read_standing(spark, path, spark.range(0).schema).count() == 10


def test_classes_shares_and_ranges(spark):
    rows = [(1, dt.date(2025, 1, 6), c) for c in (None, 1000.0, 2100.0, 2600.0)]
    daily = spark.createDataFrame(rows, "user_id long, activity_date date, calories_burned_kcal double")
    baseline = spark.createDataFrame([(2020, 2000.0)], "baseline_year int, world_avg_kcal_per_capita_per_day double")
    days = activity.classified_days(daily, baseline)
    share = {r.world_sustainability_class: (r.day_count, r.share) for r in activity.class_share(days).collect()}
    assert share == {k: (1, 0.25) for k in ("unknown", "within_world_avg", "above_world_avg", "globally_unsustainable")}
    assert {(r.day_of_week, r.day_count) for r in activity.weekday_class_breakdown(days).collect()} == {("Mon", 1)}
    assert quality.check_class_accepted(days).count() == 0
    assert quality.check_class_accepted(days.withColumn("world_sustainability_class", F.lit("odd"))).first().row_count == 4
    world = lambda top: spark.createDataFrame([(2000.0,), (top,)], "kcal_per_capita_per_day double")
    assert quality.check_range_exceeds(days, world(3000.0)).count() == 0
    assert quality.check_range_exceeds(days, world(4000.0)).first().personal_range_kcal == 1600.0


def test_facts_are_written_and_replaced(spark, data_dir, scratch_dir):
    base, path = str(data_dir / "sf0.001"), f"{scratch_dir}/fact"
    for _ in range(2):
        fact = jobs.personal_vs_world(spark, base, min_count=1, table_path=path)
        assert fact.count() == read_standing(spark, path, fact.schema).count() == jobs.staged_activity(spark, base).count()
