"""Streaming loads: results independent of arrival order, batching and restarts.

Responses and points are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from burnline.operators.upsert import create_daily_table, merge_upsert, read_daily_table
from burnline.plans import loads
from burnline.schemas import ACTIVITY_POINTS, ACTIVITY_RESPONSES, DAILY_ACTIVITY, DAILY_COLUMNS
from burnline.streaming.points import read_rollup_table, start_points_rollup
from burnline.streaming.responses import start_response_upsert

D1, D2, D3 = dt.date(2025, 1, 5), dt.date(2025, 1, 6), dt.date(2025, 2, 1)


def body(cal):
    return json.dumps({"bucket": [{"dataset": [{"dataSourceId": "x.calories", "point": [{"value": [{"fpVal": cal}]}]}]}]})


RESPONSES = [
    (1, D1, "band", dt.datetime(2025, 1, 6, 5), body(2000.0)),
    (1, D1, "band", dt.datetime(2025, 1, 7, 5), body(2100.0)),
    (1, D1, "band", dt.datetime(2025, 3, 1, 5), body(2600.0)),  # a late correction
    (1, D2, "band", dt.datetime(2025, 1, 7, 5), body(1900.0)),
    (1, D2, "band", dt.datetime(2025, 1, 7, 5), body(1950.0)),  # same fetch time, greater body wins
    (1, D3, "band", dt.datetime(2025, 2, 2, 5), '{"bucket": [{'),  # invalid: never applied
    (2, D3, "ring", dt.datetime(2025, 2, 2, 5), body(3000.0)),
    (3, D1, "band", dt.datetime(2025, 1, 6, 5), body(1000.0)),
]
STORED = [
    (1, D1, "band", 1500.0, None, None, None, dt.datetime(2025, 1, 6, 0)),
    (1, D2, "band", 1500.0, None, None, None, None),
    (3, D1, "band", 1234.0, None, None, None, dt.datetime(2025, 6, 1)),  # written later: kept
    (4, D1, "band", 999.0, None, None, None, dt.datetime(2025, 1, 1)),
]


def expected(spark):
    target = spark.createDataFrame(STORED, DAILY_ACTIVITY)
    latest = loads.latest_response_per_day(spark.createDataFrame(RESPONSES, ACTIVITY_RESPONSES))
    guard = F.col("ingested_at").isNull() | (F.col("ingested_at") <= F.col("_b_fetched_at"))
    merged = merge_upsert(target, latest, F.col("_b_fetched_at"), guard=guard)
    return sorted(tuple(r) for r in merged.select(*DAILY_COLUMNS).collect())


def land(folder, rows, name, schema=ACTIVITY_RESPONSES):
    """Drop one Parquet file into the landing folder, as an upstream writer would."""
    folder.mkdir(parents=True, exist_ok=True)
    arrow_types = {"bigint": pa.int64(), "date": pa.date32(), "string": pa.string(),
                   "timestamp_ntz": pa.timestamp("us"), "double": pa.float64()}
    arrow_schema = pa.schema([(f.name, arrow_types[f.dataType.simpleString()]) for f in schema.fields])
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=arrow_schema)
    pq.write_table(table, folder / f"{name}.parquet")


def run_upsert(spark, scratch, order, per_trigger, split):
    table = str(scratch / "daily")
    create_daily_table(spark, table, spark.createDataFrame(STORED, DAILY_ACTIVITY))
    source = scratch / "landed"
    rows = [RESPONSES[i] for i in order]
    for i, row in enumerate(rows[:split]):
        land(source, [row], f"part{i}")
    start_response_upsert(spark, str(source), table, str(scratch / "work"), max_files_per_trigger=per_trigger).awaitTermination()
    for i, row in enumerate(rows[split:], start=split):
        land(source, [row], f"part{i}")
    # a restart on the same checkpoint picks up only the new files
    start_response_upsert(spark, str(source), table, str(scratch / "work"), max_files_per_trigger=per_trigger).awaitTermination()
    # a run with no new files changes nothing
    start_response_upsert(spark, str(source), table, str(scratch / "work")).awaitTermination()
    return sorted(tuple(r) for r in read_daily_table(spark, table).select(*DAILY_COLUMNS).collect())


def test_stream_upsert_is_order_and_batch_independent(spark, tmp_path):
    want = expected(spark)
    n = len(RESPONSES)
    assert run_upsert(spark, tmp_path / "a", list(range(n)), 1, 3) == want
    assert run_upsert(spark, tmp_path / "b", list(reversed(range(n))), 2, 5) == want
    assert run_upsert(spark, tmp_path / "c", [4, 2, 7, 0, 6, 1, 5, 3], None, 8) == want
    got = {(r[0], r[1]): r[3] for r in want}
    assert got[(1, D1)] == 2600.0 and got[(1, D2)] == 1950.0 and got[(3, D1)] == 1234.0


def point(user, ts, kind, value, lateness_days):
    return (user, "band", f"x.{kind}", ts, value, ts + dt.timedelta(days=lateness_days))


POINTS = [
    point(1, dt.datetime(2025, 1, 5, 10), "calories", 100.0, 0),
    point(1, dt.datetime(2025, 1, 5, 23, 30), "calories", 50.0, 0),  # 00:30 local: next day
    point(1, dt.datetime(2025, 1, 5, 12), "step_count", 400.0, 0),
    point(1, dt.datetime(2025, 1, 5, 13), "calories", 25.0, 20),  # 20 days late: counted
    point(1, dt.datetime(2025, 1, 5, 13), "calories", 25.0, 20),  # repeated: counted twice
    point(2, dt.datetime(2025, 1, 20, 8), "distance", 1.5, 1),
    point(2, dt.datetime(2025, 2, 10, 8), "active_minutes", 30.0, 0),
    point(2, dt.datetime(2025, 2, 10, 9), "heart_rate", 70.0, 0),
]


def test_points_stream_counts_late_points_and_restarts(spark, tmp_path):
    rows = sorted(POINTS, key=lambda p: p[5])
    source, table, ckpt = tmp_path / "points", str(tmp_path / "rollup"), str(tmp_path / "ckpt")
    for i, row in enumerate(rows[:4]):
        land(source, [row], f"p{i}", ACTIVITY_POINTS)
    start_points_rollup(spark, str(source), table, ckpt, max_files_per_trigger=1).awaitTermination()
    for i, row in enumerate(rows[4:], start=4):
        land(source, [row], f"p{i}", ACTIVITY_POINTS)
    start_points_rollup(spark, str(source), table, ckpt, max_files_per_trigger=2).awaitTermination()
    got = sorted(tuple(r) for r in read_rollup_table(spark, table).collect())
    want = sorted(
        tuple(r)
        for r in loads.local_day_rollup(spark.createDataFrame(POINTS, ACTIVITY_POINTS))
        .select("user_id", "source_family", "activity_date", "calories_burned_kcal", "steps", "distance_meters", "active_zone_minutes")
        .collect()
    )
    assert got == want
    day = {(r[0], r[2]): r for r in got}
    assert day[(1, dt.date(2025, 1, 5))][3] == 150.0
    assert day[(1, dt.date(2025, 1, 6))][3] == 50.0
