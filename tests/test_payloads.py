"""Response parsing: the extraction rules, quarantine and the newest response per key.

Every payload here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from burnline.plans import loads
from burnline.schemas import ACTIVITY_RESPONSES

DAY = dt.date(2024, 9, 20)


def ds(source, *points):
    return {"dataSourceId": source, "point": [{"value": [v]} for v in points]}


def body(*datasets, buckets=None):
    return json.dumps({"bucket": buckets if buckets is not None else [{"dataset": list(datasets)}]})


CAL, STEPS, DIST, MINS = "x.calories.expended", "x.step_count.delta", "x.distance.delta", "x.active_minutes"


def extract(spark, payloads):
    rows = [(1, DAY, "band", dt.datetime(2024, 9, 21, 4, i), p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, ACTIVITY_RESPONSES)
    out = loads.extract_daily_metrics(df).orderBy("fetched_at").collect()
    return [(r.calories_burned_kcal, r.steps, r.distance_meters, r.active_zone_minutes) for r in out]


def test_four_metrics_rounded(spark):
    p = body(ds(CAL, {"fpVal": 2512.34}), ds(STEPS, {"intVal": 9001}), ds(DIST, {"fpVal": 7000.06}), ds(MINS, {"intVal": 42}))
    assert extract(spark, [p]) == [(2512.3, 9001, 7000.1, 42)]


def test_empty_responses_give_nulls(spark):
    empties = ["{}", '{"bucket": []}', body(ds(CAL), ds(STEPS))]
    assert extract(spark, empties) == [(None, None, None, None)] * 3


def test_missing_fields_count_as_zero(spark):
    p1 = json.dumps({"bucket": [{"dataset": [{"dataSourceId": CAL, "point": [{}]}]}]})
    p2 = body(ds(CAL, {}))
    p3 = body(ds(CAL, {"fpVal": None}))
    p4 = json.dumps({"bucket": [{"dataset": [{"dataSourceId": STEPS, "point": [{"value": []}]}]}]})
    assert extract(spark, [p1, p2, p3, p4]) == [(0.0, None, None, None)] * 3 + [(None, 0, None, None)]


def test_first_point_and_last_dataset(spark):
    one = body(ds(CAL, {"fpVal": 10.0}, {"fpVal": 20.0}))
    two = body(ds(CAL, {"fpVal": 10.0}), ds(CAL, {"fpVal": 20.0}))
    then_empty = body(ds(CAL, {"fpVal": 10.0}), ds(CAL))
    assert extract(spark, [one, two, then_empty]) == [(10.0, None, None, None), (20.0, None, None, None), (10.0, None, None, None)]


def test_buckets_and_ids(spark):
    no_dataset = json.dumps({"bucket": [{"startTimeMillis": "1"}, {"dataset": [ds(CAL, {"fpVal": 5.0})]}]})
    both = body(ds("x.distance.calories.estimate", {"fpVal": 3.0}))
    ignored = body(ds("x.CALORIES.legacy", {"fpVal": 3.0}), ds("x.heart_rate.bpm", {"fpVal": 70.0}),
                   {"point": [{"value": [{"fpVal": 1.0}]}]})
    assert extract(spark, [no_dataset, both, ignored]) == [(5.0, None, None, None), (3.0, None, None, None), (None, None, None, None)]


def test_invalid_and_mistyped_are_quarantined(spark):
    good = body(ds(CAL, {"fpVal": 1.0}))
    truncated = good[:-7]
    quoted = body(ds(STEPS, {"intVal": "12"}))
    rows = [(1, DAY, "band", dt.datetime(2024, 9, 21, 4, i), p) for i, p in enumerate([good, truncated, quoted, good])]
    df = spark.createDataFrame(rows, ACTIVITY_RESPONSES)
    rejected = {(r.fetched_at.minute, r.reason) for r in loads.rejected_payloads(df).collect()}
    assert rejected == {(1, "invalid_json"), (2, "mistyped_value")}
    assert loads.extract_daily_metrics(df).count() == 2


def test_of_repeated_keys_the_last_counts(spark):
    one, two = (json.dumps([{"dataset": [ds(CAL, {"fpVal": v})]}]) for v in (1.0, 2.0))
    assert extract(spark, [f'{{"bucket": {one}, "bucket": {two}}}']) == [(2.0, None, None, None)]


def test_newest_valid_response_wins(spark):
    older = body(ds(CAL, {"fpVal": 100.0}))
    newer_invalid = '{"bucket": ['
    rows = [
        (1, DAY, "band", dt.datetime(2024, 9, 21, 4, 0), older),
        (1, DAY, "band", dt.datetime(2024, 9, 22, 4, 0), newer_invalid),
        (2, DAY, "band", dt.datetime(2024, 9, 21, 4, 0), body(ds(CAL, {"fpVal": 1.0}))),
        (2, DAY, "band", dt.datetime(2024, 9, 21, 4, 0), body(ds(CAL, {"fpVal": 2.0}))),
    ]
    latest = loads.latest_response_per_day(spark.createDataFrame(rows, ACTIVITY_RESPONSES))
    got = {r.user_id: r.calories_burned_kcal for r in latest.collect()}
    # user 2: equal fetch times, the greater body text wins ('...2.0...' > '...1.0...')
    assert got == {1: 100.0, 2: 2.0}


def test_dataset_values_positions(spark):
    p = json.dumps({"bucket": [{"dataset": [ds(CAL, {"fpVal": 1.26}), ds(STEPS)]}, {"dataset": [ds("other", {"intVal": 3}), ds(MINS, {"intVal": 4})]}]})
    df = spark.createDataFrame([(1, DAY, "band", dt.datetime(2024, 9, 21), p)], ACTIVITY_RESPONSES)
    got = sorted((r.bucket_index, r.dataset_index, r.metric, r.value) for r in loads.payload_dataset_values(df).collect())
    assert got == [(0, 0, "calories", 1.3), (1, 0, None, None), (1, 1, "active_minutes", 4.0)]
