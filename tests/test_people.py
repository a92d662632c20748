"""Reports on users' days and comments, and erasing users, against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from burnline import params
from burnline.plans import comments, jobs, operations, trends
from burnline.schemas import ACTIVITY_POINTS, DAILY_ACTIVITY

ZONE = ZoneInfo(params.LOCAL_TZ)
BASELINE = "baseline_year int, world_avg_kcal_per_capita_per_day double"
FOLDERS = pytest.mark.parametrize("folder", ["odd", "sf0.001"])


def local_day(ts):
    return ts.replace(tzinfo=dt.UTC).astimezone(ZONE).date()


def passing_times(points, world):
    """Every day's points in order of time, added up one instant after the other."""
    days = defaultdict(lambda: defaultdict(float))
    for p in points:
        if p.value is not None and "calories" in (p.data_type or ""):
            days[p.user_id, p.source_family, local_day(p.ts)][p.ts] += p.value
    out = {}
    for key, burned in days.items():
        total, passed = 0.0, None
        for ts in sorted(burned):
            total += burned[ts]
            if passed is None and total > world:
                passed = ts
        midnight = dt.datetime.combine(key[2], dt.time(), ZONE).timestamp()
        minutes = None if passed is None else math.floor((passed.replace(tzinfo=dt.UTC).timestamp() - midnight) / 60)
        out[key] = (round(total, 6), passed, minutes)
    return out


def passing_rows(df):
    return {(r.user_id, r.source_family, r.activity_date): (round(r.calories_burned_kcal, 6), r.passed_at, r.minutes_into_day) for r in df.collect()}


@FOLDERS
def test_passing_times_of_stored_points(spark, data_dir, folder):
    base = str(data_dir / folder)
    world = jobs.world_baseline(spark, base, 5).first().world_avg_kcal_per_capita_per_day
    got = passing_rows(jobs.world_share_passed_at(spark, base, min_count=5))
    assert got == passing_times(jobs.points(spark, base).collect(), world)
    assert any(passed for _, passed, _ in got.values())


def test_passing_time_counts_clock_changes_and_later_corrections(spark):
    at = lambda *a: dt.datetime(*a)
    point = lambda user, ts, value, kind="calories", family="band": (user, family, kind, ts, value, ts)
    noon = at(2024, 10, 27, 11)  # UTC; this day has 25 hours
    rows = [
        point(1, at(2024, 10, 26, 22), 60.0),
        *[point(1, noon, 20.0)] * 2,  # equal: not above 100 yet
        point(1, noon + dt.timedelta(seconds=1), 1.0),
        point(2, at(2025, 1, 1, 8), 150.0, family=None),
        point(2, at(2025, 1, 1, 8, 0, 5), -100.0, family=None),
        point(3, at(2025, 1, 1, 8), 99.0),
        point(3, at(2025, 1, 1, 9), 99.0, kind=None),
        point(4, at(2025, 1, 1, 9), None),
    ]
    points = spark.createDataFrame(rows, ACTIVITY_POINTS)
    got = passing_rows(trends.world_share_passed_at(points, spark.createDataFrame([(2022, 100.0)], BASELINE)))
    assert got == {
        (1, "band", dt.date(2024, 10, 27)): (101.0, noon + dt.timedelta(seconds=1), 780),
        (2, None, dt.date(2025, 1, 1)): (50.0, at(2025, 1, 1, 8), 540),
        (3, "band", dt.date(2025, 1, 1)): (99.0, None, None),
    }
    assert not trends.world_share_passed_at(points, spark.createDataFrame([], BASELINE)).collect()


@FOLDERS
def test_break_even_is_the_least_squares_line(spark, data_dir, folder):
    base = str(data_dir / folder)
    world = jobs.world_baseline(spark, base, 5).first().world_avg_kcal_per_capita_per_day
    days = defaultdict(list)
    for r in jobs.staged_activity(spark, base).collect():
        if r.calories_burned_kcal is not None and r.active_zone_minutes is not None:
            days[r.user_id].append((r.active_zone_minutes, r.calories_burned_kcal))
    got = {r.user_id: r for r in jobs.exercise_break_even(spark, base, min_count=5).collect()}
    assert set(got) == set(days)
    for user, rows in days.items():
        minutes, kcal = np.array(rows).T
        assert got[user].days_measured == len(rows)
        if len(set(minutes)) > 1:
            slope, rest = np.polyfit(minutes, kcal, 1)
            assert (got[user].rest_burn_kcal, got[user].kcal_per_active_minute) == pytest.approx((rest, slope))
            expected = (1.25 * world - rest) / slope if slope > 0 else None
            assert got[user].break_even_minutes == (expected and pytest.approx(expected))


def test_break_even_needs_a_rising_line(spark):
    rows = {
        1: [(0, 2000.0), (10, 2100.0)],
        2: [(5, 2000.0), (5, 2300.0)],  # one number of minutes only
        3: [(0, 2000.3), (10, 2000.3), (25, 2000.3)],  # flat
        4: [(0, 100.1), (0, 200.7), (7, 100.1), (7, 200.7)],  # flat on average
        5: [(0, 2100.0), (10, 2000.0)],
        6: [(None, 2100.0), (10, None)],
    }
    stamp = dt.datetime(2025, 1, 2)
    days = [(u, dt.date(2025, 1, n + 1), "band", c, 1, 1.0, m, stamp) for u, values in rows.items() for n, (m, c) in enumerate(values)]
    daily = spark.createDataFrame(days, DAILY_ACTIVITY)
    got = {r.user_id: r for r in trends.exercise_break_even(daily, spark.createDataFrame([(2022, 2000.0)], BASELINE)).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[1].break_even_minutes == pytest.approx(50.0)
    assert got[2].rest_burn_kcal is None and got[2].kcal_per_active_minute is None
    assert [got[u].break_even_minutes for u in (2, 3, 4, 5)] == [None] * 4
    assert got[5].kcal_per_active_minute == pytest.approx(-10.0)


def agreed_words(texts, marks):
    """Every word of every text against every mark."""
    readers, covered = defaultdict(set), defaultdict(set)
    for m in marks:
        if m.comment_id not in texts:
            continue
        readers[m.comment_id].add(m.reader_id)
        if m.start_char is None or m.end_char is None or not 0 <= m.start_char < m.end_char:
            continue
        for n, word in enumerate(re.finditer(r"[^ \t\n\r]+", texts[m.comment_id] or "")):
            if word.start() < m.end_char and word.end() > m.start_char:
                covered[m.comment_id, n, word[0]].add(m.reader_id)
    out = [(c, n, w, len(r) / len(readers[c])) for (c, n, w), r in covered.items() if 2 * len(r) > len(readers[c])]
    return sorted(out + [(c, None, None, None) for c in readers.keys() - {o[0] for o in out}], key=repr)


@FOLDERS
def test_agreed_words_of_stored_comments(spark, data_dir, folder):
    base = str(data_dir / folder)
    texts = dict(spark.read.parquet(f"{base}/comments.parquet").select("comment_id", "text").collect())
    marks = spark.read.parquet(f"{base}/comment_marks.parquet").collect()
    got = sorted(map(tuple, jobs.toxic_span_truth(spark, base).collect()), key=repr)
    assert got == agreed_words(texts, marks)
    assert any(row[1] is not None for row in got)


def test_agreed_words_of_odd_marks(spark):
    # Comments and marks are made up for this test.
    texts = {1: " you big  \U0001f921 fool\n", 2: None, 3: "", 4: "fine", 5: "silly"}
    marks = [
        (1, 1, 0, 1), (1, 1, 10, 11), (1, 2, 10, 99), (1, 2, 10, 99), (1, 3, 8, 13), (1, 3, 99, 120),
        (2, 1, 0, 4), (3, 1, 0, 1), (4, 1, 3, 1), (4, 2, None, 4), (4, 3, -1, 4), (4, 4, 0, 4), (9, 1, 0, 4),
    ]
    comment_rows = spark.createDataFrame(list(texts.items()), "comment_id long, text string")
    mark_rows = spark.createDataFrame(marks, "comment_id long, reader_id long, start_char long, end_char long")
    got = sorted(map(tuple, comments.toxic_span_truth(comment_rows, mark_rows).collect()), key=repr)
    assert got == agreed_words(texts, mark_rows.collect())
    assert {r[0] for r in got} == {1, 2, 3, 4}
    assert not comments.toxic_span_truth(comment_rows, mark_rows.limit(0)).collect()


def test_forgotten_users_are_gone_from_every_table(spark, data_dir, scratch_dir):
    base, first, second = str(data_dir / "odd"), str(scratch_dir / "first"), str(scratch_dir / "second")
    days = Counter(r.user_id for r in jobs.staged_activity(spark, base).collect())
    users = [*sorted(days)[:2], -5]
    report = {(r.table_name, r.user_id): r for r in operations.forget_users(spark, base, [*users, users[0]], 5, tables_dir=first).collect()}
    assert len(report) == 5 * 3
    for name in ["activity_points", "activity_responses", "daily_activity", "user_homes"]:
        before = Counter(map(str, spark.read.parquet(f"{base}/{name}.parquet").where(f"NOT user_id IN {tuple(users)}").collect()))
        after = spark.read.parquet(f"{first}/{name}.parquet").collect()
        assert Counter(map(str, after)) == before
        assert {report[name, u].kept_count for u in users} == {len(after)}
    for u in users:
        assert report["daily_activity", u].removed_count == report["personal_vs_world", u].removed_count == days[u]

    fact = spark.read.parquet(f"{first}/personal_vs_world.parquet")
    anew = jobs.personal_vs_world(spark, first, 5, table_path=str(scratch_dir / "fact"))
    assert fact.count() == anew.count() > 0
    assert fact.exceptAll(anew).count() == 0
    again = operations.forget_users(spark, first, users, 5, tables_dir=second).collect()
    assert {r.removed_count for r in again} == {0}
    assert {(r.table_name, r.kept_count) for r in again} == {(k[0], r.kept_count) for k, r in report.items()}


@pytest.mark.parametrize("users", [[], [1, None]])
def test_a_wrong_list_of_users_changes_nothing(spark, data_dir, scratch_dir, users):
    with pytest.raises(ValueError, match="users to forget"):
        operations.forget_users(spark, str(data_dir / "odd"), users, tables_dir=str(scratch_dir / "none"))
    assert not (scratch_dir / "none").exists()
