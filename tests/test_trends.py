"""Reports over time, by country and for humanity, on small rows invented for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from burnline.plans import jobs, supply, trends
from burnline.plans.payload_shapes import payload_shape_changes
from burnline.schemas import ACTIVITY_RESPONSES, AREA_EXCLUSIONS, DAILY_ACTIVITY, FOOD_BALANCE, USER_HOMES

COUNTRY_YEAR = "area_code string, country_name string, year int, kcal_per_capita_per_day double, population double"
YEARS = [
    ("1", "Alpha", 2021, 2000.0, 100.0),
    ("1", "Alpha", 2022, 2000.0, 100.0),
    ("1", "Älpha", 2022, 2100.0, None),  # a second spelling
    ("2", "Beta", 2020, 2500.0, 190.0),
    ("2", "Beta", 2022, 3000.0, 200.0),  # 2021 is missing
    ("3", "Gamma", 2022, 3000.0, 100.0),
    (None, "Nowhere", 2022, 1.0, None),
    ("4", None, None, 2.0, None),
]


@pytest.fixture()
def country_year(spark):
    return spark.createDataFrame(YEARS, COUNTRY_YEAR)


def days(spark, rows):
    ts = dt.datetime(2024, 10, 1)
    return spark.createDataFrame([(u, d, "band", c, 1, 1.0, 1, ts) for u, d, c in rows], DAILY_ACTIVITY)


def test_monthly_shares_include_empty_classes(spark, country_year):
    rows = [(7, dt.date(2024, 9, n), c) for n, c in [(1, 2750.0), (2, 2750.1), (3, 9000.0), (30, None)]]
    daily = days(spark, [*rows, (7, dt.date(2024, 10, 1), 1.0)])
    classified = jobs.activity.classified_days(daily, supply.world_baseline(country_year, 3))
    got = {(r.month, r.world_sustainability_class): (r.day_count, r.share) for r in trends.monthly_class_trend(classified).collect()}
    september, october = dt.date(2024, 9, 1), dt.date(2024, 10, 1)
    assert {k[1]: v for k, v in got.items() if k[0] == september} == {
        "within_world_avg": (1, 0.25),
        "above_world_avg": (1, 0.25),
        "globally_unsustainable": (1, 0.25),
        "unknown": (1, 0.25),
    }
    assert got[october, "within_world_avg"] == (1, 1.0)
    assert got[october, "unknown"] == (0, 0.0)


def test_supply_trend_bridges_no_gap(country_year):
    got = {(r.area_code, r.year): r for r in trends.country_supply_trend(country_year).collect()}
    assert set(got) == {("1", 2021), ("1", 2022), ("2", 2020), ("2", 2022), ("3", 2022)}
    alpha = got["1", 2022]
    assert (alpha.country_name, alpha.kcal_per_capita_per_day, alpha.kcal_change, alpha.population_change) == ("Alpha", 2100.0, 100.0, 0.0)
    assert got["2", 2022].kcal_change is None and got["1", 2021].kcal_change is None


def test_match_frequency_counts_days_and_users(spark):
    matches = [(1, "A", 2020, 2.0), (1, "A", 2020, 2.0), (2, "A", 2020, 2.0), (2, None, None, 3.0)]
    schema = "user_id long, closest_country_name string, closest_year int, closest_kcal_per_capita_per_day double"
    got = {tuple(r) for r in trends.match_country_frequency(spark.createDataFrame(matches, schema)).collect()}
    assert got == {("A", 2020, 2.0, 3, 2, 0.75), (None, None, 3.0, 1, 1, 0.25)}
    assert trends.match_country_frequency(spark.createDataFrame([], schema)).count() == 0


def test_home_country_keeps_every_day(spark, country_year):
    homes = spark.createDataFrame([(1, 1), (2, None), (3, 404), (4, 2)], USER_HOMES)
    day = dt.date(2024, 9, 1)
    daily = days(spark, [(1, day, 2625.0), (1, day, 2625.0), (2, day, 1.0), (3, day, 1.0), (4, day, None), (5, day, 1.0), (4, day, 3750.5)])
    got = Counter(
        (r.user_id, r.home_area_code, r.home_year, r.home_kcal_per_capita_per_day, r.kcal_excess_vs_home, r.exceeds_home_supply)
        for r in trends.personal_vs_home_country(daily, homes, country_year).collect()
    )
    assert got == {
        (1, 1, 2022, 2100.0, 525.0, False): 2,  # exactly 1.25 times the supply is not above it
        (2, None, None, None, None, None): 1,
        (3, 404, None, None, None, None): 1,
        (4, 2, 2022, 3000.0, None, None): 1,
        (4, 2, 2022, 3000.0, 750.5, True): 1,
        (5, None, None, None, None, None): 1,
    }


def test_humanity_reports_use_the_baseline_year(spark, country_year):
    day = dt.date(2024, 9, 1)
    daily = days(spark, [(1, day, c) for c in (0.0, 2000.0, 2000.5, 3000.0, 3000.5, None)] + [(2, day, 0.0)])
    got = [(r.calories_burned_kcal, r.population_share_below) for r in trends.humanity_share_below_burn(daily, country_year, 3).collect()]
    assert sorted(got) == [(0.0, 0.0), (0.0, 0.0), (2000.0, 0.0), (2000.5, 0.25), (3000.0, 0.25), (3000.5, 1.0)]
    demand = {r.user_id: r for r in trends.humanity_scaled_demand(daily, country_year, 3).collect()}
    assert (demand[1].days_measured, demand[1].baseline_year, demand[1].world_population) == (5, 2022, 400.0)
    assert demand[1].supply_kcal_per_day == 1000 * (2000 * 100 + 3000 * 300)
    assert demand[1].supply_per_demand == pytest.approx(2750 / 2000.2)
    assert demand[2].supply_per_demand is None
    for report in (trends.humanity_share_below_burn, trends.humanity_scaled_demand):
        assert report(daily, country_year, 4).count() == 0


def test_share_below_equals_direct_sum(spark, data_dir):
    base = str(data_dir / "sf0.1")
    cy = [r for r in jobs.country_years(spark, base).where("year = 2022").collect() if None not in (r.kcal_per_capita_per_day, r.population)]
    total = sum(r.population for r in cy)
    rows = jobs.humanity_share_below_burn(spark, base).distinct().collect()
    assert rows and {r.baseline_year for r in rows} == {2022}
    for r in rows[::50]:
        below = sum(c.population for c in cy if c.kcal_per_capita_per_day < r.calories_burned_kcal)
        assert r.population_share_below == pytest.approx(below / total)


def test_item_sum_drift(spark):
    def figure(area, item, year, value, element=664):
        return (area, None, "A", item, None, "i", element, "e", year, year, "u", value, None, None)

    rows = [
        figure(1, 2901, 2020, 2000.0),
        figure(1, 2901, 2020, 1000.0),  # the greater figure counts
        figure(1, 2511, 2020, 900.0),
        figure(1, 2511, 2020, 900.0),
        figure(1, 2555, 2020, 600.0),
        figure(1, 2501, 2020, 50.0),  # a group
        figure(1, None, 2020, 50.0),
        figure(1, 2555, 2020, 9999.0, element=511),
        figure(1, 2901, 2021, 2000.0),
        figure(2, 2511, 2020, 10.0),
        figure(3, 2901, 2020, 0.0),
        figure(3, 2511, 2020, 10.0),
        figure(5000, 2901, 2020, 10.0),
    ]
    exclusions = spark.createDataFrame([(5000, "World", "total")], AREA_EXCLUSIONS)
    got = {tuple(r) for r in trends.food_item_sum_drift(spark.createDataFrame(rows, FOOD_BALANCE), exclusions).collect()}
    assert got == {
        (1, 2020, 2000.0, 2, 1500.0, -0.25),
        (1, 2021, 2000.0, 0, None, None),
        (2, 2020, None, 1, 10.0, None),
        (3, 2020, 0.0, 1, 10.0, None),
    }


def test_payload_shapes(spark):
    first, second = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    bodies = [
        (second, '{"bucket": []}'),
        (first, ' {"bucket": [1, {"A": null, "a": true}, -2.5e3]} '),
        (first, '{"bucket": []} x'),
        (first, '{"bucket": NaN}'),
        (first, None),
        (first, ""),
        (first, "9" * 5000),
        (first, "[" * 200_000),
    ]
    rows = [(1, first.date(), "band", at, body) for at, body in bodies]
    got = {(r[0], r[1]): tuple(r[2:]) for r in payload_shape_changes(spark.createDataFrame(rows, ACTIVITY_RESPONSES)).collect()}
    assert got == {
        ("$", "object"): (2, first, second),
        ("$", "number"): (1, first, first),
        ("$.bucket", "array"): (2, first, second),
        ("$.bucket[]", "number"): (1, first, first),
        ("$.bucket[]", "object"): (1, first, first),
        ("$.bucket[].A", "null"): (1, first, first),
        ("$.bucket[].a", "boolean"): (1, first, first),
    }


def test_scheduled_loads_build_on_each_other(spark, data_dir, scratch_dir):
    """One replay equals the same mornings in two pieces, and equals each run done by hand."""
    base = str(data_dir / "odd")
    landed = jobs.responses(spark, base).select("activity_date").where("activity_date IS NOT NULL")
    last = sorted(r[0] for r in landed.distinct().collect())[-10]
    mornings = [last - dt.timedelta(days=n) for n in (2, 1, 0)]
    rows = lambda df: Counter(map(tuple, df.collect()))
    whole = rows(jobs.scheduled_loads_replay(spark, base, mornings[0], last, table_path=str(scratch_dir / "whole")))
    pieces = str(scratch_dir / "pieces")
    jobs.scheduled_loads_replay(spark, base, mornings[0], mornings[1], table_path=pieces)
    assert rows(jobs.scheduled_loads_replay(spark, base, last, last, table_path=pieces)) == whole
    stamps = defaultdict(int)
    for row, n in whole.items():
        stamps[row[-1]] += n
    assert any(dt.datetime.combine(d, dt.time(h)) in stamps for d in mornings for h in (4, 5))
    with pytest.raises(ValueError, match="starts after it ends"):
        jobs.scheduled_loads_replay(spark, "/nowhere", last, mornings[0])
