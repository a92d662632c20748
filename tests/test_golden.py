"""Hand-worked golden rows: boundaries, ties, NULL paths and the empty-baseline case.

All rows are invented for the test. With min_count 3 the baseline is 2022 at
(2000*100 + 3000*200 + 3200*100) / 400 = 2800.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from burnline.plans import activity, quality, supply
from burnline.schemas import AREA_EXCLUSIONS, DAILY_ACTIVITY, FOOD_BALANCE


def supply_row(code, area, item, element, year, value):
    return (code, "'004", area, item, "'S", "item", element, "element", year, year, "unit", float(value), "A", None)


SUPPLY_ROWS = [
    supply_row(1, "Alpha", 2901, 664, 2022, 2000),
    supply_row(1, "Alpha", 2901, 664, 2022, 1900),  # duplicate: the greater value wins
    supply_row(1, "Alpha", 2511, 664, 2022, 9000),  # other item: dropped
    supply_row(1, "Alpha", 2501, 511, 2022, 100),
    supply_row(2, "Beta", 2901, 664, 2022, 3000),
    supply_row(2, "Beta", 2501, 511, 2022, 200),
    supply_row(3, "Gamma", 2901, 664, 2022, 3200),
    supply_row(3, "Gamma", 2501, 511, 2022, 100),
    supply_row(1, "Alpha", 2901, 664, 2023, 2200),
    supply_row(1, "Alpha", 2501, 511, 2023, 110),
    supply_row(2, "Beta", 2901, 664, 2023, 3000),  # same value as 2022: a tie between years
    supply_row(2, "Beta", 2901, 511, 2023, 999),  # crossed pair: dropped
    supply_row(3, "Gamma", 2501, 511, 2023, 105),  # population without supply
    supply_row(5000, "World", 2901, 664, 2022, 2900),  # aggregate: excluded
    supply_row(5000, "World", 2501, 511, 2022, 400),
]

DAYS = [
    (dt.date(2024, 9, 20), 2800.0),
    (dt.date(2024, 9, 21), 3500.0),
    (dt.date(2024, 9, 22), 3500.5),
    (dt.date(2024, 9, 23), None),
    (dt.date(2024, 9, 24), 2100.0),
    (dt.date(2024, 9, 25), 0.0),
    (dt.date(2024, 9, 26), 2250.0),
]

EXPECTED = {
    # date: (day, match, year, distance, excess, class)
    dt.date(2024, 9, 20): ("Fri", "Beta", 2022, 200.0, 0.0, "within_world_avg"),
    dt.date(2024, 9, 21): ("Sat", "Gamma", 2022, 300.0, 700.0, "above_world_avg"),
    dt.date(2024, 9, 22): ("Sun", "Gamma", 2022, 300.5, 700.5, "globally_unsustainable"),
    dt.date(2024, 9, 23): ("Mon", None, None, None, None, "unknown"),
    dt.date(2024, 9, 24): ("Tue", "Alpha", 2022, 100.0, -700.0, "within_world_avg"),
    dt.date(2024, 9, 25): ("Wed", "Alpha", 2022, 2000.0, -2800.0, "within_world_avg"),
    dt.date(2024, 9, 26): ("Thu", "Alpha", 2023, 50.0, -550.0, "within_world_avg"),
}


@pytest.fixture()
def world(spark):
    raw = spark.createDataFrame(SUPPLY_ROWS, FOOD_BALANCE)
    exclusions = spark.createDataFrame([(5000, "World", "World aggregate")], AREA_EXCLUSIONS)
    staged = supply.stage_supply(raw)
    return raw, staged, supply.country_year_supply(staged, exclusions)


def daily_rows(spark, days=DAYS, family="band"):
    ts = dt.datetime(2024, 10, 1)
    rows = [(7, d, family, c, 1000, 800.0, 10, ts) for d, c in days]
    return spark.createDataFrame(rows, DAILY_ACTIVITY)


def test_row_counts(world):
    raw, staged, cy = world
    assert raw.count() == 15
    assert staged.count() == 13
    assert cy.count() == 6
    assert supply.world_supply_fact(cy).count() == 5


def test_staging_keeps_leading_zeros(world):
    _, staged, _ = world
    assert {r.m49_code for r in staged.collect()} == {"004"}
    assert {r.element_code for r in staged.collect()} == {"664", "511"}


def test_baseline_picks_latest_covered_year(world):
    _, _, cy = world
    rows = supply.world_baseline(cy, min_count=3).collect()
    assert [(r.baseline_year, r.world_avg_kcal_per_capita_per_day) for r in rows] == [(2022, 2800.0)]
    cover = {r.year: r.country_count for r in supply.yearly_coverage(cy).collect()}
    assert cover == {2022: 3, 2023: 1}


def test_no_covered_year_empties_baseline_and_fact(spark, world):
    _, _, cy = world
    baseline = supply.world_baseline(cy, min_count=4)
    assert baseline.count() == 0
    assert activity.personal_vs_world(daily_rows(spark), cy, baseline).count() == 0


def test_zero_population_fails_rather_than_null(spark):
    rows = [supply_row(1, "A", 2901, 664, 2022, 2000), supply_row(1, "A", 2501, 511, 2022, 0)]
    cy = supply.country_year_supply(
        supply.stage_supply(spark.createDataFrame(rows, FOOD_BALANCE)),
        spark.createDataFrame([], AREA_EXCLUSIONS),
    )
    with pytest.raises(Exception, match="population sum"):
        supply.world_baseline(cy, min_count=1).collect()


def test_daily_fact_golden_rows(spark, world):
    _, _, cy = world
    fact = activity.personal_vs_world(daily_rows(spark), cy, supply.world_baseline(cy, 3))
    got = {r.activity_date: r for r in fact.collect()}
    assert set(got) == set(EXPECTED)
    for day, (dow, name, year, dist, excess, cls) in EXPECTED.items():
        r = got[day]
        assert r.day_of_week == dow
        assert r.closest_country_name == name
        assert r.closest_year == year
        assert r.kcal_diff_vs_closest_country == (pytest.approx(dist) if dist is not None else None)
        assert r.kcal_excess_vs_world == (pytest.approx(excess) if excess is not None else None)
        assert r.world_sustainability_class == cls
        assert r.baseline_year == 2022
        if r.calories_burned_kcal is not None:
            assert r.world_equivalent_persons == pytest.approx(r.calories_burned_kcal / 2800.0)


def test_range_check_passes_and_fails(spark, world):
    _, _, cy = world
    baseline = supply.world_baseline(cy, 3)
    fact = activity.personal_vs_world(daily_rows(spark), cy, baseline)
    assert quality.check_range_exceeds(fact, supply.world_supply_fact(cy)).count() == 0
    narrow = [d for d in DAYS if d[0] in (dt.date(2024, 9, 20), dt.date(2024, 9, 24))]
    fact2 = activity.personal_vs_world(daily_rows(spark, narrow), cy, baseline)
    rows = quality.check_range_exceeds(fact2, supply.world_supply_fact(cy)).collect()
    assert [(r.personal_range_kcal, r.world_range_kcal) for r in rows] == [(700.0, 1200.0)]


def test_second_family_is_reported_and_shares_the_match(spark, world):
    _, _, cy = world
    daily = daily_rows(spark).unionByName(daily_rows(spark, [(dt.date(2024, 9, 20), 2400.0)], "phone"))
    dupes = quality.check_activity_key_unique(daily).collect()
    assert [(r.activity_date, r.row_count) for r in dupes] == [(dt.date(2024, 9, 20), 2)]
    fact = activity.personal_vs_world(daily, cy, supply.world_baseline(cy, 3))
    rows = fact.where("activity_date = '2024-09-20'").collect()
    assert len(rows) == 2
    # The key's best pair over both rows: 2800 is 200 from Beta 2022 and 2400 is 200 from
    # Alpha 2023 (2200); the tie goes to the smaller name, and both rows share that match.
    assert {(r.closest_country_name, r.closest_year) for r in rows} == {("Alpha", 2023)}


def test_model_suite_reports_planted_faults(spark, world):
    _, staged, cy = world
    daily = daily_rows(spark).unionByName(daily_rows(spark, [(dt.date(2024, 9, 20), 2400.0)], "phone"))
    baseline = supply.world_baseline(cy, 3)
    rel = {
        "staged_supply": staged,
        "staged_activity": daily,
        "country_year": cy,
        "nearest_match": activity.nearest_country_match(daily, cy),
        "baseline": baseline,
        "supply_fact": supply.world_supply_fact(cy),
        "daily_fact": activity.personal_vs_world(daily, cy, baseline),
    }
    results = {r.test_name: r.failures for r in quality.model_test_suite(rel).collect()}
    assert len(results) == 25
    assert results["unique_staged_activity_user_id_activity_date"] == 1
    assert results["unique_daily_fact_user_id_activity_date"] == 1
    assert sum(v for k, v in results.items() if "unique" not in k) == 0


def test_model_suite_counts_equal_single_tests(spark, world):
    """The fused suite reports, per test, exactly the violations of the test run on its own."""
    _, staged, cy = world
    odd_staged = staged.unionByName(
        staged.limit(1).withColumn("item_code", F.lit("9999")).withColumn("area_name", F.lit(None).cast("string"))
    )
    daily = daily_rows(spark).unionByName(daily_rows(spark, [(dt.date(2024, 9, 20), 2400.0)], "phone"))
    baseline = supply.world_baseline(cy, 3)
    rel = {
        "staged_supply": odd_staged,
        "staged_activity": daily,
        "country_year": cy,
        "nearest_match": activity.nearest_country_match(daily, cy),
        "baseline": baseline,
        "supply_fact": supply.world_supply_fact(cy),
        "daily_fact": activity.personal_vs_world(daily, cy, baseline),
    }
    results = {r.test_name: r.failures for r in quality.model_test_suite(rel).collect()}
    assert len(results) == len(quality.DECLARED_TESTS) == 25
    for relation, kind, columns, accepted in quality.DECLARED_TESTS:
        df = rel[relation]
        if kind == "not_null":
            expected = df.where(F.col(columns[0]).isNull()).count()
        elif kind == "accepted_values":
            expected = df.where(~F.col(columns[0]).cast("string").isin(list(accepted))).select(columns[0]).distinct().count()
        elif kind == "range_exceeds":
            expected = quality.check_range_exceeds(rel["daily_fact"], rel["supply_fact"]).count()
        elif relation == "staged_activity":
            expected = quality.check_activity_key_unique(df).count()
        else:
            expected = df.groupBy(*columns).count().where("count > 1").count()
        assert results[quality.declared_test_name(relation, kind, columns)] == expected, (relation, kind, columns)
    assert results["not_null_staged_supply_area_name"] == 1
    assert results["accepted_values_staged_supply_item_code"] == 1
