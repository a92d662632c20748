"""Approximate jobs stay inside their error bounds; plans push filters and stay in the JVM."""

from __future__ import annotations

import datetime as dt
import math

from burnline.plans import activity, jobs, loads, supply
from burnline.sources import csv_chunks
from burnline.sources.tables import grouped_for_write


def plan_text(df) -> str:
    """The physical plan that ran (the final adaptive plan, without the initial one)."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_calorie_quantiles_within_rank_tolerance(spark, data_dir):
    base = str(data_dir / "sf0.01")
    got = {r.user_id: r for r in jobs.calorie_quantiles_approx(spark, base).collect()}
    values = {}
    for r in jobs.staged_activity(spark, base).where("calories_burned_kcal IS NOT NULL").collect():
        values.setdefault(r.user_id, []).append(r.calories_burned_kcal)
    assert set(got) == set(values)
    for user, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, field in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            exact = math.ceil(q * n)
            reported = getattr(got[user], field)
            ranks = [i + 1 for i, v in enumerate(vals) if v == reported]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n


def test_approx_area_count_within_five_percent(spark, data_dir):
    for folder in ["sf0.01", "sf0.1", "odd"]:
        base = str(data_dir / folder)
        exact = jobs.supply_area_count(spark, base).first().area_count
        estimate = jobs.approx_area_count(spark, base).first().area_count_estimate
        assert abs(estimate - exact) <= 0.05 * exact


def test_staging_filter_reaches_the_scan(spark, data_dir):
    df = jobs.staged_supply(spark, str(data_dir / "sf0.001"))
    df.collect()
    text = plan_text(df)
    assert "PushedFilters: [Or(And(EqualTo(element_code,664),EqualTo(item_code,2901))" in text
    assert "ReadSchema: struct<area_code:bigint,area_code_m49:string,area:string,item_code:bigint," in text
    assert "note" not in text.split("ReadSchema")[1].split("\n")[0]


def test_flagship_has_no_python_and_no_pairing(spark, data_dir):
    base = str(data_dir / "sf0.1")
    cy = jobs.country_years(spark, base)
    df = activity.personal_vs_world(jobs.staged_activity(spark, base), cy, supply.world_baseline(cy))
    assert df.count() > 0
    text = df._jdf.queryExecution().executedPlan().toString()  # subqueries and all
    assert "Window" in text and "LeftOuter" in text
    for banned in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert banned not in text


def test_lookback_reads_only_its_window(spark, data_dir):
    resp = jobs.responses(spark, str(data_dir / "sf0.001"))
    window = loads.responses_in_window(resp, dt.date(2025, 1, 1), dt.date(2025, 1, 3))
    window.collect()
    assert "PushedFilters: [IsNotNull(activity_date), GreaterThanOrEqual(activity_date,2025-01-01)" in plan_text(window)


def test_point_rollup_is_one_shuffle(spark, data_dir):
    df = jobs.local_day_rollup(spark, str(data_dir / "sf0.001"))
    df.collect()
    text = plan_text(df)
    assert text.count("Exchange hashpartitioning") == 1
    assert "HashAggregate" in text


def test_approx_area_count_counts_empty_name_and_skips_null(spark):
    rows = [("",), ("Alpha",), (None,), ("Alpha",), ("Beta",), (" Beta",)]
    raw = spark.createDataFrame(rows, "area string")
    exact = supply.supply_area_count(raw).first().area_count
    assert exact == 4
    assert supply.approx_area_count(raw).first().area_count_estimate == exact


def test_each_body_and_line_is_parsed_once(spark, data_dir):
    base = str(data_dir / "sf0.001")
    metrics = jobs.extract_daily_metrics(spark, base)
    assert metrics._jdf.queryExecution().executedPlan().toString().count("from_json") == 1
    rows = csv_chunks.supply_csv_rows(jobs.supply_csv_lines(spark, base))
    assert rows._jdf.queryExecution().executedPlan().toString().count("from_csv") == 1


def test_partitioned_writes_rebalance_by_partition_column(spark):
    df = spark.range(10).selectExpr("id", "CAST(id % 3 AS STRING) AS activity_month")
    text = grouped_for_write(df, ["activity_month"])._jdf.queryExecution().executedPlan().toString()
    assert "REBALANCE_PARTITIONS_BY_COL" in text
