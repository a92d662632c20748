"""Whole runs over standing tables: the build from landed files, the scheduled morning, a new release.

These keep several tables in step. Each table changes in one step, after its new rows are complete, so a run
that fails leaves every table readable, and running it again with the same arguments completes it.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnline import params
from burnline.functions.dates import lookback_window
from burnline.operators.upsert import (
    PARTITION_COL,
    month_of_file,
    ntz_literal,
    read_daily_table,
    reject_null_keys,
    with_month,
    write_daily_table,
)
from burnline.plans import activity, jobs, loads, quality, supply
from burnline.plans.erasure import checked_users, is_listed, write_without_users
from burnline.plans.sql_functions import BASELINES_BY_COVERAGE, publish_functions
from burnline.schemas import FOOD_BALANCE
from burnline.session import run_folder
from burnline.sources import csv_chunks
from burnline.sources.standing import change_rows, current_version, read_standing, replace_table, working_copy
from burnline.sources.tables import read_table

log = logging.getLogger(__name__)

# The names under which SQL can read the relations of the model.
VIEWS = {
    "staged_supply": "stage_supply",
    "staged_activity": "stage_activity",
    "country_year": "country_year_supply",
    "baseline": "world_baseline",
    "nearest_match": "nearest_country_match",
    "supply_fact": "world_supply_fact",
    "daily_fact": "personal_vs_world",
}
FACT_KEY = ["user_id", "activity_date"]


def publish_views(relations: dict[str, DataFrame]) -> None:
    """Make the relations of the model readable by name in SQL, without storing them.

    The baseline and the daily fact can also be called like functions, with other parameters than the build's.
    """
    for relation, name in VIEWS.items():
        relations[relation].createOrReplaceTempView(name)
    publish_functions(relations["daily_fact"].sparkSession)


def report_failures(tests: DataFrame) -> int:
    """Log every declared test that fails; returns how many do."""
    failed = tests.where("failures > 0").collect()
    for t in failed:
        log.warning("data test %s failed with %d rows", t["test_name"], t["failures"])
    return len(failed)


def build_from_landing(
    spark: SparkSession,
    supply_folder: str,
    exclusions_file: str,
    responses: DataFrame,
    tables_dir: str,
    now: dt.datetime = jobs.AS_OF_NOW,
    min_count: int = params.MIN_COVERAGE,
    factor: float = params.CLASS_FACTOR,
) -> DataFrame:
    """Build everything from what has landed, and return the daily fact.

    ``tables_dir`` receives standing tables, replacing their content: ``food_balance``, ``daily_activity`` and
    both facts, and what was rejected on the way, ``food_balance_rejects`` and ``activity_responses_rejects``.
    All relations of the model can be read by name afterwards, and failures of its tests are logged.
    """
    at = lambda name: f"{tables_dir}/{name}"
    exclusions = csv_chunks.read_exclusions(spark, exclusions_file)
    csv_chunks.load_landed_supply(spark, supply_folder, at("food_balance"), at("food_balance_rejects"))
    replace_table(loads.rejected_payloads(responses), at("activity_responses_rejects"))
    batch = loads.stamped_batch(loads.latest_response_per_day(responses), ntz_literal(now))
    write_daily_table(reject_null_keys(batch), at("daily_activity"))

    raw = read_standing(spark, at("food_balance"), FOOD_BALANCE)
    daily = read_daily_table(spark, at("daily_activity"))
    relations = jobs.model_relations(raw, exclusions, daily, min_count, factor, store=True)
    for relation in ("supply_fact", "daily_fact"):
        relations[relation] = jobs.published(relations[relation], VIEWS[relation], at(VIEWS[relation]))
    publish_views(relations)
    report_failures(quality.model_test_suite(relations))
    return relations["daily_fact"]


def write_daily_fact(fact: DataFrame, path: str) -> None:
    """Make ``fact`` the whole standing fact table, laid out for changes of single days."""
    replace_table(with_month(fact), path, [PARTITION_COL], near=["activity_date"])


def refresh_daily_fact(
    spark: SparkSession,
    fact_path: str,
    daily: DataFrame,
    country_year: DataFrame,
    changed: DataFrame,
    min_count: int = params.MIN_COVERAGE,
    factor: float = params.CLASS_FACTOR,
) -> None:
    """Bring the standing fact up to date with ``daily``, of which the user-days in ``changed`` have changed.

    Only those days are matched and classed anew, and files without them stay as they are. If the world
    baseline is another than that of the stored rows, every row changes and the fact is built anew.
    """
    baseline = supply.world_baseline(country_year, min_count)
    fact = lambda rows, base: activity.personal_vs_world(rows, country_year, base, factor)
    schema = fact(daily, baseline).schema
    world = ["baseline_year", "world_avg_kcal_per_capita_per_day"]
    now, before = baseline.select(*world).first(), read_standing(spark, fact_path, schema).select(*world).first()
    if now is None or before is None or now[0] != before[0] or not math.isclose(now[1], before[1], rel_tol=1e-12):
        write_daily_fact(fact(daily, baseline), fact_path)
        return
    # Sums of the same figures can differ in their last digit; all rows keep the one they have.
    stored_baseline = spark.createDataFrame([tuple(before)], baseline.select(*world).schema)
    with working_copy(changed.select(*FACT_KEY).distinct(), "changed-days") as days:
        months = {r[0] for r in with_month(days).select(PARTITION_COL).distinct().collect()}
        if not months:
            return
        new = fact(daily.join(days, FACT_KEY, "left_semi"), stored_baseline)

        def updated(held: DataFrame) -> DataFrame:
            return with_month(held.join(days, FACT_KEY, "left_anti").unionByName(new))

        change_rows(
            spark, fact_path, schema, days, FACT_KEY, updated, [PARTITION_COL], near=["activity_date"],
            may_hold=lambda file: month_of_file(file) in months,
        )


def scheduled_morning_run(
    spark: SparkSession,
    base_dir: str,
    today: dt.date = jobs.REFRESH_TODAY,
    now: dt.datetime = jobs.REFRESH_NOW,
    days: int = params.LOOKBACK_DAYS,
    min_count: int = params.MIN_COVERAGE,
    factor: float = params.CLASS_FACTOR,
    table_path: str | None = None,
    fact_path: str | None = None,
) -> DataFrame:
    """Load the last days' responses into the daily table, carry the changes into the fact, and test it.

    Standing tables at ``table_path`` and ``fact_path`` are used as they are; missing ones start from the stored
    tables of ``base_dir``. Returns the whole fact.
    """
    start, end = lookback_window(today, days)
    daily_path = jobs.daily_table(spark, base_dir, "morning", table_path)
    fact_path = fact_path or run_folder(spark, "morning-fact")
    cy = jobs.country_years(spark, base_dir)
    with working_copy(cy, "country-years") as country_year:
        if current_version(spark, fact_path) is None:
            baseline = supply.world_baseline(country_year, min_count)
            daily = read_daily_table(spark, daily_path)
            write_daily_fact(activity.personal_vs_world(daily, country_year, baseline, factor), fact_path)
        affected = jobs.refresh_window(
            spark, daily_path, jobs.responses(spark, base_dir), start, end, now, quarantine_path=f"{daily_path}-rejects"
        )
        log.warning("scheduled morning of %s: %d rows updated or inserted", today, affected)
        daily = read_daily_table(spark, daily_path)
        written = F.col("activity_date").between(F.lit(start), F.lit(end)) & (F.col("ingested_at") == ntz_literal(now))
        refresh_daily_fact(spark, fact_path, daily, country_year, daily.where(written), min_count, factor)
        baseline = supply.world_baseline(country_year, min_count)
        fact = read_standing(spark, fact_path, activity.personal_vs_world(daily, country_year, baseline, factor).schema)
        report_failures(quality.daily_fact_tests(fact, supply.world_supply_fact(country_year)))
    return fact


def supply_release_update(
    spark: SparkSession, base_dir: str, table_path: str | None = None
) -> DataFrame:
    """Take in a new release of the supply statistics and report every figure that differs.

    The standing raw table at ``table_path``, or one started from the stored table of ``base_dir``, takes the rows
    of the new release. Row, area and element counts and the span of years are logged.
    """
    path = table_path or run_folder(spark, "supply-release")
    if current_version(spark, path) is None:
        replace_table(jobs.raw_supply(spark, base_dir), path)
    old = read_standing(spark, path, FOOD_BALANCE)
    csv_chunks.load_supply_csv(jobs.supply_csv_lines(spark, base_dir), path, f"{path}-rejects")
    new = read_standing(spark, path, FOOD_BALANCE)
    for check in (supply.supply_row_count, supply.supply_area_count, supply.supply_year_span, supply.supply_element_counts):
        log.warning("after the load: %s", [r.asDict() for r in check(new).collect()])
    return supply.changed_figures(old, new)


def area_name_turnover_approx(spark: SparkSession, base_dir: str, sketches_path: str | None = None) -> DataFrame:
    """Estimated numbers of area names before and after the newest load, and of new and missing ones.

    Each load leaves a sketch of its names, a few kilobytes whatever its size, in the standing table at
    ``sketches_path``; the rows of earlier loads are not read again. The first run sketches the stored table.
    """
    path = sketches_path or run_folder(spark, "area-sketches")
    if current_version(spark, path) is None:
        replace_table(supply.area_sketch(jobs.raw_supply(spark, base_dir)), path)
    new = supply.area_sketch(csv_chunks.supply_csv_rows(jobs.supply_csv_lines(spark, base_dir)))
    last = read_standing(spark, path, new.schema)
    replace_table(new, path)
    return supply.area_turnover(last, read_standing(spark, path, new.schema))


def relation_profile(
    spark: SparkSession, base_dir: str, min_count: int = params.MIN_COVERAGE, factor: float = params.CLASS_FACTOR
) -> DataFrame:
    """Gaps and variety of every column of the model's relations, all of which can be read by name afterwards."""
    exclusions = read_table(spark, base_dir, "area_exclusions")
    relations = jobs.model_relations(
        jobs.raw_supply(spark, base_dir), exclusions, jobs.staged_activity(spark, base_dir), min_count, factor
    )
    publish_views(relations)
    return quality.column_profiles({name: spark.table(name) for name in VIEWS.values()})


def coverage_sensitivity(
    spark: SparkSession, base_dir: str, min_counts: Sequence[int] = (1, 10, 25, 50, 100, 150, 200)
) -> DataFrame:
    """How far the comparison depends on the number of complete countries that a baseline year must have.

    One row per entry of ``min_counts``: the baseline it leads to (null if no year has as many countries), the days
    with a measured burn, and those above that baseline.
    """
    exclusions = read_table(spark, base_dir, "area_exclusions")
    publish_views(jobs.model_relations(jobs.raw_supply(spark, base_dir), exclusions, jobs.staged_activity(spark, base_dir)))
    return spark.sql(BASELINES_BY_COVERAGE, {"min_counts": F.array(*[F.lit(int(n)) for n in sorted(set(min_counts))])})


PERSONAL_TABLES = ["activity_points", "activity_responses", "daily_activity", "user_homes"]


def forget_users(
    spark: SparkSession,
    base_dir: str,
    user_ids: Sequence[int],
    min_count: int = params.MIN_COVERAGE,
    factor: float = params.CLASS_FACTOR,
    tables_dir: str | None = None,
) -> DataFrame:
    """Erase users who withdraw from all personal tables and the published fact; report what was removed.

    The tables are written anew into ``tables_dir`` (default: a fresh folder), beside copies of the two supply
    tables, so that folder can take the place of ``base_dir`` in every job. It never holds the users' rows, not even in
    earlier versions. Remove the old folder and other published facts once readers have moved: this job
    deletes nothing that it did not make.
    """
    users = checked_users(user_ids)
    folder = tables_dir or run_folder(spark, "without-users")
    tables = {name: read_table(spark, base_dir, name) for name in PERSONAL_TABLES}
    split = {name: (rows.where(~is_listed(users)), rows.where(is_listed(users))) for name, rows in tables.items()}
    for name in ("food_balance", "area_exclusions"):
        read_table(spark, base_dir, name).write.parquet(f"{folder}/{name}.parquet")
    country_year = jobs.country_years(spark, folder)
    baseline = supply.world_baseline(country_year, min_count)
    stay, go = (activity.personal_vs_world(activity.stage_activity(d), country_year, baseline, factor) for d in split["daily_activity"])
    report = write_without_users(spark, {**split, "personal_vs_world": (stay, go)}, users, folder)
    log.warning("tables without %d users are in %s", len(users), folder)
    return report
