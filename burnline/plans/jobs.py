"""Runnable jobs: each reads the raw tables from a folder and returns its result DataFrame.

Every function here takes ``(spark, base_dir)``, where ``base_dir`` holds the raw tables as
``<name>.parquet``, plus keyword parameters with the defaults of the comparison. Jobs that
maintain a stored table write it under the session's shared checkpoint folder and return the
table as written.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnline import params
from burnline.functions.dates import check_range, local_time_utc, lookback_window
from burnline.operators.upsert import (
    create_daily_table,
    daily_table_exists,
    ntz_literal,
    read_daily_table,
    upsert_daily_table,
    write_daily_table,
)
from burnline.plans import activity, loads, quality, supply, trends
from burnline.plans.comments import toxic_span_truth as toxic_words
from burnline.plans.payload_shapes import payload_shape_changes as shapes_of
from burnline.schemas import FOOD_BALANCE, METRIC_COLUMNS
from burnline.session import ensure_checkpoint_dir, run_folder
from burnline.sources import csv_chunks
from burnline.sources.standing import read_standing, replace_table, working_copy
from burnline.sources.tables import read_table, staged, stream_path
from burnline.streaming.points import read_rollup_table, start_points_rollup
from burnline.streaming.responses import start_response_quarantine, start_response_upsert


# World side.


def raw_supply(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "food_balance")


def staged_supply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged supply rows: kcal supply at the grand total and population, codes as text."""
    return supply.stage_supply(raw_supply(spark, base_dir))


def country_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country-years with kcal supply and population side by side, aggregates removed."""
    return supply.country_year_supply(
        staged_supply(spark, base_dir), read_table(spark, base_dir, "area_exclusions")
    )


def yearly_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete country rows per year, which decide the baseline year."""
    return supply.yearly_coverage(country_years(spark, base_dir))


def yearly_weighted_supply(
    spark: SparkSession, base_dir: str, min_count: int = params.MIN_COVERAGE
) -> DataFrame:
    """Population-weighted world mean supply for every year, flagged when covered."""
    return supply.yearly_weighted_supply(country_years(spark, base_dir), min_count)


def world_baseline(spark: SparkSession, base_dir: str, min_count: int = params.MIN_COVERAGE) -> DataFrame:
    """Weighted world mean supply of the latest covered year (zero or one row)."""
    return supply.world_baseline(country_years(spark, base_dir), min_count)


def published(df: DataFrame, name: str, table_path: str | None) -> DataFrame:
    """Make ``df`` the content of a standing fact table, and return it as written.

    It lives at ``table_path`` or, by default, under a lasting name in the shared folder. Results of
    earlier runs stay readable.
    """
    path = table_path or f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/burnline-tables/{name}"
    replace_table(df, path)
    return read_standing(df.sparkSession, path, df.schema)


def world_supply_fact(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Publish the world-side fact: every country-year with a supply value."""
    fact = supply.world_supply_fact(country_years(spark, base_dir))
    return published(fact, "world_supply_fact", table_path)


def supply_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return supply.supply_row_count(raw_supply(spark, base_dir))


def supply_area_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return supply.supply_area_count(raw_supply(spark, base_dir))


def approx_area_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return supply.approx_area_count(raw_supply(spark, base_dir))


def supply_year_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return supply.supply_year_span(raw_supply(spark, base_dir))


def supply_element_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return supply.supply_element_counts(raw_supply(spark, base_dir))


# Personal side.


def staged_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored daily table as a typed pass-through."""
    return activity.stage_activity(read_table(spark, base_dir, "daily_activity"))


def nearest_country_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest country-year of each user's day by calories against kcal supply."""
    return activity.nearest_country_match(staged_activity(spark, base_dir), country_years(spark, base_dir))


def personal_vs_world(
    spark: SparkSession,
    base_dir: str,
    min_count: int = params.MIN_COVERAGE,
    factor: float = params.CLASS_FACTOR,
    table_path: str | None = None,
) -> DataFrame:
    """Publish the flagship fact: every stored day with match, baseline, excess, ratio and class."""
    cy = country_years(spark, base_dir)
    daily = staged_activity(spark, base_dir)
    with working_copy(activity.nearest_country_match(daily, cy), "nearest-matches") as best:
        fact = activity.personal_vs_world(daily, cy, supply.world_baseline(cy, min_count), factor, best=best)
        return published(fact, "personal_vs_world", table_path)


def classified_days(
    spark: SparkSession, base_dir: str, min_count: int = params.MIN_COVERAGE, factor: float = params.CLASS_FACTOR
) -> DataFrame:
    """Every stored day with its class."""
    return activity.classified_days(
        staged_activity(spark, base_dir), world_baseline(spark, base_dir, min_count), factor
    )


def class_share(
    spark: SparkSession, base_dir: str, min_count: int = params.MIN_COVERAGE, factor: float = params.CLASS_FACTOR
) -> DataFrame:
    """Share of each user's stored days per sustainability class."""
    return activity.class_share(classified_days(spark, base_dir, min_count, factor))


def weekday_class_breakdown(
    spark: SparkSession, base_dir: str, min_count: int = params.MIN_COVERAGE, factor: float = params.CLASS_FACTOR
) -> DataFrame:
    """Stored days per weekday and sustainability class over all users."""
    return activity.weekday_class_breakdown(classified_days(spark, base_dir, min_count, factor))


def threshold_sensitivity(
    spark: SparkSession,
    base_dir: str,
    factors: tuple[float, ...] = (1.0, 1.1, 1.25, 1.5),
    min_count: int = params.MIN_COVERAGE,
) -> DataFrame:
    """Measured days above the world baseline at several multiples, per user."""
    return activity.threshold_sensitivity(
        staged_activity(spark, base_dir), world_baseline(spark, base_dir, min_count), factors
    )


def monthly_class_trend(
    spark: SparkSession, base_dir: str, min_count: int = params.MIN_COVERAGE, factor: float = params.CLASS_FACTOR
) -> DataFrame:
    """Share of each sustainability class per user and calendar month."""
    return trends.monthly_class_trend(classified_days(spark, base_dir, min_count, factor))


def country_supply_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly change of kcal supply and population per country."""
    return trends.country_supply_trend(country_years(spark, base_dir))


def match_country_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each country-year is the nearest match, over all users."""
    return trends.match_country_frequency(nearest_country_match(spark, base_dir))


def personal_vs_home_country(
    spark: SparkSession, base_dir: str, factor: float = params.CLASS_FACTOR
) -> DataFrame:
    """Every stored day against the food supply of the user's own country."""
    homes = read_table(spark, base_dir, "user_homes")
    return trends.personal_vs_home_country(
        staged_activity(spark, base_dir), homes, country_years(spark, base_dir), factor
    )


def humanity_scaled_demand(
    spark: SparkSession, base_dir: str, min_count: int = params.MIN_COVERAGE
) -> DataFrame:
    """World supply over the demand if everyone burned as much as each user."""
    return trends.humanity_scaled_demand(
        staged_activity(spark, base_dir), country_years(spark, base_dir), min_count
    )


def humanity_share_below_burn(
    spark: SparkSession, base_dir: str, min_count: int = params.MIN_COVERAGE
) -> DataFrame:
    """Share of the world's population supplied with less than each day's burn."""
    return trends.humanity_share_below_burn(
        staged_activity(spark, base_dir), country_years(spark, base_dir), min_count
    )


def food_item_sum_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published total supply against the sum over single foods, per country-year."""
    return trends.food_item_sum_drift(raw_supply(spark, base_dir), read_table(spark, base_dir, "area_exclusions"))


def exercise_break_even(
    spark: SparkSession, base_dir: str, min_count: int = params.MIN_COVERAGE, factor: float = params.CLASS_FACTOR
) -> DataFrame:
    """How each user's burn rises with active minutes, and how many make a day globally unsustainable."""
    baseline = world_baseline(spark, base_dir, min_count)
    return trends.exercise_break_even(staged_activity(spark, base_dir), baseline, factor)


def world_share_passed_at(
    spark: SparkSession, base_dir: str, min_count: int = params.MIN_COVERAGE, tz: str = params.LOCAL_TZ
) -> DataFrame:
    """The time of each local day at which a user has burned what the world supplies per person."""
    return trends.world_share_passed_at(points(spark, base_dir), world_baseline(spark, base_dir, min_count), tz)


def toxic_span_truth(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that most readers of a comment marked as toxic."""
    return toxic_words(read_table(spark, base_dir, "comments"), read_table(spark, base_dir, "comment_marks"))


def day_bounds(spark: SparkSession, base_dir: str, tz: str = params.LOCAL_TZ) -> DataFrame:
    """Local-midnight request window of every stored date, in epoch milliseconds."""
    return activity.day_bounds_table(staged_activity(spark, base_dir), tz)


def activity_gap_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing days inside each (user, family)'s stored span: the days a backfill should fetch."""
    return activity.activity_gap_days(staged_activity(spark, base_dir))


def calorie_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of daily calories per user."""
    return activity.calorie_quantiles_approx(staged_activity(spark, base_dir))


# Loads. Jobs that maintain the stored daily table copy it from ``base_dir`` into a working table
# under the shared checkpoint folder (partitioned by month), apply the load there and return the
# table as written. The default clock values describe one reproducible run over the landed data:
# the full load runs after the last stored day, the scheduled refresh on an ordinary morning.

AS_OF_NOW = dt.datetime(2026, 3, 1, 5, 0, 0)  # UTC wall time, 06:00 in Copenhagen
REFRESH_TODAY = dt.date(2025, 11, 20)
REPLAY_FIRST = dt.date(2025, 11, 17)
REFRESH_NOW = dt.datetime(2025, 11, 20, 5, 0, 0)
BACKFILL_START, BACKFILL_END = dt.date(2025, 1, 1), dt.date(2025, 1, 31)
POINTS_START, POINTS_END = dt.date(2025, 2, 1), dt.date(2025, 2, 28)
FRESHNESS_MAX_AGE_HOURS = 72.0

log = logging.getLogger(__name__)


def responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "activity_responses")


def extract_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four daily metrics of every valid landed response."""
    return loads.extract_daily_metrics(responses(spark, base_dir))


def rejected_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed responses that are not valid JSON or carry mistyped numbers."""
    return loads.rejected_payloads(responses(spark, base_dir))


def payload_dataset_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dataset with points of every valid response, with its metric and value."""
    return loads.payload_dataset_values(responses(spark, base_dir))


def latest_response_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest valid response per (user, day, family): the batch for loads."""
    return loads.latest_response_per_day(responses(spark, base_dir))


def payload_shape_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every path and value type in landed responses, with first and last sighting."""
    return shapes_of(responses(spark, base_dir))


def late_correction_days(spark: SparkSession, base_dir: str, days: int = params.LOOKBACK_DAYS) -> DataFrame:
    """Valid responses fetched too late for the scheduled lookback window."""
    return loads.late_correction_days(responses(spark, base_dir), days)


def empty_response_erasures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest empty responses that would erase stored values on the next upsert."""
    return loads.empty_response_erasures(
        loads.latest_response_per_day(responses(spark, base_dir)), staged_activity(spark, base_dir)
    )


def daily_table(spark: SparkSession, base_dir: str, label: str, table_path: str | None = None) -> str:
    """Path of the daily table to load into.

    A standing table at ``table_path`` is used as it is, so that each load builds on the last. If it does
    not exist yet, or no path is given, the stored daily table of ``base_dir`` starts a new one.
    """
    path = table_path or run_folder(spark, label)
    if not table_path or not daily_table_exists(spark, path):
        write_daily_table(staged_activity(spark, base_dir), path)
    return path


def activity_initial_load(spark: SparkSession, base_dir: str, now: dt.datetime = AS_OF_NOW) -> DataFrame:
    """Create the daily table from all landed responses, every row stamped with ``now``."""
    path = run_folder(spark, "initial-load")
    batch = loads.stamped_batch(loads.latest_response_per_day(responses(spark, base_dir)), ntz_literal(now))
    create_daily_table(spark, path, batch)
    return read_daily_table(spark, path)


def activity_merge_upsert(
    spark: SparkSession, base_dir: str, now: dt.datetime = AS_OF_NOW, table_path: str | None = None
) -> DataFrame:
    """Upsert the newest response of every key into the stored daily table."""
    path = daily_table(spark, base_dir, "merge", table_path)
    newest = loads.latest_response_per_day(responses(spark, base_dir))
    batch = loads.stamped_batch(newest, ntz_literal(now))
    affected = upsert_daily_table(spark, path, batch, F.col("_b_ingested_at"))
    log.warning("activity_merge_upsert: %d rows updated or inserted into %s", affected, path)
    return read_daily_table(spark, path)


def refresh_window(
    spark: SparkSession,
    table_path: str,
    landed: DataFrame,
    start: dt.date,
    end: dt.date,
    now: dt.datetime,
    quarantine_path: str | None = None,
) -> int:
    """Upsert the newest valid responses of local days [start, end] fetched by ``now``.

    Invalid responses of the window go to ``quarantine_path`` (appended). Returns the number of
    stored rows updated plus inserted. Keys without a landed response are left untouched.
    """
    now_col = ntz_literal(now)
    window = loads.responses_in_window(landed, start, end, now_col)
    if quarantine_path:
        loads.rejected_payloads(window).write.mode("append").parquet(quarantine_path)
    batch = loads.stamped_batch(loads.latest_response_per_day(window), now_col)
    return upsert_daily_table(spark, table_path, batch, F.col("_b_ingested_at"))


def lookback_refresh(
    spark: SparkSession,
    base_dir: str,
    today: dt.date = REFRESH_TODAY,
    now: dt.datetime = REFRESH_NOW,
    days: int = params.LOOKBACK_DAYS,
    table_path: str | None = None,
) -> DataFrame:
    """The scheduled load: re-read the last ``days`` full local days before ``today``."""
    start, end = lookback_window(today, days)
    path = daily_table(spark, base_dir, "lookback", table_path)
    affected = refresh_window(
        spark, path, responses(spark, base_dir), start, end, now, quarantine_path=f"{path}-rejects"
    )
    log.warning("lookback_refresh %s..%s: %d rows updated or inserted", start, end, affected)
    return read_daily_table(spark, path)


def range_backfill(
    spark: SparkSession,
    base_dir: str,
    start: dt.date | None = BACKFILL_START,
    end: dt.date | None = BACKFILL_END,
    now: dt.datetime = AS_OF_NOW,
    table_path: str | None = None,
) -> DataFrame:
    """Backfill an explicit inclusive range of local days; the range is checked before reading."""
    start, end = check_range(start, end)
    path = daily_table(spark, base_dir, "backfill", table_path)
    affected = refresh_window(
        spark, path, responses(spark, base_dir), start, end, now, quarantine_path=f"{path}-rejects"
    )
    log.warning("range_backfill %s..%s: %d rows updated or inserted", start, end, affected)
    return read_daily_table(spark, path)


def points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "activity_points")


def local_day_rollup(spark: SparkSession, base_dir: str, tz: str = params.LOCAL_TZ) -> DataFrame:
    """Daily metric totals per user, family and local day from raw device points."""
    return loads.local_day_rollup(points(spark, base_dir), tz).select(
        "user_id", "source_family", "activity_date", *METRIC_COLUMNS
    )


def points_refresh_upsert(
    spark: SparkSession,
    base_dir: str,
    start: dt.date | None = POINTS_START,
    end: dt.date | None = POINTS_END,
    now: dt.datetime = AS_OF_NOW,
    table_path: str | None = None,
) -> DataFrame:
    """Roll raw points up to local days of [start, end] and upsert those days.

    A point without a device family rolls up into a day without one, which is a key like any other: the
    first run inserts it and later runs update it.
    """
    start, end = check_range(start, end)
    path = daily_table(spark, base_dir, "points-refresh", table_path)
    rollup = loads.local_day_rollup(loads.points_in_days(points(spark, base_dir), start, end))
    batch = loads.rounded_rollup(rollup).withColumn("ingested_at", ntz_literal(now))
    affected = upsert_daily_table(spark, path, batch, F.col("_b_ingested_at"), fail_on_null_key=False)
    log.warning("points_refresh_upsert %s..%s: %d rows updated or inserted", start, end, affected)
    return read_daily_table(spark, path)


def scheduled_loads_replay(
    spark: SparkSession,
    base_dir: str,
    first: dt.date | None = REPLAY_FIRST,
    last: dt.date | None = REFRESH_TODAY,
    days: int = params.LOOKBACK_DAYS,
    table_path: str | None = None,
) -> DataFrame:
    """The scheduled load of every morning from ``first`` to ``last``, each on the table the last one left.

    A correction that is fetched after its day has left the lookback stays missed, as in real operation.
    """
    first, last = check_range(first, last)
    path = daily_table(spark, base_dir, "replay", table_path)
    landed = responses(spark, base_dir)
    for n in range((last - first).days + 1):
        today = first + dt.timedelta(days=n)
        start, end = lookback_window(today, days)
        affected = refresh_window(
            spark, path, landed, start, end, local_time_utc(today, 6), quarantine_path=f"{path}-rejects"
        )
        log.warning("scheduled load of %s: %d rows updated or inserted", today, affected)
    return read_daily_table(spark, path)


def rollup_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored days that disagree with, or are missing from, the totals of raw points."""
    rollup = staged(loads.local_day_rollup(points(spark, base_dir)), "point-totals")
    return loads.rollup_reconciliation(rollup, staged_activity(spark, base_dir))


def source_freshness(
    spark: SparkSession,
    base_dir: str,
    now: dt.datetime = AS_OF_NOW,
    max_age_hours: float = FRESHNESS_MAX_AGE_HOURS,
) -> DataFrame:
    """Latest write per user and family, flagged stale when older than the allowed age."""
    return activity.source_freshness(staged_activity(spark, base_dir), now, max_age_hours)


# Bulk CSV load of the supply statistics.


def supply_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fbs_chunk_lines")


def supply_csv_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every matching CSV chunk into the typed raw supply table, replacing it."""
    folder = run_folder(spark, "supply-csv")
    table_path, rejects_path = f"{folder}/food_balance", f"{folder}/food_balance_rejects"
    csv_chunks.load_supply_csv(supply_csv_lines(spark, base_dir), table_path, rejects_path)
    return read_standing(spark, table_path, FOOD_BALANCE)


def supply_csv_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines of matching CSV chunks that the bulk load rejects."""
    return csv_chunks.supply_csv_rejects(supply_csv_lines(spark, base_dir))


# Data tests.


def check_supply_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_supply_not_null(staged_supply(spark, base_dir))


def check_supply_accepted_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_supply_accepted_codes(staged_supply(spark, base_dir))


def check_activity_key_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_activity_key_unique(staged_activity(spark, base_dir))


def check_country_year_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_country_year_unique(country_years(spark, base_dir))


def check_supply_fact_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_supply_fact_unique(supply.world_supply_fact(country_years(spark, base_dir)))


def check_class_accepted(
    spark: SparkSession, base_dir: str, min_count: int = params.MIN_COVERAGE, factor: float = params.CLASS_FACTOR
) -> DataFrame:
    return quality.check_class_accepted(classified_days(spark, base_dir, min_count, factor))


def check_match_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_match_not_null(nearest_country_match(spark, base_dir))


def check_range_exceeds(
    spark: SparkSession, base_dir: str, min_count: int = params.MIN_COVERAGE, factor: float = params.CLASS_FACTOR
) -> DataFrame:
    cy = country_years(spark, base_dir)
    fact = activity.classified_days(
        staged_activity(spark, base_dir), supply.world_baseline(cy, min_count)
    )
    return quality.check_range_exceeds(fact, supply.world_supply_fact(cy))


def model_relations(
    raw: DataFrame,
    exclusions: DataFrame,
    daily: DataFrame,
    min_count: int = params.MIN_COVERAGE,
    factor: float = params.CLASS_FACTOR,
    store: bool = False,
) -> dict[str, DataFrame]:
    """The staged, intermediate and fact relations of the model, built once and shared.

    The country-year relation feeds the baseline, the matches and the world fact, and the matches
    per calorie value feed both the per-key matches and the daily fact. With ``store`` these are
    written to the shared folder (small tables: one row per country-year, per distinct calorie value and
    per user-day) and every consumer reads them back, so the matching runs once however many read it.
    """
    kept = staged if store else lambda df, label: df
    measures = supply.stage_supply(raw)
    cy = kept(supply.country_year_supply(measures, exclusions), "country-years")
    matches = kept(activity.value_matches(daily, cy), "value-matches")
    best = kept(activity.nearest_country_match(daily, cy, matches=matches), "nearest-matches")
    baseline = supply.world_baseline(cy, min_count)
    return {
        "staged_supply": measures,
        "staged_activity": daily,
        "country_year": cy,
        "nearest_match": best,
        "baseline": baseline,
        "supply_fact": supply.world_supply_fact(cy),
        "daily_fact": activity.personal_vs_world(daily, cy, baseline, factor, best=best),
    }


def stored_model(spark: SparkSession, base_dir: str, min_count: int, factor: float) -> dict[str, DataFrame]:
    exclusions = read_table(spark, base_dir, "area_exclusions")
    return model_relations(
        raw_supply(spark, base_dir), exclusions, staged_activity(spark, base_dir), min_count, factor, store=True
    )


def model_test_suite(
    spark: SparkSession, base_dir: str, min_count: int = params.MIN_COVERAGE, factor: float = params.CLASS_FACTOR
) -> DataFrame:
    """All twenty-five declared data tests with their failing-row counts.

    The shared intermediate tables are written to the shared folder first, so the tests read them instead
    of recomputing the matching per test.
    """
    return quality.model_test_suite(stored_model(spark, base_dir, min_count, factor))


def marts_build(
    spark: SparkSession, base_dir: str, min_count: int = params.MIN_COVERAGE, factor: float = params.CLASS_FACTOR
) -> DataFrame:
    """Build the model: write both fact tables, then run every declared test over them.

    The country-year relation and the matches per calorie value are written once (small tables)
    and read back by the baseline, the per-key matches and both facts. The two facts are written
    as tables, replacing earlier content, and the tests run over the tables as written. Returns
    the test results with the row counts of the two published tables.
    """
    folder = run_folder(spark, "marts")
    rel = stored_model(spark, base_dir, min_count, factor)
    supply_fact = published(rel["supply_fact"], "world_supply_fact", f"{folder}/world_supply_fact")
    daily_fact = published(rel["daily_fact"], "personal_vs_world", f"{folder}/personal_vs_world")
    built = dict(rel)
    built.update({"supply_fact": supply_fact, "daily_fact": daily_fact})
    sizes = supply_fact.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("world_supply_fact").alias("table_name"), "n"
    ).unionByName(
        daily_fact.agg(F.count(F.lit(1)).alias("n")).select(F.lit("personal_vs_world").alias("table_name"), "n")
    )
    suite = quality.model_test_suite(built)
    table_of = {"supply_fact": "world_supply_fact", "daily_fact": "personal_vs_world"}
    mapping = F.create_map(*[F.lit(x) for kv in table_of.items() for x in kv])
    return suite.withColumn("table_name", mapping[F.col("relation")]).join(
        F.broadcast(sizes.withColumnRenamed("n", "table_rows")), "table_name", "left"
    ).drop("table_name")


# Streaming loads. Each runs its stream over the files landed so far and stops; the same
# functions in ``burnline.streaming`` run continuously with a processing-time trigger.


def stream_upsert(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Incremental load of landed responses into the stored daily table, order-independent."""
    path = daily_table(spark, base_dir, "stream-upsert", table_path)
    landed = stream_path(base_dir, "activity_responses")
    loads_running = [
        start_response_upsert(spark, landed, path, f"{path}-work"),
        start_response_quarantine(spark, landed, f"{path}-rejects", f"{path}-work"),
    ]
    for query in loads_running:
        query.awaitTermination()
    return read_daily_table(spark, path)


def stream_points_rollup(spark: SparkSession, base_dir: str, late_days: int = 30) -> DataFrame:
    """Local-day totals maintained from the point stream, counting late points."""
    folder = run_folder(spark, "stream-points")
    query = start_points_rollup(
        spark,
        stream_path(base_dir, "activity_points"),
        f"{folder}/rollup",
        f"{folder}/checkpoint",
        late_days=late_days,
    )
    query.awaitTermination()
    return read_rollup_table(spark, f"{folder}/rollup")
