"""The personal side: staged daily activity, nearest country-year matches and the flagship fact.

The grain of the stored daily table is (user_id, activity_date, source_family), which the store
does not enforce: repeated rows and two device families on one date both occur. Every relation
here keeps those rows as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burnline import params
from burnline.functions.columns import (
    day_name,
    nulls_last,
    safe_ratio,
    signed_excess,
    sustainability_class,
)
from burnline.functions.dates import date_spine, day_bounds
from burnline.operators.nearest import nearest_value_match
from burnline.operators.relational import one_row
from burnline.plans.supply import KCAL
from burnline.schemas import DAILY_ACTIVITY

CALORIES = "calories_burned_kcal"
MATCH_KEYS = ["user_id", "activity_date"]


def stage_activity(raw: DataFrame) -> DataFrame:
    """Typed pass-through of the stored daily table: no filter, no deduplication."""
    return raw.selectExpr(
        *[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in DAILY_ACTIVITY.fields]
    )


def match_candidates(country_year: DataFrame) -> DataFrame:
    """Country-years with a supply value, every year, population ignored."""
    return country_year.where(F.col(KCAL).isNotNull()).select("country_name", "year", KCAL)


def value_matches(daily: DataFrame, country_year: DataFrame, buckets: int | None = None) -> DataFrame:
    """The nearest candidate of every distinct calorie value in ``daily``.

    Matching runs once per distinct value, so a value held by many rows costs one match. Joining
    back is an equi-join on that value, which adaptive execution turns into a broadcast when the
    value table is small at run time and splits when one value is hot. Jobs that need both the
    per-key matches and the daily fact write this table once and pass it to both.
    """
    return nearest_value_match(
        daily.select(CALORIES),
        CALORIES,
        match_candidates(country_year),
        KCAL,
        tie_break=["country_name", "year"],
        carry=["country_name", "year"],
        buckets=buckets,
    )


def _match_order() -> F.Column:
    """Order of matches for one key: distance, then name and year with NULL last, then kcal."""
    return F.struct(
        F.col("distance"),
        nulls_last(F.col("country_name")).alias("n"),
        nulls_last(F.col("year")).alias("y"),
        F.col(KCAL).alias("k"),
        F.col("country_name"),
        F.col("year"),
    )


def nearest_country_match(
    daily: DataFrame,
    country_year: DataFrame,
    keys: Sequence[str] = MATCH_KEYS,
    buckets: int | None = None,
    matches: DataFrame | None = None,
) -> DataFrame:
    """Nearest country-year of each (user, day) by |calories - kcal supply|, over all its rows.

    A key with two families or repeated rows takes the best pair over all of them. Zero calories
    is a value like any other; days without calories get no row. ``matches`` is the result of
    ``value_matches`` for the same inputs when it has been computed already.
    """
    if matches is None:
        matches = value_matches(daily, country_year, buckets)
    rows = daily.where(F.col(CALORIES).isNotNull()).join(matches, CALORIES, "inner")
    best = rows.groupBy(*keys).agg(F.min(_match_order()).alias("m"))
    return best.select(
        *keys,
        F.col("m.country_name").alias("closest_country_name"),
        F.col("m.year").alias("closest_year"),
        F.col("m.k").alias("closest_kcal_per_capita_per_day"),
        F.col("m.distance").alias("kcal_diff"),
    )


def personal_vs_world(
    daily: DataFrame,
    country_year: DataFrame,
    baseline: DataFrame,
    factor: float = params.CLASS_FACTOR,
    keys: Sequence[str] = MATCH_KEYS,
    buckets: int | None = None,
    best: DataFrame | None = None,
) -> DataFrame:
    """The flagship fact: every stored day with its match, the world baseline and its class.

    Plan: rows are matched per distinct calorie value; each key's best match is a grouped
    minimum, combined map-side, so a key holding a huge share of the rows collapses before the
    shuffle. The matches are then joined back to every stored row of the key (NULL-calorie rows
    included) with a left equi-join; a NULL key matches nothing. Adaptive execution splits a hot key
    there only if both sides were shuffled for the join, so large runs store the result of
    ``nearest_country_match`` first and pass it as ``best``. The one-row baseline is attached as a scalar subquery. An empty
    baseline empties the fact.
    """
    if best is None:
        best = nearest_country_match(daily, country_year, keys, buckets)
    rows = daily.join(best, list(keys), "left")
    base = one_row(baseline, "baseline_year", "world_avg_kcal_per_capita_per_day")
    c = F.col(CALORIES)
    w = F.col("_base.world_avg_kcal_per_capita_per_day")
    out = rows.select("*", base.alias("_base")).where(F.col("_base").isNotNull())
    return out.select(
        "user_id",
        "activity_date",
        "source_family",
        day_name(F.col("activity_date")).alias("day_of_week"),
        CALORIES,
        "steps",
        "distance_meters",
        "active_zone_minutes",
        "closest_country_name",
        "closest_year",
        "closest_kcal_per_capita_per_day",
        F.col("kcal_diff").alias("kcal_diff_vs_closest_country"),
        F.col("_base.baseline_year").alias("baseline_year"),
        w.alias("world_avg_kcal_per_capita_per_day"),
        signed_excess(c, w).alias("kcal_excess_vs_world"),
        safe_ratio(c, w).alias("world_equivalent_persons"),
        sustainability_class(c, w, factor).alias("world_sustainability_class"),
    )


def classified_days(daily: DataFrame, baseline: DataFrame, factor: float = params.CLASS_FACTOR) -> DataFrame:
    """Every stored day with its weekday and class; needs no country match. Empty without baseline."""
    base = one_row(baseline, "world_avg_kcal_per_capita_per_day")
    w = F.col("_base.world_avg_kcal_per_capita_per_day")
    return daily.select("user_id", "activity_date", CALORIES, base.alias("_base")).where(F.col("_base").isNotNull()).select(
        "user_id",
        "activity_date",
        day_name(F.col("activity_date")).alias("day_of_week"),
        CALORIES,
        sustainability_class(F.col(CALORIES), w, factor).alias("world_sustainability_class"),
    )


# Reports over classified days.


def class_share(fact: DataFrame) -> DataFrame:
    """Share of each user's rows in each sustainability class (shares of a user sum to 1)."""
    counts = fact.groupBy("user_id", "world_sustainability_class").agg(
        F.count(F.lit(1)).alias("day_count")
    )
    total = F.sum("day_count").over(Window.partitionBy("user_id"))
    return counts.select(
        "user_id",
        "world_sustainability_class",
        "day_count",
        (F.col("day_count") / total).alias("share"),
    )


def weekday_class_breakdown(fact: DataFrame) -> DataFrame:
    """Rows per (weekday, class) over all users, to compare weekends with weekdays."""
    return fact.groupBy("day_of_week", "world_sustainability_class").agg(
        F.count(F.lit(1)).alias("day_count")
    )


def threshold_sensitivity(
    daily: DataFrame, baseline: DataFrame, factors: Sequence[float] = (1.0, 1.1, 1.25, 1.5)
) -> DataFrame:
    """Per factor and user: measured days and days strictly above factor x world average.

    One grouped pass counts all factors at once; the per-factor rows are then unpivoted.
    Empty when there is no baseline.
    """
    base = one_row(baseline, "world_avg_kcal_per_capita_per_day")
    w = F.col("_base.world_avg_kcal_per_capita_per_day")
    c = F.col(CALORIES)
    measured = daily.where(c.isNotNull()).select("user_id", CALORIES, base.alias("_base")).where(
        F.col("_base").isNotNull()
    )
    aggs = [F.count(F.lit(1)).alias("days_measured")]
    aggs += [F.count_if(c > F.lit(float(f)) * w).alias(f"above_{i}") for i, f in enumerate(factors)]
    per_user = measured.groupBy("user_id").agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(float(f)).alias("factor"), F.col(f"above_{i}").alias("days_above"))
                for i, f in enumerate(factors)
            ]
        )
    )
    return per_user.select("user_id", "days_measured", rows.alias("r")).select(
        F.col("r.factor").alias("factor"),
        "user_id",
        "days_measured",
        F.col("r.days_above").cast("bigint").alias("days_above"),
    )


# Reports over the stored daily table.


def source_freshness(daily: DataFrame, now: dt.datetime, max_age_hours: float) -> DataFrame:
    """Latest write and latest day per (user, family); stale when older than the allowed age."""
    threshold = now - dt.timedelta(hours=float(max_age_hours))
    limit = F.lit(threshold.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    latest = daily.groupBy("user_id", "source_family").agg(
        F.max("ingested_at").alias("latest_ingested_at"),
        F.max("activity_date").alias("latest_activity_date"),
    )
    return latest.select(
        "user_id",
        "source_family",
        "latest_ingested_at",
        "latest_activity_date",
        (F.col("latest_ingested_at").isNull() | (F.col("latest_ingested_at") < limit)).alias("stale"),
    )


def day_bounds_table(daily: DataFrame, tz: str = params.LOCAL_TZ) -> DataFrame:
    """Local-midnight start and end (epoch ms) of every stored date, and the day's length."""
    dates = daily.select("activity_date").where(F.col("activity_date").isNotNull()).distinct()
    start, end = day_bounds(F.col("activity_date"), tz)
    return dates.select("activity_date", start.alias("start_ms"), end.alias("end_ms")).withColumn(
        "hours", ((F.col("end_ms") - F.col("start_ms")) / F.lit(3_600_000)).cast("int")
    )


def activity_gap_days(daily: DataFrame) -> DataFrame:
    """Days between each (user, family)'s first and last stored day that have no stored row.

    Stored days are deduplicated first, so a pair holds at most one row per calendar day; the
    following stored day then bounds each gap, and only the missing days are generated.
    """
    days = daily.select("user_id", "source_family", "activity_date").where(
        F.col("activity_date").isNotNull()
    ).distinct()
    nxt = F.lead("activity_date").over(
        Window.partitionBy("user_id", "source_family").orderBy("activity_date")
    )
    spans = days.select("user_id", "source_family", "activity_date", nxt.alias("_next")).where(
        F.datediff(F.col("_next"), F.col("activity_date")) > 1
    )
    return spans.select(
        "user_id",
        "source_family",
        F.explode(
            date_spine(F.date_add(F.col("activity_date"), 1), F.date_sub(F.col("_next"), 1))
        ).alias("activity_date"),
    )


def calorie_quantiles_approx(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per user, the 10th, 50th and 90th percentile of daily calories from mergeable sketches.

    ``accuracy`` 10000 bounds the rank error to 0.0001 x n, well inside the 0.01 x n allowed;
    every reported value is one of the user's values. Sketches combine map-side, so a user with
    a third of all rows never gathers its values in one task.
    """
    q = F.percentile_approx(F.col(CALORIES), [0.1, 0.5, 0.9], accuracy)
    per_user = daily.where(F.col(CALORIES).isNotNull()).groupBy("user_id").agg(q.alias("q"))
    return per_user.select(
        "user_id",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )
