"""Reports that carry the comparison further: over time, by country, and for humanity as a whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burnline import params
from burnline.functions.columns import code_text, metric_of, safe_ratio, signed_excess
from burnline.functions.dates import local_date
from burnline.operators.relational import one_row
from burnline.plans.activity import CALORIES
from burnline.plans.supply import KCAL, POPULATION, checked_population, complete_rows, world_totals
from burnline.schemas import DAILY_KEY

CLASSES = [params.CLASS_WITHIN, params.CLASS_ABOVE, params.CLASS_UNSUSTAINABLE, params.CLASS_UNKNOWN]


def monthly_class_trend(classified: DataFrame) -> DataFrame:
    """Share of each of the four classes in each user's days of a calendar month, zero shares included.

    One grouped pass counts all classes at once, combined map-side.
    """
    label = F.col("world_sustainability_class")
    counts = classified.groupBy("user_id", F.trunc("activity_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), *[F.count_if(label == c).alias(c) for c in CLASSES]
    )
    rows = F.array(*[F.struct(F.lit(c).alias("world_sustainability_class"), F.col(c).alias("day_count")) for c in CLASSES])
    return counts.select("user_id", "month", "days", F.inline(rows)).select(
        "user_id", "month", "world_sustainability_class", "day_count", (F.col("day_count") / F.col("days")).alias("share")
    )


def country_supply_trend(country_year: DataFrame) -> DataFrame:
    """Yearly change of supply and population per area code, whatever the spellings of its name.

    A change compares with the calendar year before; a gap of years is not bridged.
    """
    years = (
        country_year.where("area_code IS NOT NULL AND year IS NOT NULL")
        .groupBy("area_code", "year")
        .agg(F.min("country_name").alias("_name"), F.max(KCAL).alias(KCAL), F.max(POPULATION).alias(POPULATION))
    )
    country = Window.partitionBy("area_code")
    year_before = country.orderBy("year").rangeBetween(-1, -1)
    change = lambda c: (F.col(c) - F.first(c).over(year_before))
    return years.select(
        "area_code",
        F.min("_name").over(country).alias("country_name"),
        "year",
        KCAL,
        POPULATION,
        change(KCAL).alias("kcal_change"),
        change(POPULATION).alias("population_change"),
    )


def match_country_frequency(matches: DataFrame) -> DataFrame:
    """How many user-days, and how many users, each country-year is the nearest match of.

    Days are counted per user first, so that a country-year holding most matches is combined in many
    tasks. The total is taken over the result, which has one row per country-year.
    """
    match = ["closest_country_name", "closest_year", "closest_kcal_per_capita_per_day"]
    per_user = matches.groupBy(*match, "user_id").agg(F.count(F.lit(1)).alias("days"))
    per_match = per_user.groupBy(*match).agg(
        F.sum("days").alias("match_count"), F.count(F.lit(1)).alias("user_count")
    )
    total = F.sum("match_count").over(Window.partitionBy(F.lit(0)))
    return per_match.select(*match, "match_count", "user_count", (F.col("match_count") / total).alias("match_share"))


def personal_vs_home_country(
    daily: DataFrame, homes: DataFrame, country_year: DataFrame, factor: float = params.CLASS_FACTOR
) -> DataFrame:
    """Every stored day against the latest known supply of the user's home country.

    Days of users without a home, or whose home has no supply value, are kept with NULLs.
    """
    latest = (
        country_year.where(F.col(KCAL).isNotNull() & F.col("year").isNotNull())
        .groupBy("area_code")
        .agg(F.max(F.struct("year", KCAL)).alias("latest"))
    )
    home = homes.select("user_id", F.col("area_code").alias("home_area_code")).join(
        latest, code_text(F.col("home_area_code")) == F.col("area_code"), "left"
    )
    c, h = F.col(CALORIES), F.col(f"latest.{KCAL}")
    return daily.join(home, "user_id", "left").select(
        "user_id",
        "activity_date",
        "source_family",
        CALORIES,
        "home_area_code",
        F.col("latest.year").alias("home_year"),
        h.alias("home_kcal_per_capita_per_day"),
        signed_excess(c, h).alias("kcal_excess_vs_home"),
        safe_ratio(c, h).alias("home_equivalent_persons"),
        (c > F.lit(float(factor)) * h).alias("exceeds_home_supply"),
    )


def humanity_scaled_demand(
    daily: DataFrame, country_year: DataFrame, min_count: int = params.MIN_COVERAGE
) -> DataFrame:
    """Would the world's food supply suffice if everyone burned as much as this user? Below 1 it would not.

    Populations are in thousands of persons. Empty when no year is covered.
    """
    world = one_row(world_totals(country_year, min_count), "baseline_year", "world_population", "weighted_sum")
    users = daily.where(F.col(CALORIES).isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("days_measured"), F.avg(CALORIES).alias("mean_calories_burned_kcal")
    )
    scaled = users.select("*", world.alias("_world")).where(F.col("_world").isNotNull()).select(
        "user_id",
        "days_measured",
        "mean_calories_burned_kcal",
        "_world.baseline_year",
        "_world.world_population",
        (F.col("_world.weighted_sum") * 1000).alias("supply_kcal_per_day"),
        (F.col("_world.world_population") * F.col("mean_calories_burned_kcal") * 1000).alias("demand_kcal_per_day"),
    )
    return scaled.withColumn(
        "supply_per_demand", safe_ratio(F.col("supply_kcal_per_day"), F.col("demand_kcal_per_day"))
    )


def population_below(country_year: DataFrame, min_count: int = params.MIN_COVERAGE) -> DataFrame:
    """For the baseline year, the population at or below each supply value, as one sorted array.

    At most one row, and its array has one entry per country at most. ``jumps`` are the steps of a binary
    search over it.
    """
    up_to = Window.partitionBy("year").orderBy(KCAL)  # equal supplies share one total
    steps = complete_rows(country_year).select("year", KCAL, F.sum(POPULATION).over(up_to).alias("up_to"))
    years = steps.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_set(F.struct(KCAL, "up_to"))).alias("steps"),
        F.max("up_to").alias("total"),
    )
    latest = years.where(F.col("n") >= min_count).agg(F.max_by(F.struct("*"), "year").alias("b")).where("b IS NOT NULL")
    return latest.select(
        F.col("b.year").alias("baseline_year"),
        F.col("b.steps").alias("steps"),
        checked_population(F.col("b.total")).alias("total"),
        F.expr("transform(sequence(CAST(log2(size(b.steps)) AS INT), 0, -1), k -> shiftleft(1, k))").alias("jumps"),
    )


def humanity_share_below_burn(
    daily: DataFrame, country_year: DataFrame, min_count: int = params.MIN_COVERAGE
) -> DataFrame:
    """Per measured day, the share of the world's population supplied with less than the user burned.

    Each day searches the one sorted array of supplies, so the days are neither shuffled nor joined.
    """
    world = one_row(population_below(country_year, min_count), "baseline_year", "steps", "total", "jumps")
    measured = daily.where(F.col(CALORIES).isNotNull()).select(
        "user_id", "activity_date", "source_family", CALORIES, world.alias("_world")
    )
    # How many of the sorted supplies lie below the day's calories.
    below = F.expr(
        f"aggregate(_world.jumps, 0, (n, k) -> IF(get(_world.steps, n + k - 1).{KCAL} < {CALORIES}, n + k, n))"
    )
    share = F.expr("coalesce(get(_world.steps, _below - 1).up_to, 0D) / _world.total")
    return measured.where("_world IS NOT NULL").withColumn("_below", below).select(
        "user_id",
        "activity_date",
        "source_family",
        CALORIES,
        "_world.baseline_year",
        share.alias("population_share_below"),
    )


def food_item_sum_drift(
    raw: DataFrame,
    exclusions: DataFrame,
    group_items: Sequence[int] = (params.SUPPLY_ITEM, params.POPULATION_ITEM),
) -> DataFrame:
    """The published total supply of each country-year against the sum over its single foods.

    ``group_items`` are the items that are no single food. Of repeated figures the greatest counts.
    """
    item, total_item = F.col("item_code"), F.lit(params.SUPPLY_ITEM)
    figures = (
        raw.where((F.col("element_code") == params.SUPPLY_ELEMENT) & ((item == total_item) | ~item.isin(list(group_items))))
        .where("area_code IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL")
        .join(exclusions.select("area_code"), "area_code", "left_anti")
        .groupBy("area_code", F.col("year").cast("int").alias("year"), "item_code")
        .agg(F.max("value").alias("value"))
    )
    sums = figures.groupBy("area_code", "year").agg(
        F.max(F.when(item == total_item, F.col("value"))).alias("grand_total_kcal"),
        F.count_if(item != total_item).alias("item_count"),
        F.sum(F.when(item != total_item, F.col("value"))).alias("item_sum_kcal"),
    )
    drift = safe_ratio(F.col("item_sum_kcal") - F.col("grand_total_kcal"), F.col("grand_total_kcal"))
    return sums.withColumn("drift", drift)


def exercise_break_even(daily: DataFrame, baseline: DataFrame, factor: float = params.CLASS_FACTOR) -> DataFrame:
    """Per user, the straight line of daily burn over active minutes, and where it becomes unsustainable.

    The line needs days with different minutes. The break-even needs a burn that rises with them; a slope
    that is zero but for rounding does not count as rising. One grouped pass, combined map-side.
    """
    world = one_row(baseline, "world_avg_kcal_per_capita_per_day")
    c, m = F.col(CALORIES), F.col("active_zone_minutes")
    lines = daily.where(c.isNotNull() & m.isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("days_measured"),
        F.when(F.min(m) < F.max(m), F.regr_intercept(c, m)).alias("rest_burn_kcal"),
        F.when(F.min(m) < F.max(m), F.regr_slope(c, m)).alias("kcal_per_active_minute"),
        ((F.min(c) < F.max(c)) & (F.regr_slope(c, m) > 0) & (F.regr_r2(c, m) > 1e-20)).alias("_rises"),
    )
    bound = F.lit(float(factor)) * F.col("_world.world_avg_kcal_per_capita_per_day")
    minutes = (bound - F.col("rest_burn_kcal")) / F.col("kcal_per_active_minute")
    return lines.select("*", world.alias("_world")).where("_world IS NOT NULL").select(
        "user_id",
        "days_measured",
        "rest_burn_kcal",
        "kcal_per_active_minute",
        F.when(F.col("_rises"), minutes).alias("break_even_minutes"),
    )


def world_share_passed_at(points: DataFrame, baseline: DataFrame, tz: str = params.LOCAL_TZ) -> DataFrame:
    """When in each local day a user has burned more than the world supplies per person, if ever.

    The burn is summed within each minute first, and over the minutes of a day next. So even a day that holds
    a large share of all points is summed by many tasks, and no task orders more than the minutes of a day.
    """
    average = "world_avg_kcal_per_capita_per_day"
    local_day = local_date(F.col("ts"), tz)
    midnight = F.convert_timezone(F.lit(tz), F.lit("UTC"), F.col("activity_date").cast("timestamp_ntz"))
    burned = (
        points.where((metric_of(F.col("data_type")) == "calories") & F.col("value").isNotNull())
        .select("user_id", "source_family", local_day.alias("activity_date"), "ts", "value")
        .withColumn("minute", (F.col("ts") - midnight).cast("interval minute").cast("int"))
        .groupBy(*DAILY_KEY, "minute", "ts")
        .agg(F.sum("value").alias("kcal"))
    )
    within = Window.partitionBy(*DAILY_KEY, "minute").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    running = burned.withColumn("so_far", F.sum("kcal").over(within))
    minutes = running.groupBy(*DAILY_KEY, "minute").agg(F.sum("kcal").alias("kcal"), F.max("so_far").alias("peak"))
    earlier = Window.partitionBy(*DAILY_KEY).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        minutes.withColumn("before", F.coalesce(F.sum("kcal").over(earlier), F.lit(0.0)))
        .withColumn("_world", one_row(baseline, average))
        .where("_world IS NOT NULL")
        .groupBy(*DAILY_KEY)
        .agg(
            F.sum("kcal").alias("calories_burned_kcal"),
            F.max(f"_world.{average}").alias(average),
            F.min(F.when(F.col("before") + F.col("peak") > F.col(f"_world.{average}"), F.struct("minute", "before"))).alias("passing"),
        )
    )
    # Within the minute of passing, the first instant at which the burn exceeds the average.
    points_then = running.select(*[F.col(k).alias(f"_{k}") for k in DAILY_KEY], F.col("minute").alias("_minute"), "ts", "so_far")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in DAILY_KEY]
    exceeds = F.col("passing.before") + F.col("so_far") > F.col(average)
    return (
        days.join(points_then, [*same, F.col("passing.minute") == F.col("_minute"), exceeds], "left")
        .groupBy("user_id", "source_family", "activity_date", "calories_burned_kcal", average, F.col("passing.minute").alias("minutes_into_day"))
        .agg(F.min("ts").alias("passed_at"))
        .select("user_id", "source_family", "activity_date", "calories_burned_kcal", average, "passed_at", "minutes_into_day")
    )
