"""The world side: staged supply statistics, country-years, yearly coverage and the baseline.

Relations (all lazy DataFrames):

* ``stage_supply``        the two measures in long form, codes as text
* ``country_year_supply`` one row per (area code, area name, year), measures side by side,
                          aggregate areas removed
* ``yearly_coverage``     complete country rows per year
* ``yearly_weighted_supply`` population-weighted mean per year, flagged when covered
* ``world_baseline``      the weighted mean of the latest covered year (zero or one row)
* ``world_supply_fact``   the published country-year fact
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnline import params
from burnline.functions.columns import code_text
from burnline.operators.relational import pivot_max, weighted_mean_parts

KCAL = "kcal_per_capita_per_day"
POPULATION = "population"


def stage_supply(raw: DataFrame) -> DataFrame:
    """Keep kcal supply at the grand total and population; cast codes to text and rename.

    The code-pair filter runs on the raw numeric codes so that it reaches the Parquet scan as a
    pushed filter; casting first would hide it from the scan. Crossed pairs (population element
    at the grand-total item and vice versa) are dropped. Flags, NULL values and aggregate areas
    are kept.
    """
    kept = raw.where(
        f"(element_code = {params.SUPPLY_ELEMENT} AND item_code = {params.SUPPLY_ITEM})"
        f" OR (element_code = {params.POPULATION_ELEMENT} AND item_code = {params.POPULATION_ITEM})"
    )
    # Codes become their decimal text ('664'); the M49 code loses its leading apostrophes only.
    return kept.selectExpr(
        "CAST(CAST(area_code AS BIGINT) AS STRING) AS area_code",
        "area AS area_name",
        "TRIM(LEADING '\\'' FROM area_code_m49) AS m49_code",
        "CAST(CAST(item_code AS BIGINT) AS STRING) AS item_code",
        "item AS item_name",
        "CAST(CAST(element_code AS BIGINT) AS STRING) AS element_code",
        "element AS element_name",
        "CAST(year AS INT) AS year",
        "unit",
        "CAST(value AS DOUBLE) AS value",
        "flag",
    )


def exclusion_codes(exclusions: DataFrame) -> DataFrame:
    """Area codes of aggregates (world, continents, groups), as text like the staged codes."""
    return exclusions.select(code_text(F.col("area_code")).alias("area_code")).distinct()


def country_year_supply(staged: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Pivot staged supply to one row per (area_code, area_name, year).

    Duplicate measurements resolve to the greatest value; a missing measure is NULL. Two
    spellings of one code give two rows. Aggregate areas are removed with an anti join against
    the exclusion list before the pivot. Spark broadcasts the list as long as it is small.
    """
    countries = staged.join(exclusion_codes(exclusions), "area_code", "left_anti")
    wide = pivot_max(
        countries,
        ["area_code", "area_name", "year"],
        "element_code",
        "value",
        {str(params.SUPPLY_ELEMENT): KCAL, str(params.POPULATION_ELEMENT): POPULATION},
    )
    return wide.select(
        "area_code", F.col("area_name").alias("country_name"), "year", KCAL, POPULATION
    )


def complete_rows(country_year: DataFrame, require_year: bool = True) -> DataFrame:
    """Country rows with both measures (and a year, unless ``require_year`` is False)."""
    cond = F.col(KCAL).isNotNull() & F.col(POPULATION).isNotNull()
    if require_year:
        cond = cond & F.col("year").isNotNull()
    return country_year.where(cond)


def yearly_coverage(country_year: DataFrame) -> DataFrame:
    """Complete country rows per year (rows, not distinct countries); a NULL year is a group."""
    return (
        complete_rows(country_year, require_year=False)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("country_count"))
    )


def _yearly_sums(country_year: DataFrame) -> DataFrame:
    """Per year: coverage count and the two partial sums of the weighted mean, in one pass."""
    return (
        complete_rows(country_year)
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("country_count"),
            *weighted_mean_parts(F.col(KCAL), F.col(POPULATION)),
        )
    )


def yearly_weighted_supply(country_year: DataFrame, min_count: int = params.MIN_COVERAGE) -> DataFrame:
    """Population-weighted mean supply for every year, flagged when its coverage suffices."""
    sums = _yearly_sums(country_year)
    return sums.select(
        "year",
        "country_count",
        F.try_divide(F.col("weighted_sum"), F.col("weight_sum")).alias(
            "world_avg_kcal_per_capita_per_day"
        ),
        (F.col("country_count") >= F.lit(min_count)).alias("covered"),
    )


def checked_population(total: Column) -> Column:
    """The world's population; a sum of zero fails the job.

    It would give a NULL baseline, which silently classes every measured day as within the average.
    """
    return F.when(
        total == 0, F.raise_error(F.lit("world baseline: population sum of the baseline year is zero"))
    ).otherwise(total)


def world_totals(country_year: DataFrame, min_count: int = params.MIN_COVERAGE) -> DataFrame:
    """Population and population-weighted supply of the latest year with ``min_count`` complete rows.

    One grouped pass computes coverage and both sums for every year; the latest covered year is
    then picked from the per-year rows. No covered year gives no row.
    """
    sums = _yearly_sums(country_year).where(F.col("country_count") >= F.lit(min_count))
    latest = sums.agg(
        F.max_by(F.struct("year", "weighted_sum", "weight_sum"), F.col("year")).alias("b")
    ).where(F.col("b").isNotNull())
    return latest.select(
        F.col("b.year").alias("baseline_year"),
        F.col("b.weighted_sum").alias("weighted_sum"),
        checked_population(F.col("b.weight_sum")).alias("world_population"),
    )


def world_baseline(country_year: DataFrame, min_count: int = params.MIN_COVERAGE) -> DataFrame:
    """Weighted mean supply of the latest covered year (zero or one row); see ``world_totals``."""
    mean = (F.col("weighted_sum") / F.col("world_population")).cast("double")
    return world_totals(country_year, min_count).select(
        "baseline_year", mean.alias("world_avg_kcal_per_capita_per_day")
    )


def world_supply_fact(country_year: DataFrame) -> DataFrame:
    """Country-years with a supply value; population may be NULL and area_code is dropped."""
    return country_year.where(F.col(KCAL).isNotNull()).select("country_name", "year", KCAL, POPULATION)


# Post-load sanity checks of the raw table.


def supply_row_count(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("total_rows"))


def supply_area_count(raw: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL area names; names are compared exactly."""
    return raw.agg(F.count_distinct(F.col("area")).alias("area_count"))


def approx_area_count(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct area names estimated with a HyperLogLog sketch in one bounded-memory pass.

    ``lg_k`` = 14 keeps 2^14 buckets (about 8 KiB per sketch) for a relative standard error of
    about 0.8%, so the 5% bound is more than six standard errors away; below a few thousand
    names the sketch still counts exactly. Sketches merge map-side, so no name list is ever
    gathered in one place, and the hash is fixed, so a rerun gives the same estimate. The sketch
    skips empty strings, so every name is marked with a leading character first: an empty name
    still counts as one value, as in the exact count.
    """
    return area_sketch(raw, lg_k).select(F.hll_sketch_estimate("areas").cast("bigint").alias("area_count_estimate"))


def area_sketch(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """One row with the HyperLogLog sketch of all area names, as ``approx_area_count`` describes it."""
    marked = F.concat(F.lit("#"), F.col("area"))
    return raw.agg(F.hll_sketch_agg(marked, lg_k).alias("areas"))


def area_turnover(last: DataFrame, new: DataFrame) -> DataFrame:
    """Names in the last and the new load, new ones and missing ones, from the two loads' sketches.

    What only one load has is the difference between both loads together and the other one.
    """
    size = lambda sketch: F.hll_sketch_estimate(sketch).cast("bigint")
    both = last.select(F.col("areas").alias("last")).crossJoin(new.select(F.col("areas").alias("new")))
    sizes = both.select(size("last").alias("l"), size("new").alias("n"), size(F.hll_union("last", "new")).alias("u"))
    only = lambda other: F.greatest(F.col("u") - F.col(other), F.lit(0)).cast("bigint")
    return sizes.select(
        F.col("l").alias("last_count"), F.col("n").alias("new_count"), only("l").alias("added_count"), only("n").alias("gone_count")
    )


FIGURE_KEY = ["area_code", "item_code", "element_code", "year"]


def changed_figures(old: DataFrame, new: DataFrame) -> DataFrame:
    """Figures that were added, removed or revised between two releases of the raw statistics.

    A figure published several times has its greatest value. Rows that lack part of the key are left out.
    """
    whole = " AND ".join(f"{k} IS NOT NULL" for k in FIGURE_KEY)
    figures = lambda raw, name: raw.where(whole).groupBy(*FIGURE_KEY).agg(F.max("value").alias(name), F.lit(True).alias(f"in_{name}"))
    both = figures(old, "old_value").join(figures(new, "new_value"), FIGURE_KEY, "full")
    change = F.when(F.col("in_old_value").isNull(), "added").when(F.col("in_new_value").isNull(), "removed")
    return (
        both.withColumn("change", change.when(~F.col("old_value").eqNullSafe(F.col("new_value")), "revised"))
        .where(F.col("change").isNotNull())
        .select(*FIGURE_KEY, "change", "old_value", "new_value", (F.col("new_value") - F.col("old_value")).alias("difference"))
    )


def supply_year_span(raw: DataFrame) -> DataFrame:
    return raw.agg(F.min("year").alias("min_year"), F.max("year").alias("max_year"))


def supply_element_counts(raw: DataFrame) -> DataFrame:
    """Rows per (element_code, element) for the supply and population elements, at any item."""
    return (
        raw.where(F.col("element_code").isin(params.SUPPLY_ELEMENT, params.POPULATION_ELEMENT))
        .groupBy("element_code", "element")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
