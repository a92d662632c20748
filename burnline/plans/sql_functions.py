"""The model's parameters in SQL: table functions over the relations that are published as views.

A view shows a relation as the last build made it. The function of the same name takes the build's parameters,
so an analyst can ask ``SELECT * FROM personal_vs_world(min_count => 80, factor => 1.5)`` without a new build.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from burnline import params

MIN_COUNT = f"min_count INT DEFAULT {params.MIN_COVERAGE}"
FACTOR = f"factor DOUBLE DEFAULT {params.CLASS_FACTOR}"

WORLD_BASELINE = f"""
CREATE OR REPLACE TEMPORARY FUNCTION world_baseline({MIN_COUNT})
RETURNS TABLE (baseline_year INT, world_avg_kcal_per_capita_per_day DOUBLE)
COMMENT 'Population-weighted supply of the latest year with min_count complete countries'
RETURN
  SELECT latest.year, latest.weighted / if(latest.population = 0, raise_error('the baseline year has no population'), latest.population)
  FROM (
    SELECT max_by(struct(year, weighted, population), year) AS latest
    FROM (
      SELECT year, count(*) AS countries, sum(population) AS population,
             sum(kcal_per_capita_per_day * population) AS weighted
      FROM country_year_supply
      WHERE kcal_per_capita_per_day IS NOT NULL AND population IS NOT NULL AND year IS NOT NULL
      GROUP BY year
    )
    WHERE countries >= world_baseline.min_count
  )
  WHERE latest IS NOT NULL
"""

PERSONAL_VS_WORLD = f"""
CREATE OR REPLACE TEMPORARY FUNCTION personal_vs_world({MIN_COUNT}, {FACTOR})
RETURNS TABLE (
  user_id BIGINT, activity_date DATE, source_family STRING, day_of_week STRING, calories_burned_kcal DOUBLE,
  steps BIGINT, distance_meters DOUBLE, active_zone_minutes BIGINT,
  closest_country_name STRING, closest_year INT, closest_kcal_per_capita_per_day DOUBLE,
  kcal_diff_vs_closest_country DOUBLE, baseline_year INT, world_avg_kcal_per_capita_per_day DOUBLE,
  kcal_excess_vs_world DOUBLE, world_equivalent_persons DOUBLE, world_sustainability_class STRING)
COMMENT 'Every stored day with its nearest country, the world baseline and its class'
RETURN
  SELECT d.user_id, d.activity_date, d.source_family, date_format(d.activity_date, 'EEE'), d.calories_burned_kcal,
         d.steps, d.distance_meters, d.active_zone_minutes,
         m.closest_country_name, m.closest_year, m.closest_kcal_per_capita_per_day, m.kcal_diff,
         w.baseline_year, w.world_avg_kcal_per_capita_per_day,
         d.calories_burned_kcal - w.world_avg_kcal_per_capita_per_day,
         try_divide(d.calories_burned_kcal, w.world_avg_kcal_per_capita_per_day),
         CASE WHEN d.calories_burned_kcal IS NULL THEN '{params.CLASS_UNKNOWN}'
              WHEN d.calories_burned_kcal > personal_vs_world.factor * w.world_avg_kcal_per_capita_per_day
                THEN '{params.CLASS_UNSUSTAINABLE}'
              WHEN d.calories_burned_kcal > w.world_avg_kcal_per_capita_per_day THEN '{params.CLASS_ABOVE}'
              ELSE '{params.CLASS_WITHIN}' END
  FROM stage_activity d
  LEFT JOIN nearest_country_match m ON m.user_id = d.user_id AND m.activity_date = d.activity_date
  CROSS JOIN world_baseline(personal_vs_world.min_count) w
"""

# The hinted side has one row per entry of the parameter.
BASELINES_BY_COVERAGE = """
WITH baselines AS (
  SELECT c.min_count, w.baseline_year, w.world_avg_kcal_per_capita_per_day
  FROM explode(:min_counts) AS c(min_count) LEFT JOIN LATERAL world_baseline(c.min_count) AS w
),
days AS (
  SELECT /*+ BROADCAST(b) */ b.min_count, count(d.calories_burned_kcal) AS measured_days,
         count_if(d.calories_burned_kcal > b.world_avg_kcal_per_capita_per_day) AS days_above
  FROM stage_activity d CROSS JOIN baselines b
  GROUP BY b.min_count
)
SELECT b.min_count, b.baseline_year, b.world_avg_kcal_per_capita_per_day,
       coalesce(d.measured_days, 0) AS measured_days,
       if(b.baseline_year IS NULL, NULL, coalesce(d.days_above, 0)) AS days_above
FROM baselines b LEFT JOIN days d ON d.min_count = b.min_count
"""


def publish_functions(spark: SparkSession) -> None:
    """Define the table functions for this session; the model's views must be there."""
    for statement in (WORLD_BASELINE, PERSONAL_VS_WORLD):
        spark.sql(statement)
