"""Reference SQL: each job's result stated directly in DuckDB SQL over the raw tables.

The statements read the raw tables as views named ``food_balance``, ``area_exclusions``,
``daily_activity``, ``activity_responses``, ``activity_points`` and ``fbs_chunk_lines``. They are
deliberately naive and serve as an
independent statement of what each job returns, for tests. Parameters take the jobs' defaults.
Queries whose result is approximate by design, or that write tables whose content is checked
elsewhere, have no entry.
"""

from __future__ import annotations

TZ = "Europe/Copenhagen"
AS_OF_NOW = "TIMESTAMP '2026-03-01 05:00:00'"
REFRESH_NOW = "TIMESTAMP '2025-11-20 05:00:00'"
REFRESH_WINDOW = "DATE '2025-11-17' AND DATE '2025-11-19'"
BACKFILL_WINDOW = "DATE '2025-01-01' AND DATE '2025-01-31'"
POINTS_WINDOW = "DATE '2025-02-01' AND DATE '2025-02-28'"


def metric_case(source_id: str) -> str:
    """The metric named by a source id: first matching substring, in the fixed order."""
    return (
        f"CASE WHEN contains({source_id}, 'calories') THEN 'calories' "
        f"WHEN contains({source_id}, 'step_count') THEN 'steps' "
        f"WHEN contains({source_id}, 'distance') THEN 'distance' "
        f"WHEN contains({source_id}, 'active_minutes') THEN 'active_minutes' END"
    )


# World side.

STAGED_SUPPLY_CTE = """staged AS (
  SELECT CAST(area_code AS VARCHAR) AS area_code, area AS area_name,
         ltrim(area_code_m49, '''') AS m49_code, CAST(item_code AS VARCHAR) AS item_code,
         item AS item_name, CAST(element_code AS VARCHAR) AS element_code, element AS element_name,
         CAST(year AS INTEGER) AS year, unit, value, flag
  FROM food_balance
  WHERE (element_code = 664 AND item_code = 2901) OR (element_code = 511 AND item_code = 2501))"""

COUNTRY_YEAR_CTE = STAGED_SUPPLY_CTE + """,
country_year AS (
  SELECT area_code, area_name AS country_name, year,
         max(CASE WHEN element_code = '664' THEN value END) AS kcal_per_capita_per_day,
         max(CASE WHEN element_code = '511' THEN value END) AS population
  FROM staged s
  WHERE NOT EXISTS (SELECT 1 FROM area_exclusions e WHERE CAST(e.area_code AS VARCHAR) = s.area_code)
  GROUP BY area_code, area_name, year)"""

BASELINE_CTE = COUNTRY_YEAR_CTE + """,
yearly AS (
  SELECT year, count(*) AS country_count,
         sum(kcal_per_capita_per_day * population) AS weighted_sum, sum(population) AS weight_sum
  FROM country_year
  WHERE year IS NOT NULL AND kcal_per_capita_per_day IS NOT NULL AND population IS NOT NULL
  GROUP BY year),
baseline AS (
  SELECT year AS baseline_year, weighted_sum / weight_sum AS world_avg_kcal_per_capita_per_day
  FROM yearly WHERE year = (SELECT max(year) FROM yearly WHERE country_count >= 100))"""

STAGE_SUPPLY = f"WITH {STAGED_SUPPLY_CTE} SELECT * FROM staged"
COUNTRY_YEAR_SUPPLY = f"WITH {COUNTRY_YEAR_CTE} SELECT * FROM country_year"
YEARLY_COVERAGE = f"""WITH {COUNTRY_YEAR_CTE}
SELECT year, count(*) AS country_count FROM country_year
WHERE kcal_per_capita_per_day IS NOT NULL AND population IS NOT NULL GROUP BY year"""
YEARLY_WEIGHTED_SUPPLY = f"""WITH {BASELINE_CTE}
SELECT year, country_count, weighted_sum / nullif(weight_sum, 0) AS world_avg_kcal_per_capita_per_day,
       country_count >= 100 AS covered
FROM yearly"""
WORLD_BASELINE = f"WITH {BASELINE_CTE} SELECT * FROM baseline"
WORLD_SUPPLY_FACT = f"""WITH {COUNTRY_YEAR_CTE}
SELECT country_name, year, kcal_per_capita_per_day, population FROM country_year
WHERE kcal_per_capita_per_day IS NOT NULL"""
SUPPLY_ROW_COUNT = "SELECT count(*) AS total_rows FROM food_balance"
SUPPLY_AREA_COUNT = "SELECT count(DISTINCT area) AS area_count FROM food_balance"
SUPPLY_YEAR_SPAN = "SELECT min(year) AS min_year, max(year) AS max_year FROM food_balance"
SUPPLY_ELEMENT_COUNTS = """SELECT element_code, element, count(*) AS row_count FROM food_balance
WHERE element_code IN (664, 511) GROUP BY element_code, element"""

# Personal side.

STAGE_ACTIVITY = "SELECT * FROM daily_activity"
THRESHOLD_SENSITIVITY = f"""WITH {BASELINE_CTE}
SELECT f.factor, a.user_id, count(*) AS days_measured,
       count(*) FILTER (WHERE a.calories_burned_kcal > f.factor * b.world_avg_kcal_per_capita_per_day) AS days_above
FROM daily_activity a
CROSS JOIN (SELECT unnest([1.0, 1.1, 1.25, 1.5]::DOUBLE[]) AS factor) f
CROSS JOIN baseline b
WHERE a.calories_burned_kcal IS NOT NULL
GROUP BY f.factor, a.user_id"""
SOURCE_FRESHNESS = f"""SELECT user_id, source_family, max(ingested_at) AS latest_ingested_at,
       max(activity_date) AS latest_activity_date,
       (max(ingested_at) IS NULL OR max(ingested_at) < {AS_OF_NOW} - INTERVAL 72 HOUR) AS stale
FROM daily_activity GROUP BY user_id, source_family"""
DAY_BOUNDS = f"""WITH d AS (SELECT DISTINCT activity_date FROM daily_activity WHERE activity_date IS NOT NULL),
b AS (SELECT activity_date,
             epoch_ms(CAST(activity_date AS TIMESTAMP) AT TIME ZONE '{TZ}') AS start_ms,
             epoch_ms(CAST(activity_date + 1 AS TIMESTAMP) AT TIME ZONE '{TZ}') AS end_ms
      FROM d)
SELECT activity_date, start_ms, end_ms, CAST((end_ms - start_ms) / 3600000 AS INTEGER) AS hours FROM b"""
ACTIVITY_GAP_DAYS = """WITH spans AS (
  SELECT user_id, source_family, min(activity_date) AS lo, max(activity_date) AS hi
  FROM daily_activity GROUP BY user_id, source_family),
days AS (
  SELECT user_id, source_family, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS activity_date
  FROM spans)
SELECT * FROM days d
WHERE NOT EXISTS (SELECT 1 FROM daily_activity a WHERE a.user_id = d.user_id
                  AND a.source_family = d.source_family AND a.activity_date = d.activity_date)"""

# Data tests.

CHECK_SUPPLY_NOT_NULL = f"""WITH {STAGED_SUPPLY_CTE},
cols AS (SELECT unnest(['area_code', 'area_name', 'element_code', 'year']) AS column_name)
SELECT c.column_name, s.area_code, s.area_name, s.item_code, s.element_code, s.year, s.value
FROM staged s CROSS JOIN cols c
WHERE (c.column_name = 'area_code' AND s.area_code IS NULL)
   OR (c.column_name = 'area_name' AND s.area_name IS NULL)
   OR (c.column_name = 'element_code' AND s.element_code IS NULL)
   OR (c.column_name = 'year' AND s.year IS NULL)"""
CHECK_SUPPLY_ACCEPTED_CODES = f"""WITH {STAGED_SUPPLY_CTE}
SELECT 'item_code' AS column_name, item_code AS value, count(*) AS row_count FROM staged
WHERE item_code IS NOT NULL AND item_code NOT IN ('2901', '2501') GROUP BY item_code
UNION ALL
SELECT 'element_code', element_code, count(*) FROM staged
WHERE element_code IS NOT NULL AND element_code NOT IN ('664', '511') GROUP BY element_code"""
CHECK_ACTIVITY_KEY_UNIQUE = """SELECT user_id, activity_date, count(*) AS row_count FROM daily_activity
WHERE activity_date IS NOT NULL GROUP BY user_id, activity_date HAVING count(*) > 1"""
CHECK_COUNTRY_YEAR_UNIQUE = f"""WITH {COUNTRY_YEAR_CTE}
SELECT area_code, year, count(*) AS row_count FROM country_year GROUP BY area_code, year HAVING count(*) > 1"""
CHECK_SUPPLY_FACT_UNIQUE = f"""WITH {COUNTRY_YEAR_CTE}
SELECT country_name, year, count(*) AS row_count FROM country_year
WHERE kcal_per_capita_per_day IS NOT NULL GROUP BY country_name, year HAVING count(*) > 1"""
# Landed responses.

_SAFE = "CASE WHEN json_valid(payload) THEN payload ELSE '{}' END"
_VALUES = "$.bucket[*].dataset[*].point[*].value[*]"
PARSED_CTE = f"""parsed AS (
  SELECT user_id, activity_date, source_family, fetched_at, payload,
         json_valid(payload) AS is_json,
         coalesce(list_bool_and(list_transform(json_extract({_SAFE}, '{_VALUES}.fpVal'),
                  lambda x: json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'))), true)
         AND coalesce(list_bool_and(list_transform(json_extract({_SAFE}, '{_VALUES}.intVal'),
                  lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'NULL'))), true) AS well_typed
  FROM activity_responses)"""


def _metric_value(metric: str, whole: bool) -> str:
    last = (
        "list_filter(list_filter(json_extract(payload, '$.bucket[*].dataset[*]'), "
        "lambda d: coalesce(json_array_length(d, '$.point'), 0) > 0), "
        f"lambda d: ({metric_case("(d->>'dataSourceId')")}) = '{metric}')[-1]"
    )
    field = "intVal" if whole else "fpVal"
    raw = f"json_extract_string({last}, '$.point[0].value[0].{field}')"
    value = f"coalesce(CAST({raw} AS BIGINT), 0)" if whole else f"round(coalesce(CAST({raw} AS DOUBLE), 0.0), 1)"
    return f"CASE WHEN {last} IS NOT NULL THEN {value} END"


EXTRACTED_CTE = PARSED_CTE + f""",
extracted AS (
  SELECT user_id, activity_date, source_family, fetched_at, payload,
         {_metric_value('calories', False)} AS calories_burned_kcal,
         {_metric_value('steps', True)} AS steps,
         {_metric_value('distance', False)} AS distance_meters,
         {_metric_value('active_minutes', True)} AS active_zone_minutes
  FROM parsed WHERE is_json AND well_typed)"""


def _latest_cte(where: str = "TRUE") -> str:
    return f"""latest AS (
  SELECT user_id, activity_date, source_family, fetched_at,
         calories_burned_kcal, steps, distance_meters, active_zone_minutes
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, activity_date, source_family
                                     ORDER BY fetched_at DESC, payload DESC) AS rn
        FROM extracted WHERE {where})
  WHERE rn = 1)"""


EXTRACT_DAILY_METRICS = f"""WITH {EXTRACTED_CTE}
SELECT user_id, activity_date, source_family, fetched_at, calories_burned_kcal, steps,
       distance_meters, active_zone_minutes FROM extracted"""
REJECTED_PAYLOADS = f"""WITH {PARSED_CTE}
SELECT user_id, activity_date, source_family, fetched_at, payload,
       CASE WHEN NOT is_json THEN 'invalid_json' ELSE 'mistyped_value' END AS reason
FROM parsed WHERE NOT (is_json AND well_typed)"""
LATEST_RESPONSE_PER_DAY = f"WITH {EXTRACTED_CTE}, {_latest_cte()} SELECT * FROM latest"
LATE_CORRECTION_DAYS = f"""WITH {EXTRACTED_CTE},
lagged AS (SELECT user_id, activity_date, source_family, fetched_at,
                  CAST(CAST((fetched_at AT TIME ZONE 'UTC') AT TIME ZONE '{TZ}' AS DATE) - activity_date AS INTEGER) AS lag_days
           FROM extracted)
SELECT * FROM lagged WHERE lag_days > 3"""
EMPTY_RESPONSE_ERASURES = f"""WITH {EXTRACTED_CTE}, {_latest_cte()}
SELECT l.user_id, l.activity_date, l.source_family, l.fetched_at,
       d.calories_burned_kcal AS stored_calories_burned_kcal, d.steps AS stored_steps,
       d.ingested_at AS stored_ingested_at
FROM latest l JOIN daily_activity d
  ON l.user_id = d.user_id AND l.activity_date = d.activity_date AND l.source_family = d.source_family
WHERE l.calories_burned_kcal IS NULL AND l.steps IS NULL AND l.distance_meters IS NULL
  AND l.active_zone_minutes IS NULL
  AND (d.calories_burned_kcal IS NOT NULL OR d.steps IS NOT NULL OR d.distance_meters IS NOT NULL
       OR d.active_zone_minutes IS NOT NULL)"""


def _merged(batch: str, stamp: str, guard: str = "TRUE") -> str:
    """The stored table after upserting ``batch`` (a CTE name with key, metrics and ``stamp``)."""
    take = f"(b.user_id IS NOT NULL AND ({guard}))"
    return f"""SELECT t.user_id, t.activity_date, t.source_family,
       CASE WHEN {take} THEN b.calories_burned_kcal ELSE t.calories_burned_kcal END AS calories_burned_kcal,
       CASE WHEN {take} THEN b.steps ELSE t.steps END AS steps,
       CASE WHEN {take} THEN b.distance_meters ELSE t.distance_meters END AS distance_meters,
       CASE WHEN {take} THEN b.active_zone_minutes ELSE t.active_zone_minutes END AS active_zone_minutes,
       CASE WHEN {take} THEN {stamp} ELSE t.ingested_at END AS ingested_at
FROM daily_activity t LEFT JOIN {batch} b
  ON t.user_id = b.user_id AND t.activity_date = b.activity_date AND t.source_family = b.source_family
UNION ALL
SELECT b.user_id, b.activity_date, b.source_family, b.calories_burned_kcal, b.steps, b.distance_meters,
       b.active_zone_minutes, {stamp}
FROM {batch} b
WHERE NOT EXISTS (SELECT 1 FROM daily_activity t WHERE t.user_id = b.user_id
                  AND t.activity_date = b.activity_date AND t.source_family = b.source_family)"""


ACTIVITY_INITIAL_LOAD = f"""WITH {EXTRACTED_CTE}, {_latest_cte()}
SELECT user_id, activity_date, source_family, calories_burned_kcal, steps, distance_meters,
       active_zone_minutes, {AS_OF_NOW} AS ingested_at FROM latest"""
ACTIVITY_MERGE_UPSERT = f"WITH {EXTRACTED_CTE}, {_latest_cte()} " + _merged("latest", AS_OF_NOW)
LOOKBACK_REFRESH = (
    f"WITH {EXTRACTED_CTE}, "
    + _latest_cte(f"fetched_at <= {REFRESH_NOW} AND activity_date BETWEEN {REFRESH_WINDOW}")
    + " "
    + _merged("latest", REFRESH_NOW)
)
RANGE_BACKFILL = (
    f"WITH {EXTRACTED_CTE}, "
    + _latest_cte(f"fetched_at <= {AS_OF_NOW} AND activity_date BETWEEN {BACKFILL_WINDOW}")
    + " "
    + _merged("latest", AS_OF_NOW)
)
STREAM_UPSERT = f"WITH {EXTRACTED_CTE}, {_latest_cte()} " + _merged(
    "latest", "b.fetched_at", "t.ingested_at IS NULL OR t.ingested_at <= b.fetched_at"
)

# Raw device points.

ROLLUP_CTE = f"""tagged AS (
  SELECT user_id, source_family,
         CAST((ts AT TIME ZONE 'UTC') AT TIME ZONE '{TZ}' AS DATE) AS activity_date,
         {metric_case('data_type')} AS metric, value
  FROM activity_points),
rollup AS (
  SELECT user_id, source_family, activity_date,
         sum(value) FILTER (WHERE metric = 'calories') AS calories_burned_kcal,
         CAST(round(sum(value) FILTER (WHERE metric = 'steps')) AS BIGINT) AS steps,
         sum(value) FILTER (WHERE metric = 'distance') AS distance_meters,
         CAST(round(sum(value) FILTER (WHERE metric = 'active_minutes')) AS BIGINT) AS active_zone_minutes
  FROM tagged WHERE metric IS NOT NULL
  GROUP BY user_id, source_family, activity_date)"""

LOCAL_DAY_ROLLUP = f"WITH {ROLLUP_CTE} SELECT * FROM rollup"
STREAM_POINTS_ROLLUP = LOCAL_DAY_ROLLUP
POINTS_REFRESH_UPSERT = f"""WITH {ROLLUP_CTE},
batch AS (
  SELECT user_id, activity_date, source_family, round(calories_burned_kcal, 1) AS calories_burned_kcal,
         steps, round(distance_meters, 1) AS distance_meters, active_zone_minutes
  FROM rollup WHERE activity_date BETWEEN {POINTS_WINDOW})
""" + _merged("batch", AS_OF_NOW)
ROLLUP_RECONCILIATION = f"""WITH {ROLLUP_CTE},
s AS (SELECT *, TRUE AS present FROM daily_activity),
r AS (SELECT *, TRUE AS present FROM rollup),
j AS (
  SELECT coalesce(s.user_id, r.user_id) AS user_id, coalesce(s.activity_date, r.activity_date) AS activity_date,
         coalesce(s.source_family, r.source_family) AS source_family,
         s.present IS NOT NULL AS in_stored, r.present IS NOT NULL AS in_points,
         s.calories_burned_kcal AS stored_calories_burned_kcal, s.steps AS stored_steps,
         s.distance_meters AS stored_distance_meters, s.active_zone_minutes AS stored_active_zone_minutes,
         r.calories_burned_kcal AS points_calories_burned_kcal, r.steps AS points_steps,
         r.distance_meters AS points_distance_meters, r.active_zone_minutes AS points_active_zone_minutes
  FROM s FULL OUTER JOIN r
    ON s.user_id = r.user_id AND s.activity_date = r.activity_date AND s.source_family = r.source_family)
SELECT * FROM j
WHERE NOT (in_stored AND in_points)
   OR NOT (
     coalesce((stored_calories_burned_kcal IS NULL AND points_calories_burned_kcal IS NULL)
              OR abs(stored_calories_burned_kcal - points_calories_burned_kcal) <= 0.05, FALSE)
     AND coalesce((stored_steps IS NULL AND points_steps IS NULL) OR stored_steps = points_steps, FALSE)
     AND coalesce((stored_distance_meters IS NULL AND points_distance_meters IS NULL)
                  OR abs(stored_distance_meters - points_distance_meters) <= 0.05, FALSE)
     AND coalesce((stored_active_zone_minutes IS NULL AND points_active_zone_minutes IS NULL)
                  OR stored_active_zone_minutes = points_active_zone_minutes, FALSE))"""


def reference_sql() -> dict[str, str]:
    """Reference SQL of every job that has one, keyed by job name."""
    return {
        "stage_supply": STAGE_SUPPLY,
        "country_year_supply": COUNTRY_YEAR_SUPPLY,
        "yearly_coverage": YEARLY_COVERAGE,
        "yearly_weighted_supply": YEARLY_WEIGHTED_SUPPLY,
        "world_baseline": WORLD_BASELINE,
        "world_supply_fact": WORLD_SUPPLY_FACT,
        "supply_row_count": SUPPLY_ROW_COUNT,
        "supply_area_count": SUPPLY_AREA_COUNT,
        "supply_year_span": SUPPLY_YEAR_SPAN,
        "supply_element_counts": SUPPLY_ELEMENT_COUNTS,
        "stage_activity": STAGE_ACTIVITY,
        "threshold_sensitivity": THRESHOLD_SENSITIVITY,
        "source_freshness": SOURCE_FRESHNESS,
        "day_bounds": DAY_BOUNDS,
        "activity_gap_days": ACTIVITY_GAP_DAYS,
        "check_supply_not_null": CHECK_SUPPLY_NOT_NULL,
        "check_supply_accepted_codes": CHECK_SUPPLY_ACCEPTED_CODES,
        "check_activity_key_unique": CHECK_ACTIVITY_KEY_UNIQUE,
        "check_country_year_unique": CHECK_COUNTRY_YEAR_UNIQUE,
        "check_supply_fact_unique": CHECK_SUPPLY_FACT_UNIQUE,
        "extract_daily_metrics": EXTRACT_DAILY_METRICS,
        "rejected_payloads": REJECTED_PAYLOADS,
        "latest_response_per_day": LATEST_RESPONSE_PER_DAY,
        "late_correction_days": LATE_CORRECTION_DAYS,
        "empty_response_erasures": EMPTY_RESPONSE_ERASURES,
        "activity_initial_load": ACTIVITY_INITIAL_LOAD,
        "activity_merge_upsert": ACTIVITY_MERGE_UPSERT,
        "lookback_refresh": LOOKBACK_REFRESH,
        "range_backfill": RANGE_BACKFILL,
        "stream_upsert": STREAM_UPSERT,
        "local_day_rollup": LOCAL_DAY_ROLLUP,
        "stream_points_rollup": STREAM_POINTS_ROLLUP,
        "points_refresh_upsert": POINTS_REFRESH_UPSERT,
        "rollup_reconciliation": ROLLUP_RECONCILIATION,
    }
