"""Loading daily activity: parse landed responses, pick the newest per key and upsert it.

Landed responses carry an envelope (user, local day requested, device family, fetch time) and the
JSON body as returned. Parsing is a per-row expression (no shuffle); the newest valid response of a
key is one grouped aggregate.

Raw device points give a second route to the same daily totals: a grouped sum per user, family
and local day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burnline import params
from burnline.functions.columns import metric_of
from burnline.functions.dates import local_date
from burnline.functions.payloads import extract_metric_columns, first_value, with_parsed
from burnline.schemas import DAILY_KEY, METRIC_COLUMNS, PAYLOAD_BUCKET, PAYLOAD_DATASET

ENVELOPE = ["user_id", "activity_date", "source_family", "fetched_at"]


def _parsed(responses: DataFrame) -> DataFrame:
    return with_parsed(responses.select(*ENVELOPE, "payload"))


def extract_daily_metrics(responses: DataFrame, keep_payload: bool = False) -> DataFrame:
    """One row of four daily metrics per valid landed response, repeats included.

    Invalid responses (not JSON, or a value of the wrong JSON type) are left out here and
    reported by ``rejected_payloads``; every response lands in exactly one of the two.
    """
    parsed = _parsed(responses).where(F.col("reject_reason").isNull())
    extra = ["payload"] if keep_payload else []
    return parsed.select(*ENVELOPE, *extra, *extract_metric_columns(F.col("_parsed")))


def rejected_payloads(responses: DataFrame) -> DataFrame:
    """Landed responses quarantined by parsing, with their envelope, body and reason."""
    return (
        _parsed(responses)
        .where(F.col("reject_reason").isNotNull())
        .select(*ENVELOPE, "payload", F.col("reject_reason").alias("reason"))
    )


def payload_dataset_values(responses: DataFrame) -> DataFrame:
    """One row per dataset with points of every valid response: its source, metric and value."""
    parsed = _parsed(responses).where(F.col("reject_reason").isNull())
    buckets = parsed.select(
        *ENVELOPE,
        F.posexplode(F.coalesce(F.col("_parsed.bucket"), F.array().cast(T.ArrayType(PAYLOAD_BUCKET)))).alias(
            "bucket_index", "_bucket"
        ),
    )
    datasets = buckets.select(
        *ENVELOPE,
        "bucket_index",
        F.posexplode(F.coalesce(F.col("_bucket.dataset"), F.array().cast(T.ArrayType(PAYLOAD_DATASET)))).alias(
            "dataset_index", "_ds"
        ),
    ).where(F.coalesce(F.size(F.col("_ds.point")) > 0, F.lit(False)))
    metric = metric_of(F.coalesce(F.col("_ds.dataSourceId"), F.lit("")))
    first = first_value(F.col("_ds"))
    value = (
        F.when(metric.isin("calories", "distance"), F.round(F.coalesce(first["fpVal"], F.lit(0.0)), 1))
        .when(metric.isin("steps", "active_minutes"), F.coalesce(first["intVal"], F.lit(0)).cast("double"))
    )
    return datasets.select(
        *ENVELOPE,
        F.col("bucket_index").cast("int").alias("bucket_index"),
        F.col("dataset_index").cast("int").alias("dataset_index"),
        F.col("_ds.dataSourceId").alias("data_source_id"),
        metric.alias("metric"),
        value.cast("double").alias("value"),
    )


def latest_response_per_day(responses: DataFrame) -> DataFrame:
    """The newest valid response of every (user, day, family), with its metrics: the load batch.

    Newest is the greatest fetch time, then the greatest body in binary order. One aggregate
    of ``max(struct(fetched_at, payload, metrics))`` per key, combined map-side, so a key fetched
    many times never gathers its responses in one task. Invalid responses take no part, so a newer
    invalid response leaves an older valid one in place.
    """
    extracted = extract_daily_metrics(responses, keep_payload=True)
    newest = extracted.groupBy(*DAILY_KEY).agg(
        F.max(F.struct("fetched_at", "payload", *METRIC_COLUMNS)).alias("r")
    )
    return newest.select(
        *DAILY_KEY,
        F.col("r.fetched_at").alias("fetched_at"),
        *[F.col(f"r.{m}").alias(m) for m in METRIC_COLUMNS],
    )


def late_correction_days(
    responses: DataFrame, days: int = params.LOOKBACK_DAYS, tz: str = params.LOCAL_TZ
) -> DataFrame:
    """Valid responses fetched more than ``days`` local days after the day they describe.

    These are the corrections a scheduled lookback refresh misses and a backfill must pick up.
    """
    extracted = extract_daily_metrics(responses)
    lag = F.datediff(local_date(F.col("fetched_at"), tz), F.col("activity_date"))
    return extracted.select(*ENVELOPE, lag.cast("int").alias("lag_days")).where(
        F.col("lag_days") > F.lit(days)
    )


def empty_response_erasures(latest: DataFrame, daily: DataFrame) -> DataFrame:
    """Newest responses with four NULL metrics that would erase stored values on the next load."""
    empty = latest.where(
        F.col("calories_burned_kcal").isNull()
        & F.col("steps").isNull()
        & F.col("distance_meters").isNull()
        & F.col("active_zone_minutes").isNull()
    ).select(*DAILY_KEY, "fetched_at")
    stored = daily.where(
        F.col("calories_burned_kcal").isNotNull()
        | F.col("steps").isNotNull()
        | F.col("distance_meters").isNotNull()
        | F.col("active_zone_minutes").isNotNull()
    ).select(
        *DAILY_KEY,
        F.col("calories_burned_kcal").alias("stored_calories_burned_kcal"),
        F.col("steps").alias("stored_steps"),
        F.col("ingested_at").alias("stored_ingested_at"),
    )
    return empty.join(stored, DAILY_KEY, "inner").select(
        *DAILY_KEY, "fetched_at", "stored_calories_burned_kcal", "stored_steps", "stored_ingested_at"
    )


def responses_in_window(
    responses: DataFrame, start: dt.date, end: dt.date, now: Column | None = None
) -> DataFrame:
    """Responses for local days in [start, end] fetched no later than ``now``.

    Both conditions are plain comparisons on stored columns, so they reach the Parquet scan.
    """
    cond = F.col("activity_date").between(F.lit(start), F.lit(end))
    if now is not None:
        cond = cond & (F.col("fetched_at") <= now)
    return responses.where(cond)


def stamped_batch(latest: DataFrame, stamp: Column) -> DataFrame:
    """Batch rows in the stored table's shape, with ``ingested_at`` set to ``stamp``."""
    return latest.select(*DAILY_KEY, *METRIC_COLUMNS, stamp.alias("ingested_at"))


# Raw device points.


def local_day_rollup(points: DataFrame, tz: str = params.LOCAL_TZ) -> DataFrame:
    """Totals of the four metrics per (user, family, local day) from raw points.

    A point's day is the local calendar date of its UTC instant; its metric comes from the data
    type by the substring rule. Points of other types are ignored; repeated points count each
    time. A metric without values is NULL. One grouped pass, combined map-side, so a user holding
    a large share of all points is summed in many tasks.
    """
    metric = metric_of(F.col("data_type"))
    tagged = points.select(
        "user_id",
        "source_family",
        local_date(F.col("ts"), tz).alias("activity_date"),
        metric.alias("_metric"),
        "value",
    ).where(F.col("_metric").isNotNull())
    aggs = []
    for name, (column, whole) in params.METRIC_COLUMN.items():
        total = F.sum(F.when(F.col("_metric") == name, F.col("value")))
        aggs.append((F.round(total).cast("bigint") if whole else total).alias(column))
    return tagged.groupBy("user_id", "source_family", "activity_date").agg(*aggs)


def rounded_rollup(rollup: DataFrame) -> DataFrame:
    """Rolled-up days in the stored table's precision: calories and distance to one decimal."""
    return rollup.select(
        "user_id",
        "activity_date",
        "source_family",
        F.round("calories_burned_kcal", 1).alias("calories_burned_kcal"),
        "steps",
        F.round("distance_meters", 1).alias("distance_meters"),
        "active_zone_minutes",
    )


def points_in_days(points: DataFrame, start: dt.date, end: dt.date, tz: str = params.LOCAL_TZ) -> DataFrame:
    """Points whose local day lies in [start, end].

    A coarse bound on the stored UTC time (local offsets stay within a day) reaches the Parquet
    scan; the exact local-day test follows.
    """
    lo = dt.datetime.combine(start - dt.timedelta(days=1), dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=2), dt.time())
    coarse = (F.col("ts") >= F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz")) & (
        F.col("ts") < F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")
    )
    exact = local_date(F.col("ts"), tz).between(F.lit(start), F.lit(end))
    return points.where(coarse).where(exact)


def rollup_reconciliation(rollup: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored days that disagree with the point totals, or exist on one side only.

    A metric agrees when both sides are NULL, or both are set and differ by at most 0.05
    (calories, distance) or not at all (steps, minutes). Repeated stored rows give repeated output rows.

    Every stored day looks up its totals, then totals without a stored day follow. Unlike a full outer
    join, that lets adaptive execution split a key holding most stored rows, provided ``rollup`` is a
    stored table.
    """
    s = stored.select(
        *DAILY_KEY, *[F.col(m).alias(f"stored_{m}") for m in METRIC_COLUMNS], F.lit(True).alias("_s")
    )
    r = rollup.select(
        *DAILY_KEY, *[F.col(m).alias(f"points_{m}") for m in METRIC_COLUMNS], F.lit(True).alias("_r")
    )
    only_points = r.join(stored.select(*DAILY_KEY).distinct(), DAILY_KEY, "left_anti")
    joined = s.join(r, DAILY_KEY, "left").unionByName(only_points, allowMissingColumns=True)

    def agrees(m: str, tolerance: float | None) -> Column:
        a, b = F.col(f"stored_{m}"), F.col(f"points_{m}")
        same = (F.abs(a - b) <= F.lit(tolerance)) if tolerance is not None else (a == b)
        return (a.isNull() & b.isNull()) | (a.isNotNull() & b.isNotNull() & same)

    all_agree = (
        agrees("calories_burned_kcal", 0.05)
        & agrees("steps", None)
        & agrees("distance_meters", 0.05)
        & agrees("active_zone_minutes", None)
    )
    in_stored = F.col("_s").isNotNull()
    in_points = F.col("_r").isNotNull()
    return joined.where(~(in_stored & in_points) | ~all_agree).select(
        *DAILY_KEY,
        in_stored.alias("in_stored"),
        in_points.alias("in_points"),
        *[F.col(f"stored_{m}") for m in METRIC_COLUMNS],
        *[F.col(f"points_{m}") for m in METRIC_COLUMNS],
    )
