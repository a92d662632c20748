"""Continuous local-day totals from device points as they arrive.

A streaming aggregation keeps running sums per (user, family, local day) in the state store and
emits the updated totals of every micro-batch (update mode). ``foreachBatch`` replaces those days
in a month-partitioned result table. The watermark runs on the start of the local day, delayed by
the allowed lateness plus a margin, so state for a day is dropped only once no point of it can
still count; points received later than that may be left out. A device clock that runs ahead must not
move the watermark, so no point's day counts as later than the day it was received. A day that such
points split keeps one total per part, and readers add them up. The checkpoint holds the offsets
and the state, so a restart neither loses nor double-counts points, and a replayed batch rewrites
the same totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from burnline import params
from burnline.functions.columns import metric_of
from burnline.functions.dates import local_date
from burnline.schemas import ACTIVITY_POINTS, DAILY_ACTIVITY, METRIC_COLUMNS
from burnline.sources.tables import grouped_for_write

ROLLUP_KEY = ["user_id", "source_family", "activity_date"]
MONTH = "activity_month"
PART = "received_by"  # the day itself, or the earlier day on which a point dated ahead was received
_FIELDS = {f.name: f for f in DAILY_ACTIVITY.fields}
ROLLUP_SCHEMA = T.StructType(
    [_FIELDS[c] for c in ROLLUP_KEY]
    + [T.StructField(PART, T.DateType())]
    + [_FIELDS[c] for c in METRIC_COLUMNS]
    + [T.StructField(MONTH, T.StringType())]
)


def ensure_rollup_table(spark: SparkSession, path: str) -> None:
    """Create the (empty) result table if absent; an existing one is left as it is."""
    spark.createDataFrame([], ROLLUP_SCHEMA).write.mode("append").partitionBy(MONTH).parquet(path)


def rollup_stream(points: DataFrame, late_days: int = 30, tz: str = params.LOCAL_TZ) -> DataFrame:
    """Streaming day totals of a point stream (update mode), with a watermark on the day."""
    metric = metric_of(F.col("data_type"))
    tagged = points.select(
        "user_id",
        "source_family",
        local_date(F.col("ts"), tz).alias("activity_date"),
        F.least(local_date(F.col("ts"), tz), local_date(F.col("received_at"), tz)).alias(PART),
        metric.alias("_metric"),
        "value",
    ).where(F.col("_metric").isNotNull())
    # Event time of a point's day: the day's start. A point received within ``late_days`` of its
    # instant is never behind a watermark this far back (two days cover the local offset and the
    # length of a day).
    with_day = tagged.withColumn("_day_start", F.col(PART).cast("timestamp"))
    watermarked = with_day.withWatermark("_day_start", f"{late_days + 2} days")
    aggs = []
    for name, (column, whole) in params.METRIC_COLUMN.items():
        total = F.sum(F.when(F.col("_metric") == name, F.col("value")))
        aggs.append((F.round(total).cast("bigint") if whole else total).alias(column))
    return watermarked.groupBy("user_id", "source_family", "activity_date", PART, "_day_start").agg(*aggs)


def _same_key(left: DataFrame, right: DataFrame) -> Column:
    """Key equality that treats a NULL device family as a value."""
    cond = None
    for k in [*ROLLUP_KEY, PART]:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def replace_days(spark: SparkSession, path: str, updated: DataFrame) -> None:
    """Replace the given day totals in the result table, keeping every other day."""
    rows = updated.select(*ROLLUP_KEY, PART, *METRIC_COLUMNS).withColumn(
        MONTH, F.date_format("activity_date", "yyyy-MM")
    ).persist()
    try:
        months = sorted(r[0] for r in rows.select(MONTH).distinct().collect() if r[0] is not None)
        if not months:
            return
        old = spark.read.schema(ROLLUP_SCHEMA).parquet(path).where(F.col(MONTH).isin(months))
        kept = old.join(rows, _same_key(old, rows), "left_anti").select(*rows.columns)
        rows_out = kept.unionByName(rows)
        (
            grouped_for_write(rows_out, [MONTH])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH)
            .parquet(path)
        )
    finally:
        rows.unpersist()


def read_rollup_table(spark: SparkSession, path: str) -> DataFrame:
    """The maintained totals, one row per user, device family and local day."""
    parts = spark.read.schema(ROLLUP_SCHEMA).parquet(path)
    return parts.groupBy(*ROLLUP_KEY).agg(*[F.sum(m).alias(m) for m in METRIC_COLUMNS])


def start_points_rollup(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    file_glob: str | None = None,
    late_days: int = 30,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    recursive: bool = False,
    tz: str = params.LOCAL_TZ,
) -> StreamingQuery:
    """Start maintaining day totals at ``table_path`` from point files landing in ``source_dir``."""
    reader = spark.readStream.schema(ACTIVITY_POINTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    totals = rollup_stream(reader.parquet(source_dir), late_days, tz)
    ensure_rollup_table(spark, table_path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        replace_days(spark, table_path, batch)

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
