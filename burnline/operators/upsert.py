"""Keyed upserts into the stored daily activity table.

The stored table is a standing table (``burnline.sources.standing``) whose files lie by activity month,
and within it by day. An upsert looks for its keys in the files of its own months, merges the files that
hold one with the batch, and leaves all others as they are. It takes effect in one step.

The merge itself is a pure function of two DataFrames (``merge_upsert``), so it can be tested and
reused without storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from burnline.schemas import DAILY_ACTIVITY, DAILY_COLUMNS, DAILY_KEY, METRIC_COLUMNS
from burnline.sources.standing import change_rows, current_version, read_standing, replace_table, working_copy

PARTITION_COL = "activity_month"
ACTION_UPDATED = "updated"
ACTION_INSERTED = "inserted"
ACTION_UNCHANGED = "unchanged"


def ntz_literal(ts: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal holding exactly this wall time, whatever the session zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def reject_null_keys(batch: DataFrame, keys: Sequence[str] = DAILY_KEY) -> DataFrame:
    """Fail the job on the first batch row with a NULL key column; otherwise pass rows through.

    Used in front of every write, so a bad batch fails the whole job before anything commits.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    guard = F.when(any_null, F.raise_error(F.lit(f"batch row with a NULL key in {list(keys)}")))
    return batch.where(F.coalesce(guard.cast("boolean"), F.lit(True)))


def merge_upsert(
    target: DataFrame,
    batch: DataFrame,
    stamp: Column,
    keys: Sequence[str] = DAILY_KEY,
    metrics: Sequence[str] = METRIC_COLUMNS,
    guard: Column | None = None,
) -> DataFrame:
    """The target after upserting a batch that holds at most one row per key.

    Every target row whose key is in the batch takes the batch's metrics, NULLs included, and
    ``ingested_at = stamp`` (repeated target rows under one key are each updated). Target rows
    with other keys stay as they are; batch keys absent from the target are inserted. Nothing is
    deleted. ``stamp`` may refer to batch columns (prefixed ``_b_``), and ``guard``, a condition
    over target and batch columns, can keep a matched target row unchanged.

    Target rows look up their key in the batch, then batch rows with new keys follow. Unlike a full
    outer join, that lets adaptive execution split a key holding most target rows, provided ``batch`` is
    a stored table. The output carries an ``_action`` column (updated / inserted / unchanged) for
    reporting, which writers drop.
    """
    b = batch.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        *[F.col(m).alias(f"_b_{m}") for m in metrics],
        *[F.col(c).alias(f"_b_{c}") for c in batch.columns if c not in keys and c not in metrics],
        F.lit(True).alias("_in_batch"),
    )
    t = target.select(*DAILY_COLUMNS, F.lit(True).alias("_in_target"))
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    new = b.join(target.select(*keys).distinct(), same_key, "left_anti")
    joined = t.join(b, same_key, "left").unionByName(new, allowMissingColumns=True)
    in_batch = F.col("_in_batch").isNotNull()
    in_target = F.col("_in_target").isNotNull()
    take = in_batch if guard is None else in_batch & (~in_target | guard)
    action = (
        F.when(take & in_target, F.lit(ACTION_UPDATED))
        .when(take, F.lit(ACTION_INSERTED))
        .otherwise(F.lit(ACTION_UNCHANGED))
    )
    cols = []
    for c in DAILY_COLUMNS:
        if c in keys:
            cols.append(F.when(in_target, F.col(c)).otherwise(F.col(f"_k_{c}")).alias(c))
        elif c in metrics:
            cols.append(F.when(take, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "ingested_at":
            cols.append(F.when(take, stamp).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    typed = [col.cast(f.dataType).alias(f.name) for col, f in zip(cols, DAILY_ACTIVITY.fields)]
    return joined.select(*typed, action.alias("_action"))


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION_COL, F.date_format(F.col("activity_date"), "yyyy-MM"))


def month_of_file(file: str) -> str | None:
    """The month that a file's folder names; None for rows without a date."""
    month = file.split(f"{PARTITION_COL}=", 1)[-1].split("/", 1)[0]
    return month if month[:1].isdigit() else None


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily table (its eight columns)."""
    return read_standing(spark, path, DAILY_ACTIVITY)


def daily_table_exists(spark: SparkSession, path: str) -> bool:
    """True when a stored table is present at ``path``."""
    return current_version(spark, path) is not None


def write_daily_table(df: DataFrame, path: str) -> None:
    """Make ``df`` the whole stored table."""
    replace_table(with_month(df.select(*DAILY_COLUMNS)), path, [PARTITION_COL], near=["activity_date"])


def create_daily_table(spark: SparkSession, path: str, rows: DataFrame) -> bool:
    """Create the stored table from ``rows`` if it does not exist yet; returns True if created.

    Rows with a NULL key fail the job, and nothing is written.
    """
    if daily_table_exists(spark, path):
        return False
    write_daily_table(reject_null_keys(rows), path)
    return True


def upsert_daily_table(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    stamp: Column,
    guard: Column | None = None,
    keys: Sequence[str] = DAILY_KEY,
    fail_on_null_key: bool = True,
) -> int:
    """Upsert ``batch`` into the stored table at ``path``; returns rows updated plus inserted.

    The batch is computed once. Its months (at most one value per calendar month) and the names of files
    that hold one of its keys reach the driver. The counts come from an observation on the write itself.
    An empty batch changes nothing.

    A batch row with a NULL key fails the job unless ``fail_on_null_key`` is False; then NULL is a key
    value like any other.
    """
    if fail_on_null_key:
        batch = reject_null_keys(batch, keys)
    with working_copy(batch, "daily-batch") as rows:
        months = {r[0] for r in with_month(rows).select(PARTITION_COL).distinct().collect()}
        if not months:
            return 0
        obs = Observation()

        def merged(target: DataFrame) -> DataFrame:
            counted = merge_upsert(target, rows, stamp, keys, guard=guard).observe(
                obs,
                F.count_if(F.col("_action") == ACTION_UPDATED).alias("updated"),
                F.count_if(F.col("_action") == ACTION_INSERTED).alias("inserted"),
            )
            return with_month(counted.drop("_action"))

        change_rows(
            spark, path, DAILY_ACTIVITY, rows, keys, merged, [PARTITION_COL], near=["activity_date"],
            may_hold=lambda file: month_of_file(file) in months,
        )
        counts = obs.get
    return int(counts.get("updated", 0)) + int(counts.get("inserted", 0))
