"""Reading the raw tables, and intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from burnline import schemas
from burnline.session import run_folder

TABLE_SCHEMAS = {
    "area_exclusions": schemas.AREA_EXCLUSIONS,
    "food_balance": schemas.FOOD_BALANCE,
    "fbs_chunk_lines": schemas.FBS_CHUNK_LINES,
    "activity_points": schemas.ACTIVITY_POINTS,
    "activity_responses": schemas.ACTIVITY_RESPONSES,
    "daily_activity": schemas.DAILY_ACTIVITY,
    "user_homes": schemas.USER_HOMES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """A table's path for a file stream, whether the table is one file or a folder of them.

    Streams take a folder or a pattern, not a file, so the path is a pattern that matches itself alone.
    """
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a raw table stored as ``<base_dir>/<name>.parquet`` with its fixed schema.

    Filters and projections applied later reach the Parquet scan (pushed filters, pruned
    columns), so callers never need to select columns up front.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def grouped_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Gather the rows of each output partition into few tasks before a partitioned write.

    Without this every task writes a file into every partition it holds rows of, so a table
    partitioned by month gets tasks x months small files. The rebalance hint shuffles by the
    partition columns and lets adaptive execution size the tasks: small partitions share one
    task and a very large partition is split over several, so no single task ever holds a
    month that happens to carry a third of the rows.
    """
    return df.hint("rebalance", *partition_by)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` into a fresh folder under the shared one and read it from there."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
