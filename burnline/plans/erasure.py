"""Erasing people who withdraw from every table that holds their personal data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def checked_users(user_ids: Sequence[int]) -> list[int]:
    """The listed users, each once; an empty list or a missing id is an error."""
    if not user_ids or any(u is None for u in user_ids):
        raise ValueError("name the users to forget: the list must neither be empty nor hold a missing id")
    return sorted({int(u) for u in user_ids})


def is_listed(users: Sequence[int]) -> Column:
    return F.coalesce(F.col("user_id").isin(list(users)), F.lit(False))


def write_without_users(
    spark: SparkSession, tables: Mapping[str, tuple[DataFrame, DataFrame]], users: Sequence[int], folder: str
) -> DataFrame:
    """Write the rows that stay into ``folder``, and report per table and user what was left out.

    ``tables`` maps a name to the rows that stay and those that go. Rows that go are only counted, never
    written. The write fails if ``folder`` already holds one of the tables.
    """
    report = []
    for name, (stay, go) in tables.items():
        path = f"{folder}/{name}.parquet"
        stay.write.parquet(path)
        kept = spark.read.schema(stay.schema).parquet(path).count()
        removed = {r[0]: r[1] for r in go.groupBy("user_id").count().collect()}
        report += [(name, u, removed.get(u, 0), kept) for u in users]
    return spark.createDataFrame(report, "table_name string, user_id bigint, removed_count bigint, kept_count bigint")
