"""Data tests. Each returns its violations as a DataFrame; an empty result means the test passes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnline.operators.relational import explode_flags


def null_violations(df: DataFrame, columns: Sequence[str], report: Sequence[str]) -> DataFrame:
    """One row per (row, column) whose column is NULL: ``column_name`` plus the ``report`` columns.

    All columns are tested in one pass over the rows; a row NULL in two columns gives two rows.
    """
    flagged = explode_flags(df, {c: F.col(c).isNull() for c in columns}, "column_name")
    return flagged.select("column_name", *report)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key combinations held by more than one row, with their row count (NULL is a value)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(count_name) > 1)


def unaccepted_values(
    df: DataFrame, accepted: Mapping[str, Sequence[str]], name_col: str = "column_name"
) -> DataFrame:
    """Non-NULL values outside each column's accepted list, with the number of rows holding them."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in accepted]
    )
    exploded = df.select(F.explode(pairs).alias("p")).select(
        F.col("p.c").alias(name_col), F.col("p.v").alias("value")
    )
    bad = None
    for c, values in accepted.items():
        cond = (F.col(name_col) == F.lit(c)) & F.col("value").isNotNull() & ~F.col("value").isin(
            list(values)
        )
        bad = cond if bad is None else bad | cond
    return exploded.where(bad).groupBy(name_col, "value").agg(F.count(F.lit(1)).alias("row_count"))
