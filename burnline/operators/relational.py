"""General relational operators used by the jobs: pivots, weighted means, ranges and counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_max(
    df: DataFrame, keys: Sequence[str], code_col: str, value_col: str, mapping: Mapping[str, str]
) -> DataFrame:
    """Long to wide: one row per ``keys`` group, one column per code holding its greatest value.

    Written as conditional ``max`` so the aggregate is combined map-side and needs one shuffle.
    A code absent from a group gives NULL; NULL keys form their own groups.
    """
    code = F.col(code_col)
    value = F.col(value_col)
    aggs = [F.max(F.when(code == F.lit(k), value)).alias(out) for k, out in mapping.items()]
    return df.groupBy(*keys).agg(*aggs)


def one_row(df: DataFrame, *fields: str) -> Column:
    """A relation of at most one row as a scalar struct column.

    Used to attach a global aggregate (such as the world baseline) to every row of another
    relation. It runs once as a scalar subquery and is shipped with the plan; Spark fails the
    query should the relation ever hold more than one row. An empty relation gives NULL.
    """
    return df.select(F.struct(*fields)).scalar()


def value_range(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """``max - min`` of a column, per group or overall; NULL when no value is present."""
    c = F.col(col)
    agg = (F.max(c) - F.min(c)).alias(f"{col}_range")
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def weighted_mean_parts(value: Column, weight: Column) -> list[Column]:
    """The partial sums of a weighted mean; divide them after combining."""
    return [F.sum(value * weight).alias("weighted_sum"), F.sum(weight).alias("weight_sum")]


def explode_flags(df: DataFrame, flags: Mapping[str, Column], name: str = "flag") -> DataFrame:
    """One output row per (input row, flag name) whose condition holds, in a single pass."""
    tags = F.array(*[F.when(cond, F.lit(label)) for label, cond in flags.items()])
    return df.withColumn(name, F.explode(F.filter(tags, lambda t: t.isNotNull())))


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column computed exactly once per row, however often later steps refer to it.

    The optimizer pushes filters below projections and, while doing so, copies a projected
    expression into every place the filter names it. For a parser (``from_json``, ``from_csv``)
    referred to a dozen times that means parsing every row a dozen times. Emitting the value
    from a one-element ``explode`` makes it the output of a generator, which filters cannot be
    pushed beneath, so the parse runs once, inside the same scan stage.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
