"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from burnline import params


def day_name(date_col: Column) -> Column:
    """Three-letter weekday name, 'Mon' to 'Sun'."""
    return F.date_format(date_col, "EEE")


def signed_excess(value: Column, base: Column) -> Column:
    return value - base


def safe_ratio(value: Column, base: Column) -> Column:
    """value / base, NULL when base is zero or either side is NULL."""
    return F.try_divide(value, base)


def sustainability_class(value: Column, base: Column, factor: float = params.CLASS_FACTOR) -> Column:
    """Classify a day's burn against the world average; the first matching rule wins.

    Both bounds are strict: a day exactly at the average is within it, and a day exactly at
    ``factor`` times the average is above it but not unsustainable.
    """
    return (
        F.when(value.isNull(), F.lit(params.CLASS_UNKNOWN))
        .when(value > F.lit(float(factor)) * base, F.lit(params.CLASS_UNSUSTAINABLE))
        .when(value > base, F.lit(params.CLASS_ABOVE))
        .otherwise(F.lit(params.CLASS_WITHIN))
    )


def metric_of(source_id: Column) -> Column:
    """Metric named by a data source id: the first listed substring it contains, else NULL."""
    expr = None
    for substring, name in params.METRIC_SUBSTRINGS:
        cond = source_id.contains(substring)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def nulls_last(col: Column) -> Column:
    """An orderable key that sorts NULL after every value when compared inside a struct."""
    return F.struct(col.isNull().alias("is_null"), col.alias("v"))


def code_text(col: Column) -> Column:
    """A numeric code as its decimal text ('664'); NULL stays NULL."""
    return col.cast("bigint").cast("string")
