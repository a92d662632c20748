"""Parsing of landed daily summary responses into the four daily metrics.

A response body nests ``bucket[].dataset[].point[].value[]``. Each dataset names its metric
through its data source id. The extraction walks buckets and datasets in order, skips datasets
without points, and reads the first value of the first point; a later dataset of the same metric
replaces an earlier one. Everything here is a per-row expression, so parsing runs inside the scan
stage on every executor with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burnline import params
from burnline.functions.columns import metric_of
from burnline.operators.relational import with_column_once
from burnline.schemas import PAYLOAD, PAYLOAD_BUCKET, PAYLOAD_DATASET

# Strict JSON: reject single quotes and bare NaN/Infinity, which Spark accepts by default.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# A number field with another kind of value. Quotes inside JSON text are escaped, so text never matches.
# The pattern starts with what both names end with, as a search for fixed text is several times faster.
MISTYPED = (
    r'Val"(?:(?<=[^\\]"fpVal")\s*+:\s*+(?!null\b|-?[0-9])'
    r'|(?<=[^\\]"intVal")\s*+:\s*+(?!null\b|-?[0-9]++\s*+[,}]))'
)

# A text in JSON: no bare control characters, and quotes only behind a backslash.
JSON_TEXT = r'"(?:[^"\\\x00-\x1F]|\\.)*+"'

REASON_INVALID_JSON = "invalid_json"
REASON_MISTYPED = "mistyped_value"


def parse_payload(payload: Column) -> Column:
    """Parse a body into the fixed payload struct; parts of another shape are NULL."""
    return F.from_json(payload, PAYLOAD, JSON_OPTIONS)


def is_json(text: Column) -> Column:
    """True when the whole text is one JSON value; an object may repeat a key.

    The JSON functions stop after the first value and ignore what follows. Inside a list and inside an
    object, text after the value is an error in at least one of the two. The strict function takes no
    repeated keys, so what it refuses, which is little, is judged once more by two that do. These also take
    single quotes and line ends in text, which are looked for apart.
    """
    in_list, in_object = F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"a":'), text, F.lit("}"))
    strict = F.try_parse_json(in_list).isNotNull() & F.try_parse_json(in_object).isNotNull()
    one_value = (F.json_array_length(in_list) == 1) & (F.json_object_keys(in_object) == F.array(F.lit("a")))
    quotes_left = F.regexp_replace(text, JSON_TEXT, "").rlike("[\"']")
    return F.when(strict, F.lit(True)).otherwise(F.coalesce(one_value & ~quotes_left, F.lit(False)))


def reject_reason(payload: Column) -> Column:
    """NULL for a valid body, else why it is rejected.

    A body is valid if it is JSON, every ``fpVal`` is a number or null and every ``intVal`` a whole
    number or null, wherever they stand. Any other shape is valid and may simply hold no metric.
    """
    return F.when(~F.coalesce(is_json(payload), F.lit(False)), F.lit(REASON_INVALID_JSON)).when(
        payload.rlike(MISTYPED), F.lit(REASON_MISTYPED)
    )


def datasets_with_points(parsed: Column) -> Column:
    """All datasets of all buckets, in order, keeping those with at least one point."""
    buckets = F.coalesce(parsed["bucket"], F.array().cast(T.ArrayType(PAYLOAD_BUCKET)))
    no_datasets = F.array().cast(T.ArrayType(PAYLOAD_DATASET))
    datasets = F.flatten(F.transform(buckets, lambda b: F.coalesce(b["dataset"], no_datasets)))
    return F.filter(datasets, lambda d: F.coalesce(F.size(d["point"]) > 0, F.lit(False)))


def first_value(dataset: Column) -> Column:
    """The first value entry of the first point; NULL when either list is missing or empty."""
    return F.get(F.get(dataset["point"], 0)["value"], 0)


def _is_metric(metric: str):
    """Predicate over a dataset: does its source id name ``metric``? (missing id counts as '')."""
    return lambda d: metric_of(F.coalesce(d["dataSourceId"], F.lit(""))) == F.lit(metric)


def extract_metric_columns(parsed: Column) -> list[Column]:
    """The four daily metric columns of a parsed body; metrics never set are NULL."""
    with_points = datasets_with_points(parsed)
    out = []
    for metric, (column, whole) in params.METRIC_COLUMN.items():
        matches = F.filter(with_points, _is_metric(metric))
        last = F.try_element_at(matches, F.lit(-1))
        first = first_value(last)
        if whole:
            value = F.coalesce(first["intVal"], F.lit(0)).cast("bigint")
        else:
            value = F.round(F.coalesce(first["fpVal"], F.lit(0.0)), 1)
        out.append(F.when(last.isNotNull(), value).alias(column))
    return out


def with_parsed(responses: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``_parsed`` and ``reject_reason`` columns to landed responses (each body parsed once)."""
    parsed = with_column_once(responses, "_parsed", parse_payload(F.col(payload_col)))
    return parsed.withColumn("reject_reason", reject_reason(F.col(payload_col)))
