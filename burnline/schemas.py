"""Fixed schemas of the raw tables, the landed envelopes and the published relations.

Raw tables are read with these schemas rather than inferred ones, so that a file with a drifted
type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

AREA_EXCLUSIONS = T.StructType(
    [
        T.StructField("area_code", T.LongType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Long-format supply statistics, in the column order of the bulk CSV export.
FOOD_BALANCE = T.StructType(
    [
        T.StructField("area_code", T.LongType()),
        T.StructField("area_code_m49", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("item_code", T.LongType()),
        T.StructField("item_code_fsb", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("element_code", T.LongType()),
        T.StructField("element", T.StringType()),
        T.StructField("year_code", T.LongType()),
        T.StructField("year", T.LongType()),
        T.StructField("unit", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("flag", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

FBS_CHUNK_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

ACTIVITY_POINTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("source_family", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

ACTIVITY_RESPONSES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("activity_date", T.DateType()),
        T.StructField("source_family", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

DAILY_ACTIVITY = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("activity_date", T.DateType()),
        T.StructField("source_family", T.StringType()),
        T.StructField("calories_burned_kcal", T.DoubleType()),
        T.StructField("steps", T.LongType()),
        T.StructField("distance_meters", T.DoubleType()),
        T.StructField("active_zone_minutes", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

USER_HOMES = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("area_code", T.LongType())])

DAILY_KEY = ["user_id", "activity_date", "source_family"]
METRIC_COLUMNS = ["calories_burned_kcal", "steps", "distance_meters", "active_zone_minutes"]
DAILY_COLUMNS = [f.name for f in DAILY_ACTIVITY.fields]

# The part of a daily summary response that the extraction reads, built from the inside out.
# ``_corrupt_record`` receives the raw text whenever the body is not valid JSON or a value has the
# wrong JSON type.
PAYLOAD_VALUE = T.StructType(
    [T.StructField("fpVal", T.DoubleType()), T.StructField("intVal", T.LongType())]
)
PAYLOAD_POINT = T.StructType([T.StructField("value", T.ArrayType(PAYLOAD_VALUE))])
PAYLOAD_DATASET = T.StructType(
    [
        T.StructField("dataSourceId", T.StringType()),
        T.StructField("point", T.ArrayType(PAYLOAD_POINT)),
    ]
)
PAYLOAD_BUCKET = T.StructType([T.StructField("dataset", T.ArrayType(PAYLOAD_DATASET))])
PAYLOAD = T.StructType(
    [
        T.StructField("bucket", T.ArrayType(PAYLOAD_BUCKET)),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)
