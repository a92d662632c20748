"""The recurring load as a Structured Streaming query over newly landed responses.

The newest valid response of every key is a streaming aggregate, so Spark keeps it in its own state store
and hands on, per micro-batch, the keys that have a response in it. Each is upserted into the daily table:
a stored row takes the response's metrics and ``ingested_at = fetched_at`` only if its ``ingested_at`` is
NULL or not after that fetch. An older response that arrives late therefore never undoes a correction.

The state holds every key's newest response with its body. For many users keep it on disk, with
``spark.sql.streaming.stateStore.providerClass`` set to Spark's RocksDB provider before the first run.

The checkpoint lets a restart go on where the last run stopped. A batch that is repeated after a failure
gives the same rows again, and a run with no new files changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from burnline.operators.upsert import upsert_daily_table
from burnline.plans.loads import latest_response_per_day, rejected_payloads
from burnline.schemas import ACTIVITY_RESPONSES


def landed_responses(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed response files (Parquet) in ``source_dir`` as a stream."""
    reader = spark.readStream.schema(ACTIVITY_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _started(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_response_upsert(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental load of landed responses into the stored daily table, which must exist.

    ``work_dir`` holds the checkpoint with the state. With ``available_now`` the query processes every file
    landed so far and stops.
    """
    newest_not_after = F.col("ingested_at").isNull() | (F.col("ingested_at") <= F.col("_b_fetched_at"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_daily_table(spark, table_path, batch, stamp=F.col("_b_fetched_at"), guard=newest_not_after)

    newest = latest_response_per_day(landed_responses(spark, source_dir, max_files_per_trigger))
    writer = newest.writeStream.outputMode("update").foreachBatch(upsert)
    return _started(writer, f"{work_dir}/checkpoint", available_now)


def start_response_quarantine(
    spark: SparkSession,
    source_dir: str,
    rejects_path: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start copying invalid responses, with the reason, to ``rejects_path``, each exactly once."""
    rejects = rejected_payloads(landed_responses(spark, source_dir, max_files_per_trigger))
    writer = rejects.writeStream.format("parquet").option("path", rejects_path)
    return _started(writer, f"{work_dir}/quarantine-checkpoint", available_now)
