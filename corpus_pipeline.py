"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base_dir) and returns a DataFrame, which is stored before the next stage
reads it. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from burnline.llm.common import stored
from burnline.llm.exact_dedup import drop_copies
from burnline.llm.mixing import mixed
from burnline.llm.packing import pack_documents
from burnline.llm.simhash import drop_near_copies
from burnline.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents predicted to be toxic go."""
    return drop_toxic(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest id stays."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of near-duplicates, the document with the smallest id stays."""
    return drop_near_copies(docs)


def in_proportion(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once, or repeatedly."""
    return mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", in_proportion),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in turn over the documents of ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
