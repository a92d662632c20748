"""Corpus jobs over a folder of tables, for operators whose modules take DataFrames only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from burnline.llm.exact_dedup import exact_groups
from burnline.llm.mixing import mix_sources
from burnline.llm.packing import pack_documents
from burnline.llm.simhash import near_duplicates


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which row of it stays."""
    return exact_groups(documents(spark, base_dir))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return pack_documents(documents(spark, base_dir))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, base_dir))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document a mix of the sources by weights 5, 2 and 1 takes."""
    return mix_sources(documents(spark, base_dir)).select("doc_id", "size", "source_size", "target", "taken", "copies")
