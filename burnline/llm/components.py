"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnline.llm.common import shuffled, stored


def _hang_on_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the least node among them and itself."""
    least = stored(
        edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "least-neighbours"
    )
    joined = edges.join(shuffled(least), "a")
    links = joined.where("b > a" if larger_only else "b != least").select(
        F.col("b").alias("a"), F.col("least").alias("b")
    )
    if not larger_only:
        links = links.unionByName(least.select("a", F.col("least").alias("b")))
    return links.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its least node.

    Alternates large-star and small-star steps, which keep the components while every tree turns
    into a star around its least node. Only a count and a checksum per round reach the driver, and
    every round is written to the shared folder.
    """
    links = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(),
        "links",
    )
    seen = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = stored(_hang_on_least(both, larger_only=True), "links")
        links = stored(_hang_on_least(links, larger_only=False), "links")
