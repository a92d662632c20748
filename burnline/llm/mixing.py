"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated if its target needs more words
than it has. A document's virtual finish time is the words its source has sent up to its end, divided
by the source's target. Served in order of finish time, all sources advance at the pace of their
targets, and the mix ends where the total budget is spent. The document that a source has under way then
still counts if that brings the source nearer to its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from burnline.llm.common import shuffled, stored

WORD = r"[^\\x20\\x09-\\x0D]+"
ROWS_PER_SLICE = 50_000


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: int = 3) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, source_size), one row per source.

    Sources in code-point order, null last, take ``weights`` in turn and share the sum of all sizes by
    weight. No target exceeds ``max_repeats`` times the source's size; what is left over is shared
    again among the others. In order of size per weight, the sources at their limit come first, and
    the rest split what remains.
    """
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    by_limit = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    after = by_limit.rowsBetween(W.currentRow, W.unboundedFollowing)
    before = by_limit.rowsBetween(W.unboundedPreceding, -1)
    total = F.sum("source_size").over(W.partitionBy())
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    leveled = (
        sizes.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * max_repeats).alias("limit"))
        .withColumn("level", level)
        .withColumn("free", F.col("level") * F.col("weight") <= F.col("limit"))
    )
    # The first source below its limit sets the level of all that follow.
    common = F.min(F.when(F.col("free"), F.struct(F.col("limit") / F.col("weight"), F.col("level")))).over(W.partitionBy())
    share = common["level"] * F.col("weight")
    return leveled.select("source", "source_size", F.least(F.coalesce(share, F.col("limit")), F.col("limit")).cast("double").alias("target"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """One row per input row: doc_id, size, source_size, target, copies, taken.

    Sizes are words between white space; a null or empty text has size 0 and is taken as its place in
    the queue says, at no cost. ``copies`` says how often the mix holds the document, ``taken`` the
    words that makes. A null source is a source of its own. Repeated rows queue as often as they
    occur. A source ends with the document that brings it nearest to its target. An empty table
    gives an empty result. The shuffle is a hash of the id, so reruns agree.

    ``options`` are those of ``mixed_queue``.
    """
    return mixed_queue(docs, **options).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_queue(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
) -> DataFrame:
    """(doc_id, source, place, size, source_size, target, copies): every row with its place in its source's queue.

    Running sums are two-level: over slices of a source, then within each slice, so that no task ever
    holds a whole source.
    """
    size = F.coalesce(F.expr(f"regexp_count(`{text_col}`, '{WORD}')"), F.lit(0)).cast("long")
    sized = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size")), "sizes"
    )
    rows, budget = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    bits = max(0, (rows // ROWS_PER_SLICE).bit_length()) + 2
    place = F.xxhash64("doc_id")
    queued = sized.withColumn("place", place).withColumn("slice", F.shiftright("place", 64 - bits))

    slices = queued.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    in_source = W.partitionBy("source").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    offsets = slices.select(
        F.col("source").alias("s"), F.col("slice").alias("k"), F.coalesce(F.sum("slice_size").over(in_source), F.lit(0)).alias("offset")
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, list(weights), max_repeats).withColumnRenamed("source", "s")
    plan = offsets.join(targets, offsets["s"].eqNullSafe(targets["s"])).drop(targets["s"])

    in_slice = W.partitionBy("source", "slice").orderBy("place", "doc_id", "size").rowsBetween(W.unboundedPreceding, 0)
    queue = stored(
        queued.withColumn("sent", F.sum("size").over(in_slice))
        .join(shuffled(plan), F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("k")))
        .select("doc_id", "source", "place", "size", "source_size", "target", (F.col("offset") + F.col("sent")).alias("sent")),
        "queue",
    )

    def sent(turn: int):
        """Words that the source has sent when the document's copy number ``turn`` is out."""
        return F.col("sent") + F.col("source_size") * turn

    def finish(turn: int):
        """Virtual time at which that is."""
        return F.coalesce(F.try_divide(sent(turn), F.col("target")), F.lit(0.0))

    copies = queue.select("size", F.explode(F.array(*[finish(i) for i in range(max_repeats)])).alias("finish"))
    end = _time_of_budget(copies, budget, 1 << bits)
    # Each source ends with the document that brings it nearest to its target: one that is out by then, or the next.
    reached = F.array(*[F.struct(sent(i).alias("words"), (finish(i) <= end).alias("held")) for i in range(max_repeats)])
    off = F.struct(F.abs(F.col("words") - F.col("target")).alias("off"), "words")
    ends = (
        queue.select(F.col("source").alias("s"), "target", F.inline(reached))
        .groupBy("s", "target")
        .agg(F.min(F.when(F.col("held"), off)).alias("held"), F.min(F.when(~F.col("held"), F.col("words"))).alias("next"))
        .select("s", "held", F.struct(F.abs(F.col("next") - F.col("target")).alias("off"), F.col("next").alias("words")).alias("next"))
        .select("s", F.expr("IF(next.words IS NULL OR held.off <= next.off, held, next).words").alias("end"))
    )
    taken = sum(F.when(sent(i) <= F.col("end"), 1).otherwise(0) for i in range(max_repeats))
    return queue.join(ends, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "source", "place", "size", "source_size", "target", taken.alias("copies")
    )


def _time_of_budget(copies: DataFrame, budget: int, slices: int) -> float:
    """Finish time of the last copy, in order of finish time, with which the budget still holds."""
    ranged = copies.withColumn("range", F.floor(F.col("finish") * slices))
    sums = ranged.groupBy("range").agg(F.sum("size").alias("size"))
    running = F.sum("size").over(W.orderBy("range").rowsBetween(W.unboundedPreceding, 0))
    over = sums.select("range", "size", running.alias("running")).where(F.col("running") > budget).orderBy("range").first()
    if over is None:  # all copies together keep within the budget
        return float("inf")
    left = budget - (over["running"] - over["size"])
    times = ranged.where(F.col("range") == over["range"]).groupBy("finish").agg(F.sum("size").alias("size"))
    running = F.sum("size").over(W.orderBy("finish").rowsBetween(W.unboundedPreceding, 0))
    last = times.select("finish", running.alias("running")).where(F.col("running") <= left).agg(F.max("finish")).first()[0]
    return last if last is not None else over["range"] / slices


def mixed(docs: DataFrame, max_repeats: int = 3) -> DataFrame:
    """``docs`` mixed to the default weights: each row as often as the mix takes it.

    Rows of a source that share an id are taken equally often, and so are those without one.

    A source is taken from the head of its queue, so one place per source and copy tells where the mix
    ends. Documents are held against these places and never shuffled.
    """
    last = lambda copy: F.max(F.when(F.col("copies") >= copy, F.col("place")))
    ends = F.array(*[last(copy) for copy in range(1, max_repeats + 1)])
    cuts = stored(
        mixed_queue(docs, max_repeats=max_repeats).groupBy(F.col("source").alias("_source")).agg(ends.alias("_ends")), "mix-ends"
    )
    rows = docs.select(F.struct("*").alias("row"), "source", F.xxhash64("doc_id").alias("_place"))
    return (
        rows.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
        .select("row", F.explode(F.filter("_ends", lambda end: F.col("_place") <= end)))
        .select("row.*")
    )
