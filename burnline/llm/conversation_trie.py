"""What conversations share: the trie of their openings, aggregated by ROLLUP.

Turns stand side by side as columns of a block, so one ROLLUP over the columns aggregates all openings
that end in the block, and ``grouping_id`` tells their length. A conversation that is longer goes on in
further blocks. Each is keyed by the node at which the block before it ends: a hash of everything said
until then, which one running XOR gives for all blocks at once, however many there are.

Texts are hashed where they are read and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from burnline.llm.common import stored

WIDTH = 8  # turns in a block
TURNS = [f"t{i}" for i in range(WIDTH)]
STRETCH = 4096  # turn numbers, or conversation ids, that are handled together


def _numbered(turns: DataFrame) -> DataFrame:
    """(conv_id, place, a, b, size): turns in order, from place 0, as two hashes and a length.

    Places are counted within stretches of turn numbers, so that no task must sort a whole conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = stored(
        turns.where("conv_id IS NOT NULL").select(
            "conv_id",
            "turn",
            F.expr(f"coalesce(turn div {STRETCH}, -9223372036854775808)").alias("stretch"),
            role.alias("role"),
            F.xxhash64(role, text).alias("a"),
            F.xxhash64(text, role).alias("b"),
            F.char_length(text).cast("long").alias("size"),
        ),
        "hashed-turns",
    )
    before = W.partitionBy("conv_id").orderBy("stretch").rowsBetween(W.unboundedPreceding, -1)
    starts = rows.groupBy("conv_id", "stretch").agg(F.count("*").alias("n"))
    starts = starts.select("conv_id", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = W.partitionBy("conv_id", "stretch").orderBy(F.col("turn").asc_nulls_first(), "role", "a", "b")
    return (
        rows.withColumn("at", F.row_number().over(inside) - 1)
        .join(starts, ["conv_id", "stretch"])
        .select("conv_id", (F.col("start") + F.col("at")).alias("place"), "a", "b", "size")
    )


def _placed(place: Column, turn: Column) -> tuple[Column, Column]:
    """What a turn at a place adds to the hashes of everything said until then."""
    return F.xxhash64(place, turn["a"], turn["b"]), F.xxhash64(turn["b"], turn["a"], place)


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and block: its turns, and what came before.

    ``x``, ``y`` and ``said`` are hashes and length of all earlier turns, ``end_x`` and ``end_y`` hashes of the
    whole conversation, ``turns`` and ``total`` its number of turns and its length.
    """
    numbered = _numbered(turns)
    turn = F.struct("a", "b", "size")
    x, y = _placed(F.col("place"), turn)
    column = lambda i: F.max(F.when(F.col("place") % WIDTH == i, turn)).alias(TURNS[i])
    blocks = numbered.groupBy("conv_id", F.expr(f"place div {WIDTH}").alias("block")).agg(
        *[column(i) for i in range(WIDTH)],
        F.bit_xor(x).alias("own_x"), F.bit_xor(y).alias("own_y"), F.sum("size").alias("own"), F.count("*").alias("n"),
    )
    if conversations is not None:
        # A conversation without turns is a first block without turns.
        silent = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(blocks, "conv_id", "left_anti")
        none = silent.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("block", "own_x", "own_y", "own", "n")])
        blocks = blocks.unionByName(none, allowMissingColumns=True)
    whole = W.partitionBy("conv_id")
    before = whole.orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    so_far = lambda how, c: F.coalesce(how(c).over(before), F.lit(0))
    return blocks.select(
        "conv_id", "block", *TURNS,
        so_far(F.bit_xor, "own_x").alias("x"), so_far(F.bit_xor, "own_y").alias("y"), so_far(F.sum, "own").alias("said"),
        F.bit_xor("own_x").over(whole).alias("end_x"), F.bit_xor("own_y").over(whole).alias("end_y"),
        F.sum("n").over(whole).alias("turns"), F.sum("own").over(whole).alias("total"),
    )


def _openings(blocks: DataFrame, aggregates: str) -> DataFrame:
    """``aggregates`` for every opening: its block, the turns it has there, and its ``depth``."""
    rolled = blocks.sparkSession.sql(
        f"""SELECT block, x, y, said, {", ".join(TURNS)}, {WIDTH} - bit_count(grouping_id()) AS level, {aggregates}
        FROM {{blocks}} GROUP BY block, x, y, said, ROLLUP({", ".join(TURNS)})""",
        blocks=blocks,
    )
    # Levels beyond a conversation's last turn repeat that turn's; level 0 is the end of the block before.
    last = F.element_at(F.array(*TURNS), F.greatest("level", F.lit(1)))
    real = F.when(F.col("level") == 0, F.col("block") == 0).otherwise(last.isNotNull())
    return (
        rolled.where(real)
        .withColumn("depth", F.col("block") * WIDTH + F.col("level"))
        .withColumn("last_size", F.when(F.col("level") > 0, last["size"]).otherwise(0))
    )


def _node_keys(opening: DataFrame) -> DataFrame:
    """Adds the hashes of an opening, ``node``, and of the same without its last turn, ``parent``."""
    sums = [[F.col("x"), F.col("y")]]
    for i, name in enumerate(TURNS):
        added = _placed(F.col("block") * WIDTH + i, F.col(name))
        sums.append([F.when(F.col(name).isNull(), s).otherwise(s.bitwiseXOR(h)) for s, h in zip(sums[-1], added, strict=True)])
    both = lambda s: F.struct(s[0].alias("x"), s[1].alias("y"))
    above = F.get(F.array(*[both(s) for s in sums[:-1]]), F.col("level") - 1)
    return opening.withColumn("node", both(sums[-1])).withColumn("parent", above)


def _digests(members: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ids of conversations that end at a node.

    Ids are joined in stretches first. The digest then reads a node's stretches in order and keeps none.
    """
    stretch = F.floor(F.col("conv_id") / STRETCH)
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    stretches = members.groupBy("end_x", "end_y", stretch.alias("stretch")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if (x, y) == node:
                    running.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (x, y), hashlib.sha256(ids.encode())
            yield _digest_batch(done)
        if node:
            yield _digest_batch([(*node, running.hexdigest())])

    ordered = stretches.repartition("end_x", "end_y").sortWithinPartitions("end_x", "end_y", "stretch")
    found = ordered.select("end_x", "end_y", "ids").mapInArrow(digest, "x long, y long, ends_sha256 string")
    return found.select(F.struct("x", "y").alias("node"), "ends_sha256")


def _digest_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    x, y, digest = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(x, pa.int64()), pa.array(y, pa.int64()), pa.array(digest, pa.string())], names=["x", "y", "ends_sha256"]
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of conversations: every distinct opening, from the empty one on.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``, null first; turns of one
    number by role, then by a hash. Null roles and texts are empty, repeated rows are turns of their own,
    and rows without conv_id are left out. Other columns are ignored. ``conversations`` may name, in conv_id,
    conversations without turns; these belong to the empty opening. No conversations give no rows.

    Returns conv_id (the smallest of those that start so), depth (turns), parent_conv_id, n_convs, n_children,
    n_leaves (nodes below without children), saved_tokens (characters that need not be read again, here and
    below, if shared turns are read once) and ends_sha256 (of the conversations that end here).
    """
    blocks = stored(_blocks(turns, conversations), "turn-blocks")

    # Each node belongs to its smallest conversation, so a node's subtree is what its conversations own.
    first = _openings(blocks, "min(conv_id) AS conv_id, max(turns) AS longest")
    owned = first.groupBy("conv_id").agg(F.sum("last_size").alias("owned"), F.count_if(F.col("longest") == F.col("depth")).alias("leaf"))
    owners = blocks.join(owned, "conv_id", "left").fillna(0, ["owned", "leaf"])
    aggregates = """min(struct(conv_id, total, owned)) AS first, count(*) AS n_convs, sum(total) AS read,
        sum(owned) AS own, sum(leaf) AS n_leaves"""
    nodes = _node_keys(_openings(owners, aggregates))
    inner = sum((F.coalesce(F.col(t)["size"], F.lit(0)) for t in TURNS), F.col("said")) - F.col("last_size")
    kept = F.col("own") - F.col("first.owned") + F.col("first.total") - inner
    nodes = stored(
        nodes.select(
            "node", "parent", "first.conv_id", "depth", "n_convs", "n_leaves",
            (F.col("read") - F.col("n_convs") * inner - kept).alias("saved_tokens"),
        ),
        "trie-nodes",
    )
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    members = blocks.where("block = 0").select("conv_id", "end_x", "end_y")
    nobody = hashlib.sha256(b"").hexdigest()
    return (
        nodes.join(children, "node", "left")
        .join(_digests(members), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"),
        )
    )
