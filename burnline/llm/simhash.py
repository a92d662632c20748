"""Near-duplicate detection by SimHash, with candidates pruned on a ring of segments.

Two 64-bit fingerprints within ``d`` bits are cut into ``d + 1`` segments on a ring. Some segment
then starts a chain whose first ``l`` segments differ in at most ``l * d / (d + 1)`` bits, for every
``l``: the first segment is equal, the first two differ in one bit at most, and so on. The join key
holds the first two segments of a chain, without the piece of the second that may hold the differing
bit. The whole chain and the whole distance are checked on each pair that meets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnline.llm.common import shuffled, stored
from burnline.llm.components import connected_components

BITS = 64
HASH = partial(xxhash.xxh64_intdigest, seed=42)
AT_ONCE = 1 << 16  # shingles whose bits are counted together
PIECES = 4  # of a segment that may differ in one bit; more of them make longer keys, but more keys for each print


def simhash(text: bytes, words_per_shingle: int = 3) -> int:
    """Signed 64-bit fingerprint: a bit is 1 if it is set in over half of the shingles' hashes.

    ``bytes`` lower-cases A-Z alone and splits at the six ASCII white-space characters alone.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, AT_ONCE):
        part = words[at : at + AT_ONCE + words_per_shingle - 1]
        shifted = [part[i:] for i in range(min(words_per_shingle, len(words)))]
        hashes = np.array(list(map(HASH, map(b" ".join, zip(*shifted, strict=False)))), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > n, bitorder="little")
    return int(majority.view("<i8")[0])


def _fingerprints(words_per_shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t, words_per_shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints, pa.int64())], names=["doc_id", "print"]
            )

    return run


def _segments(parts: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment of the ring."""
    edges = [BITS * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _bits(at: int, width: int) -> int:
    """Unsigned mask of ``width`` bits from bit ``at``."""
    return ((1 << width) - 1) << at


def _masks(ring: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(number, mask, both): signed masks of the bits in which two prints agree if a chain starts there.

    ``both`` covers the chain's first two segments. The second may differ in one bit: cut into pieces, it
    then differs in one piece only, so besides ``both`` there is one mask for each piece left out.
    Those of segment i are numbered from ``i * (PIECES + 1)``, ``both`` first.
    """
    masks = []
    for i, first in enumerate(ring):
        at, width = ring[(i + 1) % len(ring)]
        pieces = min(PIECES, width)
        edges = [at + width * k // pieces for k in range(pieces + 1)]
        both = _bits(*first) | _bits(at, width)
        for k, mask in enumerate([both] + [both & ~_bits(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]):
            masks.append((i * (PIECES + 1) + k, *(m - (1 << BITS) if m >> (BITS - 1) else m for m in (mask, both))))
    return masks


def near_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """(a, b) nodes of all pairs in ``prints`` (node, print), distinct prints, within ``max_bits``."""
    parts = max_bits + 1
    ring = _segments(parts)
    if parts == 1:  # equal prints only, and prints are distinct
        return prints.select(F.col("node").alias("a"), F.col("node").alias("b")).where(F.lit(False))
    masks = _masks(ring)
    keys = prints.selectExpr("*", f"inline(array({', '.join(f'struct({n} AS number, {m}L AS mask, {both}L AS both)' for n, m, both in masks)}))")
    # Prints that differ in one bit of two segments have an even number of ones there on one side, an odd one on
    # the other. So a pair meets under one mask at most for each start, however many prints are alike.
    ones = "bit_count(print & both) % 2"
    left = keys.where(f"mask = both OR {ones} = 0").selectExpr("node AS a", "print AS p", "number", "print & mask AS key")
    right = keys.where(f"mask = both OR {ones} = 1").selectExpr("node AS b", "print AS q", "number", "print & mask AS key")

    def chain(i: int) -> str:
        """All prefixes of the chain that starts at segment i keep within their budgets."""
        differing = [f"bit_count(shiftrightunsigned(p ^ q, {at}) & {_bits(0, width)}L)" for at, width in ring[i:] + ring[:i]]
        return " AND ".join(f"{' + '.join(differing[:length])} <= {length - 1}" for length in range(1, parts + 1))

    # Pairs may meet at several starts, and from both sides where two segments are equal; one meeting counts.
    first = "CASE " + " ".join(f"WHEN {chain(i)} THEN {i}" for i in range(parts)) + " END"
    once = f"(p < q OR number % {PIECES + 1} > 0) AND number div {PIECES + 1} = {first}"
    # Spark takes either side for as small as ``prints``, not seeing that each print becomes many keys. Without
    # the hint it may broadcast one of them, which then has to fit into the driver whole.
    return (
        left.join(shuffled(right), ["key", "number"])
        .where(f"bit_count(p ^ q) <= {max_bits} AND {once}")
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_shingle: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """One row per input row: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id that links of at most ``max_bits`` differing bits reach. A
    text without words, null included, has fingerprint zero. Texts with fewer words than a shingle
    count as one shingle. A row without id belongs to the group of its fingerprint but makes no links;
    if no document with an id shares the fingerprint, its ``component_id`` is null. Repeated rows give
    repeated rows; other columns are ignored; an empty table gives an empty result.

    Equal fingerprints collapse before the join, so the size of a group of copies does not matter.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("long"), text)
    prints = stored(rows.mapInArrow(_fingerprints(words_per_shingle), "doc_id long, print long"), "simhash")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "distinct-simhash")
    linked = connected_components(near_pairs(distinct, max_bits))
    groups = stored(
        distinct.join(shuffled(linked), "node", "left").select("print", F.coalesce("component", "node").alias("component_id")),
        "simhash-groups",
    )
    return prints.join(shuffled(groups), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest id.

    Of rows that repeat an id one stays. Rows without id cannot be told apart, so all of them stay.
    """
    first = near_duplicates(docs).where("doc_id = component_id").select(F.col("doc_id").alias("_first"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("_id"))
    kept = rows.join(shuffled(first), F.col("_id") == F.col("_first"), "left_semi").dropDuplicates(["_id"])
    return kept.select("row.*").unionByName(docs.where(F.col("doc_id").isNull()))
