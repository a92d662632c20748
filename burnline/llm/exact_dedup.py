"""Exact deduplication through an extendible-hash index on shared files.

1. Every task scans its documents once and writes index files: one small row per document and one
   entry per distinct text it has met, with the text, its 64-bit key and the count of copies.
2. A directory over key prefixes starts at depth 0. Buckets that hold too many bytes split, and the
   directory doubles, until every bucket fits or holds a single key.
3. The owner task of each bucket reads its key range in key order, chains entries whose keys
   collide, and compares the texts byte by byte.
4. The verdict of each entry goes back to its documents.

Copies collapse in step 1, so a text that a third of all rows repeat reaches its owner as a few
entries per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnline.llm.common import shuffled, stored

INDEX = "doc_id long, row_id long, entry_id long, key long, copies long, last_doc long, last_row long, n_bytes long, text binary"
VERDICT = "entry_id long, keep_id long, keep_row long, group_size long, digest binary"
OUT_BYTES = 8 << 20


def _arrow(columns: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    parts = list(zip(*rows, strict=True)) if rows else [[] for _ in columns]
    return pa.RecordBatch.from_arrays(
        [pa.array(p, t) for p, t in zip(parts, columns.values(), strict=True)], names=list(columns)
    )


_INDEX_TYPES = {n.split()[0]: pa.int64() for n in INDEX.split(", ")} | {"text": pa.binary()}
_VERDICT_TYPES = {n.split()[0]: pa.int64() for n in VERDICT.split(", ")} | {"digest": pa.binary()}


def _later(a: tuple, b: tuple) -> tuple:
    """Of two (document, row), that with the larger id; having no id comes before every id."""
    return max(a, b, key=lambda x: (x[0] is not None, x[0] or 0, x[1]))


def _index_files(held_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[list]] = {}
        size = 0

        def entries() -> Iterator[pa.RecordBatch]:
            rows, n = [], 0
            for key, chain in held.items():
                for text, entry, copies, last in chain:
                    rows.append((None, None, entry, key, copies, *last, len(text), text))
                    n += len(text)
                    if n > OUT_BYTES:
                        yield _arrow(_INDEX_TYPES, rows)
                        rows, n = [], 0
            yield _arrow(_INDEX_TYPES, rows)

        for batch in batches:
            met = []
            for doc, row, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                chain = held.setdefault(key, [])
                found = next((e for e in chain if e[0] == text), None)
                if found is None:
                    found = [text, row, 0, (doc, row)]
                    chain.append(found)
                    size += len(text) + 300
                found[2] += 1
                found[3] = _later(found[3], (doc, row))
                met.append((doc, row, found[1], None, None, None, None, None, None))
            yield _arrow(_INDEX_TYPES, met)
            if size > held_bytes:
                yield from entries()
                held.clear()
                size = 0
        yield from entries()

    return run


def prefix(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit key."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def build_directory(entries: DataFrame, bucket_bytes: int) -> tuple[int, list[tuple[int, int]]]:
    """The directory's depth and its buckets as (local depth, prefix), in key order.

    Only sums per key prefix reach the driver, about four per bucket.
    """
    total = entries.agg(F.sum("n_bytes")).first()[0] or 0
    depth = max(1, (total // bucket_bytes).bit_length() + 2)
    buckets, overfull = [], [(0, 0)]
    while overfull:
        at = prefix(F.col("key"), depth)
        some = entries
        if buckets:  # deeper rounds look at the overfull buckets alone
            some = entries.where(prefix(F.col("key"), overfull[0][0]).isin([p for _, p in overfull]))
        sums = {
            r[0]: r[1:]
            for r in some.groupBy(at).agg(F.sum("n_bytes"), F.min("key"), F.max("key")).collect()
        }
        # Sums of shorter prefixes: each level halves the directory.
        levels = {depth: sums}
        for d in range(depth - 1, overfull[0][0] - 1, -1):
            up: dict[int, tuple] = {}
            for p, (n, low, high) in levels[d + 1].items():
                m, a, b = up.get(p >> 1, (0, low, high))
                up[p >> 1] = (m + n, min(a, low), max(b, high))
            levels[d] = up
        work, overfull = overfull, []
        while work:
            d, p = work.pop()
            n, low, high = levels[d].get(p, (0, 0, 0))
            if n <= bucket_bytes or low == high:
                buckets.append((d, p))
            elif d == depth:
                overfull.append((d, p))
            else:
                work += [(d + 1, 2 * p), (d + 1, 2 * p + 1)]
        depth = min(64, depth + 4) if overfull else max(d for d, _ in buckets)
    return depth, sorted(buckets, key=lambda b: b[1] << (64 - b[0]))


def _owner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads entries in key order; of each key, every distinct text is one link of the chain."""
    key, chain, out = None, {}, []

    def close() -> None:
        for text, (copies, last, members) in chain.items():
            digest = hashlib.sha256(text).digest()
            out.extend((m, *last, copies, digest) for m in members)

    for batch in batches:
        for entry, k, copies, doc, row, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if k != key:
                close()
                key, chain = k, {}
            # A dict compares the whole texts, so only equal bytes share a link.
            n, last, members = chain.get(text, (0, (doc, row), []))
            members.append(entry)
            chain[text] = (n + copies, _later(last, (doc, row)), members)
        yield _arrow(_VERDICT_TYPES, out)
        out.clear()
    close()
    yield _arrow(_VERDICT_TYPES, out)


def exact_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = 8 << 20,
    max_buckets: int = 1 << 16,
    held_bytes: int = 32 << 20,
    key: Column | None = None,
) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes are; a null text counts as empty. Of equal texts the row with
    the largest id is kept, and of rows that repeat that id exactly one. A row without id is kept only
    if no equal text has one. Other columns are ignored, whatever their names. An empty table gives an
    empty result.

    ``bucket_bytes`` is the text a bucket may hold before it splits. It grows where the corpus would
    need more than ``max_buckets``. ``held_bytes`` bounds the texts that a scanning task remembers.
    ``key`` is hashed instead of the bytes in column ``text``.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id",
        F.monotonically_increasing_id().alias("row_id"),
        F.xxhash64("text" if key is None else key).alias("key"),
        "text",
    )
    index = stored(rows.mapInArrow(_index_files(held_bytes), INDEX), "dedup-index")
    entries = index.where("copies is not null")
    size = entries.agg(F.sum("n_bytes")).first()[0] or 0
    depth, buckets = build_directory(entries, max(bucket_bytes, size // max_buckets))
    slots = [
        (slot, number)
        for number, (d, p) in enumerate(buckets)
        for slot in range(p << (depth - d), (p + 1) << (depth - d))
    ]
    directory = docs.sparkSession.createDataFrame(slots, "slot long, bucket int")
    verdicts = (
        entries.withColumn("slot", prefix(F.col("key"), depth))
        .join(F.broadcast(directory), "slot")  # a few slots per bucket, as hashed keys are even
        .repartitionById(len(buckets), F.col("bucket"))
        .sortWithinPartitions("key")
        .select("entry_id", "key", "copies", "last_doc", "last_row", "text")
        .mapInArrow(_owner, VERDICT)
    )
    return (
        index.where("copies is null")
        .select("doc_id", "row_id", "entry_id")
        .join(shuffled(verdicts), "entry_id")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("row_id") == F.col("keep_row")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def _id_or_none(column: str) -> Column:
    """The id as text, empty for none, so that rows without id still find each other in a join."""
    return F.coalesce(F.col(column).cast("long").cast("string"), F.lit(""))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without exact copies: of equal texts one row stays, with all its columns."""
    kept = exact_groups(docs).where("kept").select(
        _id_or_none("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_text")
    )
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    rows = docs.select(F.struct("*").alias("row"), _id_or_none("doc_id").alias("_id"), digest.alias("_text"))
    same = (F.col("_id") == F.col("_kept_id")) & (F.col("_text") == F.col("_kept_text"))
    return rows.join(shuffled(kept), same, "left_semi").dropDuplicates(["_id", "_text"]).select("row.*")
