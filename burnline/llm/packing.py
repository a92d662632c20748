"""Best-fit packing of tokenised documents into fixed-length training sequences.

Every task tokenises its documents and packs them best-fit into sequences. Full and nearly full
sequences are final. The others become items themselves: a tree of ever fewer tasks packs them
again, until a round no longer brings anything together.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnline.llm.common import stored, tokenizer_file

PIECE = pa.struct([(n, pa.int64()) for n in ("doc_id", "piece", "start", "length", "ids_crc32", "offset")])
BINS = "bin long, fill long, pieces array<struct<doc_id:long,piece:long,start:long,length:long,ids_crc32:long,offset:long>>"
CACHED_WORDS = 400_000
CLOSING_MARKS = ".,;:!?%*$&#)]"
LATIN_END = "\u0130"  # before it, lower case is one letter for one letter
END_OF_TEXT = b"\0\0\0\0"  # id 0 as a little-endian unsigned 32-bit number


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """Bin number of each item: longest first, each into the fullest bin that still has room."""
    bins = np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]  # by free space
    free = 0  # bit r is set while a bin with free space r exists
    n = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fits = free >> need
        if fits:
            room = need + (fits & -fits).bit_length() - 1
            b = open_bins[room].pop()
            if not open_bins[room]:
                free ^= 1 << room
        else:
            room, b, n = size, n, n + 1
        bins[i] = b
        if room > need:
            left = room - need
            open_bins[left].append(b)
            free |= 1 << left
    return bins


def _as_bins(items: pa.ListArray, lengths: np.ndarray, size: int, first: int) -> pa.RecordBatch:
    """Pack items (each a list of pieces) and lay the pieces of every bin end to end."""
    bins = best_fit(lengths, size)
    order = np.argsort(bins, kind="stable")
    items = items.take(pa.array(order))
    counts = np.diff(items.offsets.to_numpy())
    pieces = items.flatten()
    edges = np.flatnonzero(np.diff(bins[order], prepend=-1))  # first item of each bin
    starts = np.append((np.cumsum(counts) - counts)[edges], counts.sum())  # first piece of each bin
    length = pieces.field("length").to_numpy()
    before = np.cumsum(length) - length
    offset = before - np.repeat(before[starts[:-1]], np.diff(starts))
    columns = [pieces.field(i) for i in range(5)] + [pa.array(offset)]
    laid = pa.StructArray.from_arrays(columns, fields=list(PIECE))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(first + np.arange(len(edges))),
            pa.array(np.add.reduceat(lengths[order], edges)),
            pa.ListArray.from_arrays(pa.array(starts, pa.int32()), laid),
        ],
        names=["bin", "fill", "pieces"],
    )


class WordTokens(dict):
    """Token ids of single words as bytes. The vocabulary never joins text across white space.

    New words are what costs time. Plain Latin ones go straight to the merge step, in lower case and
    in the vocabulary's letters for bytes, and marks after a letter are looked up on their own.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {i: spell(chr(i))[0][0] for i in range(0x80, ord(LATIN_END))}

    def of(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        stem = word.rstrip(CLOSING_MARKS)
        # A last letter that becomes a letter and an accent in lower case does not stand apart from marks.
        if stem != word and stem[-1:].isalpha() and len(stem[-1].lower()) == 1:
            ids = self[stem] + self[word[len(stem) :]]
        elif word.isalpha() and max(word) < LATIN_END:
            low = word.lower()
            if low != word:
                ids = self[low]
            else:
                spelt = low if low.isascii() else low.translate(self.spelling)
                tokens = self.merge(spelt)
                ids = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        else:
            ids = self.of(word)
        self[word] = ids
        return ids

    def document(self, text: str) -> bytes:
        # str.split() also splits at four control characters that the vocabulary treats as text.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self.of(text)
        return b"".join(map(self.__getitem__, text.split()))


def _tokenise_and_pack(path: str | None, size: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(path or tokenizer_file("word_bpe_49k.json"))
        first = TaskContext.get().partitionId() << 36
        docs: list[int | None] = []
        rows: list[tuple] = []

        def pack() -> pa.RecordBatch:
            nonlocal first, docs, rows
            table = np.array(rows, np.int64).reshape(-1, 4)
            columns = [pa.array(docs, pa.int64()), *[pa.array(np.ascontiguousarray(c)) for c in table.T]]
            columns.append(pa.array(np.zeros(len(table), np.int64)))
            pieces = pa.StructArray.from_arrays(columns, fields=list(PIECE))
            single = pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1), pa.int32()), pieces)
            batch = _as_bins(single, table[:, 2], size, first)
            first, docs, rows = first + batch.num_rows, [], []
            return batch

        for batch in batches:
            for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = words.document(text) + END_OF_TEXT
                for piece, start in enumerate(range(0, len(ids) // 4, size)):
                    part = ids[4 * start : 4 * (start + size)]
                    docs.append(doc)
                    rows.append((piece, start, len(part) // 4, zlib.crc32(part)))
            if len(rows) >= window:
                yield pack()
        if rows:
            yield pack()

    return run


def _merge(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is not None and table.num_rows:
            pieces = table["pieces"].combine_chunks()
            pieces = pieces.chunk(0) if isinstance(pieces, pa.ChunkedArray) else pieces
            yield _as_bins(pieces.cast(pa.list_(PIECE)), table["fill"].to_numpy(), size, first)

    return run


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 2048,
    tokenizer_path: str | None = None,
    nearly_full: float = 0.998,
    window: int = 200_000,
    bins_per_task: int = 40_000,
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids and the end id 0; a null or empty text is the end id alone. Only
    documents longer than ``size`` are cut. A row without id is packed under a null id. Repeated rows are packed as often as they occur, columns
    other than id and text are ignored, and an empty table gives no rows.

    ``window`` bounds the pieces that a task packs at once and ``bins_per_task`` the sequences that
    a merging task reads. Sequences filled to ``nearly_full`` are not opened again.
    """
    rows = docs.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")))
    bins = stored(rows.mapInArrow(_tokenise_and_pack(tokenizer_path, size, window), BINS), "packing")
    is_open = F.col("fill") < int(size * nearly_full)
    done = []
    level = 0
    left = bins.where(is_open).count()
    while left > 1:
        level += 1
        done.append(bins.where(~is_open).withColumn("level", F.lit(level)))
        tasks = -(-left // bins_per_task)
        again = bins.where(is_open).repartition(tasks, F.xxhash64("bin", F.lit(level)))
        bins = stored(again.mapInArrow(_merge(size), BINS), "packing")
        counts = bins.agg(F.count("*"), F.count(F.when(is_open, 1))).first()
        merged, left = left - counts[0], counts[1]
        if tasks == 1 or merged < left / 1000:
            break
    everything = bins.withColumn("level", F.lit(level + 1))
    for part in done:
        everything = everything.unionByName(part)
    sequence = F.col("bin") + F.shiftleft(F.col("level").cast("long"), 58)
    return everything.select(sequence.alias("sequence_id"), F.explode("pieces").alias("p")).select(
        "p.doc_id", "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", "p.offset"
    )
