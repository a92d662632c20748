"""Phrases whose words stand together more often than apart, grown best-first from frequent words.

A phrase is at most as frequent as any part of it, so counts of parts bound the scores of everything that
grows from them. Growth starts from frequent words, goes on to frequent pairs, and then extends only pairs
that can still lead to one of the best scores of their language. The bound is lowered until the last place
of every language is settled.

Text is cut into words and counted with Arrow and numpy, some megabytes at a time. What tasks must know
about words and pairs reaches them as bitmaps of hashes, whose size is fixed: a hash that two words share
can only let more through to the exact counts that follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from burnline.llm.common import stored

SEPARATORS = "[.,;:!?\n\x0b\x0c\r]+"
END = "\n"  # stands for a separator among the words
AT_ONCE = 6 << 20  # bytes of text
ROWS_OUT = 50_000  # rows handed to Spark at once
PAGE = 1 << 15  # bits that one row of a bitmap holds


class Bitmap:
    """A set of 64-bit hashes, of which the lowest ``bits`` bits count."""

    def __init__(self, pages: list[tuple[int, bytes]], bits: int):
        self.mask = np.uint64((1 << bits) - 1)
        self.cells = np.zeros((1 << bits) // 8, np.uint8)
        for page, held in pages:
            self.cells[page * PAGE // 8 : (page + 1) * PAGE // 8] = np.frombuffer(held, np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & self.mask
        return (self.cells[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def bitmap(hashes: DataFrame, bits: int) -> Bitmap:
    """The hashes in the only column of ``hashes``; at most 2 ** ``bits`` bits reach the driver."""
    at = F.col(hashes.columns[0]).bitwiseAND(F.lit((1 << bits) - 1))
    pages = hashes.select(at.alias("at")).groupBy(F.shiftright("at", 15).alias("page"))
    held = pages.agg(F.bitmap_construct_agg(F.col("at").bitwiseAND(F.lit(PAGE - 1))).alias("held"))
    return Bitmap([(r["page"], bytes(r["held"])) for r in held.collect()], bits)


def pair_hash(first: Column, second: Column) -> Column:
    return first.bitwiseXOR(F.shiftrightunsigned(second, 13))


def _coded(text: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """(distinct words, their numbers in order of the text)."""
    text = pc.replace_substring_regex(pc.ascii_lower(text), SEPARATORS, f" {END} ")
    text = pc.replace_substring(pc.binary_join_element_wise(text, END, " "), "\t", " ")
    coded = pa.concat_arrays([c.flatten() for c in pc.split_pattern(text, " ").chunks]).dictionary_encode()
    numbers = coded.indices.to_numpy()
    return coded.dictionary, numbers[numbers != pc.index(coded.dictionary, "").as_py()]


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """(language, distinct words, their numbers in order of the text), some megabytes of text at a time."""

    def cut(held: list[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
        table = pa.Table.from_batches(held)
        for lang in pc.unique(table["lang"]).to_pylist():
            yield lang, *_coded(table.filter(pc.equal(table["lang"], lang))["text"])

    held, size = [], 0
    for batch in batches:
        # Batches are made by rows, whatever their texts' length.
        rows = max(1, batch.num_rows * AT_ONCE // (4 * max(1, batch.column("text").nbytes)))
        for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
            held.append(part)
            size += part.column("text").nbytes
            if size >= AT_ONCE:
                yield from cut(held)
                held, size = [], 0
    if held:
        yield from cut(held)


def _hashes(lang: str, words: pa.Array) -> np.ndarray:
    """Hash of (language, word), the same as Spark's own."""
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)
    return np.array([xxhash.xxh64_intdigest(w, seed) for w in words.cast(pa.binary()).to_pylist()], np.uint64)


def _batches(**columns) -> Iterator[pa.RecordBatch]:
    whole = pa.RecordBatch.from_pydict(columns)
    for at in range(0, whole.num_rows, ROWS_OUT):
        yield whole.slice(at, ROWS_OUT)


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, word, n, hash): how often each word occurs in each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in _words(batches):
            n = np.bincount(numbers, minlength=len(words))
            n[pc.index(words, END).as_py()] = 0
            seen = np.flatnonzero(n)
            yield from _batches(lang=pa.repeat(lang, len(seen)), word=words.take(pa.array(seen)), n=n[seen])

    counted = texts.mapInArrow(count, "lang string, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).withColumn("hash", F.xxhash64("lang", "word"))


def pair_counts(texts: DataFrame, frequent: Bitmap) -> DataFrame:
    """(first, second, n): how often neighbours that are both frequent occur, as hashes of the words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in _words(batches):
            hashes = _hashes(lang, words)
            known = frequent.holds(hashes)
            known[pc.index(words, END).as_py()] = False
            both = known[numbers[:-1]] & known[numbers[1:]]
            keys = numbers[:-1][both].astype(np.int64) * len(words) + numbers[1:][both]
            pairs, n = np.unique(keys, return_counts=True)
            first, second = (hashes[x].view(np.int64) for x in np.divmod(pairs, len(words)))
            yield from _batches(first=first, second=second, n=n)

    counted = texts.mapInArrow(count, "first long, second long, n long")
    return counted.groupBy("first", "second").agg(F.sum("n").alias("n"))


def phrase_counts(texts: DataFrame, frequent: Bitmap, growing: Bitmap) -> DataFrame:
    """(lang, a, b, c, n): exact counts of frequent pairs (c is null) and of triples that grow from them.

    Both pairs in a triple must be frequent, and one of them still growing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in _words(batches):
            hashes = _hashes(lang, words)
            end = numbers == pc.index(words, END).as_py()
            pair = hashes[numbers[:-1]] ^ (hashes[numbers[1:]] >> np.uint64(13))
            held = frequent.holds(pair) & ~end[:-1] & ~end[1:]
            at = np.flatnonzero(held)
            keys = numbers[at].astype(np.int64) * len(words) + numbers[at + 1]
            pairs, place, n = np.unique(keys, return_inverse=True, return_counts=True)
            a, b = (words.take(pa.array(x)) for x in np.divmod(pairs, len(words)))
            yield from _batches(lang=pa.repeat(lang, len(n)), a=a, b=b, c=pa.nulls(len(n), pa.string()), n=n)

            grows = growing.holds(pair) & held
            triple = held[:-1] & held[1:] & (grows[:-1] | grows[1:])
            number = np.zeros(len(held), np.int64)
            number[at] = place
            keys = number[:-1][triple] * len(words) + numbers[2:][triple]
            triples, n = np.unique(keys, return_counts=True)
            start, last = (pa.array(x) for x in np.divmod(triples, len(words)))
            yield from _batches(lang=pa.repeat(lang, len(n)), a=a.take(start), b=b.take(start), c=words.take(last), n=n)

    counted = texts.mapInArrow(count, "lang string, a string, b string, c string, n long")
    return counted.groupBy("lang", "a", "b", "c").agg(F.sum("n").alias("n"))


def _score(a: str, l: str, r: str) -> Column:
    """floor(1,000,000 * a * a / (l * r)), exact beyond 64 bits."""
    wide = lambda x: f"CAST({x} AS DECIMAL(19, 0))"
    return F.expr(f"({wide(1_000_000)} * {wide(a)} * {wide(a)}) DIV ({wide(l)} * {wide(r)})")


def scored_phrases(counts: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of counted phrases, without those that longer ones make redundant."""
    pair, triple = F.concat_ws(" ", "a", "b"), F.concat_ws(" ", "a", "b", "c")
    rest = F.concat_ws(" ", "b", "c")
    one = F.struct(F.lit(1).alias("cut"), F.col("a").alias("head"), F.when(F.col("c").isNull(), F.col("b")).otherwise(rest).alias("tail"))
    two = F.struct(F.lit(2).alias("cut"), pair.alias("head"), F.col("c").alias("tail"))
    cuts = F.when(F.col("c").isNull(), F.array(one)).otherwise(F.array(one, two))
    parts = words.select("lang", F.col("word").alias("part"), F.col("n").alias("f")).unionByName(
        counts.where("c IS NULL").select("lang", pair.alias("part"), F.col("n").alias("f"))
    )
    scored = (
        counts.select("lang", triple.alias("phrase"), F.col("n").alias("a"), F.inline(cuts))
        .join(parts.select("lang", F.col("part").alias("head"), F.col("f").alias("l")), ["lang", "head"])
        .join(parts.select("lang", F.col("part").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(_score("a", "l", "r").alias("score"), "cut", "l", "r")).alias("m"))
    )
    longer = (
        counts.where("c IS NOT NULL")
        .select("lang", "n", F.explode(F.array(pair, rest)).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("n").alias("longer"))
    )
    kept = scored.join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 50 * a")
    return kept.select("lang", "phrase", "a", "m.l", "m.r", "m.score")


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, filter_bits: int = 26) -> DataFrame:
    """The ``top`` phrases of two or three words of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase occurs, at least ``least`` times; ``l`` and ``r`` are the counts of its two
    parts at the weakest cut, whose score counts; ``n`` is the number of words of the language. A pair
    is left out if a triple that holds it occurs at least half as often. Equal scores are ordered by
    ``a``, then by phrase in byte order.

    A null language is ``und``, a null text is empty, copies and repeated rows count each time. A language
    without frequent phrases has no row; neither has an empty table. Other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = stored(word_counts(texts), "word-counts")
    often = words.where(F.col("n") >= least)
    pairs = stored(pair_counts(texts, bitmap(often.select("hash"), filter_bits)).where(F.col("n") >= least), "pair-counts")

    by_hash = often.groupBy("lang", "hash").agg(F.min("n").alias("n"))
    side = lambda hash, n: by_hash.select(F.col("hash").alias(hash), F.col("n").alias(n))
    bounded = (
        pairs.join(by_hash.select("lang", F.col("hash").alias("first"), F.col("n").alias("l")), "first")
        .join(side("second", "r"), "second")
        .select(
            "lang",
            pair_hash(F.col("first"), F.col("second")).alias("hash"),
            _score("n", "l", "r").alias("score"),
            # No phrase that holds this pair at its start or end can score more.
            F.expr("1000000 * n DIV least(l, r)").alias("bound"),
        )
    )
    bounded = stored(bounded, "bounded-pairs")
    frequent = bitmap(bounded.select("hash"), filter_bits)

    best = W.partitionBy("lang").orderBy(F.desc("score"))
    wanted = 2 * top
    while True:
        ranked = bounded.select("lang", "score", F.row_number().over(best).alias("place")).where(F.col("place") <= wanted)
        settled = ranked.groupBy("lang").agg(F.when(F.count("*") == wanted, F.min("score")).otherwise(0).alias("least"))
        settled = stored(settled, "settled-scores")
        open_pairs = bounded.join(settled, "lang").where("bound >= least")
        counts = phrase_counts(texts, frequent, bitmap(open_pairs.select("hash"), filter_bits))
        counts = stored(counts.where(F.col("n") >= least), "phrase-counts")
        known = stored(scored_phrases(counts, often).join(settled, "lang").where("score >= least"), "scored-phrases")
        found = known.groupBy("lang").count()
        if settled.where("least > 0").join(found, "lang", "left").where(F.coalesce("count", F.lit(0)) < top).isEmpty():
            break
        wanted *= 4

    order = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = known.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in the documents."""
    return collocations(spark.read.parquet(f"{base_dir}/documents.parquet"))
