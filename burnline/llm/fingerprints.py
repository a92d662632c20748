"""Document fingerprints by order MinHash, sensitive to edit distance.

A text's k-mers are runs of words, numbered by occurrence so that repeats count. Hashes deal them to
buckets. Of each bucket the few with the smallest hashes are selected and, in the order they have in
the text, hashed together. Two texts agree in a bucket if they share the same k-mers in the same
order, so moved and repeated passages lower the likeness as well as changed ones.

Short texts have few words, so they are also signed by overlapping triples of characters. Two short texts
are compared by these, and any other two by their words.

All of it is built from column functions. Arrays are bound as lambda variables, so each is computed
once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from burnline.llm.common import let
from burnline.operators.relational import with_column_once

PLACE_BITS = 28  # low bits that hold a k-mer's place in the text; the hash has the rest
PLACE = (1 << PLACE_BITS) - 1
BUCKET_BITS = 6
VALUE_BITS = 33  # hash bits of each bucket's value; the bucket's number stands above them
# A word. Where 24 or more characters follow without a space, as in Chinese, every run of four counts as one.
UNIT = r"(?=(\S{4}(?=\S{20})|\S+))(?:\S(?=\S{23})|\S+)"
SHORT = 400  # characters; texts below it are also signed by triples
TRIPLES = 1 << BUCKET_BITS  # number of the first bucket of triples; those of words stand before it
TRIPLE = r"(?s)(?=(.{1,3}))"


def _hash(x: Column) -> Column:
    return F.shiftright(x, PLACE_BITS)


def _bucket(x: Column) -> Column:
    return F.shiftright(x, 64 - BUCKET_BITS)


def _steps(n: Column) -> Column:
    """0 to n - 1; nothing for n = 0."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _placed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.cast("long"))


def signature(text: Column, words_per_kmer: int = 2, per_bucket: int = 2) -> Column:
    """One value per filled bucket of the text, in bucket order; none for an empty text.

    The buckets of words come first, then for a short text those of its triples.
    """

    def kmers(words: Column) -> Column:
        n = F.when(F.size(words) > 0, F.greatest(F.size(words) - words_per_kmer + 1, F.lit(1))).otherwise(0)
        run = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(words_per_kmer)])
        return F.sort_array(F.transform(_steps(n), lambda i: _placed(run(i), i)))

    def numbered(kmers: Column) -> Column:
        """K-mers hashed with the number of their occurrence: equal ones stand together, in text order."""
        n = F.size(kmers)
        is_first = lambda i: (i == 0) | (_hash(F.get(kmers, i)) != _hash(F.get(kmers, i - 1)))
        occurrence = lambda s: lambda i: _placed(
            F.xxhash64(_hash(F.get(kmers, s)), i - s), F.get(kmers, i).bitwiseAND(F.lit(PLACE))
        )
        runs = let(
            F.filter(_steps(n), is_first),
            lambda firsts: F.transform(
                firsts,
                lambda s, r: F.transform(F.sequence(s, F.coalesce(F.get(firsts, r + 1), n) - 1), occurrence(s)),
            ),
        )
        return F.sort_array(F.flatten(runs))

    def least(ranked: Column) -> Column:
        same = lambda x, i: _bucket(F.get(ranked, i - per_bucket)) == _bucket(x)
        return F.filter(ranked, lambda x, i: (i < per_bucket) | ~same(x, i))

    def values(chosen: Column, first_bucket: int) -> Column:
        is_first = lambda i: (i == 0) | (_bucket(F.get(chosen, i)) != _bucket(F.get(chosen, i - 1)))

        def value(i: Column) -> Column:
            bucket = _bucket(F.get(chosen, i))
            own = F.filter(F.slice(chosen, i + 1, per_bucket), lambda x: _bucket(x) == bucket)
            by_place = F.array_sort(
                own, lambda a, b: (a.bitwiseAND(F.lit(PLACE)) - b.bitwiseAND(F.lit(PLACE))).cast("int")
            )
            together = F.xxhash64(F.transform(by_place, _hash))
            number = bucket + (1 << (BUCKET_BITS - 1)) + first_bucket
            return F.shiftleft(number, VALUE_BITS).bitwiseOR(F.shiftrightunsigned(together, 64 - VALUE_BITS))

        return F.transform(F.filter(_steps(F.size(chosen)), is_first), value)

    def signed(units: Column, first_bucket: int) -> Column:
        return let(let(let(let(units, kmers), numbered), least), lambda chosen: values(chosen, first_bucket))

    by_words = signed(F.regexp_extract_all(text, F.lit(UNIT), F.lit(1)), 0)
    by_triples = signed(F.regexp_extract_all(text, F.lit(TRIPLE), F.lit(1)), TRIPLES)
    return F.concat(by_words, F.when(F.char_length(text) < SHORT, by_triples).otherwise(F.array().cast("array<bigint>")))


def likeness(a: Column, b: Column) -> Column:
    """Share of the buckets filled in either signature that agree; 1 for two empty ones."""
    bucket = lambda v: F.shiftright(v, VALUE_BITS)
    is_short = lambda s: F.coalesce(bucket(F.get(s, F.size(s) - 1)) >= TRIPLES, F.lit(False))
    by_triples = is_short(a) & is_short(b)

    def share(a: Column, b: Column) -> Column:
        filled = F.size(F.array_union(F.transform(a, bucket), F.transform(b, bucket)))
        return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)

    of = lambda s, triples: F.filter(s, lambda v: (bucket(v) >= TRIPLES) == F.lit(triples))
    return F.when(by_triples, share(of(a, True), of(b, True))).otherwise(share(of(a, False), of(b, False)))


def as_text(sig: Column) -> Column:
    """The signature as a string: ten hex digits per filled bucket."""
    return F.array_join(F.transform(sig, lambda v: F.lpad(F.lower(F.hex(v)), 10, "0")), "")


def with_next(
    docs: DataFrame, ids: DataFrame, id_col: str, columns: list[str], rows_per_part: int = 20_000, most_parts: int = 4096
) -> DataFrame:
    """Add ``next_<column>`` from the row with the next larger id; the first row follows the last.

    ``ids`` has the ids of ``docs`` and is cheap to read; it gives the ranges.

    Rows are dealt to ranges of ids, each sorted on its own. Ranges begin at ids that occur, so the
    first row of a range is also sent, as an echo, to the range before it.
    """
    parts = max(1, min(most_parts, ids.count() // rows_per_part))
    cuts = [i / parts for i in range(parts)]
    found = ids.agg(F.min(id_col), F.percentile_approx(id_col, cuts, 20 * parts)).first()
    firsts = sorted({found[0], *(found[1] or [])} - {None})
    if not firsts:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    at = F.array(*[F.lit(x).cast("long") for x in firsts])
    # Binary search for the last range that begins at or before the id.
    jumps = F.array(*[F.lit(1 << b) for b in reversed(range(len(firsts).bit_length()))])
    key = F.coalesce(F.col(id_col), F.lit(firsts[0]))
    part = F.aggregate(jumps, F.lit(0), lambda a, s: F.when(F.get(at, a + s) <= key, a + s).otherwise(a))
    dealt = with_column_once(docs, "_part", part)
    is_first = F.get(at, F.col("_part")) == F.col(id_col)
    before = F.pmod(F.col("_part") - 1, F.lit(len(firsts)))
    places = F.when(
        is_first, F.array(F.struct(F.col("_part").alias("p"), F.lit(0).alias("echo")), F.struct(before.alias("p"), F.lit(1).alias("echo")))
    ).otherwise(F.array(F.struct(F.col("_part").alias("p"), F.lit(0).alias("echo"))))
    placed = dealt.select("*", F.inline(places)).drop("_part")
    order = W.partitionBy("p").orderBy("echo", id_col)
    return placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where("echo = 0").drop("p", "echo")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, and how alike they are.

    The edited copy has the last quarter of the text replaced by the beginning of the next document.
    Its likeness to the original, next to that of two unrelated neighbours, shows how far the
    fingerprints tell an edit from another text.
    """
    return edited_likeness(spark.read.parquet(f"{base_dir}/documents.parquet"))


def edited_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row; see ``document_fingerprints`` for what is compared.

    A null text counts as empty. Empty texts have an empty fingerprint, and two of those are alike. Equal texts have equal fingerprints. Repeated ids are neighbours in any order. Other
    columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = with_column_once(rows, "sig", signature(F.col("text")))
    pairs = with_next(signed, rows.select("doc_id"), "doc_id", ["text", "sig"])
    n = F.char_length("text")
    tail = F.shiftright(n, 2)
    edited = F.concat(F.substring("text", F.lit(1), n - tail), F.substring("next_text", F.lit(1), tail))
    both = with_column_once(pairs.withColumn("n_chars", n.cast("long")), "edited", edited)
    both = with_column_once(both.select("doc_id", "n_chars", "sig", "next_sig", "edited"), "edited_sig", signature(F.col("edited")))
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("sig")).alias("fingerprint"),
        as_text(F.col("edited_sig")).alias("edited_fingerprint"),
        likeness(F.col("sig"), F.col("edited_sig")).alias("near_edited"),
        likeness(F.col("sig"), F.col("next_sig")).alias("near_next"),
    )
