"""Secrets in texts: known forms by pattern, unknown ones by tests of randomness.

Keys and tokens are drawn at random from the alphabet of their encoding; words, names and numbers are not.
A long run of such characters is a secret if it passes as random and cannot pass as writing:

* random: its characters are spread evenly over the alphabet (chi-squared), change between the alphabet's
  halves as often as by chance (runs) and do not follow from the one before (serial correlation);
* not writing: characters repeat more rarely, and change between capitals, small letters, digits and marks
  more often, than in writing of that length.

A large corpus holds so many runs that some look random by chance. Among runs of similar length, only as
many are reported as keep the expected share of false ones below a limit (Benjamini and Hochberg).
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnline.llm.common import stored

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
RUN = r"[A-Za-z0-9+/_=-]{20,}"
PATTERNS = [re.compile(p, re.ASCII) for p in (ASSIGN, ACCESS, HEX, RUN)]
SHORTEST_VALUE = 12  # characters that an assigned secret has at least

LOWER, UPPER, DIGITS = string.ascii_lowercase, string.ascii_uppercase, string.digits
ALPHABETS = [  # the first that holds all characters of a run is its encoding
    DIGITS + "abcdef",
    DIGITS + "ABCDEF",
    UPPER + "234567",
    DIGITS + LOWER,
    DIGITS + UPPER,
    UPPER + LOWER + DIGITS,
    UPPER + LOWER + DIGITS + "+/",
    UPPER + LOWER + DIGITS + "-_",
]
VALUES = [{c: i for i, c in enumerate(a)} for a in ALPHABETS]
CLASS = {c: i for i, kind in enumerate((LOWER, UPPER, DIGITS, "+/-_")) for c in kind}
SAME_IN_WRITING = 0.065  # chance that two characters of a text are the same, in European languages
CHANGES_IN_WRITING = 0.125  # share of neighbours of different classes, in names and addresses
UNUSUAL = 3.5  # standard deviations
STRONGEST = 300  # evidence is 10 times the number of zeros after the point of a p-value, at most this

FOUND = "spans array<struct<start:int,kind:int,end:int>>, tests array<struct<start:int,end:int,length:int,evidence:int,run:long>>"
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
TESTS = pa.list_(
    pa.struct([("start", pa.int32()), ("end", pa.int32()), ("length", pa.int32()), ("evidence", pa.int32()), ("run", pa.int64())])
)


def is_random(run: str) -> bool:
    """True if no test tells ``run`` from characters drawn at random from the alphabet of its encoding."""
    values = next((v for v in VALUES if all(c in v for c in run)), None)
    if values is None:
        return False
    x, n, k = [values[c] for c in run], len(run), len(values)
    squares = k / n * sum(o * o for o in Counter(x).values()) - n
    uneven = (squares - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n)
    high = [v >= k / 2 for v in x]
    expected = 2 * sum(high) * (n - sum(high)) / n
    if expected <= 1:
        return False
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    clustered = (runs - 1 - expected) / math.sqrt(expected * (expected - 1) / (n - 1))
    mean = sum(x) / n
    d = [v - mean for v in x]
    following = sum(a * b for a, b in zip(d, d[1:], strict=False)) / sum(a * a for a in d) * math.sqrt(n)
    return max(uneven, abs(clustered), abs(following)) < UNUSUAL


def evidence(run: str) -> int:
    """How strongly a random ``run`` speaks against being writing; 0 for runs that are not random."""
    run = run.strip("=")
    n = len(run)
    if n < 2 or not is_random(run):
        return 0
    pairs = SAME_IN_WRITING * n * (n - 1) / 2
    same = sum(o * (o - 1) / 2 for o in Counter(run).values())
    changes = sum(CLASS[a] != CLASS[b] for a, b in zip(run, run[1:], strict=False))
    usual = CHANGES_IN_WRITING * (n - 1)
    varied = (pairs - same) / math.sqrt(2 * pairs)
    mixed = (changes - usual) / math.sqrt(usual * (1 - CHANGES_IN_WRITING))
    tails = [max(math.erfc(z / math.sqrt(2)) / 2, 1e-150) for z in (varied, mixed)]
    both = -sum(map(math.log, tails))  # Fisher's method; the sum has 4 degrees of freedom
    return min(int(10 * (both - math.log1p(both)) / math.log(10)), STRONGEST)


def scan(text: str) -> tuple[list[dict], list[dict]]:
    """Secrets of known forms, and the evidence of every other long run that is not a plain word."""
    assign, access, hexes, runs = PATTERNS
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= SHORTEST_VALUE]
    found += [(m.start(), kind, m.end()) for kind, p in ((1, access), (2, hexes)) for m in p.finditer(text)]
    tests = []
    for m in runs.finditer(text):
        run = m[0]
        if run[1:].islower() and run.isalpha() or any(a < m.end() and m.start() < b for a, _, b in found):
            continue
        tests.append(
            {"start": m.start(), "end": m.end(), "length": len(run).bit_length(), "evidence": evidence(run),
             "run": xxhash.xxh64_intdigest(run) >> 1}
        )
    return [dict(zip(("start", "kind", "end"), f, strict=True)) for f in sorted(found)], tests


def _scanned(docs: DataFrame) -> DataFrame:
    any_form = "|".join(p.pattern for p in PATTERNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            worth = pc.fill_null(pc.match_substring_regex(texts, any_form), False).to_pylist()
            results = [scan(texts[i].as_py()) if w else ([], []) for i, w in enumerate(worth)]
            columns = [pa.array([r[k] for r in results], kind) for k, kind in enumerate((SPANS, TESTS))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "spans", "tests"])

    return docs.mapInArrow(run, f"id {docs.schema[0].dataType.simpleString()}, {FOUND}")


def discovery_limits(tests: DataFrame, false_share: float) -> dict[int, int]:
    """Least evidence of a discovery for every class of length, from (run, length, evidence) rows.

    A run that copies repeat is one test. The driver sees counts by length and evidence only.
    """
    counts = tests.distinct().groupBy("length", "evidence").count().collect()
    limits = {}
    for length in {r["length"] for r in counts}:
        held = sorted(((r["evidence"], r["count"]) for r in counts if r["length"] == length), reverse=True)
        total, above = sum(n for _, n in held), 0
        for level, n in held:
            above += n
            if level and total * 10 ** (-level / 10) <= false_share * above:
                limits[length] = level
    return limits


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.001) -> DataFrame:
    """One row per input row: ``id_col`` and ``secrets``, an array of (start, kind, end) in order.

    Offsets count code points. Kinds are numbers into ``KINDS``: an assigned password or token, an access key,
    a long run of hex digits, and any other random run, of which about ``false_share`` may be false. Random
    runs that touch a secret of another kind are part of it. A null or empty text has no secrets; repeated
    rows get equal results; an empty table gives an empty result. Columns other than the two are ignored.
    """
    found = stored(_scanned(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))), "secret-scan")
    tests = found.select(F.inline("tests")).select("run", "length", "evidence")
    limits = discovery_limits(tests, false_share)
    never = F.lit(STRONGEST + 1)
    pairs = [F.lit(x) for kv in limits.items() for x in kv]
    least = F.create_map(*pairs) if pairs else F.create_map().cast("map<int,int>")
    discovered = F.filter("tests", lambda t: t["evidence"] >= F.coalesce(F.try_element_at(least, t["length"]), never))
    random = F.transform(discovered, lambda t: F.struct(t["start"], F.lit(KINDS.index("random")).alias("kind"), t["end"]))
    return found.select(F.col("id").alias(id_col), F.array_sort(F.concat("spans", random)).alias("secrets"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document, counted by known form, with all spans as text."""
    found = find_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))
    names = F.array(*[F.lit(k) for k in KINDS])
    of_kind = lambda i: F.size(F.filter("secrets", lambda s: s["kind"] == i)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] < KINDS.index("random"))
    return found.select(
        "doc_id", of_kind(0).alias("n_assign"), of_kind(1).alias("n_access"), of_kind(2).alias("n_hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )
