"""Toxic spans by a linear-chain conditional random field over words.

Documents carry labels, words do not. In documents labelled toxic, a word counts as toxic if it, or the
way it begins, is much more frequent there than in clean ones and stands between ever new neighbours; a
passage that copies repeat does not. The field learns from words labelled so. Its forward-backward marginals give
the offending spans, and the strongest marginal gives the document's score.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnline.llm.common import in_training_part, sample_by_label, shuffled, stored

WORD = re.compile(r"\w+")
BEGINNINGS = (10, 9, 8, 7, 6, 5, 4)  # letters
CACHED_WORDS = 400_000
ROW = 128  # words per row of the scan
AT_ONCE = 100_000  # words scanned together
AT_A_TIME = 500  # texts held as Python strings
THRESHOLD = 0.7
RESULT = "score double, predicted int, spans array<struct<start:int,end:int,marginal:double>>"
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("marginal", pa.float64())]))


def _product(a: tuple, b: tuple) -> tuple:
    """Product of 2 x 2 matrices, scaled so that the entries add up to one."""
    m = (a[0] * b[0] + a[1] * b[2], a[0] * b[1] + a[1] * b[3], a[2] * b[0] + a[3] * b[2], a[2] * b[1] + a[3] * b[3])
    total = m[0] + m[1] + m[2] + m[3]
    return tuple(x / total for x in m)


def chain_messages(emit: np.ndarray, first: np.ndarray, start: float, trans: np.ndarray):
    """Forward and backward messages of many chains laid end to end.

    ``emit`` is each word's log odds of being toxic, ``first`` marks the words that begin a text,
    ``start`` and ``trans`` (2 x 2) are log potentials. A text's first step forgets the state before
    it, so that one scan serves all texts. Rows of ``ROW`` words are scanned side by side; then each
    row takes over the state at the end of the one before. Returns (forward, backward, steps).
    """
    n = len(emit)
    rows = -(-n // ROW)
    pad = rows * ROW - n
    odds = np.concatenate([emit, np.zeros(pad)])
    begins = np.concatenate([first, np.ones(pad, bool)])
    toxic = 1 / (1 + np.exp(-np.clip(odds, -40, 40)))
    clean = 1 - toxic + 1e-18
    t = np.exp(trans)
    s = np.exp(start)
    grid = lambda x: np.ascontiguousarray(x.reshape(rows, ROW).T)
    steps = tuple(
        grid(np.where(begins, p, q) * e)
        for p, q, e in ((1.0, t[0, 0], clean), (s, t[0, 1], toxic), (1.0, t[1, 0], clean), (s, t[1, 1], toxic))
    )
    at = lambda m, k: tuple(x[k] for x in m)
    ahead, behind = (tuple(np.empty((ROW, rows)) for _ in range(4)) for _ in range(2))
    now, back = at(steps, 0), tuple(np.full(rows, x) for x in (0.5, 0.0, 0.0, 0.5))
    for k in range(ROW):
        now = _product(now, at(steps, k)) if k else now
        for x, y in zip(ahead, now, strict=True):
            x[k] = y
        for x, y in zip(behind, back, strict=True):
            x[ROW - 1 - k] = y
        back = _product(at(steps, ROW - 1 - k), back)
    into, outof = np.empty((2, rows)), np.empty((2, rows))
    state, last = (0.5, 0.5), at(ahead, -1)
    ends = list(zip(*(x.tolist() for x in last), strict=True))
    for r, (a, b, c, d) in enumerate(ends):
        into[:, r] = state
        x, y = state[0] * a + state[1] * c, state[0] * b + state[1] * d
        state = (x / (x + y), y / (x + y))
    state = (0.5, 0.5)
    for r, (a, b, c, d) in reversed(list(enumerate(zip(*(x.tolist() for x in back), strict=True)))):
        outof[:, r] = state
        x, y = a * state[0] + b * state[1], c * state[0] + d * state[1]
        state = (x / (x + y), y / (x + y))
    forward = (into[0] * ahead[0] + into[1] * ahead[2], into[0] * ahead[1] + into[1] * ahead[3])
    backward = (behind[0] * outof[0] + behind[1] * outof[1], behind[2] * outof[0] + behind[3] * outof[1])
    flat = lambda x: x.T.reshape(-1)[:n]
    return tuple(map(flat, forward)), tuple(map(flat, backward)), tuple(map(flat, steps))


def marginals(emit: np.ndarray, first: np.ndarray, start: float, trans: np.ndarray) -> np.ndarray:
    """Probability that each word is toxic, given its whole text."""
    if not len(emit):
        return np.zeros(0)
    (f0, f1), (b0, b1), _ = chain_messages(emit, first, start, trans)
    return f1 * b1 / (f0 * b0 + f1 * b1)


class WordWeights(dict):
    """Weight of each word: that of its most specific form with a weight of its own."""

    def __init__(self, known: dict[str, float], other: float):
        self.known, self.other = known, other

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = weight = next((self.known[f] for f in forms(word) if f in self.known), self.other)
        return weight


@dataclass
class ToxicSpans:
    weights: dict[str, float]
    other: float  # weight of words of which the sample holds no form
    start: float
    trans: np.ndarray

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, list[list[tuple]]]:
        scores, spans = np.zeros(len(texts)), [[] for _ in texts]
        group, emit, firsts = [], [], []

        def scan() -> None:
            if not emit:
                return
            first = np.zeros(len(emit), bool)
            first[firsts] = True
            found = marginals(np.array(emit), first, self.start, self.trans)
            best = np.maximum.reduceat(found, firsts)
            for i, at, top, end in zip(group, firsts, best, [*firsts[1:], len(emit)], strict=True):
                scores[i] = top
                if top >= 0.5:
                    spans[i] = _spans(texts[i], found[at:end])
            group.clear(), emit.clear(), firsts.clear()

        get = WordWeights(self.weights, self.other).__getitem__
        for i, text in enumerate(texts):
            if words := WORD.findall(text) if text else []:
                group.append(i)
                firsts.append(len(emit))
                emit.extend(map(get, map(str.lower, words)))
                if len(emit) > AT_ONCE:
                    scan()
        scan()
        return scores, spans


def _spans(text: str, found: np.ndarray) -> list[tuple]:
    """(start, end, strongest marginal) of runs of words that are rather toxic than not."""
    out: list[list] = []
    previous = -2
    hits = set(np.flatnonzero(found >= 0.5).tolist())
    for k, m in enumerate(WORD.finditer(text)):
        if k in hits:
            if previous == k - 1:
                out[-1][1:] = [m.end(), max(out[-1][2], float(found[k]))]
            else:
                out.append([m.start(), m.end(), float(found[k])])
            previous = k
    return [tuple(x) for x in out]


def forms(word: str) -> list[str]:
    """The word and its beginnings, marked by a star, from the most to the least specific."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


def toxic_forms(
    toxic: list[list[str]], clean: list[list[str]], least_ratio: float = 20.0, least_evidence: float = 11.0
) -> set[str]:
    """Words and beginnings of words that mark toxic texts: see the module's description.

    ``least_ratio`` is how much more frequent they are there. ``least_evidence`` is the log likelihood
    ratio against chance; thousands of forms are tried, and some rare ones always look one-sided.
    """
    inside, outside = Counter(), Counter()
    for counts, texts in ((inside, toxic), (outside, clean)):
        for words in texts:
            counts.update({f for w in set(words) for f in forms(w)})
    share = (len(toxic) + 0.5) / (len(toxic) + len(clean) + 1)

    def one_sided(n: int, other: int) -> bool:
        part = (n + 0.5) / (n + other + 1)
        odds = part / (1 - part) / (share / (1 - share))
        evidence = n * np.log(part / share) + other * np.log((1 - part) / (1 - share))
        return odds >= least_ratio and evidence >= least_evidence

    found = {f for f, n in inside.items() if n > 3 and one_sided(n, outside[f])}
    contexts: dict[str, set] = defaultdict(set)
    for words in toxic:
        for before, word, after in zip(["", *words], words, [*words[1:], ""], strict=False):
            for f in forms(word):
                if f in found:
                    contexts[f].add((before, after))
    return {f for f in found if len(contexts[f]) >= 0.5 * inside[f]}


def fit(rows: list[tuple[int, str]], steps: int = 20, rate: float = 0.8) -> ToxicSpans:
    """Train the field on (label, text) rows by gradient ascent on the labels' likelihood.

    Rows with the same label and the same words count once, however many copies there are.
    """
    distinct = dict.fromkeys((y, tuple(w.lower() for w in WORD.findall(t or ""))) for y, t in rows)
    texts = [(y, list(words)) for y, words in distinct if words]
    marks = toxic_forms([w for y, w in texts if y], [w for y, w in texts if not y])
    counts = Counter(w for _, words in texts for w in words)
    form = {w: next((f for f in forms(w) if f in marks), w if n >= 3 else "") for w, n in counts.items()}
    known = {f: i for i, f in enumerate(sorted(set(form.values()) - {""}), start=1)}
    if not texts:
        return ToxicSpans({}, -5.0, -5.0, np.zeros((2, 2)))
    word = np.array([known.get(form[w], 0) for _, words in texts for w in words])
    label = np.array([int(bool(y) and form[w] in marks) for y, words in texts for w in words])
    first = np.zeros(len(word), bool)
    first[np.cumsum([0] + [len(words) for _, words in texts[:-1]])] = True
    weight = np.full(len(known) + 1, -3.0)
    seen = np.bincount(word, minlength=len(weight)) + 1.0
    bonds = np.zeros((2, 2))
    start, inner = 0.0, ~first
    pairs = np.bincount(2 * label[:-1][inner[1:]] + label[1:][inner[1:]], minlength=4).reshape(2, 2)
    for _ in range(steps):
        (f0, f1), (b0, b1), m = chain_messages(weight[word], first, start, bonds)
        p = f1 * b1 / (f0 * b0 + f1 * b1)
        # Per word a diagonal Newton step, held back where the sample says little.
        slope = np.bincount(word, label - p, len(weight)) - 0.01 * weight
        curve = np.bincount(word, p * (1 - p), len(weight)) + 0.02 + 0.002 * seen
        weight += np.clip(rate * slope / curve, -1, 1)
        joint = np.stack([f[:-1] * x[1:] * b[1:] for f, x, b in ((f0, m[0], b0), (f0, m[1], b1), (f1, m[2], b0), (f1, m[3], b1))])
        joint = (joint / joint.sum(axis=0))[:, inner[1:]].sum(axis=1).reshape(2, 2)
        bonds += np.clip(rate * (pairs - joint - 0.1 * bonds) / (np.minimum(joint, joint.sum() - joint) + 10), -0.5, 0.5)
        start += float(np.clip(rate * ((label - p)[first].sum() - 0.1 * start) / ((p * (1 - p))[first].sum() + 10), -0.5, 0.5))
    return ToxicSpans({w: float(weight[i]) for w, i in known.items()}, float(weight[0]), start, bonds)


def train(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> ToxicSpans:
    """Fit on about ``per_label`` toxic and as many clean whole texts of the training part.

    Copies of a text are one text: they neither crowd others out of the sample nor weigh more in it.
    """
    known = labels.where(F.col("toxic").isNotNull()).select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic"))
    hashes = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"))
    labelled = known.where(in_training_part(F.col("_id"))).join(shuffled(hashes), "_id")
    distinct = stored(labelled.groupBy("_toxic", "_text").agg(F.min("_id").alias("_id")), "labelled-texts")
    chosen = sample_by_label(distinct.select("_id", "_toxic"), "_toxic", "_id", per_label).distinct()
    # The sample's ids are few whatever the size of the tables; broadcasting them leaves the texts unshuffled.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    return fit([(r["_toxic"], r["text"]) for r in rows.orderBy("doc_id").select("_toxic", "text").collect()])


def score_toxicity(docs: DataFrame, model: ToxicSpans, text_col: str = "text", keep: str = "doc_id") -> DataFrame:
    """One row per input row: column ``keep``, score, predicted (1 from 0.7 on) and toxic spans.

    Spans are code-point offsets into the text. A text that is null, empty or without words has score
    0 and no spans. Repeated rows get equal results. Columns other than ``keep`` and the text are
    ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(keep).alias("kept"), F.col(text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = model.score(batch.column(1).to_pylist())
            found = [[dict(zip(("start", "end", "marginal"), s, strict=True)) for s in x] for x in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32)), pa.array(found, SPANS)],
                names=["kept", "score", "predicted", "spans"],
            )

    kind = rows.schema["kept"].dataType.simpleString()
    return rows.mapInArrow(run, f"kept {kind}, {RESULT}").withColumnRenamed("kept", keep)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, with a field learnt from the labelled ones of the training part."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", (~in_training_part(F.col("doc_id"))).alias("held_out"), "score", "predicted", "spans"
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted to be toxic, all columns kept.

    Only texts go to Python, some hundred at a time, and only the verdicts come back.
    """
    model = train(docs, labels)

    def clean(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(i, AT_A_TIME).to_pylist() for i in range(0, len(texts), AT_A_TIME))
        return pa.array([bool(s < THRESHOLD) for part in parts for s in model.score(part)[0]], pa.bool_())

    return docs.where(F.arrow_udf(clean, "boolean")("text"))
