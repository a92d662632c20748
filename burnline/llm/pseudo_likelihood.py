"""Masked pseudo-likelihood of documents under a bidirectional window network.

Texts are read as tokens of a public vocabulary. The network sees the two tokens on either side of a masked
one and predicts it as a path through a binary tree over the whole vocabulary: every fork is one yes-or-no
question to the context. So the probabilities of all tokens add up to 1, and frequent tokens have short paths.
Without its context the tree gives each token its share of the corpus. The sum of the log probabilities of all
tokens, each masked in turn, scores a document.

Every task trains on all tokens of its documents from one common start, and the tasks' weights are averaged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnline.llm.common import stored, tokenizer_file
from burnline.llm.packing import WordTokens

AROUND = (-2, -1, 1, 2)
UNITS = 16
STEP = 16_384  # tokens per training step
FREQUENT = 1 / 512  # share of all tokens that pass a frequent fork
HELD = 1 << 20  # tokens of whole documents laid end to end at once
VOCABULARY = "word_bpe_49k.json"


@dataclass
class WindowNetwork:
    depth: np.ndarray  # forks on the path to each token
    forks: np.ndarray  # the fork by level and token, from the token up to the root
    turns: np.ndarray  # 1 or -1, the way taken there
    bias: np.ndarray  # log odds of each fork without context
    before: np.ndarray  # what a token says about those after it; the last row stands for no token
    after: np.ndarray
    out: np.ndarray  # what each fork asks of the context
    place: np.ndarray  # of each token in the tree's order, where the tokens below any fork are neighbours
    rare: np.ndarray  # forks on the path to each token that are not frequent; they are its lowest
    common: int  # the first frequent fork; all after it are frequent too
    ends: np.ndarray  # tokens that share all frequent forks form a branch: the place of each branch's last token
    shared: np.ndarray  # these forks by branch and level
    ways: np.ndarray  # 1 or -1, the way taken there; 0 fills up short paths

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> WindowNetwork:
        """The untrained network: a Huffman tree over the tokens, which ignores the context."""
        size = len(counts)
        weight = [*(counts + 1.0).tolist(), *[0.0] * (size - 1)]
        parent, turn = np.full(2 * size - 1, -1), np.zeros(2 * size - 1, np.float32)
        bias = np.zeros(size - 1, np.float32)
        ways, below = [], [1] * (2 * size - 1)  # the two nodes under each fork, and the tokens below each node
        heap = [(w, i) for i, w in enumerate(weight[:size])]
        heapq.heapify(heap)
        for fork in range(size - 1):
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[[left, right]], turn[[left, right]] = size + fork, (1, -1)
            bias[fork] = np.log(a / b)
            weight[size + fork], below[size + fork] = a + b, below[left] + below[right]
            ways.append((left, right))
            heapq.heappush(heap, (a + b, size + fork))
        first = [0] * (2 * size - 1)  # place of the first token below each node
        for fork, (left, right) in zip(range(2 * size - 2, size - 1, -1), reversed(ways), strict=True):
            first[left], first[right] = first[fork], first[fork] + below[left]
        common = size - 1 - np.count_nonzero(np.array(weight[size:]) >= FREQUENT * weight[-1])
        depth, at = np.zeros(size, np.int64), np.arange(size)
        forks, turns, rare = [], [], np.zeros(size, np.int64)
        while (going := parent[at] >= 0).any():
            forks.append(np.where(going, parent[at] - size, 0).astype(np.int32))
            turns.append(turn[at])
            depth += going
            rare += going & (forks[-1] < common)
            at = np.where(going, parent[at], at)
        rng = np.random.default_rng(1)
        before, after = rng.normal(0, 0.3, (2, size + 1, UNITS)).astype(np.float32)
        out = np.zeros((size - 1, UNITS), np.float32)
        forks, turns, place = np.stack(forks), np.stack(turns), np.array(first[:size], np.uint16)
        order = np.argsort(place)
        levels = np.arange(max(1, (depth - rare).max())) + rare[order, None]  # of the frequent forks above each token
        inside = levels < depth[order, None]
        levels = np.minimum(levels, len(forks) - 1)
        shared = np.where(inside, forks[levels, order[:, None]], 0)
        ways = np.where(inside, turns[levels, order[:, None]], 0).astype(np.float32)
        ends = np.flatnonzero(np.append((np.diff(shared, axis=0) != 0).any(axis=1) | (np.diff(ways, axis=0) != 0).any(axis=1), True))
        return cls(depth, forks, turns, bias, before, after, out, place, rare, common, ends.astype(np.uint16), shared[ends], ways[ends])

    def windows(self, docs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(tokens, tokens around each, tokens per document) of documents laid end to end."""
        sizes = np.array([len(d) // 2 for d in docs], np.int64)
        own = np.frombuffer(b"".join(docs), "<u2").astype(np.int32)
        edge = max(AROUND)
        at = np.arange(len(own)) + np.repeat(np.arange(1, len(docs) + 1) * edge, sizes)
        line = np.full(len(own) + (len(docs) + 1) * edge, len(self.depth), np.int32)
        line[at] = own
        return own, np.stack([line[at + d] for d in AROUND]), sizes

    def _steps(self, own: np.ndarray, around: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(places, tokens, tokens around, contexts) of some tokens at a time, in the tree's order."""
        tables = (self.before, self.before, self.after, self.after)
        for i in range(0, len(own), STEP):
            order = i + np.argsort(self.place[own[i : i + STEP]], kind="stable")
            near = [n[order] for n in around]
            hidden = np.tanh(sum(table.take(n, axis=0) for table, n in zip(tables, near, strict=True)))
            yield order, own[order], near, hidden

    def _frequent(self, tokens: np.ndarray, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[slice], np.ndarray, np.ndarray]:
        """(branches met, sizes, the tokens of each, questions about the turns, exp of minus their log odds by token and level)."""
        ends = np.searchsorted(self.place[tokens], self.ends, side="right")
        sizes = np.diff(ends, prepend=0)
        met = np.flatnonzero(sizes)
        ends, sizes, shared, ways = ends[met], sizes[met], self.shared[met], self.ways[met]
        spans = [slice(a, b) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
        asked = self.out[shared] * ways[:, :, None]
        odds = np.empty((len(tokens), ways.shape[1]), np.float32)
        for questions, at in zip(np.ascontiguousarray(asked.transpose(0, 2, 1)), spans, strict=True):
            np.dot(hidden[at], questions, out=odds[at])
        odds += np.where(ways, self.bias[shared] * ways, np.float32(np.inf)).repeat(sizes, axis=0)
        return met, sizes, spans, asked, np.exp(np.minimum(-odds, 60))

    def _rare(self, tokens: np.ndarray, hidden: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(forks, turns, questions, exp of minus the log odds of the turns) by level, for tokens with most rare forks first."""
        going = len(tokens) - np.cumsum(np.bincount(self.rare[tokens]))
        for level, n in enumerate(going[:-1].tolist()):
            forks, turns = self.forks[level].take(tokens[:n]), self.turns[level].take(tokens[:n])
            asked = self.out.take(forks, axis=0)
            odds = (np.einsum("ij,ij->i", hidden[:n], asked) + self.bias.take(forks)) * turns
            yield forks, turns, asked, np.exp(np.minimum(-odds, 60))

    def _with_rare(self, tokens: np.ndarray) -> np.ndarray:
        """Where the tokens with rare forks are, those with most first."""
        rare = self.rare[tokens]
        some = np.flatnonzero(rare)
        return some[np.argsort(-rare[some], kind="stable")]

    def log_probs(self, own: np.ndarray, around: np.ndarray) -> np.ndarray:
        out = np.empty(len(own))
        for places, tokens, _, hidden in self._steps(own, around):
            sums = -np.log(1 + self._frequent(tokens, hidden)[-1]).sum(axis=1).astype(float)
            some = self._with_rare(tokens)
            for forks, _, _, against in self._rare(tokens[some], hidden[some]):
                sums[some[: len(forks)]] -= np.log(1 + against)
            out[places] = sums
        return out

    def learn(self, own: np.ndarray, around: np.ndarray, rate: float) -> None:
        """Steps of gradient ascent on the log probability of every token."""
        for _, tokens, near, hidden in self._steps(own, around):
            met, sizes, spans, asked, against = self._frequent(tokens, hidden)
            error = against / (1 + against)
            back, steps = np.empty_like(hidden), np.empty_like(asked)
            for questions, step, at in zip(asked, steps, spans, strict=True):
                np.matmul(error[at], questions, out=back[at])
                np.dot(error[at].T, hidden[at], out=step)
            self._learn_rare(tokens, hidden, back, rate)
            passed = self.ways[met] != 0
            steps = (steps * self.ways[met][:, :, None])[passed]
            _add(self.out[self.common :], self.shared[met][passed] - self.common, steps.T, rate, sizes.repeat(passed.sum(axis=1)))
            back = np.ascontiguousarray((back * (1 - hidden**2)).T)
            _add(self.before, np.concatenate(near[:2]), (np.tile(u, 2) for u in back), rate)
            _add(self.after, np.concatenate(near[2:]), (np.tile(u, 2) for u in back), rate)

    def _learn_rare(self, tokens: np.ndarray, hidden: np.ndarray, back: np.ndarray, rate: float) -> None:
        """The rare forks' part of a step. What it asks of the contexts is added to ``back``."""
        some = self._with_rare(tokens)
        if not len(some):
            return
        hidden, forks, errors = hidden[some], [], []
        rest = np.zeros_like(hidden)
        for met, turns, asked, against in self._rare(tokens[some], hidden):
            error = turns * against / (1 + against)
            rest[: len(met)] += error[:, None] * asked
            forks.append(met)
            errors.append(error)
        back[some] += rest
        units, error = np.ascontiguousarray(hidden.T), np.concatenate(errors)
        _add(self.out, np.concatenate(forks), (error * np.concatenate([u[: len(e)] for e in errors]) for u in units), rate)


def _add(table: np.ndarray, rows: np.ndarray, steps: Iterable[np.ndarray], rate: float, sizes: np.ndarray | None = None) -> None:
    """Add to each row its steps, given unit by unit; they count less the more there are."""
    times = np.bincount(rows, sizes, minlength=len(table))
    met = np.flatnonzero(times)
    sums = np.stack([np.bincount(rows, unit, minlength=len(table))[met] for unit in steps], axis=1)
    table[met] += rate * sums / np.sqrt(times[met])[:, None]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of whole documents with about ``HELD`` tokens at most, unless one is longer."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("tokens")).to_numpy(zero_copy_only=False) // 2
        part = np.cumsum(sizes) // HELD
        for a, b in zip(edges := np.flatnonzero(np.diff(part, prepend=-1)), [*edges[1:], len(part)], strict=True):
            yield batch.slice(a, b - a)


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """(doc_id, tokens): each whole text once as its tokens' numbers, two bytes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(vocabulary or tokenizer_file(VOCABULARY))
        for batch in batches:
            tokens = [np.frombuffer(words.document(t.as_py()), "<u4").astype("<u2").tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.binary())], names=["doc_id", "tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return stored(rows.mapInArrow(run, "doc_id long, tokens binary"), "encoded-texts")


def token_counts(encoded: DataFrame, size: int) -> np.ndarray:
    """How often each token of the vocabulary occurs in all of ``encoded``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(size, np.int64)
        for part in _runs(batches):
            n += np.bincount(np.frombuffer(b"".join(part.column("tokens").to_pylist()), "<u2"), minlength=size)
        found = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n[found])], names=["token", "n"])

    counts = np.zeros(size)
    for token, n in encoded.select("tokens").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n")).collect():
        counts[token] = n
    return counts


def train(encoded: DataFrame, rate: float = 0.05, vocabulary: str | None = None) -> WindowNetwork:
    """Fit on all tokens of ``encoded``.

    A weight's average counts each task by how often it met the weight's token or fork. The driver receives one
    row per token and fork of the vocabulary, whatever the size of the corpus.
    """
    from tokenizers import Tokenizer

    size = Tokenizer.from_file(vocabulary or tokenizer_file(VOCABULARY)).get_vocab_size()
    network = WindowNetwork.from_counts(token_counts(encoded, size))
    units = [f"w{k}" for k in range(UNITS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 1)
        for part in _runs(batches):
            own, around, _ = network.windows(part.column("tokens").to_pylist())
            network.learn(own, around, rate)
            seen += np.bincount(own, minlength=size + 1)
        met = sum(np.bincount(f, seen[:-1] * (t != 0), minlength=size - 1) for f, t in zip(network.forks, network.turns, strict=True))
        weights = np.concatenate([network.before, network.after, network.out])
        times = np.concatenate([seen, seen, met])
        times[[size, 2 * size + 1]] = seen.any()
        rows = np.flatnonzero(times)
        columns = [rows, times[rows], *(weights[rows] * times[rows, None]).T.astype(np.float64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "times", *units])

    schema = "row long, times double, " + ", ".join(f"{u} double" for u in units)
    sums = encoded.select("tokens").mapInArrow(run, schema).groupBy("row").agg(*[(F.sum(u) / F.sum("times")).cast("float").alias(u) for u in units])
    found = sums.toArrow()
    weights = np.concatenate([network.before, network.after, network.out])
    weights[found["row"].to_numpy()] = np.stack([found[u].to_numpy() for u in units], axis=1)
    network.before, network.after, network.out = np.split(weights, [size + 1, 2 * size + 2])
    return network


def score(encoded: DataFrame, network: WindowNetwork) -> DataFrame:
    """One row per encoded row: doc_id, n_tokens, log_likelihood (sum), per_token (mean).

    A null or empty text has no tokens, log likelihood 0 and a null mean. Repeated rows get equal
    results; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _runs(batches):
            own, around, sizes = network.windows(part.column("tokens").to_pylist())
            sums = np.append(0.0, np.cumsum(network.log_probs(own, around)))
            ends = np.cumsum(sizes)
            columns = [part.column("doc_id"), pa.array(sizes), pa.array(sums[ends] - sums[ends - sizes])]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "log_likelihood"])

    scored = encoded.mapInArrow(run, "doc_id long, n_tokens long, log_likelihood double")
    return scored.withColumn("per_token", F.expr("try_divide(log_likelihood, n_tokens)"))


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    encoded = encode(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return score(encoded, train(encoded))
