"""Language identification by unigram pieces, summed over all segmentations.

The pieces come from a fixed public vocabulary; every language has its own probabilities for them.
The probability of a word in a language is the sum over all ways to cut it into pieces, by the
forward algorithm. A text's is the product over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnline.llm.common import in_training_part, sample_by_label, tokenizer_file

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_PIECE = 16  # characters, as in the vocabulary
LEADING_BITS = 20
LONGEST_WORD = 96  # longer runs of letters are scored in parts of this length
CACHED_WORDS = 500_000
NONE, OTHER = 0, 1  # piece numbers: no piece, and a character outside the vocabulary
UNKNOWN = "und"


def vocabulary(path: str) -> list[str]:
    """The lower-case pieces of letters; a leading low line marks the start of a word."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower().replace("▁", "_") for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if 0 < len(p) <= LONGEST_PIECE and re.fullmatch(r"_?[^\W\d_]*", p))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, int]]:
    """(positions in ``words``, length) of words of equal length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(part):
            yield part, int(lengths[part[0]])


def _number(pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sorted hashes, piece numbers, which leading bits occur) for looking up many spans at once."""
    hashes = np.empty(len(pieces), np.uint64)
    for at, length in _by_length(pieces):
        hashes[at] = _span_hashes(_letters([pieces[i] for i in at], length), 0)[-1]
    order = np.argsort(hashes)
    occurs = np.zeros(1 << LEADING_BITS, bool)
    occurs[hashes >> np.uint64(64 - LEADING_BITS)] = True
    return hashes[order], (order + OTHER + 1).astype(np.int32), occurs


def _letters(words: list[str], length: int) -> np.ndarray:
    """(word, position) code points of words of one length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(-1, length).astype(np.uint64)


def _span_hashes(letters: np.ndarray, start: int) -> list[np.ndarray]:
    """Hashes of the spans from ``start`` on, by length."""
    out, h = [], np.zeros(len(letters), np.uint64)
    for j in range(start, min(start + LONGEST_PIECE, letters.shape[1])):
        h = (h ^ letters[:, j]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
        out.append(h)
    return out


def _edges(words: list[str], length: int, lookup: tuple) -> tuple[list[tuple[int, int]], np.ndarray]:
    """All spans of words of one length, by start, and the piece of each word at each span."""
    hashes, numbers, occurs = lookup
    letters = _letters(words, length)
    spans, found = [], []
    for i in range(length):
        for j, h in enumerate(_span_hashes(letters, i), start=i + 1):
            piece = np.full(len(h), OTHER if j == i + 1 else NONE, np.int32)
            maybe = np.flatnonzero(occurs[h >> np.uint64(64 - LEADING_BITS)])
            at = np.minimum(np.searchsorted(hashes, h[maybe]), len(hashes) - 1)
            known = hashes[at] == h[maybe]
            piece[maybe[known]] = numbers[at[known]]
            spans.append((i, j))
            found.append(piece)
    return spans, np.array(found)


def _forward(spans: list, found: np.ndarray, length: int, prob: np.ndarray) -> np.ndarray:
    """(position, word, language): probability of the word up to each position."""
    sums = np.zeros((length + 1, found.shape[1], prob.shape[1]))
    sums[0] = 1.0
    for e, (i, j) in enumerate(spans):
        sums[j] += sums[i] * prob[found[e]]
    return sums


def word_log_probs(words: list[str], lookup: tuple, prob: np.ndarray) -> np.ndarray:
    """(word, language) log probabilities, over all segmentations of each word."""
    out = np.empty((len(words), prob.shape[1]))
    for at, length in _by_length(words):
        spans, found = _edges([words[i] for i in at], length, lookup)
        out[at] = np.log(np.maximum(_forward(spans, found, length, prob)[-1], 1e-300))
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    lookup: tuple[np.ndarray, np.ndarray, np.ndarray]
    prob: np.ndarray  # (piece, language)
    prior: np.ndarray
    _known: dict[str, int] = field(default_factory=dict)
    _rows: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}, "_rows": None}

    def score(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Likeliest language of each text and its posterior probability."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        split = [words_of(t) for t in texts]
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
            self._rows = None
        new = list({w for words in split for w in words} - self._known.keys())
        if new or self._rows is None:
            at = len(self._known)
            self._known.update(zip(new, range(at, at + len(new)), strict=True))
            rows = word_log_probs(new, self.lookup, self.prob) if new else np.zeros((0, len(self.languages)))
            self._rows = rows if self._rows is None else np.concatenate([self._rows, rows])
        get = self._known.__getitem__
        names, scores = [], np.zeros(len(texts))
        for i, words in enumerate(split):
            if not words:
                names.append(UNKNOWN)
                continue
            total = self.prior + self._rows[np.fromiter(map(get, words), np.int64, len(words))].sum(axis=0)
            best = int(total.argmax())
            names.append(self.languages[best])
            scores[i] = 1.0 / np.exp(total - total[best]).sum()
        return names, scores


def words_of(text: str | None) -> list[str]:
    """Words in lower case, each with the mark of its start; very long ones in parts."""
    # The pattern also finds fractions and raised digits; alone they make no word.
    words = ["_" + w for w in LETTERS.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))] if text else []
    if words and max(map(len, words)) > LONGEST_WORD:
        return [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return words


def fit(rows: list[tuple[str, str]], vocabulary_path: str, rounds: int = 3, smoothing: float = 0.05) -> LanguageModel:
    """Piece probabilities per language from (language, text) rows, by expectation maximisation.

    Every round replaces the probabilities by the expected counts of the pieces over all
    segmentations of the sampled words. Languages are equally likely beforehand.
    """
    pieces = vocabulary(vocabulary_path)
    languages = sorted({lang for lang, _ in rows})
    counts = [Counter() for _ in languages]
    for lang, text in rows:
        counts[languages.index(lang)].update(words_of(text))
    words = list(set().union(*counts)) if counts else []
    weight = np.array([[c[w] for c in counts] for w in words], float).reshape(len(words), len(languages))
    lengths = np.array([1, 1] + [len(p) for p in pieces], float)
    prob = np.repeat((0.05**lengths)[:, None], len(languages), axis=1)
    prob[NONE] = 0
    lookup = _number(pieces)
    groups = [(at, n, *_edges([words[i] for i in at], n, lookup)) for at, n in _by_length(words)] if words else []
    for _ in range(rounds):
        expected = np.full_like(prob, smoothing)
        for at, length, spans, found in groups:
            before = _forward(spans, found, length, prob)
            after = np.zeros_like(before)
            after[length] = weight[at] / np.maximum(before[length], 1e-300)
            for e in range(len(spans) - 1, -1, -1):
                i, j = spans[e]
                used = prob[found[e]]
                after[i] += used * after[j]
                share = before[i] * used * after[j]
                for lang in range(len(languages)):
                    expected[:, lang] += np.bincount(found[e], share[:, lang], len(prob))
        expected[NONE] = 0
        prob = expected / np.maximum(expected.sum(axis=0), 1e-300)
    return LanguageModel(languages, lookup, prob, np.zeros(len(languages)))


def train(docs: DataFrame, per_language: int = 600, vocabulary_path: str | None = None) -> LanguageModel:
    """Fit on about ``per_language`` whole texts of every language in the training part of ``docs``."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & in_training_part(F.col("doc_id")))
    sample = sample_by_label(known.select("doc_id", "lang", "text"), "lang", "doc_id", per_language)
    rows = [(r["lang"], r["text"]) for r in sample.select("lang", "text").collect()]
    return fit(rows, vocabulary_path or tokenizer_file("piece_bpe_32k.model"))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, lang_pred, score (posterior probability).

    A text that is null, empty or without letters is ``und`` with score 0. Repeated rows get equal
    results; columns other than id and text are ignored; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.score(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, with a model learnt from the labelled ones of the training part."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return identify(docs, train(docs)).select(
        "doc_id", (~in_training_part(F.col("doc_id"))).alias("held_out"), "lang_pred", "score"
    )
