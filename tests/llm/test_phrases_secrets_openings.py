"""Collocations, secrets and conversation tries against brute-force versions.

All texts, keys and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter, defaultdict

import pytest

from burnline.llm.collocations import _score, collocations
from burnline.llm.conversation_trie import prefix_trie
from burnline.llm.secret_scan import KINDS, discovery_limits, find_secrets

DOCUMENTS = "doc_id long, text string, lang string, phrase string, n long, start int"


def brute_collocations(docs, top, least):
    words, grams = defaultdict(Counter), defaultdict(Counter)
    for text, lang in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                grams[lang or "und"].update(" ".join(w[i : i + size]) for i in range(len(w) - size + 1))
            words[lang or "und"].update(w)
    out = []
    for lang, f in grams.items():
        frequent = {p: a for p, a in f.items() if " " in p and a >= least}
        rows = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and f" {p} " in f" {q} " and 100 * b >= 50 * a for q, b in frequent.items()):
                continue
            w = p.split(" ")
            cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            rows.append((-score, -a, p.encode(), l, r))
        for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:top], start=1):
            out.append((lang, rank, p.decode(), -a, l, r, words[lang].total(), -s))
    return sorted(out)


def some_documents(seed: int, docs: int) -> list[tuple[str | None, str | None]]:
    rng = random.Random(seed)
    words = ["of", "the", "rock", "Roll", "and", "État", "new", "york", "x", "ÉTAT", "new", "city", "z z", "a", "b"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\x0b", "!?"]
    rows: list = [(None, None), ("", "en"), (" \t.", "en"), (None, "de")]
    for i in range(docs):
        text = "".join(rng.choice(words[: 5 + i % 11]) + rng.choice(ends) for _ in range(rng.randrange(60)))
        rows.append((text, [None, "en", "en", "de", "und"][i % 5]))
    rows += [("New York City never sleeps, rock and roll and", "en")] * 25
    rows.append(("alpha beta gamma " * 20_000, "fr"))
    return rows


@pytest.mark.parametrize("top", [3, 12, 2000])
def test_collocations_equal_brute_force(spark, top):
    rows = some_documents(top, 120)
    docs = spark.createDataFrame([(i, t, lang, "clash", 1, 1) for i, (t, lang) in enumerate(rows)], DOCUMENTS).repartition(4)
    found = collocations(docs, top=top, least=10, filter_bits=16)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_collocations(rows, top, 10)


def test_shared_hashes_do_not_change_collocations(spark):
    """With the smallest filter nearly every hash is shared, and all counts are still exact."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices(string.ascii_lowercase, k=4)) for _ in range(4000)]
    texts = [" ".join(rng.choices(vocabulary, k=3) * 3) for _ in range(2000)]
    rows = [(t, "en") for t in texts + texts[:40] * 8]
    docs = spark.createDataFrame([(i, t, lang, "", 1, 1) for i, (t, lang) in enumerate(rows)], DOCUMENTS)
    found = collocations(docs, top=40, least=10, filter_bits=15)
    assert sorted(map(tuple, found.collect())) == brute_collocations(rows, 40, 10)


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3_037_000_499_123, 3_037_000_500_777, 9_000_000_000_001
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(_score("a", "l", "r")).first()
    assert row[0] == 1_000_000 * a * a // (l * r)


def test_no_documents_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], DOCUMENTS)).collect() == []


def random_key(rng: random.Random, alphabet: str, n: int) -> str:
    return "".join(rng.choices(alphabet, k=n))


def brute_known(text):
    text = text or ""
    assign = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[1]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_secrets_of_known_forms_equal_plain_patterns(spark):
    rng = random.Random(3)
    parts = [
        "password: ", "TOKEN=", "Api_Key' = '", "apikey\":\"", "secret  :  ", "paſſword=", "AKIA", "AKIAAKIA", "é😀 ", " ", "\n",
        "token: secret = ", "deadbeef", "0123456789abcdef", "ABCDEFGHIJKLMN", "k.e-y_/+=", "short", "longer-value-1", "Key",
    ]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(400)), "word " * 60_000 + "token=abcdefghijkl"]
    docs = spark.createDataFrame([(i, t, None, "", 1, 1) for i, t in enumerate(texts)], DOCUMENTS).repartition(3)
    found = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in find_secrets(docs).collect()}
    assert {i: [s for s in f if s[1] < 3] for i, f in found.items()} == {i: brute_known(t) for i, t in enumerate(texts)}


def test_random_keys_are_found_and_writing_is_not(spark):
    rng = random.Random(8)
    base62 = string.ascii_letters + string.digits
    keys = [random_key(rng, alphabet, n) for alphabet in (base62, base62 + "+/") for n in (32, 40, 64) for _ in range(20)]
    writing = [
        "getUserNameFromHTTPRequestVersion2", "https://www.example.com/news/2024/05/some-longer-article_name", "=" * 60,
        "3f2b8c1e-1234-5678-9abc-def012345678", "2024-01-05T10-20-30Z-backup", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "a1" * 20,
        "Donaudampfschifffahrtsgesellschaft", "THE_QUICK_BROWN_FOX_JUMPS_OVER", "12345678901234567890123456789",
    ]
    texts = [f"é use {k} here" for k in keys] + [f"see {w} there" for w in writing for _ in range(30)]
    docs = spark.createDataFrame([(i, t, None, "", 1, 1) for i, t in enumerate(texts)], DOCUMENTS)
    rows = find_secrets(docs).orderBy("doc_id").collect()
    hits = [[texts[r["doc_id"]][s["start"] : s["end"]] for s in r["secrets"] if KINDS[s["kind"]] == "random"] for r in rows]
    assert sum(h == [k] for h, k in zip(hits, keys, strict=False)) >= 0.95 * len(keys)
    assert not any(hits[len(keys) :])


def test_discoveries_keep_the_false_share(spark):
    """Against the step-up rule over single tests; copies of a run are one test."""
    rng = random.Random(2)
    tests = [(i, 5 + i % 2, rng.choice([0, 0, 0, 5, 12, 25, 40, 80])) for i in range(600)]
    limits = discovery_limits(spark.createDataFrame(tests * 2, "run long, length int, evidence int"), 0.01)
    for length in (5, 6):
        levels = sorted((e for _, n, e in tests if n == length), reverse=True)
        passing = [e for e in levels if e and len(levels) * 10 ** (-e / 10) <= 0.01 * sum(x >= e for x in levels)]
        assert limits[length] == min(passing)


def test_no_documents_have_no_secrets(spark):
    assert find_secrets(spark.createDataFrame([], DOCUMENTS)).collect() == []


def brute_trie(turns, ids=()):
    said = defaultdict(list, {c: [] for c in ids if c is not None})
    for c, turn, role, text in turns:
        if c is not None:
            said[c].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple((r, x) for *_, r, x in sorted(t)) for c, t in said.items()}
    members = defaultdict(list)
    for c, t in sorted(whole.items()):
        for d in range(len(t) + 1):
            members[t[:d]].append(c)
    out = []
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)
        ends = ",".join(str(c) for c in convs if whole[c] == node)
        out.append(
            (
                convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children(node),
                sum(not children(m) for m in below), sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(out, key=str)


TURNS = "conv_id long, turn long, role string, text string, node string, depth long"


def some_turns(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    turns = []
    for c in range(-5, 60):
        length = rng.choice([1, 2, 3, 7, 8, 9, 16, 19])
        turns += [(c, 3 * i, "user" if i % 2 else None, rng.choice(["hi", "hi", "hi", "so 😀", "", None])) for i in range(length)]
    turns += [(100 + c, i, "user", f"all say this {i}") for c in range(30) for i in range(10)]
    turns += [(7000, None, "system", "first"), (7000, 0, "user", "then"), (7000, 0, "user", "then"), (None, 1, "user", "nobody")]
    return turns


@pytest.mark.parametrize("seed", [1, 2])
def test_tries_equal_brute_force(spark, seed):
    turns = some_turns(seed)
    ids = [(i,) for i in (None, 3, 9000, 9001, 20_000)]
    table = spark.createDataFrame([(*t, "clash", 1) for t in turns], TURNS).repartition(5)
    found = prefix_trie(table, spark.createDataFrame(ids, "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == brute_trie(turns, [i for (i,) in ids])


def test_long_conversations_and_silent_ones(spark):
    long = [(c, i, "user", f"step {i}") for c in (1, 2) for i in range(9000 if c == 1 else 5000)]
    rows = {r["depth"]: r for r in prefix_trie(spark.createDataFrame([(*t, "", 1) for t in long], TURNS)).collect()}
    assert len(rows) == 9001
    assert (rows[5000]["n_convs"], rows[5001]["n_convs"], rows[9000]["n_children"]) == (2, 1, 0)
    assert rows[4999]["saved_tokens"] == len("step 4998") + len("step 4999")
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).collect() == []
    only = prefix_trie(none, spark.createDataFrame([(4,), (10,), (4,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,10").hexdigest())]
