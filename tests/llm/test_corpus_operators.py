"""Corpus operators against brute-force versions, round trips and held-out accuracy.

All texts, labels and captures here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from burnline.llm import (
    components,
    exact_dedup,
    fingerprints,
    language_id,
    licenses,
    mixing,
    packing,
    pseudo_likelihood,
    revisits,
    simhash,
    toxicity,
)
from burnline.llm.common import stored, tokenizer_file
from burnline.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, entry_id long, row string"
WORDS = "alpha beta gamma delta rho sigma tau phi chi psi omega kappa lambda zeta eta theta".split()


def text_of(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Odd rows: nulls, empty and very long texts, copies, near copies and a repeated row."""
    long = text_of(99, 30_000)
    near = text_of(7, 400)
    out = [(1, None, None, None), (2, "", "en", "a"), (3, " \n", "en", "a"), (4, long, "en", "a"), (5, "x" * 50_000, None, "b")]
    out += [(10 + i, text_of(1, 60), "en", "a") for i in range(40)]
    out += [(60 + i, near + f" end{i}", "de", None) for i in range(10)]
    out += [(100 + i, text_of(100 + i, 5 + 7 * (i % 30)), "en", "abc"[i % 3]) for i in range(120)]
    out += [(7, "The same row", "en", "a")] * 2
    return [(*r, 1, "clash") for r in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("key", [None, "1", "length(text) % 3"])
def test_exact_groups_equal_a_plain_grouping(docs, rows, key):
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[text or ""].append(doc)
    got = exact_dedup.exact_groups(docs, bucket_bytes=20_000, held_bytes=50_000, key=key and F.expr(key)).collect()
    want = sorted((d, max(ids), len(ids)) for ids in groups.values() for d in ids)
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len({r.text_sha256 for r in got}) == len(groups)


def test_dropping_copies_keeps_columns_and_one_row_each(docs, rows, empty):
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == len({r[1] or "" for r in rows})
    assert exact_dedup.drop_copies(empty).count() == 0


def test_packing_is_gapless_whole_and_tight(docs, rows, empty):
    size = 256
    got = packing.pack_documents(docs, size=size, window=50).collect()
    bins, pieces = defaultdict(list), defaultdict(int)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id] += r.length
    for parts in bins.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= size
    words = packing.WordTokens(tokenizer_file("word_bpe_49k.json"))
    want = defaultdict(int)
    for doc, text, *_ in rows:
        want[doc] += len(words.of(text or "")) // 4 + 1
    assert pieces == want
    assert len(bins) <= 1.1 * sum(want.values()) / size + 1
    assert packing.pack_documents(empty).count() == 0


def test_words_give_the_tokens_of_the_whole_text():
    words = packing.WordTokens(tokenizer_file("word_bpe_49k.json"))
    for text in ["It's THE end, isn't it?!", "Élan ÇA va bien... don't", "a\x1cb c", "İstanbul ΣΑΣ 3.14% x<|endoftext|>.", "été, 中文字。", "!!! ,,, a.b.c."]:
        assert words.document(text) == words.of(text)


def test_simhash_groups_equal_brute_force(docs, rows, empty):
    got = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}
    group = {d: d for d in prints}
    for _ in range(len(prints)):
        new = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
        if new == group:
            break
        group = new
    assert {r.doc_id: r.component_id for r in got} == group
    assert len(got) == len(rows) and prints[1] == prints[2] == 0
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("max_bits", [1, 3, 5])
def test_ring_of_segments_loses_no_pair(spark, max_bits):
    rng = random.Random(max_bits)
    values = {rng.getrandbits(64) for _ in range(30)}
    for v in list(values):
        for flips in range(1, 7):
            for bit in rng.sample(range(64), flips):
                v ^= 1 << bit
            values.add(v)
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(sorted(values))]
    got = simhash.near_pairs(spark.createDataFrame(signed, "node long, print long"), max_bits).collect()
    v = sorted(values)
    want = {(i, j) for i in range(len(v)) for j in range(i) if (v[i] ^ v[j]).bit_count() <= max_bits}
    assert {(max(r), min(r)) for r in got} == want and len(got) == len(want)


def test_fingerprints_are_not_broadcast_to_be_paired(spark, tmp_path):
    """A stored table of prints is small, but the keys made of it are many."""
    spark.range(1000).selectExpr("id AS node", "xxhash64(id) AS print").write.parquet(str(tmp_path / "prints"))
    pairs = simhash.near_pairs(spark.read.parquet(str(tmp_path / "prints")))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_each_fingerprint_makes_few_keys(spark, tmp_path):
    """Of the masks that leave bits out, each print takes part in one side of the join only."""
    spark.range(1000).selectExpr("id AS node", "xxhash64(id) AS print").write.parquet(str(tmp_path / "prints"))
    pairs = simhash.near_pairs(spark.read.parquet(str(tmp_path / "prints")))
    pairs.collect()
    plan = spark._jvm.PythonSQLUtils.explainString(pairs._jdf.queryExecution(), "formatted")
    rows = {float(n) for n in re.findall(r"ShuffleQueryStage .*rowCount=([\dE.+]+)", plan)}
    assert sum(rows) <= 24_000


def test_pipeline_pairs_fingerprints_without_broadcast(spark, docs, monkeypatch):
    plans = []

    def seen(pairs):
        plans.append(pairs._jdf.queryExecution().executedPlan().toString())
        return connected_components(pairs)

    monkeypatch.setattr(simhash, "connected_components", seen)
    corpus_pipeline.without_near_copies(spark, docs, "")
    assert len(plans) == 1 and "Broadcast" not in plans[0]


def test_pipeline_broadcasts_no_table_of_all_documents(spark, scratch_dir, monkeypatch):
    """Such tables are small files, but the driver would have to hold them whole."""
    rows = spark.range(3000).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 30), i -> hex(hash(id, i)))) AS text")
    rows.selectExpr("*", "'en' AS lang", "concat('s', doc_id % 3) AS source").write.parquet(f"{scratch_dir}/documents.parquet")
    rows.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(f"{scratch_dir}/labels.parquet")
    broadcast = []

    def seen(df, label):
        df.collect()
        plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        broadcast.extend((label, float(n)) for n in re.findall(r"BroadcastQueryStage .*rowCount=([\dE.+]+)", plan))
        return stored(df, label)

    for module in (toxicity, exact_dedup, simhash, components, mixing):
        monkeypatch.setattr(module, "stored", seen)
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = seen(stage(spark, docs, str(scratch_dir)), name.replace(" ", "-"))
    assert broadcast and [b for b in broadcast if b[1] >= 1000] == []


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 60)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(51), 0), **dict.fromkeys(range(100, 160), 100)}


def test_mix_meets_targets_and_limits(spark, docs, empty):
    many = [(i, " ".join("w" * (1 + i % 7)), ["a", "b", None][min(i % 10, 2)]) for i in range(6000)]
    got = mixing.mix_sources(spark.createDataFrame(many, "doc_id long, text string, source string")).toPandas()
    assert (got.taken <= 3 * got["size"]).all()
    by = got.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert abs(by.target.sum() - got["size"].sum()) < 1
    assert (by.target <= 3 * by.index + 1e-6).all()
    assert (abs(by.taken - by.target) <= 0.02 * by.target + 10).all()
    assert mixing.mix_sources(docs).count() == docs.count()
    none = [(i, ["", None][i % 2], ["a", "b"][i % 2]) for i in range(6)]  # sources without any word
    assert mixing.mix_sources(spark.createDataFrame([*none, (9, "one two", "c")], "doc_id long, text string, source string")).count() == 7
    assert mixing.mixed(spark.createDataFrame(none, "doc_id long, text string, source string")).count() >= 0
    assert mixing.mix_sources(empty).count() == mixing.mixed(empty).count() == 0


def test_mixed_rows_are_those_the_queue_takes(spark):
    rows = [(i, " ".join("w" * (i % 9)), ["a", "b", None][min(i % 10, 2)], i * i) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, _place long")
    got = mixing.mixed(df)
    want = {r.doc_id: r.copies for r in mixing.mix_sources(df).collect() if r.copies}
    assert got.columns == df.columns and {r.doc_id: r["count"] for r in got.groupBy("doc_id").count().collect()} == want
    assert set(want.values()) >= {1, 3}


def test_targets_by_hand(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 90)], "source string, source_size long")
    # Weights 5, 2, 1 of 200 words: a stops at 30, and b and null share 170 as 2 to 1.
    got = {r.source: round(r.target, 6) for r in mixing.source_targets(sizes, [5, 2, 1]).collect()}
    assert got == {"a": 30.0, "b": round(340 / 3, 6), None: round(170 / 3, 6)}


def test_fingerprints_follow_edits_not_neighbours(docs, rows, empty):
    got = fingerprints.edited_likeness(docs).toPandas()
    assert len(got) == len(rows)
    copies = got[got.doc_id.between(10, 49)]
    assert copies.fingerprint.nunique() == 1 and (copies.near_next[:-1] == 1).mean() > 0.9
    other = got[got.doc_id.between(100, 218) & (got.n_chars > 60)]
    assert (other.near_edited > other.near_next).all()
    ordered = sorted(rows, key=lambda r: r[0])
    text, first = ordered[-1][1], ordered[0][1] or ""
    import hashlib

    edited = text[: len(text) - len(text) // 4] + first[: len(text) // 4]
    assert got[got.doc_id == ordered[-1][0]].edited_sha256.item() == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprints.edited_likeness(empty).count() == 0


def test_order_matters_to_fingerprints(spark):
    a = [text_of(i, 80) for i in range(4)]
    df = spark.createDataFrame([(" ".join(a), " ".join(reversed(a)), text_of(50, 320))], "x string, moved string, other string")
    sig = df.select(*[fingerprints.signature(F.col(c)).alias(c) for c in df.columns])
    moved, other = sig.select(fingerprints.likeness(F.col("x"), F.col("moved")), fingerprints.likeness(F.col("x"), F.col("other"))).first()
    # Of two k-mers, one time in four both are in the same part and keep their order.
    assert 0.1 < moved < 0.45 and other < 0.1


def plain_signature(text: str) -> list[int]:
    """The buckets of words, computed one k-mer at a time."""
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    mix = lambda data, seed: xxhash.xxh64_intdigest(data, seed)
    longs = lambda x: x.to_bytes(8, "little", signed=True)
    units = []
    for run in text.split():
        units += [run[i : i + 4] for i in range(len(run) - 23)] + [run[max(0, len(run) - 23) :]]
    seen, numbered = Counter(), []
    for place in range(max(1, len(units) - 1) if units else 0):
        seed = 42
        for unit in units[place : place + 2]:
            seed = mix(unit.encode(), seed)
        kmer = signed(seed) >> 28
        hashed = signed(mix(seen[kmer].to_bytes(4, "little"), mix(longs(kmer), 42))) >> 28
        numbered.append((hashed, place))
        seen[kmer] += 1
    out = []
    for bucket in range(64):
        least = sorted(x for x in numbered if (x[0] >> 30) + 32 == bucket)[:2]
        together = 42
        for hashed, _ in sorted(least, key=lambda x: x[1]):
            together = mix(longs(hashed), together)
        if least:
            out.append(bucket << 33 | together >> 31)
    return out


def test_signatures_equal_a_plain_computation(spark):
    unspaced = "".join(chr(0x4E00 + i * i % 997) for i in range(700))
    texts = [text_of(3, 200), "one two " * 300, unspaced, f"{unspaced[:24]} {unspaced[:23]} {text_of(4, 90)}"]
    assert all(len(t) >= fingerprints.SHORT for t in texts)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", fingerprints.signature(F.col("t")).alias("s")).collect()
    assert {r.i: r.s for r in got} == {i: plain_signature(t) for i, t in enumerate(texts)}


def test_an_inserted_character_changes_little_without_spaces(spark):
    draw = random.Random(1)
    chinese, other = ("".join(chr(0x4E00 + draw.randrange(3000)) for _ in range(4000)) for _ in range(2))
    letters = "".join(draw.choice("ACGT") for _ in range(4000))
    pairs = [(chinese, "X" + chinese), (letters, "T" + letters), (chinese, other)]
    df = spark.createDataFrame(pairs, "x string, y string")
    near = [r[0] for r in df.select(fingerprints.likeness(fingerprints.signature(F.col("x")), fingerprints.signature(F.col("y")))).collect()]
    assert near[0] > 0.8 and near[1] > 0.8 and near[2] < 0.1


def test_licence_rules_need_their_order(spark, empty):
    s = licenses.SENTENCES
    mit = ". ".join(["MIT License", s["mit-grant"], s["mit-condition"], s["mit-warranty"]]) + "."
    bsd3 = ".\n\n".join(s[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"))
    texts = [mit, bsd3, s["isc-warranty"] + ". " + s["isc-grant"], "Some words.\nReleased under the MIT License.\nMore.", None, "", "Licensed"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in licenses.scan_licenses(df).collect())
    assert got == [(0, "MIT"), (1, "BSD-3-Clause"), (3, "MIT")]
    assert licenses.scan_licenses(empty).count() == 0


@pytest.mark.parametrize("length", [200, 400])
def test_fingerprints_compare_texts_of_all_lengths(spark, length):
    text = text_of(5, 100)
    pairs = [(text[: length - 3], text[: length + 9]), (text[: length - 3], text_of(6, 100)[: length + 9])]
    df = spark.createDataFrame(pairs, "x string, y string")
    alike, other = [r[0] for r in df.select(fingerprints.likeness(fingerprints.signature(F.col("x")), fingerprints.signature(F.col("y")))).collect()]
    assert alike > 0.8 and other < 0.2
    # The edited text is shorter, as the next one is empty.
    rows = spark.createDataFrame([(1, text[: length + 20]), (2, "")], "doc_id long, text string")
    assert fingerprints.edited_likeness(rows).where("doc_id = 1").first().near_edited > 0.4


MIT_TEXT = """MIT License

Copyright (c) 2020 Some Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY."""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE."""
GPL_TEXT = """This program is free software{mark} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{next} either version {version} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
APACHE_TEXT = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""


def test_licence_texts_as_they_are_wrapped(spark):
    texts = {
        MIT_TEXT: "MIT",
        ISC_TEXT: "ISC",
        GPL_TEXT.format(mark=":", next=",", version=3): "GPL-3.0-or-later",
        GPL_TEXT.format(mark=";", next=";", version=2): "GPL-2.0-or-later",
        BSD_TEXT: "BSD-2-Clause",
        APACHE_TEXT: "Apache-2.0",
        "Some title\nReleased under the MIT License\nCopyright 2020 Some Author": "MIT",
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in licenses.scan_licenses(df).collect())
    assert got == list(enumerate(texts.values()))


MIT_START = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so"""
AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
MIT_WITH_REMARK = f"""{MIT_START}, subject to the following conditions:

The above copyright notice and this permission notice (including the next
paragraph) shall be included in all copies or substantial portions of the
Software.

{AS_IS}"""
BSD_WITH_OWNER = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
3. Neither the name of Example Works Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
MPL_TEXT = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""


@pytest.mark.parametrize("mark", ["", "# ", "// ", " * "])
def test_licence_texts_in_source_comments(spark, mark):
    texts = {"MIT": MIT_WITH_REMARK, "MIT-0": f"{MIT_START}.\n\n{AS_IS}", "BSD-3-Clause": BSD_WITH_OWNER, "MPL-2.0": MPL_TEXT}
    as_comment = lambda t: "".join(f"{mark}{line}".rstrip() + "\n" for line in t.split("\n"))
    rows = [(n, "/*\n" + as_comment(t) + " */\nint x;" if "*" in mark else as_comment(t)) for n, t in enumerate(texts.values())]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == list(enumerate(texts))


def test_licence_notices_in_usual_wordings(spark):
    texts = {
        "This project is licensed under the MIT License.": "MIT",
        "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.": "MIT",
        "Distributed under the MIT licence.": "MIT",
        "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "This file is released under the terms of the Apache License, Version 2.0.": "Apache-2.0",
        "Fox Tool is free software, distributed under the GNU General Public License v3.0.": "GPL-3.0-only",
        "The code is available under the GPLv2+.": "GPL-2.0-or-later",
        "This work is licensed under version 3 of the GNU General Public License or any later version.": "GPL-3.0-or-later",
        "All pictures are published under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Our data is made available under CC0 1.0.": "CC0-1.0",
        "This project is not licensed under the MIT License.": None,
        "Many projects are released under the MIT License.": None,
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.license for r in licenses.scan_licenses(df).collect()}
    assert got == {i: name for i, name in enumerate(texts.values()) if name}
    names = {x: n for n, xs in licenses.SENTENCES.items() for x in ([xs] if isinstance(xs, str) else xs)}
    assert len(names) == sum(1 if isinstance(xs, str) else len(xs) for xs in licenses.SENTENCES.values())


def test_revisits_equal_a_plain_search(spark):
    rng = random.Random(3)
    at = lambda s: dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)
    rows = []
    for i in range(600):
        url = "http://www.Hot.example:80/a#x" if i % 3 == 0 else f"https://site{i % 9}.example/p"
        headers = {"ETag": f'"{rng.randrange(2)}"', "Content-Length": str(i)} if rng.random() < 0.8 else None
        rows.append((i, url, at(rng.randrange(300)), rng.choice([200, 304]), headers))
    rows += [(900, None, at(1), 304, {}), (901, "x.example", None, 304, {}), (902, "x.example", at(5), 304, {"a": "1", "A": "2"})]
    schema = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>"
    got = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema), partitions=7).collect()}
    assert got.keys() == {r[0] for r in rows if r[3] == 304 and r[1] and r[2]}
    for i, url, when, status, headers in rows:
        if i not in got:
            continue
        before = [r for r in rows if r[3] == 200 and r[1] == url and r[2] < when]
        last = max(before, key=lambda r: (r[2], r[0]), default=None)
        if last is None:
            want = "missing"
        elif not headers or not last[4]:
            want = "unverified"
        else:
            want = "resolved" if headers["ETag"] == last[4]["ETag"] else "changed"
        assert (got[i].outcome, got[i].refers_to) == (want, last[0] if want == "resolved" else None)
        if want == "resolved":
            assert got[i].headers["content-length"] == last[4]["Content-Length"]


def test_language_of_held_out_texts(spark, data_dir, empty):
    base = str(data_dir / "sf0.01")
    known = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    got = language_id.document_languages(spark, base).join(known, "doc_id").where("held_out").toPandas()
    assert (got.lang == got.lang_pred).mean() > 0.97
    model = language_id.fit([("en", "the cat and the dog"), ("de", "der hund und die katze")], tokenizer_file("piece_bpe_32k.model"))
    assert model.score([None, "", "123 !?", "the dog"])[0] == ["und", "und", "und", "en"]
    assert language_id.identify(empty, model).count() == 0


def test_word_probability_sums_all_segmentations():
    pieces = ["a", "ab", "b", "ba"]
    lookup = language_id._number(pieces)
    prob = np.array([[0.0], [0.01], [0.3], [0.2], [0.1], [0.4]])
    p = dict(zip(pieces, prob[2:, 0], strict=True))

    def total(word: str) -> float:
        return 1.0 if not word else sum(p.get(word[:n], 0.01 if n == 1 else 0) * total(word[n:]) for n in range(1, len(word) + 1))

    words = ["a", "abba", "babab", "xab"]
    assert np.allclose(np.exp(language_id.word_log_probs(words, lookup, prob))[:, 0], [total(w) for w in words])


def test_marginals_equal_sums_over_all_labels():
    rng = np.random.default_rng(0)
    lengths = [1, 3, 6, 2]
    emit, trans, start = rng.normal(0, 2, sum(lengths)), rng.normal(0, 1, (2, 2)), 0.3
    first = np.zeros(len(emit), bool)
    first[np.cumsum([0, *lengths[:-1]])] = True
    want, at = [], 0
    for n in lengths:
        sums = np.zeros((n, 2))
        for code in range(2**n):
            y = [code >> k & 1 for k in range(n)]
            weight = np.exp(start * y[0] + emit[at : at + n] @ y + sum(trans[a, b] for a, b in zip(y, y[1:], strict=False)))
            for k in range(n):
                sums[k, y[k]] += weight
        want += list(sums[:, 1] / sums.sum(axis=1))
        at += n
    assert np.allclose(toxicity.marginals(emit, first, start, trans), want)
    many = np.tile(emit, 60), np.tile(first, 60)
    assert np.allclose(toxicity.marginals(*many, start, trans), np.tile(want, 60))


def test_toxic_documents_held_out(spark, data_dir, empty):
    base = str(data_dir / "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    got = toxicity.document_toxicity(spark, base).join(labels, "doc_id").where("held_out").toPandas()
    assert got[got.toxic == 1].predicted.mean() > 0.85 and got[got.toxic == 0].predicted.mean() < 0.02
    model = toxicity.ToxicSpans({"scum": 9.0}, -6.0, -3.0, np.zeros((2, 2)))
    scores, spans = model.score([None, "", "Fine words", "Such SCUM, really"])
    assert (scores >= 0.7).tolist() == [False, False, False, True] and spans[3][0][:2] == (5, 9)
    assert toxicity.score_toxicity(empty, model).count() == 0


def test_copies_of_a_toxic_text_do_not_hide_its_words(spark):
    """Clean texts, toxic ones and many copies of one of these, all made up for the test."""
    toxic = [text_of(3000 + i, 40) + " scumbags " + text_of(4000 + i, 40) for i in range(60)]
    texts = [(text_of(1000 + i, 80), 0) for i in range(300)] + [(t, 1) for t in toxic] + [(toxic[0], 1)] * 200
    rows = [(i, text, label) for i, (text, label) in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(df, model).collect()}
    assert got == {i: label for i, _, label in rows}


def test_window_network_prefers_texts_like_its_corpus(spark, empty):
    rng = random.Random(1)
    line = lambda: " ".join(w for _ in range(30) for w in rng.choice([("red", "fox", "runs"), ("blue", "whale", "swims")]))
    texts = [(i, line()) for i in range(400)]
    mixed = texts[0][1].split()
    rng.shuffle(mixed)
    df = spark.createDataFrame([*texts, (1000, " ".join(mixed)), (1001, None), (1002, "")], "doc_id long, text string")
    encoded = pseudo_likelihood.encode(df)
    got = {r.doc_id: r for r in pseudo_likelihood.score(encoded, pseudo_likelihood.train(encoded, rate=0.2)).collect()}
    assert got[0].n_tokens == got[1000].n_tokens and got[0].log_likelihood > got[1000].log_likelihood
    assert (got[1001].log_likelihood, got[1001].per_token) == (0.0, None)
    none = pseudo_likelihood.encode(empty)
    assert pseudo_likelihood.score(none, pseudo_likelihood.train(none)).count() == 0


def test_every_token_is_predicted_from_both_sides():
    """Against a plain walk over the tree, one token and one fork at a time."""
    rng = np.random.default_rng(3)
    counts = np.array([50, 20, 9, 0, 4, 1, 1])
    network = pseudo_likelihood.WindowNetwork.from_counts(counts)
    blank = np.full((4, 7), 7)
    shares = (counts + 1) / (counts + 1).sum()
    assert np.allclose(np.exp(network.log_probs(np.arange(7), blank)), shares, atol=1e-5)
    doc = rng.integers(0, 7, 60)
    network.learn(*network.windows([doc.astype("<u2").tobytes()])[:2], rate=0.3)

    def probability(token, near):
        context = np.tanh(network.before[near[0]] + network.before[near[1]] + network.after[near[2]] + network.after[near[3]])
        p = 1.0
        for level in range(network.depth[token]):
            fork = network.forks[level][token]
            p /= 1 + np.exp(-network.turns[level][token] * (context @ network.out[fork] + network.bias[fork]))
        return p

    padded = [7, 7, *doc, 7, 7]
    near = [(padded[i], padded[i + 1], padded[i + 3], padded[i + 4]) for i in range(len(doc))]
    assert sum(probability(t, near[5]) for t in range(7)) == pytest.approx(1, abs=1e-5)
    plain = [np.log(probability(t, n)) for t, n in zip(doc, near, strict=True)]
    own, around, _ = network.windows([doc.astype("<u2").tobytes()])
    assert np.allclose(network.log_probs(own, around), plain, atol=1e-4)


def test_few_forks_are_looked_up_token_by_token():
    """Tokens of a large vocabulary share most of their paths. A step of training equals one made fork by fork."""
    size, rate = 3000, 0.3
    counts = 1_000_000 // np.arange(1, size + 1)
    network = pseudo_likelihood.WindowNetwork.from_counts(counts)
    assert (network.rare * counts).sum() < 0.35 * (network.depth * counts).sum()
    rng = np.random.default_rng(5)
    docs = [rng.choice(size, n, p=counts / counts.sum()).astype("<u2").tobytes() for n in (900, 1, 0, 600)]
    own, around, _ = network.windows(docs)
    network.out += rng.normal(0, 0.3, network.out.shape).astype(np.float32)
    tables = {k: getattr(network, k).astype(float) for k in ("before", "after", "out")}
    steps, times = {k: np.zeros_like(t) for k, t in tables.items()}, {k: np.zeros(len(t)) for k, t in tables.items()}
    logs = []
    for token, near in zip(own, around.T, strict=True):
        sides = list(zip(("before", "before", "after", "after"), near, strict=True))
        context, back, log = np.tanh(sum(tables[k][n] for k, n in sides)), np.zeros(pseudo_likelihood.UNITS), 0.0
        for level in range(network.depth[token]):
            fork, turn = network.forks[level][token], network.turns[level][token]
            p = 1 / (1 + np.exp(-turn * (context @ tables["out"][fork] + network.bias[fork])))
            log += np.log(p)
            back += turn * (1 - p) * tables["out"][fork]
            steps["out"][fork] += turn * (1 - p) * context
            times["out"][fork] += 1
        for k, n in sides:
            steps[k][n] += back * (1 - context**2)
            times[k][n] += 1
        logs.append(log)
    assert np.allclose(network.log_probs(own, around), logs, atol=1e-4)
    network.learn(own, around, rate)
    for k, table in tables.items():
        assert np.allclose(getattr(network, k), table + rate * steps[k] / np.sqrt(np.maximum(times[k], 1))[:, None], atol=1e-4)


def test_context_tells_more_than_counts_on_held_out_texts(spark, data_dir):
    encoded = pseudo_likelihood.encode(spark.read.parquet(str(data_dir / "sf0.01/documents.parquet")).repartition(3))
    held = [r.tokens for r in encoded.where("doc_id % 5 = 0").select("tokens").collect()]
    network = pseudo_likelihood.train(encoded.where("doc_id % 5 > 0"))
    own, around, _ = network.windows([bytes(h) for h in held])
    trained = network.log_probs(own, around).mean()
    network.out[:] = 0  # what is left are the tokens' shares
    assert trained > network.log_probs(own, around).mean() + 0.5


@pytest.fixture(scope="module")
def without_ids(spark):
    """Rows that lack an id, next to some that have one and the same or nearly the same text."""
    near = text_of(7, 400)
    texts = [(None, text_of(1, 50)), (3, text_of(1, 50)), (None, text_of(2, 50)), (None, text_of(2, 50)), (None, None), (4, near + " x"), (5, near + " y"), (None, near)]
    return spark.createDataFrame([(i, t, None, None, 1, "clash") for i, t in texts], SCHEMA).repartition(3)


def test_rows_without_id_are_kept_whole(without_ids):
    got = exact_dedup.exact_groups(without_ids, bucket_bytes=500).collect()
    assert len(got) == 8 and sum(r.kept for r in got) == 6
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got if r.group_size == 2} == {(None, 3, 2), (3, 3, 2), (None, None, 2)}
    left = exact_dedup.drop_copies(without_ids)
    texts = [r.text for r in left.collect()]
    assert len(texts) == len(set(texts)) == 6
    assert sorted(r.text or "" for r in simhash.drop_near_copies(without_ids).where("doc_id is null").collect()) == sorted(
        r.text or "" for r in without_ids.where("doc_id is null").collect()
    )
    assert sorted(r.doc_id for r in simhash.drop_near_copies(without_ids).where("doc_id is not null").collect()) == [3, 4]
    assert mixing.mix_sources(without_ids).count() == 8
    assert {r.text for r in mixing.mixed(without_ids).where("doc_id is null").collect()} <= {r.text for r in without_ids.collect()}
    pieces = packing.pack_documents(without_ids, size=64).collect()
    assert sum(r.piece == 0 for r in pieces) == 8 and sum(r.doc_id is None and r.piece == 0 for r in pieces) == 5
    assert fingerprints.edited_likeness(without_ids).count() == 8
    encoded = pseudo_likelihood.encode(without_ids)
    assert pseudo_likelihood.score(encoded, pseudo_likelihood.train(encoded)).count() == 8
    assert language_id.identify(without_ids, language_id.train(without_ids)).count() == 8


def test_licences_of_texts_without_id_stay_apart(spark):
    s = licenses.SENTENCES
    halves = [(None, s["isc-grant"] + "."), (None, s["isc-warranty"] + "."), (None, "Released under the MIT License."), (None, None)]
    got = licenses.scan_licenses(spark.createDataFrame(halves, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license) for r in got] == [(None, "MIT")]


def test_pipeline_drops_what_it_should_and_packs_the_rest(spark, scratch_dir):
    """Clean, toxic and copied documents, all made up for the test, through all stages."""
    rng = random.Random(5)
    sources = ["a", "b", None]
    # Sources of 5 : 2 : 1 documents of one length, so that the mix takes about every document once.
    source = lambda i: sources[(0, 0, 0, 0, 0, 1, 1, 2)[i % 8]]
    rows = [(i, text_of(1000 + i, 80), "en", source(i)) for i in range(320)]
    toxic = [(1000 + i, text_of(3000 + i, 40) + " scumbags " + text_of(4000 + i, 40), "en", source(i)) for i in range(160)]
    copies = [(2000 + i, rows[rng.randrange(50)][1], "en", source(i)) for i in range(40)]
    spark.createDataFrame(rows + toxic + copies, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(r[0], 1, int(r[0] >= 1000)) for r in rows + toxic]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, docs, str(scratch_dir))
        assert left.columns == docs.columns, name
        docs = spark.createDataFrame(left.collect(), left.schema)
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept.values()) == {r[1] for r in rows} and len(kept) == len(rows)
    pieces = corpus_pipeline.run(spark, str(scratch_dir)).collect()
    packed = {r.doc_id for r in pieces}
    assert packed <= kept.keys() and len(packed) > 0.95 * len(kept)


def test_sources_end_nearest_to_their_targets(spark):
    """No source would be nearer to its target with one document more or less."""
    rng = random.Random(4)
    rows = [(i, "w " * rng.choice([1, 5, 40, 300]), f"s{i % 7}") for i in range(400)]
    queue = mixing.mixed_queue(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in {r.source for r in queue}:
        order = sorted((r for r in queue if r.source == source), key=lambda r: (r.place, r.doc_id))
        sizes = [r["size"] for r in order] * 3
        taken, target = sum(r["size"] * r.copies for r in order), order[0].target
        ends = np.cumsum(sizes).tolist()
        assert taken in ends
        assert abs(taken - target) == min(abs(e - target) for e in ends)


def test_tokens_of_letters_that_grow_in_lower_case():
    words = packing.WordTokens(tokenizer_file("word_bpe_49k.json"))
    for text in ["TARİHİ.", "İ!", "tarihi.", "(İİ), İ"]:
        assert words.document(text) == words.of(text)


def test_fractions_are_no_letters():
    model = language_id.LanguageModel(["de", "en"], None, None, np.zeros(2))
    assert model.score(["½ ²", "12", None])[0] == ["und"] * 3
    assert language_id.words_of("m² ½") == ["_m²"]
