"""Licence scanning by sentence rules.

Texts are cut into sentences and normalised to plain lower-case words. Known licence sentences have
identifiers. A rule names a licence by the order in which its sentences appear, so a full licence text
is told from a mere mention, and a longer licence from a shorter one that it contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F



def _gnu_names(version: int) -> list[str]:
    numbers = [f"version {version}", f"version {version} 0", f"v{version}", f"v{version} 0", f"v {version}", f"{version}", f"{version} 0"]
    names = ["gnu general public license", "gnu general public license gpl", "general public license", "gnu gpl", "gpl"]
    whole = [f"{name} {number}" for name in names for number in numbers]
    whole += [f"{number} of the {name}" for name in names for number in numbers[:2]]
    return [*whole, f"gplv{version}", f"gnu gplv{version}", f"gpl{version}"]


def _creative_commons_names(short: str, long: str) -> list[str]:
    ends = ["", " license", " international", " international license", " international public license"]
    names = [f"cc {short} 4 0", f"creative commons {short} 4 0", f"creative commons {long} 4 0"]
    return [name + end for name in names for end in ends] + [f"creative commons {long} 4 0 international license cc {short} 4 0"]


LATER = [" or later", " or later version", " or any later version", " or at your option any later version", " or newer"]

# What licences are called in short notices.
NAMES = {
    "MIT": ["mit", "mit license", "mit open source license", "expat license", "mit expat license"],
    "MIT-0": ["mit 0", "mit 0 license", "mit no attribution license"],
    "ISC": ["isc", "isc license"],
    "BSD-2-Clause": ["bsd 2 clause", "bsd 2 clause license", "2 clause bsd license", "two clause bsd license", "simplified bsd license", "bsd 2 clause simplified license"],
    "BSD-3-Clause": ["bsd 3 clause", "bsd 3 clause license", "3 clause bsd license", "three clause bsd license", "new bsd license", "modified bsd license", "revised bsd license", "bsd 3 clause new or revised license"],
    "Apache-2.0": [
        f"apache {name}{end}"
        for name in ("2 0", "2", "v2", "v2 0", "version 2 0", "license 2 0", "license 2", "license v2", "license v2 0", "license version 2", "license version 2 0", "software license 2 0", "software license version 2 0")
        for end in ("", " license")
    ],
    **{f"GPL-{v}.0-only": [name + end for name in _gnu_names(v) for end in ("", " only", " license")] for v in (2, 3)},
    **{f"GPL-{v}.0-or-later": [name + end for name in _gnu_names(v) for end in LATER] for v in (2, 3)},
    "CC-BY-4.0": _creative_commons_names("by", "attribution"),
    "CC-BY-SA-4.0": _creative_commons_names("by sa", "attribution sharealike") + _creative_commons_names("by sa", "attribution share alike"),
    "CC-BY-NC-4.0": _creative_commons_names("by nc", "attribution noncommercial") + _creative_commons_names("by nc", "attribution non commercial"),
    "CC0-1.0": ["cc0", "cc0 license", "cc0 1 0", "cc0 1 0 license", "cc0 1 0 universal", "cc0 1 0 universal license", "creative commons zero", "creative commons cc0 1 0 universal license", "creative commons zero v1 0 universal"],
}

# Identifiers of licence sentences, as they read after normalisation; some have several wordings.
SENTENCES = {
    **{f"{name.lower()}-notice": sorted({f"licensed under {x}" for x in names}) for name, names in NAMES.items()},
    "mit-title": "the mit license",
    "mit-title-2": "mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-0-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-warranty": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-warranty": "the software is provided as is and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-header": "licensed under the apache license version 2 0 the license",
    "apache-header-comply": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "gpl3-or-later": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-or-later": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-warranty": [
        f"this {work} is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose"
        for work in ("program", "library", "software")
    ],
    **{
        name: [
            f"this {work} is free software you can redistribute it and or modify it under the terms of the gnu {kind} general public license as published by the free software foundation either version {version} of the license or at your option any later version"
            for work in ("program", "library", "software")
        ]
        for name, kind, version in (("lgpl2-1-or-later", "lesser", "2 1"), ("lgpl3-or-later", "lesser", "3"), ("agpl3-or-later", "affero", "3"))
    },
    "mpl2-copy": [f"if a copy of the mpl was not distributed with this file you can obtain one at {scheme} mozilla org mpl 2 0" for scheme in ("http", "https")],
    "unlicense": "this is free and unencumbered software released into the public domain",
}

# (licence, its sentences in order). Of rules that match at one place, the longest counts.
RULES = [
    *((name, [f"{name.lower()}-notice"]) for name in NAMES),
    ("MIT", ["mit-grant", "mit-condition", "mit-warranty"]),
    ("MIT", ["mit-title", "mit-grant", "mit-condition", "mit-warranty"]),
    ("MIT", ["mit-title-2", "mit-grant", "mit-condition", "mit-warranty"]),
    ("MIT-0", ["mit-0-grant", "mit-warranty"]),
    ("ISC", ["isc-grant", "isc-warranty"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("Apache-2.0", ["apache-header", "apache-comply", "apache-copy"]),
    ("Apache-2.0", ["apache-header-comply"]),
    ("Apache-2.0", ["apache-header-comply", "apache-copy"]),
    ("GPL-3.0-or-later", ["gpl3-or-later", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl2-or-later", "gpl-warranty"]),
    ("LGPL-2.1-or-later", ["lgpl2-1-or-later", "gpl-warranty"]),
    ("LGPL-3.0-or-later", ["lgpl3-or-later", "gpl-warranty"]),
    ("AGPL-3.0-or-later", ["agpl3-or-later", "gpl-warranty"]),
    ("MPL-2.0", ["mpl2-copy"]),
    ("Unlicense", ["unlicense"]),
]

# Sentences run on over line breaks, colons and semicolons.
SENTENCE_END = r"(?<=[.!?])\s+|\s*\R\s*\R\s*|\R(?=\s*(?:\(?(?:\d{1,2}|[a-z])[.)]|[*-])\s)"
# Titles and short notices often lack a full stop, so the parts between these places are looked up as well.
PART_END = r"(?<=[:;])\s+|\R(?=\s*[\p{Lu}\d*(-])"
# What source code puts in front of every line of a comment. Stars are list marks in other texts.
COMMENT_MARK = r"(?m)^[ \t]*(?:#+|//+)[ \t]?"
STARRED_MARK = r"(?m)^[ \t]*(?:#+|//+|/?\*+/?)[ \t]?"
LIST_MARK = r"^\s*(?:\(?(?:\d{1,2}|[a-z])[.)]|[*-])\s+"


# How a notice begins: maybe a copyright line, what it is about, and how that is licensed.
LEAD_IN = (
    r"^(?:(?:copyright (?:\S+ ){1,12}?)?"
    r"(?:(?:(?!(?:not|no|if|unless|unlike|like|many|most|some|other|when|which|that) )\S+ ){1,8}?(?:is|are) )?"
    r"(?:(?:hereby|also|now|made|free|freely|open|source|software|and) )*"
    r"(?:licensed|released|distributed|published|provided|available|offered|covered|governed|software)"
    r"(?: (?:and|or) (?:licensed|released|distributed|published|provided|available))?(?: to you)? (?:under|by) "
    r"(?:the )?(?:(?:terms|conditions)(?: and conditions)? of )?(?:the |an |a )?"
    r"|(?:spdx )?license(?: identifier)? )"
)
# Where a notice points to the licence's text.
POINTER = r" (?:(?:please )?see|(?:that|which) can be found in) (?:\S+ ){0,6}?(?:license|copying|notice)\b.*$"


# Words that differ between copies of one licence: whose name may not be used, and an optional remark.
OWN_WORDS = r"^neither the name of (?:\S+ ){1,20}?(?=nor the names of its contributors )| including the next paragraph(?= )"


def uncommented(text: Column) -> Column:
    """The text without the marks that make its lines a comment."""
    starred = F.when(F.contains(text, F.lit("/*")), F.regexp_replace(text, STARRED_MARK, ""))
    return starred.when(text.rlike(COMMENT_MARK), F.regexp_replace(text, COMMENT_MARK, "")).otherwise(text)


def normalised(sentence: Column) -> Column:
    """Lower-case words of letters and digits with single spaces, without a list mark in front.

    Notices all begin with "licensed under" and the licence's name, whatever their wording was.
    """
    later = F.when(F.contains(sentence, F.lit("+")), F.regexp_replace(sentence, r"(?<=\d)\+", " or later ")).otherwise(sentence)
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace(later, LIST_MARK, "")), r"[^\p{L}\p{N}]+", " "))
    notice = F.regexp_replace(F.regexp_replace(F.regexp_replace(words, r"\blicence", "license"), LEAD_IN, "licensed under "), POINTER, "")
    own = F.when(words.rlike(OWN_WORDS), F.regexp_replace(words, OWN_WORDS, ""))
    return own.when(words.rlike(r" (?:under|by) |^(?:spdx )?licen[cs]e "), notice).otherwise(words)


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sentences: dict[str, str | list[str]] = SENTENCES,
    rules: list[tuple[str, list[str]]] = RULES,
) -> DataFrame:
    """One row per licence and place: doc_id, license, sentence (its number in the text), sentences.

    A rule matches where its sentences follow each other; sentences without identifier may stand
    between them. A null or empty text, and one that matches no rule, gives no row. Repeated rows
    give one result; different texts under one id, or without id, are scanned apart. Other columns are
    ignored. An empty table gives an empty result.

    Only sentences with an identifier leave the scan, so the shuffle holds licence notices alone.
    ``sentences`` and ``rules`` are the fixed tables above or a user's own, broadcast with the plan.
    """
    spark = docs.sparkSession
    wordings = [(text, name) for name, texts in sentences.items() for text in ([texts] if isinstance(texts, str) else texts)]
    known = spark.createDataFrame(wordings, "words string, name string").select(normalised(F.col("words")).alias("words"), "name").distinct()
    longest = max(len(text) for text, _ in wordings) * 2
    cut = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.posexplode(F.split(uncommented(F.col(text_col)), SENTENCE_END)).alias("at", "whole")
    )
    # Part 0 is the whole sentence.
    parts = F.when(F.col("whole").rlike(PART_END), F.concat(F.array("whole"), F.split("whole", PART_END))).otherwise(F.array("whole"))
    pieces = cut.select("doc_id", "text_key", "at", F.posexplode(parts).alias("part", "raw"))
    # No known sentence is that long, whatever marks and spaces it had.
    found = pieces.where(F.char_length("raw") <= longest).select("doc_id", "text_key", "at", "part", normalised(F.col("raw")).alias("words"))
    named = found.join(F.broadcast(known), "words").select("doc_id", "text_key", F.struct("at", "part", "name").alias("s"))
    order = named.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("s")).alias("s"))
    # A sentence known as a whole is not also read in parts.
    whole = F.transform(F.filter("s", lambda x: x["part"] == 0), lambda x: x["at"])
    order = order.withColumn("whole", whole).withColumn("s", F.filter("s", lambda x: (x["part"] == 0) | ~F.array_contains("whole", x["at"])))

    table = F.array(
        *[
            F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, ids)).alias("ids"))
            for name, ids in sorted(rules, key=lambda r: -len(r[1]))
        ]
    )

    def best(i: Column) -> Column:
        """The longest rule whose sentences are the known ones from place i on."""
        names = lambda n: F.transform(F.slice(F.col("s"), i + 1, n), lambda x: x["name"])
        rule = F.get(F.filter(table, lambda r: r["ids"] == names(F.size(r["ids"]))), F.lit(0))
        return F.struct(i.alias("i"), rule.alias("rule"))

    starts = F.filter(F.transform(F.sequence(F.lit(0), F.size("s") - 1), best), lambda m: m["rule"].isNotNull())
    # A match inside an earlier, longer one belongs to it.
    matched = order.withColumn("m", starts).withColumn(
        "m",
        F.filter("m", lambda a: ~F.exists("m", lambda b: (b["i"] < a["i"]) & (b["i"] + F.size(b["rule"]["ids"]) > a["i"]))),
    )
    return matched.select("doc_id", "s", F.explode("m").alias("m")).select(
        "doc_id",
        F.col("m.rule.license").alias("license"),
        F.get(F.col("s"), F.col("m.i"))["at"].alias("sentence"),
        F.col("m.rule.ids").alias("sentences"),
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices and texts in every document."""
    return scan_licenses(spark.read.parquet(f"{base_dir}/documents.parquet"))
