"""License scan: find license notices in texts by MinHash over overlapping windows.

Texts are compared as lower-case words without punctuation, in shingles of five words. A window of 16
words starts at every eighth word. Each band of a window's signature is one minimum hash; how many
of them are looked up follows from the least overlap that a notice can have with the window around it,
so that it is retrieved with a probability of at least `CERTAINTY`. Templates longer than a window are
retrieved by passages. Every template retrieved is then compared exactly, with all those nearly alike:
at least 80% of its shingles must stand in the text around the window.

Windows are only hashed where they hold an anchor word. Anchors are chosen from the templates so that
every template shingle has one, which makes the choice lossless.

Everything is a Spark expression. Null and empty texts have no notices. Rows that repeat a document id
are scanned one by one and reported together.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.shared import bind

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
WINDOW_WORDS = 16
STEP_WORDS = 8
#: Windows in a block. Texts are cut into blocks, so that a very long one takes no more memory than many short ones.
BLOCK_WINDOWS = 256
CERTAINTY = 0.999

_BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                "following conditions are met: ")
_BSD_TWO = ("1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
            "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
            "following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_ADVERTS = ("3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
                "This product includes software developed by ")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
              "derived from this software without specific prior written permission. ")
_BSD_END = "THIS SOFTWARE IS PROVIDED BY"

_MIT_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              "documentation files (the \"Software\"), to deal in the Software without restriction")
_MIT_RIGHTS = (", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
               "of the Software, and to permit persons to whom the Software is furnished to do so")
_MIT_NOTICE = (", subject to the following conditions: The above copyright notice and this permission notice shall be included in all "
               "copies or substantial portions of the Software")
_MIT_END = ". THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND"

_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_END = ". THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"


def _gnu_headers() -> list[tuple[str, str]]:
    """The notices that the GNU licenses ask for, with and without the choice of later versions."""
    rows = []
    for name, title, version, thing in [
        ("GPL-2.0", "General", "2", "program"), ("GPL-3.0", "General", "3", "program"), ("AGPL-3.0", "Affero General", "3", "program"),
        ("LGPL-2.0", "Library General", "2", "library"), ("LGPL-2.1", "Lesser General", "2.1", "library"), ("LGPL-3.0", "Lesser General", "3", "library"),
    ]:
        terms = f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {title} Public License"
        rows += [
            (f"{name}-or-later", f"{terms} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."),
            (f"{name}-only", f"{terms} as published by the Free Software Foundation, version {version} of the License."),
            (f"{name}-only", f"{terms} version {version} as published by the Free Software Foundation."),
            (f"{name}-only", f"This work is licensed under the GNU {title} Public License, version {version}."),
        ]
    return rows


def _creative_commons() -> list[tuple[str, str]]:
    rows = []
    for code, title in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
        rows += [(f"CC-{code}-4.0", f"Licensed under CC {code} 4.0."),
                 (f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {title} 4.0 International License.")]
    return rows


#: License (SPDX name) and a notice that announces it or grants its permissions. The opening that all BSD licenses
#: share has a name of its own, which counts where no whole BSD text follows.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + _MIT_RIGHTS + _MIT_NOTICE + _MIT_END),
    ("MIT-0", _MIT_GRANT + _MIT_RIGHTS + _MIT_END),
    ("ISC", _ISC_GRANT + _ISC_NOTICE + _ISC_END),
    ("0BSD", _ISC_GRANT + _ISC_END),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    *_gnu_headers(),
    ("GPL-2.0-only", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0-only", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0-only", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("LGPL-2.1-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LicenseRef-BSD", _BSD_OPENING),
    *((name, text) for name, numbered in [
        ("BSD-2-Clause", _BSD_OPENING + _BSD_TWO + _BSD_END),
        ("BSD-3-Clause", _BSD_OPENING + _BSD_TWO + "3. " + _BSD_NAMES + _BSD_END),
        ("BSD-4-Clause", _BSD_OPENING + _BSD_TWO + _BSD_ADVERTS + "4. " + _BSD_NAMES + _BSD_END),
    ] for text in (numbered, re.sub(r"\d\. ", "", numbered))),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, "
                "and transmit the Software"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
             "and redistribute it freely, subject to the following restrictions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
                  "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
                  "commercial or non-commercial, and by any means."),
    *_creative_commons(),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal"),
]


def _words(text: str) -> list[str]:
    return [w for w in re.split(r"[\W_]+", text.lower()) if w]


def _word_column(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def anchor_words(templates: list[tuple[str, str]]) -> list[str]:
    """Words such that every shingle of every template holds at least one."""
    anchors: set[str] = set()
    for _, text in templates:
        words = _words(text)
        for k in range(len(words) - SHINGLE_WORDS + 1):
            shingle = words[k:k + SHINGLE_WORDS]
            if not anchors.intersection(shingle):
                anchors.add(max(shingle, key=lambda w: (len(w), w)))
    return sorted(anchors)


def bands_for(words: int, certainty: float = CERTAINTY) -> int:
    """Bands of one hash each that retrieve a passage of so many words with the given probability."""
    shingles, window = words - SHINGLE_WORDS + 1, WINDOW_WORDS - SHINGLE_WORDS + 1
    found = math.ceil(CONTAINMENT * shingles)
    overlap = found / (window + shingles - found)
    return math.ceil(math.log(1 - certainty) / math.log(1 - overlap))


def _families(templates: list[tuple[str, str]]) -> list[int]:
    """Number templates so that those nearly alike, such as two versions of one notice, share a number."""
    cut = [{tuple(w[k:k + SHINGLE_WORDS]) for k in range(len(w) - SHINGLE_WORDS + 1)} for w in (_words(t) for _, t in templates)]
    family = list(range(len(templates)))
    for b in range(len(cut)):
        for a in range(b):
            if len(cut[a] & cut[b]) >= CONTAINMENT * min(len(cut[a]), len(cut[b])):
                family = [family[a] if f == family[b] else f for f in family]
    return family


def _shingles(words: Column) -> Column:
    def cut(ws: Column) -> Column:
        starts = F.when(F.size(ws) >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size(ws) - SHINGLE_WORDS + 1)).otherwise(F.array().cast("array<int>"))
        return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(ws, i, SHINGLE_WORDS), " ")))

    return bind(words, cut)


def _signature(words: Column, bands: int) -> Column:
    hashes = F.transform(_shingles(words), lambda s: F.xxhash64(s))
    # Hashes are salted by band, so that a value tells its band as well.
    return bind(hashes, lambda hs: F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.array_min(F.transform(hs, lambda h: F.xxhash64(h, b)))))


def _literal_rows(spark: SparkSession, values: list[tuple], fields: str) -> DataFrame:
    """A small table from one literal; a literal for each value would take seconds to build."""
    names = [field.split()[0] for field in fields.split(", ")]
    rows = F.from_json(F.lit(json.dumps([dict(zip(names, v)) for v in values])), f"array<struct<{fields}>>")
    return spark.range(1).select(F.inline(rows))


def _passages(templates: list[tuple[str, str]]) -> list[tuple[int, str]]:
    """The passages that templates are retrieved by, each with the family it leads to."""
    passages = set()
    for family, (_, text) in zip(_families(templates), templates):
        words = _words(text)
        if len(words) < SHINGLE_WORDS:
            raise ValueError(f"a license template needs {SHINGLE_WORDS} words or more: {text!r}")
        for start in range(0, max(1, len(words) - SHINGLE_WORDS + 1), STEP_WORDS + 1):
            passage = words[start:start + STEP_WORDS + 1]
            if len(passage) < SHINGLE_WORDS + 2:
                passage = words[-(STEP_WORDS + 1):]
            passages.add((family, " ".join(passage)))
    return sorted(passages)


def _known_bands(spark: SparkSession, passages: list[tuple[int, str]], bands: int) -> dict[int, list[int]]:
    """The bands of each family's passages, as many as a passage needs. Their number depends on the templates only."""
    signed = _literal_rows(spark, [(*p, bands_for(len(p[1].split()))) for p in passages], "family int, passage string, needed int")
    known: dict[int, set[int]] = {}
    for row in signed.select("family", F.slice(_signature(F.split("passage", " "), bands), F.lit(1), F.col("needed")).alias("bands")).collect():
        known.setdefault(row.family, set()).update(row.bands)
    return {family: sorted(values) for family, values in sorted(known.items())}


def _retrieved(known: dict[int, list[int]]) -> Column:
    """An array that holds one array: the families that share a band with the column `signature`, or null.

    Written as SQL text, which takes thousands of numbers at once."""
    def among(values: set[int] | list[int]) -> str:
        return f"x -> x in ({', '.join(map(str, sorted(values)))})"

    families = ", ".join(f"if(exists(hits, {among(values)}), {family}, null)" for family, values in known.items())
    hits = f"filter(signature, {among(set().union(*known.values()))})"
    return F.expr(f"transform(array({hits}), hits -> if(size(hits) > 0, array_compact(array({families})), null))")


def _notices(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """One row per family: its templates' shingles, all together and by template."""
    whole = [(family, " ".join(_words(text)), name) for family, (name, text) in zip(_families(templates), templates)]
    cut = _literal_rows(spark, whole, "family int, notice string, license string").select("family", "license", _shingles(F.split("notice", " ")).alias("wanted"))
    return cut.groupBy("family").agg(
        F.array_distinct(F.flatten(F.collect_list("wanted"))).alias("all_wanted"), F.collect_list(F.struct("license", "wanted")).alias("templates"))


def _not_explained(notices: Column) -> Column:
    """Of notices nearly alike found in one place, those whose shingles there are not all part of a better one's.

    The text of one license leaves its relatives nothing of their own. Where two stand side by side, each has
    shingles that the other lacks, and both stay; so do notices that agree with the text equally well.
    """
    def beaten(a: Column, b: Column) -> Column:
        more = F.size(b["found"]) > F.size(a["found"])
        better = (a["license"] != b["license"]) & (more | (b["containment"] > a["containment"]))
        return better & (F.size(F.array_except(a["found"], b["found"])) == 0)

    return F.filter(notices, lambda a: ~F.exists(notices, lambda b: beaten(a, b)))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per document and license found: `doc_id`, `license`, `containment` (largest share of a notice's
    shingles found in one place) and `first_word`, where the first such place starts."""
    templates = TEMPLATES if templates is None else templates
    passages, anchors = _passages(templates), anchor_words(templates)
    longest = max(len(_words(t)) for _, t in templates)
    bands = max(bands_for(len(p.split())) for _, p in passages)
    known = _known_bands(docs.sparkSession, passages, bands)
    block_words = BLOCK_WINDOWS * STEP_WORDS

    def blocks(ws: Column) -> Column:
        def cut(start: Column) -> Column:
            before = F.least(start, F.lit(longest))
            length = before + block_words + WINDOW_WORDS + longest
            return F.struct(start.alias("start"), before.alias("before"), F.slice(ws, start - before + 1, length).alias("words"))

        return F.transform(F.sequence(F.lit(0), F.size(ws), F.lit(block_words)), cut)

    def windows(ws: Column) -> Column:
        """Numbers of the block's windows that hold an anchor word."""
        own = F.slice(ws, F.col("b.before") + 1, block_words + STEP_WORDS)
        places = F.filter(F.transform(own, lambda w, i: F.when(w.isin(anchors), F.floor(i / STEP_WORDS).cast("int"))), lambda k: k.isNotNull())
        # Each place lies in two windows.
        numbers = F.array_distinct(F.flatten(F.transform(places, lambda k: F.array(k, k - 1))))
        return F.filter(numbers, lambda k: (k >= 0) & (k < BLOCK_WINDOWS))

    def contained(near: Column) -> Column:
        def compare(t: Column) -> Column:
            return bind(F.array_intersect(t["wanted"], near), lambda found: F.struct(
                t["license"].alias("license"), (F.size(found) / F.size(t["wanted"])).alias("containment"), found.alias("found")))

        return F.filter(F.transform("templates", compare), lambda n: n["containment"] >= CONTAINMENT)

    cut = docs.select(F.col(id_col).alias("doc_id"), F.explode(bind(_word_column(F.col(text_col)), blocks)).alias("b"))
    placed = cut.select("doc_id", "b", F.explode(windows(F.col("b.words"))).alias("k"))
    start = F.col("b.before") + F.col("k") * STEP_WORDS
    signed = placed.select(
        "doc_id", (F.col("b.start") + F.col("k") * STEP_WORDS).alias("first_word"),
        _signature(F.slice("b.words", start + 1, WINDOW_WORDS), bands).alias("signature"),
        F.slice("b.words", F.greatest(F.lit(0), start - longest) + 1, F.lit(WINDOW_WORDS + 2 * longest)).alias("around"))
    # Exploding keeps each step's result, so that only windows that share a band have their surroundings cut into shingles, and once.
    hit = signed.select("doc_id", "first_word", "around", F.explode(_retrieved(known)).alias("families")).where("families is not null")
    places = hit.select("doc_id", "first_word", _shingles(F.col("around")).alias("around"), "families")
    places = places.select("doc_id", "first_word", "around", F.explode("families").alias("family"))
    compared = places.join(F.broadcast(_notices(docs.sparkSession, templates)), "family")
    near = F.array_intersect("all_wanted", "around")
    best = compared.select("doc_id", "first_word", F.explode(bind(bind(near, contained), _not_explained)).alias("n"))
    return best.groupBy("doc_id", F.col("n.license").alias("license")).agg(
        F.max("n.containment").alias("containment"), F.min("first_word").cast("long").alias("first_word")
    )
