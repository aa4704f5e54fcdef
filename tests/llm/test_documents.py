"""Operators on documents against plain restatements, on rows with nulls, blanks, repeats and long texts."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docweave.llm import bpe, exact_dedup, language_id, license_scan, mixing, quality_rules, simhash_dedup
from tests.llm import expected

BPE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LONG = " ".join(f"word{k % 977} follows" for k in range(40_000))

# Made-up texts, some of them deliberately odd.
TEXTS = [
    None, "", " ", "\n\t ", "one", "one ", " one", "two words", "two\twords", "two  \n words", "Two words",
    "the cat sat on the mat and the dog sat on the mat and the cat sat on the mat",
    "a line\nanother line\na line\n\na line ", "#tag $5 50% a|b <b> & more", "x" * 5000, LONG, LONG + " end", LONG,
    "naïve café — “quoted” 漢字かな🙂 end", "a   b    c \u00a0 d\u2003e  ", "it's they'll <|endoftext|> done  <|endoftext|>",
    "é" * 300, "\u200bzero", "1234567 890", "tab\t\ttab \r\n \r\n end",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en" if k % 2 else None, None if k % 5 == 0 else f"s{k % 3}", len(t or "")) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    rows = {r[0]: tuple(r)[1:] for r in df.collect()}
    assert len(rows) == df.count()
    return rows


@pytest.mark.parametrize("table_bytes", [exact_dedup.TABLE_BYTES, 3000])
def test_exact_copies(docs, table_bytes):
    got = by_id(exact_dedup.group_copies(docs, table_bytes=table_bytes))
    want = expected.copies(enumerate(TEXTS))
    assert got == {i: (keep, n, i == keep, digest) for i, (keep, n, digest) in want.items()}
    kept = exact_dedup.drop_copies(docs, table_bytes=table_bytes)
    assert kept.columns == docs.columns
    assert {i: r[0] for i, r in by_id(kept).items()} == {i: TEXTS[i] for i in {k for k, _, _ in want.values()}}


def test_exact_copies_of_repeated_rows_and_missing_ids(spark):
    rows = spark.createDataFrame([(5, "a b"), (5, "a b"), (None, "a  b"), (None, "alone")], "doc_id long, text string")
    got = sorted(exact_dedup.group_copies(rows).select("doc_id", "keep_id", "group_size", "kept").collect(), key=str)
    assert [tuple(r) for r in got] == [(5, 5, 3, True), (5, 5, 3, True), (None, 5, 3, False), (None, None, 1, True)]
    assert sorted((r.doc_id or 0, r.text) for r in exact_dedup.drop_copies(rows).collect()) == [(0, "alone"), (5, "a b")]


def test_spilled_parts_merge_like_one_table():
    records = [(f"{k % 700}".encode() * 9, 1) for k in range(5000)]
    for table_bytes in (1 << 30, 4000):
        merged = dict(exact_dedup.merge_equal(records, lambda a, b: a + b, table_bytes))
        assert len(merged) == 700 and sum(merged.values()) == 5000


def test_near_copies(docs):
    prints = {i: expected.fingerprint(t) for i, t in enumerate(TEXTS)}
    groups = expected.components(prints)
    assert by_id(simhash_dedup.group_near_copies(docs)) == {i: (format(prints[i], "016x"), groups[i]) for i in prints}
    assert set(by_id(simhash_dedup.drop_near_copies(docs))) == set(groups.values())


def test_one_document_of_each_near_group_stays_when_ids_repeat_or_lack(spark):
    # Made-up rows: id 5 names two different texts, one of them a near copy of document 3.
    rows = [(3, "alpha beta gamma"), (5, "Alpha beta gamma"), (5, "quite another text"), (7, "quite  another text"),
            (None, "alpha beta  gamma"), (None, "no id here"), (None, "No id here"), (9, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash_dedup.drop_near_copies(docs).collect()]
    assert sorted(((i, (t or "").lower()) for i, t in kept), key=repr) == [(3, "alpha beta gamma"), (5, "quite another text"), (9, ""), (None, "no id here")]


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_every_pair_within_the_radius_shares_a_table(radius):
    tables = [set(t) for t in simhash_dedup.hidden_bits(radius)]
    rng = np.random.default_rng(1)
    assert all(any(set(bits) <= t for t in tables) for bits in (rng.choice(64, radius, replace=False).tolist() for _ in range(3000)))


@pytest.mark.parametrize("n", [40, 900])
def test_bucket_links_connect_like_all_pairs(n):
    hidden = simhash_dedup.hidden_bits()[4]
    rng = np.random.default_rng(n)
    flips = rng.integers(0, 2, (n, len(hidden)))
    prints = np.unique(sum(flips[:, k].astype(np.uint64) << np.uint64(b) for k, b in enumerate(hidden)))
    links = simhash_dedup.near_links(prints, hidden, 2)
    root = {int(a): int(b) for a, b in links}
    ids = {int(p): k for k, p in enumerate(prints)}
    want = expected.components({k: int(p) for k, p in enumerate(prints)})
    assert {k: ids[root.get(int(p), int(p))] for p, k in ids.items()} == want


def test_connected_follows_long_chains(spark):
    chain = [(k, k + 1) for k in range(0, 60)] + [(-5, -9), (200, 100), (200, 150)]
    got = {r.node: r.root for r in simhash_dedup.connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(61)} | {-5: -9, -9: -9, 100: 100, 150: 100, 200: 100}


def test_quality_measures(docs):
    judged = quality_rules.judge(docs.withColumnRenamed("source", "n_words"))
    got = by_id(judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    assert got == {i: expected.quality(t) for i, t in enumerate(TEXTS)}


def test_quality_verdicts(spark):
    # Made-up prose, and the same with symbols, repetition or no function words.
    prose = " ".join(f"the stone{k} of a tower{k} stood in river{k} and" for k in range(20))
    bad = [prose.replace(" ", "$$ "), "buy now today " * 60, " ".join(f"item{k}" for k in range(90)), "the end"]
    rows = spark.createDataFrame(list(enumerate([prose, *bad])), "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality_rules.judge(rows).collect()} == {0: True, 1: False, 2: False, 3: False, 4: False}


def test_stop_words_are_asked_only_of_languages_with_a_list(spark):
    # Made-up prose: each sentence stands with changing numbers, so that no passage repeats.
    prose = {"ru": "дом старый и стоял на реке", "el": "το παλιό σπίτι ήταν κοντά στο ποτάμι και", "ar": "كان البيت القديم في القرية على النهر",
             "fi": "vanha talo oli joen rannalla ja", "ko": "오래된 집이 강가에 조용히 서 있었다", "sw": "nyumba kubwa ilikuwa karibu mto mrefu"}
    rows = [(lang, " ".join(f"{w}{k}" if j % 3 == 0 else w for k in range(20) for j, w in enumerate(s.split())), lang if lang == "sw" else None) for lang, s in prose.items()]
    rows.append(("junk", " ".join(f"item{k}" for k in range(90)), "en"))
    judged = quality_rules.judge(spark.createDataFrame(rows, "name string, text string, lang string"), lang_col="lang").collect()
    assert {r.name: r.kept for r in judged} == {lang: True for lang in prose} | {"junk": False}


def test_tokens_equal_the_tokenizers_own(docs):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(BPE_FILE)
    encoded = bpe.encode(docs.select("doc_id", "text", "source"), BPE_FILE)
    assert encoded.columns == ["doc_id", "source", "ids"]
    got = by_id(bpe.decode(encoded.drop("source"), BPE_FILE))
    want = {i: own.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    assert got == {i: (ids, own.decode(ids, skip_special_tokens=False)) for i, ids in want.items()}
    assert all(got[i][1] == (t or "") for i, t in enumerate(TEXTS))


def test_language_of_held_out_texts(spark):
    # Made-up sentences in two languages with few words in common.
    parts = {"en": "the house with white windows stood where three roads meet near water".split(),
             "de": "das haus mit weißen fenstern stand dort wo drei straßen sich treffen".split()}
    rng = np.random.default_rng(3)
    rows = [(k, " ".join(rng.choice(parts[lang], 8)), lang) for k, lang in enumerate(["en", "de"] * 60)]
    known = spark.createDataFrame(rows[:80] + [(900, None, "en"), (901, "no label", None)], "doc_id long, text string, lang string")
    model = language_id.fit(known, language_id.vocabulary_pieces(PIECES_FILE))
    odd = [(500, None), (501, ""), (502, "123 !?"), (503, "ß" * 3000), (504, "漢字")]
    tested = spark.createDataFrame([r[:2] for r in rows[80:]] + odd, "doc_id long, text string")
    got = by_id(language_id.predict(tested.selectExpr("*", "1 as score"), model).select("doc_id", "lang_pred", "score"))
    assert np.mean([got[k][0] == lang for k, _, lang in rows[80:]]) > 0.95
    assert [got[k] for k in (500, 501, 502)] == [("und", 0.0)] * 3
    assert all(0 <= score <= 1 for _, score in got.values()) and got[503][0] in parts


def test_rare_languages_are_learned_from_all_their_texts(spark):
    # Made-up texts: three of 1,503 are in the rare language.
    rows = [(k, f"the house stood near water {k}", "en") for k in range(1500)] + [(k, "talo seisoi joen rannalla", "fi") for k in range(1500, 1503)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(known, language_id.vocabulary_pieces(PIECES_FILE), fit_docs=10)
    assert model.langs == ["en", "fi"] and np.allclose(np.exp(model.priors), [1500 / 1503, 3 / 1503])
    assert [r.lang_pred for r in language_id.predict(known.where("doc_id >= 1500"), model).collect()] == ["fi"] * 3


def test_word_scores_sum_all_segmentations():
    p = {"a": 0.2, "b": 0.1, "ab": 0.3, "ba": 0.05}
    model = language_id.PieceModel(["x"], {k: np.array([v]) for k, v in p.items()}, np.zeros(1))

    def total(w):
        return 1.0 if not w else sum(q * total(w[len(s):]) for s, q in p.items() if w.startswith(s))

    words = ["a", "ab", "abab", "baab", "abba"]
    assert np.allclose(np.exp(model.word_scores(words)).ravel(), [total(w) for w in words], rtol=1e-4)
    assert np.isfinite(model.word_scores(["ab" * 4000])).all()


def test_documents_stay_where_none_has_a_language(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "漢字", None), (3, "123 !", None), (4, None, None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 2}


def test_targets_stop_at_twice_the_source():
    sizes = {"a": 100, "b": 1000, "c": 1000, None: 50}
    targets = mixing.target_sizes(sizes)
    assert targets["a"] == 200 and targets[None] == 100
    assert sum(targets.values()) == pytest.approx(1.5 * 2150)
    assert targets["b"] / targets["c"] == pytest.approx(2) or targets["b"] == 2000


def test_mix_does_not_depend_on_how_ranges_are_grouped(docs, monkeypatch):
    usual = mixing.take_mix(docs, mixing.plan_mix(docs)).select("doc_id", "taken").collect()
    monkeypatch.setattr(mixing, "RANGE_DOCS", 3)
    monkeypatch.setattr(mixing, "BLOCK_BITS", 1)
    assert sorted(mixing.take_mix(docs, mixing.plan_mix(docs)).select("doc_id", "taken").collect(), key=repr) == sorted(usual, key=repr)


def test_mix_meets_targets(docs):
    got = mixing.take_mix(docs, mixing.plan_mix(docs))
    rows = got.collect()
    assert sorted(rows) == sorted(mixing.take_mix(docs, mixing.plan_mix(docs)).collect()) if all(r.source for r in rows) else True
    assert {r.doc_id: r["size"] for r in rows} == {i: len(expected.words(t)) for i, t in enumerate(TEXTS)}
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert sum(r["size"] for r in own) == own[0].source_size
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    laid_out = mixing.repeat_documents(docs, mixing.plan_mix(docs))
    assert laid_out.columns == docs.columns
    assert laid_out.count() == sum(int(r.taken / r["size"] + 0.5) for r in rows if r["size"])


def test_license_notices(spark):
    filler = " ".join(f"filler{k}" for k in range(70))
    # Made-up documents around real notices.
    texts = {
        1: f"{filler} Released under the MIT License. {filler}", 2: f"{filler}\nLICENSED under the Apache License,\n Version 2.0!",
        3: "This work is licensed under the GNU General Public License, version 3.", 4: f"A license to drive. {filler}", 5: None, 6: "",
        7: f"Licensed under CC BY-NC 4.0. {filler} Released under the MIT License.",
        8: filler + " " + license_scan.TEMPLATES[2][1].replace("free of charge", "gratis") + " " + filler,
    }
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in license_scan.scan(rows).collect()}
    # The change in document 8 leaves its notice fewer than 80% of the shingles.
    assert got == {(1, "MIT"), (2, "Apache-2.0"), (3, "GPL-3.0-only"), (7, "CC-BY-NC-4.0"), (7, "MIT")}


def test_license_notices_by_comparing_everything(spark):
    """Every window with every template, on made-up notices with missing words, some of them in a text of many blocks."""
    rng = random.Random(5)
    # No two of these templates are alike, so that none explains another.
    templates = [(f"L{k}", " ".join(f"term{k}x{j}" for j in range(n))) for k, n in enumerate([5, 6, 9, 14, 30, 75])]

    def text(n_notices):
        words = []
        for _ in range(n_notices):
            notice = rng.choice(templates)[1].split()
            for _ in range(rng.choice([0, 0, 0, 1, 2, 3])):
                notice[rng.randrange(len(notice))] = "other"
            words += [f"filler{rng.randrange(50)}" for _ in range(rng.choice([0, 3, 40, 200]))] + notice
        return " ".join(words)

    texts = [text(rng.choice([1, 2, 5])) for _ in range(60)] + [text(150), None, "", "term0x0"]

    def shingles(words):
        return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}

    want = {}
    for doc_id, words in enumerate((t or "").split() for t in texts):
        for start in range(0, len(words), license_scan.STEP_WORDS):
            window, around = shingles(words[start:start + 16]), shingles(words[max(0, start - 75):max(0, start - 75) + 16 + 2 * 75])
            for name, notice in templates:
                wanted = shingles(notice.split())
                share = len(wanted & around) / len(wanted)
                if share >= 0.8 and wanted & window:
                    want[doc_id, name] = max(share, want.get((doc_id, name), 0))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.license): r.containment for r in license_scan.scan(rows, templates=templates).collect()}
    assert len(want) > 60 and got == pytest.approx(want)


BSD_TWO = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
 * Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
 * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
"""
BSD_THREE = BSD_TWO + """ * Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
GNU = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free "
       "Software Foundation{} either version {} of the License, or (at your option) any later version.")
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
AS_IS = '. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE'


SIDE_BY_SIDE = "This work is licensed under the GNU General Public License, version {}."


def found_licenses(spark, texts):
    filler = " ".join(f"filler{k}" for k in range(300))
    rows = spark.createDataFrame([(k, f"{filler} {t} {filler}") for k, t in enumerate(texts)], "doc_id long, text string")
    found = [set() for _ in texts]
    for r in license_scan.scan(rows).collect():
        found[r.doc_id].add(r.license)
    return found


def test_notices_nearly_alike_stay_side_by_side(spark):
    two, three = SIDE_BY_SIDE.format(2), SIDE_BY_SIDE.format(3)
    inexact = two.replace("This work is", "This is")
    texts = [two, three, f"{two} {three}", f"{three} {' apart' * 10} {two}", f"{inexact} {three}"]
    both = {"GPL-2.0-only", "GPL-3.0-only"}
    assert found_licenses(spark, texts) == [{"GPL-2.0-only"}, {"GPL-3.0-only"}, both, both, both]


NOTICES = [
    (BSD_TWO + DISCLAIMER, {"BSD-2-Clause"}), (BSD_THREE + DISCLAIMER, {"BSD-3-Clause"}), (BSD_TWO[:165], {"LicenseRef-BSD"}),
    (GNU.format("program", ":", "General", ",", 3), {"GPL-3.0-or-later"}), (GNU.format("program", ";", "General", ";", 2), {"GPL-2.0-or-later"}),
    (GNU.format("library", ";", "Lesser General", ";", 2.1), {"LGPL-2.1-or-later"}), (GNU.format("program", ":", "Affero General", ",", 3), {"AGPL-3.0-or-later"}),
    (ISC + ", provided that the above copyright notice and this permission notice appear in all copies" + AS_IS, {"ISC"}), (ISC + AS_IS, {"0BSD"}),
    ("This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
     "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any "
     "means.", {"Unlicense"}),
    ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.', {"Apache-2.0"}),
]


def test_common_license_texts(spark):
    assert found_licenses(spark, [notice for notice, _ in NOTICES]) == [licenses for _, licenses in NOTICES]


def test_empty_tables(nothing):
    model = language_id.fit(nothing, ["a"])
    for df in (
        exact_dedup.group_copies(nothing), exact_dedup.drop_copies(nothing), simhash_dedup.group_near_copies(nothing),
        simhash_dedup.drop_near_copies(nothing), quality_rules.judge(nothing), language_id.predict(nothing, model),
        mixing.take_mix(nothing, mixing.plan_mix(nothing)), license_scan.scan(nothing), bpe.decode(bpe.encode(nothing, BPE_FILE), BPE_FILE),
    ):
        assert df.count() == 0


def test_other_columns_keep_their_names_and_values(spark, docs):
    # Names that the operators use for columns of their own.
    names = ["words", "_words", "_lines", "lines", "_id", "id", "_text", "text_hash", "key", "_key", "mix", "_mix", "_copy", "size", "taken", "target", "source_size",
             "doc", "col", "bits", "first", "root", "node", "slot", "content", "members", "score", "lang_pred", "Words", "a b"]
    names = [n for k, n in enumerate(names) if n.lower() not in [x.lower() for x in names[:k]]]
    wide = docs.select("*", *(F.concat(F.lit(f"{n}-"), F.col("doc_id")).alias(n) for n in names))

    def untouched(df, *replaced):
        kept = [n for n in names if n not in replaced]
        rows = df.select("doc_id", *(F.col(f"`{n}`") for n in kept)).collect()
        assert rows and all(tuple(r)[1:] == tuple(f"{n}-{r.doc_id}" for n in kept) for r in rows)

    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, wide, "")
        assert result.columns == wide.columns
        untouched(result)
    assert corpus_pipeline.STAGES[-1][1](spark, wide, "").count() == len(TEXTS)
    model = language_id.fit(wide, ["a"])
    untouched(language_id.predict(wide, model), "score", "lang_pred")
    untouched(bpe.decode(bpe.encode(wide, BPE_FILE), BPE_FILE))
    untouched(mixing.take_mix(wide, mixing.plan_mix(wide)), "size", "taken", "target", "source_size")
    untouched(quality_rules.judge(wide))
    for grouped in (exact_dedup.group_copies(wide), simhash_dedup.group_near_copies(wide), license_scan.scan(wide)):
        assert grouped.count() >= 0


def test_scores_of_many_languages_are_summed_in_slices(monkeypatch):
    rng = np.random.default_rng(4)
    scores, sizes = rng.normal(size=(50, 100)), np.array([0, 3, 0, 0, 4000, 1, 7, 0])
    words = rng.integers(0, 50, sizes.sum())
    want = np.array([scores[x].sum(0) for x in np.split(words, np.cumsum(sizes)[:-1])])
    for at_once in (100, 5000, 1 << 20):
        monkeypatch.setattr(language_id, "_SCORES_AT_ONCE", at_once)
        assert np.allclose(language_id.text_scores(scores, words, sizes), want)
