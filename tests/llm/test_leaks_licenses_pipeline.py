import random

import corpus_pipeline
from eventhouse.llm import decontamination, license_scan


def word_maker(seed):
    rng = random.Random(seed)
    return rng, lambda: "".join(rng.choice("aeinorst") for _ in range(rng.randrange(2, 8)))


def test_common_subsequence():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(12))] for _ in "ab")
        rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                rows[i + 1][j + 1] = rows[i][j] + 1 if x == y else max(rows[i][j + 1], rows[i + 1][j])
        assert decontamination.common_subsequence(a, b) == rows[-1][-1]


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    rng, word = word_maker(9)
    items = [[word() for _ in range(rng.randrange(8, 150))] for _ in range(60)]
    rows, leaked = [], set()
    for i in range(300):
        text = [word() for _ in range(rng.randrange(400))]
        if i % 3 == 0:
            item = list(items[i % 60])
            if i % 2:  # reworded in places
                for k in range(3, len(item) - 6, 8):
                    item[k] = word()
            at = rng.randrange(len(text) + 1)
            text[at:at] = item
            leaked.add((i, i % 60))
        rows.append((i, " ".join(text), i))
    rows += [(1000, None, 0), (1001, "", 0), (1002, " ".join(items[0][:3]), 0), (0, rows[0][1], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(98, None), (99, "a b")],
                                      "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == leaked
    clean = decontamination.without_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows} - {i for i, _ in leaked}
    assert decontamination.find_benchmark_passages(docs, benchmark.where("false")).count() == 0
    assert decontamination.find_benchmark_passages(docs.where("false"), benchmark).count() == 0


def test_short_passages_are_found_among_words_of_the_benchmark(spark):
    rng, word = word_maker(5)
    vocabulary = sorted({word() for _ in range(700)})
    items = [rng.sample(vocabulary, 5 + i % 10) for i in range(200)]
    rows, leaked = [], set()
    for i in range(400):
        text = [rng.choice(vocabulary) for _ in range(100)]
        if i % 2:
            at = rng.randrange(len(text) + 1)
            text[at:at] = items[i // 2]
            leaked.add((i, i // 2))
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == leaked


def test_leaks_are_found_however_many_documents_have_them(spark):
    rng, word = word_maker(12)
    passage = [word() for _ in range(30)]
    benchmark = spark.createDataFrame([(7, " ".join(passage))], "item_id long, text string")
    for leaking, total in ((1, 1), (4, 10), (40, 100)):
        rows = []
        for i in range(total):
            text = [word() for _ in range(150)]
            if i < leaking:
                copy = list(passage)
                if i % 4 == 3:  # reworded in places
                    copy[5] = copy[15] = word()
                text[60:60] = copy
            rows.append((i, " ".join(text)))
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = decontamination.find_benchmark_passages(docs, benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(i, 7) for i in range(leaking)}


def test_license_notices(spark):
    rng, word = word_maker(4)
    prose = lambda: " ".join(word() for _ in range(200))
    rows, expected = [(0, None, 1), (1, "", 1), (2, "The apache license is long. " + prose(), 1)], set()
    for t in license_scan.TEMPLATES:
        changed = t.text.upper().replace("THE", "the ,")
        rows.append((len(rows), f"é {prose()}\n{changed} {prose()}", 1))
        expected.add((len(rows) - 1, t.license))
    docs = spark.createDataFrame(rows, "doc_id long, text string, license int")
    found = license_scan.scan(docs).collect()
    assert {(r.doc_id, r.license) for r in found} == expected
    texts = {i: t for i, t, _ in rows}
    apache = next(r for r in found if r.doc_id == 3)
    assert texts[3][apache.start : apache.end] == "LICENSED UNDER the , APACHE LICENSE, VERSION 2.0"
    assert license_scan.scan(docs.where("false")).count() == 0


def test_wrapped_and_commented_notices(spark):
    texts = ["# Licensed under the Apache\n# License, Version 2.0.", "Released under the MIT  License.",
             " * This work is licensed under the GNU General\n * Public License, version 3."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_scan.scan(docs).collect()}
    assert found == {(0, "Apache-2.0"), (1, "MIT"), (2, "GPL-3.0")}


def test_neighbouring_licenses_are_told_apart():
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as "
           "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = license_scan._BSD_GRANT
    end = " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
    for text, license in (
            (gnu.format("program", "General Public", "2"), "GPL-2.0"), (gnu.format("program", "General Public", "3"), "GPL-3.0"),
            (gnu.format("library", "Lesser General Public", "2.1"), "LGPL-2.1"), (bsd + end, "BSD-2-Clause"),
            (f"{bsd} 3. {license_scan._BSD_NAMES}{end}", "BSD-3-Clause"), ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
            ("Licensed under CC BY-NC 3.0.", "CC-BY-NC-3.0"),
            ("Licensed under the Apache License, Version 1.1.", "Apache-1.1")):
        assert set(license_scan.find_notices(text)) == {license}, text


def test_full_texts_and_spdx_lines():
    for text, licenses in (
            ("GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.",
             {"LGPL-3.0"}),
            ("Mozilla Public License Version 2.0\n=====\n\n1. Definitions", {"MPL-2.0"}),
            ("MOZILLA PUBLIC LICENSE\n Version 1.1\n\n ------\n\n1. Definitions.", {"MPL-1.1"}),
            ("Creative Commons Legal Code\n\nCC0 1.0 Universal", {"CC0-1.0"}),
            ("GNU Free Documentation License\n Version 1.3, 3 November 2008\n", {"GFDL-1.3"}),
            ("Licensed under MIT.", {"MIT"}), ("// SPDX-License-Identifier: MIT\nint x;", {"MIT"}),
            ("SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0 OR Apache-2.0)", {"GPL-2.0", "Apache-2.0"}),
            ("SPDX-License-Identifier:\nnothing named", set())):
        assert set(license_scan.find_notices(text)) == licenses, text


def test_alignment_recurses_into_gaps():
    template, text = "a b a c d e d".split(), "x a b a y c d e d".split()
    assert [(template[i], text[j]) for i, j in license_scan.align(template, text)] == [(w, w) for w in template]


def test_pipeline_runs_on_a_corpus(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = corpus_pipeline.run(spark, small_dir)
    assert kept.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert 0 < kept.count() < docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_dir).columns == docs.columns
        assert stage(spark, docs.where("false"), small_dir).count() == 0
