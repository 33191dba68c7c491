"""Finds licence notices in texts by patience alignment with templates.

Words that occur once in both the template and the text are anchors. The longest run of anchors in the
same order is kept, and the gaps between them are aligned the same way, where more words are unique.
The share of the template's words that end up aligned is its coverage. Licences that share most of their
words are told apart by phrases that the aligned stretch must, or must not, contain.

A text is only aligned near a template's marker, words that no copy of the notice lacks. Line breaks,
comment marks and other signs may stand between them. Spark looks for the markers in all whole texts. An SPDX line
names its licences outright, so it is read as it stands. Defined results: null and empty texts have no notices; a notice that
stands several times is reported once, where its coverage is highest; repeated rows each get their own,
equal result; other columns are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse.llm.common import map_batches, table

WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
MIN_COVERAGE = 0.8
SPDX_LINE = re.compile(r"spdx-license-identifier:[ \t]*([a-z0-9.+() \t-]+)", re.I)
SPDX_NAME = re.compile(r"(?:\b(with)\s+)?([a-z0-9][a-z0-9.+-]*)", re.I)


@dataclass(frozen=True)
class Template:
    """A notice; ``telling`` phrases must stand in a copy, and ``foreign`` ones, of its neighbours, must not."""

    license: str
    marker: str
    text: str
    telling: tuple[str, ...]
    foreign: tuple[str, ...] = ()


_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so"""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_BSD_ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
    acknowledgement: This product includes software developed by the organization."""
_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = "This software is provided by the copyright holders and contributors"


def _apache(version: str) -> list[Template]:
    telling = (f"apache license version {version}",)
    return [Template(f"Apache-{version}", "apache license", text, telling) for text in (
        f"Licensed under the Apache License, Version {version}.",
        f"""Licensed under the Apache License, Version {version} (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""")]


def _gnu(license: str, name: str, version: str) -> list[Template]:
    telling = (f"gnu {name} license".lower(), f"version {version}")
    work = "program" if license in ("GPL", "AGPL") else "library"
    return [Template(f"{license}-{version if '.' in version else version + '.0'}", "public license", text, telling)
            for text in (
        f"This work is licensed under the GNU {name} License, version {version}.",
        f"""This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
        License as published by the Free Software Foundation, either version {version} of the License, or (at your
        option) any later version.""",
        f"""This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name}
        License version {version} as published by the Free Software Foundation.""",
        f"GNU {name} License Version {version}, Copyright (C) Free Software Foundation, Inc.")]


def _mozilla(version: str) -> list[Template]:
    license = f"MPL-{version}"
    return [Template(license, "mozilla public license", text, (told,)) for text, told in (
        (f"""The contents of this file are subject to the Mozilla Public License Version {version} (the "License"); you may
         not use this file except in compliance with the License.""", f"mozilla public license version {version}"),
        (f"""This Source Code Form is subject to the terms of the Mozilla Public License, v. {version}. If a copy of the MPL
         was not distributed with this file, You can obtain one at""", f"mozilla public license v {version}"),
        (f"Mozilla Public License Version {version} 1. Definitions", f"mozilla public license version {version}"))]


def _free_documentation(version: str, published: str) -> list[Template]:
    return [Template(f"GFDL-{version}", "free documentation license", text, (f"free documentation license version {version}",))
            for text in (
        f"""Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
        Documentation License, Version {version} or any later version published by the Free Software Foundation""",
        f"GNU Free Documentation License Version {version}, {published}")]


def _creative_commons(parts: str, name: str, version: str) -> list[Template]:
    license = f"CC-{parts}-{version}"
    return [Template(license, "cc by", f"Licensed under CC {parts} {version}.", (f"cc {parts} {version}".lower(),)),
            Template(license, "creative commons", f"""This work is licensed under a Creative Commons {name} {version}
                     International License.""", (f"creative commons {name} {version}".lower(),))]


#: Public licence notices with their neighbours and other versions; markers and phrases in lower case.
TEMPLATES = (
    *_apache("2.0"), *_apache("1.1"), *_apache("1.0"),
    Template("MIT", "mit license", "Released under the MIT License.", ("mit license",)),
    Template("MIT", "mit license", "Licensed under the MIT License.", ("mit license",)),
    Template("MIT", "licensed under mit", "Licensed under MIT.", ("licensed under mit",)),
    Template("MIT", "permission is hereby granted", _MIT_GRANT + """, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""", ("subject to",)),
    Template("MIT-0", "permission is hereby granted", _MIT_GRANT + ". The software is provided as is",
             ("software is provided",), ("subject to",)),
    Template("ISC", "permission to use", """Permission to use, copy, modify, and/or distribute this software for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies.""", ("with or without fee", "provided that")),
    *_mozilla("1.0"), *_mozilla("1.1"), *_mozilla("2.0"),
    *_free_documentation("1.1", "March 2000"), *_free_documentation("1.2", "November 2002"),
    *_free_documentation("1.3", "3 November 2008"),
    Template("CC0-1.0", "cc0", "Creative Commons Legal Code CC0 1.0 Universal", ("cc0 1.0 universal",)),
    Template("CC0-1.0", "waived all copyright", """To the extent possible under law, the author has waived all copyright and
        related or neighboring rights to this work.""", ("waived all copyright",)),
    Template("BSD-2-Clause", "redistribution and use", f"{_BSD_GRANT} {_BSD_DISCLAIMER}",
             ("binary form must reproduce", "software is provided"), ("endorse or promote", "advertising materials")),
    Template("BSD-3-Clause", "redistribution and use", f"{_BSD_GRANT} 3. {_BSD_NAMES}",
             ("binary form must reproduce", "endorse or promote"), ("advertising materials",)),
    Template("BSD-4-Clause", "redistribution and use", f"{_BSD_GRANT} {_BSD_ADVERTISING} 4. {_BSD_NAMES}",
             ("advertising materials", "endorse or promote")),
    *(t for license, name, versions in (
        ("GPL", "General Public", "123"), ("AGPL", "Affero General Public", "3"), ("LGPL", "Library General Public", "2"),
        ("LGPL", "Lesser General Public", ("2.1", "3"))) for version in versions for t in _gnu(license, name, version)),
    *(t for parts, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for version in ("4.0", "3.0", "2.5", "2.0", "1.0") for t in _creative_commons(parts, name, version)),
)


def marker_pattern(marker: str) -> str:
    """Finds the marker's words in lower-case text, with any signs between them."""
    return "[^a-z0-9]+".join(re.findall("[a-z0-9]+", marker))


def _longest_rise(values: list[int]) -> list[int]:
    """Places of a longest increasing subsequence."""
    ends, tops, before = [], [], []
    for i, value in enumerate(values):
        at = bisect_left(tops, value)
        before.append(ends[at - 1] if at else -1)
        ends[at : at + 1], tops[at : at + 1] = [i], [value]
    path = []
    at = ends[-1] if ends else -1
    while at >= 0:
        path.append(at)
        at = before[at]
    return path[::-1]


def align(template: list[str], text: list[str]) -> list[tuple[int, int]]:
    """Pairs of places that patience alignment matches, in order."""
    pairs = []
    todo = [(0, len(template), 0, len(text))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and template[a] == text[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and template[a_end - 1] == text[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        once_a, once_b = Counter(template[a:a_end]), Counter(text[b:b_end])
        place = {w: i for i, w in enumerate(text[b:b_end], b) if once_b[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(template[a:a_end], a) if once_a[w] == 1 and w in place]
        anchors = [anchors[i] for i in _longest_rise([j for _, j in anchors])]
        pairs += anchors
        if anchors:
            edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False)
                     if i + 1 < k and j + 1 < m]
    return sorted(pairs)


def _has(words: list[tuple[str, int, int]], phrases: tuple[str, ...], which: Callable) -> bool:
    joined = f" {' '.join(w for w, _, _ in words)} "
    return which(f" {phrase} " in joined for phrase in phrases)


def spdx_licenses(text: str) -> dict[str, tuple[float, int, int]]:
    """Licences that SPDX lines name, also several joined by AND or OR; exceptions after WITH are none."""
    found: dict[str, tuple[float, int, int]] = {}
    for line in SPDX_LINE.finditer(text):
        for name in SPDX_NAME.finditer(line[1]):
            license = re.sub(r"(-only|-or-later|\+)$", "", name[2].rstrip(".-"), flags=re.I)
            if not name[1] and license.upper() not in ("AND", "OR", "WITH"):
                found.setdefault(license, (1.0, line.start(), line.start(1) + name.end()))
    return found


def find_notices(text: str, templates: tuple[Template, ...] = TEMPLATES) -> dict[str, tuple[float, int, int]]:
    """For each licence in ``text``: coverage, and start and end of the notice in code points."""
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text)  # keeps every character in its place
    found = spdx_licenses(text)
    for template in templates:
        words = WORD.findall(template.text.lower())
        for marker in re.finditer(marker_pattern(template.marker), lowered):
            # Room for the whole notice on both sides of the marker, with longer gaps than the template has.
            reach = 2 * len(template.text)
            begin = max(0, marker.start() - reach)
            near = [(m[0], m.start() + begin, m.end() + begin) for m in WORD.finditer(lowered[begin : marker.end() + reach])]
            at = next((i for i, w in enumerate(near) if w[2] > marker.start()), 0)
            near = near[max(0, at - len(words)) : at + len(words) + 1]
            if not _has(near, template.telling, all):
                continue
            pairs = align(words, [w for w, _, _ in near])
            if len(pairs) < MIN_COVERAGE * len(words):
                continue
            copy = near[pairs[0][1] : pairs[-1][1] + 1]
            if _has(copy, template.telling, all) and not _has(copy, template.foreign, any):
                best = (len(pairs) / len(words), near[pairs[0][1]][1], near[pairs[-1][1]][2])
                found[template.license] = max(found.get(template.license, best), best)
    return found


def scan(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """doc_id, license, coverage, start and end for each licence that a text states."""
    marked = F.lower("text").rlike("|".join(sorted({"spdx-license-identifier", *(marker_pattern(t.marker) for t in templates)})))

    def work(batch):
        rows = [(i, license, *place) for i, text in enumerate(batch.column(1).to_pylist())
                for license, place in sorted(find_notices(text, templates).items())]
        if rows:
            at, *columns = zip(*rows, strict=True)
            yield [batch.column(0).take(pa.array(at)), *columns]

    return map_batches(docs.select("doc_id", "text").where(marked),
                       "doc_id long, license string, coverage double, start long, end long", work)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents state, to sort out those that may not be trained on."""
    return scan(table(spark, tables_dir, "documents"))
