"""License statements in documents, found by patience alignment with templates.

Words that occur once in both a passage and a template anchor them. The longest
rising sequence of anchors is kept, and the gaps between its members are aligned
the same way. The share of the template's words that find a partner is its
coverage. Names and versions, which tell licenses apart, must all find one.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexgap.llm.tokens import slices

WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
MIN_COVERAGE = 0.8
# Words that tell licenses apart. Versions and kinds do so in short notices only; elsewhere they are common words.
NAMES = frozenset("affero apache artistic boost bsd cc0 eclipse gnu isc lesser mit mozilla".split())
KINDS = frozenset("1 1.1 2 2.1 3 4 2-clause 3-clause 4-clause cc by by-sa by-nc by-nd by-nc-sa by-nc-nd".split())
SHORT_WORDS, NOTICE_WORDS, TITLE_WORDS = 15, 100, 12

# Notices by which texts and programs name their license, as the licenses word them.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 notice": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "LGPL-2.1": "licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-2.0": "licensed under the GNU Library General Public License, version 2",
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0",
    "MPL-1.1": "Licensed under the Mozilla Public License, Version 1.1",
    "GPL notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation"
    ),
    "LGPL notice": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation"
    ),
    "AGPL notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
        "as published by the Free Software Foundation"
    ),
    "MPL-2.0 notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "MIT": "Released under the MIT License",
    "BSD": "Released under the BSD License",
    "BSD-2-Clause": "Released under the BSD 2-Clause License",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "ISC": "Released under the ISC License",
    "CC0-1.0": "Released under CC0 1.0",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "BSD conditions": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    ),
    **{f"CC-{kind}-{v}": f"Licensed under CC {kind} {v}" for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for v in ("2.0", "3.0", "4.0")},
    **{f"{file.name.removesuffix('.txt')} text": file.read_text("utf-8") for file in files("hexgap.llm").joinpath("license_texts").iterdir()},
}


def words_of(text: str) -> list[str]:
    """Words of ``text`` in lower case; version 2.0 is version 2."""
    return [w[:-2] if w[-2:] == ".0" else w for w in WORD.findall(text.lower())]


def rising(values: list[int]) -> list[int]:
    """Indices of a longest rising subsequence of ``values``."""
    tops: list[int] = []
    ends: list[int] = []
    before = []
    for i, value in enumerate(values):
        at = bisect_left(tops, value)
        before.append(ends[at - 1] if at else -1)
        tops[at : at + 1] = [value]
        ends[at : at + 1] = [i]
    found, i = [], ends[-1] if ends else -1
    while i >= 0:
        found.append(i)
        i = before[i]
    return found[::-1]


def patience(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Positions of equal words in ``a`` and ``b``, rising in both."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    pairs = [(i, i) for i in range(head)]
    inner_a, inner_b = a[head : len(a) - tail], b[head : len(b) - tail]
    once_a, once_b = ({w for w, n in Counter(x).items() if n == 1} for x in (inner_a, inner_b))
    where = {w: i for i, w in enumerate(inner_a) if w in once_a}
    anchors = [(where[w], j) for j, w in enumerate(inner_b) if w in once_b and w in where]
    anchors = [anchors[i] for i in rising([i for i, _ in anchors])]
    if anchors:
        i0 = j0 = 0
        for i, j in [*anchors, (len(inner_a), len(inner_b))]:
            pairs += [(head + i0 + x, head + j0 + y) for x, y in patience(inner_a[i0:i], inner_b[j0:j])]
            if i < len(inner_a):
                pairs.append((head + i, head + j))
            i0, j0 = i + 1, j + 1
    return pairs + [(len(a) - k, len(b) - k) for k in range(tail, 0, -1)]


def same_name(words: list[str], template: list[str], pairs: list[tuple[int, int]]) -> bool:
    """Whether all words that tell licenses apart are paired, in the stretch and in the template; in a full text, those of its title."""
    telling = NAMES | KINDS if len(template) <= SHORT_WORDS else NAMES
    (first, _), (last, _) = pairs[0], pairs[-1]
    size = TITLE_WORDS if len(template) > NOTICE_WORDS else len(words)
    here, there = ({p[side] for p in pairs} for side in (0, 1))
    return all(i in here or words[i] not in telling for i in range(first, min(last + 1, first + size))) and all(
        j in there or w not in telling for j, w in enumerate(template[:size])
    )


def find_license(words: list[str], template: list[str], least: float) -> Iterator[tuple[int, int, float]]:
    """Start, end and coverage of each stretch of ``words`` that covers the share ``least`` of ``template``.

    Only stretches that hold enough of the template's words are aligned; coverage
    cannot be higher than their number, so none is missed.
    """
    known, length = set(template), len(template) + max(2, len(template) // 4)
    at = [i for i, w in enumerate(words) if w in known]
    need, done = max(1, math.ceil(least * len(template))), 0
    for first, last in zip(at, at[need - 1 :]):
        if first >= done and last - first < length:
            near = words[first : first + length]
            pairs = patience(near, template)
            if len(pairs) < need and len(template) > NOTICE_WORDS:
                done = first + need - len(pairs)  # each further word adds one pair at most
            elif len(pairs) >= need and same_name(near, template, pairs):
                done = first + pairs[-1][0] + 1
                yield first + pairs[0][0], done, len(pairs) / len(template)


def find_licenses(text: str, templates: Mapping[str, list[str]], least: float) -> list[tuple[str, int, int, float]]:
    """Name, word positions and coverage of every license statement in ``text``, the best of those that overlap."""
    words = words_of(text)
    present, found = set(words), []
    for name, template in templates.items():
        if template and len(words) >= least * len(template) and sum(w in present for w in template) >= least * len(template):
            found += [(name, *f) for f in find_license(words, template, least)]
    kept: list[tuple[str, int, int, float]] = []
    for f in sorted(found, key=lambda f: (-f[3], f[1] - f[2], f[1], f[0])):
        if all(f[2] <= k[1] or f[1] >= k[2] for k in kept):
            kept.append(f)
    return sorted(kept, key=lambda f: f[1])


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, least: float = MIN_COVERAGE) -> DataFrame:
    """License statements in every whole text.

    Returns one row for each: ``doc_id``, ``license``, word positions ``start`` and
    ``end``, and ``coverage`` of the template, at least ``least``. Case and punctuation
    don't count. Documents without a statement, and null or empty texts, give no
    rows; repeated rows give theirs each time. Other columns are ignored.
    """
    split = {name: words_of(text) for name, text in templates.items()}
    names = ["doc_id", "license", "start", "end", "coverage"]
    types = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(doc_id, *f) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True) for f in find_licenses(text, split, least)]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL")
    return texts.mapInArrow(run, "doc_id long, license string, start int, end int, coverage double")
