"""Licence notices in texts, found by aligning them with template notices.

A stretch of text that holds most words of a template is aligned with it:
words that occur once in both are anchors, the longest sequence of anchors in
the same order is kept, and the gaps between them are aligned in the same way.
The share of the template's words that find a partner is its coverage, so
notices with inserted, missing or changed words are still found.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from matchday.llm.common import column, map_batches
from matchday.sources import read_table

WORD = re.compile(r"\w+(?:\.\d+)*")

# One-line notices of the GNU licences; each names its kind and version.
GNU_NOTICES = tuple(
    (f"{name}-{version}", f"gnu {kind} general {written}".lower(),
     f"{opening} under the GNU {kind} General Public License, version {written}.")
    for name, kind, versions in (("GPL", "", ("2.0", "3.0")), ("LGPL", "Library", ("2.0",)),
                                 ("LGPL", "Lesser", ("2.0", "2.1", "3.0")), ("AGPL", "Affero", ("3.0",)))
    for version in versions for written in sorted({version, version.removesuffix(".0")})
    for opening in ("This work is licensed", "Licensed"))

# Short names by which notices refer to a licence.
SHORT_NAMES = (
    ("MIT", ("MIT",)), ("ISC", ("ISC",)), ("Zlib", ("Zlib",)), ("Unlicense", ("Unlicense",)),
    ("BSD-2-Clause", ("BSD-2-Clause",)), ("BSD-3-Clause", ("BSD-3-Clause",)),
    ("Apache-2.0", ("Apache-2.0", "Apache 2")), ("MPL-2.0", ("MPL-2.0", "MPLv2")),
    ("EPL-1.0", ("EPL-1.0",)), ("EPL-2.0", ("EPL-2.0",)), ("BSL-1.0", ("BSL-1.0",)), ("CC0-1.0", ("CC0-1.0",)),
    ("CC-BY-4.0", ("CC-BY-4.0",)), ("CC-BY-SA-4.0", ("CC-BY-SA-4.0",)), ("CC-BY-NC-4.0", ("CC-BY-NC-4.0",)),
    ("GPL-2.0", ("GPL-2.0", "GPLv2")), ("GPL-3.0", ("GPL-3.0", "GPLv3")),
    ("LGPL-2.1", ("LGPL-2.1", "LGPLv2.1")), ("LGPL-3.0", ("LGPL-3.0", "LGPLv3")),
    ("AGPL-3.0", ("AGPL-3.0", "AGPLv3")))

# What stands around them. All words are needed, so these count only as a whole phrase.
SHORT_FORMS = ("SPDX-License-Identifier: {}", "License: {}", "{} licensed", "Licensed under {}",
               "Licensed under the {}", "Released under {}", "Released under the {}")
SHORT_NOTICES = tuple((name, " ".join(WORD.findall(form.format(short).lower())), form.format(short))
                      for name, spellings in SHORT_NAMES for short in spellings for form in SHORT_FORMS)

# Notices by licence; the words in the middle column must be among those found.
NOTICES = (
    *GNU_NOTICES,
    ("Apache-2.0", "apache 2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not
        use this file except in compliance with the License. You may obtain a copy of the License at"""),
    ("MIT", "mit", "Released under the MIT License."),
    ("MIT", "mit", "Licensed under the MIT License."),
    ("MIT", "sublicense", """Permission is hereby granted, free of charge, to any person obtaining a copy of
        this software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
        whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software."""),
    ("ISC", "fee", """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies."""),
    ("BSD", "redistribution", """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met: Redistributions of
        source code must retain the above copyright notice, this list of conditions and the following
        disclaimer."""),
    ("GPL", "gnu redistribute", """This program is free software: you can redistribute it and/or modify it
        under the terms of the GNU General Public License as published by the Free Software
        Foundation"""),
    ("LGPL", "lesser redistribute", """This library is free software: you can redistribute it and/or modify
        it under the terms of the GNU Lesser General Public License as published by the Free Software
        Foundation"""),
    ("AGPL", "affero redistribute", """This program is free software: you can redistribute it and/or modify
        it under the terms of the GNU Affero General Public License as published by the Free Software
        Foundation"""),
    ("MPL-2.0", "mozilla", """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0."""),
    ("CC-BY-4.0", "cc by 4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "by sa 4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "by nc 4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "commons attribution",
     "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD", "bsd", "Licensed under the BSD License."),
    ("BSD", "bsd style license", """Use of this source code is governed by a BSD-style license that can be
        found in the LICENSE file."""),
    ("BSD-2-Clause", "bsd 2 clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "bsd 3 clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "isc", "Licensed under the ISC License."),
    ("EPL-2.0", "eclipse 2.0", "Licensed under the Eclipse Public License, version 2.0."),
    ("EPL-2.0", "eclipse 2.0", """This program and the accompanying materials are made available under the
        terms of the Eclipse Public License 2.0 which is available at"""),
    ("EPL-1.0", "eclipse 1.0", "Licensed under the Eclipse Public License, version 1.0."),
    ("EPL-1.0", "eclipse v1.0", """This program and the accompanying materials are made available under the
        terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available
        at"""),
    ("Unlicense", "unlicense", "Released under the Unlicense."),
    ("Unlicense", "unencumbered", """This is free and unencumbered software released into the public domain.
        Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software"""),
    ("CC0-1.0", "cc0", "Released under CC0 1.0."),
    ("CC0-1.0", "cc0", "Licensed under the CC0 1.0 Universal Public Domain Dedication."),
    ("CC0-1.0", "waived", """To the extent possible under law, the author has waived all copyright and
        related or neighboring rights to this work."""),
    ("Zlib", "zlib", "Licensed under the zlib License."),
    ("Zlib", "misrepresented", """This software is provided 'as-is', without any express or implied warranty.
        In no event will the authors be held liable for any damages arising from the use of this
        software. Permission is granted to anyone to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely, subject to the following
        restrictions: The origin of this software must not be misrepresented"""),
    ("BSL-1.0", "boost", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "machine executable", """Permission is hereby granted, free of charge, to any person or
        organization obtaining a copy of the software and accompanying documentation covered by this
        license (the "Software") to use, reproduce, display, distribute, execute, and transmit the
        Software, and to prepare derivative works of the Software, and to permit third-parties to whom
        the Software is furnished to do so, all subject to the following: The copyright notices in the
        Software and this entire statement must be included in all copies of the Software, in whole or
        in part, and all derivative works of the Software, unless such copies or derivative works are
        solely in the form of machine-executable object code generated by a source language
        processor."""),
    *SHORT_NOTICES,
)

FOUND = T.ArrayType(T.StructType([
    T.StructField("license", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("coverage", T.DoubleType())]))


@dataclass(frozen=True)
class Template:
    """A notice as words, with those that must be found."""

    license: str
    words: tuple[str, ...]
    needed: frozenset[str]
    vocabulary: frozenset[str]


@lru_cache(maxsize=8)
def templates(notices: tuple[tuple[str, str, str], ...]) -> tuple[Template, ...]:
    """Notices prepared for alignment."""
    made = []
    for name, needed, text in notices:
        words = tuple(WORD.findall(text.lower()))
        made.append(Template(name, words, frozenset(needed.split()), frozenset(words)))
    return tuple(made)


def in_order(pairs: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs that rises on both sides; ``pairs`` rises on the first."""
    ends: list[int] = []  # lowest second place that ends a run of each length
    at: list[int] = []
    before: list[int] = []
    for i, (_, place) in enumerate(pairs):
        length = bisect_left(ends, place)
        before.append(at[length - 1] if length else -1)
        ends[length:length + 1] = [place]
        at[length:length + 1] = [i]
    kept, i = [], at[-1] if at else -1
    while i >= 0:
        kept.append(pairs[i])
        i = before[i]
    return kept[::-1]


def align(ours: Sequence[str], theirs: Sequence[str]) -> list[tuple[int, int]]:
    """Places of equal words in both sequences, in order, by patience alignment."""
    matched = []
    gaps = [(0, len(ours), 0, len(theirs))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and ours[a] == theirs[b]:
            matched.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and ours[a_end - 1] == theirs[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        here, there = Counter(ours[a:a_end]), Counter(theirs[b:b_end])
        place = {w: i for i, w in enumerate(theirs[b:b_end], b) if there[w] == 1}
        anchors = in_order([(i, place[w]) for i, w in enumerate(ours[a:a_end], a)
                            if here[w] == 1 and w in place])
        for i, j in anchors:
            matched.append((i, j))
            gaps.append((a, i, b, j))
            a, b = i + 1, j + 1
        if anchors:
            gaps.append((a, a_end, b, b_end))
    return sorted(matched)


def dense_stretches(words: list[str], template: Template, coverage: float) -> Iterator[tuple[int, int]]:
    """Separate stretches of text where enough of a template's words are close together."""
    reach = len(template.words) * 3 // 2 + 4
    needed = coverage * len(template.vocabulary)
    places = [i for i, w in enumerate(words) if w in template.vocabulary]
    held: Counter = Counter()
    first, start, end = 0, 0, 0
    for place in places:
        held[words[place]] += 1
        while place - places[first] >= reach:
            held[words[places[first]]] -= 1
            if not held[words[places[first]]]:
                del held[words[places[first]]]
            first += 1
        if len(held) >= needed:
            if end and places[first] >= end:
                yield start, end
                end = 0
            start, end = (start if end else places[first]), place + 1
    if end:
        yield start, end


def copies(words: list[str], template: Template, coverage: float, start: int,
           end: int) -> Iterator[list[tuple[int, int]]]:
    """Aligned places of each copy of a template in a stretch, also of copies in a row.

    A copy is the part of the text that scores best: a template word found in
    order counts one, each word of the text costs ``1 - coverage``. So it never
    pays to fill the gaps of one copy with words of the next.
    """
    size = len(template.words)
    hits = {w: np.array([w == t for t in template.words]) for w in template.vocabulary}
    unit = 1 << 32  # scores count thousandths in the upper half, the lower half holds the start
    cost = round((1 - coverage) * 1000) * unit
    while start < end:
        row = np.full(size + 1, start, np.int64)
        best, best_start, best_end = 0, 0, 0
        for i in range(start, end):
            if best and i - best_end >= max(size // 2, 1):
                break
            hit = hits.get(words[i])
            longer = np.maximum(row - cost, i)
            if hit is not None:
                longer[1:] = np.maximum(longer[1:], np.where(
                    hit, np.maximum(row[:-1], i) + (1000 * unit - cost), 0))
                longer = np.maximum.accumulate(longer)
                score, first = divmod(int(longer[-1]), unit)
                n_found = (score + (i + 1 - first) * (cost // unit)) / 1000
                if score > best and n_found >= coverage * size - 1e-6:
                    best, best_start, best_end = score, first, i + 1
            row = longer
        if not best:
            return
        pairs = [(best_start + i, j) for i, j in align(words[best_start:best_end], template.words)]
        if told(pairs, template, coverage):
            yield pairs
            start = pairs[-1][0] + 1
        else:
            start = best_start + 1


def told(pairs: Sequence[tuple[int, int]], template: Template, coverage: float) -> bool:
    """Whether aligned places are enough of a template and hold its needed words.

    A template that needs all its words must stand in the text without others between them.
    """
    return (len(pairs) >= coverage * len(template.words)
            and template.needed <= {template.words[j] for _, j in pairs}
            and (template.needed != template.vocabulary or pairs[-1][0] - pairs[0][0] < len(template.words)))


def find_notices(text: str, known: Sequence[Template], coverage: float) -> list[tuple]:
    """Licence, start, end and coverage of the notices in a text, by start.

    Of notices that overlap, the one with most words found stays.
    """
    matches = [m.span() for m in WORD.finditer(text)]
    words = [w.lower() for w in WORD.findall(text)]
    vocabulary = set(words)
    found = []
    for template in known:
        if (not template.needed <= vocabulary
                or len(template.vocabulary & vocabulary) < coverage * len(template.vocabulary)):
            continue
        for start, end in dense_stretches(words, template, coverage):
            parts = list(copies(words, template, coverage, start, end))
            if not parts:  # its words may be scattered more widely
                pairs = [(start + i, j) for i, j in align(words[start:end], template.words)]
                parts = [pairs] if told(pairs, template, coverage) else []
            for pairs in parts:
                found.append((len(pairs), template.license, matches[pairs[0][0]][0],
                              matches[pairs[-1][0]][1], len(pairs) / len(template.words)))
    found.sort(key=lambda f: (-f[0], -f[4], f[2]))
    kept: list[tuple] = []  # by start
    for _, name, start, end, share in found:
        at = bisect_left(kept, (end,))
        if not at or kept[at - 1][1] <= start:
            insort(kept, (start, end, name, share))
    return [(name, start, end, share) for start, end, name, share in kept]


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: tuple[tuple[str, str, str], ...] = NOTICES,
                  coverage: float = 0.8) -> DataFrame:
    """Per row its id and ``licenses``: licence, start, end and coverage of each notice.

    ``notices`` lists (licence, words that must be found, text). A notice counts
    when at least the share ``coverage`` of its words aligns; one that needs all its words
    counts only as a whole phrase. Positions are code
    points, the end exclusive.

    Null and empty texts have none. Every row gives one row, repeated rows
    included; other columns are ignored.
    """
    rows = docs.select(column(id_col).alias(id_col), column(text_col).alias("text"))
    schema = T.StructType([T.StructField(id_col, rows.schema[id_col].dataType),
                           T.StructField("licenses", FOUND)])

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        known = templates(notices)
        names = FOUND.elementType.names
        for batch in batches:
            yield {id_col: batch[id_col],
                   "licenses": [[dict(zip(names, f)) for f in find_notices(text or "", known, coverage)]
                                for text in batch["text"]]}

    return map_batches(rows, run, schema)


def license_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licence notices in its text."""
    return find_licenses(read_table(spark, data_dir, "documents"))
