"""Licence notices in texts, found by patience alignment with known wordings.

Three consecutive words of a notice mark where to look.  There the text and
the notice are anchored on words that occur once in both, in the longest order
they share, and the gaps between anchors are aligned the same way.  The share
of the notice's words that find their place is its coverage.  Words that tell a
licence from its relatives must all find their place, whatever the coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.textscan import alphabet, rolling, scan, slices, window_starts

#: Words are runs of ASCII letters and digits, or of other characters, whatever their case.
LETTERS = alphabet(bytes(c for c in range(128) if not chr(c).isalnum()), fold_case=True)
SEED_WORDS = 3

#: Names and clauses that one licence has and a relative lacks.  A notice and its place in a text have the same ones.
TELLING = "lesser affero nc noncommercial sa sharealike nd noderivatives noderivs endorse"
#: The Lesser licence's first name.  Headers also call the work itself a library.
OLD_NAME = "library general"
#: Version numbers in a notice must be in its place in the text, which may hold others.
VERSIONS = "0 1 2 3 4 5"

_CLAUSES = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."


def _gnu(name: str, version: str, opening: str) -> list[str]:
    """The short notice, the standard header, its form without later versions, and how the full text begins."""
    return [
        f"This work is licensed under the GNU {name} Public License, version {version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License version {version} as published by the Free Software Foundation.",
        f"GNU {name} Public License Version {version}, {opening} Free Software Foundation, Inc.",
    ]


def _creative_commons() -> dict[str, list[str]]:
    names = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    found = {}
    for kind in ("BY-NC", "BY", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version, scope in {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}.items():
            name = "-".join(names[part] for part in kind.split("-"))
            found[f"CC-{kind}-{version}"] = [
                f"Licensed under CC {kind} {version}.",
                f"This work is licensed under a Creative Commons {name} {version} {scope} License.",
                f"Creative Commons {name} {version} {scope} Public License" if version == "4.0" else f"Creative Commons Legal Code {name} {version} {scope}",
            ]
    return found


#: Wordings by licence: the usual short notices, the standard headers, and the texts or how long ones begin.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-3.0": _gnu("General", "3", "29 June 2007 Copyright (C) 2007"),
    "GPL-2.0": _gnu("General", "2", "June 1991 Copyright (C) 1989, 1991"),
    "LGPL-3.0": _gnu("Lesser General", "3", "29 June 2007 Copyright (C) 2007"),
    "LGPL-2.1": _gnu("Lesser General", "2.1", "February 1999 Copyright (C) 1991, 1999"),
    "LGPL-2.0": _gnu("Library General", "2", "June 1991 Copyright (C) 1991"),
    "AGPL-3.0": _gnu("Affero General", "3", "19 November 2007 Copyright (C) 2007"),
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    **_creative_commons(),
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "Creative Commons Legal Code CC0 1.0 Universal",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
    ],
    "BSD-3-Clause": [
        f"{_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "BSD-2-Clause": [_CLAUSES],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Proprietary": ["All rights reserved."],
}


class Finding(NamedTuple):
    licence: str
    notice: int
    start: int
    end: int
    coverage: float


def longest_rising(values: list[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence, by patience sorting."""
    tops, at, back = [], [], []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        back.append(at[pile - 1] if pile else -1)
        tops[pile : pile + 1], at[pile : pile + 1] = [value], [i]
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(i)
        i = back[i]
    return out[::-1]


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions where two word sequences agree, in order, by patience alignment."""
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {word: i for i, word in enumerate(b[b0:b1], b0) if in_b[word] == 1 == in_a[word]}
        anchors = [(i, place[word]) for i, word in enumerate(a[a0:a1], a0) if word in place]
        if anchors:
            chosen = [anchors[k] for k in longest_rising([j for _, j in anchors])]
            pairs += chosen
            edges = [(a0 - 1, b0 - 1), *chosen, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


def _templates(notices: dict[str, list[str]]) -> tuple[list[tuple[str, int, list[int]]], np.ndarray, np.ndarray]:
    """Every notice's words, then the seeds of all notices in order, and the notice of each and its place there."""
    found, seeds, of = [], [], []
    for licence, wordings in notices.items():
        for k, wording in enumerate(wordings):
            words = scan(pa.array([wording]), LETTERS).hashes
            own, first = np.unique(rolling(words, SEED_WORDS), return_index=True)
            seeds.append(own)
            of.append(np.stack([np.full(len(own), len(found)), first], 1))
            found.append((licence, k, words.tolist()))
    seeds, of = np.concatenate(seeds), np.concatenate(of)
    order = np.argsort(seeds, kind="stable")
    return found, seeds[order], of[order]


@cache
def _hashes(text: str) -> tuple[int, ...]:
    return tuple(scan(pa.array([text]), LETTERS).hashes.tolist())


def _told_apart(words: list[int], notice: list[int], pairs: list[tuple[int, int]]) -> bool:
    """Whether the words that matter are in place: all of the notice's, and no other name between them in the text."""
    here, there = {i for i, _ in pairs}, {j for _, j in pairs}

    def names(sequence: list[int], i: int) -> bool:
        return sequence[i] in _hashes(TELLING) or tuple(sequence[i : i + 2]) == _hashes(OLD_NAME)

    if any(j not in there and (names(notice, j) or word in _hashes(VERSIONS)) for j, word in enumerate(notice)):
        return False
    return not any(i not in here and names(words, i) for i in range(pairs[0][0], pairs[-1][0]))


def _findings(words: list[int], seeds: list[tuple[int, int, int]], templates: list, least: float) -> list[tuple[float, int, int, int]]:
    """``(coverage, notice, first word, last word)``; of overlapping finds the one with more words in place."""
    found = []
    for which in sorted({t for _, t, _ in seeds}):
        notice, free = templates[which][2], 0  # words before `free` are taken
        size = len(notice)
        for place, _, within in (seed for seed in seeds if seed[1] == which):
            if place < free:
                continue
            begin = max(free, place - within - size // 8)
            part = words[begin : place - within + size + size // 8]
            pairs = align(part, notice)
            if len(pairs) >= least * size and _told_apart(part, notice, pairs):
                found.append((len(pairs), len(pairs) / size, which, begin + pairs[0][0], begin + pairs[-1][0]))
                free = begin + pairs[-1][0] + 1
    kept = []
    for count, coverage, which, first, last in sorted(found, key=lambda f: (-f[0], -f[1], f[3], f[2])):
        if not any(first <= k[3] and k[2] <= last for k in kept):
            kept.append((coverage, which, first, last))
    return sorted(kept, key=lambda k: k[2])


def _scanned(notices: dict[str, list[str]], least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates, seeds, of = _templates(notices)
        for batch in slices(batches, "text"):
            words = scan(batch.column("text"), LETTERS)
            met = rolling(words.hashes, SEED_WORDS)
            at = np.flatnonzero(np.isin(met, seeds) & window_starts(words.first, SEED_WORDS))
            rows, docs = [], np.searchsorted(words.first, at, "right") - 1
            offsets = np.append(0, np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column("text").cast(pa.large_binary())]))
            for doc in np.unique(docs).tolist():
                a, b = words.first[doc], words.first[doc + 1]
                own = at[docs == doc]
                low, high = np.searchsorted(seeds, met[own]), np.searchsorted(seeds, met[own], "right")
                pairs = [(int(p - a), *of[k].tolist()) for p, i, j in zip(own, low, high) for k in range(i, j)]
                for coverage, which, first, last in _findings(words.hashes[a:b].tolist(), pairs, templates, least):
                    start = len(words.data[offsets[doc] : words.starts[a + first]].tobytes().decode())
                    end = start + len(words.data[words.starts[a + first] : words.ends[a + last]].tobytes().decode())
                    rows.append((batch.column("id")[doc].as_py(), *templates[which][:2], start, end, coverage))
            if rows:
                kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["id", *Finding._fields])

    return run


def scan_licences(
    docs: DataFrame, notices: dict[str, list[str]] = NOTICES, id_column: str = "doc_id", text_column: str = "text", least: float = 0.8
) -> DataFrame:
    """One row for each notice in each text: ``(id_column, licence, notice, start, end, coverage)``.

    ``notice`` numbers the wordings of a licence; ``start`` and ``end`` are code
    points.  At least ``least`` of a wording's words must be in place.  Notices
    have three words or more.  Texts without a notice, null ones included, give
    no row; repeated rows give repeated results.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("text is not null")
    kind = "id long, licence string, notice int, start long, end long, coverage double"
    return texts.mapInArrow(_scanned(notices, least), kind).withColumnRenamed("id", id_column)
