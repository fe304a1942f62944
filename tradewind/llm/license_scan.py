"""Licence notices in documents, found by patience alignment with known wordings.

A wording is aligned with a passage at words that occur once in both.  The longest
run of these that is in the same order in both is kept, and the gaps between them
are aligned in the same way.  The share of the wording's words that are aligned is
its coverage.  Only passages that hold enough of its words are aligned.  Case and
punctuation don't count.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tradewind.llm.storage import read_table
from tradewind.llm.wordhash import PUNCTUATION, Words, slices, words_of

MIN_COVERAGE = 0.9
#: Words of a passage for each word of the wording.
STRETCH = 1.25

#: "All rights reserved" so few words from a licence belongs to its notice.
NOTICE_WORDS = 40

_GNU = """you can redistribute it and/or modify it under the terms of the GNU {kind} General Public
License as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
#: How licences are called in a sentence or a readme.
_CALLED = (
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache 2.0 License"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-2-Clause", "2-Clause BSD License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-3-Clause", "3-Clause BSD License"),
    ("GPL-2.0", "GPLv2"), ("GPL-3.0", "GPLv3"), ("GPL-2.0", "GNU General Public License v2.0"), ("GPL-3.0", "GNU General Public License v3.0"),
    ("LGPL-2.1", "LGPLv2.1"), ("LGPL-3.0", "LGPLv3"), ("AGPL-3.0", "AGPLv3"), ("MPL-2.0", "Mozilla Public License 2.0"), ("Unlicense", "Unlicense"),
)

#: Short notices, file headers, the full texts of short licences and the titles of long ones, by licence.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("proprietary", "All rights reserved"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", _GNU.format(kind="", version="2")),
    ("GPL-3.0", _GNU.format(kind="", version="3")),
    ("LGPL-2.1", _GNU.format(kind="Lesser", version="2.1")),
    ("LGPL-3.0", _GNU.format(kind="Lesser", version="3")),
    ("AGPL-3.0", _GNU.format(kind="Affero", version="3")),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""),
    *((f"CC-{short}-4.0", f"Creative Commons {name} 4.0 International") for short, name in _CC.items()),
    *((f"CC-{short}-4.0", f"Licensed under CC {short} 4.0") for short in _CC if short != "BY-NC"),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or
non-commercial, and by any means."""),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *((name, f"under the {called}") for name, called in _CALLED),
    *((f"CC-{short}-{version}", f"CC {short} {version}") for short in _CC for version in _CC_VERSIONS),
    *((f"CC-{short}-{version}", f"Creative Commons {name} {version}") for short, name in _CC.items() for version in _CC_VERSIONS),
    *((name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(name for name, _ in _CALLED)),
    *((f"CC-{short}-{version}", f"SPDX-License-Identifier: CC-{short}-{version}") for short in _CC for version in _CC_VERSIONS),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
)


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of words aligned between ``a`` and ``b``, in order."""
    pairs, work = [], [(0, len(a), 0, len(b))]
    while work:
        i, j, k, m = work.pop()
        while i < j and k < m and a[i] == b[k]:
            pairs.append((i, k))
            i, k = i + 1, k + 1
        while i < j and k < m and a[j - 1] == b[m - 1]:
            j, m = j - 1, m - 1
            pairs.append((j, m))
        if i == j or k == m:
            continue
        once_a, once_b = Counter(a[i:j]), Counter(b[k:m])
        place = {w: x for x, w in enumerate(b[k:m], k) if once_b[w] == 1}
        anchors = longest_rise([(x, place[w]) for x, w in enumerate(a[i:j], i) if once_a[w] == 1 and w in place])
        pairs += anchors
        if anchors:
            for (x, y), (z, w) in zip([(i - 1, k - 1), *anchors], [*anchors, (j, m)]):
                work.append((x + 1, z, y + 1, w))
    return sorted(pairs)


def longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second places increase, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before = []
    for n, (_, y) in enumerate(pairs):
        pile = bisect_left(tops, y)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [y], [n]
    out, n = [], piles[-1] if piles else -1
    while n >= 0:
        out.append(pairs[n])
        n = before[n]
    return out[::-1]


def _passages(words: np.ndarray, wording: np.ndarray, least: int) -> Iterator[tuple[int, int, float]]:
    """Start, end and coverage of passages of a text that follow the wording."""
    known = np.concatenate([[0], np.cumsum(np.isin(words, wording))])
    if known[-1] < least:
        return
    width = math.ceil(len(wording) * STRETCH) + 1
    ends = np.minimum(np.arange(len(words)) + width, len(words))
    starts = np.flatnonzero((known[ends] - known[:-1] >= least) & (np.diff(known) > 0))
    target, done = wording.tolist(), 0
    for start in starts.tolist():
        if start < done:
            continue
        passage = words[start:start + width].tolist()
        pairs = align(passage, target)
        # Without the words after the passage, more of its own occur once.
        while pairs and len(pairs) < least and pairs[-1][0] + 1 < len(passage):
            passage = passage[:max(pairs[-1][0] + 1, len(passage) - max(1, len(target) // 8))]
            pairs = align(passage, target)
        if len(pairs) >= least:
            end = start + pairs[-1][0] + 1
            while len(closer := align(words[start + 1:end].tolist(), target)) >= len(pairs):
                start, pairs = start + 1, closer
            done = end
            yield start + pairs[0][0], done, len(pairs) / len(target)


def _best(found: list[tuple[int, str, float, int, int, int]]) -> Iterator[tuple[int, str, float, int, int]]:
    """Of overlapping passages of a text the one with the most aligned words, without
    the reservation of rights that belongs to a licence."""
    kept: dict[int, list[tuple[str, int, int]]] = {}
    for k, name, coverage, a, b, _ in sorted(found, key=lambda row: (row[1] == "proprietary", -row[5], -row[2])):
        near = NOTICE_WORDS if name == "proprietary" else 0
        others = kept.setdefault(k, [])
        if not any(a < end + near * (other != name) and start < b + near * (other != name) for other, start, end in others):
            others.append((name, a, b))
            yield k, name, coverage, a, b


def licences(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id, licence, coverage, first_word, end_word`` for each passage of
    ``docs(doc_id, text)`` that covers enough of a notice.  Words are runs of letters
    and digits, counted from 0.  Null and blank texts have none; repeated rows are
    reported each for itself; other columns are ignored.  Where notices overlap, the one
    with the most words in common is reported."""
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = words_of(pa.array([text for _, text in notices]), PUNCTUATION)
        wordings = [found.hashes[a:b] for a, b in zip(found.first[:-1], found.first[1:])]
        leasts = [max(1, math.ceil(len(w) * min_coverage)) for w in wordings]
        vocabulary = np.unique(found.hashes)
        for batch in slices(batches):
            words = words_of(batch.column("text"), PUNCTUATION)
            rows = []
            having = _texts_having(words, vocabulary)
            for (name, _), wording, least in zip(notices, wordings, leasts):
                for k in _candidates(having, np.searchsorted(vocabulary, wording), least):
                    rows += [(k, name, c, a, b, round(c * len(wording))) for a, b, c in _passages(words.hashes[words.first[k]:words.first[k + 1]], wording, least)]
            if rows:
                owner, name, coverage, start, end = map(list, zip(*_best(rows)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner)), pa.array(name), pa.array(coverage, pa.float64()), pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                    ["doc_id", "licence", "coverage", "first_word", "end_word"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, licence string, coverage double, first_word long, end_word long")


def _texts_having(words: Words, vocabulary: np.ndarray) -> list[np.ndarray]:
    """For each word of the vocabulary the text of each of its occurrences."""
    table = np.zeros(1 << 16, bool)
    table[vocabulary & np.uint64(0xFFFF)] = True
    places = np.flatnonzero(table[words.hashes & np.uint64(0xFFFF)])
    word = np.searchsorted(vocabulary, words.hashes[places])
    known = vocabulary[np.minimum(word, len(vocabulary) - 1)] == words.hashes[places]
    places, word = places[known], word[known]
    order = np.argsort(word, kind="stable")
    texts = np.searchsorted(words.first, places[order], "right") - 1
    return np.split(texts, np.searchsorted(word[order], np.arange(1, len(vocabulary))))


def _candidates(having: list[np.ndarray], wording: np.ndarray, least: int) -> list[int]:
    """Texts that can cover enough of a wording.  If ``n`` of its words may be missing, a
    text has at least one of any ``n + 1``; the rarest ones here leave the fewest texts."""
    rarest = sorted(set(wording.tolist()), key=lambda w: len(having[w]))[:len(wording) - least + 1]
    return np.unique(np.concatenate([having[w] for w in rarest])).tolist()


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licences(read_table(spark, data_dir, "documents"))
