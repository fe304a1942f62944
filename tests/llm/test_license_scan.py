import math
import random

import pyarrow as pa

from tradewind.llm.license_scan import NOTICES, _passages, align, licences, longest_rise
from tradewind.llm.wordhash import words_of


def test_longest_rise_is_longest():
    rnd = random.Random(1)
    for _ in range(300):
        values = rnd.sample(range(12), rnd.randint(0, 9))
        best = [1] * len(values)
        for i, v in enumerate(values):
            best[i] = 1 + max((best[j] for j in range(i) if values[j] < v), default=0)
        found = longest_rise(list(enumerate(values)))
        assert len(found) == max(best, default=0) and found == sorted(found, key=lambda p: p[1])


def test_alignment_is_in_order_and_equal():
    rnd = random.Random(2)
    for _ in range(300):
        a, b = ([rnd.randrange(9) for _ in range(rnd.randint(0, 30))] for _ in range(2))
        pairs = align(a, b)
        assert all(a[i] == b[k] for i, k in pairs)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(pairs, pairs[1:]))
        assert align(a, a) == [(i, i) for i in range(len(a))]


def test_notices_are_found_with_small_changes(docs):
    rnd = random.Random(3)
    filler = lambda n: " ".join(rnd.choice(["the", "of", "and", "fish", "use", "any"]) for _ in range(n))
    rows, expected = [], []
    for d in range(1000, 1000 + 2 * len(NOTICES)):
        name, text = NOTICES[d % len(NOTICES)]
        words = text.split()
        if len(words) > 20:
            for k in rnd.sample([k for k in range(5, len(words) - 5) if "/" not in words[k]], 3):
                words[k] = "changed"
        rows.append((d, f"{filler(rnd.randint(0, 80))}\n{' '.join(words).upper() if d % 2 else ' '.join(words)}. {filler(30)}"))
        expected.append((d, name))
    rows.append((100, "\n".join(text for _, text in NOTICES[:3])))
    expected += [(100, name) for name, _ in NOTICES[:3]]
    assert sorted((r.doc_id, r.licence) for r in licences(docs(rows)).collect()) == sorted(expected)


def test_common_licences_win_over_reserved_rights(docs):
    bsd = next(text for name, text in NOTICES if name == "BSD-3-Clause")
    rows = [(1, f"Copyright (c) 2020, A. Writer. All rights reserved.\n{bsd}"),
            (2, "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
            (3, "This work is under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
            (4, "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.")]
    assert sorted((r.doc_id, r.licence) for r in licences(docs(rows)).collect()) == [(1, "BSD-3-Clause"), (2, "GPL-3.0"), (3, "CC-BY-NC-SA-4.0"), (4, "MPL-2.0")]


def test_short_wordings_of_users(docs):
    wordings = [("MIT", "This project is licensed under the MIT License - see LICENSE.md"), ("Apache-2.0", "licensed under the Apache License 2.0"),
                ("MIT", "// SPDX-License-Identifier: MIT"), ("GPL-2.0", "# SPDX-License-Identifier: GPL-2.0-only"), ("CC-BY-SA-3.0", "Text is available under CC BY-SA 3.0."),
                ("CC-BY-SA-3.0", "Creative Commons Attribution-ShareAlike 3.0 Unported"), ("GPL-3.0", "released under the GPLv3"), ("CC-BY-NC-ND-2.5", "CC BY-NC-ND 2.5"),
                ("Unlicense", "This is free and unencumbered software released into the public domain.\nAnyone is free to copy, modify, publish, use, compile, sell, or distribute "
                              "this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
                (None, "She wrote under the table that the licence of the driver was on MIT grounds."), (None, "Sent cc by mail on 4 May, 0 replies")]
    found = {r.doc_id: r.licence for r in licences(docs(list(enumerate(text for _, text in wordings)))).collect()}
    assert found == {d: name for d, (name, _) in enumerate(wordings) if name}


def test_texts_left_out_unread_hold_no_notice(docs):
    """Against a plain search of all places of all texts."""
    rnd = random.Random(4)
    notices = (("a", "red fish swim"), ("b", "one two three four five six seven eight nine ten"), ("c", "red red fish"))
    pool = " ".join(text for _, text in notices).split() + ["and", "so"]
    rows = []
    for d in range(400):
        words = rnd.choice(notices)[1].split()
        if rnd.random() < 0.5:
            words[rnd.randrange(len(words))] = rnd.choice(pool)
        rows.append((d, " ".join(rnd.choices(["and", "so"], k=rnd.randint(0, 9)) + words + rnd.choices(["and", "so"], k=9))))
    expected = set()
    for d, text in rows:
        hashed = words_of(pa.array([text])).hashes
        for name, notice in notices:
            wording = words_of(pa.array([notice])).hashes
            if any(True for _ in _passages(hashed, wording, math.ceil(len(wording) * 0.9))):
                expected.add((d, name))
    found = {(r.doc_id, r.licence) for name, notice in notices for r in licences(docs(rows), ((name, notice),)).collect()}
    assert found == expected and len({name for _, name in found}) == 3


def test_odd_rows(docs):
    rows = [(1, None), (2, ""), (None, "all rights reserved"), (None, "all rights reserved"), (4, "Licensed under the GNU General Public License, version 2"), (5, "all " * 50000 + "Rights-reserved")]
    assert sorted((str(r.doc_id), r.licence, r.first_word, r.end_word) for r in licences(docs(rows)).collect()) == [
        ("4", "GPL-2.0", 0, 9), ("5", "proprietary", 49999, 50002), ("None", "proprietary", 0, 3), ("None", "proprietary", 0, 3)]
    assert licences(docs([])).count() == 0
