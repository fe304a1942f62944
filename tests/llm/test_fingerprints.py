import random
from hashlib import sha256

import numpy as np
import pyarrow as pa

from tradewind.llm.fingerprints import changed_paragraphs, compared_with_edits, differences, paragraph_digests, paragraphs


def test_peeling_recovers_the_difference_of_the_sets():
    rnd = random.Random(1)
    lines = [" ".join(rnd.choices("abcdefghijklmnop", k=12)) for _ in range(900)]
    one = ["\n".join(rnd.sample(lines, k)) for k in (0, 1, 5, 40, 300, 800)]
    two = [t[:len(t) // 2] + "\n".join(rnd.sample(lines, k)) for t, k in zip(one, (0, 3, 0, 9, 200, 700))]
    a, b = paragraph_digests(pa.array(one)), paragraph_digests(pa.array(two))
    sets = lambda x: [set(x.value[x.owner == i].tolist()) for i in range(len(one))]
    assert differences(a, b).tolist() == [len(x ^ y) for x, y in zip(sets(a), sets(b))]


def test_paragraphs_make_up_the_text():
    texts = ["", None, " \n", "  One two\n\n three", "é " * 500, "x", "same\nsame\nSame\n"]
    digests, starts, ends, data = paragraphs(pa.array(texts))
    for k, text in enumerate(texts):
        own = sorted(zip(starts[digests.owner == k], ends[digests.owner == k]))
        assert b"".join(data[a:b].tobytes() for a, b in own) == (text or "").encode()
    assert len(set(zip(digests.owner.tolist(), digests.value.tolist()))) == len(digests.value)
    assert len(paragraph_digests(pa.array([], pa.string())).value) == 0


def test_case_space_and_repeats_count():
    a = pa.array(["One two\nthree", "One two\nthree", "One two\nthree", "a\nb\n"])
    b = pa.array(["one two\nthree", "One  two\nthree", "One two\nOne two\nthree", "b\na\n"])
    assert np.minimum(differences(paragraph_digests(a), paragraph_digests(b)), 1).tolist() == [1, 1, 1, 0]


def test_changed_paragraphs_are_recovered(spark):
    lines = [f"line {k}\n" for k in range(300)]
    digests = lambda text: sorted(paragraph_digests(pa.array([text])).value.view(np.int64).tolist())
    rows = [(1, "".join(lines), "".join(lines[:7] + ["New é\n"] + lines[8:])), (2, None, "all\n"), (3, "x\ny\n", "y\nx\n"), (4, "a\na\n", "a\n"), (None, "".join(lines), ""), (6, None, None)]
    found = {}
    versions = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, new_text string, change string")
    for r in changed_paragraphs(versions).collect():
        found.setdefault((r.doc_id, r.change), []).append((r.digest, r.paragraph))
    assert {key for key in found} == {(1, "removed"), (1, "added"), (2, "added"), (4, "removed"), (None, "removed")}
    text = lambda *key: "".join(p for _, p in found[key])
    assert "line 7\n" in text(1, "removed") and "New é\n" in text(1, "added") and len(found[1, "added"]) <= 3
    assert text(2, "added") == "all\n" and text(4, "removed") == "a\n"
    assert sorted(d for d, _ in found[None, "removed"]) == digests("".join(lines))


def test_neighbours_and_edits(docs):
    rnd = random.Random(2)
    rows = [(7 * d, " ".join(rnd.choice(["é", "red", "fish\n", "blue,"]) for _ in range(rnd.randint(0, 90)))) for d in rnd.sample(range(1000), 120)]
    rows += [(-5, None), (8000, "")]
    found = {r.doc_id: r for r in compared_with_edits(docs(rows)).collect()}
    order = sorted(((d, t or "") for d, t in rows), reverse=True)
    assert len(found) == len(rows)
    for (d, t), (_, after) in zip(order, [*order[1:], order[0]]):
        k = len(t) // 3
        assert found[d].n_chars == len(t)
        assert found[d].edited_sha256 == sha256((t[:len(t) - k] + after[:k]).encode()).hexdigest(), d
        assert 0 <= found[d].near_next <= 1 and 0 <= found[d].near_edited <= 1
    long = [r for r in found.values() if r.n_chars > 60]
    assert np.mean([r.near_edited for r in long]) > np.mean([r.near_next for r in long]) + 0.3


def test_ids_of_64_bits_keep_their_rows_and_neighbours(docs):
    rnd = random.Random(3)
    rows = [(rnd.randrange(-1 << 63, 1 << 63), f"{k} " * 9) for k in range(500)] + [((1 << 63) - 1, "last"), (None, "none")]
    found = {r.doc_id: r.edited_sha256 for r in compared_with_edits(docs(rows)).collect()}
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0), reverse=True)
    expected = {d: sha256((t[:len(t) - len(t) // 3] + after[:len(t) // 3]).encode()).hexdigest() for (d, t), (_, after) in zip(order, [*order[1:], order[0]])}
    assert found == expected


def test_odd_rows(docs):
    rows = [(1, "same text"), (2, "same text"), (None, "x"), (None, "x"), (2, "same text"), (3, "w " * 100000)]
    found = compared_with_edits(docs(rows)).collect()
    assert len(found) == 6 and len({r.fingerprint for r in found if r.doc_id in (1, 2)}) == 1
    assert compared_with_edits(docs([])).count() == 0
    alone = compared_with_edits(docs([(4, "abcdef")])).first()
    assert alone.edited_sha256 == sha256(b"abcdab").hexdigest() and alone.near_next == 1
