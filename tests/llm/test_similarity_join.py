import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tradewind.llm.similarity_join import Threshold, _sets, band_keys, bands, linked_documents, one_of_each_group
from tradewind.llm.wordhash import shingles, words_of


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, num, den):
    sets = [shingle_set(t, width) for _, t in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and den * len(sets[i] & sets[j]) >= num * len(sets[i] | sets[j]):
                group[top(i)] = top(j)
    least = {}
    for i, (d, _) in enumerate(rows):
        if d is not None:
            least[top(i)] = min(d, least.get(top(i), d))
    return sorted(((d, len(s), least.get(top(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


def corpus(seed, families=25):
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for _ in range(families):
        base = [rnd.choice(words) for _ in range(rnd.choice([1, 3, 6, 9, 12, 17, 25, 40, 80, 200, 900]))]
        if rnd.random() < 0.3:
            base += passage
        for _ in range(rnd.randint(1, 7)):
            copy = list(base)
            for _ in range(rnd.randint(0, 1 + len(copy) // 40)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy))
    rnd.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed, width, num, den", [(1, 4, 85, 100), (2, 5, 80, 100), (3, 1, 70, 100)])
def test_same_groups_as_comparing_all_pairs(docs, seed, width, num, den):
    rows = corpus(seed)
    found = linked_documents(docs(rows), width, num, den)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows, width, num, den)


def test_odd_rows(docs):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "a b"), (5, "A\nB"), (5, "A\nB"), (None, "a b"), (None, "only here"),
            (7, "x\x1cy"), (8, " "), (9, "É a"), (10, "é a"), (11, "w " * 30000)]
    found = linked_documents(docs(rows), 4, 85, 100)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows, 4, 85, 100)


def test_empty_table_and_other_columns(spark, docs):
    assert linked_documents(docs([])).count() == 0
    clash = docs([(1, "a b c"), (2, "a b c")]).selectExpr("*", "1 as set_id", "2 as component_id", "'x' as key")
    assert {r.component_id for r in linked_documents(clash).collect()} == {1}


def test_similar_sets_always_share_a_key():
    limit, rnd = Threshold(85, 100), np.random.default_rng(5)
    for size in [7, 9, 13, 20, 33, 60, 150, 700]:
        for _ in range(60):
            a = np.unique(rnd.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
            most = limit.differences(size)
            b = np.unique(np.concatenate([a[most // 2 + most % 2:], rnd.integers(0, 1 << 63, most // 2, dtype=np.uint64)]))
            band = next(x for x in bands(limit) if x.low <= len(a) <= x.high)
            if band.segments and band_keys(a, band)[2].sum() > most:
                assert set(band_keys(a, band)[0]) & set(band_keys(b, band)[0])


def test_sets_that_their_keys_do_not_cover_are_linked(docs):
    rnd, limit = random.Random(5), Threshold(80, 100)
    texts = [" ".join(f"w{rnd.randrange(10 ** 6)}" for _ in range(14)) for _ in range(6000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    rare = [texts[i] for part in _sets(5, limit)(iter([batch])) for i, uncovered in zip(*(part.column(c).to_pylist() for c in ("doc_id", "uncovered"))) if uncovered]
    assert rare
    rows = [(2 * k, text) for k, text in enumerate(rare)] + [(2 * k + 1, text.rsplit(" ", 1)[0] + " changed") for k, text in enumerate(rare)]
    found = {r.doc_id: r.component_id for r in linked_documents(docs(rows + [(10 ** 6 + k, text) for k, text in enumerate(texts[:50]) if text not in rare])).collect()}
    assert all(found[2 * k] == found[2 * k + 1] == 2 * k for k in range(len(rare)))


def test_words_are_split_at_ascii_space_only():
    words = words_of(pa.array(["Ab  cd", None, "ab cd", "cd\x0bab", "ab\x85cd"]))
    assert [len(s) for s in shingles(words, 1)] == [2, 0, 2, 2, 1]
    sets = list(shingles(words, 2))
    assert (sets[0] == sets[2]).all() and (sets[0] != sets[3]).all()


def test_one_document_of_each_group_stays(docs):
    rows = [(3, "a b c d e f"), (1, "A b c d e f"), (2, "other words"), (2, "other words"), (None, "a b c d e f"), (None, None), (5, None), (6, "")]
    assert sorted((str(r.doc_id), r.text) for r in one_of_each_group(docs(rows)).collect() if r.doc_id) == [("1", "A b c d e f"), ("2", "other words"), ("5", None), ("6", "")]
    assert one_of_each_group(docs(rows)).filter("doc_id is null").count() == 2
