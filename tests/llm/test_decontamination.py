import random
import unicodedata

import numpy as np

from tradewind.llm.decontamination import closest, contaminated, uncontaminated


def brute_distance(item, text):
    """Least edit distance of item to any run of text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_distance_equals_the_full_table():
    rnd = random.Random(1)
    for _ in range(300):
        item = [rnd.randrange(5) for _ in range(rnd.randint(1, 90))]
        text = [rnd.randrange(5) for _ in range(rnd.randint(0, 120))]
        assert closest(np.array(item, np.uint64), np.array(text, np.uint64))[0] == brute_distance(item, text)


def test_same_documents_as_comparing_all(spark, docs):
    rnd = random.Random(2)
    words = [f"w{i}" for i in range(40)]
    items = [(i, " ".join(rnd.choice(words) for _ in range(rnd.choice([1, 5, 8, 20, 45])))) for i in range(12)]
    rows = []
    for d in range(150):
        text = [rnd.choice(words) for _ in range(rnd.randint(0, 60))]
        if d % 2:
            passage = items[rnd.randrange(len(items))][1].split()
            for _ in range(rnd.randint(0, len(passage) // 5)):
                k = rnd.randrange(len(passage))
                passage[k:k + 1] = rnd.choice([[], ["X"], [passage[k], "y"]])
                passage = passage or ["z"]
            at = rnd.randint(0, len(text))
            text[at:at] = [p.upper() for p in passage]
        rows.append((d, "\n".join(text)))
    found = {(r.doc_id, r.item_id) for r in contaminated(docs(rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
    expected = {(d, i) for d, t in rows for i, item in items
                if brute_distance(item.split(), t.lower().split()) <= int(len(item.split()) * 0.15)}
    assert found == expected
    clean = uncontaminated(docs(rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in rows} - {d for d, _ in expected}


def test_case_and_punctuation_do_not_count(spark, docs):
    item = "«Où est l’école?» – demanda Élodie, née à Gießen; «très loin», répondit-il. (Ça, c'est sûr!)"
    bare = "".join(c if c.isalnum() else " " for c in item)
    rows = [(1, item.upper()), (2, bare), (3, unicodedata.normalize("NFD", bare.upper())), (4, item.replace("’", "'").replace(" – ", "--")), (5, "?!, «» –")]
    benchmark = spark.createDataFrame([(1, item), (2, "?!")], "item_id long, text string")
    found = contaminated(docs(rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.end_word, r.distance) for r in found) == [(d, 1, 0, 17, 0) for d in (1, 2, 3, 4)]


def test_odd_rows(spark, docs):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "one two three four five six seven"), (3, "one two three four five six seven"), (None, "no id here")], "item_id long, text string")
    rows = [(1, None), (2, ""), (None, "One two\tthree four five SIX seven"), (4, "x " * 40000 + "one two three four 5 six seven"), (5, "one two"), (6, "six seven")]
    found = contaminated(docs(rows), items).collect()
    assert sorted((str(r.doc_id), r.item_id, r.first_word, r.end_word, r.distance) for r in found) == [("4", 3, 40000, 40007, 1), ("None", 3, 0, 7, 0)]
    assert contaminated(docs(rows), items.limit(0)).count() == 0
    assert contaminated(docs([]), items).count() == 0
