import random
import re

import pytest

from tradewind.llm import line_dedup
from tradewind.llm.line_dedup import BYTE_EDITS, MIN_BYTES, WORD_EDITS, allowed, within, without_repeated_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(rnd, line, edits):
    line = list(line)
    for _ in range(edits):
        k = rnd.randrange(len(line)) if line else 0
        line[k:k + 1] = rnd.choice([[], [rnd.choice("abc")], [*line[k:k + 1], rnd.choice("abc")]])
    return "".join(line)


def test_banded_distance_equals_the_full_table():
    rnd = random.Random(1)
    for _ in range(3000):
        a = "".join(rnd.choice("ab") for _ in range(rnd.randint(0, 9)))
        b = edited(rnd, a, rnd.randint(0, 4)) if a else "ab"[:rnd.randint(0, 2)]
        for edits in range(4):
            assert within(a.encode(), b.encode(), edits) == (distance(a, b) <= edits), (a, b, edits)


def alike(a, b):
    x, y = a.split(b" "), b.split(b" ")
    return re.findall(rb"\d", a) == re.findall(rb"\d", b) and (
        distance(a, b) <= allowed(min(len(a), len(b)), BYTE_EDITS) or distance(x, y) <= allowed(min(len(x), len(y)), WORD_EDITS))


def check_all_pairs(rows, found):
    """Each line that went is alike to one that stayed, and no two that stayed are alike.
    Of equal lines the first stays.  Returns the number of lines that went."""
    stayed, went, first = [], [], {}
    for doc_id, text in sorted(rows):
        left = found[doc_id].split("\n")
        for line in text.split("\n"):
            if left and left[0] == line:
                left.pop(0)
                if len(line.encode()) >= MIN_BYTES:
                    stayed.append(line.encode())
                    assert line not in first
            else:
                went.append(line.encode())
            first.setdefault(line, doc_id)
        # A text without lines is still split into an empty one.
        assert left in ([], [""])
    assert not any(alike(a, b) for i, a in enumerate(stayed) for b in stayed[:i] if abs(len(a) - len(b)) < 40)
    assert all(len(a) >= MIN_BYTES and any(a == b or alike(a, b) for b in stayed) for a in went)
    return len(went)


def test_same_lines_as_comparing_all_pairs(docs):
    rnd = random.Random(2)
    pool = ["".join(rnd.choice("abcdefgh ") for _ in range(rnd.choice([5, 19, 20, 59, 60, 61, 62, 90, 300]))) for _ in range(40)]
    rows = [(d, "\n".join(edited(rnd, x, rnd.choice([0, 0, 1, 2, 3, 5])) for x in rnd.choices(pool, k=rnd.randint(1, 6)))) for d in range(60)]
    found = {r.doc_id: r.text for r in without_repeated_lines(docs(rows)).collect()}
    assert check_all_pairs(rows, found) > 30


def test_same_lines_with_changed_words(docs):
    rnd = random.Random(3)
    words = [f"word{chr(97 + k)}" for k in range(26)] + ["7", "42"]
    pool = [[rnd.choice(words) for _ in range(rnd.choice([18, 19, 20, 21, 40, 59, 60, 61, 62, 179, 180, 182]))] for _ in range(25)]
    rows = []
    for d in range(90):
        line = list(rnd.choice(pool))
        for _ in range(rnd.choice([0, 1, 1, 2, 3, 4])):
            k = rnd.randrange(len(line))
            line[k:k + 1] = rnd.choice([[], ["something"], [line[k], "else", ]])
        rows.append((d, " ".join(line)))
    found = {r.doc_id: r.text for r in without_repeated_lines(docs(rows)).collect()}
    assert check_all_pairs(rows, found) > 10


def test_short_and_long_lines_with_a_small_change_go(docs):
    long = "This notice is printed below every article of the paper and names the editor of the week, who is at present Miller, with all readers' letters."
    rows = [(1, f"Thanks for reading this page.\n{long}"), (2, f"Thanks for reading, this page.\n{long.replace('Miller', 'Castellano')}")]
    assert {r.doc_id: r.removed_lines for r in without_repeated_lines(docs(rows)).collect()} == {1: 0, 2: 2}


@pytest.mark.parametrize("block", [1000, 7])
def test_many_lines_with_a_common_part(docs, monkeypatch, block):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", block)
    rnd = random.Random(4)
    numbered = [(i, f"Invoice total for customer number {i:05} was paid") for i in range(300)]
    found = {r.doc_id: r.removed_lines for r in without_repeated_lines(docs(numbered)).collect()}
    assert set(found.values()) == {0}
    line = "The committee thanks every member who came to the yearly meeting, "
    rows = [(i, line + edited(rnd, "and asks for their letters by the end of May", i % 4)) for i in range(150)]
    found = {r.doc_id: r.text for r in without_repeated_lines(docs(rows)).collect()}
    assert 30 < check_all_pairs(rows, found) < 149


def test_odd_rows(docs):
    line = "A line that is long enough to count, é, twice over and then some more."
    rows = [(1, None), (2, ""), (3, f"{line}\n\n{line}"), (4, f"\n{line}\nno"), (5, f"{line}!"), (None, f"{line}\nrest"), (None, f"{line}\nrest"), (6, "x" * 200000), (6, "x" * 200000)]
    table = docs(rows).selectExpr("doc_id as doc_id", "7 as row", "text", "'a' as removed_lines", "2 as line")
    found = without_repeated_lines(table)
    assert found.columns == ["doc_id", "row", "text", "line", "removed_lines"]
    assert sorted((str(r.doc_id), str(r.text)[:90], r.removed_lines) for r in found.collect()) == [
        ("1", "None", 0), ("2", "", 0), ("3", f"{line}\n", 1), ("4", "\nno", 1), ("5", "", 1), ("6", "x" * 90, 0), ("6", "x" * 90, 0), ("None", "rest", 1), ("None", "rest", 1)]
    assert without_repeated_lines(docs([])).count() == 0
