import random

from tradewind.llm.packing import vocabulary
from tradewind.llm.token_counts import TokenTree, counter, recounted, with_trees

RANKS = vocabulary("byte_bpe_50k.tiktoken")


def test_edited_counts_equal_full_counts():
    codes, rnd = counter(RANKS), random.Random(1)
    pieces = ["word", "é", "  ", "\n", " ", "'", "'re", "s", "12", "!?", "\t \n", "end.", " the"]
    some = lambda k: "".join(rnd.choices(pieces, k=k))
    encoded = length = 0
    for _ in range(400):
        text = some(rnd.choice([0, 1, 5, 100, 2000]))
        tree = TokenTree(*codes.leaves(codes.split.findall(text)))
        for _ in range(6):
            start = rnd.randint(0, len(text))
            end = min(len(text), start + rnd.choice([0, 0, 1, 3, 40, 900]))
            text, n = tree.edit(codes, text, start, end, some(rnd.choice([0, 0, 1, 2, 50])))
            encoded, length = encoded + n, length + len(text)
            assert tree.tokens == len(codes.encoding.encode_ordinary(text))
            assert sum(tree.columns()[0]) == len(text)
    assert encoded < length / 3


def test_small_edits_keep_the_leaves():
    codes, rnd, text = counter(RANKS), random.Random(2), "some words " * 10000
    tree = TokenTree(*codes.leaves(codes.split.findall(text)))
    before, rebuilt = tree.leaves, 0
    for _ in range(1000):
        leaves, place = tree.leaves, rnd.randint(0, len(text))
        text, _ = tree.edit(codes, text, place, place + rnd.choice([0, 0, 4]), " new ")
        rebuilt += tree.leaves != leaves
    assert tree.tokens == len(codes.encoding.encode_ordinary(text))
    assert rebuilt < 20 and tree.leaves < 1.1 * before


def test_odd_rows(docs):
    table = docs([(1, None), (2, ""), (None, "a b"), (4, "a b"), (4, "a b"), (5, "it's " * 30000)]).selectExpr("*", "'x' as n_tokens", """case
        when doc_id = 5 then array(named_struct('start', 7, 'end', 9, 'text', 'new'), null, named_struct('start', 999999, 'end', 3, 'text', ' end'))
        when text = '' then array(named_struct('start', 0, 'end', 0, 'text', 'new text')) end as edits""")
    found = sorted((str(r.doc_id), r.n_tokens, r.edited_tokens) for r in recounted(with_trees(table, RANKS), RANKS).collect())
    codes, long = counter(RANKS).encoding, "it's " * 30000
    count = lambda t: len(codes.encode_ordinary(t))
    assert found == [("1", 0, 0), ("2", 0, 2), ("4", 2, 2), ("4", 2, 2), ("5", count(long), count(long[:7] + "new" + long[9:] + " end")), ("None", 2, 2)]
    assert with_trees(docs([]), RANKS).count() == 0
