import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tradewind.llm.packing import Encoder, assign, packed, vocabulary


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary("word_bpe_49k.json"))


def ids_of(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_same_ids_as_the_tokenizer(tokenizer):
    texts = ["", "It's we'RE 'tis the DOG'S can'tt", "ÀÉÎ ß²½ x\x85y\xa0z 100%!?\x1f'' <|endoftext|>", "Σας ΟΔΟΣ", "日本 éte", "İstanbul ſ K", "µg ªº ÿŸ", "a" * 5000, "end <|endoftext|> start", "x<|startoftext|>Y\n“quoted” text e\u0301", " \u0301a  b "]
    rnd = random.Random(3)
    texts += ["".join(chr(rnd.randrange(1, 256)) for _ in range(400)) for _ in range(50)]
    found = Encoder(vocabulary("word_bpe_49k.json")).encode(texts)
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_every_token_lies_in_one_piece(docs, tokenizer):
    rnd = random.Random(4)
    rows = [(i, " ".join(rnd.choice(["red", "Green", "blue's", "7", "fish."]) for _ in range(rnd.choice([0, 1, 5, 60, 300, 4095, 9000])))) for i in range(60)]
    rows += [(900, None), (None, "no id"), (5, rows[5][1])]
    pieces = [r.asDict() for r in packed(docs(rows), vocabulary("word_bpe_49k.json")).collect()]
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append((p["start"], p["length"], bytes(p["ids"])))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc_id in {r[0] for r in rows} - {5}:
        text = next(t for d, t in rows if d == doc_id)
        joined, at = b"", 0
        for start, length, ids in sorted(by_doc[doc_id]):
            assert start == at and len(ids) == 4 * length
            joined, at = joined + ids, at + length
        assert np.frombuffer(joined, "<u4").tolist() == ids_of(tokenizer, text)
    assert sum(n for _, n, _ in by_doc[5]) == 2 * len(ids_of(tokenizer, rows[5][1]))
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at == 4096 or at < 4096 and at & (at - 1) == 0


def test_costs_are_balanced():
    rnd = random.Random(5)
    pieces = [(i, 0, rnd.choice([30, 200, 900, 2500])) for i in range(600)]
    sequences, over = assign(pieces, 4096, last=False)
    assert sum(n for _, _, n in over) < 4096
    assert all(sum(n for _, _, n in s) == 4096 for s in sequences)
    squares = [sum(n * n for _, _, n in s) for s in sequences]
    shuffled = rnd.sample(pieces, len(pieces))
    in_turn = [sum(n * n for _, _, n in shuffled[k::len(sequences)]) for k in range(len(sequences))]
    assert np.std(squares) < np.std(in_turn)


def test_empty_table(docs):
    assert packed(docs([]), vocabulary("word_bpe_49k.json")).count() == 0
    assert zlib.crc32(b"\2\0\0\0") == packed(docs([(1, "")]), vocabulary("word_bpe_49k.json")).selectExpr("crc32(ids) c").first().c
