import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tradewind.llm.packing import vocabulary
from tradewind.llm.token_file import pack, read_tokens, unpack, write_tokens

NAMES = ["block_start", "block_least", "block_bits", "packed", "other_place", "other_id"]


def test_blocks_give_back_their_ids():
    rng = np.random.default_rng(1)
    counts = np.array([1, 127, 128, 129, 5, 1000, 128])
    ids = np.concatenate([np.full(1, 2), *(rng.integers(0, most, n) for n, most in zip(counts[1:], [2, 50_000, 1 << 31, 9, 300, 1]))])
    ids[rng.integers(0, len(ids), 60)] = 49_000
    batch = pa.RecordBatch.from_arrays([pa.array(counts), *pack(ids, counts)], ["n_tokens", *NAMES])
    found, _ = unpack(batch, np.zeros_like(counts), counts)
    assert found.tolist() == ids.tolist()
    begin, end = counts // 3, counts - counts // 4
    bounds = np.cumsum(counts) - counts
    assert unpack(batch.slice(2), begin[2:], end[2:])[0].tolist() == [i for s, a, b in zip(bounds[2:], begin[2:], end[2:]) for i in ids[s + a:s + b]]


@pytest.fixture
def written(spark, tmp_path):
    rnd = random.Random(2)
    texts = ["", None, " ", "one", "end <|endoftext|> start", "日本 “éte”", *(" ".join(rnd.choice(["red", "Green", "blue's", "7", "zxqv"]) for _ in range(rnd.choice([3, 127, 128, 3000]))) for _ in range(60))]
    rows = [(i * 7919 % 1000 - 300, t, "x") for i, t in enumerate(texts)] + [(None, "no id", None), (5, "twice", "a"), (5, "twice", "a"), (5, "again", "a")]
    path = str(tmp_path / "tokens")
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(5), vocabulary("word_bpe_49k.json"), path)
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return path, want


def ids_of(data):
    return np.frombuffer(data, "<u4").tolist()


def test_documents_are_read_back_in_order(spark, written):
    path, want = written
    found = sorted(((r.doc_id, r.start, r.n_tokens, ids_of(r.ids)) for r in read_tokens(spark, path).collect()), key=lambda r: r[1])
    assert found == want


@pytest.mark.parametrize("begin,end", [(0, 1), (5000, 9100), (12_345, 12_346), (20_000, None)])
def test_range_of_tokens(spark, written, begin, end):
    path, want = written
    corpus = [i for *_, ids in want for i in ids]
    rows = sorted(read_tokens(spark, path, begin, end).collect(), key=lambda r: r.start)
    assert [i for r in rows for i in ids_of(r.ids)] == corpus[begin:end]
    assert all(r.ids for r in rows)


def test_empty_table(spark, tmp_path):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), vocabulary("word_bpe_49k.json"), str(tmp_path / "none"))
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0
