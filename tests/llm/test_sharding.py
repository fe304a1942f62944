import random
from collections import defaultdict

from tradewind.llm.sharding import sharded, write_shards


def test_only_large_buckets_split(docs):
    rnd = random.Random(1)
    rows = [(d, "é" * rnd.randint(0, 50)) for d in range(400)] + [(900, "x" * 1500), (901, None)]
    found = sharded(docs(rows), 1000).collect()
    shards = defaultdict(int)
    for r in found:
        assert r.bytes == len((dict(rows)[r.doc_id] or "").encode())
        shards[r.shard] += r.bytes
    assert sorted(r.doc_id for r in found) == sorted(d for d, _ in rows)
    assert all(r.shard_bytes == shards[r.shard] and (r.shard_bytes <= 1000 or r.doc_id == 900) for r in found)
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:])), "a prefix leads to one shard"
    for name in names:  # the bucket that each shard was split from was over the limit, or its rows differ later
        assert sum(v for k, v in shards.items() if k.startswith(name[:-1])) > 1000 or len(name) > 12


def test_one_id_with_many_rows(docs):
    rows = [(None, "x" * 100)] * 60 + [(5, "y" * 100)] * 60 + [(d, "z") for d in range(100, 120)]
    found = sharded(docs(rows), 900).collect()
    assert len(found) == len(rows) and max(r.shard_bytes for r in found) <= 900


def test_small_and_empty_tables(spark, docs, tmp_path):
    assert {r.shard for r in sharded(docs([(1, "a"), (2, None)])).collect()} == {""}
    assert sharded(docs([])).count() == 0
    table = docs([(d, "x" * 50) for d in range(40)])
    write_shards(table, sharded(table, 400), str(tmp_path / "shards"))
    assert sorted(r.doc_id for r in spark.read.parquet(str(tmp_path / "shards")).collect()) == list(range(40))
