import os
import random
from pathlib import Path

import duckdb
import pytest

from tradewind.llm import source_divergence
from tradewind.llm.source_divergence import divergence

SQL = Path(source_divergence.__file__).with_suffix(".sql").read_text(encoding="utf-8")
SCHEMA = "doc_id long, text string, lang string, source string, term string"


def same(found, documents):
    """``documents`` is the table that the SQL reads."""
    want = duckdb.sql(SQL).fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(want)
    return want


@pytest.mark.parametrize("block", [48 << 20, 3000])
def test_same_as_sql(spark, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "BLOCK_BYTES", block)
    rnd = random.Random(1)
    words = ["Red", "red", "éte", "ÉTE", "a1b", "fish's", "日本", "x_y", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(i, " ".join(rnd.choices(words, range(len(words), 0, -1), k=rnd.randrange(40))), rnd.choice(["en", "en", "fr", None]), rnd.choice(["a", "b", "b", "c", None]), "red") for i in range(900)]
    rows += [rows[0]] * 40 + [(1000, None, "en", "void", None), (1001, "rare", "xx", "a", None), (1002, "", "xx", "b", None)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    documents = frame.toPandas()
    want = same(divergence(frame), documents)
    assert {r[2] for r in want} == {"pair", "term"} and ("xx", "a", "pair", "b", 0, 1) in want


def test_sample_documents(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")
    same(divergence(spark.read.parquet(path)), duckdb.read_parquet(path))


def test_empty_table(spark):
    assert divergence(spark.createDataFrame([], SCHEMA)).count() == 0
