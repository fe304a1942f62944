import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tradewind.llm.toxicity import document_toxicity, fit, scored, train


def test_unseen_spellings_share_subwords():
    """The texts and the insult are made up for this test."""
    rnd = random.Random(1)
    plain = ["river", "stone", "cloud", "table", "green", "walk", "early", "paper"]
    rude = ["grumblofax", "grumblofaxes", "megagrumblofax"]
    rows = [(" ".join(rnd.choices(plain, k=20) + rnd.choices(rude, k=toxic)), toxic) for toxic in (0, 1) * 200]
    model = train(pa.array([t for t, _ in rows]), pa.array([y for _, y in rows]).to_numpy())
    low, high, empty = model.scores(pa.array(["green river stone walk", "green grumblofaxy stone walk", None]))
    assert low < 0.3 and high > 0.7 and 0 <= empty <= 1


def test_held_out_accuracy(spark, data_folder):
    found = document_toxicity(spark, data_folder).join(spark.read.parquet(f"{data_folder}/labels.parquet"), "doc_id").filter("held_out and toxic is not null")
    rows = found.select("score", "toxic").collect()
    high, low = [r.score for r in rows if r.toxic], [r.score for r in rows if not r.toxic]
    assert sum((a > b) + (a == b) / 2 for a in high for b in low) / len(high) / len(low) > 0.9


def test_odd_rows(spark, docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (1, 1)], "doc_id long, toxic int")
    table = docs([(1, "bad bad"), (2, "fine"), (3, None), (4, ""), (None, "x"), (1, "bad bad"), (6, "bad " * 50000)]).withColumn("toxicity", F.lit("old"))
    rows = scored(table, fit(table, labels)).collect()
    assert len(rows) == 7 and all(0 <= r.toxicity <= 1 for r in rows)
    assert scored(docs([]), fit(docs([]), labels)).count() == 0
