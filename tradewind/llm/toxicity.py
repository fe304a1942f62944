"""Toxicity scores from averaged subword embeddings and a linear softmax.

Every letter n-gram of a text, with the spaces that mark word ends, has a
learned vector.  A text is the mean of its vectors, and a softmax over two
classes reads it.  Vectors and softmax are trained together, so a misspelling
never seen before is recognised by the n-grams it shares with known words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tradewind.llm.storage import read_table
from tradewind.llm.wordhash import mix, slices, text_bytes

NGRAMS = (4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 4
STEPS = 1000
BATCH = 64
#: Labelled documents that the model learns from at most; all documents are scored.
TRAINING_ROWS = 8000

_LETTER = np.full(256, 32, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram length: buckets, which of them are n-grams of one word,
    and the text offsets into both."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    none = pa.scalar("", pa.large_string())
    data, text = text_bytes(pc.binary_join_element_wise(none, lower, none, pa.scalar(" ", pa.large_string())))
    letters = _LETTER[data]
    spaces = np.concatenate([[0], np.cumsum(letters == 32)])
    codes = letters.astype(np.uint64)
    for n in NGRAMS:
        places = len(codes) - n + 1
        if places <= 0:
            yield np.zeros(0, np.int64), np.zeros(0, bool), np.zeros_like(text)
            continue
        value = np.zeros(places, np.uint64)
        for k in range(n):
            value = (value << np.uint64(8)) | codes[k:k + places]
        whole = spaces[n - 1:places + n - 1] == spaces[1:places + 1]
        ends = np.minimum(text, places)
        yield (mix(value + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int32), whole, ends


@dataclass(frozen=True)
class Model:
    """``weights``: what an n-gram of each bucket adds to the log odds of a text
    that has no other; ``bias``: the log odds of a text without any."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, whole, text in subwords(texts):
            for sums, values in ((total, np.where(whole, self.weights[buckets], 0)), (count, whole)):
                run = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
                sums += run[text[1:]] - run[text[:-1]]
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -50, 50)))


def _bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct buckets of each text with their shares."""
    parts = list(subwords(texts))
    bags = []
    for i in range(len(texts)):
        own = np.concatenate([b[t[i]:t[i + 1]][w[t[i]:t[i + 1]]] for b, w, t in parts])
        buckets, counts = np.unique(own, return_counts=True)
        bags.append((buckets, (counts / max(1, len(own))).astype(np.float32)))
    return bags


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 1, steps: int = STEPS, rate: float = 0.02) -> Model:
    """Fit embeddings and softmax by mini-batches with Adam steps per bucket."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = rng.normal(0, 0.3, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    if not len(toxic):
        return Model(np.zeros(BUCKETS), 0.0)
    bags = [bag for a in range(0, len(texts), 256) for bag in _bags(texts[a:a + 256])]
    moments = {name: (np.zeros_like(x), np.zeros_like(x)) for name, x in (("vectors", vectors), ("output", output), ("bias", bias))}

    def step(name: str, x: np.ndarray, rows, gradient: np.ndarray, t: int) -> None:
        first, second = moments[name]
        first[rows] = 0.9 * first[rows] + 0.1 * gradient
        second[rows] = 0.999 * second[rows] + 0.001 * gradient ** 2
        x[rows] -= rate * (first[rows] / (1 - 0.9 ** t)) / (np.sqrt(second[rows] / (1 - 0.999 ** t)) + 1e-6)

    order = np.zeros(0, np.int64)
    for t in range(1, steps + 1):
        if len(order) < BATCH:
            order = np.concatenate([order, rng.permutation(len(bags))])
        chosen, order = order[:BATCH], order[BATCH:]
        rows = np.concatenate([bags[i][0] for i in chosen])
        shares = np.concatenate([bags[i][1] for i in chosen])
        owner = np.repeat(np.arange(len(chosen)), [len(bags[i][0]) for i in chosen])
        used, place = np.unique(rows, return_inverse=True)
        mean = np.stack([np.bincount(owner, shares * vectors[rows, d], len(chosen)) for d in range(DIMENSIONS)], 1)
        logits = mean @ output + bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = odds / odds.sum(1, keepdims=True)
        error[np.arange(len(chosen)), toxic[chosen]] -= 1
        error /= len(chosen)
        back = (error @ output.T)[owner] * shares[:, None]
        gradient = np.stack([np.bincount(place, back[:, d], len(used)) for d in range(DIMENSIONS)], 1)
        step("vectors", vectors, used, gradient, t)
        step("output", output, slice(None), mean.T @ error, t)
        step("bias", bias, slice(None), error.sum(0), t)
    return Model((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn from the ``rows`` labelled documents whose id hashes come first; only
    they reach the driver.  Without any label every score is one half."""
    usable = labels.filter(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    data = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy(F.xxhash64("doc_id"), "text").select("text", "toxic").toArrow().combine_chunks()
    return train(data["text"].combine_chunks(), data["toxic"].to_numpy())


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1.  An empty or null text gets the
    score of a text without words; columns of that name are replaced."""
    docs = docs.drop("toxicity")
    schema = StructType([*docs.schema.fields, StructField("toxicity", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.scores(batch.column(batch.schema.get_field_index("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document by a model that learned from the labels not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scored(docs, fit(docs, read_table(spark, data_dir, "labels")))
    return found.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
