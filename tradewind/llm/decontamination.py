"""Benchmark items found in documents, with up to a share of their words changed.

An item may differ from a passage by an error budget: word insertions,
deletions and replacements.  Split into one piece more than the budget, at
least one piece occurs in the passage unchanged.  Exact hits of piece starts are
looked up for all words of a text at once; around each hit, the item is compared
with the text by bit-parallel edit distance over words.  Words are runs of letters
and digits; case, punctuation and white space don't count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.storage import read_table
from tradewind.llm.wordhash import plain_words, run_hashes, slices

#: Share of an item's words that may differ.
ERROR_SHARE = 0.15
#: Words of a piece that are looked up; shorter pieces are looked up whole.
PROBE_WORDS = 4
#: Items that are sent to the executors at a time; more take further passes.
ITEMS_PER_PASS = 20_000
_TABLE = 1 << 20


def closest(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The least edit distance of ``item`` to any run of ``text``, and where the
    first such run ends; one step per word of ``text``."""
    masks: dict[int, int] = defaultdict(int)
    for k, word in enumerate(item.tolist()):
        masks[word] |= 1 << k
    top, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    plus, minus, score = full, 0, len(item)
    best = score, 0
    for end, word in enumerate(text.tolist(), 1):
        match = masks.get(word, 0)
        across = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | ~(across | plus) & full, plus & across
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~((match | minus) | up) & full, up & (match | minus)
        if score < best[0]:
            best = score, end
    return best


@dataclass
class Items:
    """Benchmark items as word hashes, with their pieces' starts for lookup."""

    ids: list
    words: list[np.ndarray]
    budgets: list[int]
    pieces: dict[int, dict[int, list[tuple[int, int]]]]

    @classmethod
    def of(cls, ids: list, texts: pa.Array, share: float) -> Items:
        found = plain_words(texts)
        words = [found.hashes[a:b] for a, b in zip(found.first[:-1], found.first[1:])]
        budgets = [int(len(w) * share) for w in words]
        pieces: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for i, (w, k) in enumerate(zip(words, budgets)):
            cuts = [len(w) * j // (k + 1) for j in range(k + 2)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b > a:
                    width = min(PROBE_WORDS, b - a)
                    pieces[width][int(run_hashes(w[a:a + width], width)[0])].append((i, a))
        return cls(ids, words, budgets, {n: dict(p) for n, p in pieces.items()})

    def lookups(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """For each piece width, a table of hash ends to skip most places, and all hashes."""
        out = []
        for width, known in self.pieces.items():
            hashes = np.fromiter(known, np.uint64, len(known))
            table = np.zeros(_TABLE, bool)
            table[hashes & np.uint64(_TABLE - 1)] = True
            out.append((width, table, hashes))
        return out


def _passages(items: Items, words: np.ndarray, hits: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """Item, first word, end and distance of each passage near the hits of a text."""
    done: dict[int, int] = {}
    for at, i, a in sorted(hits):
        item, k = items.words[i], items.budgets[i]
        if at < done.get(i, 0):
            continue
        low, high = max(0, at - a - k), min(len(words), at - a + len(item) + k)
        distance, end = closest(item, words[low:high])
        if distance <= k:
            back, length = closest(item[::-1], words[low:low + end][::-1])
            done[i] = low + end
            yield i, low + end - length, low + end, min(distance, back)


def _found(items: Items, lookups: list, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """Place of the text, item, first word, end and distance of each passage."""
    words = plain_words(texts)
    hits: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for width, table, hashes in lookups:
        runs = run_hashes(words.hashes, width)
        places = np.flatnonzero(table[runs & np.uint64(_TABLE - 1)])
        places = places[np.isin(runs[places], hashes)]
        owners = np.searchsorted(words.first, places, "right") - 1
        inside = places + width <= words.first[owners + 1]
        for place, owner in zip(places[inside].tolist(), owners[inside].tolist()):
            for i, a in items.pieces[width][int(runs[place])]:
                hits[owner].append((place - int(words.first[owner]), i, a))
    for owner, found in hits.items():
        for passage in _passages(items, words.hashes[words.first[owner]:words.first[owner + 1]], found):
            yield owner, *passage


def _report(items: Items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = items.lookups()
        for batch in slices(batches):
            if rows := list(_found(items, lookups, batch.column("text"))):
                owner, item, start, end, distance = map(list, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner)), *(pa.array(c, pa.int64()) for c in ([items.ids[i] for i in item], start, end, distance))],
                    ["doc_id", "item_id", "first_word", "end_word", "distance"])
    return run


def _clean(items: Items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = items.lookups()
        for batch in slices(batches):
            keep = np.ones(batch.num_rows, bool)
            keep[[row[0] for row in _found(items, lookups, batch.column(batch.schema.get_field_index("text")))]] = False
            yield batch.filter(pa.array(keep))
    return run


def _passes(benchmark: DataFrame, share: float) -> Iterator[Items]:
    """The items, so many at a time that the executors can hold them."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null").distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    for k in range(passes):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").toArrow().combine_chunks()
        yield Items.of(block["item_id"].to_pylist(), block["text"].combine_chunks() if block.num_rows else pa.array([], pa.string()), share)


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = ERROR_SHARE) -> DataFrame:
    """``doc_id, item_id, first_word, end_word, distance``: passages of
    ``docs(doc_id, text)`` within the error budget of an item of
    ``benchmark(item_id, text)``.

    The budget is ``share`` of the item's words, rounded down.  Texts and items
    without letters and digits match nothing.  Repeated rows report each for itself.  A
    passage is reported once for each item; other columns are ignored.
    """
    kind = dict(docs.dtypes)["doc_id"]
    parts = [docs.select("doc_id", "text").mapInArrow(_report(items), f"doc_id {kind}, item_id long, first_word long, end_word long, distance long")
             for items in _passes(benchmark, share)]
    return reduce(DataFrame.unionByName, parts)


def uncontaminated(docs: DataFrame, benchmark: DataFrame, share: float = ERROR_SHARE) -> DataFrame:
    """The rows of ``docs`` in which no item of ``benchmark`` is found."""
    for items in _passes(benchmark, share):
        docs = docs.mapInArrow(_clean(items), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of all documents that repeat a benchmark item."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
