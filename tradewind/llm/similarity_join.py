"""Exact Jaccard join of documents on word shingles, and the groups it links.

Two sets with Jaccard similarity of at least the threshold differ in few
shingles, a number bounded by the larger size.  The universe of shingle hashes
is split into segments, more than that bound, by the band of the larger size.
Each set contributes the subset it has in every segment; in small bands, where
subsets are small, also the subsets with one shingle deleted.  If two similar
sets shared none of these keys, they would differ in more shingles than the
bound allows, so sharing a key finds every similar pair.

Keys that only one set has cannot match and cover part of the bound for free;
of the rest, each set probes the rarest that still cover it.  Passages common
to many documents are thus left aside without losing a pair.  Candidates are
verified on the whole shingle sets.  Members of a group are first compared with
its most typical member; pairs are then formed only between sets not yet linked,
so a group of n copies costs about n comparisons and not n squared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradewind.llm.candidates import Members, members, ordered, pairs_between_groups
from tradewind.llm.storage import read_table, stored
from tradewind.llm.wordhash import mix, shingles, slices, words_of
from tradewind.operators.graph import connected_components

BAND_RATIO = 1.5
#: What a subset of hardly any shingles costs, in keys: many sets share it.
COMMON_SUBSET_COST = 16


@dataclass(frozen=True)
class Band:
    """Sets of ``low`` to ``high`` shingles, and how their universe is split."""

    index: int
    low: int
    high: int
    segments: int
    deletions: bool


@dataclass(frozen=True)
class Threshold:
    """Similar: ``den * |A and B| >= num * |A or B|``."""

    num: int
    den: int

    def differences(self, size: int) -> int:
        """The most shingles in which a set of this size differs from a similar one that is no larger."""
        return 2 * size * (self.den - self.num) // (self.den + self.num)

    def similar(self, both: int, a: int, b: int) -> bool:
        return self.den * both >= self.num * (a + b - both)


def _few(mean: float, most: int) -> float:
    """Share of segments with at most so many shingles."""
    return math.exp(-mean) * sum(mean ** k / math.factorial(k) for k in range(most + 1))


@lru_cache(maxsize=None)
def bands(limit: Threshold) -> tuple[Band, ...]:
    """Size bands with the cheaper way to cover each one's number of differences."""
    found, low = [], 1
    while low < 1 << 40:
        high = max(low, math.ceil(low * BAND_RATIO) - 1)
        needed = limit.differences(high) + 1
        subsets, paired = needed * 5 // 4 + 2, needed * 5 // 8 + 1
        plain = subsets * (1 + COMMON_SUBSET_COST * _few(high / subsets, 1))
        deleted = paired * (1 + COMMON_SUBSET_COST * _few(high / paired, 2)) + high
        found.append(Band(len(found), low, high, 0 if needed == 1 else min(subsets, paired) if deleted < plain else subsets, deleted < plain))
        low = high + 1
    return tuple(found)


def band_keys(hashes: np.ndarray, band: Band) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a set in one band's universe, the segment of each, and the number
    of differences that each segment covers if none of its keys match."""
    place = ((hashes >> np.uint64(32)) * np.uint64(band.segments)) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    segment = place[starts]
    values = mix(hashes)
    sums = np.add.reduceat(values, starts) + mix(segment + np.uint64(band.index << 40))
    if not band.deletions:
        return mix(sums), segment, np.ones(len(segment), np.int64)
    counts = np.diff(np.append(starts, len(hashes)))
    many = np.repeat(counts, counts) > 1
    without = (np.repeat(sums, counts) - values)[many]
    return mix(np.concatenate([sums, without])), np.concatenate([segment, place[many]]), np.minimum(counts, 2)


def _set_id(hashes: np.ndarray) -> int:
    return int(mix(np.add.reduce(mix(hashes + np.uint64(1)), keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0])


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _sets(width: int, limit: Threshold):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, lows = bands(limit), np.array([b.low for b in bands(limit)])
        for batch in slices(batches):
            ids, sizes, uncovered = [], [], []
            for hashes in shingles(words_of(batch.column("text")), width):
                n, covered = len(hashes), True
                if n and (band := plan[np.searchsorted(lows, n, "right") - 1]).segments:
                    covered = band_keys(hashes, band)[2].sum() > limit.differences(n)
                ids.append(_set_id(hashes) if n else None)
                sizes.append(n)
                uncovered.append(not covered)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(uncovered, pa.bool_())],
                ["doc_id", "set_id", "n_shingles", "uncovered"])
    return run


def _keys(width: int, limit: Threshold):
    """``key, set_id, segment, covers, spare``; the last three are -1 where a set
    only answers larger ones.  A set met again in the same task is left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, lows = bands(limit), np.array([b.low for b in bands(limit)])
        seen: set[int] = set()
        for batch in slices(batches):
            keys, sets, place = [], [], []
            for hashes in shingles(words_of(batch.column("text")), width):
                n = len(hashes)
                if not n or (me := _set_id(hashes)) in seen:
                    continue
                seen.add(me)
                own = int(np.searchsorted(lows, n, "right")) - 1
                for band in plan[own:]:
                    if band.low * limit.num > n * limit.den:
                        break
                    if not band.segments:
                        continue
                    key, segment, covers = band_keys(hashes, band)
                    keys.append(key)
                    sets.append(np.full(len(key), me, np.int64))
                    if band.index == own:
                        spare = max(0, int(covers.sum()) - limit.differences(n) - 1)
                        first = segment[:len(covers)]
                        weight = covers[np.searchsorted(first, segment)]
                        place.append((np.int64(spare) << 34) + (segment.astype(np.int64) << 2) + weight)
                    else:
                        place.append(np.full(len(key), -1, np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays([_signed(np.concatenate(keys)), pa.array(np.concatenate(sets)), pa.array(np.concatenate(place))], ["key", "set_id", "place"])
    return run


def _hashes(width: int, wanted: Members):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").filter(pa.array(wanted.may_hold(batch.column("row").to_numpy())))
            found = [h for h in shingles(words_of(texts), width) if len(h)]
            if found:
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(h) for h in found], pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), _signed(np.concatenate(found)))],
                    ["set_id", "hashes"])
    return run


def _verify(limit: Threshold):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("left", "right"):
                lists = batch.column(name)
                sides.append((lists.flatten().to_numpy(), np.cumsum([0, *lists.value_lengths().to_pylist()])))
            (x, i), (y, j) = sides
            keep = []
            for k in range(batch.num_rows):
                a, b = x[i[k]:i[k + 1]], y[j[k]:j[k + 1]]
                both = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
                keep.append(limit.similar(both, len(a), len(b)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _links(pairs: DataFrame, texts: DataFrame, limit: Threshold) -> DataFrame:
    """Those of ``pairs(a, b)`` whose shingle sets are similar."""
    full = (pairs.join(texts.select(F.col("set_id").alias("a"), F.col("hashes").alias("left")), "a")
            .join(texts.select(F.col("set_id").alias("b"), F.col("hashes").alias("right")), "b"))
    return full.mapInArrow(_verify(limit), "a long, b long")


def linked_documents(docs: DataFrame, width: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    Documents link when ``den * |A and B| >= num * |A or B|`` over their sets of
    ``width``-word shingles; ``component_id`` is the smallest id reachable by
    links.  A null or blank text has no shingles and keeps its own id.  Repeated
    rows stay, each with its group.  A row without an id gets the smallest id
    among equal texts and what they link to, or null if there is none.  Other
    columns are ignored.
    """
    limit = Threshold(num, den)
    texts = docs.select("doc_id", "text")
    rows = stored(texts.mapInArrow(_sets(width, limit), f"doc_id {dict(docs.dtypes)['doc_id']}, set_id long, n_shingles long, uncovered boolean"), "shingle-sets")
    sets = rows.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("uncovered").alias("uncovered"))

    entries = stored(_askers(stored(_shared_keys(texts, width, limit), "shared-keys")), "candidate-keys")
    asking = stored(_asking_and_near_sizes(sets, limit), "uncovered-sets")

    needed = entries.select("set_id").unionByName(asking.select("set_id")).distinct()
    wanted = members(sets.join(needed, "set_id", "left_semi").select(F.xxhash64("doc_id")))
    found = docs.select("text", F.xxhash64("doc_id").alias("row")).mapInArrow(_hashes(width, wanted), "set_id long, hashes array<long>")
    hashes = stored(found.join(needed, "set_id", "left_semi").groupBy("set_id").agg(F.first("hashes").alias("hashes")), "shingles")

    uncovered = stored(_uncovered_pairs(asking, hashes, limit), "uncovered-pairs")
    entries = stored(_near_enough(entries, hashes, limit), "near-keys")
    first = stored(entries.select(*ordered("centre", "set_id")).filter("a <> b").unionByName(uncovered).distinct(), "first-pairs")
    links = stored(_links(first, hashes, limit), "first-links")
    most = "least(shared, other_shared)"
    rest = pairs_between_groups(entries, links, f"{den} * {most} >= {num} * (n + other_n - {most})").join(first, ["a", "b"], "left_anti")
    links = links.unionByName(_links(rest, hashes, limit))

    nodes = connected_components(links).select(F.col("node").cast("long").alias("set_id"), "component")
    nodes = nodes.join(sets.select("set_id", "doc_id"), "set_id")
    smallest = nodes.groupBy("component").agg(F.min("doc_id").alias("linked_id"))
    linked = nodes.join(smallest, "component").select("set_id", "linked_id")
    own = sets.select("set_id", F.col("doc_id").alias("own_id"))
    return (rows.join(own.join(linked, "set_id", "left"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("linked_id", "own_id", "doc_id").alias("component_id")))


def _shared_keys(texts: DataFrame, width: int, limit: Threshold) -> DataFrame:
    """Keys that several different sets have, with the number of rows of each."""
    key = Window.partitionBy("key")
    return (texts.mapInArrow(_keys(width, limit), "key long, set_id long, place long")
            .select("*", F.min("set_id").over(key).alias("low"), F.max("set_id").over(key).alias("high"), F.count("*").over(key).alias("cost"))
            .filter("low <> high").select("key", "set_id", "place", "cost"))


def _askers(shared: DataFrame) -> DataFrame:
    """``key, set_id, asks`` for keys that at least one set probes.  Each
    set leaves out its costliest segments, as many as it can spare."""
    shared = shared.withColumn("segment", F.expr("if(place < 0, null, shiftright(place, 2) & 4294967295)"))
    costliest = Window.partitionBy("set_id").orderBy(F.desc("cost"), "segment")
    probed = (shared.filter("place >= 0").groupBy("set_id", "segment")
              .agg(F.sum("cost").alias("cost"), F.first(F.expr("place & 3")).alias("covers"), F.first(F.expr("shiftright(place, 34)")).alias("spare"))
              .withColumn("left_out", F.sum("covers").over(costliest))
              .filter("left_out > spare").select("set_id", "segment", F.lit(True).alias("asks")))
    key = Window.partitionBy("key")
    return (shared.join(probed, ["set_id", "segment"], "left")
            .select("key", "set_id", F.coalesce("asks", F.lit(False)).alias("asks"))
            .select("*", F.max("asks").over(key).alias("asked"))
            .filter("asked").drop("asked"))


def _near_enough(entries: DataFrame, hashes: DataFrame, limit: Threshold) -> DataFrame:
    """``entries`` without sets that have too many shingles of their own to be
    similar to any set of their key, and with each key's ``centre``, the set that
    has the fewest.

    Of n shingles, u in no other candidate, at most n - u can be shared.  So a
    heavily changed copy in a large group is set aside without comparing it with
    every member, and the others are all likely to link to the centre.
    """
    alone = (hashes.select("set_id", F.explode("hashes").alias("hash")).groupBy("hash").agg(F.count("*").alias("sets"), F.min("set_id").alias("set_id"))
             .filter("sets = 1").groupBy("set_id").agg(F.count("*").alias("own")))
    sizes = hashes.select("set_id", F.size("hashes").cast("long").alias("n")).join(alone, "set_id", "left").select("set_id", "n", F.coalesce("own", F.lit(0)).alias("own"))
    key = Window.partitionBy("key")
    return (entries.join(sizes.withColumn("shared", F.expr("n - own")), "set_id").withColumn("least", F.min("n").over(key))
            .filter(f"{limit.den} * shared >= {limit.num} * (greatest(shared, least) + own)")
            .select("key", "set_id", "asks", "n", "shared", F.min(F.struct("own", "set_id")).over(key)["set_id"].alias("centre")))


def _asking_and_near_sizes(sets: DataFrame, limit: Threshold) -> DataFrame:
    """``set_id, n, uncovered`` of the very rare sets whose shingles fall into too few
    segments to cover the bound, and of all sets of a size that can be similar."""
    smaller = F.explode(F.sequence(F.ceil(F.col("n") * limit.num / limit.den), F.col("n")))
    sizes = sets.filter("uncovered").select("n").distinct().select(smaller.alias("n")).distinct()
    return sets.select("set_id", "n", "uncovered").join(sizes, "n", "left_semi")


def _uncovered_pairs(asking: DataFrame, hashes: DataFrame, limit: Threshold) -> DataFrame:
    """Pairs of an uncovered set and another set that has one of its rarest shingles.

    A similar set lacks at most ``missing`` shingles of the uncovered one, so it has at
    least one of any ``missing + 1``.
    """
    rows = asking.join(hashes, "set_id").select("set_id", "n", "uncovered", F.explode("hashes").alias("hash"))
    often = rows.groupBy("hash").agg(F.count("*").alias("sets"))
    rarest = Window.partitionBy("set_id").orderBy("sets", "hash")
    missing = F.col("n") - F.ceil(F.col("n") * limit.num / limit.den)
    probes = (rows.filter("uncovered").join(often.filter("sets > 1"), "hash", "left").fillna(1, ["sets"])
              .withColumn("place", F.row_number().over(rarest)).filter(F.col("place") <= missing + 1)
              .select("hash", F.col("set_id").alias("asking"), F.col("n").alias("most")))
    return probes.join(rows.select("hash", "set_id", "n"), "hash").filter(f"asking <> set_id and n <= most and {limit.den} * n >= {limit.num} * most").select(*ordered("asking", "set_id")).distinct()


def one_of_each_group(docs: DataFrame, width: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """``docs`` with only the document of smallest id of each linked group.  Rows
    that share an id count as one document, and one of them stays.  Rows without an
    id stay."""
    groups = stored(linked_documents(docs.filter("doc_id is not null"), width, num, den), "groups")
    kept = docs.join(groups.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = groups.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return (kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
            .unionByName(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of each document by similarity of at least 0.85 on four-word shingles."""
    return linked_documents(read_table(spark, data_dir, "documents"), width=4, num=85, den=100)
