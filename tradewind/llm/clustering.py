"""Centroid clustering over a vector file of short codes.

Each component of a vector is stored as the number of one of 64 cells.  Tables
of what a cell adds to the distance from each centroid, at least and at most,
turn a code into one interval per centroid.  Where these intervals don't overlap,
the nearest centroid is known from the code alone; only elsewhere is the full
vector looked at.  Full vectors are stored, beside their codes, only if a cell
of theirs holds more than one value.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.storage import read_table, stored

DIMENSIONS = 64
CENTROIDS = 16
ROUNDS = 3
#: Components become whole numbers of this part of one.
STEPS = 64
#: Larger components would make squared distances that no long can hold.
LARGEST = 1 << 26
CELL_BITS = 6
CELLS = 1 << CELL_BITS
#: Vectors, picked by hash, whose range of values sets the width of the cells.
SAMPLE = 1024
#: Vectors handled at a time.
ROWS = 2048


class Cells:
    """For each dimension, equal cells around the middle of its values; the first and
    the last take all that lies beyond."""

    def __init__(self, sample: np.ndarray) -> None:
        low, high = (np.quantile(sample, q, axis=0) for q in (0.002, 0.998))
        self.width = np.maximum(1, np.ceil((high - low + 1) / (CELLS - 2))).astype(np.int64)
        self.start = np.floor((low + high) / 2).astype(np.int64) - self.width * (CELLS // 2 - 1)
        edges = self.start[:, None] + self.width[:, None] * np.arange(CELLS - 1)
        outer = np.full((len(edges), 1), LARGEST)
        #: Smallest and largest value of each cell of each dimension.
        self.least, self.most = np.hstack([-outer, edges]), np.hstack([edges - 1, outer])

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors - self.start) // self.width + 1, 0, CELLS - 1)

    def exact(self, cells: np.ndarray) -> np.ndarray:
        """True for vectors whose cells all hold a single value."""
        return (self.least == self.most)[np.arange(cells.shape[1]), cells].all(axis=1)


def packed_cells(cells: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(cells.astype(np.uint8)[:, :, None], axis=2)[:, :, 8 - CELL_BITS:]
    return np.packbits(bits.reshape(len(cells), -1), axis=1)


def unpacked_cells(codes: np.ndarray, dimensions: int) -> np.ndarray:
    bits = np.unpackbits(codes, axis=1)[:, :dimensions * CELL_BITS].reshape(len(codes), dimensions, CELL_BITS)
    return bits @ (1 << np.arange(CELL_BITS)[::-1])


class Nearest:
    """Finds the nearest of some centroids from codes.  Distances are taken less the
    square of the vector itself, which is the same for all centroids."""

    def __init__(self, cells: Cells, centroids: np.ndarray) -> None:
        self.centroids, self.squares = centroids, (centroids ** 2).sum(axis=1)
        ends = np.stack([-2 * centroids.T[:, None, :] * limit[:, :, None] for limit in (cells.least, cells.most)])
        self.tables = ends.min(axis=0), ends.max(axis=0)

    def find(self, cells: np.ndarray, full: "Full") -> np.ndarray:
        places = np.arange(cells.shape[1])
        least, most = (table[places, cells].sum(axis=1) + self.squares for table in self.tables)
        nearest = least.argmin(axis=1)
        overlap = (least <= most.min(axis=1)[:, None]).sum(axis=1) > 1
        if len(rows := np.flatnonzero(overlap & full.stored)):
            nearest[rows] = (self.squares - 2 * full.take(rows) @ self.centroids.T).argmin(axis=1)
        return nearest


class Full:
    """The vectors of a batch: from their codes where these are exact, else as stored."""

    def __init__(self, cells: Cells, codes: np.ndarray, column: pa.Array) -> None:
        self.cells, self.codes, self.column = cells, codes, column
        self.stored = column.is_valid().to_numpy(zero_copy_only=False)

    def take(self, rows: np.ndarray) -> np.ndarray:
        vectors = self.cells.least[np.arange(self.codes.shape[1]), self.codes[rows]]
        if len(inexact := np.flatnonzero(self.stored[rows])):
            data = b"".join(self.column.take(pa.array(rows[inexact])).to_pylist())
            vectors[inexact] = np.frombuffer(data, "<i4").reshape(len(inexact), -1)
        return vectors


def _parts(batches: Iterator[pa.RecordBatch], cells: Cells) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Full]]:
    dimensions = len(cells.start)
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS):
            batch = whole.slice(start, ROWS)
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            numbers = unpacked_cells(codes, dimensions)
            yield batch, numbers, Full(cells, numbers, batch.column("vector"))


def whole_numbers(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id, vector``: components in whole steps.  Vectors of another length, with a
    null, NaN or infinite component or with one beyond ``LARGEST`` steps are left out."""
    value = F.col("embedding").cast("array<double>")
    usable = (F.size(value) == dimensions) & F.forall(value, lambda x: F.coalesce(F.abs(x) < LARGEST // STEPS, F.lit(False)))
    return vectors.select("vec_id", value.alias("embedding")).filter(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * STEPS).cast("int")).alias("vector"))


def vector_file(vectors: DataFrame, cells: Cells) -> DataFrame:
    """``vec_id, code, vector`` of whole-number vectors; ``vector`` is null where the code is exact."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            numbers = cells.of(values)
            full = [None if exact else v.astype("<i4").tobytes() for exact, v in zip(cells.exact(numbers).tolist(), values)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([c.tobytes() for c in packed_cells(numbers)], pa.binary()), pa.array(full, pa.binary())], ["vec_id", "code", "vector"])
    return vectors.mapInArrow(run, f"vec_id {dict(vectors.dtypes)['vec_id']}, code binary, vector binary")


def _changes(table: DataFrame, cells: Cells, before: np.ndarray | None, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By how much the number of vectors of each centroid, and their sum, differ from
    those for the centroids of the round before.  Vectors that stay aren't looked at."""
    k, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dimensions + 1), np.int64)
        new, old = Nearest(cells, centroids), before is not None and Nearest(cells, before)
        for _, numbers, full in _parts(batches, cells):
            to = new.find(numbers, full)
            origin = old.find(numbers, full) if old else np.full(len(to), -1)
            moved = np.flatnonzero(to != origin)
            counted = np.hstack([np.ones((len(moved), 1), np.int64), full.take(moved)])
            np.add.at(total, to[moved], counted)
            if old:
                np.subtract.at(total, origin[moved], counted)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), *map(pa.array, total.T.copy())], ["cluster", *names])

    names = [f"s{i}" for i in range(dimensions + 1)]
    sums = table.select("code", "vector").mapInArrow(run, f"cluster long, {' long, '.join(names)} long").groupBy("cluster")
    found = np.zeros((k, dimensions + 1), object)
    for row in sums.agg(*(F.sum(F.col(n).cast("decimal(38,0)")).alias(n) for n in names)).collect():
        found[row[0]] = [int(v) for v in row[1:]]
    return found[:, 0], found[:, 1:]


def clustered(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of
    ``vectors(vec_id, embedding)``, by squared Euclidean distance in whole steps.

    The first centroids are the ``k`` vectors whose ids have the smallest hashes, fewer
    if there are fewer vectors.  Of equally near centroids the first counts; one
    without vectors stays where it is.  Repeated rows count each for itself, and an id
    may be null.  Vectors that ``whole_numbers`` leaves out have no row, and an empty
    table gives an empty one.  Other columns are ignored.
    """
    usable = whole_numbers(vectors, dimensions)
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(order, "vector").limit(max(SAMPLE, k)).toArrow().column("vector").to_pylist()
    sample = np.array(first or np.zeros((1, dimensions)), np.int64)
    cells, centroids, before = Cells(sample), sample[:k], None
    table = stored(vector_file(usable, cells), "vector-codes")
    counts, sums = np.zeros(len(centroids), object), np.zeros(centroids.shape, object)
    for _ in range(rounds):
        more, change = _changes(table, cells, before, centroids)
        counts, sums, before = counts + more, sums + change, centroids
        centroids = np.array([s // n if n else c for n, s, c in zip(counts, sums, centroids)], np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Nearest(cells, centroids)
        for batch, numbers, full in _parts(batches, cells):
            cluster = nearest.find(numbers, full)
            distance = ((full.take(np.arange(len(cluster))) - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = stored(table.mapInArrow(assign, f"vec_id {dict(table.dtypes)['vec_id']}, cluster int, distance long"), "vector-clusters")
    inertia = {r[0]: int(r[1]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    about = [(c, inertia.get(c, 0), sum(inertia.values()), sha256(",".join(map(str, v)).encode()).hexdigest()) for c, v in enumerate(centroids.tolist())]
    # One row for each centroid.
    facts = found.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding, with its distance and how tight the clusters are."""
    return clustered(read_table(spark, data_dir, "embeddings"))
