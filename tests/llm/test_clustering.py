from hashlib import sha256

import numpy as np
import pytest

from tradewind.llm.clustering import Cells, clustered, packed_cells, unpacked_cells

SCHEMA = "vec_id long, embedding array<double>, cluster string, code string"


def plain(rows, dimensions, k=16, rounds=3):
    """All distances computed in full."""
    kept = [(i, [int(np.floor(64 * x)) for x in v]) for i, v, *_ in rows if v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    vectors = np.array([v for _, v in kept])
    centroids = vectors[:k].copy()
    nearest = lambda: ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        at = nearest().argmin(axis=1)
        for c in set(at.tolist()):
            members = vectors[at == c]
            centroids[c] = members.sum(axis=0) // len(members)
    distances = nearest()
    at = distances.argmin(axis=1)
    own = distances.min(axis=1)
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return sorted((i, int(c), int(d), int(own[at == c].sum()), int(own.sum()), digest[c]) for (i, _), c, d in zip(kept, at, own))


@pytest.mark.parametrize("spread", [0.1, 30.0])
def test_same_as_full_distances(spark, spread):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(0, spread, 8) + (i % 5) * spread).tolist(), "x", None) for i in range(700)]
    rows += [(7, rows[7][1], None, None)] * 3 + [(900 + i, rows[0][1], None, None) for i in range(200)]
    rows += [(2000, None, None, None), (2001, [], None, None), (2002, [1.0] * 7, None, None), (2003, [None] + [0.0] * 7, None, None),
             (2004, [float("nan")] + [0.0] * 7, None, None), (2005, [float("-inf")] + [0.0] * 7, None, None)]
    found = clustered(spark.createDataFrame(rows, SCHEMA).repartition(3), dimensions=8)
    assert sorted(map(tuple, found.collect())) == plain(rows, 8)


def test_few_vectors_and_none(spark):
    rows = [(1, [0.5, -0.5], None, None), (2, [0.5, -0.5], None, None), (3, [9.0, 9.0], None, None)]
    assert sorted(map(tuple, clustered(spark.createDataFrame(rows, SCHEMA), dimensions=2).collect())) == plain(rows, 2)
    assert clustered(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vectors_too_large_for_a_distance_are_left_out(spark):
    rows = [(1, [0.5, 0.5], None, None), (2, [1e300, 0.0], None, None)]
    assert [r.vec_id for r in clustered(spark.createDataFrame(rows, SCHEMA), dimensions=2).collect()] == [1]


def test_codes_hold_their_values():
    rng = np.random.default_rng(6)
    vectors = rng.integers(-500, 500, (300, 9))
    cells = Cells(vectors[:50])
    numbers = unpacked_cells(packed_cells(cells.of(vectors)), 9)
    places = np.arange(9)
    assert (cells.least[places, numbers] <= vectors).all() and (vectors <= cells.most[places, numbers]).all()
