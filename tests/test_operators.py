"""Distributed operators against brute-force versions on small made-up data."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tradewind.operators.graph import _large_star, connected_components
from tradewind.operators.ranking import with_input_position, with_position, with_previous
from tradewind.operators.sampling import bernoulli_rows, read_with_row_identity


def _data(spark, n=3000, seed=1):
    rnd = random.Random(seed)
    # One hot group holding a third of the rows, the rest spread out.
    rows = [("hot" if i % 3 == 0 else f"g{rnd.randrange(200)}", rnd.randrange(50), f"id{i:05d}", rnd.randrange(100))
            for i in range(n)]
    return rows, spark.createDataFrame(rows, "g string, t int, id string, v int").repartition(7)


def test_with_position_and_running_total(spark):
    rows, df = _data(spark)
    out = with_position(df, [F.desc("t"), F.asc("id")], "pos", running={"cum": "v"}, count_col="n").collect()
    want = sorted(rows, key=lambda r: (-r[1], r[2]))
    got = sorted(out, key=lambda r: r.pos)
    assert [r.id for r in got] == [r[2] for r in want]
    assert [r.pos for r in got] == list(range(1, len(rows) + 1))
    running = 0
    for r, w in zip(got, want):
        running += w[3]
        assert r.cum == running and r.cum_total == sum(x[3] for x in rows) and r.n == len(rows)


def test_with_previous_splits_hot_group(spark):
    rows, df = _data(spark)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        out = {r.id: r.prev_id for r in with_previous(df, ["g"], ["t", "id"], ["id"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    by_group = defaultdict(list)
    for r in rows:
        by_group[r[0]].append(r)
    want = {}
    for g, rs in by_group.items():
        prev = None
        for r in sorted(rs, key=lambda r: (r[1], r[2])):
            want[r[2]] = prev
            prev = r[2]
    assert out == want


def test_with_input_position_follows_file_order(spark, tmp_path):
    df = spark.range(0, 5000).withColumn("x", F.col("id") * 2).coalesce(1)
    path = str(tmp_path / "t.parquet")
    df.write.parquet(path)
    read = spark.read.parquet(path)
    got = with_input_position(read, "pos").collect()
    assert all(r.pos == r.id + 1 for r in got) and len(got) == 5000


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    return {n: min(ns) for ns in groups.values() for n in ns}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    # A long chain (many rounds for naive propagation), a star and random edges.
    edges = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(300)]
    edges += [("hub", f"leaf{i}") for i in range(200)]
    edges += [(f"r{rnd.randrange(400)}", f"r{rnd.randrange(400)}") for _ in range(300)]
    edges += [("x", "x")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = _components_brute([(a, b) for a, b in edges if a != b])
    assert got == want


def test_bernoulli_sample_is_split_independent(spark, tmp_path):
    path = str(tmp_path / "rows.parquet")
    # Identical rows repeated many times must still be decided one by one.
    spark.range(0, 200000).select((F.col("id") % 1000).alias("k")).write.parquet(path)
    rows = read_with_row_identity(spark, path, "k long")
    a = sorted(tuple(r) for r in bernoulli_rows(rows, 0.01, 9).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        b = sorted(tuple(r) for r in bernoulli_rows(read_with_row_identity(spark, path, "k long"), 0.01, 9).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert a == b
    n, p = 200000, 0.01
    sd = (n * p * (1 - p)) ** 0.5
    assert abs(len(a) - n * p) <= 4 * sd


def test_assign_surrogate_key(spark):
    from tradewind.operators.ranking import assign_surrogate_key
    df = spark.createDataFrame([(f"k{i:03d}",) for i in range(50)], "k string").repartition(5)
    got = assign_surrogate_key(df, "id", 10, [F.asc("k")]).collect()
    assert sorted((r.id, r.k) for r in got) == [(10 + i, f"k{i:03d}") for i in range(50)]


def test_co_purchase_pairs_pruned_and_exact(spark):
    from collections import Counter
    from itertools import combinations
    from decimal import Decimal
    from tradewind.model import TABLES
    from tradewind.plans.sales import product_co_purchase_pairs
    rnd = random.Random(5)
    rows, baskets = [], {}
    for o in range(1500):
        # Strong pairs among a few popular products, plus a long random tail.
        prods = set(rnd.sample([f"p{i}" for i in range(8)], rnd.randint(0, 4)))
        prods |= {f"q{rnd.randrange(3000)}" for _ in range(rnd.randint(0, 3))}
        baskets[o] = prods
        for i, p in enumerate(sorted(prods) + sorted(prods)[:1], start=1):
            rows.append((f"o{o:05d}", i, p, "s", None, Decimal("1.00"), None))
    # One very large order sends the job through the threshold search.
    big = {f"q{i}" for i in range(0, 3000, 7)} | {"p0", "p1"}
    baskets[99999] = big
    for i, p in enumerate(sorted(big), start=1):
        rows.append(("o99999", i, p, "s", None, Decimal("1.00"), None))
    db = {"order_items": spark.createDataFrame(rows, TABLES["order_items"].schema)}
    counts = Counter(pair for prods in baskets.values() for pair in combinations(sorted(prods), 2))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    # n = 100 reaches into the sparse tail; n = 20 can stop at a high
    # threshold; a zero budget forces the search down from the top.
    for n in (100, 20):
        for budget in (4, 0):
            got = [((r.product_a, r.product_b), r.n_orders)
                   for r in product_co_purchase_pairs(db, n, budget).collect()]
            assert got == ranked[:n]


def test_with_input_position_follows_part_file_order(spark, tmp_path):
    # Part files of very different sizes: tasks read the largest first.
    path = str(tmp_path / "parts.parquet")
    sizes = [3, 4000, 10, 2500]
    start = 0
    for i, n in enumerate(sizes):
        (spark.range(start, start + n).coalesce(1).write.mode("append").parquet(path))
        start += n
    files = sorted(p.name for p in (tmp_path / "parts.parquet").glob("part-*.parquet"))
    got = with_input_position(spark.read.parquet(path), "pos").collect()
    order = {r.pos: r.id for r in got}
    ids_in_file_order = []
    for name in files:
        ids_in_file_order += [r.id for r in spark.read.parquet(str(tmp_path / "parts.parquet" / name)).collect()]
    assert [order[i] for i in range(1, len(got) + 1)] == ids_in_file_order


def test_edges_of_a_hub_are_split_over_tasks(spark):
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    edges = spark.range(200_000).selectExpr("format_string('n%06d', id + 1) as a", "'n000000' as b").checkpoint()
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        star = _large_star(edges)
        assert star.count() == 200_000
        star.collect()
        assert "skew=true" in star._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_numbering_rows_does_not_shuffle_them(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(20).repartition(3).write.parquet(path)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for tables too large to be sent to every task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = with_input_position(spark.read.parquet(path), "pos")
        assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.pos for r in numbered.collect()) == list(range(1, 21))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
