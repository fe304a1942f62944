"""Estimates within their stated error bounds; models beat simple baselines."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tradewind import runners
from tradewind.functions.exprs import month_start
from tradewind.sources.catalog import open_dataset


def test_distinct_buyers_within_bound(spark, sf001):
    db = open_dataset(spark, sf001)
    exact = (db["order_headers"].join(db["customers"], "customer_id")
             .groupBy(month_start("order_purchase_timestamp").alias("month"))
             .agg(F.count_distinct("customer_unique_id").alias("exact")))
    got = runners.approx_distinct_buyers_by_month(spark, sf001)
    rows = got.join(exact, got["month"].eqNullSafe(exact["month"]), "full").collect()
    for r in rows:
        assert r.approx_buyers is not None and r.exact is not None
        tol = 2 if r.exact < 40 else 0.05 * r.exact
        assert abs(r.approx_buyers - r.exact) <= tol


def test_price_quantiles_rank_bound(spark, sf001):
    db = open_dataset(spark, sf001)
    got = {r.category: r for r in runners.approx_price_quantiles_by_category(spark, sf001).collect()}
    items = (db["order_items"].join(db["products"], "product_id")
             .join(db["product_category_name_translation"], "product_category_name", "left")
             .select(F.coalesce("product_category_name_english", F.lit("(unknown)")).alias("category"), "price")
             .filter(F.col("price").isNotNull()).collect())
    per = {}
    for r in items:
        per.setdefault(r.category, []).append(r.price)
    for cat, prices in per.items():
        prices.sort()
        n = len(prices)
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90)):
            assert v in prices
            ranks = [i for i, p in enumerate(prices, start=1) if p == v]
            assert any(abs(rank - q * n) <= slack + 1 for rank in ranks)


def test_heavy_hitters(spark, sf001):
    items = spark.read.parquet(f"{sf001}/order_items.parquet")
    n = items.count()
    exact = {r.seller_id: r["count"] for r in items.groupBy("seller_id").count().collect()}
    got = {r.seller_id: r.approx_items for r in runners.approx_heavy_hitter_sellers(spark, sf001).collect()}
    assert all(s in got for s, c in exact.items() if c >= 0.01 * n)
    assert all(exact[s] >= 0.005 * n and abs(c - exact[s]) <= 0.005 * n for s, c in got.items())
    assert max(exact, key=exact.get) in got


def test_sample_is_sub_multiset(spark, sf001):
    sample = runners.sample_order_items(spark, sf001)
    items = spark.read.parquet(f"{sf001}/order_items.parquet")
    assert sample.exceptAll(items).count() == 0
    n = items.count()
    sd = (n * 0.01 * 0.99) ** 0.5
    assert abs(sample.count() - n * 0.01) <= 4 * sd
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, runners.sample_order_items(spark, sf001).collect()))


def test_sampled_revenue_within_design_error(spark):
    """The estimate is unbiased and within four of its own standard errors.

    The standard error of a Bernoulli(p) order sample's total is
    sqrt((1 - p) / p * sum of squared order revenues).
    """
    import os
    from tradewind.plans.estimates import sampled_revenue_by_state
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    db = open_dataset(spark, sf)
    per_order = db["order_items"].groupBy("order_id").agg(F.sum("price").alias("rev"))
    exact = (per_order.join(db["order_headers"], "order_id").join(db["customers"], "customer_id")
             .groupBy("customer_state")
             .agg(F.sum("rev").alias("exact"), F.count(F.lit(1)).alias("n_orders"),
                  F.sum(F.col("rev") * F.col("rev")).alias("sq")))
    big = [r for r in exact.collect() if r.n_orders >= 2000]
    assert big
    seeds = range(1, 21)
    runs = [{r.customer_state: r.est_revenue for r in sampled_revenue_by_state(db, 0.05, s).collect()}
            for s in seeds]
    for r in big:
        se = ((1 - 0.05) / 0.05 * float(r.sq)) ** 0.5
        ests = [run.get(r.customer_state, 0.0) for run in runs]
        assert all(abs(e - float(r.exact)) <= 4 * se for e in ests)
        assert abs(sum(ests) / len(ests) - float(r.exact)) <= 4 * se / len(ests) ** 0.5


def test_review_score_model_beats_median(spark, sf001):
    pred = runners.predict_review_score(spark, sf001)
    r = spark.read.parquet(f"{sf001}/order_reviews.parquet")
    o = spark.read.parquet(f"{sf001}/order_headers.parquet").select("order_id")
    cut = F.lit("2019-07-01").cast("timestamp_ntz")
    test_rows = r.filter(F.col("review_creation_date") >= cut).join(o, "order_id")
    assert pred.count() == test_rows.count()
    train = r.filter((F.col("review_creation_date") < cut) & F.col("review_score").isNotNull()).join(o, "order_id")
    median = train.approxQuantile("review_score", [0.5], 0.0)[0]
    scored = test_rows.filter(F.col("review_score").isNotNull())
    base = scored.agg(F.avg(F.abs(F.col("review_score") - F.lit(median)))).first()[0]
    p = pred.groupBy("review_id", "order_id").agg(F.first("predicted_score").alias("p"))
    mae = scored.join(p, ["review_id", "order_id"]).agg(F.avg(F.abs(F.col("review_score") - F.col("p")))).first()[0]
    assert mae <= 0.95 * base


def test_late_delivery_auc(spark, sf001):
    late = runners.predict_late_delivery(spark, sf001)
    o = spark.read.parquet(f"{sf001}/order_headers.parquet").select(
        "order_id", (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
        .cast("double").alias("label"))
    j = late.join(o, "order_id")
    assert j.filter((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="label").evaluate(j)
    assert auc >= 0.6


def test_segments_and_forecast_shape(spark, sf001):
    seg = runners.customer_segments_kmeans(spark, sf001)
    assert seg.count() == seg.select("customer_unique_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(5))
    fc = runners.forecast_monthly_orders(spark, sf001)
    assert fc.filter(F.col("kind") == "forecast").count() == 6
    assert fc.filter((F.col("kind") == "forecast") & (F.col("fitted_orders") < 0)).count() == 0


def test_buyer_seller_components_consistent(spark, sf0001):
    got = runners.buyer_seller_components(spark, sf0001).collect()
    comps = {}
    for r in got:
        comps.setdefault(r.component, []).append(r)
    for comp, members in comps.items():
        assert min(m.seller_id for m in members) == comp
        assert all(m.n_sellers == len(members) for m in members)


def test_buyer_seller_components_match_union_find(spark, sf0001):
    t = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("order_items", "order_headers", "customers")}
    pairs = (t["order_items"].join(t["order_headers"], "order_id").join(t["customers"], "customer_id")
             .filter("customer_unique_id is not null").select("seller_id", "customer_unique_id").distinct().collect())
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for seller, person in pairs:
        parent[root(("s", seller))] = root(("p", person))
    groups = {}
    for node in list(parent):
        groups.setdefault(root(node), []).append(node)
    want = set()
    for nodes in groups.values():
        sellers = [n for kind, n in nodes if kind == "s"]
        want |= {(s, min(sellers), len(sellers), len(nodes) - len(sellers)) for s in sellers}
    assert {tuple(r) for r in runners.buyer_seller_components(spark, sf0001).collect()} == want
