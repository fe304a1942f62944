"""Learned views: buyer segments, review-score and late-delivery models,
and a monthly order forecast.

All models train with Spark ML on features computed by DataFrame plans;
features use only what was known at the moment of the prediction (the
review's creation for scores, the purchase for lateness).
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.exprs import month_start, seconds_between
from tradewind.operators.ranking import with_input_position
from tradewind.plans.customers import RFM_AS_OF, person_orders
from tradewind.plans.geography import zip_prefix_centroids
from tradewind.functions.geo import haversine_km
from tradewind.session import checkpoint_root

# Reviews and orders from this date on are held out for testing.
SPLIT_DATE = dt.datetime(2019, 7, 1)


def _fit(estimator, data: DataFrame):
    """Fit on ``data`` kept in memory (spilling to disk) for the passes the
    estimator makes over it, then release it."""
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(data)
    finally:
        data.unpersist()


def _days(later, earlier):
    return (seconds_between(later, earlier) / F.lit(86400)).cast("double")


def customer_segments_kmeans(db, k: int = 5, seed: int = 11) -> DataFrame:
    """Buying persons clustered on recency, frequency and spend (k-means on
    standardised log features)."""
    spend = db["order_items"].groupBy("order_id").agg(F.sum("price").alias("spent"))
    people = (person_orders(db).join(spend, "order_id", "left").groupBy("customer_unique_id")
              .agg(F.max("order_purchase_timestamp").alias("last"),
                   F.count_distinct("order_id").alias("frequency"),
                   F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(28,2)").alias("monetary"))
              .filter(F.col("last").isNotNull())
              .select("customer_unique_id",
                      F.datediff(F.lit(RFM_AS_OF), F.col("last").cast("date")).cast("int").alias("recency_days"),
                      "frequency", "monetary"))
    feats = people.select("*", F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")).alias("r"),
                          F.log1p(F.col("frequency").cast("double")).alias("f"),
                          F.log1p(F.col("monetary").cast("double")).alias("m"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = _fit(pipe, feats)
    return model.transform(feats).select("customer_unique_id", F.col("segment").cast("int").alias("segment"),
                                         "recency_days", "frequency", "monetary")


def order_facts(db) -> DataFrame:
    """Per order: items, sellers, value, freight and weight."""
    items = db["order_items"].join(db["products"].select("product_id", "product_weight_g"), "product_id", "left")
    return (items.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_items"), F.count_distinct("seller_id").alias("n_sellers"),
                 F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("value"),
                 F.coalesce(F.sum("freight_value"), F.lit(0)).cast("double").alias("freight"),
                 F.coalesce(F.sum("product_weight_g"), F.lit(0)).cast("double").alias("weight")))


SCORE_FEATURES = ["delivered", "delay_days", "wait_days", "promised_days", "n_items", "n_sellers",
                  "value", "freight"]


def _review_features(db) -> DataFrame:
    r = with_input_position(db["order_reviews"], "__pos")
    o = db["order_headers"].select("order_id", "order_purchase_timestamp", "order_delivered_customer_date",
                                   "order_estimated_delivery_date")
    created = F.col("review_creation_date")
    got = F.col("order_delivered_customer_date").isNotNull() & (F.col("order_delivered_customer_date") <= created)
    seen = F.when(got, F.col("order_delivered_customer_date")).otherwise(created)
    return (r.join(o, "order_id").join(order_facts(db), "order_id", "left")
            .select("__pos", "review_id", "order_id", "review_score", created.alias("created"),
                    got.cast("double").alias("delivered"),
                    F.coalesce(_days(seen, "order_estimated_delivery_date"), F.lit(0.0)).alias("delay_days"),
                    F.coalesce(_days(seen, "order_purchase_timestamp"), F.lit(0.0)).alias("wait_days"),
                    F.coalesce(_days("order_estimated_delivery_date", "order_purchase_timestamp"),
                               F.lit(0.0)).alias("promised_days"),
                    *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                      for c in ["n_items", "n_sellers", "value", "freight"]]))


def predict_review_score(db, split: dt.datetime = SPLIT_DATE, seed: int = 5) -> DataFrame:
    """Predicted score (1-5) for every review created on or after ``split``.

    A random forest estimates the score distribution from facts known when
    the review was written; the prediction is that distribution's median,
    which minimises the expected absolute error.
    """
    feats = _review_features(db)
    cut = F.lit(split).cast("timestamp_ntz")
    train = feats.filter((F.col("created") < cut) & F.col("review_score").isNotNull())
    test = feats.filter(F.col("created") >= cut)
    assembler = VectorAssembler(inputCols=SCORE_FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=60, maxDepth=8,
                                    seed=seed)
    model = _fit(Pipeline(stages=[assembler, forest]),
                 train.withColumn("label", F.col("review_score").cast("double")))
    probs = vector_to_array(F.col("probability"))
    scored = model.transform(test).withColumn("p", probs)
    # Cumulative probability over scores 1..5; the median is the first score reaching 0.5.
    cum = [sum_expr(i) for i in range(1, 6)]
    median = F.coalesce(*[F.when(c >= 0.5, F.lit(i)) for i, c in zip(range(1, 6), cum)], F.lit(5))
    return (scored.select("__pos", "review_id", "order_id", median.cast("int").alias("predicted_score"))
            .orderBy("__pos").drop("__pos"))


def sum_expr(upto: int):
    """Probability that the score is at most ``upto`` (classes are scores)."""
    total = None
    for s in range(1, upto + 1):
        term = F.coalesce(F.try_element_at(F.col("p"), F.lit(s + 1)), F.lit(0.0))
        total = term if total is None else total + term
    return total


LATE_FEATURES = ["promised_days", "month", "weekday", "hour", "n_items", "n_sellers", "value",
                 "freight", "weight", "distance_km", "same_state", "customer_state_idx", "seller_state_idx"]


def _order_place_features(db) -> DataFrame:
    """Per order: customer state, main seller state, same-state flag and mean distance."""
    centroids = zip_prefix_centroids(db).select("zip_prefix", "lat", "lng")
    customers = db["customers"].select("customer_id", "customer_state",
                                       F.col("customer_zip_code_prefix").alias("c_zip"))
    sellers = db["sellers"].select("seller_id", "seller_state", F.col("seller_zip_code_prefix").alias("s_zip"))
    per_seller = db["order_items"].groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("k"))
    c = centroids.select(F.col("zip_prefix").alias("c_zip"), F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    o = db["order_headers"].select("order_id", "customer_id").join(customers.join(c, "c_zip", "left"), "customer_id")
    s = centroids.select(F.col("zip_prefix").alias("s_zip"), F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    rows = (per_seller.join(sellers.join(s, "s_zip", "left"), "seller_id", "left").join(o, "order_id")
            .withColumn("km", haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))))
    return (rows.groupBy("order_id")
            .agg(F.first("customer_state", ignorenulls=True).alias("customer_state"),
                 F.min("seller_state").alias("seller_state"),
                 F.max((F.col("seller_state") == F.col("customer_state")).cast("double")).alias("same_state"),
                 F.avg("km").alias("distance_km")))


def predict_late_delivery(db, split: dt.datetime = SPLIT_DATE, seed: int = 3) -> DataFrame:
    """Probability that an order arrives after its estimated date, learned
    from orders purchased before ``split`` and given for those after it."""
    o = db["order_headers"]
    purchase = F.col("order_purchase_timestamp")
    known = (o.filter(purchase.isNotNull() & F.col("order_delivered_customer_date").isNotNull()
                      & F.col("order_estimated_delivery_date").isNotNull())
             .select("order_id", purchase.alias("purchase"),
                     (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
                     .cast("double").alias("label"),
                     _days("order_estimated_delivery_date", "order_purchase_timestamp").alias("promised_days"),
                     F.month(purchase).cast("double").alias("month"),
                     F.dayofweek(purchase).cast("double").alias("weekday"),
                     F.hour(purchase).cast("double").alias("hour")))
    feats = (known.join(order_facts(db), "order_id", "left").join(_order_place_features(db), "order_id", "left")
             .na.fill(0.0, ["n_items", "n_sellers", "value", "freight", "weight", "same_state"])
             .na.fill(-1.0, ["distance_km"]).na.fill("?", ["customer_state", "seller_state"]))
    # Stored once: training and scoring both read it.
    checkpoint_root(o.sparkSession)
    feats = feats.checkpoint()
    cut = F.lit(split).cast("timestamp_ntz")
    train = feats.filter(F.col("purchase") < cut)
    test = feats.filter(F.col("purchase") >= cut)
    stages = [
        StringIndexer(inputCol="customer_state", outputCol="customer_state_idx", handleInvalid="keep"),
        StringIndexer(inputCol="seller_state", outputCol="seller_state_idx", handleInvalid="keep"),
        VectorAssembler(inputCols=LATE_FEATURES, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=4, maxBins=64, seed=seed),
    ]
    model = _fit(Pipeline(stages=stages), train)
    return model.transform(test).select(
        "order_id", vector_to_array(F.col("probability"))[1].alias("p_late"))


def forecast_monthly_orders(db, horizon: int = 6) -> DataFrame:
    """Monthly order counts with a forecast for the next ``horizon`` months.

    A linear trend plus a month-of-year effect is fitted to the monthly
    history (one row per month, so the fit is small whatever the data size).
    """
    months = (db["order_headers"].filter(F.col("order_purchase_timestamp").isNotNull())
              .groupBy(month_start("order_purchase_timestamp").alias("month"))
              .agg(F.count(F.lit(1)).alias("n_orders")))
    last = months.agg(F.max("month").alias("last"))
    future = last.select(F.explode(F.sequence(
        F.add_months(F.col("last").cast("date"), 1), F.add_months(F.col("last").cast("date"), horizon),
        F.expr("interval 1 month"))).alias("day")).select(F.col("day").cast("timestamp_ntz").alias("month"))
    rows = (months.withColumn("kind", F.lit("actual"))
            .unionByName(future.withColumn("n_orders", F.lit(None).cast("bigint"))
                         .withColumn("kind", F.lit("forecast"))))
    # Absolute month number: the trend term.
    t = F.year("month") * 12 + F.month("month")
    rows = rows.withColumn("t", t.cast("double"))
    for m in range(2, 13):
        rows = rows.withColumn(f"m{m}", (F.month("month") == m).cast("double"))
    assembler = VectorAssembler(inputCols=["t"] + [f"m{m}" for m in range(2, 13)], outputCol="features")
    train = assembler.transform(rows.filter(F.col("kind") == "actual")).withColumn(
        "label", F.col("n_orders").cast("double"))
    model = _fit(LinearRegression(featuresCol="features", labelCol="label", regParam=0.1), train)
    scored = model.transform(assembler.transform(rows))
    return scored.select("month", "kind", "n_orders",
                         F.greatest(F.round("prediction"), F.lit(0.0)).cast("bigint").alias("fitted_orders"))
