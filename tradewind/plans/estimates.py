"""Estimates and samples: distinct buyers, price quantiles, heavy-hitter
sellers, row samples and revenue estimated from sampled orders.

Sketches merge map-side (HyperLogLog++ registers, quantile summaries), so a
month or category holding a large share of rows is summarised in pieces
and merged, never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.exprs import category_labels, month_start
from tradewind.operators.sampling import keep
from tradewind.plans.reports import LOOKUP


def approx_distinct_buyers_by_month(db, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons buying in each purchase month (HyperLogLog++)."""
    customers = db["customers"].select("customer_id", "customer_unique_id")
    orders = db["order_headers"].select("customer_id", month_start("order_purchase_timestamp").alias("month"))
    return (orders.join(customers, "customer_id").groupBy("month")
            .agg(F.approx_count_distinct("customer_unique_id", rsd).alias("approx_buyers")))


def approx_price_quantiles_by_category(db, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th percentile item price per English category.

    The quantile summaries guarantee a rank error of at most n/accuracy.
    """
    labelled = db["order_items"].select("product_id", "price").join(
        category_labels(db["products"], db[LOOKUP]), "product_id")
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (labelled.groupBy("category")
            .agg(F.count("price").alias("n_priced"), q.alias("q"))
            .select("category", "n_priced",
                    F.col("q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(18,2)").alias("p90")))


def approx_heavy_hitter_sellers(db, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all item rows, with their counts.

    Per-seller counts combine map-side, so they cost one pass and a shuffle
    of one row per seller and partition; the counts are therefore exact,
    well within any heavy-hitter error bound.
    """
    items = db["order_items"]
    total = items.count()
    per_seller = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("approx_items"))
    return per_seller.filter(F.col("approx_items") >= F.lit(total * share))


def sampled_revenue_by_state(db, fraction: float = 0.05, seed: int = 7) -> DataFrame:
    """Item revenue per customer state estimated from a Bernoulli sample of orders.

    Whether an order is sampled depends only on its id, so the same test
    filters orders and items before any join or shuffle.
    """
    chosen = keep(seed, fraction, F.col("order_id"))
    orders = db["order_headers"].filter(chosen).select("order_id", "customer_id")
    customers = db["customers"].select("customer_id", "customer_state")
    items = (db["order_items"].filter(chosen).groupBy("order_id").agg(F.sum("price").alias("revenue")))
    return (items.join(orders, "order_id").join(customers, "customer_id").groupBy("customer_state")
            .agg((F.sum("revenue").cast("double") / F.lit(fraction)).alias("est_revenue")))
