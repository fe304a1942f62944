"""The standard marketplace reports: revenue, order value, payment mix,
delivery speed, review scores, monthly trend, price bands and previews.

Money is exact: sums stay decimal and means divide an exact sum by a count
once, rounding to two places with halves away from zero.  Descending
measures put NULL first; ties are broken by the group key so that top-k
cuts are reproducible.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.exprs import (
    category_labels, exact_mean, month_start, round2, rounded_ratio, seconds_between,
)

LOOKUP = "product_category_name_translation"

#: Lower edges of the price bands above the first.
PRICE_EDGES = (50, 100, 200, 500)


def items_per_product(db) -> DataFrame:
    """Item rows and price sum per product_id (map-side partial aggregation)."""
    return (db["order_items"].groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("revenue")))


def top_categories_revenue(db, n: int = 20) -> DataFrame:
    """Item revenue per English category name, highest first, top ``n``."""
    labelled = items_per_product(db).join(category_labels(db["products"], db[LOOKUP]), "product_id")
    return (labelled.groupBy("category").agg(F.sum("revenue").alias("revenue"))
            .select("category", round2("revenue").alias("revenue"))
            .orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last("category"))
            .limit(n))


def top_sellers_revenue(db, n: int = 20) -> DataFrame:
    """Item revenue per seller with the seller's place, highest first, top ``n``."""
    per_seller = db["order_items"].groupBy("seller_id").agg(F.sum("price").alias("revenue"))
    sellers = db["sellers"].select("seller_id", "seller_city", "seller_state")
    return (per_seller.join(sellers, "seller_id")
            .select("seller_id", "seller_city", "seller_state", round2("revenue").alias("revenue"))
            .orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last("seller_id"))
            .limit(n))


def order_totals(db) -> DataFrame:
    """``order_id, order_sum``: price sum per order that has items."""
    return db["order_items"].groupBy("order_id").agg(F.sum("price").alias("order_sum"))


def orders_with_state(db) -> DataFrame:
    """``order_id, customer_state`` for orders whose customer is known."""
    customers = db["customers"].select("customer_id", "customer_state")
    return db["order_headers"].select("order_id", "customer_id").join(customers, "customer_id")


def avg_order_value_by_state(db) -> DataFrame:
    """Mean item total per order for each customer state, highest first."""
    per_order = order_totals(db).join(orders_with_state(db), "order_id")
    return (per_order.groupBy("customer_state")
            .agg(rounded_ratio(F.sum("order_sum"), F.count(F.lit(1)), 2).alias("avg_order_value"))
            .orderBy(F.desc_nulls_first("avg_order_value"), F.asc_nulls_last("customer_state")))


def payment_types_share(db) -> DataFrame:
    """Payment rows per type and their percentage of all payment rows."""
    counts = db["order_payments"].groupBy("payment_type").agg(F.count(F.lit(1)).alias("cnt"))
    # One row per payment type reaches this window, so a single partition is fine.
    total = F.sum("cnt").over(Window.partitionBy())
    return (counts.select("payment_type", "cnt",
                          rounded_ratio(F.col("cnt") * 100, total, out_type="decimal(10,2)").alias("pct"))
            .orderBy(F.desc("cnt"), F.asc_nulls_last("payment_type")))


def delivery_speed_by_state(db) -> DataFrame:
    """Mean days from purchase to delivery per customer state, fastest first."""
    delivered = (db["order_headers"].filter(F.col("order_delivered_customer_date").isNotNull())
                 .select("customer_id",
                         seconds_between("order_delivered_customer_date",
                                         "order_purchase_timestamp").alias("span")))
    customers = db["customers"].select("customer_id", "customer_state")
    return (delivered.join(customers, "customer_id").groupBy("customer_state")
            .agg(exact_mean("span", 6, 86400, "decimal(20,2)").alias("avg_days"))
            .orderBy(F.asc_nulls_last("avg_days"), F.asc_nulls_last("customer_state")))


def review_item_pairs_by_product(db) -> DataFrame:
    """Review-item pairs per product without materialising the fan-out.

    Reviews are summarised per order and items per (order, product); joining
    the two summaries on order_id and multiplying the counts gives exactly
    what joining every review to every item of its order would.
    """
    orders = db["order_headers"].select("order_id")
    reviews = (db["order_reviews"].filter(F.col("order_id").isNotNull())
               .groupBy("order_id")
               .agg(F.count(F.lit(1)).alias("r_rows"), F.count("review_score").alias("r_scored"),
                    F.sum(F.col("review_score").cast("bigint")).alias("r_sum"))
               .join(orders, "order_id", "left_semi"))
    items = db["order_items"].groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("k"))
    pairs = reviews.join(items, "order_id")
    return (pairs.groupBy("product_id")
            .agg(F.sum(F.col("r_rows") * F.col("k")).alias("n_reviews"),
                 F.sum(F.col("r_scored") * F.col("k")).alias("n_scored"),
                 F.sum(F.col("r_sum") * F.col("k")).alias("score_sum")))


def review_score_by_category(db, min_reviews: int = 50, n: int = 20) -> DataFrame:
    """Mean review score per category with enough review-item pairs, best first."""
    per_product = review_item_pairs_by_product(db)
    labelled = per_product.join(category_labels(db["products"], db[LOOKUP]), "product_id")
    return (labelled.groupBy("category")
            .agg(F.sum("n_reviews").alias("n_reviews"), F.sum("n_scored").alias("n_scored"),
                 F.sum("score_sum").alias("score_sum"))
            .filter(F.col("n_reviews") >= min_reviews)
            .select("category",
                    rounded_ratio("score_sum", "n_scored", out_type="decimal(10,2)").alias("avg_score"),
                    F.col("n_reviews").cast("bigint").alias("n_reviews"))
            .orderBy(F.desc_nulls_first("avg_score"), F.asc_nulls_last("category"))
            .limit(n))


def monthly_order_trend(db) -> DataFrame:
    """Orders per purchase month, oldest first; NULL purchase times last."""
    return (db["order_headers"].groupBy(month_start("order_purchase_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_orders"))
            .orderBy(F.asc_nulls_last("month")))


def value_band(value, edges=PRICE_EDGES):
    """Label of the band that a value lies in, each band with its lower edge; NULL
    values fall through to the top band."""
    label = F.when(value < edges[0], f"< {edges[0]}")
    for low, high in zip(edges, edges[1:]):
        label = label.when(value < high, f"{low}\u2013{high}")
    return label.otherwise(f">= {edges[-1]}")


def price_buckets(db, edges=PRICE_EDGES) -> DataFrame:
    """Item rows per price band, largest count first."""
    return (db["order_items"].groupBy(value_band(F.col("price"), edges).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.desc("cnt"), F.asc("bucket")))


def top_products_by_items(db, n: int = 20) -> DataFrame:
    """Item rows per product, highest first, top ``n``."""
    return (db["order_items"].groupBy("product_id").agg(F.count(F.lit(1)).alias("n_items"))
            .orderBy(F.desc("n_items"), F.asc_nulls_last("product_id"))
            .limit(n))


def order_status_funnel(db) -> DataFrame:
    """Orders per status exactly as stored, largest first."""
    return (db["order_headers"].groupBy("order_status").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.desc("cnt"), F.asc_nulls_last("order_status")))


def preview_table(db, table: str = "order_headers", n: int = 10) -> DataFrame:
    """Any ``n`` rows of a table with every column."""
    return db[table].limit(n)


def recent_orders(db, statuses: Iterable[str] = ("delivered", "shipped"), n: int = 10) -> DataFrame:
    """Latest purchases among orders in the given statuses, newest first."""
    return (db["order_headers"].filter(F.col("order_status").isin(list(statuses)))
            .select("order_id", "order_status", "order_purchase_timestamp")
            .orderBy(F.desc_nulls_first("order_purchase_timestamp"), F.asc("order_id"))
            .limit(n))


def payment_type_stats(db) -> DataFrame:
    """Count, mean, minimum and maximum payment value per payment type."""
    return (db["order_payments"].groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("cnt"),
                 exact_mean("payment_value", 2).alias("avg_payment"),
                 F.min("payment_value").alias("min_payment"),
                 F.max("payment_value").alias("max_payment"))
            .orderBy(F.desc("cnt"), F.asc_nulls_last("payment_type")))


def top_orders_by_value(db, n: int = 10) -> DataFrame:
    """Orders with the highest item total, with the customer's state."""
    return (order_totals(db).join(orders_with_state(db), "order_id")
            .select("order_id", "customer_state", round2("order_sum").alias("order_sum"))
            .orderBy(F.desc_nulls_first("order_sum"), F.asc("order_id"))
            .limit(n))


REPORTS: dict[str, Callable[..., DataFrame]] = {
    "top_categories_revenue": top_categories_revenue,
    "top_sellers_revenue": top_sellers_revenue,
    "avg_order_value_by_state": avg_order_value_by_state,
    "payment_types_share": payment_types_share,
    "delivery_speed_by_state": delivery_speed_by_state,
    "review_score_by_category": review_score_by_category,
    "monthly_order_trend": monthly_order_trend,
    "price_buckets": price_buckets,
    "top_products_by_items": top_products_by_items,
    "order_status_funnel": order_status_funnel,
    "preview_orders": preview_table,
    "recent_orders": recent_orders,
    "payment_type_stats": payment_type_stats,
    "top_orders_by_value": top_orders_by_value,
}

DEFAULT_BATCH = ("top_categories_revenue", "payment_types_share", "delivery_speed_by_state")


def run_reports(db, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Named reports as lazy DataFrames; the default batch is the exported three."""
    chosen = list(names) if names is not None else list(DEFAULT_BATCH)
    unknown = [n for n in chosen if n not in REPORTS]
    if unknown:
        raise KeyError(f"unknown reports: {unknown}")
    return {name: REPORTS[name](db) for name in chosen}
