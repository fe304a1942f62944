"""The order mart: one row per order with its buyer, items, payments, reviews and delivery.

The mart's store keeps the rows received so far beside it, dealt into the
same buckets by order.  New rows change only the buckets of their orders: these
are read and computed again, all others stay as they are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.functions.exprs import exact_mean, rounded_ratio, seconds_between
from tradewind.model import MONEY, NTZ, TABLES
from tradewind.sources.buckets import BucketedTable
from tradewind.sources.store import TableStore

NAME = "order_mart"
FACTS = ("order_items", "order_payments", "order_reviews")
_TOTAL = T.DecimalType(28, 2)
SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in (
    ("order_id", T.StringType()), ("customer_unique_id", T.StringType()), ("customer_state", T.StringType()),
    ("order_status", T.StringType()), ("order_purchase_timestamp", NTZ),
    ("n_items", T.LongType()), ("n_sellers", T.LongType()), ("items_value", _TOTAL), ("freight_value", _TOTAL),
    ("n_payments", T.LongType()), ("paid_value", _TOTAL), ("n_reviews", T.LongType()), ("avg_score", T.DecimalType(10, 2)),
    ("delivery_days", T.DecimalType(20, 2)), ("is_late", T.BooleanType()))])


def order_mart(db: Mapping[str, DataFrame]) -> DataFrame:
    """The mart's rows for all orders in ``db``.  Exact copies of items, payments and
    reviews count once; rows of other orders are left out."""
    def facts(name: str, *measures) -> DataFrame:
        rows = db[name].select(*TABLES[name].column_names).filter(F.col("order_id").isNotNull())
        # Dealt out by order once, for removing copies, adding up and joining.
        return rows.repartition("order_id").distinct().groupBy("order_id").agg(*measures)

    n = F.count(F.lit(1))
    total = lambda c: F.sum(c).cast(_TOTAL)
    items = facts("order_items", n.alias("n_items"), F.count_distinct("seller_id").alias("n_sellers"),
                  total("price").alias("items_value"), total("freight_value").alias("freight_value"))
    payments = facts("order_payments", n.alias("n_payments"), total("payment_value").alias("paid_value"))
    reviews = facts("order_reviews", n.alias("n_reviews"), exact_mean("review_score", 0, out_type="decimal(10,2)").alias("avg_score"))
    buyers = db["customers"].select("customer_id", "customer_unique_id", "customer_state")
    delivered = F.col("order_delivered_customer_date")
    days = rounded_ratio(seconds_between(delivered, "order_purchase_timestamp"), F.lit(86400), 6, out_type="decimal(20,2)")
    orders = (db["order_headers"].join(buyers, "customer_id", "left")
              .withColumn("delivery_days", days).withColumn("is_late", delivered > F.col("order_estimated_delivery_date")))
    joined = orders.join(items, "order_id", "left").join(payments, "order_id", "left").join(reviews, "order_id", "left")
    return joined.fillna(0, ["n_items", "n_sellers", "n_payments", "n_reviews"]).select(*SCHEMA.names)


def _bucketed(store: TableStore, buckets: int) -> dict[str, BucketedTable]:
    tables = {name: BucketedTable(store, name, TABLES[name].column_names[0] if name == "customers" else "order_id", TABLES[name].schema, buckets)
              for name in ("customers", "order_headers", *FACTS)}
    return {**tables, NAME: BucketedTable(store, NAME, "order_id", SCHEMA, buckets)}


def update_order_mart(store: TableStore, new: Mapping[str, DataFrame], buckets: int = 64) -> DataFrame:
    """Take further rows into the mart kept in ``store``, and return all of it.

    ``new`` maps table names to rows; tables without new rows may be left out.  An order
    or customer sent again replaces the stored one; other rows are added unless they
    are exact copies.  An update that stopped part way can simply be run again.
    ``buckets`` sets how finely a mart that doesn't exist yet is dealt out.
    """
    tables = _bucketed(store, buckets)
    mart, touched = tables[NAME], set()
    if "customers" in new:
        tables["customers"].merge(new["customers"])
        theirs = new["customers"].select("customer_id").distinct()
        touched.update(mart.buckets_of(tables["order_headers"].read().join(theirs, "customer_id", "left_semi").select("order_id")))
    if "order_headers" in new:
        tables["order_headers"].merge(new["order_headers"])
        touched.update(mart.buckets_of(new["order_headers"].select("order_id")))
    for name in FACTS:
        if name in new:
            touched.update(tables[name].add(new[name].filter(F.col("order_id").isNotNull())))
    if touched:
        concerned = {name: table.read(None if name == "customers" else sorted(touched)) for name, table in tables.items()}
        mart.replace(order_mart(concerned), sorted(touched))
    return mart.read()
