"""Buyer-seller network: which sellers and persons are linked by purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.operators.graph import connected_components
from tradewind.session import checkpoint_root


def buyer_seller_components(db) -> DataFrame:
    """Per seller with a sale: its component (the smallest seller id in it)
    and the numbers of sellers and persons in that component.

    Each person's sellers are linked to the smallest of them, so the graph has
    sellers alone and a seller with very many buyers is one node, not a hub.
    """
    checkpoint_root(db["order_items"].sparkSession)
    pairs = (db["order_items"].filter(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
             .join(db["order_headers"].select("order_id", "customer_id"), "order_id")
             .join(db["customers"].select("customer_id", "customer_unique_id"), "customer_id")
             .filter(F.col("customer_unique_id").isNotNull())
             .select("seller_id", "customer_unique_id").distinct().checkpoint())
    persons = pairs.groupBy("customer_unique_id").agg(F.min("seller_id").alias("first"), F.max("seller_id").alias("last"))
    several = persons.filter(F.col("first") != F.col("last"))
    links = (pairs.join(several, "customer_unique_id").filter(F.col("seller_id") != F.col("first"))
             .select(F.col("seller_id").alias("a"), F.col("first").alias("b")).distinct())
    linked = connected_components(links).select(F.col("node").alias("seller_id"), "component")
    buyers = persons.groupBy(F.col("first").alias("seller_id")).agg(F.count(F.lit(1)).alias("buyers"))
    sellers = (pairs.select("seller_id").distinct().join(linked, "seller_id", "left").join(buyers, "seller_id", "left")
               .select("seller_id", F.coalesce("component", "seller_id").alias("component"), "buyers"))
    sizes = sellers.groupBy("component").agg(F.count(F.lit(1)).alias("n_sellers"), F.sum("buyers").alias("n_persons"))
    return sellers.join(sizes, "component").select("seller_id", "component", "n_sellers", "n_persons")
