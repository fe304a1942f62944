"""Delivery times that a route can promise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.exprs import rounded_ratio


def _days(until: str) -> Column:
    """Days from the start of the purchase date to the midnight that ends the wait."""
    day = F.col(until).cast("date")
    return F.datediff(day, F.col("order_purchase_timestamp").cast("date")) + (F.col(until) > day.cast("timestamp_ntz")).cast("int")


def delivery_promise_by_route(db, share: int = 95) -> DataFrame:
    """For each seller and customer state, the days within which ``share`` percent of the
    orders arrived (``safe_days``), beside the mean promise of today and how often it is broken.

    Orders are counted by route and number of days, and the percentile is read off the
    running counts, so a busy route is a few hundred rows, not all its orders.
    """
    times = ["order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"]
    orders = db["order_headers"].dropna(subset=times).select(
        "order_id", "customer_id", _days(times[1]).alias("days"), _days(times[2]).alias("promised"), (F.col(times[1]) > F.col(times[2])).cast("int").alias("late"))
    origins = (db["order_items"].select("order_id", "seller_id").join(db["sellers"].select("seller_id", "seller_state"), "seller_id")
               .select("order_id", "seller_state").distinct())
    route = ["seller_state", "customer_state"]
    counts = (orders.join(db["customers"].select("customer_id", "customer_state"), "customer_id").join(origins, "order_id")
              .groupBy(*route, "days").agg(F.count(F.lit(1)).alias("n"), F.sum("promised").alias("promised"), F.sum("late").alias("late")))
    upto = F.sum("n").over(Window.partitionBy(*route).orderBy("days"))
    total = F.sum("n").over(Window.partitionBy(*route))
    return (counts.withColumn("safe", F.when(upto * 100 >= total * share, F.col("days")))
            .groupBy(*route).agg(F.sum("n").alias("n_orders"), F.min("safe").alias("safe_days"), F.sum("promised").alias("promised"), F.sum("late").alias("late"))
            .select(*route, "n_orders", "safe_days", rounded_ratio("promised", "n_orders", out_type="decimal(10,2)").alias("promised_days"),
                    rounded_ratio(F.col("late") * 100, "n_orders", out_type="decimal(10,2)").alias("late_pct")))
