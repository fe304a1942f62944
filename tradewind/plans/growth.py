"""What made the revenue of a category grow or shrink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.exprs import category_labels, rounded_ratio


def revenue_growth_drivers(db, before: int = 2018, after: int = 2019) -> DataFrame:
    """Each category's change in revenue between two purchase years, split in three.

    ``volume_effect`` is the change in items at the category's mean price before,
    ``price_effect`` what products sold in both years brought in through other
    prices, and ``mix_effect`` the rest: dearer or cheaper products.  Items are summed
    by product before they meet categories.
    """
    year = F.year("order_purchase_timestamp")
    orders = db["order_headers"].filter(year.isin(before, after)).select("order_id", year.alias("year"))
    items = db["order_items"].filter("price is not null").select("order_id", "product_id", "price")
    sums = []
    for label, y in (("before", before), ("after", after)):
        price = F.when(F.col("year") == y, F.col("price"))
        sums += [F.count(price).alias(f"items_{label}"), F.coalesce(F.sum(price), F.lit(0)).cast("decimal(28,2)").alias(f"revenue_{label}")]
    products = items.join(orders, "order_id").groupBy("product_id").agg(*sums)
    at_old_price = rounded_ratio(F.col("revenue_after") * F.col("items_before") - F.col("revenue_before") * F.col("items_after"), "items_before", 2)
    both = (F.col("items_before") > 0) & (F.col("items_after") > 0)
    names = ["items_before", "items_after", "revenue_before", "revenue_after", "price_effect"]
    change = F.col("revenue_after") - F.col("revenue_before")
    volume = F.when(F.col("items_before") == 0, change).otherwise(
        rounded_ratio((F.col("items_after") - F.col("items_before")) * F.col("revenue_before"), "items_before", 2))
    return (products.withColumn("price_effect", F.when(both, at_old_price).otherwise(0))
            .join(category_labels(db["products"], db["product_category_name_translation"]), "product_id")
            .groupBy("category").agg(*(F.sum(c).alias(c) for c in names))
            .withColumn("volume_effect", volume).withColumn("mix_effect", change - F.col("volume_effect") - F.col("price_effect"))
            .select("category", "items_before", "items_after",
                    *(F.col(c).cast("decimal(28,2)").alias(c) for c in ("revenue_before", "revenue_after", "volume_effect", "price_effect", "mix_effect"))))
