"""Revenue views by month, category, seller and place, and product mix.

Plans aggregate items to (order, product) or (order, seller) first, then
attach the order's month or customer state, aggregate again to (product,
...) or (seller, ...), and only then attach category labels or seller
places.  Each join therefore sees at most one row per key and group, so a
product or seller that holds a large share of items adds no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.exprs import (
    category_labels, exact_mean, month_start, round2, rounded_ratio,
)
from tradewind.operators.ranking import with_position
from tradewind.session import checkpoint_root
from tradewind.plans.reports import LOOKUP, PRICE_EDGES, items_per_product, orders_with_state, value_band

def N():
    """Row count aggregate."""
    return F.count(F.lit(1))


def _labels(db) -> DataFrame:
    return category_labels(db["products"], db[LOOKUP])


def _order_months(db) -> DataFrame:
    return db["order_headers"].select(
        "order_id", month_start("order_purchase_timestamp").alias("month"))


def monthly_revenue(db) -> DataFrame:
    """Item revenue, freight, items and orders per purchase month."""
    per_order = (db["order_items"].groupBy("order_id")
                 .agg(N().alias("n_items"), F.sum("price").alias("revenue"),
                      F.sum("freight_value").alias("freight")))
    return (per_order.join(_order_months(db), "order_id").groupBy("month")
            .agg(N().alias("n_orders"), F.sum("n_items").alias("n_items"),
                 F.sum("revenue").alias("revenue"), F.sum("freight").alias("freight"))
            .select("month", "n_orders", F.col("n_items").cast("bigint").alias("n_items"),
                    round2("revenue").alias("revenue"), round2("freight").alias("freight"))
            .orderBy(F.asc_nulls_last("month")))


def category_monthly_revenue(db) -> DataFrame:
    """Item rows and revenue per English category and purchase month."""
    per_order_product = (db["order_items"].groupBy("order_id", "product_id")
                         .agg(N().alias("n_items"), F.sum("price").alias("revenue")))
    per_product_month = (per_order_product.join(_order_months(db), "order_id")
                         .groupBy("product_id", "month")
                         .agg(F.sum("n_items").alias("n_items"), F.sum("revenue").alias("revenue")))
    return (per_product_month.join(_labels(db), "product_id").groupBy("category", "month")
            .agg(F.sum("n_items").alias("n_items"), F.sum("revenue").alias("revenue"))
            .select("category", "month", F.col("n_items").cast("bigint").alias("n_items"),
                    round2("revenue").alias("revenue")))


def seller_monthly_revenue(db) -> DataFrame:
    """Item revenue, items and distinct orders per seller and purchase month."""
    per_order_seller = (db["order_items"].groupBy("order_id", "seller_id")
                        .agg(N().alias("n_items"), F.sum("price").alias("revenue")))
    return (per_order_seller.join(_order_months(db), "order_id")
            .groupBy("seller_id", "month")
            .agg(N().alias("n_orders"), F.sum("n_items").alias("n_items"),
                 F.sum("revenue").alias("revenue"))
            .select("seller_id", "month", "n_orders", F.col("n_items").cast("bigint").alias("n_items"),
                    round2("revenue").alias("revenue")))


def top_products_per_category(db, k: int = 3) -> DataFrame:
    """The ``k`` most sold products of each English category.

    The rank filter lets Spark keep only the top ``k`` rows of each category
    in every partition before the shuffle, so a large category moves only
    ``k`` rows per partition.
    """
    per_product = items_per_product(db).select("product_id", "n_items").join(_labels(db), "product_id")
    w = Window.partitionBy("category").orderBy(F.desc("n_items"), F.asc("product_id"))
    return (per_product.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int").alias("rank"), "product_id", "n_items"))


def seller_revenue_pareto(db) -> DataFrame:
    """Sellers by item revenue with their cumulative share of all revenue."""
    per_seller = (db["order_items"].groupBy("seller_id")
                  .agg(F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(28,2)").alias("revenue")))
    ranked = with_position(per_seller, [F.desc("revenue"), F.asc("seller_id")], out="rank",
                           running={"cum_revenue": "revenue"})
    return ranked.select("seller_id", F.col("rank").cast("bigint").alias("rank"), round2("revenue").alias("revenue"),
                     round2("cum_revenue").alias("cum_revenue"),
                     rounded_ratio(F.col("cum_revenue") * 100 * 100, F.col("cum_revenue_total") * 100,
                                   out_type="decimal(10,2)").alias("cum_pct"))


def revenue_rollup_state_category(db) -> DataFrame:
    """Revenue by customer state and category with state subtotals and a total."""
    per_order_product = (db["order_items"].groupBy("order_id", "product_id")
                         .agg(N().alias("n_items"), F.sum("price").alias("revenue")))
    per_state_product = (per_order_product.join(orders_with_state(db), "order_id")
                         .groupBy("customer_state", "product_id")
                         .agg(F.sum("n_items").alias("n_items"), F.sum("revenue").alias("revenue")))
    detail = per_state_product.join(_labels(db), "product_id")
    g = F.grouping_id("customer_state", "category")
    return (detail.rollup("customer_state", "category")
            .agg(F.sum("n_items").alias("n_items"), F.sum("revenue").alias("revenue"), g.alias("g"))
            .select(F.when(F.col("g") == 0, "detail").when(F.col("g") == 1, "state")
                    .otherwise("total").alias("level"),
                    "customer_state", "category", F.col("n_items").cast("bigint").alias("n_items"),
                    round2("revenue").alias("revenue")))


def freight_share_by_category(db) -> DataFrame:
    """Items, revenue, freight and freight share of the total per category."""
    per_product = (db["order_items"].groupBy("product_id")
                   .agg(N().alias("n_items"), F.sum("price").alias("revenue"),
                        F.sum("freight_value").alias("freight")))
    agg = (per_product.join(_labels(db), "product_id").groupBy("category")
           .agg(F.sum("n_items").alias("n_items"), F.sum("revenue").alias("revenue"),
                F.sum("freight").alias("freight")))
    both = F.col("revenue") + F.col("freight")
    return (agg.select("category", F.col("n_items").cast("bigint").alias("n_items"),
                       round2("revenue").alias("revenue"), round2("freight").alias("freight"),
                       F.when(both != 0, rounded_ratio(F.col("freight") * 10000, both * 100,
                                                       out_type="decimal(10,2)")).alias("freight_pct"))
            .orderBy("category"))


def seller_customer_state_flow(db) -> DataFrame:
    """Items and revenue for each pair of seller state and customer state."""
    per_order_seller = (db["order_items"].groupBy("order_id", "seller_id")
                        .agg(N().alias("n_items"), F.sum("price").alias("revenue")))
    per_seller_state = (per_order_seller.join(orders_with_state(db), "order_id")
                        .groupBy("seller_id", "customer_state")
                        .agg(F.sum("n_items").alias("n_items"), F.sum("revenue").alias("revenue")))
    sellers = db["sellers"].select("seller_id", "seller_state")
    return (per_seller_state.join(sellers, "seller_id").groupBy("seller_state", "customer_state")
            .agg(F.sum("n_items").alias("n_items"), F.sum("revenue").alias("revenue"))
            .select("seller_state", "customer_state", F.col("n_items").cast("bigint").alias("n_items"),
                    round2("revenue").alias("revenue"),
                    (F.col("seller_state") == F.col("customer_state")).alias("same_state")))


def customer_state_summary(db) -> DataFrame:
    """Customers, orders, item revenue and mean review score per customer state."""
    customers = db["customers"].select("customer_id", "customer_state")
    order_state = db["order_headers"].select("order_id", "customer_id").join(customers, "customer_id")
    revenue = db["order_items"].groupBy("order_id").agg(F.sum("price").alias("revenue"))
    scores = (db["order_reviews"].filter(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.sum(F.col("review_score").cast("bigint")).alias("score_sum"),
                   F.count("review_score").alias("n_scored")))
    per_order = (order_state.join(revenue, "order_id", "left").join(scores, "order_id", "left")
                 .groupBy("customer_state")
                 .agg(N().alias("n_orders"), F.sum("revenue").alias("revenue"),
                      F.sum("score_sum").alias("score_sum"), F.sum("n_scored").alias("n_scored")))
    people = customers.groupBy("customer_state").agg(N().alias("n_customers"))
    merged = (people.join(per_order, people["customer_state"].eqNullSafe(per_order["customer_state"]), "left")
              .select(people["customer_state"], "n_customers", "n_orders", "revenue", "score_sum", "n_scored"))
    return (merged.select("customer_state", "n_customers",
                          F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
                          round2("revenue").alias("revenue"),
                          rounded_ratio("score_sum", "n_scored", out_type="decimal(10,2)").alias("avg_score"))
            .orderBy(F.desc("n_orders"), F.asc_nulls_last("customer_state")))


def _pair_counts(baskets: DataFrame) -> DataFrame:
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    return (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(N().alias("n_orders")))


def product_co_purchase_pairs(db, n: int = 100, budget_per_row: int = 4) -> DataFrame:
    """The ``n`` most frequent pairs of different products bought in one order.

    Each order contributes its set of distinct products; a pair counts once
    per order containing both.  Frequency pruning keeps it exact without forming every pair of a huge order: a pair seen in at least
    ``t`` orders joins two products each seen in at least ``t`` orders, so
    pairs are formed only among such products.  One aggregation gives, for
    thresholds 1, 2, 4, ..., how many pairs each would form; counting starts
    at the lowest threshold whose pairs fit ``budget_per_row`` times the
    input rows and steps down while fewer than ``n`` pairs reach it.  Every
    pair reaching ``t`` is counted in full, so the top ``n`` and their ties
    are exact.
    """
    checkpoint_root(db["order_items"].sparkSession)
    baskets = db["order_items"].select("order_id", "product_id").distinct().checkpoint(eager=True)
    degree = baskets.groupBy("product_id").agg(N().alias("deg"))
    top = degree.agg(F.max("deg")).first()[0] or 1
    ladder = [1 << i for i in range(int(top).bit_length())]
    per_order = (baskets.join(degree, "product_id").groupBy("order_id")
                 .agg(*[F.sum((F.col("deg") >= t).cast("long")).alias(f"m{t}") for t in ladder]))
    # m1 counts every product of an order, so its sum is the number of rows.
    formed = per_order.agg(*[F.sum(F.col(f"m{t}") * (F.col(f"m{t}") - 1) / 2).alias(f"e{t}") for t in ladder],
                           F.sum("m1").alias("rows")).first()
    budget = budget_per_row * max(1, formed["rows"] or 0)
    fits = [t for t in ladder if (formed[f"e{t}"] or 0) <= budget]
    t = min(fits) if fits else ladder[-1]
    while True:
        frequent = degree.filter(F.col("deg") >= t).select("product_id")
        hits = _pair_counts(baskets.join(frequent, "product_id", "left_semi")).filter(F.col("n_orders") >= t)
        if t == 1 or hits.limit(n).count() >= n:
            return hits.orderBy(F.desc("n_orders"), "product_a", "product_b").limit(n)
        t //= 2


def order_payment_reconciliation(db) -> DataFrame:
    """Orders whose payments differ from their items' price plus freight."""
    items = (db["order_items"].groupBy("order_id")
             .agg((F.coalesce(F.sum("price"), F.lit(0)) + F.coalesce(F.sum("freight_value"), F.lit(0)))
                  .alias("items_total")))
    paid = (db["order_payments"].groupBy("order_id")
            .agg(F.coalesce(F.sum("payment_value"), F.lit(0)).alias("paid_total")))
    both = items.join(paid, "order_id", "full")
    diff = F.col("paid_total") - F.col("items_total")
    return (both.select("order_id", round2("items_total").alias("items_total"),
                        round2("paid_total").alias("paid_total"),
                        diff.cast("decimal(29,2)").alias("diff"))
            .filter(F.col("diff").isNull() | (F.col("diff") != 0)))


def installments_by_payment_type(db) -> DataFrame:
    """Payment rows, mean and total value per payment type and installments."""
    return (db["order_payments"].groupBy("payment_type", "payment_installments")
            .agg(N().alias("cnt"), exact_mean("payment_value", 2).alias("avg_value"),
                 round2(F.sum("payment_value")).alias("total_value")))


# Product weight bands in grams: (upper bound exclusive, label).
WEIGHT_BANDS = ((500, "0-499"), (2000, "500-1999"), (10000, "2000-9999"))
WEIGHT_TOP = ">=10000"


def freight_by_weight_band(db) -> DataFrame:
    """Mean freight and price per item by product weight band."""
    per_product = (db["order_items"].groupBy("product_id")
                   .agg(N().alias("n_items"),
                        F.sum("freight_value").alias("f_sum"), F.count("freight_value").alias("f_n"),
                        F.sum("price").alias("p_sum"), F.count("price").alias("p_n")))
    w = F.col("product_weight_g")
    band = F.when(w.isNull(), "unknown")
    for edge, label in WEIGHT_BANDS:
        band = band.when(w < edge, label)
    band = band.otherwise(WEIGHT_TOP)
    products = db["products"].select("product_id", band.alias("weight_band"))
    agg = (per_product.join(products, "product_id").groupBy("weight_band")
           .agg(F.sum("n_items").alias("n_items"), F.sum("f_sum").alias("f_sum"),
                F.sum("f_n").alias("f_n"), F.sum("p_sum").alias("p_sum"), F.sum("p_n").alias("p_n")))
    return agg.select("weight_band", F.col("n_items").cast("bigint").alias("n_items"),
                      rounded_ratio("f_sum", "f_n", 2).alias("avg_freight"),
                      rounded_ratio("p_sum", "p_n", 2).alias("avg_price"))


def product_size_by_category(db) -> DataFrame:
    """Mean weight, volume and photo count of products per English category."""
    p = db["products"]
    volume = (F.col("product_length_cm").cast("bigint") * F.col("product_height_cm").cast("bigint")
              * F.col("product_width_cm").cast("bigint"))
    sized = p.select("product_id", "product_weight_g", "product_photos_qty", volume.alias("volume"))
    return (sized.join(category_labels(p, db[LOOKUP]), "product_id").groupBy("category")
            .agg(N().alias("n_products"),
                 exact_mean("product_weight_g", 0, out_type="decimal(20,2)").alias("avg_weight_g"),
                 exact_mean("volume", 0, out_type="decimal(20,2)").alias("avg_volume_cm3"),
                 exact_mean("product_photos_qty", 0, out_type="decimal(10,2)").alias("avg_photos")))


def category_coverage(db) -> DataFrame:
    """Products and item rows under each category label outcome."""
    lookup = db[LOOKUP].select("product_category_name", F.lit(True).alias("listed"),
                               "product_category_name_english")
    p = db["products"].select("product_id", "product_category_name").join(
        lookup, "product_category_name", "left")
    status = (F.when(F.col("product_category_name").isNull(), "no_category")
              .when(F.col("listed").isNull(), "not_in_lookup")
              .when(F.col("product_category_name_english").isNull(), "no_english")
              .otherwise("translated"))
    per_product = db["order_items"].groupBy("product_id").agg(N().alias("n_items"))
    return (p.select("product_id", status.alias("status")).join(per_product, "product_id", "left")
            .groupBy("status")
            .agg(N().alias("n_products"), F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("n_items")))


def payment_installment_value_bands(db, edges=PRICE_EDGES) -> DataFrame:
    """Payment rows, their total value and mean installments by the value of the
    order's items and payment type, to see which orders are paid in parts."""
    values = db["order_items"].groupBy("order_id").agg(F.sum("price").alias("value"))
    paid = (db["order_payments"].groupBy("order_id", "payment_type")
            .agg(N().alias("n"), F.sum("payment_value").alias("paid"), F.sum(F.col("payment_installments").cast("bigint")).alias("parts"),
                 F.count("payment_installments").alias("n_parts")))
    band = F.when(F.col("value").isNull(), "unknown").otherwise(value_band(F.col("value"), edges))
    return (paid.join(values, "order_id", "left").groupBy(band.alias("value_band"), "payment_type")
            .agg(F.sum("n").alias("n_payments"), F.sum("paid").alias("paid"), F.sum("parts").alias("parts"), F.sum("n_parts").alias("n_parts"))
            .select("value_band", "payment_type", "n_payments", F.col("paid").cast("decimal(28,2)").alias("total_value"),
                    rounded_ratio("parts", "n_parts", out_type="decimal(10,2)").alias("avg_installments")))


def category_review_text_rate(db) -> DataFrame:
    """Share of review-item pairs whose review has a written message, per category."""
    written = F.coalesce(F.col("review_comment_message").rlike(r"(?U)\S"), F.lit(False))
    reviews = (db["order_reviews"].groupBy("order_id").agg(N().alias("n"), F.sum(written.cast("bigint")).alias("w"))
               .join(db["order_headers"].select("order_id"), "order_id", "left_semi"))
    items = db["order_items"].groupBy("order_id", "product_id").agg(N().alias("k"))
    per_product = reviews.join(items, "order_id").groupBy("product_id").agg(F.sum(F.expr("n * k")).alias("n"), F.sum(F.expr("w * k")).alias("w"))
    return (per_product.join(category_labels(db["products"], db["product_category_name_translation"]), "product_id")
            .groupBy("category").agg(F.sum("n").alias("n_reviews"), F.sum("w").alias("n_written"))
            .select("category", "n_reviews", "n_written", rounded_ratio(F.col("n_written") * 100, "n_reviews", out_type="decimal(10,2)").alias("written_pct")))
