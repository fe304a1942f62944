"""Order flow, delivery, dispatch and review reports, seller ratings and
orphan listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.exprs import exact_mean, month_start, rounded_ratio, seconds_between

def N():
    """Row count aggregate."""
    return F.count(F.lit(1))


def status_by_month(db) -> DataFrame:
    """Orders per purchase month and exact status."""
    return (db["order_headers"]
            .groupBy(month_start("order_purchase_timestamp").alias("month"), "order_status")
            .agg(N().alias("n_orders")))


def late_delivery_rate_by_state(db) -> DataFrame:
    """Share of delivered orders that arrived after the estimate, per state."""
    o = db["order_headers"]
    delivered = (o.filter(F.col("order_delivered_customer_date").isNotNull()
                          & F.col("order_estimated_delivery_date").isNotNull())
                 .select("customer_id",
                         (F.col("order_delivered_customer_date")
                          > F.col("order_estimated_delivery_date")).cast("int").alias("late")))
    customers = db["customers"].select("customer_id", "customer_state")
    return (delivered.join(customers, "customer_id").groupBy("customer_state")
            .agg(N().alias("n_delivered"), F.sum("late").cast("bigint").alias("n_late"))
            .withColumn("late_pct", rounded_ratio(F.col("n_late") * 100, "n_delivered",
                                                  out_type="decimal(10,2)"))
            .orderBy(F.desc("late_pct"), F.asc_nulls_last("customer_state")))


def delivery_milestone_durations(db) -> DataFrame:
    """Mean hours between purchase, approval, carrier and delivery per status."""
    o = db["order_headers"]
    spans = o.select(
        "order_status",
        seconds_between("order_approved_at", "order_purchase_timestamp").alias("approve"),
        seconds_between("order_delivered_carrier_date", "order_approved_at").alias("carrier"),
        seconds_between("order_delivered_customer_date", "order_delivered_carrier_date").alias("customer"))
    return (spans.groupBy("order_status")
            .agg(N().alias("n_orders"),
                 exact_mean("approve", 6, 3600, "decimal(20,2)").alias("avg_approve_hours"),
                 exact_mean("carrier", 6, 3600, "decimal(20,2)").alias("avg_carrier_hours"),
                 exact_mean("customer", 6, 3600, "decimal(20,2)").alias("avg_customer_hours")))


def orders_by_weekday_hour(db) -> DataFrame:
    """Orders by weekday (1 = Monday .. 7 = Sunday) and hour of purchase."""
    ts = F.col("order_purchase_timestamp")
    weekday = ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")
    return (db["order_headers"].filter(ts.isNotNull())
            .groupBy(weekday.alias("weekday"), F.hour(ts).cast("int").alias("hour"))
            .agg(N().alias("n_orders")))


def seller_dispatch_performance(db) -> DataFrame:
    """Per seller: items, items handed to the carrier, missed shipping limits
    and mean hours from approval to carrier."""
    per_limit = (db["order_items"].groupBy("order_id", "seller_id", "shipping_limit_date")
                 .agg(N().alias("k")))
    orders = db["order_headers"].select("order_id", "order_approved_at", "order_delivered_carrier_date")
    carrier = F.col("order_delivered_carrier_date")
    span = seconds_between(carrier, "order_approved_at")
    rows = per_limit.join(orders, "order_id").select(
        "seller_id", "k",
        F.when(carrier.isNotNull(), F.col("k")).otherwise(0).alias("dispatched"),
        F.when(carrier > F.col("shipping_limit_date"), F.col("k")).otherwise(0).alias("missed"),
        (span * F.col("k")).alias("span_k"),
        F.when(span.isNotNull(), F.col("k")).alias("span_n"))
    agg = (rows.groupBy("seller_id")
           .agg(F.sum("k").alias("n_items"), F.sum("dispatched").alias("n_dispatched"),
                F.sum("missed").alias("n_missed"), F.sum("span_k").alias("span_sum"),
                F.sum("span_n").alias("span_n")))
    return agg.select("seller_id", F.col("n_items").cast("bigint").alias("n_items"),
                      F.col("n_dispatched").cast("bigint").alias("n_dispatched"),
                      F.col("n_missed").cast("bigint").alias("n_missed"),
                      rounded_ratio("span_sum", F.col("span_n") * 3600, 6,
                                    out_type="decimal(20,2)").alias("avg_dispatch_hours"))


def orders_without_items(db) -> DataFrame:
    """Orders that no item row refers to, with their status."""
    return (db["order_headers"].join(db["order_items"].select("order_id"), "order_id", "left_anti")
            .select("order_id", "order_status", "order_purchase_timestamp"))


def customers_without_orders(db) -> DataFrame:
    """Customer records that no order refers to."""
    return (db["customers"].join(db["order_headers"].select("customer_id"), "customer_id", "left_anti")
            .select("customer_id", "customer_unique_id", "customer_state"))


def sellers_without_sales(db) -> DataFrame:
    """Sellers that appear in no item row."""
    return (db["sellers"].join(db["order_items"].select("seller_id").distinct(), "seller_id", "left_anti")
            .select("seller_id", "seller_city", "seller_state"))


def review_score_by_delivery_delay(db) -> DataFrame:
    """Review rows and mean score by whole days delivered after the estimate."""
    o = db["order_headers"]
    delays = (o.filter(F.col("order_delivered_customer_date").isNotNull()
                       & F.col("order_estimated_delivery_date").isNotNull())
              .select("order_id",
                      F.datediff(F.col("order_delivered_customer_date").cast("date"),
                                 F.col("order_estimated_delivery_date").cast("date")).alias("delay_days")))
    per_order = (db["order_reviews"].filter(F.col("order_id").isNotNull()).groupBy("order_id")
                 .agg(N().alias("n"), F.count("review_score").alias("k"),
                      F.sum(F.col("review_score").cast("bigint")).alias("s")))
    return (per_order.join(delays, "order_id").groupBy("delay_days")
            .agg(F.sum("n").alias("n_reviews"), F.sum("s").alias("s"), F.sum("k").alias("k"))
            .select(F.col("delay_days").cast("int").alias("delay_days"),
                    F.col("n_reviews").cast("bigint").alias("n_reviews"),
                    rounded_ratio("s", "k", out_type="decimal(10,2)").alias("avg_score"))
            .orderBy("delay_days"))


def review_answer_time_by_score(db) -> DataFrame:
    """Reviews, answered reviews and mean hours to answer, per score."""
    r = db["order_reviews"]
    span = seconds_between("review_answer_timestamp", "review_creation_date")
    return (r.select("review_score", "review_answer_timestamp", span.alias("span"))
            .groupBy("review_score")
            .agg(N().alias("n_reviews"), F.count("review_answer_timestamp").alias("n_answered"),
                 exact_mean("span", 6, 3600, "decimal(20,2)").alias("avg_answer_hours"))
            .orderBy(F.asc_nulls_last("review_score")))


def _has_text(c: str):
    # Not NULL and not empty once leading and trailing white space is removed.
    return F.col(c).isNotNull() & (F.regexp_replace(F.col(c), r"^\s+|\s+$", "") != "")


def review_comment_stats_by_score(db) -> DataFrame:
    """Reviews with a title or message and message length, per score."""
    r = db["order_reviews"]
    return (r.select("review_score", _has_text("review_comment_title").cast("int").alias("t"),
                     _has_text("review_comment_message").cast("int").alias("m"),
                     F.length("review_comment_message").alias("chars"))
            .groupBy("review_score")
            .agg(N().alias("n_reviews"), F.sum("t").cast("bigint").alias("n_title"),
                 F.sum("m").cast("bigint").alias("n_message"),
                 exact_mean("chars", 0, out_type="decimal(20,2)").alias("avg_message_chars"),
                 F.max("chars").cast("int").alias("max_message_chars")))


def seller_rating_trend(db) -> DataFrame:
    """Reviews and mean score per seller and review month.

    A review rates an order, so it counts once for each seller with items
    in that order (not once per item).
    """
    sellers_of_order = db["order_items"].select("order_id", "seller_id").distinct()
    reviews = (db["order_reviews"].filter(F.col("order_id").isNotNull())
               .groupBy("order_id", month_start("review_creation_date").alias("month"))
               .agg(N().alias("n"), F.count("review_score").alias("k"),
                    F.sum(F.col("review_score").cast("bigint")).alias("s")))
    return (reviews.join(sellers_of_order, "order_id").groupBy("seller_id", "month")
            .agg(F.sum("n").cast("bigint").alias("n_reviews"), F.sum("s").alias("s"), F.sum("k").alias("k"))
            .select("seller_id", "month", "n_reviews",
                    rounded_ratio("s", "k", out_type="decimal(10,2)").alias("avg_score")))


def seller_state_dispatch_lateness(db) -> DataFrame:
    """Share of items handed to the carrier after their shipping limit, per seller
    state and purchase month."""
    orders = (db["order_headers"].filter(F.col("order_delivered_carrier_date").isNotNull())
              .select("order_id", month_start("order_purchase_timestamp").alias("month"), "order_delivered_carrier_date"))
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    per_seller = (db["order_items"].filter(F.col("shipping_limit_date").isNotNull()).select("order_id", "seller_id", "shipping_limit_date")
                  .join(orders, "order_id").groupBy("seller_id", "month").agg(N().alias("n"), F.sum(late.cast("bigint")).alias("late")))
    return (per_seller.join(db["sellers"].select("seller_id", "seller_state"), "seller_id").groupBy("seller_state", "month")
            .agg(F.sum("n").alias("n_items"), F.sum("late").alias("n_late"))
            .select("seller_state", "month", "n_items", "n_late", rounded_ratio(F.col("n_late") * 100, "n_items", out_type="decimal(10,2)").alias("late_pct")))


def review_words_by_score(db) -> DataFrame:
    """Every word of the review messages, with the reviews that contain it, those of
    them with one or two points, and their mean score.  Case is ignored, accents aren't."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(r"\p{L}+"), F.lit(0)))
    return (db["order_reviews"].filter("review_score is not null and review_comment_message is not null")
            .select("review_score", F.explode(words).alias("word")).groupBy("word")
            .agg(N().alias("n_reviews"), F.count_if(F.col("review_score") <= 2).alias("n_low"),
                 exact_mean("review_score", 0, out_type="decimal(10,2)").alias("avg_score")))
